"""Metric goldens and early-stopping rules."""

import math

import pytest
from pyspark.sql import functions as F

from opinio.operators import evaluation as ev


def test_weighted_log_loss(spark):
    df = spark.createDataFrame([(1, 0.0), (0, 0.0)], "label int, z double")
    row = ev.log_loss(df, F.col("z"), "label", 9.0).first()
    assert row["loss"] == pytest.approx(3.465736, abs=1e-6)


def test_decision_at_one_half(spark):
    df = spark.createDataFrame([(1, 0.0, None), (2, None, [0.3, 0.3])], "log_id long, logit double, logits array<double>")
    rows = {r["log_id"]: r for r in ev.decide(df).collect()}
    for r in rows.values():
        assert r["prediction"] == 0 and r["prediction_inclusive"] == 1
        assert r["confidence"] == pytest.approx(50.0) and r["name"] == "Not Airplane"


def test_scores_from_confusion_counts(spark):
    # Counts of one epoch of a 10,000-image test split (positives are a tenth).
    tp, fp, fn, tn = 944, 673, 56, 8327
    rows = ([(1, 1)] * tp) + ([(0, 1)] * fp) + ([(1, 0)] * fn) + ([(0, 0)] * tn)
    pred = spark.createDataFrame(rows, "label int, prediction int")
    s = {r["average"]: r for r in ev.scores(ev.confusion_matrix(pred)).collect()}
    assert s["binary"]["accuracy"] == pytest.approx(0.9271)
    assert s["binary"]["f1"] == pytest.approx(0.7214, abs=1e-4)
    report = {r["row_name"]: r for r in ev.classification_report(pred).collect()}
    assert report["1"]["support"] == tp + fn and report["accuracy"]["support"] == 10000


def test_empty_cells_and_zero_denominators(spark):
    pred = spark.createDataFrame([(0, 0), (0, 0)], "label int, prediction int")
    cm = ev.confusion_matrix(pred).collect()
    assert len(cm) == 4 and sum(r["count"] for r in cm) == 2
    b = [r for r in ev.scores(ev.confusion_matrix(pred)).collect() if r["average"] == "binary"][0]
    assert b["precision"] == 0.0 and b["recall"] == 0.0 and b["f1"] == 0.0


def test_early_stop(spark):
    losses = [0.5, 0.4, 0.45, 0.3, 0.35, 0.36, 0.37, 0.2]
    rows = [("a", i + 1, v) for i, v in enumerate(losses)]
    rows += [("b", 1, 0.5), ("b", 2, float("nan")), ("b", 3, 0.4)]
    hist = spark.createDataFrame(rows, "run string, epoch int, test_loss double")
    out = {r["run"]: r for r in ev.early_stop(hist, 3).collect()}
    assert (out["a"]["stop_epoch"], out["a"]["stopped"], out["a"]["best_epoch"]) == (7, True, 4)
    assert out["a"]["best_loss"] == pytest.approx(0.3)
    assert (out["b"]["stop_epoch"], out["b"]["stopped"], out["b"]["best_epoch"]) == (3, False, 3)
    assert not math.isnan(out["b"]["best_loss"])


def test_stored_history_keeps_run_names(spark):
    from opinio.plans.training import store_history
    history = spark.createDataFrame([("007", 1, 0.5), ("012", 2, 0.4)], "run string, epoch int, loss double")
    assert sorted(map(tuple, store_history(spark, history).collect())) == [("007", 1, 0.5), ("012", 2, 0.4)]
