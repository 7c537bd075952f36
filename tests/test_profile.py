"""Profiles against brute-force computations on small frames built here."""

import math

import numpy as np
import pytest

from opinio.operators import profile as pf


def frame(spark):
    rows = [(1, 3, 0), (2, 5, 0), (3, None, 1), (4, 7, 1), (5, 7, 1), (6, 1, 0), (7, 10, 1), (8, 2, 1)]
    return spark.createDataFrame(rows, "id long, x long, label int")


def test_numeric_summary_matches_numpy(spark):
    out = {(r["column_name"], r["label"]): r for r in
           pf.numeric_summary(frame(spark), ["x"], by="label", labels=[0, 1, 2]).collect()}
    values = {"all": [3, 5, 7, 7, 1, 10, 2], "0": [3, 5, 1], "1": [7, 7, 10, 2]}
    for label, v in values.items():
        r = out[("x", label)]
        assert (r["min"], r["max"]) == (min(v), max(v))
        assert r["median"] == pytest.approx(float(np.median(v)))
        assert r["mean"] == pytest.approx(float(np.mean(v)))
    empty = out[("x", "2")]
    assert empty["min"] is None and empty["median"] is None


def test_histogram_counts_every_value_once(spark):
    df = frame(spark)
    rows = pf.histogram(df, ["x"], bins=4).orderBy("bin").collect()
    assert [r["bin"] for r in rows] == [1, 2, 3, 4]
    assert sum(r["count"] for r in rows) == 7
    edges = np.linspace(1, 10, 5)
    want, _ = np.histogram([3, 5, 7, 7, 1, 10, 2], bins=edges)
    assert [r["count"] for r in rows] == list(want)


def test_histogram_constant_column(spark):
    df = spark.createDataFrame([(1, 4), (2, 4)], "id long, x long")
    rows = pf.histogram(df, ["x"], bins=3).orderBy("bin").collect()
    assert [r["count"] for r in rows] == [2, 0, 0]


def test_density_matches_direct_sum(spark):
    v = np.array([3, 5, 7, 7, 1, 10, 2], dtype=float)
    rows = pf.density_curve(frame(spark), ["x"], points=5).orderBy("k").collect()
    h = v.std(ddof=1) * len(v) ** (-0.2)
    for r in rows:
        t = 1 + r["k"] * (10 - 1) / 4
        want = np.exp(-0.5 * ((t - v) / h) ** 2).sum() / (len(v) * h * math.sqrt(2 * math.pi))
        assert r["density"] == pytest.approx(want)


def test_word_count_summary_starts_no_python_worker(spark):
    from opinio.operators.profile import numeric_summary
    rows = spark.range(6).selectExpr("cast(id % 2 as int) label", "id words")
    found = numeric_summary(rows, ["words"], by="label", labels=[0, 1, 2])
    assert "ExistingRDD" not in found._jdf.queryExecution().executedPlan().toString()
    assert {(r.label, r.min, r.max, r.median) for r in found.collect()} == {("all", 0, 5, 2.5), ("0", 0, 4, 2.0), ("1", 1, 5, 3.0), ("2", None, None, None)}
