"""The three-model summary: consistency with the Naive Bayes job and the baseline."""

import pytest

from opinio.operators import evaluation as ev
from opinio.plans import sentiment as st
from tests.conftest import data_dir


def test_summary_rows_and_consistency(spark):
    root = data_dir("odd")
    rows = {r["model"]: r for r in st.sentiment_model_summary(spark, root).collect()}
    assert set(rows) == {"naive_bayes", "logistic_regression", "random_forest", "majority"}
    for r in rows.values():
        for m in ("accuracy", "precision", "recall", "f1", "train_f1"):
            assert 0.0 <= r[m] <= 1.0
        assert r["f1_gap"] == pytest.approx(r["train_f1"] - r["f1"])
    # Naive Bayes here is the stemmed Naive Bayes job's model on the same test rows.
    nb = st.train_sentiment_nb(spark, root)
    want = ev.scores(ev.confusion_matrix(nb), averages=("macro",)).first()
    assert rows["naive_bayes"]["f1"] == pytest.approx(want["f1"])
    assert rows["naive_bayes"]["accuracy"] == pytest.approx(want["accuracy"])
    # A constant predictor recalls one class fully and the other not at all.
    test_labels = {r[0] for r in nb.select("label").distinct().collect()}
    if len(test_labels) == 2:
        assert rows["majority"]["recall"] == pytest.approx(0.5)
