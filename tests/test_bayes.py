"""TF-IDF and Naive Bayes against values worked out by hand."""

import math

import pytest
from pyspark.sql import functions as F

from opinio.functions import text as tx
from opinio.operators import bayes, features as fe


def docs(spark):
    rows = [(1, "good room", 1), (2, "good good room", 1), (3, "bad room", 0)]
    df = spark.createDataFrame(rows, "review_id long, text string, label int")
    return df.withColumn("grams", tx.tokenize_whitespace("text")).withColumn("split", F.lit("train"))


def test_tfidf_and_naive_bayes(spark):
    d = docs(spark)
    vocab = fe.with_idf(fe.term_vocabulary(d, "grams", 1, with_ids=False), 3)
    idf = {r["term"]: r["idf"] for r in vocab.collect()}
    assert idf["good"] == pytest.approx(math.log(4 / 3) + 1)
    assert idf["bad"] == pytest.approx(1.693147, abs=1e-6)
    weights = fe.tfidf(d, vocab)
    w = {(r["review_id"], r["term"]): r["weight"] for r in weights.collect()}
    assert w[(1, "good")] == pytest.approx(0.789807, abs=1e-6)
    assert w[(2, "good")] == pytest.approx(0.932192, abs=1e-6)
    assert w[(3, "room")] == pytest.approx(0.508542, abs=1e-6)
    model = bayes.fit(weights, d, vocab, alpha=1.0, prior=(0.5, 0.5))
    ll = {(r["label"], r["term"]): r["log_likelihood"] for r in model.collect()}
    assert ll[(0, "good")] == pytest.approx(-1.474667, abs=1e-6)
    assert ll[(1, "good")] == pytest.approx(-0.738629, abs=1e-6)
    assert ll[(0, "bad")] == pytest.approx(-0.853533, abs=1e-6)
    assert ll[(1, "bad")] == pytest.approx(-1.739996, abs=1e-6)
    assert ll[(1, "room")] == pytest.approx(-1.059265, abs=1e-6)
    scored = {r["review_id"]: r for r in bayes.score(weights, d.select("review_id", "label"), model).collect()}
    assert scored[3]["prediction"] == 0 and scored[1]["prediction"] == 1


def test_document_without_known_terms_gets_prior(spark):
    d = docs(spark)
    vocab = fe.with_idf(fe.term_vocabulary(d, "grams", 1, with_ids=False), 3)
    model = bayes.fit(fe.tfidf(d, vocab), d, vocab, 1.0, (0.5, 0.5))
    other = spark.createDataFrame([(9, 1)], "review_id long, label int")
    empty = fe.tfidf(other.withColumn("grams", F.array(F.lit("unseen"))), vocab)
    row = bayes.score(empty, other, model).first()
    assert row["prediction"] == 0 and row["probability"] == pytest.approx(0.5)


def test_vocabulary_ids_follow_term_order(spark):
    d = docs(spark)
    vocab = fe.term_vocabulary(d, "grams", 1).orderBy("term_id").collect()
    assert [r["term"] for r in vocab] == ["bad", "good", "room"]
    assert [r["term_id"] for r in vocab] == [0, 1, 2]


def test_weights_are_not_shuffled_to_find_their_label(spark):
    from opinio.plans.sentiment import TextFeatures
    rows = [(i, i % 2, "test" if i % 5 == 0 else "train", ["good" if i % 2 else "bad", "room"]) for i in range(40)]
    feats = TextFeatures(spark.createDataFrame(rows, "review_id long, label int, split string, tokens array<string>"))
    train = feats.train_weights()
    assert "Join" not in train._jdf.queryExecution().optimizedPlan().toString()
    assert {(r.review_id, r.label) for r in train.collect()} == {(i, i % 2) for i in range(40) if i % 5}
    labels = feats.docs.where("split = 'train'")
    plain = bayes.fit(train.drop("label", "split"), labels, feats.vocab)
    assert sorted(map(str, plain.collect())) == sorted(map(str, bayes.fit(train, labels, feats.vocab).collect()))
