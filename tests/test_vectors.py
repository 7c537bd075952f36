"""TF-IDF vectors built from a vocabulary table."""

import time
from types import SimpleNamespace

from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from opinio.operators import features as fe
from opinio.plans import sentiment


def test_vectors_equal_those_of_mllib(spark):
    terms, idf = ["a", "a b", "b", "c"], [1.3, 2.9, 1.7, 2.1]
    docs = spark.createDataFrame([(1, ["b", "a", "b", "a b", "x"]), (1, ["c"]), (2, ["x"]), (3, []), (None, ["a", "c", "a"])], "review_id long, grams array<string>")
    vocab = spark.createDataFrame([(t, i, w) for i, (t, w) in enumerate(zip(terms, idf))], "term string, term_id int, idf double")
    counts = CountVectorizerModel.from_vocabulary(terms, inputCol="grams", outputCol="tf").transform(docs)
    scaled = ElementwiseProduct(scalingVec=Vectors.dense(idf), inputCol="tf", outputCol="tfidf").transform(counts)
    want = Normalizer(inputCol="tfidf", outputCol="features", p=2.0).transform(scaled).select("review_id", "features").collect()
    assert sorted(fe.tfidf_vectors(docs, vocab).collect(), key=str) == sorted(want, key=str)


def test_vectors_over_more_than_five_million_terms(spark):
    n = 5_000_001
    vocab = spark.range(n).select(F.format_string("t%07d", "id").alias("term"), F.lit(1.0).alias("idf"))
    docs = spark.createDataFrame([(1, "train", ["t0000003", f"t{n - 1:07d}"])], "review_id long, split string, grams array<string>")
    ids, vectors = sentiment.text_vectors(SimpleNamespace(docs=docs, vocab=vocab))
    found = vectors.first()["features"]
    assert found.size == n and list(found.indices) == [3, n - 1]
    weights = fe.term_weights(ids, found.toArray())
    assert sorted(r.term for r in weights.where("weight > 0").collect()) == ["t0000003", f"t{n - 1:07d}"]


def test_n_grams_are_weighed_without_being_shuffled(spark):
    from opinio.plans.sentiment import TextFeatures
    docs = spark.createDataFrame([(i, i % 2, "train", ["good", "room", "no", "view"][i % 3:]) for i in range(12)],
                                 "review_id long, label int, split string, tokens array<string>")
    feats = TextFeatures(docs)
    plan = feats.weighed()._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(review_id") == plan.count("Exchange hashpartitioning") == 1
    lengths = feats.weights.groupBy("review_id").agg({"weight": "count"}).collect()
    assert {r[0]: r[1] for r in lengths} == {i: {0: 9, 1: 6, 2: 3}[i % 3] for i in range(12)}


def test_n_grams_are_made_once_for_each_pass(spark):
    docs = spark.createDataFrame([(1, "train", ["good", "room"]), (2, "train", ["good"]), (3, "train", [])], "review_id long, split string, tokens array<string>")
    feats = sentiment.TextFeatures(docs, min_df=1)
    for made in (fe.term_vocabulary(feats.docs, min_df=1, with_ids=False), feats.weighed()):
        plan = made._jdf.queryExecution().optimizedPlan().toString()
        assert "Generate" in plan and not [line for line in plan.splitlines() if "Filter" in line and "size(" in line]
    assert {(r.term, r.doc_count) for r in feats.vocab.collect()} == {("good", 2), ("room", 1), ("good room", 1)}
    assert {(r.review_id, r.term) for r in feats.weights.collect()} == {(1, "good"), (1, "room"), (1, "good room"), (2, "good")}


def test_long_texts_do_not_take_time_by_the_square_of_their_length(spark):
    n = 40_000
    vocab = spark.range(n).select(F.format_string("t%05d", "id").alias("term"), F.col("id").cast("int").alias("term_id"), F.lit(1.0).alias("idf"))
    docs = spark.range(1).select("id", F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda i: F.format_string("t%05d", i)).alias("grams"))
    began = time.monotonic()
    found = fe.tfidf_vectors(docs, vocab).first()["features"]
    assert time.monotonic() - began < 20
    assert len(found.indices) == n and abs(found.norm(2) - 1) < 1e-9
