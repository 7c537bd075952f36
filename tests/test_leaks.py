"""Leaks between training and test data, and predicted guest scores."""

import random

from pyspark.sql import functions as F

from opinio.plans.guest_scores import marked_tokens, predict_scores
from opinio.plans.leaks import leak_effect, leaked_items


def test_leaked_items(spark):
    rows = [(1, 1, "test", "a"), (2, 0, "test", "a"), (3, 1, "test", "b"), (4, 1, "test", "b"), (5, None, "test", "a"), (6, 1, "test", None),
            (7, 1, "train", "a"), (8, 0, "train", "a"), (9, 1, "train", "a"), (10, 1, "train", "c"), (11, 1, "train", "c"), (12, 1, "train", None)]
    found = leaked_items(spark.createDataFrame(rows, "item_id long, label int, split string, content string"))
    assert sorted(map(tuple, found.collect()), key=lambda r: r[0]) == [(1, 1, 3, 1), (2, 0, 3, 2), (5, None, 3, 3)]


def test_leak_effect(spark):
    scored = spark.createDataFrame([(1, 1, 1), (2, 0, 0), (3, 1, 0), (4, 0, 0)], "review_id long, label int, prediction int")
    leaked = spark.createDataFrame([(1,), (2,)], "item_id long")
    found = {r.reviews: r.accuracy for r in leak_effect(scored, leaked).collect()}
    assert found == {"all": 0.75, "without leaks": 0.5}


def test_scores_follow_the_words(spark):
    # Made-up reviews: each praise adds a point, each complaint takes one.
    rng = random.Random(2)
    rows = []
    for i in range(300):
        praise, complaints = rng.sample(["bed", "view", "staff"], rng.randint(0, 3)), rng.sample(["bed", "noise", "wifi"], rng.randint(0, 3))
        rows.append((i, " ".join(praise), " ".join(complaints), 6.0 + len(praise) - len(complaints), "test" if i % 5 == 0 else "train"))
    rows.append((300, None, "", 6.0, "test"))
    docs = spark.createDataFrame(rows, "review_id long, p string, n string, reviewer_score double, split string")
    found = predict_scores(docs.select("review_id", "reviewer_score", "split", marked_tokens("p", "n").alias("tokens"))).where("split = 'test'").collect()
    texts = {r[0]: tuple(sorted((r[1] or "").split())) + ("/",) + tuple(sorted(r[2].split())) for r in rows}
    assert len(found) == 61 and all(3 <= r.predicted_score <= 9 for r in found)
    mean = sum(r.reviewer_score for r in found) / len(found)
    assert sum((r.predicted_score - r.reviewer_score) ** 2 for r in found) < 0.3 * sum((r.reviewer_score - mean) ** 2 for r in found)
    assert texts[300] == ("/",) and next(r for r in found if r.review_id == 300).predicted_score is not None


def test_without_frequent_terms_all_get_the_mean(spark):
    docs = spark.createDataFrame([(1, 4.0, "train", ["+a"]), (2, 8.0, "train", ["+b"]), (3, 9.0, "test", [])],
                                 "review_id long, reviewer_score double, split string, tokens array<string>")
    assert [r.predicted_score for r in predict_scores(docs).where(F.col("split") == "test").collect()] == [6.0]
