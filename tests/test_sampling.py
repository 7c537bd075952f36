"""Splits and samples: exact sizes, class shares, partition independence."""

from pyspark.sql import functions as F

from opinio.operators import sampling as sp


def frame(spark, n=1003, parts=1):
    df = spark.range(n).select(F.col("id").alias("review_id"),
                               (F.col("id") % 7 == 0).cast("int").alias("label"))
    return df.repartition(parts) if parts > 1 else df.coalesce(1)


def test_quotas_by_largest_remainder():
    assert sp.stratified_quotas({0: 3, 1: 7}, 0.2) == {0: 1, 1: 1}
    assert sp.stratified_quotas({0: 1, 1: 1, 2: 1}, 0.2) == {0: 1, 1: 0, 2: 0}
    assert sp.test_size(15, 0.2) == 3


def test_random_split_is_exact_and_partition_independent(spark):
    a = sp.random_split(frame(spark), "review_id").where("split = 'test'")
    b = sp.random_split(frame(spark, parts=7), "review_id").where("split = 'test'")
    ids_a = {r[0] for r in a.select("review_id").collect()}
    assert len(ids_a) == 201
    assert ids_a == {r[0] for r in b.select("review_id").collect()}


def test_stratified_split_and_folds(spark):
    df = frame(spark, parts=5)
    split = sp.stratified_split(df, "review_id", "label")
    counts = {(r["label"], r["split"]): r["count"] for r in split.groupBy("label", "split").count().collect()}
    n1 = sum(1 for i in range(1003) if i % 7 == 0)
    quotas = sp.stratified_quotas({0: 1003 - n1, 1: n1})
    assert counts[(1, "test")] == quotas[1] and counts[(0, "test")] == quotas[0]
    assert sum(counts.values()) == 1003
    folds = sp.stratified_folds(df, "review_id", "label", 3)
    per = folds.groupBy("label", "fold").count().collect()
    for label in (0, 1):
        sizes = [r["count"] for r in per if r["label"] == label]
        assert max(sizes) - min(sizes) <= 1


def test_sample_sizes(spark):
    df = frame(spark, parts=3)
    assert sp.sample_n(df, "review_id", 50).count() == 50
    assert sp.sample_n(df, "review_id", 5000).count() == 1003
    assert sp.sample_fraction(df, "review_id", 0.1).count() == 100
    hold = sp.validation_holdout(df, "review_id", 0.2)
    val = [r[0] for r in hold.where("role = 'validation'").select("review_id").collect()]
    assert sorted(val) == list(range(1003 - 200, 1003))
