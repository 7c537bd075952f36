"""Reproducible samples, splits, folds and class weights.

Membership depends only on the seed and the row id (seeded MD5 order), never
on partitioning. Sizes use exact rational arithmetic.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opinio.operators.ranking import id_rank, sample_first_n, seeded_rank


def sample_n(df: DataFrame, id_col: str, n: int, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, rows)`` rows without replacement, with rank 1..n."""
    return sample_first_n(df, id_col, n, seed)


def sample_fraction(df: DataFrame, id_col: str, fraction: float, seed: int = 42) -> DataFrame:
    """The first round(fraction * rows) rows (half to even) in seeded order."""
    k = round(Fraction(str(fraction)) * df.count())
    return seeded_rank(df, id_col, seed).where(F.col("rank") <= k).drop("rank")


def test_size(n: int, test: float) -> int:
    return math.ceil(Fraction(str(test)) * n)


def random_split(df: DataFrame, id_col: str, test: float = 0.2, seed: int = 42) -> DataFrame:
    """split = 'test' for the first ceil(test * N) rows in seeded order."""
    t = test_size(df.count(), test)
    ranked = seeded_rank(df, id_col, seed)
    return ranked.withColumn("split", F.when(F.col("rank") <= t, "test").otherwise("train")).drop("rank")


def stratified_quotas(counts: dict, test: float = 0.2) -> dict:
    """Test rows per class: floor shares of ceil(test * N), leftovers by largest remainder."""
    n = sum(counts.values())
    t = test_size(n, test)
    exact = {c: Fraction(t * k, n) for c, k in counts.items()} if n else {}
    quota = {c: math.floor(v) for c, v in exact.items()}
    left = t - sum(quota.values())
    order = sorted(exact, key=lambda c: (-(exact[c] - quota[c]), c))
    for c in order[:left]:
        quota[c] += 1
    return quota


def class_counts(df: DataFrame, label: str) -> dict:
    # One row per class: a bounded result.
    return {r[0]: r[1] for r in df.groupBy(label).count().collect()}


def stratified_split(df: DataFrame, id_col: str, label: str, test: float = 0.2, seed: int = 42) -> DataFrame:
    quotas = stratified_quotas(class_counts(df, label), test)
    quota = F.lit(None).cast("long")
    for c, q in quotas.items():
        quota = F.when(F.col(label) == F.lit(c), F.lit(q)).otherwise(quota)
    ranked = seeded_rank(df, id_col, seed, by=[label])
    return (ranked.withColumn("split", F.when(F.col("rank") <= quota, "test").otherwise("train"))
            .drop("rank"))


def stratified_folds(df: DataFrame, id_col: str, label: str, k: int = 3, seed: int = 42) -> DataFrame:
    ranked = seeded_rank(df, id_col, seed, by=[label])
    return ranked.withColumn("fold", ((F.col("rank") - 1) % k).cast("int")).drop("rank")


def validation_holdout(df: DataFrame, order_col: str, frac: float = 0.2) -> DataFrame:
    """role = 'validation' for the last floor(frac * M) rows in ``order_col`` order."""
    m = df.count()
    v = math.floor(Fraction(str(frac)) * m)
    ranked = id_rank(df, order_col)
    return ranked.withColumn("role", F.when(F.col("rank") > m - v, "validation").otherwise("fit")).drop("rank")


def class_weights(df: DataFrame, label: str) -> DataFrame:
    """balanced = N / (classes * n_c); pos_weight = n_0 / n_1 (null without positives)."""
    counts = df.where(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    # One row per class, so the totals window is bounded.
    from pyspark.sql import Window
    w = Window.partitionBy()
    return (counts
            .withColumn("balanced", F.sum("n").over(w) / (F.count(F.lit(1)).over(w) * F.col("n")))
            .withColumn("pos_weight", F.try_divide(
                F.sum(F.when(F.col(label) == 0, F.col("n"))).over(w).cast("double"),
                F.sum(F.when(F.col(label) == 1, F.col("n"))).over(w).cast("double"))))


def assign_batches(df: DataFrame, id_col: str, size: int, epochs, shuffle: bool, seed: int = 42) -> DataFrame:
    """batch = floor((position - 1) / size) per epoch, in id order or reshuffled."""
    ep = df.select(id_col).withColumn("epoch", F.explode(F.array(*[F.lit(e) for e in epochs])))
    if shuffle:
        ranked = seeded_rank(ep, id_col, seed, by=["epoch"], prefix="epoch")
    else:
        ranked = id_rank(ep, id_col, by=["epoch"])
    return ranked.select(F.lit("shuffle" if shuffle else "source").alias("mode"), F.col("epoch").cast("int"),
                         id_col, F.floor((F.col("rank") - 1) / size).cast("int").alias("batch"))
