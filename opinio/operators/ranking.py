"""Global ranks without a single-partition window.

A rank over the whole table is computed in two levels: rows are put into
buckets that are monotone in the sort order, bucket sizes give each
bucket's offset (a small table), and ``row_number`` runs within each bucket
only. Work is spread over as many tasks as there are buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opinio.functions.digests import seeded_hash

HASH_BUCKET_HEX = 4  # 65,536 buckets from the leading hex digits of the hash


def rank_within(df: DataFrame, order_cols, bucket, by=(), rank_col: str = "rank") -> DataFrame:
    """Add ``rank_col`` (1-based position in ``order_cols`` order within ``by``).

    ``bucket`` must be non-decreasing in the sort order.
    """
    by = list(by)
    df = df.withColumn("__bucket", bucket)
    sizes = df.groupBy(*by, "__bucket").agg(F.count(F.lit(1)).alias("__n"))
    w = Window.partitionBy(*by).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("__offset", F.coalesce(F.sum("__n").over(w), F.lit(0))).drop("__n")
    ranked = df.join(F.broadcast(offsets), by + ["__bucket"], "inner")
    inner = Window.partitionBy(*by, "__bucket").orderBy(*order_cols)
    return (ranked.withColumn(rank_col, (F.col("__offset") + F.row_number().over(inner)).cast("long"))
            .drop("__bucket", "__offset"))


def seeded_rank(df: DataFrame, id_col: str, seed: int = 42, by=(), rank_col: str = "rank",
                prefix=None) -> DataFrame:
    """Rank rows in the order of md5('<seed>:<id>'), ties by id."""
    h = seeded_hash(id_col, seed, prefix)
    df = df.withColumn("__h", h)
    bucket = F.conv(F.substring("__h", 1, HASH_BUCKET_HEX), 16, 10).cast("int")
    return rank_within(df, [F.col("__h"), F.col(id_col)], bucket, by, rank_col).drop("__h")


def id_rank(df: DataFrame, id_col: str, by=(), rank_col: str = "rank", buckets: int = 65536) -> DataFrame:
    """Rank rows by a numeric id, using equal-width id ranges as buckets."""
    by = list(by)
    bounds = df.agg(F.min(id_col).alias("lo"), F.max(id_col).alias("hi")).first()
    if bounds["lo"] is None:
        return df.withColumn(rank_col, F.lit(None).cast("long"))
    lo, hi = bounds["lo"], bounds["hi"]
    width = max(1, (hi - lo + buckets) // buckets)
    bucket = F.floor((F.col(id_col) - F.lit(lo)) / F.lit(width)).cast("int")
    return rank_within(df, [F.col(id_col)], bucket, by, rank_col)


def sample_first_n(df: DataFrame, id_col: str, n: int, seed: int = 42,
                   topk_limit: int = 1_000_000) -> DataFrame:
    """The first ``n`` rows in seeded hash order, with rank 1..n."""
    if n <= topk_limit:
        top = (df.withColumn("__h", seeded_hash(id_col, seed))
               .orderBy("__h", id_col).limit(n))
        # At most n rows remain, so one ordered window over them is bounded.
        w = Window.orderBy("__h", id_col)
        return top.withColumn("rank", F.row_number().over(w).cast("long")).drop("__h")
    return seeded_rank(df, id_col, seed).filter(F.col("rank") <= n)
