"""Deduplication: keep the first row of each distinct value combination."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opinio.functions.digests import row_fingerprint


def dedup_keep_first(df: DataFrame, keys, order: str = "review_id", carry=()) -> DataFrame:
    """One row per distinct ``keys`` (nulls equal): the smallest ``order``.

    A grouped ``min`` of a struct combines map-side, so a key holding a large
    share of the rows is reduced before the shuffle instead of landing whole
    in one task. ``carry`` columns come from the kept row.
    """
    carry = list(carry)
    if not carry:
        return df.groupBy(*keys).agg(F.min(order).alias(order))
    first = F.min(F.struct(F.col(order), *[F.col(c) for c in carry])).alias("__first")
    out = df.groupBy(*keys).agg(first)
    return out.select(*keys, *[F.col("__first")[c].alias(c) for c in [order] + carry])


def dedup_by_fingerprint(df: DataFrame, cols, order: str = "review_id", carry=()) -> DataFrame:
    """Group rows equal in ``cols`` through a 256-bit digest of them.

    Shuffles one short key per row instead of every column. Returns the first
    row's ``order`` and ``carry`` columns and ``copies`` (group size - 1).
    """
    carry = list(carry)
    keyed = df.withColumn("__fp", row_fingerprint(cols))
    first = F.min(F.struct(F.col(order), *[F.col(c) for c in carry])).alias("__first")
    out = keyed.groupBy("__fp").agg(first, (F.count(F.lit(1)) - 1).alias("copies"))
    return out.select(*[F.col("__first")[c].alias(c) for c in [order] + carry], "copies")


def duplicate_count(df: DataFrame, cols) -> DataFrame:
    """Rows minus distinct rows over ``cols`` (nulls equal), as one row."""
    groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"))
    return groups.agg(F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("rows"),
                      F.coalesce(F.sum(F.col("__n") - 1), F.lit(0)).cast("long").alias("duplicates"))
