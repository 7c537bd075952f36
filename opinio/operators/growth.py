"""Vocabulary of a growing feed, kept current by one stored summary for each month.

A summary is a sketch of the distinct tokens of a month. Sketches can be
merged, so the vocabulary of all months together needs no old text.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opinio.functions import text as tx

#: Sketches of 2**15 registers estimate counts within about 0.6 %, one standard deviation.
REGISTERS = 15


def summarize(reviews: DataFrame) -> DataFrame:
    """One row for each month in which lines landed: month, lines, and the sketch of their tokens."""
    tokens = F.concat(*[tx.tokenize_whitespace(tx.fill_text(c)) for c in ("Positive_Review", "Negative_Review")])
    occurrences = reviews.select(F.trunc(F.col("arrived_at").cast("date"), "month").alias("month"), F.posexplode_outer(tokens).alias("at", "token"))
    # A line has one first token, or one empty row.
    return occurrences.groupBy("month").agg(F.count_if(F.coalesce("at", F.lit(0)) == 0).alias("lines"), F.hll_sketch_agg("token", REGISTERS).alias("sketch"))


def add_months(reviews: DataFrame, store: str) -> None:
    """Bring the summaries under ``store`` up to date with ``reviews``.

    Months before the last stored one are taken as complete and not read again.
    The last one is summarized anew, as lines may have landed in it since.
    """
    spark = reviews.sparkSession
    try:
        last = spark.read.parquet(store).agg(F.max("month")).first()[0]
        reviews = reviews.where(F.col("arrived_at") >= F.lit(f"{last} 00:00:00").cast("timestamp_ntz"))
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
    summarize(reviews).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(store)


def growth(summaries: DataFrame) -> DataFrame:
    """Estimated distinct tokens of each month, and of all months up to it."""
    # One row a month, so one ordered window is small.
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    merged = summaries.withColumn("merged", F.hll_union_agg("sketch").over(so_far))
    return merged.select("month", "lines", F.hll_sketch_estimate("sketch").alias("month_vocabulary"), F.hll_sketch_estimate("merged").alias("total_vocabulary"))
