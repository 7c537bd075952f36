"""Reading the corpus tables and counting their words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``data_dir``, which may be any path that Spark reads."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def ascii_lower(text) -> Column:
    """``text`` with A-Z lower-cased and every other character left alone."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def word_count(text) -> Column:
    """Number of words in ``text``; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
