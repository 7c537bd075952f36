"""Streaming jobs over the landed review feed, run to completion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opinio.session import new_output_path
from opinio.streaming.ingest import ingest_reviews, ingested
from opinio.streaming.profile import profile_table, run_profile

#: The feed's table, a single file or a folder of them. A stream takes a single
#: file only when its path is written as a pattern.
FEED = "hotel_reviews.parque[t]"


def ingest_reviews_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Stream the review feed into an append-only table of first-seen reviews."""
    base = new_output_path(spark, "ingest_reviews")
    ingest_reviews(spark, f"{root}/{FEED}", f"{base}/sink", f"{base}/checkpoint")
    return ingested(spark, f"{base}/sink")


def review_profile_running(spark: SparkSession, root: str) -> DataFrame:
    """Per-column null, non-blank and mean-length figures of the streamed feed."""
    base = new_output_path(spark, "review_profile")
    run_profile(spark, f"{root}/{FEED}", f"{base}/table", f"{base}/checkpoint")
    return profile_table(spark, f"{base}/table")
