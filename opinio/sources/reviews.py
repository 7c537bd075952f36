"""The raw review feed: declared schema, CSV/Parquet readers, standardization."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opinio.functions import text as tx
from opinio.functions.dates import parse_review_date
from opinio.sources.csv_records import read_csv_records

# Columns added by the landing process, not part of a review.
FEED_FIELDS = [
    T.StructField("review_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("file_row", T.LongType()),
    T.StructField("arrived_at", T.TimestampNTZType()),
]
# The 17 review columns of the export, in file order, with their raw types.
REVIEW_FIELDS = [
    T.StructField("Hotel_Address", T.StringType()),
    T.StructField("Additional_Number_of_Scoring", T.LongType()),
    T.StructField("Review_Date", T.StringType()),
    T.StructField("Average_Score", T.DoubleType()),
    T.StructField("Hotel_Name", T.StringType()),
    T.StructField("Reviewer_Nationality", T.StringType()),
    T.StructField("Negative_Review", T.StringType()),
    T.StructField("Review_Total_Negative_Word_Counts", T.StringType()),
    T.StructField("Total_Number_of_Reviews", T.LongType()),
    T.StructField("Positive_Review", T.StringType()),
    T.StructField("Review_Total_Positive_Word_Counts", T.StringType()),
    T.StructField("Total_Number_of_Reviews_Reviewer_Has_Given", T.LongType()),
    T.StructField("Reviewer_Score", T.DoubleType()),
    T.StructField("Tags", T.StringType()),
    T.StructField("days_since_review", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lng", T.DoubleType()),
]
RAW_SCHEMA = T.StructType(FEED_FIELDS + REVIEW_FIELDS)
REVIEW_COLUMNS = [f.name for f in REVIEW_FIELDS]
TEXT_COLUMNS = ["Positive_Review", "Negative_Review"]

# Raw name -> canonical name.
RENAMES = {
    "Hotel_Address": "address",
    "Additional_Number_of_Scoring": "scoring_extra",
    "Review_Date": "review_date",
    "Average_Score": "avg_score",
    "Hotel_Name": "hotel_name",
    "Reviewer_Nationality": "reviewer_nationality",
    "Negative_Review": "negative_review",
    "Review_Total_Negative_Word_Counts": "neg_word_count",
    "Total_Number_of_Reviews": "total_reviews",
    "Positive_Review": "positive_review",
    "Review_Total_Positive_Word_Counts": "pos_word_count",
    "Total_Number_of_Reviews_Reviewer_Has_Given": "total_reviews_by_reviewer",
    "Reviewer_Score": "reviewer_score",
    "Tags": "tags",
    "days_since_review": "days_since_review",
    "lat": "latitude",
    "lng": "longitude",
}
STANDARD_COLUMNS = [
    "review_id", "address", "scoring_extra", "review_date", "avg_score", "hotel_name",
    "reviewer_nationality", "neg_word_count", "total_reviews", "pos_word_count",
    "total_reviews_by_reviewer", "reviewer_score", "tags", "days_since_review",
    "latitude", "longitude", "negative_review", "positive_review",
]
# The six columns a modelling corpus keeps (plus review_id).
MODEL_COLUMNS = ["negative_review", "positive_review", "neg_word_count", "pos_word_count",
                 "avg_score", "reviewer_score"]


def read_reviews(spark: SparkSession, path: str, columns=None) -> DataFrame:
    """Read landed review rows (Parquet) with the declared raw schema."""
    df = spark.read.schema(RAW_SCHEMA).parquet(path)
    return df.select(*columns) if columns else df


def read_reviews_csv(spark: SparkSession, path: str, columns=None, na_tokens: bool = False) -> DataFrame:
    """Read an exported review CSV (one file or several, each with a header) with the raw schema.

    ``review_id`` is the record's place in the export, from 0. Numbers that do
    not parse are null. ``na_tokens`` turns the usual spreadsheet missing
    markers into nulls.
    """
    fields = read_csv_records(spark, path)
    df = fields.select(F.col("row_no").alias("review_id"), *[
        F.col(f.name) if isinstance(f.dataType, T.StringType) else F.trim(F.col(f.name)).try_cast(f.dataType).alias(f.name) for f in REVIEW_FIELDS])
    if na_tokens:
        markers = ["", "NA", "N/A", "n/a", "NaN", "nan", "None", "NULL", "null"]
        texts = {f.name for f in REVIEW_FIELDS if isinstance(f.dataType, T.StringType)}
        df = df.select(*[F.when(~F.col(c).isin(markers), F.col(c)).alias(c) if c in texts else F.col(c) for c in df.columns])
    return df.select(*columns) if columns else df


def coerce_count(c) -> F.Column:
    """A supplied count string to a number: commas deleted, bad input null."""
    cleaned = tx.trim_unicode(F.regexp_replace(tx.col_(c), ",", ""))
    return F.when(cleaned.rlike(r"^[+-]?[0-9]+$"), cleaned.try_cast("bigint"))


def standardize(raw: DataFrame, carry=()) -> DataFrame:
    """Typed, renamed review rows: parsed dates, filled texts, recounted words. ``carry`` columns come along."""
    pos = tx.fill_text("Positive_Review")
    neg = tx.fill_text("Negative_Review")
    exprs = {
        "review_id": F.col("review_id"),
        "address": F.col("Hotel_Address"),
        "scoring_extra": F.col("Additional_Number_of_Scoring"),
        "review_date": parse_review_date("Review_Date"),
        "avg_score": F.col("Average_Score"),
        "hotel_name": F.col("Hotel_Name"),
        "reviewer_nationality": F.col("Reviewer_Nationality"),
        "neg_word_count": tx.word_count(neg),
        "total_reviews": F.col("Total_Number_of_Reviews"),
        "pos_word_count": tx.word_count(pos),
        "total_reviews_by_reviewer": F.col("Total_Number_of_Reviews_Reviewer_Has_Given"),
        "reviewer_score": F.col("Reviewer_Score"),
        "tags": F.col("Tags"),
        "days_since_review": F.col("days_since_review"),
        "latitude": F.col("lat"),
        "longitude": F.col("lng"),
        "negative_review": neg,
        "positive_review": pos,
    }
    return raw.select(*[exprs[c].alias(c) for c in STANDARD_COLUMNS], *carry)
