"""Shared stages of the review jobs: standardized feed, word lists, cleaned
and labelled corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opinio.functions import text as tx
from opinio.operators.cleaning import CORPUS_COLUMNS, clean_reviews
from opinio.operators.lexicon import Lexicon, score_columns
from opinio.operators.small import word_list
from opinio.sources.reviews import read_reviews, standardize
from opinio.sources.tables import read_table, table_path

LABEL_THRESHOLD = 0.05


def raw_reviews(spark: SparkSession, root: str, columns=None) -> DataFrame:
    return read_reviews(spark, table_path(root, "hotel_reviews"), columns)


def standardized(spark: SparkSession, root: str, raw: DataFrame | None = None) -> DataFrame:
    """Standardized rows of the feed, or of ``raw``, a part of it."""
    return standardize(raw_reviews(spark, root) if raw is None else raw)


def stop_lists(spark: SparkSession, root: str):
    """(stop words that are not negators, negators) from the stop-word table."""
    sw = read_table(spark, root, "stop_words")
    return (word_list(sw, "word", ~F.col("negator")), word_list(sw, "word", F.col("negator")))


def lexicon(spark: SparkSession, root: str) -> Lexicon:
    return Lexicon.from_table(read_table(spark, root, "sentiment_lexicon"))


def cleaned(spark: SparkSession, root: str, profile: str = "final", raw: DataFrame | None = None) -> DataFrame:
    std = standardized(spark, root, raw)
    if profile == "final":
        stops, negators = stop_lists(spark, root)
        return clean_reviews(std, "final", stops, negators)
    return clean_reviews(std, profile)


def label_two_field(corpus: DataFrame, lex: Lexicon, neg_weight: float = 1.0,
                    threshold: float = LABEL_THRESHOLD, keep_scores: bool = False) -> DataFrame:
    """Score both texts; label 1 when pos + neg_weight * neg reaches ``threshold``."""
    scored = score_columns(corpus, {"pos_score": "positive_review", "neg_score": "negative_review"}, lex)
    out = (scored.withColumn("review_text", tx.combine_text("positive_review", "negative_review"))
           .withColumn("label", F.when(F.col("pos_score") + neg_weight * F.col("neg_score") >= threshold, 1)
                       .otherwise(0).cast("int")))
    return out if keep_scores else out.drop("pos_score", "neg_score")


def labelled(spark: SparkSession, root: str, keep_scores: bool = False, raw: DataFrame | None = None) -> DataFrame:
    """The cleaned corpus with ``review_text`` and the two-field lexicon label."""
    corpus = cleaned(spark, root, "final", raw)
    return label_two_field(corpus, lexicon(spark, root), keep_scores=keep_scores).select(
        *CORPUS_COLUMNS, "review_text", "label", *(["pos_score", "neg_score"] if keep_scores else []))
