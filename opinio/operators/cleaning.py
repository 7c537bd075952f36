"""Corpus cleaning: the three step orders of the review ETL."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opinio.functions import text as tx
from opinio.functions.numbers import spell_numbers_df
from opinio.operators.dedup import dedup_keep_first
from opinio.sources.reviews import MODEL_COLUMNS

TEXTS = ["negative_review", "positive_review"]
CORPUS_COLUMNS = ["review_id"] + MODEL_COLUMNS


def lowercase(df: DataFrame, cols=TEXTS) -> DataFrame:
    return df.withColumns({c: F.lower(c) for c in cols})


def spell_numbers(df: DataFrame, cols=TEXTS) -> DataFrame:
    return spell_numbers_df(df, cols)


def blank_negative(df: DataFrame, values=("no negative",), col: str = "negative_review") -> DataFrame:
    return df.withColumn(col, tx.blank_placeholders(col, values))


def remove_stop_words(df: DataFrame, stop_words, cols=TEXTS) -> DataFrame:
    return df.withColumns({c: tx.remove_words(c, stop_words) for c in cols})


def merge_negations(df: DataFrame, negators, cols=TEXTS) -> DataFrame:
    return df.withColumns({c: tx.merge_negations(c, negators) for c in cols})


def project_and_dedup(std: DataFrame) -> DataFrame:
    """Keep the six modelling columns; one row per distinct six, smallest id."""
    corpus = dedup_keep_first(std.select(*CORPUS_COLUMNS), MODEL_COLUMNS, "review_id")
    return corpus.select(*CORPUS_COLUMNS)


def clean_reviews(std: DataFrame, profile: str = "final", stop_words=(), negators=()) -> DataFrame:
    """Standardized reviews -> cleaned six-column corpus.

    ``final``: project, deduplicate, lowercase, spell numbers, blank
    'no negative', drop stop words (negators spared), merge negations.
    ``script``: the same up to the blanking.
    ``draft``: lowercase and spell numbers first, recount words, then
    project and deduplicate, so copies differing only in case collapse.
    """
    if profile == "draft":
        df = spell_numbers(lowercase(std.select(*CORPUS_COLUMNS)))
        df = df.withColumns({"pos_word_count": tx.word_count("positive_review"),
                             "neg_word_count": tx.word_count("negative_review")})
        return project_and_dedup(df)
    df = project_and_dedup(std)
    df = blank_negative(spell_numbers(lowercase(df)))
    if profile == "script":
        return df
    if profile != "final":
        raise ValueError(f"unknown cleaning profile: {profile}")
    spared = set(negators)
    df = remove_stop_words(df, [w for w in stop_words if w not in spared])
    return merge_negations(df, negators)
