"""Each job against its reference SQL on the same tables (DuckDB)."""

import pytest

from opinio.plans import images, labels, reviews, training
from tests.conftest import data_dir
from tests.helpers import assert_same, duck

CASES = {
    "standardize_reviews": (reviews.standardize_reviews, reviews.STANDARDIZE_REVIEWS_SQL),
    "null_counts": (reviews.null_counts, reviews.NULL_COUNTS_SQL),
    "mean_length": (reviews.mean_length, reviews.MEAN_LENGTH_SQL),
    "coerce_word_counts": (reviews.coerce_word_counts, reviews.COERCE_WORD_COUNTS_SQL),
    "combine_text": (reviews.combine_text, reviews.COMBINE_TEXT_SQL),
    "drop_blank": (reviews.drop_blank, reviews.DROP_BLANK_SQL),
    "tokenize_whitespace": (reviews.tokenize_whitespace, reviews.TOKENIZE_WHITESPACE_SQL),
    "tokenize_word2": (reviews.tokenize_word2, reviews.TOKENIZE_WORD2_SQL),
    "normalize_text": (reviews.normalize_text, reviews.NORMALIZE_TEXT_SQL),
    "split_digits": (reviews.split_digits, reviews.SPLIT_DIGITS_SQL),
    "blank_placeholders": (reviews.blank_placeholders, reviews.BLANK_PLACEHOLDERS_SQL),
    "remove_stop_words": (reviews.remove_stop_words, reviews.REMOVE_STOP_WORDS_SQL),
    "merge_negations": (reviews.merge_negations, reviews.MERGE_NEGATIONS_SQL),
    "dedup_keep_first": (reviews.dedup_keep_first, reviews.DEDUP_KEEP_FIRST_SQL),
    "nationality_scores": (reviews.nationality_scores, reviews.NATIONALITY_SCORES_SQL),
    "parse_review_dates": (reviews.parse_review_dates, reviews.PARSE_REVIEW_DATES_SQL),
    "feed_lateness": (reviews.feed_lateness, reviews.FEED_LATENESS_SQL),
    "label_by_length": (labels.label_by_length, labels.LABEL_BY_LENGTH_SQL),
    "label_one_vs_rest": (labels.label_one_vs_rest, labels.LABEL_ONE_VS_REST_SQL),
    "sample_n": (labels.sample_n, labels.SAMPLE_N_SQL),
    "sample_fraction": (labels.sample_fraction, labels.SAMPLE_FRACTION_SQL),
    "assign_batches": (labels.assign_batches, labels.ASSIGN_BATCHES_SQL),
    "examples_per_class": (images.examples_per_class, images.EXAMPLES_PER_CLASS_SQL),
    "decide": (training.decide, training.DECIDE_SQL),
    "confusion_matrix": (training.confusion_matrix, training.CONFUSION_MATRIX_SQL),
    "confusion_rates": (training.confusion_rates, training.CONFUSION_RATES_SQL),
    "classification_scores": (training.classification_scores, training.CLASSIFICATION_SCORES_SQL),
    "log_loss": (training.log_loss, training.LOG_LOSS_SQL),
    "choose_cutoffs": (training.choose_cutoffs, training.CHOOSE_CUTOFFS_SQL),
    "image_learning_history": (training.image_learning_history, training.IMAGE_LEARNING_HISTORY_SQL),
    "epoch_metrics_from_log": (training.epoch_metrics_from_log, training.EPOCH_METRICS_FROM_LOG_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, scale):
    root = data_dir(scale)
    job, sql = CASES[name]
    assert_same(job(spark, root), duck(root), sql)
