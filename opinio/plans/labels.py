"""Labelling, sampling and splitting jobs over the cleaned review corpus and
the image table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opinio.functions import text as tx
from opinio.operators import evaluation as ev
from opinio.operators import profile as pf
from opinio.operators import sampling as sp
from opinio.operators.dedup import dedup_keep_first
from opinio.operators.lexicon import score_columns
from opinio.plans import corpus as cp
from opinio.plans.reviews import coerce_word_counts
from opinio.session import cut_lineage
from opinio.sources.reviews import MODEL_COLUMNS
from opinio.sources.tables import read_table

SEED = 42
RULES = ["two_field", "combined", "by_length"]
THRESHOLDS = [-0.5, -0.25, -0.1, 0.0, 0.05, 0.1, 0.25, 0.5]


def lexicon_score(spark: SparkSession, root: str) -> DataFrame:
    """Lexicon scores of both cleaned texts."""
    corpus = cp.cleaned(spark, root, "final")
    scored = score_columns(corpus, {"pos_score": "positive_review", "neg_score": "negative_review"},
                           cp.lexicon(spark, root))
    return scored.select("review_id", "pos_score", "neg_score")


def label_two_field(spark: SparkSession, root: str) -> DataFrame:
    """The main sentiment label on the cleaned corpus."""
    return cp.labelled(spark, root)


def label_combined(spark: SparkSession, root: str) -> DataFrame:
    corpus = cp.cleaned(spark, root, "final").withColumn(
        "__text", tx.combine_text("positive_review", "negative_review"))
    scored = score_columns(corpus, {"score": "__text"}, cp.lexicon(spark, root))
    label = F.when(F.col("score") >= 0, 1).otherwise(0).cast("int")
    return scored.select("review_id", "score", label.alias("label"),
                         F.when(tx.is_nonblank("__text"), label).cast("int").alias("label_blank_null"))


def compare_labelling_rules(spark: SparkSession, root: str) -> DataFrame:
    """How well each labelling rule agrees with the scores that guests gave.

    One row for each rule: the reviews with a score, the share labelled
    positive, the mean score on either side, and how often a review labelled
    positive has a higher score than one labelled negative (``auc``).
    """
    corpus = cp.cleaned(spark, root, "final").where("reviewer_score is not null and not isnan(reviewer_score)")
    corpus = corpus.withColumn("__text", tx.combine_text("positive_review", "negative_review"))
    scored = score_columns(corpus, {"pos": "positive_review", "neg": "negative_review", "both": "__text"}, cp.lexicon(spark, root))
    by_length = label_by_length(spark, root).withColumnRenamed("label", "by_length")
    return rule_agreement(scored.join(by_length, "review_id").select("reviewer_score", (F.col("pos") + F.col("neg") >= cp.LABEL_THRESHOLD).cast("int").alias("two_field"),
                                                                     (F.col("both") >= 0).cast("int").alias("combined"), "by_length"), RULES)


def rule_agreement(labels: DataFrame, rules) -> DataFrame:
    """One row for each column of ``rules``, which hold 0 or 1, compared with reviewer_score."""
    labels = cut_lineage(labels)
    long = labels.select("reviewer_score", F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).alias("label")) for r in rules])).alias("r")).select("reviewer_score", "r.*")
    mean = lambda label: F.avg(F.when(F.col("label") == label, F.col("reviewer_score")))
    summary = long.groupBy("rule").agg(F.count("*").alias("reviews"), F.avg("label").alias("positive_share"),
                                       mean(1).alias("mean_score_positive"), mean(0).alias("mean_score_negative"))
    names = labels.sparkSession.createDataFrame([(r,) for r in rules], "rule string")
    return (names.join(summary, "rule", "left").join(ev.auc(long, "label", "reviewer_score", ["rule"]), "rule", "left")
            .withColumn("reviews", F.coalesce("reviews", F.lit(0).cast("long"))))


def lexicon_coverage(spark: SparkSession, root: str) -> DataFrame:
    """How much of the cleaned corpus the sentiment lexicon can see: per
    review text, the share of non-empty reviews with at least one valenced
    lexicon word and the share of tokens that are such words. Reviews with
    no lexicon word score 0 and fall to the label's default side, so low
    coverage means labels decided by the threshold rather than the text."""
    from opinio.operators.lexicon import coverage
    corpus = cp.cleaned(spark, root, "final")
    return coverage(corpus, ["positive_review", "negative_review"], cp.lexicon(spark, root))


def _length_label(df: DataFrame) -> DataFrame:
    lab = F.when(F.col("pos_count_supplied") >= F.col("neg_count_supplied"), 1).otherwise(0)
    return df.withColumn("label", F.coalesce(lab, F.lit(0)).cast("int"))


def label_by_length(spark: SparkSession, root: str) -> DataFrame:
    return _length_label(coerce_word_counts(spark, root)).select("review_id", "label")


def one_vs_rest(df: DataFrame, col: str = "class_id", positive: int = 0) -> F.Column:
    return F.when(F.col(col).isNull(), F.lit(None)).when(F.col(col) == positive, 1).otherwise(0).cast("int")


def label_one_vs_rest(spark: SparkSession, root: str) -> DataFrame:
    img = read_table(spark, root, "image_samples", ["image_id", "split", "class_id"])
    return img.select("image_id", "split", one_vs_rest(img).alias("label"))


def label_threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Class balance of the two-field label at each candidate threshold, in one pass."""
    scores = lexicon_score(spark, root).withColumn("__t", F.col("pos_score") + F.col("neg_score"))
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.count_if(F.col("__t") >= th).alias(f"p{i}") for i, th in enumerate(THRESHOLDS)]
    wide = scores.agg(*aggs)
    structs = [F.struct(F.lit(th).cast("double").alias("threshold"), F.col(f"p{i}").alias("positive"))
               for i, th in enumerate(THRESHOLDS)]
    out = wide.select("rows", F.explode(F.array(*structs)).alias("r")).select("rows", "r.*")
    return out.select("threshold", "positive", (F.col("rows") - F.col("positive")).alias("negative"),
                      F.try_divide(F.col("positive").cast("double"), F.col("rows").cast("double"))
                      .alias("positive_share"))


def class_distribution(spark: SparkSession, root: str) -> DataFrame:
    reviews = pf.class_distribution(cp.labelled(spark, root), "label", "reviews")
    images = pf.class_distribution(read_table(spark, root, "image_samples", ["class_id"]), "class_id", "images")
    return reviews.unionByName(images)


def hotel_sentiment_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per hotel (trimmed, lowercased name): volume, mean score, positive share,
    first and last review date, over the deduplicated corpus."""
    std = cp.standardized(spark, root)
    stops, negators = cp.stop_lists(spark, root)
    # The kept row of each duplicate group brings its hotel and date along,
    # so no join back to the feed is needed.
    kept = dedup_keep_first(std, MODEL_COLUMNS, "review_id", ["hotel_name", "review_date"])
    corpus = clean_reviews_from_kept(kept, stops, negators)
    labelled = cp.label_two_field(corpus, cp.lexicon(spark, root))
    hotel = F.lower(tx.trim_unicode("hotel_name"))
    return labelled.groupBy(hotel.alias("hotel")).agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("reviewer_score").alias("mean_reviewer_score"),
        F.avg("label").alias("positive_share"), F.min("review_date").alias("first_review"),
        F.max("review_date").alias("last_review"))


def hotel_complaint_terms(spark: SparkSession, root: str) -> DataFrame:
    """For each hotel the words that its complaints use most out of proportion to complaints elsewhere."""
    kept = dedup_keep_first(cp.standardized(spark, root), MODEL_COLUMNS, "review_id", ["hotel_name"])
    corpus = clean_reviews_from_kept(kept, *cp.stop_lists(spark, root))
    tokens = F.transform(tx.tokenize_whitespace("negative_review"), lambda t: F.regexp_replace(t, r"^\p{Punct}+|\p{Punct}+$", ""))
    terms = F.array_distinct(F.filter(tokens, lambda t: t != ""))
    return distinctive_terms(corpus.select(F.lower(tx.trim_unicode("hotel_name")).alias("hotel"), terms.alias("terms")), "hotel")


def distinctive_terms(docs: DataFrame, group: str, least: int = 3, top: int = 10) -> DataFrame:
    """The ``top`` terms of each ``group`` by how much more often its documents use them than all others do.

    ``docs`` has the group and ``terms``, the distinct terms of a document; those
    without terms and those without a group don't count. ``lift`` compares the
    shares of documents with the term, each with one document added for and
    one against. Terms in fewer than ``least`` documents of the group, or no more
    frequent there than elsewhere, are left out. Ties go by mentions, then by term.
    """
    docs = cut_lineage(docs.where(F.col(group).isNotNull() & (F.size("terms") > 0)))
    sizes = docs.groupBy(group).agg(F.count("*").alias("n"))
    total = sizes.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    # Counts are taken for each group and term first, so a large group is small before it is joined.
    own = docs.select(group, F.explode("terms").alias("term")).groupBy(group, "term").agg(F.count("*").alias("mentions"))
    everywhere = own.groupBy("term").agg(F.sum("mentions").alias("all_mentions"))
    counted = own.where(F.col("mentions") >= least).join(everywhere, "term").join(sizes, group)
    inside = (F.col("mentions") + 1) / (F.col("n") + 2)
    outside = (F.col("all_mentions") - F.col("mentions") + 1) / (F.lit(total) - F.col("n") + 2)
    lifted = counted.withColumn("lift", F.round(inside / outside, 6)).where("lift > 1")
    order = Window.partitionBy(group).orderBy(F.desc("lift"), F.desc("mentions"), "term")
    return lifted.withColumn("position", F.row_number().over(order)).where(F.col("position") <= top).select(group, "position", "term", "mentions", "lift")


def clean_reviews_from_kept(kept: DataFrame, stops, negators) -> DataFrame:
    """Cleaning steps of the final profile on already-deduplicated rows."""
    from opinio.operators import cleaning as cl
    df = cl.blank_negative(cl.spell_numbers(cl.lowercase(kept)))
    df = cl.remove_stop_words(df, [w for w in stops if w not in set(negators)])
    return cl.merge_negations(df, negators)


def word_count_summary(spark: SparkSession, root: str) -> DataFrame:
    return pf.numeric_summary(cp.labelled(spark, root), ["pos_word_count", "neg_word_count"], by="label",
                              labels=[0, 1])


def sample_n(spark: SparkSession, root: str, n: int = 5000) -> DataFrame:
    ids = cp.raw_reviews(spark, root, ["review_id"])
    return sp.sample_n(ids, "review_id", n, SEED).select("review_id", F.col("rank").cast("int"))


def sample_fraction(spark: SparkSession, root: str, fraction: float = 0.1) -> DataFrame:
    ids = cp.raw_reviews(spark, root, ["review_id"])
    return sp.sample_fraction(ids, "review_id", fraction, SEED).select("review_id")


def random_split(spark: SparkSession, root: str) -> DataFrame:
    ids = cp.labelled(spark, root).select("review_id")
    return sp.random_split(ids, "review_id", 0.2, SEED).select("review_id", "split")


def split_corpus(spark: SparkSession, root: str, raw: DataFrame | None = None) -> DataFrame:
    """The labelled corpus with its stratified 80/20 ``split``.

    The labelled corpus is checkpointed first: the split counts classes and
    ranks rows, and later stages read it several times.
    """
    corpus = cut_lineage(cp.labelled(spark, root, raw=raw))
    return sp.stratified_split(corpus, "review_id", "label", 0.2, SEED)


def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    return split_corpus(spark, root).select("review_id", "label", "split")


def validation_holdout(spark: SparkSession, root: str) -> DataFrame:
    train = split_corpus(spark, root).where(F.col("split") == "train").select("review_id")
    return sp.validation_holdout(train, "review_id", 0.2).select("review_id", "role")


def stratified_folds(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    train = split_corpus(spark, root).where(F.col("split") == "train").select("review_id", "label")
    return sp.stratified_folds(train, "review_id", "label", k, SEED).select("review_id", "label", "fold")


def class_weights(spark: SparkSession, root: str) -> DataFrame:
    train = split_corpus(spark, root).where(F.col("split") == "train").select("label")
    img = read_table(spark, root, "image_samples", ["split", "class_id"]).where(F.col("split") == "train")
    images = img.select(one_vs_rest(img).alias("label"))
    a = sp.class_weights(train, "label").select(F.lit("reviews").alias("dataset"), "*")
    b = sp.class_weights(images, "label").select(F.lit("images").alias("dataset"), "*")
    return a.unionByName(b).select("dataset", F.col("label").cast("int"), F.col("n").cast("long"),
                                   "balanced", "pos_weight")


def assign_batches(spark: SparkSession, root: str, size: int = 64, epochs=(1, 2, 3)) -> DataFrame:
    train = read_table(spark, root, "image_samples", ["image_id", "split"]).where(F.col("split") == "train")
    src = sp.assign_batches(train, "image_id", size, epochs, shuffle=False)
    shf = sp.assign_batches(train, "image_id", size, epochs, shuffle=True, seed=SEED)
    return src.unionByName(shf)


def label_balance(spark: SparkSession, root: str) -> DataFrame:
    """After cleaning and deduplication: reviews per lexicon label, their
    share, and the mean supplied-text word counts of each kind."""
    labelled = cp.labelled(spark, root)
    counts = labelled.groupBy("label").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.avg("pos_word_count").alias("mean_pos_words"), F.avg("neg_word_count").alias("mean_neg_words"))
    # One row per label: the totals window is bounded.
    return counts.select(F.col("label").alias("sentiment"), "n_reviews",
                         (F.col("n_reviews") / F.sum("n_reviews").over(Window.partitionBy())).alias("share"),
                         "mean_pos_words", "mean_neg_words")


# --- reference SQL (DuckDB, tables as views under their names) --------------

def _length_label_sql() -> str:
    from opinio.plans.reviews import COERCE_WORD_COUNTS_SQL
    return ("SELECT review_id, CAST(CASE WHEN pos_count_supplied >= neg_count_supplied THEN 1 ELSE 0 END AS INTEGER) "
            f"AS label FROM ({COERCE_WORD_COUNTS_SQL})")


LABEL_BY_LENGTH_SQL = _length_label_sql()

LABEL_ONE_VS_REST_SQL = ("SELECT image_id, split, CAST(CASE WHEN class_id IS NULL THEN NULL WHEN class_id = 0 "
                         "THEN 1 ELSE 0 END AS INTEGER) AS label FROM image_samples")

SAMPLE_N_SQL = ("SELECT review_id, CAST(row_number() OVER (ORDER BY md5('42:' || review_id), review_id) AS INTEGER) "
                "AS rank FROM hotel_reviews QUALIFY rank <= 5000")

SAMPLE_FRACTION_SQL = ("WITH n AS (SELECT round_even(0.1 * count(*), 0) AS k FROM hotel_reviews) "
                       "SELECT review_id FROM hotel_reviews, n "
                       "QUALIFY row_number() OVER (ORDER BY md5('42:' || review_id), review_id) <= n.k")

ASSIGN_BATCHES_SQL = (
    "WITH t AS (SELECT image_id FROM image_samples WHERE split = 'train'), e AS (SELECT unnest([1, 2, 3]) AS epoch) "
    "SELECT 'source' AS mode, CAST(epoch AS INTEGER) AS epoch, image_id, "
    "CAST((row_number() OVER (PARTITION BY epoch ORDER BY image_id) - 1) // 64 AS INTEGER) AS batch FROM t, e "
    "UNION ALL SELECT 'shuffle', CAST(epoch AS INTEGER), image_id, "
    "CAST((row_number() OVER (PARTITION BY epoch ORDER BY md5('42:' || epoch || ':' || image_id), image_id) - 1) // 64 "
    "AS INTEGER) FROM t, e")
