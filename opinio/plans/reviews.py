"""Review feed jobs: standardization, cleaning in three step orders, text
operators on both review texts, profiles, digests and deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opinio.functions import text as tx
from opinio.functions.dates import leading_int, parse_review_date
from opinio.functions.digests import row_fingerprint
from opinio.functions.numbers import spell_numbers_df
from opinio.operators import growth as gr
from opinio.operators import profile as pf
from opinio.operators.cleaning import CORPUS_COLUMNS, TEXTS, clean_reviews
from opinio.operators.dedup import dedup_by_fingerprint, duplicate_count as dup_count
from opinio.operators.turning import turning_points
from opinio.plans import corpus as cp
from opinio.session import new_output_path
from opinio.sources.reviews import MODEL_COLUMNS, REVIEW_COLUMNS, STANDARD_COLUMNS, TEXT_COLUMNS, coerce_count, read_reviews_csv, standardize
from opinio.sources.tables import write_table


def _persist(spark: SparkSession, df: DataFrame, name: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` to a fresh location and continue from what was written."""
    path = write_table(df, new_output_path(spark, name), fmt)
    return spark.read.parquet(path) if fmt == "parquet" else df


def standardize_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Typed, renamed review rows, written to a new Parquet location."""
    return _persist(spark, cp.standardized(spark, root), "standardized_reviews")


def review_profile(df: DataFrame, stage: str, texts=TEXTS) -> DataFrame:
    """Long-form profile (stage, metric, column_name, value) of a review table."""
    nulls = pf.null_counts(df).select(F.lit("nulls").alias("metric"), "column_name",
                                      F.col("nulls").cast("double").alias("value"))
    nonblank = pf.nonblank_counts(df, texts).select(F.lit("nonblank").alias("metric"), "column_name",
                                                    F.col("nonblank").cast("double").alias("value"))
    vocab = pf.vocabulary_size(df, texts).select(F.lit("vocabulary").alias("metric"),
                                                 F.lit("+".join(texts)).alias("column_name"),
                                                 F.col("vocabulary").cast("double").alias("value"))
    lengths = pf.mean_length(df, texts).select(F.lit("mean_length").alias("metric"), "column_name",
                                               F.col("mean_skip_null").alias("value"))
    dups = dup_count(df, MODEL_COLUMNS).select(F.lit("duplicates").alias("metric"),
                                               F.lit("+".join(MODEL_COLUMNS)).alias("column_name"),
                                               F.col("duplicates").cast("double").alias("value"))
    return (nulls.unionByName(nonblank).unionByName(vocab).unionByName(lengths).unionByName(dups)
            .select(F.lit(stage).alias("stage"), "*"))


def clean_reviews_final(spark: SparkSession, root: str) -> DataFrame:
    """The main ETL job: standardized feed -> deduplicated, cleaned corpus.

    Profiles the standardized table, writes the cleaned corpus to a new
    location, and profiles the written corpus again.
    """
    std = standardize_reviews(spark, root)
    stops, negators = cp.stop_lists(spark, root)
    corpus = _persist(spark, clean_reviews(std, "final", stops, negators), "clean_reviews_final")
    profile = review_profile(std, "standardized").unionByName(review_profile(corpus, "cleaned"))
    write_table(profile, new_output_path(spark, "clean_reviews_final_profile"))
    return corpus.select(*CORPUS_COLUMNS)


def import_csv_export(spark: SparkSession, export: str, root: str) -> DataFrame:
    """The cleaned corpus of a raw CSV export, one file or several, written to a new location.

    The same cleaning as in ``clean_reviews_final``, with the word lists under
    ``root``; ``row_no``, a record's place in the export, stands for the review id.
    """
    stops, negators = cp.stop_lists(spark, root)
    corpus = clean_reviews(standardize(read_reviews_csv(spark, export)), "final", stops, negators)
    return _persist(spark, corpus.select(*CORPUS_COLUMNS).withColumnRenamed("review_id", "row_no"), "imported_reviews")


def clean_reviews_script(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicate, lowercase, spell numbers, blank 'no negative'."""
    return _persist(spark, cp.cleaned(spark, root, "script"), "clean_reviews_script").select(*CORPUS_COLUMNS)


def clean_reviews_draft(spark: SparkSession, root: str) -> DataFrame:
    """Lowercase and spell numbers first, recount, then deduplicate."""
    return _persist(spark, cp.cleaned(spark, root, "draft"), "clean_reviews_draft").select(*CORPUS_COLUMNS)


def _texts(spark, root):
    return cp.standardized(spark, root).select("review_id", "positive_review", "negative_review")


def spell_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Ordinals, integers and decimals in both texts rewritten as words."""
    return spell_numbers_df(_texts(spark, root), ["positive_review", "negative_review"])


def split_digits(spark: SparkSession, root: str) -> DataFrame:
    return _texts(spark, root).withColumns({c: tx.split_digits(c) for c in ["positive_review", "negative_review"]})


def normalize_text(spark: SparkSession, root: str) -> DataFrame:
    return _texts(spark, root).withColumns({c: tx.normalize_text(c) for c in ["positive_review", "negative_review"]})


def blank_placeholders(spark: SparkSession, root: str) -> DataFrame:
    return _texts(spark, root).withColumn("negative_review", tx.blank_placeholders("negative_review"))


def remove_stop_words(spark: SparkSession, root: str) -> DataFrame:
    stops, _ = cp.stop_lists(spark, root)
    return _texts(spark, root).withColumns(
        {c: tx.remove_words(F.lower(c), stops) for c in ["positive_review", "negative_review"]})


def merge_negations(spark: SparkSession, root: str) -> DataFrame:
    _, negators = cp.stop_lists(spark, root)
    return _texts(spark, root).withColumns(
        {c: tx.merge_negations(tx.single_spaced(F.lower(c)), negators)
         for c in ["positive_review", "negative_review"]})


def _combined(spark, root):
    raw = cp.raw_reviews(spark, root, ["review_id", "Positive_Review", "Negative_Review"])
    return raw.select("review_id", tx.combine_text("Positive_Review", "Negative_Review").alias("review_text"))


def combine_text(spark: SparkSession, root: str) -> DataFrame:
    """review_text = positive text, one space, negative text."""
    return _combined(spark, root)


def drop_blank(spark: SparkSession, root: str) -> DataFrame:
    return _combined(spark, root).where(tx.is_nonblank("review_text"))


def _tokenized(mode):
    def job(spark: SparkSession, root: str) -> DataFrame:
        return _combined(spark, root).select("review_id", tx.tokenize("review_text", mode).alias("tokens"))
    job.__name__ = f"tokenize_{mode}"
    job.__doc__ = f"Tokens of the combined review text, tokenizer mode '{mode}'."
    return job


tokenize_whitespace = _tokenized("whitespace")
tokenize_alpha = _tokenized("alpha")
tokenize_word_punct = _tokenized("word_punct")
tokenize_word2 = _tokenized("word2")
tokenize_sequence = _tokenized("sequence")


def ngrams(spark: SparkSession, root: str) -> DataFrame:
    """1- to 3-grams of the cleaned combined review text."""
    corpus = cp.cleaned(spark, root, "final").withColumn(
        "__tokens", tx.tokenize_whitespace(tx.combine_text("positive_review", "negative_review")))
    return corpus.select("review_id", tx.ngrams("__tokens", 1, 3).alias("grams"))


def coerce_word_counts(spark: SparkSession, root: str) -> DataFrame:
    raw = cp.raw_reviews(spark, root, ["review_id", "Review_Total_Positive_Word_Counts",
                                       "Review_Total_Negative_Word_Counts"])
    return raw.select("review_id",
                      coerce_count("Review_Total_Positive_Word_Counts").alias("pos_count_supplied"),
                      coerce_count("Review_Total_Negative_Word_Counts").alias("neg_count_supplied"))


def parsed_dates(spark: SparkSession, root: str) -> DataFrame:
    raw = cp.raw_reviews(spark, root, ["review_id", "Review_Date", "days_since_review"])
    return raw.select("review_id", F.col("Review_Date").alias("review_date_text"),
                      parse_review_date("Review_Date").alias("review_date"),
                      leading_int("days_since_review").alias("days_since_review_n"))


def parse_review_dates(spark: SparkSession, root: str) -> DataFrame:
    """Parsed review dates; rows that do not parse go to a quarantine table."""
    parsed = parsed_dates(spark, root)
    bad = parsed.where(F.col("review_date").isNull()).select(
        "review_id", "review_date_text", F.lit("unparseable review date").alias("reason"))
    write_table(bad, new_output_path(spark, "review_dates_quarantine"))
    return parsed.select("review_id", "review_date", F.col("review_date").isNotNull().alias("valid"),
                         "days_since_review_n")


def _fmt(c, dtype: str):
    """Text form of a value for an exported record; null prints as 'nan'."""
    col = F.col(c)
    if dtype == "double":
        # Shortest round-trip form, always with a decimal point (7.0, 7.25).
        s = col.cast("string")
        s = F.when(s.rlike(r"^-?[0-9]+$"), F.concat(s, F.lit(".0"))).otherwise(s)
    elif dtype == "date":
        s = F.date_format(col, "yyyy-MM-dd")
    else:
        s = col.cast("string")
    return F.coalesce(s, F.lit("nan"))


def render(std: DataFrame, numbered: DataFrame | None = None) -> DataFrame:
    """full_review records; expects a ``record_no`` column for the heading."""
    types = dict(std.dtypes)
    fields = [c for c in std.columns if c not in ("record_no", "negative_review", "positive_review")]
    lines = [F.concat(F.lit("Review "), F.col("record_no").cast("string"), F.lit(":"))]
    lines += [F.concat(F.lit(f"{c}: "), _fmt(c, types[c])) for c in fields]
    lines += [F.concat(F.lit(f"{c}: "), _fmt(c, "string")) for c in ("negative_review", "positive_review")]
    return std.select("review_id", F.concat_ws("\n", *lines).alias("full_review"))


def render_records(spark: SparkSession, root: str) -> DataFrame:
    """Each standardized review as a multi-line text record, numbered by id."""
    from opinio.operators.ranking import id_rank
    std = cp.standardized(spark, root)
    numbered = id_rank(std, "review_id", rank_col="record_no")
    return render(numbered)


def preview_records(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first ``n`` records in feed order, also written as a one-column CSV."""
    std = cp.standardized(spark, root).orderBy("review_id").limit(n)
    numbered = std.withColumn("record_no", F.row_number().over(Window.orderBy("review_id")))
    out = render(numbered)
    write_table(out.select("full_review").coalesce(1), new_output_path(spark, "preview_records"), "csv")
    return out


def export_review_records(spark: SparkSession, root: str) -> DataFrame:
    """Every standardized review as a text record in two layouts, each also written to a location of its own.

    ``script`` sets each text apart by a heading and a row of hyphens, ``draft``
    puts it on the line of its name.
    """
    from opinio.operators.ranking import id_rank
    std = cp.standardized(spark, root)
    types = dict(std.dtypes)
    numbered = id_rank(std, "review_id", rank_col="record_no")
    head = [F.concat(F.lit("Review "), F.col("record_no").cast("string"), F.lit(":"))]
    head += [F.concat(F.lit(f"{c}: "), _fmt(c, types[c])) for c in STANDARD_COLUMNS if c not in ("review_id", *TEXTS)]
    script = [F.lit(""), F.lit("--- StringValue Review ---")]
    for c in TEXTS:
        script += [F.lit(f"{c}:"), F.col(c), F.lit("-" * 20)]
    layouts = {"script": script, "draft": [F.lit("---"), *[F.concat(F.lit(f"{c}: "), F.col(c)) for c in TEXTS]]}
    stored = []
    for layout, tail in layouts.items():
        records = numbered.select("review_id", F.lit(layout).alias("layout"), F.concat_ws("\n", *head, *tail).alias("full_review"))
        stored.append(_persist(spark, records, f"review_records_{layout}"))
    return stored[0].unionByName(stored[1])


def vocabulary_growth(spark: SparkSession, root: str) -> DataFrame:
    """Lines and vocabulary of each landing month, and the vocabulary of all months up to it."""
    store = new_output_path(spark, "month_vocabularies")
    gr.add_months(cp.raw_reviews(spark, root), store)
    return gr.growth(spark.read.parquet(store))


def duplicate_count(spark: SparkSession, root: str) -> DataFrame:
    std = cp.standardized(spark, root)
    clean = cp.cleaned(spark, root, "final")
    a = dup_count(std, MODEL_COLUMNS).select(F.lit("standardized").alias("stage"), "*")
    b = dup_count(clean, MODEL_COLUMNS).select(F.lit("cleaned").alias("stage"), "*")
    return a.unionByName(b)


def null_counts(spark: SparkSession, root: str) -> DataFrame:
    return pf.null_counts(cp.raw_reviews(spark, root))


def nonblank_counts(spark: SparkSession, root: str) -> DataFrame:
    std = pf.nonblank_counts(cp.standardized(spark, root), ["positive_review", "negative_review"], "standardized")
    cln = pf.nonblank_counts(cp.cleaned(spark, root, "final"), ["positive_review", "negative_review"], "cleaned")
    return std.unionByName(cln)


def vocabulary_size(spark: SparkSession, root: str) -> DataFrame:
    a = pf.vocabulary_size(cp.standardized(spark, root), TEXTS).select(F.lit("standardized").alias("stage"), "*")
    b = pf.vocabulary_size(cp.cleaned(spark, root, "final"), TEXTS).select(F.lit("cleaned").alias("stage"), "*")
    return a.unionByName(b)


def approx_vocabulary_size(spark: SparkSession, root: str) -> DataFrame:
    return pf.approx_vocabulary_size(cp.cleaned(spark, root, "final"), TEXTS)


def mean_length(spark: SparkSession, root: str) -> DataFrame:
    return pf.mean_length(cp.raw_reviews(spark, root, TEXT_COLUMNS), TEXT_COLUMNS)


def word_count_histogram(spark: SparkSession, root: str) -> DataFrame:
    return pf.histogram(cp.standardized(spark, root), ["pos_word_count", "neg_word_count"], 20)


def word_count_density(spark: SparkSession, root: str) -> DataFrame:
    return pf.density_curve(cp.standardized(spark, root), ["pos_word_count", "neg_word_count"], 200)


def row_fingerprint_job(spark: SparkSession, root: str) -> DataFrame:
    raw = cp.raw_reviews(spark, root)
    return raw.select("review_id", row_fingerprint(REVIEW_COLUMNS).alias("fingerprint"))


def dedup_keep_first(spark: SparkSession, root: str) -> DataFrame:
    """First line of each distinct raw review, with the number of copies dropped."""
    raw = cp.raw_reviews(spark, root)
    return dedup_by_fingerprint(raw, REVIEW_COLUMNS, "review_id", ["source_file"])


def hotel_turning_points(spark: SparkSession, root: str) -> DataFrame:
    """Per hotel, the day from which its guests' scores changed most, with the mean score before and after.

    Copies of a review count once; reviews without hotel, date or finite score don't count.
    """
    kept = dedup_by_fingerprint(cp.raw_reviews(spark, root), REVIEW_COLUMNS, "review_id", ["Hotel_Name", "Review_Date", "Reviewer_Score"])
    scores = kept.select(F.lower(tx.trim_unicode("Hotel_Name")).alias("hotel"), parse_review_date("Review_Date").alias("day"),
                         F.col("Reviewer_Score").alias("score")).dropna()
    return turning_points(scores.where(F.abs("score") != float("inf")), "hotel", "day", "score")


def feed_lateness(spark: SparkSession, root: str) -> DataFrame:
    """Per arrival month: lines, late lines, unparseable dates, re-deliveries."""
    raw = cp.raw_reviews(spark, root)
    firsts = dedup_by_fingerprint(raw, REVIEW_COLUMNS, "review_id").select("review_id", F.lit(True).alias("__first"))
    d = parse_review_date("Review_Date")
    late = d.isNotNull() & (
        F.unix_timestamp(F.col("arrived_at").cast("timestamp")) - F.unix_timestamp(d.cast("timestamp"))
        > 30 * 86400)
    rows = (raw.select("review_id", "arrived_at", "Review_Date")
            .join(firsts, "review_id", "left"))
    return rows.groupBy(F.trunc(F.col("arrived_at").cast("date"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(late).alias("late"),
        F.count_if(d.isNull()).alias("bad_date"),
        F.count_if(F.col("__first").isNull()).alias("redelivered"))


def nationality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Reviewer score profile per trimmed nationality, over distinct reviews."""
    raw = cp.raw_reviews(spark, root)
    firsts = dedup_by_fingerprint(raw, REVIEW_COLUMNS, "review_id", ["Reviewer_Nationality", "Reviewer_Score"])
    nat = tx.trim_unicode("Reviewer_Nationality")
    df = firsts.select(F.when(nat.isNull() | (nat == ""), F.lit("unknown")).otherwise(nat).alias("nationality"),
                       F.col("Reviewer_Score").alias("score"))
    stats = df.groupBy("nationality").agg(F.count(F.lit(1)).alias("reviews"),
                                          F.count("score").alias("scored"), F.avg("score").alias("mean_score"))
    med = pf.exact_median(pf.value_counts(df, "score", ["nationality"]), ["nationality"])
    return stats.join(med, "nationality", "left").select(
        "nationality", "reviews", "scored", "mean_score", F.col("median").alias("median_score"))


# --- reference SQL (DuckDB, tables as views under their names) --------------

# White space as Python's str.split() sees it, in RE2 syntax.
_WS = r"[\s\x{0B}\x{1c}-\x{1f}\x{85}\p{Z}]"
_TOKEN = r"[^\s\x{0B}\x{1c}-\x{1f}\x{85}\p{Z}]+"


def _trim_sql(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _count_sql(x: str) -> str:
    t = _trim_sql(f"replace({x}, ',', '')")
    return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS BIGINT) END"


def _date_sql(x: str) -> str:
    return (f"CASE WHEN regexp_full_match({x}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            f"THEN CAST(try_strptime({x}, '%m/%d/%Y') AS DATE) "
            f"WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({x}, '%Y-%m-%d') AS DATE) END")


def _null_counts_sql() -> str:
    from pyspark.sql import types as T
    from opinio.sources.reviews import RAW_SCHEMA
    aggs, rows = [], []
    for f in RAW_SCHEMA.fields:
        c = f'"{f.name}"'
        empty = f"{c} IS NULL OR {c} = ''" if isinstance(f.dataType, T.StringType) else f"{c} IS NULL"
        aggs.append(f'count(*) FILTER (WHERE {c} IS NULL) AS "n_{f.name}", '
                    f'count(*) FILTER (WHERE {empty}) AS "e_{f.name}"')
        rows.append(f"SELECT '{f.name}' AS column_name, \"n_{f.name}\" AS nulls, \"e_{f.name}\" AS nulls_or_empty FROM c")
    return (f"WITH c AS (SELECT {', '.join(aggs)} FROM hotel_reviews), u AS ({' UNION ALL '.join(rows)}) "
            "SELECT column_name, nulls, nulls_or_empty, "
            "CAST(row_number() OVER (ORDER BY nulls DESC, column_name) AS INTEGER) AS rank FROM u")


NULL_COUNTS_SQL = _null_counts_sql()

MEAN_LENGTH_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, avg(length({c})) AS mean_skip_null, "
    f"coalesce(avg(coalesce(length({c}), 0)), 0.0) AS mean_null_zero FROM hotel_reviews"
    for c in ("Positive_Review", "Negative_Review"))

COERCE_WORD_COUNTS_SQL = (
    f"SELECT review_id, {_count_sql('Review_Total_Positive_Word_Counts')} AS pos_count_supplied, "
    f"{_count_sql('Review_Total_Negative_Word_Counts')} AS neg_count_supplied FROM hotel_reviews")

COMBINE_TEXT_SQL = ("SELECT review_id, coalesce(Positive_Review, '') || ' ' || coalesce(Negative_Review, '') "
                    "AS review_text FROM hotel_reviews")

DROP_BLANK_SQL = f"SELECT * FROM ({COMBINE_TEXT_SQL}) WHERE regexp_matches(review_text, '[^{_WS[1:-1]}]')"

TOKENIZE_WHITESPACE_SQL = (f"SELECT review_id, regexp_extract_all(review_text, '{_TOKEN}') AS tokens "
                           f"FROM ({COMBINE_TEXT_SQL})")

TOKENIZE_WORD2_SQL = (r"SELECT review_id, regexp_extract_all(lower(review_text), '[\p{L}\p{N}_]{2,}') AS tokens "
                      f"FROM ({COMBINE_TEXT_SQL})")

_PUNCT = r"[!-/:-@\[-`{-~]"

NORMALIZE_TEXT_SQL = (
    f"SELECT review_id, regexp_replace(lower(coalesce(Positive_Review, '')), '{_PUNCT}', '', 'g') AS positive_review, "
    f"regexp_replace(lower(coalesce(Negative_Review, '')), '{_PUNCT}', '', 'g') AS negative_review FROM hotel_reviews")


def _split_digits_sql(x: str) -> str:
    once = f"regexp_replace({x}, '([0-9])([A-Za-z])', '\\1 \\2', 'g')"
    return f"regexp_replace({once}, '([A-Za-z])([0-9])', '\\1 \\2', 'g')"


_POS = "coalesce(Positive_Review, '')"
_NEG = "coalesce(Negative_Review, '')"
SPLIT_DIGITS_SQL = (f"SELECT review_id, {_split_digits_sql(_POS)} AS positive_review, "
                    f"{_split_digits_sql(_NEG)} AS negative_review FROM hotel_reviews")

BLANK_PLACEHOLDERS_SQL = (
    "SELECT review_id, coalesce(Positive_Review, '') AS positive_review, "
    f"CASE WHEN lower({_trim_sql('Negative_Review')}) IN ('no negative', 'nan') THEN '' "
    "ELSE coalesce(Negative_Review, '') END AS negative_review FROM hotel_reviews")


def _kept_tokens_sql(x: str) -> str:
    return (f"array_to_string(list_filter(regexp_extract_all(lower(coalesce({x}, '')), '{_TOKEN}'), "
            "lambda t: NOT list_contains(sw.words, t)), ' ')")


REMOVE_STOP_WORDS_SQL = (
    "WITH sw AS (SELECT list(word) AS words FROM stop_words WHERE NOT negator) "
    f"SELECT review_id, {_kept_tokens_sql('Positive_Review')} AS positive_review, "
    f"{_kept_tokens_sql('Negative_Review')} AS negative_review FROM hotel_reviews, sw")


def _merged_sql(x: str) -> str:
    spaced = f"array_to_string(regexp_extract_all(lower(coalesce({x}, '')), '{_TOKEN}'), ' ')"
    return f"regexp_replace({spaced}, '(^| )(' || ng.alt || ')( )([^ ]+)', '\\1\\2_\\4', 'g')"


MERGE_NEGATIONS_SQL = (
    "WITH ng AS (SELECT string_agg(word, '|' ORDER BY length(word) DESC, word) AS alt FROM stop_words WHERE negator) "
    f"SELECT review_id, {_merged_sql('Positive_Review')} AS positive_review, "
    f"{_merged_sql('Negative_Review')} AS negative_review FROM hotel_reviews, ng")

_REVIEW_KEY = ", ".join(['"Hotel_Address"', '"Additional_Number_of_Scoring"', '"Review_Date"', '"Average_Score"',
                         '"Hotel_Name"', '"Reviewer_Nationality"', '"Negative_Review"',
                         '"Review_Total_Negative_Word_Counts"', '"Total_Number_of_Reviews"', '"Positive_Review"',
                         '"Review_Total_Positive_Word_Counts"', '"Total_Number_of_Reviews_Reviewer_Has_Given"',
                         '"Reviewer_Score"', '"Tags"', '"days_since_review"', '"lat"', '"lng"'])

DEDUP_KEEP_FIRST_SQL = ("SELECT min(review_id) AS review_id, arg_min(source_file, review_id) AS source_file, "
                        f"count(*) - 1 AS copies FROM hotel_reviews GROUP BY {_REVIEW_KEY}")

NATIONALITY_SCORES_SQL = (
    f"WITH firsts AS (SELECT arg_min(Reviewer_Nationality, review_id) AS nat, arg_min(Reviewer_Score, review_id) AS score "
    f"FROM hotel_reviews GROUP BY {_REVIEW_KEY}), "
    f"t AS (SELECT CASE WHEN {_trim_sql('nat')} IS NULL OR {_trim_sql('nat')} = '' THEN 'unknown' "
    f"ELSE {_trim_sql('nat')} END AS nationality, score FROM firsts) "
    "SELECT nationality, count(*) AS reviews, count(score) AS scored, avg(score) AS mean_score, "
    "median(score) AS median_score FROM t GROUP BY nationality")

PARSE_REVIEW_DATES_SQL = (
    f"SELECT review_id, {_date_sql('Review_Date')} AS review_date, {_date_sql('Review_Date')} IS NOT NULL AS valid, "
    f"TRY_CAST(NULLIF(regexp_extract({_trim_sql('days_since_review')}, '^([0-9]+)', 1), '') AS INTEGER) "
    "AS days_since_review_n FROM hotel_reviews")

FEED_LATENESS_SQL = (
    f"WITH firsts AS (SELECT min(review_id) AS review_id FROM hotel_reviews GROUP BY {_REVIEW_KEY}), "
    f"r AS (SELECT h.review_id, h.arrived_at, {_date_sql('h.Review_Date')} AS d, f.review_id IS NULL AS redelivered "
    "FROM hotel_reviews h LEFT JOIN firsts f ON h.review_id = f.review_id) "
    "SELECT CAST(date_trunc('month', arrived_at) AS DATE) AS month, count(*) AS lines, "
    "count(*) FILTER (WHERE d IS NOT NULL AND epoch(arrived_at) - epoch(CAST(d AS TIMESTAMP)) > 30 * 86400) AS late, "
    "count(*) FILTER (WHERE d IS NULL) AS bad_date, count(*) FILTER (WHERE redelivered) AS redelivered "
    "FROM r GROUP BY 1")


def _words_sql(x: str) -> str:
    return f"CAST(len(regexp_extract_all(coalesce({x}, ''), '{_TOKEN}')) AS BIGINT)"


STANDARDIZE_REVIEWS_SQL = (
    "SELECT review_id, Hotel_Address AS address, Additional_Number_of_Scoring AS scoring_extra, "
    f"{_date_sql('Review_Date')} AS review_date, Average_Score AS avg_score, Hotel_Name AS hotel_name, "
    f"Reviewer_Nationality AS reviewer_nationality, {_words_sql('Negative_Review')} AS neg_word_count, "
    f"Total_Number_of_Reviews AS total_reviews, {_words_sql('Positive_Review')} AS pos_word_count, "
    "Total_Number_of_Reviews_Reviewer_Has_Given AS total_reviews_by_reviewer, Reviewer_Score AS reviewer_score, "
    "Tags AS tags, days_since_review, lat AS latitude, lng AS longitude, "
    "coalesce(Negative_Review, '') AS negative_review, coalesce(Positive_Review, '') AS positive_review "
    "FROM hotel_reviews")
