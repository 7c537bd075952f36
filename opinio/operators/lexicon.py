"""Lexicon sentiment scores as array expressions (no shuffle, no UDF).

Rules: each token (split on white space, ASCII punctuation stripped at both
ends, lowercased) takes its valence from the lexicon. An all-capitals token
in a text that is not all capitals gains 0.733 in magnitude. Each of the
three previous tokens may be a booster (+/-0.293 scaled by 1, 0.95, 0.9 with
distance, in the valence's direction) or a negator (x -0.74). Valences
before the first contrast word count half, after it one and a half. The sum
gets 0.292 per '!' (at most four) and 0.18 per '?' for two or three, 0.96
for more, in its own direction, then s / sqrt(s^2 + 15), rounded to 4 places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opinio.functions.text import ASCII_PUNCT, TOKEN, col_, map_literal
from opinio.operators.small import collect_bounded

# Scoring constants of the rule-based sentiment model.
BOOST = 0.293
CAPS_BOOST = 0.733
NEGATION = -0.74
DISTANCE_FACTORS = [1.0, 0.95, 0.9]
BEFORE_CONTRAST = 0.5
AFTER_CONTRAST = 1.5
EXCLAIM = 0.292
EXCLAIM_MAX = 4
QUESTION = 0.18
QUESTION_MANY = 0.96
NORM_ALPHA = 15.0


class Lexicon:
    """Valences and roles of a lexicon table (term, valence, role)."""

    def __init__(self, rows):
        self.valence = {r["term"]: float(r["valence"]) for r in rows
                        if r["role"] == "word" and r["valence"] is not None}
        self.roles = {r["term"]: r["role"] for r in rows if r["role"] != "word"}

    @classmethod
    def from_table(cls, df: DataFrame) -> "Lexicon":
        return cls(collect_bounded(df.select("term", "valence", "role")))

    def _map(self, d, value_type):
        return map_literal(d, value_type)

    def valence_map(self) -> Column:
        return self._map(self.valence, "double")

    def role_map(self) -> Column:
        return self._map(self.roles, "string")


def look_up(words: dict, lookup: Column, token: Column) -> Column:
    """The token's value in ``lookup``, a map of ``words``. Maps are searched entry by entry, so only known words get there."""
    return F.when(token.isin(list(words)), F.try_element_at(lookup, token))


def _shift(arr: Column, d: int) -> Column:
    """arr shifted right by d (nulls in front), same length."""
    pad = F.array_repeat(F.lit(None).cast("string"), d)
    return F.slice(F.concat(pad, arr), 1, F.size(arr))


def raw_tokens(text) -> Column:
    """White-space separated tokens of a text as written; null text gives none."""
    return F.coalesce(F.regexp_extract_all(col_(text), F.lit(TOKEN), 0), F.array().cast("array<string>"))


def normalized_tokens(tokens) -> Column:
    """Tokens lowercased with ASCII punctuation stripped at both ends: the
    form looked up in the lexicon."""
    return F.transform(col_(tokens), lambda x: F.lower(F.regexp_replace(x, rf"^{ASCII_PUNCT}+|{ASCII_PUNCT}+$", "")))


def coverage(df: DataFrame, text_cols, lexicon: Lexicon) -> DataFrame:
    """Per text column: reviews, reviews with any token, reviews with at
    least one valenced lexicon word, tokens and valenced tokens, with shares.

    All columns are measured in one pass and one global aggregate whose
    partial sums combine map-side; the single result row is then unpivoted
    to one row per column.
    """
    cols = list(text_cols)
    per_row = {}
    for i, c in enumerate(cols):
        toks = normalized_tokens(raw_tokens(c))
        per_row[f"__n{i}"] = F.size(toks)
        per_row[f"__h{i}"] = F.size(F.filter(toks, lambda x: x.isin(list(lexicon.valence))))
    sizes = df.select(*[e.alias(k) for k, e in per_row.items()])
    aggs = [F.count(F.lit(1)).alias("__reviews")]
    for i in range(len(cols)):
        n, h = F.col(f"__n{i}"), F.col(f"__h{i}")
        aggs += [F.count(F.when(n > 0, 1)).alias(f"__rt{i}"), F.count(F.when(h > 0, 1)).alias(f"__rl{i}"),
                 F.coalesce(F.sum(n), F.lit(0)).cast("long").alias(f"__nt{i}"),
                 F.coalesce(F.sum(h), F.lit(0)).cast("long").alias(f"__lt{i}")]
    totals = sizes.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col("__reviews").alias("n_reviews"),
                 F.col(f"__rt{i}").alias("reviews_with_tokens"), F.col(f"__rl{i}").alias("reviews_with_lexicon_word"),
                 F.col(f"__nt{i}").alias("n_tokens"), F.col(f"__lt{i}").alias("lexicon_tokens"))
        for i, c in enumerate(cols)]))
    out = totals.select(rows.alias("r")).select("r.*")
    return out.select(
        "column_name", "n_reviews", "reviews_with_tokens", "reviews_with_lexicon_word",
        F.try_divide(F.col("reviews_with_lexicon_word").cast("double"), F.col("reviews_with_tokens")).alias("review_share"),
        "n_tokens", "lexicon_tokens",
        F.try_divide(F.col("lexicon_tokens").cast("double"), F.col("n_tokens")).alias("token_share"))


def score_columns(df: DataFrame, text_cols: dict, lexicon: Lexicon) -> DataFrame:
    """Add one score column per ``{output: text_column}``.

    Each stage is one projection for all texts, so intermediate arrays stay
    attributes (not re-evaluated per token) and the plan is analysed a few
    times rather than once per column and step.
    """
    vmap, rmap = lexicon.valence_map(), lexicon.role_map()
    outs = list(text_cols)
    t = {out: f"__{out}" for out in outs}
    df = df.withColumns({f"{t[o]}_tok": raw_tokens(text_cols[o]) for o in outs})
    df = df.withColumns({f"{t[o]}_norm": normalized_tokens(f"{t[o]}_tok") for o in outs})
    stage = {}
    for o in outs:
        stage[f"{t[o]}_up"] = F.transform(f"{t[o]}_tok", lambda x: (F.upper(x) == x) & (F.lower(x) != x))
        stage[f"{t[o]}_role"] = F.transform(f"{t[o]}_norm", lambda x: look_up(lexicon.roles, rmap, x))
        stage[f"{t[o]}_val"] = F.transform(f"{t[o]}_norm", lambda x: look_up(lexicon.valence, vmap, x))
    df = df.withColumns(stage)
    stage = {}
    for o in outs:
        up, role = F.col(f"{t[o]}_up"), F.col(f"{t[o]}_role")
        n = F.size(f"{t[o]}_tok")
        zipped = F.arrays_zip(
            F.col(f"{t[o]}_val").alias("v"), up.alias("up"),
            _shift(role, 1).alias("r1"), _shift(role, 2).alias("r2"), _shift(role, 3).alias("r3"),
            F.array_repeat(F.exists(up, lambda x: x) & F.exists(up, lambda x: ~x), n).alias("cap"),
            F.array_repeat(F.array_position(role, "contrast").cast("int"), n).alias("but"),
            F.sequence(F.lit(1), F.greatest(n, F.lit(1))).alias("pos"))
        stage[f"{t[o]}_z"] = F.filter(zipped, lambda z: z["v"].isNotNull())
    df = df.withColumns(stage)
    df = df.withColumns({f"{t[o]}_sum": F.aggregate(
        F.transform(f"{t[o]}_z", _token_valence), F.lit(0.0).cast("double"), lambda acc, x: acc + x)
        for o in outs})
    stage = {}
    for o in outs:
        src, s = col_(text_cols[o]), F.col(f"{t[o]}_sum")
        bangs = F.least(F.regexp_count(src, F.lit("!")), F.lit(EXCLAIM_MAX)) * EXCLAIM
        qs = F.regexp_count(src, F.lit(r"\?"))
        qamp = F.when(qs > 3, F.lit(QUESTION_MANY)).when(qs > 1, qs * QUESTION).otherwise(F.lit(0.0))
        emph = F.coalesce(bangs + qamp, F.lit(0.0))
        s2 = F.when(s > 0, s + emph).when(s < 0, s - emph).otherwise(s)
        stage[o] = F.round(s2 / F.sqrt(s2 * s2 + NORM_ALPHA), 4)
    df = df.withColumns(stage)
    return df.drop(*[c for c in df.columns if any(c.startswith(f"{t[o]}_") for o in outs)])


def _token_valence(z) -> Column:
    v = z["v"]
    v = F.when(z["up"] & z["cap"], F.when(v > 0, v + CAPS_BOOST).otherwise(v - CAPS_BOOST)).otherwise(v)
    for d, factor in enumerate(DISTANCE_FACTORS, start=1):
        role = z[f"r{d}"]
        scalar = (F.when(role == "booster_up", F.lit(BOOST))
                  .when(role == "booster_down", F.lit(-BOOST)).otherwise(F.lit(0.0)))
        scalar = F.when(v < 0, -scalar).otherwise(scalar)
        if d > 1:
            scalar = scalar * factor
        v = v + scalar
        v = F.when(F.coalesce(role == "negator", F.lit(False)), v * NEGATION).otherwise(v)
    but = z["but"]
    return (F.when(but == 0, v)
            .when(z["pos"] < but, v * BEFORE_CONTRAST)
            .when(z["pos"] > but, v * AFTER_CONTRAST)
            .otherwise(v))
