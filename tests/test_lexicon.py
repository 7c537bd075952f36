"""Lexicon scores on a small lexicon of our own."""

import pytest

from opinio.operators.lexicon import Lexicon, score_columns

ROWS = [
    {"term": "great", "valence": 3.0, "role": "word"}, {"term": "good", "valence": 2.0, "role": "word"},
    {"term": "clean", "valence": 2.0, "role": "word"}, {"term": "noisy", "valence": -1.0, "role": "word"},
    {"term": "bad", "valence": -2.0, "role": "word"}, {"term": "terrible", "valence": -3.0, "role": "word"},
    {"term": "very", "valence": None, "role": "booster_up"},
    {"term": "slightly", "valence": None, "role": "booster_down"},
    {"term": "not", "valence": None, "role": "negator"}, {"term": "but", "valence": None, "role": "contrast"},
]


@pytest.mark.parametrize("text,score", [
    ("good", 0.4588), ("very good", 0.5095), ("not good", -0.3570), ("good but noisy", -0.1280),
    ("not_good", 0.0), ("", 0.0), ("   ", 0.0), ("room", 0.0), ("good!", 0.5093), ("Good.", 0.4588),
    ("slightly bad", -0.4033),
])
def test_scores(spark, text, score):
    df = spark.createDataFrame([(1, text)], "id long, t string")
    out = score_columns(df, {"s": "t"}, Lexicon(ROWS)).first()["s"]
    assert out == pytest.approx(score, abs=1e-4)


def test_null_text_scores_zero(spark):
    df = spark.createDataFrame([(1, None)], "id long, t string")
    assert score_columns(df, {"s": "t"}, Lexicon(ROWS)).first()["s"] == 0.0


def _brute_coverage(texts, valence):
    import re
    import string
    reviews = with_tokens = with_word = tokens = hits = 0
    for t in texts:
        reviews += 1
        toks = [w.strip(string.punctuation).lower() for w in re.findall(r"[^\s\x1c-\x1f]+", t or "")]
        n = len(toks)
        h = sum(1 for w in toks if w in valence)
        with_tokens += n > 0
        with_word += h > 0
        tokens += n
        hits += h
    return reviews, with_tokens, with_word, tokens, hits


def test_coverage_matches_brute_force(spark):
    from opinio.operators.lexicon import coverage
    # Made-up texts, with null, empty, blank, punctuation-only and capitals.
    texts = ["Great room, GOOD view!", "the room", None, "", "   ", "...", "not bad but noisy",
             "very very", "clean\tclean\nclean", "terrible!!! terrible?"]
    other = ["good", None, "", "room", "bad", "x", "y", "z", "good good", "meh"]
    df = spark.createDataFrame(list(zip(texts, other)), "a string, b string")
    lex = Lexicon(ROWS)
    got = {r["column_name"]: r for r in coverage(df, ["a", "b"], lex).collect()}
    for col, values in (("a", texts), ("b", other)):
        reviews, with_tokens, with_word, tokens, hits = _brute_coverage(values, lex.valence)
        r = got[col]
        assert (r["n_reviews"], r["reviews_with_tokens"], r["reviews_with_lexicon_word"],
                r["n_tokens"], r["lexicon_tokens"]) == (reviews, with_tokens, with_word, tokens, hits)
        assert r["review_share"] == pytest.approx(with_word / with_tokens)
        assert r["token_share"] == pytest.approx(hits / tokens)


def test_lexicon_coverage_job_on_odd_tables(spark):
    from opinio.plans import corpus as cp
    from opinio.plans.labels import lexicon_coverage
    from tests.conftest import data_dir
    root = data_dir("odd")
    rows = lexicon_coverage(spark, root).collect()
    n = cp.cleaned(spark, root, "final").count()
    assert sorted(r["column_name"] for r in rows) == ["negative_review", "positive_review"]
    for r in rows:
        assert r["n_reviews"] == n
        assert r["reviews_with_lexicon_word"] <= r["reviews_with_tokens"] <= r["n_reviews"]
        assert r["lexicon_tokens"] <= r["n_tokens"]
        assert r["token_share"] is None or 0.0 <= r["token_share"] <= 1.0
