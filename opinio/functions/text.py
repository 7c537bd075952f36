"""Text column expressions. All run inside the JVM (no Python UDFs).

A *token* is a maximal run of characters that are neither Unicode white
space nor the separators U+001C..U+001F, which is what Python's
``str.split()`` splits on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TOKEN = r"(?U)[^\s\x1c-\x1f]+"
NON_BLANK = r"(?U)[^\s\x1c-\x1f]"
# The 32 printable ASCII punctuation characters (Java's POSIX \p{Punct}).
ASCII_PUNCT = r"\p{Punct}"
# What Python's regex engine treats as a word character.
WORD_CHAR = r"[\p{L}\p{N}_]"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(c) -> Column:
    """Whitespace tokens of a text, in order; null text gives null."""
    return F.regexp_extract_all(col_(c), F.lit(TOKEN), 0)


def word_count(c) -> Column:
    return F.regexp_count(col_(c), F.lit(TOKEN)).cast("long")


def is_nonblank(c) -> Column:
    """True when the text holds at least one non-whitespace character."""
    return F.coalesce(col_(c).rlike(NON_BLANK), F.lit(False))


def fill_text(c) -> Column:
    return F.coalesce(col_(c), F.lit(""))


def combine_text(pos, neg) -> Column:
    """Positive text, one space, negative text; nulls read as ''."""
    return F.concat(fill_text(pos), F.lit(" "), fill_text(neg))


def trim_unicode(c) -> Column:
    """Strip Unicode white space at both ends (``str.strip()``)."""
    return F.regexp_replace(col_(c), r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$", "")


def normalize_text(c, strip_punct: bool = True) -> Column:
    """Lowercase, and optionally delete ASCII punctuation without a space."""
    lowered = F.lower(col_(c))
    return F.regexp_replace(lowered, ASCII_PUNCT, "") if strip_punct else lowered


def split_digits(c) -> Column:
    """One space between an ASCII digit and an adjacent ASCII letter."""
    return F.regexp_replace(col_(c), r"(?<=[0-9])(?=[A-Za-z])|(?<=[A-Za-z])(?=[0-9])", " ")


def blank_placeholders(c, values=("no negative", "nan")) -> Column:
    """'' when the trimmed, lowercased text is one of ``values``."""
    key = F.lower(trim_unicode(c))
    return F.when(key.isin(*values), F.lit("")).otherwise(col_(c))


def _quote(word: str) -> str:
    return r"\Q" + word + r"\E"


def remove_words(c, words) -> Column:
    """Drop tokens equal to any of ``words``; rejoin the rest with single spaces."""
    words = sorted(set(words))
    if not words:
        return F.array_join(tokens(c), " ")
    kept = F.filter(tokens(c), lambda t: ~t.isin(words))
    return F.array_join(kept, " ")


def single_spaced(c) -> Column:
    return F.array_join(tokens(c), " ")


def merge_negations(c, negators) -> Column:
    """Join each negator token to the next token with '_' (left to right).

    Expects single-spaced text, as produced by ``single_spaced`` or
    ``remove_words``.
    """
    negators = sorted(set(negators), key=lambda w: (-len(w), w))
    if not negators:
        return col_(c)
    alternation = "|".join(_quote(w) for w in negators)
    return F.regexp_replace(col_(c), rf"(?<![^ ])({alternation}) ([^ ]+)", "$1_$2")


# --- tokenizer modes -------------------------------------------------------

def tokenize_whitespace(c) -> Column:
    return F.coalesce(tokens(c), F.array().cast("array<string>"))


def tokenize_alpha(c) -> Column:
    """Lowercase, drop ASCII punctuation, split, keep all-letter tokens."""
    return F.filter(tokenize_whitespace(normalize_text(c)), lambda t: t.rlike(r"^\p{L}+$"))


def tokenize_word_punct(c) -> Column:
    """Word runs and runs of other non-space characters, case kept."""
    pattern = r"(?U)[\p{L}\p{N}_]+|[^\p{L}\p{N}_\s\x1c-\x1f]+"
    return F.coalesce(F.regexp_extract_all(col_(c), F.lit(pattern), 0),
                      F.array().cast("array<string>"))


def tokenize_word2(c) -> Column:
    """Lowercase runs of two or more word characters."""
    return F.coalesce(F.regexp_extract_all(F.lower(col_(c)), F.lit(r"[\p{L}\p{N}_]{2,}"), 0),
                      F.array().cast("array<string>"))


# Characters the sequence tokenizer turns into spaces: ASCII punctuation
# except the apostrophe, plus tab and line feed.
SEQUENCE_FILTERS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~\t\n"


def tokenize_sequence(c) -> Column:
    cls = "[" + "".join("\\" + ch for ch in SEQUENCE_FILTERS if ch not in "\t\n") + r"\t\n]"
    spaced = F.regexp_replace(F.lower(col_(c)), cls, " ")
    return F.filter(F.split(spaced, " ", -1), lambda t: t != "")


TOKENIZERS = {
    "whitespace": tokenize_whitespace,
    "alpha": tokenize_alpha,
    "word_punct": tokenize_word_punct,
    "word2": tokenize_word2,
    "sequence": tokenize_sequence,
}


def tokenize(c, mode: str = "whitespace") -> Column:
    return TOKENIZERS[mode](c)


def ngrams(tok, lo: int = 1, hi: int = 3) -> Column:
    """All 1..3-grams of a token array: every ``lo``-gram, then longer ones."""
    tok = col_(tok)
    def gram(n):
        return lambda i: F.concat_ws(" ", *[F.get(tok, i + k) for k in range(n)])

    parts = []
    for n in range(lo, hi + 1):
        grams = F.transform(F.sequence(F.lit(0), F.size(tok) - n), gram(n))
        parts.append(F.when(F.size(tok) >= n, grams).otherwise(F.array().cast("array<string>")))
    return F.concat(*parts)


def map_literal(mapping: dict, value_type: str = "string") -> Column:
    """A constant string-keyed map as one folded literal."""
    import json
    if not mapping:
        return F.create_map().cast(f"map<string,{value_type}>")
    return F.from_json(F.lit(json.dumps(mapping)), f"map<string,{value_type}>")
