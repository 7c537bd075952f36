"""A light English suffix stemmer, applied once per distinct token.

The rules approximate the first steps of the Porter/Snowball family
(plurals, -ed/-ing, -ly and a few derivational endings); they are column
expressions, so a dictionary of distinct tokens is built with Spark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opinio.functions.text import col_

# (least letters before the suffix, suffix pattern, replacement), tried in
# order; the first rule that fits wins.
SUFFIX_RULES = [
    (0, r"sses$", "ss"), (2, r"ies$", "i"), (3, r"ational$", "ate"), (3, r"tional$", "tion"),
    (3, r"iveness$", "ive"), (3, r"fulness$", "ful"), (3, r"ousness$", "ous"), (3, r"ization$", "ize"),
    (3, r"ation$", "ate"), (3, r"ingly$", ""), (3, r"edly$", ""), (3, r"eed$", "ee"),
    (2, r"([^aeiouylsz])\1(?:ed|ing)$", "$1"), (3, r"ing$", ""), (3, r"(?<!e)ed$", ""),
    (3, r"(?<=[cdeghklmnrt])ly$", ""), (3, r"ness$", ""), (3, r"ment$", ""),
    (2, r"(?<=[^aeiou])y$", "i"), (3, r"(?<![sui])s$", ""),
]


def stem(token) -> Column:
    """The token without its suffix. The letters before the suffix decide whether a rule fits, so ``station`` stays whole."""
    t = col_(token)
    out = t
    for least, pattern, repl in reversed(SUFFIX_RULES):
        # A plain comparison of the ending spares most tokens the pattern.
        out = F.when(t.endswith(pattern.rstrip("$").split(")")[-1]) & t.rlike(f"^.{{{least},}}{pattern}"), F.regexp_replace(t, pattern, repl)).otherwise(out)
    return out


def stem_dictionary(tokens: DataFrame, token_col: str = "token") -> DataFrame:
    """(token, stem) for each distinct token."""
    return tokens.select(token_col).distinct().withColumn("stem", stem(token_col))


def stem_tokens(col) -> Column:
    """Stem every token of an array column in place."""
    return F.transform(col_(col), stem)
