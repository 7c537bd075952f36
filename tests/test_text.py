"""Golden cases for the text column functions."""

import pytest
from pyspark.sql import functions as F

from opinio.functions import text as tx
from opinio.functions.numbers import spell_numbers_df
from opinio.operators.features import pad_sequences


def one(spark, value, expr):
    df = spark.createDataFrame([(value,)], "t string")
    return df.select(expr(F.col("t")).alias("o")).first()["o"]


@pytest.mark.parametrize("text,expected", [
    ("5", "five"), ("1st", "first"), ("2nd", "second"), ("23", "twenty-three"), ("30th", "thirtieth"),
    ("30pm", "thirty pm"), ("3.50", "three point five zero"), ("1,000", "one point zero zero zero"),
    ("007", "seven"), ("240v", "two hundred and forty v"),
    ("1234", "one thousand, two hundred and thirty-four"), ("1001", "one thousand and one"),
    ("1000000", "one million"), ("101st", "one hundred and first"), ("21ST", "twenty-first"),
    ("1234567890123456789", "1234567890123456789"), ("no digits", "no digits"), ("", ""),
    ("room 12, 11pm", "room twelve, eleven pm"),
])
def test_spell_numbers(spark, text, expected):
    df = spark.createDataFrame([(text, None)], "a string, b string")
    row = spell_numbers_df(df, ["a", "b"]).first()
    assert row["a"] == expected
    assert row["b"] is None


@pytest.mark.parametrize("text,expected", [
    ("not good", "not_good"), ("not not good", "not_not good"), ("no no no bad", "no_no no_bad"),
    ("good not", "good not"), ("knot good", "knot good"), ("not, good", "not, good"), ("", ""),
])
def test_merge_negations(spark, text, expected):
    assert one(spark, text, lambda c: tx.merge_negations(c, ["no", "not", "never"])) == expected


def test_tokenizer_modes(spark):
    assert one(spark, "Don't use room 12, wi-fi!", tx.tokenize_alpha) == ["dont", "use", "room", "wifi"]
    assert one(spark, "a 5th B&B", tx.tokenize_word2) == ["5th"]
    assert one(spark, "Great!!! room, 2nd", tx.tokenize_word_punct) == ["Great", "!!!", "room", ",", "2nd"]
    assert one(spark, "Not_good, it's OK", tx.tokenize_sequence) == ["not", "good", "it's", "ok"]
    # No-break space, tab and the U+001C separator all split tokens.
    assert one(spark, "a b\tc\x1cd  e", tx.tokenize_whitespace) == ["a", "b", "c", "d", "e"]
    assert one(spark, "  \t", tx.tokenize_whitespace) == []


def test_cleaning_functions(spark):
    assert one(spark, "room2b 240v", tx.split_digits) == "room 2 b 240 v"
    assert one(spark, "room 2 b", tx.split_digits) == "room 2 b"
    assert one(spark, "Wi-Fi!", tx.normalize_text) == "wifi"
    assert one(spark, " No Negative ", tx.blank_placeholders) == ""
    assert one(spark, " NaN", tx.blank_placeholders) == ""
    assert one(spark, "no negative comments", tx.blank_placeholders) == "no negative comments"
    assert one(spark, "the room. the view", lambda c: tx.remove_words(c, ["the"])) == "room. view"
    df = spark.createDataFrame([(None, "x")], "p string, n string")
    assert df.select(tx.combine_text("p", "n")).first()[0] == " x"


def test_ngrams_and_padding(spark):
    toks = spark.createDataFrame([(["a", "b", "c"],), ([],)], "t array<string>")
    rows = toks.select(tx.ngrams("t", 1, 3).alias("g")).collect()
    assert rows[0]["g"] == ["a", "b", "c", "a b", "b c", "a b c"]
    assert rows[1]["g"] == []
    ids = spark.createDataFrame([([5, 6],), ([2, 3, 4, 5, 6],)], "e array<int>")
    assert [r[0] for r in ids.select(pad_sequences("e", 4)).collect()] == [[5, 6, 0, 0], [2, 3, 4, 5]]
