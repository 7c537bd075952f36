"""Spelling numerals as English words, as column expressions.

Three passes over a text, in order:

1. ordinals: digits followed by st/nd/rd/th (any case) at word boundaries
   become ordinal words ("2nd" -> "second"; the suffix is not checked);
2. digits and ASCII letters that touch are separated by a space;
3. cardinals: digits with an optional ``.``/``,`` fraction become words,
   the fraction read digit by digit ("1,000" -> "one point zero zero zero").

Cardinals use the short scale, hyphenated tens, "and" before a final group
under one hundred and ", " between other groups. Runs of more than 18
digits are left as they are. Each pass splits the text at its matches and
rebuilds it, so everything runs in the JVM.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from opinio.functions.text import WORD_CHAR

# English number words: 0-19, then the tens (index = tens digit).
ONES = ["zero", "one", "two", "three", "four", "five", "six", "seven", "eight", "nine",
        "ten", "eleven", "twelve", "thirteen", "fourteen", "fifteen", "sixteen",
        "seventeen", "eighteen", "nineteen"]
TENS = ["", "", "twenty", "thirty", "forty", "fifty", "sixty", "seventy", "eighty", "ninety"]
# Short-scale names of the 3-digit groups of an 18-digit number, high to low.
SCALES = ["quadrillion", "trillion", "billion", "million", "thousand"]
# Ordinal forms that are not just the cardinal plus "th".
IRREGULAR_ORDINALS = {"one": "first", "two": "second", "three": "third", "five": "fifth",
                      "eight": "eighth", "nine": "ninth", "twelve": "twelfth"}

MAX_DIGITS = 18
_B = rf"(?<!{WORD_CHAR})"
_E = rf"(?!{WORD_CHAR})"
ORDINAL_PATTERN = _B + r"[0-9]+(?i:st|nd|rd|th)" + _E
CARDINAL_PATTERN = _B + r"[0-9]+(?:[.,][0-9]+)?" + _E


def sql_string(s: str) -> str:
    """A Spark SQL string literal."""
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _sql_array(values) -> str:
    return "array(" + ", ".join(sql_string(v) for v in values) + ")"


ONES_SQL = _sql_array(ONES)
TENS_SQL = _sql_array(TENS)

# The spelling is emitted as SQL text: the expression has a few thousand
# nodes, and one parse in the JVM is far cheaper than building it node by
# node from Python.


_names = iter(range(10**9))


def _let(value: str, body) -> str:
    """Evaluate ``value`` once and use it in ``body(var)`` (a one-element transform)."""
    var = f"v{next(_names)}"
    return f"element_at(transform(array({value}), {var} -> {body(var)}), 1)"


def _under_thousand_sql(g: str) -> str:
    """Words for an integer 1..999 (empty for 0): 240 -> 'two hundred and forty'."""
    def body(v):
        h, r = f"{v}.h", f"{v}.r"
        tens = (f"concat(element_at({TENS_SQL}, cast({r} div 10 as int) + 1), "
                f"case when {r} % 10 > 0 then concat('-', element_at({ONES_SQL}, {r} % 10 + 1)) else '' end)")
        rest = f"case when {r} < 20 then element_at({ONES_SQL}, {r} + 1) else {tens} end"
        return (f"concat(case when {h} > 0 then concat(element_at({ONES_SQL}, {h} + 1), ' hundred') else '' end, "
                f"case when {h} > 0 and {r} > 0 then ' and ' else '' end, "
                f"case when {r} > 0 then {rest} else '' end)")
    return _let(f"named_struct('h', cast(({g}) div 100 as int), 'r', cast(({g}) % 100 as int))", body)


def cardinal_sql(digits: str) -> str:
    """Words for a string of at most 18 ASCII digits (leading zeros ignored)."""
    def with_padded(p):
        groups = [f"cast(substring({p}, {3 * k + 1}, 3) as int)" for k in range(6)]
        scaled = [f"case when {g} > 0 then concat({_under_thousand_sql(g)}, ' {scale}') end"
                  for g, scale in zip(groups[:5], SCALES)]
        head = "concat_ws(', ', " + ", ".join(scaled) + ")"

        def with_parts(v):
            units = _under_thousand_sql(f"{v}.u")
            return (f"case when {v}.head = '' then (case when {v}.u > 0 then {units} else 'zero' end) "
                    f"when {v}.u = 0 then {v}.head "
                    f"else concat({v}.head, case when {v}.u < 100 then ' and ' else ', ' end, {units}) end")
        return _let(f"named_struct('head', {head}, 'u', {groups[5]})", with_parts)
    return _let(f"lpad({digits}, {MAX_DIGITS}, '0')", with_padded)


def ordinal_sql(words: str) -> str:
    """Make the last word of a spelled number ordinal ('twenty-one' -> 'twenty-first')."""
    out = f"concat({words}, 'th')"
    out = f"case when {words} like '%y' then concat(regexp_replace({words}, 'y$', 'ie'), 'th') else {out} end"
    for plain, ordinal in IRREGULAR_ORDINALS.items():
        out = (f"case when {words} rlike {sql_string('(?<![a-z])' + plain + '$')} "
               f"then regexp_replace({words}, {sql_string(plain + '$')}, {sql_string(ordinal)}) else {out} end")
    return out


_WHOLE = "regexp_extract(m, '^[0-9]+', 0)"


def _spell_ordinals_sql(matches: str) -> str:
    cards = (f"transform({matches}, m -> case when length({_WHOLE}) <= {MAX_DIGITS} "
             f"then {cardinal_sql(_WHOLE)} end)")
    return f"zip_with({matches}, {cards}, (m, c) -> case when c is null then m else {ordinal_sql('c')} end)"


def _spell_cardinals_sql(matches: str) -> str:
    frac = "regexp_extract(m, '[.,]([0-9]+)$', 1)"
    frac_words = (f"array_join(transform(regexp_extract_all({frac}, '[0-9]', 0), "
                  f"x -> element_at({ONES_SQL}, cast(x as int) + 1)), ' ')")
    return (f"transform({matches}, m -> case when length({_WHOLE}) > {MAX_DIGITS} then m "
            f"else concat({cardinal_sql(_WHOLE)}, case when {frac} != '' then concat(' point ', {frac_words}) "
            f"else '' end) end)")


def _replace_matches_sql(text: str, pattern: str, spell_all) -> str:
    """SQL rebuilding ``text`` with its regex matches replaced by ``spell_all(matches)``."""
    pat = sql_string(pattern)
    pieces = f"split({text}, {pat}, -1)"
    spelled = spell_all(f"regexp_extract_all({text}, {pat}, 0)")
    rebuilt = f"array_join(zip_with({pieces}, {spelled}, (p, s) -> concat(coalesce(p, ''), coalesce(s, ''))), '')"
    return f"case when {text} rlike {pat} then {rebuilt} else {text} end"


SPLIT_DIGITS_PATTERN = r"(?<=[0-9])(?=[A-Za-z])|(?<=[A-Za-z])(?=[0-9])"


def spell_ordinals_sql(text: str) -> str:
    return _replace_matches_sql(text, ORDINAL_PATTERN, _spell_ordinals_sql)


def spell_cardinals_sql(text: str) -> str:
    return _replace_matches_sql(text, CARDINAL_PATTERN, _spell_cardinals_sql)


def spell_numbers_df(df, cols):
    """Apply the three passes to each text column of ``df``.

    The texts travel together in one array so the spelling expression is
    planned once, and each pass is its own projection so that intermediate
    texts stay attributes instead of being re-evaluated.
    """
    cols = list(cols)
    df = df.withColumn("__texts", F.array(*[F.col(c) for c in cols]))
    df = df.withColumn("__texts", F.expr(f"transform(__texts, t -> {spell_ordinals_sql('t')})"))
    df = df.withColumn("__texts", F.expr(
        f"transform(__texts, t -> regexp_replace(t, {sql_string(SPLIT_DIGITS_PATTERN)}, ' '))"))
    df = df.withColumn("__texts", F.expr(f"transform(__texts, t -> {spell_cardinals_sql('t')})"))
    return df.withColumns({c: F.col("__texts")[i] for i, c in enumerate(cols)}).drop("__texts")
