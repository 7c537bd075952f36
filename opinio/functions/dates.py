"""Date parsing with fixed formats tried in order."""

from __future__ import annotations

from pyspark.sql import functions as F

from opinio.functions.text import col_, trim_unicode


def parse_review_date(c) -> F.Column:
    """M/D/YYYY (1- or 2-digit month and day), else YYYY-MM-DD.

    Only real calendar dates parse; anything else, including day-first text
    with a day above 12 and impossible months, gives null.
    """
    s = col_(c)
    us = F.when(s.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"), F.try_to_date(s, "M/d/yyyy"))
    iso = F.when(s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(s, "yyyy-MM-dd"))
    return F.coalesce(us, iso)


def leading_int(c) -> F.Column:
    """The leading whole number of a text such as '412 days'; null if none."""
    digits = F.regexp_extract(trim_unicode(c), r"^([0-9]+)", 1)
    return F.when(digits != "", digits.try_cast("int"))
