"""Turning points of hotels' scores, against trying every day."""

import math
import random
from datetime import date, timedelta

from opinio.operators.turning import turning_points
from opinio.plans.reviews import hotel_turning_points
from tests.conftest import data_dir


def by_trying(rows, least):
    """(strength, day) of the best day, or None."""
    best = None
    for day in sorted({d for d, _ in rows}):
        b, a = [v for d, v in rows if d < day], [v for d, v in rows if d >= day]
        if len(b) >= least and len(a) >= least:
            strength = round(abs(sum(a) / len(a) - sum(b) / len(b)) * math.sqrt(len(a) * len(b) / (len(a) + len(b))), 6)
            if best is None or strength > best[0]:
                best = (strength, day, len(b), len(a))
    return best


def test_turning_points_equal_trying_every_day(spark):
    rng = random.Random(5)
    start = date(2015, 1, 1)
    rows = [(h, start + timedelta(rng.randint(0, 40)), float(rng.randint(4, 20)) / 2) for h in "abc" for _ in range(80)]
    rows += [("flat", start + timedelta(i), 7.0) for i in range(8)] + [("few", start, 1.0)] * 5 + [("one day", start, 3.0)] * 30
    found = {r.hotel: r for r in turning_points(spark.createDataFrame(rows, "hotel string, day date, score double"), "hotel", "day", "score", 3).collect()}
    want = {h: by_trying([(d, v) for g, d, v in rows if g == h], 3) for h in {r[0] for r in rows}}
    assert set(found) == {h for h, w in want.items() if w} == {"a", "b", "c", "flat"}
    for hotel, row in found.items():
        assert (row.turned_on, row.reviews_before, row.reviews_after) == want[hotel][1:] and abs(row.strength - want[hotel][0]) < 2e-6


def test_hotels_have_enough_reviews_on_both_sides(spark):
    rows = hotel_turning_points(spark, data_dir("sf0.01")).collect()
    assert rows and len({r.hotel for r in rows}) == len(rows)
    assert all(r.hotel is not None and r.reviews_before >= 10 <= r.reviews_after for r in rows)
