"""Labelling rules against guests' scores, and words that set a hotel apart, on made-up rows."""

import random
from collections import Counter

from opinio.operators.evaluation import auc
from opinio.plans.labels import compare_labelling_rules, distinctive_terms, hotel_complaint_terms, rule_agreement
from tests.conftest import data_dir


def all_pairs(rows):
    pairs = [(a > b) + (a == b) / 2 for a, x in rows if x == 1 for b, y in rows if y == 0]
    return sum(pairs) / len(pairs) if pairs else None


def test_auc_equals_all_pairs(spark):
    rng = random.Random(1)
    rows = [(g, rng.choice([round(rng.uniform(2, 10), 1), rng.random(), 7.0]), rng.randint(0, 1)) for g in "ab" for _ in range(200)]
    rows += [("one label", 5.0, 1), ("one label", 6.0, 1), ("tie", 3.0, 0), ("tie", 3.0, 1)]
    table = spark.createDataFrame(rows, "g string, score double, label int")
    for buckets in (1, 7, 1024):
        found = {r.g: r.auc for r in auc(table, "label", "score", ["g"], buckets).collect()}
        for g in {r[0] for r in rows}:
            want = all_pairs([(s, y) for h, s, y in rows if h == g])
            assert found[g] == want or abs(found[g] - want) < 1e-12


def test_rules_without_reviews_still_have_a_row(spark):
    empty = spark.createDataFrame([], "reviewer_score double, x int, y int")
    assert sorted(map(tuple, rule_agreement(empty, ["x", "y"]).collect())) == [(r, 0, None, None, None, None) for r in "xy"]


def test_rules_are_compared_on_the_same_reviews(spark):
    rows = {r.rule: r for r in compare_labelling_rules(spark, data_dir("sf0.001")).collect()}
    assert set(rows) == {"two_field", "combined", "by_length"} and len({r.reviews for r in rows.values()}) == 1
    assert all(0.5 < r.auc < 1 and r.mean_score_positive > r.mean_score_negative for r in rows.values())


def test_distinctive_terms_equal_plain_counting(spark):
    rng = random.Random(6)
    words = ["noise", "bed", "Éclair", "wifi", "\U0001f600", "zz", "shower", "taps"]
    docs = [(h, sorted(set(rng.choices(words[i % 3:], k=rng.randint(0, 5))))) for i, h in enumerate(["big"] * 150 + ["b", "c", "c", "d", None] * 12)]
    docs += [("e", ["only"])] * 4
    used = [(h, t) for h, t in docs if h is not None and t]
    n, own, total = Counter(h for h, _ in used), Counter((h, w) for h, t in used for w in t), Counter(w for _, t in used for w in t)
    want = []
    for hotel in n:
        rows = []
        for (h, w), m in own.items():
            lift = round((m + 1) / (n[h] + 2) / ((total[w] - m + 1) / (len(used) - n[h] + 2)), 6)
            if h == hotel and m >= 3 and lift > 1:
                rows.append((-lift, -m, w))
        want += [(hotel, i, w, -m, -lift) for i, (lift, m, w) in enumerate(sorted(rows, key=lambda r: (r[0], r[1], r[2].encode()))[:3], 1)]
    found = distinctive_terms(spark.createDataFrame(docs, "hotel string, terms array<string>"), "hotel", top=3)
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_complaint_terms_hold_no_empty_or_punctuated_words(spark):
    rows = hotel_complaint_terms(spark, data_dir("sf0.01")).collect()
    assert rows and all(r.term.strip("!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~") == r.term != "" and r.mentions >= 3 and r.lift > 1 for r in rows)
