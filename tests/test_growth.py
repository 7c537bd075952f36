"""Vocabulary summaries stored month by month, on a part of the feed and on made-up lines."""

import os

from opinio.operators.growth import add_months, growth
from opinio.plans.reviews import export_review_records
from opinio.sources.reviews import read_reviews, standardize
from tests.conftest import data_dir


def exact(lines):
    """lines, month_vocabulary and total_vocabulary for each month of (month, texts)."""
    out, all_tokens = {}, set()
    for month in sorted({m for m, _ in lines}):
        texts = [t for m, t in lines if m == month]
        tokens = {w for t in texts for w in t.split()}
        all_tokens |= tokens
        out[month] = len(texts), len(tokens), len(all_tokens)
    return out


def test_months_added_later_give_what_all_at_once_gives(spark, tmp_path):
    feed = read_reviews(spark, os.path.join(data_dir("sf0.01"), "hotel_reviews.parquet"))
    once, later = str(tmp_path / "once"), str(tmp_path / "later")
    add_months(feed, once)
    for until in ("2022-02-10", "2022-02-25", "2023-06-01", "2030-01-01"):
        add_months(feed.where(f"arrived_at < '{until}'"), later)
    rows = [tuple(r) for r in growth(spark.read.parquet(once)).orderBy("month").collect()]
    assert rows == [tuple(r) for r in growth(spark.read.parquet(later)).orderBy("month").collect()]
    texts = feed.selectExpr("date(date_trunc('month', arrived_at))", "concat_ws(' ', Positive_Review, Negative_Review)").collect()
    want = exact([tuple(r) for r in texts])
    assert [r[0] for r in rows] == sorted(want)
    for month, lines, own, total in rows:
        assert lines == want[month][0]
        assert abs(own - want[month][1]) <= 0.05 * want[month][1] and abs(total - want[month][2]) <= 0.05 * want[month][2]


def test_lines_without_tokens_count_as_lines(spark, tmp_path):
    lines = [("2024-01-05 00:00:00", None, " "), ("2024-01-31 23:59:59", "", None), ("2024-02-01 00:00:00", "a a\nb", "b")]
    feed = spark.createDataFrame(lines, "at string, Positive_Review string, Negative_Review string").selectExpr("cast(at as timestamp_ntz) arrived_at", "Positive_Review", "Negative_Review")
    add_months(feed, str(tmp_path / "store"))
    assert [tuple(r)[1:] for r in growth(spark.read.parquet(str(tmp_path / "store"))).orderBy("month").collect()] == [(2, 0, 0), (1, 2, 2)]


def test_exported_records_have_both_layouts(spark):
    std = standardize(read_reviews(spark, os.path.join(data_dir("sf0.001"), "hotel_reviews.parquet"))).orderBy("review_id").collect()
    records = {(r.review_id, r.layout): r.full_review for r in export_review_records(spark, data_dir("sf0.001")).collect()}
    assert len(records) == 2 * len(std)
    for n, row in enumerate(std, 1):
        script, draft = records[row.review_id, "script"], records[row.review_id, "draft"]
        assert script.startswith(f"Review {n}:\naddress: ") and draft.split("\n---\n")[0] == script.split("\n\n--- StringValue Review ---\n")[0]
        assert script.endswith(f"--- StringValue Review ---\nnegative_review:\n{row.negative_review}\n{'-' * 20}\npositive_review:\n{row.positive_review}\n{'-' * 20}")
        assert draft.endswith(f"\n---\nnegative_review: {row.negative_review}\npositive_review: {row.positive_review}")
