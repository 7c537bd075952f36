"""Readers and writers: CSV export round trip, missing inputs, metric store."""

import csv
import os
import random
import tempfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from opinio.sources.csv_records import read_csv_records
from opinio.sources.reviews import REVIEW_COLUMNS, read_reviews, read_reviews_csv
from opinio.sources.tables import write_table
from opinio.plans.training import latest_history, store_history
from tests.conftest import data_dir


def test_csv_round_trip_keeps_multiline_and_quotes(spark):
    raw = read_reviews(spark, os.path.join(data_dir("odd"), "hotel_reviews.parquet")).select(*REVIEW_COLUMNS)
    # Made-up rows with a line break, doubled quotes and a list literal.
    extra = spark.createDataFrame([("1 Main St", 1, "1/2/2021", 8.0, "Hotel \"Q\"", " UK ", "dirty\nroom, \"bad\"",
                                    "3", 10, "nice", "1", 2, 7.5, "[' Couple ']", "5 days", 1.0, 2.0)],
                                  raw.schema)
    data = raw.unionByName(extra)
    path = os.path.join(tempfile.mkdtemp(prefix="opinio-csv-"), "export")
    write_table(data, path, "csv")
    back = read_reviews_csv(spark, path)
    assert sorted(r[0] for r in back.select("review_id").collect()) == list(range(data.count()))
    back = back.drop("review_id")
    # Empty strings read back as nulls in CSV; compare with that mapping.
    norm = data.select(*[F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c)
                         if t == "string" else F.col(c) for c, t in data.dtypes])
    assert back.exceptAll(norm).count() == 0


@pytest.mark.parametrize("piece,files,line_end", [(64, 1, "\n"), (300, 4, "\r\n"), (10 ** 8, 3, "\n")])
def test_csv_records_are_the_same_however_files_are_divided(spark, tmp_path, piece, files, line_end):
    rng = random.Random(piece)
    # Made-up fields with everything that could be taken for a border.
    parts = ['"', '""', ",", "\n", "\n\n", "\r\n", "\\", "\t", " ", "None", "NaN", "é漢", "x" * 30, "a\n,\n\"b"]
    records = [["".join(rng.choices(parts, k=rng.randint(0, 6))), str(i), "".join(rng.choices(parts, k=rng.randint(0, 12)))] for i in range(150)]
    bounds = [len(records) * i // files for i in range(files + 1)]
    for i, (a, b) in enumerate(zip(bounds, bounds[1:])):
        with open(tmp_path / f"part-{i}.csv", "w", newline="", encoding="utf-8") as out:
            writer = csv.writer(out, lineterminator=line_end, quoting=csv.QUOTE_ALL)
            writer.writerows([["first", "the number", "last"], *records[a:b]])
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for k in before:
            spark.conf.set(k, str(piece))
        found = read_csv_records(spark, str(tmp_path))
        assert found.columns == ["row_no", "first", "the number", "last"]
        assert sorted([r[0], *[v or "" for v in r[1:]]] for r in found.collect()) == [[i, *r] for i, r in enumerate(records)]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_files_with_other_headers_are_refused(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x,y\n1,2\n")
    (tmp_path / "b.csv").write_text("x,z\n1,2\n")
    with pytest.raises(ValueError, match="different header"):
        read_csv_records(spark, str(tmp_path))


def test_missing_input_is_an_error(spark):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_reviews(spark, "/nonexistent/folder/hotel_reviews.parquet")


def test_metric_store_keeps_latest_row(spark):
    rows = [("r1", 1, 0.5, "2024-01-01 00:00:00"), ("r1", 1, 0.4, "2024-01-02 00:00:00"),
            ("r1", 2, 0.3, "2024-01-02 00:00:00"), ("r1", 2, 0.3, "2024-01-02 00:00:00")]
    df = spark.createDataFrame(rows, "run string, epoch int, test_loss double, t string")
    cols = ["train_loss", "train_acc", "test_acc", "train_prec", "test_prec", "train_rec", "test_rec",
            "train_f1", "test_f1"]
    df = df.select("run", "epoch", *[F.lit(0.0).alias(c) for c in cols], "test_loss",
                   F.to_timestamp_ntz("t").alias("logged_at"))
    path = os.path.join(tempfile.mkdtemp(prefix="opinio-hist-"), "history")
    stored = store_history(spark, df, path)
    assert os.path.isdir(os.path.join(path, "run=r1"))
    latest = {r["epoch"]: r["test_loss"] for r in latest_history(stored).collect()}
    assert latest == {1: 0.4, 2: 0.3}
