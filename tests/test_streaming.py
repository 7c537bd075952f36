"""Streaming jobs equal their batch answers across triggers and restarts."""

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from opinio.operators.dedup import dedup_by_fingerprint
from opinio.sources.reviews import REVIEW_COLUMNS, STANDARD_COLUMNS, read_reviews, standardize
from opinio.streaming.ingest import ingest_reviews, ingested
from opinio.streaming.profile import profile_table, run_profile
from tests.conftest import data_dir


def land_files(source, landing, parts):
    """Split a feed table into landed files in arrival order (test input)."""
    import pyarrow.parquet as pq
    table = pq.read_table(source).sort_by([("arrived_at", "ascending"), ("source_file", "ascending"),
                                           ("file_row", "ascending")])
    os.makedirs(landing)
    size = (table.num_rows + parts - 1) // parts
    paths = []
    for i in range(parts):
        path = os.path.join(landing, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def test_ingest_restart_matches_batch(spark):
    source = os.path.join(data_dir("odd"), "hotel_reviews.parquet")
    scratch = tempfile.mkdtemp(prefix="opinio-stream-")
    staged = os.path.join(scratch, "staged")
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    files = land_files(source, staged, 4)
    sink, ckpt = os.path.join(scratch, "sink"), os.path.join(scratch, "ckpt")
    for f in files[:2]:
        os.rename(f, os.path.join(landing, os.path.basename(f)))
    ingest_reviews(spark, landing, sink, ckpt, max_files_per_trigger=1)
    for f in files[2:]:
        os.rename(f, os.path.join(landing, os.path.basename(f)))
    ingest_reviews(spark, landing, sink, ckpt, max_files_per_trigger=1)
    got = ingested(spark, sink)
    raw = read_reviews(spark, source)
    firsts = dedup_by_fingerprint(raw, REVIEW_COLUMNS, "review_id").select("review_id")
    want = standardize(raw.join(firsts, "review_id")).select(*STANDARD_COLUMNS)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_ingest_keeps_the_first_arrival_when_files_land_newest_first(spark, tmp_path):
    files = land_files(os.path.join(data_dir("sf0.001"), "hotel_reviews.parquet"), tmp_path / "staged", 4)
    (tmp_path / "landing").mkdir()
    for path in reversed(files):
        # Each file is a run of its own, restarted from the checkpoint.
        os.rename(path, tmp_path / "landing" / os.path.basename(path))
        ingest_reviews(spark, str(tmp_path / "landing"), str(tmp_path / "sink"), str(tmp_path / "checkpoint"))
    raw = read_reviews(spark, str(tmp_path / "landing"))
    arrival = ["arrived_at", "source_file", "file_row"]
    order = Window.partitionBy(*REVIEW_COLUMNS).orderBy(*arrival)
    first = raw.withColumn("n", F.row_number().over(order)).where("n = 1")
    assert first.count() < raw.count()
    ids = [r[0] for r in ingested(spark, str(tmp_path / "sink")).select("review_id").collect()]
    assert sorted(ids) == sorted(r[0] for r in first.select("review_id").collect())


def test_running_profile_matches_batch(spark):
    root = data_dir("odd")
    scratch = tempfile.mkdtemp(prefix="opinio-profile-")
    table, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    run_profile(spark, root, table, ckpt, glob="hotel_reviews.parquet")
    prof = {r["column_name"]: r for r in profile_table(spark, table).collect()}
    raw = read_reviews(spark, os.path.join(root, "hotel_reviews.parquet"))
    assert prof["Review_Date"]["nulls"] == raw.where(F.col("Review_Date").isNull()).count()
    lengths = raw.agg(F.avg(F.length("Positive_Review"))).first()[0]
    assert abs(prof["Positive_Review"]["mean_length"] - lengths) < 1e-9
    assert prof["Average_Score"]["nonblank"] is None


def test_feed_stored_as_a_folder_gives_the_same_rows(spark, tmp_path):
    from opinio.plans import streams
    root = data_dir("sf0.001")
    spark.read.parquet(f"{root}/hotel_reviews.parquet").repartition(3).write.parquet(str(tmp_path / "hotel_reviews.parquet"))
    for job in (streams.ingest_reviews_incremental, streams.review_profile_running):
        one, many = job(spark, root), job(spark, str(tmp_path))
        assert 0 < one.count() == many.count()
