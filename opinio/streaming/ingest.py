"""Incremental ingest of landed review files.

For each review content (the 17 review columns, nulls equal) the copy that
arrived first is kept (by arrived_at, source_file, file_row), in whatever
order files land. Each micro-batch standardizes its rows and appends those
whose content is new or whose kept copy arrived later; such a later copy is
noted as replaced. Arrivals are kept as fingerprints for ever, as the feed can
re-deliver a review at any time.

Exactly once: a batch writes into partitions named by its batch id with
overwrite, so a batch replayed after a failure replaces its own partial
output, and lookups ignore the batch's own partitions and later ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opinio.functions.digests import row_fingerprint
from opinio.sources.reviews import RAW_SCHEMA, REVIEW_COLUMNS, STANDARD_COLUMNS, standardize

ARRIVAL = ["arrived_at", "source_file", "file_row"]


def _exists(spark: SparkSession, path: str) -> bool:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def first_arrivals(batch: DataFrame) -> DataFrame:
    """One row per distinct review content: the first to arrive."""
    keyed = batch.withColumn("fingerprint", row_fingerprint(REVIEW_COLUMNS))
    rest = [c for c in batch.columns if c not in ARRIVAL]
    first = F.min(F.struct(*[F.col(c) for c in ARRIVAL + rest])).alias("__first")
    return keyed.groupBy("fingerprint").agg(first).select("fingerprint", "__first.*")


def kept_arrivals(seen: DataFrame) -> DataFrame:
    """Per fingerprint the first arrival so far, and the batch that brought it."""
    arrival = F.struct(*ARRIVAL)
    return seen.groupBy("fingerprint").agg(F.min(F.struct(arrival.alias("arrival"), "batch_id")).alias("kept")).select("fingerprint", "kept.*")


def process_batch(sink: str):
    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession

        def store(df: DataFrame, name: str) -> None:
            df.write.mode("overwrite").parquet(f"{sink}/{name}/batch_id={batch_id}")

        fresh = first_arrivals(batch)
        if _exists(spark, f"{sink}/seen"):
            kept = kept_arrivals(spark.read.parquet(f"{sink}/seen").where(F.col("batch_id") < batch_id))
            fresh = fresh.join(kept, "fingerprint", "left").where(F.col("arrival").isNull() | (F.struct(*ARRIVAL) < F.col("arrival")))
        else:
            fresh = fresh.withColumn("batch_id", F.lit(None).cast("int"))
        fresh = fresh.persist()
        try:
            store(standardize(fresh, ["fingerprint"]), "rows")
            store(fresh.where("batch_id is not null").select("fingerprint", F.col("batch_id").alias("replaced")), "replaced")
            store(fresh.select("fingerprint", *ARRIVAL), "seen")
        finally:
            fresh.unpersist()
    return process


def ingest_reviews(spark: SparkSession, landing: str, sink: str, checkpoint: str,
                   glob: str | None = None, max_files_per_trigger: int | None = None):
    """Process every landed file available now, then stop. Returns the query."""
    reader = spark.readStream.schema(RAW_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(landing)
    query = (stream.writeStream.foreachBatch(process_batch(sink))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def ingested(spark: SparkSession, sink: str) -> DataFrame:
    """The sink table: standardized reviews, the first arrival of each content."""
    if not _exists(spark, f"{sink}/rows"):
        return spark.createDataFrame([], standardize(spark.createDataFrame([], RAW_SCHEMA)).schema)
    replaced = spark.read.parquet(f"{sink}/replaced").select("fingerprint", F.col("replaced").alias("batch_id"))
    return spark.read.parquet(f"{sink}/rows").join(replaced, ["fingerprint", "batch_id"], "left_anti").select(*STANDARD_COLUMNS)
