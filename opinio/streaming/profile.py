"""A running profile of the review feed, kept current as files arrive.

One streaming aggregate holds, per raw review column, the null count, the
non-blank count and the length sum and count of string values. The state is
checkpointed, so a restarted query resumes the running figures; each
trigger writes the complete result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opinio.functions import text as tx
from opinio.sources.reviews import RAW_SCHEMA, REVIEW_FIELDS


def profile_aggregates(df: DataFrame) -> list:
    aggs = []
    for f in REVIEW_FIELDS:
        c = F.col(f.name)
        aggs.append(F.count_if(c.isNull()).alias(f"nulls__{f.name}"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.count_if(tx.is_nonblank(c)).alias(f"nonblank__{f.name}"))
            aggs.append(F.sum(F.length(c)).alias(f"len__{f.name}"))
            aggs.append(F.count(c).alias(f"n__{f.name}"))
    return aggs


def profile_rows(wide: DataFrame) -> DataFrame:
    """The wide aggregate row as one row per column."""
    structs = []
    for f in REVIEW_FIELDS:
        is_str = isinstance(f.dataType, T.StringType)
        structs.append(F.struct(
            F.lit(f.name).alias("column_name"),
            F.coalesce(F.col(f"nulls__{f.name}"), F.lit(0)).cast("long").alias("nulls"),
            (F.col(f"nonblank__{f.name}") if is_str else F.lit(None)).cast("long").alias("nonblank"),
            (F.try_divide(F.col(f"len__{f.name}").cast("double"), F.col(f"n__{f.name}").cast("double"))
             if is_str else F.lit(None).cast("double")).alias("mean_length")))
    return wide.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def run_profile(spark: SparkSession, landing: str, table: str, checkpoint: str,
                glob: str | None = None, max_files_per_trigger: int | None = None):
    """Update the complete profile table at ``table`` for all files available now."""
    reader = spark.readStream.schema(RAW_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    wide = reader.parquet(landing).agg(*profile_aggregates(None))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    query = (wide.writeStream.outputMode("complete").foreachBatch(write)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def profile_table(spark: SparkSession, table: str) -> DataFrame:
    return profile_rows(spark.read.parquet(table))
