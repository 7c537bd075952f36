"""Access to the Parquet tables a job reads, by name under a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns=None) -> DataFrame:
    """Read one table, from any path that Spark reads."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists",
                partition_by=None, header: bool = True) -> str:
    """Write ``df`` to ``path`` (CSV with a header, or Parquet).

    The default mode refuses to overwrite, so a stage can never replace the
    table it is reading from.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        # Spark's CSV writer trims values unless told not to; texts keep their spaces.
        (writer.option("header", header).option("escape", '"').option("encoding", "UTF-8")
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    else:
        writer.format(fmt).save(path)
    return path
