"""Session construction and shared storage locations."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution (coalescing and skew-join
# splitting), UTC timestamps, Arrow batches for the few Python steps.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "opinio",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder for job outputs and lineage cuts.

    Uses ``spark.checkpoint.dir`` (or the checkpoint dir already set on the
    context); falls back to the SQL warehouse directory, which a cluster
    configures as shared storage.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        jdir = sc._jsc.sc().getCheckpointDir()
        configured = jdir.get() if jdir.isDefined() else None
    if not configured:
        configured = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "opinio")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def new_output_path(spark: SparkSession, name: str) -> str:
    """A fresh, never-before-used location for one output of one run."""
    return f"{shared_dir(spark)}/opinio-out/{name}/{uuid.uuid4().hex}"


def cut_lineage(df):
    """Materialize ``df`` with a reliable checkpoint in the shared folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def free_storage(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps.

    It does so once the driver has cleared away the objects that stand for
    them, which may take long in a job that leaves its driver little to do.
    """
    spark.sparkContext._jvm.System.gc()


def ship_by_value(*module_names: str) -> None:
    """Pickle functions of these modules by value when they are sent to
    executors (for Python UDF code that executors cannot import)."""
    import sys
    from pyspark import cloudpickle
    for name in module_names:
        cloudpickle.register_pickle_by_value(sys.modules[name])
