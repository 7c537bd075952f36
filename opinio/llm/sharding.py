"""Placing rows on shards through a lookup table filled by permutations.

Each shard walks the slots of a prime-sized table in an order of its own and
the shards take turns claiming the next free slot. All shards so own almost
equally many slots, and when a shard is added or removed few slots change
hands. A row's slot is a hash of its key, so placement is one lookup.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opinio.llm.tables import read

SHARDS = tuple(f"shard-{i:03d}" for i in range(64))
TABLE_SIZE = 65_537


def fill_table(shards, size: int = TABLE_SIZE) -> list[int]:
    """Owner (an index into ``shards``) of each slot. ``size`` is prime and above the number of shards."""
    if not 0 < len(shards) < size or any(size % k == 0 for k in range(2, int(size ** 0.5) + 1)):
        raise ValueError("the table size must be a prime above the number of shards, of which there is at least one")
    seeds = [hashlib.sha256(str(name).encode()).digest() for name in shards]
    at = [int.from_bytes(s[:8], "little") % size for s in seeds]
    step = [int.from_bytes(s[8:16], "little") % (size - 1) + 1 for s in seeds]
    owner = [-1] * size
    free = size
    while free:
        for shard in range(len(shards)):
            while owner[at[shard]] >= 0:
                at[shard] = (at[shard] + step[shard]) % size
            owner[at[shard]] = shard
            free -= 1
            if not free:
                break
    return owner


def assign_shards(rows: DataFrame, key: str, shards=SHARDS, size: int = TABLE_SIZE) -> DataFrame:
    """``rows`` with ``slot`` and ``shard`` (the shard's name).

    Rows with equal keys share a shard; null is a key like any other. Input
    columns called ``slot`` or ``shard`` are replaced. The lookup table has
    ``size`` rows whatever the input, which bounds the broadcast.
    """
    names = list(shards)
    table = rows.sparkSession.createDataFrame(
        [(slot, names[owner]) for slot, owner in enumerate(fill_table(names, size))], "slot int, shard string")
    slot = F.pmod(F.xxhash64(F.col(key)), F.lit(size)).cast("int")
    kept = [c for c in rows.columns if c.lower() not in ("slot", "shard")]
    placed = rows.withColumn("slot", slot).select(*kept, "slot")
    return placed.join(F.broadcast(table), "slot").select(*kept, "slot", "shard")


def write_shards(rows: DataFrame, key: str, path: str, shards=SHARDS, files_per_shard: int = 8) -> None:
    """Write ``rows`` to one folder a shard under the new folder ``path``, in up to ``files_per_shard`` files each."""
    part = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(files_per_shard))
    placed = assign_shards(rows, key, shards)
    placed.repartition(len(shards) * files_per_shard, "shard", part).write.partitionBy("shard").parquet(path)


def place_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard of every document: doc_id, slot, shard."""
    return assign_shards(read(spark, data_dir, "documents").select("doc_id"), "doc_id")
