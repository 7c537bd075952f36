"""Exact deduplication against an index of known texts.

The distinct digests are split into shards of bounded size. Each shard gets a
minimal perfect hash: a function that sends its n digests to the slots 0 to
n-1, stored in a few bits each. A slot holds the full digest, so that a text
which isn't in the index is recognised, and tells which row of the equal ones
stays. Rows find their slot without a join on the digest: a shard that many
rows ask for is copied to as many tasks as its rows need, so one text that
makes up a third of the corpus is no burden to any task.
"""

from __future__ import annotations

import io

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opinio.llm.tables import ascii_lower, read
from opinio.session import cut_lineage

#: Digests in a shard, and rows that one copy of a shard serves.
SHARD_DIGESTS = 20_000
ROWS_PER_COPY = 20_000
FOUND = "doc_id long, row long, digest binary, keep_id long, keep_row long, group_size long"


def text_digest(text) -> F.Column:
    """SHA-256 in hex of the text with A-Z lower-cased; null counts as empty."""
    return F.sha2(ascii_lower(F.coalesce(text, F.lit(""))), 256)


def positions(halves: np.ndarray, level: int, size: int) -> np.ndarray:
    """Place of each digest at one level of the hash; ``halves`` holds two 64-bit words of each."""
    mixed = (halves[:, 0] ^ np.uint64(0x9E3779B97F4A7C15 * (level + 1) % 2 ** 64)) * np.uint64(0xBF58476D1CE4E5B9) + halves[:, 1]
    return ((mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x94D049BB133111EB) >> np.uint64(20)) % np.uint64(size)


def words_of(digests: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digests), dtype="<u8").reshape(-1, 4)


def build_table(digests: list[bytes], values: dict[str, np.ndarray]) -> bytes:
    """Minimal perfect hash over distinct digests with their slots, as bytes.

    At each level the digests that fall on a place of their own settle there,
    and the rest try the next level. The rank of a settled place is the slot.
    """
    words = words_of(digests)
    left, levels, owners = np.arange(len(words)), [], []
    while len(left):
        size = 2 * len(left)
        at = positions(words[left, :2], len(levels), size)
        alone = np.bincount(at.astype(np.int64), minlength=size)[at.astype(np.int64)] == 1
        bits = np.zeros(size, dtype=bool)
        bits[at[alone].astype(np.int64)] = True
        levels.append(bits)
        owners.append(left[alone][np.argsort(at[alone])])
        left = left[~alone]
    order = np.concatenate(owners)
    out = io.BytesIO()
    np.savez(out, bits=np.packbits(np.concatenate(levels)), sizes=np.array([len(b) for b in levels]),
             digests=words[order], **{k: v[order] for k, v in values.items()})
    return out.getvalue()


class Table:
    """A shard's table, opened for lookups."""

    def __init__(self, blob: bytes):
        self.data = dict(np.load(io.BytesIO(blob)))
        sizes = self.data["sizes"]
        self.starts = np.concatenate([[0], np.cumsum(sizes)])
        self.bits = np.unpackbits(self.data["bits"], count=int(self.starts[-1])).astype(bool)
        self.rank = np.cumsum(self.bits) - 1

    def slots(self, digests: list[bytes]) -> np.ndarray:
        """Slot of each digest, or -1 for those that the table doesn't hold."""
        words = words_of(digests)
        slots, left = np.full(len(words), -1), np.arange(len(words))
        for level, size in enumerate(self.data["sizes"]):
            at = positions(words[left, :2], level, int(size)).astype(np.int64) + self.starts[level]
            hit = self.bits[at]
            slots[left[hit]] = self.rank[at[hit]]
            left = left[~hit]
        same = (self.data["digests"][slots] == words).all(axis=1)
        return np.where(same & (slots >= 0), slots, -1)


def build_index(rows: DataFrame) -> DataFrame:
    """Index of the distinct digests in ``rows`` (doc_id, row, digest): one row a shard, with its table.

    Of equal digests the largest doc_id wins, then the largest row number;
    null is below every doc_id.
    """
    groups = rows.groupBy("digest").agg(F.max(F.struct("doc_id", "row")).alias("keep"), F.count("*").alias("group_size"))
    shards = max(1, -(-rows.select(F.approx_count_distinct("digest")).first()[0] // SHARD_DIGESTS))
    groups = groups.select("digest", F.col("keep.doc_id").alias("keep_id"), F.col("keep.row").alias("keep_row"), "group_size",
                           F.pmod(F.xxhash64("digest"), F.lit(shards)).alias("shard"))

    def build(group: pd.DataFrame) -> pd.DataFrame:
        ids = group["keep_id"]
        table = build_table(group["digest"].tolist(), {
            "keep_id": ids.fillna(0).to_numpy(np.int64), "no_id": ids.isna().to_numpy(),
            "keep_row": group["keep_row"].to_numpy(np.int64), "group_size": group["group_size"].to_numpy(np.int64)})
        return pd.DataFrame({"shard": [group["shard"].iloc[0]], "shards": [shards], "asked": [int(group["group_size"].sum())], "table": [table]})

    return cut_lineage(groups.groupBy("shard").applyInPandas(build, "shard long, shards long, asked long, table binary"))


def look_up(rows: DataFrame, index: DataFrame) -> DataFrame:
    """``rows`` (doc_id, row, digest) with keep_id, keep_row and group_size; group_size is null for digests not in the index."""
    first = index.select("shards").first()
    if first is None:
        return rows.select("*", *[F.lit(None).cast("long").alias(c) for c in ("keep_id", "keep_row", "group_size")])
    rows = rows.withColumn("shard", F.pmod(F.xxhash64("digest"), F.lit(first[0])))
    asked = rows.groupBy("shard").agg(F.ceil(F.count("*") / ROWS_PER_COPY).alias("copies"))
    none = lambda kind, name: F.lit(None).cast(kind).alias(name)
    asking = (rows.join(asked, "shard")
              .select("shard", F.pmod(F.xxhash64("row"), F.col("copies")).alias("copy"), F.lit(1).alias("kind"), "doc_id", "row", "digest", none("binary", "table")))
    tables = (index.join(asked, "shard").withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)))
              .select("shard", "copy", F.lit(0).alias("kind"), none("long", "doc_id"), none("long", "row"), none("binary", "digest"), "table"))
    met = tables.unionByName(asking).repartition("shard", "copy").sortWithinPartitions("shard", "copy", "kind")

    def answer(batches):
        table = None
        for batch in batches:
            starts = np.flatnonzero((batch["kind"] == 0).to_numpy())
            for at, to in zip([0, *starts], [*starts, len(batch)]):
                part = batch.iloc[at:to]
                if len(part) and part["kind"].iloc[0] == 0:
                    table, part = Table(part["table"].iloc[0]), part.iloc[1:]
                if not len(part):
                    continue
                slots = table.slots(part["digest"].tolist())
                known = slots >= 0
                value = lambda name, also=True: pd.array(np.where(known, table.data[name][slots], 0), "Int64").copy()
                out = part[["doc_id", "row", "digest"]].assign(**{c: value(c) for c in ("keep_id", "keep_row", "group_size")})
                out.loc[~known | table.data["no_id"][slots], "keep_id"] = pd.NA
                out.loc[~known, ["keep_row", "group_size"]] = pd.NA
                yield out

    return met.mapInPandas(answer, FOUND)


def find_copies(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """For every row of ``docs`` which row of the equal texts stays: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they are identical after lower-casing A-Z; null counts
    as empty. The row with the largest doc_id stays; of rows that repeat with
    the same doc_id, one does. ``known`` holds documents of earlier loads:
    rows whose text is among them are dropped in favour of the known row, and
    the others are grouped with each other.
    """
    def keyed(table: DataFrame) -> DataFrame:
        return cut_lineage(table.select(F.col("doc_id").cast("long").alias("doc_id"), F.monotonically_increasing_id().alias("row"),
                                        F.unhex(text_digest(F.col("text"))).alias("digest")))

    def decided(found: DataFrame, kept) -> DataFrame:
        return found.select("doc_id", "keep_id", "group_size", kept.alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))

    rows = keyed(docs)
    if known is None:
        return decided(look_up(rows, build_index(rows)), F.col("row") == F.col("keep_row"))
    found = cut_lineage(look_up(rows, build_index(keyed(known))))
    new = found.where("group_size is null").select("doc_id", "row", "digest")
    return (decided(found.where("group_size is not null"), F.lit(False))
            .unionByName(decided(look_up(new, build_index(new)), F.col("row") == F.col("keep_row"))))


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts."""
    stay = find_copies(docs).where("kept").select(F.col("keep_id").alias("_keep_id"), F.col("text_sha256").alias("_digest"))
    own = docs.withColumn("_digest_own", text_digest(F.col("text")))
    joined = own.join(stay, (own["_digest_own"] == stay["_digest"]) & own["doc_id"].eqNullSafe(stay["_keep_id"]), "left_semi")
    return joined.dropDuplicates(["doc_id", "_digest_own"]).select(*docs.columns)


def find_document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of the equal documents stays, for every document."""
    return find_copies(read(spark, data_dir, "documents"))
