"""Exact top-k search by inner product, with score bounds that spare most of the work.

Vectors are kept by component, as posting lists are: one list for each
component, in blocks of vectors. For a query each list has an upper bound on
what it can add to a score. While a query's k-th best score so far is out of
reach of its weakest lists together, those lists are non-essential: only the
others are traversed, and the weak ones are probed for the few vectors that
can still make the top k. Shards of vectors are searched side by side and
their top lists merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opinio.llm.tables import read

K = 20
SCALE = 64
#: Vectors in a block, and queries in a block: each block of queries meets all vectors.
BLOCK, QUERIES = 4096, 8192
#: Vectors are searched side by side in shards of so many, and in LEAST_SHARDS at least.
SHARD_ROWS, LEAST_SHARDS = 1 << 20, 8
PACKED = "asked long, shard long, kind int, ids binary, width long, data binary"


def packed(asked: int, shard: int, kind: int, ids: list, vectors: list) -> pd.DataFrame:
    """One row that holds vectors, scaled, floored and laid out by component."""
    width = max(map(len, vectors))
    data = np.zeros((width, len(vectors)))
    for i, v in enumerate(vectors):
        data[:len(v), i] = np.floor(SCALE * np.asarray(v, dtype=np.float64))
    return pd.DataFrame({"asked": [asked], "shard": [shard], "kind": [kind], "ids": [np.array(ids, np.int64).tobytes()],
                         "width": [width], "data": [data.tobytes()]})


def pack_queries(group: pd.DataFrame) -> pd.DataFrame:
    """A block of queries, in an order that every run repeats: a query is known by its place."""
    group = group.sort_values(["vec_id", "digest"])
    return packed(int(group["asked"].iloc[0]), 0, 0, group["vec_id"].tolist(), group["embedding"].tolist())


def pack_blocks(batches, shards: int):
    """Blocks of vectors, each on the shard that its first id falls on."""
    for batch in batches:
        for at in range(0, len(batch), BLOCK):
            ids, vectors = (batch[c].iloc[at:at + BLOCK].tolist() for c in ("vec_id", "embedding"))
            yield packed(0, (ids[0] * 0x9E3779B1 >> 7) % shards, 1, ids, vectors)


def unpack(row) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(row.ids, np.int64), np.frombuffer(row.data, np.float64).reshape(row.width, -1)


def exact(a: np.ndarray, b: np.ndarray):
    """``a`` and ``b`` in a type in which their inner products are exact: doubles below 2**53, else Python's integers."""
    if len(a) * float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) < 2.0 ** 53:
        return a, b
    whole = np.vectorize(int, otypes=[object])
    return whole(a), whole(b)


class Search:
    """Top lists of a block of queries over the blocks of vectors met so far."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int):
        self.ids, self.queries, self.k = ids, queries, k
        self.best = [(np.empty(0, np.int64), np.empty(0)) for _ in ids]

    def add(self, ids: np.ndarray, lists: np.ndarray) -> None:
        width = min(len(lists), len(self.queries))
        queries, lists = exact(self.queries[:width], lists[:width])
        high = np.maximum(lists.max(axis=1), 0)[:, None] if width else lists
        low = np.minimum(lists.min(axis=1), 0)[:, None] if width else lists
        bounds = np.maximum(queries * high, queries * low)
        for i, own in enumerate(self.ids):
            best, scores = self.best[i]
            query, near = queries[:, i], np.flatnonzero(ids != own)
            if len(scores) < self.k:
                score = query @ lists[:, near]
            else:
                order = np.argsort(bounds[:, i])
                reach = np.cumsum(bounds[order, i])
                weak = int(np.searchsorted(reach, scores[-1], side="left"))
                strong, rest = order[weak:], order[:weak]
                score = query[strong] @ lists[strong]
                near = near[score[near] + (reach[weak - 1] if weak else 0) >= scores[-1]]
                score = score[near] + query[rest] @ lists[np.ix_(rest, near)]
            best, scores = np.concatenate([best, ids[near]]), np.concatenate([scores, score])
            if len(scores) > 4 * self.k:
                few = scores >= np.partition(scores, len(scores) - self.k)[-self.k]
                best, scores = best[few], scores[few]
            top = np.lexsort((best, -scores))[:self.k]
            self.best[i] = best[top], scores[top]

    def found(self) -> pd.DataFrame:
        n = [len(b) for b, _ in self.best]
        most = np.iinfo(np.int64).max
        return pd.DataFrame({"query_id": np.repeat(self.ids, n), "place": np.repeat(np.arange(len(n)), n), "vec_id": np.concatenate([b for b, _ in self.best]),
                             "score": [max(-most, min(most, int(s))) for _, scores in self.best for s in scores]})


def top_k(vectors: DataFrame, queries: DataFrame, k: int = K) -> DataFrame:
    """The ``k`` best rows of ``vectors`` for each row of ``queries``: query_id, rank, vec_id, score.

    Both have ``vec_id`` and ``embedding``. Components are scaled and floored,
    and a score is the inner product of the whole numbers; missing components
    of a shorter vector count as 0. Ties go to the smaller vec_id. A query
    isn't compared with the row of its own vec_id. Query rows that repeat are
    one query; a vec_id with different vectors is one query for each of them,
    each with its own ranks from 1 on. Rows with a null vec_id or
    vector, or a component that is null or, once scaled, not finite, take no
    part; a row that repeats can be found as often as it stands there.
    """
    sound = F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & F.coalesce(
        F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) * SCALE < float("inf"))), F.lit(False))
    clean = lambda rows: rows.where(sound).select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    queries, vectors = clean(queries).distinct().withColumn("digest", F.xxhash64("embedding")), clean(vectors)
    shards = max(LEAST_SHARDS, -(-vectors.count() // SHARD_ROWS))
    groups = max(1, -(-queries.count() // QUERIES))
    asked = queries.withColumn("asked", F.pmod(F.xxhash64("vec_id"), F.lit(groups))).groupBy("asked").applyInPandas(pack_queries, PACKED)
    blocks = vectors.mapInPandas(lambda batches: pack_blocks(batches, shards), PACKED)
    met = (asked.withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))))
           .unionByName(blocks.withColumn("asked", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long")))))
           .repartition("asked", "shard").sortWithinPartitions("asked", "shard", "kind"))

    def search(batches):
        current = None
        for batch in batches:
            for row in batch.itertuples():
                if row.kind == 0:
                    if current:
                        yield current.found()
                    current = Search(*unpack(row), k)
                elif current:
                    current.add(*unpack(row))
        if current:
            yield current.found()

    found = met.mapInPandas(search, "query_id long, place long, vec_id long, score long")
    order = Window.partitionBy("query_id", "place").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 rows most like each row whose vec_id is divisible by 20, among all others."""
    vectors = read(spark, data_dir, "embeddings")
    return top_k(vectors, vectors.where("vec_id % 20 = 0"))
