"""Mixing sources to target weights by dependent rounding.

Every document of a source should be taken the same, usually fractional,
number of times. Rounding each by itself would let the total drift. Here they
trade words in pairs: one side gains what the other gives up until one of them
has a whole number of copies. A source's taken words so stay at their
target but for one last document, and each document keeps its expected number
of copies. Only where a document is so long that the shorter ones of its source
can't make up for it, the target goes first: it is taken or left as they allow.
Buckets of documents do this side by side; the one fractional
document that each leaves goes on to the next round with those of 64 other
buckets, until one a source is left.
"""

from __future__ import annotations

import random

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opinio.llm.tables import read, word_count
from opinio.session import cut_lineage

WEIGHTS = (1, 2, 3)
MOST_COPIES = 3
BUCKET_ROWS = 5_000
FAN_IN = 64
UNIT = "source string, key long, doc_id long, words long, part double, copies long, bucket long"


def source_targets(sizes: dict, weights: dict, most: float = MOST_COPIES) -> dict:
    """Words to take from each source.

    All words are shared out by weight. No source gives more than ``most``
    times its size; what it can't give goes to the others by their weights.
    """
    left, open_sources, targets = float(sum(sizes.values())), set(sizes), {}
    while open_sources:
        share = left / sum(weights[s] for s in open_sources)
        full = [s for s in open_sources if share * weights[s] > most * sizes[s]]
        if not full:
            return targets | {s: share * weights[s] for s in open_sources}
        for s in full:
            targets[s] = float(most * sizes[s])
            left -= targets[s]
        open_sources -= set(full)
    return targets


def transfer(words: float, part: float, other_words: float, other_part: float, draw: float) -> tuple[float, float]:
    """Move words between two units, at random and fair to both, until one has a whole number of copies."""
    up = min((1 - part) * words, other_part * other_words)
    down = min(part * words, (1 - other_part) * other_words)
    moved = up if draw * (up + down) < down or down == 0 else -down
    snap = lambda p: float(round(p)) if abs(p - round(p)) < 1e-9 else p
    return snap(part + moved / words), snap(other_part - moved / other_words)


def trade(units: pd.DataFrame, seed: int) -> pd.DataFrame:
    """Round the fractional ``part`` of all units but at most one, keeping the sum of words x (copies + part).

    At first all units of a source have the same part. Then each, from the
    longest on, trades with all shorter ones together, so that many short
    documents make up for a long one and the one left over tends to be short.
    A document too long for the others to make up for both ways goes the way
    that they can.
    Units left over from earlier rounds trade two at a time.
    """
    units = units.sort_values(["words", "key", "doc_id"], ascending=[False, True, True], kind="stable")
    rng = random.Random(seed)
    words, part = units["words"].tolist(), units["part"].tolist()
    if len(set(part)) == 1 and part[0] > 0:
        rest, common = float(sum(words)), part[0]
        for i in range(len(words)):
            rest -= words[i]
            part[i] = common
            if rest > 0 and 0 < common < 1:
                taken, left = (1 - common) * words[i] <= common * rest, common * words[i] <= (1 - common) * rest
                draw = rng.random() if taken == left else 0.0 if taken else 1.0
                part[i], common = transfer(words[i], common, rest, common, draw)
    i = None
    for j in range(len(words)):
        if 0 < part[j] < 1:
            if i is not None:
                part[i], part[j] = transfer(words[i], part[i], words[j], part[j], rng.random())
            i = next((k for k in (j, i) if k is not None and 0 < part[k] < 1), None)
    whole = [int(p) for p in part]
    return units.assign(part=[p - w for p, w in zip(part, whole)], copies=units["copies"] + whole)


def rounded(units: DataFrame, most_rows: int) -> DataFrame:
    """``units`` with whole ``copies``, through as many rounds as the largest source needs."""
    def one_round(group: pd.DataFrame) -> pd.DataFrame:
        return trade(group, int(group["key"].min()))

    done, buckets = [], max(1, -(-most_rows // BUCKET_ROWS))
    while True:
        units = cut_lineage(units.groupBy("source", "bucket").applyInPandas(one_round, UNIT))
        done.append(units.where("part = 0"))
        units = units.where("part > 0")
        if buckets == 1:
            break
        buckets = -(-buckets // FAN_IN)
        units = units.withColumn("bucket", F.floor(F.col("bucket") / FAN_IN))
    done.append(units.withColumn("copies", F.col("copies") + F.round("part").cast("long")))
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out


def mix_units(rows: DataFrame, weights=None, most: int = MOST_COPIES) -> DataFrame:
    """Copies to take of each row of ``rows`` (source, key, doc_id, words): adds source_size, target and copies.

    ``weights`` gives each source's weight; by default the sources weigh 1, 2,
    3 and so on again in order of their names, null last. The driver sees one
    total for each source, as the weights are stated for each. Rows without
    words take part too: they are taken by their own chance.
    """
    found = rows.groupBy("source").agg(F.sum("words").alias("words"), F.count("*").alias("n")).collect()
    found.sort(key=lambda r: (r["source"] is None, (r["source"] or "").encode("utf-8")))
    sizes = {r["source"]: r["words"] for r in found}
    weights = weights or {r["source"]: WEIGHTS[i % len(WEIGHTS)] for i, r in enumerate(found)}
    targets = source_targets(sizes, weights, most)
    plan = rows.sparkSession.createDataFrame(
        [(r["source"], r["words"], targets[r["source"]], targets[r["source"]] / r["words"] if r["words"] else 1.0,
          max(1, -(-r["n"] // BUCKET_ROWS))) for r in found],
        "of string, source_size long, target double, rate double, buckets long")
    planned = rows.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    whole = F.floor(F.col("rate") + 1e-12)
    units = planned.select("source", "key", "doc_id", "words", F.greatest(F.lit(0.0), F.col("rate") - whole).alias("part"),
                           whole.cast("long").alias("copies"), F.pmod(F.col("key"), F.col("buckets")).alias("bucket"))
    chance = F.pmod(F.xxhash64("key", F.lit("empty")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    empty = units.where("words = 0").withColumn("copies", F.col("copies") + (chance < F.col("part")).cast("long"))
    full = rounded(units.where("words > 0"), max((r["n"] for r in found), default=0))
    return (full.unionByName(empty).join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("of")))
            .select("source", "key", "doc_id", "words", "source_size", "target", "copies"))


def units_of(docs: DataFrame, key) -> DataFrame:
    return docs.select(F.col("source").cast("string").alias("source"), key.alias("key"),
                       F.col("doc_id").cast("long").alias("doc_id"), word_count(F.col("text")).alias("words"))


def mix_documents(docs: DataFrame, weights=None) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as the mix takes it, with the columns of ``docs``.

    Rows that are equal in doc_id, source and text are taken equally often.
    """
    key = F.xxhash64("doc_id", "source", "text")
    units = units_of(docs, key).groupBy("source", "key", "doc_id").agg(F.sum("words").alias("words"))
    copies = mix_units(units, weights).where("copies > 0").select(F.col("key").alias("_mix_key"), F.col("copies").alias("_mix_copies"))
    taken = docs.withColumn("_mix_key", key).join(copies, "_mix_key")
    return taken.withColumn("_mix_copy", F.explode(F.sequence(F.lit(1), F.col("_mix_copies")))).select(*docs.columns)


def mix_all_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes of every document: doc_id, size, source_size, target, taken."""
    mixed = mix_units(units_of(read(spark, data_dir, "documents"), F.xxhash64("doc_id", F.lit("mix"))))
    return mixed.select("doc_id", F.col("words").alias("size"), "source_size", "target",
                        (F.col("copies") * F.col("words")).alias("taken"), "copies")
