"""What each filter of a chain removes, for every order in which the filters could run.

Which filter removes a document depends only on the set of filters that it
fails and on the order. So documents are counted by that set first, and the
orders are worked out on the few sets that there are: the filter that removes
a set is the one with the smallest position among those it fails.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opinio.llm.tables import WORD, read, word_count

COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def removal_steps(masks: np.ndarray, filters: int) -> tuple[np.ndarray, np.ndarray]:
    """All orders of the filters, and the step at which each order removes each mask (``filters`` if it never does)."""
    orders = np.array(list(permutations(range(filters))), int).reshape(-1, filters)
    position = np.argsort(orders, axis=1)
    passes = np.where(masks[:, None] >> np.arange(filters) & 1, 0, filters)
    steps = np.full((len(masks), len(orders)), filters)
    for f in range(filters):
        np.minimum(steps, passes[:, f:f + 1] + position[None, :, f], out=steps)
    return orders, steps


def audit_orders(group: pd.DataFrame, names: str) -> pd.DataFrame:
    """The report of one part; ``group`` has a row for each mask with its rows, good ones and toxic ones."""
    masks, size = group["mask"].to_numpy(), len(names)
    orders, steps = removal_steps(masks, size)
    number = np.broadcast_to(np.arange(len(orders)), steps.shape)

    def scatter(weights) -> np.ndarray:
        out = np.zeros((len(orders), size + 1), np.int64)
        np.add.at(out, (number, steps), np.broadcast_to(weights.to_numpy()[:, None], steps.shape))
        return out[:, :size]

    rows = group["n"].to_numpy()
    fails = np.array([rows[masks >> f & 1 == 1].sum() for f in range(size)], np.int64)
    alone = np.array([rows[masks == 1 << f].sum() for f in range(size)], np.int64)
    removed = scatter(group["n"])
    total = np.zeros(size, np.int64)
    np.add.at(total, orders, removed)
    values = [rows.sum() - removed.cumsum(axis=1), removed, fails[orders] - removed, alone[orders],
              scatter(group["good"]), scatter(group["toxic"]), total[orders]]
    return pd.DataFrame({"part": group["part"].iloc[0], "filter_order": np.repeat(["".join(names[f] for f in o) for o in orders], size),
                         "step": np.tile(np.arange(1, size + 1), len(orders)), **{c: v.ravel() for c, v in zip(COUNTS, values)}})


def audit_filters(masks: DataFrame, names: str) -> DataFrame:
    """One row for each part, order of the filters and step, with what the filter at that step does.

    ``masks`` has the columns part, mask, n, good and toxic: how many rows of a
    part fail exactly the filters in the bits of mask, the first letter of
    ``names`` being the lowest bit, and how many of them are good or toxic. Rows
    of the same part and mask are added up. ``kept`` are the rows left after the
    step, ``removed`` those it removes, ``redundant`` those that fail its filter
    but went earlier, ``unique_fails`` those that fail no other filter,
    ``good_lost`` and ``toxic_lost`` the good and toxic ones among the removed.
    ``shapley`` adds up what the filter removes over all orders. There are as
    many orders as permutations, so ``names`` should have eight letters at most.
    """
    summed = masks.groupBy("part", "mask").agg(*[F.sum(c).cast("long").alias(c) for c in ("n", "good", "toxic")])
    schema = "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in COUNTS)
    return summed.groupBy("part").applyInPandas(lambda group: audit_orders(group, names), schema)


def text_failures(text: Column) -> Column:
    """Bits of the filters that a text fails: 1 too short, 2 repetitive, 4 many capitals, 8 markup characters."""
    distinct = F.size(F.array_distinct(F.regexp_extract_all(text, F.lit(f"({WORD})"))))
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    failures = [word_count(text) < 100, 100 * distinct < 80 * word_count(text), 100 * capitals > 10 * F.length(text), text.rlike("[#$%&*|]")]
    return sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(failures)), F.lit(0))


def failure_masks(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts of documents by language and by the filters they fail, as ``audit_filters`` takes them.

    ``docs`` has doc_id, text and lang; ``labels`` has doc_id, quality and toxic.
    The fifth filter, bit 16, is failed by a text that a smaller doc_id also has.
    Null texts count as empty and null languages as the empty one. Documents
    without a doc_id never fail the fifth filter and have no labels. Of several
    labels of one document, any that says good or toxic counts.
    """
    text = F.coalesce("text", F.lit(""))
    counted = (docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("digest"), text_failures(text).alias("mask"))
               .groupBy("doc_id", "digest", "part", "mask").agg(F.count("*").alias("n")))
    first = counted.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    # Rows without a doc_id have no partner; their digest spreads them over the tasks of the join.
    nobody = F.when(F.col("doc_id").isNull(), F.col("digest")).otherwise(F.lit(b""))
    labelled = (labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("bad"))
                .withColumn("nobody", F.lit(b"")))
    marked = counted.join(first, ["digest", "doc_id"], "left").withColumn("nobody", nobody).join(labelled, ["doc_id", "nobody"], "left")
    repeats = F.col("doc_id").isNotNull() & F.col("first").isNull()
    return (marked.withColumn("mask", F.col("mask") + F.when(repeats, 16).otherwise(0)).groupBy("part", "mask")
            .agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.coalesce("good", F.lit(0))).alias("good"), F.sum(F.col("n") * F.coalesce("bad", F.lit(0))).alias("toxic")))


def audit_document_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five common text filters remove from all documents, for each language and order of the filters."""
    return audit_filters(failure_masks(read(spark, data_dir, "documents"), read(spark, data_dir, "labels")), "ABCDE")
