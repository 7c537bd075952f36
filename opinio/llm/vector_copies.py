"""Near copies among embedding vectors, found through the reference points nearest to them.

Some vectors of the table serve as reference points, or pivots. Each vector is
described by its few nearest pivots, and each pivot lists the vectors that it
describes. Vectors that point the same way share most of their pivots, so only
pairs on a common list that share several pivots are compared.

Lists would not help within a very large group of near copies, as all of its
members stand on the same ones. Such a group shows in a sample of the vectors.
Its middle becomes a centre: vectors within half the permitted angle of one
centre are all near copies of each other, without a comparison. A member is
compared only with vectors outside that are near enough to the centre to have
a link inside.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opinio.llm.components import connected_components
from opinio.llm.tables import read
from opinio.session import cut_lineage

#: Distinct vectors that pivots and centres are chosen from.
SAMPLE = 20_000
#: Pivots that describe a vector, and how many of them a pair must share.
NEAREST, SHARED = 8, 2
#: Most pivots; below that, four times the square root of the number of vectors.
PIVOTS = 16_384
#: Pivots closer together than this would split the copies around them.
APART = 0.8
#: Vectors of the sample that a centre must have around it.
CROWD = 16
#: Vectors of one side that a task compares at once.
BLOCK = 2048
#: What rounding to 16 bits may change in the cosine of two vectors.
ROUNDING = 0.0011
FOUND = "a long, b long, links long"


def unit(vectors, width: int) -> np.ndarray:
    """Vectors as rows of length 1, filled up with zeros to ``width``."""
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v
    out /= np.abs(out).max(axis=1, keepdims=True)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def choose_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """The first ``count`` vectors of the sample that are far enough from those before them."""
    chosen = np.empty((min(count, len(sample)), sample.shape[1]))
    n = 0
    for v in sample:
        if n == len(chosen):
            break
        if not n or (chosen[:n] @ v).max() < APART:
            chosen[n], n = v, n + 1
    return chosen[:n]


def choose_centres(sample: np.ndarray, half: float) -> np.ndarray:
    """Middles of the crowds in the sample, the largest crowd first; ``half`` is the cosine of half the permitted angle."""
    centres, left = [], sample
    around = np.concatenate([(left[i:i + 1000] @ left.T >= half).sum(axis=1) for i in range(0, len(left), 1000)] or [np.zeros(0)])
    for i in np.argsort(-around, kind="stable"):
        if around[i] < CROWD:
            break
        near = left[left @ sample[i] >= half]
        if len(near) >= CROWD:
            middle = near.sum(axis=0)
            centres.append(middle / np.linalg.norm(middle))
            left = left[(left @ centres[-1] < half) & (left @ sample[i] < half)]
    return np.array(centres).reshape(-1, sample.shape[1])


def join_linked(a: np.ndarray, b: np.ndarray, count: int) -> np.ndarray:
    """For each of ``count`` points the smallest one that links lead to."""
    first = np.arange(count)
    while True:
        low, before = np.minimum(first[a], first[b]), first.copy()
        np.minimum.at(first, a, low)
        np.minimum.at(first, b, low)
        first = first[first]
        if (first == before).all():
            return first


def compare(group: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """Links in a part of a list: linked rows (links 0), the number of links of a row (b is null), and pairs left open (links -1)."""
    pivot, side = int(group["list"].iloc[0]), group["side"].to_numpy()
    vectors = np.stack([np.frombuffer(v, np.float16) for v in group["vector"]]).astype(np.float32)
    with_itself = pivot >= 0 and group["i"].iloc[0] == group["j"].iloc[0]
    candidate = np.triu(np.ones((len(side), len(side)), bool), 1) if with_itself else side[:, None] < side[None, :]
    if pivot >= 0:
        own, size = np.concatenate(group["pivots"].to_numpy()), len(group["pivots"].iloc[0])
        row = np.repeat(np.arange(len(group)), size)
        order = np.argsort(own, kind="stable")
        values, starts = np.unique(own[order], return_index=True)
        common = np.zeros(candidate.shape, np.int16)
        for value, on_list in zip(values, np.split(row[order], starts[1:])):
            # A pair belongs to the first list that it shares.
            common[np.ix_(on_list, on_list)] += 1 if value >= pivot else 1000
        candidate &= (common >= min(SHARED, size)) & (common < 1000)
    cosine = vectors @ vectors.T
    a, b = np.nonzero(candidate & (cosine >= similarity - ROUNDING))
    sure = cosine[a, b] >= similarity + ROUNDING
    same, node, rows = (group[c].to_numpy() for c in ("same", "node", "n"))
    opened = pd.DataFrame({"a": same[a[~sure]], "b": same[b[~sure]], "links": -1})
    a, b = a[sure], b[sure]
    links = np.zeros(len(group), np.int64)
    np.add.at(links, a, rows[b])
    np.add.at(links, b, rows[a])
    first = join_linked(a, b, len(group))
    tied, counted = node != node[first], links > 0
    return pd.concat([opened, pd.DataFrame({"a": node[tied], "b": node[first[tied]], "links": 0}),
                      pd.DataFrame({"a": same[counted], "b": None, "links": links[counted]})]).astype({"b": "Int64"})


def cosine(x, y):
    """Cosine of two array columns in double precision."""
    def dot(p, q):
        return F.aggregate(F.zip_with(p, q, lambda a, b: F.coalesce(a.cast("double") * b.cast("double"), F.lit(0.0))),
                           F.lit(0.0), lambda total, v: total + v)
    return dot(x, y) / F.sqrt(dot(x, x)) / F.sqrt(dot(y, y))


def similar_vectors(vectors: DataFrame, similarity: float = 0.9) -> DataFrame:
    """The near copies of every row of ``vectors`` (vec_id, embedding): vec_id, n_links, component_id, kept.

    Rows are linked when the cosine of their vectors is ``similarity`` or more.
    ``n_links`` counts the other rows linked with a row, equal vectors included;
    ``component_id`` is the smallest vec_id that links lead to, and the rows that
    have it are kept. No pair below ``similarity`` is linked. Pairs just above it
    may be missed if they share too few pivots; equal vectors and members of
    large groups never are.

    Vectors that are null, empty or zero, or hold a null or a number that isn't
    finite, are linked with nothing. A shorter vector counts as filled up with
    zeros. Rows without a vec_id are linked like others, but name no component.
    """
    spark = vectors.sparkSession
    usable = F.coalesce(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                        & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    rows = rows.withColumn("same", F.when(usable, F.xxhash64("embedding")))
    distinct = cut_lineage(rows.where("same is not null").groupBy("same")
                           .agg(F.first("embedding").alias("embedding"), F.min("vec_id").alias("first_id"), F.count("*").alias("n")))
    size = distinct.agg(F.count("*").alias("rows"), F.coalesce(F.max(F.size("embedding")), F.lit(1)).alias("width")).first()
    width, half = size["width"], np.arccos(similarity) / 2 - 1e-6
    reach = np.cos(min(np.arccos(similarity) + half + 1e-6, np.pi))
    sample = unit([r[0] for r in distinct.orderBy("same").limit(SAMPLE).select("embedding").collect()], width)
    model = spark.sparkContext.broadcast((choose_pivots(sample, min(PIVOTS, int(4 * size["rows"] ** 0.5) + 1)), choose_centres(sample, np.cos(half))))

    def place(batches):
        pivots, centres = model.value
        nearest = min(NEAREST, len(pivots))
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                part = batch.iloc[at:at + BLOCK]
                own = unit(part["embedding"].tolist(), width)
                to_centre = own @ centres.T if len(centres) else np.full((len(own), 1), -2.0)
                crowd = np.where(to_centre.max(axis=1) >= np.cos(half), to_centre.argmax(axis=1), -1)
                # Two crowds compare once: members of the first one visit the second.
                visits = (to_centre >= reach) & (np.arange(to_centre.shape[1]) > crowd[:, None])
                order = np.argsort(-(own @ pivots.T), axis=1, kind="stable")[:, :nearest]
                yield pd.DataFrame({"same": part["same"], "n": part["n"], "first_id": part["first_id"], "crowd": crowd,
                                    "pivots": list(order.astype(np.int32)), "visits": [np.flatnonzero(v).astype(np.int32) for v in visits],
                                    "vector": [v.tobytes() for v in own.astype(np.float16)]})

    placed = cut_lineage(distinct.mapInPandas(
        place, "same long, n long, first_id long, crowd int, pivots array<int>, visits array<int>, vector binary"))
    crowds = placed.where("crowd >= 0").groupBy("crowd").agg(F.min("same").alias("node"), F.sum("n").alias("members"))
    placed = placed.join(F.broadcast(crowds), "crowd", "left").withColumn("node", F.coalesce("node", "same"))

    # The list of a pivot is compared with itself, that of a centre (a negative number) with its visitors.
    entry = ["same", "node", "n", "pivots", "vector"]
    listed = placed.where("crowd < 0").select(
        F.explode(F.slice(F.array_sort("pivots"), 1, F.greatest(F.size("pivots") - SHARED + 1, F.lit(1)))).alias("list"), F.lit(0).alias("side"), *entry)
    visitors = placed.select(F.explode("visits").alias("list"), F.lit(1).alias("side"), *entry).withColumn("list", -1 - F.col("list"))
    visited = F.broadcast(visitors.select("list").distinct())
    members = placed.where("crowd >= 0").select((-1 - F.col("crowd")).alias("list"), F.lit(0).alias("side"), *entry).join(visited, "list", "left_semi")
    entries = listed.unionByName(visitors).unionByName(members)
    # One row for each pivot and centre, so never more than the sample allows.
    sizes = (entries.groupBy("list").agg(F.ceil(F.count_if(F.col("side") == 0) / BLOCK).alias("left"), F.ceil(F.count_if(F.col("side") == 1) / BLOCK).alias("right")))
    entries = entries.join(F.broadcast(sizes), "list")
    block = lambda count: F.pmod(F.xxhash64("same"), F.greatest(count, F.lit(1))).alias("own")
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(count, F.lit(1)) - 1)).alias("other")
    inside = (entries.where("list >= 0").select("list", *entry, block(F.col("left")), every(F.col("left")))
              .select("list", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), (F.col("own") > F.col("other")).cast("int").alias("side"), *entry))
    across = (entries.where("list < 0 and side = 0").select("list", "side", *entry, block(F.col("left")), every(F.col("right")))
              .select("list", F.col("own").alias("i"), F.col("other").alias("j"), "side", *entry)
              .unionByName(entries.where("list < 0 and side = 1").select("list", "side", *entry, block(F.col("right")), every(F.col("left")))
                           .select("list", F.col("other").alias("i"), F.col("own").alias("j"), "side", *entry)))
    found = cut_lineage(inside.unionByName(across).groupBy("list", "i", "j").applyInPandas(lambda group: compare(group, similarity), FOUND))

    one = distinct.join(placed.select("same", "node"), "same").select("same", "node", "n", "embedding")
    opened = (found.where("links = -1").join(one.toDF("a", "node_a", "n_a", "x"), "a").join(one.toDF("b", "node_b", "n_b", "y"), "b")
              .where(cosine(F.col("x"), F.col("y")) >= similarity))
    opened = cut_lineage(opened.select("a", "b", "node_a", "node_b", "n_a", "n_b"))
    links = (found.where("links > 0").select("a", "links").unionByName(opened.select("a", F.col("n_b").alias("links")))
             .unionByName(opened.select(F.col("b").alias("a"), F.col("n_a").alias("links"))).groupBy("a").agg(F.sum("links").alias("links")))
    groups = connected_components(found.where("links = 0").select("a", "b").unionByName(opened.select(F.col("node_a").alias("a"), F.col("node_b").alias("b"))))
    rooted = placed.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    lowest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = (rooted.join(lowest, "root").join(links.withColumnRenamed("a", "same"), "same", "left")
             .select("same", "component_id", (F.coalesce("members", "n") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))
    return (rows.drop("embedding").where("same is not null").join(named, "same").select("vec_id", "n_links", "component_id")
            .unionByName(rows.where("same is null").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def find_embedding_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near copies among all embeddings, from a cosine of 0.9 on."""
    return similar_vectors(read(spark, data_dir, "embeddings"))
