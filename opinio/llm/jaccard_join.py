"""Exact join of documents whose sets of word n-grams are nearly equal.

Two sets that are similar enough differ in at most H elements. If all possible
elements are dealt into H + 1 segments, at least one segment holds the same
elements of both. So sets that share no segment need no comparison. How many
segments there are depends on a band of sizes; a set is dealt for its own band
and for that of smaller partners.

Short sets would have nearly empty segments, which many unrelated sets share.
For them half the segments do, each listed also with any one element deleted,
which still finds a partner that differs by one there. The cheaper way is
chosen for each band. Spare segments let a set leave out its nearly empty ones.

Most sets have too many n-grams of their own to have a partner at all; they are
left out first.

Sets that share a segment form families, and within a family the sets are
compared exactly, in blocks. A large family is first split up by comparing a
fixed part of all n-grams: sets that differ too much in it alone can't be linked.
"""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opinio.llm.components import connected_components
from opinio.llm.tables import read
from opinio.session import cut_lineage, free_storage, new_output_path

#: Sizes of a band span this factor.
BAND = 1.5
#: Cost of a nearly empty segment, in signatures.
EMPTY_COST = 200
#: N-grams in a block of a family, where a set counts for SMALLEST at least.
BLOCK, SMALLEST = 150_000, 100
#: Bits in the map of documents whose texts are read again.
BITMAP = 1 << 26
#: Texts whose n-grams a task holds at once.
ROWS_AT_ONCE = 1000
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def n_gram_sets(texts: list[str], size: int) -> list[np.ndarray]:
    """The distinct n-grams of each text as sorted 64-bit hashes.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A
    text of fewer than ``size`` words has its whole sequence as its one
    n-gram; one without words has none.
    """
    number = defaultdict()
    number.default_factory = number.__len__
    codes = []
    for text in texts:
        words = (text or "").encode("utf-8", "surrogatepass").lower().split()
        codes.append(np.fromiter(map(number.__getitem__, words), np.int64, len(words)))
    hashes = pd.util.hash_array(np.array([*number, None], dtype=object)[:-1], categorize=False).astype(np.uint64)
    sets = []
    for own in codes:
        words, n = hashes[own], min(size, len(own))
        grams = np.full(len(words) - n + 1 if n else 0, n, np.uint64)
        for i in range(n):
            grams = mix(grams * MULTIPLIER + words[i:len(words) - n + 1 + i])
        sets.append(np.unique(grams))
    return sets


def set_id(grams: np.ndarray) -> int:
    """A 64-bit number that stands for a whole set."""
    total = np.array([grams.sum(dtype=np.uint64), np.bitwise_xor.reduce(grams, initial=0), len(grams)], np.uint64)
    return int(mix(mix(mix(total[:1]) + total[1:2]) + total[2:]).view(np.int64)[0])


def band_of(size: int) -> int:
    """Band of a set size; band b begins at BAND ** b."""
    return int(math.log(size, BAND) + 1e-9)


def plan(band: int, percent: int) -> tuple[int, int, bool]:
    """Segments of a band, how many of them are spare, and whether one deletion is allowed in each."""
    low, high = max(1, math.ceil(BAND ** band - 1e-6)), math.ceil(BAND ** (band + 1) - 1e-6)
    differ = high * (100 - percent) // percent
    nearly_empty = lambda m: m * (1 + low / m) * math.exp(-low / m)
    enough = lambda m: nearly_empty(m) + 2 * math.sqrt(nearly_empty(m))
    spare = 0
    while spare < differ and spare < enough(differ + 1 + spare):
        spare += 1
    exact, halved = differ + 1 + spare, differ // 2 + 1
    cost = exact + EMPTY_COST * max(0, enough(exact) - spare)
    if differ and cost > high + halved + EMPTY_COST * nearly_empty(halved):
        return halved, 0, True
    return exact, spare, False


def signatures(grams: np.ndarray, percent: int, plans: dict) -> np.ndarray:
    """What two sets have in common at least once if their similarity is ``percent`` or more; ``plans`` keeps those made before."""
    found = []
    for band in range(band_of(max(1, -(-len(grams) * percent // 100))), band_of(len(grams)) + 1):
        if band not in plans:
            plans[band] = plan(band, percent)
        count, spare, deletions = plans[band]
        segment = (mix(grams + np.uint64(band)) % np.uint64(count)).astype(np.int64)
        low = np.bincount(segment, grams & np.uint64(0xFFFFFFFF), count).astype(np.uint64)
        total = low + (np.bincount(segment, grams >> np.uint64(32), count).astype(np.uint64) << np.uint64(32))
        place = mix(np.arange(count, dtype=np.uint64) + np.uint64(band << 32))
        if deletions:
            found += [mix(total * MULTIPLIER + place), mix((total[segment] - grams) * MULTIPLIER + place[segment])]
        else:
            size = np.bincount(segment, minlength=count)
            full = size > 1 if (size <= 1).sum() <= spare else slice(None)
            found.append(mix(total * MULTIPLIER + place)[full])
    return np.unique(np.concatenate(found))


def compare(sets: list[np.ndarray], percent: int, whole: np.ndarray | None = None) -> np.ndarray:
    """For each set the number of the first one that it is linked with, directly or through others.

    With ``whole``, the sizes of the whole sets, ``sets`` hold only a part of
    each, and those are linked that don't yet differ too much to be similar.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = seen[column] > 1
    owner, column = owner[shared], (np.cumsum(seen > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = 2048
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [at, at + width])
        part = np.zeros((len(sets), width), np.float32)
        part[owner[a:b], column[a:b] - at] = 1
        common += part @ part.T
    linked = np.empty(common.shape, bool)
    for at in range(0, len(sets), 256):
        rows = slice(at, at + 256)
        shared, both = common[rows].astype(np.int64), sizes[rows, None] + sizes
        if whole is None:
            linked[rows] = 100 * shared >= percent * (both - shared)
        else:
            linked[rows] = (100 + percent) * (both - 2 * shared) <= (100 - percent) * (whole[rows, None] + whole)
    del common
    first = np.full(len(sets), -1)
    for i in range(len(sets)):
        if first[i] < 0:
            reach = np.zeros(len(sets), bool)
            new = np.array([i])
            while len(new):
                reach[new] = True
                new = np.flatnonzero(linked[new].any(axis=0) & ~reach)
            first[reach] = i
    return first


def sampled_share(percent: int) -> float:
    """The part of all possible n-grams that is enough to tell most sets apart, larger than that in which similar ones may differ."""
    return min(300, 5 * (100 - percent)) / 300


def sampled(grams: np.ndarray, percent: int) -> np.ndarray:
    """The n-grams of one fixed part of all possible ones."""
    return grams[mix(grams + np.uint64(1)) % np.uint64(300) < np.uint64(round(300 * sampled_share(percent)))]


def list_signatures(same: np.ndarray, found: list[np.ndarray]) -> pd.DataFrame:
    """Rows of signature and set for the sets of one batch.

    Of the sets that share a signature only the smallest number is listed under
    it. The others are tied to that one under a key of this batch, so that no
    signature has more rows than there are batches.
    """
    signature = np.concatenate(found)
    owner = np.repeat(same, [len(f) for f in found])
    order = np.lexsort((owner, signature))
    signature, owner = signature[order], owner[order]
    new = np.append(True, signature[1:] != signature[:-1])[:len(signature)]
    first = owner[new][np.cumsum(new) - 1]
    ties = np.unique(np.stack([first, owner])[:, first != owner], axis=1)
    key = mix(ties[0].astype(np.uint64) * MULTIPLIER + same.astype(np.uint64).sum(dtype=np.uint64))
    return pd.DataFrame({"signature": np.concatenate([signature[new], key, key]).astype(np.int64),
                         "same": np.concatenate([owner[new], ties[0], ties[1]])})


def rows_of(rows: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of ``rows`` whose doc_id is the first_id of a row in ``chosen``, and perhaps a few others.

    Ids are marked in a bitmap of fixed size, so that texts that nobody needs
    aren't shuffled for a join.
    """
    bit = lambda c: F.pmod(F.xxhash64(c), F.lit(BITMAP))
    word, mark = lambda c: F.floor(bit(c) / 64), lambda c: F.expr(f"shiftleft(1L, cast(pmod(xxhash64({c}), {BITMAP}) % 64 as int))")
    bitmap = chosen.groupBy(word("first_id").alias("word")).agg(F.bit_or(mark("first_id")).alias("marks"))
    return rows.withColumn("word", word("doc_id")).join(F.broadcast(bitmap), "word").where(F.col("marks").bitwiseAND(mark("doc_id")) != 0).select(*rows.columns)


def dealt(members: DataFrame, percent: int, share: float) -> DataFrame:
    """``members`` (same, root, n) of families with the parts in which each set meets others: same, n, root, parts.

    A part takes two blocks of sets at most; ``share`` of each set is compared.
    Of a large family only sets of like sizes meet: those of one class of sizes
    and of the next.
    """
    weight = F.greatest(F.col("n") * share, F.lit(SMALLEST))
    total = members.groupBy("root").agg(F.sum(weight).alias("total"))
    width = math.log(100 / percent) + 1e-6
    members = members.join(total, "root").withColumn("kind", F.when(F.col("total") <= BLOCK, 0).otherwise(F.floor(F.log("n") / width)).cast("int"))
    order = Window.partitionBy("root").orderBy("kind")
    beside = lambda shift, step: F.when(shift("kind").over(order) == F.col("kind") + step, shift("blocks").over(order)).otherwise(0)
    kinds = (members.groupBy("root", "kind").agg(F.ceil(F.sum(weight) / BLOCK).alias("blocks"))
             .select("root", "kind", "blocks", beside(F.lead, 1).alias("above"), beside(F.lag, -1).alias("below")))
    own = F.pmod(F.xxhash64("same"), F.col("blocks"))
    part = lambda kind, next_kind, i, j: F.struct(kind.alias("kind"), F.lit(next_kind).alias("next"), i.alias("i"), j.alias("j"))
    each = lambda count, key: F.transform(F.filter(F.sequence(F.lit(0).cast("long"), F.col(count)), lambda v: v < F.col(count)), key)
    parts = F.concat(each("blocks", lambda v: part(F.col("kind"), False, F.least(own, v), F.greatest(own, v))),
                     each("above", lambda v: part(F.col("kind"), True, own, v)), each("below", lambda v: part(F.col("kind") - 1, True, v, own)))
    return members.join(kinds, ["root", "kind"]).select("same", "n", "root", parts.alias("parts"))


def similar_documents(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The group of near copies of every row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id.

    Rows are linked when the Jaccard similarity of their sets of ``size``-word
    n-grams is ``percent`` or more; ``component_id`` is the smallest doc_id
    that can be reached by links. Texts that are null or without words are
    linked with nothing. Rows that repeat are near copies of each other.
    N-grams are compared by 64-bit hashes.

    A set with a partner shares ``percent`` of its n-grams with it. So a set
    with more n-grams than the rest that no other set has is left out before
    signatures are listed; a fixed part of all n-grams is enough to find most.
    """
    def with_sets(batches):
        for batch in batches:
            for at in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.iloc[at:at + ROWS_AT_ONCE]
                sets = n_gram_sets(part["text"].tolist(), size)
                yield part, sets, np.array([set_id(s) for s in sets], np.int64)

    def measure(batches):
        for part, sets, same in with_sets(batches):
            yield pd.DataFrame({"doc_id": part["doc_id"], "n": [len(s) for s in sets], "same": same})

    def sample(batches):
        for _, sets, same in with_sets(batches):
            found = [sampled(s, percent).astype(np.int64) for s in sets]
            yield pd.DataFrame({"gram": np.concatenate(found), "same": np.repeat(same, [len(f) for f in found])})

    def name(batches):
        for part, _, same in with_sets(batches):
            yield pd.DataFrame({"same": same, "text": part["text"]})

    def sign(batches):
        plans = {}
        for part, sets, same in with_sets(batches):
            yield list_signatures(same, [signatures(s, percent, plans) for s in sets])

    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    known = cut_lineage(rows.mapInPandas(measure, "doc_id long, n long, same long"))
    classes = known.where("n > 0").groupBy("same").agg(F.min("doc_id").alias("first_id"), F.max("n").alias("n"))
    alone = (rows.mapInPandas(sample, "gram long, same long")
             .groupBy("gram").agg(F.min("same").alias("same"), F.max("same").alias("last")).where("same = last")
             .groupBy("same").agg(F.count("*").alias("alone")))
    path = new_output_path(spark, "open-classes")
    (classes.join(alone, "same", "left").where(100 * F.coalesce("alone", F.lit(0)) <= (100 - percent) * F.col("n"))
     .select("same", "first_id", "n").write.parquet(path))
    open_classes = spark.read.parquet(path)
    free_storage(spark)
    texts = cut_lineage(rows_of(rows, open_classes).mapInPandas(name, "same long, text string").join(open_classes.select("same"), "same", "left_semi")
                        .groupBy("same").agg(F.first("text").alias("text")))
    free_storage(spark)

    entries = texts.mapInPandas(sign, "signature long, same long")
    families = connected_components(entries.select(F.min("same").over(Window.partitionBy("signature")).alias("a"), F.col("same").alias("b")))
    free_storage(spark)
    members = cut_lineage(families.join(open_classes, families["node"] == open_classes["same"]).select("root", "same", "n"))

    def gather(batches):
        for part, sets, same in with_sets(batches):
            yield pd.DataFrame({"same": same, "grams": [s.tobytes() for s in sets]})

    def gather_part(batches):
        for part, sets, same in with_sets(batches):
            yield pd.DataFrame({"same": same, "grams": [sampled(s, percent).tobytes() for s in sets]})

    def links_of(members: DataFrame, share: float) -> DataFrame:
        def verify(group: pd.DataFrame) -> pd.DataFrame:
            same = group["same"].to_numpy()
            first = compare([np.frombuffer(g, np.uint64) for g in group["grams"]], percent, None if share == 1 else group["n"].to_numpy())
            return pd.DataFrame({"a": same, "b": same[first]})[first != np.arange(len(first))]

        sets = texts.join(members.select("same"), "same", "left_semi").mapInPandas(gather if share == 1 else gather_part, "same long, grams binary")
        return (sets.join(dealt(members, percent, share), "same").select("root", "same", "n", "grams", F.explode("parts").alias("part"))
                .groupBy("root", "part").applyInPandas(verify, "a long, b long"))

    large = members.groupBy("root").agg(F.sum(F.greatest("n", F.lit(SMALLEST))).alias("total")).where(F.col("total") > BLOCK)
    split = connected_components(links_of(members.join(large, "root", "left_semi"), sampled_share(percent)))
    members = cut_lineage(members.join(large, "root", "left_anti").unionByName(
        members.drop("root").join(split, members["same"] == split["node"]).select("root", "same", "n")))
    free_storage(spark)
    links = links_of(members, 1)
    groups = connected_components(links)
    rooted = classes.join(groups, classes["same"] == groups["node"], "left").select("same", "first_id", F.coalesce("root", "same").alias("root"))
    lowest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(lowest, "root").select("same", "component_id")
    return (known.where("n > 0").join(named, "same").select("doc_id", F.col("n").alias("n_shingles"), "component_id")
            .unionByName(known.where("n = 0").select("doc_id", F.col("n").alias("n_shingles"), F.col("doc_id").alias("component_id"))))


def drop_near_copies(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``docs`` with the first row of each group of near copies, and all rows without words.

    Rows are told apart by their places, so null and repeated doc_ids do no
    harm. They must come in a fixed order, as from stored tables.
    """
    rows = docs.withColumn("_row", F.monotonically_increasing_id())
    found = similar_documents(rows.select(F.col("_row").alias("doc_id"), "text"), size, percent)
    return rows.join(found.where("doc_id = component_id").select(F.col("doc_id").alias("_row")), "_row", "left_semi").drop("_row")


def join_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of three-word n-grams are at least 90 % alike."""
    return similar_documents(read(spark, data_dir, "documents"), 3, 90)
