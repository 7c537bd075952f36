"""Phrases whose words belong together, by exact counts over whole texts.

A phrase can only be frequent if both phrases of one word less inside it are.
So phrases are counted length by length. The frequent phrases of the last
length go to the tasks as a double-array trie over their bytes. There all word
positions of a block of texts walk through the trie at once, a byte at a time.
Where a position and the next one both end on a frequent phrase, the longer
phrase that they make together is a candidate; candidates are counted as pairs
of end states and the counts of all tasks are added up.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opinio.llm.tables import read
from opinio.session import cut_lineage, new_output_path

#: Bytes of text that are walked through at once; a longer text is a block of its own.
BLOCK = 1_000_000
#: Different words or candidates that a task adds up before it sends them on.
HELD = 250_000
#: Bytes of phrases in one trie. More phrases make more tries, which the texts pass one after another.
TRIE = 16_000_000
#: Tasks among which the candidates of one language are ranked first.
SPREAD = 256
#: A-Z lower-cased, tabs as spaces, and everything that ends a piece of text as a line feed.
NORMAL = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\x0d", b"abcdefghijklmnopqrstuvwxyz \n\n\n\n\n\n\n\n\n")


class Trie:
    """A double-array trie of byte strings: a step from state s by byte c leads to ``base[s] + c`` if ``check`` has s there."""

    def __init__(self, keys: list[bytes], values: np.ndarray):
        order = sorted(range(len(keys)), key=keys.__getitem__)
        sizes = np.array([len(keys[i]) for i in order], np.int64)
        starts = np.cumsum(sizes) - sizes
        data = np.frombuffer(b"".join([keys[i] for i in order]), np.uint8)
        self.base, self.check = np.zeros(1, np.int32), np.full(1, -2, np.int32)
        state, alive, ends = np.zeros(len(keys), np.int64), np.arange(len(keys)), []
        depth = 0
        while len(alive):
            ends.append(alive[sizes[alive] == depth])
            alive = alive[sizes[alive] > depth]
            byte = data[starts[alive] + depth].astype(np.int64)
            # Keys are sorted, so those with the same parent and byte stand together.
            edge = state[alive] << 8 | byte
            new = np.append(True, edge[1:] != edge[:-1])[:len(edge)]
            state[alive] = self.add_children(edge[new] >> 8, edge[new] & 255)[np.cumsum(new) - 1]
            depth += 1
        self.value = np.full(len(self.base), -1, np.int64)
        ends = np.concatenate(ends) if ends else np.zeros(0, np.int64)
        self.value[state[ends]] = values[np.array(order, np.int64)[ends]]

    def add_children(self, parent: np.ndarray, byte: np.ndarray) -> np.ndarray:
        """Places for all states of one depth. An only child takes a free place, others a row of new ones."""
        if not len(parent):
            return parent
        # Children of one parent stand together, in the order of their bytes.
        new = np.append(True, parent[1:] != parent[:-1])
        first, family = np.flatnonzero(new), np.cumsum(new) - 1
        count = np.diff(np.append(first, len(parent)))
        low, high = byte[first], byte[first + count - 1]
        single = count == 1
        free = np.flatnonzero(self.check[256:] == -1)[:single.sum()] + 256
        base = np.zeros(len(count), np.int64)
        placed = np.flatnonzero(single)[:len(free)]
        base[placed] = free - low[placed]
        rest = np.ones(len(count), bool)
        rest[placed] = False
        width = (high - low + 1)[rest]
        end = max(len(self.base), 256)
        base[rest] = end + np.cumsum(width) - width - low[rest]
        grown = end + int(width.sum()) - len(self.base)
        self.base = np.append(self.base, np.zeros(grown, np.int32))
        self.check = np.append(self.check, np.full(grown, -1, np.int32))
        self.base[parent[first]] = base
        place = base[family] + byte
        self.check[place] = parent
        return place

    def walk(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, roots: np.ndarray) -> np.ndarray:
        """For each position the value of the key that its next bytes are, or -1; ``roots`` are the states to begin from."""
        found = np.full(len(starts), -1, np.int64)
        at = np.flatnonzero((roots >= 0) & (sizes > 0))
        place, left, state = starts[at], sizes[at], roots[at]
        while len(at):
            onward = self.base[state] + data[place]
            going = np.flatnonzero((onward >= 0) & (onward < len(self.check)) & (self.check[np.clip(onward, 0, len(self.check) - 1)] == state))
            at, place, left, state = at[going], place[going] + 1, left[going] - 1, onward[going]
            done = left == 0
            found[at[done]] = self.value[state[done]]
            at, place, left, state = at[~done], place[~done], left[~done], state[~done]
        return found

    def root(self, prefix: bytes) -> int:
        """The state that ``prefix`` leads to, or -1."""
        state = 0
        for c in prefix:
            onward = int(self.base[state]) + c
            if not 0 <= onward < len(self.check) or self.check[onward] != state:
                return -1
            state = onward
        return state


def blocks(batches, columns=("lang", "text")):
    """Texts in blocks of at most BLOCK characters, a longer one alone."""
    for batch in batches:
        rows, size = [], 0
        for row in batch[list(columns)].itertuples(index=False):
            length = len(row.text or "")
            if rows and size + length > BLOCK:
                yield rows
                rows, size = [], 0
            rows.append(row)
            size += length
        if rows:
            yield rows


def normal(text: str | None) -> bytes:
    return (text or "").encode("utf-8").translate(NORMAL)


def word_bounds(rows) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Texts without needless spaces: bytes, start and end of each word, the number of its piece, and its text."""
    texts = [normal(r.text) + b"\n" for r in rows]
    data = np.frombuffer(b"".join(texts), np.uint8)
    inside = (data != 32) & (data != 10)
    before = np.append(False, inside[:-1])
    piece = np.cumsum(data == 10)
    text = np.searchsorted(np.cumsum([len(t) for t in texts]), np.flatnonzero(inside & ~before), side="right")
    piece = piece[inside & ~before]
    keep = inside | before
    data, inside = data[keep], inside[keep]
    ends = np.flatnonzero(~inside)
    starts = np.append(0, ends[:-1] + 1)[:len(ends)]
    data = np.where(inside, data, np.uint8(32))
    return data, starts, ends, piece, text


def phrase_ends(ends: np.ndarray, piece: np.ndarray, words: int) -> np.ndarray:
    """End of the phrase of ``words`` words that begins with each word, or -1 if its piece ends before."""
    out = np.full(len(ends), -1, np.int64)
    last = len(ends) - words + 1
    if last > 0:
        out[:last] = np.where(piece[words - 1:] == piece[:last], ends[words - 1:], -1)
    return out


def count_words(batches):
    """Words of each language with their occurrences, added up in parts."""
    held, size = {}, 0

    def flush():
        for lang, own in held.items():
            words = [*own]
            for at in range(0, len(words), 50_000):
                part = words[at:at + 50_000]
                yield pd.DataFrame({"lang": lang, "phrase": [w.decode("utf-8") for w in part], "f": [own[w] for w in part]})

    for rows in blocks(batches):
        for row in rows:
            held.setdefault(row.lang, Counter()).update(normal(row.text).split())
        if sum(map(len, held.values())) > HELD:
            yield from flush()
            held = {}
    yield from flush()


def add_up(first: np.ndarray, second: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs with the sums of ``n``."""
    order = np.lexsort((second, first))
    first, second, n = first[order], second[order], n[order]
    new = np.flatnonzero(np.append(True, (first[1:] != first[:-1]) | (second[1:] != second[:-1]))[:len(first)])
    return first[new], second[new], np.add.reduceat(n, new) if len(new) else n


def key_of(lang: str, phrase: str) -> bytes:
    """The trie's key of a phrase: no word holds a line feed, so languages stay apart."""
    return f"{lang}\n{phrase}".encode("utf-8")


def count_longer(texts: DataFrame, frequent: DataFrame, words: int) -> DataFrame:
    """Candidates made of two overlapping frequent phrases of ``words`` words: first, second (their ids), f."""
    spark = texts.sparkSession
    total = frequent.agg(F.coalesce(F.sum(F.octet_length("phrase") + F.octet_length("lang") + 1), F.lit(0))).first()[0]
    tries = total // TRIE + 1
    for number in range(tries):
        part = frequent.where(F.pmod(F.xxhash64("phrase"), F.lit(tries)) == number).select("id", "lang", "phrase").toPandas()
        trie = spark.sparkContext.broadcast(Trie([key_of(*k) for k in zip(part["lang"], part["phrase"])], part["id"].to_numpy(np.int64)))
        final = number == tries - 1

        def walk(batches):
            held, size = [], 0
            roots = {}
            for rows in blocks(batches, ("lang", "text", "found") if number else ("lang", "text")):
                data, starts, ends, piece, text = word_bounds(rows)
                for r in rows:
                    if r.lang not in roots:
                        roots[r.lang] = trie.value.root(f"{r.lang}\n".encode("utf-8"))
                root = np.array([roots[r.lang] for r in rows], np.int64)[text]
                found = trie.value.walk(data, starts, phrase_ends(ends, piece, words) - starts, root)
                if number:
                    found = np.maximum(found, np.frombuffer(b"".join([r.found for r in rows]), np.int64))
                if not final:
                    cut = np.searchsorted(text, np.arange(len(rows) + 1))
                    yield pd.DataFrame({"lang": [r.lang for r in rows], "text": [r.text for r in rows],
                                        "found": [found[a:b].tobytes() for a, b in zip(cut, cut[1:])]})
                    continue
                whole = np.flatnonzero((phrase_ends(ends, piece, words + 1)[:-1] >= 0) & (found[:-1] >= 0) & (found[1:] >= 0))
                held.append(add_up(found[whole], found[whole + 1], np.ones(len(whole), np.int64)))
                size += len(held[-1][0])
                if size > HELD:
                    held = [add_up(*map(np.concatenate, zip(*held)))]
                    size = len(held[0][0])
                if size > HELD:
                    yield pd.DataFrame(dict(zip(("first", "second", "f"), held[0])))
                    held, size = [], 0
            if held:
                yield pd.DataFrame(dict(zip(("first", "second", "f"), add_up(*map(np.concatenate, zip(*held))))))

        if final:
            return texts.mapInPandas(walk, "first long, second long, f long").groupBy("first", "second").agg(F.sum("f").alias("f"))
        texts = cut_lineage(texts.mapInPandas(walk, "lang string, text string, found binary"))


def frequent_phrases(docs: DataFrame, longest: int, least: int) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``longest`` words that occur ``least`` times or more (lang, phrase, words, f), and all words per language (lang, n)."""
    spark = docs.sparkSession
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    counted = cut_lineage(texts.mapInPandas(count_words, "lang string, phrase string, f long").groupBy("lang", "phrase").agg(F.sum("f").alias("f")))
    base = new_output_path(spark, "phrases")

    def store(phrases: DataFrame, words: int) -> DataFrame:
        # Written, so that every reader sees the same ids.
        (phrases.where(F.col("f") >= least).select(F.monotonically_increasing_id().alias("id"), "lang", "phrase", F.lit(words).alias("words"), "f")
         .write.parquet(f"{base}/{words}"))
        return spark.read.parquet(f"{base}/{words}")

    found = [store(counted, 1)]
    for words in range(2, longest + 1):
        last = found[-1]
        longer = (count_longer(texts, last, words - 1).where(F.col("f") >= least)
                  .join(last.select(F.col("id").alias("first"), "lang", "phrase"), "first")
                  .join(last.select(F.col("id").alias("second"), F.substring_index("phrase", " ", -1).alias("word")), "second"))
        found.append(store(longer.select("lang", F.concat_ws(" ", "phrase", "word").alias("phrase"), "f"), words))
    phrases = found[0]
    for more in found[1:]:
        phrases = phrases.unionByName(more)
    return phrases.drop("id"), counted.groupBy("lang").agg(F.sum("f").alias("n"))


def collocations(docs: DataFrame, longest: int = 4, least: int = 30, covered: int = 80, top: int = 2000) -> DataFrame:
    """The phrases of each language whose words most rarely occur apart: lang, rank, phrase, a, l, r, n, score.

    ``docs`` has lang and text. A-Z is lower-cased; words are parted by spaces
    and tabs, and no phrase crosses punctuation or a line break. Candidates have
    2 to ``longest`` words and occur ``least`` times or more (``a``). Cut in two,
    a candidate's parts occur ``l`` and ``r`` times, which gives a score of
    2,000,000 a / (l + r), rounded down; the cut of the lowest score counts, the
    first one of equals. A candidate inside a longer one that occurs at least
    ``covered`` percent as often is dropped. Each language keeps the ``top``
    best, ties by ``a`` and then by phrase. ``n`` counts all words of the
    language. Null texts count as empty, null languages as ``und``. Repeated
    rows count each time.
    """
    phrases, totals = frequent_phrases(docs, longest, least)
    candidates = phrases.where("words > 1").select("lang", "phrase", "words", F.col("f").alias("a"))
    word = F.split("phrase", " ")
    parts = candidates.select("lang", "phrase", "words", "a", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
    parts = parts.select("lang", "phrase", "a", "cut", F.expr("substring_index(phrase, ' ', cut)").alias("left"),
                         F.expr("substring_index(phrase, ' ', cut - words)").alias("right"))
    parts = (parts.join(phrases.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l")), ["lang", "left"])
             .join(phrases.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r")), ["lang", "right"]))
    score = F.expr("(cast(a as decimal(19, 0)) * 2000000) div (cast(l as decimal(19, 0)) + cast(r as decimal(19, 0)))").cast("long")
    scored = parts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))

    # Every phrase of two words or more inside a longer candidate, with how often that one occurs.
    spans = F.expr("flatten(transform(sequence(2, words - 1), k -> transform(sequence(1, words - k + 1), i -> array_join(slice(word, i, k), ' '))))")
    inside = (candidates.where("words > 2").withColumn("word", word).select("lang", F.explode(spans).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    covers = F.expr(f"cast(longer as decimal(19, 0)) * 100 >= cast(a as decimal(19, 0)) * {int(covered)}")
    left = scored.join(inside, ["lang", "phrase"], "left").where(~F.coalesce(covers, F.lit(False))).select("lang", "phrase", "a", "best.*")

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    few = left.withColumn("at", F.row_number().over(Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(SPREAD))).orderBy(*order))).where(F.col("at") <= top)
    ranked = few.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def find_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 best phrases of two to four words of each language of all documents."""
    return collocations(read(spark, data_dir, "documents"))
