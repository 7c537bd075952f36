"""Byte-level BPE encoding that encodes each distinct word of the corpus once.

A corpus repeats its words far more often than it has new ones. Blocks of
documents turn their texts into lists of word numbers and send each distinct
word, once a block, to the task that owns it. There the word is encoded once
for all blocks; the ids go back to the blocks, which put them in place of the
word numbers. Texts themselves are never shuffled.
"""

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext

from opinio.llm.tables import read
from opinio.llm.vocabulary import SPLIT, pre_tokens, read_ranks, tokenizer_file

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
#: Characters of text in a block of documents; a longer document is a block of its own.
BLOCK_CHARACTERS = 4_000_000
#: Parts into which words are dealt by their hash.
PARTS = 512
#: Words whose ids a task remembers at once.
REMEMBERED = 100_000


def pack(numbers: np.ndarray) -> bytes:
    """Whole numbers below 2**32 in few bytes: lowest bytes first, then the next ones, compressed."""
    return zlib.compress(np.ascontiguousarray(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes(), 1)


def unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zlib.decompress(data), np.uint8).reshape(4, -1).T).view("<u4").ravel()


def numbered(batches: Iterator[pd.DataFrame]):
    """Per block of documents: its number, its distinct words in order of appearance, and (row, doc_id, word numbers)."""
    block, size = TaskContext.get().partitionId() << 32, 0
    words, docs = defaultdict(), []
    words.default_factory = words.__len__
    for batch in batches:
        for row, doc_id, text in zip(batch["row"], batch["doc_id"], batch["text"]):
            text = text or ""
            if docs and size + len(text) > BLOCK_CHARACTERS:
                yield block, words, docs
                block, size, words, docs = block + 1, 0, defaultdict(), []
                words.default_factory = words.__len__
            size += len(text)
            numbers = pre_tokens(text)
            docs.append((row, doc_id, pack(np.fromiter(map(words.__getitem__, numbers), np.uint32, len(numbers)))))
    if docs:
        yield block, words, docs


def check_of(words) -> int:
    """A number that shows whether two passes over a block met the same words in the same order."""
    return zlib.crc32("\n".join(words).encode("utf-8", "surrogatepass"))


def encode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Token ids of every row of ``docs`` (doc_id, text): doc_id, n_tokens, ids.

    ``ids`` holds the ids as little-endian unsigned 32-bit integers. Null
    counts as an empty text, which has no tokens. Special strings are ordinary
    text. The rows must come in a fixed order, as from stored tables: two
    passes number the words, and the job stops if they differ.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")

    def words_of(batches):
        for block, words, _ in numbered(batches):
            text, check = [w.encode("utf-8") for w in words], check_of(words)
            part = np.fromiter(map(zlib.crc32, text), np.uint32, len(text)) % PARTS
            order = np.argsort(part, kind="stable")
            first = np.flatnonzero(np.append(True, np.diff(part[order])))[:len(text)]
            groups = np.split(order, first[1:])[:len(first)]
            yield pd.DataFrame({"block": block, "check": check, "part": part[order[first]].astype(np.int32), "numbers": [pack(g) for g in groups],
                                "sizes": [pack(np.array([len(text[i]) for i in g])) for g in groups],
                                "words": [zlib.compress(b"".join([text[i] for i in g]), 1) for g in groups]})

    def texts_of(batches):
        for block, words, docs in numbered(batches):
            check = check_of(words)
            for at in range(0, len(docs), 1000):
                part = docs[at:at + 1000]
                yield pd.DataFrame({"block": block, "check": check, "row": [d[0] for d in part], "doc_id": pd.array([d[1] for d in part], "Int64"),
                                    "numbers": [d[2] for d in part]})

    def encode_words(batches):
        encoding = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks.value, special_tokens={})
        known, last = {}, None
        for batch in batches:
            sizes, ids = [], []
            for part, lengths, words in zip(batch["part"], batch["sizes"], batch["words"]):
                if part != last or len(known) > REMEMBERED:
                    known, last = {}, part
                ends, words, own = np.cumsum(unpack(lengths)).tolist(), zlib.decompress(words), []
                for a, b in zip([0, *ends], ends):
                    word = words[a:b]
                    if word not in known:
                        known[word] = encoding.encode_ordinary(word.decode("utf-8"))
                    own.append(known[word])
                sizes.append(pack(np.array([len(i) for i in own])))
                ids.append(pack(np.array([i for word in own for i in word], np.uint32)))
            yield pd.DataFrame({"block": batch["block"], "check": batch["check"], "numbers": batch["numbers"], "sizes": sizes, "ids": ids})

    def assemble(texts: pd.DataFrame, words: pd.DataFrame) -> pd.DataFrame:
        if len(texts) and set(texts["check"]) | set(words["check"]) != {texts["check"].iloc[0]}:
            raise RuntimeError("the rows of the input came in another order the second time; store the table first")
        join = lambda column: np.concatenate([np.zeros(0, np.uint32), *map(unpack, words[column])])
        number, length, flat = join("numbers"), join("sizes").astype(np.int64), join("ids")
        starts, sizes = np.zeros((2, len(number)), np.int64)
        starts[number], sizes[number] = np.cumsum(length) - length, length
        out = []
        for packed in texts["numbers"]:
            numbers = unpack(packed)
            length = sizes[numbers]
            ends = np.cumsum(length)
            at = np.repeat(starts[numbers] - ends + length, length) + np.arange(ends[-1] if len(ends) else 0)
            out.append(flat[at].astype("<u4").tobytes())
        return pd.DataFrame({"doc_id": texts["doc_id"].astype("Int64"), "n_tokens": [len(x) // 4 for x in out], "ids": out})

    # Sorted, so that all blocks' words of one part come together and each is encoded once.
    words = rows.mapInPandas(words_of, "block long, check long, part int, numbers binary, sizes binary, words binary").repartition("part").sortWithinPartitions("part")
    encoded = words.mapInPandas(encode_words, "block long, check long, numbers binary, sizes binary, ids binary")
    texts = rows.mapInPandas(texts_of, "block long, check long, row long, doc_id long, numbers binary")
    return texts.groupBy("block").cogroup(encoded.groupBy("block")).applyInPandas(assemble, "doc_id long, n_tokens long, ids binary")


def decoder(spark: SparkSession, ranks_path: str):
    """A function from a column of packed ids to the bytes they stand for, by a join with the table of token bytes."""
    ranks = spark.sparkContext.broadcast(read_ranks(ranks_path))

    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        token = {i: t for t, i in ranks.value.items()}.__getitem__
        for batch in batches:
            yield pd.Series([b"".join(map(token, np.frombuffer(ids, "<u4").tolist())) for ids in batch], dtype=object)

    return decode


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes that they decode to."""
    path = tokenizer_file(RANKS_FILE)
    encoded = encode(read(spark, data_dir, "documents"), path)
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(decoder(spark, path)("ids"), 256).alias("decoded_sha256"))
