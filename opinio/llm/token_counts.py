"""Counting byte-level BPE tokens without encoding most words.

A pre-token that is a vocabulary entry and encodes to that single entry counts
as one token. Which entries do is proved once, before the job, by encoding the
whole vocabulary. Only other pre-tokens go through the merges, and each task
merges a distinct one once.
"""

import json
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from opinio.llm.tables import read
from opinio.llm.vocabulary import pre_tokens, tokenizer_file

VOCABULARY_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
#: Merged pre-tokens that a task remembers; beyond that it starts afresh.
REMEMBERED = 600_000


def token_counts_of(tokenizer: Tokenizer, words: list[str]) -> list[int]:
    """Tokens of each pre-token, encoded together in lists of a thousand."""
    counts = []
    for at in range(0, len(words), 1000):
        part = words[at:at + 1000]
        own = [0] * len(part)
        for word in tokenizer.encode(part, is_pretokenized=True, add_special_tokens=False).word_ids:
            own[word] += 1
        counts += own
    return counts


def whole_tokens(definition: str) -> frozenset[str]:
    """Vocabulary strings that are one pre-token and encode alone as one token."""
    tokenizer = Tokenizer.from_str(definition)
    texts = [tokenizer.decode([i], skip_special_tokens=False) for i in range(tokenizer.get_vocab_size())]
    special = {t["content"] for t in json.loads(definition)["added_tokens"]}
    single = [t for t in texts if t and "�" not in t and t not in special and pre_tokens(t) == [t]]
    return frozenset(t for t, n in zip(single, token_counts_of(tokenizer, single)) if n == 1)


def token_counter(spark: SparkSession, path: str):
    """A function from a text column to its number of tokens under the tokenizer file ``path``.

    The file describes byte-level BPE with the usual split pattern. Special
    strings inside a text count as one token each, as the library has it.
    """
    with open(path, encoding="utf-8") as f:
        definition = f.read()
    added = [t["content"] for t in json.loads(definition)["added_tokens"]]
    shared = spark.sparkContext.broadcast((definition, whole_tokens(definition), added))

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        definition, whole, added = shared.value
        tokenizer = Tokenizer.from_str(definition)
        cost = dict.fromkeys(whole, 1)
        special = regex.compile("|".join(map(regex.escape, sorted(added, key=len, reverse=True)))) if added else None
        for texts in batches:
            if len(cost) > REMEMBERED:
                cost = dict.fromkeys(whole, 1)
            counts = []
            for text in texts.fillna(""):
                total, parts = 0, [text]
                if special and any(a in text for a in added):
                    parts = special.split(text)
                    total = len(parts) - 1
                for part in parts:
                    words = pre_tokens(part)
                    try:
                        total += sum(map(cost.__getitem__, words))
                    except KeyError:
                        new = list({w for w in words if w not in cost})
                        cost.update(zip(new, token_counts_of(tokenizer, new)))
                        total += sum(map(cost.__getitem__, words))
                counts.append(total)
            yield pd.Series(counts, dtype="int64")

    return count


def count_tokens(docs: DataFrame, path: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Per row of ``docs``: doc_id, n_bytes (UTF-8), n_tokens, over_limit. Null counts as an empty text."""
    counter = token_counter(docs.sparkSession, path)
    text = F.coalesce(F.col("text"), F.lit(""))
    return (docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), counter(text).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document."""
    return count_tokens(read(spark, data_dir, "documents"), tokenizer_file(VOCABULARY_FILE))
