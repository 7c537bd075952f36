"""Naming the language of texts, word by word, with a conditional random field.

Texts switch between languages. The model labels each word from its spelling
(affixes and letter n-grams), from the word itself, and from the labels beside
it through learned transitions. Forward-backward gives each word its
probabilities, and a text gets the language with the largest share of them.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opinio.llm.tables import read

UNKNOWN = "und"
#: The model is fitted on at most so many labelled texts, and on so many spans of words spread over the whole of each.
TRAINING_TEXTS, TRAINING_SPANS = 3000, 12
BUCKETS = 1 << 18
#: Words of one language in a row in the code-switched training sequences, and steps of the fit.
SPAN, SPANS, STEPS = 24, 4, 40
#: Words that are labelled at once, and distinct words that are scored at once.
WORDS_AT_ONCE, DISTINCT_AT_ONCE = 250_000, 20_000
letters = regex.compile(r"\p{L}+").findall


def features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all features of all words, and where each word's begin.

    A word with a mark at either end gives its n-grams of two to four
    characters; those with a mark are its affixes. The whole word is one more.
    """
    text = np.frombuffer((" " + " ".join(words) + "    ").encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.cumsum(lengths + 1) - lengths - 1
    place = np.arange(int(lengths.sum()) + len(words)) - np.repeat(starts, lengths + 1)
    left = np.repeat(lengths + 2, lengths + 1) - place
    n = len(place)
    grams, hashed = [], text[:n] + np.uint64(1)
    for size in (2, 3, 4):
        hashed = hashed * np.uint64(0x100000001B3) + text[size - 1:n + size - 1] + np.uint64(size)
        fits = np.where(left >= size, (hashed ^ (hashed >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(46), np.uint64(0))
        grams.append(fits)
    powers = np.cumprod(np.full(64, 0x5851F42D4C957F2D, np.uint64))
    whole = np.add.reduceat((text[:n] + np.uint64(7)) * powers[place % 64] * (place + 1).astype(np.uint64), starts)
    table = np.stack(grams, axis=1).ravel()
    own = (whole ^ (whole >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(46)
    return np.insert(table, starts * 3, own).astype(np.int64), starts * 3 + np.arange(len(words))


def word_scores(words: list[str], weights: np.ndarray) -> np.ndarray:
    """Score of each word for each label."""
    found, starts = features(words)
    return np.add.reduceat(weights[found], starts, axis=0)


def marginals(scores: np.ndarray, starts: np.ndarray, lengths: np.ndarray, transitions: np.ndarray, pairs: np.ndarray | None = None) -> np.ndarray:
    """Probability of each label for each word by forward-backward.

    The words of sequence i are ``scores[starts[i]:starts[i] + lengths[i]]``;
    sequences are sorted by length, longest first, and advance side by side.
    ``pairs`` collects the expected transitions if it is given.
    """
    emit = np.exp(scores - scores.max(axis=1, keepdims=True))
    move = np.exp(transitions - transitions.max())
    active = np.searchsorted(-lengths, -np.arange(1, int(lengths[0]) + 1), side="right")
    forward = np.empty_like(emit)
    state = np.ones((len(lengths), emit.shape[1]), emit.dtype)
    for t, n in enumerate(active):
        at = starts[:n] + t
        state = (state[:n] @ move if t else state[:n]) * emit[at]
        state /= state.sum(axis=1, keepdims=True)
        forward[at] = state
    out = np.empty_like(emit)
    back = np.ones((0, emit.shape[1]), emit.dtype)
    for t in range(len(active) - 1, -1, -1):
        n = active[t]
        at = starts[:n] + t
        back = np.concatenate([back, np.ones((n - len(back), emit.shape[1]), emit.dtype)])
        both = forward[at] * back
        out[at] = both / both.sum(axis=1, keepdims=True)
        ahead = back * emit[at]
        if pairs is not None and t:
            joint = forward[at - 1][:, :, None] * move * ahead[:, None, :]
            pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        back = ahead @ move.T
        back /= back.sum(axis=1, keepdims=True)
    return out


@dataclass
class Model:
    """Learned weights of a conditional random field over words."""

    labels: list[str]
    weights: np.ndarray
    transitions: np.ndarray


def fit(texts: list[str], labels: list[str]) -> Model:
    """Fit on texts of known language by gradient ascent on the likelihood of code-switched sequences made from them."""
    names = sorted(set(labels))
    spans = [(names.index(label), words[at:at + SPAN]) for text, label in zip(texts, labels)
             for words in [letters(text.lower())] for at in range(0, len(words), SPAN)]
    if not spans:
        return Model(names, np.zeros((BUCKETS, len(names)), np.float32), np.zeros((len(names), len(names)), np.float32))
    order = np.random.default_rng(7).permutation(len(spans))
    sequences = [[spans[i] for i in order[at:at + SPANS]] for at in range(0, len(order), SPANS)]
    sequences.sort(key=lambda s: -sum(len(words) for _, words in s))
    number = defaultdict()
    number.default_factory = number.__len__
    words = np.array([number[w] for s in sequences for _, own in s for w in own])
    gold = np.array([label for s in sequences for label, own in s for _ in own])
    lengths = np.array([sum(len(own) for _, own in s) for s in sequences])
    starts = np.cumsum(lengths) - lengths
    found, first = features(list(number))
    owner = np.repeat(np.arange(len(number)), np.diff(np.append(first, len(found))))
    k = len(names)
    weights, transitions = np.zeros((BUCKETS, k), np.float32), np.zeros((k, k), np.float32)
    seen, seen_moves = np.full((BUCKETS, k), 1e-3, np.float32), np.full((k, k), 1e-3, np.float32)
    inside = np.ones(len(words), bool)
    inside[starts] = False
    at = np.flatnonzero(inside)
    moves = np.bincount(gold[at - 1] * k + gold[at], minlength=k * k).reshape(k, k)
    for _ in range(STEPS):
        expected = np.zeros((k, k))
        chance = marginals(np.add.reduceat(weights[found], first, axis=0)[words], starts, lengths, transitions, expected)
        chance[np.arange(len(words)), gold] -= 1
        for label in range(k):
            by_word = -np.bincount(words, chance[:, label], len(number))
            slope = np.bincount(found, by_word[owner], BUCKETS) / len(words) - 1e-7 * weights[:, label]
            seen[:, label] += slope * slope * len(words)
            weights[:, label] += 2.0 * slope * len(words) ** 0.5 / np.sqrt(seen[:, label]) * 0.1
        slope = (moves - expected) / len(words)
        seen_moves += slope * slope * len(words)
        transitions += (0.2 * slope * len(words) ** 0.5 / np.sqrt(seen_moves)).astype(np.float32)
    return Model(names, weights, transitions)


def spread_spans(text: str) -> str:
    """Spans of words from the beginning to the end of ``text``, evenly apart; all of it if it has no more than TRAINING_SPANS."""
    words = letters(text.lower())
    n = -(-len(words) // SPAN)
    chosen = range(n) if n <= TRAINING_SPANS else [i * (n - 1) // (TRAINING_SPANS - 1) for i in range(TRAINING_SPANS)]
    return " ".join(word for i in chosen for word in words[i * SPAN:(i + 1) * SPAN])


def fit_on(labelled: DataFrame) -> Model:
    """Fit on a bounded sample of ``labelled`` (doc_id, text, lang): the rows whose hashed doc_id is smallest.

    Only about twice as many rows as are taken reach the driver's selection.
    """
    @F.pandas_udf("string")
    def spans(texts: pd.Series) -> pd.Series:
        return texts.map(spread_spans)

    usable = labelled.where("text is not null and lang is not null")
    share = min(1.0, 2 * TRAINING_TEXTS / max(1, usable.count()))
    sample = (usable.withColumn("at", F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40))).where(F.col("at") < int(share * (1 << 40)))
              .select("at", spans("text").alias("text"), F.col("lang").cast("string").alias("lang"))
              .orderBy("at", "text").limit(TRAINING_TEXTS).collect())
    return fit([r["text"] for r in sample], [r["lang"] for r in sample])


def label_texts(texts: list[str], model: Model) -> tuple[list[str], list[float]]:
    """Language of each whole text and its mean probability over the words."""
    number = defaultdict()
    number.default_factory = number.__len__
    codes = []
    for text in texts:
        words = letters((text or "").lower())
        codes.append(np.fromiter(map(number.__getitem__, words), np.int32, len(words)))
    names, chances = [UNKNOWN] * len(texts), [0.0] * len(texts)
    if not number or not model.labels:
        return names, chances
    distinct = list(number)
    by_word = np.concatenate([word_scores(distinct[at:at + DISTINCT_AT_ONCE], model.weights)
                              for at in range(0, len(distinct), DISTINCT_AT_ONCE)])
    order = sorted((i for i in range(len(texts)) if len(codes[i])), key=lambda i: -len(codes[i]))
    while order:
        total, n = 0, 0
        while n < len(order) and (not n or total + len(codes[order[n]]) <= WORDS_AT_ONCE):
            total += len(codes[order[n]])
            n += 1
        group, order = order[:n], order[n:]
        lengths = np.array([len(codes[i]) for i in group])
        starts = np.cumsum(lengths) - lengths
        chance = marginals(by_word[np.concatenate([codes[i] for i in group])], starts, lengths, model.transitions)
        mean = np.add.reduceat(chance, starts, axis=0, dtype=np.float64) / lengths[:, None]
        for i, row in zip(group, mean):
            names[i], chances[i] = model.labels[int(row.argmax())], min(1.0, float(row.max()))
    return names, chances


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1), from the whole of each text.

    Texts that are null or without letters get the language ``und`` and score
    0. Input columns called lang_pred or score are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def label(texts: pd.Series) -> pd.DataFrame:
        names, chances = label_texts(texts.tolist(), shared.value)
        return pd.DataFrame({"lang_pred": names, "score": chances})

    kept = [c for c in docs.columns if c.lower() not in ("lang_pred", "score")]
    return docs.withColumn("_label", label("text")).select(*kept, "_label.lang_pred", "_label.score")


def held_out(doc_id) -> F.Column:
    """True for the quarter of the documents that is kept out of the fit."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def identify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, by a model fitted on three quarters of them."""
    docs = read(spark, data_dir, "documents")
    model = fit_on(docs.where(~held_out("doc_id")))
    return identify(docs.select("doc_id", "text"), model).select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")
