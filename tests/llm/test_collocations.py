"""Collocations against plain counting on texts made for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from opinio.llm import collocations as co

DOCS = "doc_id long, text string, lang string, phrase string, f long"


def plain(docs, longest, least, covered, top):
    counts, totals = {}, Counter()
    for text, lang in docs:
        own = counts.setdefault(lang or "und", Counter())
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            own.update(tuple(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    out = []
    for lang, own in counts.items():
        candidates = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        rows = []
        for p, a in candidates.items():
            inside = any(len(q) > len(p) and 100 * f >= covered * a and any(q[i:i + len(p)] == p for i in range(len(q))) for q, f in candidates.items())
            if not inside:
                score, _, l, r = min((2_000_000 * a // (own[p[:k]] + own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(out)


def made_up_docs():
    rng = random.Random(8)
    words = ["new", "York", "the", "of", "é", "漢字", "x#", "a\x00b", "\U0001f600", "and", " y", "th"]
    docs = []
    for i in range(120):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", "\t", "  ", " ", ", ", ".", "\n", "\r\n"]) for _ in range(rng.randint(0, 60)))
        docs.append((text + rng.choice(["", "New York city hall", "in the  middle of"]), rng.choice(["en", "de", None, "und"])))
    return docs + [(None, "en"), ("", "fr"), (" \t", "fr"), ("long " * 30_000, "en"), ("one two", "xx"), docs[0], docs[0]]


@pytest.mark.parametrize("trie", [co.TRIE, 150])
def test_equals_plain_counting(spark, monkeypatch, trie):
    monkeypatch.setattr(co, "TRIE", trie)
    docs = made_up_docs()
    table = spark.createDataFrame([(i, t, lang, "x", 1) for i, (t, lang) in enumerate(docs)], DOCS).repartition(3)
    found = co.collocations(table, least=5, top=40)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(tuple(r) for r in found.collect()) == plain(docs, 4, 5, 80, 40)


def test_trie_finds_exactly_its_keys():
    rng = random.Random(2)
    keys = sorted({bytes(rng.choices(range(256) if rng.random() < 0.3 else b"abc", k=rng.randint(1, 9))) for _ in range(3000)})
    stored, data = keys[::2], b"".join(keys)
    trie = co.Trie(stored, np.arange(len(stored)))
    sizes = np.array([len(k) for k in keys])
    found = trie.walk(np.frombuffer(data, np.uint8), np.cumsum(sizes) - sizes, sizes, np.zeros(len(keys), np.int64))
    assert found.tolist() == [i // 2 if i % 2 == 0 else -1 for i in range(len(keys))]


def test_empty_table(spark):
    assert co.collocations(spark.createDataFrame([], DOCS)).collect() == []
