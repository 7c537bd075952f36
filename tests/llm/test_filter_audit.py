"""The filter audit against running the filters one after another on rows made for the tests."""

import re
from itertools import permutations

from opinio.llm.filter_audit import audit_filters, failure_masks

NAMES = "ABCDE"
DOCS = "doc_id long, text string, lang string, mask string, digest string"


def failures(text, repeats):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {f for f, failed in zip(NAMES, [len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
                                           re.search(r"[#$%&*|]", text) is not None, repeats]) if failed}


def one_by_one(docs, labels):
    rows = []
    for i, text, lang in docs:
        repeats = i is not None and any(j is not None and j < i and (t or "") == (text or "") for j, t, _ in docs)
        own = [(q, t) for j, q, t in labels if i is not None and j == i]
        rows.append((lang or "", failures(text or "", repeats), any(q == 1 for q, _ in own), any(t == 1 for _, t in own)))
    out = []
    for part in {r[0] for r in rows}:
        removed, report = {}, []
        for order in permutations(NAMES):
            left = [r for r in rows if r[0] == part]
            for step, f in enumerate(order, 1):
                gone = [r for r in left if f in r[1]]
                left = [r for r in left if f not in r[1]]
                failing = [r[1] for r in rows if r[0] == part and f in r[1]]
                removed[f] = removed.get(f, 0) + len(gone)
                report.append((part, "".join(order), step, len(left), len(gone), len(failing) - len(gone), failing.count({f}),
                               sum(r[2] for r in gone), sum(r[3] for r in gone)))
        out += [(*r, removed[r[1][r[2] - 1]]) for r in report]
    return sorted(out)


def test_equals_filters_run_one_by_one(spark):
    long = " ".join(f"w{i}é" for i in range(120))
    texts = [long, long, long + " #", "a " * 150, "a " * 150, "SHOUT " * 101, None, "", "", " \n", "short & Sweet", long.upper(), long.upper(), "100% " + long]
    docs = [(i, t, [None, "", "de", "en"][i % 4]) for i, t in enumerate(texts)]
    docs += [(3, "a " * 150, "en"), (3, "other text", "en"), (None, long, "de"), (None, "", None), (0, long, None)]
    labels = [(0, 1, 0), (1, 1, 1), (1, 0, 0), (3, 1, None), (5, None, 1), (7, 0, 1), (None, 1, 1), (99, 1, 1)]
    masks = failure_masks(spark.createDataFrame([(*d, "x", "y") for d in docs], DOCS), spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    found = audit_filters(masks, NAMES)
    assert found.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    assert sorted(tuple(r) for r in found.collect()) == one_by_one(docs, labels)


def test_empty_table(spark):
    masks = failure_masks(spark.createDataFrame([], DOCS), spark.createDataFrame([], "doc_id long, quality int, toxic int"))
    assert audit_filters(masks, NAMES).collect() == []
