"""The corpus jobs over the stored tables, against plain versions of the same work."""

import hashlib
import os
import zlib

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
import tiktoken

import corpus_pipeline
from opinio.llm import encoding, exact_dedup, html_text, language_id, mixing, top_k, url_reputation
from opinio.llm.vocabulary import SPLIT, read_ranks, tokenizer_file


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def test_languages_of_held_out_documents(spark, folder):
    found = {r.doc_id: r for r in language_id.identify_documents(spark, folder).collect()}
    docs = table(folder, "documents")
    assert len(found) == len(docs)
    assert all(found[d["doc_id"]].held_out == (zlib.crc32(str(d["doc_id"]).encode()) % 4 == 2) for d in docs)
    judged = [found[d["doc_id"]].lang_pred == d["lang"] for d in docs
              if found[d["doc_id"]].held_out and d["lang"] and any(c.isalpha() for c in d["text"] or "")]
    assert sum(judged) >= 0.95 * len(judged) > 0


def test_numbers_are_no_letters(spark):
    model = language_id.fit(["some words"] * 3, ["en"] * 3)
    assert language_id.label_texts(["12 ½ ² ① Ⅷ", "½a", None], model)[0] == ["und", "en", "und"]


def test_the_fit_sees_the_whole_of_a_long_text():
    words = [chr(97 + i // 676) + chr(97 + i // 26 % 26) + chr(97 + i % 26) for i in range(5000)]
    seen = language_id.spread_spans(" ".join(words)).split()
    assert seen[0] == words[0] and seen[-1] == words[-1] and len(seen) <= language_id.TRAINING_SPANS * language_id.SPAN
    assert language_id.spread_spans("a few words") == "a few words"


def test_hosts_inherit_the_record_of_domains_under_shared_suffixes(spark):
    """The outcomes are made up for the test."""
    rows = [(f"http://{host}/{i}", bad) for host, bad in (("bad.co.uk", True), ("good.co.uk", False), ("fine.co.uk", False)) for i in range(80)]
    rows += [("http://new.bad.co.uk/", None), ("http://new.good.co.uk/", None), ("http://other.co.uk/", None), ("http://" + "a." * 5000 + "bad.co.uk/", None)]
    pages = spark.createDataFrame([(i, u, b, "clash") for i, (u, b) in enumerate(rows)], "page_id long, url string, bad boolean, host string")
    verdicts = {r.page_id: r.verdict for r in url_reputation.filter_pages(pages, outcome="bad").collect()}
    assert [verdicts[i] for i in range(240, 244)] == ["block", "allow", "allow", "block"]


def test_vectors_beyond_the_range_of_doubles_take_no_part(spark):
    rows = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1e307, 0.0]), (3, [0.5, 0.5]), (4, [1e300, 0.0])], "vec_id long, embedding array<double>")
    found = sorted(tuple(r) for r in top_k.top_k(rows, rows.where("vec_id < 3")).collect())
    assert found == [(1, 1, 4, 2 ** 63 - 1), (1, 2, 3, 64 * 32 + 128 * 32)]


def test_nearest_vectors_equal_brute_force(spark, folder):
    rows = [r for r in table(folder, "embeddings") if r["embedding"] and all(x is not None and np.isfinite(x) for x in r["embedding"])]
    ids = np.array([r["vec_id"] for r in rows])
    whole = np.floor(64 * np.array([r["embedding"] for r in rows], dtype=np.float64)).astype(np.int64)
    want = []
    for q in np.flatnonzero(ids % 20 == 0):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != ids[q]][:20]
        want += [(ids[q], n + 1, ids[i], scores[i]) for n, i in enumerate(order)]
    assert sorted(map(tuple, top_k.nearest_embeddings(spark, folder).collect())) == sorted(want)


def test_encoded_documents_and_their_digests(spark, folder):
    library = tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=read_ranks(tokenizer_file(encoding.RANKS_FILE)), special_tokens={})
    found = {r.doc_id: r for r in encoding.encode_documents(spark, folder).collect()}
    for d in table(folder, "documents"):
        ids, r = library.encode_ordinary(d["text"] or ""), found[d["doc_id"]]
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (
            len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256((d["text"] or "").encode()).hexdigest())


def test_mix_of_all_documents_meets_its_targets(spark, folder):
    found = mixing.mix_all_documents(spark, folder).toPandas()
    sizes = {d["doc_id"]: len((d["text"] or "").encode().split()) for d in table(folder, "documents")}
    assert dict(zip(found["doc_id"], found["size"])) == sizes and (found["taken"] <= 3 * found["size"]).all()
    source = pd.Series({d["doc_id"]: str(d["source"]) for d in table(folder, "documents")})
    by_source = found.groupby(found["doc_id"].map(source)).agg(taken=("taken", "sum"), target=("target", "first"))
    assert ((by_source["taken"] - by_source["target"]).abs() <= 0.05 * by_source["target"] + 20).all()


def test_text_of_all_pages_is_that_of_their_articles(spark, folder):
    found = {r.page_id: r for r in html_text.extract_pages(spark, folder).collect()}
    pages = table(folder, "pages")
    assert len(found) == len(pages)
    for p in pages:
        r = found[p["page_id"]]
        assert r.n_chars == len(r.text) and (bool(r.text) or "<article" not in (p["html"] or "")) and "<p>" not in r.text


def test_pipeline_from_documents_to_tokens(spark, folder):
    library = tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=read_ranks(tokenizer_file(encoding.RANKS_FILE)), special_tokens={})
    texts = {d["doc_id"]: d["text"] for d in table(folder, "documents")}
    found = corpus_pipeline.run(spark, folder).collect()
    kept = {r.doc_id for r in found}
    assert kept and all(any(c.isalpha() for c in texts[i] or "") for i in kept)
    assert len({texts[i].lower() for i in kept}) == len(kept)
    assert all(np.frombuffer(r.ids, "<u4").tolist() == library.encode_ordinary(texts[r.doc_id]) for r in found)
    kept_before_mixing = {r.doc_id for r in exact_dedup.find_document_copies(spark, folder).where("kept").collect()}
    assert kept <= kept_before_mixing
