"""The corpus operators on small rows made for the tests, against plain versions of the same work."""

import hashlib
import random

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

import corpus_pipeline
from opinio.llm import encoding, exact_dedup, html_text, jaccard_join, language_id, mixing, sharding, token_counts, top_k, url_reputation
from opinio.llm.components import connected_components
from opinio.llm.vocabulary import SPLIT, read_ranks, tokenizer_file

DOCS = "doc_id long, text string, lang string, source string, n_chars long, size string"


def documents(spark, texts, sources=None):
    """Documents with an extra column whose name clashes with what operators compute."""
    rows = [(i, t, "en", (sources or ["a"] * len(texts))[i], len(t or ""), "extra") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def made_up_texts():
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdeïöñ") for _ in range(rng.randint(1, 7))) for _ in range(300)]
    base = [" ".join(rng.choice(words) for _ in range(n)) for n in (1, 2, 3, 8, 12, 40, 90, 200, 400)]
    near = []
    for text in base[5:]:
        for edits in (1, 2, 4):
            own = text.split()
            for _ in range(edits):
                own[rng.randrange(len(own))] = rng.choice(words)
            near.append("\t".join(own))
    return [*base, *near, base[7].upper(), base[2], None, "", " \n", "x " * 30_000, "don't  stop\n\n <|endoftext|> 12,5 € 漢字 \U0001f600"]


def n_grams(text, size):
    words = (text or "").encode().lower().split()
    n = min(size, len(words))
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if n else set()


def components_of(sets, percent):
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    return root


def test_near_copies_go_where_ids_are_null_or_equal(spark):
    pairs = [f"{' '.join(f'{k}word{i}' for i in range(60))} {end}" for k in range(20) for end in ("one", "other")]
    for ids in (None, 7):
        docs = spark.createDataFrame([(ids, t) for t in [*pairs, pairs[0], "", None]], "doc_id long, text string")
        left = [r.text for r in jaccard_join.drop_near_copies(docs, 5, 80).collect()]
        assert len(left) == 22 and {(t or "").split("word")[0] for t in left} == {*map(str, range(20)), ""}


@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80)])
def test_near_copies_equal_all_pairs(spark, size, percent):
    texts = made_up_texts()
    sets = [n_grams(t, size) for t in texts]
    found = jaccard_join.similar_documents(documents(spark, texts), size, percent).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found) == [
        (i, len(s), c) for i, (s, c) in enumerate(zip(sets, components_of(sets, percent)))]


def test_similar_sets_always_share_a_signature():
    rng = np.random.default_rng(3)
    for _ in range(400):
        percent = int(rng.choice([80, 90, 95]))
        common = rng.integers(0, 1 << 63, int(rng.integers(2, 400)), dtype=np.uint64)
        differ = int(len(common) * (100 - percent) / percent)
        mine = int(rng.integers(0, differ + 1))
        other = rng.integers(0, 1 << 63, differ, dtype=np.uint64)
        a, b = (np.unique(np.concatenate([common, x])) for x in (other[:mine], other[mine:]))
        assert np.intersect1d(jaccard_join.signatures(a, percent, {}), jaccard_join.signatures(b, percent, {})).size


def test_part_of_the_n_grams_never_parts_similar_sets():
    rng = np.random.default_rng(4)
    for _ in range(300):
        percent, n = int(rng.choice([80, 90])), int(rng.integers(5, 600))
        grams = rng.integers(0, 1 << 63, n, dtype=np.uint64)
        cut = int(rng.integers(0, n * (100 - percent) // 100 + 1))
        sets = [np.unique(grams), np.unique(grams[cut:])]
        parts = [jaccard_join.sampled(s, percent) for s in sets]
        assert jaccard_join.compare(sets, percent)[1] == 0 == jaccard_join.compare(parts, percent, np.array([n, n - cut]))[1]


def test_large_families_are_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK", 300)
    monkeypatch.setattr(jaccard_join, "SMALLEST", 10)
    texts = made_up_texts()
    sets = [n_grams(t, 3) for t in texts]
    found = jaccard_join.similar_documents(documents(spark, texts), 3, 80).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [*enumerate(components_of(sets, 80))]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (129, 50)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 10 for i in range(10, 41)} | {i: 50 for i in [50, *range(100, 130)]}


def test_exact_copies(spark):
    texts = made_up_texts()
    docs = documents(spark, texts)
    docs = docs.unionByName(docs.where("doc_id = 3"))
    plain = [hashlib.sha256((t or "").translate({c: c + 32 for c in range(65, 91)}).encode()).hexdigest() for t in texts]
    found = exact_dedup.find_copies(docs).collect()
    assert len(found) == len(texts) + 1
    for r in found:
        same = [i for i, d in enumerate(plain) if d == plain[r.doc_id]]
        assert (r.text_sha256, r.keep_id, r.group_size) == (plain[r.doc_id], max(same), len(same) + (3 in same))
    assert sum(r.kept for r in found) == len(set(plain)) == exact_dedup.drop_copies(docs).count()


def test_copies_of_known_documents_go(spark):
    known, new = documents(spark, ["one", "two"]), documents(spark, ["new", "TWO", "new"])
    found = {r.doc_id: (r.keep_id, r.kept) for r in exact_dedup.find_copies(new, known).collect()}
    assert found == {0: (2, False), 1: (1, False), 2: (2, True)}


def test_encoding_equals_the_library_and_decodes(spark):
    path = tokenizer_file(encoding.RANKS_FILE)
    library = tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=read_ranks(path), special_tokens={})
    texts = made_up_texts()
    encoded = encoding.encode(documents(spark, texts), path)
    for r in encoded.withColumn("bytes", encoding.decoder(spark, path)("ids")).collect():
        text = texts[r.doc_id] or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(r.bytes) == text.encode() and r.n_tokens == len(r.ids) // 4


def test_token_counts_equal_the_library(spark):
    path = tokenizer_file(token_counts.VOCABULARY_FILE)
    library, texts = Tokenizer.from_file(path), made_up_texts()
    for r in token_counts.count_tokens(documents(spark, texts), path, limit=100).collect():
        text = texts[r.doc_id] or ""
        n = len(library.encode(text, add_special_tokens=False).ids)
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(text.encode()), n, n > 100)


def test_top_k_equals_brute_force_with_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = {i: rng.normal(0, 0.2, 8).round(1).tolist() for i in range(300)}
    odd = {300: None, 301: [None] * 8, 302: [float("nan")] * 8, 303: [float("inf")] * 8, 304: [1e12] * 8, 305: [0.5]}
    rows = spark.createDataFrame([*(vectors | odd).items(), (None, [0.1] * 8)], "vec_id long, embedding array<double>")
    sound = vectors | {304: odd[304], 305: odd[305] + [0.0] * 7}
    whole = {i: [int(np.floor(64 * x)) for x in v] for i, v in sound.items()}
    want = []
    for q in range(0, 300, 20):
        best = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:20]
        want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert sorted(map(tuple, top_k.top_k(rows, rows.where("vec_id % 20 = 0 and vec_id < 300")).collect())) == want


def test_top_k_of_repeated_queries(spark):
    vectors = spark.createDataFrame([(i, [i / 64, -i / 64]) for i in range(1, 50)], "vec_id long, embedding array<double>")
    queries = spark.createDataFrame([(7, [1.0, 0.0])] * 3 + [(7, [0.0, 1.0]), (8, [1.0, 0.0])], vectors.schema)
    found = sorted((r.query_id, r.rank, r.vec_id) for r in top_k.top_k(vectors, queries).collect())
    high, low = range(49, 29, -1), [i for i in range(1, 22) if i != 7]
    assert found == sorted([*((q, n + 1, v) for q in (7, 8) for n, v in enumerate(high)), *((7, n + 1, v) for n, v in enumerate(low))])


def test_mix_meets_its_targets(spark):
    rng = random.Random(2)
    texts = ["w " * rng.choice([0, 1, 5, 30, 200]) for _ in range(600)] + [None]
    sources = [rng.choice(["a", "a", "a", "b", "c"]) for _ in texts[:-1]] + [None]
    docs = documents(spark, texts, sources)
    found = mixing.mix_units(mixing.units_of(docs, mixing.F.xxhash64("doc_id"))).collect()
    assert len(found) == len(texts) and max(r["copies"] for r in found) <= 3
    for source in "abc":
        own = [r for r in found if r["source"] == source]
        assert own[0]["source_size"] == sum(r["words"] for r in own)
        assert abs(sum(r["words"] * r["copies"] for r in own) - own[0]["target"]) <= 100
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns and sorted(mixed.collect()) == sorted(mixing.mix_documents(docs).collect())


def test_source_targets_stop_at_three_times_the_size():
    targets = mixing.source_targets({"a": 90, "b": 9, "c": 1}, {"a": 1, "b": 2, "c": 3})
    assert targets == {"a": 70.0, "b": 27.0, "c": 3.0}


def test_shards_are_even_and_stable(spark):
    names = [f"s{i}" for i in range(10)]
    before, after = sharding.fill_table(names, 1009), sharding.fill_table(names[:-1], 1009)
    assert max(map(before.count, range(10))) - min(map(before.count, range(10))) <= 1
    assert sum(a != b for a, b in zip(before, after)) < 350
    placed = sharding.assign_shards(documents(spark, ["a", None, "a"]).selectExpr("text", "doc_id", "size as shard"), "text").collect()
    assert len(placed) == 3 and len({r.shard for r in placed if r.text == "a"}) == 1
    with pytest.raises(ValueError):
        sharding.fill_table(names, 1000)


def test_url_rules_and_host_record(spark):
    urls = ["http://A.example.org/es/1", "http://example.org/en/12?x", "https://example.org/en/2", "http://org", "http://x.com/de/#a",
            "http://x.com/fr/", "no url", None, "http://notexample.org/es/"]
    pages = spark.createDataFrame([*enumerate(urls)], "page_id long, url string")
    found = [tuple(r)[1:5] for r in sorted(url_reputation.filter_pages(pages).collect())]
    assert found == [
        ("a.example.org", "/es/1", "example.org/es/", "block"), ("example.org", "/en/12", "example.org/en/1", "block"),
        ("example.org", "/en/2", "org/", "allow"), ("org", "", None, "allow"), ("x.com", "/de/", "com/de/", "block"),
        ("x.com", "/fr/", "com/fr/", "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("notexample.org", "/es/", "org/", "allow")]
    outcomes = [(f"http://{host}/{i}", bad) for host, bad in (("bad.net", True), ("good.net", False)) for i in range(40)]
    known = spark.createDataFrame([(i, u, b) for i, (u, b) in enumerate([*outcomes, ("http://bad.net/new", None), ("http://new.net/", None)])],
                                  "page_id long, url string, bad boolean")
    verdicts = {r.page_id: r.verdict for r in url_reputation.filter_pages(known, outcome="bad").collect()}
    assert (verdicts[80], verdicts[81], verdicts[50]) == ("block", "allow", "allow")


def test_language_of_code_switched_words(spark):
    rng = random.Random(4)
    parts = {"aa": ["ka", "to", "mi", "ruk"], "bb": ["sch", "en", "ver", "pf"]}
    text = lambda lang, n: " ".join("".join(rng.choice(parts[lang]) for _ in range(rng.randint(1, 3))) for _ in range(n))
    train = [(lang, text(lang, 60)) for lang in parts for _ in range(40)]
    model = language_id.fit([t for _, t in train], [lang for lang, _ in train])
    tests = [(lang, text(lang, n)) for lang in parts for n in (2, 30, 3000)] + [("aa", text("aa", 60) + " " + text("bb", 20))]
    names, scores = language_id.label_texts([t for _, t in tests], model)
    assert names == [lang for lang, _ in tests] and 0.6 < scores[-1] < 0.9
    docs = documents(spark, [None, "", "12 !", tests[1][1]]).withColumnRenamed("size", "score")
    assert [(r.lang_pred, r.score > 0) for r in sorted(language_id.identify(docs, model).collect())] == [("und", False)] * 3 + [("aa", True)]


def test_missing_languages_are_filled_in(spark):
    english, german = "the house and the garden are old", "das Haus und der Garten sind alt"
    rows = [(i, (english, german)[i % 2], ("en", "de")[i % 2] if i < 20 else None) for i in range(22)] + [(22, "12 !", "en"), (23, None, "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    named = corpus_pipeline.name_languages(spark, docs, "")
    assert named.columns == docs.columns and [r.lang for r in sorted(named.collect())] == ["en", "de"] * 11
    unlabelled = docs.withColumn("lang", corpus_pipeline.F.lit(None).cast("string"))
    assert sorted(r.doc_id for r in corpus_pipeline.name_languages(spark, unlabelled, "").collect()) == list(range(22))


def test_page_text(spark):
    menu, note = "<nav><ul><li>Home<li>News</ul></nav>", "<div>We value your privacy very much indeed here</div>"
    article = "<article><header><h1>A &amp; B</h1></header><p>one<b>two</b>\n three<br>four<script>if(a<b)</script><aside>ad</aside></article>"
    plain = "<div>Words that stand on no other page of this host</div>"
    html = [f"<head><title>t</title></head><body>{menu}{note}{article}<footer>f</footer>", f"{menu}{note}{plain}", f"{note}{article}<div class='user-comments'>hi there</div>", None, ""]
    pages = spark.createDataFrame([(i, "http://h.net/", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    body = "A & B onetwo three four"
    assert [(r.text, r.n_chars) for r in sorted(html_text.extract(pages).collect())] == [
        (t, len(t)) for t in (body, "Words that stand on no other page of this host", body, "", "")]


def test_page_text_keeps_what_few_pages_of_a_host_share(spark):
    note = "This shop is closed on Sundays and on all public holidays of the year, as the law demands"
    phrase = "at the end of the day we"
    texts = [f"Story {i} tells that {phrase} met {i} people" if i < 4 else f"Story {i} is another one" for i in range(40)]
    html = [f"<div>{t}</div><div>{note}</div><div>Read more</div>" for t in texts]
    twice = "<div>An article of more than twelve words that is stored under two addresses of one host</div>"
    rows = [*(("http://h.net/", h) for h in html), ("http://h.net/a", html[0]), *(("http://two.net/" + p, twice) for p in "abcd"),
            ("http://near.net/a", twice + "<p>Seen 1 time"), ("http://near.net/b", twice + "<p>Seen 2 times")]
    pages = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "page_id long, url string, html string")
    body = twice[5:-6]
    assert [r.text for r in sorted(html_text.extract(pages).collect())] == [
        *texts, texts[0], *[body] * 4, f"{body} Seen 1 time", f"{body} Seen 2 times"]


@pytest.mark.parametrize("page,text", [
    ("<body><form id=form1><nav>Home</nav><article>Body</article></form>", "Body"),
    ("<body><form id=form1><div>Body</div></form>", "Body"),
    ("<html class='no-sidebar'><body class='has-sidebar'><div>Body</div><form>Your name</form>", "Body"),
    ("<div class='has-sidebar'><article>Body</article><aside><article>Card</article></aside></div>", "Body"),
    ("<main><h1>Title</h1><div class='with-sidebar'><article>Body</article><div class='related'><article>Card</article></div></div></main>", "Title Body"),
    ("<div class='has-sidebar'><main>Body</main></div><div class='related'><article>Card</article></div>", "Body"),
    ("<article><header class='entry-header'><h1>Title</h1></header>Body</article><article class='comment'>Hi</article>", "Title Body"),
    ("<article class='post category-social'>Body</article>", "Body"),
])
def test_page_text_inside_elements_named_for_the_layout(page, text):
    assert html_text.main_text(html_text.blocks_of(page), set()) == text


def test_empty_tables(spark):
    docs = documents(spark, [])
    path = tokenizer_file(encoding.RANKS_FILE)
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    results = [jaccard_join.similar_documents(docs, 3, 90), exact_dedup.find_copies(docs), encoding.encode(docs, path), mixing.mix_documents(docs),
               sharding.assign_shards(docs, "doc_id"), language_id.identify(docs, language_id.fit_on(docs)), html_text.extract(pages),
               url_reputation.filter_pages(pages), top_k.top_k(vectors, vectors),
               token_counts.count_tokens(docs, tokenizer_file(token_counts.VOCABULARY_FILE))]
    assert [r.count() for r in results] == [0] * len(results)
