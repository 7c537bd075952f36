"""Main text of web pages, with boilerplate found by what a host repeats.

Pages of a host share menus, notices and footers. A suffix array over the
host's text outside articles finds every long run of words, and every shorter
block, that a good share of the host's pages repeats: in sorted order, suffixes
that begin alike are neighbours. What is so found is removed. Pages of equal
text count once, so a page that is stored twice or stands under two addresses
keeps its text. Of the rest, elements that state another role (menus, adverts,
forms, reader comments and so on) are dropped too. Text inside a marked article stays as it is: articles quote and
copy each other, which must not cost them a passage.
"""

from __future__ import annotations

import hashlib
import html
import json
import re
import zlib
from collections import Counter
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opinio.llm.markup import pieces
from opinio.llm.tables import read
from opinio.llm.url_reputation import split_url
from opinio.session import new_output_path

#: Words that a run must have to count as repeated; a shorter stretch of text counts as a whole.
RUN = 12
#: Words of a suffix by which it is sorted.
SUFFIX = 18
#: Boilerplate stands on this percentage of a host's distinct pages, and on so many of them at least:
#: what only two pages share can as well be an article under two addresses.
SHARE_PERCENT, LEAST_PAGES = 10, 3
HIDDEN = "script style noscript template svg math iframe object canvas head title select option textarea button audio video xmp"
CHROME = "nav header footer aside form menu dialog"
BLOCK = ("address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form frameset "
         "h1 h2 h3 h4 h5 h6 header hgroup hr html legend li listing main menu nav ol p plaintext pre search section summary table tbody td tfoot th thead tr ul")
VOID = "area base br col embed hr img input link meta param source track wbr"
HIDDEN, CHROME, BLOCK, VOID = (frozenset(names.split()) for names in (HIDDEN, CHROME, BLOCK, VOID))
#: Elements that end when one of these begins beside them without an end tag; any block ends a paragraph.
ENDED_BY = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": ("td", "th"), "th": ("td", "th"), "tr": ("td", "th", "tr")}
IN_HEAD = frozenset("base link meta title style script noscript template".split())
#: Words in a class, id or role that state that an element isn't part of the article.
ROLE = re.compile(r"ads?|advert\w*|breadcrumbs?|comments|complementary|contentinfo|cookies?|consent|disqus|footer|menu|nav|navbar|navigation"
                  r"|newsletter|popup|sidebar|sponsor\w*|subscribe|widget", re.I)
#: Words that do so only at the end of a name or before words for parts of a layout: "share-price" speaks of the content.
LOOSE_ROLE = re.compile(r"banner|comment|header|notice|promo\w*|related|share|sharing|social", re.I)
PART = re.compile(r"\d+|area|articles?|bar|block|body|box|buttons?|container|content|form|icons?|inner|items?|left|links?|list|main|message|modal|outer|overlay"
                  r"|posts?|right|row|section|stories|text|thread|tools?|top|bottom|wrap|wrapper", re.I)
#: A name that begins so tells what stands elsewhere on the page.
ELSEWHERE = frozenset(("has", "no", "with", "without"))
#: What comes first behind the start of a form; parts of a page mean that the form is the page's frame.
FRAMED = re.compile(r"<(?:/?form|(article|main|h1|nav|header|footer|aside))\b", re.I)
ARTICLE, STATED, OPEN = 2, 0, 1


class Around(NamedTuple):
    """What surrounds a text: an element whose tag states another role, how many whose class does, a main and an article element."""

    chrome: bool = False
    wraps: int = 0
    main: bool = False
    article: bool = False


def own_articles(blocks: list[tuple[int, str, Around]]) -> list[tuple[int, str]]:
    """``blocks`` in which only the page's own articles are left as such.

    The class of an element can speak of the layout ("has-sidebar") or of what
    it holds ("related"). An article inside such elements is the page's own if
    none stands in fewer of them; a main element goes before what is outside.
    """
    main = any(kind == ARTICLE and around.main for kind, _, around in blocks)
    fewest = min((around.wraps for kind, _, around in blocks if kind == ARTICLE and around.article and around.main == main), default=0)
    return [(STATED if kind == ARTICLE and around.article and around.wraps and (around.wraps, around.main) != (fewest, main) else kind, text)
            for kind, text, around in blocks]


def states_role(said: str, inside: bool) -> bool:
    """Whether the names in ``said`` give an element another role than the article's; ``inside`` one, a header is part of it."""
    for name in said.split():
        words = re.split(r"[-_]+", name.strip("-_"))
        if words[0].lower() in ELSEWHERE:
            continue
        layout = True
        for word in reversed(words):
            if ROLE.fullmatch(word) or layout and LOOSE_ROLE.fullmatch(word) and not (inside and word.lower() == "header"):
                return True
            layout = layout and bool(PART.fullmatch(word))
    return False


class Element(NamedTuple):
    """An open element: its name, the kind of its text (None: hidden), what surrounds that, and the inline elements open in it."""

    name: str
    kind: int | None
    around: Around
    inline: Counter


class Standing:
    """The elements that are open at some place of a page."""

    def __init__(self):
        self.elements, self.holders, self.names = [], [Element("", OPEN, Around(), Counter())], Counter()

    @property
    def last(self) -> Element:
        return self.elements[-1] if self.elements else self.holders[0]

    def begin(self, name: str, kind: int | None, around: Around) -> None:
        element = Element(name, kind, around, Counter())
        self.elements.append(element)
        if name in BLOCK or name in HIDDEN:
            self.holders.append(element)
            self.names[name] += 1
        else:
            self.holders[-1].inline[name] += 1

    def end(self, name: str) -> None:
        """End the nearest ``name`` and all in it; an inline element only within its block. Without one, nothing ends."""
        if not (self.names if name in BLOCK or name in HIDDEN else self.holders[-1].inline)[name]:
            return
        while True:
            gone = self.elements.pop()
            if gone is self.holders[-1]:
                self.holders.pop()
                self.names[gone.name] -= 1
            else:
                self.holders[-1].inline[gone.name] -= 1
            if gone.name == name:
                return

    def make_room(self, name: str) -> None:
        """End what the start of ``name`` ends by itself."""
        while (own := self.holders[-1].name) and (own == "p" and name in BLOCK or own in ENDED_BY.get(name, ()) or own == "head" and name not in IN_HEAD):
            self.end(own)


def blocks_of(page: str) -> list[tuple[int, str]]:
    """(kind, text) of each block of a page in order.

    Kinds: ARTICLE inside a marked article, STATED inside an element that
    states another role, OPEN elsewhere. Hidden elements give no block. A form
    around the page states no role, nor do the classes of html and body.
    """
    blocks, parts, standing, of = [], [], Standing(), (OPEN, Around())

    def close():
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append((of[0], text, of[1]))
        parts.clear()

    for name, ending, said, place in pieces(page):
        if place < 0:
            if standing.last.name == "head" and name.strip():
                standing.end("head")
            _, kind, around, _ = standing.last
            if kind is not None:
                if (kind, around) != of:
                    close()
                    of = kind, around
                parts.append(name)
            continue
        if name in BLOCK and (not ending or name == "p" or standing.names[name]):
            close()
        elif name == "br":
            parts.append(" ")
        if ending:
            standing.end(name)
            continue
        standing.make_room(name)
        if name in VOID or page[place - 2:place] == "/>" and name not in HIDDEN:
            continue
        if name == "body":
            standing = Standing()
        _, above, around, _ = standing.last
        role = bool(said) and name not in ("html", "body") and states_role(said, above == ARTICLE)
        frame = name == "form" and (not blocks and all(e.name in ("html", "body") for e in standing.elements[:3])
                                    or bool((ahead := FRAMED.search(page, place)) and ahead[1]))
        if above is None or name in HIDDEN:
            kind = None
        elif name == "header" and above == ARTICLE:
            kind = ARTICLE
        elif name in CHROME and not frame:
            kind, around = STATED, around._replace(chrome=True)
        elif name == "main" and not around.chrome:
            kind, around = ARTICLE, Around(main=True)
        elif name == "article" and not around.chrome:
            kind, around = ARTICLE, around._replace(wraps=around.wraps + role, article=True)
        elif role:
            kind, around = STATED, around._replace(wraps=around.wraps + 1)
        else:
            kind = ARTICLE if above == OPEN and "main" in said.lower().split() else above
        standing.begin(name, kind, around)
    close()
    return own_articles(blocks)


def stretches(blocks: list[tuple[int, str]]) -> list[tuple[int, str]]:
    """``blocks`` with neighbours of another stated role joined, as the items of a menu are."""
    out = []
    for kind, text in blocks:
        if kind == STATED and out and out[-1][0] == STATED:
            out[-1] = STATED, f"{out[-1][1]} {text}"
        else:
            out.append((kind, text))
    return out


def suffixes_of(words: list[str]):
    """(start, head, suffix) for each run of RUN words; a shorter stretch is one run and ends in a mark."""
    if len(words) < RUN:
        whole = " ".join(words) + "\n"
        yield 0, whole, whole
    for i in range(len(words) - RUN + 1):
        yield i, " ".join(words[i:i + RUN]), " ".join(words[i:i + SUFFIX])


def digest_of(blocks: list[tuple[int, str]]) -> int:
    """Digest of all text of a page."""
    text = "\n".join(t for _, t in blocks)
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "big", signed=True)


def repeated_runs(suffixes: DataFrame, hosts: DataFrame) -> DataFrame:
    """``run`` of each run of words that enough distinct pages of its host repeat.

    ``suffixes`` has run, host, suffix and page, ``hosts`` has host and pages.
    A page counts once for a run. Equal suffixes are merged first, so that a
    menu on every page is a single entry of the array. The array is dealt out
    by head, and a scan adds up the pages of the suffixes that begin alike.
    """
    entries = suffixes.dropDuplicates(["run", "page"]).groupBy("run", "host", "suffix").agg(F.count("*").alias("n"))
    head = F.substring_index("suffix", " ", RUN)
    array = entries.withColumn("head", head).repartitionByRange("host", "head").sortWithinPartitions("host", "head", "suffix")

    def scan(batches):
        now, pages = None, 0
        for batch in batches:
            found = []
            for run, host, n in zip(batch["run"], batch["host"], batch["n"]):
                if (run, host) != now:
                    if pages >= LEAST_PAGES:
                        found.append((*now, pages))
                    now, pages = (run, host), 0
                pages += n
            yield pd.DataFrame(found, columns=["run", "host", "n"])
        if pages >= LEAST_PAGES:
            yield pd.DataFrame([(*now, pages)], columns=["run", "host", "n"])

    found = array.select("run", "host", "n").mapInPandas(scan, "run long, host string, n long")
    return found.join(hosts, "host").where(F.col("n") * 100 >= F.col("pages") * SHARE_PERCENT).select("run").distinct()


def pack(blocks: list[tuple[int, str]]) -> bytes:
    """``blocks`` in few bytes; those that state another role keep their place but not their text."""
    return zlib.compress(json.dumps([(k, "" if k == STATED else t) for k, t in blocks], ensure_ascii=False).encode("utf-8", "surrogatepass"), 1)


def main_text(blocks: list[tuple[int, str]], repeated: set[tuple[int, int]]) -> str:
    """Text of the blocks that aren't boilerplate; ``repeated`` has (place, start) of the runs to remove."""
    kept = []
    for place, (kind, text) in enumerate(blocks):
        if kind == OPEN:
            words = text.split(" ")
            covered = {i + k for at, i in repeated if at == place for k in range(RUN)}
            text = " ".join(w for i, w in enumerate(words) if i not in covered)
        if kind != STATED and text:
            kept.append(text)
    return " ".join(kept)


def extract(pages: DataFrame) -> DataFrame:
    """Main text of every row of ``pages`` (page_id, url, html): page_id, url, text, n_chars.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by one space. Null html gives an empty text.
    Pages without a usable url share one host. Rows may repeat.
    """
    rows = pages.select(F.monotonically_increasing_id().alias("row"), "page_id", "url", split_url(F.col("url"))[0].alias("host"), "html")

    def parse(batches):
        for batch in batches:
            packed = [pack(stretches(blocks_of(page or ""))) for page in batch["html"]]
            yield batch[["row", "page_id", "url"]].assign(blocks=packed)

    def outside(batches):
        for batch in batches:
            found = []
            for host, row, text in zip(batch["host"], batch["row"], batch["html"]):
                blocks = stretches(blocks_of(text or ""))
                if blocks:
                    page = digest_of(blocks)
                    found.append((host, None, None, page, row, None, None))
                    found += [(host, head, suffix, page, row, place, start) for place, (kind, text) in enumerate(blocks) if kind != ARTICLE
                              for start, head, suffix in suffixes_of(text.split(" "))]
            yield pd.DataFrame(found, columns=["host", "head", "suffix", "page", "row", "place", "start"]).astype({"place": "Int32", "start": "Int32"})

    path = new_output_path(pages.sparkSession, "suffixes")
    (rows.select("row", "host", "html").mapInPandas(outside, "host string, head string, suffix string, page long, row long, place int, start int")
     .withColumn("run", F.xxhash64("host", "head")).drop("head").write.parquet(path))
    stored = pages.sparkSession.read.parquet(path)
    hosts = stored.where("place is null").groupBy("host").agg(F.count_distinct("page").alias("pages"))
    suffixes = stored.where("place is not null")
    runs = (suffixes.select("run", "row", "place", "start").join(repeated_runs(suffixes, hosts), "run").groupBy("row")
            .agg(F.collect_list(F.struct("place", "start")).alias("repeated")))

    @F.pandas_udf("string")
    def assemble(blocks: pd.Series, repeated: pd.Series) -> pd.Series:
        return pd.Series([main_text(json.loads(zlib.decompress(b).decode("utf-8", "surrogatepass")),
                                    {(r["place"], r["start"]) for r in runs} if runs is not None else set())
                          for b, runs in zip(blocks, repeated)], dtype=object)

    kinds = dict(pages.dtypes)
    parsed = rows.select("row", "page_id", "url", "html").mapInPandas(parse, f"row long, page_id {kinds['page_id']}, url string, blocks binary")
    return (parsed.join(runs, "row", "left").select("page_id", "url", assemble("blocks", "repeated").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract(read(spark, data_dir, "pages"))
