"""Cutting web pages into texts and tags, broken markup included.

Quotes count only where a value begins, as in browsers, so a stray one inside a
tag does no harm. A quote or comment that never ends is passed over up to the
next ``>``. Every page takes time in proportion to its length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)")
NAME = re.compile(r"[\s/]*+(=?[^\s/>=]*+)(\s*+=\s*+)?")
BARE = re.compile(r"[^\s>]*")
#: Elements whose content holds no tags.
RAW = {name: re.compile(rf"</{name}(?=[\s/>])", re.I) for name in ("script", "style", "title", "textarea", "noscript", "iframe", "xmp")}
#: Attributes that say what an element is for.
TELLING = frozenset(("class", "id", "role"))


def tag_end(page: str, at: int, last: dict[str, int]) -> tuple[int, str]:
    """Where the tag whose name ends at ``at`` is over, and its telling values; ``last`` has the last place of each mark."""
    said = []
    while True:
        found = NAME.match(page, at)
        at = found.end()
        if found[2]:
            quote = page[at:at + 1]
            if quote in ("'", '"'):
                if last[quote] <= at:
                    at = page.find(">", at) if last[">"] > at else len(page)
                    return at + 1, " ".join(said)
                end = page.index(quote, at + 1)
                value, at = page[at + 1:end], end + 1
            else:
                value = BARE.match(page, at)[0]
                at += len(value)
            if found[1].lower() in TELLING:
                said.append(value)
        if at >= len(page) or page[at] == ">":
            return at + 1, " ".join(said)


def pieces(page: str) -> Iterator[tuple[str, bool, str, int]]:
    """(text, False, "", place) for texts, and (name, whether it ends an element, telling values, place behind it) for tags.

    Comments, declarations and the content of scripts and the like are left out.
    """
    last = {mark: page.rfind(mark) for mark in ("'", '"', ">", "-->", "]]>")}
    at = 0
    while at < len(page):
        start = page.find("<", at)
        if start < 0:
            start = len(page)
        if start > at:
            yield page[at:start], False, "", -1
        if start == len(page):
            return
        tag = TAG.match(page, start)
        if tag:
            name = tag[2].lower()
            at, said = tag_end(page, tag.end(), last)
            yield name, bool(tag[1]), said, at
            if name in RAW and not tag[1]:
                end = RAW[name].search(page, at)
                at = end.start() if end else len(page)
        elif page[start + 1:start + 2] in ("!", "?", "/"):
            mark = "-->" if page.startswith("<!--", start) else "]]>" if page.startswith("<![CDATA[", start) else ">"
            if last[mark] < start + 2:
                mark = ">"
            at = page.index(mark, start + 2) + len(mark) if last[mark] >= start + 2 else len(page)
        else:
            yield "<", False, "", -1
            at = start + 1
