"""Page text from markup that is broken or named in misleading ways; all pages are made up for the tests."""

import time

import pytest

from opinio.llm.html_text import blocks_of, main_text


def text_of(page):
    return main_text(blocks_of(page), set())


@pytest.mark.parametrize("page,text", [
    ('<p class=x">Hello', "Hello"),
    ('<p title="a > b" class=\'c">\'>Hello', "Hello"),
    ('<a href="x>never closed', "never closed"),
    ("1 < 2 <! x> and </> 3 <!-- no > -- -->end", "1 < 2 and 3 end"),
    ("H<big>e</big>l<x-mark>l</x-mark>o<script>'</p>'</script>!", "Hello!"),
    ("<head><title>t</title><p>Text of a page whose head never ends", "Text of a page whose head never ends"),
    ("<p>o</div>n</i>e</b><div>two</div>", "one two"),
    ("<ul><li class=ad>x<li>y</ul><table><tr><td class=ad>x<td>z</table>", "y z"),
    ("<p class=ad>x<div>y</div>", "y"),
    ("<article><div class='post-header'><h1>Title</h1></div>Body</article>", "Title Body"),
    ("<article>It costs <span class='share-price'>12</span></article>", "It costs 12"),
    ("<article>Body<div class='share-buttons'>Tell all</div><div id='comment-12'>Hi</div><div class='my_sidebar left'>x</div></article>", "Body"),
    ("<div class='site-header'>Name</div><div class='ad-unit-xyz'>Buy</div>Body", "Body"),
])
def test_text_of_odd_markup(page, text):
    assert text_of(page) == text


@pytest.mark.parametrize("part", ['<a href="x ', "</b>", "<div></i>", "<b></i>", "<!--", "<p title='\"", "<form>", "</script", "<![CDATA[", "<", "<p><b>", "<p ="])
def test_broken_pages_of_a_megabyte_take_seconds(part):
    begun = time.monotonic()
    text_of(part * (1_000_000 // len(part)))
    assert time.monotonic() - begun < 30
