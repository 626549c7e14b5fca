"""Main text of made-up web pages: marked, unmarked, broken and odd ones."""

from __future__ import annotations

import time

import pytest

from ledgerworks.llm.main_text import blocks, main_text, main_texts

LONG = "The river rose through the night and by the morning the lower streets were under water " * 2
MENU = '<ul class="x"><li><a href="/">Home</a><li><a href="/n">News</a><li><a href="/a">About us</a></ul>'

MARKED = f"""<!DOCTYPE html><html><head><title>Not this</title><style>p>a {{}}</style><script>var t="</p>";</script></head>
<body class="has-sidebar"><header>{MENU}<form><label>Find</label><button>Go</button></form></header>
<div id="cookie-notice">We use cookies to make this site better for everybody who reads it.</div><!-- <p>no</p> -->
<article><h1>Water &amp; wind</h1><p><b>{LONG}<br><p>Short.</p><p title="a > b">See <a href="/x">the  map</a>&nbsp;here</p>
<aside>Read more of our stories</aside><p>It is 3 &lt; 4, &eacute;t&#233;</p></article>
<section class="comments"><p>{LONG} says a reader</p></section><div class="side-bar sidebar">Most read</div>
<div class="ad">Buy now, pay later</div><footer>&copy; A paper</footer></body></html>"""
WANTED = "\n".join(["Water & wind", LONG.strip(), "Short.", "See the map here", "It is 3 < 4, été"])


def test_keeps_the_article_and_nothing_else():
    assert main_text(MARKED) == WANTED


def test_page_may_end_anywhere():
    whole = main_text(MARKED).split("\n")
    for end in range(0, MARKED.index("</article>"), 7):
        found = main_text(MARKED[:end]).split("\n")
        assert found[:-1] == whole[:len(found) - 1]


def test_unmarked_pages_go_by_words_and_links():
    """Held out: none of these layouts is in the labelled table."""
    body = [f"{LONG}{i}" for i in range(4)]
    page = f"<body>{MENU}<div>A day of rain</div>{''.join(f'<div>{b}</div>' for b in body)}{MENU}</body>"
    assert main_text(page).split("\n") == ["A day of rain", *body]
    assert main_text(f"<table><tr><td>{MENU}<td>{LONG}<td>{MENU}</table>") == LONG.strip()


def test_blocks_count_words_and_links():
    found = blocks("<p>a <a href=x>b c</a>d<span>e</span></p>f<hr>g")
    assert [(b.text, b.words, b.linked) for b in found] == [("a b cde", 3, 2), ("f", 1, 0), ("g", 1, 0)]


@pytest.mark.parametrize("piece", ['<a "', "<", "<b>", "</x>", '<p class="', "<!--", "<script>", '="', "<p><b>", "&#", "<a b='"])
def test_broken_pages_take_no_longer(piece):
    started = time.process_time()
    main_text(piece * 100_000)
    assert time.process_time() - started < 20


def test_table_of_pages(spark):
    rows = [(1, "u", MARKED, "clash"), (1, "u", MARKED, "clash"), (None, None, None, None), (3, "v", "", "x"),
            (4, "w", f"<article><p>{'word ' * 200_000}</article>", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = [tuple(r) for r in main_texts(pages).collect()]
    expected = [(1, "u", WANTED, len(WANTED))] * 2 + [(None, None, "", 0), (3, "v", "", 0),
                                                       (4, "w", ("word " * 200_000).strip(), 999_999)]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert main_texts(pages.limit(0)).count() == 0
