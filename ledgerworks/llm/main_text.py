"""Finds the main text of web pages: the article, without what surrounds it.

A page is cut into flat blocks of text. What tells an article from a menu, a
notice or an advert is how many words a block has and how many of them are
links, the same for the blocks before and after it, and what the markup around
it says it is. A decision tree, grown on the small labelled table below, weighs
these for every block.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerworks.llm.batches import slices

#: Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section select "
    "summary table tbody td tfoot th thead tr ul".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no markup and no text of the page.
RAW = frozenset("iframe noframes noscript script style textarea title".split())

#: Marks of a block: what the closest telling element around it says.
UNMARKED, ARTICLE, SURROUNDINGS = range(3)
ARTICLE_TAGS = frozenset(["article", "main"])
SURROUNDING_TAGS = frozenset(
    "aside button dialog fieldset footer form head label menu nav object select svg template".split())
#: Words in an element's class, id or role that tell what it is for.
ARTICLE_WORDS = frozenset("article articlebody entry post story".split())
SURROUNDING_WORDS = frozenset(
    "ad ads adsense advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disqus footer form gdpr login masthead menu modal nav navbar navigation "
    "newsletter notice notification pagination popup promo promoted recommended related replies reply respond search "
    "share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())

#: A labelled page a line. A block is its mark (a: article, s: surroundings, -: none), its words and, of these, the
#: linked ones; a star marks main text. Made up after common page layouts.
LABELLED_PAGES = """
s1/1 s1/1 s2/2 s1/1 s8/0 *a9/0 *a64/0 *a1/0 *a120/3 *a35/0 s12/0
s1/1 s1/1 s7/0 *a4/0 *a2/0 s9/2
s3/3 s2/2 *a12/0 *a1/0 *a1/0 *a88/12 *a3/0 s40/0 s55/1 s30/0 s6/4
s14/1 *a7/0 *a51/2 s25/0 *a70/0 *a6/0 *a44/9 a1/1 a2/2 a1/1 s5/5 s18/0 s3/0
s2/2 s1/1 *a3/0 *a150/0 *a8/8 *a90/4 a2/2 a3/3 a2/2 s80/0 s120/2 s11/0
s1/1 *a6/6 *a30/12 *a5/3 *a12/8 *a9/5 *a70/0 *a4/2 *a10/9 *a25/0 s60/0 s4/4
s2/2 *a8/0 *a2/1 *a3/2 *a18/15 *a40/0 *a7/7 *a33/0 a1/1 a1/1 a1/1 a2/2 s9/1
-1/1 -1/1 -2/2 -1/1 *-9/0 *-75/2 *-48/0 *-110/6 *-22/0 -3/3 -4/4 -2/2 -8/2
-2/2 -1/1 -1/1 -3/1 *-7/0 *-33/0 *-5/0 *-61/4 *-40/0 -5/5 -6/6 -7/7 -9/1
-4/4 -3/3 -2/0 -1/1 *-11/0 *-140/9 *-14/0 *-95/0 -2/2 -2/2 -6/0
-1/1 -2/2 -1/1 s20/0 *-8/0 *-58/0 *-3/0 *-49/11 s35/0 s60/0 -1/1 -3/3 -7/1
-5/5 -1/0 -1/1 *-6/0 *-27/1 *-31/0 *-18/4 *-45/5 -4/4 -4/4 -10/3
s1/1 s1/1 -3/3 *-10/0 *-82/3 *-12/0 *-66/0 s15/0 s6/6 s4/0
-1/1 -1/1 *-8/0 *-36/9 *-52/0 *-4/0 *-29/7 *-60/0 -2/1 -3/2 -4/3
s1/1 s2/2 *a6/0 *a4/4 *a3/0
s1/1 *a9/9 *a30/16 *a2/0
*a5/3 *a6/4
*-5/0 *-40/0 *-38/0
*-30/0
-2/2 -2/2 *-60/0 -2/2 -1/1
-1/1 *-28/2 -1/1 -1/1
*-6/0 *-2/0 *-9/0
-1/1 -1/1 -1/1 -5/2
"""
DEEPEST = 8


class Block(NamedTuple):
    text: str
    words: int
    linked: int
    mark: int


# What comes after "=" in quotes may hold ">"; nothing is tried twice, so a broken page takes no longer than a sound one.
MARKUP = re.compile(r"""<(?:(!--)|(/?)([A-Za-z][^\s/>]*+)((?:=\s*+(?:"[^"]*"|'[^']*')|[^>])*+)>?|[!?/][^>]*+>?)""")
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
RAW_END = {tag: re.compile(f"</{tag}", re.I) for tag in RAW}


def mark_of(tag: str, attributes: str) -> int:
    """What an element says about the text in it, or ``UNMARKED``."""
    if tag in ARTICLE_TAGS:
        return ARTICLE
    if tag in SURROUNDING_TAGS:
        return SURROUNDINGS
    if not attributes or tag in ("html", "body"):
        return UNMARKED
    words = {w for names in NAMES.findall(attributes) for w in re.split(r"[^a-z]+", names.lower())}
    return SURROUNDINGS if words & SURROUNDING_WORDS else ARTICLE if words & ARTICLE_WORDS else UNMARKED


def blocks(html: str) -> list[Block]:
    """The blocks of text of a page, in order. Markup may be broken or cut off anywhere."""
    found: list[Block] = []
    pieces: list[tuple[str, bool]] = []
    around: list[tuple[str, int]] = [("", UNMARKED)]  # open elements, each with the mark that holds inside it
    is_open: Counter[str] = Counter()

    def close(tag: str) -> None:
        while is_open[tag]:
            name, _ = around.pop()
            is_open[name] -= 1
            if name == tag:
                return

    def end_block() -> None:
        text = " ".join("".join(piece for piece, _ in pieces).split())
        if text:
            linked = sum(len(piece.split()) for piece, in_link in pieces if in_link)
            found.append(Block(text, words := text.count(" ") + 1, min(linked, words), around[-1][1]))
        pieces.clear()

    at = 0
    while at < len(html):
        markup = MARKUP.search(html, at)
        text = html[at:markup.start() if markup else len(html)]
        if text:
            pieces.append((unescape(text), is_open["a"] > 0))
        if not markup:
            break
        at = markup.end()
        if markup[1]:
            end = html.find("-->", at - 2)
            at = end + 3 if end >= 0 else len(html)
        elif markup[3]:
            tag = markup[3].lower()
            if tag in BLOCKS:
                end_block()
                if not markup[2]:
                    close("p")  # a paragraph ends where the next block begins
            elif tag == "br":
                pieces.append((" ", False))
            if markup[2]:
                close(tag)
            elif tag in RAW:
                end = RAW_END[tag].search(html, at)
                at = end.start() if end else len(html)
            elif tag not in VOID:
                if tag == "a":
                    close("a")
                is_open[tag] += 1
                around.append((tag, mark_of(tag, markup[4]) or around[-1][1]))
    end_block()
    return found


def features(page: list[Block]) -> np.ndarray:
    """A row for each block: is in an article, is in surroundings, and words and share of links of it and its neighbours."""
    sizes = np.array([(0, 0), *((b.words, b.linked / b.words) for b in page), (0, 0)], float)
    marks = np.array([(b.mark == ARTICLE, b.mark == SURROUNDINGS) for b in page], float).reshape(-1, 2)
    return np.hstack([marks, sizes[1:-1], sizes[:-2], sizes[2:]])


def grown(rows: np.ndarray, labels: np.ndarray, depth: int = DEEPEST):
    """A decision tree: a verdict, or (feature, threshold, tree up to it, tree above it)."""
    if depth == 0 or labels.min() == labels.max():
        return bool(labels.mean() >= 0.5)

    def impurity(part: np.ndarray) -> float:
        return len(part) * part.mean() * (1 - part.mean())

    splits = [(impurity(labels[low]) + impurity(labels[~low]), feature, threshold)
              for feature in range(rows.shape[1])
              for values in [np.unique(rows[:, feature])]
              for threshold in (values[1:] + values[:-1]) / 2
              for low in [rows[:, feature] <= threshold]]
    if not splits:
        return bool(labels.mean() >= 0.5)
    _, feature, threshold = min(splits)
    low = rows[:, feature] <= threshold
    return feature, float(threshold), grown(rows[low], labels[low], depth - 1), grown(rows[~low], labels[~low], depth - 1)


@lru_cache(maxsize=4)
def block_tree(labelled_pages: str):
    """The tree that a table of labelled pages leads to."""
    rows, labels = [], []
    for line in labelled_pages.split("\n"):
        cells = re.findall(r"(\*?)([-as])(\d+)/(\d+)", line)
        if cells:
            rows.append(features([Block("", int(words), int(linked), "-as".index(mark)) for _, mark, words, linked in cells]))
            labels += [star == "*" for star, *_ in cells]
    return grown(np.vstack(rows), np.array(labels, float))


def is_main(tree, row: np.ndarray) -> bool:
    while isinstance(tree, tuple):
        feature, threshold, low, high = tree
        tree = low if row[feature] <= threshold else high
    return tree


def main_text(html: str, labelled_pages: str = LABELLED_PAGES) -> str:
    """The main text of a page, a block a line."""
    page = blocks(html)
    tree = block_tree(labelled_pages)
    return "\n".join(block.text for block, row in zip(page, features(page)) if is_main(tree, row))


def main_texts(pages: DataFrame, labelled_pages: str = LABELLED_PAGES) -> DataFrame:
    """``page_id``, ``url``, the main ``text`` of each page and ``n_chars``, its length.

    A page without html has an empty text, like one without main text. Repeated
    rows stay; other columns are ignored. ``labelled_pages`` is the table to
    learn from, see ``LABELLED_PAGES``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "html"):
                texts = pa.array((main_text(html or "", labelled_pages) for html in part["html"].to_pylist()), pa.string())
                yield pa.RecordBatch.from_pydict({"page_id": part["page_id"], "url": part["url"], "text": texts,
                                                  "n_chars": pc.utf8_length(texts).cast("int64")})

    kinds = dict(pages.select("page_id", "url").dtypes)
    return pages.select("page_id", "url", F.col("html").cast("string")).mapInArrow(
        run, f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars long")
