"""HTML extraction: find the article of a web page by its text-to-tag ratio.

A streaming parse turns a page into lines, one per block element, with the
number of characters and tags of each. Article text has long lines with few
tags. The ratios are smoothed over neighbouring lines and split into two
clusters, and the part of the page that holds the upper cluster is the
article. All of its lines are returned, short ones too.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Elements that start a new line.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html legend li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that never hold article text.
FURNITURE = frozenset("button dialog head iframe menu noscript object script select style svg template textarea title".split())
#: Parts of a page beside its article. Some pages wrap everything in one, or never close it.
PARTS = frozenset("aside footer form header nav".split())
#: Elements that leave the head of a page open; any other ends it.
IN_HEAD = frozenset("base link meta noscript script style template title".split())
#: Elements that can hold an article.
HOLDERS = frozenset("article body div main section td".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Words in an element's class, id or role that mark page furniture.
MARKS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|cookies?|consent|disqus|footer|masthead|menu|nav|navbar|navigation|"
    r"newsletter|notices?|pagination|popup|promo\w*|related|replies|share|sharing|sidebar|social|sponsor\w*|subscribe|widget)(?:$|[\s_-])",
    re.IGNORECASE,
)
#: Characters of article text from which a page part counts as a wrapper on pages without an article element.
WRAPPED_TEXT = 150
SMOOTHING = np.exp(-0.5 * np.arange(-2, 3) ** 2)


class _Open(NamedTuple):
    """An open element: its tag, the innermost numbered element, whether text is dropped, and where the innermost block but for p and li begins."""

    tag: str
    holder: int
    hidden: bool
    scope: int


class _Line(NamedTuple):
    text: str
    tags: int
    holder: int


class _Lines(HTMLParser):
    """Collects the lines of a page: their text, tag count and innermost holder.

    Holders and marked elements are numbered in page order; ``parents`` leads
    from each to the one around it, and 0 is the page.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [_Open("", 0, False, 0)]
        self.places: defaultdict[str, list[int]] = defaultdict(list)
        self.before: list[str] = []
        self.lines: list[_Line] = []
        self.parents = [0]
        self.in_article = [False]
        self.articles: set[int] = set()
        self.marked: set[int] = set()
        self.parts: set[int] = set()
        self._start()

    def _start(self) -> None:
        self.pieces: list[str] = []
        self.tags = 0

    def end_line(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text and not self.open[-1].hidden:
            self.lines.append(_Line(text, self.tags, self.open[-1].holder))
        self._start()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" or self.open[-1].tag == "head" and tag not in IN_HEAD:
            self._close("head")
        if tag in BLOCKS:
            self.end_line()
        self.tags += 1
        if tag == "br":
            self.pieces.append(" ")
        if tag in VOID:
            return
        if tag == "p" or tag == "li":
            self._close(tag, self.open[-1].scope)
        _, holder, dropped, scope = self.open[-1]
        part = tag in PARTS and not (tag == "header" and self.in_article[holder])
        marked = part or tag not in ("html", "body", "article", "main") and any(
            value and name in ("class", "id", "role") and MARKS.search(value) for name, value in attrs
        )
        hidden = dropped or tag in FURNITURE or marked and tag not in BLOCKS and "-" not in tag
        if hidden and not dropped:
            self.before, self.pieces = self.pieces, []
        if not hidden and (marked or tag in HOLDERS):
            holder = self._number(tag, holder, marked, part)
        if tag in BLOCKS and tag not in ("p", "li"):
            scope = len(self.open)
        self.places[tag].append(len(self.open))
        self.open.append(_Open(tag, holder, hidden, scope))

    def _number(self, tag: str, parent: int, marked: bool, part: bool) -> int:
        number = len(self.parents)
        article = tag in ("article", "main")
        self.parents.append(parent)
        self.in_article.append(article or self.in_article[parent])
        for belongs, numbers in ((article, self.articles), (marked, self.marked), (part, self.parts)):
            if belongs:
                numbers.add(number)
        return number

    def _close(self, tag: str, after: int = 0) -> None:
        """End the innermost open element of that tag, and all inside it, if it begins further in than ``after``."""
        if not self.places[tag] or self.places[tag][-1] <= after:
            return
        was_hidden, at = self.open[-1].hidden, self.places[tag][-1]
        for element in self.open[at:]:
            self.places[element.tag].pop()
        del self.open[at:]
        if was_hidden and not self.open[-1].hidden:
            self.pieces = self.before

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_line()
        self.tags += 1
        self._close(tag)

    def handle_data(self, data: str) -> None:
        self.pieces.append(data)


def _content(ratios: np.ndarray) -> np.ndarray:
    """Which lines lie in the upper of two clusters of smoothed ratios."""
    weights = np.convolve(np.ones(len(ratios)), SMOOTHING, mode="full")[2:-2]
    smooth = np.log1p(np.convolve(ratios, SMOOTHING, mode="full")[2:-2] / weights)
    cut = (smooth.min() + smooth.max()) / 2
    while True:
        upper = smooth >= cut
        if upper.all():
            return upper
        moved = (smooth[upper].mean() + smooth[~upper].mean()) / 2
        if ((smooth >= moved) == upper).all():
            return upper
        cut = moved


def _article_text(lines: list[_Line], parents: list[int]) -> list[float]:
    """How many characters of the upper cluster's lines each numbered element holds."""
    lengths = np.array([len(line.text) for line in lines], dtype=float)
    lengths *= _content(lengths / np.array([max(line.tags, 1) for line in lines]))
    held = np.bincount([line.holder for line in lines], lengths, len(parents)).tolist()
    for number in range(len(parents) - 1, 0, -1):
        held[parents[number]] += held[number]
    return held


def _inside(parents: list[int], chosen: set[int]) -> list[bool]:
    """Which numbered elements are among the chosen ones or inside one."""
    inside = [0 in chosen]
    for number in range(1, len(parents)):
        inside.append(number in chosen or inside[parents[number]])
    return inside


def _without_furniture(page: _Lines) -> list[_Line]:
    """The lines outside page parts and marked elements.

    One around the article itself doesn't count. It holds the page's first
    article element, with most of the upper cluster's text. On pages without
    such an element it holds nearly all of that text, a page part at least
    ``WRAPPED_TEXT`` characters.
    """
    held = _article_text(page.lines, page.parents)
    around = set()
    at = next((line.holder for line in page.lines if page.in_article[line.holder]), 0)
    while at:
        around.add(at)
        at = page.parents[at]

    def wraps(number: int) -> bool:
        if around:
            return number in around and held[number] >= 0.5 * held[0]
        return held[number] >= max(0.8 * held[0], WRAPPED_TEXT if number in page.parts else 0)

    hidden = _inside(page.parents, {number for number in page.marked if not wraps(number)})
    return [line for line in page.lines if not hidden[line.holder]]


def main_text(html: str | None) -> str:
    """The article of one page as plain text, its blocks joined by one space; empty if there is none."""
    page = _Lines()
    page.feed(html or "")
    page.close()
    page.end_line()
    lines = _without_furniture(page) if page.lines else []
    if not lines:
        return ""
    held = _article_text(lines, page.parents)
    most = [number for number, length in enumerate(held) if length >= 0.8 * held[0]]
    region = max((number for number in most if number in page.articles), default=max(most))
    inside = _inside(page.parents, {region})
    return " ".join(line.text for line in lines if inside[line.holder])


def page_texts(pages: DataFrame) -> DataFrame:
    """Extract the main text of every page.

    ``pages`` needs ``page_id``, ``url`` and ``html``. Returns one row per row:
    ``page_id``, ``url``, ``text`` and ``n_chars`` (its code points). A null or
    empty page, or one without article text, has an empty text.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html) for html in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    kinds = {c: pages.schema[c].dataType.simpleString() for c in ("page_id", "url")}
    return pages.select("page_id", "url", "html").mapInArrow(extract, f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars long")
