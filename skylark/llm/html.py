"""Main text of web pages by the distribution of text over their lines."""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements that never hold article text.
SKIPPED = {"head", "title", "script", "style", "noscript", "template", "nav", "header", "footer", "aside", "form", "button",
           "select", "textarea", "menu", "dialog", "svg", "iframe", "object", "canvas"}
# Elements whose text belongs to the line around them; any other tag ends the line.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark",
          "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
# Elements that lay out text within the part of the page around them.
LAYOUT = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "li", "dl", "dt", "dd", "blockquote", "pre", "figure", "figcaption",
          "table", "caption", "thead", "tbody", "tfoot", "tr", "td", "th"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Words of class, id and role values that mark an element as none of the article.
MARKED = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|sponsor(?:ed)?|promo|banner|cookies?|consent|notice|popup|modal|nav|navbar|navigation|"
    r"menu|breadcrumbs?|sidebar|header|masthead|footer|comments?|replies|disqus|share|social|related|newsletter|subscribe|signup|"
    r"login|complementary|contentinfo|search)(?:$|[\s_-])", re.I)
# Class names that say what a page has or allows, such as no-sidebar, has-header or comments-open.
STATES = re.compile(r"(?<!\S)(?:(?:no|has|with|without)[_-]\S+|[^\s_-]+[_-](?:open|closed|enabled|disabled))(?!\S)", re.I)
MAIN = re.compile(r"(?:^|[\s_-])(?:main|articlebody|article-body|post-content|entry-content)(?:$|[\s_-])", re.I)
WINDOW = 3
SURGE = 80
# How much more the text counts that a page declares as its article.
DECLARED = 2


class Line(NamedTuple):
    text: str
    weight: int     # characters outside links
    main: bool      # inside an element that says it holds the article
    part: int       # number of the element that the text is laid out in


class _Lines(HTMLParser):
    """Strips the markup: one line per block of text."""

    def __init__(self, marks: bool = True) -> None:
        super().__init__(convert_charrefs=True)
        self.marks = marks  # whether class names can exclude text
        self.lines: list[Line] = []
        self.open: list[tuple[str, bool, bool, int]] = []  # tag, skipped, main, part
        self.elements = 0
        self.parts: list[str] = []
        self.weight = self.links = 0

    def end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.lines.append(Line(text, self.weight, *(self.open[-1][2:] if self.open else (False, 0))))
        self.parts, self.weight = [], 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in INLINE:
            self.end_line()
        if tag in VOID:
            return
        if tag == "body":  # an unclosed head ends here
            self.open.clear()
        skipped, main, part = self.open[-1][1:] if self.open else (False, False, 0)
        about = " ".join(v for k, v in attrs if k in ("class", "id", "role", "itemprop") and v)
        within = tag in ("article", "main") or bool(MAIN.search(about))
        # A header of the article itself holds its title.
        own_header = tag == "header" and main
        leaves = tag in SKIPPED and not own_header or tag not in ("html", "body", "article", "main") and self.marks and bool(MARKED.search(STATES.sub("", about)))
        self.links += tag == "a"
        self.elements += 1
        self.open.append((tag, skipped or leaves, main or within, part if tag in INLINE or tag in LAYOUT else self.elements))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_line()
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                self.links -= sum(t == "a" for t, *_ in self.open[at:])
                del self.open[at:]
                break

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1][1]):
            self.parts.append(data)
            self.weight += 0 if self.links else len(data.strip())


def text_lines(html: str, marks: bool = True) -> list[Line]:
    parser = _Lines(marks)
    parser.feed(html)
    parser.close()
    parser.end_line()
    return parser.lines


def main_text(html: str, window: int = WINDOW, surge: int = SURGE, marks: bool = True) -> str:
    """Text between the surge and the dive of the line-block distribution.

    The text lengths of ``window`` lines are summed at every line. Text surges
    where a sum reaches ``surge`` and dives where the sums fall to zero. Runs
    with text in the same part of the page belong to one article, and so do all
    lines inside elements that declare it, where any text at all is a surge. The
    article with the most text outside links is kept; declared text counts more.
    Where that leaves nothing, class names no longer exclude any text.
    """
    lines = text_lines(html, marks)
    articles: list[tuple[set[int], list[Line]]] = []  # parts of the page, lines
    for main, group in itertools.groupby(lines, key=lambda line: line.main):
        for run in _runs(list(group), window, surge):
            parts = {-1} if main else {line.part for line in run if line.weight}
            same = [a for a in articles if a[0] & parts]
            articles = [a for a in articles if not a[0] & parts]
            articles.append((parts.union(*(a[0] for a in same)), [line for a in same for line in a[1]] + run))
    if not articles:
        return main_text(html, window, surge, marks=False) if marks else ""
    best = max(articles, key=lambda a: sum(line.weight * (DECLARED if line.main else 1) for line in a[1]))[1]
    kept = {id(line) for line in best}
    return " ".join(line.text for line in lines if id(line) in kept)


def _runs(lines: list[Line], window: int, surge: int) -> Iterator[list[Line]]:
    """Lines from each surge to the dive after it."""
    weight = np.array([len(line.text) + surge if line.main else line.weight for line in lines])
    sums = np.convolve(weight, np.ones(window, dtype=np.int64))[window - 1:]  # of a line and those after it
    at = 0
    while at < len(lines):
        if sums[at] < surge or not weight[at]:
            at += 1
            continue
        end = at
        while end < len(lines) and sums[end] > 0:
            end += 1
        yield lines[at:end]
        at = end


def extract_text(pages: DataFrame, column: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text of each page, in place of ``column``.

    Null, empty and markup-only pages have an empty text. A column called
    ``text`` that the pages already have is replaced.
    """
    kept = [c for c in pages.columns if c not in (column, "text")]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html or "") for html in batch.column("_html").to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(texts, pa.string())], [*kept, "text"])

    rows = pages.select(*kept, F.col(column).cast("string").alias("_html"))
    schema = rows.drop("_html").schema.add("text", "string")
    return rows.mapInArrow(extract, schema)
