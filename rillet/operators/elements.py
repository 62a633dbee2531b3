"""The element tree of stored pages, and records found in it without knowing a page's layout.

Pages are parsed in Arrow batches, one page at a time. Elements nest as browsers nest them:
void elements are empty, scripts hold text, and a paragraph or list item without end tag ends at the
next one beside it or with its parent.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

from rillet.session import ship_package

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that may stand open inside a paragraph without keeping the next one from ending it.
INLINE = {"a", "abbr", "b", "big", "code", "em", "font", "i", "label", "small", "span", "strike", "strong", "sub", "sup", "tt", "u"}
CLASS = re.compile(r"""\sclass\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)


@dataclass
class Element:
    """One element; ``start`` and ``end`` are the places of its markup in the page."""

    tag: str
    attrs: dict[str, str | None]
    markup: str
    start: int
    end: int = -1
    children: list[Element | str] = field(default_factory=list)
    comments: int = 0

    @property
    def css_class(self) -> str | None:
        found = CLASS.search(self.markup)
        return next(filter(None, found.groups()), "") if found else None

    def nodes(self) -> Iterator[tuple[Element, str | None]]:
        """Everything in the element in document order: ``(element, None)``, or ``(parent, text)`` for a text run."""
        pending: list[tuple[Element, str | None]] = [(self, None)]
        while pending:
            element, text = pending.pop()
            yield element, text
            if text is None:
                pending.extend((element, child) if isinstance(child, str) else (child, None) for child in reversed(element.children))

    def text(self) -> str:
        return "".join(text for _, text in self.nodes() if text is not None)


class _Builder(HTMLParser):
    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.html, self.lines = html, [0, *(m.end() for m in re.finditer("\n", html))]
        self.root = Element("", {}, "", 0)
        self.open, self.in_text = [self.root], False
        self.feed(html)
        self.close()
        self._end(1, len(html))

    def _at(self) -> int:
        line, column = self.getpos()
        return self.lines[line - 1] + column

    def _end(self, depth: int, at: int) -> None:
        for element in self.open[depth:]:
            element.end = at
        del self.open[depth:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        at, self.in_text = self._at(), False
        if tag in ("p", "li"):
            for depth in range(len(self.open) - 1, 0, -1):
                beside = self.open[depth].tag
                if beside == tag or (beside, tag) == ("p", "li"):
                    self._end(depth, at)
                elif beside not in INLINE:
                    break
                if beside == tag:
                    break
        markup = self.get_starttag_text() or ""
        element = Element(tag, dict(reversed(attrs)), markup, at)
        self.open[-1].children.append(element)
        if tag in VOID:
            element.end = at + len(markup)
        else:
            self.open.append(element)

    handle_startendtag = handle_starttag  # only void elements close themselves

    def handle_endtag(self, tag: str) -> None:
        at, self.in_text = self._at(), False
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag == tag:
                self._end(depth + 1, at)
                self._end(depth, self.html.find(">", at) + 1 or len(self.html))
                return

    def handle_data(self, data: str) -> None:
        siblings = self.open[-1].children
        if self.in_text:
            siblings[-1] += data
        else:
            siblings.append(data)
        self.in_text = True

    def handle_comment(self, data: str) -> None:
        self.in_text = False
        self.open[-1].comments += 1


def parse(html: str) -> Element:
    """The page as an element without tag that holds everything."""
    return _Builder(html).root


def record_container(html: str, root: Element, pattern: re.Pattern, least: int) -> Element | None:
    """The element with the least markup for each child among those that look like a list of records.

    Those are the divs, and the elements inside one, that have children and ``least`` matches of ``pattern``
    in their markup. The first in the page wins a tie.
    """
    matches = [m.span() for m in pattern.finditer(html)]
    starts, ends = [a for a, _ in matches], [b for _, b in matches]
    best, lowest = None, None
    pending = [(root, False)]
    while pending:
        element, inside = pending.pop()
        inside = inside or element.tag == "div"
        count = len(element.children) + element.comments
        if element is not root and bisect_right(ends, element.end) - bisect_left(starts, element.start) < least:
            continue  # what it holds has no more matches than itself
        if inside and count and (lowest is None or (element.end - element.start) // count < lowest):
            best, lowest = element, (element.end - element.start) // count
        pending.extend((child, inside) for child in reversed(element.children) if isinstance(child, Element))
    return best


def entries(record: Element) -> Iterator[tuple[str, str]]:
    """``(label, value)`` of everything that a record shows or links to; a label is used once."""
    used, n = set(), 1
    for element, text in record.nodes():
        attrs = element.attrs
        if text is not None:
            names = (attrs.get("class") or "").split()
            label, value = names[0] if names else "text", text.replace("\n", " ").replace("\t", " ").strip()
            if not value:
                continue
        elif "src" in attrs:
            label, value = (attrs["alt"] or "").replace(" ", "_") if "alt" in attrs else "image_url", attrs["src"] or ""
        elif "href" in attrs:
            label, value = "links", attrs["href"] or ""
        else:
            continue
        free = label
        while free in used:
            free, n = f"{label}_{n}", n + 1
        used.add(free)
        yield free, value


#: Rows, and characters of text, after which made rows are handed on.
BLOCK_ROWS, BLOCK_CHARS = 5_000, 4_000_000
ARROW_TYPES = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}


def blocks(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    """``rows`` in lists that hold a bounded number of rows and, but for the last row, of characters."""
    block, chars = [], 0
    for row in rows:
        block.append(row)
        chars += sum(len(value) for value in row if isinstance(value, str))
        if len(block) >= BLOCK_ROWS or chars >= BLOCK_CHARS:
            yield block
            block, chars = [], 0
    if block:
        yield block


def from_pages(pages: DataFrame, rows_of: Callable[..., Iterator[tuple]], schema: str, *more: str) -> DataFrame:
    """Rows ``(page_id, ...)`` made from each page that has markup; ``rows_of`` gets it and the columns ``more``.

    Pages are taken one at a time and their rows are handed on in blocks, so a task's memory depends
    neither on how many pages it reads nor on how many rows they give.
    """
    fields = [part.split() for part in schema.split(", ")]
    names, types = [name for name, _ in fields], [ARROW_TYPES[kind] for _, kind in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pages_read = (tuple(value.as_py() for value in page) for batch in batches for page in zip(*batch.columns))
        rows = ((page_id, *row) for page_id, html, *rest in pages_read if html for row in rows_of(html, *rest))
        for block in blocks(rows):
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*block), types)], names=names)

    ship_package(pages.sparkSession)
    return pages.select("page_id", "html", *more).mapInArrow(run, schema)


#: A dollar price as record lists show it.
PRICE = r"\$ [0-9]+(\.[0-9]*)?"


def find_containers(pages: DataFrame, pattern: str = PRICE, least: int = 6) -> DataFrame:
    """The element of each page that holds its list of records, if it has one: tag, class, place and size."""
    wanted = re.compile(pattern)

    def rows_of(html: str) -> Iterator[tuple]:
        found = record_container(html, parse(html), wanted, least)
        if found:
            yield found.tag, found.css_class, found.start, len(found.children) + found.comments, found.end - found.start

    return from_pages(pages, rows_of, "page_id bigint, tag string, class string, start int, children int, markup_length int")


def extract_records(pages: DataFrame, pattern: str = PRICE, least: int = 6) -> DataFrame:
    """The labelled texts, images and links of each record in the pages' record lists."""
    wanted = re.compile(pattern)

    def rows_of(html: str) -> Iterator[tuple]:
        found = record_container(html, parse(html), wanted, least)
        records = [child for child in found.children if isinstance(child, Element)] if found else []
        for index, record in enumerate(records):
            for position, entry in enumerate(entries(record)):
                yield index, position, *entry

    return from_pages(pages, rows_of, "page_id bigint, record_index int, position int, label string, value string")


def select_by_attribute(pages: DataFrame, attr: str, values: list[str]) -> DataFrame:
    """Elements whose ``attr`` is one of ``values``: document-order index and trimmed text content."""
    wanted = set(values)

    def rows_of(html: str) -> Iterator[tuple]:
        chosen = (element for element, text in parse(html).nodes() if text is None and element.attrs.get(attr) in wanted)
        for index, element in enumerate(chosen):
            yield index, element.attrs[attr], element.text().strip()

    return from_pages(pages, rows_of, "page_id bigint, element_index int, itemprop string, text string")
