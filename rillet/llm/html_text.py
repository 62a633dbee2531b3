"""The main text of web pages, found by how text is distributed over their lines."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from rillet.session import read_table, ship_package

#: Elements whose content is never shown as text.
HIDDEN = "script|style|noscript|template|iframe|svg|textarea|select|button|title|object|annotation|audio|video|canvas"
#: Elements that are not part of an article, wherever they stand.
FURNITURE = {"nav", "footer", "aside", "form", "dialog", "menu", "head"}
#: Class names, ids and roles that mark page furniture.
MARKS = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "sponsor", "sponsored", "promo", "banner",
    "nav", "navbar", "navigation", "menu", "breadcrumb", "breadcrumbs", "sidebar", "complementary", "footer", "contentinfo",
    "masthead", "cookie", "cookies", "consent", "gdpr", "notice", "alert", "popup", "modal", "newsletter", "subscribe", "signup",
    "login", "search", "comment", "comments", "disqus", "replies", "related", "recommended", "share", "sharing", "social",
    "widget", "toolbar", "copyright",
}
#: Marks of text that is no part of an article, whatever else the page holds.
REMARKS = {
    "comment", "comments", "disqus", "replies", "cookie", "cookies", "consent", "gdpr",
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "sponsor", "sponsored",
}
#: Words that say nothing about what an element holds, as in ``comment-section``.
SHAPES = {"area", "bar", "block", "bottom", "box", "container", "group", "inner", "item", "left", "list", "outer", "overlay",
          "panel", "right", "row", "section", "slot", "top", "unit", "wrap", "wrapper"}
#: Elements that begin and end a line of text.
BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div", "dl", "dt",
    "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head", "header", "hr", "html",
    "li", "main", "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "tfoot", "thead", "tr", "ul",
}
SPACED = {"br", "td", "th", "img"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Lines before and after a line whose lengths are summed with it.
REACH = 3

TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<svg\b[^>]*/>|<({HIDDEN})\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)|<[!?][^>]*>|([^<]+|<)",
    re.S | re.I)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


#: Words that tell the heading of an article from that of the site.
OWN_HEADER = {"article", "post", "entry", "content", "story"}


def is_furniture(tag: str, attributes: str, in_article: bool) -> tuple[bool, bool]:
    """Whether an element holds menus, notices, adverts, comments or the like, and whether that is certain.

    Class names, ids and roles count if they consist of marks and shapes only. They are often given to elements
    that hold the main text as well, so most of them are not certain. The header of an article is part of it; only
    marks of comments and adverts count on article elements, and none on those around them.
    """
    values = [m[1] or m[2] or m[3] or "" for m in NAMES.finditer(attributes)]
    names = {name.lower() for value in values for name in value.split()}
    marks = set()
    for name in names:
        words = set(re.split("[-_]+", name))
        if name in MARKS or words <= MARKS | SHAPES:
            marks |= words & MARKS | {name} & MARKS
    if tag in ("html", "body", "main", "article"):
        marks &= {"comment", "comments", "ad", "advert", "related"} if tag == "article" else set()
        return bool(marks), bool(marks & REMARKS)
    words = {w.lower() for value in values for w in WORDS.findall(value)}
    heads = (tag == "header" or "header" in names) and not in_article and not words & OWN_HEADER
    return tag in FURNITURE or heads or bool(marks), tag in FURNITURE or bool(marks & REMARKS)


def page_lines(page: str) -> list[tuple[str, bool, int]]:
    """The page's lines in order: text, whether it stands in an article or main element, its linked characters.

    Page furniture and white space give no lines. An element that only its names mark as furniture
    stays if it holds more of the page's unlinked text than all the rest. A closing tag closes the nearest open
    element of its name; a new main or article element also ends furniture that was left open.
    """
    lines: list[tuple[str, bool, int, frozenset[int]]] = []
    parts: list[str] = []
    #: Tag, whether its text is skipped, and the doubtful elements around its content.
    open_tags: list[tuple[str, bool, frozenset[int]]] = []
    #: For each doubtful element, the ones around it; number 0 is the page.
    doubtful: list[frozenset[int]] = [frozenset()]
    skipping, inside, linked = 0, 0, 0

    def around() -> frozenset[int]:
        return open_tags[-1][2] if open_tags else frozenset()

    def end_line() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            lines.append((text, inside > 0, linked, around()))
        parts.clear()
        linked = 0

    def close(at: int) -> None:
        nonlocal skipping, inside
        for tag, skipped, _ in open_tags[at:]:
            skipping -= skipped
            inside -= tag in ("article", "main")
        del open_tags[at:]

    for token in TOKEN.finditer(page):
        text = token[8]
        if text is not None:
            if not skipping:
                text = html.unescape(text)
                parts.append(text)
                if any(tag == "a" for tag, _, _ in open_tags[-3:]):
                    linked += len(text.strip())
            continue
        tag = (token[3] or token[6] or "").lower()
        if not tag:
            continue
        closing, attributes = token[2] or token[5], token[4] or token[7] or ""
        if tag in BLOCKS:
            end_line()
        elif tag in SPACED and not skipping:
            parts.append(" ")
        if closing:
            at = next((i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i][0] == tag), None)
            if at is not None:
                close(at)
        elif tag not in VOID:
            if tag in BLOCKS:
                if open_tags and open_tags[-1][0] == "p" or tag == "li" and open_tags and open_tags[-1][0] == "li":
                    close(len(open_tags) - 1)
            furniture, certain = is_furniture(tag, attributes, inside > 0)
            if tag in ("article", "main") and not furniture and not inside:
                close(next((i for i, (_, skipped, _) in enumerate(open_tags) if skipped), len(open_tags)))
            certain = certain or furniture and tag not in BLOCKS
            doubts = around()
            if furniture and not certain:
                doubtful.append(doubts)
                doubts = doubts | {len(doubtful) - 1}
            open_tags.append((tag, certain, doubts))
            skipping += certain
            inside += tag in ("article", "main")
    end_line()
    sums: Counter[int] = Counter()
    for text, _, links, doubts in lines:
        for element in (0, *doubts):
            sums[element] += own_length(text, links)
    dropped: set[int] = set()
    for element, outer in enumerate(doubtful):  # outer elements come first
        if element and dropped.isdisjoint(outer) and 2 * sums[element] <= sums[0]:
            dropped.add(element)
            sums[0] -= sums[element]
    return [line[:3] for line in lines if dropped.isdisjoint(line[3])]


def own_length(text: str, linked: int) -> int:
    """How much of a line speaks for an article: links count against it."""
    return max(0, len(text) - 2 * linked)


def main_text(page: str) -> str:
    """The article of a page, one line per block; empty if there is none.

    Every line's own text length (links count against it) is summed with those of its neighbours. The
    sum surges where it leaves zero and dives where it returns there. Of the stretches between, the one
    with the most text is the article, together with those around it that have more text than the links on
    the way to them. Where article and main elements hold most of the page's unlinked text, only
    their lines are searched, and all stretches among them belong to the article. Its lines are kept from the
    first to the last with text of its own.
    """
    lines = page_lines(page)
    marked = [line for line in lines if line[1]]
    whole = bool(marked) and sum((len(text) - linked) * (1 if inside else -1) for text, inside, linked in lines) >= 0
    lines = marked if whole else lines
    own = [own_length(text, linked) for text, _, linked in lines]
    stretches: list[tuple[int, int]] = []
    for i in (i for i, n in enumerate(own) if n):
        if stretches and (whole or i - stretches[-1][1] <= 2 * REACH + 1):
            stretches[-1] = (stretches[-1][0], i)
        else:
            stretches.append((i, i))
    if not stretches:
        return ""
    best = max(range(len(stretches)), key=lambda k: sum(own[stretches[k][0]:stretches[k][1] + 1]))
    start, end = stretches[best]
    for first, last in reversed(stretches[:best]):
        if sum(own[first:last + 1]) <= sum(len(text) for text, _, _ in lines[last + 1:start]):
            break
        start = first
    for first, last in stretches[best + 1:]:
        if sum(own[first:last + 1]) <= sum(len(text) for text, _, _ in lines[end + 1:first]):
            break
        end = last
    return "\n".join(text for text, _, _ in lines[start:end + 1])


def extract_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` with the column ``text``, the main text of the whole page, in place of the markup.

    A null page has an empty text, and an empty table gives no rows. Pages are read to their end, however long.
    Repeated rows are each extracted, other columns stay, and a column named text is replaced.
    """
    ship_package(pages.sparkSession)
    rest = [c for c in pages.columns if c not in (html_col, "text")]
    schema = pages.select(rest).schema.add("text", "string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py() or "") for page in batch.columns[-1]]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], names=schema.names)

    return pages.select(*rest, F.col(html_col).alias("_html")).mapInArrow(run, schema)


def extract_pages(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page of ``pages`` and its length in code points."""
    texts = extract_text(read_table(spark, tables, "pages").select("page_id", "url", "html"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
