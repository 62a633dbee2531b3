"""Records out of stored HTML pages.

Card-level work (cutting cards, collecting texts, images and links) is plain regular
expressions on the JVM. Links outside scripts come from the element tree.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import urljoin

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.functions import prices
from rillet.operators.elements import from_pages, parse

CARD_START = '<div class="card"'


def cards(html: Column, start: str = CARD_START) -> Column:
    """Each card: the markup from a start marker to the next ``</div>``."""
    esc = "".join("\\" + c if c in r"\.^$*+?()[]{}|" else c for c in start)
    return F.regexp_extract_all(html, F.lit(f"(?s){esc}.*?</div>"), 0)


def card_texts(card: Column) -> Column:
    """Text runs between tags, trimmed, empty ones dropped, entities left as written."""
    return F.filter(F.transform(F.regexp_extract_all(card, F.lit(">([^<]*)<"), 1), lambda t: F.regexp_replace(t, r"^\s+|\s+$", "")),
                    lambda t: t != "")


def card_attr(card: Column, tag: str, attr: str) -> Column:
    return F.regexp_extract_all(card, F.lit(f'(?i)<{tag}\\b[^>]*?\\b{attr}\\s*=\\s*"([^"]*)"'), 1)


def label_fields(pages: DataFrame, key: str = "page_id") -> DataFrame:
    """``key, card_index, label, value`` for the texts, images and links of each card.

    Repeats of a value within its kind are dropped; texts that read as prices are
    labelled ``price_n``, other texts ``text_n``, then ``image_n`` and ``link_n``.
    """
    c = pages.select(key, F.posexplode(cards(F.col("html"))).alias("card_index", "card"))
    texts = F.array_distinct(card_texts(F.col("card")))
    c = c.select(key, F.col("card_index").cast("int"), texts.alias("texts"),
                 F.array_distinct(card_attr(F.col("card"), "img", "src")).alias("images"),
                 F.array_distinct(card_attr(F.col("card"), "a", "href")).alias("links"))

    def is_p(t: Column) -> Column:
        return F.coalesce(prices.is_price(t), F.lit(False))

    def labelled(arr: Column, name: str) -> Column:
        return F.transform(arr, lambda v, i: F.struct(F.concat(F.lit(name + "_"), (i + 1).cast("string")).alias("label"),
                                                     v.alias("value")))

    allf = F.concat(labelled(F.filter("texts", is_p), "price"),
                    labelled(F.filter("texts", lambda t: ~is_p(t)), "text"),
                    labelled(F.col("images"), "image"), labelled(F.col("links"), "link"))
    return c.select(key, "card_index", F.inline(allf))


LINK_SCHEMA = "page_id bigint, link string"


def page_links(pages: DataFrame) -> DataFrame:
    """Distinct absolute links (``a href`` outside scripts) of each page, resolved against its url."""
    def links_of(html: str, url: str | None) -> Iterator[tuple[str]]:
        seen = set()
        for element, text in parse(html).nodes():
            href = element.attrs.get("href") if text is None and element.tag == "a" else None
            if href is None:
                continue
            try:
                link = urljoin(url or "", href)
            except ValueError:  # not a link that can be resolved
                continue
            if link not in seen:
                seen.add(link)
                yield (link,)

    return from_pages(pages, links_of, LINK_SCHEMA, "url")


def real_listing_pages(pages: DataFrame, min_cards: int = 5) -> DataFrame:
    """Pages that are not empty, not block notices, and hold at least ``min_cards`` cards."""
    h = F.col("html")
    low = F.lower(h)
    n = F.regexp_count(h, F.lit('<div class="card"')).cast("int")
    return (pages.where(h.isNotNull() & (F.trim(h) != "") & ~low.contains("access denied")
                        & ~low.contains("unusual traffic") & (n >= min_cards))
            .select("page_id", "url", n.alias("cards")))
