"""Extraction jobs: tables out of stored API payloads and stored web pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions import text, times
from rillet.functions.names import find_names
from rillet.operators import addresses, elements, html, payloads as pl
from rillet.session import new_work_dir, read_table


def _payloads(spark: SparkSession, base: str, source: str) -> DataFrame:
    return read_table(spark, base, "api_payloads").where(F.col("source") == source)


def flatten_quotes(spark: SparkSession, base: str, history_dir: str | None = None) -> DataFrame:
    """Rows of price, volume, high and low per quote payload and ticker, appended to a price history.

    ``history_dir`` holds the history; by default a new one is started in the work folder.
    """
    rows = pl.flatten_quotes(_payloads(spark, base, "quotes"))
    rows.write.mode("append").parquet(history_dir or new_work_dir(spark, "price_history"))
    return rows


def reshape_quotes(spark: SparkSession, base: str) -> DataFrame:
    """One row per ticker of the latest quote payload, missing fields as -1."""
    return pl.reshape_latest_quotes(_payloads(spark, base, "quotes"))


def split_property_payload(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Property payloads split into address, transaction, attribute and school tables.

    Returns the transactions; the other three tables are written below ``out_dir``.
    """
    latest = pl.latest_properties(_payloads(spark, base, "property"))
    out_dir = out_dir or new_work_dir(spark, "property_tables")
    city, state = pl.city_state(F.col("j")["address"])
    latest.select("property_id", F.col("j")["address"].alias("address"), city.alias("city"),
                  state.alias("state")).write.mode("overwrite").parquet(f"{out_dir}/addresses")
    pl.property_attributes(latest).write.mode("overwrite").parquet(f"{out_dir}/attributes")
    pl.property_schools(latest).write.mode("overwrite").parquet(f"{out_dir}/schools")
    return pl.property_events(latest)


def parse_address(spark: SparkSession, base: str) -> DataFrame:
    """City and state out of the one-line addresses of property payloads."""
    p = _payloads(spark, base, "property").where(pl.parses(F.col("body")))
    p = p.where(pl.json_kind(F.col("body"), "$.address") == "STRING")
    addr = F.get_json_object("body", "$.address")
    city, state = pl.city_state(addr)
    return p.select("payload_id", addr.alias("address"), city.alias("city"), state.alias("state"))


def flatten_nested(spark: SparkSession, base: str) -> DataFrame:
    """Every leaf of each property payload as a path and a value, depth-first."""
    return pl.flatten_nested(_payloads(spark, base, "property"))


def array_ops(spark: SparkSession, base: str) -> DataFrame:
    """Per news payload: distinct tags in first-seen order and the lead article's differing tags."""
    a = pl.news_articles(_payloads(spark, base, "news"))
    arts = F.coalesce(F.col("articles"), F.array().cast(pl.NEWS_SCHEMA["articles"].dataType))
    tags = F.transform(arts, lambda x: pl.article_tags(x))
    first = F.array_distinct(F.coalesce(F.try_element_at(tags, F.lit(1)), F.array().cast("array<string>")))
    rest = F.array_distinct(F.flatten(F.slice(F.concat(tags, F.array(F.array().cast("array<string>"))), 2, 1 << 30)))
    return a.select("payload_id", F.array_distinct(F.flatten(F.concat(tags, F.array(F.array().cast("array<string>")))))
                    .alias("all_tags"),
                    F.concat(F.array_except(first, rest), F.array_except(rest, first)).alias("sym_diff"))


def normalize_articles(spark: SparkSession, base: str) -> DataFrame:
    """One current row per news article: stable id, flattened tags and authors, plain summary."""
    a = pl.news_articles(_payloads(spark, base, "news"))
    e = a.select("payload_id", "fetched_at", F.posexplode("articles").alias("pos", "a"))
    x = F.col("a")
    art_id = F.coalesce(x["_id"], F.sha2(x["title"], 256))
    rec = F.struct(
        x["title"].alias("title"),
        text.text_between(x["summary"], "<p>", "</p>", fallback=True).alias("summary"),
        x["link"].alias("link"),
        times.try_timestamp_ntz(x["published_date"], "yyyy-MM-dd HH:mm:ss").alias("published_at"),
        pl.article_tags(x).alias("tags"),
        F.filter(F.coalesce(x["authors"], F.array().cast("array<string>")), lambda s: s != "na").alias("authors"),
        F.col("payload_id"))
    return (e.select(art_id.alias("article_id"), rec.alias("r"), F.struct("fetched_at", "payload_id", "pos").alias("o"))
            .where(F.col("article_id").isNotNull())
            .groupBy("article_id").agg(F.max_by("r", "o").alias("r"))
            .select("article_id", "r.*"))


def flatten_listing_pages(spark: SparkSession, base: str) -> DataFrame:
    """One row per post of the stored forum listing pages."""
    return pl.forum_posts(_payloads(spark, base, "forum")).drop("link_flair_text")


# Organisation names the default recogniser looks for.
DEFAULT_GAZETTEER = ["Velonix Labs", "Quarro Mobility", "Tessaline Bank", "Orbwell Energy", "Kandrel Group",
                     "Miravel Systems", "Pontiq Freight", "Sorrow Creek Capital", "Helvane Foods", "Ystra Motors"]


def post_text() -> F.Column:
    return F.concat(F.coalesce("title", F.lit("")), F.lit(" "), F.coalesce("selftext", F.lit("")))


def extract_entities(spark: SparkSession, base: str, names: list[str] | None = None,
                     label: str = "ORG") -> DataFrame:
    """Per forum post, the distinct organisation names it mentions (gazetteer recogniser)."""
    posts = pl.forum_posts(_payloads(spark, base, "forum"))
    return posts.select("payload_id", "position", F.lit(label).alias("label"),
                        find_names(spark, post_text(), names or DEFAULT_GAZETTEER).alias("entities"))


def organisation_mentions(spark: SparkSession, base: str, names: list[str] | None = None) -> DataFrame:
    """Per UTC day and organisation, how many forum posts and news articles mention it.

    A post stored in several payloads counts once; texts without a date or a post id are left out.
    """
    posts = pl.forum_posts(_payloads(spark, base, "forum")).select(
        F.to_date("created_at").alias("day"), post_text().alias("text"), F.col("post_id").alias("post"), F.lit(None).cast("string").alias("article"))
    articles = normalize_articles(spark, base).select(
        F.to_date("published_at").alias("day"), F.concat_ws(" ", F.coalesce("title", F.lit("")), F.coalesce("summary", F.lit(""))).alias("text"),
        F.lit(None).cast("string").alias("post"), F.col("article_id").alias("article"))
    texts = posts.union(articles).where("day is not null and coalesce(post, article) is not null")
    found = texts.select("day", "post", "article", F.explode(find_names(spark, F.col("text"), names or DEFAULT_GAZETTEER)).alias("organisation"))
    return found.groupBy("day", "organisation").agg(
        F.count_distinct("post").alias("posts"), F.count_distinct("article").alias("articles"))


def locate_homes(spark: SparkSession, base: str, register: DataFrame, root: str | None = None) -> DataFrame:
    """The registered property behind each one-line home address, by the first of four spellings that is registered.

    ``register`` has ``(spelling, property_id)``; of several properties under one spelling the smallest id counts.
    Addresses that aren't found are listed by city under ``root``.
    """
    homes = parse_address(spark, base)
    found = homes.join(addresses.locate(homes, register), "payload_id", "left").select(
        "payload_id", "address", "method", "lookup", "property_id", "city")
    folder = f"{root or new_work_dir(spark, 'homes')}/not_found"
    found.where("method is null").select("payload_id", "address", F.col("city").alias("place"), "city").write.partitionBy("place").parquet(folder)
    return found.drop("city")


def map_records(spark: SparkSession, base: str) -> DataFrame:
    """Each payload's top-level members as rows, with retried failures recorded."""
    return pl.map_records(read_table(spark, base, "api_payloads"))


def label_fields(spark: SparkSession, base: str) -> DataFrame:
    """Texts, images and links of each auction card, labelled as prices or plain text."""
    return html.label_fields(read_table(spark, base, "listing_pages"))


ADDRESS_PROPS = ["streetAddress", "addressLocality", "addressRegion", "postalCode"]


def select_elements(spark: SparkSession, base: str) -> DataFrame:
    """Address parts of home listings picked by their itemprop attribute."""
    s = elements.select_by_attribute(read_table(spark, base, "listing_pages"), "itemprop", ADDRESS_PROPS)
    digits = F.regexp_extract("text", r"[0-9]{5}", 0)
    return s.select("*", F.when((F.col("itemprop") == "postalCode") & (digits != ""), digits).alias("postal_digits"))


def find_record_container(spark: SparkSession, base: str) -> DataFrame:
    """The element of each stored page that holds its list of records, judged by prices and markup per child."""
    return elements.find_containers(read_table(spark, base, "listing_pages"))


def extract_records(spark: SparkSession, base: str) -> DataFrame:
    """Labelled values of the repeated records of stored pages, whatever their layout."""
    return elements.extract_records(read_table(spark, base, "listing_pages"))


def extract_links(spark: SparkSession, base: str) -> DataFrame:
    """Distinct absolute links of each stored page."""
    return html.page_links(read_table(spark, base, "listing_pages"))


def filter_pages(spark: SparkSession, base: str) -> DataFrame:
    """Stored pages that are real listing pages with at least five record cards."""
    return html.real_listing_pages(read_table(spark, base, "listing_pages"))


FILTER_PAGES_SQL = """
select page_id, url, cast((length(html) - length(replace(html, '<div class="card"', ''))) / 17 as int) cards
from listing_pages
where html is not null and trim(html) <> '' and lower(html) not like '%access denied%'
  and lower(html) not like '%unusual traffic%'
  and (length(html) - length(replace(html, '<div class="card"', ''))) / 17 >= 5
"""
