"""Scalar-function jobs over scraped sales, stored pages and run logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions import crypto, kv, prices, text, times
from rillet.session import read_table


def regex_keep(spark: SparkSession, base: str) -> DataFrame:
    """Reduce each price text to its digits, digits with arithmetic signs, and word characters."""
    p = F.col("price")
    return read_table(spark, base, "card_sales").select(
        "price",
        text.regex_keep(p, "digits").alias("digits"),
        text.regex_keep(p, "digits_signs").alias("digits_signs"),
        text.regex_keep(p, "word_chars").alias("word_chars"))


REGEX_KEEP_SQL = """
select price,
  array_to_string(regexp_extract_all(price, '\\d+'), '') as digits,
  array_to_string(regexp_extract_all(price, '\\d+|[+*/-]'), '') as digits_signs,
  array_to_string(regexp_extract_all(price, '\\w+'), '') as word_chars
from card_sales
"""


def split_numbers(spark: SparkSession, base: str) -> DataFrame:
    """Split serial numbers into first integer, the rest, and alternating digit/non-digit runs."""
    s = F.col("serial_no")
    return read_table(spark, base, "card_sales").select(
        "serial_no", text.first_int(s).alias("first_int"),
        text.after_first_int(s).alias("rest"), text.digit_runs(s).alias("runs"))


SPLIT_NUMBERS_SQL = """
select serial_no,
  case when regexp_matches(serial_no, '[0-9]') then cast(regexp_extract(serial_no, '[0-9]+') as bigint) end as first_int,
  case when regexp_matches(serial_no, '[0-9]') then regexp_extract(serial_no, '^[^0-9]*[0-9]+(.*)$', 1, 's') end as rest,
  regexp_extract_all(serial_no, '[0-9]+|[^0-9]+') as runs
from card_sales
"""


def count_matches(spark: SparkSession, base: str) -> DataFrame:
    """Count record cards and opening tags in each stored page."""
    h = F.col("html")
    return read_table(spark, base, "listing_pages").select(
        "page_id", text.count_literal(h, '<div class="card"').alias("cards"),
        text.count_open_tags(h).alias("open_tags"))


COUNT_MATCHES_SQL = """
select page_id,
  cast((length(html) - length(replace(html, '<div class="card"', ''))) / length('<div class="card"') as int) as cards,
  cast(length(regexp_extract_all(html, '<[A-Za-z]')) as int) as open_tags
from listing_pages
"""


def text_between(spark: SparkSession, base: str) -> DataFrame:
    """The text of each page between the first <p> and the last </p> after it."""
    return read_table(spark, base, "listing_pages").select(
        "page_id", text.text_between(F.col("html"), "<p>", "</p>").alias("between"))


TEXT_BETWEEN_SQL = """
select page_id,
  case when regexp_matches(html, '<p>(.*)</p>', 's') then regexp_extract(html, '<p>(.*)</p>', 1, 's') end as "between"
from listing_pages
"""


def escape_text(spark: SparkSession, base: str) -> DataFrame:
    """Escape each distinct card set name for patterns, markup, file names and URLs."""
    c = F.col("card_set")
    return (read_table(spark, base, "card_sales").select("card_set").where(c.isNotNull()).distinct()
            .select("card_set", text.regex_escape(c).alias("regex_escaped"),
                    text.amp_escape(c).alias("amp_escaped"), text.dash_whitespace(c).alias("dashed"),
                    text.url_spaces(c).alias("url_spaces")))


ESCAPE_TEXT_SQL = """
select card_set,
  regexp_replace(card_set, '([\\\\.^$*+?()\\[\\]{}|])', '\\\\\\1', 'g') as regex_escaped,
  replace(card_set, '&', '&amp;') as amp_escaped,
  regexp_replace(card_set, '\\s+', '-', 'g') as dashed,
  replace(card_set, ' ', '%20') as url_spaces
from (select distinct card_set from card_sales where card_set is not null)
"""


def kv_strings(spark: SparkSession, base: str) -> DataFrame:
    """Parse each run's ``k:v;k:v`` arguments into rows, adding defaults for absent keys."""
    entries = kv.with_defaults(kv.kv_entries(F.col("job_argument")),
                               {"table_size": "small", "mode": "incremental"})
    return (read_table(spark, base, "job_runs")
            .select("job_instance_id", F.inline(entries))
            .select("job_instance_id", F.col("key").alias("arg_key"), F.col("value").alias("arg_value")))


def parse_price(spark: SparkSession, base: str) -> DataFrame:
    """Whether each scraped price text is a price, and its currency and decimal amount."""
    p = F.col("price")
    return read_table(spark, base, "card_sales").select(
        "price", prices.is_price(p).alias("is_price"),
        prices.price_currency(p).alias("currency"), prices.price_amount(p).alias("amount"))


def parse_times(spark: SparkSession, base: str) -> DataFrame:
    """Scraped sale time texts to timestamps; unreadable or placeholder texts give NULL."""
    return read_table(spark, base, "card_sales").select(
        "date_time", times.parse_sale_time(F.col("date_time")).alias("sold_at"))


PARSE_TIMES_SQL = """
select date_time, coalesce(
  try_strptime(trim(date_time, ' '), '%m/%d/%Y at %I:%M:%S %p'),
  try_strptime(trim(date_time, ' '), '%Y-%m-%d')) as sold_at
from card_sales
"""


#: Key of the sample tables, made up for them. It protects nothing: pass your own for real data.
SAMPLE_KEY = b"norvale-depot-test-sealing-key-2"


def encrypt_columns(spark: SparkSession, base: str, key: bytes = SAMPLE_KEY) -> DataFrame:
    """Encrypt promo codes and notes of trips with AES-256-CBC (random IV) under ``key``."""
    return read_table(spark, base, "trips").select(
        "id", crypto.encrypt_text(F.col("promo_code"), key).alias("promo_code_enc"),
        crypto.encrypt_text(F.col("notes"), key).alias("notes_enc"))


def open_cells(sealed: DataFrame, key: bytes) -> DataFrame:
    """Inverse of :func:`encrypt_columns`: ``id, promo_code, notes`` and the names of ``failed`` cells.

    A cell that does not decrypt is NULL and named in ``failed``; it never stops the job.
    """
    names = ["promo_code", "notes"]
    opened = sealed.select("id", *[f"{n}_enc" for n in names],
                           *[crypto.try_decrypt_text(F.col(f"{n}_enc"), key).alias(n) for n in names])
    failed = F.array_compact(F.array(*[F.when(F.col(f"{n}_enc").isNotNull() & F.col(n).isNull(), F.lit(n)) for n in names]))
    return opened.select("id", *names, failed.alias("failed"))


def decrypt_columns(spark: SparkSession, base: str, key: bytes = SAMPLE_KEY) -> DataFrame:
    """Decrypt the promo codes and notes of sealed trips under ``key``, listing cells that fail."""
    return open_cells(read_table(spark, base, "sealed_trips"), key)
