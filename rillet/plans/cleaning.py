"""Whole-table cleaning jobs over trips, the run log, scraped sales and training rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators import clean
from rillet.session import read_table


def fill_nulls(spark: SparkSession, base: str) -> DataFrame:
    """Trips with NULL strings as NONE and NULL numbers as -1."""
    return clean.fill_nulls(read_table(spark, base, "trips"))


FILL_NULLS_SQL = """
select id, created_at, updated_at, coalesce(rider_id, -1) rider_id, coalesce(vehicle_id, -1) vehicle_id,
  coalesce(city, 'NONE') city, coalesce(status, 'NONE') status, coalesce(fare, -1) fare,
  coalesce(distance_km, -1) distance_km, coalesce(start_lat, -1) start_lat, coalesce(start_lon, -1) start_lon,
  end_at, coalesce(promo_code, 'NONE') promo_code, coalesce(notes, 'NONE') notes
from trips
"""


def replace_values(spark: SparkSession, base: str) -> DataFrame:
    """Run-log string cells exactly equal to NONE become NULL."""
    return clean.replace_values(read_table(spark, base, "job_runs"), "NONE", None)


REPLACE_VALUES_SQL = """
select nullif(job_instance_id, 'NONE') job_instance_id, job_id, nullif(job_name, 'NONE') job_name,
  nullif(region, 'NONE') region, priority_value, nullif(server_node, 'NONE') server_node,
  nullif(status, 'NONE') status, try_num, nullif(start_time, 'NONE') start_time, nullif(end_time, 'NONE') end_time,
  nullif(job_argument, 'NONE') job_argument, nullif(affected_row_count, 'NONE') affected_row_count, time_updated
from job_runs
"""


def change_case(spark: SparkSession, base: str) -> DataFrame:
    """Scraped card sales with every string column upper-cased."""
    return clean.change_case(read_table(spark, base, "card_sales"), upper=True)


CHANGE_CASE_SQL = """
select upper(image) image, upper(athlete) athlete, upper(serial_no) serial_no, upper(price) price,
  upper(card_set) card_set, upper(buyer_name) buyer_name, upper(seller_name) seller_name,
  upper(date_time) date_time, scraped_at, upper(extra) extra
from card_sales
"""


def clean_column_names(spark: SparkSession, base: str, prefix: str = "") -> DataFrame:
    """Spread the sales' extra JSON members into columns; names reduced to word characters."""
    return clean.spread_and_clean(read_table(spark, base, "card_sales"), "extra", prefix, order="name")


def normalize_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Scraped sales text with none and [] as NONE and slashes removed."""
    return clean.normalize_tokens(read_table(spark, base, "card_sales"))


_NT = "replace(replace(replace({c}, 'none', 'NONE'), '[]', 'NONE'), '/', '') {c}"
NORMALIZE_TOKENS_SQL = "select " + ", ".join(
    _NT.format(c=c) if c != "scraped_at" else c for c in
    ["image", "athlete", "serial_no", "price", "card_set", "buyer_name", "seller_name", "date_time",
     "scraped_at", "extra"]) + " from card_sales"


def handle_missing(spark: SparkSession, base: str, method: str = "drop") -> DataFrame:
    """Training rows without any NULL (default), or with numeric NULLs filled by means."""
    return clean.handle_missing(read_table(spark, base, "heart_records"), method)


HANDLE_MISSING_SQL = """
select * from heart_records
where chol is not null and ca is not null and thal is not null and age is not null and sex is not null
  and cp is not null and trestbps is not null and fbs is not null and restecg is not null
  and thalach is not null and exang is not null and oldpeak is not null and slope is not null
  and target is not null and record_id is not null
"""
