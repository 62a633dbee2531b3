"""Reconciliation and quality jobs: trips against its warehouse copy, counts, keys, rules."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.times import ntz_lit
from rillet.operators import profile, reconcile
from rillet.operators.replicate import change_predicate
from rillet.session import new_work_dir, path_exists, read_table

TRIPS_KEY = "id"


def _pair(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base, "trips"), read_table(spark, base, "trips_replica")


def replica_audit(spark: SparkSession, base: str) -> DataFrame:
    """One audit row for the trips replica: counts plus missing, extra, duplicated, differing ids."""
    src, tgt = _pair(spark, base)
    return reconcile.audit_counts(spark, src, tgt, TRIPS_KEY)


def cell_diff(spark: SparkSession, base: str) -> DataFrame:
    """Every differing cell between trips and its copy by id, plus one-sided and duplicated ids."""
    src, tgt = _pair(spark, base)
    return reconcile.cell_diff(src, tgt, TRIPS_KEY)


def cell_diff_keys(spark: SparkSession, base: str) -> DataFrame:
    """The ``id, column_name`` pairs of :func:`cell_diff` (differing cells and marker rows)."""
    return cell_diff(spark, base).select("id", "column_name")


def sampled_diff(spark: SparkSession, base: str, exclude: list[str] | None = None,
                 width: int = 200, start_share: float = 0.2) -> DataFrame:
    """Cell diff on the id window [s, s + 200], s = floor(0.2 * largest target id).

    The bounds are one aggregate; the window filter is pushed into both parquet scans.
    """
    src, tgt = _pair(spark, base)
    b = tgt.agg(F.min(TRIPS_KEY).alias("lo"), F.max(TRIPS_KEY).alias("hi")).first()
    if b["hi"] is None:
        return reconcile.cell_diff(src, tgt, TRIPS_KEY, exclude)
    if b["hi"] - b["lo"] >= width:
        s = int(start_share * b["hi"])
        src = src.where(F.col(TRIPS_KEY).between(s, s + width))
        tgt = tgt.where(F.col(TRIPS_KEY).between(s, s + width))
    return reconcile.cell_diff(src, tgt, TRIPS_KEY, exclude)


def row_set_diff(spark: SparkSession, base: str) -> DataFrame:
    """Distinct whole rows (shared columns) found only in trips or only in its copy."""
    src, tgt = _pair(spark, base)
    return reconcile.row_set_diff(src, tgt)


def duplicate_keys(spark: SparkSession, base: str) -> DataFrame:
    """Key values occurring more than once in the replica, change log and run log."""
    return reconcile.duplicate_keys({
        "trips_replica": (read_table(spark, base, "trips_replica"), "id"),
        "change_log": (read_table(spark, base, "change_log"), "lsn"),
        "job_runs": (read_table(spark, base, "job_runs"), "job_instance_id"),
    })


DUPLICATE_KEYS_SQL = """
select 'trips_replica' table_name, cast(id as varchar) key_value, count(*) copies from trips_replica group by id having count(*) > 1
union all
select 'change_log', cast(lsn as varchar), count(*) from change_log group by lsn having count(*) > 1
union all
select 'job_runs', job_instance_id, count(*) from job_runs group by job_instance_id having count(*) > 1
"""


def schema_diff(spark: SparkSession, base: str) -> DataFrame:
    """Column names, types and positions of trips against its copy, loader columns skipped."""
    src, tgt = _pair(spark, base)
    return reconcile.schema_diff(spark, src, tgt)


def count_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Per capture: source and target counts by bare table name, difference and status."""
    return reconcile.count_reconciliation(read_table(spark, base, "table_counts"))


_COUNTS_CTE = """
with c as (
  select capture_id, system, lower(regexp_extract(table_name, '([^.]*)$', 1)) as table_name, row_count
  from table_counts),
g as (
  select capture_id, table_name,
    max(case when system = 'source' then 1 end) s, max(case when system = 'target' then 1 end) t,
    max(case when system = 'source' then row_count end) source_count,
    max(case when system = 'target' then row_count end) target_count
  from c where table_name <> '_sdc_rejected' group by capture_id, table_name)
"""

COUNT_RECONCILIATION_SQL = _COUNTS_CTE + """
select capture_id, table_name, source_count, target_count, source_count - target_count as difference,
  case when t is null then 'source_only' when s is null then 'target_only'
       when source_count is null or target_count is null then 'unknown'
       when source_count = target_count then 'match' else 'mismatch' end as status
from g
"""


def missing_tables(spark: SparkSession, base: str) -> DataFrame:
    """Per capture, tables listed by only one of the two systems."""
    return reconcile.missing_tables(read_table(spark, base, "table_counts"))


MISSING_TABLES_SQL = _COUNTS_CTE + """
select capture_id, table_name, case when t is null then 'target' else 'source' end as missing_from
from g where s is null or t is null
"""

_CHUNK_NAME = r"^(.+)_(-?[0-9]+)_(-?[0-9]+)\.csv$"


def chunk_ranges(files: DataFrame) -> DataFrame:
    """``table_name, start, end`` from landed chunk file names ``NAME_START_END.csv``."""
    n = F.col("file_name")
    return (files.where(n.rlike(_CHUNK_NAME))
            .select(F.regexp_extract(n, _CHUNK_NAME, 1).alias("table_name"),
                    F.regexp_extract(n, _CHUNK_NAME, 2).cast("bigint").alias("start"),
                    F.regexp_extract(n, _CHUNK_NAME, 3).cast("bigint").alias("end")))


def range_continuity(spark: SparkSession, base: str) -> DataFrame:
    """Gaps and overlaps between consecutive landed extract chunk ranges per table."""
    return reconcile.range_gaps(chunk_ranges(read_table(spark, base, "landed_files")))


RANGE_CONTINUITY_SQL = """
with r as (
  select distinct regexp_extract(file_name, '^(.+)_(-?[0-9]+)_(-?[0-9]+)\\.csv$', 1) table_name,
    cast(regexp_extract(file_name, '^(.+)_(-?[0-9]+)_(-?[0-9]+)\\.csv$', 2) as bigint) s,
    cast(regexp_extract(file_name, '^(.+)_(-?[0-9]+)_(-?[0-9]+)\\.csv$', 3) as bigint) e
  from landed_files where regexp_matches(file_name, '^(.+)_(-?[0-9]+)_(-?[0-9]+)\\.csv$')),
l as (select *, lag(s) over (partition by table_name order by s, e) ps,
             lag(e) over (partition by table_name order by s, e) pe from r)
select table_name, ps prev_start, pe prev_end, s next_start, e next_end,
  case when s > pe + 1 then 'gap' else 'overlap' end kind
from l where pe is not null and s <> pe + 1
"""

def trips_profile_rules():
    """(rule_name, measure, operator, threshold) for the trips table."""
    return [
        ("row_count", F.count(F.lit(1)), "greater", 0),
        ("null_fare", F.count_if(F.col("fare").isNull()), "less", 10000),
        ("negative_fare", F.count_if(F.col("fare") < 0), "equal", 0),
        ("open_trips", F.count_if(F.year("end_at") == 9999), "less", 50000),
        ("repeated_ids", F.count(F.lit(1)) - F.count_distinct("id"), "equal", 0),
    ]


def threshold_checks(spark: SparkSession, base: str) -> DataFrame:
    """Evaluate the trips profile rules: measure against threshold by greater, less or equal."""
    return reconcile.threshold_checks(spark, read_table(spark, base, "trips"), trips_profile_rules())


THRESHOLD_CHECKS_SQL = """
with m as (select count(*) rc, count(*) filter (where fare is null) nf, count(*) filter (where fare < 0) neg,
  count(*) filter (where year(end_at) = 9999) ot, count(*) - count(distinct id) ri from trips)
select 'row_count' rule_name, rc observed, 'greater' operator, 0 threshold, rc > 0 passed from m
union all select 'null_fare', nf, 'less', 10000, nf < 10000 from m
union all select 'negative_fare', neg, 'equal', 0, neg = 0 from m
union all select 'open_trips', ot, 'less', 50000, ot < 50000 from m
union all select 'repeated_ids', ri, 'equal', 0, ri = 0 from m
"""

# Cities a trip may name, exactly as written.
KNOWN_CITIES = ["Norvale", "Quarlow", "Brindlemark", "Calderra", "Mirrenhall", "Ostrevik",
                "Lunarisse", "Pembrath", "Redhavel", "Sablonne", "Tavisport", "Uxmere"]
TRIP_STATUSES = ["completed", "cancelled", "in_progress", "disputed"]


def trips_row_rules():
    return [
        ("valid_status", F.lower(F.trim(F.col("status"))).isin(TRIP_STATUSES), 0.99),
        ("fare_present", F.col("fare").isNotNull() & (F.col("fare") >= 0), 0.98),
        ("distance_sane", F.col("distance_km").isNull() | (F.col("distance_km") > 0), 0.95),
        ("known_city", F.col("city").isin(KNOWN_CITIES), 0.99),
        ("ends_after_start", F.col("end_at") >= F.col("created_at"), 0.99),
    ]


def validation_suite(spark: SparkSession, base: str) -> DataFrame:
    """Trips row rules, each passing when enough rows satisfy it, and the suite verdict."""
    return reconcile.validation_suite(read_table(spark, base, "trips"), trips_row_rules())


def sentinel_dates(spark: SparkSession, base: str) -> DataFrame:
    """Trips timestamp cells carrying the placeholder year 9999."""
    return profile.sentinel_dates(read_table(spark, base, "trips"), "id")


SENTINEL_DATES_SQL = """
select id, 'created_at' column_name, created_at value from trips where year(created_at) = 9999
union all select id, 'updated_at', updated_at from trips where year(updated_at) = 9999
union all select id, 'end_at', end_at from trips where year(end_at) = 9999
"""


def profile_table(spark: SparkSession, base: str, write_details: bool = True) -> DataFrame:
    """Profile each trips column; also writes value counts and 10-bucket histograms."""
    trips = read_table(spark, base, "trips")
    if write_details:
        out = new_work_dir(spark, "profile_trips")
        strings = [f.name for f in trips.schema.fields if f.dataType.simpleString() == "string"]
        numbers = [f.name for f in trips.schema.fields
                   if f.dataType.simpleString() in ("bigint", "int", "double") or
                   f.dataType.simpleString().startswith("decimal")]
        profile.value_counts(trips, strings).write.mode("overwrite").parquet(f"{out}/value_counts")
        h = profile.histograms(trips, numbers, 10)
        if h is not None:
            h.write.mode("overwrite").parquet(f"{out}/histograms")
    return profile.profile_columns(trips)


def approx_profile(spark: SparkSession, base: str) -> DataFrame:
    """Non-null counts and approximate distinct counts for every column of trips and the change log."""
    return profile.approx_profile({"trips": read_table(spark, base, "trips"),
                                   "change_log": read_table(spark, base, "change_log")})


def infer_column_widths(spark: SparkSession, base: str) -> DataFrame:
    """Warehouse text widths of the string columns of trips and the scraped sales."""
    return profile.infer_column_widths({"trips": read_table(spark, base, "trips"),
                                        "card_sales": read_table(spark, base, "card_sales")})


def onboard_tables(spark: SparkSession, base: str) -> DataFrame:
    """Replication specs derived from the schemas of the source tables."""
    names = ["trips", "job_runs", "table_counts", "price_ticks", "card_sales", "heart_records"]
    return profile.onboard_tables(spark, {n: read_table(spark, base, n) for n in names})


# Shared trips columns compared against the replica (replica values cast to trips' types).
_SHARED = ["created_at", "updated_at", "rider_id", "vehicle_id", "city", "status", "fare", "distance_km",
           "start_lat", "start_lon", "end_at", "notes"]
_ALIGNED_CTE = """
with l as (select * from trips where id is not null),
r as (select id, created_at, updated_at, rider_id, try_cast(vehicle_id as bigint) vehicle_id, city, status, fare,
             distance_km, start_lat, start_lon, end_at, notes from trips_replica where id is not null),
ln as (select id, count(*) n from l group by id),
rn as (select id, count(*) n from r group by id),
keys as (select coalesce(ln.id, rn.id) id, coalesce(ln.n, 0) ln, coalesce(rn.n, 0) rn
         from ln full join rn on ln.id = rn.id),
pairs as (select l.id, """ + ", ".join(f"l.{c} l_{c}, r.{c} r_{c}" for c in _SHARED) + """
          from l join r on l.id = r.id where l.id in (select id from keys where ln = 1 and rn = 1))
"""

CELL_DIFF_KEYS_SQL = _ALIGNED_CTE + """
select id, case when ln > 1 or rn > 1 then '_duplicate_key' when rn = 0 then '_only_in_source'
                else '_only_in_target' end column_name
from keys where ln <> 1 or rn <> 1
""" + "".join(f"\nunion all select id, '{c}' from pairs where l_{c} is distinct from r_{c}" for c in _SHARED)

REPLICA_AUDIT_SQL = _ALIGNED_CTE + """,
once as (select id, (""" + " or ".join(f"l_{c} is distinct from r_{c}" for c in _SHARED) + """) differs from pairs)
select (select count(*) from trips) source_rows, (select count(*) from trips_replica) target_rows,
  (select count(*) from keys where rn > 1) duplicate_ids,
  (select count(*) from keys where ln > 0 and rn = 0) missing_ids,
  (select count(*) from keys where rn > 0 and ln = 0) extra_ids,
  (select count(*) from once where differs) differing_ids,
  (select count(*) from once where not differs) matched_ids
"""

_ROWS = "id, " + ", ".join(_SHARED)
ROW_SET_DIFF_SQL = f"""
with l as (select distinct {_ROWS} from trips),
r as (select distinct {_ROWS.replace('vehicle_id', 'try_cast(vehicle_id as bigint) vehicle_id')} from trips_replica)
select 'source' side, * from (select * from l except select * from r)
union all
select 'target' side, * from (select * from r except select * from l)
"""


TRIPS_CHANGES = ["created_at", "updated_at"]


def change_summary(spark: SparkSession, base: str, mark: dt.datetime = dt.datetime(2024, 10, 1)) -> DataFrame:
    """Rows, earliest and latest value of the change columns of trips and its copy, in full and since ``mark``."""
    source, target = (reconcile.change_summary(df, TRIPS_CHANGES, change_predicate(TRIPS_CHANGES, mark)).select(
        F.lit(system).alias("system"), "*") for system, df in zip(("source", "target"), _pair(spark, base)))
    return source.union(target)


CHANGE_SUMMARY_SQL = """
with r as (select 'source' as system, created_at, updated_at from trips
           union all select 'target', created_at, updated_at from trips_replica),
s as (select *, 'all' as scope from r union all
      select *, 'delta' from r where created_at >= '2024-10-01' or updated_at >= '2024-10-01'),
k as (select * from (values ('source'), ('target')) a(system), (values ('all'), ('delta')) b(scope),
      (values ('created_at'), ('updated_at')) c(column_name))
select k.system, k.scope, column_name, count(s.system) row_count,
  min(case column_name when 'created_at' then created_at else updated_at end) min_value,
  max(case column_name when 'created_at' then created_at else updated_at end) max_value
from k left join s on k.system = s.system and k.scope = s.scope group by 1, 2, 3
"""

#: Tables of the source system; the warehouse copy of trips is counted as ``prod.trips``.
SOURCE_TABLES = ["trips", "change_log", "replication_jobs", "job_runs", "table_counts", "price_ticks", "card_sales",
                 "listing_pages", "api_payloads", "landed_files", "heart_records", "run_chain", "sealed_trips"]


def table_counts(spark: SparkSession, base: str, exclude: list[str] | None = None,
                 counts_dir: str | None = None) -> DataFrame:
    """Count every table of both systems, but for ``exclude``, and append the capture to the stored counts.

    ``counts_dir`` holds the stored counts; a new folder starts with those of ``table_counts``.
    Returns the new capture.
    """
    counts_dir = counts_dir or new_work_dir(spark, "table_counts")
    stored = read_table(spark, base, "table_counts")
    if not path_exists(spark, counts_dir):
        stored.write.parquet(counts_dir)
    capture = (spark.read.schema(stored.schema).parquet(counts_dir).agg(F.max("capture_id")).first()[0] or 0) + 1
    tables = [("source", t, t) for t in SOURCE_TABLES] + [("target", "prod.trips", "trips_replica")]
    now = ntz_lit(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
    counts = [read_table(spark, base, stem).agg(F.count("*").alias("row_count")).select(
        F.lit(capture).cast("bigint").alias("capture_id"), F.lit(system).alias("system"), F.lit(name).alias("table_name"),
        "row_count", now.alias("counted_at")) for system, name, stem in tables if not {name, stem} & set(exclude or [])]
    if counts:
        reduce(DataFrame.union, counts).coalesce(1).write.mode("append").parquet(counts_dir)
    return spark.read.schema(stored.schema).parquet(counts_dir).where(F.col("capture_id") == capture)
