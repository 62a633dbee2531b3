"""Change-log decoding, shared by the batch and streaming jobs.

A payload is a JSON message, or a JSON string that holds one (decoded twice). Messages
that still do not parse are set aside. Each message carries an array of changes with
parallel name and value arrays; values are kept as text exactly as written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.functions.json_text import numbers_as_text

_KEYS = T.StructType([T.StructField("keynames", T.ArrayType(T.StringType())),
                      T.StructField("keytypes", T.ArrayType(T.StringType())),
                      T.StructField("keyvalues", T.ArrayType(T.StringType()))])
CHANGE = T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("schema", T.StringType()),
    T.StructField("table", T.StringType()), T.StructField("columnnames", T.ArrayType(T.StringType())),
    T.StructField("columntypes", T.ArrayType(T.StringType())),
    T.StructField("columnvalues", T.ArrayType(T.StringType())), T.StructField("oldkeys", _KEYS)])
MESSAGE = T.StructType([T.StructField("xid", T.StringType()), T.StructField("timestamp", T.StringType()),
                        T.StructField("change", T.ArrayType(CHANGE))])


def message_text(payload: Column) -> Column:
    """The message JSON: the payload itself, or the text held by a JSON-string payload."""
    v = F.try_parse_json(payload)
    is_string = F.schema_of_variant(v) == "STRING"
    return F.when(is_string, F.try_variant_get(v, "$", "string")).otherwise(payload)


def decode(log: DataFrame) -> DataFrame:
    """``lsn, xid, received_at, ok, message`` per change-log row (``ok`` false when undecodable)."""
    txt = message_text(F.col("payload"))
    ok = F.coalesce(F.schema_of_variant(F.try_parse_json(txt)).startswith("OBJECT"), F.lit(False))
    return log.select("lsn", "xid", "received_at", ok.alias("ok"),
                      F.when(ok, F.from_json(numbers_as_text(txt), MESSAGE)).alias("message"))


def _pairs_map(names: Column, values: Column) -> Column:
    """A name-to-value map from parallel arrays (NULL when they do not line up)."""
    good = names.isNotNull() & values.isNotNull() & (F.size(names) == F.size(values))
    return F.when(good, F.map_from_arrays(names, values))


def changes(decoded: DataFrame) -> DataFrame:
    """One row per change of every decodable message, in message order."""
    c = decoded.where("ok").select("lsn", "xid", F.posexplode("message.change").alias("change_index", "c"))
    x = F.col("c")
    return c.select("lsn", "xid", F.col("change_index").cast("int"), x["kind"].alias("kind"),
                    x["schema"].alias("schema_name"), x["table"].alias("table_name"),
                    _pairs_map(x["columnnames"], x["columnvalues"]).alias("column_values"),
                    _pairs_map(x["oldkeys"]["keynames"], x["oldkeys"]["keyvalues"]).alias("key_values"))


def decoded_changes(log: DataFrame, dedupe: bool = True) -> DataFrame:
    """Decoded changes, messages with the same ``lsn`` counted once (works on streams too)."""
    d = decode(log)
    if dedupe:
        d = d.dropDuplicates(["lsn"])
    return changes(d)


TRIPS_COLUMNS = [("created_at", "timestamp_ntz"), ("updated_at", "timestamp_ntz"), ("rider_id", "bigint"),
                 ("vehicle_id", "bigint"), ("city", "string"), ("status", "string"), ("fare", "decimal(38,6)"),
                 ("distance_km", "double"), ("notes", "string")]


def typed_value(m: Column, name: str, dtype: str) -> Column:
    v = m[name]
    if dtype == "string":
        return v
    if dtype == "bigint":
        return v.try_cast("decimal(38,0)").cast("bigint")
    return v.try_cast(dtype)


def last_change_per_key(ch: DataFrame, table: str, key: str = "id") -> DataFrame:
    """For one table, the last change of each key by (lsn, position): ``key, kind, column_values, lsn``."""
    t = ch.where(F.col("table_name") == table)
    k = F.coalesce(F.col("column_values")[key], F.col("key_values")[key]).try_cast("decimal(38,0)").cast("bigint")
    return (t.select(k.alias(key), F.struct("lsn", "change_index").alias("o"),
                     F.struct("kind", "column_values", "lsn").alias("c"))
            .where(F.col(key).isNotNull())
            .groupBy(key).agg(F.max_by("c", "o").alias("c"), F.max("o").alias("o"))
            .select(key, "c.kind", "c.column_values", F.col("c.lsn").alias("last_lsn"), "o"))


def current_rows(last: DataFrame, columns: list[tuple[str, str]] = TRIPS_COLUMNS, key: str = "id") -> DataFrame:
    """Rows of keys whose last change is not a delete, columns taken by name and typed."""
    m = F.col("column_values")
    return last.where(F.col("kind") != "delete").select(
        key, *[typed_value(m, n, t).alias(n) for n, t in columns], "last_lsn")
