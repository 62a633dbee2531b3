"""Column profiles, width inference, sentinel dates and warehouse specs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per column: type, rows, non-null values and exact distinct non-null values.

    Each column is counted on its own, so that a task holds the distinct values of one column at a
    time and a stored table's columns are each read once. An expensive ``df`` is better stored first.
    """
    def counts(f: T.StructField) -> DataFrame:
        c = F.col(f"`{f.name}`")
        return df.agg(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                      F.count(F.lit(1)).alias("row_count"), F.count(c).alias("non_null"),
                      F.count_distinct(c).alias("distinct_values"))

    return reduce(DataFrame.unionAll, map(counts, df.schema.fields))


def value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """``column_name, value, count`` for each listed column (NULL values included)."""
    stacked = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value")) for c in columns])))
    return stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))


def histograms(df: DataFrame, columns: list[str], buckets: int = 10) -> DataFrame:
    """Equal-width histogram of each numeric column: ``column_name, bucket, lo, hi, count``."""
    bounds = df.agg(*[F.min(c).cast("double").alias(f"_lo{i}") for i, c in enumerate(columns)],
                    *[F.max(c).cast("double").alias(f"_hi{i}") for i, c in enumerate(columns)]).first()
    parts = []
    for i, c in enumerate(columns):
        lo, hi = bounds[f"_lo{i}"], bounds[f"_hi{i}"]
        if lo is None:
            continue
        width = (hi - lo) / buckets if hi > lo else 1.0
        b = F.least(F.floor((F.col(f"`{c}`").cast("double") - F.lit(lo)) / F.lit(width)), F.lit(buckets - 1))
        parts.append(F.struct(F.lit(c).alias("column_name"), b.cast("int").alias("bucket"),
                              F.lit(lo).alias("lo"), F.lit(width).alias("width")))
    if not parts:
        return None
    stacked = df.select(F.inline(F.array(*parts))).where(F.col("bucket").isNotNull())
    return (stacked.groupBy("column_name", "bucket", "lo", "width").agg(F.count(F.lit(1)).alias("count"))
            .select("column_name", "bucket", (F.col("lo") + F.col("bucket") * F.col("width")).alias("lo"),
                    (F.col("lo") + (F.col("bucket") + 1) * F.col("width")).alias("hi"), "count"))


def approx_profile(tables: dict[str, DataFrame], rsd: float = 0.015) -> DataFrame:
    """Per table and column: exact non-null count and HyperLogLog++ distinct estimate.

    ``rsd`` 0.015 gives 2^13 registers (about 1.15% standard error, so a 5% bound is over
    four standard errors) at a fraction of the cost of 2^14.
    """
    out = None
    for name, df in tables.items():
        fields = df.schema.fields
        a = df.agg(*[F.count(F.col(f"`{f.name}`")).alias(f"_nn{i}") for i, f in enumerate(fields)],
                   *[F.approx_count_distinct(F.col(f"`{f.name}`"), rsd).alias(f"_d{i}") for i, f in enumerate(fields)])
        parts = [F.struct(F.lit(name).alias("table_name"), F.lit(f.name).alias("column_name"),
                          F.col(f"_nn{i}").alias("non_null"), F.col(f"_d{i}").cast("double").alias("approx_distinct"))
                 for i, f in enumerate(fields)]
        p = a.select(F.inline(F.array(*parts)))
        out = p if out is None else out.unionByName(p)
    return out


def text_width(n: F.Column) -> F.Column:
    """Warehouse width for a longest length n: 20 unknown, 40 up to 20, 4000 from 2000,
    else n rounded up to one significant digit, times 1.5."""
    mag = F.pow(F.lit(10.0), F.floor(F.log10(n.cast("double"))))
    rounded = F.ceil(n / mag) * mag
    return (F.when(n.isNull(), 20).when(n <= 20, 40).when(n >= 2000, 4000)
            .otherwise((rounded * 1.5).cast("int"))).cast("int")


def infer_column_widths(tables: dict[str, DataFrame], row_limit: int = 8126) -> DataFrame:
    """Per table and string column: longest value, inferred width, and whether the table is too wide."""
    out = None
    for name, df in tables.items():
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
        if not cols:
            continue
        a = df.agg(*[F.max(F.length(F.col(f"`{c}`"))).alias(f"_m{i}") for i, c in enumerate(cols)])
        parts = [F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"),
                          F.col(f"_m{i}").cast("int").alias("max_length"),
                          text_width(F.col(f"_m{i}")).alias("width")) for i, c in enumerate(cols)]
        p = a.select(F.inline(F.array(*parts)))
        p = p.select("*", (F.sum("width").over(Window.partitionBy("table_name"))
                           >= row_limit).alias("too_wide"))
        out = p if out is None else out.unionByName(p)
    return out


def sentinel_dates(df: DataFrame, key: str, year: int = 9999) -> DataFrame:
    """``key, column_name, value`` for every timestamp cell whose year is the placeholder year."""
    ts_cols = [f.name for f in df.schema.fields
               if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType, T.DateType))]
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("timestamp_ntz").alias("value"))
                      for c in ts_cols])
    pred = " or ".join(f"year(`{c}`) = {year}" for c in ts_cols)
    return (df.where(F.expr(pred))
            .select(F.col(key), F.inline(F.filter(cells, lambda x: F.year(x["value"]) == year))))


def warehouse_type(dt: T.DataType) -> str:
    """Warehouse column type for a Spark type."""
    if isinstance(dt, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return "bigint"
    if isinstance(dt, T.DecimalType):
        return "decimal(38,6)"
    if isinstance(dt, (T.DoubleType, T.FloatType)):
        return "double precision"
    if isinstance(dt, T.BooleanType):
        return "boolean"
    if isinstance(dt, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return "timestamp"
    if isinstance(dt, T.StringType):
        return "varchar(4000)"
    if isinstance(dt, (T.ArrayType, T.MapType, T.StructType)):
        return "varchar(max)"
    return "varchar(max)"


def replication_spec(name: str, schema: T.StructType) -> list[tuple]:
    """Rows of ``table_name, column_name, ordinal, warehouse_type, key_column, change_columns, mode``."""
    names = [f.name for f in schema.fields]
    key = "id" if "id" in names else None
    change = [c for c in ("created_at", "updated_at") if c in names]
    change_s = ",".join(change) if change else None
    mode = "incremental" if key is not None or change_s is not None else "full"
    return [(name, f.name, i + 1, warehouse_type(f.dataType), key, change_s, mode)
            for i, f in enumerate(schema.fields)]


def onboard_tables(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """A replication spec per source table, from schemas only."""
    rows = [r for name, df in tables.items() for r in replication_spec(name, df.schema)]
    return spark.createDataFrame(rows, "table_name string, column_name string, ordinal int, warehouse_type string, "
                                       "key_column string, change_columns string, mode string")
