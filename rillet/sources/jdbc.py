"""Database tables through JDBC: insert by explicit column list, scan back in parallel key ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def insert_rows(df: DataFrame, url: str, table: str, properties: dict | None = None,
                mode: str = "append", batch_size: int = 10_000) -> None:
    """Insert rows into ``table``; Spark's JDBC writer names every column in its INSERT statement.

    Each task opens one connection and sends batched inserts of ``batch_size`` rows.
    """
    (df.write.mode(mode).option("batchsize", batch_size)
     .jdbc(url, table, properties=properties or {}))


def key_bounds(spark: SparkSession, url: str, table: str, key: str, properties: dict | None = None) -> tuple:
    """Smallest and largest key, read with one pushed-down aggregate query."""
    q = f"(select min({key}) lo, max({key}) hi from {table}) b"
    r = spark.read.jdbc(url, q, properties=properties or {}).first()
    return r[0], r[1]


def scan_ranges(spark: SparkSession, url: str, table: str, key: str, partitions: int,
                properties: dict | None = None, bounds: tuple | None = None) -> DataFrame:
    """Read ``table`` split into ``partitions`` key ranges read in parallel (one query per range)."""
    lo, hi = bounds or key_bounds(spark, url, table, key, properties)
    if lo is None:
        return spark.read.jdbc(url, table, properties=properties or {})
    return spark.read.jdbc(url, table, column=key, lowerBound=int(lo), upperBound=int(hi) + 1,
                           numPartitions=max(1, partitions), properties=properties or {})


def round_trip(spark: SparkSession, df: DataFrame, url: str, table: str, key: str, partitions: int,
               properties: dict | None = None) -> DataFrame:
    """Insert ``df`` and scan it back by key ranges, with the source's column types restored."""
    insert_rows(df, url, table, properties)
    back = scan_ranges(spark, url, table, key, partitions, properties)
    return back.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in df.schema.fields])
