"""Finding and mending the rows in which a copy departs from its source."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

#: Neighbouring ids whose rows are compared by one checksum.
RANGE = 256


def wrong_ranges(source: DataFrame, copy: DataFrame, key: str, columns: list[str], width: int = RANGE) -> DataFrame:
    """The ranges of ``width`` ids in which the two sides don't hold the same rows.

    Each side is reduced to a count and a checksum for each range before anything is shuffled.
    """
    def sums(side: DataFrame) -> DataFrame:
        return side.groupBy(F.floor(F.col(key) / width).alias("range")).agg(
            F.count("*").alias("n"), F.sum(F.xxhash64(key, *columns).cast("decimal(38,0)")).alias("checksum"))

    a, b = sums(source).alias("a"), sums(copy).alias("b")
    same = F.col("a.n").eqNullSafe(F.col("b.n")) & F.col("a.checksum").eqNullSafe(F.col("b.checksum"))
    return a.join(b, F.col("a.range") == F.col("b.range"), "full").where(~same).select(F.coalesce("a.range", "b.range").alias("range"))


def find_repairs(source: DataFrame, copy: DataFrame, key: str, width: int = RANGE) -> DataFrame:
    """``(key, action, copy_rows, changed)`` for every id whose rows in ``copy`` aren't its one row in ``source``.

    Both sides need the same columns and types. Only ids in ranges with a wrong checksum are compared row by row.
    """
    columns = [name for name in source.columns if name != key]
    ranges = wrong_ranges(source, copy, key, columns, width)

    def rows(side: DataFrame, name: str) -> DataFrame:
        near = side.withColumn("_range", F.floor(F.col(key) / width)).join(ranges, F.col("_range") == F.col("range"), "left_semi")
        return near.groupBy(key).agg(F.count("*").alias(f"{name}_rows"), F.min(F.struct(*columns)).alias(name))

    both = rows(source, "source").join(rows(copy, "copy"), key, "full")
    changed = F.filter(F.array(*(F.when(~F.col("source")[c].eqNullSafe(F.col("copy")[c]), F.lit(c)) for c in columns)), lambda c: c.isNotNull())
    action = (F.when(F.col("copy_rows").isNull(), "insert").when(F.col("source_rows").isNull(), "delete")
              .when(F.col("copy_rows") > 1, "deduplicate").when(F.size(changed) > 0, "update"))
    return both.select(key, action.alias("action"), F.coalesce("copy_rows", F.lit(0)).cast("long").alias("copy_rows"),
                       F.when(action == "update", changed).otherwise(F.array().cast("array<string>")).alias("changed")).where("action is not null")


def mend(source: DataFrame, copy: DataFrame, repairs: DataFrame, key: str) -> DataFrame:
    """``copy`` with the rows of the ids in ``repairs`` replaced by those of ``source``; other rows stay as they are."""
    return copy.join(repairs, key, "left_anti").unionByName(source.join(repairs, key, "left_semi").dropDuplicates([key]))
