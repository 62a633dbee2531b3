"""Bringing a table up to date from a change log in which updates name only some columns.

What a change log says about an id is folded into one row: the place of its last delete, of its last
change, and for each column the place and value of the last change that named it. Folding is a
maximum for each of these, so it may happen in any order, in any portions and more than once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import StringType, StructType

from rillet.streaming.cdc import typed_value


def fold_changes(changes: DataFrame, columns: StructType, key: str = "id") -> DataFrame:
    """``(key, last, deleted, set_<column> ...)`` from decoded changes of one table.

    ``last`` is ``(place, kind, lsn)``; places are ``(lsn, change_index)``.
    """
    named, place = F.col("column_values"), F.struct("lsn", "change_index")
    rows = changes.select(
        F.coalesce(named[key], F.col("key_values")[key]).try_cast("decimal(38,0)").cast("bigint").alias(key),
        F.struct(place.alias("place"), "kind", "lsn").alias("last"), F.when(F.col("kind") == "delete", place).alias("deleted"),
        *(F.when((F.col("kind") != "delete") & F.map_contains_key(named, F.lit(field.name)),
                 F.struct(place.alias("place"), typed_value(named, field.name, field.dataType.simpleString()).alias("value"))).alias(f"set_{field.name}")
          for field in columns))
    return merge_folds(rows.where(F.col(key).isNotNull()), key)


def merge_folds(folds: DataFrame, key: str = "id") -> DataFrame:
    """One fold for each key from any number of partial ones."""
    return folds.groupBy(key).agg(*(F.max(name).alias(name) for name in folds.columns if name != key))


def apply_folds(target: DataFrame, folds: DataFrame, key: str, version: str, text_width: int) -> DataFrame:
    """``target`` with the folded changes applied, and ``last_lsn``, the log position of each row's last change.

    Ids without changes keep all their rows. Others have one row, made from the one with the latest
    ``version`` column where the target has several, or none after a delete. Texts are cut to
    ``text_width`` characters.
    """
    kept = [field for field in target.schema if field.name not in (key, version)]
    untouched = target.join(folds.select(key), key, "left_anti").select(key, *(f.name for f in kept), F.lit(None).cast("long").alias("last_lsn"))
    base = target.join(folds.select(key), key, "left_semi").groupBy(key).agg(
        F.max_by(F.struct(*(f.name for f in kept)), version).alias("base"))

    def value(name: str, is_text: bool) -> Column:
        last = F.col(f"set_{name}")
        named = F.substring(last["value"], 1, text_width) if is_text else last["value"]
        since = last.isNotNull() & (F.col("deleted").isNull() | (last["place"] > F.col("deleted")))
        return F.when(since, named).when(F.col("deleted").isNull(), F.col("base")[name]).alias(name)

    changed = folds.where(F.col("last.kind") != "delete").join(base, key, "left").select(
        key, *(value(f.name, isinstance(f.dataType, StringType)) for f in kept), F.col("last.lsn").alias("last_lsn"))
    return untouched.unionByName(changed)
