"""Whole-table cleaning: defaults for NULLs, sentinel replacement, case, names, tokens."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.functions.json_text import numbers_as_text
from rillet.functions.text import normalize_tokens as _normalize


def _is_numeric(dt: T.DataType) -> bool:
    return isinstance(dt, (T.ByteType, T.ShortType, T.IntegerType, T.LongType,
                           T.DecimalType, T.DoubleType, T.FloatType))


def fill_nulls(df: DataFrame, string_default: str = "NONE", number_default: int = -1) -> DataFrame:
    """Replace NULL in every string and numeric column with a type-wide default."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.StringType):
            c = F.coalesce(c, F.lit(string_default))
        elif _is_numeric(f.dataType):
            c = F.coalesce(c, F.lit(number_default).cast(f.dataType))
        cols.append(c.alias(f.name))
    return df.select(*cols)


def replace_values(df: DataFrame, old: str, new: str | None) -> DataFrame:
    """In every string column, a cell exactly equal to ``old`` becomes ``new`` (NULL allowed)."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.StringType):
            c = F.when(c == F.lit(old), F.lit(new).cast("string")).otherwise(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def change_case(df: DataFrame, upper: bool = True) -> DataFrame:
    """Upper- or lower-case every string column; other columns unchanged."""
    fn = F.upper if upper else F.lower
    return df.select(*[
        (fn(F.col(f"`{f.name}`")) if isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`")).alias(f.name)
        for f in df.schema.fields])


def normalize_tokens(df: DataFrame) -> DataFrame:
    """Apply the placeholder-token transform to every string column."""
    return df.select(*[
        (_normalize(F.col(f"`{f.name}`")) if isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`")).alias(f.name)
        for f in df.schema.fields])


def clean_name(name: str, prefix: str = "") -> str:
    """Keep only word characters (Unicode letters, digits, underscore)."""
    return prefix + re.sub(r"\W", "", name)


def check_names(names: list[str]) -> None:
    """Fail when a cleaned name is empty or two are equal ignoring case."""
    seen = {}
    for n in names:
        if not n:
            raise ValueError("a column name is empty after cleaning")
        k = n.lower()
        if k in seen:
            raise ValueError(f"cleaned column names collide: {seen[k]!r} and {n!r}")
        seen[k] = n


def clean_column_names(df: DataFrame, prefix: str = "") -> DataFrame:
    """Rename every column to word characters only, rejecting collisions."""
    new = [clean_name(c, prefix) for c in df.columns]
    check_names(new)
    return df.toDF(*new)


def json_member_names(df: DataFrame, json_col: str) -> list[str]:
    """Distinct member names of the JSON objects in a column, in order of first appearance.

    One distributed pass; only the names, which become columns, reach the driver.
    """
    keyed = (df.select(F.monotonically_increasing_id().alias("_row"), F.col(json_col).alias("_j"))
             .select("_row", F.posexplode(F.json_object_keys("_j")).alias("_pos", "_name"))
             .groupBy("_name").agg(F.min(F.struct("_row", "_pos")).alias("_first")))
    return [r["_name"] for r in keyed.orderBy("_first").collect()]


def spread_json(df: DataFrame, json_col: str, names: list[str], prefix: str = "") -> list:
    """Columns for the given members of a JSON object column, values as text.

    Strings give their text, numbers their written form, booleans true/false; a missing
    member or a NULL or non-object value gives NULL.
    """
    as_map = F.from_json(numbers_as_text(F.col(json_col)), T.MapType(T.StringType(), T.StringType()))
    return [as_map.getItem(n).alias(clean_name(n, prefix)) for n in names]


def spread_and_clean(df: DataFrame, json_col: str, prefix: str = "", order: str = "name") -> DataFrame:
    """Base columns (minus the JSON column) then one text column per JSON member, names cleaned.

    ``order`` is ``name`` (by cleaned name) or ``seen`` (by first appearance).
    """
    names = json_member_names(df, json_col)
    if order == "name":
        names = sorted(names, key=lambda n: clean_name(n, prefix))
    base = [c for c in df.columns if c != json_col]
    cleaned = [clean_name(c, prefix) for c in base] + [clean_name(n, prefix) for n in names]
    check_names(cleaned)
    return df.select(*[F.col(f"`{c}`").alias(clean_name(c, prefix)) for c in base],
                     *spread_json(df, json_col, names, prefix))


def handle_missing(df: DataFrame, method: str = "drop", columns: list[str] | None = None) -> DataFrame:
    """Drop rows with a NULL in any column (``drop``) or fill numeric NULLs with column means (``mean``)."""
    if method == "drop":
        return df.na.drop(how="any", subset=columns)
    if method == "mean":
        num = [f.name for f in df.schema.fields if _is_numeric(f.dataType) and (columns is None or f.name in columns)]
        means = df.agg(*[F.avg(c).alias(c) for c in num]).first()  # one row of model parameters
        return df.select(*[
            (F.coalesce(F.col(c), F.lit(means[c]).cast(df.schema[c].dataType)) if c in num else F.col(c)).alias(c)
            for c in df.columns])
    raise ValueError(f"unknown method {method}")
