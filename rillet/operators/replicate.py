"""Table replication: extract by mark, merge into a versioned target, verify, advance the mark.

The target is a folder of immutable versions plus a log of published states. A run writes
its new version first, checks counts against it, and only then appends a state entry that
names the version and the new mark; readers follow the latest entry, so they see the old
target or the new one, never a mix, and a failed check leaves the old one current.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.functions.times import ntz_lit, typed_lit
from rillet.session import path_exists

LOADER_TIME = "_sdc_batched_at"
WAREHOUSE_TEXT_WIDTH = 4000


def change_predicate(change_columns: list[str], mark) -> Column | None:
    """Rows where any change column is at or after the mark (a NULL compares false).

    A plain OR of comparisons, so the parquet scan receives it as a pushed filter and can
    skip row groups whose statistics lie before the mark.
    """
    if mark is None or not change_columns:
        return None
    m = typed_lit(mark)
    pred = None
    for c in change_columns:
        p = F.col(c) >= m
        pred = p if pred is None else (pred | p)
    return pred


def key_predicate(key: str, mark) -> Column | None:
    """Rows whose key is strictly above the mark."""
    return None if mark is None else F.col(key) > typed_lit(mark)


def exclude_columns(df: DataFrame, excluded: list[str], key: str | None = None) -> DataFrame:
    """Drop every excluded column, keeping source order; the key may not be excluded."""
    if key and key in excluded:
        raise ValueError(f"the key column {key} cannot be excluded")
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c not in set(excluded)])


def shape_like(stage: DataFrame, target: T.StructType, batch_time: dt.datetime,
               text_width: int = WAREHOUSE_TEXT_WIDTH) -> DataFrame:
    """Project staged rows onto the target's columns and types.

    Loader time gets the run's batch time, text is cut to the warehouse width, other
    columns are cast to the target type, and target columns the stage lacks are NULL.
    """
    cols = []
    for f in target.fields:
        if f.name == LOADER_TIME:
            c = ntz_lit(batch_time).cast(f.dataType)
        elif f.name in stage.columns:
            c = F.col(f"`{f.name}`").cast(f.dataType)
            if isinstance(f.dataType, T.StringType):
                c = F.substring(c, 1, text_width)
        else:
            c = F.lit(None).cast(f.dataType)
        cols.append(c.alias(f.name))
    return stage.select(*cols)


def keyed_anti(target: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Target rows whose key is not among ``keys`` (NULL keys never match)."""
    return target.join(keys.select(key), key, "left_anti")


def upsert(target: DataFrame, stage: DataFrame, key: str) -> DataFrame:
    """Delete target rows whose key is staged, then insert all staged rows (by name)."""
    return keyed_anti(target, stage, key).unionByName(stage, allowMissingColumns=True)


def next_mark(extracted: DataFrame, change_columns: list[str], old_mark):
    """The smaller of the change columns' maxima over the extract, never below the old mark.

    An all-NULL column is ignored; with nothing extracted the old mark stays.
    """
    if not change_columns:
        return old_mark
    maxima = extracted.agg(*[F.max(c).alias(c) for c in change_columns]).first()
    vals = [maxima[c] for c in change_columns if maxima[c] is not None]
    if not vals:
        return old_mark
    m = min(vals)
    return m if old_mark is None or m > old_mark else old_mark


def fingerprint(df: DataFrame) -> tuple[int, str]:
    """Order-independent content fingerprint: row count and the decimal sum of row hashes."""
    h = F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]).cast("decimal(38,0)")
    r = df.agg(F.count(F.lit(1)).alias("n"), F.sum(h).alias("s")).first()
    return int(r["n"]), str(r["s"])


class VersionedTable:
    """A target folder of immutable versions with an append-only log of published states."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def new_version_path(self) -> str:
        return f"{self.root}/versions/v-{dt.datetime.now(dt.timezone.utc).strftime('%Y%m%d%H%M%S%f')}-{uuid.uuid4().hex[:8]}"

    def write_version(self, df: DataFrame) -> str:
        path = self.new_version_path()
        df.write.mode("errorifexists").parquet(path)
        return path

    def publish(self, version: str, state: dict) -> None:
        entry = dict(state, version=version, published_at=dt.datetime.now(dt.timezone.utc).isoformat())
        seq = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
        self.spark.createDataFrame([(json.dumps(entry, default=str),)], "entry string") \
            .coalesce(1).write.mode("errorifexists").text(f"{self.root}/_log/{seq}-{uuid.uuid4().hex[:8]}")

    def latest_state(self) -> dict | None:
        if not path_exists(self.spark, f"{self.root}/_log"):
            return None
        log = self.spark.read.text(f"{self.root}/_log/*")
        rows = log.select(F.get_json_object("value", "$.published_at").alias("t"), "value") \
            .orderBy(F.desc("t")).limit(1).collect()
        return json.loads(rows[0]["value"]) if rows else None

    def current(self) -> DataFrame | None:
        st = self.latest_state()
        return None if st is None else self.spark.read.parquet(st["version"])
