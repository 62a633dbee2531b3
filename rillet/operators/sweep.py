"""Archiving runs together with the rows of other tables that depend on them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from rillet.functions.times import ntz_lit
from rillet.operators.replicate import VersionedTable


def is_over(cutoff: dt.datetime) -> Column:
    """Whether a run ended, well or not, and started before ``cutoff``."""
    finished = F.upper(F.trim(F.col("status"))).isin("DONE", "FAIL")
    return F.coalesce(finished & (F.col("start_time").try_cast("timestamp_ntz") < ntz_lit(cutoff)), F.lit(False))


class RunLog:
    """A run log, its archive and the worker locks of its runs, kept below ``root``.

    One published entry names the stored version of all three, so a reader finds them all old or
    all new, also after a job that stopped between two writes.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.entries = spark, VersionedTable(spark, root)

    def tables(self, runs: DataFrame, locks: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Archive, run log and locks as published; before the first sweep these are empty, ``runs`` and ``locks``."""
        state = self.entries.latest_state()
        if state is None:
            return runs.limit(0), runs, locks
        read = self.spark.read
        archive = read.schema(runs.schema).parquet(*state["archive"])
        return archive, read.schema(runs.schema).parquet(state["version"]), read.schema(locks.schema).parquet(state["locks"])

    def sweep(self, runs: DataFrame, locks: DataFrame, cutoff: dt.datetime) -> DataFrame:
        """Move runs that are over into the archive and delete their locks.

        Returns ``(job_instance_id, job_id, status, locks)`` for each run moved, with the number of locks deleted.
        The archive grows by one part; parts already there aren't rewritten.
        """
        state = self.entries.latest_state()
        _, log, held = self.tables(runs, locks)
        part = self.entries.write_version(log.where(is_over(cutoff)))
        moved = self.spark.read.schema(runs.schema).parquet(part)
        active = self.entries.write_version(log.where(~is_over(cutoff)))
        kept = self.entries.write_version(held.join(moved, "job_instance_id", "left_anti").select(held.columns))
        self.entries.publish(active, {"archive": [*(state["archive"] if state else []), part], "locks": kept})
        deleted = held.join(moved, "job_instance_id", "left_semi").groupBy("job_instance_id").agg(F.count("*").alias("locks"))
        return moved.join(deleted, "job_instance_id", "left").select(
            "job_instance_id", "job_id", "status", F.coalesce("locks", F.lit(0)).cast("long").alias("locks"))
