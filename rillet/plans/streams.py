"""Streaming jobs over the change log, trips and landed files.

Each job keeps its checkpoint and outputs in folders below the session's work root (or
given folders, to resume a stopped run) and returns the rows delivered so far.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.operators.replicate import LOADER_TIME, WAREHOUSE_TEXT_WIDTH, VersionedTable
from rillet.sources import landed
from rillet.streaming import cdc, folding, jobs
from rillet.session import new_work_dir, path_exists, read_table


def _dirs(spark: SparkSession, name: str, root: str | None) -> str:
    return root.rstrip("/") if root else new_work_dir(spark, name)


def stream_replicate(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Continuously append trips rows with an id above the warehouse copy's largest id, insert only."""
    d = _dirs(spark, "trips_stream", root)
    start = read_table(spark, base, "trips_replica").agg(F.max("id")).first()[0]
    return jobs.stream_append(spark, base, "trips", "id", start if start is not None else -(1 << 62),
                              ["promo_code"], f"{d}/target", f"{d}/checkpoint")


def cdc_archive(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Decode the change-log stream to one row per change and archive it, resuming after a stop."""
    d = _dirs(spark, "cdc_archive", root)
    return jobs.archive_changes(spark, base, f"{d}/archive", f"{d}/rejects", f"{d}/checkpoint")


def cdc_archive_batch(spark: SparkSession, base: str) -> DataFrame:
    """The same changes computed as one batch job."""
    return cdc.decoded_changes(read_table(spark, base, "change_log"))


def cdc_kind_counts(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Counts of decoded changes by table and kind over the change stream."""
    d = _dirs(spark, "cdc_counts", root)
    return jobs.running_kind_counts(spark, base, f"{d}/counts", f"{d}/checkpoint")


def cdc_current_state(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Current state of every trips row the change log touches, the last change winning."""
    d = _dirs(spark, "cdc_state", root)
    return jobs.current_state(spark, base, f"{d}/state", f"{d}/checkpoint")


def cdc_current_state_batch(spark: SparkSession, base: str) -> DataFrame:
    """The same state computed as one batch job."""
    ch = cdc.decoded_changes(read_table(spark, base, "change_log"))
    return cdc.current_rows(cdc.last_change_per_key(ch, "trips"))


def apply_change_log(spark: SparkSession, base: str, root: str | None = None, since: dt.datetime = dt.datetime(2024, 10, 1),
                     max_files: int | None = None) -> DataFrame:
    """Bring the warehouse copy of trips up to date from the change-log stream, deletes included.

    Messages stamped before ``since`` (UTC) or not at all are taken as loaded. Each batch stores only what it
    says about the ids that it names, so a batch costs what it holds and not what the target holds. When the
    stream has caught up, the batches are merged into the copy and published as one new version. Messages that
    don't decode are listed under ``rejects``. With the same ``root``, a later run goes on where this one stopped.
    """
    d = _dirs(spark, "trips_change_log", root)
    replica = read_table(spark, base, "trips_replica")
    columns = T.StructType([f for f in replica.schema if f.name not in ("id", LOADER_TIME)])

    def store(log: DataFrame, batch_id: int) -> None:
        messages = cdc.decode(log).persist()
        stamp = F.col("message.timestamp").try_cast("timestamp")
        recent = messages.where(stamp >= F.lit(since.replace(tzinfo=dt.timezone.utc)))
        changes = cdc.changes(recent).where(F.col("table_name") == "trips")
        folding.fold_changes(changes, columns).write.mode("overwrite").parquet(f"{d}/folds/batch_id={batch_id}")
        messages.where("not ok").select("lsn", "xid", "received_at").write.mode("overwrite").parquet(f"{d}/rejects/batch_id={batch_id}")
        messages.unpersist()

    jobs.run(jobs.table_stream(spark, base, "change_log", max_files).writeStream.foreachBatch(store), f"{d}/checkpoint")
    schema = folding.fold_changes(cdc.decoded_changes(read_table(spark, base, "change_log")), columns).schema
    folds = spark.read.schema(schema).parquet(f"{d}/folds") if path_exists(spark, f"{d}/folds") else spark.createDataFrame([], schema)
    table = VersionedTable(spark, f"{d}/target")
    rows = folding.apply_folds(replica, folding.merge_folds(folds), "id", LOADER_TIME, WAREHOUSE_TEXT_WIDTH)
    version = table.write_version(rows)
    table.publish(version, {})
    return spark.read.schema(rows.schema).parquet(version)


def topic_io(spark: SparkSession, base: str, root: str | None = None, kafka: dict | None = None) -> DataFrame:
    """Publish change-log rows as keyed messages (key = lsn) and consume them from the earliest offset."""
    d = _dirs(spark, "topic", root)
    jobs.publish_topic(jobs.table_stream(spark, base, "change_log"), "lsn", "payload", f"{d}/publish_checkpoint",
                       kafka, f"{d}/topic")
    return jobs.consume_topic(spark, f"{d}/consumed", f"{d}/consume_checkpoint", kafka, f"{d}/topic")


SALES_FOLDER = "scrape/sales"
SALE_MEMBERS = [("ATHLETE", "athlete"), ("PRICE", "price"), ("SERIALNO.", "serial_no"), ("CARDSET", "card_set")]


def ingest_new_files(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Load each landed sales JSON file once (earliest landing), tracked by a ledger of file names.

    Files that do not parse are listed with their error under ``rejected``.
    """
    d = _dirs(spark, "sales_ingest", root)
    ledger, sales = f"{d}/ledger", f"{d}/sales"

    def load(df: DataFrame, batch_id: int) -> None:
        files = df.where(F.col("folder") == SALES_FOLDER)
        first = landed.latest_landing(files, earliest=True)
        if path_exists(spark, ledger):
            seen = spark.read.parquet(ledger).where(F.col("batch_id") != batch_id).select("file_name")
            first = first.join(seen, "file_name", "left_anti")
        first = first.persist()
        elems, broken = landed.json_elements(first, ["file_name"])
        broken.write.mode("overwrite").parquet(f"{d}/rejected/batch_id={batch_id}")
        m = F.from_json("element", "map<string,string>")
        elems.select("file_name", F.col("element_index").alias("record_index"),
                     *[m[k].alias(c) for k, c in SALE_MEMBERS]) \
            .write.mode("overwrite").parquet(f"{sales}/batch_id={batch_id}")
        first.select("file_name", "modified_at").write.mode("overwrite").parquet(f"{ledger}/batch_id={batch_id}")
        first.unpersist()

    jobs.run(jobs.table_stream(spark, base, "landed_files").writeStream.foreachBatch(load), f"{d}/checkpoint")
    schema = "file_name string, record_index int, athlete string, price string, serial_no string, card_set string"
    return spark.read.schema(schema).parquet(sales) if path_exists(spark, sales) else spark.createDataFrame([], schema)
