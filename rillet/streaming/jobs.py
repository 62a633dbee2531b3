"""Structured Streaming jobs. Each runs with ``availableNow`` by default (process what has
arrived, then stop) and keeps its progress in a checkpoint, so rerunning it with the same
folders resumes where it stopped. Writes in ``foreachBatch`` are keyed by batch id, so a
replayed batch replaces its own output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.session import is_folder, path_exists
from rillet.streaming import cdc


def table_stream(spark: SparkSession, base: str, name: str, max_files: int | None = None) -> DataFrame:
    """Table ``name`` of ``base``, one parquet file or a folder of part files, as a stream of new files."""
    path = f"{base.rstrip('/')}/{name}.parquet"
    r = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    if is_folder(spark, path):
        return r.parquet(path)
    return r.option("pathGlobFilter", f"{name}.parquet").parquet(base)  # a stream reads folders only


def run(query_builder, checkpoint: str, trigger: str = "availableNow"):
    """Start a stream writer with a checkpoint and wait until it has processed what is available."""
    w = query_builder.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if trigger == "availableNow" else w.trigger(processingTime=trigger)
    q = w.start()
    q.awaitTermination()
    return q


def batch_writer(path: str, fmt: str = "parquet", max_records: int | None = None):
    """A ``foreachBatch`` function writing each batch into ``<path>/batch_id=<id>`` (idempotent)."""
    def write(df: DataFrame, batch_id: int) -> None:
        w = df.write.mode("overwrite").format(fmt)
        if max_records:
            w = w.option("maxRecordsPerFile", max_records)
        w.save(f"{path}/batch_id={batch_id}")
    return write


def stream_append(spark: SparkSession, base: str, source: str, key: str, start_mark, drop: list[str],
                  target: str, checkpoint: str) -> DataFrame:
    """Append rows with a key above ``start_mark`` from a table stream into ``target``, insert only."""
    s = table_stream(spark, base, source).where(F.col(key) > F.lit(start_mark)).drop(*drop)
    run(s.writeStream.foreachBatch(batch_writer(target)), checkpoint)
    return spark.read.parquet(target).drop("batch_id")


def archive_changes(spark: SparkSession, base: str, archive: str, rejects: str, checkpoint: str,
                    messages_per_file: int = 100_000) -> DataFrame:
    """Decode the change-log stream into one row per change and archive it; undecodable rows set aside."""
    log = table_stream(spark, base, "change_log")
    decoded = cdc.decode(log).dropDuplicates(["lsn"])

    def write(df: DataFrame, batch_id: int) -> None:
        df.persist()
        cdc.changes(df).write.mode("overwrite").option("maxRecordsPerFile", messages_per_file) \
            .parquet(f"{archive}/batch_id={batch_id}")
        df.where(~F.col("ok")).select("lsn", "xid", "received_at").write.mode("overwrite") \
            .parquet(f"{rejects}/batch_id={batch_id}")
        df.unpersist()

    run(decoded.writeStream.foreachBatch(write), checkpoint)
    return spark.read.parquet(archive).drop("batch_id")


def running_kind_counts(spark: SparkSession, base: str, out: str, checkpoint: str) -> DataFrame:
    """Running counts of decoded changes by table and kind; state survives restarts."""
    ch = cdc.decoded_changes(table_stream(spark, base, "change_log"))
    counts = ch.groupBy("table_name", "kind").agg(F.count(F.lit(1)).alias("changes"))

    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    run(counts.writeStream.outputMode("complete").foreachBatch(write), checkpoint)
    latest = spark.read.parquet(out).agg(F.max("batch_id")).first()[0]
    return spark.read.parquet(f"{out}/batch_id={latest}")


def current_state(spark: SparkSession, base: str, state: str, checkpoint: str, table: str = "trips") -> DataFrame:
    """Rebuild the current rows of one table from the change-log stream, the last change winning.

    Each batch merges its last change per key into the state table (a new version per
    batch), so the state after any batch equals the batch job over everything read so far.
    """
    ch = cdc.decoded_changes(table_stream(spark, base, "change_log"))

    def merge(df: DataFrame, batch_id: int) -> None:
        last = cdc.last_change_per_key(df, table)
        prev_path = _latest_version(spark, state)
        if prev_path is not None:
            prev = spark.read.parquet(prev_path)
            both = prev.unionByName(last)
            last = (both.groupBy("id").agg(F.max_by(F.struct("kind", "column_values", "last_lsn"), "o").alias("c"),
                                           F.max("o").alias("o"))
                    .select("id", "c.kind", "c.column_values", "c.last_lsn", "o"))
        last.write.mode("overwrite").parquet(f"{state}/version={batch_id:012d}")

    run(ch.writeStream.foreachBatch(merge), checkpoint)
    path = _latest_version(spark, state)
    if path is None:
        return cdc.current_rows(spark.createDataFrame([], "id bigint, kind string, column_values map<string,string>, "
                                                          "last_lsn bigint"))
    return cdc.current_rows(spark.read.parquet(path))


def _latest_version(spark: SparkSession, state: str) -> str | None:
    if not path_exists(spark, state):
        return None
    v = spark.read.parquet(state).agg(F.max("version")).first()[0]
    return None if v is None else f"{state}/version={int(v):012d}"


def publish_topic(df_stream: DataFrame, key: str, value: str, checkpoint: str, kafka: dict | None = None,
                  topic_dir: str | None = None):
    """Publish rows as keyed messages: to Kafka when connection options are given, else to a
    folder with the same ``key, value`` columns (a stand-in log used where no broker exists)."""
    msgs = df_stream.select(F.col(key).cast("string").alias("key"), F.col(value).cast("string").alias("value"))
    if kafka:
        return run(msgs.writeStream.format("kafka").options(**kafka), checkpoint)
    return run(msgs.writeStream.format("parquet").option("path", topic_dir), checkpoint)


def consume_topic(spark: SparkSession, out: str, checkpoint: str, kafka: dict | None = None,
                  topic_dir: str | None = None) -> DataFrame:
    """Consume every message from the earliest offset into ``out``; returns ``key, value``."""
    if kafka:
        src = spark.readStream.format("kafka").options(**kafka).option("startingOffsets", "earliest").load() \
            .select(F.col("key").cast("string"), F.col("value").cast("string"))
    else:
        src = spark.readStream.schema("key string, value string").parquet(topic_dir)
    run(src.writeStream.foreachBatch(batch_writer(out)), checkpoint)
    return spark.read.parquet(out).select("key", "value")
