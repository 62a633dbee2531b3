"""Replication jobs for trips: incremental load, full refresh, backfill, chunked export, archive.

Each job writes its outputs as new folders below the session's work root and returns
its audit rows; only metadata (job definition, bounds, counts and marks) reaches the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.functions.times import ntz_lit
from rillet.operators import repair, replicate as rep
from rillet.session import new_work_dir, path_exists, read_table

TRIPS_JOB_ID = 101

AUDIT_SCHEMA = ("extracted_rows bigint, replaced_rows bigint, target_rows bigint, source_delta_rows bigint, "
                "target_delta_rows bigint, passed boolean, next_mark timestamp_ntz")


def _split(text: str | None) -> list[str]:
    return [c.strip() for c in (text or "").split(",") if c.strip()]


def job_definition(spark: SparkSession, base: str, job_id: int) -> dict:
    """The replication job's definition row (one small metadata row)."""
    row = read_table(spark, base, "replication_jobs").where(F.col("job_id") == job_id).first()
    if row is None:
        raise ValueError(f"no replication job {job_id}")
    return row.asDict()


def _typed_mark(text: str | None, change_columns: list[str]):
    if text is None or text == "":
        return None
    if change_columns:
        return dt.datetime.fromisoformat(text)
    return int(text)


def replicate_table(spark: SparkSession, base: str, job_id: int = TRIPS_JOB_ID,
                    target_root: str | None = None, batch_time: dt.datetime | None = None) -> DataFrame:
    """Incrementally copy changed trips rows into the warehouse copy and audit the load.

    Extract rows changed at or after the stored mark, write the merged target as a new
    version, check that every extracted row landed, and publish the version with the
    next mark only when the check passes. With ``target_root`` reused across runs, an
    extract equal to the last published one is skipped.
    """
    job = job_definition(spark, base, job_id)
    key = job["key_column"]
    change = _split(job["change_columns"])
    excluded = _split(job["exclude_columns"])
    mark = _typed_mark(job["high_water_mark"], change)
    batch_time = batch_time or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    table = rep.VersionedTable(spark, target_root or new_work_dir(spark, "replica_trips"))

    source = read_table(spark, base, "trips")
    state = table.latest_state()
    target = table.current() if state else read_table(spark, base, "trips_replica")
    if state and state.get("mark"):
        mark = _typed_mark(state["mark"], change)

    pred = rep.change_predicate(change, mark) if change else rep.key_predicate(key, mark)
    extracted = source.where(pred) if pred is not None and job["mode"] != "full" else source
    extracted = rep.exclude_columns(extracted, excluded, key)
    stage = rep.shape_like(extracted, target.schema, batch_time)

    # materialise the stage once: counts, fingerprint and merge all read it
    stage_path = table.root + f"/stage/{batch_time.strftime('%Y%m%d%H%M%S%f')}"
    stage.write.mode("overwrite").parquet(stage_path)
    stage = spark.read.parquet(stage_path)
    n_extracted = stage.count()
    fp = rep.fingerprint(stage.drop(rep.LOADER_TIME))
    if state and state.get("fingerprint") == list(fp):
        row = (n_extracted, 0, target.count(), n_extracted, n_extracted, True, mark)
        return spark.createDataFrame([row], AUDIT_SCHEMA)

    target_before = target.count()  # column-free count, answered from file metadata
    version = table.write_version(rep.upsert(target, stage, key))
    new_target = spark.read.parquet(version)
    counts = new_target.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(rep.change_predicate(change, mark) if change else rep.key_predicate(key, mark)
                   if mark is not None else F.lit(True)).alias("delta")).first()
    replaced = target_before - (counts["n"] - n_extracted)  # old rows not carried into the new version
    passed = n_extracted <= counts["delta"]
    nxt = mark
    if passed and n_extracted > 0:
        nxt = rep.next_mark(extracted, change, mark) if change else \
            stage.agg(F.max(key)).first()[0]
    if passed:
        table.publish(version, {"mark": str(nxt) if nxt is not None else None, "fingerprint": list(fp)})
    row = (n_extracted, replaced, counts["n"], n_extracted, counts["delta"], passed, nxt)
    return spark.createDataFrame([row], AUDIT_SCHEMA)


def replicate_by_key(spark: SparkSession, base: str, mark: int | None = None, target_root: str | None = None,
                     batch_time: dt.datetime | None = None, since: dt.datetime = dt.datetime(2024, 10, 1)) -> DataFrame:
    """Copy trips rows with an id above ``mark`` into the warehouse copy and audit the load.

    The mark defaults to the one published in ``target_root``, else to the id just before the first
    trip created at or after ``since``. The new version and its mark are published only if every extracted row landed.
    """
    batch_time = batch_time or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    table = rep.VersionedTable(spark, target_root or new_work_dir(spark, "replica_trips_by_key"))
    source, state = read_table(spark, base, "trips"), table.latest_state()
    target = table.current() if state else read_table(spark, base, "trips_replica")
    if mark is None and state:
        mark = state["mark"]
    if mark is None:
        mark = source.agg(F.coalesce(F.min(F.when(F.col("created_at") >= ntz_lit(since), F.col("id"))) - 1, F.max("id"))).first()[0]
    above = F.col("id") > F.lit(mark).cast("bigint")
    stage_path = f"{table.root}/stage/{batch_time.strftime('%Y%m%d%H%M%S%f')}"
    rep.shape_like(source.where(above), target.schema, batch_time).write.mode("overwrite").parquet(stage_path)
    stage = spark.read.schema(target.schema).parquet(stage_path)
    extracted, last = stage.agg(F.count("*"), F.max("id")).first()
    before = target.count()
    version = table.write_version(rep.upsert(target, stage, "id"))
    after, delta = spark.read.schema(target.schema).parquet(version).agg(F.count("*"), F.count_if(above)).first()
    passed = extracted <= delta
    next_mark = last if passed and extracted else mark
    if passed:
        table.publish(version, {"mark": next_mark})
    return spark.createDataFrame(
        [(mark, extracted, before - (after - extracted), after, delta, passed, next_mark)],
        "mark bigint, extracted_rows bigint, replaced_rows bigint, target_rows bigint, target_delta_rows bigint, "
        "passed boolean, next_mark bigint")


def full_refresh(spark: SparkSession, base: str, target_root: str | None = None,
                 batch_time: dt.datetime | None = None) -> DataFrame:
    """Replace the whole warehouse copy with the current trips rows in one published step."""
    batch_time = batch_time or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    table = rep.VersionedTable(spark, target_root or new_work_dir(spark, "replica_trips_full"))
    source = read_table(spark, base, "trips")
    old = read_table(spark, base, "trips_replica")
    before = old.count()
    src_rows = source.count()
    version = table.write_version(rep.shape_like(source, old.schema, batch_time))
    after = spark.read.parquet(version).count()
    passed = after == src_rows
    if passed:
        table.publish(version, {"mode": "full"})
    return spark.createDataFrame([(before, src_rows, after, passed)],
                                 "target_before bigint, source_rows bigint, target_after bigint, passed boolean")


def backfill_range(spark: SparkSession, base: str, lo: int | None = None, hi: int | None = None,
                   target_root: str | None = None, batch_time: dt.datetime | None = None) -> DataFrame:
    """Reload the inclusive id range [lo, hi] of trips into the copy, replacing that range.

    Defaults: lo = smallest trips id, hi = lo + 199,999. Rows of the range already in the
    copy (duplicates and rows deleted at the source included) are replaced, so reruns
    give the same target. Once ``target_root`` has a published version, the next range
    starts from it, so earlier ranges stay loaded.
    """
    batch_time = batch_time or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    source = read_table(spark, base, "trips")
    table = rep.VersionedTable(spark, target_root or new_work_dir(spark, "replica_trips_backfill"))
    published = table.current()
    old = read_table(spark, base, "trips_replica") if published is None else published
    if lo is None:
        lo = source.agg(F.min("id")).first()[0]
    if hi is None:
        hi = lo + 199_999
    in_range = F.col("id").between(lo, hi)
    kept = old.where(~in_range | F.col("id").isNull())
    loaded = rep.shape_like(source.where(in_range), old.schema, batch_time)
    version = table.write_version(kept.unionByName(loaded))
    src_rows = source.where(in_range).count()
    before = old.where(in_range).count()
    after = spark.read.parquet(version).where(in_range).count()
    passed = after == src_rows
    if passed:
        table.publish(version, {"mode": "backfill", "lo": lo, "hi": hi})
    return spark.createDataFrame([(lo, hi, src_rows, before, after, passed)],
                                 "lo bigint, hi bigint, source_rows bigint, target_before bigint, "
                                 "target_after bigint, passed boolean")


CSV_OPTIONS = {"header": "true", "multiLine": "true", "escape": '"', "quote": '"',
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
               "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS", "nullValue": ""}


def chunked_export(spark: SparkSession, base: str, width: int = 200_000, out_dir: str | None = None,
                   max_tries: int = 3) -> DataFrame:
    """Export trips in fixed-width id chunks, verify each chunk's record count, redo mismatches.

    Chunk c covers [min + c*w, min + (c+1)*w - 1]; the last one ends at the largest id. Each
    chunk is one partition folder of CSV files; exported records are counted by reading
    the output back (a note with newlines is one record). Mismatched chunks are rewritten
    alone (dynamic partition overwrite) until they match.
    """
    out_dir = out_dir or new_work_dir(spark, "trips_chunks")
    source = read_table(spark, base, "trips")
    b = source.agg(F.min("id").alias("lo"), F.max("id").alias("hi")).first()
    if b["lo"] is None:
        return spark.createDataFrame([], "chunk_id bigint, start_key bigint, end_key bigint, source_rows bigint, "
                                         "exported_rows bigint, verified boolean")
    lo, hi = b["lo"], b["hi"]
    n_chunks = (hi - lo) // width + 1
    chunk = F.floor((F.col("id") - F.lit(lo)) / F.lit(width)).cast("bigint")
    keyed = source.withColumn("chunk_id", chunk)
    keyed.write.mode("overwrite").partitionBy("chunk_id").options(**CSV_OPTIONS).csv(out_dir)

    chunks = spark.range(n_chunks).select(
        F.col("id").alias("chunk_id"), (F.lit(lo) + F.col("id") * width).alias("start_key"),
        F.least(F.lit(lo) + (F.col("id") + 1) * width - 1, F.lit(hi)).alias("end_key"))
    src_counts = keyed.groupBy("chunk_id").agg(F.count(F.lit(1)).alias("source_rows"))

    def exported_counts():
        if not path_exists(spark, out_dir):
            return spark.createDataFrame([], "chunk_id bigint, exported_rows bigint")
        schema = T.StructType(list(source.schema.fields) + [T.StructField("chunk_id", T.LongType())])
        back = spark.read.options(**CSV_OPTIONS).schema(schema).csv(out_dir)
        return back.groupBy("chunk_id").agg(F.count(F.lit(1)).alias("exported_rows"))

    def report():
        return (chunks.join(src_counts, "chunk_id", "left").join(exported_counts(), "chunk_id", "left")
                .select("chunk_id", "start_key", "end_key",
                        F.coalesce("source_rows", F.lit(0)).cast("bigint").alias("source_rows"),
                        F.coalesce("exported_rows", F.lit(0)).cast("bigint").alias("exported_rows"))
                .withColumn("verified", F.col("source_rows") == F.col("exported_rows")))

    for _ in range(max_tries):
        bad = [r["chunk_id"] for r in report().where(~F.col("verified")).select("chunk_id").collect()]
        if not bad:
            break
        (keyed.where(F.col("chunk_id").isin(bad)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("chunk_id").options(**CSV_OPTIONS).csv(out_dir))
    else:
        bad = [r["chunk_id"] for r in report().where(~F.col("verified")).select("chunk_id").collect()]
        if bad:
            raise RuntimeError(f"chunks whose exported counts still differ after {max_tries} tries: {bad}")
    return spark.createDataFrame(report().collect(), "chunk_id bigint, start_key bigint, end_key bigint, "
                                                     "source_rows bigint, exported_rows bigint, verified boolean")


ARCHIVE_CUTOFF = dt.datetime(2024, 7, 1)


def archive_finished_runs(spark: SparkSession, base: str, cutoff: dt.datetime = ARCHIVE_CUTOFF,
                          out_dir: str | None = None) -> DataFrame:
    """Move finished runs started before the cutoff into an archive; rewrite the active log.

    Writes ``archive`` and a new ``active`` version below ``out_dir``; returns the archived
    runs. Runs that the archive already holds are not added again.
    """
    out_dir = out_dir or new_work_dir(spark, "job_runs_archive")
    runs = read_table(spark, base, "job_runs")
    finished = F.upper(F.trim(F.col("status"))).isin("DONE", "FAIL")
    started = F.col("start_time").try_cast("timestamp_ntz")
    archived = F.coalesce(finished & (started < ntz_lit(cutoff)), F.lit(False))
    moved = runs.where(archived)
    if path_exists(spark, f"{out_dir}/archive"):
        moved = moved.join(spark.read.parquet(f"{out_dir}/archive").select("job_instance_id"), "job_instance_id", "left_anti")
    moved.select(runs.columns).write.mode("append").parquet(f"{out_dir}/archive")
    runs.where(~archived).write.mode("overwrite").parquet(f"{out_dir}/active")
    return spark.read.parquet(f"{out_dir}/archive")


def repair_replica(spark: SparkSession, base: str, target_root: str | None = None, batch_time: dt.datetime | None = None) -> DataFrame:
    """Make the warehouse copy equal the current trips rows by rewriting only the ids that are wrong.

    Returns one row for each repaired id. The repaired copy is a new version, published only if a second
    comparison finds no difference. With the same ``target_root``, a later run starts from the published version.
    """
    table = rep.VersionedTable(spark, target_root or new_work_dir(spark, "repaired_trips"))
    copy = table.current() or read_table(spark, base, "trips_replica")
    batch_time = batch_time or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    source = rep.shape_like(read_table(spark, base, "trips"), copy.schema, batch_time)
    right, held = source.drop(rep.LOADER_TIME), copy.drop(rep.LOADER_TIME)

    folder = new_work_dir(spark, "repairs")
    found = repair.find_repairs(right, held, "id")
    found.write.parquet(folder)
    repairs = spark.read.schema(found.schema).parquet(folder)
    version = table.write_version(repair.mend(source, copy, repairs, "id"))
    mended = spark.read.schema(copy.schema).parquet(version).drop(rep.LOADER_TIME)
    if not repair.wrong_ranges(right, mended, "id", [c for c in right.columns if c != "id"]).isEmpty():
        raise RuntimeError(f"the repaired copy still differs from its source; {version} is not published")
    table.publish(version, {})
    return repairs
