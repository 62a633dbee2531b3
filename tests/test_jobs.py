"""Job-level laws: round trips, idempotent reruns, stream equals batch, model and split laws."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from rillet.plans import extraction, learning, replication, streams
from rillet.session import new_work_dir, read_table


def bag(df):
    return sorted(map(lambda r: tuple(repr(v) for v in r), df.collect()))


def test_replicate_rerun_same_mark_same_target(spark, sf001):
    when = dt.datetime(2025, 1, 1)
    a = replication.replicate_table(spark, sf001, batch_time=when).first()
    b = replication.replicate_table(spark, sf001, batch_time=when).first()
    assert a == b
    assert a["passed"] and a["target_rows"] == read_table(spark, sf001, "trips_replica").count() \
        - a["replaced_rows"] + a["extracted_rows"]


def test_backfill_is_idempotent(spark, sf001):
    root = new_work_dir(spark, "t-backfill")
    a = replication.backfill_range(spark, sf001, 100, 900, target_root=root).first()
    b = replication.backfill_range(spark, sf001, 100, 900, target_root=root).first()
    # the second run finds the rows that the first one loaded, and leaves as many
    assert a["passed"] and b["passed"] and b["target_before"] == a["target_after"] == b["target_after"]
    assert a["source_rows"] == b["source_rows"]


def test_chunks_cover_each_key_once(spark, sf001):
    rows = replication.chunked_export(spark, sf001, width=1000).collect()
    trips = read_table(spark, sf001, "trips")
    assert sum(r["source_rows"] for r in rows) == trips.count()
    assert all(r["verified"] for r in rows)
    for a, b in zip(rows, rows[1:]):
        assert b["start_key"] == a["end_key"] + 1


@pytest.mark.slow
def test_change_stream_equals_batch(spark, sf001):
    assert bag(streams.cdc_archive(spark, sf001)) == bag(streams.cdc_archive_batch(spark, sf001))
    assert bag(streams.cdc_current_state(spark, sf001)) == bag(streams.cdc_current_state_batch(spark, sf001))
    counts = streams.cdc_kind_counts(spark, sf001)
    batch = streams.cdc_archive_batch(spark, sf001).groupBy("table_name", "kind").count()
    assert bag(counts) == bag(batch)


@pytest.mark.slow
def test_stream_replicate_resumes_without_repeats(spark, sf001):
    root = new_work_dir(spark, "t-stream")
    first = streams.stream_replicate(spark, sf001, root).count()
    again = streams.stream_replicate(spark, sf001, root).count()
    k = read_table(spark, sf001, "trips_replica").agg(F.max("id")).first()[0]
    assert first == again == read_table(spark, sf001, "trips").where(F.col("id") > k).count()


def test_topic_round_trip(spark, sf001):
    got = streams.topic_io(spark, sf001)
    want = read_table(spark, sf001, "change_log").select(F.col("lsn").cast("string").alias("key"),
                                                          F.col("payload").alias("value"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_ingest_loads_each_name_once(spark, sf001):
    root = new_work_dir(spark, "t-ingest")
    a = streams.ingest_new_files(spark, sf001, root)
    n = a.count()
    assert a.groupBy("file_name", "record_index").count().where("count > 1").count() == 0
    assert streams.ingest_new_files(spark, sf001, root).count() == n


def test_split_is_reproducible(spark, data_root):
    base = f"{data_root}/sf0.1"
    a = learning.train_test_split(spark, base, seed=1)
    b = learning.train_test_split(spark, base, seed=1)
    c = learning.train_test_split(spark, base, seed=2)
    assert bag(a) == bag(b) and bag(a) != bag(c)
    share = a.where("split = 'test'").count() / a.count()
    assert abs(share - 0.2) <= 0.05


def test_oversample_laws(spark, sf001):
    c = learning.oversample(spark, sf001)
    per_class = {r[0]: r[1] for r in c.groupBy("target").agg(F.sum("copies")).collect()}
    sizes = {r[0]: r[1] for r in c.groupBy("target").count().collect()}
    m = max(sizes.values())
    assert set(per_class.values()) == {m}
    for t, n in sizes.items():
        lo, hi = m // n, -(-m // n)
        assert c.where((F.col("target") == t) & ~F.col("copies").between(lo, hi)).count() == 0


def test_scale_inverse(spark, sf001):
    s = learning.scale_features(spark, sf001)
    h = read_table(spark, sf001, "heart_records")
    b = h.agg(F.min("chol"), F.max("chol")).first()
    j = s.join(h.select("record_id", F.col("chol").alias("x")), "record_id")
    back = F.lit(float(b[0])) + F.col("chol") * F.lit(float(b[1] - b[0]))
    assert j.where(F.abs(back - F.col("x")) > 1e-9).count() == 0
    assert s.agg(F.min("chol"), F.max("chol")).first() == (0.0, 1.0)


@pytest.mark.slow
def test_kmeans_laws(spark, sf001):
    q = learning.kmeans_quantize(spark, sf001)
    centres = q.select("cluster", "center_lat", "center_lon").distinct().collect()
    assert len(centres) <= 16
    t = read_table(spark, sf001, "trips").select("id", "start_lat", "start_lon")
    means = q.join(t, "id").groupBy("cluster").agg(F.avg("start_lat").alias("a"), F.avg("start_lon").alias("o"),
                                                  F.first("center_lat").alias("cl"), F.first("center_lon").alias("co"))
    assert means.where((F.abs(F.col("a") - F.col("cl")) > 1e-4) | (F.abs(F.col("o") - F.col("co")) > 1e-4)).count() == 0


@pytest.mark.slow
@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_forecast_is_near_persistence_or_better(spark, data_root, folder):
    """On every ticker's test windows, the error is at most 1.5 times that of forecasting no change."""
    base = f"{data_root}/{folder}"
    got = {r["ticker"]: r for r in learning.forecast_series(spark, base).collect()}
    windows = learning.sequence_windows(spark, base).toPandas()
    assert got and set(got) == set(windows["ticker"])
    for ticker, rows in windows.sort_values("time_created").groupby("ticker"):
        test = rows.iloc[int(len(rows) * 0.8):]
        still = (test["target"].astype(float) - test["inputs"].str[-1].astype(float)).abs().mean()
        assert got[ticker]["test_mae"] <= 1.5 * still + 1e-9, ticker


@pytest.mark.slow
def test_models_on_large_rows(spark, data_root):
    base = f"{data_root}/sf0.1"
    rf = learning.random_forest(spark, base).join(read_table(spark, base, "heart_records"), "record_id")
    acc = rf.where(F.col("prediction") == F.col("target")).count() / rf.count()
    assert acc >= 0.68
    saved_root = new_work_dir(spark, "t-models")
    a = learning.score_with_saved_model(spark, base, root=saved_root)
    b = learning.score_with_saved_model(spark, base, root=saved_root)
    assert bag(a) == bag(b)


def test_entities_whole_words(spark, sf001):
    e = extraction.extract_entities(spark, sf001)
    names = {n for r in e.select(F.explode("entities")).collect() for n in r}
    assert names <= set(extraction.DEFAULT_GAZETTEER)
