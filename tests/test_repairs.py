"""Repeated loads, tables stored as folders, and values that once went missing; rows are made up for the tests."""

import datetime as dt
import hashlib

from pyspark.sql import functions as F
from rillet.operators import html
from rillet.plans import reconciliation, replication, scalars, streams
from rillet.session import read_table


def test_streams_read_tables_stored_as_folders(spark, sf0001, tmp_path):
    log = spark.read.parquet(f"{sf0001}/change_log.parquet")
    log.repartition(3).write.parquet(f"{tmp_path}/change_log.parquet")
    want = sorted(map(tuple, streams.cdc_kind_counts(spark, sf0001).collect()), key=repr)
    got = sorted(map(tuple, streams.cdc_kind_counts(spark, str(tmp_path)).collect()), key=repr)
    assert want and got == want


def test_two_backfills_keep_both_ranges(spark, sf0001, tmp_path):
    first = replication.backfill_range(spark, sf0001, 1, 100, f"{tmp_path}/t", dt.datetime(2025, 1, 1)).first()
    second = replication.backfill_range(spark, sf0001, 101, 200, f"{tmp_path}/t", dt.datetime(2025, 1, 2)).first()
    from rillet.operators.replicate import VersionedTable
    rows = VersionedTable(spark, f"{tmp_path}/t").current()
    assert first.passed and second.passed
    assert rows.where("id <= 100 and _sdc_batched_at = timestamp_ntz'2025-01-01'").count() == first.source_rows


def test_second_archive_run_adds_nothing(spark, sf0001, tmp_path):
    counts = [replication.archive_finished_runs(spark, sf0001, out_dir=f"{tmp_path}/a").count() for _ in range(2)]
    assert counts[0] == counts[1] > 0


def test_malformed_link_is_skipped(spark):
    page = spark.createDataFrame([(1, "http://a.example/", "<a href='http://[x'>a</a><a href='b'>b</a>")], "page_id long, url string, html string")
    assert [r.link for r in html.page_links(page).collect()] == ["http://a.example/b"]


def test_cells_that_do_not_decrypt_are_named(spark, sf001):
    enc = scalars.encrypt_columns(spark, sf001)
    back = scalars.open_cells(enc, scalars.SAMPLE_KEY)
    trips = read_table(spark, sf001, "trips").select("id", "promo_code", "notes")
    assert back.where("size(failed) > 0").count() == 0
    assert back.drop("failed").exceptAll(trips).count() == 0
    # made-up damage: no base64, too short, half a block, a flipped last block
    whole = enc.where("notes_enc is not null").first()["notes_enc"]
    bad = ["%%%%", "", "QUJD", whole[:40], whole[:-6] + "AAAA" + whole[-2:]]
    rows = spark.createDataFrame([(i, None, b) for i, b in enumerate(bad)], "id long, promo_code_enc string, notes_enc string")
    assert [r["failed"] for r in scalars.open_cells(rows, scalars.SAMPLE_KEY).orderBy("id").collect()] == [["notes"]] * len(bad)
    opened = scalars.decrypt_columns(spark, sf001)
    assert opened.where("notes is not null").count() > 0


def test_counts_are_appended_to_the_stored_ones(spark, sf001, tmp_path):
    first = reconciliation.table_counts(spark, sf001, counts_dir=f"{tmp_path}/counts").collect()
    again = reconciliation.table_counts(spark, sf001, ["trips_replica"], f"{tmp_path}/counts").collect()
    assert len(first) == 14 and len(again) == 13
    assert again[0]["capture_id"] == first[0]["capture_id"] + 1
    found = {r["table_name"]: r["row_count"] for r in first}
    assert found["prod.trips"] == read_table(spark, sf001, "trips_replica").count()


def test_loading_by_key_can_be_repeated(spark, sf001, tmp_path):
    one = replication.replicate_by_key(spark, sf001, target_root=f"{tmp_path}/t").first()
    two = replication.replicate_by_key(spark, sf001, one["mark"], f"{tmp_path}/t").first()
    assert one["passed"] and one["extracted_rows"] > 0
    assert (two["target_rows"], two["extracted_rows"]) == (one["target_rows"], one["extracted_rows"])
    assert replication.replicate_by_key(spark, sf001, target_root=f"{tmp_path}/t").first()["extracted_rows"] == 0
