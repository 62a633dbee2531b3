"""Applying a change log to a copy, and repairing a copy; the rows are made up for these tests."""

import datetime as dt
import json
import random
from decimal import Decimal

import pytest

from rillet.plans import replication, streams
from rillet.session import read_table

OLD, NEW = dt.datetime(2024, 9, 1), dt.datetime(2024, 9, 2)
COPY = ("id long, created_at timestamp_ntz, updated_at timestamp_ntz, rider_id long, vehicle_id string, city string, status string, "
        "fare decimal(38,6), distance_km double, start_lat double, start_lon double, end_at timestamp_ntz, notes string, _sdc_batched_at timestamp_ntz")


def copy_row(i, city="A", notes=None, batched=OLD, vehicle="7", fare=None):
    return (i, OLD, None, 1, vehicle, city, "done", None if fare is None else Decimal(fare), 1.0, 2.0, 3.0, OLD, notes, batched)


def message(lsn, *changes, stamp="2024-10-05 10:00:00.5+00"):
    parts = []
    for kind, values in changes:
        part = {"kind": kind, "schema": "public", "table": "trips"}
        names, given = list(values), list(values.values())
        part |= {"oldkeys": {"keynames": names, "keyvalues": given}} if kind == "delete" else {"columnnames": names, "columnvalues": given}
        parts.append(part)
    return lsn, lsn, NEW, json.dumps({"xid": lsn, "timestamp": stamp, "change": parts})


LOG = [
    message(1, ("update", {"id": 1, "city": "B"}), stamp="2024-09-30 23:59:59+00"),           # loaded before
    message(2, ("update", {"id": 1, "city": "C"}), stamp="2024-10-01 01:00:00+02"),           # still September in UTC
    message(3, ("update", {"id": 1, "city": None}), stamp=None),
    message(10, ("update", {"id": 2, "city": "X", "notes": "n" * 5000, "vehicle_id": 42})),
    message(11, ("update", {"id": 2, "status": "late"}), ("update", {"id": 2, "status": "later"})),
    message(12, ("delete", {"id": 3}), ("insert", {"id": 3, "city": "new"})),                 # the old values are gone
    message(13, ("insert", {"id": 9, "city": "first", "fare": 1})), message(20, ("delete", {"id": 9})),
    message(21, ("update", {"id": 4, "fare": None})),                                         # held twice
    message(22, ("update", {"id": 8, "rider_id": 5})),                                        # not in the copy
    message(11, ("update", {"id": 2, "status": "late"}), ("update", {"id": 2, "status": "later"})),
    (30, 30, NEW, '{"xid": 30, "change": ['),
]


def write(spark, folder, log, parts=1):
    rows = [copy_row(1), copy_row(2, fare=5), copy_row(3, notes="old"), copy_row(4, "old", batched=OLD, fare=1), copy_row(4, "new", batched=NEW, fare=2),
            copy_row(5), copy_row(5)]
    spark.createDataFrame(rows, COPY).write.parquet(f"{folder}/trips_replica.parquet")
    schema = "lsn long, xid long, received_at timestamp_ntz, payload string"
    for k in range(parts):
        spark.createDataFrame(log[k::parts], schema).coalesce(1).write.mode("append").parquet(f"{folder}/change_log.parquet")


def facts(df):
    rows = [(r.id, r.city, r.status, r.vehicle_id, None if r.fare is None else int(r.fare), len(r.notes or ""), r.rider_id, r.last_lsn)
            for r in df.collect()]
    return sorted(rows, key=repr)


WANT = sorted([
    (1, "A", "done", "7", None, 0, 1, None), (2, "X", "later", "42", 5, 4000, 1, 11), (3, "new", None, None, None, 0, None, 12),
    (4, "new", "done", "7", None, 0, 1, 21), (5, "A", "done", "7", None, 0, 1, None), (5, "A", "done", "7", None, 0, 1, None),
    (8, None, None, None, None, 0, 5, 22)], key=repr)


def test_change_log_is_applied_in_log_order(spark, tmp_path):
    write(spark, str(tmp_path), LOG)
    got = streams.apply_change_log(spark, str(tmp_path), str(tmp_path / "work"))
    assert facts(got) == WANT
    assert [r.lsn for r in spark.read.parquet(f"{tmp_path}/work/rejects").collect()] == [30]


@pytest.mark.parametrize("seed", [1, 2])
def test_arrival_batches_and_restarts_do_not_matter(spark, tmp_path, seed):
    log = LOG[:]
    random.Random(seed).shuffle(log)
    write(spark, str(tmp_path), log[:5], parts=2)
    work = str(tmp_path / "work")
    streams.apply_change_log(spark, str(tmp_path), work, max_files=1)
    spark.createDataFrame(log[5:], "lsn long, xid long, received_at timestamp_ntz, payload string").write.mode("append").parquet(f"{tmp_path}/change_log.parquet")
    assert facts(streams.apply_change_log(spark, str(tmp_path), work, max_files=1)) == WANT


def test_repair_lists_and_mends_every_wrong_id(spark, sf0001, tmp_path):
    root = str(tmp_path / "target")
    trips = read_table(spark, sf0001, "trips").select("id", "fare").toPandas()
    copy = read_table(spark, sf0001, "trips_replica").select("id", "fare", "_sdc_batched_at").toPandas()
    repairs = {r.id: r for r in replication.repair_replica(spark, sf0001, root).collect()}
    held = copy.groupby("id").size()
    ids, copied = set(trips["id"]), set(copy["id"])
    assert {i for i, r in repairs.items() if r.action == "insert"} == ids - copied
    assert {i for i, r in repairs.items() if r.action == "delete"} == copied - ids
    assert {i for i, r in repairs.items() if r.action == "deduplicate"} == {i for i in held[held > 1].index if i in ids}
    assert all(r.copy_rows == held.get(i, 0) and bool(r.changed) == (r.action == "update") for i, r in repairs.items())
    fares, old = dict(zip(trips["id"], trips["fare"])), dict(zip(copy["id"], copy["fare"]))
    single = {i for i in ids & copied if held[i] == 1}
    assert {i for i in single if "fare" in getattr(repairs.get(i), "changed", [])} == {i for i in single if fares[i] != old[i]}

    assert replication.repair_replica(spark, sf0001, root).count() == 0
    published = replication.rep.VersionedTable(spark, root).current()
    assert sorted(r.id for r in published.select("id").collect()) == sorted(ids)
    kept = {(r.id, r._sdc_batched_at) for r in published.select("id", "_sdc_batched_at").collect() if r.id not in repairs}
    assert kept == {(i, t.to_pydatetime()) for i, t in zip(copy["id"], copy["_sdc_batched_at"]) if i not in repairs}
