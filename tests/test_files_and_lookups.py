"""Files of any format, run-log sweeps, address lookup and names in texts; the rows are made up for these tests."""

import datetime as dt
import random
import re

import pytest
from pyspark.sql import functions as F

from rillet.functions import names
from rillet.operators import addresses
from rillet.operators.sweep import RunLog
from rillet.sources import formats

FILES = {
    "trips_1.csv": "1,a\n2,\"b\nc\"\n", "sales_2.JSON": '﻿[{"P": 1.10, "X": {"k": [1, null]}, "N": null, "T": true}][7]', "set.yaml": "a: 1.10\nb:\nc: [x, 2]\n",
    "notes_3": "name: tarn\nkind: kelp\n", "wrong_4.json": "f1;f2;f1\n a ;;c\n", "wrong_5.csv": '{"a": "x"}', "bad_6.csv": "a,b\nc\n", "empty_7.csv": " \n", "one_8.txt": "just words",
}
WANT = {
    "trips_1.csv": ("trips", "csv", [{"c1": "1", "c2": "a"}, {"c1": "2", "c2": "b\nc"}]),
    "sales_2.JSON": ("sales", "json", [{"P": "1.10", "X": '{"k":[1,null]}', "N": None, "T": "true"}, {"value": "7"}]),
    "set.yaml": ("set", "yaml", [{"a": "1.10", "b": None, "c": '["x",2]'}]),
    "notes_3": ("notes", "yaml", [{"name": "tarn", "kind": "kelp"}]),
    "wrong_4.json": ("wrong", "csv", [{"f1": "c", "f2": ""}]), "wrong_5.csv": ("wrong", "json", [{"a": "x"}]),
}


def test_files_are_read_by_extension_or_trial(spark, tmp_path):
    files = spark.createDataFrame([(k, name, text) for k, (name, text) in enumerate(FILES.items())], "file_id long, file_name string, content string")
    records, unread = formats.read_files(files, f"{tmp_path}/records")
    got = {}
    for r in records.orderBy("file_id", "record_index").collect():
        got.setdefault(list(FILES)[r.file_id], (r.entity, r.format, []))[2].append(r.fields)
    assert got == WANT
    assert sorted(r.file_name for r in unread.collect()) == ["bad_6.csv", "one_8.txt"]
    assert {r.entity for r in spark.read.schema("entity string").parquet(f"{tmp_path}/records/place=wrong").collect()} == {"wrong"}


def run_log(spark):
    runs = spark.createDataFrame([("1", 5, "DONE", "2024-01-01 00:00:00"), ("2", 5, " fail", "2024-06-30 23:59:59.9"), ("3", 6, "DONE", "2024-07-01 00:00:00"),
                                  ("4", 6, "RUN", "2024-01-01 00:00:00"), ("5", 6, "DONE", "NONE")], "job_instance_id string, job_id long, status string, start_time string")
    locks = spark.createDataFrame([("1", "a"), ("1", "b"), ("3", "c"), ("4", "d")], "job_instance_id string, node string")
    return runs, locks


def test_sweep_moves_runs_and_their_locks_together(spark, tmp_path):
    runs, locks = run_log(spark)
    log, cutoff = RunLog(spark, str(tmp_path)), dt.datetime(2024, 7, 1)
    assert sorted(map(tuple, log.sweep(runs, locks, cutoff).collect())) == [("1", 5, "DONE", 2), ("2", 5, " fail", 0)]
    ids = lambda df: sorted(r.job_instance_id for r in df.collect())
    assert [ids(table) for table in log.tables(runs, locks)] == [["1", "2"], ["3", "4", "5"], ["3", "4"]]
    assert log.sweep(runs, locks, cutoff).count() == 0
    assert log.sweep(runs, locks, dt.datetime(2025, 1, 1)).first().job_instance_id == "3"
    assert [ids(table) for table in log.tables(runs, locks)] == [["1", "2", "3"], ["4", "5"], ["4"]]


@pytest.mark.parametrize("write", [0, 1, 2, 3])
def test_a_sweep_that_stops_changes_nothing(spark, tmp_path, monkeypatch, write):
    runs, locks = run_log(spark)
    log, steps = RunLog(spark, str(tmp_path)), []

    def step(do):
        def run(*args):
            if len(steps) == write:
                raise OSError("stopped")
            steps.append(1)
            return do(*args)
        return run

    monkeypatch.setattr(log.entries, "write_version", step(log.entries.write_version))
    monkeypatch.setattr(log.entries, "publish", step(log.entries.publish))
    with pytest.raises(OSError):
        log.sweep(runs, locks, dt.datetime(2024, 7, 1))
    assert [table.count() for table in log.tables(runs, locks)] == [0, 5, 4]


def test_each_spelling_of_an_address_can_win(spark):
    home = "12 Elm St Unit 4, Uxmere, WH 12747"
    homes = spark.createDataFrame([(1, home, "Uxmere", "WH"), (2, "9 Oak Rd, Uxmere WH 00501", "Uxmere", "WH"), (3, "nowhere", None, None)],
                                  "payload_id long, address string, city string, state string")
    texts = homes.select(addresses.spellings(F.col("address"), F.col("city"), F.col("state"))).collect()
    assert texts[0][0] == ["12 Elm St Unit 4, ", "12 Elm St Unit 4, 12747", "12 Elm St Unit 4, Uxmere, WH", "12 Elm St #4, Uxmere, WH 12747"]
    assert texts[1][0] == ["9 Oak Rd, 00501", "9 Oak Rd, Uxmere WH 00501", "9 Oak Rd, Uxmere WH", "9 Oak Rd, Uxmere WH 00501"]
    for method in range(4):
        register = spark.createDataFrame([(t, 10 * k - j) for k, t in enumerate(texts[0][0]) if k >= method for j in (0, 1)], "spelling string, property_id long")
        assert [tuple(r) for r in addresses.locate(homes, register).collect()] == [(1, method, texts[0][0][method], 10 * method - 1)]


def test_names_equal_a_search_for_each(spark):
    rng = random.Random(3)
    known = ["".join(rng.choice("ab é.") for _ in range(rng.randint(1, 5))).strip() or "a" for _ in range(60)] + ["Orbwell Energy", "Orbwell"]
    texts = ["".join(rng.choice("ab é._") for _ in range(60)) for _ in range(80)] + ["(Orbwell Energy) Orbwell", "xOrbwell Energy", "", None]
    rows = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, t string")
    got = {r.k: r.found for r in rows.select("k", names.find_names(spark, F.col("t"), known).alias("found")).collect()}
    for k, text in enumerate(texts):
        whole = lambda name: rf"(?<!\w){re.escape(name)}" if re.match(r"\w", name) else re.escape(name)
        at = {name: re.search(whole(name) + (r"(?!\w)" if re.search(r"\w$", name) else ""), text or "") for name in known}
        assert got[k] == sorted((name for name, m in at.items() if m), key=lambda name: (at[name].start(), name))
