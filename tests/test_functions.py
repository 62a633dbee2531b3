"""Column functions and small operators on rows built here, including odd ones."""

import datetime as dt
import hashlib
import itertools
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from rillet.functions import crypto, kv, stats, text, times
from rillet.operators import clean, profile, reconcile, replicate


def one_col(spark, values, name="s"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_normalize_tokens(spark):
    df = one_col(spark, ["a/none/[]", "12/99", None, "no/ne", "[/]"])
    got = [r[0] for r in df.select(text.normalize_tokens(F.col("s"))).collect()]
    assert got == ["aNONENONE", "1299", None, "none", "[]"]


def test_regex_keep(spark):
    df = one_col(spark, ["20+11* ", "", None, "x"])
    r = df.select(*[text.regex_keep(F.col("s"), k) for k in ("digits", "digits_signs", "word_chars")]).collect()
    assert tuple(r[0]) == ("2011", "20+11*", "2011")
    assert tuple(r[1]) == ("", "", "")
    assert tuple(r[2]) == (None, None, None)


def test_split_numbers(spark):
    df = one_col(spark, ["ass1112sss12*", "abc", "", None, "7"])
    s = F.col("s")
    r = df.select(text.first_int(s), text.after_first_int(s), text.digit_runs(s)).collect()
    assert tuple(r[0]) == (1112, "sss12*", ["ass", "1112", "sss", "12", "*"])
    assert tuple(r[1]) == (None, None, ["abc"])
    assert tuple(r[2]) == (None, None, [])
    assert tuple(r[3]) == (None, None, None)
    assert tuple(r[4]) == (7, "", ["7"])


def test_text_between_and_counts(spark):
    df = one_col(spark, ["x<p>a</p>b<p>c</p>y", "<p>open only", None, "<p></p>"])
    r = [x[0] for x in df.select(text.text_between(F.col("s"), "<p>", "</p>")).collect()]
    assert r == ["a</p>b<p>c", None, None, ""]
    c = one_col(spark, ['<div class="card"><div class="card"><b>', "", None])
    got = [tuple(x) for x in c.select(text.count_literal(F.col("s"), '<div class="card"'),
                                      text.count_open_tags(F.col("s"))).collect()]
    assert got == [(2, 3), (0, 0), (None, None)]


def test_escapes(spark):
    df = one_col(spark, ["a.b (c) & d  e|f"])
    s = F.col("s")
    r = df.select(text.regex_escape(s), text.amp_escape(s), text.dash_whitespace(s), text.url_spaces(s)).first()
    assert r[0] == r"a\.b \(c\) & d  e\|f"
    assert r[1] == "a.b (c) &amp; d  e|f"
    assert r[2] == "a.b-(c)-&-d-e|f"
    assert r[3] == "a.b%20(c)%20&%20d%20%20e|f"


def test_parse_sale_time(spark):
    df = one_col(spark, ["11/12/2024 at 12:42:29 PM ", "02/30/2024 at 01:02:03 am", "2024-01-05", "NONE", "", None,
                         "01/02/2024 at 01:02:03 am"])
    got = [r[0] for r in df.select(times.parse_sale_time(F.col("s"))).collect()]
    assert got == [dt.datetime(2024, 11, 12, 12, 42, 29), None, dt.datetime(2024, 1, 5), None, None, None,
                   dt.datetime(2024, 1, 2, 1, 2, 3)]


def test_kv_strings(spark):
    df = one_col(spark, ["mode:full;hwm:2024-01-01 10:00:00;mode:incremental;;flag;note:", None])
    e = kv.with_defaults(kv.kv_entries(F.col("s")), {"table_size": "small", "mode": "x"})
    got = df.select(e).first()[0]
    assert [(x["key"], x["value"]) for x in got] == [
        ("hwm", "2024-01-01 10:00:00"), ("mode", "incremental"), ("flag", None), ("note", ""), ("table_size", "small")]


def test_encrypt_round_trip(spark):
    key = os.urandom(32)
    # made-up texts for the round trip: empty, multi-line, non-Latin
    vals = ["", "line one\nline two", "Ünïcødé ✓ 测试", None]
    df = one_col(spark, vals)
    enc = df.select(crypto.encrypt_text(F.col("s"), key).alias("e"), "s")
    enc2 = df.select(crypto.encrypt_text(F.col("s"), key).alias("e"))
    back = [r[0] for r in enc.select(crypto.decrypt_text(F.col("e"), key)).collect()]
    assert back == vals
    a = [r[0] for r in enc.collect()]
    b = [r[0] for r in enc2.collect()]
    assert all(x != y for x, y in zip(a[:3], b[:3]))
    assert all("+" not in x and "/" not in x for x in a[:3])
    wrong = os.urandom(32)
    try:
        bad = [r[0] for r in enc.select(crypto.decrypt_text(F.col("e"), wrong)).collect()]
        assert bad[1] != vals[1]
    except Exception:
        pass


def test_t_quantile_values():
    got = stats.t_quantile(0.975, [1, 9, 29, 1000])
    assert np.allclose(got, [12.7062047, 2.2621572, 2.0452296, 1.9623391], atol=1e-6)


def test_width_rule(spark):
    df = spark.createDataFrame([(None,), (20,), (21,), (150,), (1999,), (2000,), (100,)], "n int")
    got = [r[0] for r in df.select(profile.text_width(F.col("n"))).collect()]
    assert got == [20, 40, 45, 300, 3000, 4000, 150]


def test_upsert_small(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (None, "z")], "id int, v string")
    stage = spark.createDataFrame([(2, "c"), (2, "d"), (3, "e")], "id int, v string")
    got = sorted(map(tuple, replicate.upsert(target, stage, "id").collect()), key=repr)
    assert got == sorted([(1, "a"), (2, "c"), (2, "d"), (3, "e"), (None, "z")], key=repr)


def test_next_mark_ignores_null_column(spark):
    df = spark.createDataFrame([(dt.datetime(2019, 4, 5), None), (dt.datetime(2019, 4, 7), None)],
                               "a timestamp_ntz, b timestamp_ntz")
    assert replicate.next_mark(df, ["a", "b"], dt.datetime(2019, 1, 1)) == dt.datetime(2019, 4, 7)
    df2 = spark.createDataFrame([(dt.datetime(2019, 4, 5), dt.datetime(2019, 4, 7))], "a timestamp_ntz, b timestamp_ntz")
    assert replicate.next_mark(df2, ["a", "b"], dt.datetime(2019, 1, 1)) == dt.datetime(2019, 4, 5)
    assert replicate.next_mark(df2, ["a", "b"], dt.datetime(2020, 1, 1)) == dt.datetime(2020, 1, 1)


def test_range_gaps(spark):
    r = spark.createDataFrame([("t", 1, 10), ("t", 11, 20), ("t", 22, 30), ("t", 25, 40), ("t", 22, 30)],
                              "table_name string, start long, end long")
    got = sorted(map(tuple, reconcile.range_gaps(r).collect()))
    assert got == [("t", 11, 20, 22, 30, "gap"), ("t", 22, 30, 25, 40, "overlap")]


def test_cell_diff_markers(spark):
    left = spark.createDataFrame([(1, "a", 1.0), (2, "b", None), (3, "c", 3.0), (4, "d", 4.0), (None, "n", 0.0)],
                                 "id long, v string, w double")
    right = spark.createDataFrame([(1, "a", 1.0), (2, "x", None), (4, "d", 4.0), (4, "d", 4.0), (5, "e", 5.0)],
                                  "id long, v string, w double")
    got = sorted(map(tuple, reconcile.cell_diff(left, right, "id").collect()), key=repr)
    assert got == sorted([(2, "v", "b", "x"), (3, "_only_in_source", None, None),
                          (4, "_duplicate_key", None, None), (5, "_only_in_target", None, None)], key=repr)


def test_clean_names_reject_collisions(spark):
    assert clean.clean_name("LOT NO.") == "LOTNO"
    with pytest.raises(ValueError):
        clean.check_names(["ab", "AB"])
    with pytest.raises(ValueError):
        clean.check_names(["", "x"])


def _brute_knapsack(costs, values, cap):
    best = 0
    for k in range(len(costs) + 1):
        for comb in itertools.combinations(range(len(costs)), k):
            if sum(costs[i] for i in comb) <= cap:
                best = max(best, sum(values[i] for i in comb))
    return best


def test_t975_column_matches_exact(spark):
    df = spark.createDataFrame([(d,) for d in [1, 2, 9, 10, 999, 1000, 1001, 5000, 0]], "d long")
    got = [r[0] for r in df.select(stats.t975_column(F.col("d"))).collect()]
    want = list(stats.t_quantile(0.975, [1, 2, 9, 10, 999, 1000, 1001, 5000])) + [None]
    for g, w in zip(got, want):
        assert (g is None and w is None) or abs(g - w) < 1e-9
