"""Numbers inside JSON keep the form they were written in."""

import json

from pyspark.sql import functions as F

from rillet.functions.json_text import numbers_as_text
from rillet.streaming import cdc

LONG = "123456789012345678901234.567890"
VALUES = f'[1.10, 1E5, -0.0, {LONG}, "a, 7, \\"8\\", \\\\", null, true]'
KEPT = ["1.10", "1E5", "-0.0", LONG, 'a, 7, "8", \\', None, "true"]


def test_quoted_numbers_parse_as_written(spark):
    df = spark.createDataFrame([(f'{{"v": {VALUES}}}',), ('{"v": [01]}',), ('{"v": [1-2]}',)], "j string")
    assert [r.v for r in df.select(F.from_json(numbers_as_text(F.col("j")), "v array<string>").v.alias("v")).collect()] == [KEPT, None, None]


def test_change_log_values(spark):
    names = [f"c{i}" for i in range(len(KEPT))]
    message = json.dumps({"xid": 1, "change": [{"kind": "insert", "table": "t", "columnnames": names, "columnvalues": "V"}]}).replace('"V"', VALUES)
    log = spark.createDataFrame([(1, 1, None, message), (2, 1, None, json.dumps(message))], "lsn long, xid long, received_at timestamp_ntz, payload string")
    assert [r.column_values for r in cdc.decoded_changes(log).collect()] == [dict(zip(names, KEPT))] * 2
