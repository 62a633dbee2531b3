import decimal
import math
import os

import duckdb
import pandas as pd


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per parquet table of the folder."""
    con = duckdb.connect()
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"create view {f[:-8]} as select * from '{folder}/{f}'")
    return con


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm_value(v.tolist())
    return v


def normalise(rows: list[tuple]) -> list[tuple]:
    return sorted((tuple(_norm_value(v) for v in r) for r in rows), key=repr)


def same_rows(spark_df, con, sql) -> tuple[bool, str]:
    got = normalise([tuple(r) for r in spark_df.collect()])
    want = normalise([tuple(r) for r in con.execute(sql).fetchall()])
    if got == want:
        return True, ""
    extra = [r for r in got if r not in want][:3]
    missing = [r for r in want if r not in got][:3]
    return False, f"spark={len(got)} sql={len(want)} extra={extra} missing={missing}"
