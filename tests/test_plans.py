"""Physical plans: filters and column lists reach the parquet scans; keyed diffs stay on the JVM."""

from pyspark.sql import functions as F

from rillet.operators import replicate as rep
from rillet.plans import reconciliation
from rillet.session import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_sampled_diff_pushes_window(spark, sf001):
    p = plan(reconciliation.sampled_diff(spark, sf001))
    assert "GreaterThanOrEqual(id," in p and "LessThanOrEqual(id," in p
    assert "PythonUDF" not in p and "ArrowEvalPython" not in p


def test_cell_diff_reads_only_shared_columns(spark, sf001):
    p = plan(reconciliation.cell_diff(spark, sf001))
    assert "promo_code" not in p and "_sdc_batched_at" not in p
    assert "PythonUDF" not in p


def test_change_extract_pushed_to_scan(spark, sf001):
    import datetime as dt
    trips = read_table(spark, sf001, "trips")
    p = plan(trips.where(rep.change_predicate(["created_at", "updated_at"], dt.datetime(2024, 10, 1))))
    assert "PushedFilters: [Or(" in p
