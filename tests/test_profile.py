"""Exact column profiles."""

from rillet.operators import profile


def test_each_column_is_counted_on_its_own(spark):
    df = spark.createDataFrame([(1, "a", 0.5), (2, "A", None), (2, None, 0.5), (None, "a ", 1.5)], "`n.r` int, s string, d double")
    found = profile.profile_columns(df)
    assert [tuple(r) for r in found.collect()] == [("n.r", "int", 4, 3, 2), ("s", "string", 4, 3, 3), ("d", "double", 4, 3, 2)]
    # one aggregate over all columns would copy each row for each column and keep the copies in one task
    assert "Expand" not in found._jdf.queryExecution().executedPlan().toString()
