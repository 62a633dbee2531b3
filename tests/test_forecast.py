"""Forecasts of series that are read in parts; the prices are made up for these tests."""

import pickle

import numpy as np

from rillet.operators import learning


def prices(n: int) -> np.ndarray:
    noise = np.random.default_rng(5).normal(size=n)
    return 50 + np.sin(np.arange(n) / 3) * 9 + noise / 4


def test_memory_does_not_grow_with_the_windows():
    sizes = set()
    for n in (500, 5_000):
        x = np.lib.stride_tricks.sliding_window_view(prices(n + 5), 5)[:n]
        model = learning.ChangeModel(n)
        for start in range(0, n, 70):
            model.learn(x[start:start + 70], prices(n + 5)[5 + start:5 + n][:70])
        assert model.seen == n and len(model.errors) == 4
        sizes.add(len(pickle.dumps((model.products, model.moments, model.trials, model.errors))))
    assert len(sizes) == 1


def test_parts_of_any_size_give_the_same_forecast(spark):
    series = spark.createDataFrame([(t, float(i), float(v)) for t, n in (("A", 300), ("B", 41)) for i, v in enumerate(prices(n))],
                                   "ticker string, time_created double, value double")
    windows, limit = learning.windows(series, 8), "spark.sql.execution.arrow.maxRecordsPerBatch"
    whole, usual = learning.forecast_series(windows).orderBy("ticker").collect(), spark.conf.get(limit)
    spark.conf.set(limit, 7)
    try:
        parts = learning.forecast_series(windows).orderBy("ticker").collect()
    finally:
        spark.conf.set(limit, usual)
    assert [(r.ticker, r.windows) for r in parts] == [("A", 292), ("B", 33)]
    for a, b in zip(whole, parts):
        assert np.allclose(np.hstack(a[2:]), np.hstack(b[2:]))
    still = np.abs(np.diff(prices(300)))[-59:].mean()
    assert parts[0].test_mae < still / 2  # the wave is learned
