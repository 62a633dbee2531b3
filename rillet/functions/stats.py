"""Student-t quantiles and the confidence interval of a mean, computed per group."""

from __future__ import annotations

import functools

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def _betacf(a, b, x, iters=300):
    """Continued fraction of the regularised incomplete beta (Lentz), vectorised."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c = np.ones_like(x)
    d = 1.0 - qab * x / qap
    d = np.where(np.abs(d) < tiny, tiny, d)
    d = 1.0 / d
    h = d.copy()
    for m in range(1, iters + 1):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = np.where(np.abs(d) < tiny, tiny, d)
        c = 1.0 + aa / c
        c = np.where(np.abs(c) < tiny, tiny, c)
        d = 1.0 / d
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = np.where(np.abs(d) < tiny, tiny, d)
        c = 1.0 + aa / c
        c = np.where(np.abs(c) < tiny, tiny, c)
        d = 1.0 / d
        h *= d * c
    return h


def _betainc(a, b, x):
    from math import lgamma
    lg = np.vectorize(lgamma)
    x = np.clip(x, 0.0, 1.0)
    with np.errstate(divide="ignore", invalid="ignore"):
        lbt = lg(a + b) - lg(a) - lg(b) + a * np.log(np.where(x > 0, x, 1)) + b * np.log(np.where(x < 1, 1 - x, 1))
        bt = np.where((x == 0) | (x == 1), 0.0, np.exp(lbt))
        direct = bt * _betacf(a, b, x) / a
        flipped = 1.0 - bt * _betacf(b, a, 1.0 - x) / b
    return np.where(x < (a + 1.0) / (a + b + 2.0), direct, flipped)


def t_cdf(t, df):
    """CDF of Student's t with ``df`` degrees of freedom (arrays)."""
    t = np.asarray(t, dtype=float)
    df = np.asarray(df, dtype=float)
    x = df / (df + t * t)
    tail = 0.5 * _betainc(df / 2.0, np.full_like(x, 0.5), x)
    return np.where(t >= 0, 1.0 - tail, tail)


def t_quantile(p: float, df) -> np.ndarray:
    """Quantile ``p`` (0.5 < p < 1) of Student's t, by bisection on the CDF to about 1e-13."""
    df = np.asarray(df, dtype=float)
    lo = np.zeros_like(df)
    hi = np.full_like(df, 64.0)
    for _ in range(50):
        mid = (lo + hi) / 2
        below = t_cdf(mid, df) < p
        lo = np.where(below, mid, lo)
        hi = np.where(below, hi, mid)
    return (lo + hi) / 2


_Z975 = 1.959963984540054
_TABLE_MAX_DF = 1000


@functools.lru_cache(maxsize=None)
def _t975_table() -> tuple[float, ...]:
    """0.975 quantiles for 1..1000 degrees of freedom, computed by :func:`t_quantile`."""
    return tuple(float(v) for v in t_quantile(0.975, np.arange(1, _TABLE_MAX_DF + 1)))


def t975_column(df: Column) -> Column:
    """0.975 quantile of Student's t as a JVM expression.

    Up to 1000 degrees of freedom it looks the value up in a table computed from the exact
    CDF; beyond, the four-term Cornish-Fisher expansion (Abramowitz and Stegun 26.7.5) is
    accurate to better than 1e-12.
    """
    z = _Z975
    g1 = (z ** 3 + z) / 4
    g2 = (5 * z ** 5 + 16 * z ** 3 + 3 * z) / 96
    g3 = (3 * z ** 7 + 19 * z ** 5 + 17 * z ** 3 - 15 * z) / 384
    g4 = (79 * z ** 9 + 776 * z ** 7 + 1482 * z ** 5 - 1920 * z ** 3 - 945 * z) / 92160
    v = df.cast("double")
    expansion = F.lit(z) + F.lit(g1) / v + F.lit(g2) / F.pow(v, 2) + F.lit(g3) / F.pow(v, 3) + F.lit(g4) / F.pow(v, 4)
    table = F.array(*[F.lit(t) for t in _t975_table()])
    return (F.when(df < 1, F.lit(None).cast("double"))
            .when(df <= _TABLE_MAX_DF, F.element_at(table, df.cast("int")))
            .otherwise(expansion))


def mean_interval(grouped_df, value: Column, min_n: int = 10):
    """Per group: n, mean, and a 95% Student-t interval of the mean.

    ``grouped_df`` is a GroupedData. With n >= ``min_n`` the bounds are
    mean -/+ t * s / sqrt(n); below that, lower is the minimum and upper is NULL.
    Everything runs on the JVM; the t quantile comes from :func:`t975_column`.
    """
    agg = grouped_df.agg(
        F.count(value).alias("n"),
        F.avg(value).alias("mean"),
        F.stddev_samp(value).alias("_s"),
        F.min(value).alias("_min"),
    ).filter(F.col("n") > 0)
    half = t975_column(F.col("n") - 1) * F.col("_s") / F.sqrt(F.col("n").cast("double"))
    big = F.col("n") >= min_n
    return (agg
            .withColumn("lower", F.when(big, F.col("mean") - half).otherwise(F.col("_min")))
            .withColumn("upper", F.when(big, F.col("mean") + half))
            .drop("_s", "_min"))
