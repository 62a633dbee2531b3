"""Features, splits, metrics and forecasting over DataFrames.

Exact statistics are single aggregate passes; only fitted parameters (bounds, levels,
correlations, coefficients) reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.session import ship_package

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def split_column(key: Column, seed: int, test_fraction: float = 0.2) -> Column:
    """``train`` or ``test`` from a hash of the key and the seed (order and partition independent)."""
    u = F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1_000_000)) / F.lit(1_000_000.0)
    return F.when(u < F.lit(test_fraction), "test").otherwise("train")


def oversample_copies(df: DataFrame, key: str, label: str, seed: int = 7) -> DataFrame:
    """``key, label, copies`` so that every class reaches the largest class size exactly.

    Each row of a class of n rows gets floor(M/n) copies and the first M mod n rows by a
    seeded hash get one more.
    """
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    m = counts.agg(F.max("_n")).first()[0]
    w = Window.partitionBy(label).orderBy(F.xxhash64(F.col(key), F.lit(seed)), key)
    j = df.select(key, label).join(F.broadcast(counts), label)  # one row per class
    base = F.floor(F.lit(m) / F.col("_n"))
    extra = F.when(F.row_number().over(w) <= F.pmod(F.lit(m), F.col("_n")), 1).otherwise(0)
    return j.select(key, label, (base + extra).cast("int").alias("copies"))


def distinct_profile(df: DataFrame, columns: list[str]) -> dict[str, int]:
    r = df.agg(*[F.count_distinct(F.col(f"`{c}`")).alias(c) for c in columns]).first()
    return {c: int(r[c]) for c in columns}


def infer_features(spark: SparkSession, df: DataFrame, label: str, exclude: list[str], threshold: int = 7) -> DataFrame:
    """Per column: role, distinct values, categorical flag, and the task implied by the label."""
    cols = [c for c in df.columns if c not in exclude]
    d = distinct_profile(df, cols)
    rows = []
    for c in cols:
        numeric = isinstance(df.schema[c].dataType, NUMERIC)
        if c == label:
            rows.append((c, "label", d[c], (not numeric) or d[c] < threshold,
                         "classification" if d[c] < threshold else "regression"))
        else:
            rows.append((c, "feature", d[c], (not numeric) or d[c] < threshold, None))
    return spark.createDataFrame(rows, "column_name string, role string, distinct_values bigint, "
                                       "categorical boolean, task string")


def encode_categories(df: DataFrame, col: str) -> DataFrame:
    """``df`` with the label code of ``col`` and its one-hot array without the first level.

    Levels are the distinct non-NULL values by code point; ``{col}_code`` is the position among
    them and ``{col}_onehot`` has one element for each but the first. NULL gives NULL for both.
    """
    levels = sorted(r[0] for r in df.select(col).where(F.col(col).isNotNull()).distinct().collect())  # as many as the array's elements
    codes = df.sparkSession.createDataFrame(list(zip(levels, range(len(levels)))), f"`{col}` string, `{col}_code` int")
    code = F.col(f"{col}_code")
    places = F.sequence(F.lit(1), F.lit(len(levels) - 1)) if len(levels) > 1 else F.array().cast("array<int>")
    return df.join(codes, col, "left").withColumn(
        f"{col}_onehot", F.when(code.isNotNull(), F.transform(places, lambda k: (k == code).cast("int"))))


def fit_min_max(df: DataFrame, cols: list[str]) -> dict[str, tuple]:
    r = df.agg(*[F.min(c).cast("double").alias(f"lo_{c}") for c in cols],
               *[F.max(c).cast("double").alias(f"hi_{c}") for c in cols]).first()
    return {c: (r[f"lo_{c}"], r[f"hi_{c}"]) for c in cols}


def min_max_scale(col: str, lo: float | None, hi: float | None) -> Column:
    """(x - min) / (max - min); a constant column scales to 0; NULL stays NULL."""
    x = F.col(col).cast("double")
    if lo is None:
        return F.lit(None).cast("double")
    if hi == lo:
        return F.when(x.isNotNull(), F.lit(0.0))
    return (x - F.lit(lo)) / F.lit(hi - lo)


def min_max_unscale(col: Column, lo: float, hi: float) -> Column:
    return F.lit(lo) + col * F.lit(hi - lo)


def correlations(df: DataFrame, cols: list[str]) -> dict[tuple[str, str], float | None]:
    """Pearson r of every pair, one aggregate pass."""
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    r = df.agg(*[F.corr(a, b).alias(f"{i}") for i, (a, b) in enumerate(pairs)]).first()
    out = {}
    for i, (a, b) in enumerate(pairs):
        v = r[f"{i}"]
        out[(a, b)] = None if v is None or (isinstance(v, float) and np.isnan(v)) else float(v)
    return out


def prune_correlated(spark: SparkSession, df: DataFrame, cols: list[str], threshold: float = 0.8) -> DataFrame:
    clean = df.na.drop(subset=cols)
    r = correlations(clean, cols)
    kept = {c: True for c in cols}
    for i, a in enumerate(cols):
        for b in cols[i + 1:]:
            v = r[(a, b)]
            if kept[a] and kept[b] and v is not None and abs(v) > threshold:
                kept[b] = False
    rows = []
    for c in cols:
        vals = [abs(v) for (a, b), v in r.items() if (a == c or b == c) and v is not None]
        rows.append((c, max(vals) if vals else None, kept[c]))
    return spark.createDataFrame(rows, "column_name string, max_abs_corr double, kept boolean")


# ------------------------------------------------------------------------------------------
# series and persistence-forecast metrics


def price_series(ticks: DataFrame, key: str = "ticker", time_col: str = "time_created",
                 value: str = "price") -> DataFrame:
    """Per key and distinct time, the largest non-NULL value as double; times without a value left out."""
    return (ticks.where(F.col(value).isNotNull()).groupBy(key, time_col)
            .agg(F.max(value).cast("double").alias("value")))


def persistence_pairs(series: DataFrame, key: str = "ticker", time_col: str = "time_created") -> DataFrame:
    """``key, time, predicted, actual`` where the prediction is the previous point's value."""
    w = Window.partitionBy(key).orderBy(time_col)
    return (series.select(key, time_col, F.lag("value").over(w).alias("predicted"), F.col("value").alias("actual"))
            .where(F.col("predicted").isNotNull()))


def regression_metrics(pairs: DataFrame) -> DataFrame:
    p, a = F.col("predicted"), F.col("actual")
    return pairs.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((p - a) * (p - a)).alias("mse"),
        F.avg(F.pow(F.log1p(p) - F.log1p(a), 2)).alias("msle"),
        F.avg(F.abs(p - a)).alias("mae"),
        (F.lit(1.0) - F.try_divide(F.sum((p - a) * (p - a)), F.var_pop(a) * F.count(F.lit(1)))).alias("r2"))


def f_score(precision: Column, recall: Column, zero_when_empty: bool = False) -> Column:
    s = precision + recall
    f = F.try_divide(F.lit(2.0) * precision * recall, s)
    return F.when(s == 0, F.lit(0.0) if zero_when_empty else F.lit(None).cast("double")).otherwise(f)


def direction_counts(pairs: DataFrame, key: str = "ticker", time_col: str = "time_created") -> DataFrame:
    w = Window.partitionBy(key).orderBy(time_col)
    d = pairs.select((F.col("actual") - F.lag("actual").over(w)).alias("da"),
                     (F.col("predicted") - F.lag("predicted").over(w)).alias("dp")).where(F.col("da").isNotNull())
    hit = F.col("da") * F.col("dp") > 0
    c = d.agg(F.count_if(hit).alias("hits"), F.count_if(~hit & (F.col("dp") < 0)).alias("misses"),
              F.count_if(~hit & ~(F.col("dp") < 0)).alias("false_alarms"))
    prec = F.try_divide(F.col("hits").cast("double"), (F.col("hits") + F.col("false_alarms")).cast("double"))
    rec = F.try_divide(F.col("hits").cast("double"), (F.col("hits") + F.col("misses")).cast("double"))
    return c.select("hits", "misses", "false_alarms", f_score(prec, rec).alias("f_score"))


def tolerance_scores(pairs: DataFrame, band: float = 0.05) -> DataFrame:
    q = pairs.where(F.col("actual") != 0).select("predicted", "actual",
                                                 (F.col("predicted") / F.col("actual")).alias("r"))
    lo, hi = 1 - band, 1 + band
    hit = (F.col("r") > lo) & (F.col("r") < hi)
    miss = F.col("r") < lo
    c = q.agg(F.count(F.lit(1)).alias("n"), F.count_if(hit).alias("hits"), F.count_if(miss).alias("misses"),
              F.count_if(~hit & ~miss).alias("false_alarms"), F.count_if(F.col("r") > hi).alias("_up"),
              F.corr("predicted", "actual").alias("pearson"))
    prec = F.try_divide(F.col("hits").cast("double"), (F.col("hits") + F.col("false_alarms")).cast("double"))
    rec = F.try_divide(F.col("hits").cast("double"), (F.col("hits") + F.col("misses")).cast("double"))
    return c.select("n", "hits", "misses", "false_alarms", f_score(prec, rec, zero_when_empty=True).alias("f_score"),
                    F.try_divide(F.col("_up").cast("double"), F.col("n").cast("double")).alias("share_up"),
                    F.try_divide(F.col("misses").cast("double"), F.col("n").cast("double")).alias("share_down"),
                    "pearson")


def windows(series: DataFrame, n: int = 60, offset: int = 0, min_points_factor: int = 3,
            key: str = "ticker", time_col: str = "time_created") -> DataFrame:
    """``key, time, inputs, target``: the previous n values as inputs for each later position."""
    w = Window.partitionBy(key).orderBy(time_col)
    s = series.select(key, time_col, "value", (F.row_number().over(w) - 1).alias("i"),
                      F.count(F.lit(1)).over(Window.partitionBy(key)).alias("_len"))
    s = s.where(F.col("_len") >= min_points_factor * n)
    s = s.select("*", F.collect_list("value").over(w.rowsBetween(-n, -1)).alias("inputs"),
                 F.lead("value", offset).over(w).alias("target") if offset else F.col("value").alias("target"),
                 F.lead(time_col, offset).over(w).alias("_t") if offset else F.col(time_col).alias("_t"))
    return (s.where((F.col("i") >= n) & F.col("target").isNotNull())
            .select(key, F.col("_t").alias(time_col), "inputs", "target"))


# ------------------------------------------------------------------------------------------
# per-series linear forecaster


#: Ridge strengths that are tried; the infinite one forecasts that nothing changes.
STRENGTHS = (0.01, 0.1, 1.0, 10.0, 100.0, np.inf)


class ChangeModel:
    """Learns from windows, given in time order and in parts of any size, to forecast the change from their last input.

    The change is learned from the inputs' distances to the last one. Each fifth of the ``windows`` training
    windows but the first is forecast from those before it. The ridge strength with the least error is taken
    among those that beat forecasting no change in every fifth; without one, no change is forecast.
    Only sums of products are kept, so memory depends on the inputs of a window and not on the number of windows.
    """

    def __init__(self, windows: int):
        self.edges = sorted({windows * i // 5 for i in range(1, 6)} - {0})
        self.seen, self.products, self.moments = 0, 0.0, 0.0
        self.trials: np.ndarray | None = None  # one column of weights for each strength, from the fifths before this one
        self.errors: list[np.ndarray] = []  # of each forecast fifth, by strength

    def _fit(self, strength: float) -> np.ndarray:
        if np.isinf(strength):
            return np.zeros(len(self.moments))
        return np.linalg.solve(self.products + strength * np.eye(len(self.moments)), self.moments)

    def learn(self, x: np.ndarray, y: np.ndarray) -> None:
        """Adds the next training windows, with inputs ``x`` and targets ``y``."""
        cuts = [edge - self.seen for edge in self.edges if self.seen < edge < self.seen + len(y)]
        for inputs, targets in zip(np.split(x, cuts), np.split(y, cuts)):
            steps, change = inputs - inputs[:, -1:], targets - inputs[:, -1]
            if self.seen in self.edges:
                self.trials = np.column_stack([self._fit(s) for s in STRENGTHS])
                self.errors.append(np.zeros(len(STRENGTHS)))
            if self.trials is not None:
                self.errors[-1] += np.abs(steps @ self.trials - change[:, None]).sum(axis=0)
            self.products = self.products + steps.T @ steps
            self.moments = self.moments + steps.T @ change
            self.seen += len(targets)

    def coefficients(self) -> np.ndarray:
        """Coefficients of the inputs and an intercept (0) that forecast the target."""
        errors = np.array(self.errors)
        good = [i for i in range(len(STRENGTHS)) if self.errors and (errors[:, i] < errors[:, -1]).all()]
        weights = self._fit(STRENGTHS[min(good, key=lambda i: errors[:, i].sum(), default=-1)])
        weights[-1] += 1 - weights.sum()
        return np.append(weights, 0.0)


def forecast_series(win: DataFrame, key: str = "ticker", time_col: str = "time_created",
                    train_share: float = 0.8) -> DataFrame:
    """Per key: min-max scale on training windows, fit a linear model on the
    window inputs (:class:`ChangeModel`), score the later windows, and predict the step after the last point.

    Each key's windows are read once, in time order and in Arrow batches, so a long series takes no more
    memory than a short one. Returns metrics plus the fitted model and scaler.
    """
    schema = (f"`{key}` string, windows bigint, test_mae double, direction_f double, next_value double, "
              "coefficients array<double>, scale_min double, scale_max double")
    names = [key, "windows", "test_mae", "direction_f", "next_value", "coefficients", "scale_min", "scale_max"]
    in_order = Window.partitionBy(key).orderBy(time_col)
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    placed = win.select(key, time_col, F.col("inputs").cast("array<double>").alias("inputs"),
                        F.col("target").cast("double").alias("target"),
                        F.row_number().over(in_order).alias("_place"), F.count(F.lit(1)).over(whole).alias("_windows"))
    placed = placed.withColumn("_train", F.greatest(F.lit(1), F.floor(F.col("_windows") * F.lit(train_share))))
    learned = F.col("_place") <= F.col("_train")
    placed = placed.select(
        "*", F.min(F.when(learned, F.least(F.array_min("inputs"), "target"))).over(whole).alias("_lo"),
        F.max(F.when(learned, F.greatest(F.array_max("inputs"), "target"))).over(whole).alias("_hi"))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = coef = before = None
        error, hits, misses, moves = 0.0, 0, 0, 0
        for batch in batches:
            name, n, n_train, lo, hi = (batch.column(c)[0].as_py() for c in (key, "_windows", "_train", "_lo", "_hi"))
            model, span = model or ChangeModel(n_train), hi - lo if hi > lo else 1.0
            y = batch.column("target").to_numpy()
            x = batch.column("inputs").flatten().to_numpy().reshape(len(y), -1)
            new = min(n_train - model.seen, len(y))  # of these windows, the first ones are for training
            if new:
                model.learn((x[:new] - lo) / span, (y[:new] - lo) / span)
            if coef is None and model.seen == n_train:
                coef = model.coefficients()
            if new < len(y):
                pairs = np.column_stack([((x[new:] - lo) / span @ coef[:-1] + coef[-1]) * span + lo, y[new:]])
                error += float(np.abs(pairs[:, 0] - pairs[:, 1]).sum())
                dp, da = np.diff(pairs if before is None else np.vstack([before, pairs]), axis=0).T
                hits, misses = hits + int(np.sum(da * dp > 0)), misses + int(np.sum(~(da * dp > 0) & (dp < 0)))
                moves, before = moves + len(da), pairs[-1:]
            last = np.append(x[-1][1:], y[-1])
        p = hits / (moves - misses) if moves > misses else None
        r = hits / (hits + misses) if hits + misses else None
        dirf = (2 * p * r / (p + r) if p + r else None) if p is not None and r is not None else None
        nxt = float(np.append((last - lo) / span, 1.0) @ coef * span + lo)
        row = [name, n, error / (n - n_train) if n > n_train else None, dirf, nxt, coef.tolist(), lo, hi]
        types = [pa.string(), pa.int64(), *[pa.float64()] * 3, pa.list_(pa.float64()), *[pa.float64()] * 2]
        yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names=names)

    ship_package(win.sparkSession)
    return placed.sortWithinPartitions(key, time_col).groupBy(key).applyInArrow(fit, schema)
