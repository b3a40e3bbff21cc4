"""Operators on many time series at once: long tables ``(keys..., ts, value)``.

Each operator handles every series in one job.  Gap filling and resampling
generate the missing points from each present point and its successor (one
``lead`` per series, then an ``explode``), so no series is ever collected
into one list.  Least-squares fits reduce to per-series sums of ``XᵀX`` and
``Xᵀy`` (combined map-side, so a long series costs no more shuffle than a
short one); only the small per-series systems are solved in Python.
Recurrences that are inherently sequential (exponential weighting, online
changepoints) run per series in ``applyInPandas``; a series must then fit in
one task, which holds for sensor series bounded by their time span.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _step(seconds: int) -> Column:
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(seconds))


def _with_next(df: DataFrame, keys: Sequence[str], ts: str, value: str) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(ts)
    return (df.select(*keys, ts, value)
              .withColumn("__next_ts", F.lead(ts).over(w))
              .withColumn("__next_v", F.lead(value).over(w)))


def resample_forward_fill(df: DataFrame, keys: Sequence[str], ts: str, value: str, step_seconds: int = 3600,
                          observed_col: str = "observed") -> DataFrame:
    """Regular grid from each series' first to last point, carrying the last value forward."""
    nxt = _with_next(df, keys, ts, value)
    last = F.coalesce(F.col("__next_ts") - _step(step_seconds), F.col(ts))
    grid = nxt.select(*keys, F.col(ts).alias("__t0"), value,
                      F.explode(F.sequence(F.col(ts), last, _step(step_seconds))).alias(ts))
    return grid.select(*keys, ts, value, (F.col(ts) == F.col("__t0")).alias(observed_col))


def interpolate_linear(df: DataFrame, keys: Sequence[str], ts: str, value: str,
                       step_seconds: int = 3600) -> DataFrame:
    """Regular grid with absent points on the straight line between their present neighbours."""
    nxt = _with_next(df, keys, ts, value)
    last = F.coalesce(F.col("__next_ts") - _step(step_seconds), F.col(ts))
    grid = nxt.select(*keys, F.col(ts).alias("__t0"), F.col(value).alias("__v0"), "__next_ts", "__next_v",
                      F.explode(F.sequence(F.col(ts), last, _step(step_seconds))).alias(ts))
    frac = (F.unix_micros(F.col(ts).cast("timestamp")) - F.unix_micros(F.col("__t0").cast("timestamp"))) / (
        F.unix_micros(F.col("__next_ts").cast("timestamp")) - F.unix_micros(F.col("__t0").cast("timestamp")))
    val = F.when(F.col(ts) == F.col("__t0"), F.col("__v0")).otherwise(
        F.col("__v0") + (F.col("__next_v") - F.col("__v0")) * frac)
    return grid.select(*keys, ts, val.alias(value))


def autocorrelation(df: DataFrame, keys: Sequence[str], ts: str, value: str, max_lag: int,
                    step_seconds: int = 3600) -> DataFrame:
    """``γk / γ0`` around each series' mean for lags 1..max_lag measured in time steps.

    Pairs exist only where both points are present; a lag without pairs has the
    sum 0, and a constant series has no autocorrelation.  Each point is paired
    with its ``max_lag`` successors by an equi-join on the shifted time, a
    fixed fan-out per point.
    """
    stats = df.groupBy(*keys).agg(F.avg(value).alias("__m"))
    centred = df.join(stats, list(keys)).select(*keys, ts, (F.col(value) - F.col("__m")).alias("__d"))
    g0 = centred.groupBy(*keys).agg(F.sum(F.col("__d") * F.col("__d")).alias("__g0"))
    lags = F.explode(F.sequence(F.lit(1), F.lit(max_lag))).alias("lag")
    shifted = centred.select(*keys, lags, "__d", F.col(ts).alias("__t")).select(
        *keys, "lag", F.col("__d").alias("__d1"),
        (F.col("__t") + F.col("lag") * _step(step_seconds)).alias(ts))
    pairs = shifted.join(centred.withColumnRenamed("__d", "__d2"), [*keys, ts])
    sums = pairs.groupBy(*keys, "lag").agg(F.sum(F.col("__d1") * F.col("__d2")).alias("__s"))
    return g0.select("*", lags).join(sums, [*keys, "lag"], "left").select(
        *keys, F.col("lag").cast("int"), F.try_divide(F.coalesce("__s", F.lit(0.0)), "__g0").alias("acf"))


def rolling_calendar(df: DataFrame, keys: Sequence[str], date: str, value: str, days: int,
                     mean_col: str = "roll_mean", std_col: str = "roll_std") -> DataFrame:
    """Mean and sample deviation over the ``days`` calendar days ending at each date.

    Both are null unless every one of those days is present.
    """
    day = F.unix_date(F.col(date))
    w = Window.partitionBy(*keys).orderBy(day).rangeBetween(-(days - 1), 0)
    full = F.count(value).over(w) == days
    return df.select(*keys, date, value,
                     F.when(full, F.avg(value).over(w)).alias(mean_col),
                     F.when(full, F.stddev_samp(value).over(w)).alias(std_col))


def rolling_previous_zscore(df: DataFrame, keys: Sequence[str], ts: str, value: str, n: int,
                            z_col: str = "z") -> DataFrame:
    """Score of each point against the mean and sample deviation of its ``n`` previous points.

    Points with fewer than ``n`` predecessors, or a zero deviation, get a null score.
    """
    w = Window.partitionBy(*keys).orderBy(ts).rowsBetween(-n, -1)
    cnt = F.count(value).over(w)
    mean = F.avg(value).over(w)
    dev = F.stddev_samp(value).over(w)
    z = F.when((cnt == n) & (dev > 0), (F.col(value) - mean) / dev)
    return df.select(*keys, ts, value, z.alias(z_col))


def ewm_mean(df: DataFrame, keys: Sequence[str], ts: str, value: str, halflife: float,
             out_col: str = "ewm") -> DataFrame:
    """Exponentially weighted mean with adjusted weights, per series, in time order.

    ``ewm_i = Σ (1-a)^(i-j) x_j / Σ (1-a)^(i-j)`` with ``a = 1 - 0.5^(1/halflife)``.
    """
    decay = 0.5 ** (1.0 / halflife)
    key_fields = [f for f in df.schema.fields if f.name in keys]
    schema = T.StructType([*key_fields, df.schema[ts], T.StructField(out_col, T.DoubleType())])

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(ts)
        x = pdf[value].to_numpy(dtype="float64")
        num = np.empty_like(x)
        den = np.empty_like(x)
        s = w = 0.0
        for i, v in enumerate(x):
            s = s * decay + v
            w = w * decay + 1.0
            num[i], den[i] = s, w
        out = pdf[[*keys, ts]].copy()
        out[out_col] = num / den
        return out

    return df.select(*keys, ts, value).groupBy(*keys).applyInPandas(run, schema)


def grouped_least_squares(df: DataFrame, keys: Sequence[str], features: Sequence[str], label: str,
                          names: Sequence[str] | None = None, ridge: float = 0.0,
                          min_rows: int | None = None) -> DataFrame:
    """One ordinary (or ridge) least-squares fit per group, from aggregated sums.

    The only shuffle carries per-group sums of ``XᵀX``, ``Xᵀy`` and ``yᵀy``;
    each group's small system is solved in ``applyInPandas``.  Returns one row
    per group with the coefficients, ``rows`` and ``rmse`` of the fit.
    """
    names = list(names or features)
    p = len(features)
    min_rows = p if min_rows is None else min_rows
    xs = [F.col(f).cast("double") for f in features]
    y = F.col(label).cast("double")
    aggs = [F.count(F.lit(1)).alias("__n"), F.sum(y * y).alias("__yy")]
    for i in range(p):
        aggs.append(F.sum(xs[i] * y).alias(f"__xy{i}"))
        for j in range(i, p):
            aggs.append(F.sum(xs[i] * xs[j]).alias(f"__xx{i}_{j}"))
    clean = df.filter(F.col(label).isNotNull())
    for f in features:
        clean = clean.filter(F.col(f).isNotNull())
    sums = clean.groupBy(*keys).agg(*aggs).filter(F.col("__n") >= min_rows)
    key_fields = [f for f in df.schema.fields if f.name in keys]
    schema = T.StructType([*key_fields, *[T.StructField(n, T.DoubleType()) for n in names],
                           T.StructField("rows", T.LongType()), T.StructField("rmse", T.DoubleType())])

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, r in pdf.iterrows():
            xtx = np.zeros((p, p))
            xty = np.zeros(p)
            for i in range(p):
                xty[i] = r[f"__xy{i}"]
                for j in range(i, p):
                    xtx[i, j] = xtx[j, i] = r[f"__xx{i}_{j}"]
            a = xtx + ridge * np.eye(p)
            beta = np.linalg.lstsq(a, xty, rcond=None)[0]
            sse = float(r["__yy"] - 2 * beta @ xty + beta @ xtx @ beta)
            n = int(r["__n"])
            out.append([*[r[k] for k in keys], *beta.tolist(), n, float(np.sqrt(max(sse, 0.0) / n))])
        return pd.DataFrame(out, columns=[*keys, *names, "rows", "rmse"])

    return sums.groupBy(*keys).applyInPandas(solve, schema)


def fourier_terms(t: Column, periods: Sequence[float]) -> list[Column]:
    """Sine and cosine of ``2πt / T`` for each period ``T``."""
    cols = []
    for period in periods:
        angle = F.lit(2 * np.pi) * t / F.lit(float(period))
        cols += [F.sin(angle), F.cos(angle)]
    return cols


def periodogram(df: DataFrame, keys: Sequence[str], value: str, order: str,
                out_cols=("frequency", "period", "power")) -> DataFrame:
    """Power spectrum of each de-meaned, regularly spaced series (FFT per series).

    ``order`` is the position of each point on the regular grid; frequencies
    are in cycles per step.
    """
    key_fields = [f for f in df.schema.fields if f.name in keys]
    f_col, p_col, w_col = out_cols
    schema = T.StructType([*key_fields, T.StructField(f_col, T.DoubleType()), T.StructField(p_col, T.DoubleType()),
                           T.StructField(w_col, T.DoubleType())])

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        x = pdf.sort_values(order)[value].to_numpy(dtype="float64")
        n = len(x)
        if n < 2:
            return pd.DataFrame(columns=[*keys, f_col, p_col, w_col])
        x = x - x.mean()
        spec = np.abs(np.fft.rfft(x)) ** 2 / n
        freq = np.fft.rfftfreq(n)
        out = pd.DataFrame({f_col: freq[1:], p_col: 1.0 / freq[1:], w_col: spec[1:]})
        for k in keys:
            out.insert(0, k, pdf[k].iloc[0])
        return out[[*keys, f_col, p_col, w_col]]

    return df.select(*keys, order, value).groupBy(*keys).applyInPandas(run, schema)


def online_changepoints(df: DataFrame, keys: Sequence[str], order: str, value: str, hazard: float = 1 / 100,
                        mean: float = 0.0, weight: float = 0.01, shape: float = 1.0, scale: float = 1.0,
                        recent: int = 5, negligible: float = 1e-12) -> DataFrame:
    """Bayesian online changepoint detection (Adams and MacKay, 2007) per series.

    Observations between changes are normal with unknown mean and variance; what
    is believed of them beforehand is a normal-gamma distribution (``mean`` worth
    ``weight`` observations, ``shape``, ``scale``).  Returns for every point the most
    probable run length, its probability, and the probability that a change
    happened within the last ``recent`` points.  Runs of a probability below
    ``negligible`` are given up; no length is too long to be reported.
    """
    key_fields = [f for f in df.schema.fields if f.name in keys]
    schema = T.StructType([*key_fields, df.schema[order], T.StructField("run_length", T.LongType()),
                           T.StructField("run_probability", T.DoubleType()),
                           T.StructField("change_probability", T.DoubleType())])

    def follow(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order)
        shapes = shape + np.arange(len(pdf) + 1) / 2
        factor = np.array([math.lgamma(s + 0.5) - math.lgamma(s) for s in shapes])
        length, centre, spread, chance = np.zeros(1, int), np.array([mean]), np.array([scale]), np.zeros(1)
        rows = []
        for i, x in enumerate(pdf[value].to_numpy(dtype="float64"), 1):
            seen = weight + length
            width = 2 * spread * (seen + 1) / seen
            fit = factor[length] - 0.5 * np.log(np.pi * width) - (shapes[length] + 0.5) * np.log1p((x - centre) ** 2 / width)
            joint = chance + fit
            grown = np.append(np.logaddexp.reduce(joint) + np.log(hazard), joint + np.log1p(-hazard))
            grown -= np.logaddexp.reduce(grown)
            spread = np.append(scale, spread + seen * (x - centre) ** 2 / (2 * (seen + 1)))
            centre = np.append(mean, (seen * centre + x) / (seen + 1))
            length = np.append(0, length + 1)
            kept = grown > np.log(negligible)
            length, centre, spread, chance = length[kept], centre[kept], spread[kept], grown[kept]
            best = chance.argmax()
            # The run that is as long as the series began with it, not with a change.
            rows.append((length[best], np.exp(chance[best]), np.exp(chance[(length <= recent) & (length < i)]).sum()))
        out = pdf[[*keys, order]].copy()
        out[["run_length", "run_probability", "change_probability"]] = np.array(rows, float).reshape(-1, 3)
        return out.astype({"run_length": "int64"})

    return df.select(*keys, order, value).groupBy(*keys).applyInPandas(follow, schema)


COUNT_ANOMALIES = "date date, posts long, expected double, residual double, z double, recent_z double, unusual boolean"


def daily_count_anomalies(days: pd.DataFrame) -> pd.DataFrame:
    """Compare daily ``posts`` with a fitted trend and seasons, and with the weighted level of the days before.

    The fit has a quadratic trend, a level per weekday and four yearly waves.  Weights
    of earlier days halve every 50 days.  Scores are null where nothing varies.
    """
    days = days.sort_values("date", ignore_index=True)
    d = np.arange(len(days))
    trend = d / max(len(days) - 1, 1)
    weekday = pd.to_datetime(days["date"]).dt.dayofweek.to_numpy()[:, None] == np.arange(7)
    turns = 2 * np.pi * d[:, None] * np.array([1, 2, 8, 12]) / 365
    terms = np.column_stack([np.ones(len(days)), trend, trend ** 2, weekday, np.sin(turns), np.cos(turns)])
    days["expected"] = terms @ np.linalg.lstsq(terms, days["posts"].to_numpy(float), rcond=None)[0]
    residual = days["posts"] - days["expected"]
    days["residual"] = residual = residual.where(residual.abs() >= 1e-6, 0.0)
    earlier = residual.ewm(halflife=50)
    varied = lambda deviation: deviation if deviation > 1e-9 else np.nan
    days["z"] = residual / varied(residual.std())
    days["recent_z"] = (residual - earlier.mean().shift()) / earlier.std().shift().map(varied)
    days["unusual"] = (days["z"] > 2) | (days["z"] < -3.5)
    return days
