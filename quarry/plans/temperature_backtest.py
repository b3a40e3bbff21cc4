"""How well 24-hour temperature forecasts hold up, month after month."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans.weather import _HOURLY_CTE, hourly

AHEAD = 24               # hours between what is known and the hour forecast
LAGS = range(24, 49)     # hours back whose temperatures the regression may use
PULL = 1.0               # draws the regression towards yesterday's value while there are few rows
ERRORS = "station_id string, month date, model string, test_hours bigint, rmse double, mae double"


def _station_errors(hours: pd.DataFrame) -> pd.DataFrame:
    """Errors of each model in each month of one station; sums over earlier months are all that is learnt."""
    hours = hours.sort_values("hour", ignore_index=True)
    at, value = hours.hour.to_numpy(), hours.temp_c.to_numpy()

    def earlier(back: int, rows: np.ndarray) -> np.ndarray:
        place = np.minimum(np.searchsorted(at, at[rows] - back), len(at) - 1)
        return np.where(at[place] == at[rows] - back, value[place], np.nan)

    squares, products = PULL * np.eye(len(LAGS) + 1), np.zeros(len(LAGS) + 1)
    sums, counts, out = np.zeros(24), np.zeros(24), []
    months = hours.month.to_numpy()
    edges = np.append(np.flatnonzero(np.append(True, months[1:] != months[:-1])), len(at))
    for first, end in zip(edges[:-1], edges[1:]):
        rows = np.arange(first, end)
        clock = at[rows] % 24
        yesterday = earlier(AHEAD, rows)
        known = ~np.isnan(yesterday)
        past = np.column_stack([earlier(back, rows) for back in LAGS])[known]
        past = np.where(np.isnan(past), yesterday[known, None], past)
        terms = np.column_stack([np.ones(len(past)), past])
        tested = counts[clock[known]] > 0
        if tested.any():
            true, before = value[rows][known][tested], yesterday[known][tested]
            hour_mean = sums[clock[known][tested]] / counts[clock[known][tested]]
            fitted = before + terms[tested] @ np.linalg.solve(squares, products)
            for model, forecast in (("yesterday", before), ("hour_mean", hour_mean), ("regression", fitted)):
                error = forecast - true
                out.append((hours.station_id[0], months[first], model, len(error), np.sqrt(np.mean(error ** 2)), np.abs(error).mean()))
        squares += terms.T @ terms
        products += terms.T @ (value[rows][known] - yesterday[known])
        sums += np.bincount(clock, value[rows], 24)
        counts += np.bincount(clock, minlength=24)
    return pd.DataFrame(out, columns=["station_id", "month", "model", "test_hours", "rmse", "mae"])


def backtest(hours: DataFrame) -> DataFrame:
    """Monthly errors of three forecasts on one ``temp_c`` per ``station_id`` and ``ts``.

    'yesterday' repeats the value of 24 hours before, 'hour_mean' gives the mean of that
    hour of day, 'regression' weighs the hours known a day before.  A month is forecast
    from earlier months only, at hours whose hour of day these contain and whose
    value 24 hours before is present.  One task holds one station, an hour a row.
    """
    return hours.select("station_id", F.floor(F.unix_seconds(F.col("ts").cast("timestamp")) / 3600).alias("hour"),
                        F.trunc("ts", "month").alias("month"), "temp_c").groupBy("station_id").applyInPandas(_station_errors, ERRORS)


def temperature_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of three 24-hour temperature forecasts per station and month."""
    return backtest(hourly(spark, data_dir))


# The regression depends on training and is left out.
PLAIN_FORECAST_ERRORS_SQL = "WITH " + _HOURLY_CTE + """,
s AS (SELECT station_id, date_trunc('month', ts) AS month, hour(ts) AS hour, sum(temp_c) AS s, count(*) AS n FROM h GROUP BY 1, 2, 3),
m AS (SELECT station_id, month, hour, sum(s) OVER w / sum(n) OVER w AS hour_mean FROM s
      WINDOW w AS (PARTITION BY station_id, hour ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
t AS (SELECT h.station_id, m.month, h.temp_c, y.temp_c AS yesterday, hour_mean
      FROM h JOIN h y ON y.station_id = h.station_id AND y.ts = h.ts - INTERVAL 24 HOUR
      JOIN m ON m.station_id = h.station_id AND m.month = date_trunc('month', h.ts) AND m.hour = hour(h.ts)
      WHERE hour_mean IS NOT NULL),
e AS (UNPIVOT t ON yesterday, hour_mean INTO NAME model VALUE forecast)
SELECT station_id, CAST(month AS DATE) AS month, model, count(*) AS test_hours, sqrt(avg((forecast - temp_c) ^ 2)) AS rmse,
       avg(abs(forecast - temp_c)) AS mae
FROM e GROUP BY 1, 2, 3
"""
