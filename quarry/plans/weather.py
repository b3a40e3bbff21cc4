"""Hourly weather-station reports: cleaning, resampling, seasonal models, anomalies.

Raw reports carry -9999 for missing values, re-sent hours (some with a
corrected temperature) and absent hours.  Everything starts from one valid
temperature per station and hour: the mean of that hour's valid readings, in
degrees C.  Temperatures of -500 tenths of a degree or below are invalid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators import timeseries as ts_ops
from quarry.operators.ml import principal_components
from quarry.operators.relational import unpivot_non_missing
from quarry.sources.tables import read_table

MISSING = -9999
INVALID_AT_OR_BELOW = -500
MEASURES = ["temp", "dew_temp", "pressure", "wind_angle", "wind_speed", "sky_code", "rain_hour", "rain_6hour"]
HOUR_KEYS = ["station_id", "year", "month", "day", "hour"]
EPOCH = "2010-01-01 00:00:00"        # origin of the hour index used by the seasonal fits
YEAR_HOURS, DAY_HOURS = 8766.0, 24.0  # periods of the yearly and daily cycles, in hours

# Column layout of the space-separated station files.
RECORD_SCHEMA = T.StructType([T.StructField("station_id", T.StringType()), T.StructField("city", T.StringType())]
                             + [T.StructField(c, T.IntegerType()) for c in ["year", "month", "day", "hour", *MEASURES]])


def _ts():
    return F.make_timestamp_ntz(F.col("year"), F.col("month"), F.col("day"), F.col("hour"), F.lit(0), F.lit(0))


def read_station_records(spark: SparkSession, path: str, sentinel_to_null: bool = True) -> DataFrame:
    """Space-separated station files with the explicit record layout; ``#`` lines are comments."""
    lines = spark.read.text(path).filter(~F.col("value").startswith("#") & (F.trim("value") != ""))
    parts = F.split(F.trim("value"), r"\s+")
    cols = []
    for i, f in enumerate(RECORD_SCHEMA.fields):
        raw = F.get(parts, i)
        c = raw if isinstance(f.dataType, T.StringType) else raw.try_cast(f.dataType)
        if sentinel_to_null and f.name in MEASURES:
            c = F.when(c != MISSING, c)
        cols.append(c.alias(f.name))
    return lines.select(*cols)


def hourly_from_reports(obs: DataFrame) -> DataFrame:
    """One valid temperature (degrees C) per station and hour: ``(station_id, city, ts, temp_c)``."""
    valid = F.when((F.col("temp") != MISSING) & (F.col("temp") > INVALID_AT_OR_BELOW), F.col("temp"))
    hourly = obs.groupBy(*HOUR_KEYS).agg(F.max("city").alias("city"), (F.avg(valid) / 10.0).alias("temp_c"))
    return hourly.filter(F.col("temp_c").isNotNull()).select("station_id", "city", _ts().alias("ts"), "temp_c")


def hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_from_reports(read_table(spark, data_dir, "weather_obs"))


_HOURLY_CTE = """
h AS (
  SELECT station_id, max(city) AS city, make_timestamp(year, month, day, hour, 0, 0.0) AS ts,
         avg(temp) FILTER (WHERE temp <> -9999 AND temp > -500) / 10.0 AS temp_c
  FROM weather_obs GROUP BY station_id, year, month, day, hour
  HAVING count(*) FILTER (WHERE temp <> -9999 AND temp > -500) > 0)
"""


def weather_clean_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """One valid temperature per station and hour."""
    return hourly(spark, data_dir)


WEATHER_CLEAN_HOURLY_SQL = "WITH " + _HOURLY_CTE + "SELECT station_id, city, ts, temp_c FROM h"


def write_clean_hourly(hourly_df: DataFrame, out_path: str) -> None:
    """Write the cleaned hours partitioned by station."""
    hourly_df.write.mode("overwrite").partitionBy("station_id").parquet(out_path)


def weather_long_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per report and present measure (sentinels dropped), repeats kept."""
    obs = read_table(spark, data_dir, "weather_obs").select("station_id", _ts().alias("ts"), *MEASURES)
    return unpivot_non_missing(obs, ["station_id", "ts"], MEASURES, missing=MISSING)


WEATHER_LONG_MEASURES_SQL = """
SELECT station_id, make_timestamp(year, month, day, hour, 0, 0.0) AS ts, measure, value
FROM (UNPIVOT weather_obs ON temp, dew_temp, pressure, wind_angle, wind_speed, sky_code, rain_hour, rain_6hour
      INTO NAME measure VALUE value)
WHERE value IS NOT NULL AND value <> -9999
"""


def month_hour_means(h: DataFrame) -> DataFrame:
    return h.groupBy("station_id", F.month("ts").alias("month"), F.hour("ts").alias("hour")).agg(
        F.avg("temp_c").alias("mean_temp"), F.count(F.lit(1)).alias("hours"))


def month_hour_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean temperature of each station for each month and hour of day."""
    return month_hour_means(hourly(spark, data_dir))


MONTH_HOUR_MODEL_SQL = "WITH " + _HOURLY_CTE + """
SELECT station_id, month(ts) AS month, hour(ts) AS hour, avg(temp_c) AS mean_temp, count(*) AS hours
FROM h GROUP BY 1, 2, 3
"""


def temperature_anomalies(spark: SparkSession, data_dir: str, threshold: float = 3.0) -> DataFrame:
    """Hours departing from the station's month-and-hour mean by more than ``threshold`` deviations."""
    h = hourly(spark, data_dir)
    means = month_hour_means(h).select("station_id", "month", "hour", "mean_temp")
    res = (h.withColumn("month", F.month("ts")).withColumn("hour", F.hour("ts"))
            .join(means, ["station_id", "month", "hour"])
            .select("station_id", "ts", (F.col("temp_c") - F.col("mean_temp")).alias("residual")))
    s = res.groupBy("station_id").agg(F.stddev_samp("residual").alias("__s"))
    z = res.join(s, "station_id").withColumn("z", F.try_divide("residual", "__s"))
    return z.filter(F.abs("z") > threshold).select("station_id", "ts", "residual", "z")


TEMPERATURE_ANOMALIES_SQL = "WITH " + _HOURLY_CTE + """,
m AS (SELECT station_id, month(ts) AS month, hour(ts) AS hour, avg(temp_c) AS mean_temp FROM h GROUP BY 1, 2, 3),
r AS (SELECT h.station_id, h.ts, h.temp_c - m.mean_temp AS residual FROM h
      JOIN m ON m.station_id = h.station_id AND m.month = month(h.ts) AND m.hour = hour(h.ts)),
s AS (SELECT station_id, stddev_samp(residual) AS s FROM r GROUP BY 1)
SELECT r.station_id, r.ts, r.residual, r.residual / s.s AS z FROM r JOIN s USING (station_id)
WHERE abs(r.residual / s.s) > 3
"""


def _hours_since_epoch():
    return (F.unix_seconds(F.col("ts").cast("timestamp")) - F.unix_seconds(F.lit(EPOCH).cast("timestamp"))) / 3600.0


def fourier_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares fit of yearly and daily sine and cosine terms per station."""
    h = hourly(spark, data_dir).withColumn("t", _hours_since_epoch())
    sy, cy, sd, cd = ts_ops.fourier_terms(F.col("t"), [YEAR_HOURS, DAY_HOURS])
    feats = h.select("station_id", "temp_c", F.lit(1.0).alias("one"), sy.alias("sy"), cy.alias("cy"),
                     sd.alias("sd"), cd.alias("cd"))
    fit = ts_ops.grouped_least_squares(feats, ["station_id"], ["one", "sy", "cy", "sd", "cd"], "temp_c",
                                       names=["intercept", "sin_year", "cos_year", "sin_day", "cos_day"], min_rows=5)
    return fit.select("station_id", "intercept", "sin_year", "cos_year", "sin_day", "cos_day", "rmse")


def daily_means(h: DataFrame) -> DataFrame:
    return h.groupBy("station_id", F.to_date("ts").alias("date")).agg(F.avg("temp_c").alias("daily_mean"))


def daily_rolling_temperature(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Daily mean temperature with its moving mean and deviation over the last ``days`` days."""
    d = daily_means(hourly(spark, data_dir))
    return ts_ops.rolling_calendar(d, ["station_id"], "date", "daily_mean", days)


DAILY_ROLLING_TEMPERATURE_SQL = "WITH " + _HOURLY_CTE + """,
d AS (SELECT station_id, CAST(ts AS DATE) AS date, avg(temp_c) AS daily_mean FROM h GROUP BY 1, 2),
w AS (SELECT *, count(*) OVER r AS n, avg(daily_mean) OVER r AS m, stddev_samp(daily_mean) OVER r AS s
      FROM d WINDOW r AS (PARTITION BY station_id ORDER BY date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW))
SELECT station_id, date, daily_mean, CASE WHEN n = 7 THEN m END AS roll_mean, CASE WHEN n = 7 THEN s END AS roll_std
FROM w
"""


def hourly_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hour from each station's first to last report, carrying the last temperature forward."""
    h = hourly(spark, data_dir).select("station_id", "ts", "temp_c")
    return ts_ops.resample_forward_fill(h, ["station_id"], "ts", "temp_c")


_GRID_CTE = """
b AS (SELECT station_id, min(ts) AS lo, max(ts) AS hi FROM h GROUP BY 1),
g AS (SELECT station_id, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS ts FROM b)
"""

HOURLY_RESAMPLE_SQL = "WITH " + _HOURLY_CTE + "," + _GRID_CTE + """
SELECT g.station_id, g.ts,
       last_value(h.temp_c IGNORE NULLS) OVER (PARTITION BY g.station_id ORDER BY g.ts
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS temp_c,
       h.temp_c IS NOT NULL AS observed
FROM g LEFT JOIN h USING (station_id, ts)
"""


def hourly_interpolate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hour from each station's first to last report, gaps filled on a straight line in time."""
    h = hourly(spark, data_dir).select("station_id", "ts", "temp_c")
    return ts_ops.interpolate_linear(h, ["station_id"], "ts", "temp_c")


HOURLY_INTERPOLATE_SQL = "WITH " + _HOURLY_CTE + "," + _GRID_CTE + """,
j AS (SELECT g.station_id, g.ts, h.temp_c,
             last_value(CASE WHEN h.temp_c IS NOT NULL THEN g.ts END IGNORE NULLS) OVER p AS t0,
             last_value(h.temp_c IGNORE NULLS) OVER p AS v0,
             first_value(CASE WHEN h.temp_c IS NOT NULL THEN g.ts END IGNORE NULLS) OVER n AS t1,
             first_value(h.temp_c IGNORE NULLS) OVER n AS v1
      FROM g LEFT JOIN h USING (station_id, ts)
      WINDOW p AS (PARTITION BY g.station_id ORDER BY g.ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
             n AS (PARTITION BY g.station_id ORDER BY g.ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
SELECT station_id, ts,
       CASE WHEN temp_c IS NOT NULL THEN temp_c
            ELSE v0 + (v1 - v0) * (epoch(ts) - epoch(t0)) / (epoch(t1) - epoch(t0)) END AS temp_c
FROM j
"""


def temperature_autocorrelation(spark: SparkSession, data_dir: str, max_lag: int = 48) -> DataFrame:
    """Autocorrelation of each station's hourly temperature at lags 1..max_lag hours."""
    h = hourly(spark, data_dir).select("station_id", "ts", "temp_c")
    return ts_ops.autocorrelation(h, ["station_id"], "ts", "temp_c", max_lag)


TEMPERATURE_AUTOCORRELATION_SQL = "WITH " + _HOURLY_CTE + """,
m AS (SELECT station_id, avg(temp_c) AS m FROM h GROUP BY 1),
c AS (SELECT h.station_id, h.ts, h.temp_c - m.m AS d FROM h JOIN m USING (station_id)),
g AS (SELECT station_id, sum(d * d) AS g0 FROM c GROUP BY 1),
l AS (SELECT CAST(range AS INTEGER) AS lag FROM range(1, 49))
SELECT a.station_id, l.lag, coalesce(sum(a.d * b.d), 0) / any_value(g.g0) AS acf
FROM c a CROSS JOIN l LEFT JOIN c b ON b.station_id = a.station_id AND b.ts = a.ts + l.lag * INTERVAL 1 HOUR
JOIN g ON g.station_id = a.station_id
GROUP BY a.station_id, l.lag
"""


def rolling_zscore_anomalies(spark: SparkSession, data_dir: str, n: int = 24, threshold: float = 3.0) -> DataFrame:
    """Hours far from the mean of the station's previous ``n`` reported hours."""
    h = hourly(spark, data_dir).select("station_id", "ts", "temp_c")
    z = ts_ops.rolling_previous_zscore(h, ["station_id"], "ts", "temp_c", n)
    return z.filter(F.abs("z") > threshold).select("station_id", "ts", "z")


ROLLING_ZSCORE_ANOMALIES_SQL = "WITH " + _HOURLY_CTE + """,
w AS (SELECT station_id, ts, temp_c, count(temp_c) OVER p AS n, avg(temp_c) OVER p AS m, stddev_samp(temp_c) OVER p AS s
      FROM h WINDOW p AS (PARTITION BY station_id ORDER BY ts ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING))
SELECT station_id, ts, (temp_c - m) / s AS z FROM w WHERE n = 24 AND s > 0 AND abs((temp_c - m) / s) > 3
"""


def ewm_temperature(spark: SparkSession, data_dir: str, halflife: float = 24.0) -> DataFrame:
    """Exponentially weighted mean of each station's hourly temperature (24-hour half-life)."""
    h = hourly(spark, data_dir).select("station_id", "ts", "temp_c")
    return ts_ops.ewm_mean(h, ["station_id"], "ts", "temp_c", halflife)


def station_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of daily mean temperatures for every pair of stations.

    The result has one row per station pair, so the pairing per date is the
    output's own size; daily means are computed first so each station
    contributes one value per date, and the sums per pair combine map-side.
    """
    d = daily_means(hourly(spark, data_dir))
    a = d.select(F.col("station_id").alias("station_a"), "date", F.col("daily_mean").alias("x"))
    b = d.select(F.col("station_id").alias("station_b"), "date", F.col("daily_mean").alias("y"))
    pairs = a.join(b, "date").filter(F.col("station_a") < F.col("station_b"))
    out = pairs.groupBy("station_a", "station_b").agg(F.count(F.lit(1)).alias("days"),
                                                      F.corr("x", "y").alias("corr"))
    return out.withColumn("corr", F.when((F.col("days") >= 2) & ~F.isnan("corr"), F.col("corr")))


STATION_CORRELATION_SQL = "WITH " + _HOURLY_CTE + """,
d AS (SELECT station_id, CAST(ts AS DATE) AS date, avg(temp_c) AS m FROM h GROUP BY 1, 2)
SELECT a.station_id AS station_a, b.station_id AS station_b, count(*) AS days,
       CASE WHEN count(*) >= 2 AND NOT isnan(corr(a.m, b.m)) THEN corr(a.m, b.m) END AS corr
FROM d a JOIN d b ON a.date = b.date AND a.station_id < b.station_id
GROUP BY 1, 2
"""


def temperature_periodogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Power spectrum of each station's de-meaned hourly temperature.

    Absent hours are filled by linear interpolation first, so the series is
    regular; frequency is in cycles per hour and period in hours.
    """
    grid = hourly_interpolate(spark, data_dir).withColumn("__i", F.unix_seconds(F.col("ts").cast("timestamp")))
    return ts_ops.periodogram(grid, ["station_id"], "temp_c", "__i", ("frequency", "period_hours", "power"))


def temperature_changepoints(spark: SparkSession, data_dir: str, expected_run_days: float = 100.0) -> DataFrame:
    """Online changepoint run-length posterior over each station's daily mean temperatures.

    Beforehand a run's mean is taken to be near 10 degrees, give or take some 15, and its days within some 5 of it.
    """
    d = daily_means(hourly(spark, data_dir))
    return ts_ops.online_changepoints(d, ["station_id"], "date", "daily_mean", hazard=1.0 / expected_run_days,
                                       mean=10.0, weight=0.1, shape=2.0, scale=25.0)


def temperature_arima(spark: SparkSession, data_dir: str, p: int = 2, q: int = 1, long_ar: int = 7) -> DataFrame:
    """ARIMA(p, 1, q) per station on daily means, fitted by two-step regression.

    Daily means are differenced once.  A long autoregression gives residuals
    that stand in for the unobserved shocks; the differenced series is then
    regressed on its own ``p`` lags and ``q`` lagged residuals (Hannan and
    Rissanen).  Lags are by calendar day; days without a previous day drop out.
    """
    d = daily_means(hourly(spark, data_dir))
    w = Window.partitionBy("station_id").orderBy("date")
    prev_day = F.lag("date").over(w)
    diff = (d.withColumn("__prev", F.lag("daily_mean").over(w))
             .withColumn("dy", F.when(F.datediff("date", prev_day) == 1, F.col("daily_mean") - F.col("__prev")))
             .select("station_id", "date", "dy").filter(F.col("dy").isNotNull()))
    lagged = diff
    for k in range(1, long_ar + 1):
        lagged = lagged.withColumn(f"l{k}", F.when(F.datediff("date", F.lag("date", k).over(w)) == k,
                                                   F.lag("dy", k).over(w)))
    lagged = lagged.withColumn("one", F.lit(1.0))
    long_feats = ["one", *[f"l{k}" for k in range(1, long_ar + 1)]]
    step1 = ts_ops.grouped_least_squares(lagged, ["station_id"], long_feats, "dy", min_rows=long_ar + 2)
    pred = sum(F.col(f"c_{f}") * F.col(f) for f in long_feats)
    coefs = step1.select("station_id", *[F.col(f).alias(f"c_{f}") for f in long_feats])
    resid = (lagged.join(coefs, "station_id")
             .withColumn("e", F.col("dy") - pred).select("station_id", "date", "dy", "e"))
    feats = resid
    for k in range(1, p + 1):
        feats = feats.withColumn(f"ar{k}", F.when(F.datediff("date", F.lag("date", k).over(w)) == k,
                                                  F.lag("dy", k).over(w)))
    for k in range(1, q + 1):
        feats = feats.withColumn(f"ma{k}", F.when(F.datediff("date", F.lag("date", k).over(w)) == k,
                                                  F.lag("e", k).over(w)))
    feats = feats.withColumn("one", F.lit(1.0))
    names = ["one", *[f"ar{k}" for k in range(1, p + 1)], *[f"ma{k}" for k in range(1, q + 1)]]
    fit = ts_ops.grouped_least_squares(feats, ["station_id"], names, "dy",
                                       names=["constant", *names[1:]], min_rows=len(names) + 2)
    return fit


REPORT_FEATURES = ["temp", "dew_temp", "pressure", "wind_speed"]


def hourly_reports(obs: DataFrame, features=REPORT_FEATURES) -> DataFrame:
    """One row per station and hour with the mean of each measure's valid readings (sentinels dropped)."""
    def valid(c):
        ok = F.col(c) != MISSING
        if c == "temp":
            ok = ok & (F.col(c) > INVALID_AT_OR_BELOW)
        return F.when(ok, F.col(c))
    return obs.groupBy(*HOUR_KEYS).agg(*[F.avg(valid(c)).alias(c) for c in features]).select(
        "station_id", _ts().alias("ts"), *features)


def weather_isolation_forest(spark: SparkSession, data_dir: str, trees: int = 100, max_samples: int = 256) -> DataFrame:
    """Isolation-forest outlier score of each station-hour's temperature, dew point, pressure and wind.

    Hours missing any of the measures are left out.  Scores near 1 mark
    unusual hours; about 0.5 or below are ordinary.
    """
    from quarry.operators.ml import isolation_forest
    rep = hourly_reports(read_table(spark, data_dir, "weather_obs")).dropna()
    return isolation_forest(rep, ["station_id", "ts"], REPORT_FEATURES, trees=trees, max_samples=max_samples)


FORECAST_SPLIT = "2013-01-01"
HORIZON_HOURS = 24


def forecast_features(h: DataFrame, horizon: int = HORIZON_HOURS) -> DataFrame:
    """Features known ``horizon`` hours before each hour: lags, a trailing daily mean and seasonal terms.

    Lags are exact time offsets, read from one ordering of each station's hours.
    Where that hour is absent, ``known`` stands in: the latest temperature that
    was known ``horizon`` hours before.
    """
    in_time = Window.partitionBy("station_id").orderBy(F.unix_seconds(F.col("ts").cast("timestamp")))
    at = lambda hours: F.first("temp_c").over(in_time.rangeBetween(-hours * 3600, -hours * 3600))
    day = in_time.rangeBetween(-(horizon + 23) * 3600, -horizon * 3600)
    earlier = in_time.rangeBetween(Window.unboundedPreceding, -horizon * 3600)
    past = {"lag_h": at(horizon), "lag_h1": at(horizon + 1), "lag_2d": at(horizon + 24), "lag_week": at(168),
            "roll_day": F.avg("temp_c").over(day), "known": F.last("temp_c").over(earlier)}
    placed = F.col("station_id").isNotNull() & F.col("ts").isNotNull()  # other hours have no past
    feats = h.select("station_id", "ts", "temp_c", *[F.when(placed, value).alias(name) for name, value in past.items()])
    feats = feats.withColumns({c: F.coalesce(c, "known") for c in past if c != "known"})
    t = _hours_since_epoch()
    sy, cy, sd, cd = ts_ops.fourier_terms(t, [YEAR_HOURS, DAY_HOURS])
    return feats.select("*", F.lit(1.0).alias("one"), sy.alias("sin_year"), cy.alias("cos_year"),
                        sd.alias("sin_day"), cd.alias("cos_day"))


FORECAST_TERMS = ["one", "lag_h", "lag_h1", "lag_2d", "lag_week", "roll_day", "sin_year", "cos_year", "sin_day", "cos_day"]


def temperature_lag_forecast(spark: SparkSession, data_dir: str, split: str = FORECAST_SPLIT) -> DataFrame:
    """24-hour-ahead temperature forecast per station from lags, a trailing mean and seasonal terms.

    One least-squares model per station is fitted on hours before ``split``
    and applied to all present hours from ``split`` on.  A station that no model
    could be fitted for keeps its latest known temperature, or without one gets
    the mean of that month and hour over all stations.
    """
    feats = forecast_features(hourly(spark, data_dir))
    cut = F.lit(split).cast("timestamp_ntz")
    past = feats.filter(F.col("ts") < cut)
    coefs = ts_ops.grouped_least_squares(past, ["station_id"], FORECAST_TERMS,
                                         "temp_c", names=[f"b_{c}" for c in FORECAST_TERMS], ridge=1e-6,
                                         min_rows=len(FORECAST_TERMS) + 1)
    season = [F.month("ts").alias("month"), F.hour("ts").alias("hour")]
    seasonal = past.groupBy(*season).agg(F.avg("temp_c").alias("seasonal"))
    test = feats.filter(F.col("ts") >= cut).select("*", *season)
    pred = sum(F.col(f"b_{c}") * F.col(c) for c in FORECAST_TERMS)
    return test.join(coefs, "station_id", "left").join(seasonal, ["month", "hour"], "left").select(
        "station_id", "ts", F.coalesce(pred, "known", "seasonal").alias("predicted"))


def station_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of absent hours inside each station's record: where each gap starts and how many hours it lasts."""
    h = hourly(spark, data_dir).select("station_id", "ts")
    w = Window.partitionBy("station_id").orderBy("ts")
    nxt = h.withColumn("__next", F.lead("ts").over(w))
    hours = (F.unix_seconds(F.col("__next").cast("timestamp")) - F.unix_seconds(F.col("ts").cast("timestamp"))) / 3600
    gaps = nxt.filter(F.col("__next").isNotNull() & (hours > 1))
    return gaps.select("station_id", (F.col("ts") + F.expr("INTERVAL 1 HOUR")).alias("gap_start"),
                       (hours - 1).cast("bigint").alias("gap_hours"))


STATION_GAP_REPORT_SQL = "WITH " + _HOURLY_CTE + """,
n AS (SELECT station_id, ts, lead(ts) OVER (PARTITION BY station_id ORDER BY ts) AS nx FROM h)
SELECT station_id, ts + INTERVAL 1 HOUR AS gap_start, CAST((epoch(nx) - epoch(ts)) / 3600 - 1 AS BIGINT) AS gap_hours
FROM n WHERE nx IS NOT NULL AND epoch(nx) - epoch(ts) > 3600
"""


def weather_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which measures of the station reports vary together: principal components of the standardised measures."""
    measures = ["temp", "dew_temp", "pressure", "wind_speed"]
    obs = read_table(spark, data_dir, "weather_obs").filter(F.col("temp") > -500)
    for measure in measures[1:]:
        obs = obs.filter(F.col(measure) != -9999)
    return principal_components(obs, measures)
