import numpy as np
import pandas as pd
import pytest

from quarry.plans import weather as q
from tests.oracle import assert_matches_sql, duck

CASES = [
    (q.weather_clean_hourly, q.WEATHER_CLEAN_HOURLY_SQL),
    (q.weather_long_measures, q.WEATHER_LONG_MEASURES_SQL),
    (q.month_hour_model, q.MONTH_HOUR_MODEL_SQL),
    (q.temperature_anomalies, q.TEMPERATURE_ANOMALIES_SQL),
    (q.daily_rolling_temperature, q.DAILY_ROLLING_TEMPERATURE_SQL),
    (q.hourly_resample, q.HOURLY_RESAMPLE_SQL),
    (q.hourly_interpolate, q.HOURLY_INTERPOLATE_SQL),
    (q.temperature_autocorrelation, q.TEMPERATURE_AUTOCORRELATION_SQL),
    (q.rolling_zscore_anomalies, q.ROLLING_ZSCORE_ANOMALIES_SQL),
    (q.station_correlation, q.STATION_CORRELATION_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql(spark, request, fn, sql, which):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(fn(spark, data_dir), sql, data_dir)


def test_station_pairs_on_larger_tables(spark, data_root):
    # sf0.1 has several stations, so pairs exist.
    d = data_root + "/sf0.1"
    got = assert_matches_sql(q.station_correlation(spark, d), q.STATION_CORRELATION_SQL, d)
    assert len(got) > 0


def _hourly_pandas(data_dir):
    return duck(data_dir).execute("WITH " + q._HOURLY_CTE + " SELECT station_id, ts, temp_c FROM h").df()


def test_ewm_matches_pandas(spark, sf):
    got = q.ewm_temperature(spark, sf).toPandas().sort_values(["station_id", "ts"]).reset_index(drop=True)
    h = _hourly_pandas(sf).sort_values(["station_id", "ts"]).reset_index(drop=True)
    want = h.groupby("station_id")["temp_c"].transform(lambda s: s.ewm(halflife=24, adjust=True).mean())
    assert np.allclose(got["ewm"].values, want.values, rtol=1e-9)


def test_fourier_matches_numpy(spark, sf):
    got = q.fourier_model(spark, sf).toPandas().set_index("station_id")
    h = _hourly_pandas(sf)
    for sid, g in h.groupby("station_id"):
        t = (g.ts - pd.Timestamp("2010-01-01")).dt.total_seconds().values / 3600.0
        X = np.column_stack([np.ones_like(t), np.sin(2 * np.pi * t / 8766), np.cos(2 * np.pi * t / 8766),
                             np.sin(2 * np.pi * t / 24), np.cos(2 * np.pi * t / 24)])
        beta, *_ = np.linalg.lstsq(X, g.temp_c.values, rcond=None)
        row = got.loc[sid]
        assert np.allclose(row[["intercept", "sin_year", "cos_year", "sin_day", "cos_day"]].values.astype(float),
                           beta, rtol=1e-5, atol=1e-6)
        rmse = np.sqrt(np.mean((g.temp_c.values - X @ beta) ** 2))
        assert abs(row.rmse - rmse) < 1e-6


def test_changepoints_find_planted_shift(spark):
    # Made-up series: a level shift of 10 after 60 days must show as a short run.
    rng = np.random.default_rng(0)
    vals = np.concatenate([rng.normal(0, 1, 60), rng.normal(10, 1, 60)])
    dates = pd.date_range("2011-01-01", periods=120, freq="D")
    df = spark.createDataFrame(pd.DataFrame({"station_id": "s", "date": dates.date, "daily_mean": vals}))
    from quarry.operators.timeseries import online_changepoints
    out = online_changepoints(df, ["station_id"], "date", "daily_mean", hazard=0.01).toPandas().sort_values("date")
    rl = out.run_length.values
    assert rl[59] >= 50 and rl[65] <= 6


def test_periodogram_daily_peak(spark, data_root):
    got = q.temperature_periodogram(spark, data_root + "/sf0.1").toPandas()
    for sid, g in got.groupby("station_id"):
        top = g.sort_values("power", ascending=False).head(3)
        assert ((top.period_hours - 24).abs() < 1).any() or (top.period_hours > 1000).any()


def test_arima_has_coefficients(spark, data_root):
    got = q.temperature_arima(spark, data_root + "/sf0.1").toPandas()
    assert len(got) > 0 and np.isfinite(got[["constant", "ar1", "ar2", "ma1"]].values).all()


def test_station_record_reader(spark, tmp_out):
    # Made-up station lines in the space-separated layout.
    with open(tmp_out + "/st.txt", "w") as fh:
        fh.write("# station file\n700000-1 Port 2010 1 1 0 -29 -53 10196 0 13 7 0 -9999\n")
        fh.write("700000-1 Port 2010 1 1 1 -9999 -71 10052 0 5 0 52 -9999\n")
    df = q.read_station_records(spark, tmp_out + "/st.txt")
    rows = df.collect()
    assert len(rows) == 2 and rows[0].temp == -29 and rows[1].temp is None and rows[0].rain_6hour is None
    h = q.hourly_from_reports(q.read_station_records(spark, tmp_out + "/st.txt", sentinel_to_null=False)).collect()
    assert len(h) == 1 and abs(h[0].temp_c + 2.9) < 1e-12
