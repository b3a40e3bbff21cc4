import datetime

import numpy as np
import pytest

from quarry.plans import tag_themes, temperature_backtest
from tests.oracle import assert_frames_match, duck


@pytest.mark.parametrize("labels, dense", [(12, 4096), (250, 4096), (250, 100)])
def test_themes_equal_numpy(spark, monkeypatch, labels, dense):
    monkeypatch.setattr(tag_themes, "DENSE", dense)
    rng = np.random.default_rng(7)
    matrix = (rng.random((900, labels)) < 3 / np.arange(3, labels + 3)).astype(float)
    lists = spark.createDataFrame([([f"t{j}" for j in np.flatnonzero(row)],) for row in matrix], "tags array<string>")
    got = tag_themes.label_themes(lists, "tags").toPandas()
    want = np.linalg.svd(matrix, compute_uv=False)[:100]
    values = got.groupby("theme").singular_value.first()
    np.testing.assert_allclose(values, want, rtol=1e-3)
    v = got.pivot(index="tag", columns="theme", values="loading").reindex([f"t{j}" for j in range(labels)]).fillna(0).to_numpy()
    np.testing.assert_allclose(v.T @ v, np.eye(len(values)), atol=1e-6)
    np.testing.assert_allclose(np.linalg.norm(matrix @ v, axis=0), values, rtol=1e-3)
    assert (v.max(axis=0) >= -v.min(axis=0)).all()


def test_dependent_columns_give_no_theme(spark):
    lists = spark.createDataFrame([(["a", "b", "a"],), (["b", "a"],), ([],), (None,), (["c"],)], "tags array<string>")
    got = tag_themes.label_themes(lists, "tags").toPandas()
    np.testing.assert_allclose(got.groupby("theme").singular_value.first(), [2, 1])
    assert tag_themes.label_themes(lists.limit(0), "tags").count() == 0


def test_tag_themes_of_tables(spark, sf, odd):
    for data_dir in (sf, odd):
        got = tag_themes.tag_themes(spark, data_dir).toPandas()
        assert not got.duplicated(["theme", "tag"]).any() and 1 <= got.theme.max() <= 100 and got.notna().all().all()


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_plain_forecasts_match_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = temperature_backtest.temperature_backtest(spark, data_dir).toPandas()
    assert_frames_match(got[got.model != "regression"], duck(data_dir).execute(temperature_backtest.PLAIN_FORECAST_ERRORS_SQL).df())
    assert (got.model == "regression").sum() * 3 == len(got) > 0


def test_regression_finds_a_linear_rule_and_ignores_later_months(spark):
    rng = np.random.default_rng(2)
    temps = list(rng.normal(10, 5, 48))
    for t in range(48, 24 * 120):
        temps.append(5 + 0.9 * temps[t - 24] - 0.6 * temps[t - 27] + rng.normal(0, 0.5) + 2)
    start = datetime.datetime(2011, 1, 1)
    rows = [("s", start + datetime.timedelta(hours=t), float(v)) for t, v in enumerate(temps) if t % 50]
    hours = spark.createDataFrame(rows, "station_id string, ts timestamp_ntz, temp_c double")
    key = ["month", "model"]
    got = temperature_backtest.backtest(hours).toPandas().set_index(key).sort_index()
    for month in got.index.get_level_values(0).unique():
        errors = got.rmse[month]
        assert errors["regression"] < 0.7 * min(errors["yesterday"], errors["hour_mean"])
    cut = temperature_backtest.backtest(hours.filter("ts < '2011-03-01'")).toPandas().set_index(key).sort_index()
    assert len(cut) == 3 and cut.equals(got.loc[cut.index])
