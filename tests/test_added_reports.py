import math

import numpy as np
import pytest

from quarry.plans import qa_site, reviews, weather
from tests.oracle import duck


def test_answer_delay_median_within_rank_error(spark, data_root):
    d = data_root + "/sf0.1"
    got = qa_site.answer_delay_by_tag(spark, d).toPandas().set_index("tag")
    pairs = duck(d).execute("""
        WITH dp AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id) AS rn FROM posts) WHERE rn = 1),
        p AS (SELECT list_distinct(regexp_extract_all(q.tags, '<([^<>]+)>', 1)) AS tags,
                     (epoch_us(a.creation_date) - epoch_us(q.creation_date)) / 3.6e9 AS hours
              FROM dp q JOIN dp a ON a.id = q.accepted_answer_id WHERE q.post_type_id = 1)
        SELECT unnest(tags) AS tag, hours FROM p""").df()
    assert len(got) > 0
    for tag, row in got.iterrows():
        h = pairs[pairs.tag == tag].hours.sort_values().values
        n = len(h)
        assert n == row.pairs
        rank_lo = (h < row.median_hours).sum() + 1
        rank_hi = (h <= row.median_hours).sum()
        target = math.ceil(0.5 * n)
        assert rank_lo - 1 - 0.001 * n <= target <= rank_hi + 1 + 0.001 * n


def test_weather_components_rebuild_the_correlations(spark, sf):
    got = weather.weather_components(spark, sf).toPandas()
    obs = duck(sf).execute("""SELECT temp, dew_temp, pressure, wind_speed FROM weather_obs
        WHERE temp > -500 AND dew_temp <> -9999 AND pressure <> -9999 AND wind_speed <> -9999""").df()
    loadings = got.pivot(index="measure", columns="component", values="loading").loc[obs.columns].to_numpy()
    shares = got.groupby("component").explained.first().to_numpy()
    assert (np.diff(shares) <= 0).all() and math.isclose(shares.sum(), 1)
    assert np.allclose(loadings * (4 * shares) @ loadings.T, obs.astype(float).corr(), atol=1e-6)
    assert (loadings[0][np.abs(loadings[0]) > 1e-6] > 0).all()


def test_post_count_anomalies_against_direct_sums(spark, sf):
    got = qa_site.post_count_anomalies(spark, sf).toPandas().sort_values("date", ignore_index=True)
    counts = duck(sf).execute("SELECT CAST(creation_date AS DATE) AS date, count(DISTINCT id) AS n FROM posts GROUP BY 1").df()
    assert got.posts.sum() == counts.n.sum() and len(got) == (counts.date.max() - counts.date.min()).days + 1
    residual, d = got.residual.to_numpy(), np.arange(len(got))
    # What is left of a least-squares fit is at right angles to every term of it.
    weekdays = [(d % 7 == k).astype(float) for k in range(7)]
    waves = [f(2 * np.pi * d * k / 365) for k in (1, 2, 8, 12) for f in (np.sin, np.cos)]
    for term in [d / len(d), (d / len(d)) ** 2, *weekdays, *waves]:
        assert abs(term @ residual) < 1e-5 * len(d)
    assert np.allclose(got.z, residual / residual.std(ddof=1))
    for i in (2, 60, len(got) - 1):
        w = 0.5 ** (np.arange(i)[::-1] / 50)
        mean = w @ residual[:i] / w.sum()
        variance = w @ (residual[:i] - mean) ** 2 * w.sum() / (w.sum() ** 2 - (w ** 2).sum())
        assert math.isclose(got.recent_z[i], (residual[i] - mean) / math.sqrt(variance), rel_tol=1e-6)
    assert got.recent_z[:2].isna().all() and (got.unusual == ((got.z > 2) | (got.z < -3.5))).all()
