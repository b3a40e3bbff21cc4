import datetime as dt

import numpy as np
import pandas as pd

from quarry.plans import qa_models, weather
from quarry.streaming import learners
from tests.oracle import duck


def test_tag_synonyms(spark, data_root):
    d = data_root + "/sf0.1"
    got = qa_models.tag_synonyms(spark, d).toPandas()
    counts = duck(d).execute("""
        SELECT tag, count(*) AS n FROM (SELECT DISTINCT id, unnest(regexp_extract_all(tags, '<([^<>]+)>', 1)) AS tag
        FROM posts WHERE post_type_id = 1 AND tags IS NOT NULL) GROUP BY tag""").df().set_index("tag").n
    assert len(got) == 25 and got.tag.is_unique and "regression" not in set(got.tag)
    assert (counts.loc[got.tag] >= 5).all() and got.similarity.between(-1, 1).all()
    assert qa_models.tag_synonyms(spark, d, tag="no-such-tag").count() == 0


def test_tag_vector_clusters_error_falls(spark, sf):
    got = qa_models.tag_vector_clusters(spark, sf).toPandas().sort_values("k")
    assert len(got) > 0 and (np.diff(got.sse.values) <= 1e-9 + 0.05 * got.sse.values[:-1]).all()


def test_tag_classifier_shape(spark, sf):
    got = qa_models.tag_classifier(spark, sf, n_tags=10).toPandas()
    test_q = duck(sf).execute("SELECT count(DISTINCT id) FROM posts WHERE post_type_id = 1 "
                              "AND creation_date >= TIMESTAMP '2016-01-01'").fetchone()[0]
    assert len(got) == 10 * test_q and got.p_absent.between(0, 1).all()
    assert not got.duplicated(["tag", "post_id"]).any()


def test_tag_classifier_uses_rare_words(spark, tmp_path):
    # Made-up questions: "kriging" stands in two training questions only, both tagged with it.
    train = [(i, 1, f"<t{i % 2}>", f"<p>how to fit model {i % 7}</p>", "2015-05-05") for i in range(40)]
    train += [(i, 1, "<spatial>", "<p>how to fit kriging</p>", "2015-06-06") for i in (40, 41)]
    test = [(50, 1, "<spatial>", "<p>how to fit kriging</p>", "2016-02-02"), (51, 1, "<t0>", "<p>how to fit</p>", "2016-02-02")]
    rows = spark.createDataFrame(train + test, "id long, post_type_id int, tags string, body string, d string")
    rows.selectExpr("id", "post_type_id", "tags", "body", "cast(d as timestamp_ntz) creation_date").write.parquet(str(tmp_path / "posts.parquet"))
    got = qa_models.tag_classifier(spark, str(tmp_path)).toPandas().set_index(["tag", "post_id"]).p_absent
    assert len(got) == 6 and got["spatial", 50] < 0.5 < got["spatial", 51]


def test_weather_isolation_forest_runs(spark, sf):
    got = weather.weather_isolation_forest(spark, sf).toPandas()
    assert len(got) > 0 and got.score.between(0, 1).all()


def test_lag_forecast_beats_seasonal_mean(spark, data_root):
    d = data_root + "/sf0.1"
    h = duck(d).execute("WITH " + weather._HOURLY_CTE + " SELECT station_id, ts, temp_c FROM h").df()
    split = str(h.ts.quantile(0.7).date())  # a cut inside the data's span
    got = weather.temperature_lag_forecast(spark, d, split=split).toPandas()
    train = h[h.ts < split]
    seasonal = train.groupby([train.station_id, train.ts.dt.month, train.ts.dt.hour]).temp_c.mean()
    j = got.merge(h, on=["station_id", "ts"])
    base = np.array([seasonal.get((s, t.month, t.hour), np.nan) for s, t in zip(j.station_id, j.ts)])
    ok = ~np.isnan(base)
    assert ok.sum() > 100
    assert np.sqrt(np.mean((j.predicted[ok] - j.temp_c[ok]) ** 2)) < np.sqrt(np.mean((base[ok] - j.temp_c[ok]) ** 2))


def test_lags_are_read_in_one_pass(spark):
    # 200 made-up hours of one station, one of them absent, and an hour of an unnamed one.
    start = dt.datetime(2010, 1, 1)
    hours = [("S", start + dt.timedelta(hours=i), float(i)) for i in range(200) if i != 150] + [(None, start + dt.timedelta(hours=190), 1.0)]
    feats = weather.forecast_features(spark.createDataFrame(hours, "station_id string, ts timestamp_ntz, temp_c double"))
    assert "Join" not in feats._jdf.queryExecution().optimizedPlan().toString()
    got = {(r.station_id, r.temp_c): (r.lag_h, r.lag_h1, r.lag_2d, r.lag_week, r.known) for r in feats.collect()}
    assert got["S", 190.0] == (166.0, 165.0, 142.0, 22.0, 166.0)
    assert got["S", 174.0] == (149.0, 149.0, 126.0, 6.0, 149.0)  # the absent hour gives way to the one before
    assert got["S", 10.0] == got[None, 1.0] == (None,) * 5


def test_stream_kmeans_centres(spark, sf):
    got = learners.stream_tag_kmeans(spark, sf).toPandas()
    assert len(got) == 5 and (got.weight > 0).any()
    assert all(len(c) == 64 for c in got.center)


def test_stream_naive_bayes_learns(spark, data_root):
    got = learners.stream_review_partial_fit(spark, data_root + "/sf0.1").toPandas().sort_values("period")
    n = duck(data_root + "/sf0.1").execute("SELECT count(DISTINCT review_id) FROM reviews").fetchone()[0]
    assert got.reviews.sum() == n
    later = got.iloc[len(got) // 2:]
    assert later.correct.sum() / later.reviews.sum() > 0.3


def test_tag_auc_matches_brute_force(spark, sf):
    # The bodies of the test tables are independent of their tags, so the check
    # is that the report computes the AUC of the model's scores exactly.
    got = qa_models.tag_classifier_auc(spark, sf, n_tags=10).toPandas().set_index("tag")
    scores = qa_models.tag_classifier(spark, sf, n_tags=10).toPandas()
    tags = duck(sf).execute("""SELECT DISTINCT id AS post_id, tags FROM posts WHERE post_type_id = 1""").df()
    j = scores.merge(tags, on="post_id")
    for tag, g in j.groupby("tag"):
        y = np.array([f"<{tag}>" in (t or "") for t in g.tags])
        s = 1.0 - g.p_absent.values
        pos, neg = s[y], s[~y]
        if len(pos) == 0 or len(neg) == 0:
            assert np.isnan(got.loc[tag, "auc"]) or got.loc[tag, "auc"] is None
            continue
        want = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))
        assert abs(got.loc[tag, "auc"] - want) < 1e-9
