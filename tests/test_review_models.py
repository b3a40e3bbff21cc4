import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from quarry.plans import review_models as m
from tests.oracle import assert_matches_sql, duck


@pytest.mark.parametrize("fn,sql", [(m.lat_long_knn, m.LAT_LONG_KNN_SQL),
                                    (m.similar_businesses, m.SIMILAR_BUSINESSES_SQL)],
                         ids=["lat_long_knn", "similar_businesses"])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql(spark, request, fn, sql, which):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(fn(spark, data_dir), sql, data_dir)


def _sound(pred, labels, key):
    joined = pred.merge(labels, on=key)
    assert len(joined) == len(labels)
    assert np.isfinite(joined.predicted).all()
    rmse = math.sqrt(((joined.predicted - joined.stars) ** 2).mean())
    base = math.sqrt(((joined.stars - joined.stars.mean()) ** 2).mean())
    assert rmse < base


@pytest.mark.parametrize("name", ["category_model", "attribute_model", "full_model"])
def test_business_models_beat_the_mean(spark, sf, name):
    pred = getattr(m, name)(spark, sf).toPandas()
    labels = duck(sf).execute("SELECT business_id, stars FROM businesses").df()
    _sound(pred, labels, "business_id")


def test_blend_does_not_search_neighbours_again(spark, sf):
    plan = m.full_model(spark, sf)._jdf.queryExecution().toString()
    assert "CoGroup" not in plan and "star-predictions" in plan


@pytest.mark.parametrize("name", ["review_bag_of_words_model", "review_tfidf_model", "review_bigram_model"])
def test_review_models_beat_the_mean(spark, sf, name):
    pred = getattr(m, name)(spark, sf).toPandas()
    labels = duck(sf).execute("SELECT DISTINCT review_id, stars FROM reviews").df()
    _sound(pred, labels, "review_id")


def test_reloaded_model_scores_the_same(spark, sf, tmp_out):
    got = m.review_model_reload(spark, sf, path=tmp_out + "/model").toPandas()
    assert len(got) == duck(sf).execute("SELECT count(DISTINCT review_id) FROM reviews").fetchone()[0]
    assert (got.predicted_before == got.predicted_after).all()


def test_location_clusters_assign_nearest_centre(spark, sf):
    got = m.business_location_clusters(spark, sf).toPandas()
    pts = duck(sf).execute("SELECT business_id, latitude, longitude FROM businesses").df().merge(got, on="business_id")
    centres = pts.groupby("cluster")[["latitude", "longitude"]].mean()
    assert got.cluster.between(0, 7).all() and len(got) == len(pts)
    # Lloyd's algorithm ends with each point nearest its own cluster mean.
    d = ((pts[["latitude", "longitude"]].values[:, None, :] - centres.values[None, :, :]) ** 2).sum(axis=2)
    nearest = centres.index.values[d.argmin(axis=1)]
    assert (nearest == pts.cluster.values).mean() > 0.98


def test_rebalanced_classes_are_even(spark, data_root):
    got = m.review_stars_rebalanced(spark, data_root + "/sf0.1").toPandas()
    counts = got.stars.value_counts()
    assert counts.min() > 0.6 * counts.max()
    over = m.rebalance(spark.read.parquet(data_root + "/sf0.1/reviews.parquet").dropDuplicates(["review_id"]),
                       "stars", "over", key="review_id").toPandas().stars.value_counts()
    assert over.min() > 0.8 * over.max()


@pytest.mark.parametrize("method", ["under", "over"])
def test_rebalanced_rows_stay_in_many_tasks(spark, method):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the table were large
    try:
        rows = spark.range(0, 8000, 1, 8).select("id", (F.col("id") % 4 == 0).alias("label"))
        assert m.rebalance(rows, "label", method, key="id").select(F.spark_partition_id()).distinct().count() == 8
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_ab_test_is_consistent(spark, sf):
    row = m.review_ab_test(spark, sf).first()
    assert row.users_a + row.users_b == duck(sf).execute("SELECT count(DISTINCT user_id) FROM reviews").fetchone()[0]
    assert 0 <= row.p_value <= 1 and abs(row.difference - (row.mean_a - row.mean_b)) < 1e-12


def test_recommendations_exclude_reviewed(spark, sf):
    got = m.user_recommendations(spark, sf).toPandas()
    seen = duck(sf).execute("SELECT DISTINCT user_id, business_id FROM reviews").df()
    assert len(got.merge(seen, on=["user_id", "business_id"])) == 0
    assert got.groupby("user_id")["rank"].max().max() <= 10
    assert np.isfinite(got.predicted).all()
    nb = m.neighbor_recommendations(spark, sf).toPandas()
    assert len(nb.merge(seen, on=["user_id", "business_id"])) == 0


def test_each_reviewer_has_own_factors(spark, tmp_path):
    # Two made-up reviewers whose hashes agree in 31 bits, with opposite tastes.
    ids = spark.range(400_000).select(F.concat(F.lit("u"), "id").alias("u"))
    alike = (ids.groupBy(F.pmod(F.xxhash64("u"), F.lit(2147483647))).agg(F.sort_array(F.collect_list("u")).alias("u"))
             .filter(F.size("u") > 1).orderBy("u").first().u[:2])
    rows = [(f"v{n}", f"b{b}", 5.0 if b % 2 == n % 2 else 1.0) for n in range(20) for b in range(20)]
    rows += [(user, f"b{b}", 5.0 if b % 2 == n else 1.0) for n, user in enumerate(alike) for b in range(10)]
    spark.createDataFrame([(f"r{i}", *r) for i, r in enumerate(rows)], "review_id string, user_id string, business_id string, stars double"
                          ).write.parquet(str(tmp_path / "reviews.parquet"))
    got = m.user_recommendations(spark, str(tmp_path)).toPandas().pivot(index="business_id", columns="user_id", values="predicted")
    even = [f"b{b}" for b in range(10, 20, 2)]
    odd = [f"b{b}" for b in range(11, 20, 2)]
    first, second = got[alike[0]], got[alike[1]]
    assert first[even].min() > first[odd].max() + 1 and second[odd].min() > second[even].max() + 1


def test_best_items_of_many(monkeypatch):
    # Items are visited in blocks; some are seen, some users have no factors, and equal items keep their order.
    monkeypatch.setattr(m, "ITEM_BLOCK", 16)
    rng = np.random.default_rng(2)
    ids, place_of = np.array([f"b{i:03}" for i in range(200)]), np.append(rng.permutation(200), [-1] * 5)
    bias, factors = rng.integers(0, 4, 200) / 4, rng.integers(-2, 3, (200, 3)) / 8
    users = pd.DataFrame({"user_id": [f"u{i}" for i in range(40)], "b_u": 0.5,
                          "uf": [None if i % 5 == 0 else (rng.integers(-2, 3, 3) / 4).tolist() for i in range(40)],
                          "seen": [None if i % 7 == 0 else rng.choice(205, 198 if i == 1 else 30, replace=False).tolist() for i in range(40)]})
    got = m._best_items(ids, place_of, bias, factors, 10, users).groupby("user_id")
    for user in users.itertuples():
        rating = bias + factors @ np.array(user.uf or [0.0] * 3) + 0.5
        left = np.setdiff1d(np.arange(200), place_of[user.seen or []])
        best = left[np.lexsort((left, -rating[left]))][:10]
        own = got.get_group(user.user_id)
        assert own.business_id.tolist() == ids[best].tolist() and own.predicted.tolist() == rating[best].tolist()
