import json

import pytest

from quarry.plans import reviews as q
from tests.oracle import assert_matches_sql

CASES = [
    (q.city_review_share, q.CITY_REVIEW_SHARE_SQL),
    (q.top_categories_per_city, q.TOP_CATEGORIES_PER_CITY_SQL),
    (q.city_avg, q.CITY_AVG_SQL),
    (q.city_model, q.CITY_MODEL_SQL),
    (q.city_model_metrics, q.CITY_MODEL_METRICS_SQL),
    (q.category_one_hot, q.CATEGORY_ONE_HOT_SQL),
    (q.bayesian_rating, q.BAYESIAN_RATING_SQL),
    (q.restaurant_review_ks, q.RESTAURANT_REVIEW_KS_SQL),
    (q.food_bigrams, q.FOOD_BIGRAMS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql(spark, request, fn, sql, which):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(fn(spark, data_dir), sql, data_dir)


def _flatten(obj, prefix=""):
    out = {}
    for k, v in obj.items():
        path = f"{prefix}_{k}" if prefix else k
        if isinstance(v, dict):
            out.update(_flatten(v, path))
        elif isinstance(v, bool):
            out[path] = float(v)
        elif isinstance(v, (int, float)):
            out[path] = float(v)
        elif isinstance(v, str):
            out[f"{path}_{v}"] = 1.0
    return out


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_attribute_features_against_python(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = {(r.business_id, r.feature): r.value for r in q.attribute_features(spark, data_dir).collect()}
    want = {}
    for r in spark.read.parquet(data_dir + "/businesses.parquet").select("business_id", "attributes").collect():
        try:
            obj = json.loads(r.attributes) if r.attributes else None
        except ValueError:
            obj = None
        if isinstance(obj, dict):
            for f, v in _flatten(obj).items():
                want[(r.business_id, f)] = v
    assert got == want


def test_attribute_features_known_case(spark):
    # Made-up businesses: nested JSON, unparsable text and a null.
    from quarry.operators.features import flatten_json_features
    df = spark.createDataFrame([("b1", '{"Attire": "casual", "Ambiance": {"classy": false}}'),
                                ("b2", "not json"), ("b3", None)], "business_id string, attributes string")
    got = {(r.business_id, r.feature): r.value for r in flatten_json_features(df, "business_id", "attributes").collect()}
    assert got == {("b1", "Attire_casual"): 1.0, ("b1", "Ambiance_classy"): 0.0}


def test_bayesian_known_case(spark, tmp_out):
    # Made-up reviews: two copies of r2 count once.
    df = spark.createDataFrame([("r1", "b", 5), ("r2", "b", 5), ("r2", "b", 5)], "review_id string, business_id string, stars int")
    df.write.parquet(tmp_out + "/reviews.parquet")
    row = q.bayesian_rating(spark, tmp_out).first()
    assert row.reviews == 2 and abs(row.rating - 25 / 7) < 1e-12


def test_rank_within_groups_with_a_hot_group(spark):
    # Made-up rows: one group holds most rows, values repeat, and one group is null.
    import random
    from quarry.operators.ordered import rank_within_groups
    rnd = random.Random(5)
    rows = [("hot" if i % 10 < 7 else (None if i % 10 == 7 else f"g{i % 3}"), rnd.randint(0, 20), f"id{i:05d}")
            for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, v int, id string")
    got = {r.id: r["rank"] for r in rank_within_groups(df, "g", "v", "id", partitions=7).collect()}
    want = {}
    by = {}
    for g, v, i in rows:
        by.setdefault(g, []).append((-v, i))
    for g, items in by.items():
        for pos, (_, i) in enumerate(sorted(items), start=1):
            want[i] = pos
    assert got == want
