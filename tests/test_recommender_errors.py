import numpy as np
import pytest

from quarry.plans import rating_errors, taste
from tests.oracle import assert_frames_match, assert_matches_sql, duck

RATING = "user_id string, business_id string, rating double, known boolean"


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_mean_is_exact_and_training_errors_fall(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = rating_errors.rating_model_errors(spark, data_dir).toPandas()
    assert_frames_match(got[got.model == "mean"], duck(data_dir).execute(rating_errors.MEAN_RATING_ERROR_SQL).df())
    errors = got.set_index("model").train_rmse
    assert errors["mean"] >= errors["baseline"] >= errors["factors"]


def test_biases_and_factors_find_planted_tastes(spark):
    rng = np.random.default_rng(3)
    level, quality = rng.normal(size=60), rng.normal(size=40)
    taste_of, kind = rng.choice([-1, 1], 60), rng.choice([-1, 1], 40)
    rows = [(f"u{u}", f"b{b}", float(3 + level[u] + quality[b] + taste_of[u] * kind[b]), bool(rng.random() < 0.7)) for u in range(60) for b in range(40)]
    got = {r.model: r for r in rating_errors.prediction_errors(spark.createDataFrame(rows, RATING)).collect()}
    assert got["mean"].test_rmse > 1.2 * got["baseline"].test_rmse > 2 * got["factors"].test_rmse


def test_errors_without_rows_are_null(spark):
    unseen = spark.createDataFrame([("u", "b", 4.0, False)], RATING)
    assert {tuple(r)[1:] for r in rating_errors.prediction_errors(unseen).collect()} == {(1, None, None)}
    known = spark.createDataFrame([("u", "b", 4.0, True)], RATING)
    assert {tuple(r)[1:] for r in rating_errors.prediction_errors(known).collect()} == {(0, 0.0, None)}


@pytest.mark.parametrize("folder, block", [("sf", 4096), ("odd", 4096), ("sf", 40)])
def test_taste_matches_all_distances(spark, request, monkeypatch, folder, block):
    monkeypatch.setattr(taste, "BLOCK", block)
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(taste.taste_recommendations(spark, data_dir), taste.TASTE_RECOMMENDATIONS_SQL, data_dir, abs_=1.1e-6)


def test_same_categories_come_first(spark):
    items = spark.createDataFrame([("a", ["x", "y"]), ("b", ["z"]), ("c", ["y", "x"]), ("d", ["x"])], "business_id string, categories array<string>")
    ratings = spark.createDataFrame([("u", "a", 5.0)], "user_id string, business_id string, rating double")
    got = [tuple(r) for r in taste.nearest_to_taste(ratings, items).orderBy("rank").collect()]
    assert got == [("u", 1, "c", 0.0), ("u", 2, "d", 1.0), ("u", 3, "b", 1.732051)]
    assert taste.nearest_to_taste(ratings.limit(0), items).count() == 0
