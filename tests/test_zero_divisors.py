"""Reports over made-up rows whose totals or deviations are zero."""

from quarry.operators.ordered import ks_distance
from quarry.plans import inspections, review_models, reviews


def test_city_without_reviews_has_no_share(spark, odd, tmp_path):
    businesses = spark.read.parquet(f"{odd}/businesses.parquet").limit(3)
    businesses.selectExpr("* EXCEPT (review_count, city)", "0 AS review_count", "'Quiet' AS city").write.parquet(f"{tmp_path}/businesses.parquet")
    rows = reviews.city_review_share(spark, str(tmp_path)).collect()
    assert rows and all(r.share is None for r in rows)


def test_boroughs_with_equal_scores_have_no_t(spark, odd, tmp_path):
    spark.read.parquet(f"{odd}/inspections.parquet").selectExpr("* EXCEPT (score)", "7 AS score").write.parquet(f"{tmp_path}/inspections.parquet")
    rows = inspections.borough_score_tests(spark, str(tmp_path)).collect()
    assert rows and all(r.mean == 7 and r.t is None for r in rows)


def test_distance_from_an_empty_group(spark):
    rows = spark.createDataFrame([(1, "a"), (2, "a")], "v int, g string")
    assert tuple(ks_distance(rows, "v", "g", "a", "b").first()) == (2, 0, None)


def test_equal_stars(spark, odd, tmp_path):
    spark.read.parquet(f"{odd}/businesses.parquet").selectExpr("* EXCEPT (stars)", "4D AS stars").write.parquet(f"{tmp_path}/businesses.parquet")
    spark.read.parquet(f"{odd}/reviews.parquet").selectExpr("* EXCEPT (stars)", "4 AS stars").write.parquet(f"{tmp_path}/reviews.parquet")
    assert reviews.city_model_metrics(spark, str(tmp_path)).first().r2 is None
    row = review_models.review_ab_test(spark, str(tmp_path)).first()
    assert row.difference == 0 and row.t is None and row.p_value is None
