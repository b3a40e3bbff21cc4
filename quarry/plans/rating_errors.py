"""How well the recommender's models predict the stars of reviews they have not seen."""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.ordered import number_keys
from quarry.plans.review_models import SEED, baseline_biases
from quarry.plans.reviews import reviews

FIRST_UNSEEN = "2016-01-01"
ERRORS = "model string, test_reviews bigint, train_rmse double, test_rmse double"


def _with_factors(biases: DataFrame, key: str, number: DataFrame, factors: DataFrame, name: str) -> DataFrame:
    """One row per reviewer or business: its bias and its factors."""
    return biases.join(number, key).join(factors.select(F.col("id").alias("__n"), F.col("features").alias(name)), "__n", "left").drop("__n")


def prediction_errors(ratings: DataFrame, rank: int = 10) -> DataFrame:
    """Errors of three models on rows (``user_id``, ``business_id``, ``rating``, ``known``); only ``known`` rows train them.

    'mean' is the mean rating, 'baseline' adds reviewer and business biases, 'factors'
    adds products of factors fitted to what the baseline leaves over.  Reviewers and
    businesses that no model has seen add 0.  An error without rows, or without any
    known rating, is null.
    """
    spark = ratings.sparkSession
    known = ratings.filter("known")
    sizes = ratings.agg(F.count_if("known").alias("known"), F.count_if(~F.col("known")).alias("unseen")).first()
    if not sizes.known:
        return spark.createDataFrame([(m, sizes.unseen, None, None) for m in ("mean", "baseline", "factors")], ERRORS)
    mean, users, items = baseline_biases(known)
    left_over = F.col("rating") - mean - F.col("b_u") - F.col("b_i")
    user_numbers, item_numbers = number_keys(known, "user_id", "__n"), number_keys(known, "business_id", "__n")
    rows = (known.join(users.join(user_numbers.withColumnRenamed("__n", "u"), "user_id"), "user_id")
            .join(items.join(item_numbers.withColumnRenamed("__n", "i"), "business_id"), "business_id")
            .select("u", "i", left_over.alias("r")))
    model = ALS(userCol="u", itemCol="i", ratingCol="r", rank=rank, regParam=0.1, maxIter=10, seed=SEED).fit(rows)
    product = F.aggregate(F.zip_with("uf", "vf", lambda a, b: a.cast("double") * b), F.lit(0.0), lambda a, b: a + b)
    bias = F.coalesce("b_u", F.lit(0.0)) + F.coalesce("b_i", F.lit(0.0))
    scored = (ratings.join(_with_factors(users, "user_id", user_numbers, model.userFactors, "uf"), "user_id", "left")
              .join(_with_factors(items, "business_id", item_numbers, model.itemFactors, "vf"), "business_id", "left")
              .select("known", (F.col("rating") - mean).alias("mean"), (F.col("rating") - mean - bias).alias("baseline"),
                      (F.col("rating") - mean - bias - F.coalesce(product, F.lit(0.0))).alias("factors")))
    long = scored.unpivot("known", ["mean", "baseline", "factors"], "model", "error")
    rmse = lambda rows: F.sqrt(F.avg(F.when(rows, F.col("error") * F.col("error"))))
    return long.groupBy("model").agg(F.count_if(~F.col("known")).alias("test_reviews"), rmse(F.col("known")).alias("train_rmse"),
                                     rmse(~F.col("known")).alias("test_rmse"))


def rating_model_errors(spark: SparkSession, data_dir: str, first_unseen: str = FIRST_UNSEEN) -> DataFrame:
    """Errors of the mean, the biases and the factor model, trained on reviews before a day and tested on all later ones."""
    r = reviews(spark, data_dir, "user_id", "business_id", "stars", "review_date")
    return prediction_errors(r.select(
        F.coalesce("user_id", F.lit("")).alias("user_id"), F.coalesce("business_id", F.lit("")).alias("business_id"),
        F.col("stars").cast("double").alias("rating"), (F.col("review_date") < F.lit(first_unseen).cast("timestamp_ntz")).alias("known"),
    ).dropna(subset=["rating", "known"]))


# The model 'mean' only; the others depend on training.
MEAN_RATING_ERROR_SQL = """
WITH r AS (SELECT DISTINCT ON (review_id) stars, review_date < TIMESTAMP '2016-01-01' AS known FROM reviews
           WHERE stars IS NOT NULL AND review_date IS NOT NULL),
m AS (SELECT avg(stars) FILTER (WHERE known) AS mean FROM r)
SELECT 'mean' AS model, count(*) FILTER (WHERE NOT known) AS test_reviews,
       sqrt(avg((stars - mean) ^ 2) FILTER (WHERE known)) AS train_rmse,
       sqrt(avg((stars - mean) ^ 2) FILTER (WHERE NOT known)) AS test_rmse
FROM r, m
"""
