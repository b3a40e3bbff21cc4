"""What drives the stars of a business: importances of its features in three kinds of tree models."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.features import flatten_json_features, list_indicators, to_sparse_vectors
from quarry.operators.trees import feature_drivers
from quarry.plans.reviews import businesses

COLUMNS = ["review_count", "is_open", "latitude", "longitude"]


def business_features(b: DataFrame) -> DataFrame:
    """(``business_id``, ``kind``, ``feature``, ``value``): plain columns, categories and flattened attributes."""
    key = "business_id"
    column = F.explode(F.array(*(F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in COLUMNS))).alias("c")
    parts = {"column": b.select(key, column).select(key, "c.*"), "category": list_indicators(b, key, "categories"),
             "attribute": flatten_json_features(b, key, "attributes")}
    return reduce(DataFrame.union, [rows.select(key, F.lit(kind).alias("kind"), "feature", F.col("value").cast("double").alias("value"))
                                    for kind, rows in parts.items()])


def rating_drivers(b: DataFrame) -> DataFrame:
    """Importance of every feature in each model of the stars, and the model's error on a fifth of the businesses."""
    long = business_features(b).withColumn("name", F.concat_ws("\t", "kind", "feature")).persist()
    vectors, _, indexer = to_sparse_vectors(long, "business_id", "name")
    places = indexer.transform(long.select("kind", "feature", "name").distinct()).select(F.col("__idx").cast("int").alias("place"), "kind", "feature")
    # The hash makes the fifth look random, and the same for all models and runs.
    rows = b.select("business_id", "stars", (F.pmod(F.xxhash64("business_id"), F.lit(5)) == 0).alias("held_out")).join(vectors, "business_id")
    found = feature_drivers(rows, places, "features", "stars", "held_out")
    long.unpersist()
    return found


def star_rating_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which features drive business stars, by a decision tree, a random forest and boosted trees."""
    return rating_drivers(businesses(spark, data_dir))
