"""Regression trees on sparse features, and which features they rest on."""

from __future__ import annotations

from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEED = 42
DEPTH = 6


def tree_models(features: str, label: str, seed: int = SEED) -> dict:
    """The three learners by name: one tree, a random forest, and boosted trees that each correct the sum before them."""
    common = {"featuresCol": features, "labelCol": label, "predictionCol": "predicted", "seed": seed}
    return {"tree": DecisionTreeRegressor(maxDepth=DEPTH, **common),
            "forest": RandomForestRegressor(maxDepth=DEPTH, numTrees=30, **common),
            "boosted": GBTRegressor(maxDepth=3, maxIter=20, **common)}


def feature_drivers(rows: DataFrame, names: DataFrame, features: str, label: str, held_out: str) -> DataFrame:
    """(``model``, the columns of ``names`` but ``place``, ``importance``, ``test_mse``): a row per model and feature.

    ``names`` maps places of the feature vectors to what stands there.  Importances
    are at least 0 and sum to 1, or are all 0 for a model that never splits.  Rows
    marked ``held_out`` only serve to measure the error, which is null without any.
    """
    spark = rows.sparkSession
    rows = rows.select(features, label, held_out).persist()
    train, test = rows.where(~F.col(held_out)), rows.where(held_out)
    found, errors = [], []
    if not train.isEmpty():
        for name, learner in tree_models(features, label).items():
            model = learner.fit(train)
            importances = model.featureImportances
            found += [(name, int(i), float(v)) for i, v in zip(importances.indices, importances.values, strict=True)]
            errors.append((name, model.transform(test).agg(F.avg((F.col("predicted") - F.col(label)) ** 2)).first()[0]))
    rows.unpersist()
    used = spark.createDataFrame(found, "model string, place int, importance double")
    models = spark.createDataFrame(errors, "model string, test_mse double")
    named = [c for c in names.columns if c != "place"]
    return (names.crossJoin(F.broadcast(models)).join(used, ["model", "place"], "left")  # three models
            .select("model", *named, F.coalesce("importance", F.lit(0.0)).alias("importance"), "test_mse"))
