"""Themes of the site's questions: which tags go together most."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import tag_list
from quarry.operators.features import to_sparse_vectors
from quarry.plans.qa_site import QUESTION, posts

DENSE = 4096       # labels whose products with each other the driver holds (128 MB)
SMALLEST = 1e-6    # singular values below this share of the largest are noise
THEMES = "theme int, tag string, singular_value double, loading double"


def _directions(matrix: RowMatrix, k: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Singular values and right singular vectors, from one pass over the rows while the labels are few."""
    if size > DENSE:
        parts = matrix.computeSVD(min(k, size), rCond=SMALLEST)
        return parts.s.toArray(), parts.V.toArray()
    squares, vectors = np.linalg.eigh(matrix.computeGramianMatrix().toArray())
    values = np.sqrt(np.maximum(squares[::-1], 0))[:k]
    kept = values > SMALLEST * values[0]
    return values[kept], vectors[:, ::-1][:, :k][:, kept]


def label_themes(lists: DataFrame, labels: str, k: int = 100) -> DataFrame:
    """The ``k`` strongest directions of the 0/1 matrix with a row per list and a column per label.

    Lists with the same labels become one row, weighted by the root of their number,
    which leaves singular values and directions as they are.  The largest entry in
    size of every direction is positive.
    """
    spark = lists.sparkSession
    same = (lists.select(F.array_sort(F.array_distinct(labels)).alias("labels")).filter(F.size("labels") > 0)
            .groupBy("labels").agg(F.sqrt(F.count(F.lit(1)).cast("double")).alias("value")))
    entries = same.select(F.to_json("labels").alias("row"), "value", F.explode("labels").alias("feature"))
    vectors, size, index = to_sparse_vectors(entries, "row")
    if not size:
        return spark.createDataFrame([], THEMES)
    rows = MLUtils.convertVectorColumnsFromML(vectors.select("features"), "features").persist()
    values, loadings = _directions(RowMatrix(rows), k, size)
    rows.unpersist()
    loadings = loadings * np.sign(loadings[np.abs(loadings).argmax(axis=0), np.arange(loadings.shape[1])])
    tags = spark.createDataFrame(pd.DataFrame({"tag": index.labels, "loadings": loadings.tolist()}), "tag string, loadings array<double>")
    strengths = F.array(*[F.lit(float(s)) for s in values])
    return tags.select("tag", F.posexplode("loadings").alias("at", "loading")).select(
        (F.col("at") + 1).alias("theme"), "tag", F.get(strengths, F.col("at")).alias("singular_value"), "loading")


def tag_themes(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Each theme of the questions' tags with its strength and every tag's weight in it."""
    q = posts(spark, data_dir, "post_type_id", "tags").filter((F.col("post_type_id") == QUESTION) & F.col("tags").isNotNull())
    return label_themes(q.select(tag_list("tags").alias("tags")), "tags", k)
