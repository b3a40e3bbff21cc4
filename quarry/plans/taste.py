"""Businesses that resemble what a reviewer liked so far."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.plans.reviews import businesses, reviews

BLOCK = 4096       # businesses, and reviewers, that one task compares
CHUNK = 512        # reviewers compared at a time inside a task
STAR = 0.2         # weight of one star
TAKEN = np.iinfo(np.int64).max
NEAREST = "user_id string, business_id string, distance double"


def _nearest(k: int):
    def nearest(users: pd.DataFrame, items: pd.DataFrame) -> pd.DataFrame:
        """The ``k`` nearest businesses of this block that each reviewer has not rated; ties go by id."""
        if users.empty or items.empty:
            return pd.DataFrame(columns=["user_id", "business_id", "distance"])
        items = items.sort_values("business_id", ignore_index=True)
        ids, n = items.business_id.to_numpy(), len(items)
        place = {b: i for i, b in enumerate(ids)}
        column: dict[str, int] = {}
        cells = [(i, column.setdefault(c, len(column))) for i, cs in enumerate(items.categories) for c in cs]
        has = np.zeros((n, len(column)))
        has[tuple(np.array(cells).T)] = 1
        sizes, found = has.sum(axis=1), []
        for start in range(0, len(users), CHUNK):
            part = users.iloc[start:start + CHUNK]
            profile, length = np.zeros((len(part), len(column))), np.zeros(len(part))
            for row, (names, weights) in enumerate(zip(part.names, part.weights)):
                length[row] = np.dot(weights, weights)
                for name, weight in zip(names, weights):
                    if name in column:
                        profile[row, column[name]] = weight
            squares = length[:, None] + sizes - 2 * profile @ has.T
            order = np.rint(np.sqrt(np.maximum(squares, 0)) * 1e6).astype(np.int64) * n + np.arange(n)
            for row, rated in enumerate(part.rated):
                if rated is not None:
                    order[row, [place[b] for b in rated]] = TAKEN
            best = np.partition(order, k - 1, axis=1)[:, :k] if n > k else order
            rows, at = np.nonzero(best < TAKEN)
            best = best[rows, at]
            found.append(pd.DataFrame({"user_id": part.user_id.to_numpy()[rows], "business_id": ids[best % n], "distance": best // n / 1e6}))
        return pd.concat(found)
    return nearest


def nearest_to_taste(ratings: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """For each reviewer the ``k`` unrated businesses nearest to their profile.

    ``ratings`` has one row per ``user_id`` and ``business_id``, ``items`` one per
    ``business_id`` with its different ``categories``.  A profile is the mean of the
    rated businesses' category vectors, each weighted by its stars.  Reviewers meet
    businesses in blocks of bounded size; a block passes on its ``k`` best only.
    """
    rated = ratings.join(items, "business_id")
    # The null entry of each business counts the businesses themselves.
    sums = (rated.select("user_id", "rating", F.explode(F.concat("categories", F.array(F.lit(None).cast("string")))).alias("name"))
            .groupBy("user_id", "name").agg((F.sum("rating") * STAR).alias("weight"), F.count(F.lit(1)).alias("n")))
    profiles = sums.groupBy("user_id").agg(
        F.max(F.when(F.col("name").isNull(), F.col("n"))).alias("n"),
        F.collect_list(F.when(F.col("name").isNotNull(), F.struct("name", "weight"))).alias("entries")).select(
        "user_id", F.col("entries.name").alias("names"), F.transform("entries.weight", lambda w: w / F.col("n")).alias("weights"))
    blocks = max(1, -(-items.count() // BLOCK))
    parts = max(1, -(-ratings.select("user_id").distinct().count() // BLOCK))
    dealt = lambda key, n: F.pmod(F.xxhash64(key), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    known = rated.groupBy("user_id", dealt("business_id", blocks).alias("block")).agg(F.collect_list("business_id").alias("rated"))
    users = (profiles.withColumn("block", every(blocks)).join(known, ["user_id", "block"], "left")
             .withColumn("part", dealt("user_id", parts)))
    places = items.withColumn("block", dealt("business_id", blocks)).withColumn("part", every(parts))
    best = users.groupBy("block", "part").cogroup(places.groupBy("block", "part")).applyInPandas(
        lambda left, right: _nearest(k)(left, right), NEAREST)
    w = Window.partitionBy("user_id").orderBy("distance", "business_id")
    return best.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k).select("user_id", "rank", "business_id", "distance")


def taste_recommendations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The businesses most like the average of those each reviewer rated, weighted by stars."""
    items = (businesses(spark, data_dir).dropDuplicates(["business_id"])
             .select("business_id", F.array_distinct(F.array_compact("categories")).alias("categories")).filter(F.size("categories") > 0))
    ratings = (reviews(spark, data_dir, "user_id", "business_id", "stars").dropna(subset=["user_id", "stars"])
               .groupBy("user_id", "business_id").agg(F.avg("stars").alias("rating")))
    return nearest_to_taste(ratings, items, k)


TASTE_RECOMMENDATIONS_SQL = """
WITH b AS (SELECT DISTINCT ON (business_id) business_id, list_distinct(categories) AS cs FROM businesses
           WHERE len(list_distinct(categories)) > 0),
e AS (SELECT business_id, unnest(cs) AS c FROM b),
r AS (SELECT user_id, business_id, avg(stars) AS rating
      FROM (SELECT DISTINCT ON (review_id) * FROM reviews) JOIN b USING (business_id)
      WHERE user_id IS NOT NULL AND stars IS NOT NULL GROUP BY 1, 2),
n AS (SELECT user_id, count(*) AS n FROM r GROUP BY 1),
p AS (SELECT user_id, c, sum(0.2 * rating) / any_value(n) AS w FROM r JOIN e USING (business_id) JOIN n USING (user_id) GROUP BY 1, 2),
l AS (SELECT user_id, sum(w * w) AS l FROM p GROUP BY 1),
s AS (SELECT user_id, business_id, sum(w) AS s FROM p JOIN e USING (c) GROUP BY 1, 2),
d AS (SELECT l.user_id, b.business_id, round(sqrt(greatest(l + len(cs) - 2 * coalesce(s, 0), 0)), 6) AS distance
      FROM l CROSS JOIN b LEFT JOIN s USING (user_id, business_id) ANTI JOIN r USING (user_id, business_id)),
o AS (SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY distance, business_id) AS INTEGER) AS rank FROM d)
SELECT user_id, rank, business_id, distance FROM o WHERE rank <= 10
"""
