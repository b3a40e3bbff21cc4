"""Star-rating models for businesses and reviews, clustering, and recommenders.

Business models predict a business's stars from its city, location,
categories and attributes, then blend the four.  Review models predict a
review's stars from its text.  Recommenders suggest businesses to reviewers.
Every model is fitted with MLlib or with grouped aggregates on Spark.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.distributions import t_p_value
from quarry.functions.text import LETTERS_APOSTROPHE
from quarry.operators import ml
from quarry.operators.features import flatten_json_features, to_sparse_vectors
from quarry.operators.ordered import number_keys
from quarry.plans.loan_amounts import staged_features
from quarry.plans.reviews import businesses, city_model_predictions, reviews
from quarry.session import scratch_path

NEIGHBOURS = 20           # neighbours averaged by the location model
LOCATION_CLUSTERS = 8
SEED = 42
TASK_USERS = 4096         # reviewers matched with all businesses in one task
USER_BLOCK = 256          # reviewers, and businesses, rated at once
ITEM_BLOCK = 4096


# --- business star models -------------------------------------------------------------

def lat_long_predictions(b: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    nn = ml.grid_knn(b, "business_id", "latitude", "longitude", "stars", k)
    return nn.groupBy("business_id").agg(F.avg("value").alias("predicted"))


def lat_long_knn(spark: SparkSession, data_dir: str, k: int = NEIGHBOURS) -> DataFrame:
    """Mean stars of each business's ``k`` nearest other businesses by latitude and longitude."""
    return lat_long_predictions(businesses(spark, data_dir), k)


LAT_LONG_KNN_SQL = """
WITH p AS (SELECT a.business_id, b.stars,
                  row_number() OVER (PARTITION BY a.business_id
                                     ORDER BY (a.latitude - b.latitude) ^ 2 + (a.longitude - b.longitude) ^ 2,
                                              b.business_id) AS rn
           FROM businesses a JOIN businesses b ON a.business_id <> b.business_id)
SELECT business_id, avg(stars) AS predicted FROM p WHERE rn <= 20 GROUP BY business_id
"""


def _category_vectors(b: DataFrame):
    cv = CountVectorizer(inputCol="categories", outputCol="features", binary=True, minDF=1.0).fit(b)
    return cv.transform(b)


def category_predictions(b: DataFrame) -> DataFrame:
    data = _category_vectors(b.select("business_id", F.array_distinct("categories").alias("categories"), "stars"))
    model = ml.fit_ridge_cv(data, "features", "stars")
    return model.transform(data).select("business_id", "predicted")


def category_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge regression of stars on category indicators, penalty chosen by cross-validation."""
    return category_predictions(businesses(spark, data_dir))


def attribute_predictions(b: DataFrame) -> DataFrame:
    long = flatten_json_features(b, "business_id", "attributes")
    vectors, size, _ = to_sparse_vectors(long, "business_id")
    empty = F.udf(lambda: SparseVector(size, [], []), VectorUDT())
    data = (b.select("business_id", "stars").join(vectors, "business_id", "left")
             .withColumn("features", F.coalesce("features", empty())))
    model = ml.fit_ridge_cv(data, "features", "stars")
    return model.transform(data).select("business_id", "predicted")


def attribute_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge regression of stars on flattened attribute features (absent features are 0)."""
    return attribute_predictions(businesses(spark, data_dir))


def full_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear blend of the city, location, category and attribute predictions, fitted to stars."""
    b = businesses(spark, data_dir).persist()
    parts = {
        "city": city_model_predictions(b).select("business_id", "predicted"),
        "location": lat_long_predictions(b),
        "category": category_predictions(b),
        "attribute": attribute_predictions(b),
    }
    data = b.select("business_id", "stars")
    for name, p in parts.items():
        data = data.join(p.withColumnRenamed("predicted", name), "business_id", "left")
    mean_stars = b.select(F.avg("stars")).first()[0]
    # The blend reads the parts several times: written once, they are not computed anew each time.
    data = staged_features(data.fillna({name: mean_stars for name in parts}), "star-predictions")
    b.unpersist()
    assembled = VectorAssembler(inputCols=list(parts), outputCol="features").transform(data)
    model = ml.fit_ridge(assembled, "features", "stars", reg=0.0)
    out = model.transform(assembled).select("business_id", "predicted")
    return out


def business_location_clusters(spark: SparkSession, data_dir: str, k: int = LOCATION_CLUSTERS) -> DataFrame:
    """K-means clusters (k = 8, seed 42) of business latitude and longitude."""
    b = businesses(spark, data_dir).select("business_id", "latitude", "longitude").dropna()
    data = VectorAssembler(inputCols=["latitude", "longitude"], outputCol="features").transform(b)
    model = KMeans(k=k, seed=SEED, featuresCol="features", predictionCol="cluster").fit(data)
    return model.transform(data).select("business_id", F.col("cluster").cast("int"))


def similar_businesses(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For each business, the ``k`` others with the most similar category sets (cosine)."""
    m = businesses(spark, data_dir).select("business_id", F.explode(F.array_distinct("categories")).alias("category"))
    return ml.set_cosine_top_k(m, "business_id", "category", k)


SIMILAR_BUSINESSES_SQL = """
WITH m AS (SELECT DISTINCT business_id, unnest(categories) AS category FROM businesses),
n AS (SELECT business_id, count(*) AS n FROM m GROUP BY 1),
s AS (SELECT a.business_id, b.business_id AS other_id, count(*) AS shared
      FROM m a JOIN m b ON a.category = b.category AND a.business_id <> b.business_id GROUP BY 1, 2),
c AS (SELECT s.business_id, s.other_id, s.shared / sqrt(na.n * nb.n) AS similarity
      FROM s JOIN n na ON na.business_id = s.business_id JOIN n nb ON nb.business_id = s.other_id),
r AS (SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY similarity DESC, other_id) AS rank FROM c)
SELECT business_id, other_id, similarity, CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= 5
"""


# --- review text models -----------------------------------------------------------------

def _review_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews(spark, data_dir, "text", "stars", "business_id", "user_id")


def fit_text_model(train: DataFrame, kind: str = "tfidf", reg: float = 0.1) -> PipelineModel:
    """A saveable pipeline from review text to predicted stars.

    ``kind`` is ``counts`` (word counts), ``tfidf`` (smoothed TF-IDF of words)
    or ``bigrams`` (TF-IDF of words and adjacent word pairs).
    """
    stages = ml.tokenizer_stage("text", "tokens", LETTERS_APOSTROPHE, bigrams=(kind == "bigrams"))
    prepared = PipelineModel(stages=stages).transform(train)
    tokens = "tokens_12" if kind == "bigrams" else "tokens"
    if kind == "counts":
        feats = ml.fit_counts(prepared, tokens, "features")
    else:
        feats = ml.fit_smooth_tfidf(prepared, tokens, "features")
    featurised = feats.transform(prepared).persist()
    reg_model = ml.fit_ridge(featurised, "features", "stars", reg=reg)
    featurised.unpersist()
    return PipelineModel(stages=[*stages, *feats.stages, reg_model])


def _text_predictions(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    r = _review_frame(spark, data_dir).persist()
    model = fit_text_model(r, kind)
    return model.transform(r).select("review_id", "predicted")


def review_bag_of_words_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge regression of review stars on word counts of the review text."""
    return _text_predictions(spark, data_dir, "counts")


def review_tfidf_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge regression of review stars on smoothed TF-IDF word weights."""
    return _text_predictions(spark, data_dir, "tfidf")


def review_bigram_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge regression of review stars on TF-IDF weights of words and adjacent word pairs."""
    return _text_predictions(spark, data_dir, "bigrams")


def review_model_reload(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Fit the TF-IDF review model, save it, reload it, and score with both copies."""
    r = _review_frame(spark, data_dir).persist()
    model = fit_text_model(r, "tfidf")
    path = path or scratch_path(spark, "review-model")
    model.write().overwrite().save(path)
    reloaded = PipelineModel.load(path)
    before = model.transform(r).select("review_id", F.col("predicted").alias("predicted_before"))
    after = reloaded.transform(r).select("review_id", F.col("predicted").alias("predicted_after"))
    return before.join(after, "review_id")


# --- sampling, experiments ------------------------------------------------------------

def rebalance(df: DataFrame, label: str, method: str = "under", seed: int = SEED, key: str | None = None) -> DataFrame:
    """Sample each class of ``label`` toward equal size.

    ``under`` keeps each row of a class with probability ``smallest / size``;
    ``over`` repeats each row ``largest / size`` times (the fraction as a
    Bernoulli draw).  Draws come from a hash of ``key`` (or a seeded random
    number), so reruns give the same sample.  Adds ``copy`` for repeated rows.
    """
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("__n"))
    target = counts.select(F.min("__n") if method == "under" else F.max("__n")).scalar()
    u = ((F.abs(F.xxhash64(F.col(key), F.lit(seed))) % 1_000_000) / 1_000_000.0) if key else F.rand(seed)
    with_n = df.join(F.broadcast(counts), label)  # dealt out by class, all rows would meet in a few tasks
    if method == "under":
        return with_n.filter(u < target / F.col("__n")).drop("__n").withColumn("copy", F.lit(0))
    ratio = target / F.col("__n")
    reps = F.floor(ratio).cast("int") + F.when(u < ratio - F.floor(ratio), 1).otherwise(0)
    return (with_n.withColumn("copy", F.explode(F.sequence(F.lit(0), reps - 1)))
                  .drop("__n"))


def review_stars_rebalanced(spark: SparkSession, data_dir: str, method: str = "under") -> DataFrame:
    """Reviews under-sampled (or over-sampled) so every star level is about equally represented."""
    r = reviews(spark, data_dir, "stars", "business_id", "user_id")
    return rebalance(r, "stars", method, key="review_id").select("review_id", "stars", "copy")


def review_ab_test(spark: SparkSession, data_dir: str, salt: str = "arm") -> DataFrame:
    """Welch test of mean stars per reviewer between two hash-assigned arms.

    Each reviewer is assigned to arm A or B by a hash of their id; the unit of
    analysis is the reviewer (their mean stars), so heavy reviewers do not
    dominate.  One row with both arms' sizes and means, the difference, t,
    Welch degrees of freedom and the two-sided p-value; without any spread
    between reviewers the last three are null.
    """
    r = reviews(spark, data_dir, "user_id", "stars")
    per_user = r.groupBy("user_id").agg(F.avg("stars").alias("m"), F.count(F.lit(1)).alias("n"))
    arm = F.when(F.pmod(F.xxhash64("user_id", F.lit(salt)), F.lit(2)) == 0, "A").otherwise("B")
    s = per_user.groupBy(arm.alias("arm")).agg(F.count(F.lit(1)).alias("users"), F.sum("n").alias("reviews"),
                                               F.avg("m").alias("mean"), F.var_samp("m").alias("var"))
    a = s.filter(F.col("arm") == "A").select(*[F.col(c).alias(f"{c}_a") for c in ["users", "reviews", "mean", "var"]])
    b = s.filter(F.col("arm") == "B").select(*[F.col(c).alias(f"{c}_b") for c in ["users", "reviews", "mean", "var"]])
    # Each side holds one row; stacking them and taking the maximum of each
    # column folds them into one row without a join.
    one = a.unionByName(b, allowMissingColumns=True).agg(
        *[F.max(c).alias(c) for c in ["users_a", "reviews_a", "mean_a", "var_a", "users_b", "reviews_b", "mean_b", "var_b"]])
    se2a = F.try_divide("var_a", "users_a")
    se2b = F.try_divide("var_b", "users_b")
    t = F.try_divide(F.col("mean_a") - F.col("mean_b"), F.sqrt(se2a + se2b))
    dof = F.try_divide((se2a + se2b) ** 2, F.try_divide(se2a ** 2, F.col("users_a") - 1)
                       + F.try_divide(se2b ** 2, F.col("users_b") - 1))
    return one.select("users_a", "users_b", "reviews_a", "reviews_b", "mean_a", "mean_b",
                      (F.col("mean_a") - F.col("mean_b")).alias("difference"), t.alias("t"), dof.alias("dof"),
                      t_p_value(t, dof).alias("p_value"))


# --- recommenders -----------------------------------------------------------------------

def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    r = reviews(spark, data_dir, "user_id", "business_id", "stars")
    return r.groupBy("user_id", "business_id").agg(F.avg("stars").alias("rating"))


def baseline_biases(ratings: DataFrame, reg: float = 5.0, rounds: int = 3):
    """Global mean plus ridge-shrunk user and item effects, by alternating grouped means."""
    mu = ratings.select(F.avg("rating")).first()[0]
    items = ratings.groupBy("business_id").agg(
        (F.sum(F.col("rating") - mu) / (F.count(F.lit(1)) + reg)).alias("b_i"))
    users = None
    for _ in range(rounds):
        users = (ratings.join(items, "business_id")
                 .groupBy("user_id").agg((F.sum(F.col("rating") - mu - F.col("b_i")) / (F.count(F.lit(1)) + reg))
                                         .alias("b_u"))).persist()
        items = (ratings.join(users, "user_id")
                 .groupBy("business_id").agg((F.sum(F.col("rating") - mu - F.col("b_u")) / (F.count(F.lit(1)) + reg))
                                             .alias("b_i"))).persist()
    return mu, users, items


def _best_items(ids: np.ndarray, place_of: np.ndarray, bias: np.ndarray, factors: np.ndarray, k: int, pdf: pd.DataFrame) -> pd.DataFrame:
    """The ``k`` items of highest rating for some users, none that they have seen; ties go to the earlier item.

    Items are visited in the order of the most that they could reach with any of
    these users, until no later one can enter a user's best.  ``place_of`` gives the
    place of an item's number, -1 for items that are not here.
    """
    users = np.zeros((len(pdf), factors.shape[1]))
    for row, own in enumerate(pdf.uf):
        if own is not None:
            users[row] = own
    reach = bias + np.linalg.norm(factors, axis=1) * np.linalg.norm(users, axis=1).max() + 1e-9
    order = np.argsort(-reach, kind="stable")
    turn = np.empty(len(order), np.int64)
    turn[order] = np.arange(len(order))
    seen = [np.zeros(0, np.int64) if own is None else np.asarray(own, np.int64) for own in pdf.seen]
    seen_by, seen = np.repeat(np.arange(len(seen)), [len(own) for own in seen]), place_of[np.concatenate(seen)]
    seen_by, seen = seen_by[seen >= 0], turn[seen[seen >= 0]]
    best, item = np.full((len(pdf), k), -np.inf), np.zeros((len(pdf), k), np.int64)
    for start in range(0, len(order), ITEM_BLOCK):
        if best[:, -1].min() > reach[order[start]]:
            break
        part = order[start:start + ITEM_BLOCK]
        rating = users @ factors[part].T + bias[part]
        here = (seen >= start) & (seen < start + len(part))
        rating[seen_by[here], seen[here] - start] = -np.inf
        rating = np.hstack([best, rating])
        items = np.hstack([item, np.broadcast_to(part, (len(pdf), len(part)))])
        least = np.partition(rating, -k, axis=1)[:, -k]
        user, column = np.nonzero((rating >= least[:, None]) & (rating > -np.inf))
        ranked = np.lexsort((items[user, column], -rating[user, column], user))
        rank = np.arange(len(ranked)) - np.searchsorted(user, user[ranked])
        user, column, rank = user[ranked][rank < k], column[ranked][rank < k], rank[rank < k]
        best, item = np.full_like(best, -np.inf), np.zeros_like(item)
        best[user, rank], item[user, rank] = rating[user, column], items[user, column]
    user, rank = np.nonzero(best > -np.inf)
    return pd.DataFrame({"user_id": pdf.user_id.to_numpy()[user], "business_id": ids[item[user, rank]],
                         "predicted": best[user, rank] + pdf.b_u.to_numpy()[user]})


def user_recommendations(spark: SparkSession, data_dir: str, k: int = 10, rank: int = 10,
                         max_broadcast_items: int = 200_000) -> DataFrame:
    """Top-``k`` unreviewed businesses per reviewer: mean + biases + ALS factors of the residuals.

    Scoring needs every (user, business) pair.  Item factors are broadcast in
    chunks of at most ``max_broadcast_items`` (a checked bound); each chunk is
    matched with all users, some users at a time, keeping a per-user top-k, and
    the chunk winners are merged.  Cold users or items add 0.
    """
    ratings = _ratings(spark, data_dir).persist()
    mu, users, items = baseline_biases(ratings)
    resid = (ratings.join(users, "user_id").join(items, "business_id")
             .select("user_id", "business_id", (F.col("rating") - mu - F.col("b_u") - F.col("b_i")).alias("r")))
    # ALS needs integer ids; each reviewer and business has its own, so none share factors.
    uidx = number_keys(ratings, "user_id", "u")
    iidx = number_keys(ratings, "business_id", "i")
    data = resid.join(uidx, "user_id").join(iidx, "business_id").select("u", "i", "r")
    als = ALS(userCol="u", itemCol="i", ratingCol="r", rank=rank, regParam=0.1, maxIter=10, seed=SEED,
              coldStartStrategy="nan", nonnegative=False)
    model = als.fit(data)
    uf = model.userFactors.select(F.col("id").alias("u"), F.col("features").alias("uf"))
    itf = model.itemFactors.select(F.col("id").alias("i"), F.col("features").alias("vf"))
    user_side = (uidx.join(users, "user_id", "left").join(uf, "u", "left")
                 .select("user_id", F.coalesce("b_u", F.lit(0.0)).alias("b_u"), "uf"))
    seen = ratings.join(iidx, "business_id").groupBy("user_id").agg(F.collect_set("i").alias("seen"))
    user_side = user_side.join(seen, "user_id", "left").repartition(max(1, -(-uidx.count() // TASK_USERS))).persist()
    item_side = (iidx.join(items, "business_id", "left")
                 .join(itf, "i", "left").select("business_id", "i", F.coalesce("b_i", F.lit(0.0)).alias("b_i"), "vf"))
    n_items = item_side.count()
    chunks = max(1, math.ceil(n_items / max_broadcast_items))
    item_side = item_side.withColumn("__chunk", F.pmod(F.xxhash64("business_id"), F.lit(chunks)))
    parts = []
    for c in range(chunks):
        local = item_side.filter(F.col("__chunk") == c).toPandas().sort_values("business_id")  # bounded by max_broadcast_items
        place_of = np.full(n_items, -1)
        place_of[local.i] = np.arange(len(local))
        vf = np.array([v if v is not None else [0.0] * rank for v in local.vf], dtype="float64").reshape(len(local), rank)
        bc = spark.sparkContext.broadcast((local.business_id.to_numpy(), place_of, mu + local.b_i.to_numpy(dtype="float64"), vf))

        def score(batches, bc=bc):
            for pdf in batches:
                for start in range(0, len(pdf), USER_BLOCK):
                    yield _best_items(*bc.value, k, pdf.iloc[start:start + USER_BLOCK])

        parts.append(user_side.mapInPandas(score, "user_id string, business_id string, predicted double"))
    cand = parts[0]
    for p in parts[1:]:
        cand = cand.unionByName(p)
    w = Window.partitionBy("user_id").orderBy(F.col("predicted").desc(), "business_id")
    return (cand.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
                .select("user_id", F.col("rank").cast("int"), "business_id", "predicted"))


def neighbor_recommendations(spark: SparkSession, data_dir: str, neighbours: int = 10, k: int = 10,
                             min_rating: float = 4.0) -> DataFrame:
    """Businesses the most cosine-similar other reviewers rated highly, ranked per reviewer.

    Reviewer vectors are mean-centred ratings; similarity is their cosine over
    shared businesses (block-wise, so popular businesses do not land in one
    task).  A candidate's score is the similarity-weighted mean of the
    neighbours' ratings of it, among those rated at least ``min_rating``;
    businesses the reviewer already rated are left out.
    """
    from quarry.operators.text import top_k_cosine
    ratings = _ratings(spark, data_dir)
    means = ratings.groupBy("user_id").agg(F.avg("rating").alias("__m"))
    centred = ratings.join(means, "user_id").select("user_id", F.col("business_id").alias("term"),
                                                    (F.col("rating") - F.col("__m")).alias("__c"))
    norm = F.sqrt(F.sum(F.col("__c") * F.col("__c")).over(Window.partitionBy("user_id")))
    weights = centred.select("user_id", "term", F.when(norm > 0, F.col("__c") / norm).otherwise(0.0).alias("weight"))
    sims = top_k_cosine(weights.filter(F.col("weight") != 0), "user_id", neighbours, other_col="neighbour")
    liked = ratings.filter(F.col("rating") >= min_rating).select(F.col("user_id").alias("neighbour"), "business_id", "rating")
    cand = sims.join(liked, "neighbour").groupBy("user_id", "business_id").agg(
        (F.sum(F.col("similarity") * F.col("rating")) / F.sum("similarity")).alias("score"),
        F.count(F.lit(1)).alias("neighbours"))
    cand = cand.join(ratings.select("user_id", "business_id"), ["user_id", "business_id"], "left_anti")
    w = Window.partitionBy("user_id").orderBy(F.col("score").desc(), F.col("neighbours").desc(), "business_id")
    return (cand.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
                .select("user_id", F.col("rank").cast("int"), "business_id", "score", "neighbours"))
