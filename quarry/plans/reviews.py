"""Business and review reports: city rankings, rating baselines, text statistics.

Cities come with case and trailing-space variants, so every city key is
trimmed and lower-cased.  Reviews may be repeated (same review_id) and are
heavily skewed towards a few businesses and reviewers, so per-business
figures are aggregated before they meet the business table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import LETTERS_APOSTROPHE, tokens
from quarry.operators.features import flatten_json_features, list_indicators
from quarry.operators.ordered import ks_distance, rank_within_groups
from quarry.operators.relational import top_k_per_group
from quarry.sources.tables import read_table

RESTAURANTS = "Restaurants"
PRIOR_MEAN, PRIOR_WEIGHT = 3.0, 5   # Bayesian rating: shrink toward 3 stars with the weight of 5 reviews
COLLOCATION_PRIOR = 90               # added to each word count in the pair score
DEFAULT_STARS = 3.5                  # city-model prediction for cities with no open business


def city_key(col: str = "city"):
    return F.lower(F.trim(F.col(col)))


def businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "businesses")


def reviews(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    """Reviews distinct by review_id (copies are identical)."""
    r = read_table(spark, data_dir, "reviews")
    if cols:
        r = r.select("review_id", *[c for c in cols if c != "review_id"])
    return r.dropDuplicates(["review_id"])


# --- city reports ------------------------------------------------------------------

def city_review_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank of each business by review count within its city, and its share of the city's reviews."""
    b = businesses(spark, data_dir).select("business_id", city_key().alias("city"), "review_count")
    totals = b.groupBy("city").agg(F.sum("review_count").alias("__total"))
    # Ranked without a per-city window, so one city holding a large share of
    # businesses is still spread over many tasks.
    ranked = rank_within_groups(b, "city", "review_count", "business_id")
    return ranked.join(totals, "city").select("business_id", "city", "rank",
                                              F.try_divide("review_count", "__total").alias("share"))


CITY_REVIEW_SHARE_SQL = """
SELECT business_id, lower(trim(city)) AS city,
       CAST(row_number() OVER (PARTITION BY lower(trim(city)) ORDER BY review_count DESC, business_id) AS INTEGER) AS rank,
       review_count / sum(review_count) OVER (PARTITION BY lower(trim(city))) AS share
FROM businesses
"""


def top_categories_per_city(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` commonest categories of each city."""
    b = businesses(spark, data_dir).select("business_id", city_key().alias("city"), "categories")
    per = (b.select("city", F.explode(F.array_distinct("categories")).alias("category"))
            .groupBy("city", "category").agg(F.count(F.lit(1)).alias("businesses")))
    ranked = top_k_per_group(per, ["city"], [F.col("businesses").desc(), F.col("category")], k)
    return ranked.select("city", F.col("rank").cast("int"), "category", "businesses")


TOP_CATEGORIES_PER_CITY_SQL = """
WITH c AS (SELECT DISTINCT business_id, lower(trim(city)) AS city, unnest(categories) AS category FROM businesses),
n AS (SELECT city, category, count(*) AS businesses FROM c GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY city ORDER BY businesses DESC, category) AS rank FROM n)
SELECT city, CAST(rank AS INTEGER) AS rank, category, businesses FROM r WHERE rank <= 3
"""


def city_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Businesses and mean stars per city."""
    b = businesses(spark, data_dir)
    return b.groupBy(city_key().alias("city")).agg(F.count(F.lit(1)).alias("businesses"),
                                                   F.avg("stars").alias("avg_stars"))


CITY_AVG_SQL = """
SELECT lower(trim(city)) AS city, count(*) AS businesses, avg(stars) AS avg_stars FROM businesses GROUP BY 1
"""


def city_model_predictions(b: DataFrame, default: float = DEFAULT_STARS) -> DataFrame:
    """Mean stars of each city's open businesses, applied to every business."""
    fitted = (b.filter(F.col("is_open") == 1).groupBy(city_key().alias("__city"))
               .agg(F.avg("stars").alias("__mean")))
    scored = b.withColumn("__city", city_key()).join(fitted, "__city", "left")
    return scored.select("business_id", F.coalesce("__mean", F.lit(default)).alias("predicted"), "stars")


def city_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict stars as the mean of the city's open businesses (3.5 when it has none)."""
    return city_model_predictions(businesses(spark, data_dir)).select("business_id", "predicted")


_CITY_MODEL_CTE = """
fitted AS (SELECT lower(trim(city)) AS city, avg(stars) AS m FROM businesses WHERE is_open = 1 GROUP BY 1),
pred AS (SELECT b.business_id, coalesce(f.m, 3.5) AS predicted, b.stars
         FROM businesses b LEFT JOIN fitted f ON f.city = lower(trim(b.city)))
"""

CITY_MODEL_SQL = "WITH " + _CITY_MODEL_CTE + "SELECT business_id, predicted FROM pred"


def regression_metrics(df: DataFrame, label: str, pred: str) -> DataFrame:
    """MAE, MSE, RMSE and R² (null if all labels are equal) in one aggregate."""
    err = F.col(pred) - F.col(label)
    m = df.agg(F.avg(F.abs(err)).alias("mae"), F.avg(err * err).alias("mse"),
               F.sum(err * err).alias("__sse"), F.var_pop(label).alias("__var"), F.count(F.lit(1)).alias("__n"))
    return m.select("mae", "mse", F.sqrt("mse").alias("rmse"),
                    (1 - F.try_divide("__sse", F.col("__var") * F.col("__n"))).alias("r2"))


def city_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of the city-mean predictions against actual stars."""
    return regression_metrics(city_model_predictions(businesses(spark, data_dir)), "stars", "predicted")


CITY_MODEL_METRICS_SQL = "WITH " + _CITY_MODEL_CTE + """
SELECT avg(abs(predicted - stars)) AS mae, avg((predicted - stars) ^ 2) AS mse,
       sqrt(avg((predicted - stars) ^ 2)) AS rmse,
       1 - sum((predicted - stars) ^ 2) / (var_pop(stars) * count(*)) AS r2
FROM pred
"""


# --- features --------------------------------------------------------------------------

def category_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator rows ``(business_id, category, 1)`` for each business's categories."""
    return list_indicators(businesses(spark, data_dir), "business_id", "categories")


CATEGORY_ONE_HOT_SQL = """
SELECT DISTINCT business_id, unnest(categories) AS feature, 1 AS value FROM businesses
"""


def attribute_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric features flattened from each business's nested attribute JSON."""
    return flatten_json_features(businesses(spark, data_dir), "business_id", "attributes")


# --- review statistics ----------------------------------------------------------------

def bayesian_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean stars per business shrunk toward 3 with the weight of five reviews."""
    r = reviews(spark, data_dir, "business_id", "stars")
    return r.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        ((F.sum("stars") + PRIOR_MEAN * PRIOR_WEIGHT) / (F.count(F.lit(1)) + PRIOR_WEIGHT)).alias("rating"))


_DISTINCT_REVIEWS = "dr AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY review_id) AS __rn FROM reviews) WHERE __rn = 1)"

BAYESIAN_RATING_SQL = "WITH " + _DISTINCT_REVIEWS + """
SELECT business_id, count(*) AS reviews, (sum(stars) + 15.0) / (count(*) + 5) AS rating FROM dr GROUP BY 1
"""


def restaurant_review_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kolmogorov-Smirnov distance between star distributions of restaurant and other reviews."""
    r = reviews(spark, data_dir, "business_id", "stars")
    # Collapse the review side to (business, stars) counts before the join,
    # so a business with a huge share of reviews is one row per star level.
    per = r.groupBy("business_id", "stars").agg(F.count(F.lit(1)).alias("n"))
    kind = businesses(spark, data_dir).select(
        "business_id", F.array_contains("categories", RESTAURANTS).alias("restaurant"))
    joined = per.join(kind, "business_id")
    return ks_distance(joined, "stars", "restaurant", True, False, weight="n")


RESTAURANT_REVIEW_KS_SQL = "WITH " + _DISTINCT_REVIEWS + """,
j AS (SELECT r.stars, list_contains(b.categories, 'Restaurants') AS g FROM dr r JOIN businesses b USING (business_id)),
n AS (SELECT count(*) FILTER (WHERE g) AS n1, count(*) FILTER (WHERE NOT g) AS n2 FROM j),
s AS (SELECT DISTINCT stars FROM j),
cdf AS (SELECT s.stars,
               (SELECT count(*) FROM j WHERE g AND j.stars <= s.stars) AS c1,
               (SELECT count(*) FROM j WHERE NOT g AND j.stars <= s.stars) AS c2 FROM s)
SELECT n.n1, n.n2, coalesce(max(abs(c1 / n.n1 - c2 / n.n2)), 0.0) AS d FROM cdf, n GROUP BY n.n1, n.n2
"""


def food_bigrams(spark: SparkSession, data_dir: str, k: int = 100, min_reviews: int = 20,
                 prior: int = COLLOCATION_PRIOR) -> DataFrame:
    """Word pairs most specific to restaurant reviews: ``c12 / ((c1 + prior)(c2 + prior))``."""
    rest = businesses(spark, data_dir).filter(F.array_contains("categories", RESTAURANTS)).select("business_id")
    r = reviews(spark, data_dir, "business_id", "text").join(rest, "business_id", "left_semi")
    toks = r.select("review_id", tokens("text", LETTERS_APOSTROPHE).alias("t")).persist()
    words = toks.select(F.explode("t").alias("w")).groupBy("w").agg(F.count(F.lit(1)).alias("c"))
    idx = F.sequence(F.lit(1), F.size("t") - 1)
    pairs = (toks.filter(F.size("t") >= 2)
             .select("review_id", F.explode(F.transform(idx, lambda i: F.struct(
                 F.element_at("t", i).alias("first"), F.element_at("t", i + 1).alias("second")))).alias("p"))
             .select("review_id", "p.first", "p.second"))
    counted = pairs.groupBy("first", "second").agg(F.count(F.lit(1)).alias("c12"),
                                                   F.count_distinct("review_id").alias("reviews"))
    counted = counted.filter(F.col("reviews") >= min_reviews)
    c1 = words.select(F.col("w").alias("first"), F.col("c").alias("c1"))
    c2 = words.select(F.col("w").alias("second"), F.col("c").alias("c2"))
    scored = counted.join(c1, "first").join(c2, "second").select(
        "first", "second", (F.col("c12") / ((F.col("c1") + prior) * (F.col("c2") + prior))).alias("score"), "reviews")
    return scored.orderBy(F.col("score").desc(), "first", "second").limit(k)


FOOD_BIGRAMS_SQL = "WITH " + _DISTINCT_REVIEWS + """,
t AS (SELECT review_id, regexp_extract_all(lower(text), '[\\p{L}'']+') AS w FROM dr
      WHERE business_id IN (SELECT business_id FROM businesses WHERE list_contains(categories, 'Restaurants'))),
wc AS (SELECT w, count(*) AS c FROM (SELECT unnest(w) AS w FROM t) GROUP BY w),
p AS (SELECT review_id, w[i] AS first, w[i + 1] AS second FROM t, range(1, len(w)) r(i) WHERE len(w) >= 2),
pc AS (SELECT first, second, count(*) AS c12, count(DISTINCT review_id) AS reviews FROM p GROUP BY 1, 2
       HAVING count(DISTINCT review_id) >= 20)
SELECT first, second, c12 / ((a.c + 90) * (b.c + 90)) AS score, reviews
FROM pc JOIN wc a ON a.w = pc.first JOIN wc b ON b.w = pc.second
ORDER BY score DESC, first, second LIMIT 100
"""


def reviewer_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each reviewer's stars lie from the smoothed ratings of the businesses they reviewed."""
    r = reviews(spark, data_dir, "business_id", "user_id", "stars")
    rated = r.join(bayesian_rating(spark, data_dir).select("business_id", "rating"), "business_id")
    off = F.col("stars") - F.col("rating")
    settled = lambda value: F.when(F.abs(value) < 1e-9, 0.0).otherwise(value)
    return rated.groupBy("user_id").agg(F.count(F.lit(1)).alias("reviews"), settled(F.avg(off)).alias("mean_deviation"),
                                        settled(F.sqrt(F.avg(off * off))).alias("rms_deviation"))


REVIEWER_CONSISTENCY_SQL = "WITH " + _DISTINCT_REVIEWS + """,
b AS (SELECT business_id, (sum(stars) + 15.0) / (count(*) + 5) AS rating FROM dr GROUP BY 1)
SELECT user_id, count(*) AS reviews, avg(stars - rating) AS mean_deviation, sqrt(avg((stars - rating) ^ 2)) AS rms_deviation
FROM dr JOIN b USING (business_id) GROUP BY user_id
"""


def review_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews per month and map cell of a hundredth of a degree, with the cell's share of the month.

    Reviews are counted per business and month before they meet the map.
    """
    month = F.trunc("review_date", "month").alias("month")
    counts = reviews(spark, data_dir, "business_id", "review_date").groupBy("business_id", month).agg(F.count("*").alias("n"))
    cell = lambda c: F.floor(F.col(c) * 100.0).cast("long")
    places = businesses(spark, data_dir).where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)).select(
        "business_id", cell("latitude").alias("cell_y"), cell("longitude").alias("cell_x"))
    cells = counts.join(places, "business_id").groupBy("cell_y", "cell_x", "month").agg(
        F.sum("n").alias("reviews"), F.count("*").alias("businesses"))
    months = cells.groupBy("month").agg(F.sum("reviews").alias("all"))
    return cells.join(months, "month").select("cell_y", "cell_x", "month", "reviews", "businesses", (F.col("reviews") / F.col("all")).alias("share"))


REVIEW_HEATMAP_SQL = """
WITH r AS (SELECT review_id, min(business_id) AS business_id, CAST(date_trunc('month', min(review_date)) AS DATE) AS month FROM reviews GROUP BY 1),
c AS (SELECT CAST(floor(latitude * 100) AS BIGINT) AS cell_y, CAST(floor(longitude * 100) AS BIGINT) AS cell_x, month,
             count(*) AS reviews, count(DISTINCT business_id) AS businesses
      FROM r JOIN businesses USING (business_id) WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 GROUP BY 1, 2, 3)
SELECT *, reviews / sum(reviews) OVER (PARTITION BY month) AS share FROM c
"""
