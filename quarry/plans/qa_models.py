"""Models over the Q&A site: tag embeddings, tag clusters and a multi-label tag classifier."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Word2Vec
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import ALNUM, html_to_text, tag_list, tokens
from quarry.operators.ml import fit_counts
from quarry.plans.qa_site import QUESTION, posts
from quarry.session import scratch_path

SEED = 42
TAG_DIM = 100
MIN_TAG_COUNT = 5
SPLIT_DATE = "2016-01-01"   # questions before this date train the tag classifier


def _tag_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    q = posts(spark, data_dir, "post_type_id", "tags").filter(
        (F.col("post_type_id") == QUESTION) & F.col("tags").isNotNull())
    return q.select(F.array_distinct(tag_list("tags")).alias("tags"))  # a tag repeated on one question counts once


def fit_tag_vectors(spark: SparkSession, data_dir: str, dim: int = TAG_DIM, min_count: int = MIN_TAG_COUNT):
    """Word2Vec over the tag lists of questions: tags that share questions get close vectors."""
    docs = _tag_docs(spark, data_dir)
    w2v = Word2Vec(vectorSize=dim, minCount=min_count, seed=SEED, inputCol="tags", outputCol="__v",
                   windowSize=5, maxIter=5)
    return w2v.fit(docs)


def tag_synonyms(spark: SparkSession, data_dir: str, tag: str = "regression", n: int = 25) -> DataFrame:
    """The ``n`` tags closest to ``tag`` by cosine of learned tag vectors (empty if the tag is too rare)."""
    model = fit_tag_vectors(spark, data_dir)
    vocab = model.getVectors()
    if vocab.filter(F.col("word") == tag).limit(1).count() == 0:
        return spark.createDataFrame([], "tag string, similarity double")
    return model.findSynonyms(tag, n).select(F.col("word").alias("tag"), F.col("similarity").cast("double"))


def tag_vector_clusters(spark: SparkSession, data_dir: str, ks=range(2, 11)) -> DataFrame:
    """K-means of the learned tag vectors for a range of k, with the within-cluster squared error."""
    vectors = fit_tag_vectors(spark, data_dir).getVectors().select("word", F.col("vector").alias("features")).persist()
    n = vectors.count()

    def fit(k):
        model = KMeans(k=k, seed=SEED, featuresCol="features").fit(vectors)
        return int(k), float(model.summary.trainingCost), int(n)

    # The fits for different k are independent jobs: run them concurrently.
    with ThreadPoolExecutor(max_workers=4) as pool:
        rows = list(pool.map(fit, [k for k in ks if k <= n]))
    vectors.unpersist()
    return spark.createDataFrame(rows, "k int, sse double, tags int")


def _question_text(spark: SparkSession, data_dir: str) -> DataFrame:
    q = posts(spark, data_dir, "post_type_id", "tags", "body", "creation_date").filter(
        F.col("post_type_id") == QUESTION)
    return q.select(F.col("id").alias("post_id"), "creation_date",
                    F.coalesce(F.array_distinct(tag_list("tags")), F.array().cast("array<string>")).alias("tags"),
                    tokens(html_to_text(F.col("body"), drop_code=False), ALNUM).alias("words"))


def tag_classifier(spark: SparkSession, data_dir: str, n_tags: int = 100, split: str = SPLIT_DATE,
                   reg: float = 0.01, max_iter: int = 15, parallelism: int = 8, rows_per_partition: int = 200_000) -> DataFrame:
    """One binary logistic model per common tag, trained on earlier questions, scored on later ones.

    Counts of every word are computed once, sized into partitions of about
    ``rows_per_partition`` rows and cached; the per-tag fits then run as
    concurrent Spark jobs over that cache.  Each fit writes its coefficients,
    so only the models being fitted are in memory.  They form a model-sized
    ``(tag, word, coef)`` table that scores every test question in one sparse
    join, giving ``p_absent`` for each (tag, test question).
    """
    qs = _question_text(spark, data_dir).persist()
    top = (qs.select(F.explode("tags").alias("tag")).groupBy("tag").agg(F.count(F.lit(1)).alias("n"))
             .orderBy(F.col("n").desc(), "tag").limit(n_tags))
    tags = [r.tag for r in top.collect()]
    if not tags:
        qs.unpersist()
        return spark.createDataFrame([], "tag string, post_id bigint, p_absent double")
    cut = F.lit(split).cast("timestamp_ntz")
    train_q = qs.filter(F.col("creation_date") < cut)
    cv = fit_counts(train_q, "words", "features")
    words = pa.array(cv.stages[0].vocabulary, pa.string())
    path = scratch_path(spark, "tag-models")
    n_train = train_q.count()
    parts = max(1, -(-n_train // rows_per_partition))
    train = cv.transform(train_q).select("tags", "features").repartition(parts).persist()
    train.count()

    def fit(numbered):
        number, tag = numbered
        labelled = train.withColumn("label", F.array_contains("tags", tag).cast("double"))
        lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=reg, tol=1e-4)
        model = lr.fit(labelled)
        coefs = model.coefficients.toArray()
        used = np.flatnonzero(coefs)
        table = pa.table({"tag": pa.array([tag] * len(used), pa.string()), "word": words.take(pa.array(used)), "coef": coefs[used]})
        spark.createDataFrame(table).coalesce(1).write.parquet(f"{path}/{number}")
        return tag, float(model.intercept)

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        fitted = list(pool.map(fit, enumerate(tags)))
    train.unpersist()
    coefs = spark.read.schema("tag string, word string, coef double").parquet(*[f"{path}/{i}" for i in range(len(tags))])
    intercepts = spark.createDataFrame(fitted, "tag string, intercept double")
    test_q = qs.filter(F.col("creation_date") >= cut)
    counts = (test_q.select("post_id", F.explode("words").alias("word"))
              .groupBy("post_id", "word").agg(F.count(F.lit(1)).alias("n")))
    margins = (counts.join(coefs, "word").groupBy("post_id", "tag")
               .agg(F.sum(F.col("n") * F.col("coef")).alias("__m")))
    # Every test question gets one row per modelled tag: a fixed fan-out of n_tags.
    every = test_q.select("post_id", F.explode(F.array(*[F.lit(t) for t in tags])).alias("tag"))
    return (every.join(F.broadcast(intercepts), "tag").join(margins, ["post_id", "tag"], "left")
            .select("tag", "post_id",
                    (1.0 / (1.0 + F.exp(F.col("intercept") + F.coalesce("__m", F.lit(0.0))))).alias("p_absent")))


def tag_classifier_auc(spark: SparkSession, data_dir: str, n_tags: int = 100, split: str = SPLIT_DATE) -> DataFrame:
    """ROC AUC of each tag model on the later (test) questions, with their positive and negative counts."""
    from quarry.operators.evaluation import roc_auc
    scored = tag_classifier(spark, data_dir, n_tags=n_tags, split=split)
    actual = (_question_text(spark, data_dir).select("post_id", "tags"))
    labelled = scored.join(actual, "post_id").select(
        "tag", (1.0 - F.col("p_absent")).alias("p_present"),
        F.array_contains("tags", F.col("tag")).cast("int").alias("present"))
    return roc_auc(labelled, "present", "p_present", keys=["tag"])
