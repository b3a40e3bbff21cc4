"""Models that learn from a stream, one micro-batch at a time.

Model state is small (centroids; class-by-feature counts) and is written
after every micro-batch to a folder named by the batch id, so a replayed
batch rewrites the same folder and a restarted query continues from the
last state it wrote.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.errors import AnalysisException
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import LETTERS_APOSTROPHE, tag_list, tokens
from quarry.session import checkpoint_root
from quarry.streaming.runner import StreamRun, table_stream

SEED = 42


def _last_batch(spark: SparkSession, path: str, before: int | None = None):
    """The newest batch id and its state, or that of the batches before one: a replayed batch must not build on itself."""
    try:
        df = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None, None  # nothing written yet
    if before is not None:
        df = df.filter(F.col("batch_id") < before)
    last = df.select(F.max("batch_id")).first()[0]
    if last is None:
        return None, None
    return last, df.filter(F.col("batch_id") == last).drop("batch_id")


class StreamingKMeans:
    """Mini-batch k-means with forgetting.

    Each batch assigns its points to the nearest centre and moves every centre
    to ``(c·w·decay + Σx) / (w·decay + m)``, with ``w`` the centre's weight so
    far and ``m`` its points in the batch; older batches fade by ``decay``.
    """

    def __init__(self, k: int, dim: int, decay: float, state_path: str, features: str = "features"):
        self.k, self.dim, self.decay, self.path, self.features = k, dim, decay, state_path, features

    def _load(self, spark, batch_id):
        _, state = _last_batch(spark, self.path, batch_id)
        if state is None:
            return None, None
        rows = sorted(state.collect(), key=lambda r: r.cluster)
        return np.array([r.center for r in rows]), np.array([r.weight for r in rows])

    def update(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        pts = batch.select(vector_to_array(self.features).alias("x")).persist()
        centres, weights = self._load(spark, batch_id)
        if centres is None:
            seeds = (pts.select("x", F.xxhash64(F.col("x").cast("string"), F.lit(SEED)).alias("__h")).distinct()
                     .orderBy("__h").limit(self.k).collect())
            if not seeds:
                pts.unpersist()
                return
            centres = np.array([r.x for r in seeds], dtype="float64")
            weights = np.zeros(len(centres))
        dists = [F.aggregate(F.zip_with("x", F.array(*[F.lit(float(v)) for v in c]), lambda a, b: (a - b) * (a - b)),
                             F.lit(0.0), lambda acc, v: acc + v) for c in centres]
        nearest = F.array_min(F.array(*[F.struct(d.alias("d"), F.lit(j).alias("j")) for j, d in enumerate(dists)]))["j"]
        assigned = pts.select(nearest.alias("cluster"), F.col("x"))
        sums = (assigned.select("cluster", array_to_vector("x").alias("v"))
                .groupBy("cluster").agg(F.count(F.lit(1)).alias("m"), Summarizer.sum(F.col("v")).alias("s")).collect())
        pts.unpersist()
        new_c, new_w = centres.copy(), weights * self.decay
        for r in sums:
            j = r.cluster
            total = weights[j] * self.decay + r.m
            new_c[j] = (centres[j] * weights[j] * self.decay + r.s.toArray()) / total
            new_w[j] = total
        rows = [(int(j), float(new_w[j]), [float(v) for v in new_c[j]]) for j in range(len(new_c))]
        out = spark.createDataFrame(rows, "cluster int, weight double, center array<double>")
        out.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")


def question_tag_vectors(posts: DataFrame, dim: int) -> DataFrame:
    q = (posts.filter((F.col("post_type_id") == 1) & F.col("tags").isNotNull())
         .select("id", "tags").dropDuplicates(["id"])
         .select("id", tag_list("tags").alias("tag_list")))
    return HashingTF(numFeatures=dim, binary=True, inputCol="tag_list", outputCol="features").transform(q)


def stream_tag_kmeans(spark: SparkSession, data_dir: str, k: int = 5, dim: int = 64, decay: float = 0.9,
                      run: StreamRun | None = None, max_files_per_trigger: int | None = None,
                      folder: bool = False) -> DataFrame:
    """Centres of a forgetting mini-batch k-means over hashed question tag vectors from the posts stream."""
    run = run or StreamRun.fresh(spark, "tag-kmeans")
    learner = StreamingKMeans(k, dim, decay, run.output)
    vectors = question_tag_vectors(table_stream(spark, data_dir, "posts", max_files_per_trigger, folder), dim)
    q = (vectors.writeStream.foreachBatch(learner.update).option("checkpointLocation", run.checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    last, state = _last_batch(spark, run.output)
    if state is None:
        return spark.createDataFrame([], "cluster int, weight double, center array<double>, batch_id long")
    return state.withColumn("batch_id", F.lit(last).cast("long"))


class StreamingNaiveBayes:
    """Multinomial naive Bayes on hashed words, trained incrementally.

    The model is a table of counts per (class, hashed word) plus per-class
    document and word totals.  Each slice of a batch is scored with the model
    as it stands, then its counts are added (test-then-train evaluation).
    """

    def __init__(self, state_path: str, classes, buckets: int = 1 << 18, alpha: float = 1.0):
        self.path, self.classes, self.buckets, self.alpha = state_path, list(classes), buckets, alpha

    def _tokens(self, df: DataFrame) -> DataFrame:
        return (df.select("review_id", "label", F.explode(tokens("text", LETTERS_APOSTROPHE)).alias("w"))
                  .select("review_id", "label", F.pmod(F.xxhash64("w"), F.lit(self.buckets)).alias("b"))
                  .groupBy("review_id", "label", "b").agg(F.count(F.lit(1)).alias("tf")))

    def score(self, df: DataFrame, counts: DataFrame | None, priors: dict) -> DataFrame:
        """Predicted class per row (the most common class when no model exists yet)."""
        if counts is None or not priors:
            return df.select("review_id", "label", F.lit(self.classes[0]).alias("predicted"))
        toks = self._tokens(df)
        docs = sum(p["docs"] for p in priors.values())
        words_in_doc = toks.groupBy("review_id", "label").agg(F.sum("tf").alias("len"))
        per_class = F.explode(F.array(*[F.lit(c) for c in self.classes])).alias("cls")
        base_terms = []
        for c in self.classes:
            p = priors.get(c, {"docs": 0, "words": 0})
            lp = math.log((p["docs"] + 1) / (docs + len(self.classes)))
            unseen = math.log(self.alpha / (p["words"] + self.alpha * self.buckets))
            base_terms.append((c, lp, unseen))
        base = F.create_map(*[x for c, lp, _ in base_terms for x in (F.lit(c), F.lit(lp))])
        miss = F.create_map(*[x for c, _, u in base_terms for x in (F.lit(c), F.lit(u))])
        rows = words_in_doc.select("review_id", "label", "len", per_class)
        seen = (toks.join(counts, "b").groupBy("review_id", "cls")
                .agg(F.sum(F.col("tf") * (F.log(F.col("n") + self.alpha) - math.log(self.alpha))).alias("__s")))
        scored = rows.join(seen, ["review_id", "cls"], "left").select(
            "review_id", "label", "cls",
            (base[F.col("cls")] + F.col("len") * miss[F.col("cls")] + F.coalesce("__s", F.lit(0.0))).alias("ll"))
        best = scored.groupBy("review_id", "label").agg(F.max_by("cls", "ll").alias("predicted"))
        empty = df.join(words_in_doc.select("review_id"), "review_id", "left_anti").select(
            "review_id", "label", F.lit(max(priors, key=lambda c: priors[c]["docs"])).alias("predicted"))
        return best.unionByName(empty)

    def learn(self, df: DataFrame, counts: DataFrame | None, priors: dict):
        toks = self._tokens(df)
        add = toks.groupBy(F.col("label").alias("cls"), "b").agg(F.sum("tf").alias("n"))
        merged = add if counts is None else counts.unionByName(add).groupBy("cls", "b").agg(F.sum("n").alias("n"))
        stats = df.groupBy("label").agg(F.count(F.lit(1)).alias("docs")).collect()
        words = add.groupBy("cls").agg(F.sum("n").alias("w")).collect()
        new = {c: dict(v) for c, v in priors.items()}
        for r in stats:
            new.setdefault(r.label, {"docs": 0, "words": 0})["docs"] += r.docs
        for r in words:
            new.setdefault(r.cls, {"docs": 0, "words": 0})["words"] += r.w
        return merged, new


def stream_review_partial_fit(spark: SparkSession, data_dir: str, slice_by: str = "year",
                              run: StreamRun | None = None, max_files_per_trigger: int | None = None,
                              folder: bool = False) -> DataFrame:
    """Test-then-train naive Bayes star classifier over the reviews stream.

    Each micro-batch is cut into time slices (by review year), oldest first;
    each slice is scored with the model learned so far, then learned from.
    Returns one row per slice: batch, period, reviews, correct, accuracy.
    """
    run = run or StreamRun.fresh(spark, "review-nb")
    checkpoint_root(spark)
    learner = StreamingNaiveBayes(f"{run.output}/model", classes=[1, 2, 3, 4, 5])
    state = {"counts": None, "priors": {}}

    def load_state(batch_id: int) -> None:
        _, counts = _last_batch(spark, f"{run.output}/model", batch_id)
        _, pri = _last_batch(spark, f"{run.output}/priors", batch_id)
        state["counts"] = counts
        state["priors"] = {r.cls: {"docs": r.docs, "words": r.words} for r in pri.collect()} if pri is not None else {}

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        load_state(batch_id)
        data = batch.select("review_id", "text", F.col("stars").alias("label"),
                            F.year("review_date").alias("period")).persist()
        periods = sorted(r.period for r in data.select("period").distinct().collect())
        metrics = []
        for period in periods:
            part = data.filter(F.col("period") == period)
            pred = learner.score(part, state["counts"], state["priors"])
            m = pred.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("predicted") == F.col("label")).alias("ok")).first()
            metrics.append((int(batch_id), int(period), int(m.n), int(m.ok)))
            counts, priors = learner.learn(part, state["counts"], state["priors"])
            # A reliable checkpoint keeps the model's lineage one slice deep, so a
            # lost executor never replays earlier slices.
            state["counts"], state["priors"] = counts.checkpoint(eager=True), priors
        data.unpersist()
        if state["counts"] is not None:
            state["counts"].write.mode("overwrite").parquet(
                f"{run.output}/model/batch_id={batch_id}")
            spark.createDataFrame([(c, p["docs"], p["words"]) for c, p in state["priors"].items()],
                                  "cls int, docs long, words long").write.mode("overwrite").parquet(
                f"{run.output}/priors/batch_id={batch_id}")
        spark.createDataFrame(metrics, "batch long, period int, reviews long, correct long").write.mode(
            "overwrite").parquet(f"{run.output}/metrics/batch_id={batch_id}")

    revs = table_stream(spark, data_dir, "reviews", max_files_per_trigger, folder).dropDuplicates(["review_id"])
    q = (revs.writeStream.foreachBatch(on_batch).option("checkpointLocation", run.checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    out = spark.read.parquet(f"{run.output}/metrics")
    return out.select("batch", "period", "reviews", "correct",
                      (F.col("correct") / F.col("reviews")).alias("accuracy")).drop("batch_id")
