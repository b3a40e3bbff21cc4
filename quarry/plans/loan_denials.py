"""Foretelling denied mortgage applications, with four ways to balance the rarer outcome in training."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.evaluation import binary_report, roc_auc
from quarry.operators.neighbours import rows_between
from quarry.plans.loan_amounts import FEW, numbered_applications, with_features
from quarry.plans.review_models import rebalance
from quarry.sources.tables import read_table

METHODS = ["none", "under", "over", "synthetic"]
DENIED = 3
REPORT = ("method string, test_rows long, test_denied long, predicted long, correct long, precision double, recall double, f1 double, "
          "roc_auc double")


def balanced(train: DataFrame, method: str) -> DataFrame:
    """Training rows (``id``, ``label``, ``features``) with both outcomes made about equally common.

    ``under`` drops rows of the commoner outcome, ``over`` repeats rows of the rarer,
    and ``synthetic`` adds points between rows of the rarer that lie near each other.
    """
    if method in ("under", "over"):
        return rebalance(train, "label", method, key="id").select("label", "features")
    if method == "none":
        return train.select("label", "features")
    (rare, fewer), (_, more) = sorted(((r["label"], r["count"]) for r in train.groupBy("label").count().collect()), key=lambda x: x[1])
    new = rows_between(train.where(F.col("label") == rare).select("id", vector_to_array("features").alias("features")), (more - fewer) / fewer)
    return train.select("label", "features").union(new.select(F.lit(rare).alias("label"), array_to_vector("features").alias("features")))


def denial_models(loans: DataFrame) -> DataFrame:
    """One row per way of balancing: how well a logistic model foretells the denials of the latest year from earlier years."""
    spark = loans.sparkSession
    decided = loans.where(F.col("action_type").isin(1, 2, DENIED))
    rows = numbered_applications(decided, (F.col("action_type") == DENIED).cast("double"))
    last = rows.agg(F.max("as_of_year")).first()[0]
    rows = rows.withColumn("held_out", F.coalesce(F.col("as_of_year") == last, F.lit(False)))
    counts = {(r["held_out"], r["label"]): r["count"] for r in rows.groupBy("held_out", "label").count().collect()}
    denied = counts.get((True, 1.0), 0)
    sizes = (denied + counts.get((True, 0.0), 0), denied)
    if not counts.get((False, 0.0)) or not counts.get((False, 1.0)):
        return spark.createDataFrame([(m, *sizes, *[None] * 6) for m in METHODS], REPORT)
    amount = F.log1p(F.greatest(F.coalesce("loan_amount", F.lit(0)), F.lit(0)).cast("double"))
    rows = with_features(rows.withColumn("amount", amount), [c for c in FEW if c != "action_type"], ("amount",))
    train, test = rows.where("not held_out"), rows.where("held_out")
    found = []
    for method in METHODS:
        model = LogisticRegression(regParam=0.001, maxIter=50).fit(balanced(train, method))
        scored = model.transform(test).select("label", "prediction", vector_to_array("probability")[1].alias("score")).persist()
        report, curve = binary_report(scored, "label", "prediction").first(), roc_auc(scored, "label", "score").first()
        scored.unpersist()
        f1 = 2 * report["tp"] / (report["tp"] + denied + report["fp"]) if denied + report["fp"] else None
        found.append((method, *sizes, report["tp"] + report["fp"], report["tp"], report["precision"], report["recall"], f1, curve["auc"]))
    return spark.createDataFrame(found, REPORT)


def loan_denial_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Foretelling denials of the latest year, with training rows as they are, thinned out, repeated and synthesised."""
    return denial_models(read_table(spark, data_dir, "loans"))
