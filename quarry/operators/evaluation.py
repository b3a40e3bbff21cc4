"""Model evaluation from aggregates: confusion counts, threshold curves, ROC AUC.

Curves and AUC need scores in order; they are computed from counts per
distinct score, accumulated with the bucketed prefix sums of
:mod:`quarry.operators.ordered` (no unpartitioned window over the rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.ordered import prefix_sums


def confusion_matrix(df: DataFrame, label: str, pred: str) -> DataFrame:
    """Rows per (actual, predicted) class pair."""
    return df.groupBy(F.col(label).alias("actual"), F.col(pred).alias("predicted")).agg(
        F.count(F.lit(1)).alias("count"))


def class_report(df: DataFrame, label: str, pred: str, classes: list[str]) -> DataFrame:
    """Support, predictions, precision, recall and F1 of each class, and the accuracy over all rows.

    Works on one aggregate of confusion counts.  Shares without rows to divide by are null.
    """
    counts = confusion_matrix(df, label, pred)
    every = F.explode(F.array(*map(F.lit, classes))).alias("class")
    none = df.sparkSession.range(1).select(every).select(F.col("class").alias("actual"), F.col("class").alias("predicted"), F.lit(0).alias("count"))
    total = lambda rows, name: F.sum(F.when(rows, F.col("count")).otherwise(0)).alias(name)
    own, given = F.col("actual") == F.col("class"), F.col("predicted") == F.col("class")
    sums = counts.union(none).select("*", every).groupBy("class").agg(
        total(own, "support"), total(given, "predicted"), total(own & given, "correct"),
        total(F.col("actual") == F.col("predicted"), "all_correct"), total(F.lit(True), "rows"))
    share = lambda part, whole, name: F.try_divide(part, whole).cast("double").alias(name)
    return sums.select("class", "support", "predicted", "correct", share(F.col("correct"), F.col("predicted"), "precision"),
                       share(F.col("correct"), F.col("support"), "recall"),
                       share(2 * F.col("correct"), F.col("support") + F.col("predicted"), "f1"), share(F.col("all_correct"), F.col("rows"), "accuracy"))


def binary_report(df: DataFrame, label: str, pred: str) -> DataFrame:
    """Accuracy, precision, recall and F1 of 0/1 predictions, from one aggregate of confusion counts."""
    y, p = F.col(label).cast("int"), F.col(pred).cast("int")
    c = df.agg(F.count_if((y == 1) & (p == 1)).alias("tp"), F.count_if((y == 0) & (p == 1)).alias("fp"),
               F.count_if((y == 1) & (p == 0)).alias("fn"), F.count_if((y == 0) & (p == 0)).alias("tn"))
    prec = F.try_divide(F.col("tp"), F.col("tp") + F.col("fp"))
    rec = F.try_divide(F.col("tp"), F.col("tp") + F.col("fn"))
    total = F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")
    return c.select("tp", "fp", "fn", "tn", F.try_divide(F.col("tp") + F.col("tn"), total).alias("accuracy"),
                    prec.alias("precision"), rec.alias("recall"), F.try_divide(2 * prec * rec, prec + rec).alias("f1"))


def _score_counts(df: DataFrame, label: str, score: str, keys=()) -> DataFrame:
    y = F.col(label).cast("int")
    return df.groupBy(*keys, F.col(score).cast("double").alias("__s")).agg(
        F.count_if(y == 1).alias("__pos"), F.count_if(y == 0).alias("__neg"))


def threshold_curve(df: DataFrame, label: str, score: str) -> DataFrame:
    """Precision, recall and F1 when predicting positive for scores at or above each distinct score."""
    counts = _score_counts(df, label, score).withColumn("__k", -F.col("__s"))
    cum = prefix_sums(counts, "__k", ["__pos", "__neg"])
    total_pos = cum.select(F.sum("__pos")).scalar()
    prec = F.try_divide(F.col("__pos_cum"), F.col("__pos_cum") + F.col("__neg_cum"))
    rec = F.try_divide(F.col("__pos_cum"), F.lit(total_pos))
    return cum.select(F.col("__s").alias("threshold"), prec.alias("precision"), rec.alias("recall"),
                      F.try_divide(2 * prec * rec, prec + rec).alias("f1"))


def roc_auc(df: DataFrame, label: str, score: str, keys=()) -> DataFrame:
    """Area under the ROC curve: the chance a random positive outscores a random negative (ties count half).

    Without ``keys`` the accumulation uses bucketed prefix sums; with ``keys``
    a window per key runs over that key's distinct scores.
    """
    counts = _score_counts(df, label, score, keys)
    if keys:
        w = Window.partitionBy(*keys).orderBy("__s").rowsBetween(Window.unboundedPreceding, -1)
        below = counts.withColumn("__neg_below", F.coalesce(F.sum("__neg").over(w), F.lit(0)))
    else:
        below = prefix_sums(counts, "__s", ["__neg"]).withColumn("__neg_below", F.col("__neg_cum") - F.col("__neg"))
    won = F.col("__pos") * (F.col("__neg_below") + 0.5 * F.col("__neg"))
    agg = below.groupBy(*keys).agg(F.sum("__pos").alias("positives"), F.sum("__neg").alias("negatives"),
                                   F.sum(won).alias("__won"))
    return agg.select(*keys, "positives", "negatives",
                      F.try_divide(F.col("__won"), F.col("positives") * F.col("negatives")).alias("auc"))
