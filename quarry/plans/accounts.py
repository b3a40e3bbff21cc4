"""Accounts of the Q&A site that behave unlike ordinary ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.novelty import fit_one_class
from quarry.plans.qa_site import ANSWER, QUESTION, posts
from quarry.sources.tables import read_table

LEARN_UNTIL = "2016-01-01"
FEATURES = ["reputation", "up_votes", "down_votes", "questions", "answers"]
TASK_ROWS = 8192


def account_features(users: DataFrame, site_posts: DataFrame) -> DataFrame:
    """Accounts with their numbers of questions and answers, and whether they are old enough to learn from."""
    owned = site_posts.where(F.col("post_type_id").isin(QUESTION, ANSWER)).groupBy(F.col("owner_user_id").alias("user_id")).agg(
        F.count_if(F.col("post_type_id") == QUESTION).alias("questions"), F.count_if(F.col("post_type_id") == ANSWER).alias("answers"))
    return (users.select(F.col("id").alias("user_id"), (F.col("creation_date") < LEARN_UNTIL).alias("trained"), "reputation", "up_votes", "down_votes")
            .join(owned, "user_id", "left").fillna(0, ["questions", "answers"]))


def flagged_accounts(accounts: DataFrame, share: float = 0.1) -> DataFrame:
    """Add ``score`` and ``outlier`` by a one-class machine that learned from the ``trained`` accounts.

    Features count by their logarithm, in standard deviations of the trained accounts.
    """
    logs = {c: F.signum(c) * F.log1p(F.abs(F.col(c).cast("double"))) for c in FEATURES}
    # A row is small but takes long to score, so tasks get few rows each.
    accounts = accounts.repartition(max(1, -(-accounts.count() // TASK_ROWS))).persist()
    stats = accounts.where("trained").agg(*(f(x).alias(f"{c}_{f.__name__}") for c, x in logs.items() for f in (F.avg, F.stddev_pop))).first()
    scaled = F.array(*((x - (stats[f"{c}_avg"] or 0.0)) / (stats[f"{c}_stddev_pop"] or 1.0) for c, x in logs.items()))
    accounts = accounts.withColumn("features", scaled)
    model = fit_one_class(accounts.where("trained"), "features", share)
    score = F.lit(None).cast("double") if model is None else model.score("features")
    return accounts.withColumn("score", score).select("user_id", "trained", "questions", "answers", "score", (F.col("score") < 0).alias("outlier"))


def unusual_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account with its distance from what accounts created before 2016 look like."""
    return flagged_accounts(account_features(read_table(spark, data_dir, "site_users"), posts(spark, data_dir, "owner_user_id", "post_type_id")))
