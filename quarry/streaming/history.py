"""Live daily post counts beside the quartiles of the past."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table
from quarry.streaming.runner import StreamRun, latest_complete, run_available, table_stream

LIVE_FROM = "2016-01-01"


def weekday_quartiles(past: DataFrame, until: str) -> DataFrame:
    """Quartiles of the daily row counts of each weekday before ``until``; days without rows count 0.

    The calendar starts at the first ``creation_date``.  Quartiles lie on the
    straight line between neighbouring counts.
    """
    counts = past.groupBy(F.to_date("creation_date").alias("date")).agg(F.count("*").alias("posts"))
    last = F.date_sub(F.lit(until).cast("date"), 1)
    days = counts.agg(F.min("date").alias("first")).where(F.col("first") <= last).select(F.explode(F.sequence("first", last)).alias("date"))
    daily = days.join(counts, "date", "left").select(F.dayofweek("date").alias("weekday"), F.coalesce("posts", F.lit(0)).alias("posts"))
    quartile = lambda share, name: F.percentile("posts", share).alias(name)
    return daily.groupBy("weekday").agg(quartile(0.25, "q1"), quartile(0.5, "median"), quartile(0.75, "q3"))


def placed_days(live: DataFrame, quartiles: DataFrame) -> DataFrame:
    """Running count of distinct posts per day of a stream, and where it lies among the weekday's past counts.

    Ids stay in the stream's state, so a copy that arrives late or after a restart adds nothing.
    """
    counts = live.dropDuplicates(["id"]).groupBy(F.to_date("creation_date").alias("date")).agg(F.count("*").alias("posts"))
    position = (F.when(F.col("q1").isNull(), None).when(F.col("posts") < F.col("q1"), "below")
                .when(F.col("posts") > F.col("q3"), "above").otherwise("within"))
    return (counts.withColumn("weekday", F.dayofweek("date")).join(F.broadcast(quartiles), "weekday", "left")  # seven rows
            .select("date", "posts", "q1", "median", "q3", position.alias("position")))


def live_posts_against_history(spark: SparkSession, data_dir: str, run: StreamRun | None = None,
                               max_files_per_trigger: int | None = None, live_dir: str | None = None) -> DataFrame:
    """Posts of each streamed day from 2016 on, beside the quartiles of earlier days of the same weekday.

    Posts are streamed from the table, or from the Parquet files under ``<live_dir>/posts`` as they arrive.
    """
    run = run or StreamRun.fresh(spark, "live-posts")
    past = read_table(spark, data_dir, "posts").where(F.col("creation_date") < LIVE_FROM).select("id", "creation_date").dropDuplicates(["id"])
    quartiles = weekday_quartiles(past, LIVE_FROM)
    live = table_stream(spark, live_dir or data_dir, "posts", max_files_per_trigger, live_dir is not None)
    run_available(placed_days(live.where(F.col("creation_date") >= LIVE_FROM).select("id", "creation_date"), quartiles), run, "complete")
    return latest_complete(spark, run)


LIVE_POSTS_AGAINST_HISTORY_SQL = """
WITH p AS (SELECT id, CAST(min(creation_date) AS DATE) AS date FROM posts GROUP BY id),
c AS (SELECT date, count(*) AS posts FROM p GROUP BY date),
days AS (SELECT CAST(unnest(generate_series((SELECT CAST(min(date) AS TIMESTAMP) FROM p), TIMESTAMP '2015-12-31', INTERVAL 1 DAY)) AS DATE) AS date),
q AS (SELECT dayofweek(date) AS weekday, quantile_cont(coalesce(posts, 0), 0.25) AS q1, quantile_cont(coalesce(posts, 0), 0.5) AS median,
             quantile_cont(coalesce(posts, 0), 0.75) AS q3
      FROM days LEFT JOIN c USING (date) GROUP BY 1)
SELECT date, posts, q1, median, q3, CASE WHEN q1 IS NULL THEN NULL WHEN posts < q1 THEN 'below' WHEN posts > q3 THEN 'above' ELSE 'within' END AS position
FROM c LEFT JOIN q ON q.weekday = dayofweek(date) WHERE date >= DATE '2016-01-01'
"""
