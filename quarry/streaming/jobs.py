"""Streaming reports: vote tallies, per-post vote state, merged site events, daily station reports."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from quarry.plans.qa_site import _DISTINCT_POSTS, _VOTE_PARSE_SQL
from quarry.plans.weather import _HOURLY_CTE
from quarry.sources import xml_rows
from quarry.streaming.runner import StreamRun, latest_complete, latest_per_key, run_available, table_stream

UP, DOWN, FAVOURITE = 2, 3, 5


def valid_vote_stream(lines: DataFrame) -> DataFrame:
    """Valid votes of a stream of dump lines, each vote Id kept once however late it is re-sent.

    The seen Ids live in the checkpointed state store (no watermark, because
    re-deliveries may arrive at any time).
    """
    return (xml_rows.parse_vote_lines(lines).filter("is_valid").select(*xml_rows.VOTE_COLUMNS)
            .dropDuplicates(["vote_id"]))


def vote_tallies(lines: DataFrame) -> DataFrame:
    return valid_vote_stream(lines).groupBy("vote_type_id").agg(F.count(F.lit(1)).alias("votes"))


def vote_stream_tallies(spark: SparkSession, data_dir: str, run: StreamRun | None = None,
                        max_files_per_trigger: int | None = None, folder: bool = False) -> DataFrame:
    """Running count of distinct valid votes per vote type, from the vote lines read as a stream."""
    run = run or StreamRun.fresh(spark, "vote-tallies")
    lines = table_stream(spark, data_dir, "vote_rows", max_files_per_trigger, folder)
    run_available(vote_tallies(lines), run, "complete")
    return latest_complete(spark, run).select(F.col("vote_type_id").cast("int"), F.col("votes").cast("bigint"))


def post_vote_counts(lines: DataFrame) -> DataFrame:
    v = valid_vote_stream(lines)
    return v.groupBy("post_id").agg(F.count_if(F.col("vote_type_id") == UP).alias("up"),
                                    F.count_if(F.col("vote_type_id") == DOWN).alias("down"),
                                    F.count_if(F.col("vote_type_id") == FAVOURITE).alias("favourites"))


def post_vote_state_stream(spark: SparkSession, data_dir: str, run: StreamRun | None = None,
                           max_files_per_trigger: int | None = None, folder: bool = False) -> DataFrame:
    """Per-post running up, down and favourite tallies kept in checkpointed state.

    Each micro-batch emits only the posts it changed (update mode); the
    current tallies are each post's latest emitted row.
    """
    run = run or StreamRun.fresh(spark, "post-votes")
    lines = table_stream(spark, data_dir, "vote_rows", max_files_per_trigger, folder)
    run_available(post_vote_counts(lines), run, "update")
    return latest_per_key(spark, run, ["post_id"]).select(
        "post_id", F.col("up").cast("bigint"), F.col("down").cast("bigint"), F.col("favourites").cast("bigint"))


def site_events(posts: DataFrame, lines: DataFrame) -> DataFrame:
    p = (posts.select("id", "creation_date").dropDuplicates(["id"])
         .select(F.to_date("creation_date").alias("date"), F.lit("post").alias("kind")))
    v = valid_vote_stream(lines).select(F.to_date("creation_date").alias("date"), F.lit("vote").alias("kind"))
    return p.unionByName(v).groupBy("date", "kind").agg(F.count(F.lit(1)).alias("events"))


def site_event_stream(spark: SparkSession, data_dir: str, run: StreamRun | None = None) -> DataFrame:
    """Posts and votes merged into one tagged stream, counted per day and kind."""
    run = run or StreamRun.fresh(spark, "site-events")
    events = site_events(table_stream(spark, data_dir, "posts"), table_stream(spark, data_dir, "vote_rows"))
    run_available(events, run, "complete")
    return latest_complete(spark, run).select("date", "kind", F.col("events").cast("bigint"))


DAILY_OUT = T.StructType([T.StructField("station_id", T.StringType()), T.StructField("date", T.DateType()),
                          T.StructField("reports", T.LongType()), T.StructField("max_temp", T.DoubleType())])
DAILY_STATE = T.StructType([T.StructField("sums", T.ArrayType(T.DoubleType())),
                            T.StructField("counts", T.ArrayType(T.LongType()))])


def _update_day(key, batches, state):
    """State per station-day: the sum and count of valid readings of each of its 24 hours."""
    if state.exists:
        sums, counts = np.array(state.get[0], dtype="float64"), np.array(state.get[1], dtype="int64")
    else:
        sums, counts = np.zeros(24), np.zeros(24, dtype="int64")
    for pdf in batches:
        hours = pdf["hour"].to_numpy(dtype="int64")
        sums += np.bincount(hours, weights=pdf["temp"].to_numpy(dtype="float64"), minlength=24)
        counts += np.bincount(hours, minlength=24)
    state.update((sums.tolist(), counts.tolist()))
    means = [s / c / 10.0 for s, c in zip(sums, counts) if c > 0]
    yield pd.DataFrame({"station_id": [key[0]], "date": [key[1]], "reports": [len(means)],
                        "max_temp": [max(means) if means else None]})


def daily_reports(obs: DataFrame) -> DataFrame:
    """Per station and UTC day: present hours and the highest hourly mean temperature.

    A day is the event-time window; its state holds 24 running sums and counts,
    so late or corrected readings are averaged into their hour when they arrive.
    """
    valid = obs.filter((F.col("temp") != -9999) & (F.col("temp") > -500))
    keyed = valid.select("station_id", F.make_date("year", "month", "day").alias("date"), "hour", "temp")
    return keyed.groupBy("station_id", "date").applyInPandasWithState(
        _update_day, DAILY_OUT, DAILY_STATE, "update", GroupStateTimeout.NoTimeout)


def daily_report_stream(spark: SparkSession, data_dir: str, run: StreamRun | None = None,
                        max_files_per_trigger: int | None = None, folder: bool = False) -> DataFrame:
    """Valid hourly reports and maximum hourly temperature per station and day, from a report stream."""
    run = run or StreamRun.fresh(spark, "daily-reports")
    obs = table_stream(spark, data_dir, "weather_obs", max_files_per_trigger, folder)
    run_available(daily_reports(obs), run, "update")
    return latest_per_key(spark, run, ["station_id", "date"]).filter(F.col("reports") > 0)


def windowed_counts(events: DataFrame, ts: str, keys, length: str, slide: str | None = None,
                    watermark: str | None = None) -> DataFrame:
    """Event-time window counts: tumbling (or sliding, with ``slide``) windows per key.

    Late rows count however late they are; the state has a row per window and key.
    Only with a ``watermark`` are windows older than the latest event time minus
    it finalised, and rows arriving behind them dropped.
    """
    timed = events.withColumn("__t", F.col(ts).cast("timestamp"))
    if watermark is not None:
        timed = timed.withWatermark("__t", watermark)
    win = F.window("__t", length, slide) if slide else F.window("__t", length)
    return (timed.groupBy(win.alias("window"), *keys).agg(F.count(F.lit(1)).alias("events")))


def vote_windows(spark: SparkSession, data_dir: str, run: StreamRun | None = None, watermark: str | None = None,
                 max_files_per_trigger: int | None = None, folder: bool = False) -> DataFrame:
    """Valid votes per vote type and UTC day, counted in one-day event-time windows of the vote stream."""
    run = run or StreamRun.fresh(spark, "vote-windows")
    lines = table_stream(spark, data_dir, "vote_rows", max_files_per_trigger, folder)
    votes = xml_rows.parse_vote_lines(lines).filter("is_valid").select("vote_type_id", "creation_date")
    counts = windowed_counts(votes, "creation_date", ["vote_type_id"], "1 day", watermark=watermark)
    run_available(counts.select(F.to_date(F.col("window.start")).alias("date"), "vote_type_id", "events"),
                  run, "update")
    return latest_per_key(spark, run, ["date", "vote_type_id"]).select(
        "date", F.col("vote_type_id").cast("int"), F.col("events").cast("bigint").alias("votes"))


# The final results stated in DuckDB SQL over the whole tables.

VOTE_STREAM_TALLIES_SQL = "WITH " + _VOTE_PARSE_SQL + """
SELECT vote_type_id, count(*) AS votes FROM valid GROUP BY vote_type_id
"""

POST_VOTE_STATE_STREAM_SQL = "WITH " + _VOTE_PARSE_SQL + """
SELECT post_id, count(*) FILTER (WHERE vote_type_id = 2) AS up, count(*) FILTER (WHERE vote_type_id = 3) AS down,
       count(*) FILTER (WHERE vote_type_id = 5) AS favourites
FROM valid GROUP BY post_id
"""

SITE_EVENT_STREAM_SQL = "WITH " + _VOTE_PARSE_SQL + ", " + _DISTINCT_POSTS + """
SELECT date, kind, count(*) AS events FROM (
  SELECT CAST(creation_date AS DATE) AS date, 'post' AS kind FROM dp
  UNION ALL
  SELECT CAST(creation_date AS DATE), 'vote' FROM valid)
GROUP BY date, kind
"""

DAILY_REPORT_STREAM_SQL = "WITH " + _HOURLY_CTE + """
SELECT station_id, CAST(ts AS DATE) AS date, count(*) AS reports, max(temp_c) AS max_temp FROM h GROUP BY 1, 2
"""

# Every valid line counts here, re-delivered copies included: the windowed
# stream counts rows as they arrive.
VOTE_WINDOWS_SQL = "WITH " + _VOTE_PARSE_SQL + """
SELECT CAST(replace(date_s, 'T', ' ') AS DATE) AS date, CAST(type_s AS INTEGER) AS vote_type_id, count(*) AS votes
FROM checked WHERE is_valid GROUP BY 1, 2
"""
