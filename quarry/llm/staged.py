"""Tables that a job writes once and reads often, and numbers inside large groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import scratch_path


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to the shared checkpoint folder and read it from there.

    Later steps then neither compute it again nor depend on the executors that did.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def number_in_groups(df: DataFrame, groups: list[str], order: list[str], name: str) -> DataFrame:
    """Add gapless numbers from 0 inside each group, by ``order``.

    A group may hold most of the rows: rows are sorted across all tasks, and each
    task's share of a group starts where the shares before it end.  The table of
    shares has a row per task and group, so the groups must be few (thousands).
    """
    row = "_row_of_all"
    keys = [F.col(c) for c in [*groups, *order]]
    rows = staged(df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn(row, F.monotonically_increasing_id()), "numbered")
    task = F.shiftright(row, 33)
    shares = rows.groupBy(task.alias("_task"), *groups).agg(F.min(row).alias("_first"), F.count("*").alias("_n"))
    earlier = Window.partitionBy(*groups).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    shares = shares.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    return (rows.withColumn("_task", task).join(F.broadcast(shares), ["_task", *groups])
            .withColumn(name, F.col(row) - F.col("_first") + F.col("_before")).drop("_task", "_first", "_before", row))
