"""Operators that need a global order: prefix sums, exact quantiles, ranks, histograms.

A window ordered over a whole table runs in one task.  Instead, the values are
first reduced to their distinct values with counts (aggregated map-side), then
cut into range buckets whose edges come from an approximate quantile sketch.
Each bucket is summed on its own, a table with one row per bucket gives the
offsets, and a window partitioned by bucket finishes the prefix sums.  Only
the bucket edges (a bounded list) reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark import TaskContext
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.session import checkpoint_root, scratch_path

DEFAULT_BUCKETS = 64


def _bucket_edges(df: DataFrame, col: str, buckets: int) -> list[float]:
    probs = [i / buckets for i in range(1, buckets)]
    cuts = df.approxQuantile(col, probs, 0.001) if buckets > 1 else []
    edges = sorted({float(c) for c in cuts if c is not None})
    return [float("-inf"), *edges, float("inf")]


def prefix_sums(df: DataFrame, key: str, values: Sequence[str],
                buckets: int = DEFAULT_BUCKETS, suffix: str = "_cum") -> DataFrame:
    """Inclusive running sums of ``values`` in ascending ``key`` order.

    ``df`` must hold one row per distinct numeric ``key``.  The result keeps
    every input column and adds ``<value><suffix>`` columns.  ``df`` is read
    several times (bucket edges, totals, sums), so it is first written to the
    checkpoint folder: a table of distinct values, far smaller than its input.
    """
    checkpoint_root(df.sparkSession)
    cached = df.persist()
    df = cached.checkpoint(eager=True)
    cached.unpersist()
    edges = _bucket_edges(df, key, buckets)
    bucketizer = Bucketizer(splits=edges, inputCol="__keyd", outputCol="__bucket", handleInvalid="keep")
    b = bucketizer.transform(df.withColumn("__keyd", F.col(key).cast("double"))).drop("__keyd")
    totals = b.groupBy("__bucket").agg(*[F.sum(v).alias(f"__t_{v}") for v in values])
    # One row per bucket: ordering this small table is cheap.
    w_all = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("__bucket", *[F.coalesce(F.sum(f"__t_{v}").over(w_all), F.lit(0)).alias(f"__o_{v}")
                                      for v in values])
    w = Window.partitionBy("__bucket").orderBy(key).rowsBetween(Window.unboundedPreceding, 0)
    out = b.join(F.broadcast(offsets), "__bucket")
    for v in values:
        out = out.withColumn(f"{v}{suffix}", F.col(f"__o_{v}") + F.sum(v).over(w))
    return out.drop("__bucket", *[f"__o_{v}" for v in values])


def exact_quantiles(df: DataFrame, col: str, probs: Sequence[float],
                    p_col: str = "p", value_col: str = "value") -> DataFrame:
    """Inverse empirical CDF: the smallest v with at least a share p of values <= v.

    Nulls are ignored.  The result has one row per probability.
    """
    vals = df.select(F.col(col).alias("__v")).filter(F.col("__v").isNotNull())
    counts = vals.groupBy("__v").agg(F.count(F.lit(1)).alias("__n"))
    cum = prefix_sums(counts, "__v", ["__n"])
    total = cum.select(F.sum("__n")).scalar()
    probs_df = df.sparkSession.createDataFrame([(float(p),) for p in probs], f"{p_col} double")
    # For each p the answer is the minimum value whose cumulative count reaches
    # ceil(p * n); a broadcast of the listed probabilities keeps this a filter.
    hit = cum.join(F.broadcast(probs_df), F.col("__n_cum") >= F.ceil(F.col(p_col) * total))
    return hit.groupBy(p_col).agg(F.min("__v").alias(value_col))


def approx_quantiles(df: DataFrame, col: str, probs: Sequence[float], rel_error: float = 0.01,
                     p_col: str = "p", value_col: str = "value") -> DataFrame:
    """Quantiles from Spark's mergeable sketch, within ``rel_error`` of the exact rank."""
    accuracy = max(1, int(round(1.0 / rel_error)))
    arr = F.percentile_approx(col, list(probs), accuracy)
    one = df.filter(F.col(col).isNotNull()).agg(arr.alias("__q"))
    return one.select(F.posexplode(F.array(*[F.lit(float(p)) for p in probs])).alias("__i", p_col),
                      "__q").select(p_col, F.col("__q")[F.col("__i")].alias(value_col))


def fraction_below(df: DataFrame, key_cols: Sequence[str], value: str,
                   out_col: str = "quantile") -> DataFrame:
    """Each row's share of rows with a strictly smaller ``value`` (equal values share it)."""
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("__n"))
    cum = prefix_sums(counts.filter(F.col(value).isNotNull()), value, ["__n"])
    total = df.select(F.count(F.lit(1))).scalar()
    below = cum.select(value, ((F.col("__n_cum") - F.col("__n")) / F.lit(total)).alias(out_col))
    return df.join(below, value, "left").select(*key_cols, out_col)


def equal_width_histogram(df: DataFrame, col: str, bins: int,
                          bin_col: str = "bin", count_col: str = "count") -> DataFrame:
    """Counts in ``bins`` equal-width bins from min to max; the last bin is closed.

    Every bin appears, empty ones with count 0.  When all values are equal they
    fall in bin 1.
    """
    vals = df.select(F.col(col).cast("double").alias("__x")).filter(F.col("__x").isNotNull())
    bounds = vals.agg(F.min("__x").alias("lo"), F.max("__x").alias("hi"))
    lo = F.col("__lo")
    hi = F.col("__hi")
    width = (hi - lo) / bins
    # Both bounds are single values: scalar subqueries, not joins.
    lo_v = bounds.select("lo").scalar()
    hi_v = bounds.select("hi").scalar()
    idx = F.when(hi == lo, F.lit(1)).otherwise(
        F.least(F.floor((F.col("__x") - lo) / width).cast("int") + 1, F.lit(bins)))
    counted = (vals.select("__x", lo_v.alias("__lo"), hi_v.alias("__hi"))
                   .select(idx.alias(bin_col)).groupBy(bin_col).agg(F.count(F.lit(1)).alias(count_col)))
    spark = df.sparkSession
    grid = (spark.range(1, bins + 1).select(F.col("id").cast("int").alias(bin_col))
                 .select(bin_col, lo_v.alias("__lo"), hi_v.alias("__hi")))
    grid = grid.select(bin_col,
                       (lo + (F.col(bin_col) - 1) * width).alias("lo"),
                       (lo + F.col(bin_col) * width).alias("hi"))
    return (grid.join(counted, bin_col, "left")
                .select(bin_col, "lo", "hi", F.coalesce(F.col(count_col), F.lit(0)).cast("bigint").alias(count_col)))


def ks_distance(df: DataFrame, value: str, group: str, first, second, weight: str | None = None) -> DataFrame:
    """Two-sample Kolmogorov-Smirnov statistic between two groups of ``df``.

    Returns one row ``(n1, n2, d)``; d is the largest gap between the two
    empirical CDFs, evaluated at every distinct value, and null if a group is
    empty.  ``weight`` names an
    optional count column, so pre-aggregated ``(value, group, n)`` rows work.
    """
    w = F.col(weight) if weight else F.lit(1)
    g = df.select(F.col(value).alias("__v"), F.col(group).alias("__g"), w.alias("__w")).filter(
        F.col("__v").isNotNull())
    in_a = F.col("__g") == F.lit(first)
    in_b = F.col("__g") == F.lit(second)
    counts = g.groupBy("__v").agg(F.coalesce(F.sum(F.when(in_a, F.col("__w"))), F.lit(0)).alias("__a"),
                                  F.coalesce(F.sum(F.when(in_b, F.col("__w"))), F.lit(0)).alias("__b"))
    cum = prefix_sums(counts, "__v", ["__a", "__b"])
    # Group sizes come from the (small) per-value counts, not another scan of the input.
    n = cum.agg(F.coalesce(F.sum("__a"), F.lit(0)).cast("bigint").alias("n1"),
                F.coalesce(F.sum("__b"), F.lit(0)).cast("bigint").alias("n2"))
    n1 = n.select("n1").scalar()
    n2 = n.select("n2").scalar()
    d = cum.agg(F.max(F.abs(F.try_divide("__a_cum", n1) - F.try_divide("__b_cum", n2))).alias("d"))
    return n.select("n1", "n2", d.select("d").scalar().alias("d"))


def rank_within_groups(df: DataFrame, group: str, value: str, tie: str, rank_col: str = "rank",
                       partitions: int | None = None) -> DataFrame:
    """Ordinal rank within each group, ``value`` descending and ``tie`` ascending, 1-based and gap-free.

    A window partitioned by the group would put a whole group in one task.
    Instead rows are range-partitioned on (group, value, tie), so a large
    group is spread over consecutive partitions; each partition numbers its
    rows per group in sorted order (Arrow batches); the numbered rows are
    checkpointed so every later read sees the same partitioning; and a table
    with one row per (partition, group) gives each partition's offset within
    its group.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(group).asc(), F.col(value).desc(), F.col(tie).asc()]
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    schema = T.StructType([*df.schema.fields, T.StructField("__p", T.IntegerType()),
                           T.StructField("__local", T.LongType())])

    def number(batches):
        pid = TaskContext.get().partitionId()
        seen: dict = {}
        for pdf in batches:
            keys = pdf[group].astype(object).where(pdf[group].notna(), None)
            local = []
            for k in keys:
                seen[k] = seen.get(k, 0) + 1
                local.append(seen[k])
            out = pdf.copy()
            out["__p"] = pid
            out["__local"] = pd.Series(local, dtype="int64").values
            yield out

    numbered = ordered.mapInPandas(number, schema)
    cached = numbered.persist()
    numbered = cached.checkpoint(eager=True)
    cached.unpersist()
    counts = numbered.groupBy("__p", group).agg(F.max("__local").alias("__n"))
    w = Window.partitionBy(group).orderBy("__p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(F.col("__p").alias("__op"), F.col(group).alias("__og"),
                            F.coalesce(F.sum("__n").over(w), F.lit(0)).alias("__off"))
    # Null groups form a group of their own, so the group key is matched null-safely.
    ranked = numbered.join(offsets, (F.col("__p") == F.col("__op")) & F.col(group).eqNullSafe(F.col("__og")))
    return ranked.select(*df.columns, (F.col("__off") + F.col("__local")).cast("int").alias(rank_col))


def number_keys(df: DataFrame, key: str, name: str) -> DataFrame:
    """Each different ``key`` with its own integer, from 0 without gaps.

    The keys are written once with the place of each inside its partition, so
    every later read sees the same numbers; a table with one row per partition
    gives the number at which each partition starts.
    """
    path = scratch_path(df.sparkSession, "numbered-keys")
    df.select(key).distinct().withColumn("__row", F.monotonically_increasing_id()).write.parquet(path)
    rows = df.sparkSession.read.parquet(path).withColumn("__p", F.shiftright("__row", 33))
    earlier = Window.orderBy("__p").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("__p").agg(F.count(F.lit(1)).alias("__n")).select(
        "__p", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__start"))
    place = F.col("__row").bitwiseAND(F.lit((1 << 33) - 1))
    return rows.join(F.broadcast(starts), "__p").select(key, (F.col("__start") + place).cast("int").alias(name))
