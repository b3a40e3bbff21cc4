"""Relational operators: deduplication, arg-max rows, ranking, shares and reshaping.

Every function takes and returns DataFrames and names columns explicitly, so
the same operator serves any dataset.  Aggregation-based formulations are
preferred over windows where both express the result: an aggregate combines
map-side before the shuffle, so a key that holds a large share of all rows
never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def merge_duplicates(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """One row per key, each column taking its non-null value.

    Rows sharing ``keys`` (nulls equal to each other) are copies that may each
    miss some values; ``max`` picks the non-null one and is deterministic when
    copies disagree.  Partial aggregation collapses copies before the shuffle.
    """
    return df.groupBy(*keys).agg(*[F.max(c).alias(c) for c in cols])


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: str,
                   cols: Sequence[str], largest: bool = True) -> DataFrame:
    """The whole row at the largest (or smallest) ``order_by`` per key.

    Ties on ``order_by`` are broken by the larger remaining values, so the
    result does not depend on row order.  Implemented as ``max`` of a struct,
    which aggregates partially on each partition.
    """
    packed = F.struct(F.col(order_by).alias("__o"), *[F.col(c) for c in cols])
    pick = F.max(packed) if largest else F.min(packed)
    out = df.groupBy(*keys).agg(pick.alias("__r"))
    return out.select(*keys, F.col("__r.__o").alias(order_by),
                      *[F.col(f"__r.{c}").alias(c) for c in cols])


def rank_and_share(df: DataFrame, keys: Sequence[str], value: str, tie: str,
                   rank_col: str = "rank", share_col: str = "share") -> DataFrame:
    """Ordinal rank of ``value`` (descending) within each group and its share of the group total."""
    w = Window.partitionBy(*keys).orderBy(F.col(value).desc(), F.col(tie).asc())
    total = F.sum(value).over(Window.partitionBy(*keys))
    return (df.withColumn(rank_col, F.row_number().over(w))
              .withColumn(share_col, F.col(value) / total))


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group; Spark plans this with a per-partition group limit."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def value_counts(df: DataFrame, col: str, count_col: str = "count",
                 share_col: str | None = None) -> DataFrame:
    """Frequency of each value, optionally with its share of all non-null values."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias(count_col))
    if share_col:
        total = df.select(F.count(col)).scalar()
        counts = counts.withColumn(share_col, F.col(count_col) / total)
    return counts


def describe(df: DataFrame, col: str, by: Sequence[str], ddof: int = 1,
             count_col: str = "count") -> DataFrame:
    """Count, mean, variance, deviation, minimum and maximum of ``col`` per group."""
    var = F.var_samp(col) if ddof == 1 else F.var_pop(col)
    dev = F.stddev_samp(col) if ddof == 1 else F.stddev_pop(col)
    return df.groupBy(*by).agg(
        F.count(col).alias(count_col), F.avg(col).cast("double").alias("mean"),
        var.alias("variance"), dev.alias("stddev"),
        F.min(col).alias("min"), F.max(col).alias("max"))


def with_grand_total(df: DataFrame, keys: Sequence[str], aggs: Sequence[Column],
                     total_key=None) -> DataFrame:
    """Group rows plus one overall row whose keys are ``total_key``."""
    out = df.rollup(*keys).agg(*aggs, F.grouping_id().alias("__g"))
    out = out.filter((F.col("__g") == 0) | (F.col("__g") == (1 << len(keys)) - 1))
    for k in keys:
        out = out.withColumn(k, F.when(F.col("__g") == 0, F.col(k)).otherwise(F.lit(total_key)))
    return out.drop("__g")


def pivot_counts(df: DataFrame, index: Sequence[str], column: str, values: Sequence[str],
                 names: Sequence[str], other: str | None = None) -> DataFrame:
    """Long to wide: one count column per listed value, plus one for everything else."""
    aggs = [F.count_if(F.col(column) == v).alias(n) for v, n in zip(values, names)]
    if other:
        listed = F.col(column).isin(*values)
        aggs.append(F.count_if(F.col(column).isNull() | ~listed).alias(other))
    return df.groupBy(*index).agg(*aggs)


def unpivot_non_missing(df: DataFrame, ids: Sequence[str], measures: Sequence[str],
                        missing=None, name_col: str = "measure",
                        value_col: str = "value") -> DataFrame:
    """Wide to long, one row per id and measure, dropping null (or sentinel) cells."""
    long = df.unpivot(list(ids), list(measures), name_col, value_col)
    keep = F.col(value_col).isNotNull()
    if missing is not None:
        keep = keep & (F.col(value_col) != F.lit(missing))
    return long.filter(keep)


def lift_pairs(df: DataFrame, a: str, b: str, min_pair: int, k: int,
               ratio_col: str = "ratio", count_col: str = "count") -> DataFrame:
    """Over-representation of ``b`` within ``a``: ``(n(a,b)/n(a)) / (n(b)/N)``.

    One grouped count of pairs feeds everything; the marginals and the total
    are aggregates of that (much smaller) result rather than re-scans.
    """
    pairs = df.groupBy(a, b).agg(F.count(F.lit(1)).alias("n_ab"))
    n_a = pairs.groupBy(a).agg(F.sum("n_ab").alias("n_a"))
    n_b = pairs.groupBy(b).agg(F.sum("n_ab").alias("n_b"))
    total = pairs.select(F.sum("n_ab")).scalar()
    out = (pairs.filter(F.col("n_ab") > min_pair)
                .join(n_a, a).join(n_b, b)
                .select(a, b,
                        ((F.col("n_ab") / F.col("n_a")) / (F.col("n_b") / total)).alias(ratio_col),
                        F.col("n_ab").alias(count_col)))
    return out.orderBy(F.col(ratio_col).desc(), F.col(a), F.col(b)).limit(k)
