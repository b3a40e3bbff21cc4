"""How much coded columns tell of each other: mutual information, corrected for chance."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

WIDTHS = 12  # standard deviations around the mean overlap of two groups beyond which nothing counts in doubles


def mean_overlap_information(n: int, a: int, b: int) -> float:
    """Mean share of two groups of ``a`` and ``b`` of ``n`` rows in the mutual information, over all ways to shuffle the rows.

    The size of their overlap is hypergeometric.  Its chances follow from the
    ratios of neighbouring ones, so no large factorials are needed.
    """
    mean = a * b / n
    reach = WIDTHS * (mean * (1 - a / n) * (1 - b / n) + 1) ** 0.5 + WIDTHS
    low, high = max(0, a + b - n, int(mean - reach)), min(a, b, int(mean + reach) + 1)
    k = np.arange(low, high + 1, dtype=float)
    steps = np.log((a - k[:-1]) * (b - k[:-1])) - np.log((k[:-1] + 1) * (n - a - b + k[:-1] + 1))
    logs = np.concatenate([[0.0], np.cumsum(steps)])
    chances = np.exp(logs - logs.max())
    held = k > 0
    return float((k[held] / n * np.log(n * k[held] / (a * b)) * chances[held]).sum() / chances.sum())


@F.arrow_udf(DoubleType())
def _overlap_information(n: pa.Array, a: pa.Array, b: pa.Array) -> pa.Array:
    return pa.array([mean_overlap_information(*sizes) for sizes in zip(n.to_pylist(), a.to_pylist(), b.to_pylist(), strict=True)], pa.float64())


def field_agreement(df: DataFrame, fields: list[str]) -> DataFrame:
    """(``field_a``, ``field_b``, ``mutual_information``, ``expected``, ``adjusted``) for every pair of fields, in code point order.

    ``expected`` is the exact mean if one field's values were shuffled among the
    rows.  It depends on the sizes of the fields' groups alone, so each pair of
    different sizes is worked out once.  ``adjusted`` is 1 for fields that determine
    each other and near 0 for independent ones.  Null counts as a value.
    """
    fields = sorted(fields)
    text = lambda c: F.struct(F.col(c).cast("string").alias("v"))  # a struct is never null, so nulls group and join like values
    n = df.count()
    pairs = F.explode(F.array(*(F.struct(F.lit(a).alias("field_a"), F.lit(b).alias("field_b"), text(a).alias("a"), text(b).alias("b"))
                                for a, b in combinations(fields, 2)))).alias("p")
    together = df.select(pairs).groupBy("p.field_a", "p.field_b", "p.a", "p.b").agg(F.count("*").alias("both"))
    single = F.explode(F.array(*(F.struct(F.lit(c).alias("field"), text(c).alias("value")) for c in fields))).alias("s")
    sizes = df.select(single).groupBy("s.field", "s.value").agg(F.count("*").alias("size"))
    named = lambda side: sizes.select(F.col("field").alias(f"field_{side}"), F.col("value").alias(side), F.col("size").alias(f"size_{side}"))
    share = F.col("both") / n * F.log(F.col("both") / F.col("size_a") * n / F.col("size_b"))
    found = (together.join(named("a"), ["field_a", "a"]).join(named("b"), ["field_b", "b"])
             .groupBy("field_a", "field_b").agg(F.sum(share).alias("mutual_information")))

    groups = sizes.groupBy("field", "size").agg(F.count("*").alias("groups"))
    entropy = sizes.groupBy("field").agg(F.sum(-F.col("size") / n * F.log(F.col("size") / n)).alias("entropy"))
    of = lambda table, side: table.select(*(F.col(c).alias(f"{c}_{side}") for c in table.columns))
    met = of(groups, "a").join(of(groups, "b"), F.col("field_a") < F.col("field_b"))
    expected = met.repartition("size_a", "size_b").withColumn("mean", _overlap_information(F.lit(n), "size_a", "size_b")).groupBy("field_a", "field_b").agg(
        F.sum(F.col("groups_a") * F.col("groups_b") * F.col("mean")).alias("expected"))
    room = F.greatest("entropy_a", "entropy_b") - F.col("expected")
    adjusted = F.when(F.abs(room) < 1e-12, 1.0).otherwise((F.col("mutual_information") - F.col("expected")) / room)
    return (found.join(expected, ["field_a", "field_b"]).join(of(entropy, "a"), "field_a").join(of(entropy, "b"), "field_b")
            .select("field_a", "field_b", "mutual_information", "expected", adjusted.alias("adjusted")))
