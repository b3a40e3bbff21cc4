"""Data-quality profiles: missing values and key checks in one pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_profile(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row per column with its count of nulls, from a single aggregate."""
    cols = list(cols or df.columns)
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return wide.unpivot([], cols, "column", "nulls")


def check_constraints(df: DataFrame, not_null: Sequence[str] = (), unique: Sequence[str] = ()) -> DataFrame:
    """Counts of rows breaking not-null rules and of extra rows per duplicated key."""
    out = df.agg(F.count(F.lit(1)).alias("rows"),
                 *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in not_null])
    if unique:
        dup = (df.groupBy(*unique).agg(F.count(F.lit(1)).alias("__n"))
                 .agg(F.coalesce(F.sum(F.col("__n") - 1), F.lit(0)).alias("duplicate_rows")))
        out = out.select("*", dup.select("duplicate_rows").scalar().alias("duplicate_rows"))
    return out
