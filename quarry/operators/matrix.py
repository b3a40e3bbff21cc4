"""Products of sparse matrices kept as rows (``row``, ``col``, ``value``)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARE = 4096  # entries of one column that meet the other matrix in one place


def matrix_multiply(a: DataFrame, b: DataFrame) -> DataFrame:
    """(``row``, ``col``, ``value``, ``terms``) of the product, ``terms`` being the number of products summed.

    An entry of the product exists where at least one pair of entries meets, even
    if the sum is 0.  Entries meet where the column of ``a`` is the row of ``b``.  A long
    column of ``a`` is split into shares, each with its own copy of the row of ``b``,
    so that one index in most entries does not end in one task; partial sums are
    formed before the second shuffle.
    """
    left = a.select("row", F.col("col").alias("inner"), F.col("value").alias("x"))
    right = b.select(F.col("row").alias("inner"), "col", F.col("value").alias("y"))
    shares = left.groupBy("inner").agg(F.ceil(F.count("*") / SHARE).cast("int").alias("shares"))
    dealt = left.join(shares, "inner").withColumn("share", F.pmod(F.xxhash64("row"), F.col("shares")).cast("int")).drop("shares")
    copies = right.join(shares, "inner").withColumn("share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1))).drop("shares")
    return (dealt.join(copies, ["inner", "share"]).groupBy("row", "col")
            .agg(F.sum(F.col("x") * F.col("y")).alias("value"), F.count("*").alias("terms")))
