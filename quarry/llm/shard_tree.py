"""Shards of near-equal bytes from a k-d tree over document metadata.

A node is split at the weighted median of its widest dimension, with every
document weighing its bytes, until each leaf is one shard.  Documents close in
source, language, size and id so share shards.  Medians come from histograms
that Spark sums per node and refines around the median, so no node's rows ever
meet in one task, and ties (one source may hold a third of all rows) are split
by a hash of the id.  Only DataFrame functions are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.staged import number_in_groups, staged
from quarry.sources.tables import read_table

BUCKETS = 4096
DIMENSIONS = ["by_source", "by_lang", "by_size", "by_id"]


@dataclass
class Node:
    """A set of documents for ``leaves`` shards from number ``first`` on; ``cut`` ends its lower part on ``dimension``."""
    first: int
    leaves: int
    dimension: str = ""
    cut: int = 0
    target: float = 0
    low: int = 0
    width: int = 1


def _key(place: Column) -> Column:
    """A place between 0 and 1 as an integer whose lower half, a hash of the id, parts equal places."""
    spread = F.xxhash64("doc_id").bitwiseAND(F.lit(0x7FFFFFFF))
    return F.shiftleft(F.floor(F.least(F.coalesce(place, F.lit(0.0)), F.lit(0.999999)) * (1 << 31)).cast("long"), 31) + spread


def located(docs: DataFrame, text: str = "text") -> DataFrame:
    """Size and checksum of each text and the document's key on every dimension."""
    data = F.coalesce(F.col(text), F.lit("")).cast("binary")
    named = lambda column: F.crc32(F.col(column).cast("binary")) / F.lit(2.0 ** 32)
    size = F.octet_length(data).cast("long") + 8
    return docs.select(
        "doc_id", size.alias("size"), F.crc32(data).alias("text_crc32"), _key(named("source")).alias("by_source"),
        _key(named("lang")).alias("by_lang"), _key(F.log2(size.cast("double")) / 40).alias("by_size"),
        # Ids run together: their order of magnitude is unknown, so the position is a slowly saturating function of the id.
        _key(F.atan(F.col("doc_id") / 1e6) / F.lit(3.15) + 0.5).alias("by_id"))


def _by_node(nodes: list[Node], value) -> str:
    """SQL for a value that depends on the node a row is in."""
    return "CASE node " + " ".join(f"WHEN {n.first} THEN {value(n)}" for n in nodes) + " END"


def _find_cuts(rows: DataFrame, nodes: list[Node], tolerance: float) -> None:
    """Set each node's cut where the bytes below it reach the target, within ``tolerance``.

    Each round sums bytes in equal steps between a node's lowest and highest key,
    then looks closer at the step in which the target lies.
    """
    while nodes:
        inside = rows.selectExpr("node", "size", f"{_by_node(nodes, lambda n: n.dimension)} AS key",
                                 f"{_by_node(nodes, lambda n: f'({n.dimension} - {n.low}) DIV {n.width}')} AS step")
        sums = (inside.where(f"step BETWEEN 0 AND {BUCKETS - 1} AND key >= {_by_node(nodes, lambda n: n.low)}").groupBy("node", "step")
                .agg(F.sum("size").alias("bytes"), F.min("key").alias("low"), F.max("key").alias("high")))
        upto = F.sum("bytes").over(Window.partitionBy("node").orderBy("step"))
        crossing = (sums.withColumn("upto", upto).where(f"upto >= {_by_node(nodes, lambda n: n.target)}")
                    .groupBy("node").agg(F.min_by(F.struct("bytes", "upto", "low", "high"), "step").alias("at")))
        found = {r.node: r["at"] for r in crossing.collect()}
        wide = []
        for node in nodes:
            at = found[node.first]
            node.target -= at.upto - at.bytes
            node.cut = at.high + 1 if node.target > at.bytes / 2 else at.low
            if at.bytes > tolerance and at.high > at.low:
                wide.append(node)
                node.low, node.width = at.low, -(-(at.high - at.low + 1) // BUCKETS)
        nodes = wide


def shard_documents(docs: DataFrame, shards: int = 24, text: str = "text", tolerance: float = 0.001) -> DataFrame:
    """Give every document a shard from 0 and a gapless slot in it.

    The shards' bytes differ by about ``tolerance`` and the size of a document.
    A null text counts as empty, null metadata as one value; repeated rows each get a slot.
    """
    rows = staged(located(docs, text), "shard-metadata").withColumn("node", F.lit(0))
    nodes = [Node(0, shards)]
    while any(n.leaves > 1 for n in nodes):
        ends = [f(d).alias(f"{name}_{d}") for d in DIMENSIONS for name, f in (("low", F.min), ("high", F.max))]
        spans = {r.node: r for r in rows.groupBy("node").agg(F.sum("size").alias("bytes"), *ends).collect()}
        split = [n for n in nodes if n.leaves > 1 and n.first in spans]
        for n in split:
            span = spans[n.first]
            n.dimension = max(DIMENSIONS, key=lambda d: span[f"high_{d}"] - span[f"low_{d}"])
            n.low = span[f"low_{n.dimension}"]
            n.width = -(-(span[f"high_{n.dimension}"] - n.low + 1) // BUCKETS)
            n.target = span.bytes * (n.leaves // 2) / n.leaves
        leaf_bytes = sum(s.bytes for s in spans.values()) / shards
        _find_cuts(rows, split, tolerance * leaf_bytes)
        if split:
            upper = _by_node(split, lambda n: f"IF({n.dimension} >= {n.cut}, {n.first + n.leaves // 2}, node)")
            rows = staged(rows.withColumn("node", F.expr(f"coalesce({upper}, node)")), "shard-nodes")
        nodes = [part for n in nodes for part in (
            [Node(n.first, n.leaves // 2), Node(n.first + n.leaves // 2, n.leaves - n.leaves // 2)] if n.leaves > 1 else [n])]
    placed = rows.select("doc_id", "size", "text_crc32", F.col("node").alias("shard"))
    return number_in_groups(placed, ["shard"], ["doc_id", "text_crc32"], "slot")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of near-equal bytes."""
    placed = shard_documents(read_table(spark, data_dir, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
