"""Graph operators on ``vertices(id)`` and ``edges(src, dst[, weight])`` DataFrames.

Iterative algorithms (PageRank, components, breadth-first distances) run one
join-and-aggregate per round with one small action to test convergence; the
lineage is cut every few rounds with a reliable ``checkpoint`` into the
session's shared checkpoint folder, so a lost executor recomputes at most a
few rounds.

Pairs that meet at a shared vertex (common neighbours) are counted between
blocks of vertices, each pair of blocks in its own task, so the work at a hub
vertex is spread over many tasks instead of landing whole in one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpoint_root

CHECKPOINT_EVERY = 3
SLICE = 256        # vertices whose pairs are counted at once
LISTED = 1 << 15   # neighbours whose pairs are listed at once
HUBS = 1024        # hubs multiplied at once


def undirected(edges: DataFrame, src: str = "src", dst: str = "dst", weight: str | None = "weight") -> DataFrame:
    """Both directions of each undirected edge as ``(src, dst, weight)``."""
    w = F.col(weight) if weight else F.lit(1.0)
    fwd = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"), w.cast("double").alias("weight"))
    back = edges.select(F.col(dst).alias("src"), F.col(src).alias("dst"), w.cast("double").alias("weight"))
    return fwd.unionByName(back)


def weighted_degree(edges: DataFrame, src: str = "src", dst: str = "dst", weight: str = "weight",
                    vertices: DataFrame | None = None, id_col: str = "id") -> DataFrame:
    """Sum of incident edge weights of each vertex (isolated vertices get 0)."""
    ends = undirected(edges, src, dst, weight)
    deg = ends.groupBy(F.col("src").alias(id_col)).agg(F.sum("weight").alias("degree"))
    if vertices is not None:
        deg = vertices.select(id_col).join(deg, id_col, "left").fillna({"degree": 0})
    return deg


def _cut(df: DataFrame, i: int, every: int = CHECKPOINT_EVERY) -> DataFrame:
    """Checkpoint every ``every`` rounds: a round's plan refers to the previous
    state more than once, so without a cut the plan itself grows geometrically."""
    if i % every == 0:
        checkpoint_root(df.sparkSession)
        # Persist first so writing the checkpoint does not compute the round twice.
        cached = df.persist()
        cut = cached.checkpoint(eager=True)
        cached.unpersist()
        return cut
    return df.persist()


def pagerank(vertices: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-8,
             max_iter: int = 100, id_col: str = "id", weighted: bool = False) -> DataFrame:
    """PageRank with synchronous updates; dangling rank is spread over all vertices.

    ``edges`` are directed ``(src, dst[, weight])`` between vertex ids; a
    vertex passes rank along its out-edges in proportion to weight (or evenly).
    Ranks start equal and sum to 1.  Iteration stops when the L2 change falls
    below ``tol`` or after ``max_iter`` rounds.  Returns ``(id, rank)``.

    Each round is one join of the fixed transition table with the current
    ranks and one grouped sum: the previous rank and the out-edge flag travel
    in the same aggregate, so the convergence test and the next round's
    dangling mass come from a single small action.
    """
    spark = vertices.sparkSession
    v = vertices.select(F.col(id_col).alias("id")).distinct()
    w = F.col("weight").cast("double") if weighted else F.lit(1.0)
    e = edges.select("src", "dst", w.alias("w"))
    out_w = e.groupBy("src").agg(F.sum("w").alias("__out"))
    # Transition weights are fixed across rounds: compute and keep them once.
    trans = e.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("__out")).alias("p")).persist()
    has_out = out_w.select(F.col("src").alias("id"), F.lit(True).alias("has_out"))
    state = v.join(has_out, "id", "left").select("id", F.coalesce("has_out", F.lit(False)).alias("has_out")).persist()
    n = state.count()
    if n == 0:
        return spark.createDataFrame([], f"{id_col} {vertices.schema[id_col].dataType.simpleString()}, rank double")
    ranks = _cut(state.withColumn("rank", F.lit(1.0 / n)).persist(), 0)
    dangling = ranks.agg(F.sum(F.when(~F.col("has_out"), F.col("rank")))).first()[0] or 0.0
    for i in range(1, max_iter + 1):
        base = (1.0 - damping) / n + damping * dangling / n
        contrib = (trans.join(ranks.select(F.col("id").alias("src"), "rank"), "src")
                   .select(F.col("dst").alias("id"), (F.col("p") * F.col("rank")).alias("c"),
                           F.lit(0.0).alias("old"), F.lit(None).cast("boolean").alias("has_out")))
        own = ranks.select("id", F.lit(0.0).alias("c"), F.col("rank").alias("old"), "has_out")
        new = (own.unionByName(contrib).groupBy("id")
               .agg(F.sum("c").alias("c"), F.sum("old").alias("old"), F.max("has_out").alias("has_out"))
               .select("id", (F.lit(base) + damping * F.col("c")).alias("rank"), "old", "has_out"))
        new = _cut(new, i, every=1)
        stats = new.agg(F.sqrt(F.sum((F.col("rank") - F.col("old")) ** 2)),
                        F.sum(F.when(~F.col("has_out"), F.col("rank")))).first()
        ranks.unpersist()
        ranks = new.select("id", "rank", "has_out")
        change, dangling = stats[0], stats[1] or 0.0
        if change is not None and change < tol:
            break
    trans.unpersist()
    state.unpersist()
    return ranks.select(F.col("id").alias(id_col), "rank")


def connected_components(vertices: DataFrame, edges: DataFrame, id_col: str = "id") -> DataFrame:
    """Smallest vertex id of each vertex's connected component, by min-label propagation.

    Each round every vertex takes the smallest label among itself and its
    neighbours; rounds stop when no label changes.  Returns ``(id, component)``.
    """
    adj = undirected(edges, weight=None).select("src", "dst").distinct().persist()
    labels = vertices.select(F.col(id_col).alias("id")).distinct().select("id", F.col("id").alias("label"))
    labels = _cut(labels.persist(), 0)
    for i in count(1):
        offered = adj.join(labels.withColumnRenamed("id", "src"), "src").select(F.col("dst").alias("id"), "label")
        new = (labels.unionByName(offered).groupBy("id").agg(F.min("label").alias("label")))
        new = _cut(new.persist(), i)
        changed = (new.join(labels.withColumnRenamed("label", "__old"), "id")
                   .filter(F.col("label") != F.col("__old")).limit(1).count())
        labels.unpersist()
        labels = new
        if changed == 0:
            break
    adj.unpersist()
    return labels.select(F.col("id").alias(id_col), F.col("label").alias("component"))


def hop_distances(edges: DataFrame, source) -> DataFrame:
    """Fewest edges from ``source`` to each reachable vertex (breadth-first, by frontier joins).

    The state is one table ``(id, hops)``; each round joins the newest frontier
    to the adjacency, keeps the smallest hop count per vertex with a grouped
    minimum, and stops when no vertex was added.
    """
    adj = undirected(edges, weight=None).select("src", "dst").distinct().persist()
    spark = edges.sparkSession
    dtype = edges.schema["src"].dataType.simpleString()
    dist = _cut(spark.createDataFrame([(source, 0)], f"id {dtype}, hops int").persist(), 0)
    for i in count(1):
        frontier = dist.filter(F.col("hops") == i - 1).select(F.col("id").alias("src"))
        reached = frontier.join(adj, "src").select(F.col("dst").alias("id"), F.lit(i).alias("hops"))
        new = dist.unionByName(reached).groupBy("id").agg(F.min("hops").alias("hops"))
        new = _cut(new.persist(), i)
        added = new.filter(F.col("hops") == i).limit(1).count()
        dist.unpersist()
        dist = new
        if added == 0:
            break
    adj.unpersist()
    return dist


def _shared_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of shared neighbours between the vertices of two blocks, or inside one, some vertices at a time."""
    rows = pa.Table.from_batches(batches).sort_by("id")
    ids, own = rows["id"].combine_chunks(), rows["own"].to_numpy()
    lists = rows["near"].combine_chunks()
    holder = np.repeat(np.arange(len(rows)), pc.list_value_length(lists).to_numpy())
    middle = np.unique(lists.flatten().to_numpy(), return_inverse=True)[1]
    left, right = np.flatnonzero(own == rows["i"][0].as_py()), np.flatnonzero(own == rows["j"][0].as_py())
    place = np.full(len(rows), -1)
    place[right] = np.arange(len(right))
    there = place[holder] >= 0
    order = np.argsort(middle[there], kind="stable")
    there, met = place[holder[there]][order], middle[there][order]  # vertices of the right block by middle vertex
    size = np.bincount(met, minlength=middle.max(initial=-1) + 1)
    first = np.cumsum(size) - size
    # Middle vertices of many neighbours are multiplied as a matrix, pairs at the others are listed.
    hubs = np.flatnonzero(size * 16 > len(right))
    hub = np.full(len(size), -1)
    hub[hubs] = np.arange(len(hubs))
    for start in range(0, len(left), SLICE):
        some = left[start:start + SLICE]
        a, b = np.searchsorted(holder, [some[0], some[-1] + 1])
        mine = np.isin(holder[a:b], some)
        row, column = np.searchsorted(some, holder[a:b][mine]), middle[a:b][mine]
        shared = np.zeros(len(some) * len(right), np.int64)
        few = np.flatnonzero(hub[column] < 0)
        for at in range(0, len(few), LISTED):
            part = few[at:at + LISTED]
            n = size[column[part]]
            other = there[np.repeat(first[column[part]] - np.cumsum(n) + n, n) + np.arange(n.sum())]
            shared += np.bincount(np.repeat(row[part] * len(right), n) + other, minlength=len(shared))
        shared = shared.reshape(len(some), len(right))
        for at in range(0, len(hubs), HUBS):
            one, two = np.zeros((len(some), HUBS), np.float32), np.zeros((len(right), HUBS), np.float32)
            here = (hub[column] >= at) & (hub[column] < at + HUBS)
            one[row[here], hub[column[here]] - at] = 1
            here = (hub[met] >= at) & (hub[met] < at + HUBS)
            two[there[here], hub[met[here]] - at] = 1
            shared += (one @ two.T).astype(np.int64)
        if rows["i"][0] == rows["j"][0]:
            shared[some[:, None] >= right[None, :]] = 0
        row, column = np.nonzero(shared)
        x, y = some[row], right[column]
        yield pa.RecordBatch.from_arrays([ids.take(pa.array(np.minimum(x, y))), ids.take(pa.array(np.maximum(x, y))), pa.array(shared[row, column])],
                                         ["a", "b", "shared"])


def common_neighbors(edges: DataFrame, block: int = 2048, a_col: str = "name_a", b_col: str = "name_b",
                     count_col: str = "shared") -> DataFrame:
    """Number of shared neighbours for every pair of vertices with at least one.

    Vertices are dealt into blocks of about ``block`` with the lists of their
    neighbours.  Each pair of blocks is compared in one task, which counts all
    that its pairs share, so pairs are neither shuffled nor held for a hub as a
    whole.  Weights are ignored.
    """
    near = (undirected(edges, weight=None).where("src IS NOT NULL AND dst IS NOT NULL").groupBy(F.col("src").alias("id"))
            .agg(F.collect_set(F.xxhash64("dst")).alias("near")).persist())
    n = near.count()
    blocks = max(1, -(-n // block), min(4, n // SLICE))
    own = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    dealt = (near.select("id", "near", own.alias("own"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other"))
             .select(F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "id", "near"))
    # Lists are short beside the work on them, so tasks are counted by pairs of blocks, not by bytes.
    tasks = min(blocks * (blocks + 1) // 2, 1 << 13)
    kind = near.schema["id"].dataType.simpleString()
    return (dealt.repartition(tasks, "i", "j").groupBy("i", "j").applyInArrow(_shared_counts, f"a {kind}, b {kind}, shared long")
            .select(F.col("a").alias(a_col), F.col("b").alias(b_col), F.col("shared").alias(count_col)))
