"""Hard negatives for contrastive training: unlike rows that score almost as high as like ones.

For an anchor, its positives are the best-scoring rows of its own label, and a
positive's negatives are the best rows of other labels that score no higher than
it, but at least a given share of its score.

Anchors meet all rows block by block.  A block reports only what can still
matter: first its best positives, then, when the anchors' positives are known, the
first negatives below each.  These scored pairs are shuffled by anchor and sorted
inside partitions by (anchor, falling score, id).  One pass over the sorted rows
then opens a window at each positive and deals it the negatives that follow, so no
anchor's pairs are ever held together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.staged import staged

BLOCK = 8192     # rows, and anchors, that meet in one task
AT_ONCE = 256    # anchors scored together
SCALE = 256      # a component x counts as floor(SCALE * x)
PAIRS = "anchor_id long, score long, vec_id long"


def _vectors(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Whole components, a vector in each row, shorter vectors filled up with zeros."""
    lists = column.combine_chunks()
    lengths = pc.list_value_length(lists).to_numpy().astype(np.int64)
    place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    found = np.zeros((len(lists), width))
    found[np.repeat(np.arange(len(lists)), lengths), place] = np.floor(SCALE * lists.flatten().to_numpy().astype(float))
    return found


def _scores(anchors: pa.Table, rows: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    """Each anchor's number and its inner products with all rows, exact as long as they fit 64 bits."""
    width = max(pc.max(pc.list_value_length(t["embedding"])).as_py() or 0 for t in (anchors, rows))
    a, b = _vectors(anchors["embedding"], width), _vectors(rows["embedding"], width)
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * width >= 2 ** 53:
        a, b = a.astype(np.int64), b.astype(np.int64)
    for start in range(0, len(a), AT_ONCE):
        for i, scores in enumerate((a[start:start + AT_ONCE] @ b.T).astype(np.int64), start):
            yield i, scores


def _best(scores: np.ndarray, places: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` places of highest score; of equal ones the first."""
    if len(places) <= n:
        return places
    own = scores[places]
    cut = np.partition(own, len(own) - n)[len(own) - n]
    above = places[own > cut]
    return np.concatenate([above, places[own == cut][:n - len(above)]])


def _pairs(found: list[tuple[int, np.ndarray, np.ndarray]]) -> pa.Table:
    sizes = [len(ids) for _, _, ids in found]
    joined = lambda parts: np.concatenate([np.zeros(0, np.int64), *parts])
    return pa.table({"anchor_id": np.repeat(np.array([a for a, _, _ in found], np.int64), sizes),
                     "score": joined(s for _, s, _ in found), "vec_id": joined(i for _, _, i in found)})


def _positives(n: int):
    def find(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        own_ids, own_labels, found = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy(), []
        for i, scores in _scores(anchors, rows):
            best = _best(scores, np.flatnonzero((labels == own_labels[i]) & (ids != own_ids[i])), n)
            found.append((own_ids[i], scores[best], ids[best]))
        return _pairs(found)
    return find


def _negatives(n: int, percent: int):
    def find(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        own_ids, own_labels, tops, found = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy(), anchors["tops"].to_pylist(), []
        for i, scores in _scores(anchors, rows):
            near = np.flatnonzero((scores <= max(tops[i])) & (100 * scores >= percent * min(tops[i])) & (labels != own_labels[i]))
            below = [_best(scores, near[(scores[near] <= top) & (100 * scores[near] >= percent * top)], n) for top in set(tops[i])]
            best = np.unique(np.concatenate(below))
            found.append((own_ids[i], scores[best], ids[best]))
        return _pairs(found)
    return find


def _windows(n: int, percent: int):
    """Deal sorted negatives to the positives before them; at most one anchor's open positives are held."""
    names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, windows = None, []
        for batch in batches:
            dealt = []
            for own, score, negative, vec_id in zip(*(batch[c].to_pylist() for c in ("anchor_id", "score", "negative", "vec_id")), strict=True):
                if own != anchor:
                    anchor, windows = own, []
                if not negative:
                    windows.append([vec_id, score, 0])
                    continue
                windows = [w for w in windows if w[2] < n and 100 * score >= percent * w[1]]
                for window in windows:
                    window[2] += 1
                    dealt.append((own, window[0], window[2], vec_id, window[1], score))
            columns = zip(*dealt, strict=True) if dealt else [()] * len(names)
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)
    return deal


def hard_negatives(vectors: DataFrame, anchor_every: int = 100, positives: int = 5, negatives: int = 5, percent: int = 80) -> DataFrame:
    """(``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``) of rows (``vec_id``, ``embedding``, ``label``).

    Anchors are the rows whose id ``anchor_every`` divides.  Equal scores go by the
    smaller id.  Rows with a null id, label or vector, or with a null, infinite or
    NaN component, take no part; of rows with one id, one does.  Of vectors of
    different length the shorter counts as filled up with zeros.  Anchors without
    positives, and positives without negatives, give no row.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = staged(vectors.select("vec_id", "embedding", "label").where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & sound)
                  .dropDuplicates(["vec_id"]), "vectors")
    anchors = rows.where(F.col("vec_id") % anchor_every == 0).select(*(F.col(c).alias(c) for c in rows.columns))
    row_blocks, anchor_blocks = (max(1, -(-t.count() // BLOCK)) for t in (rows, anchors))
    own = lambda blocks: F.array(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
    every = lambda blocks: F.sequence(F.lit(0), F.lit(blocks - 1))
    blocks = lambda t, i, j: t.withColumn("i", F.explode(i)).withColumn("j", F.explode(j)).groupBy("i", "j")
    meet = lambda some, find: (blocks(some, own(anchor_blocks), every(row_blocks))
                               .cogroup(blocks(rows, every(anchor_blocks), own(row_blocks))).applyInArrow(find, PAIRS))

    first = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    best = staged(meet(anchors, _positives(positives)).withColumn("place", F.row_number().over(first))
                  .where(F.col("place") <= positives).drop("place"), "positives")
    tops = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("score").alias("tops"))
    scored = best.withColumn("negative", F.lit(False)).union(
        meet(anchors.join(tops, "vec_id"), _negatives(negatives, percent)).withColumn("negative", F.lit(True)))
    return (scored.repartition("anchor_id").sortWithinPartitions("anchor_id", F.desc("score"), "negative", "vec_id")
            .mapInArrow(_windows(negatives, percent),
                        "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"))
