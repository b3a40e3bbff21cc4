"""Packing token sequences into windows of fixed length with little padding.

Documents longer than a window are cut at whole windows; what is left of each
document is one piece.  Only the histogram of piece lengths (at most one bin per
token of the window) reaches the driver.  There, combinations of up to four
lengths that fill a window exactly are enumerated, non-negative least squares
tells how often to repeat each so that the histogram is used up, the counts are
rounded down, and the remaining lengths are packed greedily, largest first.
Spark then numbers the pieces of each length and looks up their places.
"""

from __future__ import annotations

import os
from bisect import bisect_right
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from quarry.llm.staged import number_in_groups, staged
from quarry.llm.tokenizer_files import token_ids
from quarry.sources.tables import read_table

WINDOW = 4096
TRIPLES, FOURS = 96, 24  # so many of the lengths that hold most tokens are combined in threes and fours


def exact_combinations(counts: np.ndarray, window: int) -> list[tuple[int, ...]]:
    """Combinations of up to four present lengths whose sum is the window."""
    present = set(np.flatnonzero(counts).tolist())
    heavy = sorted(present, key=lambda n: (-n * counts[n], n))
    found = {tuple(sorted((a, window - a))) for a in present if window - a in present}
    found |= {tuple(sorted((a, b, window - a - b))) for i, a in enumerate(heavy[:TRIPLES]) for b in heavy[i:TRIPLES]
              if window - a - b in present}
    fours = heavy[:FOURS]
    found |= {tuple(sorted((a, b, c, window - a - b - c))) for i, a in enumerate(fours) for j, b in enumerate(fours[i:], i)
              for c in fours[j:] if window - a - b - c in present}
    return sorted(found)


def repeat_counts(combinations: list[tuple[int, ...]], counts: np.ndarray, rounds: int = 300) -> np.ndarray:
    """Non-negative least squares: how often to repeat each combination so that the used lengths match the counts.

    Multiplicative updates keep the solution non-negative and never raise the error.
    """
    column = np.repeat(np.arange(len(combinations)), [len(c) for c in combinations])
    length = np.array([n for c in combinations for n in c], np.int64)
    wanted = np.bincount(column, counts[length], minlength=len(combinations))
    repeats = np.ones(len(combinations))
    for _ in range(rounds):
        used = np.bincount(length, repeats[column], minlength=len(counts))
        repeats *= wanted / np.maximum(np.bincount(column, used[length], minlength=len(combinations)), 1e-12)
    return repeats


def _greedy(left: np.ndarray, window: int) -> list[tuple[tuple[int, ...], int]]:
    """Fill windows with the largest lengths that fit, repeating each filling while its lengths last."""
    plan, present = [], np.flatnonzero(left).tolist()
    while present:
        filling, gap, used = [], window, Counter()
        at = len(present)
        while (at := min(at, bisect_right(present, gap))) > 0:
            n = present[at - 1]
            times = min(gap // n, int(left[n]))
            filling += [n] * times
            used[n] = times
            gap -= n * times
            at -= 1
        repeats = min(int(left[n]) // times for n, times in used.items())
        for n, times in used.items():
            left[n] -= times * repeats
        plan.append((tuple(filling), repeats))
        present = [n for n in present if left[n]]
    return plan


def plan_windows(counts: np.ndarray, window: int = WINDOW) -> list[tuple[tuple[int, ...], int]]:
    """Fillings and how often each is used; together they use every piece once."""
    left = counts.astype(np.int64).copy()
    plan = [((window,), int(left[window]))] if left[window] else []
    left[window] = 0
    combinations = exact_combinations(left, window)
    if combinations:
        repeats = repeat_counts(combinations, left.astype(float))
        for k in np.argsort(-repeats, kind="stable").tolist():
            need = Counter(combinations[k])
            times = min(int(repeats[k]), *(int(left[n]) // m for n, m in need.items()))
            if times:
                plan.append((combinations[k], times))
                for n, m in need.items():
                    left[n] -= m * times
    return plan + _greedy(left, window)


def _places(plan: list[tuple[tuple[int, ...], int]]) -> dict[str, np.ndarray]:
    """Runs of pieces: the ``first``-th piece of a length and those after it go to ``sequence``, ``sequence`` + 1, ... at ``offset``."""
    taken, sequence, rows = Counter(), 0, []
    for filling, repeats in plan:
        offset = 0
        for n in filling:
            rows.append((n, taken[n], sequence, offset))
            taken[n] += repeats
            offset += n
        sequence += repeats
    rows.sort()
    return dict(zip(("length", "first", "sequence", "offset"), np.array(rows, np.int64).reshape(-1, 4).T, strict=True))


PIECES = "array<struct<start:long,length:int,ids_crc32:long,doc_tokens:long>>"
PLACE = StructType([StructField("sequence_id", LongType()), StructField("offset", LongType())])


def cut_pieces(window: int = WINDOW):
    """A column function from ids to pieces of at most a window, each with the checksum of its ids and the length of the whole."""
    import zlib

    @F.arrow_udf(PIECES)
    def pieces(ids: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int32()), ("ids_crc32", pa.int64()),
                                  ("doc_tokens", pa.int64())]))
        return pa.array([[{"start": i // 4, "length": len(part) // 4, "ids_crc32": zlib.crc32(part), "doc_tokens": len(data) // 4}
                          for i in range(0, len(data), 4 * window) for part in (data[i:i + 4 * window],)]
                         for data in (x.as_py() for x in ids)], kind)
    return pieces


def pack_sequences(sequences: DataFrame, window: int = WINDOW) -> DataFrame:
    """Cut sequences (``doc_id``, ``ids``) into pieces and give each a window and an offset in it.

    Pieces in a window lie without gaps from offset 0; every id is in exactly one piece.
    """
    # The ids are named once only: Spark would compute them again for every other mention.
    pieces = staged(sequences.select("doc_id", F.explode(cut_pieces(window)("ids")).alias("piece")).select("doc_id", "piece.*"), "pieces")
    counts = np.zeros(window + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]
    places = _places(plan_windows(counts, window))

    @F.arrow_udf(PLACE)
    def place(length: pa.Array, number: pa.Array) -> pa.Array:
        n, k = length.to_numpy(zero_copy_only=False).astype(np.int64), number.to_numpy(zero_copy_only=False)
        order = lambda a, b: a.astype(np.int64) * (1 << 48) + b
        at = np.searchsorted(order(places["length"], places["first"]), order(n, k), "right") - 1
        return pa.StructArray.from_arrays(
            [pa.array(places["sequence"][at] + k - places["first"][at]), pa.array(places["offset"][at])], ["sequence_id", "offset"])

    numbered = number_in_groups(pieces, ["length"], ["doc_id", "start"], "number")
    return numbered.withColumn("place", place("length", "number")).select(
        "doc_id", "start", F.col("length").cast("long").alias("length"), "ids_crc32", "doc_tokens", "place.sequence_id", "place.offset")


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, text: str = "text") -> DataFrame:
    """Tokenize documents, end each with id 2, and pack them; a null or empty text is a piece with the end id alone."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_sequences(docs.select("doc_id", token_ids(path, False, 2)(F.col(text)).alias("ids")))


def document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into windows of 4096 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"))
