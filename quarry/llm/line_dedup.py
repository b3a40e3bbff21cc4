"""Removing lines that many documents share.

Lines are compared by key: stripped, with A-Z lower-cased.  Keys found in enough
documents go into an index made for probing: hash shards, each with a minimal
perfect hash (bit levels in which every key has a bit of its own) that numbers
its keys without gaps, and plain arrays at those numbers: a fingerprint, the
count of documents and the document that keeps the line.  Documents probe the
arrays in place; their lines are never shuffled to meet the index.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType

from quarry.llm.staged import staged
from quarry.llm.words import WHITE_SPACE
from quarry.sources.tables import read_table

MIN_CHARS = 20
MIN_DOCUMENTS = 3
SHARD_KEYS = 1 << 20
MAX_BROADCAST = 64 << 20  # bytes of index probed at a time


def _mixed(keys: np.ndarray, level: int) -> np.ndarray:
    """Another hash of each key for every level."""
    keys = (keys ^ np.uint64(0x9E3779B97F4A7C15 * (level + 1) & (1 << 64) - 1)) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


class PerfectHash:
    """Numbers different 64-bit keys from 0 without gaps; any other key gets some number or -1.

    On each level a key has one place among twice as many places as keys.  Keys
    alone at their place stay there and set its bit, the others go on to the next
    level.  A key's number is the count of set bits before its own.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels, self.ranks, before = levels, [], 0
        for bits in levels:
            self.ranks.append(before + np.cumsum(bits, dtype=np.int32) - bits)
            before += int(bits.sum())

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        levels: list[np.ndarray] = []
        while len(keys):
            if len(levels) == 100:
                raise ValueError("keys must differ")
            places = (_mixed(keys, len(levels)) % np.uint64(2 * len(keys) + 1)).astype(np.int64)
            levels.append(np.bincount(places, minlength=2 * len(keys) + 1) == 1)
            keys = keys[~levels[-1][places]]
        return cls(levels)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        found = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for level, (bits, ranks) in enumerate(zip(self.levels, self.ranks, strict=True)):
            places = (_mixed(keys[left], level) % np.uint64(len(bits))).astype(np.int64)
            here = bits[places]
            found[left[here]] = ranks[places[here]]
            left = left[~here]
        return found


def line_keys(text: str | None) -> list[bytes | None]:
    """The key of each line; None where a key is too short to matter.  A null text is one empty line."""
    keys = []
    for line in (text or "").split("\n"):
        key = line.strip(WHITE_SPACE)
        keys.append(key.encode().lower() if len(key) >= MIN_CHARS else None)
    return keys


def _hashes(keys: list[bytes]) -> np.ndarray:
    """Two independent 64-bit hashes per key: one places it, the other identifies it."""
    return np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, keys)), "<u8").reshape(-1, 2)


HASHED = "place long, mark long, doc_id long"


def _hashed_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each different key of a document once."""
    for batch in batches:
        keys, docs = [], []
        for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
            own = {k for k in line_keys(text.as_py()) if k is not None}
            keys += own
            docs += [doc] * len(own)
        hashes = _hashes(keys).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(hashes[:, 0]), pa.array(hashes[:, 1]), pa.array(docs, pa.int64())],
                                         ["place", "mark", "doc_id"])


SHARD = "shard long, sizes array<long>, bits array<binary>, marks binary, counts binary, keepers binary"


def _shard_arrays(rows: pa.Table) -> pa.Table:
    """The hash and arrays of one shard as a row."""
    place = rows["place"].to_numpy().view(np.uint64)
    perfect = PerfectHash.of(place)
    order = np.argsort(perfect.numbers(place))
    column = lambda name, kind: pa.array([rows[name].to_numpy()[order].astype(kind).tobytes()], pa.binary())
    return pa.table({
        "shard": rows["shard"].slice(0, 1), "sizes": pa.array([[len(b) for b in perfect.levels]], pa.list_(pa.int64())),
        "bits": pa.array([[np.packbits(b).tobytes() for b in perfect.levels]], pa.list_(pa.binary())),
        "marks": column("mark", "<i8"), "counts": column("n_docs", "<i4"), "keepers": column("keeper", "<i8")})


def line_index(docs: DataFrame, least: int = MIN_DOCUMENTS) -> tuple[DataFrame, int]:
    """The index of the keys in at least ``least`` documents, a row per shard, and the number of shards."""
    lines = docs.select("doc_id", "text").mapInArrow(_hashed_lines, HASHED)
    shared = staged(lines.groupBy("place", "mark")
                    .agg(F.count("*").alias("n_docs"), F.coalesce(F.max("doc_id"), F.lit(-1)).alias("keeper"))
                    .where(F.col("n_docs") >= least), "shared-lines")
    n_shards = 1 << max(0, (shared.count() // SHARD_KEYS).bit_length())
    rows = shared.withColumn("shard", F.col("mark").bitwiseAND(F.lit(n_shards - 1)))
    return staged(rows.groupBy("shard").applyInArrow(_shard_arrays, SHARD), "line-index"), n_shards


def _probe(shards: dict, n_shards: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each hashed key is in these shards, and the document that keeps it."""
    known, keeper = np.zeros(len(hashes), bool), np.full(len(hashes), -1, np.int64)
    shard_of = hashes[:, 1] & np.uint64(n_shards - 1)
    for shard, (perfect, marks, keepers) in shards.items():
        at = np.flatnonzero(shard_of == shard)
        numbers = perfect.numbers(hashes[at, 0])
        same = (numbers >= 0) & (marks[numbers] == hashes[at, 1].view(np.int64))
        known[at[same]], keeper[at[same]] = True, keepers[numbers[same]]
    return known, keeper


def _line_marker(rows: list, n_shards: int, spark: SparkSession):
    """A column function that adds to the dropped lines of a document those that these shards tell to drop."""
    sent = spark.sparkContext.broadcast([r.asDict() for r in rows])
    ready: dict = {}

    @F.arrow_udf(ArrayType(IntegerType()))
    def dropped_lines(doc_ids: pa.Array, texts: pa.Array, before: pa.Array) -> pa.Array:
        if not ready:
            for r in sent.value:
                levels = [np.unpackbits(np.frombuffer(b, np.uint8), count=n).astype(bool) for b, n in zip(r["bits"], r["sizes"], strict=True)]
                ready[r["shard"]] = PerfectHash(levels), np.frombuffer(r["marks"], "<i8"), np.frombuffer(r["keepers"], "<i8")
        out = []
        for doc_id, text, gone in zip(doc_ids.to_pylist(), texts, before.to_pylist(), strict=True):
            keys = line_keys(text.as_py())
            long = [i for i, k in enumerate(keys) if k is not None]
            if long:
                known, keeper = _probe(ready, n_shards, _hashes([keys[i] for i in long]))
                gone = gone + [long[i] for i in np.flatnonzero(known & (keeper != (-2 if doc_id is None else doc_id)))]
            out.append(gone)
        return pa.array(out, pa.list_(pa.int32()))
    return dropped_lines


@F.arrow_udf(StringType())
def without_lines(texts: pa.Array, dropped: pa.Array) -> pa.Array:
    """The text without the lines of these numbers; a text that loses none stays as it is."""
    out = []
    for text, gone in zip(texts.to_pylist(), dropped.to_pylist(), strict=True):
        if gone:
            gone = set(gone)
            text = "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)
        out.append(text)
    return pa.array(out, texts.type)


def mark_shared_lines(docs: DataFrame, least: int = MIN_DOCUMENTS, name: str = "dropped_lines") -> DataFrame:
    """Add the numbers of the lines that each document loses.

    At most ``MAX_BROADCAST`` bytes of the index are sent out at a time; a larger
    index is probed in several passes over the documents.
    """
    index, n_shards = line_index(docs, least)
    parts, room = [[]], MAX_BROADCAST
    for row in index.select("shard", (F.octet_length("marks") * 3).alias("n")).orderBy("shard").collect():
        if row.n > room and parts[-1]:
            parts, room = [*parts, []], MAX_BROADCAST
        parts[-1].append(row.shard)
        room -= row.n
    docs = docs.withColumn(name, F.array().cast("array<int>"))
    for i, part in enumerate(parts):
        rows = index.where(F.col("shard").isin(part)).collect() if part else []
        docs = docs.withColumn(name, _line_marker(rows, n_shards, docs.sparkSession)("doc_id", "text", name))
        if i < len(parts) - 1:
            docs = staged(docs, "marked-lines")
    return docs


def drop_shared_lines(docs: DataFrame) -> DataFrame:
    """All documents, with their columns, without the lines that a later document also holds."""
    marked = mark_shared_lines(docs, name="_dropped_lines")
    return marked.withColumn("text", without_lines("text", "_dropped_lines")).drop("_dropped_lines")


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every document before dropping, lines dropped, and a digest of the text that stays.

    Each row is a document of its own, also where ids repeat: all rows with the
    largest id keep the line.  Repeated lines inside one document are not touched.
    """
    marked = mark_shared_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    kept = F.coalesce(without_lines("text", "dropped_lines"), F.lit(""))
    return marked.select("doc_id", F.size(F.split(F.coalesce("text", F.lit("")), "\n", -1)).cast("long").alias("n_lines"),
                         F.size("dropped_lines").cast("long").alias("n_dropped"), F.sha2(kept, 256).alias("kept_sha256"))
