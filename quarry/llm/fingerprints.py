"""Document fingerprints from prefix polynomial hashes.

A text's prefix array holds the polynomial hash of each of its beginnings.  From
it the hash of any span follows in one step, so equal spans are found without
comparing characters and the longest common extension of two places by binary
search.  A fingerprint is the hash of the whole text and the smallest different
hashes of its 24-character spans; the share of common ones estimates how much of
two texts is the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

PRIMES = (2 ** 31 - 1, 2 ** 31 - 19)
BASES = (1_103_515_245, 747_796_405)
SPAN = 24
KEPT = 64


class _Powers:
    """Powers of the bases and of their inverses, extended as texts get longer."""

    def __init__(self):
        self.up = [np.ones(1, np.uint64) for _ in PRIMES]
        self.down = [np.ones(1, np.uint64) for _ in PRIMES]

    def to(self, n: int) -> None:
        for i, (prime, base) in enumerate(zip(PRIMES, BASES, strict=True)):
            for powers, b in ((self.up, base), (self.down, pow(base, -1, prime))):
                while len(powers[i]) < n:
                    step = np.uint64(pow(b, len(powers[i]), prime))
                    powers[i] = np.concatenate([powers[i], powers[i] * step % np.uint64(prime)])


POWERS = _Powers()


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")


class PrefixHashes:
    """Prefix arrays of one text under two primes."""

    def __init__(self, codes: np.ndarray):
        POWERS.to(len(codes) + 1)
        self.n, self.prefix = len(codes), []
        shifted = codes.astype(np.uint64) + np.uint64(1)
        for i, prime in enumerate(PRIMES):
            terms = shifted * POWERS.up[i][:self.n] % np.uint64(prime)
            self.prefix.append(np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64) % np.uint64(prime)]))

    def span(self, start: int, end: int) -> int:
        """The hash of a span; equal spans of any texts have equal hashes."""
        parts = [(int(s[end]) - int(s[start])) * int(POWERS.down[i][start]) % PRIMES[i] for i, s in enumerate(self.prefix)]
        return parts[0] << 31 | parts[1]

    def spans(self, width: int) -> np.ndarray:
        """Hashes, under the first prime, of all spans of a width; a shorter text is one span."""
        width, prime, sums = min(width, self.n), np.uint64(PRIMES[0]), self.prefix[0]
        ends = sums[width:] + prime - sums[:self.n + 1 - width]
        return ends % prime * POWERS.down[0][:self.n + 1 - width] % prime


def common_extension(a: PrefixHashes, i: int, b: PrefixHashes, j: int) -> int:
    """How many characters agree from place i of one text and place j of another."""
    low, high = 0, min(a.n - i, b.n - j)
    while low < high:
        middle = (low + high + 1) // 2
        if a.span(i, i + middle) == b.span(j, j + middle):
            low = middle
        else:
            high = middle - 1
    return low


def sketch(hashes: PrefixHashes) -> np.ndarray:
    """The smallest different span hashes, mixed so that small ones are a fair sample."""
    if not hashes.n:
        return np.zeros(0, np.uint32)
    mixed = (hashes.spans(SPAN) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)).astype(np.uint32)
    looked_at = 2 * KEPT
    while True:
        if looked_at >= len(mixed):
            return np.unique(mixed)[:KEPT]
        smallest = np.unique(np.partition(mixed, looked_at)[:looked_at])
        if len(smallest) >= KEPT:
            return smallest[:KEPT]
        looked_at *= 8


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The share of text that two sketches have in common, from 0 to 1; two empty texts are alike."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    union = np.union1d(a, b)[:KEPT]
    both = np.isin(union, a, assume_unique=True) & np.isin(union, b, assume_unique=True)
    resemblance = both.sum() / len(union)
    return float(2 * resemblance / (1 + resemblance))


def as_text(hashes: PrefixHashes, smallest: np.ndarray) -> str:
    """A fingerprint as hexadecimal digits: length and whole hash, then the sketch."""
    return f"{hashes.n:08x}{hashes.span(0, hashes.n):016x}{smallest.astype('>u4').tobytes().hex()}"


def with_neighbours(docs: DataFrame) -> DataFrame:
    """Deal documents into runs of neighbouring ids, each run followed by the document after it.

    Adds ``run`` and ``after``; rows with ``after`` are the extra copies that end a
    run.  Run limits are quantiles of the ids, so no run depends on one key.
    After the last document comes the first.
    """
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 2
    ids = docs.select(F.coalesce("doc_id", F.lit(-1)).alias("id"))
    limits = np.unique(np.array(ids.approxQuantile("id", [i / n for i in range(1, n)], 0.2 / n), np.float64)).astype(np.int64)

    @F.arrow_udf("int")
    def run_of(doc_ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(limits, doc_ids.to_numpy(zero_copy_only=False), "right").astype(np.int32))

    firsts = sorted((r.run, r.first) for r in ids.groupBy(run_of("id").alias("run")).agg(F.min("id").alias("first")).collect())
    ends = {first: firsts[i - 1][0] for i, (_, first) in enumerate(firsts)}

    @F.arrow_udf("array<struct<run:int,after:boolean>>")
    def places(doc_ids: pa.Array) -> pa.Array:
        ids = doc_ids.to_numpy(zero_copy_only=False)
        runs = np.searchsorted(limits, ids, "right").tolist()
        return pa.array([[{"run": run, "after": False}, *([{"run": ends[i], "after": True}] if i in ends else [])]
                         for i, run in zip(ids.tolist(), runs, strict=True)], pa.list_(pa.struct([("run", pa.int32()), ("after", pa.bool_())])))

    dealt = docs.withColumn("place", F.explode(places(F.coalesce("doc_id", F.lit(-1)))))
    return (dealt.select("*", "place.*").drop("place").repartition(n // 2, "run")
            .sortWithinPartitions("run", "after", "doc_id"))


COLUMNS = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
           "near_edited double, near_next double, common_prefix long")


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each document with its edited text and with the next document of its run."""
    import hashlib

    names = [c.split()[0] for c in COLUMNS.split(", ")]
    run, last = None, None
    for batch in batches:
        rows = []
        for doc_id, text, now, after in zip(batch["doc_id"].to_pylist(), batch["text"], batch["run"].to_pylist(),
                                            batch["after"].to_pylist(), strict=True):
            if now != run:
                run, last = now, None
            elif after and last is None:
                continue  # a repeated first row of the next run
            codes = code_points(text.as_py() or "")
            hashes = PrefixHashes(codes)
            smallest = sketch(hashes)
            if last is not None:
                old_id, old_codes, old_hashes, old_smallest = last
                part = len(old_codes) // 4
                edited = np.concatenate([old_codes[:len(old_codes) - part], codes[:part]])
                edited_hashes = PrefixHashes(edited)
                edited_smallest = sketch(edited_hashes)
                rows.append((
                    old_id, len(old_codes), hashlib.sha256(edited.tobytes().decode("utf-32-le").encode()).hexdigest(),
                    as_text(old_hashes, old_smallest), as_text(edited_hashes, edited_smallest),
                    likeness(old_smallest, edited_smallest), likeness(old_smallest, smallest),
                    common_extension(old_hashes, 0, edited_hashes, 0)))
            last = None if after else (doc_id, codes, hashes, smallest)
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) if i else pa.array(c, pa.int64())
                                              for i, c in enumerate(map(list, zip(*rows, strict=True)))], names)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, whose last quarter comes from the next document.

    A null text is empty.  Documents with one id follow each other in any order.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_neighbours(docs).mapInArrow(_compared, COLUMNS)
