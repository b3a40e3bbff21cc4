"""Documents drawn so that their word runs come to look like those of a target set.

A feature is a run of one to three words, hashed into a bucket by its CRC.  A
bucket gains weight by how much more common it is in the target than in the
documents.  Each document adds Gumbel noise, fixed by its id, to the sum of its
features' gains, and the highest sums are drawn: that draws without replacement,
with chances in proportion to the weights.

Features are built column by column.  Arrow splits and codes the words of many
texts at once, a run is a pair of codes (the shorter run, the next word), and
only different pairs are hashed.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.staged import number_in_groups, staged
from quarry.llm.words import strings, text_slices
from quarry.sources.tables import read_table

# Between words, after A-Z became a-z: all of ASCII but digits and letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


LONG = 64


@functools.cache
def _carried() -> np.ndarray:
    """What the bytes of a CRC turn into when 0 to ``LONG`` further bytes follow: a CRC is linear in its start value."""
    return np.array([[[crc32(bytes(n), b << 8 * k) ^ crc32(bytes(n)) for b in range(256)] for k in range(4)] for n in range(LONG + 1)])


def _continued(hashes: np.ndarray, added: list[bytes], which: np.ndarray) -> np.ndarray:
    """The CRC of each hashed string with ``added[which]`` behind it."""
    own, lengths = np.array([crc32(w) for w in added], np.int64), np.array([len(w) for w in added], np.int64)
    length = lengths[which]
    found = own[which]
    carried, row = _carried().reshape(-1), np.minimum(length, LONG) << 10
    for k in range(4):
        found ^= carried[row + (k << 8) + (hashes >> 8 * k & 255)]
    for i in np.flatnonzero(length > LONG).tolist():
        found[i] = crc32(added[which[i]], int(hashes[i]))
    return found


def feature_hashes(texts: pa.Array, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of 1 to ``longest`` words: the number of the text that each stands in, ascending, and its CRC."""
    lists = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), pattern=SEPARATORS)
    words = pc.list_flatten(lists)
    real = pc.not_equal(words, "")
    rows = np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy())[real.to_numpy(zero_copy_only=False)]
    coded = words.filter(real).dictionary_encode()
    codes = coded.indices.to_numpy().astype(np.int64)
    spelled = [w.encode() for w in strings(coded.dictionary)]
    runs, hashes = codes, np.array([crc32(w) for w in spelled], np.int64)
    yield rows, hashes[runs]
    following = [b" " + w for w in spelled]
    for length in range(2, longest + 1):
        pairs = pa.array(runs[:-1] << 32 | codes[length - 1:]).dictionary_encode()
        different = pairs.dictionary.to_numpy()
        hashes = _continued(hashes[different >> 32], following, different & 0xFFFFFFFF)
        runs = pairs.indices.to_numpy().astype(np.int64)
        whole = rows[:len(runs)] == rows[length - 1:]
        yield rows[:len(runs)][whole], hashes[runs[whole]]


def bucket_counts(docs: DataFrame, buckets: int, longest: int) -> np.ndarray:
    """How many features of all texts fall into each bucket; tasks send one sum per bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for run in text_slices(batch.column(0)):
                for _, hashes in feature_hashes(run, longest):
                    total += np.bincount(hashes % buckets, minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.record_batch({"bucket": pa.array(held, pa.int64()), "n": pa.array(total[held])})

    counts = np.zeros(buckets, np.int64)
    for row in docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log of how much more common each bucket is in the target, one added to every count."""
    all_source, all_target = float(source.sum() + len(source)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1) * all_source / ((s + 1) * all_target)))
                     for s, t in zip(source.astype(float).tolist(), target.astype(float).tolist(), strict=True)], np.int64)


def _weigher(gains: np.ndarray, longest: int):
    @F.arrow_udf("n_words long, n_features long, weight long")
    def weigh(texts: pa.Array) -> pa.Array:
        sums = [np.zeros((3, 0), np.int64)]
        for run in text_slices(texts):
            own = np.zeros((3, len(run)), np.int64)
            for length, (rows, hashes) in enumerate(feature_hashes(run, longest), 1):
                n = np.bincount(rows, minlength=len(run))
                own[0] += n if length == 1 else 0
                own[1] += n
                own[2] += np.bincount(rows, gains[hashes % len(gains)], len(run)).astype(np.int64)  # whole numbers, exact in doubles
            sums.append(own)
        return pa.StructArray.from_arrays([pa.array(x) for x in np.concatenate(sums, axis=1)], ["n_words", "n_features", "weight"])
    return weigh


def importance_ranks(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, buckets: int = 10000,
                     longest: int = 3, seed: int = 42) -> DataFrame:
    """(``doc_id``, ``n_features``, ``weight``, ``score``, ``rank``) of all documents.

    Of the documents with at least ``least_words`` words, ``percent`` of a hundred
    are drawn and ranked from 1; the others have no rank.  Equal scores go by id.
    A null or empty text has no features and the weight 0; an empty target
    leaves all buckets equally likely there.  Rows that share an id are documents
    of their own with the same noise.
    """
    gains = bucket_gains(bucket_counts(docs, buckets, longest), bucket_counts(target, buckets, longest))
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((drawn.cast("double") + 0.5) / 2.0 ** 32)))
    weighed = staged(docs.select("doc_id", _weigher(gains, longest)("text").alias("w")).select("doc_id", "w.*")
                     .withColumn("score", F.col("weight") + noise), "weights")
    size = percent * weighed.where(F.col("n_words") >= least_words).count() // 100
    placed = number_in_groups(weighed.withColumn("short", F.col("n_words") < least_words).withColumn("turn", -F.col("score")),
                              ["short"], ["turn", "doc_id"], "place")
    rank = F.when(~F.col("short") & (F.col("place") < size), F.col("place") + 1)
    return placed.select("doc_id", "n_features", "weight", "score", rank.cast("long").alias("rank"))


def draw_documents(docs: DataFrame, target: DataFrame, percent: int = 5) -> DataFrame:
    """The drawn documents with all their columns, for documents with unique ids."""
    drawn = importance_ranks(docs, target, percent).where("rank is not null").select("doc_id")
    return docs.join(drawn, "doc_id", "left_semi").select(docs.columns)


def document_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a twentieth of the documents after the likeness of the benchmark texts."""
    return importance_ranks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
