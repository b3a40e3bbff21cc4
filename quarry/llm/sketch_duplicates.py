"""Near duplicates found by similarity sketches that fill every coordinate.

A sketch has a fixed number of coordinates.  In each round every shingle falls
into one hashed coordinate, which keeps the lowest (round, hash) it ever gets;
rounds go on until no coordinate is empty, the last ones naming the coordinate
outright, so short texts fill theirs too.  Two sketches agree in a coordinate
with the chance of the texts' Jaccard similarity, and the number of agreements
is at least as concentrated as for independent hash functions.

Texts that agree in a whole band of coordinates meet in a bucket and are compared
by their full shingle sets.  First each bucket's members are compared with its
lowest one.  Only buckets that then still hold separate groups are compared
further, the members outside the largest group against all others, in blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import components
from quarry.llm.near_duplicates import shingle_sets
from quarry.llm.staged import staged
from quarry.sources.tables import read_table

COORDINATES = 128
BAND = 4            # texts alike in 0.8 miss all 32 bands once in 20 million pairs
CHUNK = 1 << 17     # shingles of one side of a block
COLUMNS = 8192
EMPTY = np.uint64(2 ** 64 - 1)


def _mixed(values: np.ndarray, salt: int) -> np.ndarray:
    values = (values ^ np.uint64(salt * 0x9E3779B97F4A7C15 % 2 ** 64)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(31)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(29)


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """A row of ``COORDINATES`` numbers for each set of hashes; an empty set's are all ``EMPTY``."""
    found = np.full((len(sets), COORDINATES), EMPTY)
    flat = found.reshape(-1)
    tokens, owner = np.concatenate([np.zeros(0, np.uint64), *sets]), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    for turn in range(2 * COORDINATES):
        if not len(tokens):
            break
        mixed = _mixed(tokens, turn + 1)
        place = (mixed % np.uint64(COORDINATES)).astype(np.int64) if turn < COORDINATES else turn - COORDINATES
        np.minimum.at(flat, owner * COORDINATES + place, np.uint64(turn << 56) | mixed >> np.uint64(8))
        unfilled = (found == EMPTY).any(axis=1)[owner]
        tokens, owner = tokens[unfilled], owner[unfilled]
    return found


def band_keys(found: np.ndarray) -> np.ndarray:
    """Per sketch one key for each band of coordinates, different bands having different keys."""
    keys = np.zeros((len(found), COORDINATES // BAND), np.uint64) + np.arange(1, COORDINATES // BAND + 1, dtype=np.uint64)
    for i in range(BAND):
        keys = _mixed(keys ^ found[:, i::BAND], i)
    return keys.view(np.int64)


def _digests(words: int):
    """A column function: size and hash of a text's shingle set, and the keys of its sketch's bands."""
    @F.arrow_udf("n int, high long, low long, keys array<long>")
    def digest(texts: pa.Array) -> pa.Array:
        sizes, hashes, keys, held = [], [], [np.zeros((0, COORDINATES // BAND), np.int64)], []
        for own in shingle_sets(texts, words):
            sizes.append(len(own))
            hashes.append(xxhash.xxh3_128_digest(own.tobytes()))
            held.append(own)
            if len(held) == 512:
                keys.append(band_keys(sketches(held)))
                held = []
        keys.append(band_keys(sketches(held)))
        halves = np.frombuffer(b"".join(hashes), "<i8").reshape(-1, 2)
        bands = pa.FixedSizeListArray.from_arrays(pa.array(np.concatenate(keys).reshape(-1)), COORDINATES // BAND).cast(pa.list_(pa.int64()))
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int32()), pa.array(halves[:, 0]), pa.array(halves[:, 1]), bands],
                                          ["n", "high", "low", "keys"])
    return digest


def _sets(words: int):
    @F.arrow_udf("array<long>")
    def shingles(texts: pa.Array) -> pa.Array:
        return pa.array([own.view(np.int64) for own in shingle_sets(texts, words)], pa.list_(pa.int64()))
    return shingles


def _heads_compared(members: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """Links (``a``, ``b``) between members of buckets and the lowest sets of these.

    The lowest set of a huge bucket is copied, once for some hundred members, so
    that no task gets them all.
    """
    pairs = members.select("head", "id").distinct()
    parts = pairs.groupBy("head").agg(F.ceil(F.count("*") / 512).alias("parts"))
    pairs = pairs.join(parts, "head").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")))
    heads = (parts.select("head", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
             .join(full.select(F.col("id").alias("head"), F.col("tokens").alias("others")), "head"))
    common, both = F.size(F.array_intersect("tokens", "others")), F.size("tokens") + F.size("others")
    return (pairs.join(full, "id").join(heads, ["head", "part"])
            .where(100 * common >= percent * (both - common)).select(F.col("id").alias("a"), F.col("head").alias("b")))


def _unsettled(members: DataFrame, found: DataFrame) -> DataFrame:
    """Blocks of the buckets that hold separate groups: rows (``key``, ``i``, ``j``, ``left``, ``id``).

    A block's left side has members outside the bucket's largest group, its right
    side any.  Of buckets with the same members one is enough.
    """
    named = members.join(found.withColumnRenamed("node", "id"), "id", "left").withColumn("label", F.coalesce("component", "id"))
    groups = named.groupBy("key", "label").agg(F.sum("n").alias("n"), F.count("*").alias("sets"), F.sum(F.shiftright(F.xxhash64("id"), 20)).alias("mark"))
    buckets = groups.groupBy("key").agg(
        F.count("*").alias("groups"), F.max(F.struct("sets", "label", "n")).alias("main"), F.sum("n").alias("n"),
        F.sum("sets").alias("sets"), F.sum("mark").alias("mark")).where("groups > 1")
    chunks = lambda n: F.ceil(n / CHUNK).cast("int")
    buckets = buckets.dropDuplicates(["sets", "mark"]).select(
        "key", F.col("main.label").alias("main"), chunks(F.col("n") - F.col("main.n")).alias("lefts"), chunks(F.col("n")).alias("rights"))
    own = named.select("key", "id", "label").join(buckets, "key")
    dealt = lambda n: F.array(F.pmod(F.xxhash64("id"), F.col(n)).cast("int"))
    every = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    side = lambda rows, left, i, j: (rows.select("key", "id", F.explode(i).alias("i"), j.alias("j"))
                                     .select("key", "id", "i", F.explode("j").alias("j"), F.lit(left).alias("left")))
    return side(own.where("label != main"), True, dealt("lefts"), every("rights")).union(side(own, False, every("lefts"), dealt("rights")))


def _holds(tokens: pa.Array, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of wanted tokens, in order, and the sets that hold them."""
    owner = np.repeat(np.arange(len(tokens)), pc.list_value_length(tokens).to_numpy())
    flat = tokens.flatten().to_numpy()
    column = np.minimum(np.searchsorted(wanted, flat), len(wanted) - 1)
    real = np.flatnonzero(wanted[column] == flat) if len(wanted) else np.zeros(0, np.int64)
    real = real[np.argsort(column[real], kind="stable")]
    return column[real], owner[real]


def _compare_sides(percent: int):
    """A function on a block: each set that has a link in it, and the lowest set it hangs together with."""
    def compare(rows: pa.Table) -> pa.Table:
        sides = [rows.filter(pc.equal(rows["left"], left)) for left in (True, False)]
        lists = [s["tokens"].combine_chunks() for s in sides]
        ids, sizes = [s["id"].to_numpy() for s in sides], [pc.list_value_length(x).to_numpy().astype(np.int64) for x in lists]
        wanted = np.intersect1d(*(x.flatten().to_numpy() for x in lists))
        held = [_holds(x, wanted) for x in lists]
        common = np.zeros((len(ids[0]), len(ids[1])), np.float32)
        for start in range(0, len(wanted), COLUMNS):
            parts = []
            for (column, owner), own in zip(held, ids, strict=True):
                a, b = np.searchsorted(column, [start, start + COLUMNS])
                part = np.zeros((len(own), min(COLUMNS, len(wanted) - start)), np.float32)
                part[owner[a:b], column[a:b] - start] = 1
                parts.append(part)
            common += parts[0] @ parts[1].T
        common = common.astype(np.int64)
        left, right = np.nonzero(100 * common >= percent * (sizes[0][:, None] + sizes[1][None, :] - common))
        nodes, ends = np.unique(np.concatenate([ids[0][left], ids[1][right]]), return_inverse=True)
        a, b = ends[:len(left)], ends[len(left):]
        label, before = np.arange(len(nodes)), None
        while before is None or (label != before).any():
            before = label.copy()
            np.minimum.at(label, a, label[b])
            np.minimum.at(label, b, label[a])
        return pa.table({"a": nodes, "b": nodes[label]}).filter(pa.array(label != np.arange(len(nodes))))
    return compare


def sketched_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(``doc_id``, ``n_shingles``, ``component_id``, ``kept``) of all documents.

    Two documents are linked if ``percent`` of their shingles, taken together, are
    common to both; a component is named by its lowest id, which is kept.  A null
    text, or one without words, is linked with nothing.  Rows that share an id
    count as one document.  ``percent`` must be 80 or more: below that, too many links
    would share no band.
    """
    if percent < 80:
        raise ValueError("sketches of this size find similarities of 80 percent or more")
    digests = staged(docs.select("doc_id", _digests(words)("text").alias("d")).select("doc_id", "d.*"), "sketches")
    same = ["high", "low"]
    copies = staged(digests.where("n > 0").groupBy(*same).agg(F.min("doc_id").alias("id")), "different-sets")
    bands = (digests.where("n > 0").join(copies.select(F.col("id").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
             .select(F.col("doc_id").alias("id"), "n", F.explode("keys").alias("key")))
    shared = bands.groupBy("key").agg(F.count("*").alias("sets"), F.min("id").alias("head")).where("sets > 1").select("key", "head")
    met = staged(bands.join(shared, "key"), "buckets")
    members = met.where("id != head")

    candidates = met.select("id").distinct()
    full = staged(docs.select(F.col("doc_id").alias("id"), "text").join(candidates, "id").dropDuplicates(["id"])
                  .select("id", _sets(words)("text").alias("tokens")), "shingle-sets")
    found = components(_heads_compared(members, full, percent))
    blocks = _unsettled(members, found).join(full, "id")
    more = staged(blocks.groupBy("key", "i", "j").applyInArrow(_compare_sides(percent), "a long, b long"), "further-links")
    if not more.isEmpty():
        found = components(more.union(found.select("node", "component")))

    component = F.coalesce("component", "id", "doc_id")
    return (digests.select("doc_id", "n", *same).join(copies, same, "left").join(found.withColumnRenamed("node", "id"), "id", "left")
            .select("doc_id", F.col("n").cast("long").alias("n_shingles"), component.alias("component_id"), (component == F.col("doc_id")).alias("kept")))


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of all documents under four-word shingles and a similarity of 0.8."""
    return sketched_duplicates(read_table(spark, data_dir, "documents"), words=4)
