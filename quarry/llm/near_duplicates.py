"""Documents linked by the Jaccard similarity of their word shingles.

Equal shingle sets are joined first, so copies cost one row.  A document of which
too many shingles occur nowhere else cannot reach the threshold and drops out; a
sample of shingles decides that.  Of the others, linked documents must share a
token of their prefixes, whatever order the tokens have, as long as it is the
same for all.  Two orders are used, both rare tokens first: groups formed under
the first are split by the second, and only documents together under both are
compared.  Groups are compared in blocks, which report only how documents hang
together, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import components
from quarry.llm.staged import staged
from quarry.llm.words import strings, text_slices, word_table
from quarry.sources.tables import read_table

BLOCK = 512
COLUMNS = 8192
SENT_IDS = 1 << 22  # so many ids every task can hold


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Per text the sorted hashes of its different shingles.

    A-Z are lower-cased.  A text with fewer words than a shingle has one, all its words.
    """
    for run in text_slices(texts):
        table = word_table(pc.ascii_lower(pc.fill_null(run, "")))
        hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in strings(table.uniques)], np.uint64)[table.codes]
        ends = np.cumsum(table.counts)
        for start, end in zip((ends - table.counts).tolist(), ends.tolist(), strict=True):
            own, width = hashes[start:end], min(words, end - start)
            if not width:
                yield own
                continue
            mixed = np.full(len(own) - width + 1, width, np.uint64)
            for i in range(width):
                mixed = (mixed ^ own[i:len(own) - width + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
                mixed ^= mixed >> np.uint64(32)
            yield np.unique(mixed)


def _digests(words: int, every: int):
    """A column function: the size and hash of a text's set, and the shingles that fall into the sample."""
    @F.arrow_udf("n int, high long, low long, sample array<long>")
    def digest(texts: pa.Array) -> pa.Array:
        sizes, hashes, samples = [], [], []
        for own in shingle_sets(texts, words):
            sizes.append(len(own))
            hashes.append(xxhash.xxh3_128_digest(own.tobytes()))
            samples.append(own[own % np.uint64(every) == 0].view(np.int64))
        halves = np.frombuffer(b"".join(hashes), "<i8").reshape(-1, 2)
        ends = np.concatenate([[0], np.cumsum([len(s) for s in samples])]).astype(np.int32)
        sample = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int64), *samples])))
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int32()), pa.array(halves[:, 0]), pa.array(halves[:, 1]), sample],
                                          ["n", "high", "low", "sample"])
    return digest


def _sets(words: int):
    @F.arrow_udf("array<long>")
    def shingles(texts: pa.Array) -> pa.Array:
        return pa.array([own.view(np.int64) for own in shingle_sets(texts, words)], pa.list_(pa.int64()))
    return shingles


def _shared(tokens: DataFrame) -> DataFrame:
    """(``token``, ``df``) of the tokens that several documents hold."""
    return tokens.groupBy("token").agg(F.count("*").alias("df")).where("df > 1")


def _possible(sets: DataFrame, percent: int) -> DataFrame:
    """Ids of the sets of which enough sampled shingles occur elsewhere.

    A partner lacks at most n - ceil(n * percent / 100) of a set's shingles, and
    so at most as many of those in the sample.
    """
    tokens = sets.select("id", F.explode("sample").alias("token"))
    # A token counted once names its only document, so tokens need not be joined with their counts.
    alone = (tokens.groupBy("token").agg(F.count("*").alias("df"), F.min("id").alias("id")).where("df = 1")
             .groupBy("id").agg(F.count("*").alias("missing")))
    allowed = sets.groupBy("id").agg(F.min(F.floor(F.col("n") * (100 - percent) / 100)).alias("allowed"), F.count("*").alias("rows"))
    return allowed.join(alone, "id", "left").where("rows > 1 OR missing IS NULL OR missing <= allowed").select("id")


def _groups(prefixes: DataFrame, order: str, within: str | None = None) -> DataFrame:
    """Add to each set the group of sets that hang together by prefix tokens under one order, inside earlier groups."""
    keys = ["token", *([within] if within else [])]
    tokens = prefixes.select("id", F.explode(order).alias("token"), *keys[1:])
    lowest = tokens.groupBy(*keys).agg(F.min("id").alias("b"), F.count("*").alias("n")).where("n > 1")
    found = components(tokens.join(lowest, keys).select(F.col("id").alias("a"), "b"))
    return prefixes.join(found.withColumnRenamed("node", "id"), "id", "left").withColumn(
        f"by_{order}", F.coalesce("component", "id")).drop("component")


def _hanging_together(percent: int):
    """A function on a block: each set that has a link, and the lowest set it hangs together with."""
    def compare(rows: pa.Table) -> pa.Table:
        ids, sizes = rows["id"].to_numpy(), rows["n"].to_numpy().astype(np.int64)
        lists = rows["tokens"].combine_chunks()
        owner = np.repeat(np.arange(len(ids)), pc.list_value_length(lists).to_numpy())
        tokens, column = np.unique(lists.flatten().to_numpy(), return_inverse=True)
        order = np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        common = np.zeros((len(ids), len(ids)), np.float32)
        for start in range(0, len(tokens), COLUMNS):
            a, b = np.searchsorted(column, [start, start + COLUMNS])
            holds = np.zeros((len(ids), min(COLUMNS, len(tokens) - start)), np.float32)
            holds[owner[a:b], column[a:b] - start] = 1
            common += holds @ holds.T
        common = common.astype(np.int64)
        linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
        np.fill_diagonal(linked, True)
        label, before = np.argsort(np.argsort(ids, kind="stable"), kind="stable"), None
        while before is None or (label != before).any():
            before = label
            label = np.where(linked, label[None, :], len(ids)).min(axis=1)
        lowest = np.sort(ids)[label]
        return pa.table({"a": ids[ids != lowest], "b": lowest[ids != lowest]})
    return compare


def linked_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(``doc_id``, ``n_shingles``, ``component_id``) of all documents.

    Two documents are linked if ``percent`` of their shingles, taken together, are
    common to both; a component is named by its lowest id.  A text without words
    is linked with nothing.  Rows that share an id count as one document.
    """
    every = max(1, 60 // (100 - percent)) if percent < 100 else 1
    digests = staged(docs.select("doc_id", _digests(words, every)("text").alias("d")).select("doc_id", "d.*"), "shingle-digests")
    same = ["high", "low"]
    copies = digests.where("n > 0").groupBy(*same).agg(F.min("doc_id").alias("id"))
    sets = digests.where("n > 0").join(copies.select("id"), F.col("doc_id") == F.col("id"), "left_semi").withColumnRenamed("doc_id", "id")
    possible = staged(_possible(sets, percent), "possible-sets")
    if possible.count() <= SENT_IDS:
        possible = F.broadcast(possible)  # texts without a chance are then not shuffled

    texts = docs.select(F.col("doc_id").alias("id"), "text").join(possible, "id").dropDuplicates(["id"])
    full = staged(texts.select("id", _sets(words)("text").alias("tokens")), "shingle-sets")
    tokens = full.select("id", F.explode("tokens").alias("token"))
    # Shingles of one document alone come first in either order and match nothing: only their number counts.
    held = (tokens.join(_shared(tokens.select("token")), "token").groupBy("id")
            .agg(F.collect_list(F.struct("df", "token")).alias("held")).join(full.select("id", F.size("tokens").alias("n")), "id"))
    room = F.greatest(F.lit(0), F.floor(F.col("n") * (100 - percent) / 100).cast("int") + 1 - (F.col("n") - F.size("held")))
    order = lambda key: F.slice(F.transform(F.array_sort(F.transform("held", key)), lambda t: t["token"]), F.lit(1), room)
    prefixes = staged(held.select(
        "id", "n", F.transform("held", lambda t: t["token"]).alias("tokens"),
        order(lambda t: F.struct(t["df"].alias("df"), t["token"].alias("token"))).alias("first_order"),
        order(lambda t: F.struct(F.floor(F.log2(t["df"])).alias("df"), F.xxhash64(t["token"]).alias("mix"), t["token"].alias("token"))
              ).alias("second_order")).where(F.size("first_order") > 0), "prefixes")
    grouped = _groups(_groups(prefixes, "first_order"), "second_order", "by_first_order").select("id", "n", "tokens", F.col("by_second_order").alias("group"))

    blocks = grouped.groupBy("group").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"), F.count("*").alias("members")).where("members > 1")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    dealt = (grouped.join(blocks, "group").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("group", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "id", "n", "tokens"))
    found = components(dealt.groupBy("group", "i", "j").applyInArrow(_hanging_together(percent), "a long, b long"))

    return (digests.select("doc_id", "n", *same).join(copies, same, "left")
            .join(found.withColumnRenamed("node", "id"), "id", "left")
            .select("doc_id", F.col("n").cast("long").alias("n_shingles"), F.coalesce("component", "id", "doc_id").alias("component_id")))


def keep_one_of_each(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Documents without near duplicates of lower id, with the columns they came with."""
    others = linked_documents(docs, words, percent).where("component_id != doc_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def document_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of all documents under three-word shingles and a similarity of 0.9."""
    return linked_documents(read_table(spark, data_dir, "documents"), words=3, percent=90)
