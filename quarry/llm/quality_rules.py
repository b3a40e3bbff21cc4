"""Quality rules kept in a ledger of failure bits.

Every rule is evaluated once per document.  The ledger keeps the measurements
and one bit for each failed rule, so a policy (a named set of rules) is a mask,
and trying other policies or leaving rules out needs no second look at texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from quarry.llm.words import byte_spans, text_slices, word_table
from quarry.sources.tables import read_table

MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_lettered"]

# A rule's position is its bit.  Each takes the measurements and tells who fails.
RULES = {
    "too_few_words": lambda m: m["n_words"] < 50,
    "repeated_windows": lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"],
    "many_symbols": lambda m: 10 * m["n_symbols"] > m["n_words"],
    "odd_word_length": lambda m: (m["word_chars"] < 2 * m["n_words"]) | (m["word_chars"] > 15 * m["n_words"]),
    "repeated_lines": lambda m: 100 * m["n_dup_lines"] > 30 * m["n_lines"],
    "few_lettered_words": lambda m: 100 * m["n_lettered"] < 70 * m["n_words"],
}

# Policies by version; a new one is added, an old one never changes.  No policy
# rejects for repeated lines alone: removing such lines is line deduplication's work.
POLICIES = {
    "base": ["too_few_words", "repeated_windows"],
    "v1": ["too_few_words", "repeated_windows", "many_symbols", "odd_word_length"],
    "v2": ["too_few_words", "repeated_windows", "many_symbols", "odd_word_length", "few_lettered_words"],
}

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True


def policy_mask(rules: list[str]) -> int:
    """The bits of the named rules."""
    return sum(1 << list(RULES).index(r) for r in rules)


def _repeated_window_words(codes: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """Per text, the words that stand in a three-word window found twice or more in that text."""
    if len(codes) < 3:
        return np.zeros(n, np.int64)
    a, b, c = (codes[i:len(codes) - 2 + i].astype(np.uint64) for i in range(3))
    inside = np.flatnonzero(rows[:-2] == rows[2:])
    key = (a * np.uint64(0x9E3779B97F4A7C15) + b) * np.uint64(0xC2B2AE3D27D4EB4F) + c
    key = (key ^ (key >> np.uint64(29))) * np.uint64(0x165667B19E3779F9) + rows[:-2].astype(np.uint64)
    inside = inside[np.argsort(key[inside], kind="stable")]
    same = np.ones(max(len(inside) - 1, 0), bool)
    for column in (a, b, c, rows):  # equal hashes count only if the words agree
        same &= column[inside[1:]] == column[inside[:-1]]
    twice = np.zeros(len(inside), bool)
    twice[1:] |= same
    twice[:-1] |= same
    starts = inside[twice]
    covered = np.zeros(len(codes), bool)
    for i in range(3):
        covered[starts + i] = True
    return np.bincount(rows[covered], minlength=n)


def measure_texts(texts: pa.Array) -> dict[str, np.ndarray]:
    """All measurements of a run of texts."""
    n, words = len(texts), word_table(texts)
    per_text = lambda values: np.bincount(words.rows, values[words.codes], minlength=n).astype(np.int64)
    data, ends = byte_spans(texts)
    symbols = np.concatenate([[0], np.cumsum(SYMBOLS[data])])
    lists = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    lines = lists.flatten().dictionary_encode()
    line_rows = np.repeat(np.arange(n), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    codes = lines.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    worded = pc.not_equal(pc.ascii_trim_whitespace(lines.dictionary), "").to_numpy(zero_copy_only=False)[codes]
    different = np.unique(line_rows[worded] * max(len(lines.dictionary), 1) + codes[worded])
    n_lines = np.bincount(line_rows[worded], minlength=n)
    return {
        "n_words": words.counts,
        "word_chars": per_text(pc.utf8_length(words.uniques).to_numpy(zero_copy_only=False)),
        "n_symbols": symbols[ends[1:]] - symbols[ends[:-1]],
        "n_lines": n_lines,
        "n_dup_lines": n_lines - np.bincount(different // max(len(lines.dictionary), 1), minlength=n),
        "n_repeat_words": _repeated_window_words(words.codes, words.rows, n),
        "n_lettered": per_text(pc.match_substring_regex(words.uniques, r"\pL").to_numpy(zero_copy_only=False)),
    }


@F.arrow_udf(StructType([StructField(m, LongType()) for m in [*MEASURES, "failures"]]))
def quality_ledger(texts: pa.Array) -> pa.Array:
    """Measurements and failure bits of a text column."""
    runs = []
    for run in text_slices(texts):
        found = measure_texts(run)
        failures = sum(rule(found).astype(np.int64) << bit for bit, rule in enumerate(RULES.values()))
        runs.append(pa.StructArray.from_arrays(
            [pa.array(x.astype(np.int64)) for x in [*(found[m] for m in MEASURES), failures]], [*MEASURES, "failures"]))
    return pa.concat_arrays(runs) if runs else pa.array([], pa.struct([(m, pa.int64()) for m in [*MEASURES, "failures"]]))


def passes(failures: Column, policy: str = "v2") -> Column:
    """Whether a document with these failure bits passes a policy."""
    return failures.bitwiseAND(F.lit(policy_mask(POLICIES[policy]))) == 0


def ablation(ledger: DataFrame, policy: str = "v2", failures: str = "failures") -> DataFrame:
    """Per rule of a policy: documents that fail it, and those that the policy would keep without it.

    Works on counts per distinct set of bits, of which there are at most 2 ** rules.
    """
    mask = policy_mask(POLICIES[policy])
    sets = ledger.groupBy(F.col(failures).bitwiseAND(F.lit(mask)).alias("bits")).agg(F.count("*").alias("n"))
    rule = F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(policy_mask([r])).alias("bit"))
                               for r in POLICIES[policy])))
    return (sets.select("bits", "n", rule.alias("r"))
            .groupBy(F.col("r.rule").alias("rule"))
            .agg(F.coalesce(F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("n"))), F.lit(0)).alias("n_failed"),
                 F.coalesce(F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n"))), F.lit(0)).alias("n_only_this")))


def filter_documents(docs: DataFrame, policy: str = "v2", text: str = "text") -> DataFrame:
    """The documents that pass a policy, with the columns they came with."""
    return docs.where(passes(quality_ledger(F.col(text))["failures"], policy))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, failure bits and the newest policy's verdict for every document.

    A null or empty text has no words and fails.  Repeated rows each get a row.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", quality_ledger("text").alias("q"))
    return docs.select("doc_id", *(f"q.{m}" for m in ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]),
                       (~passes(F.col("q.failures"), "base")).alias("base_failed"),
                       passes(F.col("q.failures"), "v2").alias("kept"), "q.n_lines", "q.n_lettered", "q.failures")
