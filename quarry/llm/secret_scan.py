"""Secret scans through a trigram index.

Each rule's regular expression yields a Boolean query over trigrams that any
match must hold.  A block of texts gets an inverted index of those trigrams
(postings are bitmaps over the block's texts); the queries pick candidates by
intersecting and uniting postings, and only candidates are searched with the
expression.  A rule without mandatory trigrams searches every text.
"""

from __future__ import annotations

import functools
import re
import re._parser as regex_parser
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from quarry.llm.words import byte_spans, text_slices
from quarry.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches whose ``group`` is shorter than ``least`` do not count."""
    kind: str
    pattern: str
    least: int = 0
    group: int = 0


BASE_KINDS = ("assign", "access", "hex")
RULES = (
    Rule("assign", r"""(?ai:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 6, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]+", 24),
    # Published token formats of common services, private keys and signed web tokens.
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]{0,20}PRIVATE KEY-----)?"),
)

MAX_STRINGS = 256
SPANS = ArrayType(StructType([StructField("kind", StringType()), StructField("start", IntegerType()), StructField("end", IntegerType())]))


def _strings(op, arg) -> set[str] | None:
    """All strings that a small part of an expression matches, or None if they are many."""
    if op is regex_parser.LITERAL:
        return {chr(arg)}
    if op is regex_parser.IN and all(o is regex_parser.LITERAL for o, _ in arg):
        return {chr(a) for _, a in arg}
    if op is regex_parser.SUBPATTERN:
        return _sequence_strings(arg[3])
    if op is regex_parser.BRANCH:
        parts = [_sequence_strings(branch) for branch in arg[1]]
        return None if None in parts else set().union(*parts)
    if op is regex_parser.MAX_REPEAT and arg[1] <= 3:
        once = _sequence_strings(arg[2])
        found, last = set(), {""}
        for times in range(arg[1] + 1):
            if once is None or len(last) > MAX_STRINGS:
                return None
            if times >= arg[0]:
                found |= last
            last = {a + b for a in last for b in once}
        return found
    return None


def _sequence_strings(parts) -> set[str] | None:
    found = {""}
    for op, arg in parts:
        more = _strings(op, arg)
        if more is None or len(more) * len(found) > MAX_STRINGS:
            return None
        found = {a + b for a in found for b in more}
    return found


def _all_of(queries: list) -> tuple | None:
    real = [q for q in queries if q is not None]
    return ("and", *real) if real else None


def _strings_query(strings: set[str]) -> tuple | None:
    """One of the strings must stand in the text, so all trigrams of one of them."""
    folded = {s.lower().encode() for s in strings}
    if any(len(s) < 3 for s in folded):
        return None
    return ("or", *(("and", *sorted({s[i:i + 3] for i in range(len(s) - 2)})) for s in sorted(folded)))


def _sequence_query(parts) -> tuple | None:
    queries, run = [], {""}
    for op, arg in parts:
        strings = _strings(op, arg)
        if strings is not None and len(strings) * len(run) <= MAX_STRINGS:
            run = {a + b for a in run for b in strings}
            continue
        queries.append(_strings_query(run))
        run = {""}
        if op is regex_parser.SUBPATTERN:
            queries.append(_sequence_query(arg[3]))
        elif op is regex_parser.MAX_REPEAT and arg[0] >= 1:
            queries.append(_sequence_query(arg[2]))
        elif op is regex_parser.BRANCH:
            branches = [_sequence_query(b) for b in arg[1]]
            queries.append(None if None in branches else ("or", *branches))
    return _all_of([*queries, _strings_query(run)])


def trigram_query(pattern: str) -> tuple | None:
    """Nested ("and", ...) and ("or", ...) of lower-case trigrams that any match needs; None if there are none.

    Text and query are compared without the case of A-Z, so the query never misses a match.
    """
    return _sequence_query(regex_parser.parse(pattern))


def _trigrams(query) -> set[bytes]:
    if isinstance(query, bytes):
        return {query}
    return set().union(*map(_trigrams, query[1:])) if query else set()


@functools.cache
def _compiled(rules: tuple[Rule, ...]):
    """Per rule its expression and query; the numbers of all queried trigrams, these in order, and a bit for every possible one."""
    queries = [trigram_query(r.pattern) for r in rules]
    numbers = {t: i for i, t in enumerate(sorted(set().union(*map(_trigrams, queries))))}
    queried = np.array([int.from_bytes(t) for t in numbers], np.uint32)
    bits = np.zeros(1 << 21, np.uint8)
    np.bitwise_or.at(bits, queried >> 3, (1 << (queried & 7)).astype(np.uint8))
    return [re.compile(r.pattern) for r in rules], queries, numbers, queried, bits


FOLD = np.arange(256, dtype=np.uint32)
FOLD[65:91] += 32


def _index(texts: pa.Array, queried: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Postings: row t tells which texts hold trigram t."""
    postings = np.zeros((len(queried), len(texts)), bool)
    data, ends = byte_spans(texts)
    if len(data) >= 3:
        folded = FOLD[data]
        trigrams = (folded[:-2] << 16) | (folded[1:-1] << 8) | folded[2:]
        where = np.flatnonzero(bits[trigrams >> 3] >> (trigrams & 7).astype(np.uint8) & 1)
        postings[np.searchsorted(queried, trigrams[where]), np.searchsorted(ends, where, "right") - 1] = True
    return postings


def _candidates(query, postings: np.ndarray, numbers: dict[bytes, int]) -> np.ndarray:
    if isinstance(query, bytes):
        return postings[numbers[query]]
    parts = [_candidates(q, postings, numbers) for q in query[1:]]
    return (np.logical_and if query[0] == "and" else np.logical_or).reduce(parts)


def find_secrets(texts: pa.Array, rules: tuple[Rule, ...] = RULES) -> list[list[tuple[int, int, int]]]:
    """Per text the (start, rule number, end) of every secret, in order; offsets count code points."""
    expressions, queries, numbers, queried, bits = _compiled(rules)
    found: list[list[tuple[int, int, int]]] = [[] for _ in range(len(texts))]
    postings = _index(texts, queried, bits)
    for k, (rule, expression, query) in enumerate(zip(rules, expressions, queries, strict=True)):
        rows = range(len(texts)) if query is None else np.flatnonzero(_candidates(query, postings, numbers)).tolist()
        for i in rows:
            for m in expression.finditer(texts[i].as_py() or ""):
                if m.end(rule.group) - m.start(rule.group) >= rule.least:
                    found[i].append((m.start(), k, m.end()))
    return [sorted(x) for x in found]


@F.arrow_udf(SPANS)
def secret_spans(texts: pa.Array) -> pa.Array:
    """Every secret of a text by start, then by the rules' order.  A null or empty text has none."""
    rows = [[{"kind": RULES[k].kind, "start": a, "end": b} for a, k, b in spans]
            for run in text_slices(texts) for spans in find_secrets(run)]
    return pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))


def _without(text: str, spans: list[tuple[int, int, int]]) -> str:
    parts, at = [], 0
    for start, k, end in spans:
        if start >= at:
            parts += [text[at:start], f"[{RULES[k].kind} removed]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


@F.arrow_udf(StringType())
def redact_secrets(texts: pa.Array) -> pa.Array:
    """The text with a note in place of each secret; texts without secrets (or null) stay as they are."""
    runs = []
    for run in text_slices(texts):
        found = find_secrets(run)
        mask = pa.array([bool(x) for x in found], pa.bool_())
        changed = [_without(run[i].as_py(), x) for i, x in enumerate(found) if x]
        runs.append(pc.replace_with_mask(run, mask, pa.array(changed, run.type)))
    return pa.concat_arrays(runs) if runs else texts


def redact_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """All documents, with their columns, without the secrets in their texts."""
    return docs.withColumn(text, redact_secrets(F.col(text)))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts of the base kinds, a digest of their spans, and all spans as text.

    A span reads ``kind:start:end``.  A document without secrets has zeros, the digest of an empty text and an empty string.
    """
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))
    of_kind = lambda kind: F.filter("found", lambda s: s["kind"] == kind)
    found = read_table(spark, data_dir, "documents").select("doc_id", secret_spans("text").alias("found"))
    return found.select(
        "doc_id", *(F.size(of_kind(k)).cast("long").alias(f"n_{k}") for k in BASE_KINDS),
        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))
