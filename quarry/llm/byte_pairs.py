"""Byte-level BPE: encoding whole texts to token ids and back.

Merging a piece of text works on a queue of merge ranks.  The bytes form a
linked list; every adjacent pair with a rank waits in that rank's bucket, and a
two-level bitmap over the ranks finds the lowest non-empty bucket with two
find-first-set steps.  Entries whose pair changed meanwhile are skipped when they
come up.  The time for a piece of n bytes is about n log n, however long it is.
"""

from __future__ import annotations

import base64
import functools
import os
from array import array
from collections.abc import Callable
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.unit_ids import UnitEncoder
from quarry.llm.words import text_slices
from quarry.sources.tables import read_table

# The split pattern published with this vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = 1 << 18  # recent pieces whose ids a worker remembers, if they are no longer than SHORT
SHORT = 32


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece: always merge the leftmost pair of the lowest rank."""
    if piece in ranks:
        return [ranks[piece]]
    n, rank_of = len(piece), ranks.get
    end = list(range(1, n + 2))   # where the part that starts here ends; 0: merged into an earlier part
    before = list(range(-1, n))   # where the part before this one starts
    pair = [rank_of(piece[i:i + 2]) for i in range(n - 1)]  # rank of the part that starts here joined with the next
    pair += [None, None]
    # The queue: positions by rank, a bitmap of the used ranks in words of 256 bits, and one of the words in use.
    buckets: dict[int, list[int]] = {}
    words: dict[int, int] = {}
    top, changed = 0, range(n - 1)
    while True:
        for i in changed:
            if (rank := pair[i]) is None:
                continue
            if rank in buckets:
                heappush(buckets[rank], i)
            else:
                buckets[rank] = [i]
                word = rank >> 8
                words[word] = words.get(word, 0) | 1 << (rank & 255)
                top |= 1 << word
        if not top:
            break
        word = (top & -top).bit_length() - 1
        bits = words[word]
        rank = (word << 8) + (bits & -bits).bit_length() - 1
        bucket = buckets[rank]
        i = heappop(bucket)
        if not bucket:
            del buckets[rank]
            words[word] = bits = bits & (bits - 1)
            if not bits:
                top &= top - 1
        changed = ()
        if pair[i] != rank:  # merged or joined otherwise meanwhile
            continue
        gone = end[i]
        after = end[i] = end[gone]
        end[gone], pair[gone] = 0, None
        before[after] = i
        pair[i] = rank_of(piece[i:end[after]]) if after < n else None
        changed = (i,)
        if i:
            start = before[i]
            pair[start] = rank_of(piece[start:after])
            changed = (i, start)
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i:end[i]]])
        i = end[i]
    return ids


@functools.cache
def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: per line a token in base 64 and its rank, which is also its id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@functools.cache
def _encoder(path: str) -> UnitEncoder:
    ranks, pieces = read_ranks(path), regex.compile(SPLIT_PATTERN).findall

    def merged(piece: str) -> bytes:
        return array("I", merge_piece(piece.encode(), ranks)).tobytes()

    remembered = functools.lru_cache(PIECES)(merged)

    def encode(units: list[str]) -> list[bytes]:
        return [b"".join([remembered(p) if len(p) <= SHORT else merged(p) for p in pieces(u)]) for u in units]

    return UnitEncoder(encode, keep_spaces=True)


@functools.cache
def _tokens(path: str) -> list[bytes]:
    ranks = read_ranks(path)
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return tokens


def text_encoder(path: str) -> Callable:
    """A column function from text to ids, as a binary of little-endian unsigned 32-bit integers; null counts as empty."""
    @F.arrow_udf("binary")
    def encode_text(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([_encoder(path).ids(run) for run in text_slices(texts)] or [pa.array([], pa.binary())])
    return encode_text.asNondeterministic()  # else Spark encodes again for each use of the ids


def id_decoder(path: str) -> Callable:
    """A column function from such ids back to the bytes of the text."""
    @F.arrow_udf("binary")
    def decode_ids(ids: pa.Array) -> pa.Array:
        token = _tokens(path).__getitem__
        return pa.array([b"".join(map(token, np.frombuffer(x.as_py() or b"", "<u4").tolist())) for x in ids], pa.binary())
    return decode_ids


def encode_documents(docs: DataFrame, path: str, text: str = "text") -> DataFrame:
    """Add ``token_ids`` to documents; a column of that name is replaced."""
    return docs.withColumn("token_ids", text_encoder(path)(F.col(text)))


def document_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document, decode its ids, and digest both.

    A null or empty text has no tokens.  ``tokenizer_dir`` (by default the folder that TOKENIZER_DIR names) holds the rank file.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoded = encode_documents(read_table(spark, data_dir, "documents").select("doc_id", "text"), path)
    decoded = encoded.select("doc_id", "token_ids", id_decoder(path)("token_ids").alias("decoded"))
    return decoded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
