"""Word tables of text batches: ASCII white space splits, every word coded as an integer."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = " \t\n\x0b\x0c\r"


@dataclass
class WordTable:
    """The words of some texts: ``uniques[codes[i]]`` is word i, ``rows[i]`` the text it stands in."""
    uniques: pa.Array
    codes: np.ndarray
    rows: np.ndarray
    counts: np.ndarray


def text_slices(texts: pa.Array, max_bytes: int = 1 << 20) -> Iterator[pa.Array]:
    """Cut a column into runs of whole texts of about ``max_bytes``, so that work on a run needs bounded memory.

    After the last run, memory that Arrow no longer uses goes back to the machine: workers live for many tasks.
    """
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
        yield texts.slice(start, end - start)
        start = end
    pa.default_memory_pool().release_unused()


def strings(values: pa.Array) -> list[str]:
    """A string column without nulls as a list, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def word_table(texts: pa.Array) -> WordTable:
    """Split at ASCII white space; a null text has no words."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words = lists.flatten()
    rows = np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    real = pc.not_equal(words, "")
    coded = words.filter(real).dictionary_encode()
    rows = rows[real.to_numpy(zero_copy_only=False)]
    return WordTable(coded.dictionary, coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), rows,
                     np.bincount(rows, minlength=len(texts)))


def byte_spans(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and where each text starts and ends in it."""
    texts = pc.fill_null(texts, "")
    lengths = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.concatenate([[0], np.cumsum(lengths)])
    _, offsets, data = texts.buffers()
    if data is None or not ends[-1]:
        return np.zeros(0, np.uint8), ends
    first = np.frombuffer(offsets, np.int32, 1, 4 * texts.offset)[0]
    return np.frombuffer(data, np.uint8, int(ends[-1]), int(first)), ends
