"""Token ids of whole texts, reusing the ids of text units seen before.

No token of the supported tokenizers crosses a space that follows a visible
character.  A text is therefore a chain of units cut at such spaces, each unit's
ids do not depend on its neighbours, and a common unit is encoded once per task.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quarry.llm.words import strings

CUT = re.compile(r"(?<=\S) ")
MAX_UNITS = 1 << 16
MAX_LENGTH = 64


class UnitEncoder:
    """Encode texts by units.

    ``encode`` turns strings into their ids, each a byte string of little-endian
    32-bit integers.  With ``keep_spaces`` a unit after the first is encoded with
    the space in front of it, as byte-level vocabularies need.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], keep_spaces: bool):
        self.encode, self.space = encode, " " if keep_spaces else ""
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _unit_ids(self, units: list[str]) -> list[bytes]:
        """Ids of different units.  Those of moderate length are remembered until they have not come up for long."""
        if len(self.known) > MAX_UNITS:
            self.known, self.older = {}, self.known
        found = [self.known.get(u) or self.older.get(u) for u in units]
        new = [i for i, ids in enumerate(found) if ids is None]
        for i, ids in zip(new, self.encode([self.space + units[i] for i in new]), strict=True):
            found[i] = ids
        self.known.update((u, ids) for u, ids in zip(units, found, strict=True) if len(u) <= MAX_LENGTH)
        return found

    def ids(self, texts: pa.Array) -> pa.Array:
        """The ids of each text as a binary column; a null text counts as empty."""
        if not len(texts):
            return pa.array([], pa.binary())
        texts = pc.fill_null(texts, "")
        lists = pc.split_pattern(texts, " ") if self.space else pc.ascii_split_whitespace(texts)
        coded = lists.flatten().dictionary_encode()
        codes = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        rows = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))])
        units = strings(coded.dictionary)
        ids = self._unit_ids(units)
        loose = np.zeros(len(texts), bool)
        if self.space:
            # A text's first unit has no space in front.
            ids += self.encode([units[i] for i in codes[rows[:-1]].tolist()])
            inner = np.delete(np.arange(len(codes)), rows[:-1])
            # A space in front of more white space may lie inside a token: such texts are cut anew.
            doubtful = np.array([not u or u[0].isspace() for u in units])
            loose[np.searchsorted(rows, inner[doubtful[codes[inner]]], "right") - 1] = True
            codes[rows[:-1]] = len(units) + np.arange(len(texts))
        taken = pa.array(ids, pa.binary()).take(pa.array(codes))
        offsets = np.frombuffer(taken.buffers()[1], np.int32, len(codes) + 1, 4 * taken.offset)[rows]
        out = pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(offsets.copy()), taken.buffers()[2]])
        if loose.any():
            again = []
            for text in texts.filter(pa.array(loose)).to_pylist():
                first, *rest = CUT.split(text)
                again.append(b"".join(self.encode([first, *(" " + u for u in rest)])))
            out = pc.replace_with_mask(out, pa.array(loose), pa.array(again, pa.binary()))
        return out
