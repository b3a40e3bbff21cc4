"""Token ids by a saved tokenizer (a ``.json`` file of the tokenizers library), for whole text columns."""

from __future__ import annotations

import functools
import os
import re
from array import array
from collections.abc import Callable
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F

from quarry.llm.unit_ids import UnitEncoder
from quarry.llm.words import text_slices

JOINED = 4000
RUN_BYTES = 4 << 20  # text encoded at a time: the longer, the more words repeat
SPACE = "\u0120"  # how byte-level vocabularies write a space
LETTERS = "".join(c for c in map(chr, range(256)) if c.isalpha() and c not in "\xaa\xb5\xba")  # written in one way only
STOP = "~"        # one token, which nothing else becomes


@functools.cache
def load_encoder(path: str, keep_spaces: bool) -> UnitEncoder:
    """The encoder of one file.  Special tokens' names in a text are ordinary text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task's core is the only one it may use
    from tokenizers import Tokenizer
    from tokenizers.pre_tokenizers import ByteLevel

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    spell, lower = ByteLevel(add_prefix_space=False, use_regex=False), not keep_spaces
    opens = np.zeros(tokenizer.get_vocab_size(), bool)
    opens[[i for token, i in tokenizer.get_vocab().items() if token.startswith(SPACE)]] = True
    stop = None if keep_spaces else tokenizer.encode(STOP, add_special_tokens=False).ids

    def found(texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<u4") for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def joined(units: list[str]) -> list[bytes]:
        """One call for many units: each starts with the token that holds its space, or ends at a stop put behind it."""
        if keep_spaces:
            ids = found(["".join(units)])[0]
            starts = np.flatnonzero(opens[ids])
            ends = np.append(starts[1:], len(ids))
        else:
            ids = found([f" {STOP} ".join([*units, ""])])[0]
            ends = np.flatnonzero(ids == stop)
            starts = np.concatenate([[0], ends[:-1] + 1])
        data = ids.tobytes()
        return [data[a:b] for a, b in zip((4 * starts).tolist(), (4 * ends).tolist(), strict=True)]

    def encode_others(units: list[str]) -> list[bytes]:
        plain = [len(u) > 1 and u.rfind(" ") == 0 and not u[1].isspace() for u in units] if keep_spaces else [STOP not in u for u in units]
        together = list(compress(units, plain))
        ids = iter([x for i in range(0, len(together), JOINED) for x in joined(together[i:i + JOINED])])
        rest = iter(found([u for u, p in zip(units, plain, strict=True) if not p]))
        return [next(ids) if p else next(rest).tobytes() for p in plain]

    letters = {ord(c): spell.pre_tokenize_str(c.lower() if lower else c)[0][0] for c in [" ", *LETTERS]}
    simple = re.compile(f"({' ' if keep_spaces else ''}[{LETTERS}]+)([.,;:!?]*)").fullmatch
    merge, tails = tokenizer.model.tokenize, {"": b""}

    def encode(units: list[str]) -> list[bytes]:
        """Plain words go straight to the merges; the mark behind one is a token run of its own."""
        out: list[bytes | None] = []
        for unit in units:
            if (parts := simple(unit)) is None:
                out.append(None)
                continue
            word, tail = parts.groups()
            if tail not in tails:
                tails[tail] = found([tail])[0].tobytes()
            out.append(array("I", [t.id for t in merge(word.translate(letters))]).tobytes() + tails[tail])
        others = [u for u, ids in zip(units, out, strict=True) if ids is None]
        rest = iter(encode_others(others))
        return [next(rest) if ids is None else ids for ids in out]

    return UnitEncoder(encode, keep_spaces)


def id_encoder(path: str, keep_spaces: bool, end_id: int) -> Callable[[pa.Array], pa.Array]:
    """A function from texts to ids with ``end_id`` behind them, as a binary of little-endian unsigned 32-bit integers.

    A null or empty text has the end id alone.
    """
    end = pa.scalar(np.array([end_id], "<u4").tobytes(), pa.binary())

    def encode(texts: pa.Array) -> pa.Array:
        encoder = load_encoder(path, keep_spaces)
        runs = [pc.binary_join_element_wise(encoder.ids(run), end, pa.scalar(b"", pa.binary())) for run in text_slices(texts, RUN_BYTES)]
        return pa.concat_arrays(runs or [pa.array([], pa.binary())])
    return encode


def token_ids(path: str, keep_spaces: bool, end_id: int) -> Callable:
    """The same as a column function."""
    encode = id_encoder(path, keep_spaces, end_id)

    @F.arrow_udf("binary")
    def encode_text(texts: pa.Array) -> pa.Array:
        return encode(texts)
    return encode_text
