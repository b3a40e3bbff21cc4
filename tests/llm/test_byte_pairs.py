import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from quarry.llm import byte_pairs
from quarry.llm.tokenizer_files import load_encoder
from tests.llm.odd_documents import odd_documents, odd_texts, write_documents

ALPHABET = ["a", "b", " ", "  ", "\n", " \n", "é", " ", "1", "!", "'s", "\t", "ab", "\x1c", "日本", "́", "the"]


def _texts():
    rng = random.Random(2)
    return [t or "" for t in odd_texts()] + ["".join(rng.choices(ALPHABET, k=rng.randint(0, 14))) for _ in range(4000)] + ["ab" * 5000, " " * 999]


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_ids_equal_the_library(spark, tmp_path, rank_file):
    own = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=byte_pairs.read_ranks(rank_file), special_tokens={})
    texts = _texts()
    rows = byte_pairs.document_round_trip(spark, write_documents(odd_documents(spark, texts), tmp_path)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = own.encode_ordinary(texts[row.doc_id])
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()


def test_long_piece_merges_like_the_library(rank_file):
    ranks, rng = byte_pairs.read_ranks(rank_file), random.Random(3)
    own = tiktoken.Encoding("own", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})
    for n in (2, 3, 50, 20000):
        piece = "".join(rng.choices("abcdeXYZ012 ", k=n))
        assert byte_pairs.merge_piece(piece.encode(), ranks) == own.encode_ordinary(piece)


@pytest.mark.parametrize("name, keep_spaces", [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
def test_units_give_the_tokenizers_ids(name, keep_spaces):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    texts = [*_texts(), "<|endoftext|> a <|endoftext|>"]
    want = [e.ids for e in plain.encode_batch(texts, add_special_tokens=False)]
    got = load_encoder(path, keep_spaces).ids(pa.array(texts))
    assert [np.frombuffer(x, "<u4").tolist() for x in got.to_pylist()] == want
