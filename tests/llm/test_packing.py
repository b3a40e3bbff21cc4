import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from quarry.llm import packing
from tests.llm.odd_documents import odd_documents, odd_texts, write_documents


def test_every_id_in_one_piece_and_windows_without_gaps(spark, tmp_path):
    texts = odd_texts()
    got = packing.document_packing(spark, write_documents(odd_documents(spark, texts), tmp_path)).toPandas()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        pieces = got[got.doc_id == i].sort_values("start")
        assert pieces.length.sum() == len(ids) and (pieces.doc_tokens == len(ids)).all()
        assert [zlib.crc32(ids[a:a + n].tobytes()) for a, n in zip(pieces.start, pieces.length, strict=True)] == pieces.ids_crc32.tolist()
    for _, window in got.sort_values("offset").groupby("sequence_id"):
        assert (window.offset == window.length.cumsum() - window.length).all() and window.length.sum() <= 4096
    assert got.sequence_id.nunique() == got.sequence_id.max() + 1


def test_plan_uses_every_length_with_little_padding():
    rng = np.random.default_rng(4)
    counts = np.bincount(np.clip(rng.lognormal(6, 1.2, 200_000).astype(int), 1, 4096), minlength=4097)
    plan = packing.plan_windows(counts)
    used = np.zeros(4097, np.int64)
    for filling, repeats in plan:
        assert sum(filling) <= 4096
        np.add.at(used, list(filling), repeats)
    assert (used == counts).all()
    assert (counts * np.arange(4097)).sum() > 0.995 * 4096 * sum(r for _, r in plan)


def test_no_documents(spark):
    assert packing.pack_documents(odd_documents(spark).limit(0)).count() == 0
