import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from quarry.llm import record_files as records
from tests.llm.odd_documents import odd_documents, odd_texts, write_documents


def test_files_hold_the_tokenizers_ids_in_order(spark, tmp_path):
    texts = odd_texts()
    got = records.document_records(spark, write_documents(odd_documents(spark, texts), tmp_path)).orderBy("doc_id").collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    start = 0
    assert len(got) == len(texts)
    for row, text in zip(got, texts, strict=True):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_damage_is_found():
    record = records.frame(np.array([1, 70000, 3], "<u4"))
    assert records.unframe(record).tolist() == [1, 70000, 3]
    for i in range(len(record)):
        with pytest.raises((ValueError, TypeError)):
            records.unframe(record[:i] + bytes([record[i] ^ 1]) + record[i + 1:])


def test_shuffled_reads(spark, tmp_path):
    rows = [(i, np.arange(i, dtype="<u4").tobytes()) for i in range(50)]
    index = records.write_sequences(spark.createDataFrame(rows, "doc_id long, ids binary").orderBy("doc_id"), str(tmp_path / "out"))
    back = records.read_sequences(index.orderBy("n_bytes", ascending=False), str(tmp_path / "out")).collect()
    assert {r.doc_id: bytes(r.ids) for r in back} == dict(rows)
