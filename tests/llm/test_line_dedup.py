import hashlib
from collections import defaultdict

import numpy as np
import pytest

from quarry.llm import line_dedup
from tests.llm.odd_documents import odd_documents, odd_texts, write_documents

SPACE = " \t\n\x0b\x0c\r"


def _texts():
    shared = [f"A line that many documents share, number {i}" for i in range(40)]
    return [*odd_texts(), *("\n".join([f"own line {i} of this document", "  " + shared[i % 40].upper() + "\t", shared[i * 7 % 40], "short", "short"])
                            for i in range(200)), "é" * 20, "É" * 20, "é" * 20 + " ", "é" * 20, shared[0], shared[0] + "\n" + shared[0]]


def _expected(texts):
    fold = lambda line: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(SPACE))
    holders = defaultdict(set)
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            holders[fold(line)].add(i)
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(fold(x)) < 20 or len(holders[fold(x)]) < 3 or max(holders[fold(x)]) == i]
        yield i, (len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest())


@pytest.mark.parametrize("shard_keys, broadcast", [(1 << 20, 64 << 20), (8, 100)])
def test_matches_plain_rule(spark, tmp_path, monkeypatch, shard_keys, broadcast):
    monkeypatch.setattr(line_dedup, "SHARD_KEYS", shard_keys)
    monkeypatch.setattr(line_dedup, "MAX_BROADCAST", broadcast)
    texts = _texts()
    rows = line_dedup.document_lines(spark, write_documents(odd_documents(spark, texts), tmp_path)).collect()
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in rows} == dict(_expected(texts))
    assert len(rows) == len(texts)


def test_numbers_are_gapless():
    keys = np.random.default_rng(1).integers(0, 1 << 63, 50_000).astype(np.uint64)
    assert sorted(line_dedup.PerfectHash.of(keys).numbers(keys)) == list(range(len(keys)))


def test_columns_stay_and_no_documents(spark):
    docs = odd_documents(spark)
    out = line_dedup.drop_shared_lines(docs)
    assert out.columns == docs.columns and out.count() == docs.count()
    assert line_dedup.drop_shared_lines(docs.limit(0)).count() == 0
