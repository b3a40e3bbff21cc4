import math
import random
import re
import zlib
from collections import Counter

import pytest

from quarry.llm import language_model
from tests.llm.odd_documents import odd_documents, odd_texts, write_documents


@pytest.mark.parametrize("listed", [1 << 17, 20])
def test_counts_and_held_out_gain(spark, tmp_path, monkeypatch, listed):
    monkeypatch.setattr(language_model, "LISTED", listed)
    rng = random.Random(4)
    # Two made-up languages: a text stays in its own, which only context can tell.
    prose = [" ".join(f"{'ab'[i % 2]}{min(rng.randrange(60), rng.randrange(60))}" for _ in range(400)) for i in range(200)]
    texts = [*odd_texts(40), *prose]
    rows = language_model.document_scores(spark, write_documents(odd_documents(spark, texts), tmp_path)).collect()
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(fold)), "\n"] for t in texts]
    held = [zlib.crc32(str(i).encode()) % 5 == 1 for i in range(len(texts))]
    counts = Counter(w for own, out in zip(tokens, held, strict=True) if not out for w in own)
    room = sum(counts.values()) + 0.5 * (len(counts) + 1)
    assert len(rows) == len(texts)
    for r in rows:
        own = tokens[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known) == (held[r.doc_id], len(own), sum(w in counts for w in own))
        assert r.train_tokens == sum(counts.values())
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 0.5) / room) for w in own), abs=1e-6)
    prose_rows = [r for r in rows if r.held_out and r.doc_id >= 40]
    if listed > 100:
        assert sum(r.score for r in prose_rows) > 0.95 * sum(r.base_score for r in prose_rows)


def test_every_pair_is_told_apart(spark, tmp_path):
    # Made-up texts: only both words before together tell in which of two languages the next four are, for 40000 pairs.
    rng = random.Random(5)
    language = [[rng.choice("pq") for _ in range(200)] for _ in range(200)]

    def group():
        a, b = rng.randrange(200), rng.randrange(200)
        return " ".join([f"a{a} b{b}", *(f"{language[a][b]}{rng.randrange(10)}" for _ in range(4))])
    texts = [" ".join(group() for _ in range(1000)) for _ in range(500)]
    rows = language_model.document_scores(spark, write_documents(odd_documents(spark, texts), tmp_path)).collect()
    held = [r for r in rows if r.held_out]
    # Above the free choice of words, classes cost about 0.9 a group, and a language not foreseen log10(2) = 0.3 more.
    cost = -sum(r.score for r in held) / len(held) / 1000 - 2 * math.log10(200) - 4
    assert cost < 1.1


def test_no_documents(spark, tmp_path):
    assert language_model.document_scores(spark, write_documents(odd_documents(spark).limit(0), tmp_path)).count() == 0
