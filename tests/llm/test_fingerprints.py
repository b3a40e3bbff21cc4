import hashlib
import random

from quarry.llm import fingerprints as fp
from tests.llm.odd_documents import odd_documents, odd_texts, write_documents


def test_every_document_and_its_edited_text(spark, tmp_path):
    texts = [*odd_texts(), *(" ".join(random.Random(i).choices([f"w{k}" for k in range(3000)], k=300)) for i in range(60))]
    rows = {r.doc_id: r for r in fp.document_fingerprints(spark, write_documents(odd_documents(spark, texts), tmp_path)).collect()}
    assert sorted(rows) == list(range(len(texts)))
    for i, row in rows.items():
        text, following = texts[i] or "", texts[(i + 1) % len(texts)] or ""
        part = len(text) // 4
        edited = text[:len(text) - part] + following[:part]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        same = next((k for k, (a, b) in enumerate(zip(text, edited, strict=False)) if a != b), min(len(text), len(edited)))
        assert row.common_prefix == same
        assert (row.fingerprint == rows[(i + 1) % len(texts)].fingerprint) == (text == following)
        if i >= len(texts) - 60 and i + 1 < len(texts):
            assert row.near_edited > 0.5 and row.near_next < 0.1


def test_spans_and_extensions():
    rng = random.Random(1)
    a, b = ("".join(rng.choices("ab", k=300)) for _ in range(2))
    x, y = fp.PrefixHashes(fp.code_points(a)), fp.PrefixHashes(fp.code_points(b))
    for _ in range(500):
        i, j, n = rng.randrange(300), rng.randrange(300), rng.randrange(12)
        n = min(n, 300 - i, 300 - j)
        assert (x.span(i, i + n) == y.span(j, j + n)) == (a[i:i + n] == b[j:j + n])
        want = next((k for k, (p, q) in enumerate(zip(a[i:], b[j:], strict=False)) if p != q), min(300 - i, 300 - j))
        assert fp.common_extension(x, i, y, j) == want


def test_one_document_and_none(spark, tmp_path):
    one = write_documents(odd_documents(spark, ["only document here"]), tmp_path / "one")
    assert fp.document_fingerprints(spark, one).first().near_next == 1.0
    none = write_documents(odd_documents(spark).limit(0), tmp_path / "none")
    assert fp.document_fingerprints(spark, none).count() == 0
