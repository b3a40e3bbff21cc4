import random

import numpy as np
import pytest

from quarry.llm import sketch_duplicates
from tests.llm.odd_documents import odd_documents, odd_texts, write_documents
from tests.llm.test_near_duplicates import _expected, _near_copies


def test_sketches_agree_as_often_as_sets():
    rng = np.random.default_rng(3)
    agree = {0.8: [], 2 / 3: []}
    for _ in range(60):
        own = rng.integers(0, 2 ** 63, 900).astype(np.uint64)
        a, b, c, d, none = sketch_duplicates.sketches([own[:800], own[88:888], own[:5], own[1:6], own[:0]])
        agree[0.8].append((a == b).mean())
        agree[2 / 3].append((c == d).mean())
        assert (a != sketch_duplicates.EMPTY).all() and (c != sketch_duplicates.EMPTY).all() and (none == sketch_duplicates.EMPTY).all()
    for share, found in agree.items():
        assert abs(np.mean(found) - share) < 0.03


@pytest.mark.parametrize("words, chunk", [(4, 1 << 17), (4, 2000), (5, 1 << 17)])
def test_components_equal_all_pairs(spark, monkeypatch, words, chunk):
    monkeypatch.setattr(sketch_duplicates, "CHUNK", chunk)
    rng = random.Random(11)
    passage = " ".join(f"p{i}" for i in range(60))
    texts = [*odd_texts(60), *_near_copies(rng, 90, 5), *_near_copies(rng, 40, 9), *_near_copies(rng, 6, 2),
             *(passage + " " + " ".join(f"q{rng.randrange(500)}" for _ in range(rng.randint(0, 40))) for _ in range(60))]
    rng.shuffle(texts)
    got = sketch_duplicates.sketched_duplicates(odd_documents(spark, texts), words).collect()
    want = _expected(texts, words, 80)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want and len(got) == len(texts)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_empty_table(spark, tmp_path):
    none = write_documents(odd_documents(spark).limit(0), tmp_path)
    assert sketch_duplicates.document_duplicates(spark, none).count() == 0
    with pytest.raises(ValueError):
        sketch_duplicates.sketched_duplicates(odd_documents(spark), percent=50)
