import random
import re

import pytest

from quarry.llm import near_duplicates
from tests.llm.odd_documents import odd_documents, odd_texts, write_documents


def _expected(texts, words, percent):
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = []
    for text in texts:
        own = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(fold))
        sets.append({tuple(own[i:i + words]) for i in range(max(1, len(own) - words + 1))} if own else set())
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return {i: (len(s), label[i]) for i, s in enumerate(sets)}


def _near_copies(rng, n, edits):
    """Made-up texts that differ from one another in a few words."""
    base = [rng.choice(["alpha", "beta", "gamma", "delta"]) + str(rng.randrange(400)) for _ in range(150)]
    for _ in range(n):
        own = list(base)
        for _ in range(rng.randint(0, edits)):
            own[rng.randrange(len(own))] = f"new{rng.randrange(10 ** 6)}"
        yield " ".join(own)


@pytest.mark.parametrize("words, percent, block", [(3, 90, 512), (3, 90, 16), (5, 80, 512)])
def test_components_equal_all_pairs(spark, monkeypatch, words, percent, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    rng = random.Random(7)
    passage = " ".join(f"p{i}" for i in range(60))
    texts = [*odd_texts(60), *_near_copies(rng, 90, 5), *_near_copies(rng, 6, 2), *_near_copies(rng, 6, 12),
             *(passage + " " + " ".join(f"q{rng.randrange(500)}" for _ in range(rng.randint(0, 90))) for _ in range(40))]
    rng.shuffle(texts)
    got = near_duplicates.linked_documents(odd_documents(spark, texts), words, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == _expected(texts, words, percent)
    assert len(got) == len(texts)


def test_one_of_each_stays(spark, tmp_path):
    docs = odd_documents(spark, ["one two three four five six seven"] * 5 + ["", None, "other words that stand alone"])
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 5, 6, 7]
    none = write_documents(docs.limit(0), tmp_path)
    assert near_duplicates.document_links(spark, none).count() == 0


def test_texts_without_a_partner_are_not_shuffled(spark, monkeypatch, capsys):
    plans, write = {}, near_duplicates.staged

    def watched(df, purpose):
        capsys.readouterr()
        df.explain()
        plans[purpose] = capsys.readouterr().out
        return write(df, purpose)
    monkeypatch.setattr(near_duplicates, "staged", watched)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        near_duplicates.linked_documents(odd_documents(spark, ["one two three four five six"] * 2 + ["words that stand alone here"]))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plans["shingle-sets"] and "SortMergeJoin" not in plans["shingle-sets"]
