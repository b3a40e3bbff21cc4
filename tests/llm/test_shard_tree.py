from quarry.llm import shard_tree
from tests.llm.odd_documents import odd_documents, odd_texts, write_documents


def test_shards_hold_near_equal_bytes_and_gapless_slots(spark, tmp_path):
    texts = ["copy of one text"] * 900 + [None, ""] + ["x" * (i % 400) for i in range(2000)]
    rows = shard_tree.document_shards(spark, write_documents(odd_documents(spark, texts), tmp_path)).toPandas()
    assert sorted(rows.doc_id) == list(range(len(texts)))
    assert (rows.set_index("doc_id")["size"].sort_index() == [len(t or "") + 8 for t in texts]).all()
    by_shard = rows.groupby("shard")
    assert sorted(by_shard.groups) == list(range(24))
    sizes = by_shard["size"].sum()
    assert sizes.max() - sizes.min() < 0.1 * sizes.mean()
    assert all(sorted(slots) == list(range(len(slots))) for slots in by_shard["slot"].apply(list))


def test_few_repeated_and_no_rows(spark):
    docs = odd_documents(spark, odd_texts(20)[:5])
    assert shard_tree.shard_documents(docs.union(docs)).count() == 10
    assert shard_tree.shard_documents(docs.limit(0)).count() == 0
