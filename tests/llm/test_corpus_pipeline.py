import corpus_pipeline
from tests.llm.odd_documents import odd_documents, odd_texts, write_documents


def test_stages_take_effect(spark, tmp_path):
    prose = lambda i: " ".join(f"word{chr(97 + k % 26)}{i}x{k}" for k in range(80))
    shared = "This line stands in many of the documents"
    # The credential is made up for the test.
    texts = [prose(1), prose(1), prose(2) + "\npassword=madeup123", *(prose(i) + "\n" + shared for i in range(3, 7)), "too short", *odd_texts(40)]
    folder = write_documents(odd_documents(spark, texts).select("doc_id", "text", "lang", "source", "n_chars"), tmp_path)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, seen = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
        seen.append({r.doc_id: r.text for r in docs.collect()})
    assert 7 not in seen[0] and {0, 1, 2, 3, 4, 5, 6} <= set(seen[0])
    assert [shared in seen[1][i] for i in range(3, 7)] == [False, False, False, True]
    assert 1 not in seen[2] and 0 in seen[2]
    assert "madeup123" not in seen[3][2] and seen[3][0] == prose(1)
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()} == set(seen[3])
