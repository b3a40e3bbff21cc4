import re
from collections import Counter

from quarry.llm import quality_rules as rules
from tests.llm.odd_documents import odd_documents, odd_texts, write_documents


def _measured(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = {w for w, n in Counter(windows).items() if n > 1}
    covered = {i + k for i, w in enumerate(windows) if w in often for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))


def test_measurements_match_plain_counts(spark, tmp_path):
    docs = odd_documents(spark)
    got = {r.doc_id: r for r in rules.document_quality(spark, write_documents(docs, tmp_path)).collect()}
    assert len(got) == docs.count()
    for row in docs.collect():
        g, want = got[row.doc_id], _measured(row.text)
        assert (g.n_words, g.word_chars, g.n_symbols, g.n_dup_lines, g.n_repeat_words) == want, repr(row.text)[:80]
        assert g.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (g.kept and g.base_failed)


def test_filter_keeps_columns_and_empty_tables(spark):
    docs = odd_documents(spark, [*odd_texts(), " ".join(f"word{chr(97 + i % 26)}{i}" for i in range(80))])
    kept = rules.filter_documents(docs)
    assert kept.schema == docs.schema and 0 < kept.count() < docs.count()
    assert rules.filter_documents(docs.limit(0)).count() == 0


def test_ablation_counts(spark):
    bits = [rules.policy_mask(x) for x in ([], ["too_few_words"], ["too_few_words", "many_symbols"], ["many_symbols"], ["repeated_lines"])]
    got = {r.rule: (r.n_failed, r.n_only_this)
           for r in rules.ablation(spark.createDataFrame([(b,) for b in bits], "failures long"), "v2").collect()}
    assert got["too_few_words"] == (2, 1) and got["many_symbols"] == (2, 1) and got["few_lettered_words"] == (0, 0)
