import re

import pyarrow as pa

from quarry.llm import secret_scan as scan
from tests.llm.odd_documents import odd_documents, odd_texts, write_documents

# Credentials made up for the tests.
SECRETS = [
    'password = "hunter2hunter2"', "API_KEY:abcdef12", "Passwd=abc", "token: é x", "xtoken=a.b-c=/+_9", "ſecret=longvalue1", "toKen=longvalue1",
    "AKIA" + "ABCD1234" * 2, "AKIASHORT", "0123456789abcdef" * 2, "0123456789abcdef", "é日本 " + "deadbeef" * 4 + " AKIA" + "Z" * 16,
    "ghp_" + "a1B2" * 9, "xoxb-1234567890-abc", "AIza" + "x" * 35, "eyJhbGciOiJI.eyJzdWIiOiIx.c2lnbmF0dXJl",
    "-----BEGIN RSA PRIVATE KEY-----\nMIIabc\n-----END RSA PRIVATE KEY----- after", "secret=AKIA" + "Q" * 20, "password=" + "ab12" * 9000,
]


def _plain(text):
    return sorted((m.start(), k, m.end()) for k, r in enumerate(scan.RULES) for m in re.finditer(r.pattern, text or "")
                  if m.end(r.group) - m.start(r.group) >= r.least)


def test_index_finds_what_a_full_search_finds(spark, tmp_path):
    texts = [*SECRETS, *odd_texts(), " and ".join(SECRETS)]
    assert scan.find_secrets(pa.array(texts)) == [_plain(t) for t in texts]
    rows = scan.document_secrets(spark, write_documents(odd_documents(spark, texts), tmp_path)).collect()
    assert {r.doc_id: r.spans for r in rows} == {
        i: ",".join(f"{scan.RULES[k].kind}:{a}:{b}" for a, k, b in _plain(t)) for i, t in enumerate(texts)}
    assert rows and sum(r.n_assign for r in rows) == sum(k == 0 for t in texts for _, k, _ in _plain(t))


def test_queries_name_mandatory_trigrams():
    assert scan.trigram_query(r"[0-9a-f]+") is None
    assert scan.trigram_query(r"AKIA[A-Z0-9]+") == ("and", ("or", ("and", b"aki", b"kia")))
    assert b"tok" in scan._trigrams(scan.trigram_query(scan.RULES[0].pattern))


def test_redaction_leaves_clean_texts_alone(spark):
    docs = odd_documents(spark, [*SECRETS, "plain words", None, ""])
    out = scan.redact_documents(docs)
    assert out.schema == docs.schema
    got = {r.doc_id: r.text for r in out.collect()}
    for row in docs.collect():
        if _plain(row.text):
            assert not any(row.text[a:b] in got[row.doc_id] for a, _, b in _plain(row.text))
        else:
            assert got[row.doc_id] == row.text
