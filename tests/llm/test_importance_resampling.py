import hashlib
import math
import re
import zlib
from collections import Counter

from quarry.llm.importance_resampling import document_ranks, draw_documents, importance_ranks
from tests.llm.odd_documents import odd_documents, odd_texts, write_documents

# Made-up texts, among them words beyond ASCII, separators at both ends and a zero byte.
TARGET = ["the quick x1 of the word", None, "", "日本 é of one long text one long text", "a\x00b-c  The"]


def _features(text):
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(fold))
    return len(words), [zlib.crc32(" ".join(words[i:i + n]).encode()) % 10000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def _expected(texts, target):
    own = [_features(t) for t in texts]
    s, t = Counter(b for _, f in own for b in f), Counter(b for x in target for b in _features(x)[1])
    n_s, n_t = sum(s.values()) + 10000, sum(t.values()) + 10000
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * n_s / ((s[b] + 1) * n_t)))
    rows = {}
    for i, (n, f) in enumerate(own):
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, f))
        rows[i] = [len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), None]
    able = sorted((i for i, (n, _) in enumerate(own) if n >= 20), key=lambda i: (-rows[i][2], i))
    for rank, i in enumerate(able[:5 * len(able) // 100], 1):
        rows[i][3] = rank
    return rows


def test_ranks_equal_the_plain_rule(spark):
    texts = odd_texts(400)
    target = spark.createDataFrame([(t,) for t in TARGET], "text string")
    got = importance_ranks(odd_documents(spark, texts), target).collect()
    want = _expected(texts, TARGET)
    assert {r.doc_id: [r.n_features, r.weight, r.score, r.rank] for r in got} == want and len(got) == len(texts)
    assert max(r.rank or 0 for r in got) > 5


def test_texts_like_the_target_are_drawn(spark):
    like, unlike = "river stone water bank " * 10, "market price trade bond " * 10
    docs = odd_documents(spark, [like if i % 10 == 0 else unlike for i in range(400)])
    drawn = draw_documents(docs, spark.createDataFrame([(like,)] * 5, "text string"))
    assert drawn.columns == docs.columns
    texts = [r.text for r in drawn.collect()]
    assert len(texts) == 20 and set(texts) == {like}


def test_empty_tables(spark, tmp_path):
    none = odd_documents(spark).limit(0)
    write_documents(none, tmp_path)
    none.write.parquet(f"{tmp_path}/benchmark.parquet")
    assert document_ranks(spark, str(tmp_path)).count() == 0
    assert importance_ranks(odd_documents(spark, ["a b", "a b"]), none).where("n_features = 3 and rank is null").count() == 2
