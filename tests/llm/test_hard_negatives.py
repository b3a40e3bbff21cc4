import math
import random

import pytest

from quarry.llm import hard_negatives


def _expected(rows, every):
    """The plain rule over all pairs."""
    whole = {i: ([math.floor(256 * x) for x in v], label) for i, v, label, *_ in rows
             if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    found = set()
    for a, (own, label) in whole.items():
        if a % every:
            continue
        score = {i: sum(x * y for x, y in zip(own, v)) for i, (v, _) in whole.items() if i != a}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if whole[i][1] == label][:5]:
            fit = [i for i in order if whole[i][1] != label and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
            found |= {(a, p, rank, i, score[p], score[i]) for rank, i in enumerate(fit[:5], 1)}
    return found


def _vectors(n, scale=1.0):
    """Made-up vectors in few directions, with ties, copies, opposite and unsound ones."""
    rng = random.Random(9)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(4)]
    rows = [(i, [scale * (x + rng.choice([0, 0, 0.1, 0.3]) * rng.gauss(0, 1)) for x in rng.choice(centres)], rng.randrange(3), "extra") for i in range(n)]
    odd = [None, [math.nan] * 6, [math.inf] * 6, [None] * 6, [0.0] * 6, [], [1.0, 2.0]]
    rows[10:10 + len(odd)] = [(10 + i, v, 1, None) for i, v in enumerate(odd)]
    rows[20] = (20, rows[20][1], None, None)
    return rows


@pytest.mark.parametrize("block, scale", [(8192, 1.0), (50, 1.0), (8192, 3e5)])
def test_rows_equal_the_plain_rule(spark, monkeypatch, block, scale):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    rows = _vectors(300, scale)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, score string")
    got = [tuple(r) for r in hard_negatives.hard_negatives(table, anchor_every=10).collect()]
    assert set(got) == _expected(rows, 10) and len(set(got)) == len(got) > 100
    again = hard_negatives.hard_negatives(table.union(table), anchor_every=10)
    assert {tuple(r) for r in again.collect()} == set(got)


def test_empty_table(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert hard_negatives.hard_negatives(none).count() == 0
