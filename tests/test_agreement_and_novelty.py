import math
import random
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators.agreement import field_agreement, mean_overlap_information
from quarry.plans import accounts, reviews


def _information(a, b):
    n, both, ca, cb = len(a), Counter(zip(a, b)), Counter(a), Counter(b)
    return sum(k / n * math.log(k * n / (ca[x] * cb[y])) for (x, y), k in both.items())


def test_expected_information_is_the_mean_over_shuffles(spark):
    a, b = [1, 1, 1, 2, 2, 3], ["x", "x", "y", "y", None, None]
    want = np.mean([_information(a, p) for p in permutations(b)])
    got = field_agreement(spark.createDataFrame(list(zip(b, a)), "f string, e int"), ["f", "e"]).first()
    assert (got.field_a, got.field_b) == ("e", "f")
    assert math.isclose(got.mutual_information, _information(a, b)) and math.isclose(got.expected, want)


def test_equal_and_independent_fields(spark):
    rng = random.Random(3)
    rows = [(c := rng.randrange(8), f"code {7 - c}", rng.randrange(5), "same") for _ in range(3000)]
    got = {(r.field_a, r.field_b): r.adjusted for r in field_agreement(spark.createDataFrame(rows, "a int, b string, c int, d string"), list("dcba")).collect()}
    assert abs(got["a", "b"] - 1) < 1e-9 and abs(got["a", "c"]) < 0.01 and abs(got["a", "d"]) < 1e-9 and len(got) == 6
    assert field_agreement(spark.createDataFrame([], "a int, b string"), ["a", "b"]).count() == 0


def test_large_groups_need_few_terms():
    n = 10 ** 8
    assert math.isclose(mean_overlap_information(n, n, n // 2), 0.5 * math.log(1), abs_tol=1e-12)
    # For two even halves, four such cells give nearly 1 / (2 n), as the chi-squared law says.
    assert math.isclose(4 * mean_overlap_information(n, n // 2, n // 2), 1 / (2 * n), rel_tol=0.01)


ACCOUNT = "user_id long, trained boolean, reputation long, up_votes int, down_votes int, questions long, answers long"


def test_strange_accounts_are_flagged(spark):
    # Made-up accounts: ordinary ones in two kinds, later copies of some, and accounts far from all in every feature.
    rng = np.random.default_rng(4)
    size = lambda mean: int(np.exp(rng.normal(mean, 0.4)) * 100)
    rows = [(i, True, *(size(3 + i % 2) for _ in range(5))) for i in range(1500)]
    copies = [(2000 + i, False, *rows[i][2:]) for i in range(50)]
    strange = [(3000 + i, False, *[10 ** 8 + i] * 5) for i in range(5)] + [(3100, False, 0, 0, 0, 0, 0)]
    got = {r.user_id: r for r in accounts.flagged_accounts(spark.createDataFrame(rows + copies + strange, ACCOUNT)).collect()}
    assert len(got) == 1556 and all(got[r[0]].outlier for r in strange)
    assert 0.08 <= np.mean([got[i].outlier for i in range(1500)]) <= 0.12
    assert all(math.isclose(got[2000 + i].score, got[i].score, abs_tol=1e-9) for i in range(50))


def test_nothing_to_learn_from(spark):
    rows = spark.createDataFrame([(1, False, 1, 2, 3, 4, 5)], ACCOUNT)
    assert [(r.score, r.outlier) for r in accounts.flagged_accounts(rows).collect()] == [(None, None)]


def test_many_accounts_are_spread_over_tasks(spark):
    # Made-up accounts that arrive in one partition; scoring them takes far longer than reading them.
    rows = spark.range(0, 30_000, 1, 1).selectExpr("id AS user_id", "id % 100 = 0 AS trained", "id % 97 AS reputation", "int(id % 7) AS up_votes",
                                                  "int(id % 5) AS down_votes", "id % 3 AS questions", "id % 11 AS answers")
    scored = accounts.flagged_accounts(rows)
    assert scored.groupBy(F.spark_partition_id()).count().agg(F.count("*"), F.max("count")).first()[0] >= 4
    assert scored.count() == 30_000
