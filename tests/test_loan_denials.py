import random

import numpy as np
from quarry.plans import loan_denials
from tests.test_matrix_and_neighbours import LOAN


def _loans(n, years):
    """Made-up applications, one in ten denied, nearly always those of one purpose."""
    rng, rows = random.Random(5), []
    for i in range(n):
        denied = rng.random() < 0.1
        purpose = (3 if denied else 1) if rng.random() < 0.95 else rng.choice([1, 3])
        rows.append((f"{i % 5}", rng.choice(years), 1, 1, 1, purpose, 1, rng.randrange(50, 400), 3, 3 if denied else rng.choice([1, 2]), "NA", "36",
                     "1", "2", rng.choice(["NA", "70"])))
    return [*rows, (*rows[0][:9], 6, *rows[0][10:])]


def test_balanced_models_foretell_denials(spark):
    rows = _loans(1500, [2012, 2013])
    got = loan_denials.denial_models(spark.createDataFrame(rows, LOAN)).toPandas().set_index("method")
    later = [r for r in rows if r[1] == 2013 and r[9] in (1, 2, 3)]
    assert list(got.index) == ["none", "under", "over", "synthetic"]
    assert (got.test_rows == len(later)).all() and (got.test_denied == sum(r[9] == 3 for r in later)).all()
    assert (got.roc_auc > 0.9).all() and (got.recall[1:] > 0.85).all()


def test_one_outcome_or_one_year_gives_no_model(spark):
    for rows in (_loans(50, [2012]), [r for r in _loans(100, [2012, 2013]) if r[9] != 3], []):
        got = loan_denials.denial_models(spark.createDataFrame(rows, LOAN)).toPandas()
        assert len(got) == 4 and got[["predicted", "correct", "roc_auc"]].isna().all().all()
