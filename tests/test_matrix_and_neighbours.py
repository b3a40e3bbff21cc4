import math
import random

import numpy as np
import pyarrow as pa
import pytest

from quarry.operators import matrix


@pytest.mark.parametrize("share", [4096, 3])
def test_product_equals_numpy(spark, monkeypatch, share):
    monkeypatch.setattr(matrix, "SHARE", share)
    rng = np.random.default_rng(1)
    a, b = (rng.integers(-3, 4, shape) * (rng.random(shape) < 0.4) for shape in [(30, 20), (20, 25)])
    a[:, 7] = 1  # one index in every row
    entries = lambda m: spark.createDataFrame([(int(i), int(j), float(m[i, j])) for i, j in zip(*np.nonzero(m))], "row long, col long, value double")
    got = {(r.row, r.col): (r.value, r.terms) for r in matrix.matrix_multiply(entries(a), entries(b)).collect()}
    terms = (a != 0).astype(int) @ (b != 0).astype(int)
    assert got == {(i, j): ((a @ b)[i, j], terms[i, j]) for i, j in zip(*np.nonzero(terms))}
    assert matrix.matrix_multiply(entries(a), entries(b).limit(0)).count() == 0


LOAN = ("respondent_id string, as_of_year int, agency_code int, loan_type int, property_type int, loan_purpose int, occupancy int, "
        "loan_amount long, preapproval int, action_type int, msa_md string, state_code string, county_code string, "
        "census_tract_number string, applicant_income string")


def _loans(n, years):
    """Made-up applications: the amount is high where exactly one of two codes is 2, which no sum of effects can tell."""
    rng, rows = random.Random(6), []
    for i in range(n):
        kind, use = rng.choice([1, 2]), rng.choice([1, 2])
        amount = round((400 if kind != use else 100) * rng.uniform(0.9, 1.1))
        rows.append((f"{i % 7:010d}", rng.choice(years), rng.choice([1, 3]), kind, 1, 1, use, amount, 3, 1, rng.choice(["NA", "10", "20 "]),
                     "36", "NA", "", rng.choice(["NA", "55", "80"])))
    return [*rows, rows[0], rows[0], (*rows[1][:7], -5, *rows[1][8:])]
