import math

import pytest

from quarry.functions import distributions as dist


def test_binomial_known_answers():
    # P(X <= 2) + P(X >= 8) for Binomial(10, 0.5) = 2 * 56/1024
    assert math.isclose(dist.binom_two_sided_p(2, 10, 0.5), 112 / 1024, rel_tol=1e-9)
    assert dist.binom_two_sided_p(5, 10, 0.5) == 1.0
    # A lopsided p: compare with brute force over every outcome.
    n, p, k = 40, 0.3, 20
    pm = [math.exp(dist.binom_logpmf(i, n, p)) for i in range(n + 1)]
    brute = sum(x for x in pm if x <= pm[k] * (1 + 1e-7))
    assert math.isclose(dist.binom_two_sided_p(k, n, p), brute, rel_tol=1e-9)
    assert math.isclose(dist.binom_two_sided_p(3, n, p), sum(x for x in pm if x <= pm[3] * (1 + 1e-7)), rel_tol=1e-9)


def test_t_tail_known_answers():
    # t = 2.228 with 10 degrees of freedom is the two-sided 5% point.
    assert abs(dist.t_two_sided_p(2.228138851986, 10) - 0.05) < 1e-9
    assert abs(dist.t_two_sided_p(0.0, 5) - 1.0) < 1e-12
