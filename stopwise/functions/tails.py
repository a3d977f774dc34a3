"""Tail probabilities for statistical tests on aggregated counts.

The continued fractions follow Abramowitz and Stegun, 26.5.8 and 6.5.31. Calculations use log space
because a binomial tail underflows a double when the row count is large.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import count

_TINY = 1e-300
_PRECISION = 1e-15


def _continued_fraction(b0: float, terms: Iterator[tuple[float, float]]) -> float:
    """Evaluate ``b0 + a1 / (b1 + a2 / (b2 + ...))`` using Lentz's method."""
    value = c = b0 or _TINY
    d = 0.0
    for a, b in terms:
        d = 1 / (b + a * d or _TINY)
        c = b + a / c or _TINY
        value *= c * d
        if abs(c * d - 1) < _PRECISION:
            break
    return value


def log_beta_cdf(x: float, a: float, b: float) -> float:
    """Return the natural logarithm of the regularised incomplete beta function."""
    if x <= 0:
        return -math.inf
    if x >= 1:
        return 0.0
    use_symmetry = x > (a + 1) / (a + b + 2)
    if use_symmetry:
        x, a, b = 1 - x, b, a

    def generate_terms() -> Iterator[tuple[float, float]]:
        for m in count():
            yield -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1)), 1.0
            yield (m + 1) * (b - m - 1) * x / ((a + 2 * m + 1) * (a + 2 * m + 2)), 1.0

    log_beta = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    log_prefactor = a * math.log(x) + b * math.log1p(-x) - math.log(a) - log_beta
    log_tail = log_prefactor - math.log(_continued_fraction(1.0, generate_terms()))
    return math.log1p(-math.exp(log_tail)) if use_symmetry else log_tail


def binomial_log10_tail(successes: int, trials: int, rate: float) -> float:
    """Return log10 of the binomial upper-tail probability ``P(X >= successes)``."""
    if successes == 0:
        return 0.0
    return log_beta_cdf(rate, successes, trials - successes + 1) / math.log(10)


def clopper_pearson(
    successes: int, trials: int, level: float = 0.95
) -> tuple[float, float]:
    """Return the exact two-sided confidence interval for a binomial proportion."""
    target = math.log10((1 - level) / 2)

    def find_lower_bound(k: int) -> float:
        low, high = 0.0, k / trials
        for _ in range(60):
            mid = (low + high) / 2
            if binomial_log10_tail(k, trials, mid) < target:
                low = mid
            else:
                high = mid
        return low

    return find_lower_bound(successes), 1 - find_lower_bound(trials - successes)


def chi_square_tail(statistic: float, dof: int) -> float:
    """Return the chi-square upper-tail probability (p-value) for ``dof`` degrees of freedom."""
    a, x = dof / 2, statistic / 2
    if x <= 0:
        return 1.0
    prefactor = math.exp(a * math.log(x) - x - math.lgamma(a))
    if x >= a + 1:
        terms = ((i * (a - i), x + 2 * i + 1 - a) for i in count(1))
        return prefactor / _continued_fraction(x + 1 - a, terms)
    term = total = 1 / a
    for i in count(1):
        term *= x / (a + i)
        total += term
        if term < total * _PRECISION:
            break
    return 1 - prefactor * total
