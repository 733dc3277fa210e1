"""Exact binomial tail probabilities and confidence bounds."""

from __future__ import annotations

import math

import numpy as np


def cdf(k: int, n: int, p: float) -> float:
    """Return the probability of at most ``k`` successes in ``n`` trials, for ``0 < p < 1``."""
    if k >= n:
        return 1.0
    successes = np.arange(k + 1)
    log_coefficients = np.cumsum(np.log(n - successes[:-1]) - np.log(successes[1:]))
    log_terms = successes * math.log(p) + (n - successes) * math.log1p(-p)
    log_terms[1:] += log_coefficients
    return min(1.0, float(np.exp(log_terms).sum()))


def clopper_pearson_upper_bound(k: int, n: int, alpha: float) -> float:
    """Return the Clopper-Pearson upper bound, solving ``cdf(k, n, p) = alpha`` by bisection."""
    low, high = 0.0, 1.0
    while high - low > 1e-12:
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(k, n, middle) > alpha else (low, middle)
    return high
