"""Numerically stable means, variances and correlations for sensors with constant or null values.

Several sensors are constant. Summing a constant in floating point leaves an error of
about 1e-13, which a later division amplifies into an arbitrary z-score or correlation, and
Spark's built-in ``corr`` raises an error on constant input. For a constant column, these
aggregates return exactly that value as the mean and exactly 0 as the variance.

*Co-moments* summarise the rows where both ``x`` and ``y`` are non-null: the count
``n``, the means ``mean_x`` and ``mean_y``, and the sums ``sxx``, ``syy`` and ``sxy`` of
products of deviations. Summaries of disjoint rows can be pooled, so correlations can be
computed per task, per unit or per micro-batch and merged afterwards.
"""

from __future__ import annotations

COMOMENT_COLUMNS = ("n", "mean_x", "mean_y", "sxx", "syy", "sxy")

# Pearson's r from co-moments; null unless both variances are positive.
PEARSON = "if(sxx > 0 AND syy > 0, greatest(-1D, least(1D, sxy / sqrt(sxx) / sqrt(syy))), NULL)"

# Veltkamp splitting factor that extracts the high 24 bits of a double's 53-bit significand.
_SPLITTER = f"{2**29 + 1}D"


def _zero_if_constant(x: str, aggregate: str) -> str:
    return f"if(min({x}) = max({x}), 0D, {aggregate})"


def mean(x: str) -> str:
    """Return SQL for the mean, which is null if there are no values.

    A naive sum over a million identical values accumulates enough rounding error to affect a
    pooled correlation. The high-order bits sum exactly, and the error in the rest is negligible.
    """
    high_bits = f"({x} * {_SPLITTER} - ({x} * {_SPLITTER} - {x}))"
    total = f"sum({high_bits}) + sum({x} - {high_bits})"
    return f"if(min({x}) = max({x}), min({x}), try_divide({total}, count({x})))"


def sample_std(x: str) -> str:
    """Return SQL for the sample standard deviation, which is null for fewer than two values."""
    return f"if(count({x}) < 2, NULL, {_zero_if_constant(x, f'stddev_samp({x})')})"


def population_variance(x: str) -> str:
    """Return SQL for the population variance, which is null if there are no values."""
    return _zero_if_constant(x, f"var_pop({x})")


def comoments(x: str, y: str) -> dict[str, str]:
    """Return co-moment aggregates for two columns, which must be null on the same rows."""
    return {
        "n": f"count({x})",
        "mean_x": mean(x),
        "mean_y": mean(y),
        "sxx": f"count({x}) * {population_variance(x)}",
        "syy": f"count({x}) * {population_variance(y)}",
        "sxy": _zero_if_constant(
            x, _zero_if_constant(y, f"count({x}) * covar_pop({x}, {y})")
        ),
    }


def weighted_mean(x: str, weight: str = "n") -> str:
    """Return SQL for the weighted mean. ``weight`` must be 0 wherever ``x`` is null."""
    return f"if(min({x}) = max({x}), min({x}), try_divide(sum({weight} * {x}), sum({weight})))"


def weighted_scatter(x: str, y: str, weight: str = "n") -> str:
    """Return SQL for the sum of ``weight * (x - mean x) * (y - mean y)``, using weighted means.

    Spark has no weighted covariance, and the textbook ``sum(wxy) - sum(wx) sum(wy) / sum(w)``
    loses ten digits of precision on a sensor that reads 2715.2 +/- 0.05. The same quantity is a
    difference of two unweighted covariances, which Spark computes stably in one pass.
    """
    covariance_diff = f"covar_pop({weight} * {x}, {y}) - {weighted_mean(x, weight)} * covar_pop({weight}, {y})"
    return _zero_if_constant(
        x, _zero_if_constant(y, f"count({x}) * ({covariance_diff})")
    )


def pooled_comoments() -> dict[str, str]:
    """Return aggregates that merge partial co-moments into co-moments of the combined data."""
    return {
        "n": "sum(n)",
        "mean_x": weighted_mean("mean_x"),
        "mean_y": weighted_mean("mean_y"),
        "sxx": f"sum(sxx) + {weighted_scatter('mean_x', 'mean_x')}",
        "syy": f"sum(syy) + {weighted_scatter('mean_y', 'mean_y')}",
        "sxy": f"sum(sxy) + {weighted_scatter('mean_x', 'mean_y')}",
    }
