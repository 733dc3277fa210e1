"""Exact order statistics without collecting a group's values in one task.

Spark's ``percentile`` keeps all distinct values of a group in one buffer. This module computes
value counts first, then ranks each value within its group using a distributed cumulative sum.
When only a few quantiles are needed, :mod:`.selection` first narrows down the values to count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fleetlife.functions.values import aliased_columns, double_literal
from fleetlife.plans.checkpoints import Materialized, materialize
from fleetlife.plans.chunks import split_groups


def count_values(df: DataFrame, keys: Sequence[str]) -> Materialized:
    """Count the rows (``n_rows``) and non-null values (``n``) per group and distinct ``x``.

    A null ``x`` keeps a row with ``n`` = 0, so all-null groups still appear in downstream results.
    """
    counts = df.groupBy(*keys, "x").agg(*aliased_columns(n_rows="count(1)"))
    return materialize(counts.selectExpr("*", "if(x IS NULL, 0, n_rows) AS n"))


def with_cumulative_counts(counts: Materialized, keys: Sequence[str]) -> DataFrame:
    """Add ``n_before`` (the number of smaller values) and ``n_total`` to the value counts."""
    return split_groups(counts, keys, ["x"]).with_running_sums("n").result()


def place_of(prob: float) -> str:
    """Build SQL for a quantile's zero-based fractional rank over :func:`with_cumulative_counts`."""
    if not 0 <= prob <= 1:
        raise ValueError(f"a quantile needs a probability between 0 and 1, not {prob}")
    return f"{double_literal(prob)} * (n_total - 1)"


def quantile(prob: float) -> str:
    """Build a linearly interpolated quantile aggregate over :func:`with_cumulative_counts`."""
    rank = place_of(prob)
    lower = f"max(if(n_before <= floor({rank}), x, NULL))"
    upper = f"max(if(n_before <= ceil({rank}), x, NULL))"
    return f"{lower} + ({upper} - {lower}) * max({rank} - floor({rank}))"
