"""Confidence intervals that resample whole units, since a unit's readings are not independent.

This is the Poisson bootstrap: each replicate weights each unit by a Poisson(1) count derived
from a hash of the unit key and the replicate index. Tasks can therefore resample their units
independently, and the replicates are deterministic across runs.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from fleetlife.functions.moments import PEARSON
from fleetlife.functions.values import aliased_columns, double_literal, uniform_hash
from fleetlife.operators.correlation import pool_unit_comoments, unit_rul_comoments
from fleetlife.plans.batches import Columns, Vectors
from fleetlife.plans.checkpoints import materialize
from fleetlife.plans.features import feature_name_expr, to_arrays
from fleetlife.plans.lookups import Lookup
from fleetlife.schema import SENSORS, UNIT_KEY

_FEATURE_KEYS = ("dataset", "position")

# Per-unit power sums of (x, y), centred on the dataset means.
# dx and dy are the unit means minus the dataset means.
_POWER_SUMS = {
    "s": "double(n)",
    "s_x": "n * dx",
    "s_y": "n * dy",
    "s_xx": "sxx + n * dx * dx",
    "s_yy": "syy + n * dy * dy",
    "s_xy": "sxy + n * dx * dy",
}

# A replicate has zero variance if its centred sum of squares is below this fraction of the raw sum.
_ZERO_VARIANCE_TOLERANCE = 1e-12

_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(18)])
_UNITS_PER_MATMUL = 256


def rul_correlation_interval(
    readings: DataFrame,
    sensors: Sequence[str] = SENSORS,
    confidence: float = 0.9,
    replicates: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Compute each sensor's ``r`` with remaining life and its bootstrap confidence interval.

    The bounds are ``r_low`` and ``r_high``. Sensors with an undefined ``r`` are dropped.
    """
    unit_stats = materialize(unit_rul_comoments(readings, sensors)).rows
    pooled = pool_unit_comoments(unit_stats)
    dataset_stats = Lookup(
        pooled.selectExpr(
            *_FEATURE_KEYS,
            "mean_x AS centre_x",
            "mean_y AS centre_y",
            f"{PEARSON} AS r",
        ),
        _FEATURE_KEYS,
    )
    power_sums = (
        dataset_stats.join(unit_stats)
        .selectExpr("*", "mean_x - centre_x AS dx", "mean_y - centre_y AS dy")
        .select(*UNIT_KEY, "position", *aliased_columns(**_POWER_SUMS))
        .fillna(0.0, list(_POWER_SUMS))
    )
    tail_prob = (1 - confidence) / 2
    intervals = (
        _replicate_correlations(power_sums, replicates, seed)
        .groupBy(*_FEATURE_KEYS)
        .agg(
            *aliased_columns(
                ends=f"percentile(r, array({double_literal(tail_prob)}, {double_literal(1 - tail_prob)}))"
            )
        )
    )
    return (
        dataset_stats.join(intervals, identity=_FEATURE_KEYS)
        .filter("r IS NOT NULL")
        .selectExpr(
            "dataset",
            feature_name_expr(sensors),
            "r",
            "coalesce(ends[0], r) AS r_low",
            "coalesce(ends[1], r) AS r_high",
        )
    )


def _replicate_correlations(
    power_sums: DataFrame, replicates: int, seed: int
) -> DataFrame:
    """Compute ``r`` per dataset, sensor and bootstrap replicate."""
    vector = (
        f"concat(array({uniform_hash(*UNIT_KEY, str(seed))}), {', '.join(_POWER_SUMS)})"
    )
    partial_sums = Vectors.of(
        to_arrays(power_sums, UNIT_KEY, *_POWER_SUMS), vector
    ).summarize(
        ["dataset"],
        lambda batch: _resample(batch[:, 0], batch[:, 1:], replicates),
        ", ".join(
            [
                "replicate int",
                "position int",
                *[f"{name} double" for name in _POWER_SUMS],
            ]
        ),
    )

    def centred_sum_sq_expr(sum_sq_col: str, sum_col: str) -> str:
        centred = f"{sum_sq_col} - try_divide({sum_col} * {sum_col}, s)"
        return f"if({centred} > {double_literal(_ZERO_VARIANCE_TOLERANCE)} * {sum_sq_col}, {centred}, 0D)"

    return (
        partial_sums.groupBy(*_FEATURE_KEYS, "replicate")
        .agg(*aliased_columns(**{name: f"sum({name})" for name in _POWER_SUMS}))
        .select(
            *_FEATURE_KEYS,
            *aliased_columns(
                sxx=centred_sum_sq_expr("s_xx", "s_x"),
                syy=centred_sum_sq_expr("s_yy", "s_y"),
                sxy="s_xy - try_divide(s_x * s_y, s)",
            ),
        )
        .selectExpr(*_FEATURE_KEYS, f"{PEARSON} AS r")
    )


def _resample(
    unit_seeds: np.ndarray, power_sums: np.ndarray, replicates: int
) -> Columns:
    """Compute every replicate's partial power sums for a batch of units."""
    totals = np.zeros((replicates, power_sums.shape[1]))
    for start in range(0, len(unit_seeds), _UNITS_PER_MATMUL):
        chunk = slice(start, start + _UNITS_PER_MATMUL)
        totals += (
            _draw_poisson_counts(unit_seeds[chunk], replicates) @ power_sums[chunk]
        )
    totals_by_stat = totals.reshape(replicates, len(_POWER_SUMS), -1)
    replicate, position = np.indices((replicates, totals_by_stat.shape[2]))
    sums = {name: totals_by_stat[:, i].ravel() for i, name in enumerate(_POWER_SUMS)}
    return {"replicate": replicate.ravel(), "position": position.ravel(), **sums}


def _draw_poisson_counts(unit_seeds: np.ndarray, replicates: int) -> np.ndarray:
    """Draw a replicates-by-units matrix of Poisson(1) counts, one SplitMix64 sequence per unit."""
    increments = np.arange(1, replicates + 1, dtype=np.uint64)[:, None] * np.uint64(
        0x9E3779B97F4A7C15
    )
    state = (unit_seeds * 2.0**53).astype(np.uint64) + increments
    state = (state ^ (state >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ (state >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    uniform = ((state ^ (state >> np.uint64(31))) >> np.uint64(11)) / 2.0**53
    return np.searchsorted(_POISSON_CDF, uniform).astype(float)
