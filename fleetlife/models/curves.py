"""Fit an exponential wear curve ``y = a + b * exp(k * p)`` to each unit.

``y`` is a sensor's deviation from the mean of its operating regime and ``p`` is the life progress.
For a fixed ``k`` the fit is linear, so only ``k`` needs a numerical search.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetlife.functions import moments
from fleetlife.functions.stages import life_progress
from fleetlife.functions.values import all_finite, aliased_columns
from fleetlife.operators.lifecycle import with_lifetime
from fleetlife.operators.regimes import regime_columns, with_regime
from fleetlife.plans.batches import Columns, map_batches
from fleetlife.plans.checkpoints import materialize
from fleetlife.plans.lookups import Lookup
from fleetlife.schema import KEY_COLUMNS, SETTINGS, UNIT_KEY

CURVE_SENSOR = "sensor_11"
MIN_CYCLES = 20
RATE_RANGE = (0.1, 20.0)

# Maximum bins per unit history in the rate search. Binning is lossless for shorter histories.
# For longer ones, even the steepest curve is linear within a bin to 1 part in 10 ** 7.
_MAX_CYCLE_BINS = 16_384

_RATE_GRID_SIZE = 24
_REFINEMENT_STEPS = 12


def fit_wear_curves(
    readings: DataFrame,
    sensor: str = CURVE_SENSOR,
    settings: Sequence[str] = SETTINGS,
    min_cycles: int = MIN_CYCLES,
    rate_range: tuple[float, float] = RATE_RANGE,
) -> DataFrame:
    """Fit a wear curve to each unit with at least ``min_cycles`` measured cycles.

    Returns ``a``, ``b``, ``k``, the row count ``n`` and the ``rmse`` on the unbinned readings.
    """
    regime_keys = ["dataset", *regime_columns(settings)]

    def filter_valid_readings(df: DataFrame) -> DataFrame:
        valid_readings = df.filter(
            f"unit_id IS NOT NULL AND cycle >= 1 AND {all_finite([sensor])}"
        )
        return with_regime(valid_readings, settings).dropna(subset=regime_keys)

    regime_means = (
        filter_valid_readings(readings)
        .groupBy(*regime_keys)
        .agg(*aliased_columns(level=moments.mean(sensor), n="count(1)"))
    )
    with_means = Lookup(regime_means, regime_keys, matches="n").join(
        filter_valid_readings(with_lifetime(readings))
    )
    xy_exprs = f"{life_progress()} AS x", f"{sensor} - level AS y"
    points = materialize(with_means.selectExpr(*KEY_COLUMNS, *xy_exprs)).rows
    bins = points.groupBy(
        *UNIT_KEY, *aliased_columns(slice=f"ceil(x * {_MAX_CYCLE_BINS})")
    ).agg(
        *aliased_columns(
            n_cycles="count(DISTINCT cycle)", **moments.comoments("x", "y")
        )
    )
    sorted_bins_expr = f"sort_array(collect_list(struct(slice, {', '.join(moments.COMOMENT_COLUMNS)})))"
    units = (
        bins.groupBy(*UNIT_KEY)
        .agg(
            *aliased_columns(
                n="sum(n)", n_cycles="sum(n_cycles)", slices=sorted_bins_expr
            )
        )
        .filter(f"n_cycles >= {min_cycles}")
    )
    curves = map_batches(
        units,
        [*UNIT_KEY, "n"],
        lambda batch: _HistoryBatch(batch["slices"]).best_fits(*rate_range),
        "a double, b double, k double",
    )
    metric_columns = aliased_columns(
        n="count(1)", rmse="sqrt(avg(power(y - a - b * exp(k * x), 2)))"
    )
    fitted_points = Lookup(curves, UNIT_KEY, matches="n").join(points, "inner")
    metrics = fitted_points.groupBy(*UNIT_KEY, "a", "b", "k").agg(*metric_columns)
    return metrics.select(*UNIT_KEY, "n", "a", "b", "k", "rmse")


class _HistoryBatch:
    """A batch of unit histories, flattened to arrays of weighted points for vectorised fitting."""

    def __init__(self, slices: pa.ListArray) -> None:
        bins = slices.flatten()
        n, p, y, spp, syy, spy = (
            bins.field(name).to_numpy() for name in moments.COMOMENT_COLUMNS
        )
        unit_idx = np.repeat(np.arange(len(slices)), slices.value_lengths())

        # Represent each multi-cycle bin by two points on its regression line. That line's residual
        # sum of squares is the same for every candidate curve.
        slope = np.divide(spy, spp, out=np.zeros_like(spp), where=spp > 0)
        self.unexplained = np.bincount(unit_idx, np.maximum(syy - slope * spy, 0.0))
        n_points = 1 + (spp > 0)
        bin_idx = np.repeat(np.arange(len(n)), n_points)
        offset = np.sqrt(spp / n)[bin_idx] * (-1.0) ** np.arange(len(bin_idx))
        self.weights = (n / n_points)[bin_idx]
        self.p = p[bin_idx] + offset

        self.lengths = np.bincount(unit_idx[bin_idx])
        self.starts = self.lengths.cumsum() - self.lengths
        self.n_rows = np.bincount(unit_idx, n)
        self.mean_y, self.dy = self.centre(y[bin_idx] + slope[bin_idx] * offset)

    def total(self, values: np.ndarray) -> np.ndarray:
        """Return the weighted sum per unit."""
        return np.add.reduceat(self.weights * values, self.starts)

    def centre(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the mean per unit and each point's deviation from it."""
        mean = self.total(values) / self.n_rows
        return mean, values - np.repeat(mean, self.lengths)

    def fit(self, k: np.ndarray) -> Columns:
        """Return each unit's least-squares fit at rate ``k`` and its error gradient in ``k``."""
        curve = np.exp(np.repeat(k, self.lengths) * self.p)
        mean_curve, deviation = self.centre(curve)
        variance = self.total(deviation**2)
        b = self.total(deviation * self.dy) / np.where(variance > 0, variance, np.inf)
        residual = self.dy - np.repeat(b, self.lengths) * deviation
        return {
            "a": self.mean_y - b * mean_curve,
            "b": b,
            "k": k,
            "rmse": np.sqrt((self.total(residual**2) + self.unexplained) / self.n_rows),
            "gradient": -b * self.total(residual * self.p * curve),
        }

    def best_fits(self, min_rate: float, max_rate: float) -> Columns:
        """Grid-search the rate, then refine it by finding the nearby root of the gradient."""
        unit_idx = np.arange(len(self.lengths))
        grid = np.geomspace(min_rate, max_rate, _RATE_GRID_SIZE)
        candidates = [self.fit(np.full(len(unit_idx), rate)) for rate in grid]
        errors = np.array([candidate["rmse"] for candidate in candidates])
        gradients = np.array([candidate["gradient"] for candidate in candidates])
        best_idx = errors.argmin(axis=0)
        neighbour_idx = np.clip(
            best_idx - np.sign(gradients[best_idx, unit_idx]).astype(int),
            0,
            len(grid) - 1,
        )

        # Illinois variant of false position. The rate is unchanged if no root is bracketed.
        k = grid[best_idx]
        gradient = gradients[best_idx, unit_idx]
        other_k = grid[neighbour_idx]
        other_gradient = gradients[neighbour_idx, unit_idx]
        for _ in range(_REFINEMENT_STEPS):
            gradient_diff = np.where(
                gradient * other_gradient < 0, gradient - other_gradient, np.inf
            )
            fit = self.fit(k + (other_k - k) * gradient / gradient_diff)
            sign_changed = fit["gradient"] * gradient < 0
            other_k = np.where(sign_changed, k, other_k)
            other_gradient = np.where(sign_changed, gradient, other_gradient / 2)
            k, gradient = fit["k"], fit["gradient"]
        return self.fit(
            np.where(fit["rmse"] < errors[best_idx, unit_idx], k, grid[best_idx])
        )
