"""Unsupervised multivariate sensor models: PCA, health index and anomaly detection."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetlife.models.linear import LinearModel
from fleetlife.models.scaling import RegimeScaler, ScaledModel
from fleetlife.operators.units import INITIAL_CYCLES
from fleetlife.plans.batches import Columns, Model, apply_per_group
from fleetlife.plans.features import feature_name_expr
from fleetlife.plans.lookups import Lookup
from fleetlife.plans.matrices import (
    gram_entries,
    gram_matrix,
    mean_and_covariance,
    principal_axes,
)
from fleetlife.schema import KEY_COLUMNS

# Components with variance below this threshold are treated as floating-point error.
_MIN_VARIANCE = 1e-9


def principal_components(
    readings: DataFrame, scaler: RegimeScaler | None = None, n_components: int = 3
) -> DataFrame:
    """Return each sensor's ``loading`` on the top components, and their ``explained_share``."""
    scaler = scaler or RegimeScaler.fit(readings)

    def compute_loadings(entries: pa.Table) -> Columns:
        variances, axes = principal_axes(mean_and_covariance(gram_matrix(entries))[1])
        n_retained = np.count_nonzero(variances[:n_components] >= _MIN_VARIANCE)
        component, position = np.indices(axes[:n_retained].shape).reshape(2, -1)
        return {
            "component": component + 1,
            "position": position,
            "loading": axes[component, position],
            "explained_share": variances[component] / variances.sum(),
        }

    loadings = apply_per_group(
        gram_entries(scaler.z_vectors(readings), ["dataset"]),
        ["dataset"],
        compute_loadings,
        "component int, position int, loading double, explained_share double",
    )
    return loadings.selectExpr(
        "dataset",
        "component",
        feature_name_expr(scaler.sensors),
        "loading",
        "explained_share",
    )


def fit_health_index(
    readings: DataFrame, scaler: RegimeScaler | None = None
) -> LinearModel:
    """Fit the first principal component of the sensors, oriented to decrease with age."""
    scaler = scaler or RegimeScaler.fit(readings)
    z_with_cycle = scaler.z_vectors(readings, "cycle IS NOT NULL", "coalesce(cycle, 0)")
    entries = gram_entries(z_with_cycle, ["dataset"])
    weights = apply_per_group(
        entries,
        ["dataset"],
        _solve_decreasing_component,
        "intercept double, weights array<double>",
    )
    return LinearModel(scaler, Lookup(weights, ["dataset"]))


@dataclass(frozen=True)
class HealthyBaseline(ScaledModel):
    """The per-dataset ``mean`` and ``whitening`` matrix of early-life z-scores."""

    @classmethod
    def fit(
        cls,
        readings: DataFrame,
        scaler: RegimeScaler | None = None,
        cycles: int = INITIAL_CYCLES,
        shrinkage: float = 0.01,
    ) -> HealthyBaseline:
        """Fit on the first ``cycles`` cycles, adding ``shrinkage`` to the covariance diagonal."""
        scaler = scaler or RegimeScaler.fit(readings)

        def compute_baseline(entries: pa.Table) -> Columns:
            mean, covariance = mean_and_covariance(gram_matrix(entries))
            cholesky_factor = np.linalg.cholesky(
                covariance + shrinkage * np.eye(len(mean))
            )
            return {
                "mean": [mean],
                "whitening": [np.linalg.inv(cholesky_factor).ravel()],
            }

        healthy_vectors = scaler.z_vectors(readings.filter(f"cycle <= {cycles}"))
        entries = gram_entries(healthy_vectors, ["dataset"])
        schema = "mean array<double>, whitening array<double>"
        return cls(
            scaler,
            Lookup(
                apply_per_group(entries, ["dataset"], compute_baseline, schema),
                ["dataset"],
            ),
        )

    def score(
        self, readings: DataFrame, keep_columns: Sequence[str] = KEY_COLUMNS
    ) -> DataFrame:
        """Return each reading's squared Mahalanobis distance, or null if it has no baseline."""
        z = self.scaler.z_vectors(readings)
        return z.apply(self.parameters, keep_columns, _mahalanobis, "score double")


def _solve_decreasing_component(entries: pa.Table) -> Columns:
    """Compute the first principal component, oriented to decrease with the cycle.

    The Gram matrix's last two columns must be a non-null cycle indicator and the cycle.
    """
    gram = gram_matrix(entries)
    axis = principal_axes(mean_and_covariance(gram[:-2, :-2])[1])[1][0]
    health_sum, health_cycle_sum = gram[-2:, 1:-2] @ axis
    n_with_cycle, cycle_sum = gram[0, -2:]
    increases_with_age = health_cycle_sum * n_with_cycle > health_sum * cycle_sum
    return {"intercept": [0.0], "weights": [-axis if increases_with_age else axis]}


def _mahalanobis(baseline: Model, vectors: np.ndarray) -> Columns:
    whitening = np.reshape(baseline["whitening"], (vectors.shape[1], -1))
    return {"score": np.square((vectors - baseline["mean"]) @ whitening.T).sum(axis=1)}
