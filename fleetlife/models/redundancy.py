"""Detect sensor faults by regressing each sensor on all the others.

Wear shifts many sensors together and leaves small residuals, whereas a faulty sensor deviates
independently. Each dataset's regressions are solved from Gram matrices aggregated in one scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fleetlife.functions.values import aliased_columns
from fleetlife.models.linear import PENALTY, solve_ridge, squared_error
from fleetlife.models.scaling import RegimeScaler, ScaledModel
from fleetlife.plans.batches import Columns, Model, apply_per_group
from fleetlife.plans.lookups import Lookup
from fleetlife.plans.matrices import gram_matrix
from fleetlife.schema import KEY_COLUMNS


@dataclass(frozen=True)
class SensorRedundancy(ScaledModel):
    """Per-dataset ridge regressions of each sensor's z-score on those of all other sensors.

    ``weights`` has one row per target sensor: the intercept, then a weight for every sensor, with
    0 for the target itself. ``train_rmse`` is NaN for sensors with no training values.
    """

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        scaler: RegimeScaler | None = None,
        penalty: float = PENALTY,
    ) -> SensorRedundancy:
        """Fit each sensor on the readings where it is present, mean-imputing missing predictors."""
        scaler = scaler or RegimeScaler.fit(train)
        entries = (
            scaler.z_vectors(train, missing=np.nan, unknown=0.0)
            .summarize(
                ["dataset"],
                _compute_sensor_gram_matrices,
                "sensor int, triangle array<double>",
            )
            .selectExpr(
                "dataset", "sensor", "posexplode(triangle) AS (position, total)"
            )
            .groupBy("dataset", "sensor", "position")
            .agg(*aliased_columns(total="sum(total)"))
        )
        fit_group = partial(
            _fit_sensor_regressions, n_sensors=len(scaler.sensors), penalty=penalty
        )
        schema = "weights array<double>, train_rmse array<double>"
        return cls(
            scaler,
            Lookup(
                apply_per_group(entries, ["dataset"], fit_group, schema), ["dataset"]
            ),
        )

    def residuals(
        self, readings: DataFrame, keep_columns: Sequence[str] = KEY_COLUMNS
    ) -> DataFrame:
        """Return ``keep_columns`` and z-score residuals; null if a sensor has no value or fit."""
        sensors = self.scaler.sensors

        def compute_residuals(fit: Model, z: np.ndarray) -> Columns:
            weights = np.reshape(fit["weights"], (len(sensors), -1))
            return dict(zip(sensors, (z - _build_design_matrix(z) @ weights.T).T))

        z = self.scaler.z_vectors(readings, missing=np.nan, unknown=0.0)
        return z.apply(
            self.parameters,
            keep_columns,
            compute_residuals,
            ", ".join(f"{x} double" for x in sensors),
        )

    def errors(self) -> DataFrame:
        """Return the ``train_rmse`` per ``dataset`` and fitted sensor ``position``."""
        rmse_expr = "posexplode(train_rmse) AS (position, train_rmse)"
        return self.parameters.table.selectExpr("dataset", rmse_expr).filter(
            "NOT isnan(train_rmse)"
        )


def _build_design_matrix(z: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(z)), np.nan_to_num(z)])


def _compute_sensor_gram_matrices(z: np.ndarray) -> Columns:
    """Compute each sensor's Gram matrix: the batch total minus the few rows missing that sensor."""
    design = _build_design_matrix(z)
    is_missing = np.isnan(z)
    total_gram = design.T @ design
    upper_idx = np.triu_indices(design.shape[1])
    missing_rows_by_sensor = (design[mask] for mask in is_missing.T)
    triangles = np.array(
        [(total_gram - rows.T @ rows)[upper_idx] for rows in missing_rows_by_sensor]
    )
    observed_sensors = np.flatnonzero(~is_missing.all(axis=0))
    return {"sensor": observed_sensors, "triangle": triangles[observed_sensors]}


def _fit_sensor_regressions(
    entries: pa.Table, n_sensors: int, penalty: float
) -> Columns:
    weights = np.full((n_sensors, n_sensors + 1), np.nan)
    train_rmse = np.full(n_sensors, np.nan)
    for sensor in entries["sensor"].unique().to_pylist():
        column_order = [*np.delete(np.arange(n_sensors + 1), sensor + 1), sensor + 1]
        gram = gram_matrix(entries.filter(pc.field("sensor") == sensor))[
            np.ix_(column_order, column_order)
        ]
        fit = solve_ridge(gram, penalty)
        weights[sensor, column_order] = [*fit, 0.0]
        train_rmse[sensor] = np.sqrt(squared_error(gram, fit) / gram[0, 0])
    return {"weights": [weights.ravel()], "train_rmse": [train_rmse]}
