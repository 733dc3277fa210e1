"""Sensor standardisation per operating regime."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from fleetlife.functions import moments
from fleetlife.functions.values import clip, finite, aliased_columns, double_array_expr
from fleetlife.operators.regimes import regime_columns, with_regime
from fleetlife.plans.batches import Model, Vectors
from fleetlife.plans.features import aggregate_per_feature, to_arrays, to_long
from fleetlife.plans.lookups import Lookup
from fleetlife.schema import SENSORS, SETTINGS
from fleetlife.sources.commits import Commit, OutputFolder


@dataclass(frozen=True)
class RegimeScaler:
    """Standardises each sensor to a z-score within its dataset and operating regime.

    The z-score is 0 where the value is missing, the sensor is constant in the regime, or the
    regime was not seen during fitting. If ``limit`` is set, z-scores are clipped to it to reduce
    the effect of spikes.
    """

    regimes: Lookup
    sensors: Sequence[str] = SENSORS
    settings: Sequence[str] = SETTINGS
    limit: float | None = None

    @classmethod
    def fit(
        cls,
        readings: DataFrame,
        sensors: Sequence[str] = SENSORS,
        settings: Sequence[str] = SETTINGS,
        limit: float | None = None,
    ) -> RegimeScaler:
        """Fit the sensor means and population standard deviations of each regime."""
        keys = ["dataset", *regime_columns(settings)]
        stats = aggregate_per_feature(
            with_regime(readings, settings),
            keys,
            sensors,
            means=f"coalesce({moments.mean('x')}, 0D)",
            inverse_stds=f"coalesce(try_divide(1, sqrt({moments.population_variance('x')})), 0D)",
        )
        regimes = to_arrays(stats.dropna(subset=keys), keys, "means", "inverse_stds")
        return cls(Lookup(regimes, keys), tuple(sensors), tuple(settings), limit)

    def z_vectors(
        self,
        readings: DataFrame,
        *extra_exprs: str,
        missing: float = 0.0,
        unknown: float | None = None,
    ) -> Vectors:
        """Return each reading's z-scores as a vector, with the SQL ``extra_exprs`` appended.

        Missing values are filled with ``missing``. Values from an unseen regime are replaced
        with ``unknown``, which defaults to ``missing``.
        """
        n_sensors = len(self.sensors)
        limit = self.limit or np.inf

        def standardise(regime: Model | None, values: np.ndarray) -> np.ndarray:
            x = np.where(
                np.isfinite(values[:, :n_sensors]), values[:, :n_sensors], np.nan
            )
            if regime:
                z = np.clip(
                    (x - regime["means"]) * regime["inverse_stds"], -limit, limit
                )
            else:
                z = 0 * x + (missing if unknown is None else unknown)
            return np.hstack([np.where(np.isnan(z), missing, z), values[:, n_sensors:]])

        raw_vectors = Vectors.of(
            with_regime(readings, self.settings),
            double_array_expr([*self.sensors, *extra_exprs]),
        )
        return raw_vectors.converted(self.regimes, standardise)

    def z_values(self, readings: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return ``keep_cols``, ``position`` and ``z``, with one row per reading and sensor."""
        joined = self.regimes.join(with_regime(readings, self.settings))
        values = to_long(joined, self.sensors, [*keep_cols, "means", "inverse_stds"])
        return values.selectExpr(
            *keep_cols, "position", f"{self._z('x', 'position')} AS z"
        )

    def z_columns(self, readings: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return ``keep_cols`` and one z-score column per sensor, named after the sensor."""
        joined = self.regimes.join(with_regime(readings, self.settings))
        z_exprs = {
            sensor: self._z(finite(sensor), str(position))
            for position, sensor in enumerate(self.sensors)
        }
        return joined.select(*keep_cols, *aliased_columns(**z_exprs))

    def _z(self, x: str, position: str) -> str:
        z_expr = f"coalesce(({x} - get(means, {position})) * get(inverse_stds, {position}), 0D)"
        return z_expr if self.limit is None else clip(z_expr, -self.limit, self.limit)


@dataclass(frozen=True)
class ScaledModel:
    """A regime scaler and one row of ``parameters`` per dataset, which are saved together."""

    scaler: RegimeScaler
    parameters: Lookup

    def save(self, folder: str) -> None:
        """Commit the model to ``folder`` as plain Parquet tables."""
        with OutputFolder(
            self.parameters.table.sparkSession, folder
        ).new_commit() as commit:
            self.write_to(commit)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load the model from the latest commit in ``folder``."""
        return cls.read_from(OutputFolder(spark, folder).latest())

    def write_to(self, commit: Commit, **other_tables: DataFrame) -> None:
        """Write the model as part of a larger commit."""
        scaler = self.scaler
        commit.manifest["scaler"] = {
            "sensors": scaler.sensors,
            "settings": scaler.settings,
            "limit": scaler.limit,
        }
        commit.write_all(
            regimes=scaler.regimes.table,
            parameters=self.parameters.table,
            **other_tables,
        )

    @classmethod
    def read_from(cls, commit: Commit) -> Self:
        """Read a model written by :meth:`write_to`."""
        options = commit.manifest["scaler"]
        keys = ["dataset", *regime_columns(options["settings"])]
        scaler = RegimeScaler(Lookup(commit.read("regimes"), keys), **options)
        return cls(scaler, Lookup(commit.read("parameters"), ["dataset"]))
