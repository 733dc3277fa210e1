"""Operating regimes: combinations of settings, each rounded to the nearest integer.

A regime change affects most sensors far more than a lifetime of wear does, so wear is only
detectable within a regime.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fleetlife.functions import moments
from fleetlife.functions.values import HAS_UNIT_AND_CYCLE, nearest_integer
from fleetlife.operators.lifecycle import with_rul
from fleetlife.plans.matrices import comoments_per_feature
from fleetlife.schema import SENSORS, SETTINGS


def regime_columns(settings: Sequence[str] = SETTINGS) -> list[str]:
    """Return the column names ``regime_1``, ``regime_2``, ... added by :func:`with_regime`."""
    return [f"regime_{i}" for i in range(1, len(settings) + 1)]


def with_regime(readings: DataFrame, settings: Sequence[str] = SETTINGS) -> DataFrame:
    """Add a regime column per setting, rounded to the nearest integer; null if it is missing."""
    column_pairs = zip(settings, regime_columns(settings))
    return readings.selectExpr(
        "*",
        *[f"{nearest_integer(setting)} AS {name}" for setting, name in column_pairs],
    )


def regime_sensor_stats(
    readings: DataFrame,
    sensors: Sequence[str] = SENSORS,
    settings: Sequence[str] = SETTINGS,
) -> DataFrame:
    """Compute ``n``, ``mean``, ``std`` and the RUL correlation ``r_rul`` per regime and sensor."""
    regime_keys = ["dataset", *regime_columns(settings)]
    regime_df = with_regime(with_rul(readings.filter(HAS_UNIT_AND_CYCLE)), settings)
    return (
        comoments_per_feature(regime_df, regime_keys, sensors, "rul")
        .dropna(subset=regime_keys)
        .selectExpr(
            *regime_keys,
            "feature",
            "n",
            "mean_x AS mean",
            "sqrt(try_divide(sxx, n - 1)) AS std",
            f"{moments.PEARSON} AS r_rul",
        )
    )
