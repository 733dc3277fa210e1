"""Detection of single-reading spikes in a unit's sensor time series."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from fleetlife.functions.values import aliased_columns, double_literal
from fleetlife.models.scaling import RegimeScaler
from fleetlife.operators.signals import chunk_histories, varying_sensors
from fleetlife.plans.features import feature_name_expr
from fleetlife.schema import KEY_COLUMNS

# Detection threshold, in standard deviations of the sensor within its operating regime.
SPIKE_HEIGHT = 5.0


def detect_sensor_spikes(
    readings: DataFrame,
    scaler: RegimeScaler | None = None,
    min_height: float = SPIKE_HEIGHT,
) -> DataFrame:
    """Find ``z``-scores more than ``min_height`` above both adjacent readings, or below both.

    Unlike outlier fences, this does not flag elevated levels in a worn unit or regime changes.
    ``height`` is the signed difference from the closer of the two adjacent z-scores. All three
    values must be present. Sensors with at most two distinct values are excluded.
    """
    scaler = scaler or RegimeScaler.fit(readings)
    chunks = chunk_histories(readings, before=1, after=1).mapped(
        KEY_COLUMNS,
        lambda df, keep_cols: scaler.z_vectors(df, missing=math.nan).as_column(
            "zs", keep_cols
        ),
    )
    with_neighbours = chunks.with_columns(
        earlier=f"lag(zs) {chunks.over()}", later=f"lead(zs) {chunks.over()}"
    )
    delta_cols = aliased_columns(
        up="z - get(earlier, position)", down="z - get(later, position)"
    )
    spikes = (
        with_neighbours.result()
        .selectExpr("*", "posexplode(zs) AS (position, z)")
        .select(*KEY_COLUMNS, "position", "z", *delta_cols)
        .selectExpr("*", "if(abs(up) < abs(down), up, down) AS height")
        .filter(
            f"nanvl(up * down, 0D) > 0 AND abs(height) > {double_literal(min_height)}"
        )
    )
    return (
        varying_sensors(readings, scaler.sensors)
        .join(spikes)
        .filter("get(varies, position)")
        .selectExpr(*KEY_COLUMNS, feature_name_expr(scaler.sensors), "z", "height")
    )
