"""Chart data for sensor traces and plots of sensor values against remaining life."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fleetlife.functions import moments
from fleetlife.functions.stages import DEFAULT_STAGES, LifeStages
from fleetlife.functions.values import (
    HAS_UNIT_AND_CYCLE,
    array_expr,
    apply_missing_value_rule,
    aliased_columns,
    uniform_hash,
)
from fleetlife.operators.lifecycle import STAGE_KEYS, prepare_staged_readings, with_rul
from fleetlife.operators.signals import SMOOTHED_SENSOR, SMOOTHING_WINDOW, rolling_mean
from fleetlife.plans.features import feature_name_expr, to_long
from fleetlife.plans.lookups import Lookup
from fleetlife.schema import KEY_COLUMNS, SENSORS

# The units whose traces are compared side by side, and the one unit shown in detail.
COMPARED_UNITS = (15, 25, 55, 75, 90)
DETAIL_UNIT = 1
DETAIL_SENSORS = (
    "sensor_1",
    "sensor_4",
    "sensor_5",
    "sensor_8",
    "sensor_9",
    "sensor_15",
)

COMPARED_TRACES = dict.fromkeys(COMPARED_UNITS, SENSORS)
DETAIL_TRACES = {DETAIL_UNIT: DETAIL_SENSORS}
STANDARD_TRACES = COMPARED_TRACES | DETAIL_TRACES

# The sensors plotted against remaining life, and the units shown as separate series.
SCATTER_SENSORS = ("sensor_9", "sensor_21")
SCATTER_UNITS = (1, 20, 50, 60, 70, 88, 90)


def sensor_traces(
    readings: DataFrame, sensors_by_unit: Mapping[int, Sequence[str]] = STANDARD_TRACES
) -> DataFrame:
    """Return one row per reading and sensor, for the units and sensors in ``sensors_by_unit``.

    The unit filter is pushed down to the Parquet scan.
    """
    sensors = list(
        dict.fromkeys(
            sensor
            for unit_sensors in sensors_by_unit.values()
            for sensor in unit_sensors
        )
    )
    when_clauses = " ".join(
        f"WHEN {unit} THEN {array_expr(str(sensors.index(sensor)) for sensor in unit_sensors)}"
        for unit, unit_sensors in sensors_by_unit.items()
    )
    return (
        to_long(
            _filter_units(readings, list(sensors_by_unit)).filter(HAS_UNIT_AND_CYCLE),
            sensors,
            KEY_COLUMNS,
        )
        .filter(f"array_contains(CASE unit_id {when_clauses} END, position)")
        .selectExpr(*KEY_COLUMNS, feature_name_expr(sensors), "x AS value")
    )


def sensor_vs_rul(
    readings: DataFrame,
    sensors: Sequence[str] = SCATTER_SENSORS,
    units: Sequence[int] | None = None,
    *,
    stored_lifetime: bool = False,
) -> DataFrame:
    """Return sensor values with their remaining life, optionally filtered to ``units``."""
    filtered = _filter_units(readings, units).filter(HAS_UNIT_AND_CYCLE)
    values = to_long(
        with_rul(filtered, stored_lifetime=stored_lifetime),
        sensors,
        [*KEY_COLUMNS, "rul"],
    )
    return values.selectExpr(
        *KEY_COLUMNS, "rul", feature_name_expr(sensors), "x AS value"
    )


def smoothed_trace(
    readings: DataFrame,
    sensor: str = SMOOTHED_SENSOR,
    units: Sequence[int] | None = None,
    window: int = SMOOTHING_WINDOW,
) -> DataFrame:
    """Return a sensor's ``value``, its centred ``rolling_mean`` and the ``residual``."""
    smoothed = rolling_mean(_filter_units(readings, units), sensor, window)
    return smoothed.selectExpr(
        *KEY_COLUMNS, "value", "rolling_mean", "value - rolling_mean AS residual"
    )


def sensor_rul_profile(
    readings: DataFrame, sensors: Sequence[str] = SCATTER_SENSORS
) -> DataFrame:
    """Compute summary statistics per dataset, sensor and ``rul``, for plotting as a band."""
    values = to_long(with_rul(readings), sensors, ["dataset", "unit_id", "rul"])
    agg_exprs = {
        "n": "count(x)",
        "n_units": "count(DISTINCT unit_id)",
        "mean": moments.mean("x"),
        "std": moments.sample_std("x"),
        "min": "min(x)",
        "max": "max(x)",
    }
    return (
        values.filter("x IS NOT NULL AND rul IS NOT NULL")
        .groupBy("dataset", "position", "rul")
        .agg(*aliased_columns(**agg_exprs))
        .selectExpr("dataset", feature_name_expr(sensors), "rul", *agg_exprs)
    )


def sensor_vs_rul_sample(
    readings: DataFrame,
    sensors: Sequence[str] = SCATTER_SENSORS,
    sample_size: int = 500,
    seed: int = 0,
    stages: LifeStages = DEFAULT_STAGES,
) -> DataFrame:
    """Draw a deterministic uniform sample of ``sample_size`` readings per dataset and life stage.

    Selects the rows with the smallest hashes. To avoid sorting a whole stage, a hash threshold
    pre-filters each stage to slightly more than ``sample_size`` rows. The probability that this
    leaves too few rows is below 1e-20.
    """
    label_cols = ["rul", "life_stage", "stage_order"]
    staged = prepare_staged_readings(
        readings, [*KEY_COLUMNS, *label_cols, *sensors], stages
    )
    oversample_size = sample_size + math.ceil(12 * math.sqrt(sample_size)) + 50
    thresholds = (
        staged.groupBy(*STAGE_KEYS)
        .count()
        .selectExpr("*", f"{oversample_size} / count AS threshold")
    )
    partition_clause = f"PARTITION BY {', '.join(STAGE_KEYS)}"
    sampled = (
        Lookup(thresholds, STAGE_KEYS, matches="count")
        .join(staged)
        .selectExpr("*", f"{uniform_hash('row_id', str(seed))} AS ticket")
        .filter("ticket < threshold")
        .selectExpr(
            "*",
            f"row_number() OVER ({partition_clause} ORDER BY ticket, row_id) AS place",
        )
        .filter(f"place <= {sample_size}")
    )
    sample_index = f"row_number() OVER ({partition_clause} ORDER BY row_id) AS draw"
    columns = [
        "dataset",
        "life_stage",
        sample_index,
        "row_id",
        "unit_id",
        "cycle",
        "rul",
        *sensors,
    ]
    return apply_missing_value_rule(sampled.selectExpr(*columns), sensors)


def _filter_units(readings: DataFrame, units: Sequence[int] | None) -> DataFrame:
    return (
        readings if units is None else readings.filter(col("unit_id").isin(list(units)))
    )
