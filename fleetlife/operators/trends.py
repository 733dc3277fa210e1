"""Per-unit sensor trends over age, and scoring of sensors as wear indicators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fleetlife.functions import moments
from fleetlife.functions.moments import PEARSON
from fleetlife.functions.values import (
    HAS_UNIT_AND_CYCLE,
    array_expr,
    apply_missing_value_rule,
    aliased_columns,
    double_literal,
)
from fleetlife.operators.lifecycle import relative_difference_expr, with_lifetime
from fleetlife.operators.signals import chunk_histories
from fleetlife.operators.units import INITIAL_CYCLES
from fleetlife.plans.chunks import PRECEDING_ROWS_FRAME
from fleetlife.plans.features import (
    dataset_feature_grid,
    feature_name_expr,
    aggregate_per_feature,
)
from fleetlife.plans.matrices import unit_comoments
from fleetlife.schema import KEY_COLUMNS, SENSORS, UNIT_KEY

# Correlations below this magnitude are treated as floating-point error, not as a trend.
_TREND_TOLERANCE = 1e-9


def unit_sensor_trends(
    readings: DataFrame, sensors: Sequence[str] = SENSORS
) -> DataFrame:
    """Fit a least-squares line against cycle for each unit and sensor, with Pearson's ``r``."""
    slope = "try_divide(sxy, syy)"
    return unit_comoments(
        readings.filter(HAS_UNIT_AND_CYCLE), sensors, "cycle"
    ).selectExpr(
        *UNIT_KEY,
        "feature",
        "n",
        f"{slope} AS slope",
        f"mean_x - {slope} * mean_y AS intercept",
        f"{PEARSON} AS r",
    )


def unit_drift(
    readings: DataFrame, sensors: Sequence[str] = SENSORS, cycles: int = INITIAL_CYCLES
) -> DataFrame:
    """Compute the change in each sensor's mean between a unit's first and last ``cycles`` cycles.

    Units whose lifetime is so short that the two periods overlap are excluded.
    """
    means_df = aggregate_per_feature(
        select_initial_and_final_cycles(readings, cycles),
        UNIT_KEY,
        sensors,
        initial_mean=moments.mean("if(is_final, NULL, x)"),
        final_mean=moments.mean("if(is_final, x, NULL)"),
    )
    return means_df.selectExpr(
        *UNIT_KEY,
        "feature",
        "initial_mean",
        "final_mean",
        "final_mean - initial_mean AS drift",
        f"{relative_difference_expr('initial_mean', 'final_mean')} AS relative_drift",
    )


def select_initial_and_final_cycles(
    readings: DataFrame, cycles: int = INITIAL_CYCLES
) -> DataFrame:
    """Select each unit's first and last ``cycles`` cycles, flagging the latter as ``is_final``.

    Units with a lifetime below ``2 * cycles`` are excluded.
    """
    return (
        with_lifetime(readings)
        .selectExpr("*", f"cycle > lifetime - {cycles} AS is_final")
        .filter(f"lifetime >= {2 * cycles} AND (cycle <= {cycles} OR is_final)")
    )


def sensor_scorecard(
    readings: DataFrame, sensors: Sequence[str] = SENSORS
) -> DataFrame:
    """Score each sensor as a wear indicator, using units with values at two or more cycles.

    ``monotonicity`` is the mean absolute difference between the fractions of increasing and
    decreasing steps, ``trend_strength`` is the mean absolute correlation with age, and
    ``agreement`` is the fraction of units whose trend has the more common sign.
    """
    trend = f"if(abs({PEARSON}) >= {double_literal(_TREND_TOLERANCE)}, {PEARSON}, 0D)"
    unit_scores_df = (
        _unit_monotonicity_stats(readings, sensors)
        .filter("syy > 0")
        .select(
            "dataset",
            "position",
            *aliased_columns(one_way="abs(net_rises) / (n - 1)", trend=trend),
        )
    )
    score_aggs = aliased_columns(
        n_units="count(trend)",
        monotonicity="avg(one_way)",
        trend_strength="avg(abs(trend))",
        agreement="try_divide(greatest(count_if(trend > 0), count_if(trend < 0)), count(trend))",
    )
    return (
        unit_scores_df.unionByName(
            dataset_feature_grid(readings, sensors), allowMissingColumns=True
        )
        .groupBy("dataset", "position")
        .agg(*score_aggs)
        .selectExpr(
            "dataset",
            feature_name_expr(sensors),
            "n_units",
            "monotonicity",
            "trend_strength",
            "agreement",
        )
    )


def _unit_monotonicity_stats(readings: DataFrame, sensors: Sequence[str]) -> DataFrame:
    """Compute ``net_rises`` and the co-moments with age for each unit and sensor.

    ``net_rises`` counts increases minus decreases between consecutive non-null values. The
    previous non-null value can be any number of rows back, so chunks do not overlap. Instead, each
    chunk emits its first and last value, and steps across chunk boundaries are added afterwards.
    """
    chunks = chunk_histories(
        apply_missing_value_rule(readings.select(*KEY_COLUMNS, *sensors), sensors)
    )
    prev_values = array_expr(
        f"last({sensor}, true) {chunks.over(PRECEDING_ROWS_FRAME)}"
        for sensor in sensors
    )
    lagged_df = chunks.with_columns(
        previous=prev_values, place=f"row_number() {chunks.over()}"
    ).rows
    chunk_stats_df = aggregate_per_feature(
        lagged_df,
        [*UNIT_KEY, "_chunk"],
        sensors,
        net_rises="sum(sign(x - get(previous, position)))",
        first_value="max(if(get(previous, position) IS NULL, x, NULL))",
        last_value="max_by(x, if(x IS NULL, NULL, place))",
        **moments.comoments("x", "if(x IS NULL, NULL, double(cycle))"),
    )
    if not chunks.is_split:
        return chunk_stats_df
    window_spec = f"PARTITION BY dataset, unit_id, position ORDER BY _chunk {PRECEDING_ROWS_FRAME}"
    boundary_step = f"sign(first_value - last(last_value, true) OVER ({window_spec}))"
    net_rises = "sum(coalesce(net_rises, 0) + coalesce(step_in, 0))"
    return (
        chunk_stats_df.selectExpr("*", f"{boundary_step} AS step_in")
        .groupBy(*UNIT_KEY, "position")
        .agg(*aliased_columns(net_rises=net_rises, **moments.pooled_comoments()))
    )
