"""Per-unit time series operators: differencing, noise, smoothing and stuck sensor detection.

A unit's rows are ordered by cycle, then ``row_id``. Duplicate rows are kept, missing cycles
are not filled, and rows without a unit or cycle are dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from fleetlife.functions import moments
from fleetlife.functions.ranking import rank_in_dataset
from fleetlife.functions.values import (
    HAS_UNIT_AND_CYCLE,
    array_expr,
    finite,
    aliased_columns,
    double_literal,
)
from fleetlife.operators.units import INITIAL_CYCLES
from fleetlife.plans.checkpoints import materialize
from fleetlife.plans.chunks import (
    PRECEDING_ROWS_FRAME,
    Chunks,
    split_groups,
    groups_as_chunks,
)
from fleetlife.plans.features import feature_name_expr, aggregate_per_feature
from fleetlife.plans.lookups import Lookup
from fleetlife.plans.segments import BUCKET_KEYS
from fleetlife.schema import (
    HISTORY_ORDER,
    KEY_COLUMNS,
    SEGMENT_COLUMN,
    SENSORS,
    UNIT_KEY,
)

SMOOTHED_SENSOR = "sensor_15"
SMOOTHING_WINDOW = 10

_MASK_BITS = 63


def chunk_histories(readings: DataFrame, before: int = 0, after: int = 0) -> Chunks:
    """Split each unit's ordered history into chunks overlapping by ``before`` and ``after`` rows."""
    return split_groups(
        readings.filter(HAS_UNIT_AND_CYCLE),
        UNIT_KEY,
        HISTORY_ORDER,
        before=before,
        after=after,
    )


def split_history_parts(
    readings: DataFrame, before: int = 0, after: int = 0
) -> list[Chunks]:
    """Return :func:`chunk_histories` as parts with disjoint units, to be processed independently.

    In a bucketed table, short histories are already co-located, so only long ones are shuffled.
    """
    if SEGMENT_COLUMN not in readings.columns:
        return [chunk_histories(readings, before, after)]
    short_histories = readings.filter(f"{SEGMENT_COLUMN} = 0 AND {HAS_UNIT_AND_CYCLE}")
    long_histories = chunk_histories(
        readings.filter(f"{SEGMENT_COLUMN} > 0"), before, after
    )
    return [
        groups_as_chunks(short_histories, BUCKET_KEYS, HISTORY_ORDER),
        long_histories,
    ]


def with_windows(
    readings: DataFrame,
    build_columns: Callable[[Chunks], dict[str, str]],
    before: int,
    after: int = 0,
) -> DataFrame:
    """Add per-unit window columns using up to ``before`` preceding and ``after`` following rows."""
    parts = split_history_parts(readings, before, after)
    return reduce(
        DataFrame.union,
        (part.with_columns(**build_columns(part)).result() for part in parts),
    )


def window_bounds(window: int, center: bool = True) -> tuple[int, int]:
    """Return (preceding, following) row counts. An even centred window has one more preceding row."""
    if window < 1:
        raise ValueError("a window needs at least one row")
    return (window // 2, (window - 1) // 2) if center else (window - 1, 0)


def lag_diff_expr(chunks: Chunks, column: str) -> str:
    """Return SQL for ``column`` minus its value in the previous row."""
    return f"{column} - lag({column}) {chunks.over()}"


def full_window_mean_expr(chunks: Chunks, column: str, before: int, after: int) -> str:
    """Return SQL for a rolling mean that is null if the window is incomplete or contains nulls."""
    frame = chunks.over(f"ROWS BETWEEN {before} PRECEDING AND {after} FOLLOWING")
    return f"if(count({column}) {frame} = {before + 1 + after}, avg({column}) {frame}, NULL)"


def sensor_diffs(readings: DataFrame, sensors: Sequence[str] = SENSORS) -> DataFrame:
    """Add ``<sensor>_diff``, the change from the unit's previous row; null if either is missing."""
    diff_columns = {f"{sensor}_diff": sensor for sensor in sensors}
    raw_diffs = with_windows(
        readings,
        lambda chunks: {
            name: lag_diff_expr(chunks, column) for name, column in diff_columns.items()
        },
        1,
    )
    return raw_diffs.selectExpr(
        *readings.columns, *[f"{finite(name)} AS {name}" for name in diff_columns]
    )


def sensor_noise(readings: DataFrame, sensors: Sequence[str] = SENSORS) -> DataFrame:
    """Compute ``noise_std``, the standard deviation of each sensor's first differences.

    Differences are pooled across a dataset's units, and sensors are ranked by ascending noise.
    """
    return noise_of_diffs(sensor_diffs(readings, sensors), sensors)


def noise_of_diffs(diffs: DataFrame, sensors: Sequence[str] = SENSORS) -> DataFrame:
    """Compute :func:`sensor_noise` from the output of :func:`sensor_diffs`."""
    diff_columns = [f"{sensor}_diff" for sensor in sensors]
    noise = aggregate_per_feature(
        diffs,
        ["dataset"],
        diff_columns,
        n_diffs="count(x)",
        noise_std=moments.sample_std("x"),
    )
    rank_expr = rank_in_dataset("noise_std")
    return noise.selectExpr(
        "dataset",
        feature_name_expr(sensors),
        "n_diffs",
        "noise_std",
        f"{rank_expr} AS rank",
    )


def rolling_mean(
    readings: DataFrame,
    sensor: str = SMOOTHED_SENSOR,
    window: int = SMOOTHING_WINDOW,
    center: bool = True,
) -> DataFrame:
    """Add the sensor's finite ``value`` and its ``rolling_mean`` over ``window`` complete rows."""
    bounds = window_bounds(window, center)
    values_df = readings.selectExpr("*", f"{finite(sensor)} AS value")
    return with_windows(
        values_df,
        lambda chunks: {
            "rolling_mean": full_window_mean_expr(chunks, "value", *bounds)
        },
        *bounds,
    )


def degradation_onset(
    readings: DataFrame,
    sensor: str = SMOOTHED_SENSOR,
    window: int = SMOOTHING_WINDOW,
    initial_cycles: int = INITIAL_CYCLES,
    noise_multiple: float = 2.0,
) -> DataFrame:
    """Detect when each unit's smoothed sensor value first deviates from its baseline.

    ``onset_cycle`` is the first cycle after ``initial_cycles`` at which the centred rolling mean
    differs from ``initial_mean`` by more than ``noise_multiple`` times the dataset's noise.
    ``warning_cycles`` is the number of cycles the unit ran after the onset.
    """
    before, after = window_bounds(window)
    parts = split_history_parts(
        _select_history_columns(readings, f"{finite(sensor)} AS value"),
        max(before, 1),
        after,
    )
    summaries = (
        _summarize_onset_chunks(part, before, after, initial_cycles) for part in parts
    )
    chunk_stats = materialize(reduce(DataFrame.union, summaries)).rows
    sum_squares_expr = f"sum(diff_scatter) + {moments.weighted_scatter('mean_diff', 'mean_diff', 'n_diffs')}"
    noise = chunk_stats.groupBy("dataset").agg(
        *aliased_columns(
            noise=f"sqrt(try_divide({sum_squares_expr}, sum(n_diffs) - 1))",
            n_pieces="count(1)",
        )
    )
    unit_window = f"OVER (PARTITION BY {', '.join(UNIT_KEY)})"
    pooled_mean_expr = f"try_divide(sum(level * n_initial) {unit_window}, sum(n_initial) {unit_window})"
    baseline_columns = aliased_columns(
        initial_mean=f"if(min(level) {unit_window} = max(level) {unit_window}, max(level) {unit_window}, {pooled_mean_expr})",
        varies=f"min(lowest) {unit_window} < max(highest) {unit_window}",
    )
    # Require variation, otherwise rounding error in a constant signal could exceed its zero noise.
    exceeds_threshold = f"varies AND abs(r.smoothed - initial_mean) > {double_literal(noise_multiple)} * noise"
    onset_expr = f"min(array_min(filter(records, r -> {exceeds_threshold}).cycle))"
    return (
        Lookup(noise, ["dataset"], matches="n_pieces")
        .join(chunk_stats, identity=UNIT_KEY)
        .select("*", *baseline_columns)
        .groupBy(*UNIT_KEY)
        .agg(
            *aliased_columns(
                initial_mean="max(initial_mean)",
                onset_cycle=onset_expr,
                warning_cycles=f"max(last_cycle) - {onset_expr}",
            )
        )
    )


def stuck_sensor_runs(
    readings: DataFrame, sensors: Sequence[str] = SENSORS, min_rows: int = 10
) -> DataFrame:
    """Find runs of at least ``min_rows`` rows in which a normally varying sensor is constant.

    A sensor counts as varying if it has more than two distinct values in its dataset. A missing
    value ends a run.
    """
    if min_rows < 2:
        raise ValueError("a run needs at least two rows")
    batches = [
        sensors[start : start + _MASK_BITS]
        for start in range(0, len(sensors), _MASK_BITS)
    ]
    runs = [
        _pair_run_boundaries(_find_run_boundaries(readings, batch, min_rows), batch)
        for batch in batches
    ]
    return reduce(DataFrame.unionByName, runs)


def varying_sensors(readings: DataFrame, sensors: Sequence[str] = SENSORS) -> Lookup:
    """Build a per-dataset ``varies`` array flagging sensors with more than two distinct values.

    The smallest theta sketch is sufficient because it is exact up to 16 distinct values.
    """
    flags_expr = array_expr(
        f"theta_sketch_estimate(theta_sketch_agg({finite(sensor)}, 4)) > 2"
        for sensor in sensors
    )
    by_dataset = (
        readings.filter(HAS_UNIT_AND_CYCLE)
        .groupBy("dataset")
        .agg(*aliased_columns(varies=flags_expr))
    )
    return Lookup(by_dataset, ["dataset"])


def _select_history_columns(readings: DataFrame, *columns: str) -> DataFrame:
    """Select the key columns, the segment column if present, and ``columns``."""
    segment_columns = [SEGMENT_COLUMN] if SEGMENT_COLUMN in readings.columns else []
    return readings.selectExpr(*KEY_COLUMNS, *segment_columns, *columns)


def _summarize_onset_chunks(
    chunks: Chunks, before: int, after: int, initial_cycles: int
) -> DataFrame:
    """Compute the per-chunk partial aggregates used by :func:`degradation_onset`.

    The first smoothed value outside any band around the baseline must be a new running minimum
    or maximum, so only those values are collected in ``records``.
    """
    smoothed_expr = full_window_mean_expr(chunks, "value", before, after)
    preceding_window = chunks.over(PRECEDING_ROWS_FRAME)
    windowed = chunks.with_columns(
        diff=lag_diff_expr(chunks, "value"),
        smoothed=f"if(_own AND cycle > {initial_cycles}, {smoothed_expr}, NULL)",
    ).with_columns(
        low=f"min(smoothed) {preceding_window}",
        high=f"max(smoothed) {preceding_window}",
    )
    is_new_extreme = (
        "smoothed IS NOT NULL AND (low IS NULL OR smoothed < low OR smoothed > high)"
    )
    agg_columns = aliased_columns(
        n_diffs="count(diff)",
        mean_diff=moments.mean("diff"),
        diff_scatter=f"count(diff) * {moments.population_variance('diff')}",
        n_initial=f"count(if(cycle <= {initial_cycles}, value, NULL))",
        level=moments.mean(f"if(cycle <= {initial_cycles}, value, NULL)"),
        lowest="min(value)",
        highest="max(value)",
        last_cycle="max(cycle)",
        records=f"collect_list(if({is_new_extreme}, struct(cycle, smoothed), NULL))",
    )
    return (
        windowed.rows.filter("_own")
        .groupBy(*chunks.keys, "_chunk")
        .agg(*agg_columns)
        .drop(SEGMENT_COLUMN)
    )


def _find_run_boundaries(
    readings: DataFrame, sensors: Sequence[str], min_rows: int
) -> DataFrame:
    """Return the first and last row of each qualifying run, with its ``row_index`` in the unit."""
    span = min_rows - 1
    parts = split_history_parts(_select_history_columns(readings, *sensors), span, span)
    masks_df = reduce(
        DataFrame.unionByName, (_with_run_masks(part, sensors, span) for part in parts)
    )
    return (
        varying_sensors(readings, sensors)
        .join(masks_df.filter("starts | stops != 0"))
        .selectExpr("*", f"posexplode({array_expr(sensors)}) AS (position, value)")
        .filter("bit_get(starts | stops, position) = 1 AND get(varies, position)")
        .selectExpr(
            *KEY_COLUMNS,
            "position",
            "value",
            "row_index",
            "bit_get(starts, position) = 1 AS is_start",
        )
    )


def _with_run_masks(chunks: Chunks, sensors: Sequence[str], span: int) -> DataFrame:
    """Add ``row_index`` and the ``starts`` and ``stops`` bitmasks that mark run boundaries.

    One bit per sensor flags whether the value equals that of the previous row, so a few window
    functions over the bitmask detect runs for all sensors at once.
    """
    # Subtracting equal infinities or NaNs gives NaN, so they never count as repeats.
    bit_exprs = [
        f"if({lag_diff_expr(chunks, sensor)} = 0, {1 << bit}L, 0L)"
        for bit, sensor in enumerate(sensors)
    ]
    flagged = chunks.with_columns(repeats=" | ".join(bit_exprs))
    following_window = chunks.over(f"ROWS BETWEEN 1 FOLLOWING AND {span} FOLLOWING")
    trailing_window = chunks.over(f"ROWS BETWEEN {span - 1} PRECEDING AND CURRENT ROW")
    lead_mask_expr = f"lead(repeats, {span}) {chunks.over()}"
    boundaries = flagged.with_columns(
        starts=f"coalesce(~repeats & bit_and(repeats) {following_window} & {lead_mask_expr}, 0)",
        stops=f"bit_and(repeats) {trailing_window} & ~lead(repeats, 1, 0) {chunks.over()}",
    )
    return boundaries.with_row_index().result()


def _pair_run_boundaries(boundaries: DataFrame, sensors: Sequence[str]) -> DataFrame:
    chunks = split_groups(
        materialize(boundaries), [*UNIT_KEY, "position"], ["row_index"], after=1
    )
    paired = chunks.with_columns(
        last_cycle=f"lead(cycle) {chunks.over()}",
        n_rows=f"lead(row_index) {chunks.over()} - row_index + 1",
    ).result()
    return paired.filter("is_start").selectExpr(
        *UNIT_KEY,
        feature_name_expr(sensors),
        "row_id AS first_row_id",
        "cycle AS first_cycle",
        "last_cycle",
        "n_rows",
        "value",
    )
