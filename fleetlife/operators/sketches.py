"""Approximate statistics for high-cardinality sensors.

Each task aggregates its rows into fixed-size sketches, so shuffle size does not grow with
the number of rows or distinct values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fleetlife.functions.stages import DEFAULT_STAGES, LifeStages
from fleetlife.functions.values import (
    array_expr,
    finite,
    aliased_columns,
    nan_to_null,
    double_literal,
)
from fleetlife.operators import outliers
from fleetlife.operators.distributions import CURVE_POINTS, bandwidth_expr, sum_kernels
from fleetlife.operators.lifecycle import STAGE_KEYS, prepare_staged_readings
from fleetlife.plans.checkpoints import materialize
from fleetlife.plans.features import (
    feature_name_expr,
    aggregate_per_feature,
    to_arrays,
    to_long,
)
from fleetlife.plans.lookups import Lookup, join_lookup
from fleetlife.schema import FIELDS, SENSORS

TAIL_PROBS = (0.01, 0.25, 0.5, 0.75, 0.99)

# A KLL sketch of this size has a standard rank error of about 0.00014.
_KLL_SIZE = 8192

# Pre-merge sketches in groups of this many tasks so that no single task has to merge them all.
_TASKS_PER_MERGE = 1024

# A HyperLogLog sketch of 2 ** 14 registers has a standard error of about 0.8%.
_HLL_BITS = 14

# Values are binned into cells a sixth of a bandwidth wide. Each cell becomes one kernel,
# truncated at the radius below.
_CELLS_PER_BANDWIDTH = 6
_CELL_KERNEL_RADIUS = 9


def approx_sensor_quantiles(
    readings: DataFrame,
    sensors: Sequence[str] = SENSORS,
    probs: Sequence[float] = TAIL_PROBS,
) -> DataFrame:
    """Estimate each quantile ``value`` within a rank error of 0.001, with the exact count ``n``."""
    entries = array_expr(
        f"struct({double_literal(p)} AS prob, n, {_quantile_expr(p)} AS value)"
        for p in probs
    )
    sketches = _build_quantile_sketches(readings, sensors)
    return sketches.selectExpr(
        "dataset", feature_name_expr(sensors), f"inline({entries})"
    )


def approx_outlier_counts(
    readings: DataFrame,
    sensors: Sequence[str] = SENSORS,
    k: float = outliers.IQR_MULTIPLE,
) -> DataFrame:
    """Return approximate quartiles and the exact count of values outside the resulting fences."""
    quartiles = _build_quantile_sketches(readings, sensors).select(
        "dataset",
        "position",
        *aliased_columns(q1=_quantile_expr(0.25), q3=_quantile_expr(0.75)),
    )
    bounds = outliers.with_bounds(quartiles, k)
    fences = to_arrays(bounds, ["dataset"], "q1", "q3", "lower_bound", "upper_bound")
    is_low_outlier = outliers.below_fence_expr("get(lower_bound, position)")
    is_high_outlier = outliers.above_fence_expr("get(upper_bound, position)")
    counts = aggregate_per_feature(
        join_lookup(readings, fences, ["dataset"]),
        ["dataset"],
        sensors,
        n="count(x)",
        q1="first(get(q1, position))",
        q3="first(get(q3, position))",
        n_outliers=f"count_if({is_low_outlier} OR {is_high_outlier})",
    )
    return counts.select("dataset", "feature", "n", "q1", "q3", "n_outliers")


def distinct_sketches(
    readings: DataFrame,
    fields: Sequence[str] = FIELDS,
    by: Sequence[str] = ("dataset",),
) -> DataFrame:
    """Build a HyperLogLog ``sketch`` per group and field that can be stored and merged later."""
    hash_exprs = [
        f"if({nan_to_null(name)} IS NULL, NULL, xxhash64({name}))" for name in fields
    ]
    sketches_expr = array_expr(
        f"hll_sketch_agg({hash_expr}, {_HLL_BITS})" for hash_expr in hash_exprs
    )
    return (
        readings.groupBy(*by)
        .agg(*aliased_columns(sketches=sketches_expr))
        .selectExpr(*by, "posexplode(sketches) AS (position, sketch)")
        .selectExpr(*by, feature_name_expr(fields), "sketch")
    )


def estimate_distinct(
    sketches: DataFrame, by: Sequence[str] = ("dataset",)
) -> DataFrame:
    """Merge the sketches of each group and feature to estimate ``n_distinct``."""
    estimate_expr = "hll_sketch_estimate(hll_union_agg(sketch))"
    return sketches.groupBy(*by, "feature").agg(
        *aliased_columns(n_distinct=estimate_expr)
    )


def approx_stage_densities(
    readings: DataFrame,
    sensors: Sequence[str] = SENSORS,
    n_points: int = CURVE_POINTS,
    stages: LifeStages = DEFAULT_STAGES,
) -> DataFrame:
    """Approximate the kernel density per sensor and life stage, to well within 1% of the peak.

    The first scan computes the bandwidths. The second bins nearby values into one Gaussian
    centred on their mean, with their variance added to the kernel's. This is exact to second
    order.
    """
    curve_keys = [*STAGE_KEYS, "position"]
    staged = prepare_staged_readings(
        readings, ["row_id", *STAGE_KEYS, *sensors], stages
    )
    agg_exprs = {"n_values": "count(x)", "a": "min(x)", "b": "max(x)"}
    agg_exprs["bandwidth"] = bandwidth_expr("stddev_samp(x)", "count(x)")
    curve_stats = Lookup(
        aggregate_per_feature(staged, STAGE_KEYS, sensors, **agg_exprs).filter("a < b"),
        curve_keys,
    )

    scale_expr = f"try_divide({_CELLS_PER_BANDWIDTH}, bandwidth)"
    scale_array_expr = array_expr(
        f"max(if(position = {i}, {scale_expr}, NULL))" for i in range(len(sensors))
    )
    scales = curve_stats.table.groupBy(*STAGE_KEYS).agg(
        *aliased_columns(scale=scale_array_expr, n_rows="max(n_values)")
    )
    cells = (
        to_long(
            Lookup(scales, STAGE_KEYS, matches="n_rows").join(staged),
            sensors,
            [*STAGE_KEYS, "scale"],
        )
        .selectExpr(*curve_keys, "x", "floor(x * get(scale, position)) AS kernel")
        .filter("kernel IS NOT NULL")
        .groupBy(*curve_keys, "kernel")
        .agg(*aliased_columns(n="count(1)", x="avg(x)", variance="var_pop(x)"))
    )
    width_expr = "sqrt(bandwidth * bandwidth + variance) AS width"
    kernels = curve_stats.join(materialize(cells).rows, identity=["kernel"]).selectExpr(
        "*", width_expr
    )
    return sum_kernels(
        kernels, curve_stats.table, curve_keys, n_points, _CELL_KERNEL_RADIUS
    ).selectExpr(
        "dataset",
        f"{stages.label()} AS life_stage",
        feature_name_expr(sensors),
        "point",
        "x",
        "density",
    )


def _build_quantile_sketches(readings: DataFrame, sensors: Sequence[str]) -> DataFrame:
    # Aggregate in wide format: Spark falls back to sort-based aggregation once a task holds
    # more than 128 groups of sketches.
    summaries_expr = array_expr(
        f"struct(count({x}) AS n, kll_sketch_agg_double({x}, {_KLL_SIZE}) AS sketch)"
        for x in (finite(f"double({sensor})") for sensor in sensors)
    )
    merge_expr = f"kll_merge_agg_double(summary.sketch, {_KLL_SIZE})"
    return (
        readings.selectExpr(
            "*", f"spark_partition_id() DIV {_TASKS_PER_MERGE} AS _part"
        )
        .groupBy("dataset", "_part")
        .agg(*aliased_columns(summaries=summaries_expr))
        .selectExpr("dataset", "posexplode(summaries) AS (position, summary)")
        .groupBy("dataset", "position")
        .agg(*aliased_columns(n="sum(summary.n)", sketch=merge_expr))
    )


def _quantile_expr(prob: float) -> str:
    return f"if(n > 0, kll_sketch_get_quantile_double(sketch, {double_literal(prob)}), NULL)"
