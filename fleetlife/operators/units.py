"""Unit lifetimes, per-unit sensor statistics and comparisons across units."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from fleetlife.functions import moments
from fleetlife.functions.values import aliased_columns, double_literal
from fleetlife.plans.features import dataset_feature_grid, feature_name_expr
from fleetlife.plans.lookups import Lookup
from fleetlife.plans.matrices import unit_comoments
from fleetlife.plans.quantiles import count_values, quantile, with_cumulative_counts
from fleetlife.schema import SEGMENT_COLUMN, SENSORS, UNIT_KEY

# Last cycle (inclusive) that counts towards a unit's initial condition.
INITIAL_CYCLES = 10

# Initial means within this tolerance differ only by floating-point summation error.
_SAME_LEVEL = 1e-9

_LIFETIME = {"n_cycles": "count(cycle)", "lifetime": "max(cycle)"}


def unit_lifetimes(readings: DataFrame) -> DataFrame:
    """Compute ``n_cycles`` (rows with a non-null cycle) and ``lifetime`` (max cycle) per unit.

    The two differ when cycles are missing or duplicated.
    """
    by_unit = readings.filter("unit_id IS NOT NULL").groupBy(*UNIT_KEY)
    return by_unit.agg(*aliased_columns(**_LIFETIME))


def build_lifetime_lookup(
    readings: DataFrame, extend: Callable[[DataFrame], DataFrame] = lambda df: df
) -> Lookup:
    """Materialize :func:`unit_lifetimes` as a lookup to join back onto the same readings.

    ``extend`` may first add, modify or drop columns, except those with a leading underscore.
    Those hold metadata for the join: each unit's row count and last segment.
    """
    last_segment = "_last_segment" if SEGMENT_COLUMN in readings.columns else None
    metadata_aggs = {"_n_rows": "count(1)"} | (
        {last_segment: f"max({SEGMENT_COLUMN})"} if last_segment else {}
    )
    units_df = (
        readings.filter("unit_id IS NOT NULL")
        .groupBy(*UNIT_KEY)
        .agg(*aliased_columns(**_LIFETIME, **metadata_aggs))
    )
    return Lookup(
        extend(units_df), UNIT_KEY, matches="_n_rows", last_segment=last_segment
    )


def unit_ages(readings: DataFrame) -> DataFrame:
    """Return the ``age`` (max cycle) of each unit with at least one non-null cycle."""
    ages_df = unit_lifetimes(readings).selectExpr(*UNIT_KEY, "lifetime AS age")
    return ages_df.filter("age IS NOT NULL")


def cycle_counts(readings: DataFrame) -> DataFrame:
    """Count each unit's rows with a non-null cycle as ``n_cycles``."""
    return unit_lifetimes(readings).drop("lifetime")


def cycle_count_summary(readings: DataFrame) -> DataFrame:
    """Summarize cycle counts per dataset: count, mean, std, min, max and exact quartiles."""
    per_unit_df = cycle_counts(readings).selectExpr("dataset", "n_cycles AS x")
    counts_df = count_values(per_unit_df, ["dataset"])
    x = "double(x)"
    summary_aggs = aliased_columns(
        n="sum(n)",
        mean=moments.weighted_mean(x),
        std=f"sqrt(try_divide({moments.weighted_scatter(x, x)}, sum(n) - 1))",
        min="min(x)",
        p25=quantile(0.25),
        p50=quantile(0.5),
        p75=quantile(0.75),
        max="max(x)",
    )
    return (
        with_cumulative_counts(counts_df, ["dataset"])
        .groupBy("dataset")
        .agg(*summary_aggs)
    )


def unit_sensor_stats(
    readings: DataFrame, sensors: Sequence[str] = SENSORS
) -> DataFrame:
    """Compute ``n``, ``mean`` and sample ``std`` per unit and sensor."""
    stats_df = unit_comoments(readings.filter("unit_id IS NOT NULL"), sensors)
    std = "if(n > 1, sqrt(sxx / (n - 1)), NULL) AS std"
    return stats_df.selectExpr(*UNIT_KEY, "feature", "n", "mean_x AS mean", std)


def unit_sensor_means(
    readings: DataFrame, sensors: Sequence[str] = SENSORS
) -> DataFrame:
    """Compute the ``mean`` per unit and sensor."""
    return unit_sensor_stats(readings, sensors).drop("n", "std")


def initial_condition(
    readings: DataFrame, sensors: Sequence[str] = SENSORS, cycles: int = INITIAL_CYCLES
) -> DataFrame:
    """Compute the ``mean`` per unit and sensor over rows with ``cycle <= cycles``."""
    return unit_sensor_means(readings.filter(f"cycle <= {cycles}"), sensors)


def initial_condition_vs_lifetime(
    readings: DataFrame, sensors: Sequence[str] = SENSORS, cycles: int = INITIAL_CYCLES
) -> DataFrame:
    """Correlate each sensor's initial mean with lifetime, weighting all units equally."""
    lifetimes_df = readings.groupBy(*UNIT_KEY).agg(
        *aliased_columns(lifetime="double(max(cycle))")
    )
    initial_df = readings.filter(f"unit_id IS NOT NULL AND cycle <= {cycles}")
    means_df = unit_comoments(initial_df, sensors).selectExpr(
        *UNIT_KEY, "position", "mean_x AS x"
    )
    joined_df = means_df.filter("x IS NOT NULL").join(lifetimes_df, list(UNIT_KEY))
    return (
        joined_df.unionByName(
            dataset_feature_grid(readings, sensors), allowMissingColumns=True
        )
        .groupBy("dataset", "position")
        .agg(
            *aliased_columns(
                span="max(x) - min(x)", **moments.comoments("x", "lifetime")
            )
        )
        .selectExpr(
            "dataset",
            feature_name_expr(sensors),
            "n AS n_units",
            f"if(span > {double_literal(_SAME_LEVEL)}, {moments.PEARSON}, NULL) AS r",
        )
    )


def unit_variability(
    readings: DataFrame, sensors: Sequence[str] = SENSORS
) -> DataFrame:
    """Decompose each sensor's population variance into within-unit and between-unit components."""
    unit_stats_df = unit_comoments(readings, sensors, "if(unit_id IS NULL, NULL, 0)")
    variance_aggs = aliased_columns(
        n="sum(n)",
        n_units="count(mean_x)",
        within_var="try_divide(sum(sxx), sum(n))",
        between_var=f"try_divide(abs({moments.weighted_scatter('mean_x', 'mean_x')}), sum(n))",
    )
    return (
        unit_stats_df.groupBy("dataset", "feature")
        .agg(*variance_aggs)
        .selectExpr(
            "*", "try_divide(between_var, within_var + between_var) AS between_share"
        )
    )
