"""Outlier detection using the interquartile range (IQR) rule, with breakdowns over unit life.

The fences lie ``k`` IQRs outside the exact quartiles of the whole dataset. If the IQR is
zero, any value that differs from the quartiles is an outlier. Quartiles are computed with a
two-scan selection algorithm, so high-cardinality sensors cost no more than quantised ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fleetlife.functions.ranking import rank_in_dataset
from fleetlife.functions.stages import DEFAULT_STAGES, LifeStages
from fleetlife.functions.values import array_expr, aliased_columns, double_literal
from fleetlife.operators.lifecycle import STAGE_KEYS, with_life_stage
from fleetlife.operators.regimes import regime_columns, with_regime
from fleetlife.operators.units import unit_ages
from fleetlife.plans.checkpoints import materialize
from fleetlife.plans.chunks import split_groups
from fleetlife.plans.features import (
    feature_name_expr,
    aggregate_per_feature,
    to_arrays,
    to_long,
)
from fleetlife.plans.lookups import Lookup, join_lookup
from fleetlife.plans.selection import select_quantiles
from fleetlife.schema import SENSORS, SETTINGS, UNIT_KEY, UNIT_CYCLE_KEY

IQR_MULTIPLE = 1.5

# Readings have few decimal places and often lie exactly on a fence. This tolerance prevents
# floating-point error in the fence from flagging them as outliers.
TOLERANCE = 1e-9

_QUARTILES = {"q1": 0.25, "q3": 0.75}


def below_fence_expr(fence: str) -> str:
    """Return a SQL predicate for ``x`` being an outlier below the lower fence."""
    return f"x < {fence} - {double_literal(TOLERANCE)}"


def above_fence_expr(fence: str) -> str:
    """Return a SQL predicate for ``x`` being an outlier above the upper fence."""
    return f"x > {fence} + {double_literal(TOLERANCE)}"


def sensor_quantiles(
    readings: DataFrame,
    sensors: Sequence[str] = SENSORS,
    probs: Sequence[float] = (0.25, 0.75),
) -> DataFrame:
    """Compute the exact, linearly interpolated quantile ``value`` per dataset, sensor and ``prob``."""
    probs_by_column = {f"q{i}": prob for i, prob in enumerate(probs)}
    entries = array_expr(
        f"struct({double_literal(p)} AS prob, {name} AS value)"
        for name, p in probs_by_column.items()
    )
    wide_df = select_quantiles(
        readings, ["dataset"], sensors, probs_by_column
    ).quantiles.table
    return wide_df.selectExpr(
        "dataset", feature_name_expr(sensors), f"inline({entries})"
    )


def iqr_fences(
    readings: DataFrame, sensors: Sequence[str] = SENSORS, k: float = IQR_MULTIPLE
) -> DataFrame:
    """Return ``q1``, ``q3``, ``iqr``, ``lower_bound`` and ``upper_bound`` per dataset and sensor."""
    return _compute_fences(readings, sensors, k).selectExpr(
        "dataset",
        feature_name_expr(sensors),
        "q1",
        "q3",
        "iqr",
        "lower_bound",
        "upper_bound",
    )


def with_bounds(quartiles: DataFrame, k: float = IQR_MULTIPLE) -> DataFrame:
    """Add ``iqr``, ``lower_bound`` and ``upper_bound`` to a DataFrame with ``q1`` and ``q3``."""
    lower, upper = (
        template.format(q1="q1", q3="q3") for template in _fence_expr_templates(k)
    )
    return quartiles.select(
        "*", *aliased_columns(iqr="q3 - q1", lower_bound=lower, upper_bound=upper)
    )


def build_fence_lookup(
    readings: DataFrame, sensors: Sequence[str] = SENSORS, k: float = IQR_MULTIPLE
) -> Lookup:
    """Build a per-dataset lookup of fence arrays, in sensor order, for :func:`find_outliers`."""
    fences = _compute_fences(readings, sensors, k)
    return Lookup(
        to_arrays(fences, ["dataset"], "lower_bound", "upper_bound"), ["dataset"]
    )


def find_outliers(
    readings: DataFrame,
    fences: Lookup,
    keep_columns: Sequence[str],
    sensors: Sequence[str] = SENSORS,
) -> DataFrame:
    """Return one row per outlier value ``x``, with its ``side`` and the ``fence`` it crossed."""
    lower = "get(lower_bound, position)"
    upper = "get(upper_bound, position)"
    return (
        to_long(
            fences.join(readings),
            sensors,
            [*keep_columns, "lower_bound", "upper_bound"],
        )
        .filter(f"{below_fence_expr(lower)} OR {above_fence_expr(upper)}")
        .selectExpr(
            *keep_columns,
            "position",
            "x",
            f"if({below_fence_expr(lower)}, 'low', 'high') AS side",
            f"if({below_fence_expr(lower)}, {lower}, {upper}) AS fence",
        )
    )


def outlier_summary(
    readings: DataFrame, sensors: Sequence[str] = SENSORS, k: float = IQR_MULTIPLE
) -> DataFrame:
    """Return quartiles, ``n_outliers``, ``pct`` and ``rank`` per dataset and sensor.

    ``pct`` is relative to all rows in the dataset, including those with a missing sensor value.
    """
    rank_expr = rank_in_dataset("n_outliers", descending=True)
    return _count_outliers(readings, ["dataset"], sensors, k).selectExpr(
        "dataset", "feature", "q1", "q3", "n_outliers", "pct", f"{rank_expr} AS rank"
    )


def outlier_counts(
    readings: DataFrame, sensors: Sequence[str] = SENSORS, k: float = IQR_MULTIPLE
) -> DataFrame:
    """Return ``n_outliers`` and ``pct`` per dataset and sensor, ranked by descending count."""
    return outlier_summary(readings, sensors, k).drop("q1", "q3")


def outlier_percentages(
    readings: DataFrame, sensors: Sequence[str] = SENSORS, k: float = IQR_MULTIPLE
) -> DataFrame:
    """Return the percentage of outlier rows, ``pct``, and its rank per dataset and sensor."""
    return outlier_counts(readings, sensors, k).drop("n_outliers")


def top_outlier_sensor(
    readings: DataFrame, sensors: Sequence[str] = SENSORS, k: float = IQR_MULTIPLE
) -> DataFrame:
    """Return the sensor with the most outliers in each dataset, breaking ties by sensor order."""
    top = outlier_summary(readings, sensors, k).filter("rank = 1")
    return top.select("dataset", "feature", "n_outliers")


def regime_outlier_counts(
    readings: DataFrame,
    sensors: Sequence[str] = SENSORS,
    k: float = IQR_MULTIPLE,
    settings: Sequence[str] = SETTINGS,
) -> DataFrame:
    """Compute quartiles and outlier counts within each operating regime.

    Fences computed across multiple regimes are too wide to detect most outliers.
    """
    regime_keys = ["dataset", *regime_columns(settings)]
    regime_df = with_regime(readings, settings).dropna(subset=regime_keys)
    counts = _count_outliers(regime_df, regime_keys, sensors, k)
    return counts.select(
        *regime_keys, "feature", "n_rows", "q1", "q3", "n_outliers", "pct"
    )


def outliers_by_stage(
    readings: DataFrame,
    sensors: Sequence[str] = SENSORS,
    k: float = IQR_MULTIPLE,
    stages: LifeStages = DEFAULT_STAGES,
) -> DataFrame:
    """Count low and high outliers per life stage. Wear causes one-sided outliers late in life."""
    staged = with_life_stage(readings, stages).filter("stage_order IS NOT NULL")
    counts = aggregate_per_feature(
        build_fence_lookup(readings, sensors, k).join(staged),
        STAGE_KEYS,
        sensors,
        n_rows="count(1)",
        n_low=f"count_if({below_fence_expr('get(lower_bound, position)')})",
        n_high=f"count_if({above_fence_expr('get(upper_bound, position)')})",
    )
    return counts.selectExpr(
        "dataset",
        f"{stages.label()} AS life_stage",
        "feature",
        "n_rows",
        "n_low",
        "n_high",
        "100D * (n_low + n_high) / n_rows AS pct",
    )


def outlier_episodes(
    readings: DataFrame, sensors: Sequence[str] = SENSORS, k: float = IQR_MULTIPLE
) -> DataFrame:
    """Find runs of consecutive outlier cycles per unit and sensor.

    ``peak_excess`` is the maximum distance beyond a fence, and ``rul_at_start`` is the unit's
    remaining useful life at the start of the episode.
    """
    valid_df = readings.dropna(subset=list(UNIT_CYCLE_KEY))
    outliers = find_outliers(
        valid_df, build_fence_lookup(readings, sensors, k), UNIT_CYCLE_KEY, sensors
    )
    series_keys = [*UNIT_KEY, "position"]
    outlier_cycles = outliers.groupBy(*series_keys, "cycle").agg(
        *aliased_columns(n_outliers="count(1)", peak_excess="max(abs(x - fence))")
    )
    # Gaps and islands: cycle - row_index is constant within a run of consecutive cycles.
    indexed = split_groups(
        materialize(outlier_cycles), series_keys, ["cycle"]
    ).with_row_index()
    by_episode = indexed.result().groupBy(
        *series_keys, *aliased_columns(episode="cycle - row_index")
    )
    episodes = by_episode.agg(
        *aliased_columns(
            first_cycle="min(cycle)",
            last_cycle="max(cycle)",
            n_outliers="sum(n_outliers)",
            peak_excess="max(peak_excess)",
        )
    )
    return join_lookup(
        materialize(episodes).rows, unit_ages(readings), UNIT_KEY
    ).selectExpr(
        *UNIT_KEY,
        feature_name_expr(sensors),
        "first_cycle",
        "last_cycle",
        "n_outliers",
        "peak_excess",
        "try_subtract(age, first_cycle) AS rul_at_start",
    )


def _fence_expr_templates(k: float) -> tuple[str, str]:
    margin = double_literal(k) + " * ({q3} - {q1})"
    return "{q1} - " + margin, "{q3} + " + margin


def _compute_fences(readings: DataFrame, sensors: Sequence[str], k: float) -> DataFrame:
    selection = select_quantiles(readings, ["dataset"], sensors, _QUARTILES)
    return with_bounds(selection.quantiles.table, k)


def _count_outliers(
    readings: DataFrame, by: Sequence[str], sensors: Sequence[str], k: float
) -> DataFrame:
    """Count outliers per group, reusing the quantile selection's counts to avoid a third scan."""
    lower, upper = _fence_expr_templates(k)
    limits = [
        f"{lower} - {double_literal(TOLERANCE)}",
        f"{upper} + {double_literal(TOLERANCE)}",
    ]
    selection = select_quantiles(readings, by, sensors, _QUARTILES, limits)
    is_outlier = f"{below_fence_expr(lower)} OR {above_fence_expr(upper)}".format(
        q1="q1", q3="q3"
    )
    agg_columns = aliased_columns(
        q1="max(q1)",
        q3="max(q3)",
        n_outliers=f"sum(if({is_outlier}, n, 0))",
        n_rows="sum(n_rows)",
    )
    return (
        selection.quantiles.join(selection.counts, identity=["x"])
        .groupBy(*by, "position")
        .agg(*agg_columns)
        .selectExpr(
            "*", feature_name_expr(sensors), "100D * n_outliers / n_rows AS pct"
        )
    )
