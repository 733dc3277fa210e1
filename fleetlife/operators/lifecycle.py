"""Remaining useful life (RUL) and life stage labels, and sensor statistics by stage.

A unit's maximum cycle is treated as its failure cycle. This does not hold for units that are
still running; label those with :func:`with_labelled_rul`. Filter on cycles only after labelling,
otherwise lifetimes are underestimated.

Lifetimes are computed from the readings and overwrite any existing ``lifetime`` column.
Pass ``stored_lifetime=True`` to reuse that column instead. This saves a scan and a join but is
only correct if no unit has received new readings since the column was written.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, try_add

from fleetlife.functions import moments
from fleetlife.functions.ranking import rank_in_dataset
from fleetlife.functions.stages import (
    DEFAULT_STAGES,
    LifeStages,
    life_progress,
    remaining_life,
)
from fleetlife.functions.values import array_expr, aliased_columns, double_literal
from fleetlife.operators.units import build_lifetime_lookup
from fleetlife.plans.checkpoints import checkpoint_to_parquet
from fleetlife.plans.features import aggregate_per_feature
from fleetlife.plans.lookups import Lookup
from fleetlife.schema import SENSORS, UNIT_KEY

STAGE_KEYS = ("dataset", "stage_order")

# Stage means are treated as equal if their relative standard deviation is within this tolerance.
_FLAT_SENSOR_TOLERANCE = 1e-9


def with_lifetime(readings: DataFrame, lifetimes: Lookup | None = None) -> DataFrame:
    """Add ``lifetime``: the unit's maximum cycle, or its value in ``lifetimes`` if provided.

    Uses an aggregation and a join to avoid sorting a unit's rows in a single task. The readings
    are shuffled only if the table is not bucketed and the lifetimes are too large to broadcast
    even when packed (about three bytes each).
    """
    return (lifetimes or build_lifetime_lookup(readings)).add_column(
        readings, "lifetime"
    )


def with_rul(readings: DataFrame, *, stored_lifetime: bool = False) -> DataFrame:
    """Add ``rul``, the number of cycles remaining until the unit fails."""
    return _with_labels(readings, stored_lifetime, rul=remaining_life())


def with_life_progress(
    readings: DataFrame, *, stored_lifetime: bool = False
) -> DataFrame:
    """Add ``life_progress``, the cycle divided by the unit's lifetime."""
    return _with_labels(readings, stored_lifetime, life_progress=life_progress())


def with_life_stage(
    readings: DataFrame,
    stages: LifeStages = DEFAULT_STAGES,
    *,
    stored_lifetime: bool = False,
) -> DataFrame:
    """Add ``life_progress``, ``life_stage`` and the stage index ``stage_order``."""
    return _with_labels(
        readings,
        stored_lifetime,
        life_progress=life_progress(),
        life_stage=stages.label(stages.order()),
        stage_order=stages.order(),
    )


def with_life_labels(
    readings: DataFrame,
    stages: LifeStages = DEFAULT_STAGES,
    *,
    stored_lifetime: bool = False,
) -> DataFrame:
    """Add ``lifetime`` and all labels derived from it."""
    lifetime_df = readings if stored_lifetime else with_lifetime(readings)
    return with_life_stage(
        with_rul(lifetime_df, stored_lifetime=True), stages, stored_lifetime=True
    )


def prepare_staged_readings(
    readings: DataFrame, columns: Sequence[str], stages: LifeStages = DEFAULT_STAGES
) -> DataFrame:
    """Label the readings, drop rows without a life stage and select ``columns``.

    Intended for two-pass operators. If labelling requires a shuffle, the result is checkpointed
    so the shuffle runs only once.
    """
    lifetimes = build_lifetime_lookup(readings)
    labelled = with_life_labels(
        with_lifetime(readings, lifetimes), stages, stored_lifetime=True
    )
    staged = labelled.filter("stage_order IS NOT NULL").select(*columns)
    return (
        staged
        if lifetimes.adds_in_place(readings, "lifetime")
        else checkpoint_to_parquet(staged, "staged")
    )


def labelled_lifetimes(readings: DataFrame, labels: DataFrame) -> Lookup:
    """Build a ``lifetime`` lookup for truncated histories: maximum cycle plus the ``rul`` label."""

    def add_rul_to_lifetime(units: DataFrame) -> DataFrame:
        labelled = units.join(labels.select(*UNIT_KEY, "rul"), list(UNIT_KEY), "left")
        return labelled.withColumn("lifetime", try_add("lifetime", "rul")).drop(
            "n_cycles", "rul"
        )

    return build_lifetime_lookup(readings, add_rul_to_lifetime)


def with_labelled_rul(readings: DataFrame, labels: DataFrame) -> DataFrame:
    """Add the ground-truth ``rul`` to truncated histories; null for units without a label."""
    joined = with_lifetime(readings, labelled_lifetimes(readings, labels))
    return joined.selectExpr(*readings.columns, f"{remaining_life()} AS rul")


def stage_counts(
    readings: DataFrame,
    stages: LifeStages = DEFAULT_STAGES,
    *,
    stored_lifetime: bool = False,
) -> DataFrame:
    """Return the row count ``n`` per stage, including empty stages, ranked in descending order."""
    counts_expr = array_expr(
        f"count_if(stage_order = {order})" for order in range(len(stages.labels))
    )
    return (
        with_life_stage(readings, stages, stored_lifetime=stored_lifetime)
        .groupBy("dataset")
        .agg(*aliased_columns(counts=counts_expr))
        .selectExpr("dataset", "posexplode(counts) AS (position, n)")
        .selectExpr(
            "dataset",
            f"{stages.label('position')} AS life_stage",
            "n",
            f"{rank_in_dataset('n', descending=True)} AS rank",
        )
    )


def stage_means(
    readings: DataFrame,
    sensors: Sequence[str] = SENSORS,
    stages: LifeStages = DEFAULT_STAGES,
    *,
    stored_lifetime: bool = False,
) -> DataFrame:
    """Compute each sensor's ``mean`` over all rows in a stage, so long-lived units weigh more."""
    means = _means_by_stage(readings, sensors, stages, stored_lifetime)
    return means.filter("stage_order IS NOT NULL").selectExpr(
        "dataset", f"{stages.label()} AS life_stage", "stage_order", "feature", "mean"
    )


def stage_means_wide(
    readings: DataFrame,
    sensors: Sequence[str] = SENSORS,
    stages: LifeStages = DEFAULT_STAGES,
) -> DataFrame:
    """Return stage means with one row per sensor and one column per stage, e.g. ``early_life``."""
    return pivot_stage_means(_means_by_stage(readings, sensors, stages), stages)


def pivot_stage_means(
    means: DataFrame, stages: LifeStages = DEFAULT_STAGES
) -> DataFrame:
    """Pivot stored :func:`stage_means` to the :func:`stage_means_wide` format without a rescan."""
    column_names = [re.sub(r"\W+", "_", label.lower()) for label in stages.labels]
    agg_exprs = {
        name: _stage_mean_expr(order) for order, name in enumerate(column_names)
    }
    return means.groupBy("dataset", "feature").agg(*aliased_columns(**agg_exprs))


def stage_zscores(
    readings: DataFrame,
    sensors: Sequence[str] = SENSORS,
    stages: LifeStages = DEFAULT_STAGES,
) -> DataFrame:
    """Standardise each sensor's means across stages as ``z``-scores; 0 if the means are equal."""
    return zscores_of_means(stage_means(readings, sensors, stages))


def zscores_of_means(means: DataFrame) -> DataFrame:
    """Compute :func:`stage_zscores` from stored :func:`stage_means` without a rescan."""
    feature_window = "OVER (PARTITION BY dataset, feature)"
    stats_columns = aliased_columns(
        level=f"avg(mean) {feature_window}", spread=f"stddev_pop(mean) {feature_window}"
    )
    zscore_expr = f"""
        CASE
            WHEN mean IS NULL THEN NULL
            WHEN spread <= {double_literal(_FLAT_SENSOR_TOLERANCE)} * abs(level) THEN 0D
            ELSE (mean - level) / spread
        END"""
    return means.select("*", *stats_columns).selectExpr(
        "dataset", "life_stage", "stage_order", "feature", f"{zscore_expr} AS z"
    )


def relative_change(
    readings: DataFrame,
    sensors: Sequence[str] = SENSORS,
    stages: LifeStages = DEFAULT_STAGES,
) -> DataFrame:
    """Compute each sensor's signed relative change from first to last stage, ranked by magnitude."""
    endpoint_means = aliased_columns(
        early_mean=_stage_mean_expr(0),
        late_mean=_stage_mean_expr(len(stages.labels) - 1),
    )
    return (
        _means_by_stage(readings, sensors, stages)
        .groupBy("dataset", "position", "feature")
        .agg(*endpoint_means)
        .selectExpr(
            "*",
            f"{relative_difference_expr('early_mean', 'late_mean')} AS relative_change",
        )
        .selectExpr(
            "*", f"{rank_in_dataset('abs(relative_change)', descending=True)} AS rank"
        )
        .drop("position")
    )


def relative_difference_expr(start: str, end: str) -> str:
    """Return SQL for the signed change relative to ``abs(start)``; null if ``start`` is 0."""
    return f"try_divide({end} - {start}, abs({start}))"


def _with_labels(
    readings: DataFrame, stored_lifetime: bool, **label_exprs: str
) -> DataFrame:
    lifetime_df = readings if stored_lifetime else with_lifetime(readings)
    labelled = lifetime_df.withColumns(
        {name: expr(sql) for name, sql in label_exprs.items()}
    )
    return labelled if "lifetime" in readings.columns else labelled.drop("lifetime")


def _means_by_stage(
    readings: DataFrame,
    sensors: Sequence[str],
    stages: LifeStages,
    stored_lifetime: bool = False,
) -> DataFrame:
    """Compute means per stage and sensor, keeping the null stage so no dataset is dropped."""
    staged = with_life_stage(readings, stages, stored_lifetime=stored_lifetime)
    return aggregate_per_feature(staged, STAGE_KEYS, sensors, mean=moments.mean("x"))


def _stage_mean_expr(order: int) -> str:
    return f"max(if(stage_order = {order}, mean, NULL))"
