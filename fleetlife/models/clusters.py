"""K-means clustering of operating regimes and fault modes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from fleetlife.functions import moments
from fleetlife.functions.values import (
    all_finite,
    array_expr,
    aliased_columns,
    double_literal,
)
from fleetlife.models.scaling import RegimeScaler
from fleetlife.operators.trends import select_initial_and_final_cycles
from fleetlife.operators.units import INITIAL_CYCLES
from fleetlife.plans.checkpoints import materialize
from fleetlife.plans.features import to_arrays
from fleetlife.plans.kmeans import kmeans
from fleetlife.plans.lookups import Lookup, join_lookup
from fleetlife.schema import KEY_COLUMNS, SETTINGS, UNIT_KEY


@dataclass(frozen=True)
class OperatingRegimes:
    """Clustering result: a per-regime ``summary`` and per-reading regime ``assignments``."""

    summary: DataFrame
    assignments: DataFrame


def discover_regimes(
    readings: DataFrame, settings: Sequence[str] = SETTINGS, k: int = 6
) -> OperatingRegimes:
    """Cluster the standardised settings of all datasets together into ``k`` regimes.

    Regimes are numbered from 1 by ascending mean settings. Readings with a missing setting are
    excluded. Returns fewer than ``k`` regimes if there are fewer than ``k`` distinct points.
    """
    valid_readings = readings.filter(all_finite(settings))
    distinct_settings = materialize(
        valid_readings.groupBy(*settings).agg(*aliased_columns(weight="count(1)"))
    ).rows
    vector_expr = _zscore_vector_sql(distinct_settings, settings)

    def with_features(df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "*", f"{vector_expr} AS vector", f"{settings[0]} IS NOT NULL AS pooled"
        )

    clustering = kmeans(
        with_features(distinct_settings), ["pooled"], k, sample_size=1000
    )
    mean_exprs = {x: moments.weighted_mean(x, "weight") for x in settings}
    regime_expr = f"row_number() OVER (PARTITION BY pooled ORDER BY {', '.join(settings)}) AS regime"
    regimes = Lookup(
        clustering.assign(
            with_features(distinct_settings), ["pooled", "weight", *settings]
        )
        .groupBy("pooled", "cluster")
        .agg(
            *aliased_columns(
                n_rows="sum(weight)", **mean_exprs, sse="sum(weight * squared_distance)"
            )
        )
        .selectExpr(
            "cluster",
            regime_expr,
            "n_rows",
            f"struct({', '.join(settings)}) AS means",
            "sse",
        ),
        ["cluster"],
    )
    assignments = clustering.assign(with_features(valid_readings), KEY_COLUMNS)
    return OperatingRegimes(
        summary=regimes.table.select("regime", "n_rows", "means.*", "sse"),
        assignments=regimes.join(assignments).select(*KEY_COLUMNS, "regime"),
    )


def compute_fault_signatures(
    readings: DataFrame, scaler: RegimeScaler, cycles: int = INITIAL_CYCLES
) -> DataFrame:
    """Return a ``vector`` per unit of the mean z-score drift from its initial to final cycles."""
    drifts = (
        scaler.z_values(
            select_initial_and_final_cycles(readings, cycles), [*UNIT_KEY, "is_final"]
        )
        .groupBy(*UNIT_KEY, "position")
        .agg(
            *aliased_columns(
                vector="avg(if(is_final, z, NULL)) - avg(if(is_final, NULL, z))"
            )
        )
    )
    return to_arrays(drifts.filter("vector IS NOT NULL"), UNIT_KEY, "vector")


def cluster_fault_modes(
    readings: DataFrame,
    scaler: RegimeScaler | None = None,
    k: int = 2,
    cycles: int = INITIAL_CYCLES,
) -> DataFrame:
    """Cluster failed units by fault signature, returning ``cluster`` and centroid ``distance``.

    Within each dataset, clusters are numbered from 0 in order of their smallest unit id.
    """
    scaler = scaler or RegimeScaler.fit(readings)
    signatures = compute_fault_signatures(readings, scaler, cycles)
    units = materialize(signatures.selectExpr("*", "1 AS weight")).rows
    assignments = kmeans(units, ["dataset"], k, sample_size=10_000).assign(
        units, UNIT_KEY
    )
    cluster_id_expr = "row_number() OVER (PARTITION BY dataset ORDER BY first_unit) - 1"
    cluster_ids = (
        assignments.groupBy("dataset", "cluster")
        .agg(*aliased_columns(first_unit="min(unit_id)"))
        .selectExpr("*", f"{cluster_id_expr} AS number")
    )
    return join_lookup(assignments, cluster_ids, ["dataset", "cluster"]).selectExpr(
        *UNIT_KEY, "number AS cluster", "sqrt(squared_distance) AS distance"
    )


def _zscore_vector_sql(distinct_settings: DataFrame, settings: Sequence[str]) -> str:
    """Build the SQL for the z-score vector from the distinct settings and their ``weight``."""
    stat_exprs = {
        x: array_expr(
            [
                moments.weighted_mean(x, "weight"),
                f"sqrt({moments.weighted_scatter(x, x, 'weight')} / sum(weight))",
            ]
        )
        for x in settings
    }
    stats = distinct_settings.agg(*aliased_columns(**stat_exprs)).first()
    return array_expr(
        f"({x} - {double_literal(mean)}) / {double_literal(std)}" if std else "0D"
        for x, (mean, std) in zip(settings, stats)
    )
