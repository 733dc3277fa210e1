"""Estimate each sensor's effect on the risk of failure among units of equal age.

Uses a Cox proportional hazards model with time-varying sensors and Breslow's method for ties.
Each failure is compared with its *risk set*: all readings in its dataset at the same cycle,
including those of running units. No labels are needed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fleetlife.functions.values import HAS_UNIT_AND_CYCLE, aliased_columns
from fleetlife.models.scaling import RegimeScaler
from fleetlife.operators.lifecycle import with_rul
from fleetlife.plans import newton
from fleetlife.plans.batches import Columns, Model, Vectors, as_matrix, apply_per_group
from fleetlife.plans.checkpoints import materialize
from fleetlife.plans.features import feature_name_expr
from fleetlife.plans.lookups import Lookup
from fleetlife.plans.matrices import mean_and_covariance
from fleetlife.schema import KEY_COLUMNS, UNIT_CYCLE_KEY
from fleetlife.sources.keyed import latest_per_key

PENALTY = 0.01

_RISK_SET_KEYS = ["dataset", "cycle"]

# Risk sets are stored in contiguous chunks of about this many rows, so a batch spans few sets.
_RUN_ROWS = 100_000


def fit_sensor_hazards(
    train: DataFrame,
    test: DataFrame,
    scaler: RegimeScaler | None = None,
    penalty: float = PENALTY,
) -> DataFrame:
    """Return ``coefficient``, ``hazard_ratio`` and ``n_failed`` per dataset and sensor.

    The hazard ratio is the risk multiplier for an increase of one standard deviation. Readings
    are deduplicated to the latest per unit and cycle. Datasets without failures are excluded.
    """
    scaler = scaler or RegimeScaler.fit(train)
    risk_sets, failure_counts = _build_risk_sets(train, test, scaler)

    def compute_loss_terms(fits: Lookup) -> DataFrame:
        schema = "shift double, at_risk array<double>, failed array<double>"
        partial_sums = Vectors.of(risk_sets, "vector").apply(
            fits, _RISK_SET_KEYS, _sum_risk_sets, schema
        )
        return apply_per_group(
            partial_sums, _RISK_SET_KEYS, _risk_set_terms, newton.TERMS_SCHEMA
        )

    initial_weights = failure_counts.selectExpr(
        "dataset", f"array_repeat(0D, {len(scaler.sensors)}) AS weights"
    )
    return (
        newton.minimize(initial_weights, ["dataset"], compute_loss_terms, penalty)
        .join(failure_counts, "dataset")
        .selectExpr("*", "posexplode(weights) AS (position, coefficient)")
        .selectExpr(
            "dataset",
            feature_name_expr(scaler.sensors),
            "coefficient",
            "exp(coefficient) AS hazard_ratio",
            "n_failed",
        )
    )


def _build_risk_sets(
    train: DataFrame, test: DataFrame, scaler: RegimeScaler
) -> tuple[DataFrame, DataFrame]:
    """Return the readings at cycles with at least one failure, and failure counts per dataset.

    Each reading's ``vector`` holds its z-scores, a failure indicator and its cycle.
    """
    columns = [*KEY_COLUMNS, *scaler.settings, *scaler.sensors]
    all_readings = (
        with_rul(train)
        .selectExpr(*columns, "true AS is_train", "rul = 0 AS fails")
        .union(test.selectExpr(*columns, "false", "false"))
        .filter(HAS_UNIT_AND_CYCLE)
    )
    deduplicated = materialize(
        latest_per_key(all_readings, ["is_train", *UNIT_CYCLE_KEY], ["row_id"])
    ).rows
    count_columns = aliased_columns(
        n_failed="count_if(fails)", n="count(1)", n_runs=f"ceil(count(1) / {_RUN_ROWS})"
    )
    risk_set_counts = Lookup(
        deduplicated.groupBy(*_RISK_SET_KEYS)
        .agg(*count_columns)
        .filter("n_failed > 0"),
        _RISK_SET_KEYS,
        "n",
    )
    partitioned = (
        risk_set_counts.join(deduplicated, "inner")
        .repartition(*_RISK_SET_KEYS, expr("pmod(xxhash64(row_id), n_runs)"))
        .sortWithinPartitions(*_RISK_SET_KEYS)
    )
    vectors = scaler.z_vectors(partitioned, "fails", "cycle").as_column(
        "vector", _RISK_SET_KEYS
    )
    failure_counts = risk_set_counts.table.groupBy("dataset").agg(
        *aliased_columns(n_failed="sum(n_failed)")
    )
    return materialize(vectors).rows, failure_counts


def _sum_risk_sets(fit: Model, vectors: np.ndarray) -> Columns:
    """Compute partial sums for each contiguous chunk of readings with the same cycle.

    ``at_risk`` is the Gram matrix of ``[1, *z]``, weighted by ``exp(score - shift)``, where the
    shift prevents overflow. ``failed`` is the sum of ``[1, *z, score]`` over the failures.
    """
    design = np.column_stack([np.ones(len(vectors)), vectors[:, :-2]])
    scores = design[:, 1:] @ fit["weights"]
    is_failure = vectors[:, -2]
    starts = np.flatnonzero(np.diff(vectors[:, -1], prepend=np.nan))
    shifts = np.maximum.reduceat(scores, starts)
    chunks = zip(np.split(design, starts[1:]), np.split(scores, starts[1:]), shifts)
    at_risk_grams = [
        ((rows.T * np.exp(chunk_scores - shift)) @ rows).ravel()
        for rows, chunk_scores, shift in chunks
    ]
    failure_sums = np.add.reduceat(
        np.column_stack([design, scores]) * is_failure[:, None], starts
    )
    return {
        "source": starts,
        "shift": shifts,
        "at_risk": at_risk_grams,
        "failed": failure_sums,
    }


def _risk_set_terms(parts: pa.Table) -> Columns:
    """Combine per-batch partial sums into one risk set's loss, gradient and Hessian."""
    shifts = parts["shift"].to_numpy()
    failure_sums = as_matrix(parts["failed"]).sum(axis=0)
    n_failed = failure_sums[0]
    failed_z = failure_sums[1:-1]
    failed_score = failure_sums[-1]
    gram = np.exp(shifts - shifts.max()) @ as_matrix(parts["at_risk"])
    mean, covariance = mean_and_covariance(gram.reshape(len(failed_z) + 1, -1))
    loss = n_failed * (shifts.max() + np.log(gram[0])) - failed_score
    return newton.pack_loss_terms(
        n_failed, loss, n_failed * mean - failed_z, n_failed * covariance
    )
