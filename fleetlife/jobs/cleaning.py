"""Fix audit findings by deduplicating readings per cycle and imputing missing sensor values.

A change of operating regime affects a sensor far more than wear does, so raw values are not
interpolated directly. Interpolation uses the neighbouring *residuals* (deviations from their
regime means), and the regime mean of the imputed row is then added back.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetlife.functions import moments
from fleetlife.functions.values import (
    HAS_UNIT_AND_CYCLE,
    array_expr,
    apply_missing_value_rule,
    finite,
    aliased_columns,
)
from fleetlife.operators.regimes import regime_columns, with_regime
from fleetlife.plans import sizing
from fleetlife.plans.batches import Columns, Vectors, map_sorted_groups
from fleetlife.plans.checkpoints import checkpoint_to_parquet
from fleetlife.plans.chunks import split_groups, groups_as_chunks
from fleetlife.plans.features import (
    feature_name_expr,
    aggregate_per_feature,
    to_arrays,
    to_long,
)
from fleetlife.plans.lookups import Lookup
from fleetlife.schema import HISTORY_ORDER, SENSORS, SETTINGS, UNIT_KEY, UNIT_CYCLE_KEY
from fleetlife.sources.commits import OutputFolder

_CHUNK_KEYS = (*UNIT_KEY, "_chunk")

# Approximate row limit per history chunk. Each task holds one chunk in memory at a time.
_MAX_CHUNK_ROWS = 50_000


def clean_telemetry(
    readings: DataFrame,
    output_dir: str,
    sensors: Sequence[str] = SENSORS,
    settings: Sequence[str] = SETTINGS,
) -> DataFrame:
    """Commit ``clean_readings``, ``quarantine`` and ``fill_counts``; return the clean readings.

    Rejected rows are quarantined with a ``reason`` of ``null_key``, or ``superseded`` if a
    later row has the same unit and cycle.
    """
    flagged_df = _with_rejection_reason(readings)
    deduplicated_df = flagged_df.filter("reason IS NULL").select(*readings.columns)
    valid_df = checkpoint_to_parquet(
        apply_missing_value_rule(deduplicated_df, [*settings, *sensors]), "kept"
    )
    with OutputFolder(readings.sparkSession, output_dir).new_commit() as commit:
        commit.write_all(
            clean_readings=lambda: fill_gaps(valid_df, sensors, settings),
            quarantine=flagged_df.filter("reason IS NOT NULL"),
        )
        clean_df = commit.read("clean_readings")
        commit.write("fill_counts", _count_filled_values(valid_df, clean_df, sensors))
        return clean_df


def fill_gaps(
    readings: DataFrame,
    sensors: Sequence[str] = SENSORS,
    settings: Sequence[str] = SETTINGS,
) -> DataFrame:
    """Impute null sensor values and add ``n_filled``. Expects one row per unit and cycle.

    Residuals are interpolated between the unit's nearest known residuals, at any distance, or
    forward- or backward-filled if only one side has a value. Values stay null if there is no
    known residual or no regime mean.
    """
    regime_keys = ["dataset", *regime_columns(settings)]
    regime_df = with_regime(readings, settings)
    stats = aggregate_per_feature(
        regime_df, regime_keys, sensors, means=moments.mean("x"), n_rows="count(1)"
    )
    means = Lookup(
        to_arrays(stats, [*regime_keys, "n_rows"], "means"),
        regime_keys,
        matches="n_rows",
    )

    valid_df = regime_df.filter(HAS_UNIT_AND_CYCLE)
    max_rows = min(
        sizing.chunk_rows(readings.sparkSession, readings.count()), _MAX_CHUNK_ROWS
    )
    chunks = split_groups(valid_df, UNIT_KEY, HISTORY_ORDER, max_rows=max_rows)
    sensor_vectors = Vectors.of_columns(chunks.rows, sensors)
    mean_vectors = sensor_vectors.converted(
        means, lambda row, _: np.array(row and row["means"], float)
    )
    read_values = sensor_vectors.read
    read_means = mean_vectors.read

    def impute_batch(batch: pa.RecordBatch, groups: np.ndarray) -> Columns:
        x = read_values(batch).T
        regime_means = read_means(batch).T
        residuals = x - regime_means
        boundary_idx = np.flatnonzero(batch["_position"].is_valid())
        residuals[batch["_position"].drop_null().to_numpy(), boundary_idx] = batch[
            "_residual"
        ].drop_null()
        cycles = batch["cycle"].to_numpy().astype(float)
        n_missing = np.isnan(x).sum(axis=0)
        for signal, mean, residual in zip(x, regime_means, residuals):
            gap_idx = np.flatnonzero(np.isnan(signal))
            signal[gap_idx] = mean[gap_idx] + _interpolate(
                gap_idx, groups, cycles, residual
            )
        return {
            **dict(zip(sensors, x)),
            "n_filled": n_missing - np.isnan(x).sum(axis=0),
        }

    boundary_df = _get_boundary_residuals(chunks.rows, means, sensors)
    combined_df = mean_vectors.rows.unionByName(boundary_df, allowMissingColumns=True)
    passthrough_cols = [
        name for name in [*readings.columns, "_own"] if name not in sensors
    ]
    schema = ", ".join([*(f"{sensor} double" for sensor in sensors), "n_filled int"])
    imputed_df = map_sorted_groups(
        combined_df, _CHUNK_KEYS, HISTORY_ORDER, passthrough_cols, impute_batch, schema
    )
    return imputed_df.filter("_own").select(*readings.columns, "n_filled")


def _get_boundary_residuals(
    df: DataFrame, means: Lookup, sensors: Sequence[str]
) -> DataFrame:
    """Return each sensor's nearest residual before and after every chunk of a long history."""
    chunked_df = means.join(df.filter("_chunk IS NOT NULL"))
    long_df = to_long(chunked_df, sensors, [*_CHUNK_KEYS, "cycle", "means"])
    residuals = long_df.selectExpr(
        "*", f"{finite('x - get(means, position)')} AS residual"
    )

    def endpoint_expr(agg: str) -> str:
        cycle = "if(residual IS NULL, NULL, cycle)"
        point = (
            f"struct({agg}({cycle}) AS cycle, {agg}_by(residual, {cycle}) AS _residual)"
        )
        return f"if({agg}({cycle}) IS NULL, NULL, {point})"

    endpoints = residuals.groupBy(*_CHUNK_KEYS, "position").agg(
        *aliased_columns(head=endpoint_expr("min"), tail=endpoint_expr("max"))
    )
    ordered_endpoints = groups_as_chunks(
        endpoints.withColumnRenamed("_chunk", "part"), [*UNIT_KEY, "position"], ["part"]
    )
    nearest_df = ordered_endpoints.with_nearest("head", "tail").result()
    points_expr = "inline(array(tail_before, head_after))"
    boundary_df = nearest_df.selectExpr(
        *UNIT_KEY, "part AS _chunk", "position AS _position", points_expr
    )
    return boundary_df.filter("cycle IS NOT NULL")


def _interpolate(
    gap_idx: np.ndarray, groups: np.ndarray, x: np.ndarray, y: np.ndarray
) -> np.ndarray:
    """Interpolate ``y`` at ``gap_idx`` from each group's nearest finite values; NaN if none."""
    known_idx = np.flatnonzero(np.isfinite(y))
    if not len(known_idx):
        return np.full(len(gap_idx), np.nan)
    insert_pos = np.searchsorted(known_idx, gap_idx)
    left = known_idx.take(insert_pos - 1, mode="clip")
    right = known_idx.take(insert_pos, mode="clip")
    y_left = np.where(
        (left < gap_idx) & (groups[left] == groups[gap_idx]), y[left], np.nan
    )
    y_right = np.where(
        (right > gap_idx) & (groups[right] == groups[gap_idx]), y[right], np.nan
    )
    with np.errstate(divide="ignore", invalid="ignore"):
        interpolated = y_left + (y_right - y_left) * (
            (x[gap_idx] - x[left]) / (x[right] - x[left])
        )
    return np.where(
        np.isnan(interpolated),
        np.where(np.isnan(y_left), y_right, y_left),
        interpolated,
    )


def _with_rejection_reason(readings: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` column, which is null for valid rows."""
    by_cycle = readings.filter(HAS_UNIT_AND_CYCLE).groupBy(*UNIT_CYCLE_KEY)
    duplicate_keys = by_cycle.agg(
        *aliased_columns(newest="max(row_id)", n_rows="count(1)")
    ).filter("n_rows > 1")
    reason = (
        f"if({HAS_UNIT_AND_CYCLE}, if(row_id < newest, 'superseded', NULL), 'null_key')"
    )
    joined_df = Lookup(duplicate_keys, UNIT_CYCLE_KEY, matches="n_rows").join(readings)
    return joined_df.selectExpr(*readings.columns, f"{reason} AS reason")


def _count_filled_values(
    original_df: DataFrame, imputed_df: DataFrame, sensors: Sequence[str]
) -> DataFrame:
    def count_nulls(df: DataFrame, alias: str) -> DataFrame:
        counts = array_expr(f"count(1) - count({sensor})" for sensor in sensors)
        per_dataset = df.groupBy("dataset").agg(*aliased_columns(counts=counts))
        per_sensor = per_dataset.selectExpr(
            "dataset", f"posexplode(counts) AS (position, {alias})"
        )
        return per_sensor.selectExpr("dataset", feature_name_expr(sensors), alias)

    null_counts = count_nulls(original_df, "n_gaps").join(
        count_nulls(imputed_df, "n_missing"), ["dataset", "feature"]
    )
    return null_counts.selectExpr(
        "dataset", "feature", "n_gaps - n_missing AS n_filled", "n_missing"
    )
