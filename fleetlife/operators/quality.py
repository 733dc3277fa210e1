"""Data quality checks for readings: gaps, duplicates, constant columns and stuck sensors.

These operators report findings and never remove rows or columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from fleetlife.functions.values import (
    HAS_UNIT_AND_CYCLE,
    array_expr,
    apply_missing_value_rule,
    aliased_columns,
    nan_to_null,
    text,
)
from fleetlife.plans.checkpoints import materialize
from fleetlife.plans.chunks import split_groups
from fleetlife.plans.features import feature_name_expr
from fleetlife.plans.lookups import join_lookup
from fleetlife.schema import (
    FIELDS,
    HISTORY_ORDER,
    KEY_COLUMNS,
    MEASUREMENTS,
    UNIT_KEY,
    UNIT_CYCLE_KEY,
)


def table_shape(
    readings: DataFrame,
    fields: Sequence[str] = FIELDS,
    by: Sequence[str] = ("dataset",),
) -> DataFrame:
    """Return ``n_rows`` and ``n_cols`` per group."""
    return readings.groupBy(*by).agg(
        *aliased_columns(n_rows="count(1)", n_cols=str(len(fields)))
    )


def column_info(
    readings: DataFrame,
    fields: Sequence[str] = FIELDS,
    by: Sequence[str] = ("dataset",),
) -> DataFrame:
    """Return position, type, ``non_null`` and ``n_null`` per group and field. NaN counts as null."""
    dtypes = dict(readings.dtypes)
    counts_expr = array_expr(f"count({nan_to_null(name)})" for name in fields)
    return (
        readings.groupBy(*by)
        .agg(*aliased_columns(n_rows="count(1)", counts=counts_expr))
        .selectExpr(*by, "n_rows", "posexplode(counts) AS (position, non_null)")
        .selectExpr(
            *by,
            feature_name_expr(fields),
            "position",
            f"{array_expr(text(dtypes[name]) for name in fields)}[position] AS dtype",
            "n_rows",
            f"{len(fields)} AS n_cols",
            "non_null",
            "n_rows - non_null AS n_null",
        )
    )


def null_counts(readings: DataFrame, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Return ``n_null``, the number of null or NaN values, per dataset and field."""
    return column_info(readings, fields).select("dataset", "feature", "n_null")


def distinct_counts(readings: DataFrame, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Return exact ``n_distinct`` and ``is_constant`` per dataset and field, ignoring null and NaN."""
    dtypes = dict(readings.dtypes)

    # Count each data type separately, since casting large integers to double loses precision.
    def count_distinct_for_dtype(dtype: str) -> DataFrame:
        column_names = [name for name in fields if dtypes[name] == dtype]
        return (
            readings.selectExpr(
                "dataset", f"posexplode({array_expr(column_names)}) AS (position, x)"
            )
            .distinct()
            .groupBy("dataset", "position")
            .agg(*aliased_columns(n_distinct=f"count({nan_to_null('x')})"))
            .selectExpr("dataset", feature_name_expr(column_names), "n_distinct")
        )

    unique_dtypes = dict.fromkeys(dtypes[name] for name in fields)
    counts = reduce(DataFrame.unionByName, map(count_distinct_for_dtype, unique_dtypes))
    return counts.selectExpr("*", "n_distinct = 1 AS is_constant")


def constant_columns(readings: DataFrame, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Return the fields that are constant within a dataset, with their ``position`` and ``value``."""
    value_exprs = [nan_to_null(name) for name in fields]
    constants_expr = array_expr(
        f"if(min({x}) = max({x}), double(min({x})), NULL)" for x in value_exprs
    )
    return (
        readings.groupBy("dataset")
        .agg(*aliased_columns(constants=constants_expr))
        .selectExpr("dataset", "posexplode(constants) AS (position, value)")
        .filter("value IS NOT NULL")
        .selectExpr("dataset", feature_name_expr(fields), "position", "value")
    )


def duplicate_rows(
    readings: DataFrame, measurements: Sequence[str] = MEASUREMENTS
) -> DataFrame:
    """Return duplicate readings except the first occurrence, which ``first_row_id`` identifies.

    Duplicates match on dataset, unit, cycle and all measurements, where NaN equals null and -0.0
    equals 0.0. A shuffle of just the key hashes finds repeated cycles, and only those rows are
    compared.
    """
    # Join on a hash of the key so that rows with a null unit or cycle also match.
    cycle_hash = f"xxhash64({', '.join(UNIT_CYCLE_KEY)}) AS _cycle"
    hashed = readings.selectExpr(*KEY_COLUMNS, *measurements, cycle_hash)
    duplicate_keys = (
        hashed.groupBy("_cycle").count().filter("count > 1").select("_cycle")
    )
    materialized = materialize(
        join_lookup(hashed, duplicate_keys, ["_cycle"], "left_semi").drop("_cycle")
    ).rows
    content_expr = f"struct({', '.join([*UNIT_CYCLE_KEY, *measurements])}) AS _content"
    candidates = apply_missing_value_rule(
        materialized, measurements, nan_to_null
    ).selectExpr("*", content_expr)
    first_occurrences = candidates.groupBy("_content").agg(
        *aliased_columns(first_row_id="min(row_id)")
    )
    duplicates = join_lookup(candidates, first_occurrences, ["_content"]).filter(
        "row_id > first_row_id"
    )
    return duplicates.drop("_content")


def cycle_sequence_audit(
    readings: DataFrame, measurements: Sequence[str] = MEASUREMENTS
) -> DataFrame:
    """Check each unit's history for missing, duplicate and out-of-order cycles.

    ``n_missing`` and ``longest_gap`` count missing cycle numbers. ``n_repeated`` counts cycles
    with multiple rows and ``n_conflicting`` those whose rows differ, based on a 64-bit hash of
    the measurements. ``n_late`` counts rows loaded after a row with a higher cycle.
    """
    valid_df = readings.filter(HAS_UNIT_AND_CYCLE)
    by_arrival = split_groups(
        valid_df.select(*KEY_COLUMNS), UNIT_KEY, ["row_id"]
    ).with_running_max("cycle")
    late_counts = (
        by_arrival.result()
        .groupBy(*UNIT_KEY)
        .agg(*aliased_columns(n_late="count_if(cycle < cycle_before)"))
    )
    findings = _find_gaps_and_duplicates(valid_df, measurements).unionByName(
        late_counts, allowMissingColumns=True
    )
    return findings.groupBy(*UNIT_KEY).agg(
        *aliased_columns(
            n_rows="sum(n_rows)",
            first_cycle="min(first_cycle)",
            last_cycle="max(last_cycle)",
            n_missing="sum(n_missing)",
            longest_gap="max(longest_gap)",
            n_repeated="count(repeated_cycle)",
            n_conflicting="count_if(conflicts)",
            n_late="sum(n_late)",
        )
    )


def _find_gaps_and_duplicates(
    readings: DataFrame, measurements: Sequence[str]
) -> DataFrame:
    """Aggregate gap and duplicate statistics per unit.

    Each unit gets one row covering the first reading of every cycle, plus one row per
    ``repeated_cycle``.
    """
    # xxhash64 skips nulls, so replace them with NaN to preserve each value's position.
    hash_args = ", ".join(f"coalesce({name}, double('nan'))" for name in measurements)
    hashed = readings.selectExpr(*KEY_COLUMNS, f"xxhash64({hash_args}) AS content")
    by_cycle = split_groups(hashed, UNIT_KEY, HISTORY_ORDER, before=1)
    diffs = by_cycle.with_columns(
        step=f"try_subtract(cycle, lag(cycle) {by_cycle.over()})",
        differs=f"content != lag(content) {by_cycle.over()}",
    ).result()
    return diffs.groupBy(
        *UNIT_KEY, *aliased_columns(repeated_cycle="if(step = 0, cycle, NULL)")
    ).agg(
        *aliased_columns(
            n_rows="count(1)",
            first_cycle="min(cycle)",
            last_cycle="max(cycle)",
            n_missing="try_sum(greatest(step - 1, 0))",
            longest_gap="max(greatest(step - 1, 0))",
            conflicts="bool_or(step = 0 AND differs)",
        )
    )
