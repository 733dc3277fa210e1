"""Unpivot feature columns to long format so they can be processed uniformly.

In *long format*, each row holds one value ``x`` and the ``position`` of its feature in the list.
A single small aggregate over long rows stays within whole-stage code generation, whereas hundreds
of wide aggregates would not. Long rows are never shuffled, because each task performs a partial
aggregation first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fleetlife.functions.values import (
    finite,
    name_at,
    aliased_columns,
    double_array_expr,
)


def to_long(
    rows: DataFrame, features: Sequence[str], id_cols: Sequence[str]
) -> DataFrame:
    """Unpivot features to rows of ``id_cols``, ``position`` and ``x`` (null if not finite)."""
    exploded_df = rows.selectExpr(
        *id_cols, f"posexplode({double_array_expr(features)}) AS (position, x)"
    )
    return exploded_df.selectExpr(*id_cols, "position", f"{finite('x')} AS x")


def feature_name_expr(
    features: Sequence[str], position: str = "position", alias: str = "feature"
) -> str:
    """Return a SQL select expression that maps a position to its feature name."""
    return f"{name_at(position, features)} AS {alias}"


def aggregate_per_feature(
    rows: DataFrame, keys: Sequence[str], features: Sequence[str], **aggregates: str
) -> DataFrame:
    """Return ``keys``, ``position``, ``feature`` and the aggregates for each group and feature.

    The aggregates are SQL expressions over ``x``, ``position`` and any column of ``rows``.
    """
    id_cols = [name for name in rows.columns if name in keys or name not in features]
    aggregated_df = (
        to_long(rows, features, id_cols)
        .groupBy(*keys, "position")
        .agg(*aliased_columns(**aggregates))
    )
    return aggregated_df.selectExpr("*", feature_name_expr(features))


def dataset_feature_grid(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return all (``dataset``, ``position``) pairs, so those with no data keep a result row."""
    datasets_df = rows.select("dataset").distinct()
    return datasets_df.selectExpr(
        "dataset", f"explode(sequence(0, {len(features) - 1})) AS position"
    )


def to_arrays(rows: DataFrame, keys: Sequence[str], *columns: str) -> DataFrame:
    """Collect ``columns`` into arrays ordered by ``position``, returning one row per group."""
    entries = f"sort_array(collect_list(struct(position, {', '.join(columns)})))"
    collected_df = rows.groupBy(*keys).agg(*aliased_columns(entries=entries))
    return collected_df.selectExpr(
        *keys, *[f"entries.{name} AS {name}" for name in columns]
    )
