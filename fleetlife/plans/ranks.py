"""Exact rank correlations of many features with one column ``y``, per dataset.

Ties get their average rank, so a feature's ranks can be derived from its value counts.
Ranks are centred on zero, which reduces their co-moments to plain sums.

``y`` is ranked separately for each feature, over the rows where that feature is present. It is
first ranked locally within *ranges* of consecutive values. Local and global ranks differ by a
constant offset per range, so only a few partial sums per range need to be sorted globally.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from fleetlife.functions.values import array_expr, finite, aliased_columns
from fleetlife.plans import sizing
from fleetlife.plans.batches import Columns, Vectors, group_row_indices, apply_per_group
from fleetlife.plans.checkpoints import materialize, checkpoint_to_parquet
from fleetlife.plans.chunks import split_groups
from fleetlife.plans.features import to_long
from fleetlife.plans.lookups import Lookup
from fleetlife.plans.quantiles import with_cumulative_counts

_FEATURE_KEYS = ("dataset", "position")
_CENTRED_RANK = "n_before + (n - n_total) / 2"

# Two doubles: a value and its rank.
_BYTES_PER_VALUE = 16

# Rows per pre-aggregation batch. Larger batches combine more duplicate values.
_BLOCK_ROWS = 100_000
_MAX_RANGE_SIZE = 50_000


def rank_comoments(df: DataFrame, features: Sequence[str], y: str) -> DataFrame:
    """Compute ``n``, ``sxx``, ``syy`` and ``sxy`` of the ranks per ``dataset`` and ``position``.

    ``df`` is scanned once. Individual values are shuffled only for features whose cardinality
    is too high to broadcast their ranks.
    """
    feature_exprs = {
        f"x_{position}": f"if({y} IS NULL, NULL, {finite(f'double({x})')})"
        for position, x in enumerate(features)
    }
    table = checkpoint_to_parquet(
        df.select("dataset", *aliased_columns(y=y, **feature_exprs)), "ranked"
    )
    ranks = _value_ranks(table, list(feature_exprs))
    broadcast_positions = _positions_to_broadcast(ranks, len(features))
    join_positions = [
        position
        for position in range(len(features))
        if position not in broadcast_positions
    ]
    strategies = [
        (_range_rank_sums_by_broadcast, broadcast_positions),
        (_range_rank_sums_by_join, join_positions),
    ]
    parts = [
        compute_sums(table, ranks, positions)
        for compute_sums, positions in strategies
        if positions
    ]

    range_sums = reduce(DataFrame.unionByName, parts).withColumnRenamed("y", "x")
    aggregates = aliased_columns(
        n="sum(n)",
        syy=f"sum(squares + n * power({_CENTRED_RANK}, 2))",
        sxy=f"sum(products + ranks * ({_CENTRED_RANK}))",
    )
    y_moments = (
        with_cumulative_counts(materialize(range_sums), _FEATURE_KEYS)
        .groupBy(*_FEATURE_KEYS)
        .agg(*aggregates)
    )
    x_moments = ranks.groupBy(*_FEATURE_KEYS).agg(
        *aliased_columns(sxx="sum(n * rank * rank)")
    )
    return y_moments.join(x_moments, list(_FEATURE_KEYS), "left")


def _value_ranks(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count ``n`` and centred ``rank`` of each distinct value ``x`` per feature."""

    def count_batch(values: np.ndarray) -> Columns:
        x, n = zip(*(np.unique(x[~np.isnan(x)], return_counts=True) for x in values.T))
        position = np.repeat(np.arange(len(x)), [len(distinct) for distinct in x])
        return {"position": position, "x": np.concatenate(x), "n": np.concatenate(n)}

    schema = "position int, x double, n bigint"
    partial_counts = Vectors.of_columns(table, columns).summarize(
        ["dataset"], count_batch, schema, _BLOCK_ROWS
    )
    counts = materialize(
        partial_counts.groupBy(*_FEATURE_KEYS, "x").agg(*aliased_columns(n="sum(n)"))
    )
    cumulative_df = with_cumulative_counts(counts, _FEATURE_KEYS)
    return materialize(
        cumulative_df.selectExpr(*_FEATURE_KEYS, "x", "n", f"{_CENTRED_RANK} AS rank")
    ).rows


def _positions_to_broadcast(ranks: DataFrame, n_features: int) -> list[int]:
    """Return the positions of the lowest-cardinality features that together fit one broadcast."""
    cardinality = dict.fromkeys(range(n_features), 0)
    cardinality.update(ranks.groupBy("position").count().collect())
    sorted_positions = sorted(cardinality, key=cardinality.get)
    cumulative_bytes = accumulate(
        _BYTES_PER_VALUE * cardinality[position] for position in sorted_positions
    )
    limit = sizing.broadcast_limit(ranks.sparkSession)
    return sorted(
        position
        for position, total in zip(sorted_positions, cumulative_bytes)
        if total <= limit
    )


def _range_rank_sums_by_broadcast(
    table: DataFrame, ranks: DataFrame, positions: list[int]
) -> DataFrame:
    """Return the first ``y``, count ``n`` and feature rank sum ``ranks`` per feature and range.

    The ranks of ``y`` are centred within each range. ``squares`` is their sum of squares, and
    ``products`` is the sum of their products with the feature's ranks.
    """
    count_cols, sum_cols = (
        [f"{name}_{position}" for position in positions] for name in ("n", "ranks")
    )

    def sum_ranks(rank_matrix: np.ndarray, group_sizes: np.ndarray) -> Columns:
        is_present = ~np.isnan(rank_matrix)
        starts = group_sizes.cumsum() - group_sizes
        n = np.add.reduceat(is_present, starts, dtype=float)
        rank_sums = np.add.reduceat(np.where(is_present, rank_matrix, 0.0), starts)
        return dict(zip([*count_cols, *sum_cols], [*n.T, *rank_sums.T]))

    def summarize_range(chunk: pa.Table) -> Columns:
        chunk = chunk.sort_by("y")
        n, rank_sums = (
            np.array([chunk[x].to_numpy() for x in names])
            for names in (count_cols, sum_cols)
        )
        y_ranks = n.cumsum(axis=1) - (n + n.sum(axis=1, keepdims=True)) / 2
        return {
            "position": positions,
            "y": [chunk["y"][0].as_py()] * len(positions),
            "n": n.sum(axis=1).astype(np.int64),
            "ranks": rank_sums.sum(axis=1),
            "squares": (n * y_ranks**2).sum(axis=1),
            "products": (rank_sums * y_ranks).sum(axis=1),
        }

    keys = ["dataset", "y"]
    schema = ", ".join(f"{name} double" for name in [*count_cols, *sum_cols])
    partial_sums = _build_rank_vectors(table, ranks, positions).summarize_many(
        keys, sum_ranks, schema, _BLOCK_ROWS
    )
    aggregates = [F.sum(name).alias(name) for name in [*count_cols, *sum_cols]]
    sums_by_y = checkpoint_to_parquet(
        partial_sums.groupBy(*keys).agg(*aggregates), "rank-sums"
    )
    max_rows = min(
        sizing.chunk_rows(table.sparkSession, sums_by_y.count()), _MAX_RANGE_SIZE
    )
    chunks = split_groups(sums_by_y, ["dataset"], ["y"], max_rows=max_rows)
    summary_schema = (
        f"position int, y {dict(table.dtypes)['y']}, n bigint, "
        "ranks double, squares double, products double"
    )
    return apply_per_group(
        chunks.rows, ["dataset", "_chunk"], summarize_range, summary_schema
    ).drop("_chunk")


def _build_rank_vectors(
    table: DataFrame, ranks: DataFrame, positions: list[int]
) -> Vectors:
    """Map the selected features in each row to their ranks, with NaN for missing values."""
    selected_ranks = (
        ranks.filter(ranks.position.isin(positions)).drop("n").toArrow().sort_by("x")
    )
    grouped = selected_ranks.group_by(list(_FEATURE_KEYS), use_threads=False)
    rank_lists = grouped.aggregate([("x", "list"), ("rank", "list")])
    ranks_by_feature = {
        (dataset.as_py(), position.as_py()): np.array([x.values, rank.values])
        for dataset, position, x, rank in zip(
            *rank_lists.select([*_FEATURE_KEYS, "x_list", "rank_list"])
        )
    }
    broadcast_ranks = table.sparkSession.sparkContext.broadcast(ranks_by_feature)
    values = Vectors.of_columns(table, [f"x_{position}" for position in positions])
    read_values = values.read

    def read_ranks(batch: pa.RecordBatch) -> np.ndarray:
        matrix = read_values(batch)
        for row_indices in group_row_indices(batch, ["dataset"]):
            dataset = batch["dataset"][row_indices[0]].as_py()
            for position, column in zip(positions, matrix.T):
                valid_indices = row_indices[~np.isnan(column[row_indices])]
                if len(valid_indices):
                    x, rank = broadcast_ranks.value[dataset, position]
                    column[valid_indices] = rank[
                        np.searchsorted(x, column[valid_indices])
                    ]
        return matrix

    return Vectors(table, ("dataset", *values.inputs), read_ranks)


def _range_rank_sums_by_join(
    table: DataFrame, ranks: DataFrame, positions: list[int]
) -> DataFrame:
    """Like :func:`_range_rank_sums_by_broadcast` for any cardinality, with one range per ``y``."""
    long_df = to_long(
        table, [f"x_{position}" for position in positions], ["dataset", "y"]
    )
    reindexed_df = long_df.withColumn(
        "position", expr(f"{array_expr(map(str, positions))}[position]")
    )
    pair_counts = reindexed_df.groupBy(*_FEATURE_KEYS, "x", "y").agg(
        *aliased_columns(n="count(x)")
    )
    selected_ranks = ranks.filter(ranks.position.isin(positions))
    return (
        Lookup(selected_ranks, [*_FEATURE_KEYS, "x"], matches="n")
        .join(pair_counts, identity=["y"])
        .groupBy(*_FEATURE_KEYS, "y")
        .agg(
            *aliased_columns(
                n="sum(n)", ranks="sum(n * rank)", squares="0D", products="0D"
            )
        )
    )
