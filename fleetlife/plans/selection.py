"""Exact quantiles for columns of any cardinality, using selection instead of a full sort.

The first scan builds a quantile sketch per group, which gives a narrow *bracket* around each
requested quantile (Floyd and Rivest, 1975). The second scan counts each distinct value inside the
brackets, and aggregates all values between two brackets into a single bin. Under 1% of the values
are shuffled and sorted, but the counts still give each of those its exact rank.

The sketches are approximate, so a quantile may fall outside its bracket. The exact ranks reveal
this, and the search is retried with wider brackets. Results never depend on the sketches.

If every feature is quantised, the first scan produces exact value counts and no other is needed.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from fleetlife.functions.values import (
    array_expr,
    aliased_columns,
    double_literal,
    double_array_expr,
)
from fleetlife.plans.batches import Columns, Model, Vectors
from fleetlife.plans.checkpoints import Materialized, materialize
from fleetlife.plans.lookups import Lookup
from fleetlife.plans.marks import sketch, sorted_columns
from fleetlife.plans.quantiles import place_of, quantile, with_cumulative_counts

# The margin is a bracket's half-width as a fraction of all values, equal to one sketch interval.
_N_MARKS = 1000
_MARGIN = 0.001
_WIDENING = 4

# Groups with at most this many values are too small to justify a third scan.
_FEW_VALUES = 5000


@dataclass(frozen=True)
class QuantileSelection:
    """The ``quantiles`` per group and ``position``, and the binned ``counts`` they derive from.

    Each row of ``counts`` summarises ``n_rows`` rows with ``n`` values from ``x`` to ``last_x``.
    """

    quantiles: Lookup
    counts: DataFrame


def select_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    probs: Mapping[str, float],
    limits: Sequence[str] = (),
) -> QuantileSelection:
    """Compute linearly interpolated quantiles of each feature's finite values, one column per name.

    ``limits`` are SQL expressions such as ``"{q3} + 1"`` that are monotonic in each quantile. No
    bin in the returned counts spans a limit. ``rows`` is scanned once if all features are
    quantised. Otherwise it is scanned twice, and a third time if a quantile lies in a gap so wide
    that a limit's bracket would cover too many values. Rows with a null key are excluded.
    """
    feature_keys = [*keys, "position"]
    margin = _MARGIN
    valid_df = rows.dropna(subset=list(keys))
    sketches = sketch(valid_df, keys, features, _N_MARKS)
    if sketches.is_tallied:
        counts = _stored(sketches.value_counts().withColumn("last_x", col("x")), keys)
        quantiles = Lookup(
            _compute_and_check_quantiles(counts, feature_keys, probs, ()),
            feature_keys,
            "n_counts",
        )
        return QuantileSelection(quantiles, counts.rows)

    sketch_df = sketches.marks()
    count_bins = partial(_counts, valid_df, keys, features)
    exact_limits = [limit.format(**{name: name for name in probs}) for limit in limits]
    while True:
        counts = count_bins(_with_brackets(sketch_df, probs, limits, margin))
        quantiles = Lookup(
            _compute_and_check_quantiles(counts, feature_keys, probs, exact_limits),
            feature_keys,
            "n_counts",
        )
        checks_df = quantiles.table.selectExpr(
            "bool_or(is_missed)", "bool_or(is_straddled)"
        )
        quantile_missed, bin_spans_limit = checks_df.first()
        if not quantile_missed:
            break
        margin *= _WIDENING
    if bin_spans_limit:
        limit_edges = expr(array_expr(f"{limit}, {limit}" for limit in exact_limits))
        counts = count_bins(quantiles.table.withColumn("edges", limit_edges))
    return QuantileSelection(quantiles, counts.rows)


def _with_brackets(
    sketches: DataFrame,
    probs: Mapping[str, float],
    limits: Sequence[str],
    margin: float,
) -> DataFrame:
    """Add ``edges``, the estimated lower and upper bounds of each quantile and limit."""

    def sketch_value_expr(index: int) -> str:
        if 0 <= index < _N_MARKS:
            return f"marks[{index}]"
        return double_literal(math.copysign(sys.float_info.max, index))

    def edge_expr(prob: float, sign: int) -> str:
        # In small groups, the two values adjacent to a quantile can fall outside the margin.
        index = sign * math.ceil(sign * ((prob + sign * margin) * _N_MARKS - 0.5))
        return f"if(n * {double_literal(margin)} >= 4, {sketch_value_expr(index)}, {sketch_value_expr(sign * _N_MARKS)})"

    edges = [edge_expr(prob, sign) for prob in probs.values() for sign in (-1, 1)]
    bound_combinations = list(product(*zip(edges[::2], edges[1::2]))) if limits else []
    for limit in limits:
        values = ", ".join(
            limit.format(**dict(zip(probs, bounds))) for bounds in bound_combinations
        )
        low = f"least({values})"
        high = f"greatest({values})"
        n_in_bracket = (
            f"size(array_distinct(filter(marks, x -> x >= {low} AND x <= {high})))"
        )
        edges += [
            low,
            f"if({n_in_bracket} > {_N_MARKS // 50} AND n > {_FEW_VALUES}, {low}, {high})",
        ]
    return sketches.withColumn("edges", expr(array_expr(edges)))


def _counts(
    rows: DataFrame, keys: Sequence[str], features: Sequence[str], brackets: DataFrame
) -> Materialized:
    """Count each distinct value inside a bracket, and each range between brackets as one bin."""
    edges_by_position = "sort_array(collect_list(struct(position, edges))).edges"
    edges = brackets.groupBy(*keys).agg(
        *aliased_columns(edges=edges_by_position, n="max(n_group_rows)")
    )
    schema = (
        "position int, stretch int, own double, x double, last_x double, n_rows bigint"
    )
    aggregates = aliased_columns(x="min(x)", last_x="max(last_x)", n_rows="sum(n_rows)")
    counts = (
        Vectors.of(rows, double_array_expr(features))
        .apply(Lookup(edges, keys, matches="n"), keys, _count_batch, schema)
        .groupBy(*keys, "position", "stretch", "own")
        .agg(*aggregates)
    )
    return _stored(counts, keys)


def _stored(counts: DataFrame, keys: Sequence[str]) -> Materialized:
    summary_cols = ["if(x IS NULL, 0, n_rows) AS n", "x", "last_x", "n_rows"]
    return materialize(counts.selectExpr(*keys, "position", *summary_cols))


def _count_batch(brackets: Model, values: np.ndarray) -> Columns:
    """Split each sorted column into bins and count their rows. The last holds missing values."""
    column_bins = []
    for position, (x, edges) in enumerate(
        zip(sorted_columns(values), brackets["edges"])
    ):
        lows, highs = np.array(edges, float).reshape(-1, 2).T
        is_start = np.zeros(len(x) + 1, bool)
        for start, stop in zip(
            np.searchsorted(x, lows), np.searchsorted(x, highs, side="right")
        ):
            is_start[start : stop + 1] = True
        is_start[1:-1] &= x[1:] != x[:-1]
        is_start[[0, -1]] = True

        starts = np.flatnonzero(is_start)
        bin_min = np.append(x[starts[:-1]], np.nan)
        bin_max = np.append(x[starts[1:] - 1], np.nan)
        n_opened = (bin_min[:, None] >= lows).sum(1)
        n_closed = (bin_min[:, None] > highs).sum(1)
        exact_values = np.where(n_opened > n_closed, bin_min, np.nan)
        range_ids = np.append(n_closed[:-1], -1)
        sizes = np.diff(starts, append=len(values))
        column_bins.append(
            (
                np.full(len(starts), position),
                range_ids,
                exact_values,
                bin_min,
                bin_max,
                sizes,
            )
        )
    names = ("position", "stretch", "own", "x", "last_x", "n_rows")
    bins = dict(zip(names, map(np.concatenate, zip(*column_bins))))
    return {**bins, "source": np.zeros_like(bins["position"])}


def _compute_and_check_quantiles(
    counts: Materialized,
    keys: Sequence[str],
    probs: Mapping[str, float],
    limits: Sequence[str],
) -> DataFrame:
    """Compute the quantiles and flag whether a multi-value bin contains a quantile or a limit."""
    contains_quantile = " OR ".join(
        f"n_before <= ceil({rank}) AND floor({rank}) < n_before + n"
        for rank in map(place_of, probs.values())
    )
    aggregates = aliased_columns(
        **{name: quantile(prob) for name, prob in probs.items()},
        is_missed=f"bool_or(x < last_x AND ({contains_quantile}))",
        lumps="collect_list(if(x < last_x, struct(x, last_x), NULL))",
        n_group_rows="sum(n_rows)",
        n_counts="count(1)",
    )
    contains_limit = " OR ".join(
        f"lump.x <= {limit} AND {limit} <= lump.last_x" for limit in limits
    )
    bin_spans_limit = (
        f"exists(lumps, lump -> {contains_limit or 'false'}) AS is_straddled"
    )
    quantiles_df = with_cumulative_counts(counts, keys).groupBy(*keys).agg(*aggregates)
    return quantiles_df.selectExpr("*", bin_spans_limit).drop("lumps")
