"""Grouped k-nearest-neighbour (kNN) search using a grid index instead of a cross join.

Each group's reference points are indexed on a grid along their principal axes, with a few hundred
points per cell regardless of group size. Oversized cells are recursively subdivided.
A query searches its own cell first, which bounds the distance to its k-th neighbour. It then
probes every other cell within ``reach`` times that bound. The number of probed cells is not
capped: ``reach=1`` is an exact search, and smaller values prune distant cells, which rarely
contain a neighbour. :func:`approximate_neighbours` tunes ``reach`` on a sample of the queries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fleetlife.functions.values import aliased_columns, double_literal, uniform_hash
from fleetlife.plans.batches import (
    Columns,
    Model,
    Vectors,
    expand_rows,
    apply_per_group,
)
from fleetlife.plans.checkpoints import materialize
from fleetlife.plans.lookups import Lookup, join_lookup
from fleetlife.plans.matrices import (
    gram_entries,
    gram_matrix,
    mean_and_covariance,
    principal_axes,
)
from fleetlife.plans.sizing import parallelism

CELL_POINTS = 512

# Subdivide cells that exceed the target size by this factor, up to the maximum depth.
_CELL_OVERFLOW_FACTOR = 4
_MAX_DEPTH = 8

# Cells that are still oversized are compared in blocks of about this size, in separate tasks.
_BLOCK_POINTS = 2048

# Reach values to try before falling back to exact search, and the query sample size per trial.
_CANDIDATE_RADIUS_FACTORS = (0.3, 0.4, 0.5, 0.7)
_TRIAL_QUERIES = 1000

# A trial must exceed its accuracy target by this many standard errors.
_MARGIN = 4

_GRID_SCHEMA = (
    "mean array<double>, axes array<double>, stds array<double>, slices array<int>"
)


def nearest_neighbours(
    queries: DataFrame,
    reference_df: DataFrame,
    keys: Sequence[str],
    k: int,
    reach: float = 1.0,
    cell_points: int = CELL_POINTS,
) -> DataFrame:
    """Return the ``k`` nearest reference points in each query's group by Euclidean ``distance``.

    Both inputs have ``keys``, an integer ``id`` and a ``vector``. The result has ``keys``, the
    query's ``id``, ``neighbour_id``, ``distance`` and ``rank``; ties go to the smaller id.
    ``reference_df`` is shuffled by vector, so materialize it to keep the vectors deterministic.
    """
    return _GridIndex(reference_df, keys, k, cell_points).search(queries, reach)


@dataclass(frozen=True)
class AccuracyTarget:
    """Accuracy requirements for an approximate search.

    Recall must be at least ``min_recall``. For a fraction ``min_share`` of the queries, the
    distance to the farthest returned neighbour must be at most ``max_stretch`` times the exact one.
    """

    min_recall: float = 0.9
    max_stretch: float = 1.15
    min_share: float = 0.9


def approximate_neighbours(
    queries: DataFrame,
    reference_df: DataFrame,
    keys: Sequence[str],
    k: int,
    accuracy: AccuracyTarget = AccuracyTarget(),
    cell_points: int = CELL_POINTS,
) -> DataFrame:
    """Like :func:`nearest_neighbours`, using the smallest reach that meets the accuracy target.

    Each candidate reach is evaluated against the exact search on a hash sample of the queries.
    Falls back to exact search if none meets the target with a sufficient margin.
    """
    index = _GridIndex(reference_df, keys, k, cell_points)
    materialized = materialize(queries)
    if not index.grids:
        # With one cell per group, every reach gives the same result.
        return index.search(materialized.rows, 1.0)
    sample = materialized.rows.filter(
        f"{uniform_hash(*keys, 'id')} * {materialized.n_rows} < {_TRIAL_QUERIES}"
    )

    def search_sample(reach: float, alias: str) -> DataFrame:
        summary = "struct(max(distance) AS farthest, collect_list(neighbour_id) AS ids)"
        return (
            index.search(sample, reach)
            .groupBy(*keys, "id")
            .agg(expr(summary).alias(alias))
        )

    def exceeds_target_expr(metric: str, target: float) -> str:
        standard_error = (
            f"sqrt(try_divide({double_literal(target * (1 - target))}, count(1)))"
        )
        return (
            f"avg({metric}) > {double_literal(target)} + {_MARGIN} * {standard_error}"
        )

    exact_df = materialize(search_sample(1.0, "exact")).rows
    recall = "size(array_intersect(tried.ids, exact.ids)) / size(exact.ids)"
    is_close = f"int(tried.farthest <= {double_literal(accuracy.max_stretch)} * exact.farthest)"
    targets = {recall: accuracy.min_recall, is_close: accuracy.min_share}
    meets_targets = " AND ".join(
        exceeds_target_expr(*target) for target in targets.items()
    )
    for reach in _CANDIDATE_RADIUS_FACTORS:
        if (
            search_sample(reach, "tried")
            .join(exact_df, [*keys, "id"])
            .selectExpr(meets_targets)
            .first()[0]
        ):
            return index.search(materialized.rows, reach)
    return index.search(materialized.rows, 1.0)


class _GridIndex:
    """A hierarchical grid index over reference points, reusable across searches."""

    def __init__(
        self, reference_df: DataFrame, keys: Sequence[str], k: int, cell_points: int
    ) -> None:
        self.keys, self.k = list(keys), k
        self._cell = [*keys, "cell"]
        self._point = [*keys, "id", "vector", "0L AS cell"]
        # Among duplicate vectors, only the k smallest ids can be returned as neighbours.
        pruned_df = _top_k_per_key(
            reference_df.selectExpr(*self._point), [*keys, "vector"], "id", k
        ).drop("rank")
        self.grids, indexed_df = _build_index(pruned_df, self._cell, cell_points)
        self._blocks = _blocks(indexed_df, self._cell)

    def search(self, queries: DataFrame, reach: float) -> DataFrame:
        keys, k, grids = self.keys, self.k, self.grids
        queries = _assign_to_subcells(
            queries.selectExpr(*self._point), grids, "vector", _find_containing_cells
        )
        same_cell_matches = _select_k_nearest(self._visit(queries), keys, k)
        if not grids:
            return same_cell_matches

        same_cell_matches = materialize(same_cell_matches).rows
        bounds = same_cell_matches.filter(f"rank = {k}").select(*keys, "id", "distance")
        radius = (
            f"coalesce(distance * {double_literal(reach)}, double('inf')) AS radius"
        )
        bounded_queries = queries.join(bounds, [*keys, "id"], "left")
        root_queries = bounded_queries.selectExpr(*self._point, radius, "cell AS home")
        probes = _assign_to_subcells(
            root_queries, grids, "array_append(vector, radius)", _cells_within_radius
        )
        other_cell_matches = self._visit(probes.filter("cell != home"))
        return _select_k_nearest(
            same_cell_matches.drop("rank").unionByName(other_cell_matches), keys, k
        )

    def _visit(self, queries: DataFrame) -> DataFrame:
        return _search_candidates(
            _blocks(queries, self._cell), self._blocks, self.keys, self.k
        )


def _build_index(
    reference_df: DataFrame, cell_keys: Sequence[str], cell_points: int
) -> tuple[list[Lookup], DataFrame]:
    """Return the grids for each level and the reference points assigned to their leaf cells."""
    grids = []
    reference_df = materialize(reference_df).rows
    while len(grids) < _MAX_DEPTH:
        limit = cell_points * (_CELL_OVERFLOW_FACTOR if grids else 1)
        oversized_cells = Lookup(
            reference_df.groupBy(*cell_keys).count().filter(f"count > {limit}"),
            cell_keys,
        )
        if oversized_cells.n_rows == 0:
            break
        moments = gram_entries(
            Vectors.of(oversized_cells.join(reference_df, "left_semi"), "vector"),
            cell_keys,
        )
        grids_df = apply_per_group(
            moments, cell_keys, partial(_fit_grid, cell_points), _GRID_SCHEMA
        )
        grids.append(Lookup(grids_df, cell_keys))
        reference_df = _assign_to_subcells(
            reference_df, grids[-1:], "vector", _find_containing_cells
        )
    return grids, reference_df


def _assign_to_subcells(
    points: DataFrame,
    grids: Sequence[Lookup],
    vector_expr: str,
    find_cells: Callable[..., Columns],
) -> DataFrame:
    """Reassign the points of each subdivided cell to their matching subcells (``part``)."""
    for grid in grids:
        assigned_df = Vectors.of(points, vector_expr).apply(
            grid, points.columns, find_cells, "part bigint"
        )
        subcell_id = expr("if(part IS NULL, cell, xxhash64(cell, part))")
        points = assigned_df.withColumn("cell", subcell_id).drop("part")
    return materialize(points).rows


def _top_k_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str, k: int
) -> DataFrame:
    """Return the top ``k`` rows per key. Spark applies the limit per task before the shuffle."""
    rank = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by})"
    return df.selectExpr("*", f"{rank} AS rank").filter(f"rank <= {k}")


def _select_k_nearest(candidates: DataFrame, keys: Sequence[str], k: int) -> DataFrame:
    return _top_k_per_key(candidates, [*keys, "id"], "distance, neighbour_id", k)


def _blocks(points: DataFrame, cell_keys: Sequence[str]) -> DataFrame:
    """Pack each cell's points into blocks of bounded size, one row per block."""
    block_counts = points.groupBy(*cell_keys).agg(
        *aliased_columns(n_blocks=f"ceil(count(1) / {_BLOCK_POINTS})")
    )
    return (
        join_lookup(points, block_counts.filter("n_blocks > 1"), cell_keys)
        .groupBy(
            *cell_keys,
            *aliased_columns(block="pmod(xxhash64(id), coalesce(n_blocks, 1))"),
        )
        .agg(*aliased_columns(points="collect_list(struct(id, vector))"))
        .selectExpr(
            *cell_keys, "block", "points.id AS ids", "flatten(points.vector) AS vectors"
        )
    )


def _search_candidates(
    query_blocks: DataFrame, reference_blocks: DataFrame, keys: Sequence[str], k: int
) -> DataFrame:
    """Return each query's top ``k`` candidates from every reference block in its probed cells."""
    renames = {name: f"library_{name}" for name in ("block", "ids", "vectors")}
    pairs = query_blocks.join(
        reference_blocks.withColumnsRenamed(renames).hint("merge"), [*keys, "cell"]
    )
    repartitioned_df = pairs.repartition(
        parallelism(pairs.sparkSession), *keys, "cell", "block", "library_block"
    )
    schema = "id bigint, neighbour_id bigint, distance double"
    return expand_rows(
        repartitioned_df, keys, lambda pair: _compare_blocks(pair, k), schema
    )


def _compare_blocks(pair: pa.RecordBatch, k: int) -> Columns:
    ids, vectors, ref_ids, ref_vectors = (
        pair[name][0].values.to_numpy()
        for name in ("ids", "vectors", "library_ids", "library_vectors")
    )
    id_order = np.argsort(ref_ids)
    ref_ids = ref_ids[id_order]
    ref_vectors = ref_vectors.reshape(len(id_order), -1)[id_order]
    vectors = vectors.reshape(len(ids), -1)
    centred = ref_vectors - ref_vectors[0]
    scores = np.square(centred).sum(axis=1) - 2 * (vectors - ref_vectors[0]) @ centred.T
    nearest = np.empty((len(ids), min(k, len(ref_vectors))), dtype=int)
    for rank in range(nearest.shape[1]):
        nearest[:, rank] = scores.argmin(axis=1)
        scores[np.arange(len(ids)), nearest[:, rank]] = np.inf
    return {
        "id": np.repeat(ids, nearest.shape[1]),
        "neighbour_id": ref_ids[nearest].ravel(),
        "distance": np.linalg.norm(
            ref_vectors[nearest] - vectors[:, None], axis=2
        ).ravel(),
    }


def _fit_grid(cell_points: int, entries: pa.Table) -> Columns:
    """Fit a grid by halving the widest bins until cells average at most ``cell_points`` points."""
    gram = gram_matrix(entries)
    mean, covariance = mean_and_covariance(gram)
    variances, axes = principal_axes(covariance)
    stds = np.sqrt(variances)
    n_bins = np.ones(len(mean), dtype=np.int64)
    while n_bins.prod() * cell_points < gram[0, 0]:
        n_bins[np.argmax(stds / n_bins)] *= 2
    return {"mean": [mean], "axes": [axes.ravel()], "stds": [stds], "slices": [n_bins]}


def _sliced_axes(
    grid: Model, vectors: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the projected coordinates and normal-quantile split points for each binned axis."""
    axes = np.reshape(grid["axes"], (vectors.shape[1], -1))
    for axis, std, n_bins in zip(axes, grid["stds"], grid["slices"]):
        if n_bins > 1:
            splits = [NormalDist().inv_cdf(i / n_bins) for i in range(1, n_bins)]
            yield ((vectors - grid["mean"]) * axis).sum(axis=1), std * np.array(splits)


def _find_containing_cells(grid: Model, vectors: np.ndarray) -> Columns:
    cell = np.zeros(len(vectors), dtype=np.int64)
    for coordinates, splits in _sliced_axes(grid, vectors):
        cell = cell * (len(splits) + 1) + np.searchsorted(splits, coordinates)
    return {"part": cell}


def _cells_within_radius(grid: Model, vectors_with_radius: np.ndarray) -> Columns:
    """Find the cells within each vector's search radius, expanding one axis at a time."""
    vectors = vectors_with_radius[:, :-1]
    radius = vectors_with_radius[:, -1]
    source = np.arange(len(vectors))
    cell = np.zeros(len(vectors), np.int64)
    remaining_sq_dist = radius**2
    for coordinates, splits in _sliced_axes(grid, vectors):
        x = coordinates[source]
        axis_radius = np.sqrt(np.maximum(remaining_sq_dist, 0.0))
        first_bin = np.searchsorted(splits, x - axis_radius)
        n_bins = np.searchsorted(splits, x + axis_radius, side="right") - first_bin + 1
        parent = np.repeat(np.arange(len(source)), n_bins)
        bin_index = (
            first_bin[parent]
            + np.arange(len(parent))
            - (n_bins.cumsum() - n_bins)[parent]
        )
        edges = np.concatenate([[-np.inf], splits, [np.inf]])
        gap = x[parent] - np.clip(x[parent], edges[bin_index], edges[bin_index + 1])
        source = source[parent]
        remaining_sq_dist = remaining_sq_dist[parent] - gap**2
        cell = cell[parent] * (len(splits) + 1) + bin_index
    return {"source": source, "part": cell}
