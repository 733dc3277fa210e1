"""Weighted k-means for many groups of points in one job.

Initial centres are chosen from many restarts on a small importance sample of each group (a
lightweight coreset: Bachem, Lucic and Krause, KDD 2018). Lloyd's algorithm then runs in Spark
over all points until convergence, so the result is a fixed point on the full dataset.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetlife.functions import moments
from fleetlife.functions.values import aliased_columns, double_literal, uniform_hash
from fleetlife.plans.batches import Columns, Model, Vectors, as_matrix, apply_per_group
from fleetlife.plans.checkpoints import materialize
from fleetlife.plans.lookups import Lookup

MAX_ITERATIONS = 1000

# Centre shifts below this are floating-point noise from a different summation order.
_CONVERGENCE_TOLERANCE = 1e-12

# Approximate total number of sample points processed across all restarts.
_RESTART_BUDGET = 40_000
_MIN_RESTARTS, _MAX_RESTARTS = 12, 100


@dataclass(frozen=True)
class Clustering:
    """Cluster centres, stored as one flattened array per group. Unused centres are infinite."""

    centres: Lookup

    def assign(self, points: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return ``keep`` plus each ``vector``'s nearest ``cluster`` and ``squared_distance``."""
        schema = "cluster int, squared_distance double"
        return Vectors.of(points, "vector").apply(
            self.centres, keep, _nearest_centre, schema
        )

    def improve(self, points: DataFrame) -> Clustering:
        """Run one Lloyd iteration and record each group's largest centre ``shift``.

        An empty cluster keeps its previous centre.
        """
        keys = self.centres.keys
        coordinates_df = (
            self.assign(points, [*keys, "vector", "weight"])
            .selectExpr(
                "*",
                "cluster * size(vector) AS first",
                "posexplode(vector) AS (axis, x)",
            )
            .selectExpr(*keys, "first + axis AS position", "x", "weight")
        )
        previous_df = self.centres.table.selectExpr(
            *keys, "posexplode(centres) AS (position, old)"
        )
        entries = "sort_array(collect_list(struct(position, coalesce(new, old) AS x)))"
        centres_df = (
            coordinates_df.unionByName(previous_df, allowMissingColumns=True)
            .groupBy(*keys, "position")
            .agg(
                *aliased_columns(
                    new=moments.weighted_mean("x", "weight"), old="max(old)"
                )
            )
            .groupBy(*keys)
            .agg(*aliased_columns(centres=f"{entries}.x", shift="max(abs(new - old))"))
        )
        return Clustering(Lookup(centres_df, keys))


def kmeans(
    points: DataFrame,
    keys: Sequence[str],
    k: int,
    sample_size: int = 4000,
    max_iterations: int = MAX_ITERATIONS,
) -> Clustering:
    """Cluster each group's ``vector`` column, weighting each row by ``weight``.

    Raises ``ArithmeticError`` if the centres do not converge within ``max_iterations``.
    """
    distinct_df = materialize(
        points.groupBy(*keys, "vector").agg(*aliased_columns(weight="sum(weight)"))
    ).rows
    initial_centres_df = apply_per_group(
        _build_coreset(distinct_df, keys, sample_size),
        keys,
        lambda sample: _fit_with_restarts(sample, k),
        "centres array<double>",
    )
    clustering = Clustering(Lookup(initial_centres_df, keys))
    for _ in range(max_iterations):
        clustering = clustering.improve(distinct_df)
        if clustering.centres.table.filter(
            f"shift > {double_literal(_CONVERGENCE_TOLERANCE)}"
        ).isEmpty():
            return clustering
    raise ArithmeticError(f"k-means was still moving after {max_iterations} iterations")


def _build_coreset(
    points: DataFrame, keys: Sequence[str], sample_size: int
) -> DataFrame:
    """Sample and reweight up to about ``3 * sample_size`` points per group.

    Points with a large weight or far from the mean are more likely to be sampled.
    """
    axis_aggs = aliased_columns(
        n_points="count(1)",
        total="sum(weight)",
        mean=moments.weighted_mean("x", "weight"),
        scatter=moments.weighted_scatter("x", "x", "weight"),
    )
    group_aggs = aliased_columns(
        n_points="max(n_points)",
        total="max(total)",
        mean="sort_array(collect_list(struct(position, mean))).mean",
        scatter="sum(abs(scatter))",
    )
    coordinates_df = points.selectExpr(
        *keys, "weight", "posexplode(vector) AS (position, x)"
    )
    stats_df = (
        coordinates_df.groupBy(*keys, "position")
        .agg(*axis_aggs)
        .groupBy(*keys)
        .agg(*group_aggs)
    )

    def compute_probabilities(stats: Model, values: np.ndarray) -> Columns:
        vectors, weights = values[:, :-1], values[:, -1]
        distance_ratio = np.square(vectors - stats["mean"]).sum(axis=1) / (
            stats["scatter"] or 1.0
        )
        importance = 1 / stats["n_points"] + weights * (
            1 / stats["total"] + distance_ratio
        )
        return {"chance": np.minimum(sample_size * importance, 1.0)}

    return (
        Vectors.of(points, "array_append(vector, double(weight))")
        .apply(
            Lookup(stats_df, keys),
            points.columns,
            compute_probabilities,
            "chance double",
        )
        .filter(f"{uniform_hash('vector')} < chance")
        .selectExpr(*keys, "vector", "weight / chance AS weight")
    )


def _nearest_centre(clustering: Model, vectors: np.ndarray) -> Columns:
    centres = np.reshape(clustering["centres"], (-1, vectors.shape[1]))
    distances = np.array(
        [np.square(vectors - centre).sum(axis=1) for centre in centres]
    )
    return {
        "cluster": distances.argmin(axis=0),
        "squared_distance": distances.min(axis=0),
    }


def _fit_with_restarts(sample: pa.Table, k: int) -> Columns:
    points, weights = as_matrix(sample["vector"]), sample["weight"].to_numpy()
    order = np.lexsort(points.T)
    points, weights = points[order], weights[order]
    if len(points) <= k:
        padding = np.full((k - len(points), points.shape[1]), np.inf)
        return {"centres": [np.vstack([points, padding]).ravel()]}

    rng = np.random.default_rng(0)
    n_restarts = np.clip(_RESTART_BUDGET // len(points), _MIN_RESTARTS, _MAX_RESTARTS)
    initial_labels = [
        _init_kmeans_plus_plus(points, weights, k, rng) for _ in range(n_restarts)
    ]
    # On tiny samples, random partition initialization finds optima that no seed points lead to.
    initial_labels += [rng.permutation(len(points)) % k for _ in range(n_restarts // 4)]
    _, centres = min(
        (_run_lloyd(points, weights, labels, k) for labels in initial_labels),
        key=itemgetter(0),
    )
    return {"centres": [centres.ravel()]}


def _init_kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Return initial cluster labels using k-means++ seeding."""
    distances = np.empty((0, len(points)))
    sampling_weights = weights
    for _ in range(k):
        centre = points[
            rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
        ]
        distances = np.vstack([distances, np.square(points - centre).sum(axis=1)])
        sampling_weights = weights * distances.min(axis=0)
    return distances.argmin(axis=0)


def _run_lloyd(
    points: np.ndarray, weights: np.ndarray, labels: np.ndarray, k: int
) -> tuple[float, np.ndarray]:
    """Run Lloyd's algorithm and return (cost, centres). An empty cluster gives infinite cost."""
    for _ in range(MAX_ITERATIONS):
        membership = (labels == np.arange(k)[:, None]) * weights
        cluster_weights = membership.sum(axis=1, keepdims=True)
        if not cluster_weights.all():
            return np.inf, points[:k]
        centres = membership @ points / cluster_weights
        new_labels = (np.square(centres).sum(axis=1) - 2 * points @ centres.T).argmin(
            axis=1
        )
        if np.array_equal(new_labels, labels):
            break
        labels = new_labels
    return weights @ np.square(points - centres[labels]).sum(axis=1), centres
