"""Second moments of many columns, computed in one scan."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetlife.functions.moments import COMOMENT_COLUMNS, pooled_comoments
from fleetlife.functions.values import aliased_columns, double_array_expr
from fleetlife.plans.batches import Columns, Vectors
from fleetlife.plans.features import feature_name_expr
from fleetlife.schema import UNIT_KEY

PAIR_KEYS = ("position_a", "position_b")

_COMOMENT_SCHEMA = (
    "n bigint, mean_x double, mean_y double, sxx double, syy double, sxy double"
)
_PAIR_SCHEMA = f"position_a int, position_b int, {_COMOMENT_SCHEMA}"

# A ratio of centred to uncentred sum of squares below this indicates catastrophic cancellation.
_CANCELLATION_THRESHOLD = 1e-3


def pair_comoments(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    pairs: Sequence[tuple[int, int]],
) -> DataFrame:
    """Compute per-group co-moments for pairs of feature positions over pairwise-complete rows."""
    a, b = np.array(pairs, dtype=np.int32).reshape(-1, 2).T
    vectors = Vectors.of(df, double_array_expr(features))
    partial_df = vectors.summarize(
        keys, lambda values: _comoments(values, a, b), _PAIR_SCHEMA
    )
    return pool_pair_comoments(partial_df, keys)


def pool_pair_comoments(comoments_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Combine the pairwise co-moments of disjoint sets of rows."""
    return comoments_df.groupBy(*keys, *PAIR_KEYS).agg(
        *aliased_columns(**pooled_comoments())
    )


def comoments_per_feature(
    df: DataFrame, keys: Sequence[str], features: Sequence[str], y: str
) -> DataFrame:
    """Compute co-moments with ``y`` for each group, ``position`` and ``feature``.

    ``largest_y`` also covers rows where the feature is missing. This works best for a few large
    groups, because each task pre-aggregates its batches before the shuffle.
    """
    partial_df = _batch_comoments(
        Vectors.of(df, double_array_expr([*features, y])), keys
    )
    return _pool_by_position(partial_df, keys, features)


def unit_comoments(df: DataFrame, features: Sequence[str], y: str = "0") -> DataFrame:
    """Compute :func:`comoments_per_feature` per unit. A constant ``y`` gives univariate moments."""
    return unit_vector_comoments(
        Vectors.of(df, double_array_expr([*features, y])), features
    )


def unit_vector_comoments(vectors: Vectors, features: Sequence[str]) -> DataFrame:
    """Compute :func:`unit_comoments` from vectors containing the features followed by ``y``.

    Each batch emits one row of arrays per unit, which is exploded into features after the
    shuffle. Regardless of how the readings are partitioned, the shuffle therefore has fewer rows
    than the table, and even the longest history adds only one row per batch.
    """
    return _pool_by_position(
        _batch_comoments(vectors, UNIT_KEY).repartition(*UNIT_KEY), UNIT_KEY, features
    )


def gram_entries(vectors: Vectors, keys: Sequence[str]) -> DataFrame:
    """Sum ``v v'`` per group, where ``v`` is a vector with an intercept term of 1 prepended.

    The result has one row per ``position`` in the upper triangle, which :func:`gram_matrix`
    reassembles.
    """

    def compute_batch_gram(values: np.ndarray) -> Columns:
        design = np.column_stack([np.ones(len(values)), values])
        upper_triangle = (design.T @ design)[np.triu_indices(design.shape[1])]
        return {"position": np.arange(len(upper_triangle)), "total": upper_triangle}

    partial_df = vectors.summarize(
        keys, compute_batch_gram, "position int, total double"
    )
    return partial_df.groupBy(*keys, "position").agg(
        *aliased_columns(total="sum(total)")
    )


def gram_matrix(entries: pa.Table) -> np.ndarray:
    """Build the symmetric Gram matrix by summing rows from :func:`gram_entries`."""
    upper_triangle = np.bincount(
        entries["position"].to_numpy(), entries["total"].to_numpy()
    )
    size = int(np.sqrt(2 * len(upper_triangle)))
    matrix = np.zeros((size, size))
    matrix[np.triu_indices(size)] = upper_triangle
    return matrix + np.triu(matrix, 1).T


def mean_and_covariance(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute the mean vector and population covariance from a Gram matrix."""
    mean = gram[0, 1:] / gram[0, 0]
    return mean, gram[1:, 1:] / gram[0, 0] - np.outer(mean, mean)


def principal_axes(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the variances in descending order and their unit eigenvectors as rows.

    Each eigenvector's sign is chosen so that its largest-magnitude entry is positive.
    """
    variances, eigenvectors = np.linalg.eigh(covariance)
    axes = eigenvectors.T[::-1]
    largest_entries = axes[np.arange(len(axes)), np.abs(axes).argmax(axis=1)]
    return (
        np.maximum(variances[::-1], 0.0),
        axes * np.sign(largest_entries)[:, None] + 0.0,
    )


def _batch_comoments(vectors: Vectors, keys: Sequence[str]) -> DataFrame:
    array_fields = ", ".join(f"{name} array<double>" for name in COMOMENT_COLUMNS[1:])
    schema = f"largest_y double, n array<bigint>, {array_fields}"
    return vectors.summarize_many(keys, _comoments_with_last, schema)


def _pool_by_position(
    partial_df: DataFrame, keys: Sequence[str], features: Sequence[str]
) -> DataFrame:
    moment_exprs = [
        f"nanvl({name}[position], NULL) AS {name}" for name in COMOMENT_COLUMNS[1:]
    ]
    return (
        partial_df.selectExpr("*", "posexplode(n) AS (position, count)")
        .selectExpr(*keys, "position", "largest_y", "count AS n", *moment_exprs)
        .groupBy(*keys, "position")
        .agg(*aliased_columns(largest_y="max(largest_y)", **pooled_comoments()))
        .selectExpr("*", feature_name_expr(features))
    )


def _comoments(values: np.ndarray, a: np.ndarray, b: np.ndarray) -> Columns:
    """Compute one batch's co-moments for the column pairs ``(a, b)`` using four matrix products."""
    is_valid = np.isfinite(values)
    # Shift each column by one of its own values so constant columns become exactly zero.
    origin = values[is_valid.argmax(axis=0), np.arange(values.shape[1])]
    origin = np.where(np.isfinite(origin), origin, 0.0)
    shifted = np.where(is_valid, values - origin, 0.0)
    mask = is_valid.astype(float)

    n = (mask.T @ mask)[a, b]
    sums = shifted.T @ mask
    sum_squares = (shifted * shifted).T @ mask
    with np.errstate(invalid="ignore"):
        offset_x = sums[a, b] / n
        offset_y = sums[b, a] / n
    moments = np.array(
        [
            origin[a] + offset_x,
            origin[b] + offset_y,
            sum_squares[a, b] - n * offset_x**2,
            sum_squares[b, a] - n * offset_y**2,
            (shifted.T @ shifted)[a, b] - n * offset_x * offset_y,
        ]
    )

    uncentred = np.array([sum_squares[a, b], sum_squares[b, a]])
    is_imprecise = (moments[2:4] < _CANCELLATION_THRESHOLD * uncentred).any(axis=0)
    for pair in np.flatnonzero(is_imprecise):
        both_valid = is_valid[:, a[pair]] & is_valid[:, b[pair]]
        mean_x, x = _centre(values[both_valid, a[pair]])
        mean_y, y = _centre(values[both_valid, b[pair]])
        moments[:, pair] = mean_x, mean_y, x @ x, y @ y, x @ y

    columns = dict(zip(COMOMENT_COLUMNS, (n.astype(np.int64), *moments)))
    return {"position_a": a, "position_b": b, **columns}


def _comoments_with_last(values: np.ndarray, sizes: np.ndarray) -> Columns:
    """Compute per-group co-moments between the last column and each of the others.

    Groups are contiguous, and ``sizes`` gives their row counts.
    """
    columns = np.ascontiguousarray(values.T)
    starts = sizes.cumsum() - sizes
    is_valid = np.isfinite(columns[:-1]) & np.isfinite(columns[-1])

    def sum_by_group(terms: np.ndarray) -> np.ndarray:
        return np.add.reduceat(terms, starts, axis=1)

    def centre_by_group(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # Shift each group by one of its own values so constant columns become exactly zero.
        origin = np.fmax.reduceat(np.where(is_valid, x, np.nan), starts, axis=1)
        shifted = np.where(is_valid, x - np.repeat(origin, sizes, axis=1), 0.0)
        offset = sum_by_group(shifted) / np.maximum(n, 1)
        return origin + offset, (shifted - np.repeat(offset, sizes, axis=1)) * is_valid

    n = sum_by_group(is_valid)
    (mean_x, x), (mean_y, y) = centre_by_group(columns[:-1]), centre_by_group(
        columns[-1]
    )
    moments = (
        n,
        mean_x,
        mean_y,
        sum_by_group(x * x),
        sum_by_group(y * y),
        sum_by_group(x * y),
    )
    by_feature = {name: moment.T for name, moment in zip(COMOMENT_COLUMNS, moments)}
    return {"largest_y": np.fmax.reduceat(columns[-1], starts), **by_feature}


def _centre(values: np.ndarray) -> tuple[float, np.ndarray]:
    shifted = values - values[0]
    offset = shifted.mean()
    return values[0] + offset, shifted - offset
