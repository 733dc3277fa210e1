"""Correlations among the fields, and between the fields and age or remaining life.

Correlations use pairwise-complete rows, so a missing value in a third field never drops a row.
A correlation is null unless both fields vary over those rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, combinations_with_replacement, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fleetlife.functions import moments
from fleetlife.functions.moments import PEARSON
from fleetlife.functions.ranking import rank_in_dataset
from fleetlife.functions.values import index_of, aliased_columns, double_literal
from fleetlife.operators.lifecycle import with_rul
from fleetlife.plans.batches import Columns, apply_per_group
from fleetlife.plans.features import feature_name_expr
from fleetlife.plans.matrices import PAIR_KEYS, pair_comoments, unit_comoments
from fleetlife.plans.ranks import rank_comoments
from fleetlife.schema import FIELDS, SENSORS, SETTINGS, UNIT_KEY

# Sensors whose absolute correlation exceeds this threshold are considered redundant.
REDUNDANT = 0.9

_FEATURE = ("dataset", "position")


def correlation_matrix(
    readings: DataFrame, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Compute ``n`` and ``r`` for every ordered pair of fields.

    ``r`` is null for a constant field, even on the diagonal.
    """
    upper_triangle = list(combinations_with_replacement(range(len(fields)), 2))
    symmetric_pairs = (
        "array(array(position_a, position_b), array(position_b, position_a))"
    )
    pair_expr = f"explode(array_distinct({symmetric_pairs})) AS pair"
    return (
        pair_comoments(readings, ["dataset"], fields, upper_triangle)
        .selectExpr("dataset", "n", f"{PEARSON} AS r", pair_expr)
        .selectExpr(
            "dataset",
            feature_name_expr(fields, "pair[0]", "feature_a"),
            feature_name_expr(fields, "pair[1]", "feature_b"),
            "n",
            "if(pair[0] = pair[1], sign(r), r) AS r",
        )
    )


def sensor_correlation(
    readings: DataFrame, sensors: Sequence[str] = SENSORS
) -> DataFrame:
    """Compute the correlation matrix of the sensor columns."""
    return correlation_matrix(readings, sensors)


def setting_sensor_correlation(
    readings: DataFrame,
    settings: Sequence[str] = SETTINGS,
    sensors: Sequence[str] = SENSORS,
) -> DataFrame:
    """Compute ``r`` between every setting (``feature_a``) and every sensor (``feature_b``)."""
    fields = [*settings, *sensors]
    pairs = list(product(range(len(settings)), range(len(settings), len(fields))))
    comoments = pair_comoments(readings, ["dataset"], fields, pairs)
    return comoments.selectExpr("dataset", *pair_name_exprs(fields), f"{PEARSON} AS r")


def sensor_pair_comoments(
    readings: DataFrame, sensors: Sequence[str] = SENSORS
) -> DataFrame:
    """Compute mergeable co-moments per dataset for each unordered pair of distinct sensors."""
    pairs = list(combinations(range(len(sensors)), 2))
    return pair_comoments(readings, ["dataset"], sensors, pairs)


def pair_name_exprs(features: Sequence[str]) -> list[str]:
    """Build the ``feature_a`` and ``feature_b`` select expressions for a pair co-moments table."""
    return [
        feature_name_expr(features, f"position_{side}", f"feature_{side}")
        for side in "ab"
    ]


def correlation_pairs(
    readings: DataFrame, sensors: Sequence[str] = SENSORS, threshold: float = REDUNDANT
) -> DataFrame:
    """Rank unique sensor pairs by signed ``r``, dropping nulls and flagging high correlations."""
    comoments = sensor_pair_comoments(readings, sensors)
    pairs = comoments.selectExpr("dataset", *PAIR_KEYS, f"{PEARSON} AS r")
    return _rank_pairs(pairs, sensors, threshold)


def select_submatrix(matrix: DataFrame, features: Sequence[str]) -> DataFrame:
    """Filter a stored :func:`correlation_matrix` to pairs with both fields in ``features``."""
    return matrix.filter(
        matrix.feature_a.isin(*features) & matrix.feature_b.isin(*features)
    )


def correlation_pairs_from_matrix(
    matrix: DataFrame, sensors: Sequence[str] = SENSORS, threshold: float = REDUNDANT
) -> DataFrame:
    """Derive :func:`correlation_pairs` from a stored :func:`correlation_matrix`, with no rescan."""
    position_exprs = [
        f"{index_of(f'feature_{side}', sensors)} AS position_{side}" for side in "ab"
    ]
    pairs = select_submatrix(matrix, sensors).selectExpr(
        "dataset", *position_exprs, "r"
    )
    return _rank_pairs(pairs.filter("position_a < position_b"), sensors, threshold)


def high_positive_pairs(
    readings: DataFrame, sensors: Sequence[str] = SENSORS, threshold: float = REDUNDANT
) -> DataFrame:
    """Return the ranked sensor pairs whose ``r`` exceeds ``threshold``."""
    pairs = correlation_pairs(readings, sensors, threshold)
    return pairs.filter("high_positive").drop("high_positive", "high_absolute")


def high_absolute_pairs(
    readings: DataFrame, sensors: Sequence[str] = SENSORS, threshold: float = REDUNDANT
) -> DataFrame:
    """Return the ranked sensor pairs whose absolute ``r`` exceeds ``threshold``."""
    pairs = correlation_pairs(readings, sensors, threshold)
    return pairs.filter("high_absolute").drop("high_positive", "high_absolute")


def redundant_sensor_groups(
    readings: DataFrame, sensors: Sequence[str] = SENSORS, threshold: float = REDUNDANT
) -> DataFrame:
    """Group sensors into connected components, with high absolute correlations as the edges.

    ``is_kept`` flags the highest-degree sensor in each group. ``group_id`` is the 1-based index
    of the group's first sensor.
    """
    n_sensors = len(sensors)
    edges = sensor_pair_comoments(readings, sensors).selectExpr(
        "dataset",
        *PAIR_KEYS,
        f"coalesce(abs({PEARSON}) > {double_literal(threshold)}, false) AS linked",
    )
    groups = apply_per_group(
        edges,
        ["dataset"],
        lambda pairs: _find_connected_components(pairs, n_sensors),
        "position int, group_id int, group_size int, n_links int, is_kept boolean",
    )
    return groups.selectExpr(
        "dataset",
        feature_name_expr(sensors),
        "group_id",
        "group_size",
        "n_links",
        "is_kept",
    )


def cycle_correlation(readings: DataFrame, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Compute each field's ``r`` with the cycle, pooled over units and ranked ascending."""
    cycle_pairs = [(position, len(fields)) for position in range(len(fields))]
    comoments = pair_comoments(readings, ["dataset"], [*fields, "cycle"], cycle_pairs)
    return _rank_correlations(
        comoments.withColumnRenamed("position_a", "position"), fields
    )


def cycle_correlation_from_matrix(
    matrix: DataFrame, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Derive :func:`cycle_correlation` from a stored :func:`correlation_matrix`, with no rescan."""
    rank_expr = rank_in_dataset("r", ties=index_of("feature_a", fields))
    cycle_pairs = matrix.filter("feature_b = 'cycle'")
    return cycle_pairs.selectExpr(
        "dataset", "feature_a AS feature", "r", f"{rank_expr} AS rank"
    )


def unit_rul_comoments(
    readings: DataFrame, sensors: Sequence[str] = SENSORS
) -> DataFrame:
    """Compute per-unit co-moments of each sensor (``x``) with remaining life (``y``).

    Within a unit, remaining life is the last cycle minus the current cycle. Its moments can
    therefore be derived from those against the cycle, in one scan and without a join. Rows
    with a null unit id or cycle yield empty co-moments.
    """
    cycle_expr = "if(unit_id IS NULL, NULL, cycle)"
    return unit_comoments(readings, sensors, cycle_expr).selectExpr(
        *UNIT_KEY,
        "position",
        "n",
        "mean_x",
        "largest_y - mean_y AS mean_y",
        "sxx",
        "syy",
        "-sxy AS sxy",
    )


def pool_unit_comoments(comoments: DataFrame) -> DataFrame:
    """Pool the units' co-moments per dataset and sensor.

    Units of similar size are pooled first, to avoid losing floating-point precision when one
    unit is much larger than the rest.
    """
    agg_cols = aliased_columns(**moments.pooled_comoments())
    size_buckets = comoments.groupBy(*_FEATURE, expr("floor(log(16, n))")).agg(
        *agg_cols
    )
    # The few rows left per dataset can share one shuffle with the ranking that usually follows.
    return size_buckets.repartition("dataset").groupBy(*_FEATURE).agg(*agg_cols)


def rul_correlation(readings: DataFrame, sensors: Sequence[str] = SENSORS) -> DataFrame:
    """Compute each sensor's ``r`` with remaining life, pooled over units and ranked ascending."""
    return _rank_correlations(
        pool_unit_comoments(unit_rul_comoments(readings, sensors)), sensors
    )


def rul_rank_correlation(
    readings: DataFrame, sensors: Sequence[str] = SENSORS
) -> DataFrame:
    """Compute Spearman's ``rho`` between each sensor and remaining life.

    Uses the ``n`` rows where both values are present. Ties get their average rank.
    """
    comoments = rank_comoments(with_rul(readings), sensors, "rul")
    return comoments.selectExpr(
        "dataset", feature_name_expr(sensors), "n", f"{PEARSON} AS rho"
    )


def _rank_correlations(comoments: DataFrame, features: Sequence[str]) -> DataFrame:
    return comoments.selectExpr(*_FEATURE, f"{PEARSON} AS r").selectExpr(
        "dataset", feature_name_expr(features), "r", f"{rank_in_dataset('r')} AS rank"
    )


def _rank_pairs(
    pairs: DataFrame, sensors: Sequence[str], threshold: float
) -> DataFrame:
    return pairs.filter("r IS NOT NULL").selectExpr(
        "dataset",
        *pair_name_exprs(sensors),
        "r",
        f"r > {double_literal(threshold)} AS high_positive",
        f"abs(r) > {double_literal(threshold)} AS high_absolute",
        f"{rank_in_dataset('r', descending=True, ties=', '.join(PAIR_KEYS))} AS rank",
    )


def _find_connected_components(pairs: pa.Table, n_sensors: int) -> Columns:
    adjacency = np.zeros((n_sensors, n_sensors), dtype=bool)
    adjacency[pairs["position_a"].to_numpy(), pairs["position_b"].to_numpy()] = pairs[
        "linked"
    ]
    adjacency |= adjacency.T
    reachable = np.linalg.matrix_power(
        adjacency | np.eye(n_sensors, dtype=bool), n_sensors
    )
    degrees = adjacency.sum(axis=1)
    positions = np.arange(n_sensors)
    return {
        "position": positions,
        "group_id": reachable.argmax(axis=1) + 1,
        "group_size": reachable.sum(axis=1),
        "n_links": degrees,
        "is_kept": np.where(reachable, degrees, -1).argmax(axis=1) == positions,
    }
