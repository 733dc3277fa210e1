"""Test hard negative mining against a brute-force ranking of all rows for each anchor."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from fleetlife.llm import slot_search
from fleetlife.llm.negatives import MiningConfig, mine_hard_negatives
from tests.helpers import frame
from tests.llm import brute_force
from tests.llm.corpora import CLASHING_COLUMNS

INTERNAL_COLUMNS = {
    *CLASHING_COLUMNS,
    "is_anchor",
    "uppers",
    "floor",
    "part",
    "task",
    "slot",
} - {"label"}


def collect_hard_negatives(spark, rows, anchor_expr, config=MiningConfig()):
    df = frame(spark, rows, "vec_id bigint, label bigint, embedding array<double>")
    clashing_df = df.withColumns(dict.fromkeys(INTERNAL_COLUMNS, lit("mine"))).coalesce(
        3
    )
    return sorted(
        map(
            tuple, mine_hard_negatives(clashing_df, expr(anchor_expr), config).collect()
        )
    )


def make_scored_rows(labels_and_scores):
    """Build an anchor row (ID 0, label 0), then rows with the given labels and scores against it."""
    rows = [(0, 1), *labels_and_scores]
    return [
        (vec_id, label, [score / 256]) for vec_id, (label, score) in enumerate(rows)
    ]


def test_overlapping_score_windows_match_hand_computed_result(spark):
    positives = [(0, 100), (0, 50), (0, 0), (0, -10)]
    negatives = [(1, score) for score in (91, 90, 46, 45, 45, 30, 29, 15, 14, 0, -5)]
    rows = collect_hard_negatives(
        spark,
        make_scored_rows(positives + negatives),
        "vec_id = 0",
        MiningConfig(n_negatives=6),
    )
    assert [(row[4], row[2], row[3], row[5]) for row in rows] == [
        *[
            (100, 1, 6, 90),
            (100, 2, 7, 46),
            (100, 3, 8, 45),
            (100, 4, 9, 45),
            (100, 5, 10, 30),
        ],
        *[
            (50, 1, 8, 45),
            (50, 2, 9, 45),
            (50, 3, 10, 30),
            (50, 4, 11, 29),
            (50, 5, 12, 15),
        ],
        (0, 1, 14, 0),
    ]


@pytest.mark.parametrize(
    "mining",
    [
        MiningConfig(),
        MiningConfig(block_bytes=4000),
        MiningConfig(40, 3, (85, 100), block_bytes=30_000),
    ],
)
def test_search_is_exhaustive_with_many_duplicate_vectors(spark, monkeypatch, mining):
    rng = np.random.default_rng(0)
    vectors = rng.normal(0, 0.03, (2400, 6))
    vectors[::3] = vectors[0]
    labels = rng.zipf(1.6, len(vectors)).tolist()
    rows = list(zip(rng.permutation(len(vectors)).tolist(), labels, vectors.tolist()))
    monkeypatch.setattr(slot_search, "_FAN_IN", 8)
    limits = mining.n_positives, mining.n_negatives, mining.percent
    expected = brute_force.hard_negatives(rows, range(0, len(rows), 8), *limits)
    assert collect_hard_negatives(spark, rows, "vec_id % 8 = 0", mining) == expected


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (0, 0, [1.0, 1.0]),
        (-(2**63), 0, [1.0, 0.5, 9.0]),
        (2**63 - 1, 1, [1.0]),
    ]
    valid_rows += [
        (3, 0, []),
        (4, 1, [0.0] * 5000),
        (5, 1, [0.5, 0.25]),
        (6, 1, [0.5, 0.25]),
    ]
    ignored_rows = [
        (5, 1, [0.5, 0.25]),
        (6, 2, [0.5, 0.5]),
        (None, 1, [0.5, 0.5]),
        (7, None, [1.0]),
    ]
    ignored_rows += [
        (8, 1, None),
        (9, 1, [1.0, None]),
        (10, 0, [math.nan]),
        (11, 0, [-math.inf]),
    ]
    expected = brute_force.hard_negatives(
        valid_rows, [vec_id for vec_id, _, _ in valid_rows]
    )
    assert collect_hard_negatives(spark, valid_rows + ignored_rows, "true") == expected


def test_scores_are_exact_beyond_double_precision(spark):
    rows = [(0, 0, [2.0**22, 1 / 256]), (1, 0, [2.0**22, 0.0])]
    rows += [(2 + step, 1, [2.0**21, step / 256]) for step in range(3)]
    assert collect_hard_negatives(
        spark, rows, "vec_id = 0"
    ) == brute_force.hard_negatives(rows, [0])


@pytest.mark.parametrize(
    "rows", [[], make_scored_rows([(1, 5)]), make_scored_rows([(0, 5)])[1:]]
)
def test_returns_empty_without_rows_positives_or_anchors(spark, rows):
    assert collect_hard_negatives(spark, rows, "vec_id = 0") == []
