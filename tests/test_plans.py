"""Execution primitives match reference results while keeping the data per task small."""

from __future__ import annotations

from itertools import product
from types import SimpleNamespace
from unittest.mock import patch

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pytest
from hypothesis import HealthCheck, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from numpy.testing import assert_allclose
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, spark_partition_id

from fleetlife.functions.moments import PEARSON
from fleetlife.plans import sizing
from fleetlife.plans.checkpoints import checkpoint_root, materialize, new_scratch_path
from fleetlife.plans.chunks import PRECEDING_ROWS_FRAME, split_groups
from fleetlife.plans.kmeans import kmeans
from fleetlife.plans.lookups import Lookup, join_lookup
from fleetlife.plans.matrices import PAIR_KEYS, pair_comoments, unit_comoments
from fleetlife.plans.neighbours import (
    AccuracyTarget,
    _build_index,
    approximate_neighbours,
    nearest_neighbours,
)
from fleetlife.plans.selection import select_quantiles
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    collect_by_key,
    frame,
    physical_plan,
    recorded_work,
    settings,
)

few_examples = hypothesis_settings(
    max_examples=12,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)

# Timestamp expressions for the hot key, which holds a third of all rows.
HOT_KEY_TIME_EXPRS = {
    "long": "id",
    "sparse": "id * id * 1000",
    "copies": "7L",
    "repeats": "id % 90",
}


def make_skewed_df(spark, hot_key_time_expr: str, n_rows: int = 30_000):
    return spark.range(n_rows, numPartitions=5).selectExpr(
        "id",
        "if(id % 3 = 0, -1, id % 200) AS key",
        f"if(id % 3 = 0, {hot_key_time_expr}, id DIV 400) AS t",
        "if(id % 11 = 0, NULL, pmod(hash(id), 1000)) AS x",
    )


@pytest.mark.parametrize("chunk_rows", [3, 500])
@pytest.mark.parametrize("shape", HOT_KEY_TIME_EXPRS)
def test_chunked_windows_match_unchunked_windows(spark, shape, chunk_rows):
    df = make_skewed_df(spark, HOT_KEY_TIME_EXPRS[shape])
    window_frame = "ROWS BETWEEN 5 PRECEDING AND 4 FOLLOWING"
    with settings(spark, {sizing.CHUNK_ROWS: chunk_rows}):
        chunks = split_groups(df, ["key"], ["t", "id"], before=5, after=4)
    chunks = chunks.with_columns(moving=f"sum(x) {chunks.over(window_frame)}", y="x")
    result = chunks.with_running_sums("x").with_running_max("y").result()

    window_spec = "PARTITION BY key ORDER BY t, id"
    expected = df.selectExpr(
        "id",
        f"sum(x) OVER ({window_spec} {window_frame}) AS moving",
        f"coalesce(sum(x) OVER ({window_spec} {PRECEDING_ROWS_FRAME}), 0) AS x_before",
        "coalesce(sum(x) OVER (PARTITION BY key), 0) AS x_total",
        f"max(x) OVER ({window_spec} {PRECEDING_ROWS_FRAME}) AS y_before",
    )
    assert_same_rows(result.select(*expected.columns), expected)
    max_chunk_size = (
        chunks.rows.groupBy("key", "_chunk").count().agg(F.max("count")).first()[0]
    )
    assert max_chunk_size <= 2 * chunk_rows + 9


def test_only_large_groups_are_split_by_default(spark):
    assert not split_groups(make_skewed_df(spark, "id"), ["key"], ["t", "id"]).is_split
    chunks = split_groups(
        make_skewed_df(spark, "7L", 1_500_000), ["key"], ["t", "id"], before=1
    )
    sizes = chunks.rows.groupBy("key", "_chunk").count().toPandas()
    assert set(sizes.dropna()["key"]) == {-1}
    assert sizes["count"].max() < 2 * sizing.MIN_CHUNK_ROWS


def test_unit_comoments_shuffle_at_most_one_row_per_reading_on_unclustered_input(
    spark, tmp_path
):
    features = [f"x{index}" for index in range(21)]
    unit_expr = "if(id < 3000, -1, id % 15000) AS unit_id"
    df = spark.range(60_000).selectExpr(
        "'d' AS dataset", unit_expr, *[f"id AS {x}" for x in features]
    )
    with recorded_work(spark, tmp_path, tmp_path / "log") as metrics:
        stats = (
            unit_comoments(df, features)
            .select("unit_id", "feature", "mean_x")
            .toArrow()
        )
    assert 15_001 <= metrics.rows_shuffled <= 60_000
    means = df.groupBy("unit_id").agg(avg("x7").alias("mean_x"))
    expected = means.selectExpr("unit_id", "'x7' AS feature", "mean_x")
    assert_same_rows(stats.filter(pc.field("feature") == "x7"), expected)


def test_lookup_salts_hot_key_using_match_counts(spark):
    df = make_skewed_df(spark, "id").selectExpr(
        "id AS row_id", "key", "'mine' AS _salt"
    )
    with settings(
        spark, {sizing.BROADCAST_BYTES: 100, "spark.sql.adaptive.enabled": "false"}
    ):
        counts = df.groupBy("key").count().selectExpr("*", "count AS n")
        joined = Lookup(counts, ["key"], matches="count").join(df)
        assert_same_rows(joined, df.join(counts.drop("count"), "key"))
        partition_counts = joined.groupBy(spark_partition_id()).agg(
            count("n").alias("n")
        )
        assert partition_counts.agg(F.max("n")).first()[0] < df.count() / 5


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_too_large_to_broadcast_uses_salted_join(spark, how):
    df = make_skewed_df(spark, "id").selectExpr(
        "id AS row_id", "if(id % 3 = 1, NULL, key) AS key"
    )
    lookup_df = spark.range(-1, 100).selectExpr("id AS key", "id * 2 AS value")
    aqe_disabled = {"spark.sql.adaptive.enabled": "false"}
    with settings(
        spark, {sizing.BROADCAST_BYTES: 100, sizing.CHUNK_ROWS: 100, **aqe_disabled}
    ):
        joined = join_lookup(df, lookup_df, ["key"], how)
        assert "SortMergeJoin" in physical_plan(joined)
        assert_same_rows(joined, df.join(lookup_df, "key", how))
        partition_counts = joined.groupBy(spark_partition_id()).count()
        assert partition_counts.agg(F.max("count")).first()[0] < df.count() / 5


def test_small_lookup_is_broadcast_based_on_measured_size(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = physical_plan(join_lookup(spark.range(10), spark.range(5), ["id"]))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_materialize_measures_strings_and_arrays(spark):
    materialized = materialize(
        spark.range(10).selectExpr("repeat('x', 1000) AS s", "sequence(1, 500) AS a")
    )
    assert materialized.n_rows == 10 and 50_000 <= materialized.n_bytes <= 51_000


def test_scratch_path_is_under_shared_checkpoint_dir(spark):
    checkpoint_root(spark)
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs://shared/"}, sparkContext=spark.sparkContext
    )
    assert new_scratch_path(session, "report").startswith("hdfs://shared/report-")


def test_checkpoint_root_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(SimpleNamespace(conf={}, sparkContext=context))


EIGHTHS = st.integers(-999, 999).map(lambda i: i / 8)
VALUES = st.sampled_from([None, 0.0, -0.0, 2715.2, 2715.21]) | EIGHTHS


@pytest.mark.parametrize("max_tally", [0, 1000], ids=["bracketed", "tallied"])
@few_examples
@given(
    st.lists(st.lists(VALUES, min_size=1, max_size=40), min_size=1, max_size=8),
    st.floats(0, 1),
)
def test_exact_quantiles_match_pandas(spark, max_tally, groups, prob):
    rows = [(key, x) for key, values in enumerate(groups) for x in values]
    df = frame(spark, rows, "key bigint, x double").coalesce(2)
    max_tally_patch = patch("fleetlife.plans.marks._MAX_TALLY", max_tally)
    with settings(spark, {sizing.CHUNK_ROWS: 4}), max_tally_patch:
        selection = select_quantiles(df, ["key"], ["x"], {"q": prob})
    actual = collect_by_key(selection.quantiles.table, "key", "q")
    expected = [pd.Series(values, dtype=float).quantile(prob) for values in groups]
    assert_allclose(pd.Series(actual, dtype=float).sort_index(), expected, atol=1e-9)


@few_examples
@given(st.lists(st.lists(VALUES, min_size=5, max_size=5), min_size=1, max_size=30))
def test_pairwise_correlations_match_pandas(spark, rows):
    columns = list("abcde")
    df = frame(spark, rows, ", ".join(f"{name} double" for name in columns))
    pairs = list(product(range(5), repeat=2))
    comoments = pair_comoments(
        df.selectExpr("0 AS key", "*").coalesce(2), ["key"], columns, pairs
    )
    actual = collect_by_key(
        comoments.selectExpr(*PAIR_KEYS, f"{PEARSON} AS r"), PAIR_KEYS, "r"
    )
    expected = pd.DataFrame(rows, dtype=float).corr().to_numpy().ravel()
    assert_allclose(
        np.array([actual[pair] for pair in pairs], dtype=float), expected, atol=1e-9
    )


def test_correlation_is_numerically_stable_when_huge_value_is_paired_with_null(spark):
    rows = [(1e15, None), *[(1e6 + x / 100, x % 7 + x / 10) for x in range(50)]]
    df = frame(spark, rows, "a double, b double").selectExpr("0 AS key", "*")
    comoments = pair_comoments(df.coalesce(1), ["key"], ["a", "b"], [(0, 1)])
    r = comoments.selectExpr(PEARSON).first()[0]
    assert r == pytest.approx(np.corrcoef(np.array(rows[1:]).T)[0, 1], abs=1e-12)


def as_points(spark, vectors: np.ndarray):
    rows = [(0, index, vector, 1) for index, vector in enumerate(vectors.tolist())]
    return frame(
        spark, rows, "key bigint, id bigint, vector array<double>, weight bigint"
    )


def test_kmeans_finds_small_outlier_cluster_when_input_exceeds_sample_size(spark):
    rng = np.random.default_rng(0)
    vectors = np.vstack(
        [rng.normal(size=(3000, 2)) * [3, 1], rng.normal(size=(3, 2)) + 500]
    )
    points = as_points(spark, vectors)
    clustering = kmeans(points, ["key"], 3, sample_size=200)
    assignments = clustering.assign(points, ["id"]).orderBy("id").toPandas()
    labels = assignments["cluster"].to_numpy()
    centroids = pd.DataFrame(vectors).groupby(labels).mean().to_numpy()
    assert list(labels) == list(
        brute_force.pairwise_distances(centroids, vectors).argmin(axis=0)
    )
    assert assignments["squared_distance"].sum() <= 1.01 * brute_force.best_kmeans_cost(
        vectors, 3, 10
    )


def test_kmeans_raises_if_not_converged(spark):
    points = as_points(spark, np.random.default_rng(0).normal(size=(2000, 2)))
    with pytest.raises(ArithmeticError, match="still moving"):
        kmeans(points, ["key"], 3, sample_size=20, max_iterations=1)


def test_neighbour_search_with_full_radius_is_exact(spark):
    rng = np.random.default_rng(0)
    # Two imbalanced clusters, many duplicates of one point, and queries far from all of them.
    corpus = np.vstack(
        [
            rng.normal(size=(3000, 3)) / 100,
            rng.normal(size=(500, 3)) + 4,
            np.ones((900, 3)),
        ]
    )
    queries = np.vstack([corpus[::40], rng.normal(size=(60, 3)) * 20])
    neighbours = nearest_neighbours(
        as_points(spark, queries), as_points(spark, corpus), ["key"], 4, cell_points=16
    )
    expected = np.argsort(
        brute_force.pairwise_distances(queries, corpus), axis=1, kind="stable"
    )[:, :4]
    assert list(neighbours.orderBy("id", "rank").toPandas()["neighbour_id"]) == list(
        expected.ravel()
    )


def test_index_splits_dense_cluster_into_multiple_cells(spark):
    rng = np.random.default_rng(0)
    vectors = np.vstack(
        [rng.normal(size=(4000, 3)), 0.7 + rng.normal(size=(2000, 3)) / 1e4]
    )
    corpus = as_points(spark, vectors).selectExpr("*", "0L AS cell")
    grids, indexed_df = _build_index(corpus, ["key", "cell"], 32)
    assert len(grids) > 1
    assert indexed_df.groupBy("cell").count().agg(F.max("count")).first()[0] <= 4 * 32


def test_neighbour_search_with_reduced_radius_has_small_distance_error(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(60_400, 14)) + rng.normal(size=(60_400, 1))
    queries, corpus = vectors[:400], vectors[400:]
    points = as_points(spark, queries), as_points(spark, corpus)
    neighbours = nearest_neighbours(*points, ["key"], 5, reach=0.3)
    kth_distances = (
        neighbours.where("rank = 5").toPandas().sort_values("id")["distance"]
    )
    true_kth_distances = np.sort(
        brute_force.pairwise_distances(queries, corpus), axis=1
    )[:, 4]
    assert (kth_distances <= 1.15 * true_kth_distances).mean() >= 0.99


def test_approximate_search_expands_radius_to_meet_distance_bound(spark):
    queries, corpus = np.random.default_rng(0).normal(size=(2, 3000, 3))
    true_kth_distances = np.sort(
        brute_force.pairwise_distances(queries, corpus), axis=1
    )[:, 4]
    search_args = as_points(spark, queries), as_points(spark, corpus), ["key"], 5

    def fraction_within_bound(neighbours) -> float:
        kth_distances = (
            neighbours.where("rank = 5").toPandas().sort_values("id")["distance"]
        )
        return (kth_distances <= 1.02 * true_kth_distances).mean()

    assert (
        fraction_within_bound(nearest_neighbours(*search_args, 0.3, cell_points=16))
        < 0.9
    )
    strict_target = AccuracyTarget(min_recall=0.5, max_stretch=1.02)
    assert (
        fraction_within_bound(
            approximate_neighbours(*search_args, strict_target, cell_points=16)
        )
        >= 0.9
    )


def test_approximate_search_expands_radius_to_meet_recall_target(spark):
    queries, corpus = np.random.default_rng(0).normal(size=(2, 3000, 8))
    true_ids = np.argsort(
        brute_force.pairwise_distances(queries[:800], corpus), axis=1
    )[:, :5]
    search_args = as_points(spark, queries[:800]), as_points(spark, corpus), ["key"], 5

    def compute_recall(neighbours) -> float:
        return np.mean(
            [row.neighbour_id in true_ids[row.id] for row in neighbours.collect()]
        )

    assert compute_recall(nearest_neighbours(*search_args, 0.3, cell_points=16)) < 0.9
    assert (
        compute_recall(
            approximate_neighbours(
                *search_args, AccuracyTarget(0.9, 9.0), cell_points=16
            )
        )
        >= 0.92
    )
