"""Quartiles and outlier counts for continuous sensors are exact and shuffle few rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from fleetlife.operators import outliers
from fleetlife.plans import marks, selection
from fleetlife.queries import spread
from tests.helpers import assert_same_rows, expected_by_sql, make_panel, recorded_work

N_ROWS = 300_000
SENSORS = ["heavy", "drifting", "gappy", "mostly_flat", "two_levels"]


@pytest.fixture(scope="module")
def values():
    rng = np.random.default_rng(0)
    noise = rng.normal(size=(4, N_ROWS))
    return pd.DataFrame(
        {
            "row_id": range(N_ROWS),
            "dataset": rng.choice(
                ["large", "small", "tiny"], N_ROWS, p=[0.95, 0.0499, 0.0001]
            ),
            "heavy": rng.standard_cauchy(N_ROWS),
            "drifting": np.arange(N_ROWS) ** 3.0 + noise[0],
            "gappy": np.where(noise[1] > 0.5, np.nan, 2388 + noise[2] / 100),
            "mostly_flat": np.where(np.abs(noise[3]) > 1, noise[3], 0.0),
            "two_levels": 1e6 * (rng.random(N_ROWS) < 0.25) + noise[0],
        }
    )


@pytest.fixture(scope="module")
def table(values, tmp_path_factory):
    table_path = tmp_path_factory.mktemp("unrounded")
    for start in range(0, N_ROWS, N_ROWS // 3):
        values[start : start + N_ROWS // 3].to_parquet(table_path / f"{start}.parquet")
    return table_path


def assert_outliers_equal_pandas(summary, pdf, sensors, k=1.5):
    rows = summary.collect()
    assert len(rows) == 3 * len(sensors)
    for dataset, sensor, *actual, _ in rows:
        x = pdf.loc[pdf["dataset"] == dataset, sensor]
        q1, q3 = x.quantile([0.25, 0.75])
        is_outlier = (x < q1 - k * (q3 - q1) - 1e-9) | (x > q3 + k * (q3 - q1) + 1e-9)
        assert_allclose(
            actual, [q1, q3, is_outlier.sum(), 100 * is_outlier.mean()], rtol=1e-13
        )


@pytest.mark.parametrize(
    ("sensors", "k", "n_scans"),
    [(SENSORS[:4], 1.5, 2), (SENSORS, 0.0, 2), (SENSORS[4:], 1.5, 3)],
)
def test_outlier_summary_shuffles_few_rows(
    spark, values, table, tmp_path, sensors, k, n_scans
):
    with recorded_work(spark, table, tmp_path / "log") as metrics:
        summary = outliers.outlier_summary(spark.read.parquet(str(table)), sensors, k)
        assert_outliers_equal_pandas(summary, values, sensors, k)
    assert metrics.rows_scanned <= n_scans * N_ROWS
    assert metrics.rows_shuffled < 0.03 * N_ROWS * len(sensors)


@pytest.mark.parametrize(("max_tally", "n_scans"), [(marks._MAX_TALLY, 1), (500, 2)])
def test_quantised_sensors_are_scanned_once_within_cardinality_limit(
    spark, values, tmp_path, monkeypatch, max_tally, n_scans
):
    monkeypatch.setattr(marks, "_MAX_TALLY", max_tally)
    monkeypatch.setattr(marks, "_BUFFER_ROWS", 20_000)
    monkeypatch.setattr(marks, "_FAN_IN", 16)
    sensors = ["heavy", "gappy", "mostly_flat"]
    rounded = values.round(2)
    rounded.to_parquet(
        table_path := tmp_path / "rounded.parquet", row_group_size=50_000
    )
    with recorded_work(spark, table_path, tmp_path / "log") as metrics:
        summary = outliers.outlier_summary(spark.read.parquet(str(table_path)), sensors)
        assert_outliers_equal_pandas(summary, rounded, sensors)
    assert metrics.rows_scanned == n_scans * N_ROWS
    assert metrics.rows_shuffled < 0.05 * N_ROWS * len(sensors)


def test_edge_case_outliers_match_reference_sql_without_value_counts(
    as_if_huge, awkward_dir, monkeypatch
):
    monkeypatch.setattr(marks, "_MAX_TALLY", 0)
    actual = spread.outlier_counts(as_if_huge, str(awkward_dir))
    assert_same_rows(actual, expected_by_sql("outlier_counts", awkward_dir))


def test_arbitrary_quantiles_match_pandas(spark, values, table):
    probs = [0, 1e-5, 0.001, 0.5, 0.75, 0.9999, 1]
    actual = outliers.sensor_quantiles(
        spark.read.parquet(str(table)), SENSORS, probs
    ).toPandas()
    expected = values.groupby("dataset")[SENSORS].quantile(probs)
    pivoted = actual.pivot(index=["dataset", "prob"], columns="feature", values="value")
    assert_allclose(pivoted[SENSORS], expected, rtol=1e-9)


def test_search_bounds_widen_when_they_exclude_the_quantile(
    spark, values, table, tmp_path, monkeypatch
):
    def build_biased_sketch(df, *args):
        return marks.sketch(df.withColumn("heavy", df.heavy + 0.05), *args)

    monkeypatch.setattr(selection, "sketch", build_biased_sketch)
    with recorded_work(spark, table, tmp_path / "log") as metrics:
        summary = outliers.outlier_summary(spark.read.parquet(str(table)), ["heavy"])
    assert metrics.rows_scanned >= 4 * N_ROWS
    assert_outliers_equal_pandas(summary, values, ["heavy"])


def test_bimodal_outlier_count_is_exact_when_iqr_bound_falls_in_dense_region(spark):
    rng = np.random.default_rng(1)
    x = np.concatenate([rng.uniform(-30, -20, 3000), rng.uniform(0, 1, 9000)])
    (actual,) = outliers.outlier_summary(
        make_panel(spark, [(1, 1, v) for v in x]), ["a"], 3.5
    ).collect()
    q1, q3 = np.quantile(x, [0.25, 0.75])
    assert 500 < actual.n_outliers == (x < q1 - 3.5 * (q3 - q1)).sum() < 2500


def test_sketch_rank_error_stays_bounded_after_many_merges(spark, monkeypatch):
    monkeypatch.setattr(marks, "_FAN_IN", 3)
    monkeypatch.setattr(marks, "_BUFFER_ROWS", 5000)
    df = spark.range(N_ROWS, numPartitions=7).selectExpr(
        "1 AS key", f"id * 7 % {N_ROWS} AS x"
    )
    (sketch,) = marks.sketch(df, ["key"], ["x"], 1000).marks().collect()
    assert sketch.n == N_ROWS
    assert_allclose(
        np.array(sketch.marks) / N_ROWS, np.arange(0.5, 1000) / 1000, atol=0.001
    )


def test_outlier_summary_is_empty_for_empty_input(spark):
    assert outliers.outlier_summary(make_panel(spark, []), ["a"]).collect() == []
