"""Test that sketches, samples and bootstrap estimates stay within their stated error bounds."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from fleetlife.jobs.cardinality import DistinctValueSketches
from fleetlife.operators import sketches
from fleetlife.queries import ageing, relations
from fleetlife.schema import FIELDS
from tests.brute_force import SENSORS, load
from tests.helpers import (
    assert_same_rows,
    collect_by_key,
    expected_by_sql,
    make_panel,
    settings,
)


def assert_near_in_rank(value: float, prob: float, values: pd.Series) -> None:
    if values.empty:
        assert math.isnan(value)
        return
    assert (values == value).any()
    assert (values < value).sum() <= (prob + 0.001) * len(values) + 1
    assert (values <= value).sum() >= (prob - 0.001) * len(values) - 1


def sensor_values(data_dir) -> dict[tuple[str, str], pd.Series]:
    datasets = load(data_dir, "train_readings").groupby("dataset")
    return {
        (name, sensor): rows[sensor].dropna()
        for name, rows in datasets
        for sensor in SENSORS
    }


@pytest.mark.query("approx_sensor_quantiles")
def test_quantile_estimates(result, data_dir):
    exact = sensor_values(data_dir)
    rows = list(result.to_pandas().itertuples())
    assert len(rows) == 5 * len(exact)
    for row in rows:
        assert row.n == len(exact[row.dataset, row.feature])
        assert_near_in_rank(row.value, row.prob, exact[row.dataset, row.feature])


def test_quantile_estimates_beyond_sketch_capacity(spark):
    n = 3_000_000
    readings = spark.range(n, numPartitions=40).selectExpr(
        "'d' AS dataset", f"id * 7919 % {n} AS a"
    )
    for row in sketches.approx_sensor_quantiles(readings, ["a"]).collect():
        assert row.value / n == pytest.approx(row.prob, abs=0.001)


@pytest.mark.query("approx_outlier_counts")
def test_outlier_counts_are_exact_for_estimated_quartiles(result, data_dir):
    exact = sensor_values(data_dir)
    rows = list(result.to_pandas().itertuples())
    assert len(rows) == len(exact)
    for row in rows:
        values = exact[row.dataset, row.feature]
        assert_near_in_rank(row.q1, 0.25, values)
        assert_near_in_rank(row.q3, 0.75, values)
        margin = 1.5 * (row.q3 - row.q1) + 1e-9
        n_outliers = (~values.between(row.q1 - margin, row.q3 + margin)).sum()
        assert (row.n, row.n_outliers) == (len(values), n_outliers)


@pytest.mark.query("approx_distinct_counts")
def test_distinct_count_estimates(result, data_dir):
    splits = {
        name: pd.read_parquet(data_dir / f"{name}_readings.parquet")
        for name in ("train", "test")
    }
    splits["both"] = pd.concat(splits.values())
    exact = {
        (split, dataset, field): group[field].nunique()
        for split, rows in splits.items()
        for dataset, group in rows.groupby("dataset")
        for field in FIELDS
    }
    estimates = {
        row[:3]: row.n_distinct for row in result.to_pandas().itertuples(index=False)
    }
    assert len(result) == len(exact)
    assert estimates.keys() == exact.keys()
    for key, count in exact.items():
        assert abs(estimates[key] - count) <= (
            math.ceil(0.05 * count) if count > 1 else 0
        )


def test_stored_sketches_update_incrementally(spark, tmp_path):
    for values in ([1, 2, 3], [3, 4], [3, 4]):
        batch = make_panel(spark, [(1, 1, value) for value in values]).selectExpr(
            "*", "'train' AS split"
        )
        DistinctValueSketches(spark, str(tmp_path)).add(batch, ["a"])
    estimates = DistinctValueSketches(spark, str(tmp_path)).estimates()
    assert collect_by_key(estimates, "split", "n_distinct") == {"train": 4, "both": 4}


@pytest.mark.query("approx_stage_densities")
def test_density_estimates(result, data_dir):
    result = result.to_pandas().sort_values("point")
    curves = dict(list(result.groupby(["dataset", "life_stage", "feature"])))
    for stage, rows in load(data_dir, "train_readings").groupby(
        ["dataset", "life_stage"]
    ):
        for sensor in rows[SENSORS].columns[rows[SENSORS].nunique() > 1]:
            values = rows[sensor].dropna().to_numpy()
            curve = curves.pop((*stage, sensor))
            x = np.linspace(values.min(), values.max(), 200)
            bandwidth = values.std(ddof=1) * len(values) ** -0.2
            kernels = np.exp(-0.5 * ((x[:, None] - values) / bandwidth) ** 2)
            density = kernels.mean(axis=1) / (bandwidth * np.sqrt(2 * np.pi))
            assert_allclose(curve["x"], x)
            assert_allclose(curve["density"], density, atol=0.002 * density.max())
            assert (curve["density"] >= 0).all()
    assert not curves


@pytest.mark.query("sensor_vs_rul_sample")
def test_scatter_sample_is_representative(result, data_dir):
    samples = dict(
        list(
            result.to_pandas().sort_values("row_id").groupby(["dataset", "life_stage"])
        )
    )
    columns = ["unit_id", "cycle", "rul", "sensor_9", "sensor_21"]
    for stage, rows in load(data_dir, "train_readings").groupby(
        ["dataset", "life_stage"]
    ):
        sample = samples.pop(stage)
        assert list(sample["draw"]) == list(range(1, min(500, len(rows)) + 1))
        assert sample["row_id"].is_unique
        assert_allclose(
            sample[columns], rows.set_index("row_id").loc[sample["row_id"], columns]
        )
        cdf_diffs = [
            (sample["rul"] <= x).mean() - (rows["rul"] <= x).mean()
            for x in set(rows["rul"])
        ]
        assert np.abs(cdf_diffs).max() <= 0.12
    assert not samples


def bootstrap_correlation(
    readings: pd.DataFrame, sensor: str, replicates: int = 4000
) -> np.ndarray:
    """Bootstrap the sensor's correlation with RUL by resampling units with replacement."""
    x = readings[sensor] - readings[sensor].mean()
    y = readings["rul"].where(x.notna())
    moment_terms = pd.concat(
        [x.notna(), x, y, x * x, y * y, x * y], axis=1, ignore_index=True
    )
    unit_sums = moment_terms.groupby(readings["unit_id"]).sum().to_numpy(dtype=float)
    n_units = len(unit_sums)
    weights = np.random.default_rng(0).multinomial(
        n_units, [1 / n_units] * n_units, replicates
    )
    n, sx, sy, sxx, syy, sxy = (weights @ unit_sums).T
    return (n * sxy - sx * sy) / np.sqrt((n * sxx - sx**2) * (n * syy - sy**2))


@pytest.mark.query("rul_correlation_interval")
def test_correlation_intervals(result, data_dir):
    exact = (
        expected_by_sql("rul_correlation", data_dir).drop_columns("rank").drop_null()
    )
    assert_same_rows(result.select(["dataset", "feature", "r"]), exact)

    datasets = dict(
        list(load(data_dir, "train_readings").dropna(subset="rul").groupby("dataset"))
    )
    in_tolerance = []
    for row in result.to_pandas().itertuples():
        assert -1 <= row.r_low <= row.r_high <= 1
        if datasets[row.dataset]["unit_id"].nunique() >= 20:
            bounds = np.percentile(
                bootstrap_correlation(datasets[row.dataset], row.feature),
                [2, 10, 90, 98],
            )
            in_tolerance.append(
                bounds[0] <= row.r_low <= bounds[1]
                and bounds[2] <= row.r_high <= bounds[3]
            )
    assert sum(in_tolerance) >= 0.95 * len(in_tolerance)


@pytest.mark.parametrize(
    "query", [ageing.sensor_vs_rul_sample, relations.rul_correlation_interval]
)
def test_sampling_is_deterministic_regardless_of_partitioning(spark, data_root, query):
    expected = query(spark, str(data_root / "sf0.01")).toArrow()
    conf = {
        "spark.sql.shuffle.partitions": 3,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 60,
    }
    with settings(spark, conf):
        assert_same_rows(query(spark, str(data_root / "sf0.01")), expected)
