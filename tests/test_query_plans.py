"""Test physical plan properties that matter at scale: pushdown, pruning, scans and shuffles."""

from __future__ import annotations

import re

import pytest

from fleetlife.operators import lifecycle
from fleetlife.plans import sizing
from fleetlife.queries import ageing, audit, deliveries, relations, spread
from fleetlife.schema import MEASUREMENTS
from fleetlife.sources.tables import read_table, train_readings
from tests.helpers import physical_plan, recorded_work, settings


@pytest.fixture
def plan_of(spark, data_root):
    return lambda query: physical_plan(query(spark, str(data_root / "sf0.001")))


def count(node: str, plan: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node}\b", plan, re.MULTILINE))


def test_unit_and_cycle_filters_are_pushed_down(plan_of):
    assert re.search(r"PushedFilters: .*In\(unit_id", plan_of(ageing.sensor_traces))
    assert re.search(
        r"PushedFilters: .*LessThanOrEqual\(cycle,10", plan_of(audit.initial_condition)
    )


def test_rolling_mean_prunes_unused_sensor_columns(plan_of):
    (read_schema,) = re.findall(r"ReadSchema: (.*)", plan_of(ageing.rolling_mean))
    assert re.findall(r"se\w+_\d+", read_schema) == ["sensor_15"]


@pytest.mark.parametrize(
    "query",
    [ageing.sensor_diffs, audit.unit_sensor_stats, relations.correlation_matrix],
)
def test_all_sensors_share_one_scan_and_one_shuffle(plan_of, query):
    plan = plan_of(query)
    assert (count("Scan parquet", plan), count("Exchange", plan)) == (1, 1)


def test_rul_correlation_uses_one_scan_and_no_join(plan_of):
    plan = plan_of(relations.rul_correlation)
    assert count("Scan parquet", plan) == 1 and "Join" not in plan


def test_with_rul_does_not_sort_or_shuffle_readings(plan_of):
    plan = plan_of(ageing.with_rul)
    assert count("Exchange", plan) == count("Sort", plan) == count("Window", plan) == 0


def test_stored_lifetimes_are_reused_on_request(spark, data_root, tmp_path):
    readings = train_readings(spark, str(data_root / "sf0.001"))
    lifecycle.with_life_labels(readings).write.parquet(str(tmp_path / "labelled"))
    labelled_df = spark.read.parquet(str(tmp_path / "labelled"))
    assert "Join" not in physical_plan(
        lifecycle.stage_means(labelled_df, stored_lifetime=True)
    )


@pytest.mark.parametrize(
    ("query", "n_passes"),
    [
        (ageing.with_rul, 2),
        (spread.rul_histogram, 2),
        (spread.stage_histograms, 2),
        (spread.density_curve, 2),
        (ageing.sensor_vs_rul_sample, 2),
        (ageing.degradation_onset, 3),
    ],
)
def test_readings_are_shuffled_once_when_units_exceed_broadcast_limit(
    spark, tmp_path, query, n_passes
):
    n_rows = 200_000
    table_path = tmp_path / "train_readings.parquet"
    value_exprs = [
        f"double(pmod(hash(id, '{name}'), 20)) AS {name}" for name in MEASUREMENTS
    ]
    key_exprs = [
        "id AS row_id",
        "'d' AS dataset",
        "id DIV 100 AS unit_id",
        "id % 100 + 1 AS cycle",
    ]
    spark.range(n_rows).selectExpr(*key_exprs, *value_exprs).write.parquet(
        str(table_path)
    )
    limits = {sizing.BROADCAST_BYTES: 4000, sizing.CHUNK_ROWS: 5000}
    with settings(spark, limits), recorded_work(
        spark, table_path, tmp_path / "log"
    ) as metrics:
        query(spark, str(tmp_path)).write.format("noop").mode("append").save()
    assert n_rows <= metrics.rows_scanned <= n_passes * n_rows
    assert n_rows <= metrics.rows_shuffled <= 1.1 * n_rows


@pytest.mark.parametrize(
    ("query", "table", "n_passes"),
    [
        (relations.rul_rank_correlation, "train_readings", 2),
        (spread.approx_stage_densities, "train_readings", 2),
        (deliveries.telemetry_quarantine, "telemetry_lines", 1),
        (deliveries.data_audit_job, "telemetry_lines", 1),
    ],
)
def test_input_scan_count(spark, data_root, tmp_path, query, table, n_passes):
    input_dir = data_root / "sf0.001"
    n_rows = read_table(spark, str(input_dir), table).count()
    recorder = recorded_work(spark, input_dir / f"{table}.parquet", tmp_path / "log")
    with settings(spark, {sizing.BROADCAST_BYTES: 500}), recorder as metrics:
        query(spark, str(input_dir)).write.format("noop").mode("append").save()
    assert metrics.rows_scanned == n_passes * n_rows
