"""Tests that streaming results match batch results for any arrival order, batching or restart."""

from __future__ import annotations

import time
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fleetlife.models.linear import fit_rul_model
from fleetlife.operators.outliers import build_fence_lookup
from fleetlife.schema import MEASUREMENTS
from fleetlife.sources.tables import read_table, stream_table, train_readings
from fleetlife.sources.text import stream_text
from fleetlife.streaming.histories import RollingTrace, UnitStatus
from fleetlife.streaming.ingest import ReadingUpsert, TelemetryIngest
from fleetlife.streaming.scoring import OutlierAlerts, RulScores
from fleetlife.streaming.statistics import (
    DailyQuality,
    SensorCorrelation,
    UnitSensorStats,
)
from tests.helpers import (
    assert_same_rows,
    collect_by_key,
    expected_by_sql,
    recorded_work,
)

JOBS = {
    "stream_ingest_telemetry": TelemetryIngest,
    "stream_upsert_readings": ReadingUpsert,
    "stream_unit_status": UnitStatus,
    "stream_rolling_mean": RollingTrace,
    "stream_unit_sensor_stats": UnitSensorStats,
    "stream_daily_quality": DailyQuality,
    "stream_sensor_correlation": SensorCorrelation,
    "stream_outlier_alerts": OutlierAlerts,
    "stream_rul_scores": RulScores,
}


class PowerCut(Exception):
    pass


def inject_failure(job, after_commit: bool):
    commit_batch = job.commit_batch

    def failing_commit_batch(batch_df, batch_id):
        if after_commit:
            commit_batch(batch_df, batch_id)
        raise PowerCut

    job.commit_batch = failing_commit_batch
    return job


def wait_for_commits(job, query, n_commits: int) -> None:
    deadline = time.monotonic() + 120
    while len(job.folder.commits) < n_commits:
        assert time.monotonic() < deadline, "the stream did not pick up the delivery"
        query.processAllAvailable()


@pytest.mark.parametrize("name", JOBS)
def test_matches_batch_with_out_of_order_input_and_failures(
    spark, awkward_dir, tmp_path, name
):
    table = "telemetry_lines" if JOBS[name] is TelemetryIngest else "reading_feed"
    job_args = [spark, str(tmp_path / "output")]
    if JOBS[name] is OutlierAlerts:
        job_args.append(build_fence_lookup(train_readings(spark, str(awkward_dir))))
    if JOBS[name] is RulScores:
        model = fit_rul_model(train_readings(spark, str(awkward_dir)))
        model.save(str(tmp_path / "model"))
        job_args.append(str(tmp_path / "model"))
        messages_df = read_table(spark, str(awkward_dir), table).distinct()
        keys = ["message_id", "dataset", "unit_id", "cycle"]
        scores_df = model.predict(messages_df, "rul", keys)
        expected = scores_df.selectExpr(*keys, "rul * int(rul > 0) AS predicted_rul")
    else:
        expected = expected_by_sql(name, awkward_dir)
    input_dir = tmp_path / f"{table}.parquet"
    input_dir.mkdir()
    stream = stream_table(spark, str(tmp_path), table)

    rows = pq.read_table(awkward_dir / f"{table}.parquet")
    arrival_order = np.random.default_rng(3).permutation(len(rows))
    for file_no, indices in enumerate(
        np.split(arrival_order, [len(rows) // 2, len(rows) - 6])
    ):
        pq.write_table(rows.take(indices), input_dir / f"{file_no}.parquet")
        if file_no > 0:
            with pytest.raises(StreamingQueryException, match="PowerCut"):
                inject_failure(
                    JOBS[name](*job_args), after_commit=file_no == 1
                ).catch_up(stream)
        result_df = JOBS[name](*job_args).catch_up(stream)

    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("job", [ReadingUpsert, UnitStatus, RollingTrace, DailyQuality])
def test_empty_input_file_produces_empty_table(spark, awkward_dir, tmp_path, job):
    empty_table = pq.read_table(awkward_dir / "reading_feed.parquet").slice(0, 0)
    pq.write_table(empty_table, tmp_path / "reading_feed.parquet")
    stream = stream_table(spark, str(tmp_path), "reading_feed")
    assert job(spark, str(tmp_path / "output")).catch_up(stream).isEmpty()


@pytest.mark.parametrize(
    "name",
    ["stream_ingest_telemetry", "stream_rolling_mean", "stream_sensor_correlation"],
)
def test_output_is_empty_until_first_input_file_arrives(
    spark, awkward_dir, tmp_path, name
):
    table = "telemetry_lines" if JOBS[name] is TelemetryIngest else "reading_feed"
    input_dir = tmp_path / f"{table}.parquet"
    expected = expected_by_sql(name, awkward_dir)
    input_dir.mkdir()
    job = JOBS[name](spark, tmp_path / "output")
    stream = stream_table(spark, str(tmp_path), table)
    assert_same_rows(job.catch_up(stream), expected.slice(0, 0))
    pq.write_table(
        pq.read_table(awkward_dir / f"{table}.parquet"), input_dir / "first.parquet"
    )
    assert_same_rows(job.catch_up(stream), expected)


@pytest.mark.parametrize("job", [ReadingUpsert, UnitStatus, RollingTrace, DailyQuality])
def test_single_message_scans_small_fraction_of_stored_rows(
    spark, data_root, tmp_path, job
):
    feed_df = read_table(spark, str(data_root / "sf0.1"), "reading_feed").dropna(
        subset="cycle"
    )
    stream_job = job(spark, tmp_path / "stored_tables")
    stream_job.commit_batch(stream_job.transform(feed_df), 0)
    tables = (stream_job.readings if job is ReadingUpsert else stream_job).tables
    n_stored = max(tables.read(table).count() for table in tables.keys)

    bench_df = (
        feed_df.filter("dataset = 'bench' AND unit_id = 88")
        .orderBy("message_id")
        .limit(1)
    )
    update = bench_df.withColumn("message_id", bench_df.message_id + 10**12).toArrow()
    with recorded_work(spark, tmp_path / "stored_tables", tmp_path / "log") as metrics:
        stream_job.commit_batch(
            stream_job.transform(spark.createDataFrame(update, feed_df.schema)), 1
        )
    assert 0 < metrics.rows_scanned < n_stored / 4


@pytest.mark.parametrize("job", [ReadingUpsert, UnitStatus, RollingTrace, DailyQuality])
def test_rows_scanned_per_batch_do_not_scale_with_idle_units_and_days(
    spark, tmp_path, job
):
    def make_messages(units_df, first_cycle, n_cycles, day_offset_expr):
        cycle_expr = (
            f"explode(sequence({first_cycle}L, {first_cycle + n_cycles - 1})) AS cycle"
        )
        ts_expr = f"TIMESTAMP_NTZ '2025-01-01' + make_dt_interval({day_offset_expr})"
        return units_df.selectExpr("id AS unit_id", cycle_expr).selectExpr(
            "unit_id * 1000 + cycle AS message_id",
            *[
                f"{ts_expr} AS sent_at",
                f"{ts_expr} AS received_at",
                "'d' AS dataset",
                "unit_id",
                "cycle",
            ],
            *[f"double(cycle) AS {name}" for name in MEASUREMENTS],
        )

    def measure_rows_scanned(n_units):
        # Fifty active units are spread evenly among idle units, the worst case for data skipping.
        output_dir = tmp_path / f"stored_{n_units}"
        stream_job = job(spark, output_dir)
        history_df = make_messages(
            spark.range(n_units), 1, 30, "-int(unit_id DIV 10 + cycle)"
        )
        stream_job.commit_batch(stream_job.transform(history_df), 0)
        batch_df = make_messages(spark.range(0, n_units, n_units // 50), 29, 10, "-2")
        with recorded_work(spark, output_dir, tmp_path / f"log_{n_units}") as metrics:
            stream_job.commit_batch(stream_job.transform(batch_df), 1)
        return metrics.rows_scanned

    n_scanned_1x = measure_rows_scanned(2500)
    n_scanned_10x = measure_rows_scanned(25_000)
    rows_per_page = 256
    assert (
        0 < n_scanned_10x < 2 * n_scanned_1x + rows_per_page
        and n_scanned_10x < 25_000 * 30 / 10
    )


def test_no_outlier_alerts_without_training_data(spark, awkward_dir, tmp_path):
    fences = build_fence_lookup(
        train_readings(spark, str(awkward_dir)).filter("row_id < 0")
    )
    stream = stream_table(spark, str(awkward_dir), "reading_feed")
    assert OutlierAlerts(spark, str(tmp_path), fences).catch_up(stream).isEmpty()


def test_correction_rewrites_only_affected_rolling_windows(spark, tmp_path):
    def make_messages(cycles_df, message_id_expr, value_expr):
        return cycles_df.selectExpr(
            "'d' AS dataset",
            "1L AS unit_id",
            "id * 1000 AS cycle",
            "CAST(NULL AS timestamp_ntz) AS sent_at",
            f"{message_id_expr} AS message_id",
            f"{value_expr} AS value",
        )

    job = RollingTrace(spark, str(tmp_path))
    job.commit_batch(make_messages(spark.range(200), "id", "0D"), 0)
    job.commit_batch(make_messages(spark.range(100, 101), "999L", "10D"), 1)
    rewritten = collect_by_key(job.folder.read("trace"), "cycle", "rolling_mean")
    assert rewritten == {1000 * row_index: 1.0 for row_index in range(96, 106)}
    assert job.read().count() == 200


def test_running_stream_commits_each_new_file(spark, awkward_dir, tmp_path):
    input_dir = tmp_path / "reading_feed.parquet"
    input_dir.mkdir()
    job = UnitStatus(spark, str(tmp_path / "output"))
    query = job.start(
        stream_table(spark, str(tmp_path), "reading_feed"), "200 milliseconds"
    )
    try:
        for part_file in sorted((awkward_dir / "reading_feed.parquet").iterdir()):
            (input_dir / part_file.name).hardlink_to(part_file)
            wait_for_commits(job, query, len(list(input_dir.iterdir())))
    finally:
        query.stop()
    assert_same_rows(job.read(), expected_by_sql("stream_unit_status", awkward_dir))


def test_text_files_are_ingested_incrementally(spark, tmp_path: Path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    # The invalid token is synthetic test data.
    for name, content in {
        "train_a.txt": "1 1 0.5\n\n1 2 oops\n1 3\n",
        "test_a.txt": "4 9",
    }.items():
        (input_dir / name).write_text(content)
        job = TelemetryIngest(spark, str(tmp_path / "output"))
        job.catch_up(stream_text(spark, str(input_dir)))

    line_key = ["file_name", "line_no"]
    assert collect_by_key(job.read_table("readings"), line_key, "cycle") == {
        ("train_a.txt", 1): 1,
        ("train_a.txt", 4): 3,
        ("test_a.txt", 1): 9,
    }
    assert collect_by_key(job.read_table("quarantine"), line_key, "token") == {
        ("train_a.txt", 3): "oops"
    }
