"""End-to-end tests of the batch jobs, from text files to stored tables. All data is synthetic."""

from __future__ import annotations

import gzip
import math

import pandas as pd
import pytest

from fleetlife.jobs import exporting, reports
from fleetlife.jobs.cleaning import clean_telemetry
from fleetlife.jobs.labelling import LabelledReadings, label_test_files
from fleetlife.jobs.loading import (
    LabelTables,
    TelemetryTables,
    to_file_columns,
    to_reading_columns,
    read_parsed,
)
from fleetlife.jobs.merging import CurrentReadings
from fleetlife.models.linear import fit_rul_model
from fleetlife.operators import correlation, lifecycle, outliers, signals
from fleetlife.schema import LABELS_SCHEMA, LINES_SCHEMA, MEASUREMENTS
from fleetlife.sources.commits import OutputFolder
from fleetlife.sources.labels import read_rul_labels
from fleetlife.sources.tables import read_table, train_readings
from fleetlife.sources.telemetry import (
    BadLineError,
    TelemetryFormat,
    accepted_lines,
    read_telemetry,
)
from fleetlife.sources.text import read_lines
from tests.helpers import (
    assert_same_rows,
    collect_by_key,
    expected_by_sql,
    frame,
    make_panel,
    recorded_work,
    settings,
)


def write_files(folder, files):
    folder.mkdir()
    for name, content in files.items():
        (folder / name).write_bytes(content.encode())
    return str(folder)


def write_lines_as_files(lines_path, folder):
    lines = pd.read_parquet(lines_path).sort_values("line_no")
    return write_files(
        folder, (lines.groupby("file_name")["line"].agg("\n".join) + "\n").to_dict()
    )


@pytest.fixture
def text_dir(awkward_dir, tmp_path):
    return write_lines_as_files(
        awkward_dir / "telemetry_lines.parquet", tmp_path / "text"
    )


@pytest.fixture
def label_dir(awkward_dir, tmp_path):
    return write_lines_as_files(
        awkward_dir / "label_lines.parquet", tmp_path / "label_text"
    )


def test_read_lines_numbers_lines_across_file_splits(spark, tmp_path):
    lines = [f"{i}\r{'x' * (i % 50)}" if i % 9 else "" for i in range(5000)]
    folder = write_files(
        tmp_path / "in", {"a b+c%.txt": "\n".join(lines), "skipped.csv": "1"}
    )
    (tmp_path / "in/packed.txt.gz").write_bytes(gzip.compress(b"first\nsecond\n"))
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 4096,
            "spark.sql.files.openCostInBytes": 0,
        },
    ):
        actual = collect_by_key(
            read_lines(spark, folder, "*.txt*"), ["file_name", "line_no"], "line"
        )
    expected = {("a b+c%.txt", i + 1): line for i, line in enumerate(lines)}
    assert actual == expected | {
        ("packed.txt.gz", 1): "first",
        ("packed.txt.gz", 2): "second",
    }


def test_load_writes_batch_once_and_numbers_lines_across_file_splits(spark, tmp_path):
    n_lines = 20_000
    lines = [
        f"1 {n} 0.5" if n % 1000 > 1 else "bad" * (n % 1000)
        for n in range(1, n_lines + 1)
    ]
    folder = write_files(
        tmp_path / "incoming", {"a.txt": "\n".join([*lines, ""]), "b.txt": "1 1"}
    )
    tables = TelemetryTables(spark, tmp_path / "out")
    split_conf = {
        "spark.sql.files.maxPartitionBytes": 9000,
        "spark.sql.files.openCostInBytes": 0,
    }
    recorder = recorded_work(spark, tmp_path / "incoming", tmp_path / "log")
    with settings(spark, split_conf), recorder as metrics:
        readings = tables.load(folder)
    assert (
        metrics.rows_scanned == n_lines + 1
        and n_lines < metrics.rows_written < 1.01 * n_lines
    )
    assert tables.folder.read("block_offsets").count() > 20

    assert (readings.count(), readings.where("line_no <=> cycle").count()) == (
        n_lines - 39,
    ) * 2
    rejected = collect_by_key(tables.read("quarantine"), "line_no", "line")
    assert rejected == dict.fromkeys(range(1, n_lines, 1000), "bad")


def test_folder_and_dataframe_sources_load_into_same_tables(as_if_huge, tmp_path):
    folder = write_files(tmp_path / "in", {"a.txt": "\n1 2\n", "b.txt": "1 1\n1 2\n"})
    lines = frame(as_if_huge, [("b.txt", 7, "1 7"), ("c.txt", 9, "1 9")], LINES_SCHEMA)
    for source in (lines, folder, lines):
        readings = TelemetryTables(as_if_huge, tmp_path / "out").load(source)
    actual = collect_by_key(readings, "file_name", "line_no", "cycle")
    assert actual == {"a.txt": (2, 2), "b.txt": (7, 7), "c.txt": (9, 9)}


def test_text_folder_load_matches_reference_sql(
    spark, text_dir, label_dir, awkward_dir, tmp_path
):
    tables = TelemetryTables(spark, tmp_path / "telemetry")
    assert_same_rows(
        tables.load(text_dir), expected_by_sql("read_telemetry", awkward_dir)
    )
    assert_same_rows(
        tables.read("quarantine"), expected_by_sql("telemetry_quarantine", awkward_dir)
    )
    n_lines = read_table(spark, str(awkward_dir), "telemetry_lines").count()
    assert tables.read("line_counts").toPandas()["n_lines"].sum() == n_lines

    labels = LabelTables(spark, tmp_path / "labels")
    assert_same_rows(
        labels.load(label_dir), expected_by_sql("read_rul_labels", awkward_dir)
    )
    assert labels.read("quarantine").count() == 9


def test_reloading_file_replaces_its_valid_and_quarantined_rows(spark, tmp_path):
    first_batch = {
        "a.txt": "1 1\nbad\n1 2\n",
        "b.txt": "2 1\n",
        "c.txt": "3 1\n",
        "RUL_x.txt": "5\n6\n",
        "RUL_y.txt": "7",
    }
    second_batch = {"a.txt": "1 9\n", "c.txt": "worse\n", "RUL_x.txt": "NA\n"}
    for batch_id, files in enumerate([first_batch, second_batch]):
        folder = write_files(tmp_path / f"delivery{batch_id}", files)
        readings = TelemetryTables(spark, tmp_path / "telemetry").load(folder)
        labels = LabelTables(spark, tmp_path / "labels").load(folder)

    assert collect_by_key(readings, "file_name", "cycle") == {"a.txt": 9, "b.txt": 1}
    quarantine = TelemetryTables(spark, tmp_path / "telemetry").read("quarantine")
    assert collect_by_key(quarantine, "file_name", "line") == {"c.txt": "worse"}
    assert collect_by_key(labels, "dataset", "rul") == {"y": 7}


def test_reloading_emptied_file_deletes_its_rows(spark, tmp_path):
    initial = {
        "a +%.txt": "1 1\nbad\n",
        "b.txt": "2 1\n",
        "RUL_x.txt": "5\nNA\n",
        "RUL_y.txt": "7",
    }
    tables = TelemetryTables(spark, tmp_path / "t")
    labels = LabelTables(spark, tmp_path / "l")
    for batch_id, files in enumerate([initial, {"a +%.txt": "", "RUL_x.txt": ""}]):
        folder = write_files(tmp_path / f"delivery{batch_id}", files)
        readings = tables.load(folder)
        ruls = labels.load(folder)
    assert collect_by_key(readings, "file_name", "unit_id") == {"b.txt": 2}
    assert collect_by_key(ruls, "dataset", "rul") == {"y": 7}
    assert tables.read("quarantine").isEmpty() and labels.read("quarantine").isEmpty()


def test_malformed_lines_do_not_reach_downstream_filters_or_models(
    spark, text_dir, awkward_dir
):
    readings = read_telemetry(spark, text_dir, strict=False)
    expected = expected_by_sql("read_telemetry", awkward_dir).to_pandas()
    predicate = "sensor_2 > 0 and sensor_3 > 0"
    assert readings.where(predicate).count() == len(expected.query(predicate))
    assert fit_rul_model(readings).parameters.n_rows > 0


def test_strict_load_reports_first_bad_line_and_commits_nothing(spark, tmp_path):
    folder = write_files(tmp_path / "in", {"a.txt": "1 1 0.5\n1 2 ERR\n1 3 0.5 0.5\n"})
    tables = TelemetryTables(spark, tmp_path / "out")
    with pytest.raises(BadLineError, match="a.txt line 2: bad_number .'ERR' in bar"):
        tables.load(folder, strict=True, layout=TelemetryFormat(("bar",)))
    assert not OutputFolder(spark, tmp_path / "out").commits


def test_single_files_can_be_read_without_writing_tables(spark, tmp_path):
    folder = write_files(
        tmp_path / "in", {"a.txt": "7 1 0.5\nbad\n", "RUL_x.txt": "30 \n\n17 \n"}
    )
    with pytest.raises(BadLineError):
        read_telemetry(spark, f"{folder}/a.txt")
    readings = read_telemetry(spark, f"{folder}/a.txt", strict=False)
    assert [row[:6] for row in readings.collect()] == [(1, "a.txt", 7, 1, 0.5, None)]
    assert collect_by_key(read_rul_labels(spark, folder), "unit_id", "rul") == {
        1: 30,
        3: 17,
    }


def test_audit_report_recovers_from_failed_run(
    spark, text_dir, awkward_dir, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(reports.units, "cycle_count_summary", lambda readings: 1 / 0)
        reports.data_audit(spark, text_dir, tmp_path)
    summary = reports.data_audit(spark, text_dir, tmp_path)

    assert_same_rows(summary, expected_by_sql("data_audit_job", awkward_dir))
    (report,) = OutputFolder(spark, tmp_path).commits
    trace_keys = (
        report.read("sensor_traces").select("file_name", "unit_id").distinct().collect()
    )
    assert sorted(map(tuple, trace_keys)) == [
        ("train_mixed.txt", unit) for unit in (15, 25, 90)
    ]


def test_degradation_report(spark, text_dir, awkward_dir, tmp_path):
    summary = reports.degradation_analysis(spark, text_dir, tmp_path)
    assert_same_rows(summary, expected_by_sql("degradation_analysis_job", awkward_dir))

    report = OutputFolder(spark, tmp_path).latest()
    readings = to_reading_columns(accepted_lines(read_parsed(report)))
    for table in ("sensor_correlation", "cycle_correlation", "high_absolute_pairs"):
        expected = to_file_columns(getattr(correlation, table)(readings))
        assert_same_rows(report.read(table).select(*expected.columns), expected)
    top_sensors = collect_by_key(
        outliers.top_outlier_sensor(readings), "dataset", "feature"
    )
    trace_keys = (
        report.read("top_outlier_trace")
        .select("file_name", "unit_id", "feature")
        .distinct()
    )
    assert collect_by_key(trace_keys, "file_name", "unit_id", "feature") == {
        name: (1, feature)
        for name, feature in top_sensors.items()
        if name != "train_keyless.txt"
    }


def test_life_stage_report(spark, text_dir, awkward_dir, tmp_path):
    summary = reports.life_stage_analysis(spark, text_dir, tmp_path)
    assert_same_rows(summary, expected_by_sql("life_stage_analysis_job", awkward_dir))

    report = OutputFolder(spark, tmp_path).latest()
    readings = to_reading_columns(accepted_lines(read_parsed(report)))
    assert_same_rows(
        report.read("stage_zscores"),
        to_file_columns(lifecycle.stage_zscores(readings)),
        1e-6,
    )
    assert_same_rows(
        report.read("sensor_noise"), to_file_columns(signals.sensor_noise(readings))
    )
    labelled = report.read("labelled_readings")
    assert {"sensor_21_diff", "rul", "life_progress", "life_stage"} < set(
        labelled.columns
    )


def test_label_test_files_assigns_ground_truth_rul(
    spark, text_dir, label_dir, awkward_dir, tmp_path
):
    report = label_test_files(spark, text_dir, label_dir, tmp_path)
    assert_same_rows(report, expected_by_sql("label_test_files_job", awkward_dir))
    labelled = OutputFolder(spark, tmp_path).read("labelled_readings")
    failures = labelled.groupBy(
        "dataset", "unit_id", (labelled.cycle + labelled.rul).alias("failure_cycle")
    ).count()
    expected = report.where("n_rows > 0").selectExpr(
        "dataset", "unit_id", "failure_cycle", "n_rows AS count"
    )
    assert_same_rows(failures, expected)


def test_merge_is_idempotent_across_overlapping_batches(spark, awkward_dir, tmp_path):
    initial = train_readings(spark, str(awkward_dir))
    feed = read_table(spark, str(awkward_dir), "reading_feed")
    for batch_filter in (
        "message_id % 3 = 1",
        "message_id % 3 = 0",
        "message_id % 3 > 0",
        "true",
    ):
        current = CurrentReadings(spark, tmp_path)
        current.initialize(initial)
        current.merge(feed.where(batch_filter))

    assert_same_rows(
        current.read_outcomes(), expected_by_sql("merge_reading_feed", awkward_dir)
    )
    assert current.tables.folder.read(
        "readings"
    ).isEmpty(), "a replay writes no readings"
    has_null_key = "unit_id IS NULL OR cycle IS NULL"
    n_messages = feed.where(has_null_key).select("message_id").distinct().count()
    assert (
        current.read_quarantine().count()
        == initial.where(has_null_key).count() + n_messages
    )


def test_label_refresh_rewrites_only_units_with_increased_lifetime(spark, tmp_path):
    initial = make_panel(spark, [(1, 1, 0), (1, 2, 0), (1, None, 0), (2, 5, 0)])
    updates = make_panel(spark, [(1, 10, 0), (2, 5, 0), (3, 8, 0)])
    refresh_reports = []
    for _ in range(2):
        labelled = LabelledReadings(spark, tmp_path)
        labelled.initialize(initial)
        refresh_reports.append(
            [tuple(row) for row in labelled.refresh(updates).collect()]
        )

    assert (
        refresh_reports == [[("d", 1, 2, 10, 2, 2)]] * 2
    ), "a rerun returns the same report"
    assert len(labelled.tables.folder.commits) == 2, "and writes nothing"
    assert collect_by_key(labelled.read(), "row_id", "rul", "life_stage") == {
        0: (9, "Early-life"),
        1: (8, "Early-life"),
        2: (None, None),
        3: (0, "Late-life"),
    }
    assert labelled.tables.folder.read("readings").where("unit_id = 2").isEmpty()


def test_cleaning_fills_gaps_by_interpolating_residuals(spark, tmp_path):
    rows = [
        (1, 1, 0, 9),
        (1, 2, 50, 777),
        (1, 2, 50, None),
        (1, 5, 0, 11),
        (1, 6, 0, None),
    ]
    rows += [
        (1, 7, None, None),
        (2, 1, 50, 100),
        (3, 1, 50, float("inf")),
        (None, 1, 0, 5),
    ]
    cleaned = clean_telemetry(
        make_panel(spark, rows, ["load", "a"]), tmp_path, ["a"], ["load"]
    )
    assert collect_by_key(cleaned, ["unit_id", "cycle"], "a", "n_filled") == {
        (1, 1): (9, 0),
        (1, 2): (99.5, 1),
        (1, 5): (11, 0),
        (1, 6): (11, 1),
        (1, 7): (None, 0),
        (2, 1): (100, 0),
        (3, 1): (None, 0),
    }
    output = OutputFolder(spark, tmp_path)
    assert collect_by_key(output.read("quarantine"), "row_id", "reason") == {
        1: "superseded",
        8: "null_key",
    }
    assert collect_by_key(
        output.read("fill_counts"), "feature", "n_filled", "n_missing"
    ) == {"a": (2, 2)}


@pytest.fixture
def fleets(spark, awkward_dir):
    table_names = ("train_readings", "test_readings", "rul_labels")
    return [read_table(spark, str(awkward_dir), name) for name in table_names]


def test_exported_part_files_concatenate_in_order(spark, fleets, awkward_dir, tmp_path):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        lines = exporting.export_fleet_files(*fleets, tmp_path)
    assert_same_rows(lines, expected_by_sql("export_fleet_files_job", awkward_dir), 0)

    def list_part_files(name):
        return sorted(tmp_path.glob(f"commit=*/files/file_name={name}/part-*"))

    assert len(list_part_files("train_rig.txt")) > 1
    assert (
        "".join(part.read_text() for part in list_part_files("RUL_mixed.txt"))
        == "12\nNA\n0\nNA\n"
    )
    unmatched_labels = OutputFolder(spark, tmp_path).read("label_quarantine")
    assert collect_by_key(unmatched_labels, "source_unit_id", "rul") == {99: 5}


def test_export_writes_expected_file_contents(spark, tmp_path):
    def make_readings(*rows):
        return make_panel(spark, [(*row, *[None] * 22) for row in rows], MEASUREMENTS)

    train = make_readings(
        (30, 2, 0.1, 1e-7), (30, 1, -0.5, math.nan), (4, 9, 100, 0), (None, 1, 0, 0)
    )
    test = make_readings((8, 5, 2.5, 3), (6, 1, 1, 1), (6, 1, 0, 1))
    labels = frame(spark, [("d", 8, 41), ("d", 7, 3)], LABELS_SCHEMA)
    exporting.export_fleet_files(train, test, labels, tmp_path)

    def read_exported(name):
        part_files = sorted(tmp_path.glob(f"commit=*/files/file_name={name}/part-*"))
        return "".join(part.read_text() for part in part_files).replace(
            " NA" * 22 + "\n", "|"
        )

    assert read_exported("train_d.txt") == "1 9 100.0 0.0|2 1 -0.5 NA|2 2 0.1 1.0E-7|"
    assert read_exported("test_d.txt") == "1 1 1.0 1.0|1 1 0.0 1.0|2 5 2.5 3.0|"
    assert read_exported("RUL_d.txt") == "NA\n41\n"


def test_export_with_missing_line_is_not_committed(
    spark, fleets, tmp_path, monkeypatch
):
    original_write = exporting._write_pieces
    monkeypatch.setattr(
        exporting,
        "_write_pieces",
        lambda lines, folder: original_write(lines.where("line != '40'"), folder),
    )
    with pytest.raises(exporting.ExportVerificationError, match="RUL_unseen.txt"):
        exporting.export_fleet_files(*fleets, tmp_path)
    assert not OutputFolder(spark, tmp_path).commits
