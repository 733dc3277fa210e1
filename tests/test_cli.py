"""Test that each CLI command runs its job and prints the result. The text files are synthetic."""

from __future__ import annotations

import pytest

from fleetlife.cli import main
from fleetlife.queries.catalog import all_queries

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def run(capsys):
    def run_command(*args) -> str:
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def text_dir(tmp_path):
    (tmp_path / "test_a.txt").write_text("1 1 0.5\n1 2 ERR\n")
    (tmp_path / "RUL_a.txt").write_text("41 \n")
    return tmp_path


def test_list_describes_every_query(run):
    descriptions = dict(line.split(maxsplit=1) for line in run("list").splitlines())
    assert descriptions.keys() == all_queries().keys()
    assert all(description.endswith(".") for description in descriptions.values())


def test_query_writes_full_result(run, spark, awkward_dir, tmp_path):
    assert "lifetime" in run(
        "query", "unit_lifetimes", awkward_dir, "--output", tmp_path / "out"
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 16


@pytest.mark.parametrize(
    ("command", "expected"),
    [
        ("load", "0.5"),
        ("load-labels", "41"),
        ("label-tests", "labelled"),
        ("ingest", "n_rejected"),
    ],
)
def test_commands_on_text_files(run, text_dir, command, expected):
    assert expected in run(command, text_dir, text_dir / "_out")


@pytest.mark.parametrize(
    ("command", "expected"),
    [
        ("merge", "outcome"),
        ("refresh-labels", "n_restaged"),
        ("bucket --buckets 2", "n_long_rows"),
        ("bucket --extend", "n_long_rows"),
        ("history --at 2025-03-09T12:00", "valid_to"),
        ("phases", "end_progress"),
        ("validate-sensors", "train_rmse"),
        ("backtest", "cycles_lost"),
        ("predict life-stage", "predicted_stage"),
        ("stream status", "n_revised"),
        ("stream scores", "predicted_rul"),
    ],
)
def test_commands_on_tables(run, awkward_dir, tmp_path, command, expected):
    assert expected in run(*command.split(), awkward_dir, tmp_path)


@pytest.mark.parametrize(
    ("kind", "column"), [("health", "health"), ("anomaly", "score")]
)
def test_saved_model_scores_new_readings(run, awkward_dir, tmp_path, kind, column):
    run("fit", kind, awkward_dir, tmp_path / "model")
    run(
        "score",
        kind,
        tmp_path / "model",
        awkward_dir / "test_readings.parquet",
        tmp_path / "out",
    )
    assert column in run("show", tmp_path / "out", "scores")


def test_show_prints_saved_report(run, text_dir):
    assert "ERR" in run("report", "validation", text_dir, text_dir / "_out")
    assert "bad_number" in run("show", text_dir / "_out", "line_counts")
    with pytest.raises(SystemExit, match="line_counts, quarantine"):
        run("show", text_dir / "_out", "misspelt")


def test_missing_directory_error_includes_path(run, tmp_path):
    with pytest.raises(SystemExit, match="nowhere"):
        run("load", tmp_path / "nowhere", tmp_path / "out")


def test_strict_load_error_identifies_malformed_line(run, text_dir):
    with pytest.raises(SystemExit, match="test_a.txt line 2"):
        run("load", text_dir, text_dir / "_out", "--strict")
