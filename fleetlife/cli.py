"""Run the library's jobs, streams and ready-made queries from the command line."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from fleetlife.jobs import predicting, reports
from fleetlife.jobs.backtesting import run_maintenance_backtest
from fleetlife.jobs.bucketing import bucket_fleet
from fleetlife.jobs.cleaning import clean_telemetry
from fleetlife.jobs.exporting import export_fleet_files
from fleetlife.jobs.labelling import LabelledReadings, label_test_files
from fleetlife.jobs.loading import LabelTables, TelemetryTables, validate_telemetry
from fleetlife.jobs.merging import CurrentReadings
from fleetlife.jobs.phasing import life_phase_report
from fleetlife.jobs.validating import validate_sensors
from fleetlife.jobs.versioning import ReadingHistory
from fleetlife.models.health import HealthyBaseline, fit_health_index
from fleetlife.models.linear import LinearModel, fit_rul_model
from fleetlife.operators.outliers import build_fence_lookup
from fleetlife.queries.catalog import all_queries
from fleetlife.session import build_session
from fleetlife.sources import tables
from fleetlife.sources.commits import OutputFolder
from fleetlife.sources.telemetry import BadLineError
from fleetlife.sources.text import stream_text
from fleetlife.streaming.histories import RollingTrace, UnitStatus
from fleetlife.streaming.ingest import ReadingUpsert, TelemetryIngest
from fleetlife.streaming.runner import StreamJob
from fleetlife.streaming.scoring import OutlierAlerts, RulScores
from fleetlife.streaming.statistics import (
    DailyQuality,
    SensorCorrelation,
    UnitSensorStats,
)

Command = Callable[[SparkSession, argparse.Namespace], DataFrame]

_REPORTS = {
    "validation": validate_telemetry,
    "audit": reports.data_audit,
    "degradation": reports.degradation_analysis,
    "life-stages": reports.life_stage_analysis,
}

_PREDICTIONS = {
    "remaining-life": predicting.remaining_life_job,
    "failure": predicting.failure_warning_job,
    "life-stage": predicting.life_stage_job,
}

_MODEL_FITTERS = {
    "health": fit_health_index,
    "anomaly": HealthyBaseline.fit,
    "rul": fit_rul_model,
}

_LABELLED_SPLITS = ("train_readings", "test_readings", "rul_labels")

_STREAMING_JOBS = {
    "readings": ReadingUpsert,
    "status": UnitStatus,
    "trace": RollingTrace,
    "stats": UnitSensorStats,
    "quality": DailyQuality,
    "correlation": SensorCorrelation,
}

_FOLDER_HELP = {
    "text_dir": "folder of train_*.txt, test_*.txt and RUL_*.txt files",
    "data_dir": "folder of Parquet tables such as train_readings.parquet",
    "output_dir": "folder that the job commits its tables to",
    "model_dir": "folder of a saved model",
    "readings": "Parquet table of readings",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command and show the first rows of its result."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in sorted(all_queries().items()):
            print(f"{name:30} {query.__doc__}")
        return
    try:
        result = args.run(build_session(f"fleetlife {args.command}"), args)
    except (AnalysisException, BadLineError, FileNotFoundError) as error:
        sys.exit(f"fleetlife: {error}")
    result.show(args.rows, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fleetlife", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the ready-made queries.")

    def add_command(
        name: str, handler: Command, *path_args: str, kinds: Sequence[str] = ()
    ):
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        if kinds:
            subparser.add_argument(
                "kind", choices=kinds, metavar="NAME" if name == "query" else None
            )
        for path_arg in path_args:
            subparser.add_argument(path_arg, help=_FOLDER_HELP[path_arg])
        subparser.add_argument(
            "--rows", type=int, default=20, help="how many result rows to show"
        )
        return subparser

    text_args = ("text_dir", "output_dir")
    table_args = ("data_dir", "output_dir")
    add_command("report", _run_report, *text_args, kinds=list(_REPORTS))
    load_parser = add_command("load", _run_load, *text_args)
    load_parser.add_argument(
        "--strict", action="store_true", help="fail on the first bad line"
    )
    add_command("load-labels", _run_load_labels, *text_args)
    add_command("label-tests", _run_label_tests, *text_args)
    add_command("merge", _run_merge, *table_args)
    history_parser = add_command("history", _run_history, *table_args)
    history_parser.add_argument(
        "--at", type=datetime.fromisoformat, help="show what was known then (UTC)"
    )
    add_command("refresh-labels", _run_refresh_labels, *table_args)
    bucket_parser = add_command("bucket", _bucket, *table_args)
    bucket_parser.add_argument(
        "--buckets", type=int, help="by default, one per shuffle partition"
    )
    bucket_parser.add_argument(
        "--extend", action="store_true", help="add only the readings loaded since"
    )
    add_command("clean", _run_clean, *table_args)
    add_command("export", _run_export, *table_args)
    add_command("backtest", _run_backtest, *table_args)
    add_command("phases", _run_phases, *table_args)
    add_command("validate-sensors", _run_validate_sensors, *table_args)
    add_command("fit", _run_fit, "data_dir", "model_dir", kinds=list(_MODEL_FITTERS))
    add_command(
        "score",
        _run_score,
        "model_dir",
        "readings",
        "output_dir",
        kinds=list(_MODEL_FITTERS),
    )
    add_command("predict", _run_predict, *table_args, kinds=list(_PREDICTIONS))
    query_parser = add_command(
        "query", _run_query, "data_dir", kinds=sorted(all_queries())
    )
    query_parser.add_argument(
        "--output", help="new folder to write the whole result to as Parquet"
    )
    ingest_parser = add_command("ingest", _run_ingest, *text_args)
    stream_parser = add_command(
        "stream", _run_stream, *table_args, kinds=[*_STREAMING_JOBS, "alerts", "scores"]
    )
    for subparser in (ingest_parser, stream_parser):
        subparser.add_argument(
            "--interval", help='keep running, such as every "30 seconds"'
        )
    add_command("show", _run_show, "output_dir").add_argument(
        "table", help="a table of the newest commit"
    )
    return parser


def _run_report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write a report on delivered text files."""
    return _REPORTS[args.kind](spark, args.text_dir, args.output_dir)


def _run_load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load telemetry text files into a typed table."""
    return TelemetryTables(spark, args.output_dir).load(
        args.text_dir, strict=args.strict
    )


def _run_load_labels(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load remaining-life label files into a keyed table."""
    return LabelTables(spark, args.output_dir).load(args.text_dir)


def _run_label_tests(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Label test text files with their true remaining life."""
    return label_test_files(spark, args.text_dir, args.text_dir, args.output_dir)


def _run_merge(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Upsert the feed into the stored train readings."""
    current = CurrentReadings(spark, args.output_dir)
    current.initialize(tables.train_readings(spark, args.data_dir))
    current.merge(tables.read_table(spark, args.data_dir, "reading_feed"))
    return current.read_outcomes()


def _run_history(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Add the feed to the stored history of every reading's versions."""
    history = ReadingHistory(spark, args.output_dir)
    history.initialize(tables.train_readings(spark, args.data_dir))
    history.add(tables.read_table(spark, args.data_dir, "reading_feed"))
    return history.read() if args.at is None else history.as_known_at(args.at)


def _run_refresh_labels(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Repair stored life labels where the feed shows that a unit lived longer."""
    labelled = LabelledReadings(spark, args.output_dir)
    labelled.initialize(tables.train_readings(spark, args.data_dir))
    return labelled.refresh(tables.read_table(spark, args.data_dir, "reading_feed"))


def _bucket(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Store the fleets in buckets, as a data folder whose studies need no shuffle."""
    inputs = [
        tables.read_table(spark, args.data_dir, name) for name in _LABELLED_SPLITS
    ]
    return bucket_fleet(*inputs, args.output_dir, args.buckets, extend=args.extend)


def _run_clean(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Keep one train reading per cycle and fill missing sensor values."""
    return clean_telemetry(tables.train_readings(spark, args.data_dir), args.output_dir)


def _run_export(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish the stored fleets as verified text files."""
    inputs = [
        tables.read_table(spark, args.data_dir, name) for name in _LABELLED_SPLITS
    ]
    return export_fleet_files(*inputs, args.output_dir)


def _run_backtest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Replay the failed units under sensor-driven withdrawal."""
    return run_maintenance_backtest(
        tables.train_readings(spark, args.data_dir), args.output_dir
    )


def _run_phases(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Find each failed unit's life phases and compare them with the life stages."""
    return life_phase_report(
        tables.read_stored_table(spark, args.data_dir), args.output_dir
    )


def _run_validate_sensors(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Report the sensors of running units that look faulty."""
    inputs = [
        tables.read_table(spark, args.data_dir, name) for name in _LABELLED_SPLITS[:2]
    ]
    return validate_sensors(*inputs, args.output_dir)


def _run_fit(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Fit a model to the train readings and save it for later ones."""
    model = _MODEL_FITTERS[args.kind](tables.train_readings(spark, args.data_dir))
    model.save(args.model_dir)
    return model.parameters.table


def _run_score(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Apply a saved model to a table of readings."""
    readings = spark.read.parquet(args.readings)
    if args.kind == "anomaly":
        scores = HealthyBaseline.load(spark, args.model_dir).score(readings)
    else:
        scores = LinearModel.load(spark, args.model_dir).predict(readings, args.kind)
    return OutputFolder(spark, args.output_dir).save(scores=scores).read("scores")


def _run_predict(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train a model on failed units and predict for the running ones."""
    inputs = [
        tables.read_table(spark, args.data_dir, name) for name in _LABELLED_SPLITS
    ]
    return _PREDICTIONS[args.kind](*inputs, args.output_dir)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run one of the ready-made queries."""
    result = all_queries()[args.kind](spark, args.data_dir)
    if args.output is None:
        return result
    result.write.parquet(args.output)
    return spark.read.parquet(args.output)


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load train and test text files as they appear."""
    files = stream_text(spark, args.text_dir, "{train,test}_*.txt")
    return _run_streaming_job(
        TelemetryIngest(spark, args.output_dir), files, args.interval
    )


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Keep a table current from the feed."""
    read_train = tables.train_readings
    if args.kind == "alerts":
        job = OutlierAlerts(
            spark, args.output_dir, build_fence_lookup(read_train(spark, args.data_dir))
        )
    elif args.kind == "scores":
        model_dir = f"{args.output_dir}/model"
        if not OutputFolder(spark, model_dir).commits:
            fit_rul_model(read_train(spark, args.data_dir)).save(model_dir)
        job = RulScores(spark, args.output_dir, model_dir)
    else:
        job = _STREAMING_JOBS[args.kind](spark, args.output_dir)
    feed = tables.stream_table(spark, args.data_dir, "reading_feed")
    return _run_streaming_job(job, feed, args.interval)


def _run_show(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show a table of a report."""
    return OutputFolder(spark, args.output_dir).read(args.table)


def _run_streaming_job(
    job: StreamJob, stream: DataFrame, interval: str | None
) -> DataFrame:
    job.start(stream, interval).awaitTermination()
    return job.read()
