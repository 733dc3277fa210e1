"""Queries that ingest, report on, merge, clean and export source data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlife.jobs import reports
from fleetlife.jobs.bucketing import bucket_fleet
from fleetlife.jobs.cleaning import clean_telemetry
from fleetlife.jobs.exporting import export_fleet_files
from fleetlife.jobs.labelling import LabelledReadings, label_test_files
from fleetlife.jobs.loading import LabelTables, TelemetryTables, validate_telemetry
from fleetlife.jobs.merging import CurrentReadings
from fleetlife.jobs.versioning import ReadingHistory
from fleetlife.operators.lifecycle import with_life_labels
from fleetlife.plans.checkpoints import new_scratch_path
from fleetlife.schema import MEASUREMENTS, SEGMENT_COLUMN
from fleetlife.sources.tables import (
    read_stored_table,
    read_table,
    rul_labels,
    test_readings,
    train_readings,
)


def read_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw telemetry lines into a typed table, quarantining invalid lines."""
    tables = TelemetryTables(spark, new_scratch_path(spark, "telemetry"))
    return tables.load(read_table(spark, data_dir, "telemetry_lines"))


def telemetry_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined telemetry lines with their rejection reasons."""
    lines = read_table(spark, data_dir, "telemetry_lines")
    return validate_telemetry(spark, lines, new_scratch_path(spark, "validation"))


def read_rul_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load unkeyed label lines into a table keyed by dataset and test unit."""
    tables = LabelTables(spark, new_scratch_path(spark, "labels"))
    return tables.load(read_table(spark, data_dir, "label_lines"))


def data_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the audit report for all source files and return its summary."""
    lines = read_table(spark, data_dir, "telemetry_lines")
    return reports.data_audit(spark, lines, new_scratch_path(spark, "audit"))


def degradation_analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the correlation and outlier report for the train files and return its summary."""
    lines = read_table(spark, data_dir, "telemetry_lines")
    return reports.degradation_analysis(
        spark, lines, new_scratch_path(spark, "degradation")
    )


def life_stage_analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the noise and life-stage report for the train files and return its summary."""
    lines = read_table(spark, data_dir, "telemetry_lines")
    return reports.life_stage_analysis(
        spark, lines, new_scratch_path(spark, "life-stages")
    )


def label_test_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the raw test files and report which units match a label."""
    return label_test_files(
        spark,
        read_table(spark, data_dir, "telemetry_lines"),
        read_table(spark, data_dir, "label_lines"),
        new_scratch_path(spark, "test-labels"),
    )


def merge_reading_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the train readings by key and upsert the feed into them."""
    current_readings = CurrentReadings(spark, new_scratch_path(spark, "readings"))
    current_readings.initialize(train_readings(spark, data_dir))
    current_readings.merge(read_table(spark, data_dir, "reading_feed"))
    return current_readings.read_outcomes()


def reading_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record the validity interval of each version of a reading (SCD Type 2)."""
    history = ReadingHistory(spark, new_scratch_path(spark, "history"))
    history.initialize(train_readings(spark, data_dir))
    history.add(read_table(spark, data_dir, "reading_feed"))
    return history.read()


def refresh_life_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store labelled train readings and relabel units with a longer lifetime in the feed."""
    labelled_readings = LabelledReadings(spark, new_scratch_path(spark, "labelled"))
    labelled_readings.initialize(train_readings(spark, data_dir))
    return labelled_readings.refresh(read_table(spark, data_dir, "reading_feed"))


def bucket_fleet_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bucketed fleet tables and label the stored train readings without a shuffle."""
    output_dir = new_scratch_path(spark, "buckets")
    bucket_fleet(*_read_fleet_tables(spark, data_dir), output_dir)
    return with_life_labels(read_stored_table(spark, output_dir)).drop(
        *MEASUREMENTS, SEGMENT_COLUMN
    )


def clean_telemetry_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings by unit and cycle, and impute missing sensor values per regime."""
    return clean_telemetry(
        train_readings(spark, data_dir), new_scratch_path(spark, "clean")
    )


def export_fleet_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the fleet tables as train, test and label text files, and read them back."""
    return export_fleet_files(
        *_read_fleet_tables(spark, data_dir), new_scratch_path(spark, "export")
    )


def _read_fleet_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        reader(spark, data_dir)
        for reader in (train_readings, test_readings, rul_labels)
    ]
