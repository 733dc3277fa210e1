"""Data profiling, data quality checks and per-unit summaries of the loaded readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlife.jobs.cardinality import DistinctValueSketches
from fleetlife.operators import quality, signals, units
from fleetlife.plans.checkpoints import new_scratch_path
from fleetlife.sources.tables import (
    read_stored_table,
    read_combined_splits,
    train_readings,
)

_SPLIT = ("split", "dataset")


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and fields of the train and test readings."""
    return quality.table_shape(read_combined_splits(spark, data_dir), by=_SPLIT)


def column_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each field's type, null count and non-null count for the train and test splits."""
    return quality.column_info(read_combined_splits(spark, data_dir), by=_SPLIT)


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each field's missing values."""
    return quality.null_counts(train_readings(spark, data_dir))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate readings, excluding the first occurrence of each."""
    return quality.duplicate_rows(train_readings(spark, data_dir))


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each field's exact distinct count."""
    return quality.distinct_counts(train_readings(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each field's distinct count in train, test and both, using stored sketches."""
    sketches = DistinctValueSketches(spark, new_scratch_path(spark, "sketches"))
    sketches.add(read_combined_splits(spark, data_dir))
    return sketches.estimates()


def constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields that have a constant value."""
    return quality.constant_columns(train_readings(spark, data_dir))


def cycle_sequence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each unit's history for missing, duplicate and out-of-order cycles."""
    return quality.cycle_sequence_audit(train_readings(spark, data_dir))


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of readings where a normally varying sensor stays constant on one unit."""
    return signals.stuck_sensor_runs(read_stored_table(spark, data_dir))


def cycle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each unit's recorded cycles."""
    return units.cycle_counts(train_readings(spark, data_dir))


def cycle_count_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the per-unit cycle counts for each fleet."""
    return units.cycle_count_summary(train_readings(spark, data_dir))


def unit_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unit's lifetime and recorded cycle count."""
    return units.unit_lifetimes(train_readings(spark, data_dir))


def unit_sensor_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's mean per unit."""
    return units.unit_sensor_means(train_readings(spark, data_dir))


def unit_sensor_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's mean and standard deviation per unit."""
    return units.unit_sensor_stats(train_readings(spark, data_dir))


def initial_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's initial baseline per unit."""
    return units.initial_condition(train_readings(spark, data_dir))


def unit_variability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each sensor's variance into between-unit and within-unit components."""
    return units.unit_variability(train_readings(spark, data_dir))
