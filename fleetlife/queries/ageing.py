"""Queries for sensor changes between cycles and over a unit's lifetime."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlife.functions.values import apply_missing_value_rule
from fleetlife.operators import charts, lifecycle, signals, trends
from fleetlife.schema import MEASUREMENTS, SEGMENT_COLUMN
from fleetlife.sources.tables import read_stored_table, rul_labels, train_readings


def sensor_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sensor traces of the units selected for plotting."""
    return charts.sensor_traces(train_readings(spark, data_dir))


def sensor_diffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's difference between consecutive readings."""
    return signals.sensor_diffs(read_stored_table(spark, data_dir)).drop(
        *MEASUREMENTS, SEGMENT_COLUMN
    )


def sensor_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sensors by the variability of their cycle-to-cycle differences."""
    return signals.sensor_noise(read_stored_table(spark, data_dir))


def rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sensor_15 with its centred ten-row rolling mean."""
    return signals.rolling_mean(read_stored_table(spark, data_dir)).drop(
        *MEASUREMENTS, SEGMENT_COLUMN
    )


def smoothed_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose sensor_15 into a smoothed signal and residual noise."""
    return charts.smoothed_trace(read_stored_table(spark, data_dir))


def with_rul(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each run-to-failure reading with its remaining useful life (RUL)."""
    return apply_missing_value_rule(
        lifecycle.with_rul(read_stored_table(spark, data_dir)).drop(SEGMENT_COLUMN),
        MEASUREMENTS,
    )


def labelled_test_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the truncated test histories with their true RUL."""
    readings = _read_key_columns(spark, data_dir, "test_readings")
    return lifecycle.with_labelled_rul(readings, rul_labels(spark, data_dir)).drop(
        SEGMENT_COLUMN
    )


def with_life_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each reading with the elapsed fraction of its unit's lifetime."""
    return lifecycle.with_life_progress(_read_key_columns(spark, data_dir)).drop(
        SEGMENT_COLUMN
    )


def with_life_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each reading with its life progress and life stage."""
    return lifecycle.with_life_stage(_read_key_columns(spark, data_dir)).drop(
        SEGMENT_COLUMN
    )


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings in each life stage."""
    return lifecycle.stage_counts(read_stored_table(spark, data_dir))


def stage_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's mean in the early, middle and late life stages."""
    return lifecycle.stage_means(read_stored_table(spark, data_dir))


def stage_means_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the stage means to one row per sensor and one column per stage."""
    return lifecycle.stage_means_wide(read_stored_table(spark, data_dir))


def stage_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the stage means to z-scores so all sensors can be plotted on one scale."""
    return lifecycle.stage_zscores(read_stored_table(spark, data_dir))


def relative_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sensors by their relative change from early to late life."""
    return lifecycle.relative_change(read_stored_table(spark, data_dir))


def sensor_vs_rul(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each unit's sensor_9 and sensor_21 by time to failure."""
    return charts.sensor_vs_rul(read_stored_table(spark, data_dir))


def sensor_vs_rul_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample readings for plotting, stratified by life stage."""
    return charts.sensor_vs_rul_sample(read_stored_table(spark, data_dir))


def sensor_rul_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the fleet-wide distribution of sensor_9 and sensor_21 at each RUL value."""
    return charts.sensor_rul_profile(read_stored_table(spark, data_dir))


def unit_sensor_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the rate and consistency of sensor drift with age for each unit."""
    return trends.unit_sensor_trends(train_readings(spark, data_dir))


def unit_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift between each unit's first and last cycles."""
    return trends.unit_drift(read_stored_table(spark, data_dir))


def degradation_onset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect when each unit's smoothed sensor_15 first deviates from its initial baseline."""
    return signals.degradation_onset(read_stored_table(spark, data_dir))


def sensor_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each sensor as a degradation indicator."""
    return trends.sensor_scorecard(train_readings(spark, data_dir))


def _read_key_columns(
    spark: SparkSession, data_dir: str, table: str = "train_readings"
) -> DataFrame:
    return read_stored_table(spark, data_dir, table).drop(*MEASUREMENTS)
