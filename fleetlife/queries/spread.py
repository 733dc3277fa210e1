"""Queries for quantiles, outliers, histograms and densities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlife.models import spikes
from fleetlife.operators import distributions, outliers, sketches
from fleetlife.sources.tables import read_stored_table, test_readings, train_readings


def sensor_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's exact quartiles."""
    return outliers.sensor_quantiles(train_readings(spark, data_dir))


def approx_sensor_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's quartiles and tail quantiles from sketches."""
    return sketches.approx_sensor_quantiles(train_readings(spark, data_dir))


def iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's interquartile range (IQR) outlier fences."""
    return outliers.iqr_fences(train_readings(spark, data_dir))


def outlier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outliers per sensor and rank the sensors by that count."""
    return outliers.outlier_counts(train_readings(spark, data_dir))


def approx_outlier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outliers using IQR fences from approximate quartiles."""
    return sketches.approx_outlier_counts(train_readings(spark, data_dir))


def outlier_percentages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of readings that are outliers for each sensor."""
    return outliers.outlier_percentages(train_readings(spark, data_dir))


def top_outlier_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sensor with the most outliers in each fleet."""
    return outliers.top_outlier_sensor(train_readings(spark, data_dir))


def regime_outlier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each sensor's outliers using separate IQR fences per operating regime."""
    return outliers.regime_outlier_counts(train_readings(spark, data_dir))


def sensor_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect isolated spikes relative to both adjacent readings, regardless of wear or regime."""
    return spikes.detect_sensor_spikes(train_readings(spark, data_dir))


def outliers_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each sensor's outliers by life stage and direction (low or high)."""
    return outliers.outliers_by_stage(read_stored_table(spark, data_dir))


def outlier_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each unit's outliers into episodes of consecutive cycles."""
    return outliers.outlier_episodes(train_readings(spark, data_dir))


def lifetime_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of unit lifetimes."""
    return distributions.lifetime_histogram(train_readings(spark, data_dir))


def rul_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of remaining useful life (RUL) over all readings."""
    return distributions.rul_histogram(read_stored_table(spark, data_dir))


def setting_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of each operating setting."""
    return distributions.setting_histograms(train_readings(spark, data_dir))


def stage_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of sensor_11 for each life stage."""
    return distributions.stage_histograms(read_stored_table(spark, data_dir))


def density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute density curves to overlay on the lifetime, RUL and setting histograms."""
    return distributions.density_curve(read_stored_table(spark, data_dir))


def approx_stage_densities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate density curves for all sensors in all life stages."""
    return sketches.approx_stage_densities(read_stored_table(spark, data_dir))


def train_test_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the distribution shift between train and test for each setting and sensor."""
    train_df = train_readings(spark, data_dir)
    test_df = test_readings(spark, data_dir)
    return distributions.train_test_shift(train_df, test_df)
