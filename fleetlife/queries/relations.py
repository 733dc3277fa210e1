"""Queries for correlations between sensors, settings, age and remaining useful life (RUL)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlife.operators import bootstrap, correlation, regimes, units
from fleetlife.sources.tables import read_stored_table, train_readings


def rul_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's correlation with RUL."""
    return correlation.rul_correlation(train_readings(spark, data_dir))


def rul_rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's rank correlation with RUL to detect nonlinear monotonic trends."""
    return correlation.rul_rank_correlation(read_stored_table(spark, data_dir))


def rul_correlation_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 90% confidence interval for each sensor's correlation with RUL."""
    return bootstrap.rul_correlation_interval(train_readings(spark, data_dir))


def cycle_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all fields by their correlation with age."""
    return correlation.cycle_correlation(train_readings(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of all fields."""
    return correlation.correlation_matrix(train_readings(spark, data_dir))


def sensor_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise sensor correlations."""
    return correlation.sensor_correlation(train_readings(spark, data_dir))


def setting_sensor_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's correlation with the operating settings."""
    return correlation.setting_sensor_correlation(train_readings(spark, data_dir))


def correlation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all sensor pairs by correlation and flag the redundant ones."""
    return correlation.correlation_pairs(train_readings(spark, data_dir))


def high_positive_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sensor pairs with a correlation above 0.9."""
    return correlation.high_positive_pairs(train_readings(spark, data_dir))


def high_absolute_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sensor pairs with an absolute correlation above 0.9."""
    return correlation.high_absolute_pairs(train_readings(spark, data_dir))


def redundant_sensor_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group redundant sensors and select one representative per group."""
    return correlation.redundant_sensor_groups(train_readings(spark, data_dir))


def initial_condition_vs_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify sensors whose initial values predict a unit's lifetime."""
    return units.initial_condition_vs_lifetime(train_readings(spark, data_dir))


def regime_sensor_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sensor statistics and correlations with RUL per operating regime."""
    return regimes.regime_sensor_stats(train_readings(spark, data_dir))
