"""Queries that run each streaming job until it has processed all available input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlife.models.linear import fit_rul_model
from fleetlife.operators.outliers import build_fence_lookup
from fleetlife.plans.checkpoints import new_scratch_path
from fleetlife.sources.tables import stream_table, train_readings
from fleetlife.streaming.histories import RollingTrace, UnitStatus
from fleetlife.streaming.ingest import ReadingUpsert, TelemetryIngest
from fleetlife.streaming.scoring import OutlierAlerts, RulScores
from fleetlife.streaming.statistics import (
    DailyQuality,
    SensorCorrelation,
    UnitSensorStats,
)


def stream_ingest_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the stream of telemetry lines and return a per-file summary of the stored data."""
    job = TelemetryIngest(spark, new_scratch_path(spark, "ingest"))
    return job.catch_up(stream_table(spark, data_dir, "telemetry_lines"))


def stream_upsert_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert readings from the feed, keeping the latest version of each."""
    return ReadingUpsert(spark, new_scratch_path(spark, "readings")).catch_up(
        _stream_reading_feed(spark, data_dir)
    )


def stream_unit_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each unit's age and the gaps in its history."""
    return UnitStatus(spark, new_scratch_path(spark, "status")).catch_up(
        _stream_reading_feed(spark, data_dir)
    )


def stream_unit_sensor_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each unit's sensor means, standard deviations and initial condition."""
    return UnitSensorStats(spark, new_scratch_path(spark, "stats")).catch_up(
        _stream_reading_feed(spark, data_dir)
    )


def stream_rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each unit's sensor_15 differences and rolling mean, handling late corrections."""
    return RollingTrace(spark, new_scratch_path(spark, "trace")).catch_up(
        _stream_reading_feed(spark, data_dir)
    )


def stream_daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data quality metrics for the feed by send date."""
    return DailyQuality(spark, new_scratch_path(spark, "quality")).catch_up(
        _stream_reading_feed(spark, data_dir)
    )


def stream_sensor_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each fleet's sensor correlations incrementally, without rescanning its history."""
    job = SensorCorrelation(spark, new_scratch_path(spark, "correlations"))
    return job.catch_up(_stream_reading_feed(spark, data_dir))


def stream_outlier_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each incoming value outside its fleet's historical IQR fences."""
    fences = build_fence_lookup(train_readings(spark, data_dir))
    job = OutlierAlerts(spark, new_scratch_path(spark, "alerts"), fences)
    return job.catch_up(_stream_reading_feed(spark, data_dir))


def stream_rul_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict remaining useful life for each incoming message with a saved linear model."""
    model_dir = new_scratch_path(spark, "rul-model")
    fit_rul_model(train_readings(spark, data_dir)).save(model_dir)
    job = RulScores(spark, new_scratch_path(spark, "scores"), model_dir)
    return job.catch_up(_stream_reading_feed(spark, data_dir))


def _stream_reading_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "reading_feed")
