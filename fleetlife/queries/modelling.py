"""Queries for survival analysis, degradation models and predictions for running units.

A query that fits a model saves it to ``model_dir``, which defaults to a new scratch directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlife.jobs import backtesting, phasing, predicting, validating
from fleetlife.models import clusters, curves, hazard, health, linear, similarity
from fleetlife.operators import survival
from fleetlife.plans.checkpoints import new_scratch_path
from fleetlife.sources.commits import OutputFolder
from fleetlife.sources.tables import (
    read_stored_table,
    rul_labels,
    test_readings,
    train_readings,
)


def lifetime_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate survival probability at each age, treating running units as right-censored."""
    return survival.survival_curve(*_read_train_and_test(spark, data_dir))


def lifetime_weibull_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Weibull lifetime distribution per fleet, treating running units as right-censored."""
    return survival.weibull_fit(*_read_train_and_test(spark, data_dir))


def failure_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast how many running units fail within 10, 30 and 60 cycles, for spares planning."""
    return survival.failure_forecast(*_read_train_and_test(spark, data_dir))


def replacement_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cost of replacing units at each age and flag each fleet's lowest-cost age."""
    return survival.replacement_costs(*_read_train_and_test(spark, data_dir))


def rul_baseline_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a baseline that predicts remaining useful life (RUL) from age alone."""
    predictions = survival.predict_rul_from_age(*_read_train_and_test(spark, data_dir))
    return survival.rul_errors(
        survival.with_true_rul(predictions, rul_labels(spark, data_dir))
    )


def operating_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the settings into six operating regimes and store each reading's regime."""
    regimes = clusters.discover_regimes(train_readings(spark, data_dir))
    output = OutputFolder(spark, new_scratch_path(spark, "regimes"))
    return output.save(regimes=regimes.summary, assignments=regimes.assignments).read(
        "regimes"
    )


def fault_mode_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each fleet's failed units into two fault modes."""
    return clusters.cluster_fault_modes(train_readings(spark, data_dir))


def degradation_curve_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an exponential degradation curve to each unit's sensor_11."""
    return curves.fit_wear_curves(train_readings(spark, data_dir))


def sensor_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the first three principal components of the sensors."""
    return health.principal_components(train_readings(spark, data_dir))


def health_index(spark: SparkSession, data_dir: str, model_dir: str = "") -> DataFrame:
    """Combine all sensors into a per-reading health index that decreases as a unit degrades."""
    train_df = train_readings(spark, data_dir)
    model = health.fit_health_index(train_df)
    model.save(model_dir or new_scratch_path(spark, "health-index"))
    return model.predict(train_df, "health")


def anomaly_scores(
    spark: SparkSession, data_dir: str, model_dir: str = ""
) -> DataFrame:
    """Score each test reading by its distance from the healthy baseline of new units."""
    baseline = health.HealthyBaseline.fit(train_readings(spark, data_dir))
    baseline.save(model_dir or new_scratch_path(spark, "baseline"))
    return baseline.score(test_readings(spark, data_dir))


def rul_linear_model(
    spark: SparkSession, data_dir: str, model_dir: str = ""
) -> DataFrame:
    """Fit a linear regression of RUL on the sensors and return its coefficients."""
    model = linear.fit_rul_model(train_readings(spark, data_dir))
    model.save(model_dir or new_scratch_path(spark, "rul-model"))
    return model.coefficients()


def rul_cross_validation(
    spark: SparkSession, data_dir: str, model_dir: str = ""
) -> DataFrame:
    """Tune the linear model's regularisation using cross-validation grouped by unit."""
    cv_result = linear.cross_validate_rul_model(
        *_read_splits_and_labels(spark, data_dir)
    )
    cv_result.model.save(model_dir or new_scratch_path(spark, "rul-model"))
    return cv_result.scores


def rul_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and true RUL for each running unit."""
    output_dir = new_scratch_path(spark, "remaining-life")
    return predicting.remaining_life_job(
        *_read_splits_and_labels(spark, data_dir), output_dir
    )


def failure_warning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of unit failure within 30 cycles for each test reading."""
    output_dir = new_scratch_path(spark, "failure-warning")
    return predicting.failure_warning_job(
        *_read_splits_and_labels(spark, data_dir), output_dir
    )


def life_stage_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the life stage of running units, whose lifetime is not yet known."""
    output_dir = new_scratch_path(spark, "life-stage")
    return predicting.life_stage_job(
        *_read_splits_and_labels(spark, data_dir), output_dir
    )


def similar_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five failed units nearest to each running unit by initial condition."""
    return similarity.similar_units(*_read_train_and_test(spark, data_dir))


def trajectory_match_rul(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each running unit's RUL from failed units with the most similar trajectories."""
    matches = similarity.match_trajectories(*_read_train_and_test(spark, data_dir))
    return survival.with_true_rul(matches, rul_labels(spark, data_dir))


def sensor_hazard_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's effect on the failure hazard, controlling for age."""
    return hazard.fit_sensor_hazards(*_read_train_and_test(spark, data_dir))


def maintenance_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest condition-based maintenance, comparing failures prevented with useful life lost."""
    report_dir = new_scratch_path(spark, "backtest")
    return backtesting.run_maintenance_backtest(
        train_readings(spark, data_dir), report_dir
    )


def life_phase_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split histories at sensor change points and compare the phases with the fixed life stages."""
    return phasing.life_phase_report(
        read_stored_table(spark, data_dir), new_scratch_path(spark, "phases")
    )


def sensor_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag sensors on running units that are inconsistent with other sensors or have no data."""
    report_dir = new_scratch_path(spark, "sensor-validation")
    return validating.validate_sensors(
        *_read_train_and_test(spark, data_dir), report_dir
    )


def _read_train_and_test(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return train_readings(spark, data_dir), test_readings(spark, data_dir)


def _read_splits_and_labels(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    return *_read_train_and_test(spark, data_dir), rul_labels(spark, data_dir)
