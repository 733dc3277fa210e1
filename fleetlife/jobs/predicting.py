"""Train and save a model, reload it to predict for in-service units, and evaluate the results.

Each job commits the model to ``<output_dir>/model``, and ``predictions`` and ``quality`` to
``<output_dir>/results``. Labels are joined only after prediction.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from fleetlife.functions.stages import DEFAULT_STAGES, LifeStages, remaining_life
from fleetlife.models import evaluation, prognosis
from fleetlife.models.prognosis import WARNING_HORIZON, ConditionModel
from fleetlife.operators.lifecycle import labelled_lifetimes
from fleetlife.operators.survival import rul_errors, with_true_rul
from fleetlife.sources.commits import OutputFolder


def remaining_life_job(
    train: DataFrame, test: DataFrame, labels: DataFrame, output_dir: str
) -> DataFrame:
    """Train an RUL model and return each test unit's ``predicted_rul`` and ``true_rul``."""
    model = _save_and_reload_model(prognosis.fit_remaining_life(train), output_dir)
    predictions = with_true_rul(prognosis.predict_remaining_life(model, test), labels)
    return _write_results(predictions, rul_errors, output_dir)


def failure_warning_job(
    train: DataFrame,
    test: DataFrame,
    labels: DataFrame,
    output_dir: str,
    horizon: int = WARNING_HORIZON,
) -> DataFrame:
    """Train a model and predict each test reading's ``probability`` of failure within ``horizon``.

    The result includes the ground-truth label ``fails_soon``.
    """
    model = _save_and_reload_model(
        prognosis.fit_failure_warning(train, horizon), output_dir
    )
    label_expr = f"{remaining_life()} <= {horizon} AS fails_soon"
    predictions = _with_ground_truth(
        prognosis.predict_failure(model, test), test, labels, label_expr
    )
    return _write_results(predictions, evaluation.warning_quality, output_dir)


def life_stage_job(
    train: DataFrame,
    test: DataFrame,
    labels: DataFrame,
    output_dir: str,
    stages: LifeStages = DEFAULT_STAGES,
) -> DataFrame:
    """Train a model and return each test reading's ``predicted_stage`` and ``true_stage``."""
    model = _save_and_reload_model(prognosis.fit_life_stage(train, stages), output_dir)
    label_expr = f"{stages.label(stages.order())} AS true_stage"
    predicted_stages = prognosis.predict_life_stage(model, test, stages)
    predictions = _with_ground_truth(predicted_stages, test, labels, label_expr)
    return _write_results(predictions, evaluation.stage_confusion, output_dir)


def _save_and_reload_model(model: ConditionModel, output_dir: str) -> ConditionModel:
    model.save(f"{output_dir}/model")
    return ConditionModel.load(model.heads.table.sparkSession, f"{output_dir}/model")


def _with_ground_truth(
    predictions: DataFrame, test: DataFrame, labels: DataFrame, label_expr: str
) -> DataFrame:
    labelled = labelled_lifetimes(test, labels).join(predictions)
    return labelled.selectExpr(*predictions.columns, label_expr)


def _write_results(
    predictions: DataFrame, evaluate: Callable[[DataFrame], DataFrame], output_dir: str
) -> DataFrame:
    with OutputFolder(
        predictions.sparkSession, f"{output_dir}/results"
    ).new_commit() as commit:
        stored = commit.write("predictions", predictions)
        commit.write("quality", evaluate(stored))
        return stored
