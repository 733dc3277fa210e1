"""Metrics that evaluate predictions for running units against ground-truth labels."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fleetlife.functions.values import aliased_columns
from fleetlife.plans.checkpoints import materialize
from fleetlife.plans.chunks import split_groups


def warning_quality(predictions: DataFrame) -> DataFrame:
    """Compute AUC, Brier score and label variance for ``probability`` against ``fails_soon``.

    Returns one row per dataset, plus an overall row with a null dataset.
    """
    probability_counts = (
        predictions.filter("fails_soon IS NOT NULL")
        .groupingSets(
            [["dataset", "probability"], ["probability"]], "dataset", "probability"
        )
        .agg(
            *aliased_columns(
                failing="count_if(fails_soon)",
                healthy="count_if(NOT fails_soon)",
                squared_error="sum(power(probability - int(fails_soon), 2))",
            )
        )
    )
    # Wrap the dataset in a struct so the null (overall) group can be split like any other key.
    scoped_counts = materialize(
        probability_counts.selectExpr("*", "struct(dataset) AS scope")
    )
    cumulative_counts = (
        split_groups(scoped_counts, ["scope"], ["probability"])
        .with_running_sums("healthy")
        .result()
    )
    n_rows_expr = "sum(failing + healthy)"
    return (
        cumulative_counts.selectExpr(
            "*", "healthy_before + healthy / 2 AS healthy_below"
        )
        .groupBy("dataset")
        .agg(
            *aliased_columns(
                n_rows=n_rows_expr,
                auc="try_divide(sum(failing * healthy_below), double(sum(failing)) * sum(healthy))",
                brier=f"sum(squared_error) / {n_rows_expr}",
                truth_variance=f"sum(failing) / {n_rows_expr} * sum(healthy) / {n_rows_expr}",
            )
        )
    )


def stage_confusion(predictions: DataFrame) -> DataFrame:
    """Count labelled readings as ``n`` per dataset, ``true_stage`` and ``predicted_stage``."""
    labelled = predictions.filter("true_stage IS NOT NULL")
    return labelled.groupBy("dataset", "true_stage", "predicted_stage").agg(
        *aliased_columns(n="count(1)")
    )
