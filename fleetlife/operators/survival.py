"""Survival analysis of unit lifetimes, using both failed and running units.

A unit's age is its maximum cycle. Failed units have an observed failure at that age, while running
units are right-censored. A failed and a running unit are distinct even if they share a unit ID.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetlife.functions import moments
from fleetlife.functions.values import array_expr, aliased_columns, double_literal
from fleetlife.operators.units import unit_ages
from fleetlife.plans.batches import Columns, apply_per_group
from fleetlife.plans.checkpoints import Materialized, materialize
from fleetlife.plans.chunks import split_groups
from fleetlife.plans.lookups import Lookup, join_lookup
from fleetlife.schema import UNIT_KEY

FORECAST_HORIZONS = (10, 30, 60)

# Cost of an in-service failure relative to a planned replacement.
FAILURE_COST = 5.0

# The initial Weibull shape estimate bins ages whose log-distances from the maximum age agree to
# 1 part in this many. This limits each dataset to 50,000 bins.
_AGE_RESOLUTION = 1024

_SHAPE_BRACKET = (1e-6, 1e24)
_BISECTIONS = 64

# Newton's method reaches this relative tolerance in two or three steps from the initial estimate.
_SHAPE_TOLERANCE = 1e-10
_MAX_NEWTON_STEPS = 50


def survival_curve(failed_df: DataFrame, running_df: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier ``survival`` estimate at each failure or censoring age (``cycle``)."""
    age_chunks = split_groups(_age_counts(failed_df, running_df), ["dataset"], ["age"])
    at_risk = (
        age_chunks.with_columns(n="n_failed + n_censored")
        .with_running_sums("n")
        .with_columns(n_at_risk="n_total - n_before")
    )
    # Compute the cumulative product as a sum of logs. Only the last age can have a factor of 0.
    factor = "(1 - n_failed / n_at_risk)"
    curve = at_risk.with_columns(log_factor=f"ln({factor})").with_running_sums(
        "log_factor"
    )
    return curve.result().selectExpr(
        "dataset",
        "age AS cycle",
        "n_at_risk",
        "n_failed",
        "n_censored",
        "exp(log_factor_before + coalesce(log_factor, double('-inf'))) AS survival",
    )


def failure_forecast(
    failed_df: DataFrame,
    running_df: DataFrame,
    horizons: Sequence[int] = FORECAST_HORIZONS,
) -> DataFrame:
    """Forecast ``expected_failures`` among a dataset's ``n_running`` units for each ``horizon``.

    A unit's failure probability is the relative drop in the survival curve between its current
    age and the horizon. ``std`` is the standard deviation of the failure count, assuming
    independent failures.
    """
    curve_df = materialize(survival_curve(failed_df, running_df)).rows
    horizons_df = (
        curve_df.filter("n_censored > 0")
        .selectExpr(
            "*", f"explode({array_expr(map(str, sorted(set(horizons))))}) AS horizon"
        )
        .selectExpr(
            "dataset", "cycle + horizon AS cycle", "horizon", "n_censored", "survival"
        )
    )
    # Survival is non-increasing, so a running max of its negation forward-fills it to later ages.
    steps_df = curve_df.selectExpr("dataset", "cycle", "-survival AS fallen")
    timeline_df = steps_df.unionByName(horizons_df, allowMissingColumns=True)
    filled = split_groups(
        timeline_df, ["dataset"], ["cycle", "horizon"]
    ).with_running_max("fallen")
    forecast_aggs = aliased_columns(
        n_running="sum(n_censored)",
        expected_failures="sum(n_censored * chance)",
        std="sqrt(sum(n_censored * chance * (1 - chance)))",
    )
    return (
        filled.result()
        .filter("horizon IS NOT NULL")
        .selectExpr("*", "1 + fallen_before / survival AS chance")
        .groupBy("dataset", "horizon")
        .agg(*forecast_aggs)
    )


def replacement_costs(
    failed_df: DataFrame, running_df: DataFrame, failure_cost: float = FAILURE_COST
) -> DataFrame:
    """Compute the long-run cost of an age-based replacement policy at each age (``cycle``).

    A planned replacement costs 1 and a failure costs ``failure_cost``. ``mean_life`` is the
    expected service life under the policy, and ``is_best`` flags the lowest ``cost_per_cycle``.
    """
    curve_df = survival_curve(
        failed_df.filter("cycle >= 1"), running_df.filter("cycle >= 1")
    )
    chunks = split_groups(materialize(curve_df), ["dataset"], ["cycle"], before=1)
    step_width = f"cycle - lag(cycle, 1, 0) {chunks.over()}"
    areas = chunks.with_columns(
        area=f"({step_width}) * lag(survival, 1, 1D) {chunks.over()}"
    )
    cost_per_life = f"survival + (1 - survival) * {double_literal(failure_cost)}"
    metric_cols = aliased_columns(
        failure_share="1 - survival",
        mean_life="area_before + area",
        cost_per_cycle=f"({cost_per_life}) / (area_before + area)",
    )
    policies_df = (
        areas.with_running_sums("area")
        .result()
        .select("dataset", "cycle", *metric_cols)
    )
    best_df = policies_df.groupBy("dataset").agg(
        *aliased_columns(best="min(struct(cost_per_cycle, cycle)).cycle")
    )
    joined_df = Lookup(best_df, ["dataset"]).join(
        policies_df, identity=["dataset", "cycle"]
    )
    return joined_df.selectExpr(*policies_df.columns, "cycle = best AS is_best")


def weibull_fit(failed_df: DataFrame, running_df: DataFrame) -> DataFrame:
    """Fit the Weibull ``shape`` and ``scale`` to each dataset's lifetimes by maximum likelihood.

    ``b10_life`` is the age by which 10% of units fail. Ages below 1 are excluded, and the fit
    is null if there are fewer than two distinct failure ages.
    """
    ages_df = _age_counts(failed_df, running_df).rows.filter("age >= 1")
    dataset_aggs = aliased_columns(
        oldest="max(age)", can_fit="count_if(n_failed > 0) >= 2", n_ages="count(1)"
    )
    gaps_df = (
        Lookup(
            ages_df.groupBy("dataset").agg(*dataset_aggs), ["dataset"], matches="n_ages"
        )
        .join(ages_df, identity=["age"])
        .selectExpr(
            "*", "n_failed + n_censored AS n", "log1p((oldest - age) / age) AS gap"
        )
    )
    bins = gaps_df.groupBy(
        "dataset",
        "can_fit",
        *aliased_columns(cell=f"floor(ln(gap) * {_AGE_RESOLUTION})"),
    )
    bin_aggs = aliased_columns(
        n="sum(n)", n_failed="sum(n_failed)", gap=moments.weighted_mean("gap")
    )
    shapes_df = apply_per_group(
        bins.agg(*bin_aggs), ["dataset"], _estimate_initial_shape, "shape double"
    )
    for _ in range(_MAX_NEWTON_STEPS):
        evaluated_df = _evaluate_shapes(
            Lookup(shapes_df, ["dataset"]).join(gaps_df, identity=["age"])
        )
        fits = materialize(evaluated_df, error="coalesce(max(abs(step / shape)), 0D)")
        if fits.totals["error"] <= _SHAPE_TOLERANCE:
            b10_life = "scale * power(-ln(0.9D), 1 / shape) AS b10_life"
            return fits.rows.drop("step").selectExpr("*", b10_life)
        shapes_df = fits.rows.selectExpr("dataset", "shape + step AS shape")
    raise ArithmeticError("the Weibull fit did not converge")


def predict_rul_from_age(failed_df: DataFrame, running_df: DataFrame) -> DataFrame:
    """Predict each running unit's RUL as the mean residual life of failed units at its age."""
    age_chunks = split_groups(_age_counts(failed_df, running_df), ["dataset"], ["age"])
    weighted_ages = age_chunks.with_columns(lived="double(age) * n_failed")
    running_sums = weighted_ages.with_running_sums("n_failed", "lived")
    tail_sums = [
        f"{name}_total - {name}_before - {name}" for name in ("lived", "n_failed")
    ]
    mean_lifetime = f"try_divide({', '.join(tail_sums)})"
    rul_by_age_df = running_sums.result().selectExpr(
        "dataset", "age", f"coalesce({mean_lifetime} - age, 0D) AS predicted_rul"
    )
    predictions_df = join_lookup(
        unit_ages(running_df), rul_by_age_df, ["dataset", "age"]
    )
    return predictions_df.selectExpr(*UNIT_KEY, "age AS last_cycle", "predicted_rul")


def with_true_rul(predictions_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Left join each unit's label as ``true_rul``, which is null for unlabelled units."""
    return predictions_df.join(
        labels_df.selectExpr(*UNIT_KEY, "rul AS true_rul"), list(UNIT_KEY), "left"
    )


def rul_errors(predictions_df: DataFrame) -> DataFrame:
    """Compute ``bias``, ``mae`` and ``rmse`` of ``predicted_rul`` vs. ``true_rul`` per dataset."""
    error = "(predicted_rul - true_rul)"
    metric_aggs = aliased_columns(
        n_units="count(1)",
        bias=f"avg({error})",
        mae=f"avg(abs({error}))",
        rmse=f"sqrt(avg({error} * {error}))",
    )
    return (
        predictions_df.filter(f"{error} IS NOT NULL")
        .groupBy("dataset")
        .agg(*metric_aggs)
    )


def _age_counts(failed_df: DataFrame, running_df: DataFrame) -> Materialized:
    units_df = (
        unit_ages(failed_df)
        .selectExpr("*", "true AS has_failed")
        .unionByName(unit_ages(running_df).selectExpr("*", "false AS has_failed"))
    )
    count_aggs = aliased_columns(
        n_failed="count_if(has_failed)", n_censored="count_if(NOT has_failed)"
    )
    return materialize(units_df.groupBy("dataset", "age").agg(*count_aggs))


def _estimate_initial_shape(bins: pa.Table) -> Columns:
    """Solve the profile likelihood equation by bisection, using ``gap = ln(oldest / age)``."""
    if not bins["can_fit"][0].as_py():
        return {"shape": [np.nan]}
    n, n_failed, gaps = (bins[name].to_numpy() for name in ("n", "n_failed", "gap"))
    low, high = _SHAPE_BRACKET
    for _ in range(_BISECTIONS):
        shape = np.sqrt(low * high)
        hazards = n * np.exp(-shape * gaps)
        if (
            1 / shape + hazards @ gaps / hazards.sum()
            > n_failed @ gaps / n_failed.sum()
        ):
            low = shape
        else:
            high = shape
    return {"shape": [shape]}


def _evaluate_shapes(gaps_df: DataFrame) -> DataFrame:
    """Compute the optimal ``scale`` and the Newton ``step`` for each ``shape`` on unbinned ages."""

    def weighted_mean(expr: str) -> str:
        return f"(sum(hazard * {expr}) / sum(hazard))"

    gradient = f"1 / shape + {weighted_mean('gap')} - try_divide(sum(n_failed * gap), sum(n_failed))"
    curvature = f"power(shape, -2) + {weighted_mean('gap * gap')} - power({weighted_mean('gap')}, 2)"
    fit_aggs = aliased_columns(
        n_failed="sum(n_failed)",
        n_censored="sum(n_censored)",
        scale="max(oldest) * power(try_divide(sum(hazard), sum(n_failed)), 1 / shape)",
        step=f"({gradient}) / ({curvature})",
    )
    hazards_df = gaps_df.selectExpr("*", "n * exp(-shape * gap) AS hazard")
    evaluated_df = hazards_df.groupBy("dataset", "shape").agg(*fit_aggs)
    return evaluated_df.select(
        "dataset", "n_failed", "n_censored", "shape", "scale", "step"
    )
