"""Predict remaining life, imminent failure and life stage for running units.

Each reading has three *condition features* that depend only on the unit's past: its recent mean
wear, how much that exceeds the longer-term mean, and the unit's age. Each predictor is a
generalised linear model on the quadratic expansion of these features, fitted to all readings.

A separate model is fitted per dataset. An additional model is pooled over all datasets and is
the fallback for those with no failed units to train on.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import asdict, dataclass
from functools import partial
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetlife.functions.stages import DEFAULT_STAGES, LifeStages, remaining_life
from fleetlife.functions.values import (
    array_expr,
    clip,
    aliased_columns,
    double_array_expr,
)
from fleetlife.models.linear import LinearModel, solve_ridge
from fleetlife.models.wear import (
    POOLED_DATASET,
    Z_LIMIT,
    fit_wear_model,
    predict_wear,
    with_pooled_copy,
)
from fleetlife.operators.signals import chunk_histories
from fleetlife.operators.units import build_lifetime_lookup
from fleetlife.plans import newton
from fleetlife.plans.batches import Columns, Model, Vectors, as_matrix, apply_per_group
from fleetlife.plans.checkpoints import materialize
from fleetlife.plans.lookups import Lookup
from fleetlife.plans.matrices import gram_entries, gram_matrix
from fleetlife.schema import HISTORY_ORDER, KEY_COLUMNS, UNIT_KEY
from fleetlife.sources.commits import OutputFolder
from fleetlife.sources.keyed import latest_per_key

WARNING_HORIZON = 30

_RECENT_ROWS = 10
_LONG_TERM_ROWS = 30
_TYPICAL_AGE = 100

_CONDITION_FEATURES = ("level", "rise", "age")
_POLYNOMIAL_TERMS = (
    *_CONDITION_FEATURES,
    *map(" * ".join, combinations_with_replacement(_CONDITION_FEATURES, 2)),
)

# Classifiers are warm-started from a fit to the cell means of a feature grid, which avoids most
# passes over the readings. The grid has this many cells on either side of zero.
_GRID_CELLS_PER_AXIS = 24

_PENALTY = 1e-6


@dataclass(frozen=True)
class FeatureLimits:
    """Feature clipping bounds that keep a faulty sensor from dominating a prediction.

    ``z`` bounds each sensor's z-score. ``level`` bounds the recent mean wear, which is about 0
    when new and 1 at failure. ``rise`` bounds twice the difference between the recent and
    longer-term means. Targets are never clipped.
    """

    z: float | None = Z_LIMIT
    level: tuple[float, float] = (-0.5, 1.5)
    rise: tuple[float, float] = (-1.0, 1.0)


DEFAULT_LIMITS = FeatureLimits()


@dataclass(frozen=True)
class ConditionModel:
    """A wear model and per-dataset prediction heads, with ``weights`` concatenated by output."""

    wear: LinearModel
    heads: Lookup
    limits: FeatureLimits

    def save(self, folder: str) -> None:
        """Commit the model to ``folder`` as plain Parquet tables."""
        output = OutputFolder(self.heads.table.sparkSession, folder)
        with output.new_commit(limits=asdict(self.limits)) as commit:
            self.wear.write_to(commit, heads=self.heads.table)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> ConditionModel:
        """Load the model most recently saved to ``folder``."""
        commit = OutputFolder(spark, folder).latest()
        heads = Lookup(commit.read("heads"), ["dataset"])
        return cls(
            LinearModel.read_from(commit),
            heads,
            FeatureLimits(**commit.manifest["limits"]),
        )

    def outputs(self, readings: DataFrame, n_outputs: int) -> DataFrame:
        """Compute each reading's linear ``outputs``; all 0 if there was no training data."""
        terms = ("1", *_POLYNOMIAL_TERMS)

        def build_output_expr(offset: int) -> str:
            products = (
                f"weights[{offset + i}] * {term}" for i, term in enumerate(terms)
            )
            return f"coalesce({' + '.join(products)}, 0D)"

        outputs_expr = array_expr(
            build_output_expr(index * len(terms)) for index in range(n_outputs)
        )
        fits = self._fit_of_each_dataset(readings)
        features = _build_condition_features(
            fits.join(readings).drop("weights"), self.wear, self.limits
        )
        return fits.join(features).selectExpr(
            *KEY_COLUMNS, f"{outputs_expr} AS outputs"
        )

    def _fit_of_each_dataset(self, readings: DataFrame) -> Lookup:
        """Map each input dataset to a ``fit`` name and weights, falling back to the pooled fit."""
        fitted_datasets = self.heads.table.selectExpr("dataset", "dataset AS fit")
        fit_names = (
            readings.groupBy("dataset").count().join(fitted_datasets, "dataset", "left")
        )
        weights = self.heads.table.withColumnRenamed("dataset", "fit")
        fits = fit_names.fillna({"fit": POOLED_DATASET}).join(weights, "fit", "left")
        return Lookup(fits, ["dataset"], matches="count")


def fit_remaining_life(
    train: DataFrame, limits: FeatureLimits = DEFAULT_LIMITS
) -> ConditionModel:
    """Fit a regression model of uncapped remaining life on run-to-failure readings."""
    return _fit_condition_model(train, remaining_life(), _fit_least_squares, limits)


def predict_remaining_life(model: ConditionModel, readings: DataFrame) -> DataFrame:
    """Return each unit's ``last_cycle`` and its ``predicted_rul`` as of that cycle."""
    latest_outputs = latest_per_key(model.outputs(readings, 1), UNIT_KEY, HISTORY_ORDER)
    return latest_outputs.select(
        *UNIT_KEY,
        *aliased_columns(last_cycle="cycle", predicted_rul="greatest(outputs[0], 0D)"),
    )


def fit_failure_warning(
    train: DataFrame,
    horizon: int = WARNING_HORIZON,
    limits: FeatureLimits = DEFAULT_LIMITS,
) -> ConditionModel:
    """Fit a binary classifier for failure within ``horizon`` cycles."""
    target_expr = f"int({remaining_life()} <= {horizon})"
    return _fit_condition_model(
        train,
        target_expr,
        partial(_fit_softmax_regression, n_classes=2, weight="1"),
        limits,
    )


def predict_failure(model: ConditionModel, readings: DataFrame) -> DataFrame:
    """Predict the ``probability`` of failure within the model's horizon for each reading."""
    probability_expr = "1 / (1 + exp(outputs[0] - outputs[1])) AS probability"
    return model.outputs(readings, 2).selectExpr(*KEY_COLUMNS, probability_expr)


def fit_life_stage(
    train: DataFrame,
    stages: LifeStages = DEFAULT_STAGES,
    limits: FeatureLimits = DEFAULT_LIMITS,
) -> ConditionModel:
    """Fit a life stage classifier with balanced class weights, so short stages count equally."""

    def fit_balanced(examples: DataFrame) -> DataFrame:
        class_keys = ["dataset", "target"]
        class_weights = (
            examples.groupBy(*class_keys).count().selectExpr("*", "1 / count AS share")
        )
        weighted_examples = Lookup(class_weights, class_keys, matches="count").join(
            examples
        )
        return _fit_softmax_regression(weighted_examples, len(stages.labels), "share")

    return _fit_condition_model(train, stages.order(), fit_balanced, limits)


def predict_life_stage(
    model: ConditionModel, readings: DataFrame, stages: LifeStages = DEFAULT_STAGES
) -> DataFrame:
    """Return each reading's most likely life stage as ``predicted_stage``."""
    stage_expr = stages.label("int(array_position(outputs, array_max(outputs))) - 1")
    outputs = model.outputs(readings, len(stages.labels))
    return outputs.selectExpr(*KEY_COLUMNS, f"{stage_expr} AS predicted_stage")


def _build_condition_features(
    readings: DataFrame, wear_model: LinearModel, limits: FeatureLimits
) -> DataFrame:
    """Compute condition features using the wear model of the dataset in the ``fit`` column."""

    def score_wear(rows: DataFrame, keep_columns: list[str]) -> DataFrame:
        keyed_by_fit = rows.withColumns({"own": col("dataset"), "dataset": col("fit")})
        return predict_wear(
            keyed_by_fit, wear_model, [*keep_columns, "own"]
        ).withColumn("dataset", col("own"))

    chunks = chunk_histories(readings, before=_LONG_TERM_ROWS - 1).mapped(
        KEY_COLUMNS, score_wear
    )

    def rolling_mean_expr(n_rows: int) -> str:
        return f"avg(wear) {chunks.over(f'ROWS BETWEEN {n_rows - 1} PRECEDING AND CURRENT ROW')}"

    rolling_means = chunks.with_columns(
        recent=rolling_mean_expr(_RECENT_ROWS),
        long_term=rolling_mean_expr(_LONG_TERM_ROWS),
    )
    feature_columns = aliased_columns(
        level=clip("coalesce(recent, long_term, 0D)", *limits.level),
        rise=clip("2 * coalesce(recent - long_term, 0D)", *limits.rise),
        age=f"2 - 2 / (1 + greatest(cycle, 0) / {_TYPICAL_AGE})",
    )
    return rolling_means.result().select(*KEY_COLUMNS, *feature_columns)


def _fit_condition_model(
    train: DataFrame,
    target_expr: str,
    fit_heads: Callable[[DataFrame], DataFrame],
    limits: FeatureLimits,
) -> ConditionModel:
    lifetimes = build_lifetime_lookup(train)
    wear_model = fit_wear_model(train, lifetimes, z_limit=limits.z, pooled=True)
    features = _build_condition_features(
        train.withColumn("fit", col("dataset")), wear_model, limits
    )
    examples = lifetimes.join(features).selectExpr(
        "row_id", "dataset", *_CONDITION_FEATURES, f"{target_expr} AS target"
    )
    labelled = materialize(examples.filter("target IS NOT NULL")).rows
    return ConditionModel(
        wear_model, Lookup(fit_heads(with_pooled_copy(labelled)), ["dataset"]), limits
    )


def _fit_least_squares(examples: DataFrame) -> DataFrame:
    def fit_group(entries: pa.Table) -> Columns:
        return {"weights": [solve_ridge(gram_matrix(entries), _PENALTY)]}

    gram = gram_entries(
        Vectors.of(examples, double_array_expr([*_POLYNOMIAL_TERMS, "target"])),
        ["dataset"],
    )
    return apply_per_group(gram, ["dataset"], fit_group, "weights array<double>")


def _fit_softmax_regression(
    examples: DataFrame, n_classes: int, weight: str
) -> DataFrame:
    """Fit lightly penalised multinomial logistic regression with ``weight`` as sample weight."""
    weighted_examples = examples.selectExpr("*", f"{weight} AS weight")
    vector_expr = double_array_expr(["1", *_POLYNOMIAL_TERMS, "target", "weight"])

    def fit_initial_weights(group: pa.Table) -> Columns:
        zeros = np.zeros(n_classes * (1 + len(_POLYNOMIAL_TERMS)))
        grid_objective = partial(_softmax_terms, as_matrix(group["vector"]))
        return {
            "weights": [newton.minimize_in_task(zeros, grid_objective, _PENALTY / 2)]
        }

    def compute_batch_loss_terms(fit: Model, rows: np.ndarray) -> Columns:
        loss_terms = _softmax_terms(rows, np.asarray(fit["weights"]))
        return {**loss_terms, "source": np.zeros_like(loss_terms["position"])}

    def compute_loss_terms(fits: Lookup) -> DataFrame:
        return Vectors.of(weighted_examples, vector_expr).apply(
            fits, ["dataset"], compute_batch_loss_terms, newton.TERMS_SCHEMA
        )

    cell_exprs = {
        f"{feature}_cell": f"rint(tanh({feature}) * {_GRID_CELLS_PER_AXIS})"
        for feature in _CONDITION_FEATURES
    }
    aggregations = aliased_columns(
        weight="sum(weight)",
        **{feature: f"avg({feature})" for feature in _CONDITION_FEATURES},
    )
    cells = weighted_examples.groupBy(
        "dataset", "target", *aliased_columns(**cell_exprs)
    ).agg(*aggregations)
    vectors = cells.selectExpr("dataset", f"{vector_expr} AS vector")
    initial_weights = apply_per_group(
        vectors, ["dataset"], fit_initial_weights, "weights array<double>"
    )
    return newton.minimize(
        initial_weights, ["dataset"], compute_loss_terms, _PENALTY / 2
    )


def _softmax_terms(rows: np.ndarray, weights: np.ndarray) -> Columns:
    """Compute the weighted cross-entropy loss, gradient and Hessian.

    The last two columns of ``rows`` are the class label and the sample weight.
    """
    design = rows[:, :-2]
    labels = rows[:, -2].astype(int)
    sample_weights = rows[:, -1]
    logits = design @ weights.reshape(-1, design.shape[1]).T
    log_p = logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)
    p = np.exp(log_p)
    identity = np.eye(logits.shape[1])
    curvature = sample_weights * p.T[:, None] * (identity[:, :, None] - p.T)
    return newton.pack_loss_terms(
        n=sample_weights.sum(),
        loss=-sample_weights @ (identity[labels] * log_p).sum(axis=1),
        gradient=((p - identity[labels]).T * sample_weights) @ design,
        hessian=np.block(
            [
                [(design.T * block_weights) @ design for block_weights in row]
                for row in curvature
            ]
        ),
    )
