"""Ridge regression on the standardised sensors.

A single scan aggregates a Gram matrix per dataset. All fits, including every cross-validation
fold and penalty, are computed from those small matrices without rescanning the rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fleetlife.functions.values import name_at
from fleetlife.models.scaling import RegimeScaler, ScaledModel
from fleetlife.operators.lifecycle import with_labelled_rul, with_rul
from fleetlife.plans.batches import Columns, Model, apply_per_group
from fleetlife.plans.checkpoints import materialize
from fleetlife.plans.lookups import Lookup
from fleetlife.plans.matrices import gram_entries, gram_matrix, mean_and_covariance
from fleetlife.schema import KEY_COLUMNS

PENALTY = 0.01
CANDIDATE_PENALTIES = (0.001, 0.01, 0.1, 1.0)
FOLDS = 5

_FIT_SCHEMA = "intercept double, weights array<double>, n_rows bigint, rmse double"


@dataclass(frozen=True)
class LinearModel(ScaledModel):
    """A linear model of the sensor z-scores, with an ``intercept`` and ``weights`` per dataset."""

    def predict(
        self,
        readings: DataFrame,
        output_column: str,
        keep_columns: Sequence[str] = KEY_COLUMNS,
    ) -> DataFrame:
        """Return ``keep_columns`` and the prediction, which is null for datasets without a fit."""

        def predict_batch(fit: Model, z: np.ndarray) -> Columns:
            # Unlike a matrix product, a row-wise sum gives the same result regardless of batching.
            return {output_column: fit["intercept"] + (z * fit["weights"]).sum(axis=1)}

        z = self.scaler.z_vectors(readings)
        return z.apply(
            self.parameters, keep_columns, predict_batch, f"{output_column} double"
        )

    def coefficients(self) -> DataFrame:
        """Return one ``coefficient`` per dataset and ``term``, along with the fit statistics."""
        table = self.parameters.table
        stat_columns = table.drop("dataset", "intercept", "weights").columns
        coefficients_expr = (
            "posexplode(array_prepend(weights, intercept)) AS (position, coefficient)"
        )
        term_expr = name_at("position", ["intercept", *self.scaler.sensors])
        return table.selectExpr("*", coefficients_expr).selectExpr(
            "dataset", f"{term_expr} AS term", "coefficient", *stat_columns
        )


@dataclass(frozen=True)
class CrossValidation:
    """Per-penalty ``scores`` and the ``model`` refitted with each dataset's best penalty."""

    scores: DataFrame
    model: LinearModel


def fit_ridge(
    readings: DataFrame, scaler: RegimeScaler, target: str, penalty: float = PENALTY
) -> LinearModel:
    """Fit ridge regression, minimising MSE plus ``penalty`` times the sum of squared weights."""
    examples = scaler.z_vectors(readings.filter(f"{target} IS NOT NULL"), target)
    entries = gram_entries(examples, ["dataset"])

    def fit_group(group: pa.Table) -> Columns:
        gram = gram_matrix(group)
        fit = solve_ridge(gram, penalty)
        return _build_fit_columns([fit], gram[0, 0], [squared_error(gram, fit)])

    fits = apply_per_group(entries, ["dataset"], fit_group, _FIT_SCHEMA)
    return LinearModel(scaler, Lookup(fits, ["dataset"]))


def fit_rul_model(
    train: DataFrame, scaler: RegimeScaler | None = None, penalty: float = PENALTY
) -> LinearModel:
    """Regress remaining useful life (RUL) on the sensor values of run-to-failure readings."""
    return fit_ridge(with_rul(train), scaler or RegimeScaler.fit(train), "rul", penalty)


def cross_validate_rul_model(
    train: DataFrame,
    test: DataFrame,
    labels: DataFrame,
    scaler: RegimeScaler | None = None,
    penalties: Sequence[float] = CANDIDATE_PENALTIES,
    n_folds: int = FOLDS,
) -> CrossValidation:
    """Select each dataset's penalty by cross-validation on train and labelled test readings.

    Folds are assigned by unit id to prevent leakage between a unit's readings. Ties go to the
    largest penalty, and datasets with a single fold are excluded.
    """
    scaler = scaler or RegimeScaler.fit(train)
    labelled = (
        with_rul(train)
        .unionByName(with_labelled_rul(test, labels))
        .filter("rul IS NOT NULL")
    )
    examples = scaler.z_vectors(
        labelled.selectExpr("*", f"pmod(unit_id, {n_folds}) AS fold"), "rul"
    )
    fits = apply_per_group(
        gram_entries(examples, ["dataset", "fold"]),
        ["dataset"],
        lambda entries: _cross_validate(entries, sorted(penalties, reverse=True)),
        f"{_FIT_SCHEMA}, penalty double, is_best boolean",
    )
    cv_results = materialize(fits.filter("rmse IS NOT NULL")).rows
    return CrossValidation(
        scores=cv_results.select("dataset", "penalty", "n_rows", "rmse", "is_best"),
        model=LinearModel(
            scaler, Lookup(cv_results.filter("is_best").drop("is_best"), ["dataset"])
        ),
    )


def held_out_predictions(
    labelled: DataFrame,
    scaler: RegimeScaler,
    penalty: float = PENALTY,
    n_folds: int = FOLDS,
) -> DataFrame:
    """Return each reading's ``rul`` and its out-of-fold ``predicted_rul``, fitted per dataset.

    Folds are assigned by unit id. Datasets with a single fold are excluded.
    """

    def fit_fold_models(entries: pa.Table) -> Columns:
        fold_ids = entries["fold"].unique().to_numpy()
        holdout_folds = fold_ids if len(fold_ids) > 1 else fold_ids[:0]
        train_grams = (
            gram_matrix(entries.filter(pc.field("fold") != fold))
            for fold in holdout_folds
        )
        fits = np.reshape(
            [solve_ridge(gram, penalty) for gram in train_grams], (-1, n_terms)
        )
        return {"fold": holdout_folds, "intercept": fits[:, 0], "weights": fits[:, 1:]}

    n_terms = 1 + len(scaler.sensors)
    fold_keys = ["dataset", "fold"]
    with_folds = labelled.filter("rul IS NOT NULL").selectExpr(
        "*", f"pmod(unit_id, {n_folds}) AS fold"
    )
    fits = apply_per_group(
        gram_entries(scaler.z_vectors(with_folds, "rul"), fold_keys),
        ["dataset"],
        fit_fold_models,
        "fold bigint, intercept double, weights array<double>",
    )
    model = LinearModel(scaler, Lookup(fits, fold_keys))
    return model.predict(
        with_folds, "predicted_rul", [*KEY_COLUMNS, "fold", "rul"]
    ).dropna()


def solve_ridge(gram: np.ndarray, penalty: float) -> np.ndarray:
    """Solve for the unpenalised intercept and the weights. The target is last in ``gram``."""
    mean, covariance = mean_and_covariance(gram)
    penalised_covariance = covariance[:-1, :-1] + penalty * np.eye(len(mean) - 1)
    weights = np.linalg.solve(penalised_covariance, covariance[:-1, -1]) + 0.0
    return np.concatenate([[mean[-1] - mean[:-1] @ weights], weights])


def squared_error(gram: np.ndarray, fit: np.ndarray) -> float:
    """Compute a fit's residual sum of squares from a Gram matrix with the target last."""
    residual_weights = np.append(fit, -1.0)
    return max(residual_weights @ gram @ residual_weights, 0.0)


def _build_fit_columns(
    fits: Sequence[np.ndarray], n_rows: float, errors: Sequence[float]
) -> Columns:
    return {
        "intercept": np.array(fits)[:, 0],
        "weights": np.array(fits)[:, 1:],
        "n_rows": np.full(len(fits), round(n_rows)),
        "rmse": np.sqrt(np.array(errors) / n_rows),
    }


def _cross_validate(entries: pa.Table, penalties: Sequence[float]) -> Columns:
    fold_grams = [
        gram_matrix(entries.filter(pc.field("fold") == f))
        for f in entries["fold"].unique()
    ]
    total_gram = sum(fold_grams)

    def compute_holdout_error(penalty: float) -> float:
        if len(fold_grams) < 2:
            return np.nan
        fits = [
            solve_ridge(sum(fold_grams[:i] + fold_grams[i + 1 :]), penalty)
            for i in range(len(fold_grams))
        ]
        return sum(map(squared_error, fold_grams, fits))

    errors = [compute_holdout_error(penalty) for penalty in penalties]
    final_fits = [solve_ridge(total_gram, penalty) for penalty in penalties]
    return {
        **_build_fit_columns(final_fits, total_gram[0, 0], errors),
        "penalty": np.array(penalties, dtype=float),
        "is_best": np.arange(len(penalties)) == np.argmin(errors),
    }
