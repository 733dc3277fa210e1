"""Single-node pandas reference implementations of the steps shared by the models."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pandas as pd

from fleetlife import schema

SENSORS = list(schema.SENSORS)
SETTINGS = list(schema.SETTINGS)
UNIT = list(schema.UNIT_KEY)
REGIME = ["dataset", *[f"regime_of_{setting}" for setting in SETTINGS]]


def load(data_dir: Path, table: str) -> pd.DataFrame:
    """Load a readings table with missing or infinite values as NaN, adding regime and lifecycle labels."""
    df = pd.read_parquet(data_dir / f"{table}.parquet").replace(
        [np.inf, -np.inf], np.nan
    )
    df[REGIME[1:]] = np.floor(df[SETTINGS] + 0.5)
    df["lifetime"] = df.groupby(UNIT)["cycle"].transform("max")
    if table == "test_readings":
        labels_df = pd.read_parquet(data_dir / "rul_labels.parquet")
        df["lifetime"] += df.merge(labels_df, how="left", on=UNIT)["rul"]
    df["rul"] = df["lifetime"] - df["cycle"]
    life_fraction = df["cycle"] / df["lifetime"]
    stage_names = ["Early-life", "Mid-life", "Late-life"]
    stage = pd.cut(
        life_fraction, [0, 0.2, 0.8, 1], labels=stage_names, include_lowest=True
    )
    return df.assign(life_stage=stage.astype(object))


def load_standardised(data_dir: Path, table: str) -> pd.DataFrame:
    """Like :func:`load`, but convert sensors to z-scores using per-regime training statistics."""
    train_by_regime = load(data_dir, "train_readings").groupby(REGIME)[SENSORS]
    std = train_by_regime.std(ddof=0).where(train_by_regime.nunique() > 1)
    df = load(data_dir, table)
    regime_keys = pd.MultiIndex.from_frame(df[REGIME])
    z = (
        df[SENSORS] - train_by_regime.mean().reindex(regime_keys).to_numpy()
    ) / std.reindex(regime_keys).to_numpy()
    return df.assign(**z.fillna(0.0))


def fit_ridge(df: pd.DataFrame, penalty: float) -> np.ndarray:
    """Fit ridge regression for ``rul`` by augmented least squares; return the intercept and weights."""
    design = np.column_stack([np.ones(len(df)), df[SENSORS]])
    penalty_rows = np.sqrt(penalty * len(df)) * np.eye(design.shape[1])[1:]
    target = np.concatenate([df["rul"], np.zeros(len(penalty_rows))])
    return np.linalg.lstsq(np.vstack([design, penalty_rows]), target)[0]


def predict(df: pd.DataFrame, coefficients: np.ndarray) -> np.ndarray:
    return coefficients[0] + df[SENSORS].to_numpy() @ coefficients[1:]


def rms(values) -> float:
    return float(np.sqrt(np.mean(np.square(values))))


def pairwise_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.array([np.linalg.norm(b - point, axis=1) for point in a])


def best_kmeans_cost(points: np.ndarray, k: int, restarts: int = 60) -> float:
    """Return the lowest cost of Lloyd's algorithm across random and farthest-first initializations."""
    rng, best_cost = np.random.default_rng(1), np.inf
    for restart in range(restarts):
        centroids = points[rng.choice(len(points), k)]
        if restart % 2:
            for i in range(1, k):
                centroids[i] = points[
                    pairwise_distances(centroids[:i], points).min(axis=0).argmax()
                ]
        for _ in range(15):
            labels = pairwise_distances(centroids, points).argmin(axis=0)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
        best_cost = min(
            best_cost,
            np.square(pairwise_distances(centroids, points).min(axis=0)).sum(),
        )
    return best_cost
