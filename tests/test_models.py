"""Test fitted models against brute-force reference implementations in pandas and NumPy."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from fleetlife.models.clusters import discover_regimes
from fleetlife.models.curves import fit_wear_curves
from fleetlife.models.health import HealthyBaseline
from fleetlife.operators.survival import weibull_fit
from fleetlife.queries import modelling
from fleetlife.sources import tables
from tests import brute_force
from tests.brute_force import (
    REGIME,
    SENSORS,
    SETTINGS,
    UNIT,
    load,
    load_standardised,
    rms,
)
from tests.helpers import assert_same_rows, make_panel


def to_indexed_pandas(result, *index_columns: str) -> pd.DataFrame:
    return (
        result.to_pandas()
        .set_index(list(index_columns), verify_integrity=True)
        .sort_index()
    )


@pytest.mark.query("rul_linear_model")
def test_linear_model(result, data_dir):
    result = to_indexed_pandas(result, "dataset", "term")
    datasets = (
        load_standardised(data_dir, "train_readings")
        .dropna(subset="rul")
        .groupby("dataset")
    )
    assert len(result) == 22 * datasets.ngroups
    for dataset, rows in datasets:
        fit = brute_force.fit_ridge(rows, 0.01)
        actual = result.loc[dataset].loc[["intercept", *SENSORS]]
        assert_allclose(actual["coefficient"], fit, atol=1e-6)
        assert_allclose(
            actual["rmse"], rms(brute_force.predict(rows, fit) - rows["rul"]), atol=1e-6
        )
        assert (actual["n_rows"] == len(rows)).all()
        assert (actual["coefficient"][SENSORS][(rows[SENSORS] == 0).all()] == 0).all()


@pytest.mark.query("rul_cross_validation")
def test_cross_validation(result, data_dir):
    result = to_indexed_pandas(result, "dataset", "penalty")
    splits = [
        load_standardised(data_dir, table)
        for table in ("train_readings", "test_readings")
    ]
    expected = {}
    for dataset, rows in pd.concat(splits).dropna(subset="rul").groupby("dataset"):
        folds = [
            (rows["unit_id"] % 5 == fold).to_numpy()
            for fold in (rows["unit_id"] % 5).unique()
        ]
        for penalty in (0.001, 0.01, 0.1, 1) if len(folds) > 1 else ():
            fits = [brute_force.fit_ridge(rows[~fold], penalty) for fold in folds]
            errors = [
                brute_force.predict(rows[f], fit) - rows[f]["rul"]
                for f, fit in zip(folds, fits)
            ]
            expected[dataset, penalty] = (len(rows), rms(np.concatenate(errors)))
    assert list(result.index) == list(expected)
    assert_allclose(result[["n_rows", "rmse"]], list(expected.values()), rtol=1e-8)
    assert result["is_best"].equals(
        result["rmse"] == result.groupby("dataset")["rmse"].transform("min")
    )


@pytest.mark.query("stream_rul_scores")
def test_streaming_scores_match_batch_model(result, data_dir):
    result = to_indexed_pandas(result, "message_id")["predicted_rul"]
    train = load_standardised(data_dir, "train_readings").dropna(subset="rul")
    messages = load_standardised(data_dir, "reading_feed").drop_duplicates("message_id")
    assert len(result) == len(messages)
    for dataset, rows in messages.groupby("dataset"):
        train_rows = train[train["dataset"] == dataset]
        expected = np.nan
        if len(train_rows):
            expected = brute_force.predict(
                rows, brute_force.fit_ridge(train_rows, 0.01)
            )
        assert_allclose(
            result[rows["message_id"]], np.maximum(expected, 0), rtol=1e-8, atol=1e-6
        )


@pytest.mark.query("sensor_principal_components")
def test_principal_components(result, data_dir):
    result = to_indexed_pandas(result, "dataset", "component", "feature")
    n_components = 0
    for dataset, rows in load_standardised(data_dir, "train_readings").groupby(
        "dataset"
    ):
        covariance = np.cov(rows[SENSORS].T, ddof=0)
        variances = np.linalg.svd(covariance, compute_uv=False)
        for component, variance in enumerate(
            variances[:3][variances[:3] >= 1e-9], start=1
        ):
            actual = result.loc[dataset, component].loc[SENSORS]
            loadings = actual["loading"].to_numpy()
            assert_allclose(covariance @ loadings, variance * loadings, atol=1e-7)
            assert loadings @ loadings == pytest.approx(1)
            assert loadings.max() == pytest.approx(np.abs(loadings).max())
            assert_allclose(actual["explained_share"], variance / variances.sum())
            n_components += 1
    assert len(result) == len(SENSORS) * n_components


@pytest.mark.query("health_index")
def test_health_index(result, data_dir):
    result = to_indexed_pandas(result, "row_id")["health"]
    train = load_standardised(data_dir, "train_readings")
    assert len(result) == len(train)
    for _, rows in train.groupby("dataset"):
        health = result[rows["row_id"]].to_numpy()
        z = rows[SENSORS].to_numpy()
        projected = z @ np.linalg.svd(z, full_matrices=False).Vh[0]
        assert_allclose(health, projected * np.sign(projected @ health), atol=1e-6)
        assert np.nansum(health * (rows["cycle"] - rows["cycle"].mean())) <= 1e-9


@pytest.mark.query("anomaly_scores")
def test_anomaly_scores(result, data_dir):
    result = to_indexed_pandas(result, "row_id")["score"]
    healthy = load_standardised(data_dir, "train_readings").query("cycle <= 10")
    test = load_standardised(data_dir, "test_readings")
    assert len(result) == len(test)
    for dataset, rows in test.groupby("dataset"):
        baseline = healthy[healthy["dataset"] == dataset][SENSORS]
        expected = np.nan
        if len(baseline):
            inv_cov = np.linalg.inv(
                np.cov(baseline.T, ddof=0) + 0.01 * np.eye(len(SENSORS))
            )
            deviations = (rows[SENSORS] - baseline.mean()).to_numpy()
            expected = np.einsum("ri,ij,rj->r", deviations, inv_cov, deviations)
        assert_allclose(result[rows["row_id"]], expected, rtol=1e-7)


def test_baseline_save_load_round_trip_preserves_scores(spark, awkward_dir, tmp_path):
    readings = tables.train_readings(spark, str(awkward_dir))
    fitted = HealthyBaseline.fit(readings)
    fitted.save(str(tmp_path))
    assert_same_rows(
        HealthyBaseline.load(spark, str(tmp_path)).score(readings),
        fitted.score(readings),
    )


def assert_maximum_likelihood(fit, failed: np.ndarray, censored: np.ndarray) -> None:
    """Assert that both partial derivatives of the Weibull log-likelihood are zero at `fit`."""
    assert (fit.n_failed, fit.n_censored) == (len(failed), len(censored))
    if len(set(failed)) < 2:
        assert np.isnan([fit.shape, fit.scale, fit.b10_life]).all()
        return
    log_cum_hazard = fit.shape * np.log(np.concatenate([failed, censored]) / fit.scale)
    assert np.exp(log_cum_hazard).sum() == pytest.approx(len(failed), rel=1e-8)
    assert np.exp(log_cum_hazard) @ log_cum_hazard - log_cum_hazard[
        : len(failed)
    ].sum() == pytest.approx(len(failed), rel=1e-8)
    assert np.exp(-((fit.b10_life / fit.scale) ** fit.shape)) == pytest.approx(0.9)


@pytest.mark.query("lifetime_weibull_fit")
def test_weibull_fit(result, data_dir):
    result = to_indexed_pandas(result, "dataset")
    ages = [
        load(data_dir, table)
        .groupby(UNIT, as_index=False)["cycle"]
        .max()
        .query("cycle >= 1")
        for table in ("train_readings", "test_readings")
    ]
    assert set(result.index) == set(pd.concat(ages)["dataset"])
    for fit in result.itertuples():
        assert_maximum_likelihood(
            fit, *[df["cycle"][df["dataset"] == fit.Index].to_numpy() for df in ages]
        )


@pytest.mark.parametrize(
    "failed",
    [
        pytest.param(np.array([1_000_000, 1_000_001]), id="almost equal"),
        pytest.param(np.array([1, 10**15]), id="far apart"),
        pytest.param(
            np.ceil(1e7 * np.random.default_rng(0).weibull(1.5, 20_000)),
            id="merged ages",
        ),
    ],
)
def test_weibull_fit_handles_extreme_lifetimes(spark, failed):
    train = make_panel(spark, [(unit, int(age), 0) for unit, age in enumerate(failed)])
    fit = weibull_fit(train, make_panel(spark, [(1, 7, 0)])).first()
    assert_maximum_likelihood(fit, failed, np.array([7]))


def smallest_curve_error(progress: np.ndarray, y: np.ndarray) -> float:
    def compute_rmse(k: float) -> float:
        curve = np.exp(k * (progress - 1))
        return rms(np.polyval(np.polyfit(curve, y, 1), curve) - y)

    return min(map(compute_rmse, np.geomspace(0.1, 20, 300)))


@pytest.mark.query("degradation_curve_fit")
def test_wear_curves(result, data_dir):
    result = to_indexed_pandas(result, *UNIT)
    rows = load(data_dir, "train_readings").dropna(
        subset=["unit_id", "sensor_11", *SETTINGS]
    )
    rows = rows.query("cycle >= 1").eval("p = cycle / lifetime")
    rows["y"] = rows["sensor_11"] - rows.groupby(REGIME)["sensor_11"].transform("mean")
    units = {
        unit: history
        for unit, history in rows.groupby(UNIT)
        if history["cycle"].nunique() >= 20
    }
    assert list(result.index) == list(units)
    for fit, history in zip(result.itertuples(), units.values()):
        progress = history["p"].to_numpy()
        y = history["y"].to_numpy()
        assert fit.n == len(history) and 0.1 <= fit.k <= 20
        assert fit.rmse == pytest.approx(
            rms(fit.a + fit.b * np.exp(fit.k * progress) - y), rel=1e-7
        )
        assert fit.rmse <= smallest_curve_error(progress, y) * 1.0001


def test_wear_curve_recovers_parameters_from_long_history(spark):
    lifetime = 100_000
    history = spark.range(1, lifetime + 1).selectExpr(
        "id AS row_id",
        "'d' AS dataset",
        "1L AS unit_id",
        "id AS cycle",
        "0D AS load",
        f"40 + 0.002D * exp(7 * id / {lifetime}) AS wear",
    )
    fit = fit_wear_curves(history, "wear", ["load"]).first()
    assert (fit.n, fit.b, fit.k) == pytest.approx((lifetime, 0.002, 7), rel=1e-5)
    assert fit.rmse < 1e-7


@pytest.mark.query("operating_regimes")
def test_operating_regimes(result, data_dir):
    result = to_indexed_pandas(result, "regime")
    settings = load(data_dir, "train_readings")[SETTINGS].dropna()
    points, centroids = (
        ((table[SETTINGS] - settings.mean()) / settings.std(ddof=0)).to_numpy()
        for table in (settings, result)
    )
    assert list(result.sort_values(SETTINGS).index) == [1, 2, 3, 4, 5, 6]
    distances = brute_force.pairwise_distances(centroids, points)
    clusters = settings.assign(sse=distances.min(axis=0) ** 2).groupby(
        distances.argmin(axis=0)
    )
    assert list(result["n_rows"]) == list(clusters.size())
    assert_allclose(result[SETTINGS], clusters[SETTINGS].mean(), atol=1e-9)
    assert_allclose(result["sse"], clusters["sse"].sum(), atol=1e-9)
    assert result["sse"].sum() <= 1.01 * brute_force.best_kmeans_cost(
        points, 6, restarts=10
    )


@pytest.mark.parametrize("values", [[], [5], [5, 5, -0.0, 0, 2]])
def test_fewer_distinct_settings_than_regimes(spark, values):
    readings = make_panel(spark, [(1, 1, value) for value in [*values, None]])
    regimes = discover_regimes(readings, ["a"])
    distinct = sorted(set(values))
    expected = [
        (i + 1, values.count(value), value, 0.0) for i, value in enumerate(distinct)
    ]
    assert sorted(map(tuple, regimes.summary.collect())) == expected
    assignments = [
        row.regime for row in regimes.assignments.orderBy("row_id").collect()
    ]
    assert assignments == [distinct.index(value) + 1 for value in values]


@pytest.mark.query("fault_mode_clusters")
def test_fault_modes(result, data_dir):
    result = to_indexed_pandas(result, *UNIT)
    rows = load_standardised(data_dir, "train_readings").query("lifetime >= 20")
    means = [
        rows.query(cond).groupby(UNIT)[SENSORS].mean()
        for cond in ("cycle <= 10", "rul < 10")
    ]
    signatures = (means[1] - means[0]).dropna()
    assert list(result.index) == list(signatures.index)
    for dataset, group in signatures.groupby("dataset"):
        points = group.to_numpy()
        labels = result.loc[dataset]["cluster"].to_numpy()
        distances = brute_force.pairwise_distances(
            group.groupby(labels).mean().to_numpy(), points
        )
        assert labels[0] == 0 and len(set(labels)) == min(
            2, len(group.drop_duplicates())
        )
        assert list(labels) == list(distances.argmin(axis=0))
        assert_allclose(
            result.loc[dataset]["distance"], distances.min(axis=0), atol=1e-7
        )
        cost = np.square(distances.min(axis=0)).sum()
        assert cost <= 1.05 * brute_force.best_kmeans_cost(points, 2)


@pytest.mark.query("similar_units")
def test_similar_units(result, data_dir):
    result = to_indexed_pandas(result, *UNIT, "rank")

    def load_profiles(table: str) -> pd.DataFrame:
        initial = load_standardised(data_dir, table).query("cycle <= 10")
        return initial.groupby(UNIT)[[*SENSORS, "lifetime"]].mean()

    train = load_profiles("train_readings")
    test = load_profiles("test_readings")
    n_expected = 0
    for (dataset, unit), profile in test.iterrows():
        if dataset in train.index:
            candidates = train.loc[dataset]
            distance = np.linalg.norm(candidates[SENSORS] - profile[SENSORS], axis=1)
            nearest = candidates.assign(distance=distance).nsmallest(5, "distance")
            actual = result.loc[dataset, unit]
            assert list(actual["neighbour_id"]) == list(nearest.index)
            assert_allclose(
                actual[["lifetime", "distance"]], nearest[["lifetime", "distance"]]
            )
            n_expected += len(nearest)
    assert len(result) == n_expected


def test_similar_units_meets_distance_and_recall_bounds_at_scale(spark, tmp_path):
    train, test = np.split(
        np.random.default_rng(0).normal(size=(7500, len(SENSORS))), [6000]
    )
    for table, values in (("train_readings", train), ("test_readings", test)):
        unit_ids = range(len(values))
        rows = pd.DataFrame(values, columns=SENSORS).assign(
            **dict.fromkeys(SETTINGS, 0.0)
        )
        rows = rows.assign(row_id=unit_ids, dataset="d", unit_id=unit_ids, cycle=1)
        rows.to_parquet(tmp_path / f"{table}.parquet")
    distances = brute_force.pairwise_distances(
        test / train.std(axis=0), train / train.std(axis=0)
    )

    neighbours = modelling.similar_units(spark, str(tmp_path)).toPandas()
    assert_allclose(
        neighbours["distance"],
        distances[neighbours["unit_id"], neighbours["neighbour_id"]],
    )
    kth_distance = neighbours.query("rank == 5").sort_values("unit_id")["distance"]
    assert (kth_distance <= 1.15 * np.sort(distances, axis=1)[:, 4]).mean() >= 0.9
    true_ranks = distances.argsort(axis=1).argsort(axis=1)
    assert (
        true_ranks[neighbours["unit_id"], neighbours["neighbour_id"]] < 5
    ).mean() >= 0.92


@pytest.mark.query("sensor_hazard_model")
def test_hazard_model_converges_to_zero_gradient(result, data_dir):
    result = to_indexed_pandas(result, "dataset", "feature")
    train, test = (
        load_standardised(data_dir, f"{split}_readings")
        .dropna(subset=["unit_id", "cycle"])
        .sort_values("row_id")
        .drop_duplicates([*UNIT, "cycle"], keep="last")
        for split in ("train", "test")
    )
    risk_sets = pd.concat([train, test]).groupby(["dataset", "cycle"])[SENSORS]
    failures = train.query("rul == 0").groupby("dataset")
    assert len(result) == len(SENSORS) * failures.ngroups
    for dataset, failed in failures:
        fit = result.loc[dataset].loc[SENSORS]
        weights = fit["coefficient"].to_numpy()
        at_risk = (
            risk_sets.get_group((dataset, cycle)).to_numpy()
            for cycle in failed["cycle"]
        )
        expected = [np.average(z, axis=0, weights=np.exp(z @ weights)) for z in at_risk]
        gradient = np.mean(expected, axis=0) - failed[SENSORS].mean() + 0.02 * weights
        assert_allclose(gradient, 0, atol=1e-7)
        assert_allclose(fit["hazard_ratio"], np.exp(weights))
        assert (fit["n_failed"] == len(failed)).all()


@pytest.mark.query("maintenance_backtest_job")
def test_backtest(result, data_dir):
    expected = {}
    train = load_standardised(data_dir, "train_readings").dropna(subset="rul")
    for dataset, rows in train.groupby("dataset"):
        folds = rows["unit_id"] % 5
        for unit, history in rows.groupby("unit_id") if folds.nunique() > 1 else ():
            fit = brute_force.fit_ridge(rows[folds != unit % 5], 0.01)
            predicted, rul = (
                brute_force.predict(history, fit),
                history["rul"].to_numpy(),
            )
            smoothed = {
                r: predicted[(rul >= r) & (rul <= r + 9)].mean() for r in set(rul) - {0}
            }
            for limit in (0, 10, 20, 30, 40):
                lost_cycles = max(
                    (r for r, mean in smoothed.items() if mean < limit), default=0
                )
                totals = expected.setdefault((dataset, limit), np.zeros(3))
                totals += lost_cycles > 0, lost_cycles == 0, lost_cycles
    result = to_indexed_pandas(result, "dataset", "rul_limit")
    assert list(result.index) == list(expected)
    assert_allclose(result, list(expected.values()), rtol=0)
