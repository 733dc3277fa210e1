"""Test predictions for running units for held-out accuracy and data leakage."""

from __future__ import annotations

import numpy as np
import pytest

from fleetlife.jobs import predicting
from fleetlife.models import prognosis
from fleetlife.queries import modelling
from fleetlife.sources import tables
from fleetlife.sources.commits import OutputFolder
from tests.brute_force import UNIT, load, rms
from tests.helpers import assert_same_rows


@pytest.fixture
def fleet_dir(data_root):
    return data_root / "sf0.01"


@pytest.fixture
def splits(spark, fleet_dir):
    table_names = ("train_readings", "test_readings", "rul_labels")
    return [tables.read_table(spark, str(fleet_dir), name) for name in table_names]


def load_test_histories(data_dir):
    return (
        load(data_dir, "test_readings")
        .dropna(subset=["unit_id", "cycle"])
        .set_index("row_id")
    )


def load_unit_ages(data_dir):
    return load_test_histories(data_dir).groupby(UNIT)["cycle"].max().to_dict()


def read_quality_table(spark, output_dir):
    return OutputFolder(spark, f"{output_dir}/results").read("quality").toPandas()


def test_rul_rmse_is_below_label_stddev(spark, splits, tmp_path):
    predictions = (
        predicting.remaining_life_job(*splits, str(tmp_path)).toPandas().dropna()
    )
    errors = predictions["predicted_rul"] - predictions["true_rul"]
    assert len(predictions) >= 50
    assert rms(errors) <= 0.6 * predictions["true_rul"].std(ddof=0)
    stored_rmse = read_quality_table(spark, tmp_path).set_index("dataset")["rmse"]
    assert stored_rmse.to_dict() == pytest.approx(
        errors.groupby(predictions["dataset"]).agg(rms).to_dict()
    )


def test_rul_stays_accurate_with_10x_longer_lifetimes(splits, tmp_path):
    train, test, labels = splits
    scaled_splits = [df.withColumn("cycle", 10 * df.cycle) for df in (train, test)]
    scaled_splits.append(labels.withColumn("rul", 10 * labels.rul))
    predictions_df = predicting.remaining_life_job(*scaled_splits, tmp_path)
    predictions = predictions_df.toPandas().dropna()
    assert rms(
        predictions["predicted_rul"] - predictions["true_rul"]
    ) <= 0.6 * predictions["true_rul"].std(ddof=0)


def test_unseen_fleet_falls_back_to_pooled_model(splits, tmp_path):
    train, test, labels = splits
    other_fleets = train.where("dataset NOT IN ('fleet_a', 'bench')")
    unseen_filter = "dataset = 'fleet_a'"
    predictions = predicting.remaining_life_job(
        other_fleets, test.where(unseen_filter), labels, tmp_path
    ).toPandas()
    errors = (predictions["predicted_rul"] - predictions["true_rul"]).dropna()
    assert rms(errors) <= 0.8 * predictions["true_rul"].std(ddof=0)


def test_failure_warnings_meet_auc_and_brier_thresholds(
    spark, splits, fleet_dir, tmp_path
):
    predictions = (
        predicting.failure_warning_job(*splits, str(tmp_path)).toPandas().dropna()
    )
    y_true = predictions["fails_soon"].astype(bool)
    assert list(y_true) == list(
        load_test_histories(fleet_dir)["rul"].dropna()[predictions["row_id"]] <= 30
    )
    auc = (
        predictions["probability"].rank()[y_true].mean() - (y_true.sum() + 1) / 2
    ) / (~y_true).sum()
    brier = rms(predictions["probability"] - y_true) ** 2
    assert auc >= 0.97 and brier <= 0.4 * y_true.var(ddof=0)
    overall = read_quality_table(spark, tmp_path).query("dataset.isna()").iloc[0]
    expected = (auc, brier, y_true.var(ddof=0))
    actual = (overall.auc, overall.brier, overall.truth_variance)
    assert actual == pytest.approx(expected, abs=1e-12)


def test_life_stage_predictions_meet_macro_recall_threshold(
    spark, splits, fleet_dir, tmp_path
):
    predictions = predicting.life_stage_job(*splits, str(tmp_path)).toPandas().dropna()
    stages = load_test_histories(fleet_dir)["life_stage"].dropna()
    assert list(predictions["true_stage"]) == list(stages[predictions["row_id"]])
    recall = (
        (predictions["predicted_stage"] == predictions["true_stage"])
        .groupby(predictions["true_stage"])
        .mean()
    )
    assert len(recall) == 3 and recall.mean() >= 0.88
    assert read_quality_table(spark, tmp_path)["n"].sum() == len(predictions)


def test_trajectory_matching_outperforms_age_only_baseline(spark, fleet_dir):
    matches = modelling.trajectory_match_rul(spark, str(fleet_dir)).toPandas()
    assert not matches.duplicated([*UNIT, "match_id"]).any()
    lifetimes = load(fleet_dir, "train_readings").groupby(UNIT)["cycle"].max()
    expected_lifetimes = lifetimes[list(zip(matches["dataset"], matches["match_id"]))]
    assert list(matches["match_lifetime"]) == list(expected_lifetimes)

    top_matches = matches.query("rank == 1").dropna()
    baseline = modelling.rul_baseline_score(spark, str(fleet_dir)).toPandas()
    assert len(top_matches) == baseline["n_units"].sum()
    baseline_rmse = np.sqrt(
        np.average(baseline["rmse"] ** 2, weights=baseline["n_units"])
    )
    assert (
        rms(top_matches["predicted_rul"] - top_matches["true_rul"])
        <= 0.85 * baseline_rmse
    )


def test_predictions_do_not_depend_on_future_cycles_or_unit_ids(splits):
    train, test, _ = splits
    model = prognosis.fit_failure_warning(train)
    expected = prognosis.predict_failure(model, test).where("cycle <= 25")
    truncated_rekeyed_df = test.where("cycle <= 25").withColumn(
        "unit_id", 1000 - test.unit_id
    )
    actual = prognosis.predict_failure(model, truncated_rekeyed_df)
    assert_same_rows(actual.drop("unit_id"), expected.drop("unit_id"))


@pytest.mark.query("rul_prediction")
def test_every_unit_has_rul_prediction(result, data_dir):
    predictions = result.to_pandas().set_index(UNIT, verify_integrity=True)
    assert predictions["last_cycle"].to_dict() == load_unit_ages(data_dir)
    assert predictions["predicted_rul"].between(0, np.inf, inclusive="left").all()


@pytest.mark.query("trajectory_match_rul")
def test_every_unit_in_known_dataset_has_trajectory_matches(result, data_dir):
    matches = result.to_pandas()
    assert matches.groupby(UNIT)["last_cycle"].max().to_dict() == load_unit_ages(
        data_dir
    )
    assert (matches["predicted_rul"] >= 0).equals(matches["dataset"] != "unseen")


@pytest.mark.query("failure_warning")
def test_every_reading_has_failure_probability(result, data_dir):
    warnings = result.to_pandas()
    assert sorted(warnings["row_id"]) == sorted(load_test_histories(data_dir).index)
    assert warnings["probability"].between(0, 1).all()


@pytest.mark.query("life_stage_prediction")
def test_every_reading_has_predicted_stage(result, data_dir):
    stages = result.to_pandas()
    assert sorted(stages["row_id"]) == sorted(load_test_histories(data_dir).index)
    assert stages["predicted_stage"].notna().all()
