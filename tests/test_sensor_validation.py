"""Compare sensor validation with a reference ridge regression fitted for each sensor."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from fleetlife.jobs.validating import compute_sensor_status, validate_sensors
from fleetlife.models.redundancy import SensorRedundancy
from fleetlife.models.scaling import RegimeScaler
from tests import brute_force
from tests.brute_force import SENSORS, UNIT, load, load_standardised, rms
from tests.helpers import assert_same_rows, collect_by_key, make_panel


@pytest.mark.query("sensor_validation_job")
def test_sensor_metrics_and_status_match_reference_ridge_fit(result, data_dir):
    tables = ("train_readings", "test_readings")
    train, test = (load_standardised(data_dir, table) for table in tables)
    train_not_null, test_not_null = (
        load(data_dir, table)[SENSORS].notna() for table in tables
    )
    sensor_stats = []
    for sensor in SENSORS:
        for dataset, train_rows in train[train_not_null[sensor]].groupby("dataset"):
            model = brute_force.fit_ridge(
                train_rows.assign(rul=train_rows[sensor], **{sensor: 0.0}), 0.01
            )
            test_rows = test[test["dataset"] == dataset]
            residuals = (
                test_rows[sensor] - brute_force.predict(test_rows, model)
            ).where(test_not_null[sensor])
            by_unit = test_rows.assign(error=residuals, squared=residuals**2).groupby(
                UNIT
            )
            unit_stats = by_unit.agg(
                n=("error", "count"), bias=("error", "mean"), mse=("squared", "mean")
            )
            train_rmse = rms(
                train_rows[sensor] - brute_force.predict(train_rows, model)
            )
            sensor_stats.append(
                unit_stats.assign(feature=sensor, train_rmse=train_rmse)
            )

    key_cols = [*UNIT, "feature"]
    expected = (
        pd.concat(sensor_stats)
        .eval("rmse = mse ** 0.5")
        .reset_index()
        .sort_values(key_cols)
    )
    actual = result.to_pandas().sort_values(key_cols)
    metric_cols = ["n", "bias", "rmse", "train_rmse"]
    assert (
        actual[key_cols].to_numpy().tolist() == expected[key_cols].to_numpy().tolist()
    )
    assert_allclose(actual[metric_cols], expected[metric_cols], atol=1e-6)
    status_conditions = [
        expected["n"] == 0,
        expected["rmse"] > 2 * expected["train_rmse"] + 0.001,
    ]
    assert list(actual["status"]) == list(
        np.select(status_conditions, ["dead", "suspect"], "ok")
    )


def test_flags_drifting_and_dead_sensors_but_not_normal_wear(spark, tmp_path):
    rng = np.random.default_rng(0)
    sensors = list("abcdefgh")

    def make_history(unit, final_wear, drift=0.0):
        wear = np.linspace(0, final_wear, 200)[:, None]
        values = wear + rng.normal(0, 0.1, (200, len(sensors))) + [drift, *[0] * 7]
        return [(unit, cycle, 0, *row) for cycle, row in enumerate(values.tolist())]

    train = make_panel(
        spark, make_history(1, 3) + make_history(2, 3), ["load", *sensors]
    )
    test_rows = (
        make_history(1, 9)
        + make_history(2, 1, 0.5)
        + make_history(3, 3, np.nan)[80:120]
    )
    test = make_panel(spark, test_rows, ["load", *sensors])
    report = validate_sensors(
        train, test, tmp_path, RegimeScaler.fit(train, sensors, ["load"])
    )
    faulty = collect_by_key(
        report.where("status != 'ok'"), ["unit_id", "feature"], "status"
    )
    assert faulty == {(2, "a"): "suspect", (3, "a"): "dead"}

    loaded_model = SensorRedundancy.load(spark, tmp_path)
    assert_same_rows(
        compute_sensor_status(loaded_model.residuals(test), loaded_model), report
    )
