"""Test rank correlations with both broadcast and shuffle joins of sensor ranks."""

from __future__ import annotations

import pytest
from pytest import approx

from fleetlife.operators.correlation import rul_rank_correlation
from fleetlife.plans import sizing
from tests.helpers import collect_by_key, recorded_work, settings


@pytest.mark.parametrize("has_continuous_sensor", [False, True])
def test_only_continuous_sensors_are_shuffled_by_value(
    spark, tmp_path, has_continuous_sensor
):
    n_rows = 30_000
    sensors = {"smooth": "cycle + 50 * sin(id)"} if has_continuous_sensor else {}
    for sensor_id in range(2, 10):
        value_expr = f"double(pmod(hash(id, {sensor_id}), 60) + cycle DIV 40)"
        sensors[f"stepped_{sensor_id}"] = (
            f"if(id % {7 * sensor_id} = 0, NULL, {value_expr})"
        )
    key_exprs = ["'d' AS dataset", "if(id < 2000, 0, id DIV 100) AS unit_id"]
    readings = (
        spark.range(0, n_rows, 1, 4)
        .selectExpr("id", *key_exprs, "if(id < 2000, id, id % 100) AS cycle")
        .selectExpr(
            "*", *[f"{value_expr} AS {name}" for name, value_expr in sensors.items()]
        )
    )
    limits = {sizing.BROADCAST_BYTES: 100_000, sizing.CHUNK_ROWS: 700}
    with settings(spark, limits), recorded_work(
        spark, tmp_path, tmp_path / "log"
    ) as metrics:
        result = collect_by_key(
            rul_rank_correlation(readings, list(sensors)), "feature", "n", "rho"
        )

    pdf = readings.toPandas()
    pdf["rul"] = pdf.groupby("unit_id")["cycle"].transform("max") - pdf["cycle"]
    rho = pdf[[*sensors, "rul"]].corr("spearman")["rul"]
    assert result == {
        name: (pdf[name].count(), approx(rho[name], abs=1e-12)) for name in sensors
    }
    assert metrics.rows_exploded < (2.5 if has_continuous_sensor else 0.1) * n_rows
    assert metrics.rows_shuffled < (8 if has_continuous_sensor else 1) * n_rows
