"""Distinguish sensor faults from engine wear on in-service units."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fleetlife.functions.values import double_literal
from fleetlife.models.redundancy import SensorRedundancy
from fleetlife.models.scaling import RegimeScaler
from fleetlife.plans.lookups import Lookup
from fleetlife.plans.matrices import unit_comoments
from fleetlife.schema import UNIT_KEY
from fleetlife.sources.commits import OutputFolder

# A sensor is suspect if its RMSE exceeds this multiple of its training RMSE plus a tolerance.
# The tolerance prevents rounding errors from flagging constant sensors.
SUSPECT_RATIO = 2.0
_TOLERANCE = 0.001


def validate_sensors(
    train: DataFrame,
    test: DataFrame,
    report_dir: str,
    scaler: RegimeScaler | None = None,
) -> DataFrame:
    """Commit the fitted model, the test ``residuals`` and the ``report``, and return the report.

    Residuals are computed from the saved model, which ``SensorRedundancy.load`` can reload later.
    """
    with OutputFolder(train.sparkSession, report_dir).new_commit() as commit:
        SensorRedundancy.fit(train, scaler).write_to(commit)
        model = SensorRedundancy.read_from(commit)
        residuals = commit.write("residuals", model.residuals(test))
        return commit.write("report", compute_sensor_status(residuals, model))


def compute_sensor_status(
    residuals: DataFrame, model: SensorRedundancy, suspect_ratio: float = SUSPECT_RATIO
) -> DataFrame:
    """Return residual count ``n``, ``bias``, ``rmse`` and ``status`` per unit and fitted sensor.

    A sensor is ``dead`` if it reported no values, ``suspect`` if its RMSE exceeds ``suspect_ratio``
    times its training RMSE plus a tolerance, and ``ok`` otherwise.
    """
    comoments = unit_comoments(
        residuals.filter("unit_id IS NOT NULL"), model.scaler.sensors
    )
    sensor_stats = Lookup(model.errors(), ["dataset", "position"]).join(
        comoments, "inner", ["unit_id"]
    )
    rmse_expr = "sqrt(try_divide(sxx, n) + mean_x * mean_x)"
    status_expr = f"""
        CASE
            WHEN n = 0 THEN 'dead'
            WHEN {rmse_expr} > {double_literal(suspect_ratio)} * train_rmse + {double_literal(_TOLERANCE)} THEN 'suspect'
            ELSE 'ok'
        END AS status"""
    metric_exprs = ["n", "mean_x AS bias", f"{rmse_expr} AS rmse", "train_rmse"]
    return sensor_stats.selectExpr(*UNIT_KEY, "feature", *metric_exprs, status_expr)
