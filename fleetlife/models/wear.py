"""A per-reading wear score that combines all sensors, used as input to the predictive models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, lit

from fleetlife.functions.stages import life_progress
from fleetlife.functions.values import HAS_UNIT_AND_CYCLE, all_finite, clip
from fleetlife.models.linear import LinearModel, fit_ridge
from fleetlife.models.scaling import RegimeScaler
from fleetlife.operators.lifecycle import with_lifetime
from fleetlife.plans.lookups import Lookup
from fleetlife.schema import KEY_COLUMNS, SENSORS, SETTINGS

# Sentinel dataset name for the model fitted on all datasets combined.
POOLED_DATASET = "\N{N-ARY UNION} all datasets"

# Z-scores are clipped to this limit so that a single spike is not mistaken for wear.
Z_LIMIT = 4.0

# Wear accelerates towards failure, roughly as this power of life progress.
_WEAR_EXPONENT = 3


def with_pooled_copy(df: DataFrame) -> DataFrame:
    """Duplicate each row, setting ``dataset`` to ``POOLED_DATASET`` on the copy."""
    return df.withColumn("dataset", explode(array("dataset", lit(POOLED_DATASET))))


def fit_wear_model(
    train: DataFrame,
    lifetimes: Lookup,
    sensors: Sequence[str] = SENSORS,
    settings: Sequence[str] = SETTINGS,
    z_limit: float | None = Z_LIMIT,
    pooled: bool = False,
) -> LinearModel:
    """Fit a ridge regression that scores wear from about 0 for a new unit to 1 at failure.

    Readings are weighted equally. With ``pooled``, also fit parameters for ``POOLED_DATASET``.
    """
    label_expr = f"power({clip(life_progress(), 0, 1)}, {_WEAR_EXPONENT}) AS worn"
    valid_readings = train.filter(HAS_UNIT_AND_CYCLE).select(
        *KEY_COLUMNS, *settings, *sensors
    )
    examples = with_lifetime(valid_readings, lifetimes).selectExpr("*", label_expr)
    if pooled:
        train = with_pooled_copy(train)
        examples = with_pooled_copy(examples)
    return fit_ridge(
        examples, RegimeScaler.fit(train, sensors, settings, z_limit), "worn"
    )


def predict_wear(
    readings: DataFrame, model: LinearModel, keep_cols: Sequence[str] = KEY_COLUMNS
) -> DataFrame:
    """Predict ``wear`` for each reading that has a unit id and a cycle.

    The prediction is null if a setting is missing or the dataset has no fitted model.
    """
    has_settings = f"{all_finite(model.scaler.settings)} AS has_settings"
    valid_readings = readings.filter(HAS_UNIT_AND_CYCLE).selectExpr("*", has_settings)
    scored = model.predict(valid_readings, "wear", [*keep_cols, "has_settings"])
    return scored.selectExpr(*keep_cols, "if(has_settings, wear, NULL) AS wear")
