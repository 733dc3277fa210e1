"""Column names and schemas shared by the whole library.

A *reading* is one row of measurements. It belongs to a *unit* (one machine), which
belongs to a *dataset* (one fleet, analysed independently). Time is the unit's ``cycle``
counter; the unique ``row_id`` breaks ties between readings in the same cycle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

SETTINGS = ("setting_1", "setting_2", "setting_3")
SENSORS = tuple(f"sensor_{number}" for number in range(1, 22))
MEASUREMENTS = (*SETTINGS, *SENSORS)
INDEX_COLUMNS = ("unit_id", "cycle")
FIELDS = (*INDEX_COLUMNS, *MEASUREMENTS)

UNIT_KEY = ("dataset", "unit_id")
UNIT_CYCLE_KEY = (*UNIT_KEY, "cycle")
HISTORY_ORDER = ("cycle", "row_id")
KEY_COLUMNS = ("row_id", *UNIT_CYCLE_KEY)

# The segment of a unit's history that a reading is stored in. See :mod:`fleetlife.plans.segments`.
SEGMENT_COLUMN = "_segment"

FIELD_TYPES = {name: "bigint" if name in INDEX_COLUMNS else "double" for name in FIELDS}

_FIELDS_DDL = ", ".join(
    f"{name} {data_type}" for name, data_type in FIELD_TYPES.items()
)

READINGS_SCHEMA = f"row_id bigint, dataset string, {_FIELDS_DDL}"
FEED_SCHEMA = (
    "message_id bigint, sent_at timestamp_ntz, received_at timestamp_ntz, "
    f"dataset string, {_FIELDS_DDL}"
)
LABELS_SCHEMA = "dataset string, unit_id bigint, rul bigint"
LINES_SCHEMA = "file_name string, line_no bigint, line string"


def as_readings(
    df: DataFrame,
    features: Sequence[str] = MEASUREMENTS,
    *,
    row_id: str = "row_id",
    dataset: str = "dataset",
    unit_id: str = "unit_id",
    cycle: str = "cycle",
) -> DataFrame:
    """Rename and cast panel data columns to the schema that the operators expect.

    The keyword arguments name the source column in ``df`` for each key column. ``row_id``
    must be unique within a dataset.
    """
    return df.select(
        col(row_id).cast("bigint").alias("row_id"),
        col(dataset).cast("string").alias("dataset"),
        col(unit_id).cast("bigint").alias("unit_id"),
        col(cycle).cast("bigint").alias("cycle"),
        *[expr(f"double({name}) AS {name}") for name in features],
    )
