"""Maintain the current version of every reading by upserting feed messages.

The latest version of a unit's cycle is the message with the latest ``sent_at`` (null counts as
earliest), with ties broken by the highest ``message_id``. Any message supersedes a loaded reading,
and a newer version replaces the entire row, including with nulls. Each row stores its version, so
merging is idempotent and independent of message order and batching.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fleetlife.functions.values import HAS_UNIT_AND_CYCLE, apply_missing_value_rule
from fleetlife.schema import MEASUREMENTS, UNIT_CYCLE_KEY
from fleetlife.sources.keyed import (
    BY_CYCLE,
    KeyedTables,
    latest_per_key,
    drop_superseded,
)

VERSION_COLUMNS = ("sent_at", "message_id")
QUARANTINE_KEY = ("source", "dataset", "source_id")

_MERGE_OUTCOME_SQL = """
    CASE
        WHEN message_id IS NULL THEN 'kept'
        WHEN was_loaded THEN 'updated'
        ELSE 'inserted'
    END"""


def get_newer_versions(
    messages: DataFrame, tables: KeyedTables, table: str
) -> DataFrame:
    """Return each cycle's latest message if newer than the stored row, attached as ``stored``."""
    incoming = latest_per_key(messages, UNIT_CYCLE_KEY, VERSION_COLUMNS)
    affected_rows = tables.fetch(table, messages.select(*UNIT_CYCLE_KEY))
    stored = affected_rows.selectExpr(*UNIT_CYCLE_KEY, "struct(*) AS stored")
    is_newer = "(sent_at, message_id) > (stored.sent_at, stored.message_id)"
    return incoming.join(stored, list(UNIT_CYCLE_KEY), "left").filter(is_newer)


def get_missing_key_rows(
    df: DataFrame, source: str, source_id_column: str, measurements: Sequence[str]
) -> DataFrame:
    """Return the rows missing a unit or cycle, in the quarantine schema."""
    return df.filter(f"NOT ({HAS_UNIT_AND_CYCLE})").selectExpr(
        f"'{source}' AS source",
        f"{source_id_column} AS source_id",
        *UNIT_CYCLE_KEY,
        *measurements,
    )


class CurrentReadings:
    """A table keyed by dataset, unit and cycle, with a quarantine for rows with incomplete keys."""

    def __init__(
        self, spark: SparkSession, path: str, measurements: Sequence[str] = MEASUREMENTS
    ) -> None:
        self.tables = KeyedTables(
            spark, path, readings=BY_CYCLE, quarantine=QUARANTINE_KEY
        )
        self.measurements = list(measurements)

    def initialize(self, readings: DataFrame) -> None:
        """Store the latest loaded reading for each cycle, unless the tables already exist."""
        if self.tables.exists:
            return
        latest = drop_superseded(
            readings.filter(HAS_UNIT_AND_CYCLE), UNIT_CYCLE_KEY, ["row_id"]
        ).selectExpr(
            "*", "bigint(NULL) AS message_id", "CAST(NULL AS timestamp_ntz) AS sent_at"
        )
        self.tables.upsert(
            readings=self._as_stored(latest, "true"),
            quarantine=get_missing_key_rows(
                readings, "loaded", "row_id", self.measurements
            ),
        )

    def merge(self, messages: DataFrame, batch_id: int | None = None) -> None:
        """Upsert feed messages. Only rows that change are written."""
        valid_messages = messages.filter(HAS_UNIT_AND_CYCLE).select(
            *UNIT_CYCLE_KEY, *VERSION_COLUMNS, *self.measurements
        )
        if self.tables.exists:
            newer_versions = get_newer_versions(valid_messages, self.tables, "readings")
            changes = self._as_stored(
                newer_versions, "coalesce(stored.was_loaded, false)"
            )
        else:
            changes = self._as_stored(
                latest_per_key(valid_messages, UNIT_CYCLE_KEY, VERSION_COLUMNS), "false"
            )
        rejected = get_missing_key_rows(
            messages, "feed", "message_id", self.measurements
        ).distinct()
        self.tables.upsert(batch_id, readings=changes, quarantine=rejected)

    def read(self) -> DataFrame:
        """Return the current readings with the ``message_id`` and ``sent_at`` of their version."""
        return self.tables.read("readings").drop("was_loaded")

    def read_outcomes(self) -> DataFrame:
        """Return the current readings and their ``outcome``: kept as loaded, updated or inserted."""
        return self.tables.read("readings").selectExpr(
            *UNIT_CYCLE_KEY,
            *self.measurements,
            "message_id",
            f"{_MERGE_OUTCOME_SQL} AS outcome",
        )

    def read_quarantine(self) -> DataFrame:
        """Return distinct rows missing a unit or cycle, with their ``source`` and ``source_id``."""
        return self.tables.read("quarantine")

    def _as_stored(self, df: DataFrame, was_loaded_expr: str) -> DataFrame:
        columns = [*UNIT_CYCLE_KEY, "message_id", "sent_at", *self.measurements]
        return apply_missing_value_rule(
            df.selectExpr(*columns, f"{was_loaded_expr} AS was_loaded"),
            self.measurements,
        )
