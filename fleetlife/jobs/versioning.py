"""Track the version history of every reading so that past analyses can be reproduced.

A reading's version at a point in time is the latest message received by then, ordered as in
:mod:`.merging`, falling back to its last loaded row. A message already superseded on arrival never
becomes valid, regardless of further messages. The stored versions are therefore the only state
needed, and adding messages is idempotent and independent of their order and batching.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetlife.functions.values import (
    HAS_UNIT_AND_CYCLE,
    apply_missing_value_rule,
    aliased_columns,
)
from fleetlife.jobs.merging import QUARANTINE_KEY, VERSION_COLUMNS, get_missing_key_rows
from fleetlife.plans.checkpoints import checkpoint_to_parquet
from fleetlife.plans.chunks import split_groups, groups_as_chunks
from fleetlife.schema import MEASUREMENTS, UNIT_CYCLE_KEY
from fleetlife.sources.keyed import (
    BY_CYCLE,
    KeySpec,
    KeyedTables,
    latest_per_key,
    drop_superseded,
)

_VERSION_KEY = [*UNIT_CYCLE_KEY, "version"]
_HAS_SOURCE = "row_id IS NOT NULL OR message_id IS NOT NULL"


class ReadingHistory:
    """Version history per dataset, unit and cycle, with a quarantine for incomplete keys."""

    def __init__(
        self, spark: SparkSession, path: str, measurements: Sequence[str] = MEASUREMENTS
    ) -> None:
        key_spec = KeySpec(_VERSION_KEY, BY_CYCLE.together)
        self.tables = KeyedTables(
            spark, path, versions=key_spec, quarantine=QUARANTINE_KEY
        )
        self.measurements = list(measurements)

    def initialize(self, readings: DataFrame) -> None:
        """Store each cycle's latest loaded row as version 1, unless the tables already exist."""
        if self.tables.exists:
            return
        latest = drop_superseded(
            readings.filter(HAS_UNIT_AND_CYCLE), UNIT_CYCLE_KEY, ["row_id"]
        )
        null_timestamps = dict.fromkeys(
            ["sent_at", "valid_from", "valid_to"], "CAST(NULL AS timestamp_ntz)"
        )
        initial_versions = latest.select(
            "*",
            *aliased_columns(version="1", message_id="bigint(NULL)", **null_timestamps),
        )
        self.tables.upsert(
            versions=self._as_stored(initial_versions),
            quarantine=get_missing_key_rows(
                readings, "loaded", "row_id", self.measurements
            ),
        )

    def add(self, messages: DataFrame, batch_id: int | None = None) -> None:
        """Add feed messages to the initialized history. Only versions that change are written.

        A message with an earlier ``received_at`` can supersede stored ones, leaving a reading with
        fewer versions. Unused version numbers are overwritten with tombstones: rows with neither
        a ``row_id`` nor a ``message_id``.
        """
        valid_messages = messages.filter(HAS_UNIT_AND_CYCLE).withColumnRenamed(
            "received_at", "valid_from"
        )
        affected_rows = self.tables.fetch(
            "versions", valid_messages.select(*UNIT_CYCLE_KEY)
        )
        stored = checkpoint_to_parquet(affected_rows.filter(_HAS_SOURCE), "touched")
        incoming = valid_messages.select(
            *UNIT_CYCLE_KEY, "valid_from", *VERSION_COLUMNS, *self.measurements
        )
        existing = stored.drop("version", "valid_to")
        new_history = _build_version_history(
            existing.unionByName(incoming, allowMissingColumns=True)
        )

        state_expr = "struct(row_id, message_id, valid_to)"
        old_history = stored.selectExpr(*_VERSION_KEY, f"{state_expr} AS before")
        changes = new_history.join(old_history, _VERSION_KEY, "full").filter(
            f"NOT before <=> {state_expr}"
        )
        rejected = get_missing_key_rows(
            messages, "feed", "message_id", self.measurements
        ).distinct()
        self.tables.upsert(
            batch_id, versions=self._as_stored(changes), quarantine=rejected
        )

    def read(self) -> DataFrame:
        """Return each 1-based ``version`` with its ``row_id`` or ``message_id`` and measurements.

        A version is valid over ``[valid_from, valid_to)``. A null bound means unbounded.
        """
        return self.tables.read("versions").filter(_HAS_SOURCE).drop("sent_at")

    def as_known_at(self, timestamp: datetime) -> DataFrame:
        """Return each reading's version as of ``timestamp``. Naive datetimes are treated as UTC."""
        utc_timestamp = (
            timestamp - timestamp.utcoffset() if timestamp.tzinfo else timestamp
        )
        as_of_expr = f"TIMESTAMP_NTZ '{utc_timestamp.replace(tzinfo=None).isoformat()}'"
        return self.read().filter(
            f"(valid_from > {as_of_expr} OR valid_to <= {as_of_expr}) IS NOT TRUE"
        )

    def read_quarantine(self) -> DataFrame:
        """Return distinct rows missing a unit or cycle, with their ``source`` and ``source_id``."""
        return self.tables.read("quarantine")

    def _as_stored(self, df: DataFrame) -> DataFrame:
        metadata_columns = ["row_id", "message_id", "sent_at", "valid_from", "valid_to"]
        return apply_missing_value_rule(
            df.select(*_VERSION_KEY, *metadata_columns, *self.measurements),
            self.measurements,
        )


def _build_version_history(candidates: DataFrame) -> DataFrame:
    """Drop candidates already superseded on arrival, then assign ``version`` and ``valid_to``."""
    arrivals = latest_per_key(
        candidates, [*UNIT_CYCLE_KEY, "valid_from"], VERSION_COLUMNS
    )
    arrival_chunks = split_groups(
        checkpoint_to_parquet(arrivals, "arrivals"), UNIT_CYCLE_KEY, ["valid_from"]
    )
    valid_versions = (
        arrival_chunks.with_columns(newness=f"struct({', '.join(VERSION_COLUMNS)})")
        .with_running_max("newness")
        .result()
        .filter("(newness > newness_before) IS NOT FALSE")
        .select(*candidates.columns)
    )
    if arrival_chunks.is_split:
        version_chunks = split_groups(
            checkpoint_to_parquet(valid_versions, "holding"),
            UNIT_CYCLE_KEY,
            ["valid_from"],
            after=1,
        )
    else:
        version_chunks = groups_as_chunks(
            valid_versions, UNIT_CYCLE_KEY, ["valid_from"]
        )
    with_valid_to = version_chunks.with_columns(
        valid_to=f"lead(valid_from) {version_chunks.over()}"
    )
    return (
        with_valid_to.with_row_index()
        .with_columns(version="int(row_index + 1)")
        .result()
    )
