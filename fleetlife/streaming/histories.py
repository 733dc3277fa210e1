"""Per-unit tables that late-arriving and corrected cycles can update retroactively.

A unit's history is unbounded, so it is stored in a table with one row per cycle rather than as a
single state store value. A micro-batch reads only the pages around the rows that it affects, and
rewrites only those rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlife.functions.values import HAS_UNIT_AND_CYCLE, finite, aliased_columns
from fleetlife.jobs.merging import VERSION_COLUMNS, get_newer_versions
from fleetlife.operators import signals
from fleetlife.plans.checkpoints import materialize
from fleetlife.plans.chunks import split_groups
from fleetlife.schema import UNIT_KEY, UNIT_CYCLE_KEY
from fleetlife.sources.keyed import (
    BY_CYCLE,
    BY_UNIT,
    KeySpec,
    KeyedTables,
    latest_per_key,
)
from fleetlife.streaming.runner import StreamJob

# Neighbouring rows are fetched from storage in ranges of this many cycle numbers.
_CYCLES_PER_RANGE = 64
_CYCLE_RANGE_SQL = f"cycle - pmod(cycle, {_CYCLES_PER_RANGE}) AS stretch"


class UnitStatus(StreamJob):
    """Maintains each unit's first and last cycle, missing and revised counts, and last receipt time."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.tables = KeyedTables(spark, path, status=BY_UNIT, cycles=BY_CYCLE)
        super().__init__(self.tables.folder)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(HAS_UNIT_AND_CYCLE).select(
            *UNIT_CYCLE_KEY, "message_id", "received_at"
        )

    def commit_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        cycles_df = materialize(self._touched_cycles(batch_df)).rows
        changes_df = cycles_df.selectExpr(
            *UNIT_KEY,
            "bigint(was_revised IS NULL) AS n_cycles",
            "cycle AS first_cycle",
            "cycle AS last_cycle",
            "bigint(first_id < last_id AND was_revised IS NOT TRUE) AS n_revised",
            "last_received_at",
        )
        if self.tables.exists:
            existing_df = self.tables.fetch("status", cycles_df.select(*UNIT_KEY))
            changes_df = changes_df.unionByName(existing_df.drop("n_missing"))
        status_df = changes_df.groupBy(*UNIT_KEY).agg(
            *aliased_columns(
                n_cycles="sum(n_cycles)",
                first_cycle="min(first_cycle)",
                last_cycle="max(last_cycle)",
                n_missing="try_subtract(max(last_cycle) - (sum(n_cycles) - 1), min(first_cycle))",
                n_revised="sum(n_revised)",
                last_received_at="max(last_received_at)",
            )
        )
        self.tables.upsert(
            batch_id,
            status=status_df,
            cycles=cycles_df.select(*UNIT_CYCLE_KEY, "first_id", "last_id"),
        )

    def read(self) -> DataFrame:
        return self.tables.read("status")

    def _touched_cycles(self, batch_df: DataFrame) -> DataFrame:
        """Return each incoming cycle's cumulative message id range; ``was_revised`` is null if new."""
        incoming_df = batch_df.groupBy(*UNIT_CYCLE_KEY).agg(
            *aliased_columns(
                first_id="min(message_id)",
                last_id="max(message_id)",
                last_received_at="max(received_at)",
            )
        )
        if not self.tables.exists:
            return incoming_df.selectExpr("*", "boolean(NULL) AS was_revised")
        matched_df = self.tables.fetch("cycles", batch_df.select(*UNIT_CYCLE_KEY))
        existing_df = matched_df.selectExpr(*UNIT_CYCLE_KEY, "struct(*) AS stored")
        return incoming_df.join(existing_df, list(UNIT_CYCLE_KEY), "left").selectExpr(
            *UNIT_CYCLE_KEY,
            "least(first_id, stored.first_id) AS first_id",
            "greatest(last_id, stored.last_id) AS last_id",
            "last_received_at",
            "stored.first_id < stored.last_id AS was_revised",
        )


class RollingTrace(StreamJob):
    """Maintains a sensor's current ``value``, ``diff`` and centred ``rolling_mean`` per cycle.

    A small index table, ``stretches``, lists the cycle ranges in which each unit has rows. It is
    used to locate a row's neighbours, however wide the gaps between them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        sensor: str = signals.SMOOTHED_SENSOR,
        window: int = signals.SMOOTHING_WINDOW,
    ) -> None:
        range_key = KeySpec((*UNIT_KEY, "stretch"), BY_UNIT.together)
        self.tables = KeyedTables(spark, path, trace=BY_CYCLE, stretches=range_key)
        super().__init__(self.tables.folder)
        self.sensor = sensor
        self.frame = signals.window_bounds(window)
        self.before, self.after = max(self.frame[0], 1), self.frame[1]

    def transform(self, stream_df: DataFrame) -> DataFrame:
        value_expr = f"{finite(self.sensor)} AS value"
        return stream_df.filter(HAS_UNIT_AND_CYCLE).selectExpr(
            *UNIT_CYCLE_KEY, *VERSION_COLUMNS, value_expr
        )

    def commit_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.tables.exists:
            updates_df = get_newer_versions(batch_df, self.tables, "trace").select(
                *batch_df.columns
            )
            input_df = self._with_neighbours(materialize(updates_df).rows)
        else:
            input_df = latest_per_key(
                batch_df, UNIT_CYCLE_KEY, VERSION_COLUMNS
            ).selectExpr("*", "true AS changed")

        chunks = split_groups(
            materialize(input_df),
            UNIT_KEY,
            ["cycle"],
            before=self.before,
            after=self.after,
        )
        window_sql = chunks.over(
            f"ROWS BETWEEN {self.before} PRECEDING AND {self.after} FOLLOWING"
        )
        recomputed = chunks.with_columns(
            diff=signals.lag_diff_expr(chunks, "value"),
            rolling_mean=signals.full_window_mean_expr(chunks, "value", *self.frame),
            affected=f"max(changed) {window_sql}",
        )
        changes_df = recomputed.result().filter("affected").drop("changed", "affected")
        cycle_ranges = batch_df.selectExpr(*UNIT_KEY, _CYCLE_RANGE_SQL).distinct()
        self.tables.upsert(batch_id, trace=changes_df, stretches=cycle_ranges)

    def read(self) -> DataFrame:
        return self.tables.read("trace").drop(*VERSION_COLUMNS)

    def _with_neighbours(self, updates_df: DataFrame) -> DataFrame:
        """Return the updated rows with enough stored neighbours to recompute every affected row.

        An update needs ``before + after`` rows on each side: the rows whose window includes it,
        plus the rest of their windows. That many non-empty cycle ranges contain at least as
        many rows, however wide the gaps between them.
        """
        existing_ranges = self.tables.fetch("stretches", updates_df.select(*UNIT_KEY))
        cycle_ranges = (
            updates_df.selectExpr(*UNIT_KEY, _CYCLE_RANGE_SQL, "true AS changed")
            .unionByName(existing_ranges.selectExpr("*", "false AS changed"))
            .groupBy(*UNIT_KEY, "stretch")
            .agg(*aliased_columns(changed="max(changed)"))
        )
        radius = self.before + self.after
        chunks = split_groups(
            materialize(cycle_ranges),
            UNIT_KEY,
            ["stretch"],
            before=radius,
            after=radius,
        )
        window_sql = chunks.over(
            f"ROWS BETWEEN {radius} PRECEDING AND {radius} FOLLOWING"
        )
        nearby_ranges = (
            chunks.with_columns(is_near=f"max(changed) {window_sql}")
            .result()
            .filter("is_near")
        )
        cycles_expr = (
            f"explode(sequence(stretch, stretch + {_CYCLES_PER_RANGE - 1})) AS cycle"
        )
        neighbours_df = self.tables.fetch(
            "trace", nearby_ranges.selectExpr(*UNIT_KEY, cycles_expr)
        )
        combined_df = neighbours_df.selectExpr(
            *updates_df.columns, "false AS changed"
        ).unionByName(updates_df.selectExpr("*", "true AS changed"))
        return latest_per_key(combined_df, UNIT_CYCLE_KEY, VERSION_COLUMNS)
