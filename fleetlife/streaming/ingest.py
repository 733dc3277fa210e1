"""Streaming ingestion of telemetry text and feed messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlife.functions.values import aliased_columns
from fleetlife.jobs.loading import (
    BLOCK_OFFSETS_TABLE,
    PARSED_LINES_TABLE,
    build_validation_tables,
)
from fleetlife.jobs.merging import CurrentReadings
from fleetlife.sources.keyed import APPEND_ONLY, KeyedTables
from fleetlife.sources.telemetry import DEFAULT_FORMAT, TelemetryFormat, accepted_lines
from fleetlife.sources.text import block_offsets, with_line_ids, with_line_numbers
from fleetlife.streaming.runner import StreamJob


class TelemetryIngest(StreamJob):
    """Appends incoming lines to ``readings`` or ``quarantine``.

    The source is a table of lines, or text files from :func:`fleetlife.sources.text.stream_text`.
    """

    def __init__(
        self, spark: SparkSession, path: str, layout: TelemetryFormat = DEFAULT_FORMAT
    ) -> None:
        table_names = (
            PARSED_LINES_TABLE,
            BLOCK_OFFSETS_TABLE,
            "quarantine",
            "line_counts",
        )
        self.tables = KeyedTables(
            spark, path, **dict.fromkeys(table_names, APPEND_ONLY)
        )
        super().__init__(self.tables.folder)
        self.layout = layout

    def commit_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with self.tables.new_commit(batch_id) as commit:
            lines_with_ids = commit.write(
                PARSED_LINES_TABLE, with_line_ids(self.layout.parse(batch_df))
            )
            parsed_df = with_line_numbers(
                lines_with_ids,
                commit.write(BLOCK_OFFSETS_TABLE, block_offsets(lines_with_ids)),
            )
            commit.write_all(**build_validation_tables(parsed_df, self.layout))

    def read_table(self, table: str) -> DataFrame:
        """Return all committed rows of ``readings``, ``quarantine`` or ``line_counts``."""
        if table != "readings":
            return self.tables.read(table)
        return accepted_lines(
            with_line_numbers(
                self.tables.read(PARSED_LINES_TABLE),
                self.tables.read(BLOCK_OFFSETS_TABLE),
            )
        )

    def read(self) -> DataFrame:
        """Summarize each file: line counts by outcome, null and unit counts, and the maximum cycle."""
        null_count_expr = " + ".join(
            f"int({field} IS NULL)" for field in self.layout.fields
        )
        unit_stats = (
            accepted_lines(self.tables.read(PARSED_LINES_TABLE))
            .groupBy("file_name", "unit_id")
            .agg(
                *aliased_columns(
                    n_rows="count(1)",
                    n_null=f"sum({null_count_expr})",
                    max_cycle="max(cycle)",
                )
            )
        )
        summary_exprs = aliased_columns(
            n_accepted="coalesce(sum(n_rows), 0)",
            n_rejected="sum(if(outcome NOT IN ('accepted', 'blank'), n_lines, 0))",
            n_blank="sum(if(outcome = 'blank', n_lines, 0))",
            n_null="coalesce(sum(n_null), 0)",
            n_units="count(unit_id)",
            max_cycle="max(max_cycle)",
        )
        combined_df = unit_stats.unionByName(
            self.read_table("line_counts"), allowMissingColumns=True
        )
        return combined_df.groupBy("file_name").agg(*summary_exprs)


class ReadingUpsert(StreamJob):
    """Maintains the latest version of every reading. See :mod:`fleetlife.jobs.merging`."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.readings = CurrentReadings(spark, path)
        super().__init__(self.readings.tables.folder)

    def commit_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.readings.merge(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self.readings.read()
