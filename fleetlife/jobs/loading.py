"""Load raw text into typed tables and quarantine invalid lines.

Each load commits only its input files and a list of their names. Reads use the latest load of
each file, so reloading a file replaces its rows, including rejected lines, and loading an empty
version of it clears them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlife.functions.values import aliased_columns
from fleetlife.plans.checkpoints import checkpoint_to_parquet
from fleetlife.plans.lookups import join_lookup
from fleetlife.sources import labels, telemetry
from fleetlife.sources.commits import Commit, OutputFolder
from fleetlife.sources.telemetry import DEFAULT_FORMAT, TelemetryFormat
from fleetlife.sources.text import (
    block_offsets,
    list_files,
    with_line_ids,
    number_lines,
    scan_text,
    with_line_numbers,
)

# Every input line with its parse outcome and typed fields. The accepted lines are the readings.
PARSED_LINES_TABLE = "parsed_lines"

# The starting offset of each text file block. Not needed if the input already has line numbers.
BLOCK_OFFSETS_TABLE = "block_offsets"

# Operators treat each file as a dataset and each line number as a row ID.
_FILE_TO_READING_COLUMNS = {"file_name": "dataset", "line_no": "row_id"}
_READING_TO_FILE_COLUMNS = {
    "dataset": "file_name",
    "row_id": "line_no",
    "first_row_id": "first_line_no",
}


def read_source_lines(
    spark: SparkSession, source: DataFrame | str, pattern: str = "*.txt"
) -> DataFrame:
    """Return a DataFrame of lines unchanged, or scan the matching text files in a folder."""
    return (
        source
        if isinstance(source, DataFrame)
        else scan_text(spark, str(source), pattern)
    )


def telemetry_lines(spark: SparkSession, source: DataFrame | str) -> DataFrame:
    """Read the lines of ``source``, excluding label files if it is a folder."""
    if isinstance(source, DataFrame):
        return source
    return scan_text(spark, str(source)).filter("NOT startswith(file_name, 'RUL_')")


def label_lines(spark: SparkSession, source: DataFrame | str) -> DataFrame:
    """Read the label files in ``source`` as numbered lines."""
    return number_lines(read_source_lines(spark, source, labels.FILE_PATTERN))


def write_parsed(
    commit: Commit, lines: DataFrame, layout: TelemetryFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Parse and store the lines in one pass over the text, and return them with line numbers."""
    parsed = commit.write(PARSED_LINES_TABLE, with_line_ids(layout.parse(lines)))
    if "line_no" not in lines.columns:
        commit.write(BLOCK_OFFSETS_TABLE, block_offsets(parsed))
    return read_parsed(commit)


def read_parsed(commit: Commit) -> DataFrame:
    """Read the lines that :func:`write_parsed` stored in a commit, with line numbers."""
    offsets = (
        commit.read(BLOCK_OFFSETS_TABLE) if commit.has(BLOCK_OFFSETS_TABLE) else None
    )
    return with_line_numbers(commit.read(PARSED_LINES_TABLE), offsets)


def build_validation_tables(
    parsed: DataFrame, layout: TelemetryFormat = DEFAULT_FORMAT
) -> dict[str, DataFrame]:
    """Build the ``quarantine`` and ``line_counts`` tables from parsed lines."""
    return {
        "quarantine": layout.rejected(parsed),
        "line_counts": telemetry.line_counts(parsed),
    }


def validate_telemetry(
    spark: SparkSession,
    source: DataFrame | str,
    output_dir: str,
    layout: TelemetryFormat = DEFAULT_FORMAT,
) -> DataFrame:
    """Write ``quarantine`` and ``line_counts`` without loading anything; return the quarantine."""
    outcomes = layout.parse(telemetry_lines(spark, source)).drop(*layout.fields)
    is_numbered = "line_no" in outcomes.columns
    tables = build_validation_tables(
        (
            checkpoint_to_parquet(outcomes, "outcomes")
            if is_numbered
            else number_lines(outcomes)
        ),
        layout,
    )
    return OutputFolder(spark, output_dir).save(**tables).read("quarantine")


def to_reading_columns(df: DataFrame) -> DataFrame:
    """Rename ``file_name`` and ``line_no`` to the column names that operators expect."""
    return df.withColumnsRenamed(_FILE_TO_READING_COLUMNS)


def to_file_columns(df: DataFrame) -> DataFrame:
    """Undo :func:`to_reading_columns` on an operator's result."""
    return df.withColumnsRenamed(_READING_TO_FILE_COLUMNS)


class TelemetryTables:
    """The ``readings``, ``quarantine`` and ``line_counts`` tables for all loaded files."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.folder = OutputFolder(spark, path)

    def load(
        self,
        source: DataFrame | str,
        *,
        strict: bool = False,
        layout: TelemetryFormat = DEFAULT_FORMAT,
    ) -> DataFrame:
        """Load a DataFrame of lines or a folder of text files, and return all stored readings.

        With ``strict``, an invalid line raises ``BadLineError`` and nothing is committed.
        """
        spark = self.folder.spark
        with self.folder.new_commit() as commit:
            tables = build_validation_tables(
                write_parsed(commit, telemetry_lines(spark, source), layout), layout
            )
            if strict:
                telemetry.raise_if_rejected(tables["quarantine"])
            commit.write_all(**tables, files=_list_source_files(spark, source))
        return self.read("readings")

    def read(self, table: str) -> DataFrame:
        """Return the current rows of ``readings``, ``quarantine`` or ``line_counts``."""
        if table != "readings":
            return self._current(table)
        has_offsets = any(
            commit.has(BLOCK_OFFSETS_TABLE) for commit in self.folder.commits
        )
        offsets = self._current(BLOCK_OFFSETS_TABLE) if has_offsets else None
        return telemetry.accepted_lines(
            with_line_numbers(self._current(PARSED_LINES_TABLE), offsets)
        )

    def _current(self, table: str) -> DataFrame:
        return _read_latest_loads(self.folder, table, "files", "file_name")


class LabelTables:
    """The ``labels`` and ``quarantine`` tables for all loaded label files."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.folder = OutputFolder(spark, path)

    def load(self, source: DataFrame | str) -> DataFrame:
        """Load a DataFrame of lines or a folder of text files, and return all stored labels."""
        lines = label_lines(self.folder.spark, source)
        self.folder.save(
            labels=labels.accepted_labels(lines),
            quarantine=labels.rejected_labels(lines),
            datasets=labels.datasets_with_label_files(
                _list_source_files(self.folder.spark, source)
            ),
        )
        return self.read("labels")

    def read(self, table: str) -> DataFrame:
        """Return the current rows of ``labels`` or ``quarantine``."""
        return _read_latest_loads(self.folder, table, "datasets", "dataset")


def _list_source_files(spark: SparkSession, source: DataFrame | str) -> DataFrame:
    if isinstance(source, DataFrame):
        return source.select("file_name").distinct()
    return list_files(spark, str(source))


def _read_latest_loads(
    folder: OutputFolder, table: str, manifest_table: str, key: str
) -> DataFrame:
    """Read ``table`` from the latest commit that lists each ``key`` in ``manifest_table``."""
    if len(folder.commits) <= 1:
        return folder.read(table)
    latest_commits = (
        folder.read_all(manifest_table)
        .groupBy(key)
        .agg(*aliased_columns(commit="max(commit)"))
    )
    return join_lookup(
        folder.read_all(table), latest_commits, [key, "commit"], "left_semi"
    ).drop("commit")
