"""Export stored fleets as positional text files and verify the output.

An export has ``train_<dataset>.txt``, ``test_<dataset>.txt`` and ``RUL_<dataset>.txt``. Since line
*n* of a label file belongs to test unit *n*, each file's units are renumbered from 1. Each file is
written in parallel as the part files ``files/file_name=<name>/part-<number>-*.txt``. Concatenating
them in part-number order gives the complete file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlife.functions.values import (
    HAS_UNIT_AND_CYCLE,
    finite,
    aliased_columns,
    double_array_expr,
)
from fleetlife.plans.checkpoints import materialize, checkpoint_to_parquet
from fleetlife.plans.chunks import split_groups
from fleetlife.plans.lookups import Lookup
from fleetlife.schema import FIELDS, HISTORY_ORDER, MEASUREMENTS, UNIT_KEY
from fleetlife.sources.commits import OutputFolder
from fleetlife.sources.telemetry import DEFAULT_FORMAT
from fleetlife.sources.text import number_lines

_FILE_UNIT = ["file_name", "unit_id"]
_SOURCE_UNIT = ["file_name", "source_unit_id"]


class ExportVerificationError(RuntimeError):
    """Raised when the exported files do not match the manifest."""


def export_fleet_files(
    train: DataFrame, test: DataFrame, labels: DataFrame, output_dir: str
) -> DataFrame:
    """Write an export, read it back, and return its lines with their ``source_unit_id``.

    The commit also contains the ``unit_numbers`` mapping, a ``manifest`` of line and unit counts
    per file, a ``quarantine`` of readings missing a unit or cycle, and a ``label_quarantine`` of
    labels without readings. Nothing is committed unless the files match the manifest.
    """
    spark = train.sparkSession
    readings = _with_file_name(train, "train").unionByName(
        _with_file_name(test, "test")
    )
    with OutputFolder(spark, output_dir).new_commit() as commit:
        units = commit.write(
            "unit_numbers", _renumber_units(readings.filter(HAS_UNIT_AND_CYCLE))
        )
        source_labels = labels.selectExpr(
            "*", "concat('RUL_', dataset, '.txt') AS file_name"
        )
        source_labels = source_labels.withColumnRenamed("unit_id", "source_unit_id")
        commit.write_all(
            manifest=_count_lines(units, "sum(n_lines)", "count(1)"),
            quarantine=readings.filter(f"NOT ({HAS_UNIT_AND_CYCLE})"),
            label_quarantine=source_labels.join(units, _SOURCE_UNIT, "left_anti"),
        )
        lines = _format_reading_lines(
            readings.filter(HAS_UNIT_AND_CYCLE), units
        ).unionByName(
            _format_label_lines(source_labels, units), allowMissingColumns=True
        )
        _write_pieces(checkpoint_to_parquet(lines, "delivery"), f"{commit.path}/files")

        exported_lines = read_export(spark, f"{commit.path}/files")
        _verify_against_manifest(exported_lines, commit.read("manifest"))
        unit_lookup = Lookup(units.drop("dataset"), _FILE_UNIT, matches="n_lines")
        with_source = unit_lookup.join(exported_lines, identity=["line_no"])
        return with_source.select(
            "file_name", "line_no", "source_unit_id", *FIELDS, "rul"
        )


def read_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read exported part files as numbered lines with their ``outcome``, fields and ``rul``."""
    raw_lines = spark.read.schema("value string, file_name string").text(
        folder, lineSep="\n"
    )
    part_number_expr = "int(split_part(_metadata.file_name, '-', 2)) AS piece"
    block_expr = f"struct({part_number_expr}, _metadata.file_block_start) AS block"
    parsed = DEFAULT_FORMAT.parse(
        raw_lines.selectExpr("file_name", block_expr, "value AS line")
    )
    # A label line parses as a telemetry line with only its first field set.
    is_label = "startswith(file_name, 'RUL_')"
    unit_and_rul = aliased_columns(
        unit_id=f"if({is_label}, line_no, unit_id)",
        rul=f"if({is_label}, unit_id, NULL)",
    )
    return number_lines(parsed).select(
        "file_name", "line_no", "outcome", *unit_and_rul, *FIELDS[1:]
    )


def _with_file_name(readings: DataFrame, split: str) -> DataFrame:
    return readings.selectExpr(f"concat('{split}_', dataset, '.txt') AS file_name", "*")


def _renumber_units(readings: DataFrame) -> DataFrame:
    """Return each unit's new ``unit_id`` and its ``n_lines`` for every file that contains it."""
    units = readings.groupBy("file_name", *UNIT_KEY).agg(
        *aliased_columns(n_lines="count(1)")
    )
    chunks = split_groups(materialize(units), ["file_name"], ["unit_id"])
    numbered = chunks.with_row_index().result()
    mapping_exprs = ["dataset", "unit_id AS source_unit_id", "row_index + 1 AS unit_id"]
    test_units = numbered.filter("startswith(file_name, 'test_')")
    return numbered.selectExpr("file_name", *mapping_exprs, "n_lines").union(
        test_units.selectExpr("concat('RUL_', dataset, '.txt')", *mapping_exprs, "1L")
    )


def _format_reading_lines(readings: DataFrame, units: DataFrame) -> DataFrame:
    unit_lookup = Lookup(units.drop("dataset"), _SOURCE_UNIT, matches="n_lines")
    renumbered = unit_lookup.join(
        readings.withColumnRenamed("unit_id", "source_unit_id")
    )
    # Casting a double to a string keeps just enough digits to round-trip exactly.
    values_expr = (
        f"CAST({double_array_expr(map(finite, MEASUREMENTS))} AS array<string>)"
    )
    line_expr = f"concat(unit_id, ' ', cycle, ' ', array_join({values_expr}, ' ', 'NA')) AS line"
    return renumbered.selectExpr(*_FILE_UNIT, *HISTORY_ORDER, line_expr)


def _format_label_lines(labels: DataFrame, units: DataFrame) -> DataFrame:
    unit_labels = units.filter("startswith(file_name, 'RUL_')").join(
        labels, _SOURCE_UNIT, "left"
    )
    return unit_labels.selectExpr(*_FILE_UNIT, "coalesce(string(rul), 'NA') AS line")


def _write_pieces(lines: DataFrame, folder: str) -> None:
    sorted_lines = lines.orderBy(*_FILE_UNIT, *HISTORY_ORDER)
    sorted_lines.select("file_name", "line").write.partitionBy("file_name").text(
        folder, lineSep="\n"
    )


def _count_lines(rows: DataFrame, n_lines: str, n_units: str) -> DataFrame:
    return rows.groupBy("file_name").agg(
        *aliased_columns(n_lines=n_lines, n_units=n_units)
    )


def _verify_against_manifest(lines: DataFrame, manifest: DataFrame) -> None:
    actual_counts = _count_lines(
        lines, "count_if(outcome = 'accepted')", "count(DISTINCT unit_id)"
    )
    mismatch = (
        actual_counts.union(manifest)
        .groupBy(*manifest.columns)
        .count()
        .filter("count = 1")
        .first()
    )
    if mismatch is not None:
        raise ExportVerificationError(
            f"{mismatch.file_name} does not read back as the manifest says"
        )
