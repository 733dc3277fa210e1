"""The label text format: line *n* of ``RUL_<dataset>.txt`` is the remaining life of test unit *n*.

Lines have no explicit key, so rejecting one must not renumber the lines after it. Files with other
names are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlife.functions.values import text
from fleetlife.sources.text import dataset_in_file_name, read_lines

FILE_PATTERN = "RUL_*.txt"

_LABEL_PATTERN = text(r"^\s*+([0-9]{1,18})\s*+\z")


def read_rul_labels(spark: SparkSession, path: str) -> DataFrame:
    """Read the valid labels from a label file, or from all label files in a folder."""
    return accepted_labels(read_lines(spark, path, FILE_PATTERN))


def accepted_labels(lines: DataFrame) -> DataFrame:
    """Return ``dataset``, ``unit_id`` and ``rul`` for each line that is a single unsigned integer."""
    valid_df = _parse_labels(lines).filter("rul IS NOT NULL")
    return valid_df.selectExpr("dataset", "line_no AS unit_id", "rul")


def rejected_labels(lines: DataFrame) -> DataFrame:
    """Return the invalid lines, with a ``reason`` of ``blank`` or ``bad_label``."""
    reason_expr = r"if(line RLIKE '\\S', 'bad_label', 'blank') AS reason"
    invalid_df = _parse_labels(lines).filter("rul IS NULL")
    return invalid_df.selectExpr("dataset", "file_name", "line_no", "line", reason_expr)


def datasets_with_label_files(files: DataFrame) -> DataFrame:
    """Return the distinct datasets that have a label file, based on ``file_name``."""
    return (
        files.selectExpr(f"{dataset_in_file_name('RUL')} AS dataset")
        .dropna()
        .distinct()
    )


def _parse_labels(lines: DataFrame) -> DataFrame:
    return lines.selectExpr(
        "*",
        f"{dataset_in_file_name('RUL')} AS dataset",
        f"bigint(nullif(regexp_extract(line, {_LABEL_PATTERN}, 1), '')) AS rul",
    ).filter("dataset IS NOT NULL")
