"""Readers for the Parquet tables in a fleet data folder, each at ``<folder>/<name>.parquet``.

The output folder of :func:`fleetlife.jobs.bucketing.bucket_fleet` is also a valid data folder.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from fleetlife import schema
from fleetlife.sources.commits import Commit, OutputFolder

SCHEMAS = {
    "train_readings": schema.READINGS_SCHEMA,
    "test_readings": schema.READINGS_SCHEMA,
    "rul_labels": schema.LABELS_SCHEMA,
    "reading_feed": schema.FEED_SCHEMA,
    "telemetry_lines": schema.LINES_SCHEMA,
    "label_lines": schema.LINES_SCHEMA,
}

# A backlog is processed in micro-batches of about this size.
MAX_BYTES_PER_BATCH = 64 * 1024**3


class Part(NamedTuple):
    """An increment of ``n_rows`` bucketed readings, after the previous part up to ``last_row_id``."""

    commit: str
    last_row_id: int
    n_rows: int


def list_parts(folder: OutputFolder, table: str) -> list[Part]:
    """List the parts of a table in a bucketed folder, oldest first."""
    parts_by_table = folder.latest().manifest.get("parts", {}) if folder.commits else {}
    return [Part(*part) for part in parts_by_table.get(table, [])]


def read_parts(folder: OutputFolder, table: str, parts: Sequence[Part]) -> DataFrame:
    """Read ``parts`` as one table. They share a bucket layout, so Spark uses a bucketed scan."""
    *earlier_commits, last_commit = (
        Commit(folder.spark, f"{folder.path}/{part.commit}") for part in parts
    )
    return last_commit.read_with(table, earlier_commits)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from the data folder with its declared schema."""
    return read_stored_table(spark, data_dir, table).drop(schema.SEGMENT_COLUMN)


def read_stored_table(
    spark: SparkSession, data_dir: str, table: str = "train_readings"
) -> DataFrame:
    """Like :func:`read_table`, but bucketed readings keep their segment column to avoid shuffles."""
    folder = OutputFolder(spark, data_dir)
    if parts := list_parts(folder, table):
        return read_parts(folder, table, parts)
    if folder.commits and folder.latest().has(table):
        return folder.read(table)
    return spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")


def stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from the data folder as a stream that also picks up files added later."""
    reader = spark.readStream.schema(SCHEMAS[table])
    # The file source rejects a path to a single file, but accepts a glob that matches it.
    path_glob = f"{data_dir}/{{{table}.parquet}}"
    return reader.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH).parquet(path_glob)


def train_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the run-to-failure histories of the training units."""
    return read_table(spark, data_dir, "train_readings")


def test_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the histories of the held-out test units, truncated some time before failure."""
    return read_table(spark, data_dir, "test_readings")


def rul_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each test unit's remaining useful life (RUL), in cycles after its last reading."""
    return read_table(spark, data_dir, "rul_labels")


def read_combined_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the train and test readings, tagged with a ``split`` column."""
    train_df = train_readings(spark, data_dir).selectExpr("'train' AS split", "*")
    return train_df.unionByName(
        test_readings(spark, data_dir).selectExpr("'test' AS split", "*")
    )
