"""Read text files as DataFrames with one row per line.

A scan returns ``file_name``, ``line`` and the ``block`` (file split) that a task read. Parse the
lines first, and number them afterwards.

Tasks read the blocks of a large file in parallel, without knowing how many lines precede their
block. Each task therefore only assigns consecutive ids, which are persisted with the lines. Block
offsets are then computed from the persisted line counts and added to the ids on read. The lines are
written only once, and their numbers stay correct even if an executor is lost between the steps.
"""

from __future__ import annotations

from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from fleetlife.functions.values import aliased_columns, text
from fleetlife.plans.checkpoints import checkpoint_to_parquet
from fleetlife.plans.lookups import Lookup
from fleetlife.sources.tables import MAX_BYTES_PER_BATCH

_BLOCK_KEY = ("file_name", "block")


def scan_text(spark: SparkSession, folder: str, pattern: str = "*.txt") -> DataFrame:
    """Read the lines of the matching files in ``folder``, without line numbers."""
    return _scan(spark.read, folder, pattern)


def stream_text(spark: SparkSession, folder: str, pattern: str = "*.txt") -> DataFrame:
    """Like :func:`scan_text`, but stream the files as they arrive."""
    reader = spark.readStream.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)
    return _scan(reader, folder, pattern)


def read_lines(spark: SparkSession, folder: str, pattern: str = "*.txt") -> DataFrame:
    """Read numbered lines from the matching files. This checkpoints them, so it suits short lines."""
    return number_lines(scan_text(spark, folder, pattern))


def list_files(spark: SparkSession, folder: str, pattern: str = "*.txt") -> DataFrame:
    """Return the ``file_name`` of every file that a scan would read, including empty files."""
    paths = scan_text(spark, folder, pattern).inputFiles()
    file_names = pa.array(
        [unquote(path.rpartition("/")[2]) for path in paths], pa.string()
    )
    return spark.createDataFrame(pa.table({"file_name": file_names}))


def number_lines(df: DataFrame) -> DataFrame:
    """Add a 1-based ``line_no`` within each file, unless ``df`` already has that column.

    This writes a checkpoint. A job that already persists the lines should call
    :func:`with_line_ids`, :func:`block_offsets` and :func:`with_line_numbers` directly.
    """
    if "line_no" in df.columns:
        return df
    lines_with_ids = checkpoint_to_parquet(with_line_ids(df), "lines")
    return with_line_numbers(lines_with_ids, block_offsets(lines_with_ids))


def with_line_ids(df: DataFrame) -> DataFrame:
    """Prepare lines for storage, identified by ``line_no`` if present, else ``block`` and ``line_id``.

    ``df`` must have one row per line and be derived from the scan without a shuffle.
    """
    other_columns = df.drop(*_BLOCK_KEY, "line_no").columns
    if "line_no" in df.columns:
        position_exprs = ["line_no", "bigint(NULL) AS block", "bigint(NULL) AS line_id"]
    else:
        position_exprs = [
            "bigint(NULL) AS line_no",
            "block",
            "monotonically_increasing_id() AS line_id",
        ]
    return df.selectExpr("file_name", *position_exprs, *other_columns)


def block_offsets(lines_with_ids: DataFrame) -> DataFrame:
    """Compute ``n_lines`` and the ``offset`` from line id to line number for each persisted block."""
    preceding_lines_expr = (
        "sum(n_lines) OVER (PARTITION BY file_name ORDER BY block) - n_lines"
    )
    return (
        lines_with_ids.filter("line_id IS NOT NULL")
        .groupBy(*_BLOCK_KEY)
        .agg(*aliased_columns(n_lines="count(1)", first_id="min(line_id)"))
        .selectExpr(
            *_BLOCK_KEY, "n_lines", f"{preceding_lines_expr} - first_id + 1 AS offset"
        )
    )


def with_line_numbers(
    lines_with_ids: DataFrame, offsets: DataFrame | None
) -> DataFrame:
    """Populate ``line_no`` for persisted lines. Lines that already have one need no ``offsets``."""
    other_columns = lines_with_ids.drop(*_BLOCK_KEY, "line_no", "line_id").columns
    if offsets is None:
        return lines_with_ids.select("file_name", "line_no", *other_columns)
    joined_df = Lookup(offsets, _BLOCK_KEY, "n_lines").join(
        lines_with_ids, identity=["line_no", "line_id"]
    )
    return joined_df.selectExpr(
        "file_name", "coalesce(line_no, line_id + offset) AS line_no", *other_columns
    )


def dataset_in_file_name(prefix: str) -> str:
    """Build SQL to extract the dataset from a ``file_name`` like ``<prefix>_<dataset>.txt``, else null."""
    pattern = text(rf"(?s)^{prefix}_(.+)\.txt\z")
    return f"nullif(regexp_extract(file_name, {pattern}, 1), '')"


def _scan(
    reader: DataFrameReader | DataStreamReader, folder: str, pattern: str
) -> DataFrame:
    # Split on line feeds only; by default a lone carriage return would also end a line.
    raw_df = reader.text(folder, lineSep="\n", pathGlobFilter=pattern)
    # Spark URI-encodes the name, leaving plus signs literal, so escape them before decoding.
    return raw_df.selectExpr(
        "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
        "_metadata.file_block_start AS block",
        "value AS line",
    )
