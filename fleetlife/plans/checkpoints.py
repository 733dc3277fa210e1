"""Checkpointing of intermediate results to the cluster's shared checkpoint directory."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import time
import uuid
from collections.abc import Mapping
from contextlib import AbstractContextManager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    ShortType,
    StringType,
    StructType,
)

from fleetlife.functions.values import aliased_columns
from fleetlife.session import default_settings, is_local

CHECKPOINT_DIR = "spark.checkpoint.dir"

_MIN_TASK_BYTES = 4 * 1024 * 1024

# Observed metrics normally arrive within milliseconds of the action completing.
_METRICS_TIMEOUT_SECONDS = 5
_POLL_INTERVAL_SECONDS = 0.002

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class Materialized:
    """A materialized DataFrame with its row count, estimated size and any requested aggregates."""

    rows: DataFrame
    n_rows: int
    n_bytes: int
    totals: Mapping[str, Any]


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Only a local session may fall back on a temporary folder, because the executors of a
    cluster could not see it. That folder, and no other, is removed when the program ends.
    """
    root = spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="fleetlife-")
        atexit.register(shutil.rmtree, root, ignore_errors=True)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared checkpoint directory."""
    return f"{checkpoint_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which writes clean up their shuffle files without waiting for GC."""
    return default_settings(spark, _SHUFFLE_CLEANUP_CONF)


def checkpoint_to_parquet(rows: DataFrame, prefix: str) -> DataFrame:
    """Checkpoint ``rows`` as Parquet. Intended for large tables that benefit from column pruning."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, prefix)
    with eager_shuffle_cleanup(spark):
        rows.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, **agg_exprs: str) -> Materialized:
    """Write ``rows`` to a reliable checkpoint, collecting size metrics in the same pass.

    ``agg_exprs`` are global SQL aggregates, also observed in that pass. They are recomputed from
    the checkpoint only if Spark fails to report them. Small results are coalesced so that few
    tasks read them back, regardless of how many partitions were written.
    """
    checkpoint_root(rows.sparkSession)
    row_bytes = " + ".join(
        _byte_size_expr(f"`{field.name}`", field.dataType) for field in rows.schema
    )
    observation = Observation()
    metric_aggs = aliased_columns(
        n_rows="count(1)", n_bytes=f"coalesce(sum({row_bytes}), 0)", **agg_exprs
    )
    checkpoint_df = rows.observe(observation, *metric_aggs).checkpoint()
    metrics = (
        observation.get
        if _wait_for_metrics(observation)
        else checkpoint_df.agg(*metric_aggs).first().asDict()
    )
    n_rows = metrics.pop("n_rows")
    n_bytes = metrics.pop("n_bytes")
    n_partitions = max(
        rows.sparkSession.sparkContext.defaultParallelism, n_bytes // _MIN_TASK_BYTES
    )
    return Materialized(checkpoint_df.coalesce(n_partitions), n_rows, n_bytes, metrics)


def _wait_for_metrics(observation: Observation) -> bool:
    """Poll for a completed action's metrics and return whether they arrived before the timeout.

    Metrics pass through Spark's listener queue, which drops events when full and stalls if a
    listener blocks. ``Observation.get`` has no timeout, so it would hang in either case.
    """
    future = observation._jo.future()
    deadline = time.monotonic() + _METRICS_TIMEOUT_SECONDS
    while not future.isCompleted() and time.monotonic() < deadline:
        time.sleep(_POLL_INTERVAL_SECONDS)
    return future.isCompleted()


def _byte_size_expr(expr: str, data_type: DataType) -> str:
    """Build a SQL expression that estimates the bytes a value occupies in a row."""
    if isinstance(data_type, StringType | BinaryType):
        return f"16 + coalesce(octet_length({expr}), 0)"
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        item_bytes = 2 if isinstance(data_type.elementType, ShortType) else 8
        return f"24 + {item_bytes} * coalesce(array_size({expr}), 0)"
    if isinstance(data_type, ArrayType):
        merge_expr = (
            f"(total, item) -> total + {_byte_size_expr('item', data_type.elementType)}"
        )
        return f"24 + coalesce(aggregate({expr}, 0L, {merge_expr}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            [
                "16",
                *(_byte_size_expr(f"{expr}.`{f.name}`", f.dataType) for f in data_type),
            ]
        )
    return "8"
