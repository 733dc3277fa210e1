"""Sizing of tasks, broadcasts and storage buckets, configurable through session settings."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

BROADCAST_BYTES = "spark.fleetlife.broadcastBytes"
CHUNK_ROWS = "spark.fleetlife.chunkRows"
BUCKETS = "spark.fleetlife.buckets"

DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

# Maximum number of split points across all large groups in a table.
MAX_SPLIT_POINTS = 131_072

# Up to this size, sorting a table in one task is faster than detecting its skewed groups.
SMALL_TABLE_ROWS = 250_000
MIN_CHUNK_ROWS = 25_000
MIN_EVEN_CHUNK_ROWS = 100
CHUNKS_PER_PARTITION = 8


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, of a table that may be broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES, str(DEFAULT_BROADCAST_BYTES)))


def parallelism(spark: SparkSession) -> int:
    """Return the number of tasks across which a shuffle can distribute its rows."""
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(partitions, spark.sparkContext.defaultParallelism)


def bucket_count(spark: SparkSession) -> int:
    """Return the number of buckets for a new keyed table. Defaults to two per core."""
    return int(spark.conf.get(BUCKETS, str(2 * spark.sparkContext.defaultParallelism)))


def ensure_min_partitions(df: DataFrame, *partition_exprs: str) -> DataFrame:
    """Repartition ``df`` if it has fewer partitions than cores. Use before costly per-row work."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, *map(expr, partition_exprs))


def even_chunk_rows(spark: SparkSession, n_rows: int) -> int:
    """Return the target rows per chunk when splitting the groups of a table of ``n_rows``.

    Unless configured in the session, this is a fraction of a balanced shuffle partition, so that
    a skewed group cannot cause a straggler task.
    """
    configured = spark.conf.get(CHUNK_ROWS, None)
    if configured is not None:
        return max(int(configured), math.ceil(n_rows / MAX_SPLIT_POINTS), 1)
    n_chunks = min(CHUNKS_PER_PARTITION * parallelism(spark), MAX_SPLIT_POINTS)
    return max(MIN_EVEN_CHUNK_ROWS, math.ceil(n_rows / n_chunks))


def chunk_rows(spark: SparkSession, n_rows: int) -> int:
    """Like :func:`even_chunk_rows`, but large enough to justify the cost of skew detection."""
    target_rows = even_chunk_rows(spark, n_rows)
    if spark.conf.get(CHUNK_ROWS, None) is not None:
        return target_rows
    return (
        SMALL_TABLE_ROWS
        if n_rows <= SMALL_TABLE_ROWS
        else max(MIN_CHUNK_ROWS, target_rows)
    )
