"""Distributed prefix sums over groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, shiftright, struct

from fleetlife.functions.values import unique_column_name


def with_prefix_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    group_key: Column,
    bucket_keys: Sequence[Column],
    order_by: Sequence[Column],
) -> DataFrame:
    """Add ``output_col``, the sum of ``value`` over preceding rows with the same ``group_key``.

    Rows are ordered by ``bucket_keys``, then ``order_by``. Each group is partitioned by
    ``bucket_keys`` into buckets that are sorted independently. A bucket's offset is the total of
    the preceding buckets, computed recursively with one fewer key. No task therefore sorts more
    than one bucket, or the distinct values of one bucket key.

    ``df`` is scanned twice and shuffled once. Use integers or decimals to get exact sums.
    """
    if not bucket_keys:
        return df.withColumn(
            output_col, _exclusive_prefix_sum(value, group_key, order_by)
        )

    bucket_col, offset_col, entry_col = (
        unique_column_name(df, prefix) for prefix in ("_cell", "_base", "_entry")
    )
    key_fields = [
        key.alias(f"key_{index}") for index, key in enumerate([group_key, *bucket_keys])
    ]
    # Evaluate the value and sort keys up front to avoid shuffling the columns they derive from.
    entry = struct(value.alias("value"), struct(*order_by).alias("order"))
    bucketed_df = df.withColumns({bucket_col: struct(*key_fields), entry_col: entry})

    totals_df = bucketed_df.groupBy(bucket_col).agg(
        F.sum(col(entry_col)["value"]).alias("total")
    )
    keys = [col(bucket_col)[f"key_{index}"] for index in range(len(key_fields))]
    offsets_df = with_prefix_sum(
        totals_df, "before", col("total"), keys[0], keys[1:-1], keys[-1:]
    )
    joined_df = bucketed_df.join(
        offsets_df.select(bucket_col, col("before").alias(offset_col)), bucket_col
    )
    local_sum = _exclusive_prefix_sum(
        col(entry_col)["value"], col(bucket_col), [col(entry_col)["order"]]
    )
    return joined_df.withColumn(output_col, col(offset_col) + local_sum).drop(
        bucket_col, offset_col, entry_col
    )


def hash_range_bucket(hash_value: Column, min_buckets: int) -> Column:
    """Bucket a 64-bit hash into at least ``min_buckets`` equal-width ranges, preserving order."""
    return shiftright(hash_value, 64 - max(min_buckets - 1, 1).bit_length())


def _exclusive_prefix_sum(
    value: Column, partition_key: Column, order_by: Sequence[Column]
) -> Column:
    window = Window.partitionBy(partition_key).orderBy(*order_by)
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(F.sum(value).over(preceding_rows), lit(0))
