"""Write a fleet as bucketed tables so that downstream labelling and smoothing avoid a shuffle.

Remaining life and life stages require joining each unit's lifetime to its readings. This is cheap
on any table while the lifetimes can be broadcast. Beyond that, every analysis shuffles all readings
unless the table is bucketed. See :mod:`fleetlife.plans.segments`.

A growing fleet can be written incrementally. ``row_id`` follows load order, so readings above the
last stored ``row_id`` are new and are appended as another *part*.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from fleetlife.functions.values import array_expr, aliased_columns
from fleetlife.plans import sizing
from fleetlife.plans.segments import (
    BUCKET_KEYS,
    BUCKET_ORDER,
    with_appended_segments,
    with_segments,
)
from fleetlife.schema import SEGMENT_COLUMN
from fleetlife.session import run_in_parallel
from fleetlife.sources.commits import BucketSpec, Commit, OutputFolder
from fleetlife.sources.tables import Part, read_stored_table, list_parts, read_parts


def bucket_fleet(
    train: DataFrame,
    test: DataFrame,
    labels: DataFrame,
    output_dir: str,
    n_buckets: int | None = None,
    *,
    extend: bool = False,
) -> DataFrame:
    """Commit the three tables to ``output_dir``, which queries can then use as a data directory.

    Each bucket is read by one task, so the default is one bucket per shuffle partition. Returns
    the size of each ``table`` and ``bucket``: ``n_rows`` in total, and ``n_long_rows`` from
    histories that were split into segments.

    With ``extend``, pass the full tables again to reuse the readings already stored. These are
    matched only by ``row_id`` and row count, so do not use it after correcting values. Changing
    the schema or ``n_buckets`` triggers a full rewrite.
    """
    spark = train.sparkSession
    folder = OutputFolder(spark, output_dir)
    stored_n_buckets = (
        folder.latest().manifest.get("n_buckets") if extend and folder.commits else None
    )
    buckets = BucketSpec(
        n_buckets or stored_n_buckets or sizing.parallelism(spark),
        BUCKET_KEYS,
        BUCKET_ORDER,
    )
    tables = {
        "train_readings": train.drop(SEGMENT_COLUMN),
        "test_readings": test.drop(SEGMENT_COLUMN),
    }
    with folder.new_commit(n_buckets=buckets.count, parts={}) as commit:

        def write_table(table: str) -> None:
            existing_parts = (
                list_parts(folder, table) if buckets.count == stored_n_buckets else []
            )
            parts = _write_missing_parts(
                folder, commit, table, tables[table], buckets, existing_parts
            )
            commit.manifest["parts"][table] = parts

        write_tasks = [partial(write_table, table) for table in tables]
        run_in_parallel(
            spark, *write_tasks, partial(commit.write, "rul_labels", labels)
        )

    bucket_expr = f"pmod(hash({', '.join(buckets.keys)}), {buckets.count})"
    size_aggs = aliased_columns(
        n_rows="count(1)",
        n_long_rows=f"count_if({SEGMENT_COLUMN} > 0 AND unit_id IS NOT NULL)",
    )
    train_sizes, test_sizes = (
        read_stored_table(spark, output_dir, table)
        .groupBy(*aliased_columns(table=f"'{table}'", bucket=bucket_expr))
        .agg(*size_aggs)
        for table in tables
    )
    return train_sizes.union(test_sizes)


def _write_missing_parts(
    folder: OutputFolder,
    commit: Commit,
    table: str,
    readings: DataFrame,
    buckets: BucketSpec,
    earlier: list[Part],
) -> list[Part]:
    """Write rows not covered by reusable ``earlier`` parts and return the table's updated parts."""
    if (
        earlier
        and read_parts(folder, table, earlier[:1]).drop(SEGMENT_COLUMN).dtypes
        != readings.dtypes
    ):
        earlier = []
    counts_expr = array_expr(
        f"count_if(row_id <= {part.last_row_id})" for part in earlier
    )
    n_rows, last_row_id, cumulative_counts = readings.selectExpr(
        "count(1)", "max(row_id)", counts_expr
    ).first()

    reusable_parts = _get_reusable_parts(earlier, cumulative_counts, n_rows)
    segmented = None
    if reusable_parts:
        if _n_rows(reusable_parts) == n_rows:
            return reusable_parts
        pending_df = readings.filter(
            f"row_id > {reusable_parts[-1].last_row_id} OR row_id IS NULL"
        )
        stored_df = read_parts(folder, table, reusable_parts)
        segmented = with_appended_segments(pending_df, stored_df, buckets.count, n_rows)
    if segmented is None:
        reusable_parts = []
        segmented = with_segments(readings, buckets.count, n_rows)
    commit.write(table, segmented, buckets)
    if last_row_id is None:
        return []
    return [
        *reusable_parts,
        Part(commit.name, last_row_id, n_rows - _n_rows(reusable_parts)),
    ]


def _get_reusable_parts(
    parts: list[Part], cumulative_counts: list[int], n_rows: int
) -> list[Part]:
    """Return the leading parts whose cumulative row counts still match the input table.

    A part is also compacted once the rows after it reach half its size. Each part is therefore
    more than twice the size of the next, so a trillion readings need at most 40 parts.
    """
    reusable_parts: list[Part] = []
    for part, cumulative_count in zip(parts, cumulative_counts):
        if cumulative_count != _n_rows(
            reusable_parts
        ) + part.n_rows or part.n_rows <= 2 * (n_rows - cumulative_count):
            break
        reusable_parts.append(part)
    return reusable_parts


def _n_rows(parts: list[Part]) -> int:
    return sum(part.n_rows for part in parts)
