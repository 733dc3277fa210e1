"""Bucketed storage for readings, so that per-unit operations need no shuffle.

Bucketing by unit alone would put a long history, such as an endurance rig's, into one bucket. To
avoid this skew, histories are split into *segments* and bucketed by dataset, unit and segment.
Segment 0 is an unsplit history. A long history is split into cycle ranges numbered from 1. Split
points follow the data distribution, so sparse or heavily duplicated cycles also split evenly.
Appended readings go to segment 0 of an unsplit history, or to new segments of a split one.

Operators detect this layout by the ``_segment`` column. They aggregate and join on all three keys,
which Spark does per bucket. The column does not affect results, but it must be dropped before
combining readings from different tables, because their segments would be inconsistent.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from fleetlife.functions.values import aliased_columns
from fleetlife.plans import sizing
from fleetlife.plans.chunks import split_groups
from fleetlife.plans.lookups import Lookup
from fleetlife.schema import HISTORY_ORDER, SEGMENT_COLUMN, UNIT_KEY

BUCKET_KEYS = (*UNIT_KEY, SEGMENT_COLUMN)

# This sort order enables data skipping when filtering to one unit or excluding unsplit histories.
BUCKET_ORDER = (SEGMENT_COLUMN, *UNIT_KEY, *HISTORY_ORDER)

# Maximum size an unsplit history may grow to, as a multiple of the segment size.
_MAX_GROWTH = 2


def with_segments(
    readings: DataFrame, n_buckets: int, n_rows: int | None = None
) -> DataFrame:
    """Add the segment column, limiting each segment to a small fraction of a bucket.

    ``n_rows`` is the total row count across all buckets, and defaults to that of ``readings``.
    Readings with a null unit have no history, and are hash-distributed by ``row_id``.
    """
    n_segments, max_rows = _segment_sizes(
        n_buckets, readings.count() if n_rows is None else n_rows
    )
    unsegmented_df = readings.drop(SEGMENT_COLUMN)
    chunks = split_groups(unsegmented_df, UNIT_KEY, HISTORY_ORDER, max_rows=max_rows)
    segment_expr = f"if(unit_id IS NULL, pmod(hash(row_id), {n_segments}), coalesce(_chunk + 1, 0))"
    return chunks.rows.selectExpr(
        *unsegmented_df.columns, f"int({segment_expr}) AS {SEGMENT_COLUMN}"
    )


def with_appended_segments(
    new_df: DataFrame, existing_df: DataFrame, n_buckets: int, n_rows: int
) -> DataFrame | None:
    """Like :func:`with_segments`, for readings that will be appended to ``existing_df``.

    Returns ``None`` if an unsplit history would exceed its size limit and must be split.
    """
    existing_stats = existing_df.groupBy(*UNIT_KEY).agg(
        *aliased_columns(n_stored="count(1)", _last=f"max({SEGMENT_COLUMN})")
    )
    new_counts = (
        new_df.dropna(subset=list(UNIT_KEY))
        .groupBy(*UNIT_KEY)
        .agg(*aliased_columns(n_later="count(1)"))
    )
    _, max_rows = _segment_sizes(n_buckets, n_rows)
    needs_split = (
        f"_last = 0 AND n_stored + n_later > {_MAX_GROWTH * max_rows} AS _is_outgrown"
    )
    affected_units = new_counts.join(existing_stats, list(UNIT_KEY), "left")
    unit_lookup = Lookup(
        affected_units.selectExpr(*UNIT_KEY, "n_later", "_last", needs_split),
        UNIT_KEY,
        "n_later",
    )
    if not unit_lookup.table.filter("_is_outgrown").isEmpty():
        return None
    segment_expr = f"""
        CASE
            WHEN _last IS NULL THEN {SEGMENT_COLUMN}
            WHEN _last = 0 THEN 0
            ELSE _last + greatest({SEGMENT_COLUMN}, 1)
        END"""
    segmented_df = unit_lookup.join(with_segments(new_df, n_buckets, n_rows))
    return segmented_df.selectExpr(
        *new_df.drop(SEGMENT_COLUMN).columns, f"{segment_expr} AS {SEGMENT_COLUMN}"
    )


def _segment_sizes(n_buckets: int, n_rows: int) -> tuple[int, int]:
    """Return the target segment count across all buckets and the maximum rows per segment."""
    n_segments = min(sizing.CHUNKS_PER_PARTITION * n_buckets, sizing.MAX_SPLIT_POINTS)
    return n_segments, max(math.ceil(n_rows / n_segments), sizing.MIN_EVEN_CHUNK_ROWS)
