"""Ordered window functions over large or skewed groups.

``Window.partitionBy(unit)`` sorts each unit in a single task, and one endurance rig can
account for a third of all readings. :func:`split_groups` splits such groups into consecutive
chunks, which Spark then treats as separate window partitions:

* Split points come from a hash sample of the rows, so they follow the data distribution. A long
  history, sparse cycle numbers and a million duplicates of one cycle are all split evenly.
* A chunk can include overlap rows from adjacent chunks, which keeps lags and rolling frames exact.
* Running totals are combined across chunks using one summary row per chunk.

The sample only determines the split points. Results are the same for any choice of split points.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit, struct

from fleetlife.functions.values import aliased_columns, uniform_hash
from fleetlife.plans import sizing
from fleetlife.plans.checkpoints import Materialized, materialize
from fleetlife.plans.lookups import Lookup

PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
ALL_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"

# Sample enough rows per chunk to balance chunk sizes and cap the overlap overhead at one eighth.
_MIN_SAMPLES_PER_CHUNK = 32
_SAMPLES_PER_OVERLAP_ROW = 8

# Rows are assigned to chunks by coarse-to-fine range joins, with this fan-out at each level.
_RANGES_PER_LEVEL = 32

# Per direction: column suffix, offset function, and the aggregate giving a chunk's nearest value.
_DIRECTIONS = (("before", "lag", "max"), ("after", "lead", "min"))


@dataclass(frozen=True)
class Chunks:
    """A DataFrame prepared for windows partitioned by ``keys`` and ordered by ``order``.

    ``rows`` adds two columns to the input. ``_chunk`` is the chunk's index within its group, or
    null if the group is not split. ``_own`` is false for overlap rows copied from other chunks.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    is_split: bool

    def over(self, frame: str = "") -> str:
        """Return the SQL ``OVER`` clause for a window within one chunk."""
        partition_cols = (*self.keys, "_chunk") if self.is_split else self.keys
        return _over_clause(partition_cols, self.order, frame)

    def with_columns(self, **expressions: str) -> Chunks:
        """Add columns from SQL expressions, which may use :meth:`over`."""
        return replace(
            self, rows=self.rows.select("*", *aliased_columns(**expressions))
        )

    def mapped(
        self,
        keep: Sequence[str],
        transform: Callable[[DataFrame, Sequence[str]], DataFrame],
    ) -> Chunks:
        """Apply a row-wise ``transform``, giving it the list of columns to pass through.

        Apply expensive transformations here: before the split, they would be recomputed on
        every scan of the input.
        """
        return replace(self, rows=transform(self.rows, [*keep, "_chunk", "_own"]))

    def with_running_sums(self, *columns: str) -> Chunks:
        """Add ``<column>_before``, the sum of the group's earlier rows, and ``<column>_total``."""
        outputs = {}
        for column in columns:
            outputs[f"{column}_before"] = (column, PRECEDING_ROWS_FRAME)
            outputs[f"{column}_total"] = (column, ALL_ROWS_FRAME)
        chunks = self._with_partial_aggregates("sum", outputs)
        final_exprs = {
            name: (
                f"coalesce(_across_{name}, _within_{name}, 0)"
                if frame == ALL_ROWS_FRAME
                else f"coalesce(_across_{name}, 0) + coalesce(_within_{name}, 0)"
            )
            for name, (_, frame) in outputs.items()
        }
        return chunks._complete(final_exprs)

    def with_row_index(self) -> Chunks:
        """Add ``row_index``, the zero-based index of each row within its group."""
        counted_df = self.with_columns(_row="1").with_running_sums("_row").rows
        df = counted_df.withColumnRenamed("_row_before", "row_index").drop(
            "_row", "_row_total"
        )
        return replace(self, rows=df)

    def with_running_max(self, column: str) -> Chunks:
        """Add ``<column>_before``, the maximum over the group's earlier rows."""
        name = f"{column}_before"
        chunks = self._with_partial_aggregates(
            "max", {name: (column, PRECEDING_ROWS_FRAME)}
        )
        return chunks._complete({name: f"greatest(_across_{name}, _within_{name})"})

    def with_nearest(self, *columns: str) -> Chunks:
        """Add ``<column>_before`` and ``<column>_after``, the previous and next non-null values.

        These can be any number of rows away. Each column must be increasing within its group.
        """
        chunk_aggs = {}
        within = {}
        across = {}
        outputs = {}
        for column, (direction, offset_func, agg_func) in product(columns, _DIRECTIONS):
            name = f"{column}_{direction}"
            chunk_aggs[name] = f"{agg_func}(if(_own, {column}, NULL))"
            within[f"_within_{name}"] = (
                f"{offset_func}({column}) IGNORE NULLS {self.over()}"
            )
            across[f"_across_{name}"] = (
                f"{offset_func}({name}) IGNORE NULLS {self._over_chunks()}"
            )
            outputs[name] = f"coalesce(_within_{name}, _across_{name})"
        return (
            self.with_columns(**within)
            ._with_summaries(chunk_aggs, across)
            ._complete(outputs)
        )

    def result(self) -> DataFrame:
        """Return the DataFrame without overlap rows or internal chunk columns."""
        return self.rows.filter("_own").drop("_chunk", "_own")

    def _with_partial_aggregates(
        self, agg_func: str, outputs: dict[str, tuple[str, str]]
    ) -> Chunks:
        """Aggregate each (column, frame) within the chunk and across the group's chunks."""
        chunk_aggs, within, across = {}, {}, {}
        for name, (column, frame) in outputs.items():
            chunk_aggs[column] = f"{agg_func}(if(_own, {column}, NULL))"
            within[f"_within_{name}"] = f"{chunk_aggs[column]} {self.over(frame)}"
            across[f"_across_{name}"] = (
                f"{agg_func}({column}) {self._over_chunks(frame)}"
            )
        return self.with_columns(**within)._with_summaries(chunk_aggs, across)

    def _with_summaries(
        self, chunk_aggs: dict[str, str], window_exprs: dict[str, str]
    ) -> Chunks:
        """Evaluate ``window_exprs`` over per-chunk aggregates and join the results to the rows."""
        if not self.is_split:
            return self.with_columns(**dict.fromkeys(window_exprs, "NULL"))
        chunk_keys = [*self.keys, "_chunk"]
        summary_df = (
            self.rows.filter("_chunk IS NOT NULL")
            .groupBy(*chunk_keys)
            .agg(*aliased_columns(**chunk_aggs))
            .select(*chunk_keys, *aliased_columns(**window_exprs, _matches="1"))
        )
        # Chunks are small by construction, so the join needs no salting.
        return replace(
            self, rows=Lookup(summary_df, chunk_keys, "_matches").join(self.rows)
        )

    def _over_chunks(self, frame: str = "") -> str:
        return _over_clause(self.keys, ["_chunk"], frame)

    def _complete(self, outputs: dict[str, str]) -> Chunks:
        partial_cols = [
            f"_{scope}_{name}" for name in outputs for scope in ("within", "across")
        ]
        return replace(self, rows=self.with_columns(**outputs).rows.drop(*partial_cols))


def groups_as_chunks(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> Chunks:
    """Treat each group as a single chunk. Use this when groups are known to be small."""
    chunked_df = df.selectExpr("*", "bigint(NULL) AS _chunk", "true AS _own")
    return Chunks(chunked_df, tuple(keys), tuple(order_cols), is_split=False)


def split_groups(
    table: DataFrame | Materialized,
    keys: Sequence[str],
    order_cols: Sequence[str],
    *,
    before: int = 0,
    after: int = 0,
    max_rows: int | None = None,
) -> Chunks:
    """Split large groups into chunks that overlap by at least ``before`` and ``after`` rows.

    ``order_cols`` must be unique within a group, and groups with a null key are never split. The
    table is read more than once, so materialize it first unless it is a plain scan. Each chunk has
    about ``max_rows`` rows, with the default derived from the session configuration.
    """
    if isinstance(table, Materialized):
        df, n_rows = table.rows, table.n_rows
    else:
        df, n_rows = table, table.count()
    unsplit = groups_as_chunks(df, keys, order_cols)
    rows_per_chunk = max_rows or sizing.chunk_rows(df.sparkSession, n_rows)
    if n_rows <= rows_per_chunk:
        return unsplit

    keyed_df = df.withColumn("_place", struct(*order_cols))
    target_samples = max(
        _MIN_SAMPLES_PER_CHUNK, _SAMPLES_PER_OVERLAP_ROW * (before + after)
    )
    stride = min(target_samples, rows_per_chunk)
    sample = _sample_large_groups(keyed_df, keys, stride, rows_per_chunk)
    if sample.n_rows == 0:
        return unsplit

    # Cap each range table at 2 * MAX_SPLIT_POINTS rows so it can be broadcast.
    strides = [max(stride, math.ceil(sample.n_rows / sizing.MAX_SPLIT_POINTS))]
    while strides[0] * _RANGES_PER_LEVEL < sample.n_rows:
        strides.insert(0, strides[0] * _RANGES_PER_LEVEL)
    sample_df = sample.rows.filter(f"_n_samples > {strides[-1]}")

    chunked_df = keyed_df.withColumn("_chunk", lit(0))
    for level_stride in strides:
        chunked_df = _assign_rows_to_ranges(
            chunked_df,
            _build_chunk_ranges(sample_df, keys, level_stride, before, after),
            keys,
        )
    return replace(unsplit, rows=chunked_df.drop("_place"), is_split=True)


def _over_clause(
    partition_cols: Sequence[str], order_cols: Sequence[str], frame: str = ""
) -> str:
    return f"OVER (PARTITION BY {', '.join(partition_cols)} ORDER BY {', '.join(order_cols)} {frame})"


def _sample_large_groups(
    df: DataFrame, keys: Sequence[str], stride: int, rows_per_chunk: int
) -> Materialized:
    """Sample and rank about ``stride`` sort keys per chunk, for groups larger than one chunk."""
    sample_df = (
        df.filter(f"{uniform_hash(*keys, '_place')} < {stride} / {rows_per_chunk}")
        .selectExpr(
            *keys,
            "_place",
            f"row_number() {_over_clause(keys, ['_place'])} - 1 AS _index",
            f"count(1) {_over_clause(keys, ['_place'], ALL_ROWS_FRAME)} AS _n_samples",
        )
        .filter(f"_n_samples > {stride}")
    )
    return materialize(sample_df)


def _build_chunk_ranges(
    sample_df: DataFrame, keys: Sequence[str], stride: int, before: int, after: int
) -> DataFrame:
    """Build one range per ``stride`` sampled sort keys. A null bound means unbounded.

    Sampled keys come from actual rows, so extending a range back by ``before`` samples includes
    at least ``before`` rows. The same holds for ``after``.
    """
    window = _over_clause(keys, ["_place"])
    bounds = aliased_columns(
        _parent=f"_index DIV {stride * _RANGES_PER_LEVEL}",
        _child=f"_index DIV {stride}",
        _own_from="if(_index > 0, _place, NULL)",
        _own_until=f"lead(_place, {stride}) {window}",
        _from=f"if(_index > 0, lag(_place, {before}) {window}, NULL)",
        _until=f"lead(_place, {stride + after}) {window}",
    )
    range_keys = [col(key).alias(f"_range_{key}") for key in keys]
    return sample_df.select(*range_keys, "_index", *bounds).filter(
        f"_index % {stride} = 0"
    )


def _assign_rows_to_ranges(
    df: DataFrame, ranges_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Reassign rows from their current chunk to the child ranges that contain them."""

    def in_range(lower: str, upper: str) -> str:
        return f"({upper} IS NULL OR _place < {upper}) AND ({lower} IS NULL OR _place >= {lower})"

    same_group = " AND ".join(f"{key} = _range_{key}" for key in keys)
    join_condition = expr(
        f"{same_group} AND _chunk = _parent AND {in_range('_from', '_until')}"
    )
    passthrough_cols = [name for name in df.columns if name not in ("_chunk", "_own")]
    return df.join(broadcast(ranges_df), join_condition, "left").select(
        *passthrough_cols,
        *aliased_columns(_chunk="_child", _own=in_range("_own_from", "_own_until")),
    )
