"""Approximate, evenly spaced quantiles for every group and feature, computed in one scan.

A *sketch* holds a count and up to a thousand sorted, equally weighted quantile values (*marks*).
Tasks sort their rows one buffer at a time, and the sketches are merged by tree aggregation. Each
level shifts a mark by at most half the distance to the next. Sorting in NumPy is several times
faster than Spark's built-in sketches, which process one value at a time.

Most sensors report few decimals, so their features have low cardinality. Sketches of these
features also include exact *value counts*, which saves the caller a second scan.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema

from fleetlife.functions.values import double_array_expr
from fleetlife.plans.batches import (
    Columns,
    as_matrix,
    group_row_indices,
    output_schema,
    apply_per_group,
)
from fleetlife.plans.checkpoints import materialize

_BUFFER_ROWS = 1 << 17

# Maximum number of sketches per feature that a task buffers or merges at once.
_FAN_IN = 256

# A task tracks value counts while a feature has at most _MAX_TALLY distinct values and at least
# a _MIN_RECURRING fraction of them repeat. The cardinality limit spans all of the task's groups.
_MAX_TALLY = 1 << 17
_MIN_RECURRING = 0.02

_SCHEMA = "position int, n_group_rows bigint, n bigint, marks array<double>"
_TALLY_SCHEMA = "x array<double>, n_rows array<bigint>"

# A feature's row count, finite value count and quantile marks.
_Sketch = tuple[int, int, np.ndarray]

# Sorted distinct values and their counts.
_ValueCounts = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Sketches:
    """Materialized per-task sketches of each group and feature, before merging."""

    parts: DataFrame
    keys: Sequence[str]
    n_marks: int
    n_tasks: int
    is_tallied: bool

    def marks(self) -> DataFrame:
        """Merge the sketches into one row per group and ``position``.

        Each row has ``n_group_rows``, the finite value count ``n``, and ``marks``. Mark ``i``
        approximates the quantile ``(i + 0.5) / n_marks``. Marks are NaN if ``n`` is zero.
        """
        sketches_df = self.parts.drop("x", "n_rows")
        merge = partial(_merge_group_sketches, self.n_marks)
        for _ in range(math.ceil(math.log(max(self.n_tasks, 2), _FAN_IN))):
            regrouped_df = sketches_df.withColumn("_part", expr(f"_part DIV {_FAN_IN}"))
            sketches_df = apply_per_group(
                regrouped_df, [*self.keys, "_part"], merge, _SCHEMA
            )
        return sketches_df.drop("_part")

    def value_counts(self) -> DataFrame:
        """Return ``n_rows`` per group, ``position`` and value ``x`` (null for missing values).

        Only valid if ``is_tallied`` is true.
        """
        missing_entry = "struct(double(NULL) AS x, n_group_rows - n AS n_rows)"
        entries = f"inline(array_append(arrays_zip(x, n_rows), {missing_entry}))"
        return (
            self.parts.selectExpr(*self.keys, "position", entries)
            .where("n_rows > 0")
            .groupBy(*self.keys, "position", "x")
            .agg(F.sum("n_rows").alias("n_rows"))
        )


def sketch(
    rows: DataFrame, keys: Sequence[str], features: Sequence[str], n_marks: int
) -> Sketches:
    """Build per-task quantile sketches in one scan of ``rows``, without a shuffle."""
    vectors_df = rows.selectExpr(*keys, f"{double_array_expr(features)} AS _vector")
    schema = output_schema(rows, keys, f"{_SCHEMA}, {_TALLY_SCHEMA}")
    sketch_batches = partial(
        _sketch_partition, keys=keys, n_marks=n_marks, schema=to_arrow_schema(schema)
    )
    materialized = materialize(
        vectors_df.mapInArrow(sketch_batches, schema).withColumn(
            "_part", spark_partition_id()
        ),
        n_tasks="coalesce(max(_part), 0) + 1",
        is_tallied="count(x) = count(1)",
    )
    return Sketches(materialized.rows, keys, n_marks, **materialized.totals)


def sorted_columns(values: np.ndarray) -> list[np.ndarray]:
    """Return the sorted finite values of each column."""
    return [
        np.sort(column[np.isfinite(column)])
        for column in np.ascontiguousarray(values.T)
    ]


class _ValueCountAccumulator:
    """Per-task value counts by group and position.

    All counts are discarded if any feature has too many distinct values or too few repeats.
    """

    def __init__(self, n_marks: int) -> None:
        self._n_marks = n_marks
        self._held: dict[tuple, _ValueCounts] | None = {}
        self._n_distinct: dict[int, int] = defaultdict(int)

    def add(self, key: tuple, position: int, sorted_values: np.ndarray) -> None:
        if self._held is None:
            return
        starts = _run_starts(sorted_values)
        old_values, old_counts = self._held.get(
            (*key, position), (sorted_values[:0], starts[:0])
        )
        values = np.append(old_values, sorted_values[starts])
        counts = np.append(old_counts, np.diff(starts, append=len(sorted_values)))
        order = np.argsort(values, kind="stable")
        starts = _run_starts(values[order])
        values = values[order[starts]]
        counts = np.add.reduceat(counts[order], starts)

        self._held[*key, position] = values, counts
        self._n_distinct[position] += len(values) - len(old_values)
        is_continuous = (
            len(values) > self._n_marks and (counts > 1).mean() < _MIN_RECURRING
        )
        if is_continuous or self._n_distinct[position] > _MAX_TALLY:
            self._held = None

    def pop(self, key: tuple) -> _ValueCounts | tuple[None, None]:
        return (None, None) if self._held is None else self._held.pop(key)


def _run_starts(sorted_values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(sorted_values != np.append(np.nan, sorted_values)[:-1])


def _sketch_partition(
    batches: Iterator[pa.RecordBatch],
    keys: Sequence[str],
    n_marks: int,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    sketches = defaultdict(list)
    value_counts = _ValueCountAccumulator(n_marks)

    def flush() -> pa.RecordBatch:
        merged = [
            (*key, *_merged(sketches.pop(key), n_marks), *value_counts.pop(key))
            for key in list(sketches)
        ]
        return pa.RecordBatch.from_pylist(
            [dict(zip(schema.names, row)) for row in merged], schema
        )

    for n_buffers, (key, values) in enumerate(_buffered_groups(batches, keys), 1):
        for position, x in enumerate(sorted_columns(values)):
            sketches[*key, position].append(
                (len(values), len(x), _downsample_sorted(x, min(n_marks, len(x))))
            )
            value_counts.add(key, position, x)
        if n_buffers % _FAN_IN == 0:
            yield flush()
    yield flush()


def _merge_group_sketches(n_marks: int, group: pa.Table) -> Columns:
    by_position = defaultdict(list)
    columns = (
        group[name].to_numpy() for name in ("position", "n_group_rows", "n", "marks")
    )
    for position, *partial_sketch in zip(*columns):
        by_position[position].append(partial_sketch)
    n_rows, n_finite, mark_arrays = zip(
        *(_merged(sketches, n_marks) for sketches in by_position.values())
    )
    resampled = [
        _downsample_sorted(marks, n_marks) if len(marks) else np.full(n_marks, np.nan)
        for marks in mark_arrays
    ]
    return {
        "position": list(by_position),
        "n_group_rows": n_rows,
        "n": n_finite,
        "marks": resampled,
    }


def _buffered_groups(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[tuple, np.ndarray]]:
    buffers, n_rows = defaultdict(list), 0
    for batch in filter(len, batches):
        matrix = as_matrix(batch["_vector"])
        n_rows = n_rows + len(batch)
        for indices in group_row_indices(batch, keys):
            buffers[tuple(batch[key][indices[0]].as_py() for key in keys)].append(
                matrix[indices]
            )
        if n_rows >= _BUFFER_ROWS:
            yield from ((key, np.vstack(buffers.pop(key))) for key in list(buffers))
            n_rows = 0
    yield from ((key, np.vstack(buffer)) for key, buffer in buffers.items())


def _downsample_sorted(sorted_values: np.ndarray, n_marks: int) -> np.ndarray:
    return sorted_values[
        (2 * np.arange(n_marks) + 1) * len(sorted_values) // max(2 * n_marks, 1)
    ]


def _merged(sketches: Iterable[_Sketch], n_marks: int) -> _Sketch:
    n_rows, n_finite, mark_arrays = zip(*sketches)
    values = np.concatenate(mark_arrays)
    sizes = np.array([len(marks) for marks in mark_arrays])
    order = np.argsort(values)
    cumulative_weights = np.cumsum(
        np.repeat(n_finite / np.maximum(sizes, 1), sizes)[order]
    )
    n_output_marks = min(n_marks, sum(n_finite))
    ranks = (np.arange(n_output_marks) + 0.5) * sum(n_finite) / max(n_output_marks, 1)
    return (
        sum(n_rows),
        sum(n_finite),
        values[order[np.searchsorted(cumulative_weights, ranks)]],
    )
