"""Distributed merge sort of byte strings that shuffles front-coded sorted runs.

Each task sorts the strings in its partition into runs. Sampled *splitters* divide all runs at the
same boundaries, and the segments of each key *range* are shuffled to one task and merged.

Splitting a run directly into a million ranges would make the segments too small to front-code. A
run is therefore split into at most ``fan_out`` segments, and large sorts use multiple levels
(Kurpicz et al., 2024). The first level routes each segment to one *slot* within its span of
ranges. Each slot is then merged and split again until every span is a single range. Strings are
deduplicated at every level to limit skew: a hot key that makes up a third of the input reaches its
range only a few times.

Each level reshuffles all of its strings. An N-level sort therefore runs in N batches, each over a
subset of the ranges, which keeps disk usage close to that of a single-level sort.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, collect_list, expr, lit
from pyspark.sql.pandas.types import from_arrow_schema

from fleetlife.llm.batches import release_memory
from fleetlife.llm.sorted_runs import SortedRun
from fleetlife.llm.waves import run_in_batches
from fleetlife.plans import sizing
from fleetlife.plans.checkpoints import materialize
from fleetlife.plans.chunks import split_groups

# Number of strings to sample per target range.
SAMPLES_PER_RANGE = 32

# An extractor converts a task's record batches to strings and values, a few megabytes at a time.
StringBatches = Iterator[tuple[list[bytes], np.ndarray]]
StringExtractor = Callable[[Iterator[pa.RecordBatch]], StringBatches]

_PIECE_SCHEMA = pa.schema(
    {
        "slot": pa.int32(),
        "origin": pa.int64(),
        "lower": pa.binary(),
        "upper": pa.binary(),
        "run": pa.binary(),
    }
)


@dataclass(frozen=True)
class SortedRange:
    """A sorted run of the strings in ``[lower, upper)``. ``None`` means unbounded."""

    run: SortedRun
    lower: bytes | None = None
    upper: bytes | None = None


@dataclass(frozen=True)
class StringSort:
    """Sorts string keys with values of type ``dtype``, in runs of about ``run_bytes``."""

    dtype: np.dtype
    run_bytes: int
    fan_out: int

    def map_ranges(
        self,
        df: DataFrame,
        extractor: StringExtractor,
        splitters: DataFrame,
        map_fn: Callable[[SortedRange], pa.Table],
        schema: pa.Schema,
    ) -> DataFrame:
        """Sort the strings extracted from ``df`` and apply ``map_fn`` to each sorted range.

        ``splitters`` comes from :func:`choose_splitters`. Row order within each partition must be
        deterministic so that task retries emit the same segments. ``df`` is scanned once per batch
        of ranges.
        """
        n_ranges = splitters.count() + 1
        spans = self._spans(n_ranges)
        top_splitters = (
            splitters.where(f"range % {spans[0]} = 0").select("key").collect()
        )
        bounds = [None, *sorted(bytes(key) for (key,) in top_splitters), None]

        def process_range(segments: pa.Table) -> pa.Table:
            result = map_fn(self._merged(segments))
            release_memory()
            return result

        def sort_batch(batch: range) -> DataFrame:
            span_starts = range(
                batch.start * spans[0], min(batch.stop * spans[0], n_ranges), spans[0]
            )
            segments = self._cut_runs(
                df, extractor, bounds[batch.start : batch.stop + 1], span_starts
            )
            batch_splitters = splitters.where(
                col("range").between(span_starts.start, span_starts.stop - 1)
            )
            for span, next_span in zip(spans, spans[1:]):
                segments = self._cut_again(
                    segments, batch_splitters, n_ranges, span, next_span
                )
            return _group_by_slot(segments).applyInArrow(
                process_range, from_arrow_schema(schema)
            )

        n_spans = len(bounds) - 1
        return run_in_batches(n_spans, math.ceil(n_spans / len(spans)), sort_batch)

    def _cut_runs(
        self,
        df: DataFrame,
        extractor: StringExtractor,
        bounds: Sequence[bytes | None],
        span_starts: range,
    ) -> DataFrame:
        """Sort strings within the outer ``bounds`` into runs and split them at the inner bounds."""
        lower, *split_keys, upper = bounds

        def emit_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partition_id = TaskContext.get().partitionId()
            for run_id, run in enumerate(
                self._runs(_filter_key_range(extractor(batches), lower, upper))
            ):
                origin = (
                    xxhash.xxh3_64_intdigest(f"{partition_id} {run_id}".encode()) >> 1
                )
                yield _split_run(
                    SortedRange(run, lower, upper), origin, split_keys, span_starts
                )
            release_memory()

        return df.mapInArrow(emit_segments, from_arrow_schema(_PIECE_SCHEMA))

    def _spans(self, n_ranges: int) -> list[int]:
        """Return the ranges per segment at each level, using the fewest levels the fan-out allows."""
        n_levels = 1
        while self.fan_out**n_levels < n_ranges:
            n_levels += 1
        fan_out = next(n for n in range(1, self.fan_out + 1) if n**n_levels >= n_ranges)
        return [fan_out**level for level in reversed(range(n_levels))]

    def _runs(self, batches: StringBatches) -> Iterator[SortedRun]:
        keys, values, n_bytes = [], [], 0
        for batch_keys, batch_values in batches:
            keys += batch_keys
            values.append(batch_values)
            n_bytes += sum(map(len, batch_keys))
            if n_bytes >= self.run_bytes:
                yield SortedRun.sort(keys, np.concatenate(values))
                keys, values, n_bytes = [], [], 0
        if keys:
            yield SortedRun.sort(keys, np.concatenate(values))

    def _cut_again(
        self,
        segments: DataFrame,
        splitters: DataFrame,
        n_ranges: int,
        span: int,
        next_span: int,
    ) -> DataFrame:
        """Cogroup each slot with the splitters in its span, then merge and re-split its segments."""
        slots_sql = f"sequence(int(first), int(least(first + {span}, {n_ranges}) - 1))"
        inner_splitters = (
            splitters.where(f"range % {next_span} = 0 AND range % {span} != 0")
            .groupBy(expr(f"range - range % {span} AS first"))
            .agg(collect_list("key").alias("cuts"))
            .selectExpr(f"explode({slots_sql}) AS slot", "cuts")
        )

        def merge_and_split(group: pa.Table, slot_splitters: pa.Table) -> pa.Table:
            if not len(group):
                return _PIECE_SCHEMA.empty_table()
            slot = group["slot"][0].as_py()
            split_keys = sorted(
                slot_splitters["cuts"].combine_chunks().flatten().to_pylist()
            )
            first_range = slot - slot % span
            span_starts = range(
                first_range, min(first_range + span, n_ranges), next_span
            )
            return pa.table(
                _split_run(self._merged(group), slot, split_keys, span_starts)
            )

        cogrouped = segments.groupBy("slot").cogroup(inner_splitters.groupBy("slot"))
        return cogrouped.applyInArrow(merge_and_split, from_arrow_schema(_PIECE_SCHEMA))

    def _merged(self, segments: pa.Table) -> SortedRange:
        sorted_segments = segments.sort_by("origin")
        runs = [
            SortedRun.decode(encoded.as_py(), self.dtype)
            for encoded in sorted_segments["run"]
        ]
        return SortedRange(
            SortedRun.merge(runs),
            segments["lower"][0].as_py(),
            segments["upper"][0].as_py(),
        )


def choose_splitters(sample: DataFrame, head: int) -> DataFrame:
    """Return the lower-bound ``key`` of each ``range`` after range 0, given a sample of strings.

    Strings that share their first ``head`` bytes stay in the same range unless they fill it.
    """
    distinct_keys = materialize(sample.select(lit(0).alias("sample"), "key").distinct())
    sorted_keys = split_groups(
        distinct_keys, ["sample"], ["key"], before=SAMPLES_PER_RANGE
    )
    previous_head_sql = (
        f"lag(substring(key, 1, {head}), {SAMPLES_PER_RANGE}) {sorted_keys.over()}"
    )
    splitters = (
        sorted_keys.with_columns(
            head=f"substring(key, 1, {head})", last_head=previous_head_sql
        )
        .with_row_index()
        .result()
        .where(f"row_index > 0 AND row_index % {SAMPLES_PER_RANGE} = 0")
        .selectExpr(
            f"row_index DIV {SAMPLES_PER_RANGE} AS range",
            "if(head = last_head, key, head) AS key",
        )
    )
    return materialize(splitters).rows


def compute_sample_stride(df: DataFrame, n_bytes: float, range_bytes: int) -> int:
    """Return the sampling interval in bytes, chosen so that each task gets at least one range."""
    bytes_per_task = math.ceil(n_bytes / sizing.parallelism(df.sparkSession))
    return max(min(range_bytes, bytes_per_task) // SAMPLES_PER_RANGE, 1)


def _filter_key_range(
    batches: StringBatches, lower: bytes | None, upper: bytes | None
) -> StringBatches:
    min_key = lower or b""
    for keys, values in batches:
        if min_key or upper is not None:
            in_range = [
                min_key <= key and (upper is None or key < upper) for key in keys
            ]
            keys, values = (
                list(compress(keys, in_range)),
                values[np.array(in_range, bool)],
            )
        yield keys, values


def _split_run(
    sorted_range: SortedRange,
    origin: int,
    split_keys: Sequence[bytes],
    span_starts: range,
) -> pa.RecordBatch:
    """Split a run into one segment per span. ``span_starts`` holds each span's first range."""
    bounds = [sorted_range.lower, *split_keys, sorted_range.upper]
    rows = [
        {
            "slot": start + origin % min(span_starts.step, span_starts.stop - start),
            "origin": origin,
            "lower": lower,
            "upper": upper,
            "run": segment.encode(),
        }
        for start, lower, upper, segment in zip(
            span_starts, bounds, bounds[1:], sorted_range.run.cut(split_keys)
        )
        if segment.keys or len(segment.twins)
    ]
    return pa.RecordBatch.from_pylist(rows, _PIECE_SCHEMA)


def _group_by_slot(segments: DataFrame) -> GroupedData:
    return segments.repartitionById(
        sizing.parallelism(segments.sparkSession), "slot"
    ).groupBy("slot")
