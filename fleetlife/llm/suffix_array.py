"""Byte-level exact substring deduplication using a suffix array (Lee et al., 2022).

A *window* is a fixed number of consecutive UTF-8 bytes in one text. It is a duplicate if the same
bytes start at any other position in any text, including overlapping positions. Every occurrence
counts, including the first. Duplicates are detected on the original input and are not re-evaluated
after removal.

:mod:`.byte_suffixes` selects the suffixes, and :mod:`.string_sort` sorts them into ranges that fit
in a task's memory. A very frequent passage, such as one in a third of all texts, spans many ranges,
so no single task can tell whether the windows around it also occur in another range. Only these
unresolved windows are sorted again, with anchors closer to their start. In the final pass each
window is its own suffix, which resolves all of them. Comparisons always use the raw bytes; hashes
are only used to select anchors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    octet_length,
    sort_array,
    struct,
    xxhash64,
)

from fleetlife.functions.values import unique_column_name
from fleetlife.llm.batches import split_text_batches
from fleetlife.llm.byte_suffixes import EXCERPT_DTYPE, MATCH_SCHEMA, Excerpts, findings
from fleetlife.llm.documents import merge_spans, with_lookup_match
from fleetlife.llm.sorted_runs import MAX_KEY_BYTES
from fleetlife.llm.string_sort import (
    StringSort,
    choose_splitters,
    compute_sample_stride,
)
from fleetlife.plans.checkpoints import checkpoint_to_parquet
from fleetlife.plans.sizing import ensure_min_partitions

# Texts are split into overlapping passages of this many windows to bound memory use on long texts.
_PASSAGE_WINDOWS = 1 << 16

_TEXT_KEY = ["doc_id", "version"]
_TEXT_BYTES_SQL = "binary(text)"


@dataclass(frozen=True)
class SuffixArray:
    """Configuration for finding duplicate substrings of ``window`` bytes.

    Each task sorts or merges about ``run_bytes`` of suffixes at a time and needs roughly 5x that
    much memory. Each run is split into at most ``fan_out`` segments.
    """

    window: int = 200
    run_bytes: int = 24 * 1024 * 1024
    fan_out: int = 1024

    def __post_init__(self) -> None:
        if (
            not 1 <= self.window < MAX_KEY_BYTES // 2
            or self.run_bytes < 1
            or self.fan_out < 2
        ):
            raise ValueError(
                "need a window of 1 to 16,382 bytes, some memory and a fan-out of 2"
            )

    @property
    def heads(self) -> list[int]:
        """Minimum number of bytes from a window's anchor to its end, for each sort pass."""
        return sorted(
            {max(self.window // 8, 1), self.window - self.window // 12, self.window}
        )


def with_duplicate_spans(
    docs: DataFrame, config: SuffixArray = SuffixArray()
) -> DataFrame:
    """Add ``spans``, the sorted maximal byte ranges ``start:end`` covered by duplicate windows.

    Null texts and texts shorter than a window have no spans. Each row counts as a separate text
    even if its ID is null or repeated, so the text of a duplicated row is a duplicate in full.
    """
    temp_col = unique_column_name(docs, "_spans")
    spans = merge_spans(_find_duplicate_windows(docs, config).distinct(), _TEXT_KEY)
    spans_by_text = spans.groupBy(*_TEXT_KEY).agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )
    joined = with_lookup_match(docs, temp_col, spans_by_text, _text_key_columns())
    return joined.withColumn("spans", coalesce(col(temp_col)["spans"], array())).drop(
        temp_col
    )


def remove_duplicate_spans(
    docs: DataFrame, config: SuffixArray = SuffixArray()
) -> DataFrame:
    """Return the output of :func:`with_duplicate_spans` with the spans removed from ``text``.

    Partially covered characters are removed entirely to keep the UTF-8 valid. Null text stays null.
    """
    continuation_pattern = "[89AB]."
    end_continuation_sql = f"regexp_extract(hex(substring({_TEXT_BYTES_SQL}, end + 1, 3)), '^({continuation_pattern})*', 0)"
    lookback_sql = (
        f"substring({_TEXT_BYTES_SQL}, greatest(start - 1, 1), least(start + 1, 3))"
    )
    start_continuation_sql = (
        f"regexp_extract(hex({lookback_sql}), '({continuation_pattern})*$', 0)"
    )
    remaining_sql = _remove_spans_sql(
        f"transform(spans.end, end -> end + int(length({end_continuation_sql}) / 2))",
        f"transform(spans.start, start -> start - int(length({start_continuation_sql}) / 2))",
    )
    cleaned_text = expr(f"if(size(spans) = 0, text, {remaining_sql})")
    return with_duplicate_spans(docs, config).withColumn("text", cleaned_text)


def bytes_outside_spans() -> Column:
    """Return the exact bytes of ``text`` outside ``spans``, which may split a UTF-8 character."""
    remaining_sql = _remove_spans_sql("spans.end", "spans.start")
    return expr(f"binary(if(size(spans) = 0, coalesce(text, ''), {remaining_sql}))")


def _remove_spans_sql(ends_sql: str, starts_sql: str) -> str:
    """Build a SQL expression that removes the spans with the given ends and starts from ``text``."""
    gap_sql = (
        f"(low, high) -> string(substring({_TEXT_BYTES_SQL}, low + 1, high - low))"
    )
    bounds_sql = (
        f"array_prepend({ends_sql}, 0), array_append({starts_sql}, octet_length(text))"
    )
    return f"array_join(zip_with({bounds_sql}, {gap_sql}), '')"


def _text_key_columns() -> dict[str, Column]:
    """Return join key columns that identify a text even when IDs are null or repeated.

    Rows with the same key get the same result.
    """
    doc_id = coalesce(col("doc_id").cast("long"), F.hash("text"))
    return {"doc_id": doc_id, "version": xxhash64("text")}


def _find_duplicate_windows(docs: DataFrame, config: SuffixArray) -> DataFrame:
    """Return possibly overlapping spans that cover exactly the duplicate windows."""
    texts = ensure_min_partitions(docs.select("doc_id", "text"), "doc_id")
    starts_sql = (
        f"sequence(0, octet_length(text) - {config.window}, {_PASSAGE_WINDOWS})"
    )
    passage_sql = f"substring({_TEXT_BYTES_SQL}, start + 1, {_PASSAGE_WINDOWS + config.window - 1})"
    passages = (
        texts.filter(octet_length("text") >= config.window)
        .withColumns(_text_key_columns())
        .selectExpr("*", f"explode({starts_sql}) AS start")
        .selectExpr(*_TEXT_KEY, "start", f"{passage_sql} AS text")
    )
    spans = passages.selectExpr(*_TEXT_KEY, "start", "start AS end").limit(0)
    for head in config.heads:
        n_passages, n_bytes = passages.agg(
            count("*"), F.sum(octet_length("text"))
        ).first()
        if not n_passages:
            break
        n_anchors = (
            2
            * (n_bytes - n_passages * (config.window - 1))
            / (config.window - head + 2)
        )
        key_bytes = n_bytes + n_anchors * config.window
        matches = checkpoint_to_parquet(
            _search_passages(passages, key_bytes, head, config), "duplicates"
        )
        spans = spans.unionByName(matches.filter("text IS NULL").drop("text"))
        passages = matches.filter("text IS NOT NULL").drop("end")
    return spans


def _search_passages(
    passages: DataFrame, key_bytes: float, head: int, config: SuffixArray
) -> DataFrame:
    """Sort the passages' suffixes (about ``key_bytes`` in total) and find matches in each range."""
    stride = compute_sample_stride(passages, key_bytes, config.run_bytes)

    def iter_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[Excerpts]:
        for batch in split_text_batches(batches, 2 * _PASSAGE_WINDOWS):
            yield Excerpts.of(batch, config.window, head)

    def sample_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [
                key
                for excerpts in iter_excerpts([batch])
                for key in excerpts.sample(stride).keys()
            ]
            yield pa.record_batch({"key": pa.array(keys, pa.binary())})

    def extract_suffixes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[list[bytes], np.ndarray]]:
        return (
            (excerpts.keys(), excerpts.places) for excerpts in iter_excerpts(batches)
        )

    return StringSort(EXCERPT_DTYPE, config.run_bytes, config.fan_out).map_ranges(
        passages.sortWithinPartitions(*_TEXT_KEY, "start"),
        extract_suffixes,
        choose_splitters(passages.mapInArrow(sample_keys, "key binary"), head),
        partial(findings, window=config.window, head=head),
        MATCH_SCHEMA,
    )
