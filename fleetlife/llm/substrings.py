"""Word-level substring deduplication using prefix-partitioned suffix trees.

A *window* is a sequence of consecutive words in one document. It is a repeat if the same sequence
also starts earlier, either in a document with a smaller ``doc_id`` or at a smaller offset in the
same document. Repeats are detected on the original input and are not re-evaluated after removal.

:mod:`.suffixes` partitions the suffixes into groups, and :mod:`.suffix_tree` searches each group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    expr,
    first,
    flatten,
    row_number,
)
from pyspark.sql.pandas.types import from_arrow_schema

from fleetlife.functions.values import unique_column_name
from fleetlife.llm import suffix_tree
from fleetlife.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    map_texts,
    concat_ranges,
    release_memory,
)
from fleetlife.llm.documents import merge_spans, flatten_struct, with_lookup_match
from fleetlife.llm.suffixes import (
    group_shuffle_blocks,
    decode_shuffle_blocks,
    partition_suffixes,
)
from fleetlife.llm.words import Words
from fleetlife.plans.checkpoints import checkpoint_to_parquet

WINDOW = 20

# A task needs about 10x this much memory. Increase it for larger corpora and executors.
GROUP_BYTES = 16 * 1024 * 1024


def find_repeats(
    docs: DataFrame, window: int = WINDOW, group_bytes: int = GROUP_BYTES
) -> DataFrame:
    """Return the repeated passages that are at least ``window`` words long.

    Words ``start:end`` of ``doc_id`` also occur earlier, at ``source_start`` in ``source_doc_id``.
    A passage extends as long as its windows share that source, and together the passages cover
    exactly the repeated windows. See :func:`with_repeats_removed` for null and duplicate handling.
    """
    repeats = _repeats(docs, window, group_bytes).withColumn(
        "lag", expr("start - source_start")
    )
    passages = merge_spans(repeats, ["doc_id", "version", "source_doc_id", "lag"])
    return passages.selectExpr(
        "doc_id", "start", "end", "source_doc_id", "start - lag AS source_start"
    )


def with_repeats_removed(
    docs: DataFrame, window: int = WINDOW, group_bytes: int = GROUP_BYTES
) -> DataFrame:
    """Remove all words in repeated windows from ``text`` and add ``n_words`` and ``n_removed``.

    Each word is removed with its trailing whitespace. All other bytes are preserved, and null text
    stays null. Rows with a null ``doc_id`` cannot be ordered, so they are left unchanged and
    excluded from matching. Rows with the same ID and text count as one document and get the same
    result. Different texts with the same ID are ordered by hash.
    """
    temp_col = unique_column_name(docs, "_repeats")
    merged = merge_spans(_repeats(docs, window, group_bytes), ["doc_id", "version"])
    spans = merged.groupBy("doc_id", "version").agg(
        flatten(collect_list(array("start", "end"))).alias("edges")
    )
    joined = with_lookup_match(docs, temp_col, spans, _text_key_columns())
    cleaned = map_texts(
        _remove_word_spans,
        "text string, n_words long, n_removed long",
        col(temp_col)["edges"],
    )
    return flatten_struct(
        joined.withColumn(temp_col, cleaned), temp_col, ["text", "n_words", "n_removed"]
    )


def _text_key_columns() -> dict[str, Column]:
    return {"doc_id": col("doc_id").cast("long"), "version": F.hash("text")}


def _repeats(docs: DataFrame, window: int, group_bytes: int) -> DataFrame:
    """Return possibly overlapping spans that cover exactly the repeated windows."""
    if not 1 <= window <= 10_000 or group_bytes < 1:
        raise ValueError("need a window of 1 to 10,000 words and a positive group size")
    keyed_docs = (
        docs.select("doc_id", "text")
        .where("doc_id IS NOT NULL")
        .withColumns(_text_key_columns())
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in group_shuffle_blocks(batches):
            yield from suffix_tree.find_group_matches(
                *decode_shuffle_blocks(group), window
            )
            release_memory()

    blocks = partition_suffixes(keyed_docs, window, group_bytes)
    matches = checkpoint_to_parquet(
        blocks.mapInArrow(
            search_partition, from_arrow_schema(suffix_tree.MATCH_SCHEMA)
        ),
        "repeats",
    )

    # Each part of a split subtree emits its local first occurrences. All but the earliest are repeats.
    window_spec = Window.partitionBy("words").orderBy("doc_id", "version", "start")
    repeat_columns = {
        "source_doc_id": first("doc_id").over(window_spec),
        "source_start": first("start").over(window_spec),
        "is_repeat": row_number().over(window_spec) > 1,
    }
    cross_group_repeats = (
        matches.where("words IS NOT NULL")
        .withColumns(repeat_columns)
        .where("is_repeat")
    )
    return (
        matches.where("words IS NULL")
        .unionByName(cross_group_repeats.drop("is_repeat"))
        .drop("words")
    )


def _remove_word_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove each text's ``spans``, given as flattened start/end pairs of disjoint word ranges."""
    words = Words.of(texts)
    text_indices = np.repeat(
        np.arange(len(texts)), spans.value_lengths().fill_null(0).to_numpy() // 2
    )
    span_starts, span_ends = (
        spans.flatten().to_numpy().reshape(-1, 2).T + words.edges[text_indices]
    )
    text_ends = words.offsets[1:] - 1
    byte_starts = words.starts[span_starts]
    n_bytes = (
        np.minimum(
            np.append(words.starts, len(words.data))[span_ends], text_ends[text_indices]
        )
        - byte_starts
    )

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, values, len(texts)).astype(np.int64)

    remaining_bytes = np.delete(
        words.data, np.append(concat_ranges(byte_starts, n_bytes), text_ends)
    )
    cleaned_texts = to_binary_array(
        remaining_bytes,
        lengths_to_offsets(text_ends - words.offsets[:-1] - sum_per_text(n_bytes)),
    )
    columns = [
        pc.if_else(texts.is_valid(), cleaned_texts.cast(pa.string()), None),
        words.counts,
        sum_per_text(span_ends - span_starts),
    ]
    return pa.StructArray.from_arrays(columns, ["text", "n_words", "n_removed"])
