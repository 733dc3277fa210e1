"""Per-document word, symbol and repetition counts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetlife.functions.values import unique_column_name
from fleetlife.llm.batches import to_binary_array, map_texts, segment_sums
from fleetlife.llm.documents import flatten_struct
from fleetlife.llm.words import (
    Words,
    coverage_mask,
    extend_hashes,
    is_space,
    window_hashes,
    sliding_windows,
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_capitals",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add the following counts over the full ``text``. All are 0 for null or empty text.

    * ``n_words`` and ``word_chars``: words and the code points they contain.
    * ``n_symbols`` and ``n_capitals``: characters in ``#*$%&|<>`` and in A-Z, respectively.
    * ``n_lines`` and ``n_dup_lines``: non-blank lines and those that duplicate an earlier line.
    * ``n_repeat_words``: words covered by repeated 5-grams, including the first occurrence.
    """
    temp_col = unique_column_name(docs, "_statistics")
    schema = ", ".join(f"{statistic} long" for statistic in STATISTICS)
    return flatten_struct(
        docs.withColumn(temp_col, map_texts(_compute_statistics, schema)),
        temp_col,
        STATISTICS,
    )


def _compute_statistics(texts: pa.Array) -> pa.Array:
    words = Words.of(texts)
    data = words.data

    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(mask, words.offsets[:-1], dtype=np.int64)

    is_char_start = (data & 0xC0) != 0x80
    columns = [
        words.counts,
        count_per_text(is_char_start & ~is_space(data)),
        count_per_text(np.isin(data, np.frombuffer(SYMBOLS, np.uint8), kind="sort")),
        count_per_text((data >= ord("A")) & (data <= ord("Z"))),
        *_count_lines(words),
        _count_repeated_words(words),
    ]
    return pa.StructArray.from_arrays(columns, STATISTICS)


def _count_lines(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's non-blank lines and how many of them duplicate an earlier line."""
    data = words.data.copy()
    data[words.offsets[1:] - 1] = ord("\n")
    line_offsets = np.concatenate([[0], np.flatnonzero(data == ord("\n")) + 1])
    line_ids = (
        to_binary_array(data, line_offsets).dictionary_encode().indices.to_numpy()
    )
    text_indices = np.searchsorted(words.offsets, line_offsets[:-1], side="right") - 1
    has_word = np.diff(np.searchsorted(words.starts, line_offsets)) > 0
    distinct_keys = np.unique((text_indices * len(line_offsets) + line_ids)[has_word])
    n_lines = np.bincount(text_indices[has_word], minlength=len(words.counts))
    return n_lines, n_lines - np.bincount(
        distinct_keys // len(line_offsets), minlength=len(n_lines)
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    starts, text_indices = sliding_windows(words.edges, REPEAT_WINDOW)
    hashes = window_hashes(words.hashes(), starts, REPEAT_WINDOW)
    per_text_hashes = extend_hashes(hashes, text_indices.astype(np.uint64))
    _, inverse, counts = np.unique(
        per_text_hashes, return_inverse=True, return_counts=True
    )
    repeat_starts = starts[counts[inverse] > 1]
    return segment_sums(
        coverage_mask(repeat_starts, repeat_starts + REPEAT_WINDOW, len(words.starts)),
        words.edges,
    )
