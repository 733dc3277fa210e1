"""Utilities for processing Arrow text batches in slices to bound per-task memory usage."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 1 << 20

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession, size: str = "11m") -> None:
    """Lower the Arrow batch size from Spark's 64 MB default, unless it is already configured.

    Executors hold several off-heap copies of each batch. This setting does not affect results.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, size)


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Return contiguous slices whose total size, excluding the first item, is below ``limit``."""
    starts = np.flatnonzero(np.diff(np.cumsum(sizes) // limit, prepend=-1))
    return [
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    ]


def split_text_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about ``limit`` bytes of ``text``."""
    for batch in batches:
        yield from (
            batch[rows]
            for rows in slice_by_size(_estimate_text_sizes(batch["text"]), limit)
        )
        release_memory()


def map_texts(
    func: Callable[..., pa.Array],
    return_type: str,
    *extra_cols: Column,
    limit: int = SLICE_BYTES,
) -> Column:
    """Apply ``func(text, *extra_cols)`` as an Arrow UDF, about ``limit`` bytes at a time."""

    def apply_in_slices(texts: pa.Array, *columns: pa.Array) -> pa.Array:
        slices = slice_by_size(_estimate_text_sizes(texts), limit)
        results = [
            func(*(column[rows] for column in (texts, *columns))) for rows in slices
        ]
        release_memory()
        return pa.concat_arrays(results)

    return arrow_udf(apply_in_slices, return_type)("text", *extra_cols)


def release_memory() -> None:
    """Return unused memory to the OS, so reused workers do not stay at peak usage while idle."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _estimate_text_sizes(texts: pa.Array) -> np.ndarray:
    # Add a per-row overhead, since even an empty text takes space in the output.
    return pc.binary_length(texts).fill_null(0).to_numpy() + 64


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``texts`` and their ``len(texts) + 1`` offsets."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from ``values``, split at the given element ``offsets``."""
    byte_offsets = offsets.astype(np.int64) * values.itemsize
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def uint64_windows(data: bytes) -> np.ndarray:
    """Return the zero-padded little-endian uint64 at every byte offset, including the end."""
    return np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers or booleans between consecutive ``offsets``. Empty segments sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])
