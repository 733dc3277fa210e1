"""Vectorized word splitting and hashing for batches of texts, using flat arrays."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from fleetlife.llm.batches import (
    to_binary_array,
    to_byte_buffer,
    lengths_to_offsets,
    concat_ranges,
)

# 2^64 divided by the golden ratio, the usual odd multiplier for hashing.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """Word boundaries for a batch of texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` has words ``edges[t]:edges[t+1]``.
    ``data`` holds the texts' bytes with a space after each; text ``t`` starts at ``offsets[t]``.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    edges: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        data, offsets = to_byte_buffer(texts)
        data = np.insert(data, offsets[1:], ord(" "))
        offsets = offsets + np.arange(len(offsets))
        boundaries = np.flatnonzero(np.diff(is_space(data), prepend=True))
        starts, ends = boundaries[0::2], boundaries[1::2]
        return cls(data, offsets, starts, ends, np.searchsorted(starts, offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.edges)

    def as_array(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        return to_binary_array(
            self.data[~is_space(self.data)], lengths_to_offsets(self.ends - self.starts)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        encoded = self.as_array().dictionary_encode()
        distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct_words),
            np.uint64,
            len(distinct_words),
        )
        return hashes[encoded.indices.to_numpy()]


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes that delimit words."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def extend_hashes(hashes: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Return the updated hashes after appending one item to each sequence."""
    mixed = (hashes ^ items) * _GOLDEN_RATIO_64
    return mixed ^ (mixed >> np.uint64(32))


def prefix_hashes(
    word_hashes: np.ndarray, starts: np.ndarray, window_size: int
) -> Iterator[np.ndarray]:
    """Yield the word n-gram hashes at each start index, for n from 1 to ``window_size``."""
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(window_size):
        hashes = extend_hashes(hashes, word_hashes[offset:][starts])
        yield hashes


def window_hashes(
    word_hashes: np.ndarray, starts: np.ndarray, window_size: int
) -> np.ndarray:
    """Hash the ``window_size`` consecutive words at each start index."""
    *_, hashes = prefix_hashes(word_hashes, starts, window_size)
    return hashes


def leftmost_minima(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of each sliding window's leftmost minimum, comparing the upper 32 bits."""
    index_mask = np.uint64(0xFFFFFFFF)
    packed_keys = (hashes & ~index_mask) | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        packed_keys = np.minimum(packed_keys[:-step], packed_keys[step:])
        span += step
    return (packed_keys & index_mask).astype(np.int64)


def sliding_windows(
    text_offsets: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start word index and text index of every window that fits within one text."""
    counts = np.maximum(np.diff(text_offsets) - window_size + 1, 0)
    return concat_ranges(text_offsets[:-1], counts), np.repeat(
        np.arange(len(counts)), counts
    )


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking positions covered by any of the half-open ranges."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0
