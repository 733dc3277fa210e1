"""Word shingling and MinHash LSH banding (Broder, 1997; Indyk and Motwani, STOC 1998)."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from fleetlife.llm.batches import lengths_to_offsets
from fleetlife.llm.words import Words, extend_hashes, window_hashes, sliding_windows


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of 64-bit hashes of all ``width``-word shingles, and per-text offsets.

    A text with fewer than ``width`` words, even an empty one, is padded to a single shingle.
    """
    words = Words.of(texts)
    padding = np.maximum(width - words.counts, 0)
    padded = np.insert(words.hashes(), np.repeat(words.edges[1:], padding), 0)
    starts, _ = sliding_windows(lengths_to_offsets(words.counts + padding), width)
    return window_hashes(padded, starts, width), lengths_to_offsets(
        words.counts + padding - width + 1
    )


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the distinct shingle hashes of each text. See :func:`hash_shingles`."""
    hashes, offsets = hash_shingles(texts, width)
    return [
        np.unique_counts(hashes[start:end]).values for start, end in pairwise(offsets)
    ]


@dataclass(frozen=True)
class Banding:
    """LSH parameters that split a MinHash signature into ``n_bands`` bands of ``n_rows`` hashes.

    Two texts are a candidate pair if all hashes match in at least one band.
    """

    n_bands: int
    n_rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> Banding:
        """Return the most selective banding that reaches ``recall`` at similarity ``threshold``."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError("need 0 < threshold <= 1 and 0 < recall < 1")
        if threshold == 1:
            return cls(1, max_hashes)
        for n_rows in range(max_hashes, 0, -1):
            if cls(max_hashes // n_rows, n_rows).recall(threshold) >= recall:
                return cls(
                    math.ceil(math.log1p(-recall) / math.log1p(-(threshold**n_rows))),
                    n_rows,
                )
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}"
        )

    def recall(self, similarity: float) -> float:
        """Return the probability that a pair with this Jaccard similarity becomes a candidate."""
        return 1 - (1 - similarity**self.n_rows) ** self.n_bands

    def band_hashes(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute a text-by-band hash matrix from the output of :func:`hash_shingles`.

        Each hash is seeded with its band index, so different bands hash differently.
        """
        # Multiplying by an odd number permutes the odd 32-bit numbers.
        odd_hashes = (hashes >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        permuted = np.empty_like(odd_hashes)
        signatures = np.empty((self.n_rows * self.n_bands, len(offsets) - 1), np.uint64)
        for index in range(len(signatures)):
            factor = np.uint32(xxhash.xxh32_intdigest(b"minhash", seed=index) | 1)
            signatures[index] = np.minimum.reduceat(
                np.multiply(odd_hashes, factor, out=permuted), offsets[:-1]
            )

        bands = np.arange(self.n_bands, dtype=np.uint64)[:, None] << np.uint64(32)
        for row in signatures.reshape(self.n_rows, self.n_bands, -1):
            bands = extend_hashes(bands, row)
        return bands.T.astype(np.int64)
