"""Sorted runs of byte strings with the longest common prefix (LCP) lengths of adjacent keys.

The LCP lengths serve two purposes. Runs are serialized with *front coding*, which omits the prefix
each key shares with its predecessor. Runs are also merged with a loser tree that resolves most
comparisons from the LCP lengths alone, and otherwise compares only the remaining suffixes
(Ng and Kakehi, 2008; Bingmann et al., 2017).
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain, compress, pairwise

import numpy as np
import zstandard

from fleetlife.llm.batches import lengths_to_offsets, uint64_windows

MAX_KEY_BYTES = 2**15 - 1

# Sentinel LCP for an exhausted run. It is negative, so the run loses every comparison.
_ENDED = -1


@dataclass(frozen=True)
class SortedRun:
    """Sorted distinct ``keys``, each with a row of ``values`` and an LCP length in ``shared``.

    Keys are deduplicated. ``twins`` holds the values of all entries whose key had a duplicate.
    """

    keys: list[bytes]
    shared: np.ndarray
    values: np.ndarray
    twins: np.ndarray

    @classmethod
    def sort(cls, keys: Sequence[bytes], values: np.ndarray) -> SortedRun:
        order, lcps = sort_keys(keys)
        return cls._folded(keys, values, order, lcps, values[:0])

    @classmethod
    def merge(cls, runs: Sequence[SortedRun]) -> SortedRun:
        keys = list(chain.from_iterable(run.keys for run in runs))
        run_lcps = np.concatenate([run.shared for run in runs]).tolist()
        offsets = lengths_to_offsets(np.array([len(run.keys) for run in runs])).tolist()
        order, lcps = loser_tree_merge(keys, run_lcps, offsets)
        values = np.concatenate([run.values for run in runs])
        duplicates = np.concatenate([run.twins for run in runs])
        return cls._folded(keys, values, order, np.array(lcps, np.int16), duplicates)

    def cut(self, splitters: Sequence[bytes]) -> list[SortedRun]:
        """Partition the run, starting a new range at each splitter. ``twins`` is split evenly."""
        offsets = [
            0,
            *(bisect_left(self.keys, splitter) for splitter in splitters),
            len(self.keys),
        ]
        partitions = []
        for (start, end), duplicates in zip(
            pairwise(offsets), np.array_split(self.twins, len(offsets) - 1)
        ):
            lcps = self.shared[start:end].copy()
            lcps[:1] = 0
            partitions.append(
                SortedRun(
                    self.keys[start:end], lcps, self.values[start:end], duplicates
                )
            )
        return partitions

    def encode(self) -> bytes:
        """Serialize the run with front coding and Zstandard compression."""
        suffixes = [key[lcp:] for key, lcp in zip(self.keys, self.shared.tolist())]
        counts = np.array([len(suffixes), len(self.twins)], "<i8")
        lengths = np.array([self.shared, [len(suffix) for suffix in suffixes]], "<i2")
        # Split the values into byte planes, which compress better.
        values = np.concatenate([self.values, self.twins])
        planes = values.view(np.uint8).reshape(-1, values.itemsize).T
        parts = [counts.tobytes(), lengths.tobytes(), planes.tobytes(), *suffixes]
        return zstandard.compress(b"".join(parts), 1)

    @classmethod
    def decode(cls, encoded: bytes, dtype: np.dtype) -> SortedRun:
        """Deserialize the output of :meth:`encode`, given the ``dtype`` of the values."""
        data = zstandard.decompress(encoded)
        n_keys, n_duplicates = np.frombuffer(data, "<i8", 2).tolist()
        lcps, suffix_lengths = (
            np.frombuffer(data, "<i2", 2 * n_keys, 16).reshape(2, n_keys).copy()
        )
        planes_offset = 16 + 4 * n_keys
        n_bytes = (n_keys + n_duplicates) * dtype.itemsize
        planes = np.frombuffer(data, np.uint8, n_bytes, planes_offset).reshape(
            dtype.itemsize, -1
        )
        values = np.frombuffer(planes.T.tobytes(), dtype)
        bounds = pairwise(
            (planes_offset + n_bytes + lengths_to_offsets(suffix_lengths)).tolist()
        )
        key = b""
        keys = [
            key := key[:n] + data[start:end]
            for n, (start, end) in zip(lcps.tolist(), bounds)
        ]
        return cls(keys, lcps, values[:n_keys], values[n_keys:])

    @classmethod
    def _folded(
        cls,
        keys: Sequence[bytes],
        values: np.ndarray,
        order: list[int],
        lcps: np.ndarray,
        duplicates: np.ndarray,
    ) -> SortedRun:
        keys, values = [keys[index] for index in order], values[order]
        # In sorted order, a key that is a prefix of its predecessor must be equal to it.
        is_duplicate = lcps == _get_key_lengths(keys)
        is_duplicate[:1] = False
        has_duplicate = is_duplicate | np.roll(is_duplicate, -1)
        is_first = ~is_duplicate
        duplicates = np.concatenate([duplicates, values[has_duplicate]])
        return cls(
            list(compress(keys, is_first.tolist())),
            lcps[is_first],
            values[is_first],
            duplicates,
        )


def sort_keys(keys: Sequence[bytes]) -> tuple[list[int], np.ndarray]:
    """Return the indices that sort the keys, and the LCP array of the sorted keys."""
    order = sorted(range(len(keys)), key=keys.__getitem__)
    lengths = _get_key_lengths(keys)[order]
    blocks = uint64_windows(b"".join([keys[index] for index in order]))
    starts = lengths_to_offsets(lengths)
    lcps = np.zeros(len(keys), np.int64)
    max_lcps = np.minimum(lengths, np.roll(lengths, 1))
    tied = np.arange(1, len(keys))
    while len(tied):
        diff_bits = (
            blocks[starts[tied] + lcps[tied]] ^ blocks[starts[tied - 1] + lcps[tied]]
        )
        lcps[tied] += np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) // 8
        tied = tied[(diff_bits == 0) & (lcps[tied] < max_lcps[tied])]
    return order, np.minimum(lcps, max_lcps).astype(np.int16)


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Return the LCP length of two byte strings, assuming the first ``known`` bytes match."""
    if a[known : known + 1] != b[known : known + 1]:
        return known
    end = min(len(a), len(b))
    diff_bits = int.from_bytes(a[known:end]) ^ int.from_bytes(b[known:end])
    return end - (diff_bits.bit_length() + 7) // 8


def loser_tree_merge(
    keys: Sequence[bytes], lcps: list[int], edges: list[int]
) -> tuple[list[int], list[int]]:
    """Merge sorted runs delimited by ``edges``, returning order and LCPs like :func:`sort_keys`.

    Each tree node stores the loser of its comparison and the loser's LCP with the winner. The next
    key from the last winner's run visits exactly the nodes where that winner won, so all LCPs on
    its path are relative to the same key. The longer LCP wins without comparing any bytes.
    """
    n_runs = len(edges) - 1
    run_ids = np.repeat(np.arange(n_runs), np.diff(edges)).tolist()
    losers, loser_lcps = [None] * n_runs, [0] * n_runs

    def sift_up(run: int, index: int, known: int) -> tuple[int, int]:
        node = (n_runs + run) >> 1
        while node:
            if losers[node] is None:
                losers[node], loser_lcps[node] = index, known
                break
            loser_lcp = loser_lcps[node]
            if known < loser_lcp:
                index, known, losers[node], loser_lcps[node] = (
                    losers[node],
                    loser_lcp,
                    index,
                    known,
                )
            elif known == loser_lcp != _ENDED:
                key, loser_key = keys[index], keys[losers[node]]
                loser_lcps[node] = lcp = common_prefix(key, loser_key, known)
                if loser_key[lcp : lcp + 1] < key[lcp : lcp + 1]:
                    index, losers[node] = losers[node], index
            node >>= 1
        return index, known

    # Build the tree. The first key to reach a node stays there, so only the last call finds a winner.
    for run, (start, end) in enumerate(pairwise(edges)):
        winner, winner_lcp = sift_up(run, start, 0 if start < end else _ENDED)
    order, merged_lcps = [], []
    while winner_lcp != _ENDED:
        order.append(winner)
        merged_lcps.append(winner_lcp)
        run, next_idx = run_ids[winner], winner + 1
        winner, winner_lcp = sift_up(
            run, next_idx, lcps[next_idx] if next_idx < edges[run + 1] else _ENDED
        )
    return order, merged_lcps


def _get_key_lengths(keys: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(len, keys), np.int64, len(keys))
