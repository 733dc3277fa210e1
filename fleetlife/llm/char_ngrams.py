"""Hashed character n-grams of a batch of texts, as a sparse matrix of counts."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlife.llm.batches import lengths_to_offsets, split_text_batches

# Small slices keep a batch's n-grams in the CPU cache during sorting.
SLICE_BYTES = 1 << 16

# Longer texts are hashed in segments of this many characters, and the counts are summed.
_SEGMENT_CHARS = 1 << 19

# A task flushes its counters at this limit, regardless of the number of labels.
_MAX_COUNTERS = 1 << 23

# 2^32 divided by the golden ratio, the usual odd multiplier for hashing.
_GOLDEN = np.uint32(0x9E3779B1)


class SparseCounts(NamedTuple):
    """A texts-by-buckets count matrix in coordinate (COO) format, sorted by row, then bucket."""

    rows: np.ndarray
    buckets: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class CharNgrams:
    """N-grams of ``shortest`` to ``longest`` code points, hashed into ``2 ** bits`` buckets.

    Texts are lowercased and padded with a space on each side. Characters in ``blanks`` are
    replaced with spaces, and consecutive spaces are collapsed.
    """

    shortest: int
    longest: int
    bits: int
    blanks: str = "\t\n\v\f\r"

    def __post_init__(self) -> None:
        if not (1 <= self.shortest <= self.longest and 1 <= self.bits <= 24):
            raise ValueError("need 1 <= shortest <= longest and 1 <= bits <= 24")
        if not self.blanks.isascii():
            raise ValueError("blanks must be ASCII characters")

    @property
    def n_buckets(self) -> int:
        return 1 << self.bits

    def count(self, texts: pa.Array) -> SparseCounts:
        """Count n-grams per text and hash bucket."""
        points, offsets = self._code_points(texts)
        dtype = np.min_scalar_type(max(len(texts) << self.bits, 1 << 16))
        rows = np.repeat(
            np.arange(len(texts), dtype=dtype) << self.bits, np.diff(offsets)
        )
        cells, counts = self._count_segment(points, rows, 0)
        for start in range(_SEGMENT_CHARS, len(points), _SEGMENT_CHARS):
            segment_cells, segment_counts = self._count_segment(points, rows, start)
            cells, inverse = np.unique(
                np.append(cells, segment_cells), return_inverse=True
            )
            counts = np.bincount(inverse, np.append(counts, segment_counts)).astype(
                np.int64
            )
        cells = cells.astype(np.intp)
        return SparseCounts(cells >> self.bits, cells & (self.n_buckets - 1), counts)

    def count_by_label(
        self, examples: DataFrame, once_per_text: bool = False
    ) -> DataFrame:
        """Aggregate n-gram counts by integer ``label`` into ``(label, bucket, n)`` rows."""

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals: dict[int, np.ndarray] = {}
            for batch in split_text_batches(batches, SLICE_BYTES):
                rows, buckets, counts = self.count(batch["text"])
                offsets = np.searchsorted(rows, np.arange(len(batch) + 1))
                for label, start, end in zip(
                    batch["label"].to_pylist(), offsets, offsets[1:]
                ):
                    if label not in totals:
                        if len(totals) >= max(2, _MAX_COUNTERS >> self.bits):
                            yield from _flush_counts(totals)
                        totals[label] = np.zeros(self.n_buckets, np.int64)
                    totals[label][buckets[start:end]] += (
                        1 if once_per_text else counts[start:end]
                    )
            yield from _flush_counts(totals)

        schema = "label int, bucket int, n long"
        partial_counts = examples.select("label", "text").mapInArrow(
            count_partition, schema
        )
        return partial_counts.groupBy("label", "bucket").agg(F.sum("n").alias("n"))

    def _code_points(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        blanks_to_spaces = bytes.maketrans(
            self.blanks.encode(), b" " * len(self.blanks)
        )
        lowercased = (
            pc.utf8_lower(texts.fill_null("")).cast(pa.large_binary()).to_pylist()
        )
        padded = [
            f" {text.translate(blanks_to_spaces).decode()} " for text in lowercased
        ]
        points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
        offsets = lengths_to_offsets(np.array([len(text) for text in padded], np.int64))
        is_space = points == ord(" ")
        is_repeat = is_space & np.roll(is_space, 1)
        is_repeat[offsets[:-1]] = False
        return points[~is_repeat], offsets - np.searchsorted(
            np.flatnonzero(is_repeat), offsets
        )

    def _count_segment(
        self, points: np.ndarray, rows: np.ndarray, start: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flat matrix indices and counts for the n-grams that start in one segment."""
        segment = slice(start, start + _SEGMENT_CHARS + self.longest - 1)
        points, rows = points[segment], rows[segment]
        hashes = np.full(min(len(points), _SEGMENT_CHARS), _GOLDEN)
        cells = []
        for step in range(self.longest):
            n = len(points[step : step + len(hashes)])
            hashes = (
                hashes[:n] ^ (hashes[:n] >> 15) ^ points[step : step + n]
            ) * _GOLDEN
            if step + 1 >= self.shortest:
                within_text = rows[:n] == rows[step : step + n]
                cells.append((rows[:n] | (hashes >> (32 - self.bits)))[within_text])
        return np.unique(np.concatenate(cells), return_counts=True)


def _flush_counts(totals: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    while totals:
        label, counts = totals.popitem()
        buckets = np.flatnonzero(counts).astype(np.int32)
        labels = np.full(len(buckets), label, np.int32)
        yield pa.record_batch(
            {"label": labels, "bucket": buckets, "n": counts[buckets]}
        )
