"""Harmonic bin packing of documents into training sequences (Lee and Lee, JACM 1985).

Documents are split into pieces. A piece with a length in ``(capacity / (k + 1), capacity / k]``
belongs to size class ``k``. Any ``k`` pieces of that class fit in one sequence, so workers can fill
sequences by count, without checking lengths or coordinating with each other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    count,
    expr,
    lit,
    pmod,
    rank,
    row_number,
    rpad,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from fleetlife.llm.batches import to_binary_array, concat_ranges, split_text_batches
from fleetlife.llm.prefix_sums import with_prefix_sum
from fleetlife.llm.tokenizer import SLICE_BYTES, Vocabulary
from fleetlife.plans.checkpoints import checkpoint_to_parquet

_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, size_class long, ids binary"
)

# Each size class is hash-partitioned into buckets (lanes) of about this many pieces. Each lane is
# packed independently and leaves at most one sequence incomplete.
_PIECES_PER_LANE = 256


@dataclass(frozen=True)
class HarmonicClasses:
    """Size classes for sequences of ``capacity`` tokens. The last also holds all shorter pieces.

    A document's final piece is split repeatedly while it would leave more than ``max_slack`` of
    its allotted tokens unused. This reduces padding from about 10% to about 1%, at the cost of one
    more piece per document. Set ``max_slack=capacity`` to split documents only where required.
    """

    capacity: int = 1024
    n_classes: int = 20
    max_slack: int = 24

    def __post_init__(self) -> None:
        if self.capacity < 1 or self.n_classes < 1 or self.max_slack < 0:
            raise ValueError("need a capacity and a class, and no negative slack")

    def of(self, lengths: np.ndarray) -> np.ndarray:
        """Return the size class of each length, i.e. the number of such pieces per sequence."""
        return np.minimum(self.capacity // lengths, self.n_classes)

    def cut(self, doc_offsets: np.ndarray) -> np.ndarray:
        """Split the documents delimited by ``doc_offsets`` and return the piece offsets."""
        n_full, remainders = np.divmod(np.diff(doc_offsets), self.capacity)
        relative_offsets = concat_ranges(np.ones_like(n_full), n_full) * self.capacity
        split_points = [
            doc_offsets,
            np.repeat(doc_offsets[:-1], n_full) + relative_offsets,
        ]
        ends = doc_offsets[1:]
        ends = ends[remainders > 0]
        remainders = remainders[remainders > 0]
        while len(remainders):
            size_classes = self.of(remainders)
            slack = self.capacity // size_classes - remainders
            needs_split = (slack > self.max_slack) & (size_classes < self.n_classes)
            ends = ends[needs_split]
            remainders = (remainders - self.capacity // (size_classes + 1))[needs_split]
            split_points.append(ends - remainders)
        return np.unique(np.concatenate(split_points))


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    size_classes: HarmonicClasses = HarmonicClasses(),
    digest: Callable[[pa.Array], pa.Array] | None = None,
) -> DataFrame:
    """Tokenize ``docs``, split them into pieces and assign each piece a position in a sequence.

    Returns one row per piece with ``doc_id``, its ``start`` and ``length`` within the document's
    ``doc_tokens`` tokens, ``sequence_id`` and ``offset`` (both contiguous from 0), and the token
    ``ids`` as bytes in the vocabulary's dtype. The result is independent of input partitioning.

    A null or empty text yields one piece containing only the end token. Rows with a null or
    duplicate id are packed too; ``copy`` numbers identical pieces of duplicate rows from 0.

    To plan or audit a packing, pass a ``digest`` function that maps each piece's ``ids`` to a
    64-bit integer. A ``digest`` column then replaces ``ids``, so no tokens are stored or shuffled.
    """
    payload_col, schema = (
        ("digest", f"{_PIECE_SCHEMA}, digest long")
        if digest
        else ("ids", _PIECE_SCHEMA)
    )

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, SLICE_BYTES):
            piece_batch = _split_into_pieces(batch, vocabulary, size_classes)
            yield (
                piece_batch.append_column("digest", digest(piece_batch["ids"]))
                if digest
                else piece_batch
            )

    pieces = docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        tokenize_and_split, schema
    )
    piece_hash = xxhash64("doc_id", "start", "ids").alias("draw")
    hashed_df = pieces.select(
        "doc_id", "start", "length", "doc_tokens", "size_class", payload_col, piece_hash
    )
    bucketed_df = _with_lanes(checkpoint_to_parquet(hashed_df, "pieces"))

    lane_keys = ["size_class", "lane"]
    lane_window = Window.partitionBy(*lane_keys).orderBy("draw", "doc_id", "start")
    sequence_window = Window.partitionBy(*lane_keys, "sequence_id").orderBy("place")
    return (
        bucketed_df.join(_compute_lane_offsets(bucketed_df), lane_keys)
        .withColumn("place", row_number().over(lane_window) - 1)
        .withColumn("copy", row_number().over(lane_window) - rank().over(lane_window))
        .withColumn("sequence_id", expr("first_sequence + place DIV size_class"))
        .withColumn("offset", F.sum("length").over(sequence_window) - col("length"))
        .select(
            "doc_id",
            "copy",
            "start",
            "length",
            "doc_tokens",
            "sequence_id",
            "offset",
            payload_col,
        )
    )


def assemble_sequences(
    pieces: DataFrame, vocabulary: Vocabulary, capacity: int, pad_id: int
) -> DataFrame:
    """Return one row per sequence with ``n_tokens``, piece ``offsets`` and padded token ``ids``."""
    padding = lit(np.array(pad_id, vocabulary.dtype).tobytes())
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
    )
    token_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("offsets"),
        rpad(token_ids, capacity * vocabulary.dtype.itemsize, padding).alias("ids"),
    )


def _split_into_pieces(
    batch: pa.RecordBatch, vocabulary: Vocabulary, size_classes: HarmonicClasses
) -> pa.RecordBatch:
    token_ids, doc_offsets = vocabulary.encode(batch["text"])
    piece_offsets = size_classes.cut(doc_offsets)
    doc_indices = np.searchsorted(doc_offsets, piece_offsets[:-1], side="right") - 1
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_indices),
            "start": piece_offsets[:-1] - doc_offsets[doc_indices],
            "length": np.diff(piece_offsets),
            "doc_tokens": np.diff(doc_offsets)[doc_indices],
            "size_class": size_classes.of(np.diff(piece_offsets)),
            "ids": to_binary_array(token_ids, piece_offsets).cast(pa.binary()),
        }
    )


def _with_lanes(pieces: DataFrame) -> DataFrame:
    """Add ``lane``, a hash bucket within each size class. Larger classes get more lanes.

    The lane counts have only one row per size class, so they are safe to broadcast.
    """
    n_lanes = ceil(count("*") / _PIECES_PER_LANE).alias("n_lanes")
    lane_counts = pieces.groupBy("size_class").agg(n_lanes)
    joined_df = pieces.join(broadcast(lane_counts), "size_class")
    return joined_df.withColumn("lane", pmod("draw", "n_lanes"))


def _compute_lane_offsets(pieces: DataFrame) -> DataFrame:
    """Compute each lane's ``first_sequence``, the number of sequences in all preceding lanes."""
    n_sequences = ceil(count("*") / col("size_class")).alias("n_sequences")
    lanes = pieces.groupBy("size_class", "lane").agg(n_sequences)
    lane_range = struct("size_class", shiftright("lane", 12).alias("lanes"))
    return with_prefix_sum(
        lanes, "first_sequence", col("n_sequences"), lit(0), [lane_range], [col("lane")]
    )
