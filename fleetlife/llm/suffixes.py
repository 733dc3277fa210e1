"""Partition a corpus's word suffixes by variable-length prefix into groups that fit in memory.

This is the vertical partitioning of ERA (Mansour et al., VLDB 2011): a prefix shared by too many
suffixes is repeatedly extended by one word, and the resulting subtrees are packed into groups
small enough for one task.

No task holds the whole corpus, so each suffix must be shuffled with its words. The tree is *sparse*
to limit shuffle size. Each window's *anchor* is its minimizer (Roberts et al., 2004): the position
at which the *head*, a short word n-gram, has the smallest hash. Equal windows select the same
anchor, so indexing only the suffixes at anchors misses no repeats. Adjacent windows usually share
an anchor, so only about one suffix in eight is needed, each with an *excerpt* covering its windows.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright

from fleetlife.functions.values import aliased_columns
from fleetlife.llm.batches import lengths_to_offsets, split_text_batches
from fleetlife.llm.words import (
    Words,
    extend_hashes,
    leftmost_minima,
    prefix_hashes,
    sliding_windows,
)
from fleetlife.plans import sizing

# Location record of a suffix: its start position, the number of excerpt words before and from that
# position, and whether suffixes with the same head are split across groups.
PLACE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("version", "<i4"),
        ("anchor", "<i4"),
        ("behind", "<i2"),
        ("ahead", "<i2"),
        ("is_split", "?"),
    ]
)

# When several groups share a shuffle block, each suffix also records its target group and its
# excerpt length in bytes.
_ROUTED = np.dtype([("place", PLACE), ("group", "<i4"), ("n_bytes", "<i4")])

_PARCEL = "group int, places binary, excerpts binary"

_SLICE_BYTES = 1 << 22

# Splitting an input slice into more blocks than this makes them too small to compress well.
_MAX_OWN_PARCELS = 1024

# Per-suffix overhead counted toward a group's size, in addition to the excerpt bytes.
_SUFFIX_BYTES = 64

# Limit each subtree to 1/N of a group so that hash partitioning produces balanced groups.
_SUBTREES_PER_GROUP = 8

# Prefix sizes are quantized to 1/N of the maximum subtree size to avoid shuffling rare prefixes.
_UNITS_PER_SUBTREE = 32

# Heavy prefixes whose keys share this many leading bits are broadcast as one key range, which caps
# the broadcast at 48 MB. A false positive (a light prefix in a range) only causes an extra split.
_RANGE_BITS = 21


def head_word_count(window: int) -> int:
    """Return the number of words hashed to select an anchor, also the maximum prefix length."""
    return max(window // 4, 1)


@dataclass(frozen=True)
class Suffixes:
    """The anchored suffixes of a batch of texts. Positions are word indices within the batch."""

    words: Words
    owners: np.ndarray
    firsts: np.ndarray
    anchors: np.ndarray
    ends: np.ndarray
    prefixes: list[np.ndarray]

    @classmethod
    def of(cls, texts: pa.Array, window: int) -> Suffixes:
        words = Words.of(texts)
        head = head_word_count(window)
        hashes = words.hashes()
        starts, text_indices = sliding_windows(words.edges, window)
        head_hashes = np.zeros(max(len(hashes) - head + 1, 0), np.uint64)
        for step in range(head):
            head_hashes = extend_hashes(
                head_hashes, hashes[step : step + len(head_hashes)]
            )
        minimizers = leftmost_minima(head_hashes, window - head + 1)[starts]
        first_windows = np.flatnonzero(np.diff(minimizers, prepend=-1))
        last_windows = np.flatnonzero(np.diff(minimizers, append=-1))
        anchors = minimizers[first_windows]
        prefixes = list(prefix_hashes(hashes, anchors, head))
        return cls(
            words,
            text_indices[first_windows],
            starts[first_windows],
            anchors,
            starts[last_windows] + window,
            prefixes,
        )

    def excerpt_bytes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each excerpt's start and end in ``words.data``, including one trailing separator."""
        return self.words.starts[self.firsts], self.words.ends[self.ends - 1] + 1

    def prefix_keys(self) -> list[np.ndarray]:
        """Return the hash keys for each prefix length. Only full-head keys are negative."""
        *shorter_keys, head_keys = (
            (hashes >> np.uint64(1)).view(np.int64) for hashes in self.prefixes
        )
        return [*shorter_keys, ~head_keys]

    def weights(self) -> np.ndarray:
        starts, ends = self.excerpt_bytes()
        return ends - starts + _SUFFIX_BYTES


def partition_suffixes(docs: DataFrame, window: int, group_bytes: int) -> DataFrame:
    """Partition suffixes into shuffle blocks, given rows of ``doc_id``, ``version`` and ``text``.

    Each block has a ``group`` and the compressed ``places`` and ``excerpts`` of its suffixes.
    Suffixes with the same head go to the same group, and each group holds about ``group_bytes``.
    The exception is a skewed head, such as one from a passage in a third of all documents. Its
    suffixes are flagged and salted across as many groups as needed.

    A group's blocks are contiguous within one partition. When there are many groups, those bound
    for the same partition share blocks and are separated after the shuffle. This takes a single
    shuffle whose block count does not grow with the number of groups.
    """
    spark = docs.sparkSession
    n_tasks = sizing.parallelism(docs.sparkSession)
    total_bytes, heavy = _find_heavy_prefixes(
        docs, window, group_bytes // _SUBTREES_PER_GROUP
    )
    n_groups = max(math.ceil(total_bytes / group_bytes), n_tasks)
    needs_routing = n_groups > max(n_tasks, _MAX_OWN_PARCELS)
    heavy_broadcast = spark.sparkContext.broadcast(heavy)

    def assign_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, _SLICE_BYTES):
            suffixes = Suffixes.of(batch["text"], window)
            locations = _get_suffix_locations(batch, suffixes)
            subtree_hashes, locations["is_split"] = _assign_subtrees(
                suffixes, locations, heavy_broadcast.value
            )
            group_ids = (subtree_hashes % np.uint64(n_groups)).astype(np.int32)
            starts, ends = suffixes.excerpt_bytes()
            if needs_routing:
                locations = _build_routing_records(locations, group_ids, ends - starts)
                group_ids = group_ids % n_tasks
            yield _build_shuffle_blocks(
                suffixes.words.data.tobytes(), starts, ends, locations, group_ids
            )

    def split_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_blocks = _iter_rows(batches)
        while True:
            record_bytes, excerpts = _decompress_blocks(
                input_blocks, max(group_bytes, _SLICE_BYTES)
            )
            if not record_bytes:
                return
            records = np.frombuffer(record_bytes, _ROUTED)
            offsets = lengths_to_offsets(records["n_bytes"])
            yield _build_shuffle_blocks(
                bytes(excerpts),
                offsets[:-1],
                offsets[1:],
                records["place"],
                records["group"],
            )

    blocks = docs.mapInArrow(assign_groups, _PARCEL).repartitionById(n_tasks, "group")
    group_blocks = (
        blocks.mapInArrow(split_by_group, _PARCEL) if needs_routing else blocks
    )
    return group_blocks.sortWithinPartitions("group")


def group_shuffle_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterator[dict]]:
    """Yield an iterator of blocks for each group in a partition of :func:`partition_suffixes`."""
    return (blocks for _, blocks in groupby(_iter_rows(batches), itemgetter("group")))


def decode_shuffle_blocks(blocks: Iterable[dict]) -> tuple[np.ndarray, pa.Array]:
    """Decode a group's blocks into suffix locations and excerpt words, in matching order."""
    locations, excerpts = _decompress_blocks(blocks)
    text = pa.array([excerpts], pa.large_binary())
    excerpts.clear()
    return np.frombuffer(locations, PLACE), Words.of(text).as_array()


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _decompress_blocks(
    blocks: Iterable[dict], target_bytes: float = math.inf
) -> tuple[bytearray, bytearray]:
    """Decompress blocks into locations and excerpts until the excerpts reach ``target_bytes``."""
    decompress = zstandard.ZstdDecompressor().decompress
    locations, excerpts = bytearray(), bytearray()
    for block in blocks:
        locations += decompress(block["places"])
        excerpts += decompress(block["excerpts"])
        if len(excerpts) >= target_bytes:
            break
    return locations, excerpts


def _find_heavy_prefixes(
    docs: DataFrame, window: int, subtree_bytes: int
) -> tuple[int, np.ndarray]:
    """Return the total size of all suffixes and sorted key ranges covering all heavy prefixes.

    Each range has a minimum key, a maximum key and the largest number of subtrees needed by any of
    its prefixes. Sizes for all prefix lengths are estimated in one pass and only affect partitioning.
    """
    unit_bytes = max(subtree_bytes // _UNITS_PER_SUBTREE, 1)

    def estimate_prefix_sizes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            suffixes = Suffixes.of(batch["text"], window)
            weights = suffixes.weights()
            root = {
                "prefix": pa.nulls(1, pa.int64()),
                "units": [-(-weights.sum() // unit_bytes)],
            }
            yield pa.record_batch(root)
            for keys in suffixes.prefix_keys():
                prefixes, inverse = np.unique(keys, return_inverse=True)
                # Carry each prefix's rounding remainder over to the next prefix.
                cumulative_units = (
                    np.cumsum(np.bincount(inverse, weights)).astype(np.int64)
                    // unit_bytes
                )
                units = np.diff(cumulative_units, prepend=0)
                yield pa.record_batch({"prefix": prefixes, "units": units}).filter(
                    units > 0
                )

    range_stats = (
        docs.select("text")
        .mapInArrow(estimate_prefix_sizes, "prefix long, units long")
        .groupBy("prefix")
        .agg(F.sum("units").alias("units"))
        .filter(col("prefix").isNull() | (col("units") > _UNITS_PER_SUBTREE))
        .groupBy(shiftright("prefix", 64 - _RANGE_BITS))
        .agg(
            *aliased_columns(
                lowest="min(prefix)", highest="max(prefix)", units="max(units)"
            )
        )
        .toArrow()
    )
    total_bytes = range_stats["units"].to_numpy().max(initial=0) * unit_bytes
    heavy = range_stats.drop_null().sort_by("lowest")
    n_splits = -(-heavy["units"].to_numpy() // _UNITS_PER_SUBTREE)
    return int(total_bytes), np.array(
        [heavy["lowest"], heavy["highest"], n_splits], np.int64
    )


def _get_suffix_locations(batch: pa.RecordBatch, suffixes: Suffixes) -> np.ndarray:
    locations = np.zeros(len(suffixes.anchors), PLACE)
    locations["doc_id"] = batch["doc_id"].to_numpy()[suffixes.owners]
    locations["version"] = batch["version"].to_numpy()[suffixes.owners]
    locations["anchor"] = suffixes.anchors - suffixes.words.edges[suffixes.owners]
    locations["behind"] = suffixes.anchors - suffixes.firsts
    locations["ahead"] = suffixes.ends - suffixes.anchors
    return locations


def _assign_subtrees(
    suffixes: Suffixes, places: np.ndarray, heavy: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each suffix's shortest non-heavy prefix and a mask of suffixes with none.

    Suffixes whose prefixes are all heavy get a salted hash of their head instead.
    """
    subtree_hashes = np.empty(len(places), np.uint64)
    pending = np.arange(len(places))
    min_keys, max_keys, n_splits = heavy
    for hashes, keys in zip(suffixes.prefixes, suffixes.prefix_keys()):
        subtree_hashes[pending] = hashes[pending]
        range_indices = np.searchsorted(max_keys, keys[pending])
        is_heavy = range_indices < np.searchsorted(
            min_keys, keys[pending], side="right"
        )
        pending = pending[is_heavy]
        range_indices = range_indices[is_heavy]

    salts = np.zeros(len(pending), np.uint64)
    for field in ("doc_id", "anchor"):
        salts = extend_hashes(salts, places[field][pending].astype(np.uint64))
    subtree_hashes[pending] += salts % n_splits[range_indices].astype(np.uint64)
    return subtree_hashes, np.bincount(pending, minlength=len(places)) > 0


def _build_routing_records(
    places: np.ndarray, group_ids: np.ndarray, n_bytes: np.ndarray
) -> np.ndarray:
    records = np.empty(len(places), _ROUTED)
    records["place"], records["group"], records["n_bytes"] = places, group_ids, n_bytes
    return records


def _build_shuffle_blocks(
    data: bytes,
    starts: np.ndarray,
    ends: np.ndarray,
    places: np.ndarray,
    group_ids: np.ndarray,
) -> pa.RecordBatch:
    """Build one compressed block per group from its suffix locations and byte ranges of ``data``."""
    compress = zstandard.ZstdCompressor(level=1).compress
    order = np.argsort(group_ids, kind="stable")
    unique_groups, offsets = np.unique(group_ids[order], return_index=True)
    group_rows = [order[start:end] for start, end in pairwise([*offsets, len(order)])]

    def concat_excerpts(rows: np.ndarray) -> bytes:
        return b"".join(
            [
                data[start:end]
                for start, end in zip(starts[rows].tolist(), ends[rows].tolist())
            ]
        )

    return pa.record_batch(
        {
            "group": unique_groups,
            "places": pa.array(
                [compress(places[rows].tobytes()) for rows in group_rows], pa.binary()
            ),
            "excerpts": pa.array(
                [compress(concat_excerpts(rows)) for rows in group_rows], pa.binary()
            ),
        }
    )
