"""Find repeats within one group of suffixes using the internal nodes of its suffix tree.

The leaves under an internal node share the path to that node as a common prefix. If the prefix is
at least ``head`` words long, the node is *deep* and the match is extended to the left for as long
as the leaves agree. Wherever the combined match reaches the window length, every leaf except the
earliest is a repeat of the earliest. Words are compared by value, not by hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetlife.llm.batches import (
    to_binary_array,
    to_byte_buffer,
    lengths_to_offsets,
    concat_ranges,
)
from fleetlife.llm.suffixes import head_word_count

# A match is the word range ``start:end`` of a document, plus either the location of an earlier
# occurrence or, if it must be resolved across groups, the ``words`` themselves.
MATCH_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "version": pa.int32(),
        "start": pa.int64(),
        "end": pa.int64(),
        "source_doc_id": pa.int64(),
        "source_start": pa.int64(),
        "words": pa.binary(),
    }
)

_PAD_WORD_ID = -1


@dataclass(frozen=True)
class Trie:
    """A compacted trie, stored as its sorted ``leaves`` and a longest common prefix (LCP) array.

    ``depths[i]`` is the LCP length of leaf ``i`` and the previous leaf. The leaves under a node
    therefore form a contiguous range in which every LCP is at least the node's depth.
    """

    leaves: np.ndarray
    depths: np.ndarray

    @classmethod
    def of(cls, sequences: np.ndarray) -> Trie:
        """Build a trie from a matrix of word IDs. Each row must end in ``_PAD_WORD_ID``."""
        leaves = np.argsort(
            sequences.view(f"S{sequences.shape[1] * sequences.itemsize}").ravel()
        )
        sorted_rows = sequences[leaves]
        is_branch = (sorted_rows[1:] != sorted_rows[:-1]) | (
            sorted_rows[1:] == _PAD_WORD_ID
        )
        return cls(leaves, np.append(0, is_branch.argmax(axis=1))[: len(leaves)])

    def nodes_at(self, depth: int) -> np.ndarray:
        """Return the ID of the first node at least ``depth`` deep on each sequence's path."""
        node_ids = np.empty(len(self.leaves), np.int64)
        node_ids[self.leaves] = np.cumsum(self.depths < depth)
        return node_ids


def find_group_matches(
    locations: np.ndarray, all_words: pa.Array, window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the repeats within a suffix group and the windows to be resolved across groups."""
    locations, words = _find_deep_leaves(locations, all_words, head_word_count(window))
    word_ids = words.indices.to_numpy()
    anchors = (
        lengths_to_offsets(locations["behind"] + locations["ahead"])[:-1]
        + locations["behind"]
    )
    forward_trie = Trie.of(_read_padded_words(word_ids, anchors, 1, locations["ahead"]))
    backward_trie = Trie.of(
        _read_padded_words(word_ids, anchors - 1, -1, locations["behind"])
    )

    # For the window starting ``shift`` words before each suffix, record the earlier matching suffix.
    n_shifts = window - head_word_count(window) + 1
    sources = np.full((len(locations), n_shifts), -1, np.int32)
    for shift in range(n_shifts):
        leaves = np.flatnonzero(
            (locations["behind"] >= shift) & (locations["ahead"] >= window - shift)
        )
        node_ids = forward_trie.nodes_at(window - shift) * (
            len(locations) + 1
        ) + backward_trie.nodes_at(shift)
        _, first_indices, inverse = np.unique(
            node_ids[leaves], return_index=True, return_inverse=True
        )
        earliest = leaves[first_indices]
        sources[leaves, shift] = earliest[inverse]
        sources[earliest, shift] = -1
        if len(unresolved := earliest[locations["is_split"][earliest]]):
            yield _build_unresolved_batch(
                locations[unresolved], shift, words, anchors[unresolved] - shift, window
            )
    yield _repeats(locations, sources, window)


def _find_deep_leaves(
    locations: np.ndarray, words: pa.Array, head: int
) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Return suffixes that may be under a deep node, in corpus order, with dictionary-encoded words.

    Most suffixes have a unique head, so they branch closer to the root and can be skipped.
    """
    lengths = locations["behind"] + locations["ahead"]
    excerpt_starts = lengths_to_offsets(lengths)[:-1]
    word_bytes, word_offsets = to_byte_buffer(words)
    head_offsets = word_offsets[
        (excerpt_starts + locations["behind"])[:, None] + [0, head]
    ].ravel()
    heads = to_binary_array(word_bytes, head_offsets).take(
        np.arange(0, len(head_offsets), 2)
    )
    head_ids = heads.dictionary_encode().indices.to_numpy()

    corpus_order = _get_corpus_order(locations)
    candidates = corpus_order[
        ((np.bincount(head_ids)[head_ids] > 1) | locations["is_split"])[corpus_order]
    ]
    return (
        locations[candidates],
        words.take(
            concat_ranges(excerpt_starts[candidates], lengths[candidates])
        ).dictionary_encode(),
    )


def _get_corpus_order(locations: np.ndarray) -> np.ndarray:
    """Return suffix indices in corpus order, deduplicating suffixes from duplicate document rows."""
    keys = [locations[field] for field in ("anchor", "version", "doc_id")]
    order = np.lexsort(keys)
    is_new_key = np.any([key[order[1:]] != key[order[:-1]] for key in keys], axis=0)
    return order[np.append(True, is_new_key)]


def _read_padded_words(
    word_ids: np.ndarray, positions: np.ndarray, direction: int, lengths: np.ndarray
) -> np.ndarray:
    """Read ``lengths`` word IDs from each position into a row padded with ``_PAD_WORD_ID``."""
    sequences = np.full(
        (len(positions), lengths.max(initial=0) + 1), _PAD_WORD_ID, np.int32
    )
    for step in range(sequences.shape[1] - 1):
        rows = np.flatnonzero(lengths > step)
        sequences[rows, step] = word_ids[positions[rows] + direction * step]
    return sequences


def _repeats(locations: np.ndarray, sources: np.ndarray, window: int) -> pa.RecordBatch:
    """Build one row for each maximal run of a suffix's windows that match the same earlier suffix."""
    is_boundary = np.diff(sources, axis=1, prepend=-1, append=-1) != 0
    leaves, min_shifts = np.nonzero(is_boundary[:, :-1] & (sources >= 0))
    _, max_shifts = np.nonzero(is_boundary[:, 1:] & (sources >= 0))
    repeats = locations[leaves]
    originals = locations[sources[leaves, min_shifts]]
    columns = [
        repeats["doc_id"],
        repeats["version"],
        repeats["anchor"] - max_shifts,
        repeats["anchor"] - min_shifts + window,
        originals["doc_id"],
        originals["anchor"] - max_shifts,
    ]
    return pa.record_batch(
        [*map(np.array, columns), pa.nulls(len(repeats), pa.binary())], MATCH_SCHEMA
    )


def _build_unresolved_batch(
    locations: np.ndarray,
    shift: int,
    words: pa.DictionaryArray,
    positions: np.ndarray,
    window: int,
) -> pa.RecordBatch:
    window_words = words.take(
        (positions[:, None] + np.arange(window)).ravel()
    ).dictionary_decode()
    word_lists = pa.LargeListArray.from_arrays(
        np.arange(len(positions) + 1) * window, window_words
    )
    window_texts = pc.binary_join(word_lists, pa.scalar(b" ", pa.large_binary())).cast(
        pa.binary()
    )
    starts = locations["anchor"].astype(np.int64) - shift
    nulls = pa.nulls(len(positions), pa.int64())
    doc_keys = np.array(locations["doc_id"]), np.array(locations["version"])
    return pa.record_batch(
        [*doc_keys, starts, starts + window, nulls, nulls, window_texts], MATCH_SCHEMA
    )
