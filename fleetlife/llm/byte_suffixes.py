"""Select byte suffixes to sort and detect duplicate windows from the resulting suffix array.

No task holds the whole corpus, so each suffix must be shuffled with its bytes, and sorting every
suffix would shuffle the corpus hundreds of times. Instead, each window selects a minimizer as its
*anchor*: the position with the smallest hash among those followed by at least ``head`` bytes.
Identical windows select the same position, so sorting only anchor suffixes misses no duplicates.

Adjacent windows usually share an anchor, and their union is that anchor's *excerpt*. The sort key
is the excerpt from the anchor onwards, followed by the bytes before the anchor in reverse order.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from fleetlife.llm.batches import to_byte_buffer, uint64_windows
from fleetlife.llm.sorted_runs import SortedRun, common_prefix, sort_keys
from fleetlife.llm.string_sort import SortedRange
from fleetlife.llm.words import extend_hashes, leftmost_minima

# An excerpt begins at byte ``start`` of its text, ``behind`` bytes before the anchor.
EXCERPT_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("version", "<i8"),
        ("start", "<i4"),
        ("behind", "<i2"),
        ("ahead", "<i2"),
    ]
)

# If ``text`` is null, the byte span ``start:end`` is covered by confirmed duplicate windows.
# Otherwise ``text`` holds the bytes of the span, whose windows are still unresolved.
MATCH_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "version": pa.int64(),
        "start": pa.int32(),
        "end": pa.int32(),
        "text": pa.binary(),
    }
)


@dataclass(frozen=True)
class Excerpts:
    """Excerpts from a batch of passages, whose bytes are concatenated in ``data``."""

    data: bytes
    anchors: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, passages: pa.RecordBatch, window: int, head: int) -> Excerpts:
        """Build excerpts from ``(doc_id, version, start, text)`` rows at least one window long."""
        buffer, offsets = to_byte_buffer(passages["text"])
        data = buffer.tobytes()
        prefixes = uint64_windows(data) << np.uint64(8 * max(8 - head, 0))
        anchors = leftmost_minima(
            extend_hashes(prefixes, np.uint64(head)), window - head + 1
        )

        starts = np.union1d(
            np.flatnonzero(anchors[1:] != anchors[:-1]) + 1, offsets[:-1]
        )
        rows = np.searchsorted(offsets[:-1], starts, side="right") - 1
        ends = np.minimum(
            np.append(starts[1:], len(data)) + window - 1, offsets[rows + 1]
        )
        has_window = ends - starts >= window
        starts = starts[has_window]
        ends = ends[has_window]
        rows = rows[has_window]

        locations = np.empty(len(starts), EXCERPT_DTYPE)
        for name in ("doc_id", "version", "start"):
            locations[name] = passages[name].to_numpy()[rows]
        locations["start"] += starts - offsets[rows]
        locations["behind"], locations["ahead"] = (
            anchors[starts] - starts,
            ends - anchors[starts],
        )
        return cls(data, anchors[starts], locations)

    def sample(self, stride: int) -> Excerpts:
        """Sample about one excerpt per ``stride`` excerpt bytes by hashing each location."""
        hashes = np.zeros(len(self.places), np.uint64)
        for name in ("doc_id", "version", "start"):
            hashes = extend_hashes(hashes, self.places[name].astype(np.uint64))
        is_sampled = (
            hashes % np.uint64(stride) < self.places["behind"] + self.places["ahead"]
        )
        return Excerpts(self.data, self.anchors[is_sampled], self.places[is_sampled])

    def keys(self) -> list[bytes]:
        """Return the sort keys. Each ends with its split offset, so distinct excerpts never tie."""
        data = self.data
        rev_data = self.data[::-1]
        size = len(self.data)
        extents = (self.places[side].tolist() for side in ("behind", "ahead"))
        return [
            data[pos : pos + ahead]
            + rev_data[size - pos : size - pos + behind]
            + ahead.to_bytes(2)
            for pos, behind, ahead in zip(self.anchors.tolist(), *extents)
        ]


def findings(part: SortedRange, window: int, head: int) -> pa.Table:
    """Return the duplicate and unresolved windows in one range partition of the suffix array."""
    duplicates = part.run.twins
    matches = [_spans(duplicates, duplicates["behind"], duplicates["ahead"])]
    if part.run.keys:
        matches += [
            _find_duplicate_windows(part.run, window, head),
            _find_boundary_windows(part, window),
        ]
    return pa.concat_tables(matches)


def _find_duplicate_windows(run: SortedRun, window: int, head: int) -> pa.Table:
    """Find the windows shared by distinct excerpts.

    A window starting ``shift`` bytes before its anchor is a duplicate if another suffix is in the
    same longest common prefix (LCP) interval at depth ``window - shift``, and also in the same
    interval at depth ``shift`` when suffixes with the same head are sorted by preceding bytes.
    """
    min_shift = window - np.minimum(_max_neighbour_lcp(run.shared), run.values["ahead"])
    rows = np.flatnonzero(min_shift <= run.values["behind"])
    locations = run.values[rows]
    min_shift = min_shift[rows]
    fwd_lcp = np.minimum.reduceat(np.append(run.shared, 0), np.append(0, rows + 1))[:-1]

    splits = zip(rows.tolist(), locations["ahead"].tolist())
    order, lcp = sort_keys(
        [run.keys[row][:head] + run.keys[row][pos:-2] for row, pos in splits]
    )
    ranks, rev_lcp = np.argsort(order), lcp - head
    max_shift = np.minimum(_max_neighbour_lcp(rev_lcp)[ranks], locations["behind"])

    # All windows of an excerpt overlap, so its duplicate windows form one contiguous span.
    behind, ahead = np.zeros((2, len(rows)), np.int64)
    for shift in range(min_shift.min(initial=window), max_shift.max(initial=0) + 1):
        active = np.flatnonzero((min_shift <= shift) & (shift <= max_shift))
        fwd_ids = np.cumsum(fwd_lcp < window - shift)
        rev_ids = np.cumsum(rev_lcp < shift)
        groups = np.unique_all(
            fwd_ids[active] * (len(rows) + 1) + rev_ids[ranks[active]]
        )
        matched = active[groups.counts[groups.inverse_indices] > 1]
        behind[matched], ahead[matched] = shift, np.maximum(
            ahead[matched], window - shift
        )
    return _spans(locations, behind, ahead).filter(ahead > 0)


def _find_boundary_windows(part: SortedRange, window: int) -> pa.Table:
    """Return the windows whose LCP interval crosses a partition boundary, with their bytes."""
    keys = part.run.keys
    lcp = part.run.shared
    locations = part.run.values

    def compute_splitter_lcp(
        splitter: bytes | None, key: bytes, key_lcp: np.ndarray
    ) -> np.ndarray:
        boundary_lcp = common_prefix((splitter or b"")[:-1], key)
        return np.minimum.accumulate(np.append(boundary_lcp, key_lcp))

    lower_lcp = compute_splitter_lcp(part.lower, keys[0], lcp[1:])
    upper_lcp = compute_splitter_lcp(part.upper, keys[-1], lcp[:0:-1])[::-1]
    ahead = np.minimum(np.maximum(lower_lcp, upper_lcp), locations["ahead"])
    rows = np.flatnonzero(locations["behind"] + ahead >= window)
    bounds = zip(rows.tolist(), locations["ahead"][rows].tolist(), ahead[rows].tolist())
    texts = [keys[row][split:-2][::-1] + keys[row][:end] for row, split, end in bounds]
    return _spans(locations[rows], locations["behind"][rows], ahead[rows], texts)


def _max_neighbour_lcp(lcp: np.ndarray) -> np.ndarray:
    """Return each sorted string's maximum LCP with any other, which is always with a neighbour."""
    return np.maximum(lcp, np.append(lcp, 0)[1:])


def _spans(
    locations: np.ndarray,
    behind: np.ndarray,
    ahead: np.ndarray,
    texts: list[bytes] | None = None,
) -> pa.Table:
    """Build match spans from ``behind`` bytes before each anchor to ``ahead`` bytes after it."""
    anchors = locations["start"] + locations["behind"]
    columns = [
        locations["doc_id"],
        locations["version"],
        anchors - behind,
        anchors + ahead,
    ]
    text = pa.nulls(len(locations), pa.binary()) if texts is None else texts
    return pa.table([*map(np.ascontiguousarray, columns), text], schema=MATCH_SCHEMA)
