"""Top-k inner product search within each of an anchor's score ranges (*slots*).

Anchors and candidate rows are both hash-partitioned into blocks, and a *tile* scores one block
against another, so neither side has to fit in a task or a broadcast. Each tile maintains a running
top-k per slot and emits only that. The partial results are merged by tree aggregation, so
anchor-candidate pairs are never materialized as rows.

Each anchor block needs its own copy of the candidates. Blocks run in batches just large enough to
saturate the cluster, so disk usage stays at about twice the size of the candidates, regardless of
the number of anchors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.pandas.types import from_arrow_schema

from fleetlife.llm.batches import release_memory
from fleetlife.llm.waves import run_in_batches
from fleetlife.plans import sizing
from fleetlife.plans.checkpoints import Materialized

LOWEST_SCORE, HIGHEST_SCORE = -(2**63), 2**63 - 1

# Batch sizes per matrix product. A small first batch of rows raises the thresholds for the rest.
_ANCHORS_PER_PRODUCT = 256
_ROWS_PER_PRODUCT = (128, 4096)

# Smaller blocks would output more data than they read.
_MIN_BLOCK_ROWS = 1024

# Minimum tiles per task in each batch, so that few cores sit idle at the end of the batch.
_TILES_PER_TASK = 4

# Number of tiles whose partial results are merged at a time.
_FAN_IN = 256

# ``inverted`` is the bitwise NOT of the score, so an ascending sort puts the highest score first.
_ENTRY = pa.struct({"inverted": pa.int64(), "vec_id": pa.int64()})
_REPORT = pa.schema(
    {
        "anchor_id": pa.int64(),
        "slot": pa.int32(),
        "part": pa.int64(),
        "best": pa.list_(_ENTRY),
    }
)


@dataclass(frozen=True)
class _VectorBlock:
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    def __getitem__(self, rows: slice | np.ndarray) -> _VectorBlock:
        return _VectorBlock(self.ids[rows], self.labels[rows], self.vectors[rows])


@dataclass(frozen=True)
class SlotSearch:
    """Finds the top ``k`` rows per slot, excluding the anchor itself.

    Candidates have the anchor's label if ``same_label`` is set, and a different label otherwise.
    Components are multiplied by ``scale`` and rounded down, so that scores are exact integers.
    """

    k: int
    same_label: bool
    scale: float
    block_bytes: int

    def best(self, anchors: Materialized, rows: Materialized) -> DataFrame:
        """Return the ``best`` ``(score, vec_id)`` entries per ``anchor_id`` and non-empty ``slot``.

        Both tables have a unique ``vec_id``, a ``label`` and an ``embedding``. An anchor's slots
        range from each of its descending ``uppers`` (inclusive) to the next (exclusive), and the
        last one to its ``floor`` (inclusive). Entries are sorted by descending score, then by id.
        """
        n_tasks = sizing.parallelism(rows.rows.sparkSession)
        n_groups = max(math.ceil(anchors.n_bytes / self.block_bytes), 1)
        min_parts = min(math.ceil(n_tasks / n_groups), rows.n_rows // _MIN_BLOCK_ROWS)
        n_parts = max(math.ceil(rows.n_bytes / self.block_bytes), min_parts, 1)

        def assign_tiles(
            df: DataFrame,
            block_col: str,
            n_blocks: int,
            other_col: str,
            other_ids: range,
        ) -> DataFrame:
            explode_expr = (
                f"explode(sequence({other_ids[0]}L, {other_ids[-1]})) AS {other_col}"
            )
            return df.selectExpr(
                "*", f"pmod(xxhash64(vec_id), {n_blocks}) AS {block_col}", explode_expr
            )

        def search_batch(groups: range) -> DataFrame:
            anchors_df = assign_tiles(
                anchors.rows, "group", n_groups, "part", range(n_parts)
            )
            candidates_df = assign_tiles(rows.rows, "part", n_parts, "group", groups)
            in_batch = col("group").between(groups[0], groups[-1])
            return self._best_in_tiles(
                anchors_df.where(in_batch).unionByName(candidates_df, True), n_parts
            )

        return run_in_batches(
            n_groups, math.ceil(_TILES_PER_TASK * n_tasks / n_parts), search_batch
        )

    def _best_in_tiles(self, tiles: DataFrame, n_parts: int) -> DataFrame:
        """Score each anchor ``group`` against each candidate ``part`` and merge the top-k lists."""
        n_tasks = sizing.parallelism(tiles.sparkSession)

        def search_tile(tile: pa.Table) -> pa.Table:
            results = pa.Table.from_batches(self._reports(tile), _REPORT)
            release_memory()
            return results

        top_k_df = (
            tiles.withColumn(
                "task", expr(f"int((group * {n_parts} + part) % {n_tasks})")
            )
            .repartitionById(n_tasks, "task")
            .groupBy("task", "group", "part")
            .applyInArrow(search_tile, from_arrow_schema(_REPORT))
        )
        merge_expr = expr(
            f"slice(sort_array(flatten(collect_list(best))), 1, {self.k}) AS best"
        )
        while n_parts > 1:
            part = expr(f"part DIV {_FAN_IN} AS part")
            top_k_df = top_k_df.groupBy("anchor_id", "slot", part).agg(merge_expr)
            n_parts = math.ceil(n_parts / _FAN_IN)
        scores_expr = "transform(best, row -> struct(~row.inverted AS score, row.vec_id AS vec_id))"
        return top_k_df.selectExpr("anchor_id", "slot", f"{scores_expr} AS best")

    def _reports(self, tile: pa.Table) -> Iterator[pa.RecordBatch]:
        """Yield a tile's top-k, sorting anchors by label so same-label searches skip most rows."""
        label_codes = tile["label"].combine_chunks().dictionary_encode().indices
        encoded = tile.append_column("code", label_codes)
        is_anchor = pc.field("uppers").is_valid()
        anchor_table = encoded.filter(is_anchor).sort_by("code")
        width = pc.max(pc.list_value_length(anchor_table["embedding"])).as_py() or 0
        rows = self._block(encoded.filter(~is_anchor).sort_by("vec_id"), width)
        for start in range(0, len(anchor_table), _ANCHORS_PER_PRODUCT):
            batch = anchor_table.slice(start, _ANCHORS_PER_PRODUCT)
            anchors = self._block(batch, width)
            n_slots = pc.max(pc.list_value_length(batch["uppers"])).as_py()
            uppers = _to_padded_matrix(batch["uppers"], n_slots, LOWEST_SCORE)
            candidates = (
                rows[np.isin(rows.labels, anchors.labels)] if self.same_label else rows
            )
            cells, scores, ids = self._combine(
                anchors, uppers, batch["floor"].to_numpy(), candidates
            )

            unique_cells, starts = np.unique(cells, return_index=True)
            entries = pa.StructArray.from_arrays([~scores, ids], type=_ENTRY)
            top_k = pa.ListArray.from_arrays(
                np.append(starts, len(cells)).astype(np.int32), entries
            )
            part = pa.repeat(tile["part"][0], len(unique_cells))
            columns = [
                anchors.ids[unique_cells // n_slots],
                unique_cells % n_slots,
                part,
                top_k,
            ]
            yield pa.record_batch(columns, _REPORT)

    def _combine(
        self,
        anchors: _VectorBlock,
        uppers: np.ndarray,
        floors: np.ndarray,
        rows: _VectorBlock,
    ) -> np.ndarray:
        """Return the cells (anchor-slot pairs), scores and ids of the top-k rows per cell.

        ``rows`` must be sorted by id.
        """
        # Minimum score needed to enter each cell's top-k.
        thresholds = np.maximum(
            np.column_stack([uppers[:, 1:] + 1, floors]), floors[:, None]
        )
        thresholds[thresholds > uppers] = HIGHEST_SCORE
        top_k, start = np.empty((3, 0), np.int64), 0
        while start < len(rows.ids):
            batch = rows[start : start + np.clip(start, *_ROWS_PER_PRODUCT)]
            start += len(batch.ids)
            products = _compute_inner_products(anchors.vectors, batch.vectors)
            min_scores = thresholds.min(axis=1, keepdims=True)
            max_scores = uppers[:, :1]
            anchor_idx, row_idx = np.nonzero(
                (products >= min_scores) & (products <= max_scores)
            )
            scores = products[anchor_idx, row_idx].astype(np.int64)
            slots = (scores[:, None] <= uppers[anchor_idx]).sum(axis=1) - 1
            eligible = (
                anchors.labels[anchor_idx] == batch.labels[row_idx]
            ) == self.same_label
            eligible &= (scores >= thresholds[anchor_idx, slots]) & (
                anchors.ids[anchor_idx] != batch.ids[row_idx]
            )

            entries = np.stack(
                [anchor_idx * uppers.shape[1] + slots, scores, batch.ids[row_idx]]
            )
            top_k = np.concatenate([top_k, entries[:, eligible]], axis=1)
            top_k = top_k[:, np.lexsort((~top_k[1], top_k[0]))]
            ranks = np.arange(top_k.shape[1]) - np.searchsorted(top_k[0], top_k[0])
            full_cells, kth_scores, _ = top_k[:, ranks == self.k - 1]
            thresholds.flat[full_cells] = kth_scores + 1
            top_k = top_k[:, ranks < self.k]
        return np.ascontiguousarray(top_k)

    def _block(self, rows: pa.Table, width: int) -> _VectorBlock:
        vectors = np.floor(
            self.scale * _to_padded_matrix(rows["embedding"], width, 0.0)
        )
        return _VectorBlock(rows["vec_id"].to_numpy(), rows["code"].to_numpy(), vectors)


def _to_padded_matrix(
    lists: pa.ChunkedArray, width: int, fill_value: float
) -> np.ndarray:
    """Convert lists to a matrix, truncating each to ``width`` or padding with ``fill_value``."""
    lists = pc.list_slice(lists, 0, max(width, 1))
    matrix = np.full((len(lists), max(width, 1)), fill_value)
    has_value = (
        np.arange(matrix.shape[1]) < pc.list_value_length(lists).to_numpy()[:, None]
    )
    matrix[has_value] = pc.list_flatten(lists).to_numpy()
    return matrix


def _compute_inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute integer inner products, using doubles when all sums are small enough to be exact."""
    if np.abs(a).sum(axis=1).max() * np.abs(b).max() < 2**53:
        return a @ b.T
    to_int = np.frompyfunc(int, 1, 1)
    return np.clip(to_int(a) @ to_int(b).T, -HIGHEST_SCORE, HIGHEST_SCORE - 1).astype(
        np.int64
    )
