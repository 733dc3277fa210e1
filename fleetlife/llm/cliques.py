"""Detect cliques of near duplicates of one template without pairwise comparisons.

Take any set of shingles as a *centroid*. If a text lacks ``m`` of its ``c`` shingles and adds
``a``, two such texts have a Jaccard similarity of at least ``(c - m1 - m2) / (c + a1 + a2)``. All
texts with ``m + threshold * a <= (1 - threshold) * c / 2`` therefore form a *clique*, and each is
verified once, on its full shingle set. The centroid of a large group consists of the shingles found
in a majority of its most representative texts, the *pivots*. A poor centroid increases run time
but never loses a link.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, row_number

from fleetlife.llm.documents import build_lookup
from fleetlife.llm.minhash import build_shingle_sets
from fleetlife.plans.checkpoints import materialize

_N_PIVOTS = 7

# Prevents floating-point error from admitting a text just outside the bound.
_TOLERANCE = 1e-6


def find_cliques(
    assignments: DataFrame,
    texts: DataFrame,
    width: int,
    threshold: float,
    with_fringe: bool,
) -> DataFrame:
    """Return each ``node`` in a clique, the clique's ``root`` and the node's ``n_links`` within it.

    ``assignments`` maps each node to one group (``anchor``), the group's partition count
    (``n_strips``) and a ``typicality`` score. ``texts`` provides its ``text`` and ``copies``.
    ``with_fringe`` also includes texts linked to a pivot in the clique. They belong to the same
    duplicate class, but ``n_links`` is then an overestimate.
    """
    typicality_window = Window.partitionBy("anchor").orderBy(desc("typicality"), "node")
    ranked = assignments.select(
        "node", row_number().over(typicality_window).alias("pivot")
    )
    hashed_strip = "array(pmod(xxhash64(node), n_strips))"
    strip_expr = f"explode(if(pivot IS NULL, {hashed_strip}, sequence(0, n_strips - 1))) AS strip"
    strip_members = (
        assignments.join(ranked.filter(col("pivot") <= _N_PIVOTS), "node", "left")
        .join(texts.select("node", "copies", "text"), "node")
        .selectExpr(
            "anchor",
            strip_expr,
            "node",
            "copies",
            "pivot IS NOT NULL AS is_pivot",
            "text",
        )
        .groupBy("anchor", "strip")
        .applyInArrow(
            lambda strip: _find_clique_members(strip, width, threshold, with_fringe),
            "anchor long, node long, copies long",
        )
    )
    members = materialize(strip_members.distinct()).rows
    cliques = members.groupBy("anchor").agg(
        F.min("node").alias("root"),
        F.sum("copies").alias("size"),
        count("*").alias("n"),
    )
    enriched = build_lookup(cliques, ["anchor"], col("n")).join(
        members, identity=["node"]
    )
    return materialize(
        enriched.selectExpr("node", "root", "size - copies AS n_links")
    ).rows


def _find_clique_members(
    strip: pa.Table, width: int, threshold: float, with_fringe: bool
) -> pa.Table:
    """Find a strip's clique members. A group's strips share their pivots, and thus a centroid."""
    shingle_sets = build_shingle_sets(strip["text"].combine_chunks(), width)
    sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
    vocab, shingle_ids = np.unique_inverse(np.concatenate(shingle_sets))
    rows = np.repeat(np.arange(len(shingle_sets)), sizes)
    is_pivot = strip["is_pivot"].to_numpy()

    def count_majority_shingles(mask: np.ndarray) -> tuple[int, np.ndarray]:
        """Count the shingles found in a majority of the selected texts, in total and per text."""
        is_majority = (
            2 * np.bincount(shingle_ids[mask[rows]], minlength=len(vocab)) > mask.sum()
        )
        return is_majority.sum(), np.bincount(rows, is_majority[shingle_ids])

    centroid_size, overlap = count_majority_shingles(is_pivot)
    deviation = centroid_size - overlap + threshold * (sizes - overlap)
    is_member = 2 * deviation + _TOLERANCE <= (1 - threshold) * centroid_size
    for pivot in np.flatnonzero(is_pivot & is_member & with_fringe):
        pivot_size, overlap = count_majority_shingles(
            np.arange(len(shingle_sets)) == pivot
        )
        is_member |= overlap / (pivot_size + sizes - overlap) >= threshold
    return strip.select(["anchor", "node", "copies"]).filter(is_member)
