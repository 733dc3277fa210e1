"""Near-duplicate detection using a self-join on the Jaccard similarity of word shingles.

1. Identical texts are deduplicated, so a million copies cost as much as one text.
2. MinHash bands are shuffled without the texts. A bucket shared by several texts is identified
   by its smallest node id, its *anchor*.
3. Buckets with the same anchor form one group. Near duplicates share most of their buckets, so
   each text is shuffled to a few groups rather than to one bucket per band.
4. In a large group, :mod:`.cliques` resolves all links among the near duplicates of one template
   in linear time.
5. The remaining pairs are verified on their full shingle sets, in tiles of bounded size. A pair is
   checked only in the group of its first matching band, so each link is counted once.
6. A tile outputs per-text link counts and a spanning forest, never the pairs themselves. The
   duplicate classes are the connected components of these forests.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    struct,
)

from fleetlife.functions.values import aliased_columns, unique_column_name
from fleetlife.llm.batches import map_texts
from fleetlife.llm.cliques import find_cliques
from fleetlife.llm.components import connected_components
from fleetlife.llm.documents import build_lookup, text_digest, with_lookup_match
from fleetlife.llm.minhash import Banding, build_shingle_sets, hash_shingles
from fleetlife.plans import sizing
from fleetlife.plans.checkpoints import materialize, checkpoint_to_parquet

# Number of shingles per matrix multiplication when computing intersection sizes.
_SHINGLES_PER_PRODUCT = 4096


@dataclass(frozen=True)
class JaccardJoin:
    """Settings for linking texts whose ``width``-word shingle sets are ``threshold`` similar or more.

    Every link is verified. Using at most ``max_hashes`` hashes, a pair exactly at the threshold is
    found with probability ``recall``, and more similar pairs with higher probability. Each side of
    a tile holds about ``tile_texts`` texts or ``tile_bytes`` bytes, whichever is reached first.
    """

    width: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 256
    tile_texts: int = 256
    tile_bytes: int = 4 * 1024 * 1024

    def __post_init__(self) -> None:
        if min(self.width, self.tile_texts, self.tile_bytes) < 1:
            raise ValueError("the width and the tile sizes must be positive")

    @property
    def banding(self) -> Banding:
        return Banding.for_recall(self.threshold, self.recall, self.max_hashes)


def with_near_duplicates(
    docs: DataFrame, config: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Add ``class_id``, ``class_size`` and ``n_links``, the number of other similar documents.

    A class is a connected component of linked documents. Its id is its smallest ``doc_id``, or
    null if no member has one. Words are compared without normalization. A text of fewer than
    ``width`` words matches only texts with the same words, so all texts without words, including
    nulls, form one class. Duplicate rows are treated like any other exact duplicates.
    """
    class_col = unique_column_name(docs, "_class")
    class_info = col(class_col)
    new_cols = {
        "class_id": coalesce(class_info["first"]["doc_id"], "doc_id"),
        "class_size": coalesce(class_info["class_size"], lit(1)),
        "n_links": coalesce(class_info["n_links"], lit(0)),
    }
    return (
        _with_duplicate_class(docs, class_col, config, count_links=True)
        .withColumns(new_cols)
        .drop(class_col)
    )


def drop_near_duplicates(
    docs: DataFrame, config: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each :func:`with_near_duplicates` class."""
    class_col = unique_column_name(docs, "_class")
    digest_col = unique_column_name(docs, "_digest")
    first = col(class_col)["first"]
    is_first = first["doc_id"].eqNullSafe(col("doc_id")) & (
        first["node"] == col(class_col)["node"]
    )
    with_class = _with_duplicate_class(docs, class_col, config, count_links=False)
    deduped = with_class.filter(col(class_col).isNull() | is_first).drop(class_col)
    # Only duplicate rows can tie for first, and ruling them out only requires scanning the ids.
    if docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return deduped
    return (
        deduped.withColumn(digest_col, text_digest())
        .dropDuplicates([digest_col])
        .drop(digest_col)
    )


def _with_duplicate_class(
    docs: DataFrame, output_col: str, config: JaccardJoin, count_links: bool
) -> DataFrame:
    """Add a struct describing each document's duplicate class, or null if it has no links."""
    texts = _get_distinct_texts(docs, config)
    members = _with_texts(_find_candidates(texts), docs)
    cliques = _find_group_cliques(members, config, count_links)
    verified = _build_tiles(members, cliques, config).applyInArrow(
        lambda tile: _verify_tile(tile, config), "node long, root long, n_links long"
    )
    classes = _build_duplicate_classes(texts, materialize(verified).rows.union(cliques))
    return with_lookup_match(
        docs, output_col, classes, {"digest": text_digest()}, matches=col("copies")
    )


def _get_distinct_texts(docs: DataFrame, config: JaccardJoin) -> DataFrame:
    """Return each distinct text's ``node`` id, ``bands``, ``copies`` and smallest ``doc_id``."""
    banding, width = config.banding, config.width

    def compute_band_hashes(texts: pa.Array) -> pa.Array:
        bands = banding.band_hashes(*hash_shingles(texts, width))
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * banding.n_bands
        return pa.ListArray.from_arrays(offsets, bands.ravel())

    signatures = docs.select(
        "doc_id",
        text_digest().alias("digest"),
        coalesce(octet_length("text"), lit(0)).alias("n_bytes"),
        map_texts(compute_band_hashes, "array<long>").alias("bands"),
    )
    distinct = signatures.groupBy("digest", "n_bytes", "bands").agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("copies")
    )
    # Node ids are arbitrary, but stable because they are checkpointed before anything reads them.
    return checkpoint_to_parquet(
        distinct.withColumn("node", monotonically_increasing_id()), "signatures"
    )


def _find_candidates(texts: DataFrame) -> DataFrame:
    """Return the texts that share a bucket, with those buckets' bands, anchors and total size."""
    entries = texts.select("node", posexplode("bands").alias("band", "bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("anchor"), count("*").alias("n")
    )
    shared_buckets = build_lookup(buckets.filter("n > 1"), ["bucket"], col("n"))
    node_anchors = (
        shared_buckets.join(entries, "inner")
        .groupBy("node")
        .agg(
            *aliased_columns(
                anchors="collect_list(struct(band, anchor))", typicality="sum(n)"
            )
        )
    )
    return materialize(node_anchors.join(texts.drop("bands"), "node")).rows


def _with_texts(candidates: DataFrame, docs: DataFrame) -> DataFrame:
    candidate_keys = candidates.select("doc_id", "digest", "node")
    on = {"doc_id": col("doc_id"), "digest": text_digest()}
    matched = with_lookup_match(
        docs.select("doc_id", "text"), "match", candidate_keys, on, "inner"
    )
    texts = matched.select("match.node", "text").dropDuplicates(["node"])
    return checkpoint_to_parquet(
        candidates.drop("doc_id", "digest").join(texts, "node"), "candidates"
    )


def _explode_groups(members: DataFrame) -> DataFrame:
    return members.withColumn("anchor", explode(array_distinct("anchors.anchor")))


def _count_strips(n_texts: Column, n_bytes: Column, config: JaccardJoin) -> Column:
    required_strips = greatest(n_texts / config.tile_texts, n_bytes / config.tile_bytes)
    return least(ceil(required_strips), n_texts)


def _find_group_cliques(
    members: DataFrame, config: JaccardJoin, count_links: bool
) -> DataFrame:
    """Test each text against the centroid of its largest group, if that group exceeds one tile."""
    groups = _explode_groups(members.drop("text"))
    n_strips = _count_strips(count("*"), F.sum("n_bytes"), config).alias("n_strips")
    sizes = groups.groupBy("anchor").agg(count("*").alias("n"), n_strips)
    large_groups = build_lookup(sizes.filter("n_strips > 1"), ["anchor"], col("n"))
    if not large_groups.n_rows:
        return members.selectExpr("node", "node AS root", "copies AS n_links").limit(0)
    assignments = (
        large_groups.join(groups, "inner", ["node"])
        .groupBy("node", "typicality")
        .agg(F.max(struct("n", "anchor", "n_strips")).alias("home"))
        .select("node", "typicality", "home.*")
    )
    materialized = materialize(assignments).rows
    return find_cliques(
        materialized,
        members,
        config.width,
        config.threshold,
        with_fringe=not count_links,
    )


def _build_tiles(
    members: DataFrame, cliques: DataFrame, config: JaccardJoin
) -> GroupedData:
    """Replicate each candidate and its ``text`` to its tiles in every group, and group by tile.

    Each group is hash-partitioned into strips, and tile ``(low, high)`` compares two of them. The
    largest clique of a large group is already resolved (``settled``). It is assigned the last
    strips, which are never compared with each other.
    """
    with_roots = members.join(cliques.select("node", "root"), "node", "left")
    groups = _explode_groups(with_roots.withColumn("clique", coalesce("root", "node")))
    sizes = (
        groups.groupBy("anchor", "clique")
        .agg(*aliased_columns(n="count(1)", n_bytes="sum(n_bytes)"))
        .groupBy("anchor")
        .agg(
            *aliased_columns(
                n="sum(n)",
                n_bytes="sum(n_bytes)",
                top="max(struct(n, n_bytes, clique))",
            )
        )
    )
    n = col("n")
    n_bytes = col("n_bytes")
    top = col("top")
    layouts = sizes.filter(
        (_count_strips(n, n_bytes, config) > 1) | (top["n"] == n)
    ).select(
        "anchor",
        "n",
        top["clique"].alias("settled"),
        _count_strips(top["n"], top["n_bytes"], config).alias("n_settled"),
        _count_strips(n - top["n"], n_bytes - top["n_bytes"], config).alias("n_open"),
    )
    node_hash = "xxhash64(node)"
    strip_expr = f"if(clique = settled, n_open + pmod({node_hash}, n_settled), pmod({node_hash}, n_open))"
    n_paired_strips = "n_open + if(strip < n_open, n_settled, 0)"
    replicated = (
        build_lookup(layouts, ["anchor"], n)
        .join(groups, identity=["node"])
        .fillna({"n_open": 1, "n_settled": 0})
        .filter("n_open > 0")
        .selectExpr("*", f"{strip_expr} AS strip")
        .selectExpr("*", f"explode(sequence(0, {n_paired_strips} - 1)) AS other")
    )
    tile_cols = least("strip", "other").alias("low"), greatest("strip", "other").alias(
        "high"
    )
    # Assign a group's tiles to consecutive tasks, since hashing would put several in the same task.
    n_tasks = sizing.parallelism(members.sparkSession)
    task_expr = f"int(pmod(hash(anchor) + low * n_strips - low * (low + 1) DIV 2 + high, {n_tasks}))"
    payload_cols = ["strip", "node", "clique", "copies", "anchors", "text"]
    return (
        replicated.select(
            "anchor", *tile_cols, expr("n_open + n_settled AS n_strips"), *payload_cols
        )
        .withColumn("task", expr(task_expr))
        .repartitionById(n_tasks, "task")
        .groupBy("task", "anchor", "low", "high")
    )


def _build_duplicate_classes(texts: DataFrame, verified: DataFrame) -> DataFrame:
    """Return ``n_links``, ``class_size`` and the ``first`` class member for texts with duplicates."""
    components = connected_components(verified.selectExpr("node AS a", "root AS b"))
    link_counts = verified.groupBy("node").agg(F.sum("n_links").alias("n_similar"))
    members = materialize(
        texts.join(link_counts.join(components, "node"), "node", "left")
        .filter("copies > 1 OR n_similar > 0")
        .selectExpr(
            "digest",
            "node",
            "doc_id",
            "copies",
            "coalesce(component, node) AS component",
            "copies - 1 + coalesce(n_similar, 0) AS n_links",
        )
    ).rows
    sort_key = struct(col("doc_id").isNull(), "doc_id", "digest")
    summaries = members.groupBy("component").agg(
        min_by(struct("doc_id", "node"), sort_key).alias("first"),
        F.sum("copies").alias("class_size"),
        count("*").alias("n_texts"),
    )
    enriched = build_lookup(summaries, ["component"], col("n_texts")).join(
        members, identity=["node"]
    )
    return enriched.select("digest", "node", "copies", "n_links", "first", "class_size")


def _verify_tile(tile: pa.Table, config: JaccardJoin) -> pa.Table:
    """Verify a tile's pairs and return each linked text's local link count and component root."""
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    a, b = _find_candidate_pairs(tile)
    if len(a):
        candidate_rows, pair_indices = np.unique(np.stack([a, b]), return_inverse=True)
        texts = tile["text"].take(candidate_rows).combine_chunks()
        is_similar = (
            _compute_similarities(texts, *pair_indices, config.width)
            >= config.threshold
        )
        a, b = a[is_similar], b[is_similar]
    n_links = np.zeros(len(tile), np.int64)
    np.add.at(n_links, a, copies[b])
    np.add.at(n_links, b, copies[a])
    result = pa.table(
        {"node": nodes, "root": _find_component_roots(nodes, a, b), "n_links": n_links}
    )
    return result.filter(n_links > 0)


def _find_candidate_pairs(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return row pairs from different cliques whose first shared bucket is in this tile's group."""
    anchor, low, high = (tile[name][0].as_py() for name in ("anchor", "low", "high"))
    anchor_lists = tile["anchors"].combine_chunks()
    bands, anchor_ids = (field.to_numpy() for field in anchor_lists.flatten().flatten())
    # Bands without a shared bucket get a per-row negative sentinel that matches no other row.
    anchors = np.repeat(-1 - np.arange(len(tile))[:, None], bands.max() + 1, axis=1)
    anchors[anchor_lists.value_parent_indices().to_numpy(), bands] = anchor_ids

    strips = tile["strip"].to_numpy()
    cliques = tile["clique"].to_numpy()
    left = np.flatnonzero(strips == low)
    right = np.flatnonzero(strips == high)
    matches = anchors[left, None, :] == anchors[None, right, :]
    first_anchor = np.take_along_axis(anchors[left], matches.argmax(axis=2), axis=1)
    is_candidate = (
        matches.any(axis=2)
        & (first_anchor == anchor)
        & (cliques[left, None] != cliques[right])
    )
    i, j = np.nonzero(np.triu(is_candidate, 1) if low == high else is_candidate)
    return left[i], right[j]


def _compute_similarities(
    texts: pa.Array, a: np.ndarray, b: np.ndarray, width: int
) -> np.ndarray:
    """Compute the Jaccard similarity of each pair of texts from their full shingle sets."""
    shingle_sets = build_shingle_sets(texts, width)
    sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
    _, shingle_ids, counts = np.unique(
        np.concatenate(shingle_sets), return_inverse=True, return_counts=True
    )

    is_shared = (counts > 1)[shingle_ids]
    rows = np.repeat(np.arange(len(shingle_sets)), sizes)[is_shared]
    shared_ids = np.cumsum(counts > 1) - 1
    blocks, columns = np.divmod(
        shared_ids[shingle_ids[is_shared]], _SHINGLES_PER_PRODUCT
    )
    overlap = np.zeros(len(a))
    for block in np.unique(blocks):
        in_block = blocks == block
        incidence = np.zeros(
            (len(shingle_sets), columns[in_block].max() + 1), np.float32
        )
        incidence[rows[in_block], columns[in_block]] = 1
        overlap += (incidence @ incidence.T)[a, b]
    return overlap / (sizes[a] + sizes[b] - overlap)


def _find_component_roots(
    nodes: np.ndarray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Return the smallest node id in each row's component, given edges ``(a, b)`` between rows."""
    roots = nodes.copy()
    while (roots[a] != roots[b]).any():
        np.minimum.at(roots, a, roots[b])
        np.minimum.at(roots, b, roots[a])
    return roots
