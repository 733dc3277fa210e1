"""Build a prefix trie of conversations to find shared prefixes and the savings from reusing them.

Each distinct prefix of ``(role, text)`` turns is a *node*, and the root is the empty prefix. A
node's *members* are the conversations that start with it. Prefix caching or tree packing during
training processes a node's last turn once instead of once per member.

Texts are read once and never shuffled. A node id consists of its depth and a 128-bit digest based
on a running sum over its turns, so even a single huge conversation can be split across tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    length,
    lit,
    monotonically_increasing_id,
    struct,
)

from fleetlife.functions.values import aliased_columns
from fleetlife.llm.time_forward import QUEUE_NODES, subtree_totals
from fleetlife.plans import sizing
from fleetlife.plans.checkpoints import checkpoint_to_parquet
from fleetlife.plans.chunks import split_groups
from fleetlife.plans.lookups import Lookup


@dataclass(frozen=True)
class PrefixTrie:
    """A trie's ``nodes``, plus ``paths`` mapping each ``conv_id`` and ``depth`` to a ``node``.

    Each ``node`` has a ``parent``, ``depth``, ``size`` (of its last turn), ``n_convs`` (member
    count), ``n_ends`` (members ending there) and ``n_children``. ``conv_id`` and ``parent_conv_id``
    are the minimum member ids of the node and its parent. ``n_leaves`` and ``saved_tokens`` are
    subtree totals that include the node itself; ``saved_tokens`` sums ``size * (n_convs - 1)``.
    """

    nodes: DataFrame
    paths: DataFrame

    def ends(self) -> DataFrame:
        """Return the terminal ``node`` of each ``conv_id``. Duplicate conversations share one."""
        return self.paths.filter("is_end").select("conv_id", "node")

    def end_digests(self) -> DataFrame:
        """Hash the sorted, comma-separated ids ending at each ``node`` into ``ends_sha256``.

        For skewed nodes, the ids are sorted and serialized across multiple tasks. SHA-256 is
        sequential, so a single task then hashes the chunks in order.
        """
        chunks = split_groups(self.ends(), ["node"], ["conv_id"])
        ids_expr = (
            "array_join(CAST(sort_array(collect_list(conv_id)) AS array<string>), ',')"
        )
        id_lists = chunks.rows.groupBy("node", "_chunk").agg(
            *aliased_columns(ids=ids_expr)
        )
        unsplit_digests = id_lists.filter("_chunk IS NULL").selectExpr(
            "node", "sha2(ids, 256) AS ends_sha256"
        )
        if not chunks.is_split:
            return unsplit_digests
        id_chunks = id_lists.filter("_chunk IS NOT NULL").repartition("node")
        sorted_chunks = id_chunks.sortWithinPartitions("node", "_chunk")
        return unsplit_digests.unionByName(
            sorted_chunks.mapInArrow(_digest_pieces, unsplit_digests.schema)
        )


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    size: Column | None = None,
    queue_nodes: int = QUEUE_NODES,
) -> PrefixTrie:
    """Build a trie from ``conv_id``, ``turn``, ``role`` and ``text``, ignoring other columns.

    ``conversations`` can supply additional ``conv_id`` values; those without turns end at the root.
    ``size`` is the cost of a turn and must depend only on its role and text. It defaults to the
    text length in code points; a null size counts as 0.

    Null roles and texts are treated as empty, and texts are compared in full at any length. Turns
    are ordered by ``turn``, nulls first, with ties broken by role and text. Duplicate rows count as
    separate turns. Rows with a null ``conv_id`` are dropped. If there are no conversations, the
    trie is empty and has no root.
    """
    conv_ids = turns.select("conv_id")
    if conversations is not None:
        conv_ids = conv_ids.union(conversations.select("conv_id"))
    prefixes = _build_prefixes(
        _hash_turns(turns, length("text") if size is None else size), conv_ids
    )
    node_aggs = aliased_columns(
        conv_id="min(conv_id)",
        n_convs="count(1)",
        n_ends="count_if(n_left = 0)",
        n_leaves="bigint(max(n_left) = 0)",
        saved_tokens="(count(1) - 1) * size",
    )
    group_cols = [
        "node",
        "parent",
        "depth",
        "size",
        "shard",
        "parent_shard",
        "is_inner",
    ]
    nodes = checkpoint_to_parquet(
        _with_shards(prefixes).groupBy(*group_cols).agg(*node_aggs), "nodes"
    )
    return PrefixTrie(
        subtree_totals(nodes, ["n_leaves", "saved_tokens"], "conv_id", queue_nodes),
        prefixes.selectExpr("conv_id", "depth", "node", "n_left = 0 AS is_end"),
    )


def _hash_turns(turns: DataFrame, size: Column) -> DataFrame:
    """Compute each turn's ``digest`` and ``size``, keeping text only to break ties on ``turn``."""
    filled = turns.withColumns(
        {name: coalesce(name, lit("")) for name in ("role", "text")}
    )
    keyed_turns = filled.filter("conv_id IS NOT NULL").select(
        struct("conv_id", "turn").alias("place"),
        "role",
        "text",
        coalesce(size.cast("long"), lit(0)).alias("size"),
    )
    ties = (
        keyed_turns.groupBy("place")
        .count()
        .filter("count > 1")
        .withColumn("is_tied", lit(True))
    )
    return (
        Lookup(ties, ["place"], "count")
        .join(keyed_turns)
        .selectExpr(
            "place.*",
            "if(is_tied, struct(role, text), NULL) AS tie",
            "unhex(sha2(concat_ws(' ', octet_length(role), role, text), 256)) AS digest",
            "size",
        )
    )


def _build_prefixes(digests: DataFrame, conversations: DataFrame) -> DataFrame:
    """Return one row per conversation and ``depth``, with the number of remaining turns."""
    roots = (
        conversations.dropna().distinct().selectExpr("*", "0 AS n_turns", "0L AS size")
    )
    rows = digests.withColumn("n_turns", lit(1)).unionByName(
        roots, allowMissingColumns=True
    )
    # Duplicate rows are interchangeable, so arbitrary ids work as tie-breakers once checkpointed.
    checkpointed = checkpoint_to_parquet(
        rows.withColumn("row_id", monotonically_increasing_id()), "turns"
    )

    def hash64_expr(start: int) -> str:
        return f"ifnull(CAST(conv(substring(placed, {start}, 16), 16, 10) AS decimal(20)), 0)"

    def node_id_expr(depth: str, sum_a: str, sum_b: str) -> str:
        # Invert the depth so that deeper nodes sort first (reverse level order).
        return f"unhex(concat(hex(~({depth})), md5(concat_ws(' ', {sum_a}, {sum_b}))))"

    running_sums = (
        split_groups(checkpointed, ["conv_id"], ["n_turns", "turn", "tie", "row_id"])
        .with_running_sums("n_turns")
        .with_columns(depth="n_turns_before + n_turns")
        .with_columns(placed="sha2(concat(digest, binary(string(depth))), 256)")
        .with_columns(a=hash64_expr(1), b=hash64_expr(17))
        .with_running_sums("a", "b")
    )
    columns = aliased_columns(
        n_left="n_turns_total - depth",
        node=node_id_expr("depth", "a_before + a", "b_before + b"),
        parent=f"if(depth > 0, {node_id_expr('depth - 1', 'a_before', 'b_before')}, NULL)",
    )
    return checkpoint_to_parquet(
        running_sums.result().select("conv_id", "depth", "size", *columns), "prefixes"
    )


def _with_shards(prefixes: DataFrame) -> DataFrame:
    """Partition the trie into shards of at most ``chunk_size`` nodes.

    A node is inner if its subtree has more than ``chunk_size`` rows. Each non-inner child of an
    inner node is the root of an outer shard. Chains of inner nodes are split at branches and every
    ``chunk_size`` levels, so there are at most five inner shards per chunk of rows.
    """
    chunk_size = sizing.even_chunk_rows(prefixes.sparkSession, prefixes.count())
    is_shard_root = (
        f"depth % {chunk_size} = 0 OR count(1) OVER (PARTITION BY parent) > 1"
    )
    inner_nodes = (
        prefixes.groupBy("node", "parent", "depth")
        .agg(*aliased_columns(n_convs="count(1)", n_rows="sum(n_left + 1)"))
        .filter(f"n_rows > {chunk_size} OR depth = 0")
        .selectExpr("node", "n_convs", f"{is_shard_root} AS is_top")
    )
    # The running max along a path picks the first outer node, or else the last inner shard root.
    root_candidate = """
        CASE
            WHEN is_top IS NULL THEN struct(1 AS kind, -depth AS rank, node)
            WHEN is_top THEN struct(0 AS kind, depth AS rank, node)
        END"""
    flagged_prefixes = Lookup(inner_nodes, ["node"], "n_convs").join(
        prefixes, identity=["conv_id"]
    )
    paths = split_groups(flagged_prefixes, ["conv_id"], ["depth"]).with_columns(
        claim=root_candidate
    )
    shard_cols = aliased_columns(
        shard="greatest(claim, claim_before).node",
        parent_shard="if(is_top IS NULL, NULL, claim_before.node)",
        is_inner="is_top IS NOT NULL",
    )
    return (
        paths.with_running_max("claim").result().select(*prefixes.columns, *shard_cols)
    )


def _digest_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for node, chunks in groupby(rows, itemgetter("node")):
        digest = hashlib.sha256(next(chunks)["ids"].encode())
        for chunk in chunks:
            digest.update(f",{chunk['ids']}".encode())
        yield pa.record_batch({"node": [node], "ends_sha256": [digest.hexdigest()]})
