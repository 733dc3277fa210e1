"""Compute subtree totals at any scale with time-forward processing (Chiang et al., SODA 1995).

Spark's external sort puts the nodes in reverse level order. A bottom-up pass then visits each node
after its children and forwards it to its parent through a spillable priority queue. The tree is
partitioned into connected *shards* that are aggregated in parallel:

1. Aggregate the *outer* shards, which have no child shards. They contain nearly all nodes.
2. Contract each inner shard to a single node holding its sums, and aggregate the contracted tree.
3. Aggregate the inner shards, after adding the totals of their child shards.

Sibling shard roots are pre-aggregated by parent, so no task processes all children of a node.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, max_by, struct
from pyspark.sql.pandas.types import to_arrow_schema

from fleetlife.llm.documents import build_lookup
from fleetlife.llm.shared_files import qualified
from fleetlife.llm.spilling_queue import SpillingQueue
from fleetlife.plans.checkpoints import (
    materialize,
    new_scratch_path,
    checkpoint_to_parquet,
)

# Maximum number of queued nodes a task keeps in memory, at about 600 bytes each.
QUEUE_NODES = 200_000

_BATCH_ROWS = 10_000


def subtree_totals(
    nodes: DataFrame,
    sum_cols: Sequence[str],
    label: str,
    queue_nodes: int = QUEUE_NODES,
) -> DataFrame:
    """Sum long-typed ``sum_cols`` over each subtree; add ``n_children`` and ``parent_<label>``.

    Each ``node`` must sort before its ``parent``, which is null for the single root. ``shard`` and
    ``parent_shard`` are the roots of the node's shard and its parent's shard. ``is_inner`` is true
    for all nodes of a shard with child shards. Inner shards must be few, because a single task
    aggregates their roots.
    """

    def aggregate(df: DataFrame) -> DataFrame:
        return _aggregate_within_shards(df, sum_cols, label, queue_nodes)

    nodes = nodes.withColumn("n_children", lit(0).cast("long"))
    outer = checkpoint_to_parquet(
        aggregate(nodes.where("NOT is_inner").drop("parent_shard")), "subtrees"
    )
    outer_roots = outer.where("node = shard")
    inner = materialize(
        _add_child_totals(nodes.where("is_inner"), outer_roots, sum_cols)
    ).rows

    shard_root = max_by(struct("parent", "parent_shard", label), "node").alias("top")
    contracted = inner.groupBy("shard").agg(
        shard_root, *_sum_columns([*sum_cols, "n_children"])
    )
    contracted_totals = aggregate(
        contracted.selectExpr(
            "shard AS node",
            "top.parent_shard AS parent",
            "top.parent AS hangs_from",
            f"top.{label}",
            "n_children",
            *sum_cols,
        ).withColumn("shard", lit(b""))
    )
    inner_roots = contracted_totals.withColumn("parent", col("hangs_from"))
    inner = materialize(
        aggregate(_add_child_totals(inner, inner_roots, sum_cols).drop("parent_shard"))
    ).rows

    # Aggregation only sets parent labels within a shard, so shard roots get theirs from a join.
    parent_label = f"parent_{label}"
    aggregated = outer.unionByName(inner)
    parents = inner.selectExpr(
        "node AS parent", f"{label} AS {parent_label}", "n_children AS n"
    )
    roots = aggregated.where("node = shard").drop(parent_label)
    labeled_roots = (
        build_lookup(parents, ["parent"], col("n"))
        .join(roots, identity=["node"])
        .drop("n")
    )
    return (
        aggregated.where("node != shard")
        .unionByName(labeled_roots)
        .drop("shard", "is_inner")
    )


def _add_child_totals(
    nodes: DataFrame, children: DataFrame, sum_cols: Sequence[str]
) -> DataFrame:
    """Add the totals of already aggregated ``children`` to their parents."""
    totals = struct(count("*").alias("n_children"), *_sum_columns(sum_cols)).alias(
        "below"
    )
    child_totals = children.groupBy(col("parent").alias("node")).agg(totals)
    updated_cols = {
        name: expr(f"{name} + ifnull(below.{name}, 0)")
        for name in [*sum_cols, "n_children"]
    }
    return (
        nodes.join(child_totals, "node", "left").withColumns(updated_cols).drop("below")
    )


def _sum_columns(columns: Sequence[str]) -> list[Column]:
    return [F.sum(name).alias(name) for name in columns]


def _aggregate_within_shards(
    nodes: DataFrame, sum_cols: Sequence[str], label: str, queue_nodes: int
) -> DataFrame:
    """Compute subtree totals within each shard, emitting a node once it is added to its parent."""
    spark = nodes.sparkSession
    parent_label = f"parent_{label}"
    spill_dir = qualified(spark, new_scratch_path(spark, "queues"))
    schema = nodes.withColumn(
        parent_label, lit(None).cast(nodes.schema[label].dataType)
    ).schema
    arrow_schema = to_arrow_schema(schema)

    def aggregate_rows(
        batches: Iterator[pa.RecordBatch], queue: SpillingQueue
    ) -> Iterator[dict]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            node = row["node"]
            while queue and queue.peek()[0] == node:
                *_, child = queue.pop()
                for name in sum_cols:
                    row[name] += child[name]
                row["n_children"] += 1
                child[parent_label] = row[label]
                yield child
            if node == row["shard"] or row["parent"] is None:
                yield row
            else:
                queue.push((row["parent"], node, row))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with SpillingQueue(queue_nodes, spill_dir) as queue:
            rows = aggregate_rows(batches, queue)
            while batch_rows := list(islice(rows, _BATCH_ROWS)):
                yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)

    return (
        nodes.repartition("shard")
        .sortWithinPartitions("shard", "node")
        .mapInArrow(process_partition, schema)
    )
