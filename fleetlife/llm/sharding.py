"""Assign documents to shards by weighted hierarchical hashing (Weil et al., "CRUSH", SC 2006).

A document is assigned a region, then a rack in that region, then a shard in that rack. Each level
uses weighted rendezvous hashing: every child gets an exponentially distributed score from the
document id, its own name and its weight, and the lowest score is selected. Scores are independent
of siblings, so changing one weight moves documents only into or out of the subtrees that contain
the change, never between two others.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    from_json,
    lit,
    ln,
    monotonically_increasing_id,
    struct,
    transform,
    xxhash64,
)

from fleetlife.llm.documents import uniform
from fleetlife.llm.prefix_sums import hash_range_bucket, with_prefix_sum
from fleetlife.plans import sizing
from fleetlife.plans.checkpoints import checkpoint_to_parquet
from fleetlife.plans.chunks import split_groups

# Shard weights keyed by region, rack and shard number. A subtree's weight is the sum of its shards.
ShardTopology = Mapping[str, Mapping[str, Mapping[int, float]]]

_LEVELS = ("region", "rack", "shard")


def build_uniform_topology(
    n_shards: int, shards_per_rack: int = 2, racks_per_region: int = 2
) -> ShardTopology:
    """Build a topology of equally weighted shards, filling racks and regions sequentially.

    Adding a shard in a new region moves documents only to that shard. Adding one to an existing
    region raises the region's weight, so documents also move to its other shards.
    """
    topology: dict[str, dict[str, dict[int, float]]] = {}
    for shard in range(n_shards):
        rack = shard // shards_per_rack
        region = topology.setdefault(f"region-{rack // racks_per_region}", {})
        region.setdefault(f"rack-{rack}", {})[shard] = 1.0
    return topology


def assign_shard(key: Column, topology: ShardTopology, seed: int = 0) -> Column:
    """Map keys to shards in proportion to the shard weights. Nulls are treated as a single key."""
    weights = _get_shard_weights(topology)
    if not all(0 <= weight < math.inf for weight in weights) or not any(weights):
        raise ValueError("shard weights must be finite, not negative and not all zero")

    def score_child(child: Column) -> Column:
        score = -ln(uniform(lit(seed), child["name"], key)) / child["weight"]
        return struct(score.alias("time"), child["below"].alias("below"))

    schema = "int"
    for _ in _LEVELS:
        schema = f"array<struct<name: string, weight: double, below: {schema}>>"
    node = from_json(
        lit(json.dumps(_build_weighted_subtree("", topology)["below"])), schema
    )
    for _ in _LEVELS:
        node = array_min(transform(node, score_child))["below"]
    return node


def with_shards(docs: DataFrame, topology: ShardTopology, seed: int = 0) -> DataFrame:
    """Add ``shard``, based only on ``doc_id``, and ``slot``, contiguous from 0 within each shard.

    Slots are ordered by a hash of the id, so reading a shard in slot order yields shuffled rows.
    Identical texts are assigned independently. Rows with the same id, including null, go to the
    same shard and get consecutive slots, even if there are too many for one task to sort.
    """
    key = col("doc_id").cast("long")
    sharded_df = docs.withColumn("shard", assign_shard(key, topology, seed))
    key_hash = xxhash64(lit(seed), key)
    n_buckets = sizing.CHUNKS_PER_PARTITION * sizing.parallelism(docs.sparkSession)
    bucket = hash_range_bucket(
        key_hash, math.ceil(n_buckets / len(_get_shard_weights(topology)))
    )
    sort_keys = [key_hash, key, xxhash64("text")]
    if _has_skewed_id(docs, key_hash, n_buckets):
        return _with_slots_in_chunks(sharded_df, sort_keys)
    return with_prefix_sum(
        sharded_df, "slot", lit(1), col("shard"), [bucket], sort_keys
    )


def write_shards(
    docs: DataFrame, topology: ShardTopology, output_dir: str, seed: int = 0
) -> None:
    """Write the output of :func:`with_shards` to a new directory as Parquet, partitioned by shard.

    A shard is written by multiple tasks, each covering one slot range, so reading its files in
    part number order returns rows in slot order. Empty shards get no ``shard=<number>`` directory.
    """
    # Checkpoint first, because range partitioning needs an extra pass to choose its boundaries.
    sharded_df = checkpoint_to_parquet(with_shards(docs, topology, seed), "slots")
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)


def _has_skewed_id(docs: DataFrame, key_hash: Column, n_buckets: int) -> bool:
    """Return whether any hash bucket is oversized, which only duplicate ids can cause."""
    bucket_counts = docs.groupBy(hash_range_bucket(key_hash, n_buckets)).count()
    n_rows, max_count = bucket_counts.agg(F.sum("count"), F.max("count")).first()
    return bool(n_rows) and max_count > 2 * sizing.even_chunk_rows(
        docs.sparkSession, n_rows
    )


def _with_slots_in_chunks(sharded_df: DataFrame, sort_keys: list[Column]) -> DataFrame:
    """Assign the same slots using chunks with sampled boundaries, which can split a skewed id."""
    sort_struct = struct(
        *(key.alias(f"key_{index}") for index, key in enumerate(sort_keys))
    )
    packed_df = sharded_df.select(
        "shard", sort_struct.alias("place"), struct("*").alias("row")
    )
    # Duplicate rows are interchangeable, so any unique id works as a tiebreaker once checkpointed.
    checkpoint_df = checkpoint_to_parquet(
        packed_df.withColumn("number", monotonically_increasing_id()), "crowded"
    )
    max_rows = sizing.even_chunk_rows(checkpoint_df.sparkSession, checkpoint_df.count())
    chunks = split_groups(
        checkpoint_df, ["shard"], ["place", "number"], max_rows=max_rows
    )
    row_with_slot = col("row").withField("slot", col("row_index"))
    return (
        chunks.with_row_index()
        .result()
        .select(row_with_slot.alias("row"))
        .select("row.*")
    )


def _get_shard_weights(topology: ShardTopology) -> list[float]:
    shards = [
        shard
        for racks in topology.values()
        for rack in racks.values()
        for shard in rack.items()
    ]
    if len(dict(shards)) < len(shards):
        raise ValueError("a shard can be in only one rack")
    return [weight for _, weight in shards]


def _build_weighted_subtree(path: str, children: Mapping) -> dict:
    """Build a subtree annotated with its total weight, pruning zero-weight children."""
    child_nodes = [
        (
            _build_weighted_subtree(f"{path}/{name}", child)
            if isinstance(child, Mapping)
            else {"name": f"{path}/{name}", "weight": float(child), "below": name}
        )
        for name, child in children.items()
    ]
    nonzero = [child for child in child_nodes if child["weight"] > 0]
    return {
        "name": path,
        "weight": sum(child["weight"] for child in nonzero),
        "below": nonzero,
    }
