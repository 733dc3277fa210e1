"""Test weighted shard assignment and minimal data movement when the topology changes."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, xxhash64

from fleetlife.llm.sharding import (
    build_uniform_topology,
    assign_shard,
    with_shards,
    write_shards,
)
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_ROWS, assert_rows_preserved, make_documents

TREE = {
    "east": {"a": {0: 1, 1: 2}, "b": {2: 1, 3: 0}},
    "west": {"a": {4: 3}, "b": {5: 1}},
    "north": {"a": {6: 2}, "empty": {}},
}


def shard_transition_shares(spark, old_topology, new_topology):
    """Return the fraction of keys for each (old shard, new shard) pair."""
    shards = assign_shard(col("id"), old_topology), assign_shard(
        col("id"), new_topology
    )
    counts_df = (
        spark.range(60_000).select(*shards).toDF("a", "b").groupBy("a", "b").count()
    )
    return {(a, b): n / 60_000 for a, b, n in counts_df.collect()}


def test_assignment_matches_hierarchical_rendezvous_hashing(spark):
    def sum_weights(node):
        return sum(map(sum_weights, node.values())) if isinstance(node, dict) else node

    def find_shard(key, node=TREE, path=""):
        def compute_score(child):
            hashed = brute_force.spark_hash(
                np.int32(5), f"{path}/{child}", np.int64(key)
            )
            return -math.log(
                (hashed % 2**64 // 2**12 + 0.5) / 2**52
            ) / sum_weights(node[child])

        child = min(
            (child for child in node if sum_weights(node[child])), key=compute_score
        )
        return (
            child
            if isinstance(child, int)
            else find_shard(key, node[child], f"{path}/{child}")
        )

    sharded_df = spark.range(-1000, 1000).select(
        "id", assign_shard(col("id"), TREE, seed=5)
    )
    assert dict(sharded_df.collect()) == {
        key: find_shard(key) for key in range(-1000, 1000)
    }


def test_shard_sizes_are_proportional_to_weights(spark):
    expected = {0: 0.1, 1: 0.2, 2: 0.1, 4: 0.3, 5: 0.1, 6: 0.2}
    shares = {
        shard: share
        for (shard, _), share in shard_transition_shares(spark, TREE, TREE).items()
    }
    assert shares == pytest.approx(expected, abs=0.008)


def test_increasing_shard_weight_moves_keys_only_into_enclosing_subtrees(spark):
    reweighted = TREE | {"east": {"a": {0: 3, 1: 2}, "b": {2: 1}}}
    moved = {
        pair
        for pair in shard_transition_shares(spark, TREE, reweighted)
        if pair[0] != pair[1]
    }
    into_region = {(source, target) for source in (4, 5, 6) for target in (0, 1, 2)}
    assert moved == into_region | {(2, 0), (2, 1), (1, 0)}


def test_adding_region_moves_only_proportional_share_to_new_shard(spark):
    shares = shard_transition_shares(
        spark, build_uniform_topology(8), build_uniform_topology(9)
    )
    moved = {pair: share for pair, share in shares.items() if pair[0] != pair[1]}
    assert moved == pytest.approx({(shard, 8): 1 / 72 for shard in range(8)}, abs=0.002)


def test_edge_case_slots_are_contiguous_and_independent_of_partitioning(spark):
    rows = EDGE_CASE_ROWS + [(doc_id, "the same") for doc_id in range(100, 500)]
    docs = make_documents(spark, rows, shard=["stale"] * len(rows))
    sharded_rows = with_shards(docs, TREE).collect()
    assert_rows_preserved(sharded_rows, rows)
    slots_by_shard = defaultdict(list)
    for row in sharded_rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert set(with_shards(docs.repartition(5), TREE).collect()) == set(sharded_rows)
    assert with_shards(make_documents(spark, []), TREE).collect() == []


@pytest.mark.parametrize("doc_id", [7, None])
def test_skewed_doc_id_is_sorted_across_multiple_tasks(spark, doc_id):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = EDGE_CASE_ROWS + [(i, "its own id") for i in range(100, 4100)]
    rows += [(doc_id, f"text {i % 2}") for i in range(2000)]
    docs = make_documents(
        session, rows, slot=["stale"] * len(rows), place=["mine"] * len(rows)
    )
    id_hash = xxhash64(lit(0), "doc_id")
    partition_id = spark_partition_id()
    sharded_rows = (
        with_shards(docs, TREE)
        .withColumns({"draw": id_hash, "task": partition_id})
        .collect()
    )
    assert_rows_preserved(sharded_rows, rows)
    assert (
        max(Counter(row.task for row in sharded_rows if row.doc_id == doc_id).values())
        < 1000
    )
    for shard in {row.shard for row in sharded_rows}:
        slots, hashes = zip(
            *sorted((row.slot, row.draw) for row in sharded_rows if row.shard == shard)
        )
        assert list(slots) == list(range(len(slots))) and list(hashes) == sorted(hashes)


def test_written_shards_preserve_slot_order_across_files(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = EDGE_CASE_ROWS + [(doc_id, "the same") for doc_id in range(100, 900)]
    write_shards(
        make_documents(session, rows), build_uniform_topology(2), f"{tmp_path}/shards"
    )
    assert_rows_preserved(session.read.parquet(f"{tmp_path}/shards").collect(), rows)
    for shard in (0, 1):
        files = sorted(tmp_path.glob(f"shards/shard={shard}/part-*"))
        slots = [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ]
        assert len(files) > 1 and slots == list(range(len(slots)))

    write_shards(make_documents(session, []), TREE, f"{tmp_path}/empty")
    assert not list(tmp_path.glob("empty/shard=*"))


@pytest.mark.parametrize(
    "racks", [{}, {"a": {0: 0}}, {"a": {0: -1}}, {"a": {0: 1}, "b": {0: 1}}]
)
def test_rejects_invalid_topologies(spark, racks):
    with pytest.raises(ValueError, match="shard"):
        assign_shard(lit(1), {"east": racks})
