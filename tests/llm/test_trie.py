"""Test the prefix trie against a recursive reference. All chat turns are synthetic."""

from __future__ import annotations

import heapq
import random

import pytest
from pyspark.sql.functions import count, lit, size

from fleetlife.llm import trie
from fleetlife.llm.documents import words
from fleetlife.llm.queries import build_trie_report
from fleetlife.llm.spilling_queue import SpillingQueue
from tests.helpers import collect_by_key, frame
from tests.llm import brute_force
from tests.llm.corpora import CLASHING_COLUMNS, EDGE_CASE_TEXTS

INTERNAL_COLUMNS = (
    "node",
    "parent",
    "depth",
    "size",
    "place",
    "tie",
    "shard",
    "row_id",
    "a",
    "b",
)


def make_turns(spark, rows):
    turns = frame(spark, rows, "conv_id bigint, turn bigint, role string, text string")
    return turns.withColumns(
        dict.fromkeys([*CLASHING_COLUMNS, *INTERNAL_COLUMNS], lit("mine"))
    ).coalesce(3)


def collect_trie_report(turns, conversations=None):
    return sorted(map(tuple, build_trie_report(turns, conversations).collect()))


def make_skewed_rows():
    """Generate conversations: highly branching, duplicated, short, and two long ones that fork."""
    rng = random.Random(0)
    texts = [
        rng.choices(["a", "bb", "é"], [6, 2, 1], k=rng.randint(1, 7))
        for _ in range(200)
    ]
    texts += [["hello", "again"]] * 150 + [[f"only {n}"] for n in range(100)]
    texts += [["a"] * 400, ["a"] * 150 + ["bb"] * 150]
    ids = rng.sample(range(-1000, 100_000), len(texts))
    rows = [
        (i, turn, "user", text)
        for i, messages in zip(ids, texts)
        for turn, text in enumerate(messages)
    ]
    return rng.sample(rows, len(rows))


def test_trie_matches_hand_computed_example(spark):
    texts = {
        7: ["be brief", "hi"],
        3: ["be brief", "hi"],
        5: ["be brief", "bye"],
        9: ["other"],
    }
    rows = [
        (i, turn, "user", text)
        for i, messages in texts.items()
        for turn, text in enumerate(messages)
    ]
    result = trie.build_trie(make_turns(spark, rows), size=size(words()))
    columns = [
        "parent_conv_id",
        "n_convs",
        "n_ends",
        "n_children",
        "n_leaves",
        "saved_tokens",
    ]
    assert collect_by_key(result.nodes, ["conv_id", "depth"], *columns) == {
        (3, 0): (None, 4, 0, 2, 3, 5),
        (3, 1): (3, 3, 0, 2, 2, 5),
        (3, 2): (3, 2, 2, 0, 1, 1),
        (5, 2): (3, 1, 1, 0, 1, 0),
        (9, 1): (3, 1, 1, 0, 1, 0),
    }
    end_nodes = collect_by_key(result.ends(), "conv_id", "node")
    assert end_nodes[3] == end_nodes[7] and len(set(end_nodes.values())) == 3


def test_hot_nodes_and_long_conversations_are_sharded(as_if_huge, monkeypatch):
    rows = make_skewed_rows()
    shards = []
    original_subtree_totals = trie.subtree_totals

    def record_shards_and_spill(nodes, summed, label, _):
        shards.extend(
            nodes.groupBy("shard", "is_inner").agg(count("*").alias("n")).collect()
        )
        return original_subtree_totals(nodes, summed, label, queue_nodes=2)

    monkeypatch.setattr(trie, "subtree_totals", record_shards_and_spill)
    expected = brute_force.trie_report(brute_force.group_conversations(rows))
    assert collect_trie_report(make_turns(as_if_huge, rows)) == expected
    assert max(shard.n for shard in shards) <= 40
    assert 10 < sum(shard.is_inner for shard in shards) <= 5 * len(rows) / 40


def test_handles_edge_case_rows(spark):
    rows = [(index, 0, "user", text) for index, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (20, 0, "user", f"{EDGE_CASE_TEXTS[-1]}!"),
        (21, 5, "user", EDGE_CASE_TEXTS[-1]),
    ]
    rows += [
        (22, 0, None, None),
        (23, 0, "", ""),
        (24, 0, "a b", "c"),
        (25, 0, "a", "b c"),
    ]
    rows += [
        (26, -1, "user", "then"),
        (26, None, "user", "one"),
        *[(27, 0, "user", "one")] * 2,
    ]
    rows += [(28, 1, "user", "zz"), (28, 1, "user", "one"), (28, 1, "viewer", "a")]
    rows += [
        (None, 0, "user", "lost"),
        (-(2**63), 0, "user", "one"),
        (2**63 - 1, 0, "user", "one"),
    ]
    conversations = frame(spark, [(30,), (30,), (None,), (3,)], "conv_id bigint")
    expected = brute_force.trie_report(brute_force.group_conversations(rows) | {30: []})
    assert collect_trie_report(make_turns(spark, rows), conversations) == expected


def test_empty_input_produces_no_nodes(spark):
    assert collect_trie_report(make_turns(spark, [])) == []


@pytest.mark.parametrize("capacity", [1, 7, 10_000])
def test_queue_pops_in_order_and_deletes_spill_files(tmp_path, capacity):
    rng = random.Random(capacity)
    reference_heap = []
    max_files = 0
    with SpillingQueue(capacity, str(tmp_path)) as queue:
        for step in range(3000):
            if reference_heap and rng.random() < (0.2 if step < 2000 else 0.9):
                assert queue.peek() == queue.pop() == heapq.heappop(reference_heap)
            else:
                heapq.heappush(reference_heap, item := (rng.randrange(500), b"payload"))
                queue.push(item)
            assert bool(queue) == bool(reference_heap)
            max_files = max(max_files, len(list(tmp_path.iterdir())))
    assert (queue.n_spilled > 0) == (0 < max_files < 45) == (capacity < 3000)
    assert reference_heap and not list(tmp_path.iterdir())
