"""Test front-coded runs, the loser tree and the distributed sort against Python's built-in sort."""

from __future__ import annotations

import random
from collections import Counter
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given
from hypothesis import strategies as st

from fleetlife.llm import sorted_runs
from fleetlife.llm.sorted_runs import SortedRun
from fleetlife.llm.string_sort import StringSort, choose_splitters

NUMBER_DTYPE = np.dtype([("number", "<i8")])

KEYS = st.lists(st.sampled_from([b"\x00", b"\xff", b"a" * 7]), max_size=6).map(b"".join)


def make_sorted_run(keys, start_id=0):
    return SortedRun.sort(
        keys, np.arange(start_id, start_id + len(keys)).view(NUMBER_DTYPE)
    )


@given(st.lists(st.lists(KEYS, max_size=12), min_size=1, max_size=9))
def test_merging_encoded_runs_sorts_and_deduplicates(key_lists):
    runs = [make_sorted_run(keys, 100 * index) for index, keys in enumerate(key_lists)]
    merged = SortedRun.merge(
        [SortedRun.decode(run.encode(), NUMBER_DTYPE) for run in runs]
    )

    key_by_id = {
        100 * i + j: key
        for i, keys in enumerate(key_lists)
        for j, key in enumerate(keys)
    }
    counts = Counter(key_by_id.values())
    assert (
        merged.keys == sorted(counts) == [key_by_id[n] for n in merged.values["number"]]
    )
    prefix_lengths = [len(commonprefix(pair)) for pair in pairwise([b"", *merged.keys])]
    assert merged.shared.tolist() == prefix_lengths
    assert set(merged.twins["number"]) == {
        n for n, key in key_by_id.items() if counts[key] > 1
    }


def test_loser_tree_skips_known_common_prefixes(monkeypatch):
    rng = random.Random(0)
    matched_bytes = []
    compare = sorted_runs.common_prefix

    def common_prefix_spy(a, b, known_length):
        matched_bytes.append(compare(a, b, known_length) - known_length)
        return known_length + matched_bytes[-1]

    keys = list({b"x" * 500 + bytes(rng.choices(b"ab", k=30)) for _ in range(2000)})
    runs = [make_sorted_run(keys[start::16]) for start in range(16)]
    monkeypatch.setattr(sorted_runs, "common_prefix", common_prefix_spy)
    merged = SortedRun.merge(runs)
    # Each matched byte permanently extends a known common prefix.
    assert sum(matched_bytes) == merged.shared.sum() - sum(
        run.shared.sum() for run in runs
    )


def test_common_prefix_is_encoded_once():
    run = make_sorted_run([b"shared " * 50 + str(i).encode() for i in range(100)])
    assert zstandard.decompress(run.encode()).count(b"shared ") == 50


@pytest.mark.parametrize("fan_out", [1024, 7, 4])
def test_ranges_are_sorted_and_balanced_with_skewed_key_prefix(spark, fan_out):
    key_expr = "binary(concat(if(id % 3 = 0, 'crowded', ''), md5(string(id)))) AS key"
    df = spark.range(12_000, numPartitions=5).selectExpr("id", key_expr)
    sorter = StringSort(NUMBER_DTYPE, run_bytes=20_000, fan_out=fan_out)
    schema = pa.schema({"keys": pa.list_(pa.binary())})

    def extract_key_values(batches):
        return (
            (b["key"].to_pylist(), b["id"].to_numpy().view(sorter.dtype))
            for b in batches
        )

    def get_range_keys(partition):
        return pa.table([[partition.run.keys]], schema=schema)

    splitters = choose_splitters(df.filter("id % 10 = 0"), head=4)
    ranges = sorted(
        sorter.map_ranges(
            df, extract_key_values, splitters, get_range_keys, schema
        ).collect()
    )
    assert [key for (keys,) in ranges for key in keys] == sorted(
        row.key for row in df.collect()
    )
    assert len(ranges) == 38 and max(len(keys) for (keys,) in ranges) < 800
