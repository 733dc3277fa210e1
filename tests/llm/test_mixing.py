"""Test mix targets against iterative redistribution, and check systematic sampling properties."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from fleetlife.llm.mixing import mix_sources, source_sizes, with_copies, with_targets
from fleetlife.llm.queries import compute_mix_targets, source_mix
from tests.helpers import assert_same_rows, collect_by_key, frame, recorded_work
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_ROWS, assert_rows_preserved, make_documents


@pytest.mark.parametrize("share", [0.1, 1.9, 5])
def test_redistributes_excess_from_capped_sources(spark, share):
    sizes = {"a": 10, "b": 300, "c": 1000, "d": 5000, "empty": 0, None: 50, "off": 9}
    weights = {
        "a": 5.0,
        "b": 1.0,
        "c": 0.5,
        "d": 0.25,
        "empty": 1.0,
        None: 2.0,
        "off": 0.0,
    }
    rows = [(source, size, weights[source] or None) for source, size in sizes.items()]
    sources_df = frame(spark, rows, "source string, source_size bigint, weight double")
    targets = collect_by_key(with_targets(sources_df, share, 2), "source", "target")
    assert targets == pytest.approx(brute_force.mix_targets(sizes, weights, share, 2))


def test_copy_counts_are_floor_or_ceil_of_sampling_rate(as_if_huge):
    rates = {"hot": 0.37, "warm": 1.62, "twice": 2.0, None: 1.0, "off": 0.0}
    sources = [
        "hot" if doc_id % 3 == 0 else list(rates)[doc_id % 5] for doc_id in range(3000)
    ]
    texts = ["word " * (7 if doc_id % 2 else 1 + doc_id % 97) for doc_id in range(3000)]
    docs = make_documents(as_if_huge, enumerate(texts), source=sources)
    target_rows = [
        (*row, row.source_size * rates[row.source])
        for row in source_sizes(docs).collect()
    ]
    schema = "source string, n_docs bigint, source_size bigint, target double"
    targets_df = frame(as_if_huge, target_rows, schema)

    sampled_rows = with_copies(docs, targets_df).collect()
    for source, rate in rates.items():
        source_rows = [row for row in sampled_rows if row.source == source]
        assert {row.copies for row in source_rows} == {
            math.floor(rate),
            math.ceil(rate),
        }
        assert abs(sum(row.copies for row in source_rows) - rate * len(source_rows)) < 1
        assert (
            abs(
                sum(row.copies * row.size for row in source_rows)
                - source_rows[0].target
            )
            < 97
        )
    assert set(with_copies(docs.repartition(5), targets_df).collect()) == set(
        sampled_rows
    )
    assert set(with_copies(docs, targets_df, seed=1).collect()) != set(sampled_rows)


def test_sampling_matches_sequential_reference(spark):
    texts = ["word " * (1 + doc_id % 13) for doc_id in range(900)]
    docs = make_documents(spark, enumerate(texts), source=["a", "b", None] * 300)
    target = expr("source_size * if(source = 'a', 0.375D, 1.25D)")
    targets_df = source_sizes(docs).withColumn("target", target)

    expected, seed = {}, np.int32(3)
    for first_id, (source, rate) in enumerate(
        {"a": 0.375, "b": 1.25, None: 1.25}.items()
    ):
        ids = range(first_id, len(texts), 3)
        hashes = {i: brute_force.spark_hash(seed, np.int64(i), texts[i]) for i in ids}
        running_total = brute_force.spark_hash(seed, source) % 10**12 / 10**12
        for doc_id in sorted(ids, key=lambda i: (len(texts[i]), hashes[i])):
            expected[doc_id] = math.floor(running_total + rate) - math.floor(
                running_total
            )
            running_total += rate
    assert (
        collect_by_key(with_copies(docs, targets_df, seed=3), "doc_id", "copies")
        == expected
    )


def test_upsampling_preserves_edge_case_rows(spark):
    sources = [None, "known"] * (len(EDGE_CASE_ROWS) // 2)
    docs = make_documents(
        spark, [*EDGE_CASE_ROWS, (70, "word")], source=[*sources, "unknown"]
    )
    targets_df = source_sizes(docs).filter("source IS DISTINCT FROM 'unknown'")
    mixed_df = mix_sources(
        docs, targets_df.withColumn("target", 2.0 * col("source_size"))
    )
    assert mixed_df.columns == docs.columns
    assert_rows_preserved(
        mixed_df.collect(),
        [row for row in EDGE_CASE_ROWS if brute_force.words(row[1])] * 2,
    )


def test_assigns_source_weights_in_code_point_order_with_nulls_last(spark):
    sources = ["B", "a", "src10", "src2", "\uffff", "\U0001f600", None]
    targets_df = compute_mix_targets(
        make_documents(spark, enumerate(["word"] * 7), source=sources)
    )
    assert collect_by_key(targets_df, "source", "weight") == dict(
        zip(sources, [3, 1, 2, 3, 1, 2, 3])
    )


def test_mix_report_scans_input_once_and_matches_sample(spark, tmp_path):
    rows = [
        *EDGE_CASE_ROWS,
        *((doc_id, "word " * (doc_id % 13)) for doc_id in range(100, 400)),
    ]
    docs = make_documents(
        spark, rows, source=[["a", "b", None][n % 3] for n in range(len(rows))]
    )
    table_path = tmp_path / "documents.parquet"
    docs.select("doc_id", "text", "source").write.parquet(str(table_path))
    with recorded_work(spark, table_path, tmp_path / "log") as metrics:
        report = source_mix(spark, str(tmp_path)).drop("taken").toArrow()
    assert metrics.rows_scanned == len(rows)
    assert_same_rows(
        report,
        with_copies(docs, compute_mix_targets(docs)).select(*report.column_names),
    )


def test_empty_table(spark):
    docs = make_documents(spark, [], source=[])
    assert mix_sources(docs, compute_mix_targets(docs)).collect() == []
