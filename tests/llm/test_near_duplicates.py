"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from fleetlife.llm.jaccard import (
    JaccardJoin,
    drop_near_duplicates,
    with_near_duplicates,
)
from fleetlife.llm.minhash import Banding, hash_shingles
from tests.helpers import collect_by_key, recorded_work
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_rows_preserved,
    make_documents,
    replace_words,
    prose,
)


def test_chooses_most_selective_banding_that_meets_target_recall():
    assert Banding.for_recall(0.8, 0.9999, 256) == Banding(n_bands=31, n_rows=6)
    assert (
        Banding(30, 6).recall(0.8) < 0.9999
        and Banding(256 // 7, 7).recall(0.8) < 0.9999
    )
    with pytest.raises(ValueError, match="cannot reach"):
        Banding.for_recall(0.1, 0.9999, 16)


def test_band_collision_rate_matches_theory():
    banding = Banding(31, 6)
    texts = [prose(seed, 104) for seed in range(1000)]
    truncated = [" ".join(text.split()[:84]) for text in texts]
    a, b = (
        banding.band_hashes(*hash_shingles(pa.array(batch), 5))
        for batch in (texts, truncated)
    )
    collisions = (a == b).sum(axis=1)
    assert collisions.mean() == pytest.approx(31 * 0.8**6, rel=0.05)
    assert np.var(collisions) == pytest.approx(31 * 0.8**6 * (1 - 0.8**6), rel=0.2)


def test_counts_each_pair_once_when_skewed_group_is_tiled(as_if_huge):
    rng = random.Random(0)
    hot_text = prose("hot", 150)
    chain_text = prose("chain", 400)
    full_text = prose(1, 104)
    texts = [
        replace_words(hot_text, *rng.sample(range(150), rng.randint(0, 3)))
        for _ in range(120)
    ]
    texts += [
        " ".join(chain_text.split()[start : start + 100]) for start in range(0, 100, 8)
    ]
    # Jaccard similarity to the first text is exactly 0.8 for the second and just below for the third.
    texts += [
        full_text,
        " ".join(full_text.split()[:84]),
        " ".join(full_text.split()[21:]),
    ]
    texts += [f"{prose('shared', 60)} {prose(seed, 30)}" for seed in range(100)] + [
        hot_text
    ] * 60
    rng.shuffle(texts)

    docs = make_documents(as_if_huge, enumerate(texts))
    result_df = with_near_duplicates(docs, JaccardJoin(tile_texts=16))
    expected = brute_force.near_duplicates(dict(enumerate(texts)))
    assert collect_by_key(result_df, "doc_id", "class_id", "n_links") == expected
    deduped_rows = drop_near_duplicates(docs, JaccardJoin(tile_texts=16)).collect()
    assert sorted(row.doc_id for row in deduped_rows) == sorted(
        {class_id for class_id, _ in expected.values()}
    )


def test_shuffle_size_scales_linearly_with_near_duplicate_count(spark, tmp_path):
    words = prose("template", 150).split()

    def measure_shuffle_bytes(n):
        texts = [
            " ".join([*words[: i % 150], f"own{i}", *words[i % 150 + 1 :]])
            for i in range(n)
        ]
        docs = make_documents(spark, enumerate(texts))
        with recorded_work(spark, tmp_path, tmp_path / f"log_{n}") as metrics:
            actual = collect_by_key(
                with_near_duplicates(docs), "doc_id", "class_id", "n_links"
            )
        assert actual == dict.fromkeys(range(n), (0, n - 1))
        return metrics.bytes_shuffled

    assert measure_shuffle_bytes(8000) < 5 * measure_shuffle_bytes(2000)


def test_assigns_duplicate_classes_to_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (60, replace_words(EDGE_CASE_ROWS[9][1], 7, -1)),
        (61, prose("nameless", 30)),
    ]
    result_rows = with_near_duplicates(make_documents(spark, rows)).collect()
    assert_rows_preserved(result_rows, rows)
    duplicates = {
        (r.doc_id, r.class_id, r.n_links, r.class_size)
        for r in result_rows
        if r.n_links
    }
    assert duplicates == {
        *((doc_id, 0, 3, 4) for doc_id in (0, 1, 2, None)),
        *((doc_id, 9, 1, 2) for doc_id in (9, 60)),
        *((doc_id, 61, 1, 2) for doc_id in (61, None)),
        (50, 50, 1, 2),
    }


def test_keeps_one_row_per_duplicate_class(spark):
    deduped_rows = drop_near_duplicates(
        make_documents(spark, [*EDGE_CASE_ROWS, (3, " one")])
    ).collect()
    expected_ids = [0, *range(3, 10), 50, 51, 51, None, -(2**63), 2**63 - 1]
    assert sorted((row.doc_id for row in deduped_rows), key=str) == sorted(
        expected_ids, key=str
    )


def test_empty_table(spark):
    docs = make_documents(spark, [])
    deduped_df = drop_near_duplicates(docs)
    assert (deduped_df.columns, deduped_df.collect()) == (docs.columns, [])
