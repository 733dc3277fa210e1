"""Test SimHash fingerprints and similarity search against brute-force reference implementations."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from fleetlife.llm.simhash import (
    compute_fingerprints,
    find_similar_fingerprints,
    build_table_masks,
)
from tests.helpers import collect_by_key, frame, physical_plan
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents, replace_words, prose


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def reference_simhash(text):
    bit_weights = np.zeros(64, np.int64)
    for word, count in Counter(brute_force.words((text or "").lower())).items():
        # Spark seeds its xxHash with 42.
        hashed = np.uint64(xxhash.xxh64_intdigest(word.encode(), 42))
        bits = hashed >> np.arange(64, dtype=np.uint64)
        bit_weights += (
            np.where(bits & np.uint64(1), 1, -1)
            * min(len(word), 12)
            * count.bit_length()
        )
    return to_signed_int64(sum(1 << bit for bit in range(64) if bit_weights[bit] > 0))


def test_fingerprints_match_reference_simhash(spark):
    rows = [*EDGE_CASE_ROWS, (70, "tie bit"), (71, "The the THE the cat")]
    fingerprints_df = compute_fingerprints(make_documents(spark, rows))
    assert Counter(map(tuple, fingerprints_df.collect())) == Counter(
        (i, reference_simhash(text)) for i, text in rows
    )


def test_finds_near_duplicates_without_python_udfs(spark):
    text = prose(0, 3000)
    texts = [text, text, replace_words(text, 5), prose(1, 3000)]
    fingerprints_df = compute_fingerprints(make_documents(spark, enumerate(texts)))
    similar_df = find_similar_fingerprints(fingerprints_df)
    assert sorted(
        row.n_near for row in similar_df.collect() for _ in range(row.n_docs)
    ) == [0, 2, 2, 2]
    assert not re.search(
        "Python|InArrow|InPandas",
        physical_plan(fingerprints_df) + physical_plan(similar_df),
    )


@pytest.mark.parametrize(("radius", "n_blocks"), [(0, 1), (2, 3), (3, 6)])
def test_bit_flips_within_radius_are_masked_out_by_at_least_one_table(radius, n_blocks):
    masks = build_table_masks(radius, n_blocks)
    for bits in combinations(range(64), radius):
        assert any(mask & sum(1 << bit for bit in bits) == 0 for mask in masks)


def test_hamming_radius_search_is_exact_with_skewed_buckets(as_if_huge):
    rng = random.Random(0)
    centres = [rng.getrandbits(64) for _ in range(30)]
    flips = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        for _ in range(600)
    ]
    fingerprints = [
        to_signed_int64(centres[i % 30 if i % 3 else 0] ^ flip)
        for i, flip in enumerate(flips)
    ]
    rows = [*enumerate(fingerprints), (600, None)]
    fingerprints_df = frame(as_if_huge, rows, "doc_id bigint, fingerprint bigint")

    expected = {}
    for fingerprint in fingerprints:
        neighbours = [
            other for other in fingerprints if hamming_distance(fingerprint, other) <= 3
        ]
        classes = sorted(
            {fingerprints.index(other) for other in neighbours if other != fingerprint}
        )
        expected[fingerprint] = (
            fingerprints.index(fingerprint),
            classes,
            len(neighbours) - 1,
        )
    similar_df = find_similar_fingerprints(fingerprints_df, tile_size=16)
    assert (
        collect_by_key(similar_df, "fingerprint", "class_id", "near_classes", "n_near")
        == expected
    )


def test_empty_table(spark):
    assert (
        find_similar_fingerprints(
            compute_fingerprints(make_documents(spark, []))
        ).collect()
        == []
    )
