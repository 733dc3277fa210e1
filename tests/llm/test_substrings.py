"""Test suffix tree deduplication against a brute-force set of previously seen windows."""

from __future__ import annotations

import random

import pytest
import zstandard

from fleetlife.llm import suffixes
from fleetlife.llm.substrings import find_repeats, with_repeats_removed
from fleetlife.llm.suffixes import partition_suffixes
from tests.helpers import recorded_work
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_rows_preserved,
    make_documents,
    prose,
)


def make_overlapping_texts(n_texts):
    """Generate texts with repeats of many lengths from a tiny vocabulary and shared excerpts."""
    rng = random.Random(0)
    passage = prose("passage", 70).split()

    def make_segment():
        start = rng.randrange(50)
        repetitive_words = rng.choices(["a", "b", "ab"], [8, 2, 1], k=rng.randrange(60))
        excerpt = passage[start : start + rng.randrange(45)]
        return rng.choice([repetitive_words, excerpt, [str(rng.random())]])

    texts = [
        [word for _ in range(rng.randrange(6)) for word in make_segment()]
        for _ in range(n_texts)
    ]
    return [
        "".join(word + rng.choice([" ", " ", "\n", " \t"]) for word in text)
        for text in texts
    ]


@pytest.mark.parametrize(
    ("window", "group_bytes"), [(20, 1 << 24), (20, 20_000), (1, 20_000), (9, 20_000)]
)
def test_removes_exactly_the_repeated_windows(spark, window, group_bytes):
    texts = make_overlapping_texts(200)
    cleaned = with_repeats_removed(
        make_documents(spark, enumerate(texts)), window, group_bytes
    )
    rows = cleaned.orderBy("doc_id").collect()
    for row, text, expected in zip(
        rows, texts, brute_force.remove_repeated_windows(texts, window), strict=True
    ):
        assert brute_force.words(row.text) == expected
        assert (row.n_words, row.n_words - row.n_removed) == (
            len(text.split()),
            len(expected),
        )


def test_repeats_reference_an_earlier_occurrence(spark):
    texts = make_overlapping_texts(100)
    removed = [set() for _ in texts]
    for row in find_repeats(
        make_documents(spark, enumerate(texts)), group_bytes=20_000
    ).collect():
        passage = texts[row.doc_id].split()[row.start : row.end]
        assert (
            texts[row.source_doc_id].split()[row.source_start :][: len(passage)]
            == passage
        )
        assert len(passage) >= 20
        assert (row.source_doc_id, row.source_start) < (row.doc_id, row.start)
        removed[row.doc_id].update(range(row.start, row.end))
    n_remaining = [
        len(text.split()) - len(positions) for text, positions in zip(texts, removed)
    ]
    assert n_remaining == list(map(len, brute_force.remove_repeated_windows(texts, 20)))


def test_long_passage_is_one_maximal_repeat(spark):
    texts = [
        f"{prose(n, n)} {prose('passage', 300)} {prose(100 + n, 9)}" for n in (11, 12)
    ]
    repeats = find_repeats(make_documents(spark, enumerate(texts)))
    assert list(map(tuple, repeats.collect())) == [(1, 12, 312, 0, 11)]


def test_group_size_is_bounded_under_skew(spark):
    texts = [prose("hot" if seed % 3 == 0 else seed, 22) for seed in range(9000)]
    docs = make_documents(spark, enumerate(texts)).selectExpr(
        "doc_id", "0 AS version", "text"
    )
    blocks = partition_suffixes(docs, 20, group_bytes=100_000).toPandas()
    sizes = (
        blocks["excerpts"]
        .map(zstandard.decompress)
        .map(len)
        .groupby(blocks["group"])
        .sum()
    )
    assert sizes.sum() > 1_000_000 and sizes.max() < 100_000


def test_handles_more_hot_prefixes_than_fit_in_one_broadcast(spark, monkeypatch):
    monkeypatch.setattr(suffixes, "_RANGE_BITS", 3)
    texts = [
        f"{prose(seed % 30, 22)} {seed}" for seed in range(9000)
    ] + make_overlapping_texts(100)
    docs = make_documents(spark, enumerate(texts)).selectExpr(
        "doc_id", "0 AS version", "text"
    )
    blocks = partition_suffixes(docs, 20, group_bytes=20_000).toPandas()
    sizes = (
        blocks["excerpts"]
        .map(zstandard.decompress)
        .map(len)
        .groupby(blocks["group"])
        .sum()
    )
    assert sizes.max() < 30_000

    cleaned = with_repeats_removed(docs, 20, 20_000).orderBy("doc_id").collect()
    assert [
        brute_force.words(row.text) for row in cleaned
    ] == brute_force.remove_repeated_windows(texts, 20)


def test_shuffled_row_count_does_not_scale_with_group_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(suffixes, "_MAX_OWN_PARCELS", 1)
    monkeypatch.setattr(suffixes, "_SLICE_BYTES", 100_000)
    texts = [prose("hot" if seed % 3 == 0 else seed, 60) for seed in range(3000)]
    texts += make_overlapping_texts(100)
    docs = make_documents(spark, enumerate(texts)).selectExpr(
        "doc_id", "0 AS version", "text"
    )

    n_groups, n_shuffled = [], []
    for group_bytes in (200_000, 20_000):
        blocks = partition_suffixes(docs, 20, group_bytes)
        with recorded_work(spark, tmp_path, tmp_path / f"log{group_bytes}") as metrics:
            n_groups.append(blocks.toPandas()["group"].nunique())
        n_shuffled.append(metrics.rows_shuffled)
    assert n_groups[1] > 8 * n_groups[0] and n_shuffled[1] < 1.1 * n_shuffled[0]

    cleaned = with_repeats_removed(docs, 20, 20_000).orderBy("doc_id").collect()
    assert [
        brute_force.words(row.text) for row in cleaned
    ] == brute_force.remove_repeated_windows(texts, 20)


def test_edge_case_rows_preserve_whitespace_and_nulls(as_if_huge):
    tail = " ".join(EDGE_CASE_ROWS[9][1].split()[-25:])
    extra_rows = [
        (60, f" kept\t{tail}\n\nalso  kept "),
        (61, tail),
        (None, tail),
        (62, EDGE_CASE_ROWS[14][1]),
    ]
    cleaned = with_repeats_removed(
        make_documents(as_if_huge, EDGE_CASE_ROWS + extra_rows)
    ).collect()
    changed_texts = {7: "a ", 60: " kept\talso  kept ", 61: ""}
    assert_rows_preserved(
        cleaned,
        [(i, changed_texts.get(i, text)) for i, text in EDGE_CASE_ROWS + extra_rows],
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "too short"), (3, "too short")]])
def test_input_without_a_full_window_is_unchanged(spark, rows):
    assert_rows_preserved(
        with_repeats_removed(make_documents(spark, rows)).collect(), rows
    )
