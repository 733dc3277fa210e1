"""Test suffix array deduplication against a brute-force count of all windows."""

from __future__ import annotations

import hashlib
import random

import duckdb
import pyarrow.parquet as pq
import pytest

from fleetlife.llm import queries, statements
from fleetlife.llm.suffix_array import (
    SuffixArray,
    bytes_outside_spans,
    remove_duplicate_spans,
    with_duplicate_spans,
)
from tests.helpers import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_rows_preserved,
    make_documents,
    prose,
)


def assert_spans_match_reference(spark, rows, suffix_array=SuffixArray()):
    spans_df = with_duplicate_spans(
        make_documents(spark, rows), suffix_array
    ).withColumn("kept", bytes_outside_spans())
    result = spans_df.collect()
    assert_rows_preserved(result, rows)
    expected = brute_force.duplicate_spans(
        [row.text for row in result], suffix_array.window
    )
    for row, spans in zip(result, expected):
        assert list(map(tuple, row.spans)) == spans
        assert row.kept == brute_force.remove_spans(row.text, spans)
    return {row.doc_id: spans for row, spans in zip(result, expected)}


def make_overlapping_texts(n_texts, window):
    """Generate texts with repeats near the window size from a tiny alphabet and shared excerpts."""
    rng = random.Random(window)
    passage = prose("passage", window, "abé日")

    def make_segment():
        start = rng.randrange(2 * window)
        length = rng.randrange(2 * window)
        repetitive_text = "".join(rng.choices("ab\x00", [20, 2, 1], k=length))
        return rng.choice(
            [repetitive_text, passage[start : start + length], str(rng.random())]
        )

    return [
        "".join(make_segment() for _ in range(rng.randrange(6))) for _ in range(n_texts)
    ]


@pytest.mark.parametrize(
    "array",
    [
        SuffixArray(),
        SuffixArray(1),
        SuffixArray(24, 4000),
        SuffixArray(60, 6000, fan_out=5),
    ],
)
def test_finds_exactly_the_duplicate_windows(spark, array):
    assert_spans_match_reference(
        spark, list(enumerate(make_overlapping_texts(300, array.window))), array
    )


def test_window_boundary_conditions(spark):
    exact, short, split, repeated = (
        prose(seed, 99)[:n] for seed, n in enumerate([200, 199, 300, 210])
    )
    texts = [f"<{exact}>", f"({exact})", f"<{short}>", f"({short})"]
    texts += [
        "#" * 99 + split[:150],
        split[150:] + "$" * 99,
        split,
        f"{repeated}|{repeated}",
    ]
    texts += ["y" * 200, "z" * 201]
    spans = assert_spans_match_reference(spark, list(enumerate(texts)))
    actual = {doc_id: doc_spans for doc_id, doc_spans in spans.items() if doc_spans}
    assert actual == {
        0: [(1, 201)],
        1: [(1, 201)],
        7: [(0, 210), (211, 421)],
        9: [(0, 201)],
    }


def test_finds_duplicate_windows_around_a_frequent_line(spark):
    # The line is shorter than a window, so duplicates must also share the text before or after it.
    line = prose("line", 99)[:170]
    texts = [
        f"{prose(n % 290, 25)}{line}{prose(-1 - n % 280, 25)}{n}" for n in range(300)
    ]
    texts += [prose(f"other {n}", 80) for n in range(600)]
    spans = assert_spans_match_reference(
        spark, list(enumerate(texts)), SuffixArray(run_bytes=20_000)
    )
    assert [n for n in sorted(spans) if spans[n]] == [*range(20), *range(280, 300)]


def test_handles_edge_case_rows(as_if_huge):
    long_text = EDGE_CASE_ROWS[9][1]
    null_id_text = prose("nameless", 90)
    extra_rows = [
        (60, long_text[65_400:65_700]),
        (None, null_id_text),
        (None, f"{null_id_text}!"),
    ]
    extra_rows += [(None, prose("alone", 90)), *[(61, prose("listed twice", 90))] * 2]
    extra_rows += [(62, prose("one", 90)), (62, prose("another", 90))]
    spans = assert_spans_match_reference(as_if_huge, EDGE_CASE_ROWS + extra_rows)
    assert spans[9] == [(65_400, 65_700)] and spans[61] and not spans[62]


def test_removal_respects_utf8_character_boundaries(spark):
    # Each pair of characters differs only in its first or only in its last byte.
    rows = [(1, "aéshared日b"), (2, "ũshared旦"), (3, None), (4, "as it was")]
    cleaned = remove_duplicate_spans(
        make_documents(spark, rows), SuffixArray(window=6)
    ).collect()
    assert_rows_preserved(cleaned, [(1, "ab"), (2, ""), (3, None), (4, "as it was")])


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "too short"), (3, "too short")]])
def test_handles_input_without_a_full_window(spark, rows):
    assert_spans_match_reference(spark, rows)


def test_duplicate_removals_reports_every_document(spark, data_root):
    docs = pq.read_table(data_root / "sf0.01" / "documents.parquet").sort_by("doc_id")
    texts, expected = docs["text"].to_pylist(), []
    for doc_id, text, spans in zip(
        docs["doc_id"], texts, brute_force.duplicate_spans(texts, 200)
    ):
        n_bytes = len(text.encode())
        remaining = brute_force.remove_spans(text, spans)
        digest = hashlib.sha256(remaining).hexdigest()
        expected.append(
            (doc_id.as_py(), n_bytes, n_bytes - len(remaining), len(spans), digest)
        )
    report = queries.duplicate_removals(spark, str(data_root / "sf0.01"))
    assert sorted(map(tuple, report.collect())) == expected


def test_duplicate_removals_matches_reference_sql(spark, data_root):
    with duckdb.connect() as db:
        db.read_parquet(str(data_root / "sf0.001" / "documents.parquet")).create_view(
            "documents"
        )
        expected = db.sql(statements.DUPLICATE_REMOVALS).to_arrow_table()
    assert_same_rows(
        queries.duplicate_removals(spark, str(data_root / "sf0.001")), expected
    )
