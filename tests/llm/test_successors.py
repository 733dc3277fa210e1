"""Test pairing each document with its successor, using a sorted list as the reference."""

from __future__ import annotations

from collections import Counter

import pytest

from fleetlife.llm.successors import pair_with_next
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents

DUPLICATE_ID_ROWS = [
    (doc_id // 3 * 2**55, f"text {doc_id % 2}") for doc_id in range(-300, 300)
]


@pytest.mark.parametrize(
    "rows",
    [EDGE_CASE_ROWS, DUPLICATE_ID_ROWS, [(7, "b"), (7, "a")], [(None, "a")], []],
    ids=["odd", "repeated", "one id", "no id", "empty"],
)
def test_pairs_each_row_with_first_text_of_next_id(spark, rows):
    filled_rows = [(doc_id, text or "") for doc_id, text in rows]
    first_texts = dict(
        sorted((row for row in filled_rows if row[0] is not None), reverse=True)
    )
    ids = sorted(first_texts)
    successors = {
        doc_id: (next_id, first_texts[next_id])
        for doc_id, next_id in zip(ids, ids[1:] + ids[:1])
    }

    paired = pair_with_next(make_documents(spark, rows)).collect()
    actual = Counter(
        (row.doc_id, row.text, row.next_id, row.next_text) for row in paired
    )
    assert actual == Counter(
        (*row, *successors.get(row[0], row)) for row in filled_rows
    )
    assert len({row.row for row in paired}) == len(rows)
    assert sorted(row.doc_id for row in paired if row.is_first) == ids
