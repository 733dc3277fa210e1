"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa

# Names that collide with the operators' intermediate and output columns, plus one that needs quoting.
CLASHING_COLUMNS = (
    *(
        "_key",
        "_salt",
        "_n_salts",
        "_matches",
        "_cell",
        "_base",
        "_class",
        "_digest",
        "_source",
    ),
    *("_before", "_repeats", "_guess", "_grades", "_stratum", "_statistics", "_entry"),
    *(
        "count",
        "label",
        "node",
        "digest",
        "version",
        "group",
        "words",
        "row",
        "rest",
        "a.b",
    ),
)


def prose(seed, n_words, alphabet="abcdefghijklm"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    )


def replace_words(text, *positions):
    """Replace the word at each given position with a placeholder."""
    words = text.split()
    for position in positions:
        words[position] = f"edit{position}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "1234 ... $$$",
    "no\u00a0break\u2003em \x1c\x85 e\u0301 İ. \U0001f600 日本語 \x00",
    "same\nsame\n same\n\n \n \nsame",
    "a " * 300,
    "x" * 5000,
    prose("very long", 120_000),
]

# All edge-case texts, a duplicate row, an ID with two different texts, and rows with null IDs.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *[(50, prose("twice", 30))] * 2,
    (51, prose("first", 30)),
    (51, prose("second", 30)),
    (None, prose("nameless", 30)),
    (None, None),
    (-(2**63), prose("lowest", 30)),
    (2**63 - 1, prose("highest", 30)),
]


def make_documents(spark, rows, **extra_columns):
    """Create a DataFrame from ``(doc_id, text)`` rows, adding ``extra_columns`` and ``CLASHING_COLUMNS``."""
    rows = list(rows)
    table = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        **{
            name: pa.array(["mine"] * len(rows), pa.string())
            for name in CLASHING_COLUMNS
        },
    }
    for name, values in extra_columns.items():
        is_integer = any(isinstance(value, int) for value in values)
        table[name] = pa.array(values, pa.int64() if is_integer else pa.string())
    return spark.createDataFrame(pa.table(table)).coalesce(3)


def assert_rows_preserved(output_rows, input_rows):
    """Assert that no rows were added or dropped and that ``CLASHING_COLUMNS`` are unchanged."""
    assert Counter((row["doc_id"], row["text"]) for row in output_rows) == Counter(
        input_rows
    )
    assert all(row[name] == "mine" for row in output_rows for name in CLASHING_COLUMNS)
