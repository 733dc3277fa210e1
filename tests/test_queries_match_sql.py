"""Compare each query that has a SQL equivalent with its DuckDB reference result."""

from __future__ import annotations

import pytest

from fleetlife.queries import sql
from tests.helpers import assert_same_rows, expected_by_sql

QUERIES = [
    pytest.param(name, marks=pytest.mark.query(name))
    for name in sql.list_statement_names()
]

# Z-scores divide the rounding error in three means by their standard deviation, which can be tiny.
TOLERANCES = {"stage_zscores": 1e-6}


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(result, data_dir, name):
    assert_same_rows(
        result, expected_by_sql(name, data_dir), TOLERANCES.get(name, 1e-9)
    )
