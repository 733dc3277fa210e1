"""Ranking expressions for small per-dataset result tables."""

from __future__ import annotations

# Round scores to this many decimals before ranking, so summation order cannot change a rank.
TIE_DECIMALS = 9


def rank_in_dataset(
    score: str, *, descending: bool = False, ties: str = "position"
) -> str:
    """Return SQL for the one-based row number within each dataset by ``score``, nulls last.

    Each window partition has one row per feature or feature pair, regardless of input size.
    """
    direction = "DESC" if descending else "ASC"
    order_by = f"round({score}, {TIE_DECIMALS}) {direction} NULLS LAST, {ties}"
    return f"row_number() OVER (PARTITION BY dataset ORDER BY {order_by})"
