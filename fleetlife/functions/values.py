"""Helpers for missing values, SQL literals and aliased expressions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Matches readings that have the keys needed to order them within a unit's history.
HAS_UNIT_AND_CYCLE = "unit_id IS NOT NULL AND cycle IS NOT NULL"


def finite(x: str) -> str:
    """Return SQL that replaces NaN and infinities with null. Spark orders NaN above infinity."""
    return f"if(abs({x}) < double('inf'), {x}, NULL)"


def all_finite(columns: Sequence[str]) -> str:
    """Return a SQL predicate that checks whether all ``columns`` are finite."""
    return " AND ".join(f"{finite(x)} IS NOT NULL" for x in columns)


def nan_to_null(x: str) -> str:
    """Return SQL that replaces NaN with null, preserving infinities and integer types."""
    return f"if(isnan({x}), NULL, {x})"


def clip(x: str, lower: float, upper: float) -> str:
    """Return SQL that clips ``x`` to a range. Null becomes ``upper``, so handle nulls first."""
    return f"greatest({double_literal(lower)}, least({double_literal(upper)}, {x}))"


def nearest_integer(x: str) -> str:
    """Return SQL that rounds ``x`` to a bigint, ties toward +inf; null if NaN or out of range."""
    return (
        f"if(abs({x}) < power(2, 63), floor({x}) + int({x} - floor({x}) >= 0.5D), NULL)"
    )


def uniform_hash(*columns: str) -> str:
    """Return SQL for a uniform hash in [0, 1), deterministic across runs and task retries."""
    return f"shiftrightunsigned(xxhash64({', '.join(columns)}), 11) / power(2, 53)"


def double_literal(value: float) -> str:
    """Return a SQL double literal. Spark would parse a bare ``0.2`` as a decimal."""
    return f"{float(value)!r}D"


def text(value: str) -> str:
    """Return an escaped SQL string literal."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def array_expr(expressions: Iterable[str]) -> str:
    """Return SQL for an array of the given expressions."""
    return f"array({', '.join(expressions)})"


def double_array_expr(expressions: Iterable[str]) -> str:
    """Return SQL for an array of the given expressions cast to double."""
    return array_expr(f"double({expr})" for expr in expressions)


def name_at(index: str, names: Sequence[str]) -> str:
    """Return SQL for the element of ``names`` at a zero-based index; null if the index is null."""
    return f"get({array_expr(map(text, names))}, {index})"


def index_of(name: str, names: Sequence[str]) -> str:
    """Return SQL for the zero-based index of a string in ``names``; -1 if not found."""
    return f"int(array_position({array_expr(map(text, names))}, {name})) - 1"


def aliased_columns(**expressions: str) -> list[Column]:
    """Build aliased columns for ``select`` or ``agg`` from ``name="SQL expression"`` arguments."""
    return [F.expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def apply_missing_value_rule(
    df: DataFrame, columns: Sequence[str], rule: Callable[[str], str] = finite
) -> DataFrame:
    """Apply a missing-value rule to the given columns, preserving column order."""
    return df.selectExpr(
        *[
            f"{rule(name)} AS {name}" if name in columns else f"`{name}`"
            for name in df.columns
        ]
    )
