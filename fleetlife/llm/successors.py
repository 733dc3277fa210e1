"""Pair each document with its successor by ID, using built-in functions and no global sort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    explode,
    expr,
    from_json,
    get,
    lag,
    lit,
    percentile_approx,
    pmod,
    row_number,
    sequence,
    struct,
    when,
)

from fleetlife.plans import sizing


def pair_with_next(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text``, a unique ``row`` key, ``next_id`` and ``next_text`` per row.

    The successor is the document with the next larger ID, wrapping around from the largest to the
    smallest. Among rows that share an ID, the one whose text sorts first represents that ID and is
    flagged ``is_first``. A row with a null ID is paired only with itself. Null text is treated as
    empty, and all other columns are dropped.

    Rows are range-partitioned using actual IDs as boundaries. The first document of each range is
    replicated to the end of the previous range so that ``lead`` can cross the boundary.
    """
    normalized = docs.select("doc_id", coalesce("text", lit("")).alias("text"))
    starts = _compute_range_starts(normalized.dropna())
    has_id = col("doc_id").isNotNull()
    range_index = when(has_id, _find_range_start(starts)).otherwise(
        pmod(F.hash("text"), lit(len(starts)))
    )
    is_range_start = _to_array_literal(starts)[col("home")].eqNullSafe(col("doc_id"))
    partitioned = (
        normalized.withColumn("home", range_index)
        .withColumn("is_lent", explode(sequence(lit(0), is_range_start.cast("int"))))
        .withColumn("range", pmod(col("home") - col("is_lent"), lit(len(starts))))
        .repartitionById(len(starts), "range")
    )

    window_spec = Window.partitionBy("range").orderBy("is_lent", "doc_id", "text")
    doc_key = struct("is_lent", "doc_id")
    row_metadata = {
        "row": struct("range", row_number().over(window_spec).alias("number")),
        "is_first": has_id & ~doc_key.eqNullSafe(lag(doc_key).over(window_spec)),
    }
    current_doc_sql = "struct(doc_id, text)"
    next_doc = expr(f"lead(if(is_first, {current_doc_sql}, NULL)) IGNORE NULLS").over(
        window_spec
    )
    return (
        partitioned.withColumns(row_metadata)
        .withColumn("next", when(has_id, next_doc).otherwise(expr(current_doc_sql)))
        .filter("is_lent = 0")
        .selectExpr(
            "doc_id",
            "text",
            *row_metadata,
            "next.doc_id AS next_id",
            "next.text AS next_text",
        )
    )


def _compute_range_starts(docs: DataFrame) -> list[int]:
    """Return the minimum ID of each evenly sized range. Quantiles alone would round large IDs."""
    n_ranges = 2 * sizing.parallelism(docs.sparkSession)
    probabilities = [index / n_ranges for index in range(n_ranges)]
    quantiles = docs.agg(percentile_approx("doc_id", probabilities)).first()[0] or [0]
    min_id_rows = (
        docs.groupBy(_find_range_start(quantiles)).agg(F.min("doc_id")).collect()
    )
    return sorted(doc_id for _, doc_id in min_id_rows) or [0]


def _find_range_start(starts: list[int]) -> Column:
    """Binary search sorted ``starts`` for the index of the last value <= ``doc_id``, or 0 if none."""

    def bisect_step(index: Column, step: Column) -> Column:
        can_advance = get(_to_array_literal(starts), index + step) <= col("doc_id")
        return when(can_advance, index + step).otherwise(index)

    steps = [1 << bit for bit in reversed(range(len(starts).bit_length()))]
    return aggregate(lit(steps), lit(0), bisect_step)


def _to_array_literal(ids: list[int]) -> Column:
    return from_json(lit(str(ids)), "array<long>")
