"""Column expressions and join helpers shared by the document operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    regexp_extract_all,
    sha2,
    shiftrightunsigned,
    struct,
    unhex,
    xxhash64,
)

from fleetlife.functions.values import unique_column_name
from fleetlife.plans.lookups import JoinType, Lookup

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def words(text: Column | str = "text") -> Column:
    """Split text into words on ASCII whitespace. Null yields an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def text_digest() -> Column:
    """Return the SHA-256 digest of ``text``, used as the grouping key for exact duplicates."""
    return unhex(sha2(coalesce("text", lit("")), 256))


def uniform(*columns: Column) -> Column:
    """Hash ``columns`` to a uniform value in (0, 1) that is stable across runs and task retries."""
    return (shiftrightunsigned(xxhash64(*columns), 12) + 0.5) / 2.0**52


def build_lookup(
    table: DataFrame, keys: Sequence[str], matches: Column | None = None
) -> Lookup:
    """Build a lookup that salts hot keys, for a one-row-per-key table that grows with the corpus.

    The table is broadcast only if its measured size is within Spark's auto-broadcast threshold.
    ``matches`` is the number of rows each key will join to. Pass it if that can be more than a few.
    """
    with_counts = table.withColumn("_matches", lit(1) if matches is None else matches)
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return Lookup(with_counts, keys, "_matches", max_bytes=threshold)


def with_lookup_match(
    docs: DataFrame,
    output_col: str,
    table: DataFrame,
    on: dict[str, Column],
    how: JoinType = "left",
    matches: Column | None = None,
) -> DataFrame:
    """Join ``table`` and add the matching row's non-key columns as the struct ``output_col``.

    ``on`` maps the table's join keys to expressions over ``docs``. The join is null-safe. Columns
    of ``table`` never collide with those of ``docs``, but ``output_col`` must not already exist.
    """
    key = unique_column_name(docs, "_key")
    value_cols = [column for column in table.columns if column not in on]
    lookup_df = table.select(
        struct(*on).alias(key),
        struct(*value_cols).alias(output_col),
        (lit(1) if matches is None else matches).alias("_matches"),
    )
    keyed = docs.withColumn(
        key, struct(*(value.alias(field) for field, value in on.items()))
    )
    return (
        build_lookup(lookup_df, [key], col("_matches"))
        .join(keyed, how, ["doc_id"])
        .drop(key)
    )


def flatten_struct(
    docs: DataFrame, struct_col: str, fields: Sequence[str]
) -> DataFrame:
    """Replace ``struct_col`` with the given ``fields`` as top-level columns."""
    return docs.withColumns({field: col(struct_col)[field] for field in fields}).drop(
        struct_col
    )


def merge_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent ``start:end`` spans within each text identified by ``keys``."""
    window = Window.partitionBy(*keys).orderBy("start")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.withColumn("after_gap", col("start") > prev_max_end)
        .withColumn("run", count_if("after_gap").over(window))
        .groupBy(*keys, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
    )


def join_labels(
    docs: DataFrame, labels: DataFrame, label_col: str, max_labels: int | None = None
) -> DataFrame:
    """Inner-join documents to their binary (0 or 1) labels in ``labels[label_col]``.

    Null ids and other label values are ignored. An id with both labels resolves to 1. Labels are
    usually small relative to the texts, so they are broadcast up to the library's size limit for
    measured tables.

    ``max_labels`` caps the training set size. Above it, about that many labels are sampled
    deterministically by hashing the id, regardless of label value.
    """
    if max_labels is not None and max_labels < 1:
        raise ValueError("max_labels must be positive")
    valid = labels.select(
        "doc_id", col(label_col).try_cast("int").alias(label_col)
    ).filter(col("doc_id").isNotNull() & col(label_col).isin(0, 1))
    if max_labels is not None:
        valid = valid.filter(uniform(col("doc_id")) * valid.count() <= max_labels)
    deduped = valid.groupBy("doc_id").agg(
        F.max(label_col).alias(label_col), lit(1).alias("_matches")
    )
    return Lookup(deduped, ["doc_id"], "_matches").join(
        docs.drop(label_col), "inner", ["doc_id"]
    )
