"""Mix sources to target weights using systematic sampling (Madow, 1949).

Sizes are word counts. Documents with a null ``source`` are treated as a single source.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
)

from fleetlife.functions.values import unique_column_name
from fleetlife.llm.documents import flatten_struct, with_lookup_match, words
from fleetlife.llm.prefix_sums import hash_range_bucket, with_prefix_sum
from fleetlife.plans import sizing
from fleetlife.plans.checkpoints import materialize, checkpoint_to_parquet

# Expected copy counts use fixed-point arithmetic, so their sums are exact in any order.
_FIXED_POINT_SCALE = 10**12


@dataclass(frozen=True)
class SizedDocuments:
    """Documents with the text-derived columns needed for sampling: ``size`` and a seeded hash.

    ``draw`` holds the name of the hash column.
    """

    rows: DataFrame
    draw: str
    seed: int

    @classmethod
    def of(cls, docs: DataFrame, seed: int = 0) -> SizedDocuments:
        hash_col = unique_column_name(docs, "_draw")
        doc_hash = xxhash64(lit(seed), "doc_id", "text")
        return cls(_with_size(docs).withColumn(hash_col, doc_hash), hash_col, seed)

    def without_texts(self) -> SizedDocuments:
        """Drop ``text`` and checkpoint, so sampling multiple mixes scans the texts only once."""
        return replace(
            self, rows=checkpoint_to_parquet(self.rows.drop("text"), "sizes")
        )

    def source_sizes(self) -> DataFrame:
        """See :func:`source_sizes`."""
        return _aggregate_by_source(self.rows)

    def with_copies(self, targets: DataFrame) -> DataFrame:
        """See :func:`with_copies`."""
        match_col = unique_column_name(self.rows, "_source")
        prefix_sum_col = unique_column_name(self.rows, "_before")
        source = col("source")
        doc_hash = col(self.draw)
        lookup_df = targets.select("source", "n_docs", "source_size", "target")
        joined_df = with_lookup_match(
            self.rows, match_col, lookup_df, {"source": source}, "left", col("n_docs")
        )
        enriched_df = flatten_struct(joined_df, match_col, ["source_size", "target"])

        sampling_rate = when(col("size") > 0, try_divide("target", "source_size"))
        expected_copies = coalesce(sampling_rate * _FIXED_POINT_SCALE, lit(0)).cast(
            "decimal(20, 0)"
        )
        bucket_keys = [
            col("size"),
            hash_range_bucket(doc_hash, sizing.parallelism(self.rows.sparkSession)),
        ]
        cumulative_df = with_prefix_sum(
            enriched_df,
            prefix_sum_col,
            expected_copies,
            source,
            bucket_keys,
            [doc_hash],
        )

        offset = pmod(xxhash64(lit(self.seed), source), lit(_FIXED_POINT_SCALE))
        remainder = (col(prefix_sum_col) + offset) % _FIXED_POINT_SCALE
        n_copies = call_function(
            "div", remainder + expected_copies, lit(_FIXED_POINT_SCALE)
        )
        return cumulative_df.withColumn("copies", n_copies).drop(
            prefix_sum_col, self.draw
        )


def source_sizes(docs: DataFrame) -> DataFrame:
    """Return the document count (``n_docs``) and word count (``source_size``) per ``source``."""
    return _aggregate_by_source(_with_size(docs))


def with_targets(
    sources: DataFrame, total_share: float, max_epochs: float
) -> DataFrame:
    """Add a ``target`` size to each source, given :func:`source_sizes` plus a ``weight`` column.

    A budget of ``total_share`` times the total size is allocated by weight. Each source is capped
    at ``max_epochs`` times its own size, and the excess is redistributed to the others by weight.
    Null and negative weights count as zero. If all sources are capped, the mix is under budget.
    """
    if total_share < 0 or max_epochs < 0:
        raise ValueError("total_share and max_epochs must not be negative")
    materialized = materialize(sources, size="coalesce(sum(source_size), 0)")
    budget = total_share * materialized.totals["size"]
    weight = greatest(col("weight").cast("double"), lit(0.0))
    max_size = col("source_size") * float(max_epochs)

    # The size per unit of weight never decreases, so each pass caps more sources or terminates.
    size_per_weight, n_capped = 0.0, None
    while True:
        is_capped = weight * size_per_weight > max_size
        stats = materialized.rows.agg(
            count_if(is_capped).alias("n_full"),
            F.sum(when(is_capped, col("source_size"))).alias("full_size"),
            F.sum(when(~is_capped, weight.cast("decimal(38, 15)"))).alias(
                "open_weight"
            ),
        ).first()
        if stats.n_full == n_capped or not stats.open_weight:
            return materialized.rows.withColumn(
                "target", least(weight * size_per_weight, max_size)
            )
        remaining_budget = budget - max_epochs * (stats.full_size or 0)
        size_per_weight = max(
            size_per_weight, remaining_budget / float(stats.open_weight)
        )
        n_capped = stats.n_full


def with_copies(docs: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """Add ``size``, the source's ``source_size`` and ``target``, and the sample count ``copies``.

    A document's expected count is ``target / source_size``. The cumulative sum of these counts
    within a source, shifted by one random offset, assigns each document an interval. The document
    is sampled once per integer in that interval, which is its expected count rounded down or up.
    Documents are ordered by size, so a source misses its target by less than its longest document.

    The result is deterministic for a given ``seed``, regardless of partitioning. Documents with no
    words, or whose source is not in ``targets``, get zero copies. Duplicate rows count separately.
    """
    return SizedDocuments.of(docs, seed).with_copies(targets)


def mix_sources(docs: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """Resample ``docs``, emitting each row unchanged once per copy from :func:`with_copies`."""
    nested_df = docs.select("doc_id", "text", "source", struct("*").alias("row"))
    sampled_df = with_copies(nested_df, targets, seed).filter("copies > 0")
    return sampled_df.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def _with_size(docs: DataFrame) -> DataFrame:
    return docs.withColumn("size", size(words()).cast("long"))


def _aggregate_by_source(sized_docs: DataFrame) -> DataFrame:
    aggregations = count("*").alias("n_docs"), F.sum("size").alias("source_size")
    return sized_docs.groupBy("source").agg(*aggregations)
