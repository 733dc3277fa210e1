"""SimHash fingerprinting and near-duplicate search within a Hamming radius.

See Charikar (STOC 2002) and Manku, Jain and Das Sarma (WWW 2007). This module uses only Spark's
built-in functions, so executors do not need Python.
"""

from __future__ import annotations

import operator
from functools import reduce
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    array_repeat,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    explode_outer,
    flatten,
    floor,
    get,
    least,
    length,
    lit,
    log2,
    lower,
    pmod,
    posexplode,
    posexplode_outer,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from fleetlife.llm.documents import build_lookup, words
from fleetlife.plans.checkpoints import materialize

BITS = 64

# Longer words are rarer and therefore more informative, up to about this length.
_FULL_WEIGHT_CHARS = 12

# Selects two bits 32 positions apart, so a single 64-bit sum accumulates the weights for both.
_TWO_LANE_MASK = 1 | 1 << 32


def compute_fingerprints(
    docs: DataFrame, keys: tuple[str, ...] = ("doc_id",)
) -> DataFrame:
    """Return the ``keys`` columns and the 64-bit ``fingerprint`` of ``text`` for each input row.

    A text's terms are its distinct lowercased words. A term's weight is its length, capped at 12,
    times ``1 + floor(log2(occurrences))``. The weight is added for each bit set in the term's hash
    and subtracted for the others. Bits with a positive total are set in the fingerprint.

    Identical texts therefore have the same fingerprint in any corpus. A text with no words has
    fingerprint 0. Keys may be null or duplicated.
    """
    tokenized_df = docs.select(
        struct(*keys).alias("keys"),
        xxhash64("text").alias("version"),
        sort_array(words(lower("text"))).alias("words"),
    )
    runs = tokenized_df.withColumn("edges", _run_offsets(col("words")))
    terms = runs.select(
        "keys", "version", posexplode_outer(_extract_terms()).alias("index", "term")
    )
    log_tf = 1 + floor(log2(col("term.occurrences") + 0.5))
    weighted_terms = terms.select(
        "keys",
        "version",
        (coalesce("index", lit(0)) == 0).alias("opens_row"),
        xxhash64("term.word").alias("hash"),
        coalesce(
            least(length("term.word"), lit(_FULL_WEIGHT_CHARS)) * log_tf, lit(0)
        ).alias("weight"),
    )

    # Terms are aggregated map-side, so only one row per text is shuffled.
    lane_sums = [
        F.sum(
            shiftrightunsigned("hash", bit).bitwiseAND(_TWO_LANE_MASK) * col("weight")
        )
        for bit in range(BITS // 2)
    ]
    totals_df = weighted_terms.groupBy("keys", "version").agg(
        count_if("opens_row").cast("int").alias("n_rows"),
        F.sum("weight").alias("total"),
        array(*lane_sums).alias("lanes"),
    )
    row_fingerprint = explode_outer(
        array_repeat(_weighted_majority_bits(), col("n_rows"))
    )
    return totals_df.select("keys.*", row_fingerprint.alias("fingerprint"))


def hamming_similarity(a: Column, b: Column) -> Column:
    """Return the fraction of matching bits in two fingerprints (about 0.5 for unrelated texts)."""
    return 1 - bit_count(a.bitwiseXOR(b)) / BITS


def build_table_masks(radius: int, n_blocks: int) -> list[int]:
    """Return a bitmask for each permuted table, selecting the leading blocks that form its key.

    With ``radius`` differing bits, at least ``n_blocks - radius`` blocks are identical, and there
    is a table for every combination of that many blocks. Any two fingerprints within the radius
    therefore share a key in at least one table.
    """
    if not 0 <= radius < n_blocks <= BITS:
        raise ValueError(f"need 0 <= radius < n_blocks <= {BITS}")
    offsets = [BITS * block // n_blocks for block in range(n_blocks + 1)]
    block_masks = [(1 << end) - (1 << start) for start, end in pairwise(offsets)]
    masks = [
        sum(key_blocks) for key_blocks in combinations(block_masks, n_blocks - radius)
    ]
    return [mask - (mask >> (BITS - 1) << BITS) for mask in masks]


def find_similar_fingerprints(
    fingerprints: DataFrame, radius: int = 3, n_blocks: int = 6, tile_size: int = 512
) -> DataFrame:
    """Find all matches within ``radius`` bits among rows of ``doc_id`` and ``fingerprint``.

    Documents with the same fingerprint form a class, identified by its minimum ``doc_id``. The
    result has one row per class: ``fingerprint``, ``class_id``, ``n_docs``, the ids of all
    ``near_classes``, and ``n_near``, the number of other documents within the radius of each
    member. Null fingerprints are dropped; null and duplicate ids are counted like any others.

    More blocks mean more tables but longer keys. The default of 20 tables with keys of about 32
    bits suits tens of billions of documents. Regardless of key skew, a task compares only about
    ``tile_size`` by ``tile_size`` fingerprints at a time.
    """
    masks = build_table_masks(radius, n_blocks)
    grouped = fingerprints.filter(col("fingerprint").isNotNull()).groupBy("fingerprint")
    classes = materialize(
        grouped.agg(F.min("doc_id").alias("class_id"), count("*").alias("n_docs"))
    ).rows

    def is_match(other: Column) -> Column:
        """Check that two distinct classes are within the radius and first collide in this table."""
        diff_bits = other["fingerprint"].bitwiseXOR(col("fingerprint"))
        collisions = transform(lit(masks), lambda mask: diff_bits.bitwiseAND(mask) == 0)
        is_first_collision = array_position(collisions, True) == col("table") + 1
        return bit_count(diff_bits).between(1, radius) & is_first_collision

    candidates = _build_tiles(classes, masks, tile_size).select(
        "table", "columns", explode("rows.fingerprint").alias("fingerprint")
    )
    tile_hits = candidates.select(
        "fingerprint", F.filter("columns", is_match).alias("near")
    )
    # Each list is bounded by the number of fingerprints in a Hamming ball of this radius.
    matches = tile_hits.groupBy("fingerprint").agg(
        flatten(collect_list("near")).alias("near")
    )
    neighbors = coalesce("near", array())
    return classes.join(matches, "fingerprint", "left").select(
        *classes.columns,
        sort_array(neighbors["class_id"]).alias("near_classes"),
        aggregate(neighbors["n_docs"], col("n_docs") - 1, lambda acc, x: acc + x).alias(
            "n_near"
        ),
    )


def _run_offsets(items: Column) -> Column:
    """Return the start offset of each run of equal items in a sorted array, plus the end offset."""
    return F.filter(
        sequence(lit(0), size(items)),
        lambda i: (i == 0) | ~get(items, i).eqNullSafe(get(items, i - 1)),
    )


def _extract_terms() -> Column:
    def build_term(start: Column, index: Column) -> Column:
        occurrences = col("edges")[index + 1] - start
        return struct(
            col("words")[start].alias("word"), occurrences.alias("occurrences")
        )

    return transform(F.slice("edges", 1, size("edges") - 1), build_term)


def _weighted_majority_bits() -> Column:
    """Build the fingerprint by setting each bit that has more than half of the total weight."""

    def majority_bit(position: int) -> Column:
        lane = col("lanes")[position % 32]
        shift = position // 32 * 32
        bit_weight = shiftrightunsigned(lane, shift).bitwiseAND(2**32 - 1)
        return shiftleft((2 * bit_weight > col("total")).cast("long"), position)

    return reduce(operator.add, map(majority_bit, range(BITS)))


def _build_tiles(classes: DataFrame, masks: list[int], tile_size: int) -> DataFrame:
    """Split the all-pairs comparisons for each shared key into tiles of ``rows`` by ``columns``."""
    entries = classes.select("*", posexplode(lit(masks)).alias("table", "mask"))
    entries = entries.withColumn(
        "key", col("fingerprint").bitwiseAND(col("mask"))
    ).drop("mask")
    key_cols = ["table", "key"]
    shared_keys = build_lookup(
        entries.groupBy(*key_cols).count().filter("count > 1"), key_cols, col("count")
    )
    strips = (
        shared_keys.join(entries, "inner")
        .withColumn("n_strips", ceil(col("count") / tile_size))
        .groupBy(
            *key_cols,
            "n_strips",
            pmod(xxhash64("fingerprint"), "n_strips").alias("strip"),
        )
        .agg(collect_list(struct(*classes.columns)).alias("members"))
    )
    other_strip = explode(sequence(lit(0), col("n_strips") - 1))
    replicated_df = strips.select(*key_cols, "strip", other_strip, "members")
    left_df = replicated_df.toDF(*key_cols, "i", "j", "rows")
    right_df = replicated_df.toDF(*key_cols, "j", "i", "columns")
    return left_df.join(right_df, [*key_cols, "i", "j"])
