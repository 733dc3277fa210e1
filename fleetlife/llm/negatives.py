"""Hard negative mining for contrastive training.

A hard negative is similar to the anchor but scores clearly below the positive. Each positive
defines a score range for its negatives, and an anchor's ranges can overlap. Their upper bounds
split the scores into disjoint intervals (*slots*), so a candidate falls in one slot however many
ranges contain it. :mod:`.slot_search` keeps the top k per slot. Slots are ordered, so the top
candidates under a bound are those in its slot followed by those in the lower-scoring slots.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, flatten, lit, struct

from fleetlife.functions.values import finite, aliased_columns
from fleetlife.llm.slot_search import HIGHEST_SCORE, LOWEST_SCORE, SlotSearch
from fleetlife.plans.checkpoints import Materialized, materialize

_EMBEDDING_COLUMNS = ["vec_id", "label", "embedding"]


@dataclass(frozen=True)
class MiningConfig:
    """Configuration for hard negative mining.

    Each of an anchor's top ``n_positives`` is paired with the top ``n_negatives`` that score within
    the ``percent`` range of its own score. A score is the inner product after multiplying all
    components by ``scale`` and rounding down. Each task holds one block of anchors and one block
    of candidates, of about ``block_bytes`` each.
    """

    n_positives: int = 5
    n_negatives: int = 10
    percent: tuple[int, int] = (30, 90)
    scale: float = 256
    block_bytes: int = 64 * 1024 * 1024

    def __post_init__(self) -> None:
        if min(self.n_positives, self.n_negatives, self.scale, self.block_bytes) <= 0:
            raise ValueError(
                "the counts, the scale and the block size must be positive"
            )
        if not 0 <= self.percent[0] <= self.percent[1] <= 100:
            raise ValueError("need two ascending percentages between 0 and 100")


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Mine triplets by exact search over all rows of ``vec_id``, ``label`` and ``embedding``.

    An anchor's positives are the top-scoring other rows with the same label, and its negatives have
    a different label. Rows are ranked by descending score, then ascending id. Returns
    ``anchor_id``, ``positive_id``, ``rank`` (1-based), ``negative_id``, ``positive_score`` and
    ``negative_score``. Score ranges include both bounds. If ``positive_score`` is below 0, its
    range is empty unless the bounds are equal.

    Rows with a null id, label or vector, or a null or non-finite component, are dropped. Rows are
    deduplicated by id, keeping the smallest by label and vector. Shorter vectors, including empty
    ones, are zero-padded, and scores are clamped to the 64-bit range. Extra columns are used only
    to evaluate ``is_anchor``. The result is empty if the input is empty or has no anchors.
    """
    candidates = _select_candidates(embeddings, is_anchor)
    anchors = candidates.rows.filter("is_anchor").select(*_EMBEDDING_COLUMNS)

    def search_top_k(queries: DataFrame, k: int, same_label: bool) -> DataFrame:
        slot_search = SlotSearch(k, same_label, config.scale, config.block_bytes)
        return slot_search.best(materialize(queries), candidates)

    unbounded_queries = anchors.withColumns(
        {"uppers": lit([HIGHEST_SCORE]), "floor": lit(LOWEST_SCORE)}
    )
    lower_sql, upper_sql = (
        f"CAST(entry.score AS decimal(19)) * {pct} * 0.01" for pct in config.percent
    )
    positives = materialize(
        search_top_k(unbounded_queries, config.n_positives, same_label=True)
        .selectExpr("anchor_id", "posexplode(best) AS (slot, entry)")
        .select(
            "*",
            *aliased_columns(
                lower=f"bigint(ceil({lower_sql}))", upper=f"bigint(floor({upper_sql}))"
            ),
        )
    ).rows

    bounds = positives.groupBy(col("anchor_id").alias("vec_id")).agg(
        *aliased_columns(
            uppers="sort_array(collect_list(upper), false)", floor="min(lower)"
        )
    )
    negatives = search_top_k(
        anchors.join(bounds, "vec_id"), config.n_negatives, same_label=False
    )
    anchor_window = Window.partitionBy("anchor_id").orderBy("slot")
    negatives_under_bound = collect_list("best").over(
        anchor_window.rowsBetween(0, Window.unboundedFollowing)
    )
    return (
        positives.join(negatives, ["anchor_id", "slot"], "left")
        .withColumn(
            "best", F.slice(flatten(negatives_under_bound), 1, config.n_negatives)
        )
        .selectExpr("*", "posexplode(best) AS (position, negative)")
        .filter("negative.score >= lower")
        .selectExpr(
            "anchor_id",
            "entry.vec_id AS positive_id",
            "position + 1 AS rank",
            "negative.vec_id AS negative_id",
            "entry.score AS positive_score",
            "negative.score AS negative_score",
        )
    )


def _select_candidates(embeddings: DataFrame, is_anchor: Column) -> Materialized:
    """Drop invalid embeddings, deduplicate by ``vec_id`` and materialize the result."""
    valid_df = (
        embeddings.select(*_EMBEDDING_COLUMNS, is_anchor.alias("is_anchor"))
        .filter("vec_id IS NOT NULL AND label IS NOT NULL")
        .filter(f"forall(embedding, x -> {finite('x')} IS NOT NULL)")
    )
    min_record = F.min(struct("label", "embedding", "is_anchor")).alias("first")
    grouped_by_id = valid_df.groupBy(col("vec_id").cast("long").alias("vec_id"))
    return materialize(grouped_by_id.agg(min_record).select("vec_id", "first.*"))
