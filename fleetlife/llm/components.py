"""Connected components by repeated contraction (Boegeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from fleetlife.llm.documents import build_lookup
from fleetlife.plans.checkpoints import Materialized, materialize
from fleetlife.plans.lookups import Lookup, join_lookup


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each node connected to another by an edge ``(a, b)``.

    A component's id is one of its nodes. In each iteration, every node merges into its
    lowest-ranked neighbour. Ranking by id collapses dense subgraphs immediately. Ranking by hash
    in alternate iterations shrinks any graph by a constant fraction, so long chains also converge
    in a logarithmic number of iterations.
    """
    edges = _normalize_edges(links)
    leader_maps: list[DataFrame] = []
    while edges.n_rows:
        leaders = _select_leaders(edges.rows, len(leader_maps))
        contracted = edges.rows
        for _ in ("a", "b"):
            endpoints = contracted.toDF("node", "other")
            contracted = leaders.join(endpoints, "inner").select("other", "leader")
        edges = _normalize_edges(contracted.toDF("a", "b"))
        leader_maps.append(leaders.table.select("node", "leader"))

    if not leader_maps:
        return edges.rows.toDF("node", "component")
    components = leader_maps.pop().toDF("node", "component")
    for leader_map in reversed(leader_maps):
        joined = join_lookup(
            leader_map, components.toDF("leader", "component"), ["leader"]
        )
        components = joined.select(
            "node", coalesce("component", "leader").alias("component")
        )
    return components


def _normalize_edges(edges: DataFrame) -> Materialized:
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return materialize(ordered.filter("a != b").distinct())


def _select_leaders(edges: DataFrame, iteration: int) -> Lookup:
    def rank(node: Column) -> Column:
        return xxhash64(node, lit(iteration)) if iteration % 2 else node

    a, b = col("a"), col("b")
    candidates = edges.select(
        explode(array(a, b)).alias("node"),
        when(rank(a) < rank(b), a).otherwise(b).alias("offer"),
    )
    leaders = candidates.groupBy("node").agg(
        min_by("offer", rank(col("offer"))).alias("leader"), count("*").alias("degree")
    )
    return build_lookup(leaders, ["node"], col("degree"))
