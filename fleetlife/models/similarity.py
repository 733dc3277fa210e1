"""Nearest-neighbour matching of running units to failed ones, by initial profile or wear."""

from __future__ import annotations

import math
from itertools import pairwise

from pyspark.sql import DataFrame

from fleetlife.functions.values import array_expr, aliased_columns, double_literal
from fleetlife.models.scaling import RegimeScaler
from fleetlife.models.wear import fit_wear_model, predict_wear
from fleetlife.operators.units import INITIAL_CYCLES, build_lifetime_lookup, unit_ages
from fleetlife.plans.checkpoints import materialize
from fleetlife.plans.features import to_arrays
from fleetlife.plans.lookups import join_lookup
from fleetlife.plans.matrices import unit_vector_comoments
from fleetlife.plans.neighbours import (
    AccuracyTarget,
    approximate_neighbours,
    nearest_neighbours,
)
from fleetlife.schema import UNIT_KEY

# Ages are bucketed into bands, each 5% wider than the last, so a unit has at most 900 bands.
_BAND_GROWTH = 1.05

# A history up to a given age is summarised by its mean wear in this many equal segments.
_SEGMENTS = 6

# Keeps the weight of an exact match finite; roughly the noise in a segment's mean wear.
_DISTANCE_FLOOR = 0.01


def similar_units(
    train: DataFrame,
    test: DataFrame,
    scaler: RegimeScaler | None = None,
    k: int = 5,
    cycles: int = INITIAL_CYCLES,
    accuracy: AccuracyTarget | None = AccuracyTarget(),
) -> DataFrame:
    """Find each test unit's ``k`` nearest train units in the same dataset, by initial profile.

    A profile is the mean z-score of every sensor over the first ``cycles`` cycles. Profiles are
    noisy and high-dimensional, so an exact search scans most units. The default is therefore an
    approximate search with a measured ``accuracy``. Pass ``None`` for an exact search.
    """
    scaler = scaler or RegimeScaler.fit(train)

    def build_profiles(readings: DataFrame) -> DataFrame:
        initial_readings = readings.filter(f"unit_id IS NOT NULL AND cycle <= {cycles}")
        stats = unit_vector_comoments(
            scaler.z_vectors(initial_readings, "0"), scaler.sensors
        )
        means = stats.withColumnRenamed("mean_x", "vector")
        return to_arrays(means, UNIT_KEY, "vector").withColumnRenamed("unit_id", "id")

    train_profiles = materialize(build_profiles(train)).rows
    search_args = build_profiles(test), train_profiles, ["dataset"], k
    if accuracy is None:
        neighbours = nearest_neighbours(*search_args)
    else:
        neighbours = approximate_neighbours(*search_args, accuracy)
    return _with_neighbour_lifetime(neighbours, train).selectExpr(
        "dataset", "id AS unit_id", "rank", "neighbour_id", "lifetime", "distance"
    )


def match_trajectories(train: DataFrame, test: DataFrame, k: int = 10) -> DataFrame:
    """Estimate each test unit's remaining life from the ``k`` nearest train wear trajectories.

    The unit's whole wear history is compared with each train unit's history up to the same
    age. Returns one row per match, with its ``rank``, ``match_id``, ``match_lifetime``,
    ``distance`` and ``match_rul``, its remaining life at the test unit's ``last_cycle``.
    ``predicted_rul`` is the inverse-distance weighted mean of ``match_rul``. A unit whose
    dataset has no train units gets one row with null prediction and match columns.
    """
    wear_model = fit_wear_model(train, build_lifetime_lookup(train))
    train_vectors = materialize(
        _build_wear_history_vectors(predict_wear(train, wear_model))
    ).rows
    latest_test_vectors = _build_wear_history_vectors(
        predict_wear(test, wear_model)
    ).filter("is_latest")

    # If no train unit has readings in a test unit's age band, fall back to the nearest train band.
    train_bands = train_vectors.groupBy("dataset").agg(
        *aliased_columns(bands="collect_set(band)")
    )
    nearest_band = (
        "array_min(transform(bands, b -> struct(abs(b - band) AS gap, b AS band))).band"
    )
    queries = materialize(
        join_lookup(latest_test_vectors, train_bands, ["dataset"]).selectExpr(
            "dataset",
            "id",
            "last_cycle",
            "vector",
            f"coalesce({nearest_band}, band) AS band",
        )
    ).rows

    neighbours = nearest_neighbours(queries, train_vectors, ["dataset", "band"], k)
    matches = _with_neighbour_lifetime(neighbours, train)
    match_rul = "if(lifetime < last_cycle, 0, lifetime - last_cycle)"
    weight = f"1 / (distance + {double_literal(_DISTANCE_FLOOR)})"
    unit_window = "OVER (PARTITION BY dataset, id)"
    return queries.join(matches, ["dataset", "id"], "left").selectExpr(
        "dataset",
        "id AS unit_id",
        "last_cycle",
        f"sum({weight} * {match_rul}) {unit_window} / sum({weight}) {unit_window} AS predicted_rul",
        "rank",
        "neighbour_id AS match_id",
        "lifetime AS match_lifetime",
        f"{match_rul} AS match_rul",
        "distance",
    )


def _with_neighbour_lifetime(neighbours: DataFrame, train: DataFrame) -> DataFrame:
    lifetimes = unit_ages(train).selectExpr(
        "dataset", "unit_id AS neighbour_id", "age AS lifetime"
    )
    return join_lookup(
        materialize(neighbours).rows, lifetimes, ["dataset", "neighbour_id"]
    )


def _build_wear_history_vectors(wear_scores: DataFrame) -> DataFrame:
    """Build a ``vector`` summarising each unit's (``id``) wear history up to each age ``band``.

    Bands grow geometrically, so a fixed fraction of any age maps to a fixed band offset.
    """
    band_expr = f"int(floor(log({double_literal(_BAND_GROWTH)}, greatest(cycle, 1))))"
    band_stats = wear_scores.groupBy(*UNIT_KEY, *aliased_columns(band=band_expr)).agg(
        *aliased_columns(total="sum(wear)", n="count(wear)", last_cycle="max(cycle)")
    )
    window_spec = "PARTITION BY dataset, unit_id ORDER BY band"

    def mean_wear_expr(start_offset: int | str, end_offset: int) -> str:
        frame = f"OVER ({window_spec} RANGE BETWEEN {start_offset} PRECEDING AND {end_offset} PRECEDING)"
        return f"try_divide(sum(total) {frame}, sum(n) {frame})"

    offsets = [
        round(math.log(_SEGMENTS / segment, _BAND_GROWTH))
        for segment in range(_SEGMENTS, 0, -1)
    ]
    segment_means = [mean_wear_expr(start - 1, end) for end, start in pairwise(offsets)]
    segment_means.append(mean_wear_expr("UNBOUNDED", offsets[-1]))
    vector = array_expr(
        f"coalesce({mean}, {mean_wear_expr('UNBOUNDED', 0)}, 0D)"
        for mean in segment_means
    )
    return band_stats.selectExpr(
        "dataset",
        "unit_id AS id",
        "band",
        "last_cycle",
        f"{vector} AS vector",
        f"lead(band) OVER ({window_spec}) IS NULL AS is_latest",
    )
