"""Test operators against hand-checkable values, using small tables with custom feature names."""

from __future__ import annotations

import numpy as np
import pytest
from numpy.testing import assert_allclose

from fleetlife.functions.stages import LifeStages
from fleetlife.functions.values import nearest_integer
from fleetlife.operators import (
    charts,
    correlation,
    distributions,
    lifecycle,
    outliers,
    quality,
    regimes,
    signals,
    trends,
    units,
)
from fleetlife.schema import as_readings
from tests.helpers import collect_by_key, make_panel

FEATURES = ["up", "down", "flat", "spike", "gap"]


def approx(expected):
    return pytest.approx(expected, abs=1e-6)


@pytest.fixture(scope="module")
def fleet(spark):
    """Return readings for three units with lifetimes of 12, 5 and 1 cycles."""

    def make_reading(unit, cycle):
        up = 10 * unit + cycle
        spike = 100 if (unit, cycle) == (1, 7) else cycle % 3
        gap = float("nan") if (unit, cycle) == (1, 2) else cycle**2
        return unit, cycle, up, -2 * up, 518.67, spike, gap

    lifetimes = {1: 12, 2: 5, 3: 1}
    rows = [
        make_reading(unit, cycle)
        for unit, lifetime in lifetimes.items()
        for cycle in range(lifetime, 0, -1)
    ]
    return make_panel(spark, rows, FEATURES)


def test_null_counts_distinct_counts_and_constant_columns(fleet):
    nulls = quality.null_counts(fleet, FEATURES).where("n_null > 0")
    assert collect_by_key(nulls, "feature", "n_null") == {"gap": 1}
    distinct = collect_by_key(
        quality.distinct_counts(fleet, FEATURES), "feature", "n_distinct"
    )
    assert distinct == {"up": 16, "down": 16, "flat": 1, "spike": 4, "gap": 12}
    assert collect_by_key(
        quality.constant_columns(fleet, FEATURES), "feature", "value"
    ) == {"flat": 518.67}


def test_integers_beyond_double_precision_stay_distinct(spark):
    readings = make_panel(spark, [(2**60, 1, 0), (2**60 + 1, 1, 0)])
    distinct = quality.distinct_counts(readings, ["unit_id", "a"])
    assert collect_by_key(distinct, "feature", "n_distinct") == {"unit_id": 2, "a": 1}
    assert quality.duplicate_rows(readings, ["a"]).isEmpty()


def test_duplicate_rows_normalises_nan_and_signed_zero_but_respects_null_position(
    spark,
):
    rows = [
        (None, 1, 0.0, None),
        (None, 1, -0.0, float("nan")),
        (None, 1, None, 0.0),
        (None, 1, 0.0, None),
    ]
    duplicates = quality.duplicate_rows(make_panel(spark, rows, "ab"), ["a", "b"])
    assert collect_by_key(duplicates, "row_id", "first_row_id", "b") == {
        1: (0, None),
        3: (0, None),
    }


def test_cycle_count_summary(fleet):
    assert tuple(units.cycle_count_summary(fleet).first())[1:] == approx(
        (3, 6, 5.567764, 1, 3, 5, 8.5, 12)
    )


def test_unit_statistics(fleet):
    stats = collect_by_key(
        units.unit_sensor_stats(fleet, ["up"]), "unit_id", "mean", "std"
    )
    assert stats == {
        1: approx((16.5, 3.605551)),
        2: approx((23, 1.581139)),
        3: (31, None),
    }
    initial = units.initial_condition(fleet, ["up"])
    assert collect_by_key(initial, "unit_id", "mean") == {1: 15.5, 2: 23, 3: 31}


def test_sensor_noise(fleet):
    noise = signals.sensor_noise(fleet, FEATURES)
    assert collect_by_key(noise, "rank", "feature", "n_diffs", "noise_std") == {
        1: ("up", 15, 0),
        2: ("down", 15, 0),
        3: ("flat", 15, 0),
        4: ("gap", 13, approx(6.352871)),
        5: ("spike", 15, approx(37.447106)),
    }


@pytest.mark.parametrize(
    ("window", "center"), [(10, True), (3, True), (4, False), (1, True)]
)
def test_rolling_mean_matches_pandas(fleet, window, center):
    rows = (
        signals.rolling_mean(fleet, "gap", window, center)
        .orderBy("unit_id", "cycle")
        .toPandas()
    )
    expected = rows.groupby("unit_id")["gap"].rolling(window, center=center).mean()
    assert_allclose(rows["rolling_mean"], expected)


def test_stuck_sensor_runs_require_more_than_two_distinct_values(spark):
    sensor_values = [1, 2, 0.0, -0.0, 0.0, None, 0.0, 0.0, 2, 2, 2]
    rows = [
        (1, cycle, x, min(x, 1) if x else x)
        for cycle, x in enumerate(sensor_values, start=1)
    ]
    runs = signals.stuck_sensor_runs(
        make_panel(spark, rows, "ab"), ["a", "b"], min_rows=3
    )
    assert collect_by_key(runs, ["feature", "first_cycle"], "last_cycle") == {
        ("a", 3): 5,
        ("a", 9): 11,
    }


def test_missing_cycles_count_towards_rul_and_lifetime(spark):
    readings = make_panel(spark, [(1, 5, 0), (1, 1, 0), (1, 2, 0)])
    assert collect_by_key(lifecycle.with_rul(readings), "cycle", "rul") == {
        1: 4,
        2: 3,
        5: 0,
    }
    assert collect_by_key(
        units.unit_lifetimes(readings), "unit_id", "n_cycles", "lifetime"
    ) == {1: (3, 5)}


def test_life_stages(fleet):
    counts = collect_by_key(lifecycle.stage_counts(fleet), "life_stage", "n", "rank")
    assert counts == {"Early-life": (3, 3), "Mid-life": (10, 1), "Late-life": (5, 2)}
    means = lifecycle.stage_means_wide(fleet, ["up"]).first()
    assert (means.early_life, means.mid_life, means.late_life) == approx(
        (14.666667, 18.1, 23.8)
    )
    zscores = collect_by_key(lifecycle.stage_zscores(fleet, ["up"]), "stage_order", "z")
    assert zscores == approx({0: -1.112070, 1: -0.200586, 2: 1.312656})
    changes = lifecycle.relative_change(fleet, FEATURES).orderBy("rank").toPandas()
    assert list(changes["feature"]) == ["gap", "up", "down", "spike", "flat"]
    assert list(changes["relative_change"]) == approx(
        [77.2, 0.622727, -0.622727, -0.1, 0]
    )


def test_custom_life_stages(fleet):
    stages = LifeStages((0, 0.5, 1), ("unit's youth", "old"))
    counts = lifecycle.stage_counts(fleet, stages)
    assert collect_by_key(counts, "life_stage", "n") == {"unit's youth": 8, "old": 10}
    with pytest.raises(ValueError, match="increase"):
        LifeStages((0, 1, 1), ("a", "b"))


def test_relative_change_from_zero_is_null(spark):
    readings = make_panel(spark, [(1, 1, 0), (1, 5, 3)])
    assert lifecycle.relative_change(readings, ["a"]).first().relative_change is None


def test_constant_sensor_gives_exact_zeros_across_partitions(spark):
    readings = spark.range(20_631, numPartitions=7).selectExpr(
        "id AS row_id",
        "'d' AS dataset",
        "id % 3 AS unit_id",
        "id AS cycle",
        "518.67D AS a",
    )
    results = {
        "std": units.unit_sensor_stats(readings, ["a"]),
        "z": lifecycle.stage_zscores(readings, ["a"]),
        "relative_change": lifecycle.relative_change(readings, ["a"]),
        "slope": trends.unit_sensor_trends(readings, ["a"]),
        "drift": trends.unit_drift(readings, ["a"]),
        "within_var + between_var": units.unit_variability(readings, ["a"]),
        "std + abs(mean - 518.67D)": regimes.regime_sensor_stats(
            readings, ["a"], ["a"]
        ),
    }
    for expression, result in results.items():
        assert {row[0] for row in result.selectExpr(expression).collect()} == {
            0
        }, expression
    assert correlation.rul_correlation(readings, ["a"]).first().r is None


@pytest.mark.parametrize(
    ("cycle", "value"),
    [
        pytest.param("25", "2716.63D", id="copies of one reading"),
        pytest.param("id", "2716.6D + pmod(hash(id), 9) / 100", id="one long history"),
    ],
)
def test_rul_correlation_is_numerically_stable_for_million_row_unit(
    spark, cycle, value
):
    readings = spark.range(1_200_000, numPartitions=2).selectExpr(
        "id AS row_id",
        "'d' AS dataset",
        "if(id % 6 = 0, id % 1000, 0) AS unit_id",
        f"if(id % 6 = 0, id DIV 6000, {cycle}) AS cycle",
        f"if(id % 6 = 0, 2716.6D + (id DIV 200000 + pmod(hash(id), 9)) / 100, {value}) AS a",
    )
    rows = lifecycle.with_rul(readings).select("a", "rul").toArrow()
    expected = np.corrcoef(rows["a"], rows["rul"])[0, 1]
    r = correlation.rul_correlation(readings, ["a"]).first().r
    assert r == pytest.approx(expected, abs=1e-10)


def test_iqr_fences_and_outliers(fleet):
    fences = outliers.iqr_fences(fleet, ["spike"]).first()
    assert tuple(fences) == ("d", "spike", 0.25, 2, 1.75, -2.375, 4.625)
    assert tuple(outliers.top_outlier_sensor(fleet, FEATURES).first()) == (
        "d",
        "spike",
        1,
    )
    assert outliers.outlier_counts(fleet, ["spike"], k=100).first().n_outliers == 0


def test_cycle_and_rul_correlations(fleet):
    cycle_corr = collect_by_key(
        correlation.cycle_correlation(fleet, FEATURES), "feature", "r"
    )
    assert cycle_corr == approx(
        {
            "up": 0.062730,
            "down": -0.062730,
            "spike": 0.121026,
            "gap": 0.969020,
            "flat": None,
        }
    )
    rul_corr = collect_by_key(correlation.rul_correlation(fleet, FEATURES), "rank", "r")
    assert rul_corr == approx(
        {1: -0.918854, 2: -0.412301, 3: 0.055119, 4: 0.918854, 5: None}
    )


def test_redundant_sensor_groups_are_transitive(spark):
    angles = np.linspace(0, 2 * np.pi, 36, endpoint=False)
    rows = [(1, 1, 7, *np.cos(angle + np.array([0, 0.4, 0.8]))) for angle in angles]
    groups = correlation.redundant_sensor_groups(
        make_panel(spark, rows, "abcd"), list("abcd")
    )
    assert collect_by_key(
        groups, "feature", "group_id", "group_size", "n_links", "is_kept"
    ) == {
        "a": (1, 1, 0, True),
        "b": (2, 3, 1, False),
        "c": (2, 3, 2, True),
        "d": (2, 3, 1, False),
    }


@pytest.mark.parametrize(
    ("values", "bins"),
    [
        ([0, 0.3, 1], 10),
        ([518.67] * 3, 4),
        ([i / 10_000 for i in range(-18, 13)], 30),
        ([1, 2], 1),
    ],
)
def test_histogram_matches_numpy_including_values_on_bin_edges(spark, values, bins):
    readings = make_panel(spark, [(1, 1, value) for value in values])
    result = (
        distributions.setting_histograms(readings, ["a"], bins)
        .orderBy("bin")
        .toPandas()
    )
    counts, edges = np.histogram(values, bins)
    assert list(result["n"]) == list(counts)
    assert list(result["lo"]) == list(edges[:-1]) and list(result["hi"]) == list(
        edges[1:]
    )


def test_density_curve(fleet):
    curve = collect_by_key(
        distributions.density_curve(fleet, []).where("feature = 'rul'"),
        "point",
        "density",
    )
    assert (curve[0], curve[100], curve[199]) == approx((0.077139, 0.072342, 0.033359))


def test_chart_data_for_selected_units(fleet):
    traces = charts.sensor_traces(fleet, {3: ["up", "flat"], 2: ["gap"], 9: ["up"]})
    first_values = collect_by_key(
        traces.where("cycle = 1"), ["unit_id", "feature"], "value"
    )
    assert first_values == {(3, "up"): 31, (3, "flat"): 518.67, (2, "gap"): 1}
    aligned = charts.sensor_vs_rul(fleet, ["up"], [2])
    assert collect_by_key(aligned, "rul", "value") == {
        4: 21,
        3: 22,
        2: 23,
        1: 24,
        0: 25,
    }
    smoothed = charts.smoothed_trace(fleet, "up", [1]).dropna()
    assert collect_by_key(smoothed, "cycle", "rolling_mean") == {
        6: 15.5,
        7: 16.5,
        8: 17.5,
    }


def test_nearest_integer_rounds_ties_up_and_returns_null_on_overflow(spark):
    cases = {
        0.5: 1,
        -0.5: 0,
        -1.5: -1,
        2.5: 3,
        0.49999999999999994: 0,
        1e19: None,
        float("inf"): None,
    }
    rounded = make_panel(spark, [(1, 1, x) for x in cases]).selectExpr(
        "a", f"{nearest_integer('a')} AS whole"
    )
    assert collect_by_key(rounded, "a", "whole") == cases


def test_as_readings_adapts_custom_panel_schema(spark):
    pumps = spark.createDataFrame(
        [(10, 7, "4", 1, 3), (11, 7, "4", 2, 5)],
        "id int, site int, pump string, week int, bar int",
    )
    readings = as_readings(
        pumps, ["bar"], row_id="id", dataset="site", unit_id="pump", cycle="week"
    )
    diffs = signals.sensor_diffs(readings, ["bar"])
    assert collect_by_key(diffs, "row_id", "bar_diff") == {10: None, 11: 2}
