"""Test analyses on synthetic fleets with hand-computed results or injected patterns."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from fleetlife.models.scaling import RegimeScaler
from fleetlife.models.spikes import detect_sensor_spikes
from fleetlife.operators import (
    charts,
    correlation,
    distributions,
    lifecycle,
    outliers,
    quality,
    signals,
    survival,
    trends,
    units,
)
from fleetlife.queries import modelling
from tests.helpers import collect_by_key, make_panel


def make_units_with_ages(spark, ages):
    return make_panel(spark, [(unit, age, 0) for unit, age in enumerate(ages)])


def make_sensor_traces(spark, *histories):
    """Build readings of sensor ``a``, one unit per history. Unit IDs start at 0 and cycles at 1."""
    rows = [
        (u, c + 1, x)
        for u, values in enumerate(histories)
        for c, x in enumerate(values)
    ]
    return make_panel(spark, rows)


@pytest.fixture
def failed_and_running(spark):
    return make_units_with_ages(spark, [10, 20, 20, 40]), make_units_with_ages(
        spark, [15, 20]
    )


def test_survival_curve_includes_censored_units_in_risk_set(failed_and_running):
    curve = survival.survival_curve(*failed_and_running)
    assert collect_by_key(curve, "cycle", "n_at_risk") == {10: 6, 15: 5, 20: 4, 40: 1}
    assert collect_by_key(curve, "cycle", "survival") == approx(
        {10: 5 / 6, 15: 5 / 6, 20: 5 / 12, 40: 0}
    )


def test_forecast_uses_conditional_failure_probability(failed_and_running):
    forecast = survival.failure_forecast(*failed_and_running, horizons=[4, 5, 20])
    expected = {4: (0, 0), 5: approx((0.5, 0.5)), 20: approx((1.5, 0.5))}
    assert collect_by_key(forecast, "horizon", "expected_failures", "std") == expected


def test_forecast_is_accurate_under_random_censoring(spark):
    rng = np.random.default_rng(0)
    lifetimes = np.ceil(150 * rng.weibull(4, 4000))
    censor_times = rng.integers(1, 300, 4000)
    has_failed = lifetimes <= censor_times
    failed = lifetimes[has_failed].astype(int).tolist()
    running = censor_times[~has_failed].tolist()
    for row in survival.failure_forecast(
        make_units_with_ages(spark, failed), make_units_with_ages(spark, running)
    ).collect():
        n_failures = ((lifetimes - censor_times)[~has_failed] <= row.horizon).sum()
        assert n_failures == approx(row.expected_failures, abs=3 * row.std)


def test_forecast_approximates_rul_labels(spark, data_root):
    """The tolerance is loose because the forecast assumes non-informative censoring."""
    labels = pd.read_parquet(data_root / "sf0.1/rul_labels.parquet")["rul"].dropna()
    forecast = modelling.failure_forecast(spark, str(data_root / "sf0.1")).toPandas()
    for horizon, fleets in forecast.groupby("horizon"):
        failure_fraction = fleets["expected_failures"].sum() / fleets["n_running"].sum()
        assert failure_fraction == approx((labels <= horizon).mean(), abs=0.15)


def test_best_replacement_age_minimises_cost_per_cycle(spark):
    costs = survival.replacement_costs(
        make_units_with_ages(spark, [10, 11, 11, 11]),
        make_units_with_ages(spark, []),
        5,
    )
    assert collect_by_key(costs, "cycle", "mean_life") == approx({10: 10, 11: 10.75})
    assert collect_by_key(costs, "cycle", "cost_per_cycle") == approx(
        {10: 2 / 10, 11: 5 / 10.75}
    )
    assert collect_by_key(costs, "cycle", "is_best") == {10: True, 11: False}


def test_spike_detection_ignores_step_and_regime_changes(spark):
    def make_reading(cycle):
        load = 50 if cycle % 10 == 0 else 0
        return (
            1,
            cycle,
            load,
            20 * load + cycle % 3 + 30 * (cycle == 55) + 30 * (cycle >= 398),
        )

    readings = make_panel(
        spark, [make_reading(cycle) for cycle in range(1, 400)], ["load", "a"]
    )
    spikes = detect_sensor_spikes(readings, RegimeScaler.fit(readings, ["a"], ["load"]))
    assert [row.cycle for row in spikes.collect()] == [55]


def test_per_regime_iqr_bounds_detect_outliers_missed_by_pooled_bounds(spark):
    rows = [(1, 1, 0.2, x) for x in (1, 2, 3, 4, 50)] + [
        (1, 1, 9.5, 100 + x) for x in range(5)
    ]
    readings = make_panel(spark, rows, ["load", "a"])
    counts = outliers.regime_outlier_counts(readings, ["a"], settings=["load"])
    assert collect_by_key(counts, "regime_1", "q1", "q3", "n_outliers") == {
        0: (2, 4, 1),
        10: (101, 103, 0),
    }
    assert outliers.outlier_counts(readings, ["a"]).first().n_outliers == 0


def test_outliers_by_episode_and_by_stage(spark):
    readings = make_sensor_traces(spark, [5, 1, *[5] * 15, 7, 9, 8])
    episodes = outliers.outlier_episodes(readings, ["a"])
    metric_cols = ("last_cycle", "n_outliers", "peak_excess", "rul_at_start")
    assert collect_by_key(episodes, "first_cycle", *metric_cols) == {
        2: (2, 1, 4, 18),
        18: (20, 3, 4, 2),
    }
    stages = collect_by_key(
        outliers.outliers_by_stage(readings, ["a"]), "life_stage", "n_low", "n_high"
    )
    assert stages == {"Early-life": (1, 0), "Mid-life": (0, 0), "Late-life": (0, 3)}


def test_rank_correlation_matches_pandas_with_ties_and_missing_values(spark):
    rng = np.random.default_rng(0)
    values = [None, float("nan"), -0.0, 0.0, 1.0, 2.0, 3.5]
    rows = [
        (u, cycle, rng.choice(values), -cycle // 4)
        for u in (1, 2)
        for cycle in range(40)
    ]
    rows = rows[:-15] + rows[:9]
    pdf = pd.DataFrame(rows, columns=["unit_id", "cycle", "a", "b"], dtype=float)
    pdf["rul"] = pdf.groupby("unit_id")["cycle"].transform("max") - pdf["cycle"]
    result = correlation.rul_rank_correlation(
        make_panel(spark, rows, ["a", "b"]), ["a", "b"]
    )
    expected = pdf.corr("spearman")["rul"][["a", "b"]].to_dict()
    assert collect_by_key(result, "feature", "rho") == approx(expected, abs=1e-12)


def test_sensor_scorecard_metrics(spark):
    readings = make_sensor_traces(spark, [1, 2, None, 4], [3, 2, 1], [1, 2, 1], [7])
    score = trends.sensor_scorecard(readings, ["a"]).first()
    assert score[2:] == approx((3, 2 / 3, 2 / 3, 1 / 3))


def test_degradation_onset_is_first_cycle_above_noise_threshold(spark):
    # One of the 58 first differences is 10 and the rest are 0, so twice their standard deviation is 2.6.
    readings = make_sensor_traces(spark, [0] * 20 + [10] * 10, [0] * 30)
    onsets = signals.degradation_onset(readings, "a")
    expected = {0: (19, 11), 1: (None, None)}
    assert (
        collect_by_key(onsets, "unit_id", "onset_cycle", "warning_cycles") == expected
    )


def test_train_test_shift_reports_ks_statistic(spark):
    train = make_sensor_traces(spark, [1, 2, 3, 4, None])
    test = make_sensor_traces(spark, [3, 4, 5])
    assert distributions.train_test_shift(train, test, ["a"]).first()[2:] == (
        4,
        3,
        2.5,
        4,
        0.5,
    )


def test_audit_reports_missing_duplicate_conflicting_and_late_cycles(spark):
    rows = [(1, 1, 0), (1, 2, 0), (1, 2, 0), (1, 9, 0), (1, 4, 0), (1, 9, 1)]
    assert quality.cycle_sequence_audit(
        make_panel(spark, rows), ["a"]
    ).first().asDict() == {
        "dataset": "d",
        "unit_id": 1,
        "n_rows": 6,
        "first_cycle": 1,
        "last_cycle": 9,
        "n_missing": 5,
        "longest_gap": 4,
        "n_repeated": 2,
        "n_conflicting": 1,
        "n_late": 1,
    }


def test_sensor_profile_aligns_units_by_rul(spark):
    profile = charts.sensor_rul_profile(
        make_sensor_traces(spark, [1, 2, 9], [None, 7]), ["a"]
    )
    expected = {0: (2, 8, 7, 9), 1: (1, 2, 2, 2), 2: (1, 1, 1, 1)}
    assert collect_by_key(profile, "rul", "n_units", "mean", "min", "max") == expected


def test_initial_condition_vs_lifetime_detects_negative_correlation(spark):
    readings = make_sensor_traces(spark, [2, 4, 50], [1, 3, -9, 0], [0, 2, 7, 7, 7])
    assert units.initial_condition_vs_lifetime(readings, ["a"], 2).first()[
        2:
    ] == approx((3, -1))


def test_with_rul_recomputes_stale_lifetime_column(spark):
    labelled_df = lifecycle.with_life_labels(make_sensor_traces(spark, [0, 0]))
    combined_df = labelled_df.unionByName(
        make_panel(spark, [(0, 10, 0)]), allowMissingColumns=True
    )
    assert collect_by_key(
        lifecycle.with_rul(combined_df), "cycle", "lifetime", "rul"
    ) == {
        1: (10, 9),
        2: (10, 8),
        10: (10, 0),
    }
