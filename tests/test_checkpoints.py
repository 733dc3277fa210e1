"""Test that checkpoint stats and model fitting work even if Spark reports no observed metrics."""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

import numpy as np
import pytest

from fleetlife.models.health import HealthyBaseline
from fleetlife.models.scaling import RegimeScaler
from fleetlife.plans.checkpoints import materialize
from tests.helpers import (
    assert_same_rows,
    collect_by_key,
    frame,
    make_panel,
    recorded_work,
)


@pytest.fixture
def unreported(spark):
    """Return a session with no query listeners, simulating events dropped by a full event queue."""
    session = spark.newSession()
    # The first observation registers the listener, so trigger it before clearing the listeners.
    materialize(session.range(1))
    session._jsparkSession.listenerManager().clear()
    return session


def run_with_timeout(func):
    """Return the result of ``func``, raising a timeout error if it hangs."""
    with ThreadPool(1) as pool:
        return pool.apply_async(func).get(timeout=120)


@pytest.mark.parametrize("rows", [[("é", 3), ("é", 3), (None, 4), ("", None)], []])
def test_table_stats_match_without_observed_metrics(spark, unreported, rows):
    def materialize_rows(session):
        return materialize(
            frame(session, rows, "name string, n bigint"), total="sum(n)"
        )

    actual = run_with_timeout(lambda: materialize_rows(unreported))
    expected = materialize_rows(spark)
    assert (actual.n_rows, actual.n_bytes) == (len(rows), expected.n_bytes)
    assert actual.totals == expected.totals == {"total": 10 if rows else None}
    assert_same_rows(actual.rows, expected.rows)


def test_observed_metrics_are_not_recomputed(spark, tmp_path):
    with recorded_work(spark, tmp_path, tmp_path / "log") as metrics:
        checkpoint = materialize(spark.range(100, numPartitions=4), total="sum(id)")
    assert (checkpoint.n_rows, checkpoint.totals) == (100, {"total": 4950})
    assert metrics.rows_shuffled == 0


def test_baseline_saves_and_scores_without_observed_metrics(unreported, tmp_path):
    values = np.arange(1.0, 21) ** 2
    rows = [(1, cycle, 0.0, value) for cycle, value in enumerate(values, start=1)]
    readings = make_panel(unreported, rows, ["load", "a"])

    def fit_and_score():
        scaler = RegimeScaler.fit(readings, ["a"], ["load"])
        HealthyBaseline.fit(readings, scaler).save(str(tmp_path))
        baseline = HealthyBaseline.load(unreported, str(tmp_path))
        return collect_by_key(baseline.score(readings), "row_id", "score")

    z = (values - values.mean()) / values.std()
    expected = (z - z[:10].mean()) ** 2 / (z[:10].var() + 0.01)
    assert run_with_timeout(fit_and_score) == pytest.approx(dict(enumerate(expected)))
