"""Backtest a predictive maintenance policy that withdraws units before their predicted failure.

Compares failures prevented against useful life lost at several remaining useful life (RUL)
thresholds. Each unit is scored with out-of-fold predictions from a linear RUL model.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fleetlife.functions.values import HAS_UNIT_AND_CYCLE, array_expr, aliased_columns
from fleetlife.models.linear import held_out_predictions
from fleetlife.models.scaling import RegimeScaler
from fleetlife.operators.lifecycle import with_rul
from fleetlife.plans.checkpoints import materialize
from fleetlife.plans.chunks import split_groups
from fleetlife.schema import UNIT_KEY, UNIT_CYCLE_KEY
from fleetlife.sources.commits import OutputFolder

RUL_LIMITS = (0, 10, 20, 30, 40)
SMOOTHING_CYCLES = 10


def run_maintenance_backtest(
    train: DataFrame,
    report_dir: str,
    rul_limits: Sequence[int] = RUL_LIMITS,
    scaler: RegimeScaler | None = None,
) -> DataFrame:
    """Commit out-of-fold ``predictions``, per-unit ``outcomes`` and a ``summary``.

    Returns the summary, which has the withdrawn and failed unit counts and the ``cycles_lost`` to
    withdrawal per dataset and ``rul_limit``. Datasets with all units in one fold are excluded.
    """
    labelled = with_rul(train.filter(HAS_UNIT_AND_CYCLE))
    with OutputFolder(train.sparkSession, report_dir).new_commit() as commit:
        out_of_fold = held_out_predictions(labelled, scaler or RegimeScaler.fit(train))
        predictions = commit.write("predictions", out_of_fold)
        outcomes = commit.write(
            "outcomes", simulate_withdrawals(predictions, rul_limits)
        )
        summary_aggs = aliased_columns(
            n_withdrawn="count(withdrawal_cycle)",
            n_failed="count_if(outcome = 'failed')",
            cycles_lost="sum(cycles_lost)",
        )
        return commit.write(
            "summary", outcomes.groupBy("dataset", "rul_limit").agg(*summary_aggs)
        )


def simulate_withdrawals(
    predictions: DataFrame,
    rul_limits: Sequence[int] = RUL_LIMITS,
    window_size: int = SMOOTHING_CYCLES,
) -> DataFrame:
    """Return ``outcome``, ``withdrawal_cycle`` and ``cycles_lost`` per unit and ``rul_limit``.

    A unit is withdrawn at the first cycle before failure where the rolling mean of
    ``predicted_rul`` is below the limit. The window spans the last ``window_size`` cycle numbers.
    """
    per_cycle = predictions.groupBy(*UNIT_CYCLE_KEY, "rul").agg(
        *aliased_columns(total="sum(predicted_rul)", n="count(1)")
    )
    chunks = split_groups(
        materialize(per_cycle), UNIT_KEY, ["cycle"], before=window_size - 1
    )
    window = chunks.over(f"RANGE BETWEEN {window_size - 1} PRECEDING AND CURRENT ROW")
    should_withdraw = "rul > 0 AND outlook < rul_limit"
    outcome_aggs = aliased_columns(
        outcome=f"if(bool_or({should_withdraw}), 'withdrawn', 'failed')",
        withdrawal_cycle=f"min(if({should_withdraw}, cycle, NULL))",
        cycles_lost=f"max(if({should_withdraw}, rul, 0))",
    )
    return (
        chunks.with_columns(outlook=f"sum(total) {window} / sum(n) {window}")
        .result()
        .selectExpr(
            "*",
            f"explode({array_expr(map(str, sorted(set(rul_limits))))}) AS rul_limit",
        )
        .groupBy(*UNIT_KEY, "rul_limit")
        .agg(*outcome_aggs)
    )
