"""Newton's method for one convex loss per group, where each step is a Spark pass over all rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fleetlife.functions.values import aliased_columns
from fleetlife.plans.batches import Columns, Model, apply_per_group
from fleetlife.plans.lookups import Lookup

MAX_STEPS = 200

TERMS_SCHEMA = "position int, total double"
_STATE_SCHEMA = "weights array<double>, best array<double>, loss double, done boolean"

# Convergence threshold on the squared Newton decrement. The remaining error is of similar size.
_TOLERANCE = 1e-9


def pack_loss_terms(
    n: float, loss: float, gradient: np.ndarray, hessian: np.ndarray
) -> Columns:
    """Pack the total loss of ``n`` examples and its derivatives into rows to sum by position."""
    totals = np.concatenate([[n, loss], gradient.ravel(), hessian.ravel()])
    return {"position": np.arange(len(totals)), "total": totals}


def minimize(
    initial_df: DataFrame,
    keys: Sequence[str],
    evaluate: Callable[[Lookup], DataFrame],
    penalty: float,
) -> DataFrame:
    """Find the ``weights`` per group that minimize mean loss + ``penalty`` * squared L2 norm.

    ``initial_df`` has ``keys`` and the initial ``weights``. ``evaluate`` takes such a table and
    returns ``keys`` and :func:`pack_loss_terms` rows for any number of disjoint parts per group.
    """
    initial_state_cols = aliased_columns(
        best="weights", loss="double('inf')", done="false"
    )
    state = Lookup(initial_df.select(*keys, "weights", *initial_state_cols), keys)

    def update_state(group: pa.Table) -> Columns:
        totals = np.bincount(group["position"].to_numpy(), group["total"].to_numpy())
        next_state = _take_newton_step(
            group.slice(0, 1).to_pylist()[0], totals, penalty
        )
        return {name: [value] for name, value in next_state.items()}

    for _ in range(MAX_STEPS):
        if state.table.filter("NOT done").isEmpty():
            return state.table.select(*keys, "weights")
        sums = (
            evaluate(state)
            .groupBy(*keys, "position")
            .agg(*aliased_columns(total="sum(total)"))
        )
        sums_with_state = sums.join(state.table, list(keys))
        state = Lookup(
            apply_per_group(sums_with_state, keys, update_state, _STATE_SCHEMA), keys
        )
    raise ArithmeticError(f"no minimum was reached in {MAX_STEPS} steps")


def minimize_in_task(
    initial_weights: np.ndarray,
    evaluate: Callable[[np.ndarray], Columns],
    penalty: float,
) -> np.ndarray:
    """Compute warm-start weights for :func:`minimize` from a summary that fits in one task."""
    state = {
        "weights": initial_weights,
        "best": initial_weights,
        "loss": np.inf,
        "done": False,
    }
    for _ in range(MAX_STEPS):
        state = _take_newton_step(state, evaluate(state["weights"])["total"], penalty)
        if state["done"]:
            break
    return state["best"]


def _take_newton_step(state: Model, totals: np.ndarray, penalty: float) -> Model:
    """Take a Newton step, or backtrack halfway to the best weights if the loss rose or is NaN."""
    if state["done"]:
        return state
    weights = np.asarray(state["weights"])
    means = totals[1:] / totals[0]
    n_weights = len(weights)
    loss = means[0] + penalty * weights @ weights
    if not loss <= state["loss"]:
        return {**state, "weights": (weights + state["best"]) / 2}
    gradient = means[1 : n_weights + 1] + 2 * penalty * weights
    hessian = means[n_weights + 1 :].reshape(
        n_weights, n_weights
    ) + 2 * penalty * np.eye(n_weights)
    step = np.linalg.solve(hessian, gradient)
    converged = bool(step @ gradient < _TOLERANCE)
    return {"weights": weights - step, "best": weights, "loss": loss, "done": converged}
