"""Compare life phase segmentation with a brute-force search over all change point pairs."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose, assert_array_equal
from tests.brute_force import SENSORS, UNIT, load_standardised


def min_segmentation_error(cycles: np.ndarray, z_scores: np.ndarray) -> float:
    def compute_prefix_sse(rows):
        mean_correction = np.square(rows.cumsum(axis=0)).sum(axis=1) / np.arange(
            1, len(rows) + 1
        )
        return np.append(0, np.square(rows).sum(axis=1).cumsum() - mean_correction)

    splits = np.flatnonzero(cycles[1:] != cycles[:-1]) + 1
    prefix_sse = compute_prefix_sse(z_scores)
    suffix_sse = compute_prefix_sse(z_scores[::-1])[::-1]
    return min(
        prefix_sse[split]
        + (
            compute_prefix_sse(z_scores[split:])[splits[i:] - split]
            + suffix_sse[splits[i:]]
        ).min()
        for i, split in enumerate(splits[:-1], 1)
    )


def assert_near_best(
    phases: pd.DataFrame, readings: pd.DataFrame, features, tolerance=0.001
):
    phases_by_unit = dict(iter(phases.sort_values("phase").groupby(UNIT)))
    histories = readings.dropna(subset="cycle").sort_values("cycle").groupby(UNIT)
    for unit, history in histories:
        if history["cycle"].nunique() >= 3:
            unit_phases = phases_by_unit.pop(unit)
            segments = history.groupby(
                np.searchsorted(unit_phases["last_cycle"], history["cycle"])
            )
            expected = (
                segments["cycle"].agg(["min", "max", "size"]).reset_index().to_numpy()
            )
            assert_array_equal(
                unit_phases[["phase", "first_cycle", "last_cycle", "n_rows"]], expected
            )
            sse = segments[features].var(ddof=0).sum(axis=1) * segments.size()
            assert_allclose(unit_phases["sse"], sse, atol=1e-6)
            min_sse = min_segmentation_error(
                history["cycle"].to_numpy(), history[features].to_numpy()
            )
            assert sse.sum() <= min_sse * (1 + tolerance) + 1e-9
    assert not phases_by_unit


@pytest.mark.query("life_phase_job")
def test_segmentation_is_optimal_for_every_unit(result, data_dir):
    phases = result.to_pandas()
    assert_near_best(
        phases, load_standardised(data_dir, "train_readings"), SENSORS, 1e-9
    )
    lifetimes = phases.groupby(UNIT)["last_cycle"].transform("max").replace(0, np.nan)
    assert_allclose(phases["end_progress"], phases["last_cycle"] / lifetimes)
