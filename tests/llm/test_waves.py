"""Test that batches process every item once and each finishes before the next is planned."""

from __future__ import annotations

import pytest

from fleetlife.llm.waves import run_in_batches


@pytest.mark.parametrize(("per_wave", "firsts"), [(3, [0, 3, 6]), (7, [0]), (9, [0])])
def test_batches_run_sequentially(spark, per_wave, firsts):
    n_processed = spark.sparkContext.accumulator(0)
    counts_before_batch = []

    def count_rows(batches):
        for batch in batches:
            n_processed.add(len(batch))
            yield batch

    def plan_batch(items):
        counts_before_batch.append(n_processed.value)
        return spark.range(items.start, items.stop, 1, 2).mapInArrow(
            count_rows, "id long"
        )

    assert sorted(
        row.id for row in run_in_batches(7, per_wave, plan_batch).collect()
    ) == list(range(7))
    assert counts_before_batch == firsts and n_processed.value == 7
