"""Run a large job in sequential batches, keeping only one batch's shuffle files on disk."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from fleetlife.plans.checkpoints import eager_shuffle_cleanup, new_scratch_path


def run_in_batches(
    n_items: int, batch_size: int, process_batch: Callable[[range], DataFrame]
) -> DataFrame:
    """Apply ``process_batch`` to ``range(n_items)``, ``batch_size`` at a time, and return all rows.

    Each batch is written to the shared checkpoint directory before the next starts, so losing an
    executor only affects the current batch. A single batch is returned without checkpointing.
    """
    items = range(n_items)
    if n_items <= batch_size:
        return process_batch(items)
    scratch_dir = None
    for start in items[::batch_size]:
        batch_df = process_batch(items[start : start + batch_size])
        scratch_dir = scratch_dir or new_scratch_path(batch_df.sparkSession, "waves")
        with eager_shuffle_cleanup(batch_df.sparkSession):
            batch_df.write.parquet(scratch_dir, mode="append", compression="zstd")
    return batch_df.sparkSession.read.schema(batch_df.schema).parquet(scratch_dir)
