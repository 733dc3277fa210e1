"""Approximate distinct counts, updated incrementally without rescanning earlier batches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fleetlife.operators.sketches import distinct_sketches, estimate_distinct
from fleetlife.schema import FIELDS
from fleetlife.sources.commits import OutputFolder

_GROUP_KEYS = ("split", "dataset")


class DistinctValueSketches:
    """Persisted cardinality sketches per split, dataset and field. Adding rows is idempotent."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.folder = OutputFolder(spark, path)

    def add(self, readings: DataFrame, fields: Sequence[str] = FIELDS) -> None:
        """Compute and save sketches for a batch of readings, which must have a ``split`` column."""
        self.folder.save(sketches=distinct_sketches(readings, fields, _GROUP_KEYS))

    def estimates(self) -> DataFrame:
        """Estimate ``n_distinct`` per split and across all splits (reported as ``both``)."""
        sketches = self.folder.read_all("sketches").selectExpr(
            "explode(array(split, 'both')) AS split", "dataset", "feature", "sketch"
        )
        return estimate_distinct(sketches, _GROUP_KEYS)
