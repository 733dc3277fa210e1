"""Running statistics for the reading feed. Replays are deduplicated; corrections count as new messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fleetlife.functions import moments
from fleetlife.functions.values import aliased_columns, nan_to_null
from fleetlife.operators.correlation import pair_name_exprs, sensor_pair_comoments
from fleetlife.operators.units import INITIAL_CYCLES
from fleetlife.plans.checkpoints import materialize
from fleetlife.plans.features import aggregate_per_feature
from fleetlife.plans.matrices import pool_pair_comoments
from fleetlife.schema import MEASUREMENTS, SENSORS, UNIT_KEY
from fleetlife.sources.commits import OutputFolder
from fleetlife.sources.keyed import KeySpec, KeyedTables
from fleetlife.streaming.runner import StreamJob, deduplicate_messages

_DAY_KEY = ("dataset", "day")
_UNIT_DAY_KEY = (*_DAY_KEY, "unit_id")


class UnitSensorStats(StreamJob):
    """Maintains running ``n``, ``mean``, ``std`` and ``initial_mean`` per unit and sensor."""

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, path: str, sensors: Sequence[str] = SENSORS
    ) -> None:
        self.tables = KeyedTables(spark, path, stats=[*UNIT_KEY, "feature"])
        super().__init__(self.tables.folder)
        self.sensors = sensors

    def transform(self, stream_df: DataFrame) -> DataFrame:
        valid_df = stream_df.filter("unit_id IS NOT NULL")
        messages_df = valid_df.select("message_id", *UNIT_KEY, "cycle", *self.sensors)
        agg_exprs = {
            "n": "count(x)",
            "mean": moments.mean("x"),
            "std": moments.sample_std("x"),
            "initial_mean": moments.mean(f"if(cycle <= {INITIAL_CYCLES}, x, NULL)"),
        }
        stats_df = aggregate_per_feature(
            deduplicate_messages(messages_df), UNIT_KEY, self.sensors, **agg_exprs
        )
        return stats_df.select(*UNIT_KEY, "feature", *agg_exprs)

    def commit_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.tables.upsert(batch_id, stats=batch_df)

    def read(self) -> DataFrame:
        return self.tables.read("stats")


class SensorCorrelation(StreamJob):
    """Maintains ``n`` and Pearson ``r`` per sensor pair by merging new and stored co-moments."""

    def __init__(
        self, spark: SparkSession, path: str, sensors: Sequence[str] = SENSORS
    ) -> None:
        super().__init__(OutputFolder(spark, path))
        self.sensors = sensors

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_messages(
            stream_df.select("message_id", "dataset", *self.sensors)
        )

    def commit_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        comoments_df = sensor_pair_comoments(batch_df, self.sensors)
        if self.folder.commits:
            stored_df = self.folder.read("correlations").select(*comoments_df.columns)
            comoments_df = pool_pair_comoments(
                stored_df.unionByName(comoments_df), ["dataset"]
            )
        correlations_df = comoments_df.selectExpr(
            "*", *pair_name_exprs(self.sensors), f"{moments.PEARSON} AS r"
        )
        with self.folder.new_commit(batch_id=batch_id) as commit:
            commit.write("correlations", correlations_df)

    def read(self) -> DataFrame:
        return self.folder.read("correlations").select(
            "dataset", "feature_a", "feature_b", "n", "r"
        )


class DailyQuality(StreamJob):
    """Maintains counts of messages, reporting units, late messages and missing values per send date.

    Falls back to the ``received_at`` date when ``sent_at`` is null.
    """

    def __init__(
        self, spark: SparkSession, path: str, late_after: str = "1 HOUR"
    ) -> None:
        self.tables = KeyedTables(
            spark,
            path,
            days=KeySpec(_DAY_KEY, together=_DAY_KEY),
            reporting_units=KeySpec(_UNIT_DAY_KEY, _DAY_KEY),
        )
        super().__init__(self.tables.folder)
        self.counters = {
            "n_messages": "1",
            "n_late": f"if(received_at > sent_at + INTERVAL {late_after}, 1, 0)",
            "n_null_keys": "int(unit_id IS NULL OR cycle IS NULL)",
            "n_null_values": " + ".join(
                f"int({nan_to_null(column)} IS NULL)" for column in MEASUREMENTS
            ),
        }

    def transform(self, stream_df: DataFrame) -> DataFrame:
        columns = aliased_columns(
            day="date(coalesce(sent_at, received_at))", **self.counters
        )
        return deduplicate_messages(stream_df.select("message_id", *UNIT_KEY, *columns))

    def commit_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        sum_exprs = aliased_columns(**{name: f"sum({name})" for name in self.counters})
        batch_counts_df = materialize(
            batch_df.groupBy(*_UNIT_DAY_KEY).agg(*sum_exprs)
        ).rows
        new_units_df = batch_counts_df.filter("unit_id IS NOT NULL").select(
            *_UNIT_DAY_KEY
        )
        partial_counts_df = batch_counts_df
        if self.tables.exists:
            stored_units_df = self.tables.fetch("reporting_units", new_units_df)
            new_units_df = materialize(
                new_units_df.join(stored_units_df, list(_UNIT_DAY_KEY), "left_anti")
            ).rows
            stored_days_df = self.tables.fetch(
                "days", batch_counts_df.select(*_DAY_KEY)
            )
            partial_counts_df = partial_counts_df.unionByName(
                stored_days_df, allowMissingColumns=True
            )
        unit_counts_df = new_units_df.selectExpr(*_DAY_KEY, "1L AS n_units")
        totals_df = (
            partial_counts_df.unionByName(unit_counts_df, allowMissingColumns=True)
            .groupBy(*_DAY_KEY)
            .agg(*sum_exprs, *aliased_columns(n_units="coalesce(sum(n_units), 0)"))
            .select(
                *_DAY_KEY,
                "n_messages",
                "n_units",
                "n_late",
                "n_null_keys",
                "n_null_values",
            )
        )
        self.tables.upsert(batch_id, days=totals_df, reporting_units=new_units_df)

    def read(self) -> DataFrame:
        return self.tables.read("days")
