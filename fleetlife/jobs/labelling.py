"""Label delivered test files, and keep the labels of stored train readings right."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlife.functions.stages import DEFAULT_STAGES, LifeStages, remaining_life
from fleetlife.functions.values import HAS_UNIT_AND_CYCLE, aliased_columns
from fleetlife.jobs.loading import read_source_lines, label_lines, write_parsed
from fleetlife.operators.lifecycle import with_life_labels, with_lifetime
from fleetlife.operators.units import build_lifetime_lookup, unit_ages
from fleetlife.plans.checkpoints import materialize
from fleetlife.plans.lookups import Lookup
from fleetlife.schema import UNIT_KEY
from fleetlife.sources import labels
from fleetlife.sources.commits import OutputFolder
from fleetlife.sources.keyed import KeyedTables
from fleetlife.sources.telemetry import DEFAULT_FORMAT, accepted_lines
from fleetlife.sources.text import dataset_in_file_name

_MATCH_STATUS_SQL = """
    CASE
        WHEN n_rows IS NULL THEN 'no_readings'
        WHEN rul IS NULL THEN 'no_label'
        ELSE 'labelled'
    END"""


def label_test_files(
    spark: SparkSession,
    telemetry: DataFrame | str,
    label_files: DataFrame | str,
    output_dir: str,
) -> DataFrame:
    """Match ``test_<dataset>.txt`` with ``RUL_<dataset>.txt`` and return the match report.

    The report has one row per unit that has readings, a label or both. ``labelled_readings``
    holds every reading with its true ``rul``, and bad lines of both kinds are quarantined.
    """
    dataset = dataset_in_file_name("test")
    test_lines = read_source_lines(spark, telemetry, "test_*.txt").filter(
        f"{dataset} IS NOT NULL"
    )
    delivered_labels = label_lines(spark, label_files)
    with OutputFolder(spark, output_dir).new_commit() as output:
        parsed = write_parsed(output, test_lines)
        output.write_all(
            quarantine=DEFAULT_FORMAT.rejected(parsed),
            labels=labels.accepted_labels(delivered_labels),
            label_quarantine=labels.rejected_labels(delivered_labels),
        )
        in_history = accepted_lines(parsed).filter(HAS_UNIT_AND_CYCLE)
        readings = in_history.selectExpr(f"{dataset} AS dataset", "*")
        report = output.write(
            "match_report", _build_match_report(readings, output.read("labels"))
        )
        failures = Lookup(
            report.select(*UNIT_KEY, "failure_cycle", "n_rows"),
            UNIT_KEY,
            matches="n_rows",
        )
        labelled = failures.join(readings, identity=["line_no"])
        rul = f"{remaining_life('failure_cycle')} AS rul"
        output.write("labelled_readings", labelled.selectExpr(*readings.columns, rul))
        return report


class LabelledReadings:
    """Stored run-to-failure readings with ``lifetime``, ``rul``, life progress and life stage.

    A small table of unit lifetimes is kept beside them, so finding the units to repair does
    not read the readings. Another holds each unit's last repair.
    """

    def __init__(
        self, spark: SparkSession, path: str, stages: LifeStages = DEFAULT_STAGES
    ) -> None:
        self.tables = KeyedTables(
            spark,
            path,
            readings=["dataset", "row_id"],
            lifetimes=UNIT_KEY,
            repairs=UNIT_KEY,
        )
        self.stages = stages

    def initialize(self, readings: DataFrame) -> None:
        """Label and store the readings, unless an earlier run already did."""
        if not self.tables.exists:
            lifetimes = build_lifetime_lookup(readings)
            labelled = self._labelled(with_lifetime(readings, lifetimes))
            unchanged = labelled.selectExpr("*", "lifetime AS new_lifetime").limit(0)
            self.tables.upsert(
                readings=labelled,
                lifetimes=lifetimes.table.select(*UNIT_KEY, "lifetime"),
                repairs=self._repairs(unchanged),
            )

    def read(self) -> DataFrame:
        """The readings with their current labels."""
        return self.tables.read("readings")

    def refresh(self, later_readings: DataFrame) -> DataFrame:
        """Relabel the stored units that ``later_readings`` show to have lived longer.

        Only those units' rows are written. The result has one row for each, with both
        lifetimes and how many rows were relabelled and moved to another stage. It is committed
        with the labels, so running the same refresh again returns it again.
        """
        shown = unit_ages(later_readings).withColumnRenamed("age", "new_lifetime")
        lifetimes = self.tables.read("lifetimes").join(shown, list(UNIT_KEY))
        extended = Lookup(
            lifetimes.filter("new_lifetime > lifetime").drop("lifetime"), UNIT_KEY
        )
        if extended.n_rows:
            stored = self.read()
            stale = materialize(extended.join(stored, "inner")).rows
            renewed = self._labelled(stale.withColumn("lifetime", stale.new_lifetime))
            self.tables.upsert(
                readings=renewed.select(*stored.columns),
                lifetimes=extended.table.withColumnRenamed("new_lifetime", "lifetime"),
                repairs=self._repairs(stale),
            )
        repairs = self.tables.read("repairs")
        return repairs.join(shown, shown.columns, "left_semi").select(*repairs.columns)

    def _labelled(self, readings: DataFrame) -> DataFrame:
        return with_life_labels(readings, self.stages, stored_lifetime=True)

    def _repairs(self, stale: DataFrame) -> DataFrame:
        restaged = f"NOT (stage_order <=> {self.stages.order('new_lifetime')})"
        return stale.groupBy(
            *UNIT_KEY, *aliased_columns(old_lifetime="lifetime"), "new_lifetime"
        ).agg(
            *aliased_columns(
                n_relabelled="count(cycle)", n_restaged=f"count_if({restaged})"
            )
        )


def _build_match_report(readings: DataFrame, unit_labels: DataFrame) -> DataFrame:
    recorded = readings.groupBy(*UNIT_KEY).agg(
        *aliased_columns(n_rows="count(1)", last_cycle="max(cycle)")
    )
    return recorded.join(unit_labels, list(UNIT_KEY), "full").selectExpr(
        *UNIT_KEY,
        "coalesce(n_rows, 0) AS n_rows",
        "last_cycle",
        "rul AS label",
        "try_add(last_cycle, rul) AS failure_cycle",
        f"{_MATCH_STATUS_SQL} AS status",
    )
