"""A fleet stored in buckets gives the same results, without shuffling its readings."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from fleetlife.jobs.bucketing import bucket_fleet
from fleetlife.plans import sizing
from fleetlife.queries import ageing, audit, spread
from fleetlife.schema import MEASUREMENTS, SEGMENT_COLUMN
from fleetlife.sources.tables import read_stored_table, read_table
from tests.helpers import assert_same_rows, expected_by_sql, recorded_work, settings

TABLES = ("train_readings", "test_readings", "rul_labels")
NO_BROADCASTS = {sizing.BROADCAST_BYTES: 0, "spark.sql.autoBroadcastJoinThreshold": -1}
N_ROWS, N_BUCKETS = 120_000, 6

LABELLING_QUERIES = [
    ageing.with_rul,
    ageing.labelled_test_readings,
    ageing.with_life_progress,
    ageing.with_life_stage,
    ageing.stage_counts,
    ageing.stage_means,
    ageing.stage_zscores,
    ageing.relative_change,
    ageing.sensor_vs_rul,
]

WINDOW_QUERIES = [
    ageing.sensor_diffs,
    ageing.rolling_mean,
    ageing.degradation_onset,
    audit.stuck_sensor_runs,
]


def make_skewed_fleet(spark, rig_id="88", rig_cycle="id"):
    """Units of about 130 readings, and a third of all readings on one rig."""
    values = [
        f"double(pmod(hash(id, '{name}'), 20)) AS {name}" for name in MEASUREMENTS
    ]
    unit_id = f"if(id % 3 = 0, {rig_id}, 100 + id DIV 200) AS unit_id"
    cycle = f"if(id % 3 = 0, {rig_cycle}, id % 200) AS cycle"
    keys = ["id AS row_id", "'d' AS dataset", unit_id, cycle]
    readings = spark.range(N_ROWS).selectExpr(*keys, *values)
    return (
        readings,
        readings,
        spark.range(999).selectExpr("'d' dataset", "id unit_id", "id rul"),
    )


@pytest.fixture(scope="module")
def bucketed(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("bucketed")
    bucket_fleet(*make_skewed_fleet(spark), str(folder), N_BUCKETS)
    return folder


@pytest.mark.parametrize("query", LABELLING_QUERIES)
def test_without_broadcasts_no_reading_is_shuffled(spark, bucketed, tmp_path, query):
    with settings(spark, NO_BROADCASTS), recorded_work(
        spark, bucketed, tmp_path / "log"
    ) as work:
        query(spark, str(bucketed)).write.format("noop").mode("append").save()
    assert work.rows_scanned // N_ROWS == 2 and work.rows_shuffled < 0.03 * N_ROWS


@pytest.mark.parametrize("query", WINDOW_QUERIES)
def test_windows_move_only_the_long_history(spark, bucketed, tmp_path, query):
    with recorded_work(spark, bucketed, tmp_path / "log") as work:
        query(spark, str(bucketed)).write.format("noop").mode("append").save()
    assert work.rows_shuffled < 0.34 * N_ROWS


@pytest.mark.parametrize(
    ("rig_id", "rig_cycle"), [("88", "id * id"), ("88", "7"), ("NULL", "id")]
)
def test_a_third_of_the_rows_in_one_unit_stay_spread(
    spark, tmp_path, rig_id, rig_cycle
):
    train, test, labels = make_skewed_fleet(spark, rig_id, rig_cycle)
    sizes = bucket_fleet(train, test.limit(0), labels, str(tmp_path), N_BUCKETS)
    with settings(spark, NO_BROADCASTS):
        labelled = ageing.with_rul(spark, str(tmp_path))
        tasks = labelled.groupBy(spark_partition_id().alias("bucket")).count().collect()
    assert sorted(tasks) == sorted(sizes.select("bucket", "n_rows").collect())
    assert max(n_rows for _, n_rows in tasks) < 1.4 * N_ROWS / N_BUCKETS


def test_segments_are_ranges_of_cycles(spark, bucketed):
    rig = (
        read_stored_table(spark, str(bucketed))
        .filter("unit_id = 88")
        .groupBy(SEGMENT_COLUMN)
    )
    ranges = sorted(rig.agg(F.min("cycle"), F.max("cycle")).collect())
    assert len(ranges) > N_BUCKETS
    assert all(earlier[2] < later[1] for earlier, later in zip(ranges, ranges[1:]))


def test_odd_rows_give_the_same_results_in_a_new_catalog(spark, awkward_dir, tmp_path):
    folder = str(tmp_path / "it's a fleet")
    bucket_fleet(
        *(read_table(spark, str(awkward_dir), name) for name in TABLES), folder, 3
    )
    for table in spark.catalog.listTables():
        spark.sql(f"DROP TABLE {table.name}")

    def check(query):
        expected = expected_by_sql(query.__name__, awkward_dir)
        assert_same_rows(query(spark, folder), expected, 1e-6)

    others = [*WINDOW_QUERIES, ageing.sensor_noise, ageing.smoothed_trace]
    others += [ageing.unit_drift, ageing.sensor_rul_profile, ageing.sensor_traces]
    others += [spread.outliers_by_stage, spread.stage_histograms, spread.density_curve]
    with settings(spark, NO_BROADCASTS), ThreadPoolExecutor(4) as pool:
        list(pool.map(check, LABELLING_QUERIES + others))
