"""A bucketed fleet takes later readings without being stored anew, and still needs no shuffle."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from fleetlife.jobs import bucketing
from fleetlife.jobs.bucketing import bucket_fleet
from fleetlife.queries import ageing
from fleetlife.schema import SEGMENT_COLUMN
from fleetlife.sources.commits import OutputFolder
from fleetlife.sources.tables import (
    read_stored_table,
    list_parts,
    read_table,
    train_readings,
)
from tests.helpers import assert_same_rows, expected_by_sql, recorded_work, settings
from tests.test_buckets import (
    LABELLING_QUERIES,
    N_BUCKETS,
    N_ROWS,
    NO_BROADCASTS,
    TABLES,
    WINDOW_QUERIES,
    make_skewed_fleet,
)


def part_sizes(spark, folder):
    return [
        part.n_rows
        for part in list_parts(OutputFolder(spark, folder), "train_readings")
    ]


def make_small_fleet(spark, n_rows, unit_id="id DIV 30"):
    keys = ["id AS row_id", "'d' AS dataset", f"{unit_id} AS unit_id", "id AS cycle"]
    return spark.range(n_rows, numPartitions=1).selectExpr(*keys)


def extend(train, folder, n_buckets=2):
    """Bring the folder up to date, check that it holds just these readings, and size its parts."""
    spark = train.sparkSession
    bucket_fleet(
        train, train.limit(0), spark.range(0), str(folder), n_buckets, extend=True
    )
    assert_same_rows(train_readings(spark, str(folder)), train)
    return part_sizes(spark, folder)


def test_only_later_readings_are_moved_and_labels_need_no_shuffle(spark, tmp_path):
    (train, test, labels), folder = make_skewed_fleet(spark), tmp_path / "growing"
    others = test.limit(0), labels.limit(0), str(folder)
    bucket_fleet(train.filter("row_id < 110050"), *others, N_BUCKETS)
    with recorded_work(spark, folder, tmp_path / "extending") as work:
        sizes = bucket_fleet(train, *others, extend=True)
    assert work.rows_written == 9950 and work.rows_shuffled < 1.2 * 9950
    assert max(row.n_rows for row in sizes.collect()) < 1.4 * N_ROWS / N_BUCKETS

    shares = {
        ageing.with_rul: 0.03,
        ageing.stage_means: 0.03,
        ageing.rolling_mean: 0.34,
    }
    for query, share in shares.items():
        log = recorded_work(spark, folder, tmp_path / query.__name__)
        with settings(spark, NO_BROADCASTS), log as work:
            query(spark, str(folder)).write.format("noop").mode("append").save()
        assert work.rows_shuffled < share * N_ROWS, query.__name__


def test_a_fleet_stored_in_three_steps_matches_the_statements(
    spark, data_root, tmp_path
):
    source = data_root / "sf0.01"
    train, test, labels = (read_table(spark, str(source), name) for name in TABLES)
    marks = [
        table.approxQuantile("row_id", [0.8, 0.96, 1.0], 0) for table in (train, test)
    ]
    for train_mark, test_mark in zip(*marks):
        loaded = train.filter(f"row_id <= {train_mark}"), test.filter(
            f"row_id <= {test_mark}"
        )
        bucket_fleet(*loaded, labels, str(tmp_path), 3, extend=True)
    assert len(part_sizes(spark, tmp_path)) == 3

    def check(query):
        assert_same_rows(
            query(spark, str(tmp_path)), expected_by_sql(query.__name__, source), 1e-6
        )

    with settings(spark, NO_BROADCASTS), ThreadPoolExecutor(4) as pool:
        list(pool.map(check, LABELLING_QUERIES + WINDOW_QUERIES))


def test_small_parts_merge_and_a_rerun_adds_none(spark, tmp_path):
    steps = [0, 1000, 1100, 1100, 1110, 1160, 1500]
    sizes = [extend(make_small_fleet(spark, n_rows), tmp_path) for n_rows in steps]
    assert sizes == [
        [],
        [1000],
        [1000, 100],
        [1000, 100],
        [1000, 100, 10],
        [1000, 160],
        [1500],
    ]


def test_parts_that_no_longer_match_are_written_again(spark, tmp_path):
    extend(make_small_fleet(spark, 1000), tmp_path)
    readings = make_small_fleet(spark, 1100)
    assert extend(readings.filter("row_id != 1050"), tmp_path) == [1000, 99]
    assert extend(readings, tmp_path) == [1000, 100]
    assert extend(readings, tmp_path, n_buckets=3) == [1100]
    wider = make_small_fleet(spark, 1110).selectExpr("*", "1D AS sensor_1")
    assert extend(wider, tmp_path, n_buckets=3) == [1110]


def test_a_whole_history_that_grows_long_is_cut(spark, tmp_path):
    extend(make_small_fleet(spark, 1000), tmp_path)
    assert extend(
        make_small_fleet(spark, 1400, "if(id < 1000, id DIV 30, 7)"), tmp_path
    ) == [1400]
    segments = {
        row[SEGMENT_COLUMN]
        for row in read_stored_table(spark, tmp_path).filter("unit_id = 7").collect()
    }
    assert len(segments) > 1 and 0 not in segments


def test_a_stopped_run_leaves_the_earlier_fleet(spark, tmp_path, monkeypatch):
    extend(make_small_fleet(spark, 1000), tmp_path)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(bucketing, "Part", lambda *_: 1 / 0)
        extend(make_small_fleet(spark, 1100), tmp_path)
    assert train_readings(spark, str(tmp_path)).count() == 1000
    assert extend(make_small_fleet(spark, 1100), tmp_path) == [1000, 100]
