"""Tests that reading version history is independent of load order and batching."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from fleetlife.jobs.versioning import ReadingHistory
from fleetlife.sources.tables import read_table, train_readings
from tests.helpers import (
    arrow_table,
    assert_same_rows,
    collect_by_key,
    expected_by_sql,
    make_panel,
)


def day(day_of_month):
    return day_of_month and datetime(2025, 1, day_of_month)


def make_messages(spark, *rows):
    """Build versions of one reading from (message ID, day sent, day received) tuples."""
    schema = "message_id bigint, sent_at timestamp_ntz, received_at timestamp_ntz"
    table = arrow_table(
        [(msg_id, day(sent), day(received)) for msg_id, sent, received in rows], schema
    )
    reading_exprs = [
        "'d' AS dataset",
        "1L AS unit_id",
        "1L AS cycle",
        "double(message_id) AS a",
    ]
    return spark.createDataFrame(table, schema).selectExpr("*", *reading_exprs)


def test_backfilled_message_revises_later_validity_intervals(spark, tmp_path):
    history = ReadingHistory(spark, tmp_path, ["a"])
    history.initialize(
        make_panel(spark, [(1, 1, -2), (1, 1, -1), (1, 2, -3), (1, None, 0)])
    )

    def collect_versions():
        return collect_by_key(
            history.read().filter("cycle = 1"), "version", "a", "valid_from", "valid_to"
        )

    history.add(
        make_messages(spark, (1, None, 3), (2, 4, 6), (3, 2, 7), (4, 5, 8), (5, 5, 8))
    )
    first_versions = {1: (-1, None, day(3)), 2: (1, day(3), day(6))}
    assert collect_versions() == first_versions | {
        3: (2, day(6), day(8)),
        4: (5, day(8), None),
    }

    history.add(make_messages(spark, (6, 9, 5)))
    assert collect_versions() == first_versions | {
        2: (1, day(3), day(5)),
        3: (6, day(5), None),
    }
    assert history.tables.folder.read("versions").count() == 3

    just_before_update = datetime(
        2025, 1, 5, 1, 59, tzinfo=timezone(timedelta(hours=2))
    )
    for as_of, value in [(day(1), -1), (just_before_update, 1), (day(5), 6)]:
        assert collect_by_key(history.as_known_at(as_of), "cycle", "a") == {
            1: value,
            2: -3,
        }


def test_incremental_loads_and_replay_match_full_load(spark, awkward_dir, tmp_path):
    initial_df = train_readings(spark, str(awkward_dir))
    feed_df = read_table(spark, str(awkward_dir), "reading_feed")
    for batch_filter in ("message_id % 3 = 1", "message_id % 3 != 1", "true"):
        history = ReadingHistory(spark, tmp_path)
        history.initialize(initial_df)
        history.add(feed_df.filter(batch_filter))

    assert_same_rows(
        history.read(), expected_by_sql("reading_history_job", awkward_dir)
    )
    assert history.tables.folder.read(
        "versions"
    ).isEmpty(), "a replay writes no version"
    has_null_key = "unit_id IS NULL OR cycle IS NULL"
    n_null_key_messages = (
        feed_df.filter(has_null_key).select("message_id").distinct().count()
    )
    assert (
        history.read_quarantine().count()
        == initial_df.filter(has_null_key).count() + n_null_key_messages
    )
