"""Large loads and feeds move the stored readings once, even if their keys cannot be broadcast."""

from __future__ import annotations

import pytest

from fleetlife.plans import sizing
from fleetlife.plans.sieves import BloomFilter
from fleetlife.queries import deliveries
from fleetlife.schema import MEASUREMENTS
from tests.helpers import assert_same_rows, expected_by_sql, recorded_work, settings


@pytest.mark.parametrize(("limit", "most_candidates"), [(10**6, 2400), (0, 20_000)])
def test_a_sieve_loses_no_key(spark, limit, most_candidates):
    keys = spark.range(-10_000, 10_000, 10).selectExpr("int(id) AS id")
    with settings(spark, {sizing.BROADCAST_BYTES: limit}):
        parts = BloomFilter(keys, 2000).split(spark.range(-10_000, 10_000))
    candidates, others = ([row.id for row in part.collect()] for part in parts)
    assert sorted(candidates + others) == list(range(-10_000, 10_000))
    assert all(key % 10 for key in others) and len(candidates) <= most_candidates


@pytest.mark.parametrize(
    "query", [deliveries.reading_history_job, deliveries.merge_reading_feed]
)
def test_loaded_readings_are_shuffled_once(spark, tmp_path, query):
    def rows(n_rows, place, *identity):
        keys = [
            "'d' AS dataset",
            f"({place}) DIV 100 AS unit_id",
            f"({place}) % 100 AS cycle",
        ]
        values = [
            f"sin(hash(id, {n_rows}, '{name}')) AS {name}" for name in MEASUREMENTS
        ]
        return spark.range(n_rows).selectExpr(*identity, *keys, *values)

    time = "TIMESTAMP_NTZ '2025-01-01' + make_dt_interval(int(id % {}))"
    times = [f"{time.format(7)} AS sent_at", f"{time.format(11)} AS received_at"]
    loaded = rows(40_000, "id % 39700", "id AS row_id")
    loaded.write.parquet(str(tmp_path / "train_readings.parquet"))
    feed = rows(900, "id % 800 * 53", "id AS message_id", *times)
    feed.write.parquet(str(tmp_path / "reading_feed.parquet"))
    with recorded_work(spark, tmp_path, tmp_path / "once") as once:
        loaded.repartition("unit_id").write.format("noop").mode("append").save()

    as_if_huge = {
        sizing.BROADCAST_BYTES: 8000,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(spark, as_if_huge), recorded_work(
        spark, tmp_path, tmp_path / "log"
    ) as work:
        result = query(spark, str(tmp_path)).toArrow()
    assert_same_rows(result, expected_by_sql(query.__name__, tmp_path))
    assert work.bytes_shuffled < 1.6 * once.bytes_shuffled
