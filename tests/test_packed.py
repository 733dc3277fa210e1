"""Packed lifetimes label a plain table in place, long after their rows outgrow a broadcast."""

from __future__ import annotations

import random
from concurrent.futures import ThreadPoolExecutor

import pytest

from fleetlife.operators.units import build_lifetime_lookup
from fleetlife.plans import sizing
from fleetlife.plans.checkpoints import materialize
from fleetlife.plans.lookups import Lookup
from fleetlife.plans.packed import PackedColumn
from fleetlife.queries import ageing, spread
from fleetlife.schema import MEASUREMENTS, UNIT_KEY
from fleetlife.sources.tables import train_readings
from tests.helpers import (
    assert_same_rows,
    collect_by_key,
    expected_by_sql,
    frame,
    recorded_work,
    settings,
)

KEYS_DDL = "dataset string, unit_id bigint"


def test_every_key_finds_its_own_value(spark):
    rng = random.Random(0)
    numbers = [*range(-200, 400), -(2**63), 2**63 - 1, 2**40, None]
    asked = [
        (dataset, number) for dataset in ("a", "A", "", None) for number in numbers
    ]
    narrow = [None, 0, -1, 7, 130, -(2**15), 2**15 - 1]
    values = {key: rng.choice(narrow) for key in asked if rng.random() < 0.7}
    values |= {("a", number): number for number in range(64, 128)}
    values |= {("a", 5): 2**15, ("A", 63): 2**63 - 1, ("", -1): -(2**63)}

    rows = [(*key, value) for key, value in values.items()]
    table = materialize(frame(spark, rows, f"{KEYS_DDL}, lifetime bigint"))
    packed = PackedColumn.within(10**6, table, UNIT_KEY, "lifetime")
    clashing = frame(spark, asked, KEYS_DDL).selectExpr(
        "*", "'mine' AS _block", "'mine' AS _entry"
    )
    found = collect_by_key(
        packed.join(clashing), UNIT_KEY, "lifetime", "_block", "_entry"
    )
    expected = {key: None if None in key else values.get(key) for key in asked}
    assert found == {key: (value, "mine", "mine") for key, value in expected.items()}


@pytest.mark.parametrize(
    ("unit_id", "lifetime", "fits"),
    [
        ("id", "if(id = 88, 10000000, id % 200)", True),
        ("xxhash64(id)", "id % 200", False),
        ("id", "id + 100000", False),
        ("string(id)", "id % 200", False),
        ("id", "id / 2", False),
    ],
)
def test_only_what_measures_under_four_bytes_a_unit_is_broadcast(
    spark, unit_id, lifetime, fits
):
    columns = "'fleet_a' AS dataset", f"{unit_id} AS unit_id", f"{lifetime} AS lifetime"
    units = spark.range(6400).selectExpr(*columns)
    with settings(spark, {sizing.BROADCAST_BYTES: 4 * 6400}):
        lookup = Lookup(units.selectExpr("*", "1 AS n"), UNIT_KEY, matches="n")
        assert not lookup.is_small and lookup.adds_in_place(units, "lifetime") == fits
        assert_same_rows(lookup.add_column(units.drop("lifetime"), "lifetime"), units)


@pytest.fixture(scope="module")
def many_units(spark, tmp_path_factory):
    """2,000 units of 100 readings, whose lifetimes take 98 KB as rows."""
    table = tmp_path_factory.mktemp("plain") / "train_readings.parquet"
    values = [
        f"double(pmod(hash(id, '{name}'), 20)) AS {name}" for name in MEASUREMENTS
    ]
    keys = [
        "id AS row_id",
        "'d' AS dataset",
        "id DIV 100 AS unit_id",
        "id % 100 + 1 AS cycle",
    ]
    spark.range(200_000).selectExpr(*keys, *values).write.parquet(str(table))
    return table


@pytest.mark.parametrize(
    "query", [ageing.with_rul, ageing.stage_means, spread.stage_histograms]
)
def test_no_reading_is_shuffled(spark, many_units, tmp_path, query):
    limits = {sizing.BROADCAST_BYTES: 8000, "spark.sql.autoBroadcastJoinThreshold": -1}
    with settings(spark, limits), recorded_work(
        spark, many_units, tmp_path / "log"
    ) as work:
        query(spark, str(many_units.parent)).write.format("noop").mode("append").save()
    assert work.rows_scanned <= 3 * 200_000 and work.rows_shuffled < 0.02 * 200_000


def test_labels_from_packed_lifetimes_match_their_statements(spark, data_root):
    folder = data_root / "sf0.01"
    queries = [ageing.with_rul, ageing.with_life_stage, ageing.labelled_test_readings]
    queries += [ageing.stage_counts, ageing.stage_means, ageing.relative_change]

    def check(query):
        assert_same_rows(
            query(spark, str(folder)), expected_by_sql(query.__name__, folder)
        )

    with settings(spark, {sizing.BROADCAST_BYTES: 3000}), ThreadPoolExecutor(4) as pool:
        readings = train_readings(spark, str(folder))
        lifetimes = build_lifetime_lookup(readings)
        assert not lifetimes.is_small and lifetimes.adds_in_place(readings, "lifetime")
        list(pool.map(check, queries))
