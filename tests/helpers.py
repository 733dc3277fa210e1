from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from dataclasses import dataclass
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fleetlife.queries import sql
from fleetlife.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    previous = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@dataclass
class TaskMetrics:
    """Metrics summed across all tasks in a set of Spark jobs."""

    rows_scanned: int = 0
    rows_shuffled: int = 0
    bytes_shuffled: int = 0
    rows_written: int = 0
    rows_exploded: int = 0


@contextmanager
def recorded_work(
    spark: SparkSession, table_path: Path, log_dir: Path
) -> Iterator[TaskMetrics]:
    """Collect the block's task metrics from an event log, counting scans only under ``table_path``."""
    context, jvm = spark._jsc.sc(), spark._jvm
    log_dir.mkdir()
    conf = context.conf().clone().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "work",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf.set("spark.eventLog.rolling.enabled", "false"),
        context.hadoopConfiguration(),
    )
    context.listenerBus().waitUntilEmpty()
    listener.start()
    context.addSparkListener(listener)
    try:
        yield (totals := TaskMetrics())
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()

    def find_scan_accumulators(node: dict) -> Iterator[int]:
        if table_path.name in node["metadata"].get("Location", ""):
            metrics = {
                metric["name"]: metric["accumulatorId"] for metric in node["metrics"]
            }
            yield metrics["number of output rows"]
        for child in node["children"]:
            yield from find_scan_accumulators(child)

    def find_explode_accumulators(node: dict) -> Iterator[int]:
        if node["nodeName"] == "Generate":
            yield from (metric["accumulatorId"] for metric in node["metrics"])
        for child in node["children"]:
            yield from find_explode_accumulators(child)

    events = [json.loads(line) for line in (log_dir / "work").read_text().splitlines()]
    plans = [event["sparkPlanInfo"] for event in events if "sparkPlanInfo" in event]
    scan_ids = {acc_id for plan in plans for acc_id in find_scan_accumulators(plan)}
    explode_ids = {
        acc_id for plan in plans for acc_id in find_explode_accumulators(plan)
    }
    for task in (event for event in events if event.get("Task Metrics")):
        updates = task["Task Info"]["Accumulables"]
        totals.rows_scanned += sum(
            int(u["Update"]) for u in updates if u["ID"] in scan_ids
        )
        totals.rows_exploded += sum(
            int(u["Update"]) for u in updates if u["ID"] in explode_ids
        )
        shuffle_metrics = task["Task Metrics"]["Shuffle Write Metrics"]
        totals.rows_shuffled += shuffle_metrics["Shuffle Records Written"]
        totals.bytes_shuffled += shuffle_metrics["Shuffle Bytes Written"]
        totals.rows_written += task["Task Metrics"]["Output Metrics"]["Records Written"]


def arrow_table(rows: Sequence[tuple], schema: str) -> pa.Table:
    columns = dict(column.split() for column in schema.split(", "))
    arrow_schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in columns.items()}
    )
    return pa.Table.from_pylist([dict(zip(columns, row)) for row in rows], arrow_schema)


def frame(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame that Spark can scan without starting Python workers."""
    return spark.createDataFrame(arrow_table(rows, schema))


def make_panel(
    spark: SparkSession, rows: Sequence[tuple], features: Sequence[str] = ("a",)
) -> DataFrame:
    """Create readings for dataset ``d`` from ``(unit_id, cycle, *features)``, with sequential row IDs."""
    schema = "row_id bigint, dataset string, unit_id bigint, cycle bigint"
    schema += "".join(f", {name} double" for name in features)
    return frame(
        spark, [(row_id, "d", *row) for row_id, row in enumerate(rows)], schema
    )


def collect_by_key(df: DataFrame, key: str | Sequence[str], *columns: str) -> dict:
    """Collect a DataFrame into a dict; single-column keys and values are not wrapped in tuples."""

    def get_values(row, names):
        return row[names[0]] if len(names) == 1 else tuple(row[name] for name in names)

    keys = [key] if isinstance(key, str) else list(key)
    rows = df.collect()
    result = {get_values(row, keys): get_values(row, columns) for row in rows}
    assert len(result) == len(rows), f"{keys} is not unique"
    return result


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def expected_by_sql(query_name: str, data_dir: Path) -> pa.Table:
    with duckdb.connect() as db:
        for table in SCHEMAS:
            path = data_dir / f"{table}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                db.sql(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')")
        return db.sql(sql.load_statement(query_name)).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point summation error."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert len(actual) == len(expected)

    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in sort_fields:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        np.testing.assert_array_equal(
            actual_col.is_null(), expected_col.is_null(), f"nulls of {field.name}"
        )
        actual_col = actual_col.drop_null().to_numpy()
        expected_col = expected_col.drop_null().to_numpy()
        if pa.types.is_floating(field.type):
            np.testing.assert_allclose(
                actual_col,
                expected_col,
                rtol=1e-10,
                atol=tolerance,
                equal_nan=False,
                err_msg=field.name,
            )
        else:
            np.testing.assert_array_equal(actual_col, expected_col, field.name)
