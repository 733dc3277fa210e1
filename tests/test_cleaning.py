"""Test that gaps are interpolated across chunks and batches with one shuffle of the readings."""

from __future__ import annotations

import numpy as np

from fleetlife.jobs.cleaning import clean_telemetry
from fleetlife.plans import sizing
from fleetlife.sources.commits import OutputFolder
from tests.helpers import collect_by_key, recorded_work, settings


def test_interpolates_long_gaps_without_shuffling_residuals(spark, tmp_path):
    n_rows, n_rig_rows = 20_000, 2000
    non_null_cols = [f"c_{i}" for i in range(10)]
    is_gap = "id < 5 OR id BETWEEN 100 AND 1700 OR id % 100 IN (0, 50, 51, 99)"
    readings = spark.range(n_rows).selectExpr(
        *[
            "id AS row_id",
            "'d' AS dataset",
            f"if(id < {n_rig_rows}, 0, id DIV 100) AS unit_id",
        ],
        *["id * id AS cycle", "0D AS load", f"if({is_gap}, NULL, sin(id)) AS a"],
        "if(unit_id = 0, NULL, 1D) AS b",
        *[f"5 + sin(hash(id, '{name}')) AS {name}" for name in non_null_cols],
    )
    with recorded_work(spark, tmp_path, tmp_path / "once") as single_shuffle:
        readings.repartition("unit_id").write.format("noop").mode("append").save()
    small_chunk_conf = {
        sizing.CHUNK_ROWS: 300,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 50,
    }
    with settings(spark, small_chunk_conf), recorded_work(
        spark, tmp_path, tmp_path / "log"
    ) as metrics:
        cleaned = clean_telemetry(
            readings, tmp_path / "out", ["a", "b", *non_null_cols], ["load"]
        )

    before, after = (df.orderBy("row_id").toPandas() for df in (readings, cleaned))
    units = [(unit, unit.dropna(subset="a")) for _, unit in before.groupby("unit_id")]
    expected = [
        np.interp(unit.cycle, observed.cycle, observed.a) for unit, observed in units
    ]
    np.testing.assert_allclose(after.a, np.concatenate(expected), rtol=0, atol=1e-12)
    np.testing.assert_array_equal(after.n_filled, before.a.isna())
    counts = OutputFolder(spark, tmp_path / "out").read("fill_counts")
    assert collect_by_key(counts, "feature", "n_filled", "n_missing") == {
        "a": (before.a.isna().sum(), 0),
        "b": (0, n_rig_rows),
        **dict.fromkeys(non_null_cols, (0, 0)),
    }
    assert metrics.bytes_shuffled < 1.5 * single_shuffle.bytes_shuffled
