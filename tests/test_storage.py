"""Tests for output folders and keyed tables under reruns, failures and compaction."""

from __future__ import annotations

import shutil
from pathlib import Path

import pytest

from fleetlife.sources.commits import OutputFolder
from fleetlife.sources.keyed import APPEND_ONLY, BY_CYCLE, KeyedTables
from tests.helpers import assert_same_rows, collect_by_key


def read_file_contents(folder):
    return {path: path.read_bytes() for path in folder.rglob("*") if path.is_file()}


def test_failed_run_preserves_previous_output(spark, tmp_path):
    OutputFolder(spark, tmp_path).save(a=spark.range(1), b=spark.range(1))
    original_files = read_file_contents(tmp_path)
    failing_df = spark.range(2).selectExpr("1 / (id - id) AS id")
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        OutputFolder(spark, tmp_path).save(a=spark.range(2), b=failing_df)
    assert OutputFolder(spark, tmp_path).read("a").count() == 1

    OutputFolder(spark, tmp_path).save(a=spark.range(3), b=spark.range(0))
    folder = OutputFolder(spark, tmp_path)
    assert (folder.read("a").count(), folder.read("b").count()) == (3, 0)
    assert folder.read_all("a").count() == 4
    assert original_files.items() <= read_file_contents(tmp_path).items()


def copy_without(source_dir, excluded_paths, target_dir):
    excluded_names = [Path(path).name for path in excluded_paths]
    return shutil.copytree(
        source_dir, target_dir, ignore=shutil.ignore_patterns(*excluded_names)
    )


def test_reads_and_upserts_succeed_after_superseded_commits_expire(spark, tmp_path):
    tables = KeyedTables(spark, tmp_path / "all", t=["id"])
    for batch_id in range(3):
        tables.upsert(
            batch_id, t=spark.range(batch_id, 4).selectExpr("id", f"{batch_id} AS v")
        )
    incomplete_dir = copy_without(
        tmp_path / "all", [tables.folder.commits[0].path], tmp_path / "broken"
    )
    with pytest.raises(FileNotFoundError, match="commits that are gone"):
        KeyedTables(spark, incomplete_dir, t=["id"]).read("t")

    tables.compact()
    pruned_dir = copy_without(tmp_path / "all", tables.superseded(), tmp_path / "kept")
    KeyedTables(spark, pruned_dir, t=["id"]).upsert(
        t=spark.range(3, 4).selectExpr("id", "9 AS v")
    )
    tables = KeyedTables(spark, pruned_dir, t=["id"])
    assert collect_by_key(tables.read("t"), "id", "v") == {0: 0, 1: 1, 2: 2, 3: 9}
    assert len(tables.folder.commits) == 2
    assert tables.folder.has_batch(2) and not tables.folder.has_batch(3)


def test_read_raises_when_folder_has_no_commits(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nothing has been committed"):
        KeyedTables(spark, tmp_path / "absent", t=["id"]).read("t")


def test_upserts_and_compaction_keep_latest_row_per_key(spark, tmp_path):
    expected = {}
    for step in range(14):
        keys = range(5000) if step == 0 else range(4990 + step, 4995 + 2 * step)
        updates_df = spark.range(keys.start, keys.stop, 1, 1).selectExpr(
            "id", f"hash(id, {step}) AS v"
        )
        KeyedTables(spark, tmp_path, t=["id"]).upsert(t=updates_df)
        expected |= collect_by_key(updates_df, "id", "v")

    tables = KeyedTables(spark, tmp_path, t=["id"])
    assert collect_by_key(tables.read("t"), "id", "v") == expected
    base_commits = tables.folder.latest().manifest["builds_on"]
    assert len(base_commits) < 9, "small commits are merged"
    assert base_commits[0] == tables.folder.commits[0].name, "the bulk is not rewritten"

    tables.compact()
    assert (
        collect_by_key(
            spark.read.parquet(f"{tables.folder.latest().path}/t"), "id", "v"
        )
        == expected
    )


def test_append_only_commits_are_merged_without_data_loss(spark, tmp_path):
    tables = KeyedTables(spark, tmp_path, t=APPEND_ONLY)
    for batch_id in range(12):
        tables.upsert(batch_id, t=spark.range(0, 3, 1, 1))
    assert collect_by_key(tables.read("t").groupBy("id").count(), "id", "count") == {
        0: 12,
        1: 12,
        2: 12,
    }
    assert len(tables.folder.latest().manifest["builds_on"]) < 8


@pytest.mark.parametrize(
    ("dataset", "unit_id"),
    [("'it\\'s'", "id DIV 3"), ("'d'", "xxhash64(id)"), ("string(id)", "1L")],
)
def test_fetch_handles_large_sparse_key_sets(spark, tmp_path, dataset, unit_id):
    key_exprs = [
        f"{dataset} AS dataset",
        f"{unit_id} AS unit_id",
        "(id - 9) * 777 AS cycle",
    ]
    df = spark.range(5000).selectExpr(*key_exprs, "id")
    tables = KeyedTables(spark, tmp_path, t=BY_CYCLE)
    tables.upsert(t=df)
    for expected_df in (df.filter("id % 7 = 0"), df.filter("id < 0")):
        assert_same_rows(tables.fetch("t", expected_df.drop("id")), expected_df)
