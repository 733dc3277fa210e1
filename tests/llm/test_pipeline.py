"""Test each pipeline stage on a synthetic corpus containing known cases."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from fleetlife.plans.checkpoints import checkpoint_to_parquet
from tests.llm import brute_force
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    EDGE_CASE_ROWS,
    make_documents,
    replace_words,
    prose,
)

PASSAGE = prose("passage", 60)
CLEAN_ROWS = [(doc_id, prose(doc_id, 100)) for doc_id in range(100, 300)]
TOXIC_ROWS = [(doc_id, f"{prose(doc_id, 100)} zorblat") for doc_id in range(300, 340)]
DUPLICATE_ROWS = [(400, CLEAN_ROWS[0][1]), (401, replace_words(CLEAN_ROWS[1][1], 50))]
SHARED_PASSAGE_ROWS = [
    (doc_id, f"{prose(doc_id, 100)} {PASSAGE}") for doc_id in (500, 501)
] + [(502, PASSAGE)]


def write_corpus(spark, data_dir, rows):
    sources = [(None, "a", "b")[index % 3] for index in range(len(rows))]
    n_chars = length("text").cast("long")
    docs = make_documents(spark, rows, source=sources).withColumn("n_chars", n_chars)
    docs.write.parquet(f"{data_dir}/documents.parquet")
    labelled_df = docs.filter("doc_id BETWEEN 100 AND 330")
    labels_df = labelled_df.selectExpr("doc_id", "int(doc_id >= 300) AS toxic")
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    return spark.read.parquet(f"{data_dir}/documents.parquet")


@pytest.fixture(scope="module")
def after(spark, tmp_path_factory):
    """Return the output rows of each stage, keyed by stage name."""
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    docs = write_corpus(
        spark,
        data_dir,
        EDGE_CASE_ROWS + CLEAN_ROWS + TOXIC_ROWS + DUPLICATE_ROWS + SHARED_PASSAGE_ROWS,
    )
    input_dtypes = docs.dtypes
    results = {"input": docs.collect()}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = checkpoint_to_parquet(stage(spark, docs, data_dir), name)
        results[name] = docs.collect()
    return results


def ids(rows):
    return Counter(row.doc_id for row in rows)


def test_removes_toxic_documents_including_unlabelled(after):
    assert set(ids(after["input"]) - ids(after["toxicity"])) == set(dict(TOXIC_ROWS))


def test_keeps_one_document_per_duplicate_class(after):
    dropped = ids(after["toxicity"]) - ids(after["near_duplicates"])
    assert dropped == Counter([400, 401, 1, 2, None, 50])


def test_substring_dedup_keeps_only_first_occurrence(after):
    changed = set(after["substring_dedup"]) - set(after["near_duplicates"])
    assert {row.doc_id: row.text for row in changed} == {
        7: "a ",
        501: f"{prose(501, 100)} ",
    }
    assert all(row.n_chars == len(row.text) for row in changed)
    assert ids(after["near_duplicates"]) - ids(after["substring_dedup"]) == {502: 1}


def test_source_mixing_resamples_rows_without_modifying_them(after):
    row_counts = Counter(after["source_mixing"])
    assert (
        set(row_counts) < set(after["substring_dedup"])
        and max(row_counts.values()) == 2
    )
    assert all(row[name] == "mine" for row in row_counts for name in CLASHING_COLUMNS)


def test_every_copy_is_packed(after):
    packed, expected = Counter(), Counter()
    for piece in after["packing"]:
        packed[piece.doc_id] += piece.length
    for row in after["source_mixing"]:
        expected[row.doc_id] += len(
            brute_force.token_ids("byte_bpe_50k.json", row.text, 0)
        )
    assert packed == expected


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    write_corpus(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_failed_run_resumes_from_checkpoint(spark, tmp_path, monkeypatch, after):
    write_corpus(
        spark,
        tmp_path,
        EDGE_CASE_ROWS + CLEAN_ROWS + TOXIC_ROWS + DUPLICATE_ROWS + SHARED_PASSAGE_ROWS,
    )
    original_stages = corpus_pipeline.STAGES
    failing_stages = [(name, lambda *_: 1 / 0) for name, _ in original_stages]
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", original_stages[:3] + failing_stages[3:]
    )
    with pytest.raises(ZeroDivisionError):
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "work"))

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", failing_stages[:3] + original_stages[3:]
    )
    packed_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "work"))
    assert Counter(packed_df.collect()) == Counter(after["packing"])
