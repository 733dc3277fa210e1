"""Test that token files and packed sequences preserve the tokenizer's ids exactly."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql.functions import crc32

from fleetlife.llm.batches import lengths_to_offsets
from fleetlife.llm.packing import HarmonicClasses, assemble_sequences, pack_documents
from fleetlife.llm.token_files import (
    TokenPart,
    read_manifest,
    read_token_files,
    write_token_files,
)
from fleetlife.llm.tokenizer import Vocabulary
from tests import helpers
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents, prose

TOKENIZER_NAME = "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def vocabulary(spark):
    return Vocabulary.load(spark, brute_force.vocabulary_file(TOKENIZER_NAME), end_id=0)


@pytest.mark.parametrize(("end_id", "dtype"), [(2, "<u2"), (70_000, "<u4")])
def test_edge_case_rows_round_trip_through_multiple_part_files(
    spark, tmp_path, end_id, dtype
):
    vocabulary = Vocabulary.load(
        spark, brute_force.vocabulary_file(TOKENIZER_NAME), end_id
    )
    output_dir = str(tmp_path / "with space")
    with helpers.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(
            make_documents(spark, EDGE_CASE_ROWS[::-1]), vocabulary, output_dir
        )

    rows = sorted(
        read_token_files(spark, output_dir).collect(), key=lambda row: row.start
    )
    ids = [doc_id for doc_id, _ in EDGE_CASE_ROWS]
    assert [row.doc_id for row in rows] == sorted(
        ids, key=lambda doc_id: (doc_id is None, doc_id)
    )
    assert [row.start for row in rows] == list(
        lengths_to_offsets([row.n_tokens for row in rows])[:-1]
    )
    actual = Counter((row.doc_id, *np.frombuffer(row.ids, dtype)) for row in rows)
    expected = [
        (doc_id, *brute_force.token_ids(TOKENIZER_NAME, text, end_id))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert actual == Counter(expected)

    parts = read_manifest(spark, output_dir).collect()
    assert len(parts) > 1
    for entry in parts:
        first = rows[entry.first_doc]
        last = rows[entry.first_doc + entry.n_docs - 1]
        tokens = np.memmap(f"{output_dir}/{entry.name}.bin", dtype, "r")
        offsets = np.memmap(f"{output_dir}/{entry.name}.idx", "<u8", "r")
        assert (entry.first_token, tokens[: offsets[1]].tobytes()) == (
            first.start,
            first.ids,
        )
        assert TokenPart(output_dir, entry.name, entry.dtype)[-1].tobytes() == last.ids


def test_ignores_orphaned_files_and_refuses_to_overwrite_corpus(
    spark, vocabulary, tmp_path
):
    (tmp_path / "part-000000-lost.bin").write_bytes(b"half a file")
    docs = make_documents(spark, [(None, "word")])
    write_token_files(docs, vocabulary, str(tmp_path))
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(docs, vocabulary, str(tmp_path))
    assert [row[:3] for row in read_token_files(spark, str(tmp_path)).collect()] == [
        (None, 0, 2)
    ]


def test_empty_tables(spark, vocabulary, tmp_path):
    write_token_files(make_documents(spark, []), vocabulary, str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).collect() == []
    assert pack_documents(make_documents(spark, []), vocabulary).collect() == []


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.integers(1, 400)),
    st.integers(1, 130),
    st.integers(1, 40),
    st.integers(0, 20),
)
def test_chunks_fit_size_class_within_max_slack(
    lengths, capacity, n_classes, max_slack
):
    classes = HarmonicClasses(capacity, n_classes, max_slack)
    offsets = lengths_to_offsets(lengths)
    split_points = classes.cut(offsets)
    chunk_lengths = np.diff(split_points)
    slack = capacity // classes.of(chunk_lengths) - chunk_lengths
    assert set(offsets) <= set(split_points) and chunk_lengths.sum() == sum(lengths)
    assert (slack >= 0).all() and (
        slack[classes.of(chunk_lengths) < n_classes] <= max_slack
    ).all()


def test_packs_each_token_of_edge_case_rows_exactly_once(spark, vocabulary):
    rows = [row for row in EDGE_CASE_ROWS if row[0] not in (51, None)] + [
        (None, "no id")
    ]
    packed = pack_documents(make_documents(spark, rows), vocabulary)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u2")
        for row in assemble_sequences(packed, vocabulary, 1024, pad_id=60_000).collect()
    }
    rebuilt = defaultdict(list)
    for chunk in packed.orderBy("start").collect():
        ids = sequences[chunk.sequence_id][chunk.offset : chunk.offset + chunk.length]
        rebuilt[chunk.doc_id, chunk.copy] += ids.tolist()

    expected = Counter(
        (doc_id, *brute_force.token_ids(TOKENIZER_NAME, text, 0))
        for doc_id, text in rows
    )
    assert Counter((doc_id, *ids) for (doc_id, _), ids in rebuilt.items()) == expected
    padded = np.stack([sequences[sequence_id] for sequence_id in range(len(sequences))])
    assert padded.shape[1] == 1024
    assert (padded != 60_000).sum() == sum(map(len, rebuilt.values()))


def test_digests_give_same_packing_without_shuffling_token_ids(
    spark, vocabulary, tmp_path
):
    def compute_checksums(ids):
        return pa.array(map(zlib.crc32, ids.to_pylist()), pa.int64())

    docs = make_documents(
        spark, [*EDGE_CASE_ROWS, *((100 + n, prose(n, 3000)) for n in range(60))]
    )
    with helpers.recorded_work(spark, tmp_path, tmp_path / "log") as metrics:
        actual = pack_documents(docs, vocabulary, digest=compute_checksums).toArrow()
    expected = (
        pack_documents(docs, vocabulary).withColumn("digest", crc32("ids")).drop("ids")
    )
    helpers.assert_same_rows(actual, expected)
    assert metrics.bytes_shuffled < 0.2 * vocabulary.dtype.itemsize * np.sum(
        actual["length"]
    )


def test_chunks_per_sequence_match_size_class(spark, vocabulary):
    classes = HarmonicClasses(capacity=64, n_classes=6, max_slack=64)
    texts = [
        "the same text" if seed % 3 == 0 else prose(seed, seed % 17)
        for seed in range(3000)
    ]
    docs = make_documents(spark, enumerate(texts))
    packed = pack_documents(docs, vocabulary, classes).toArrow()
    helpers.assert_same_rows(
        pack_documents(docs.repartition(5), vocabulary, classes), packed
    )

    chunks = packed.to_pandas()
    assert (
        chunks["start"] % 64 == 0
    ).all(), "documents are cut only where they must be"
    chunks["size_class"] = classes.of(chunks["length"])
    sequences = chunks.groupby("sequence_id")["size_class"].agg(["min", "max", "count"])
    assert sequences.eval("min == max and count <= max").all()
    assert sequences.eval("count < max").sum() <= 6 + len(chunks) // 256
