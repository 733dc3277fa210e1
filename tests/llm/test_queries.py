"""Test the built-in corpus queries against brute-force references and holdout labels."""

from __future__ import annotations

import hashlib
import zlib
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from fleetlife.llm import queries, statements
from fleetlife.llm.toxicity import with_toxicity
from tests.llm import brute_force
from tests.llm.corpora import make_documents

QUERIES = [
    queries.near_duplicate_classes,
    queries.token_file_index,
    queries.predicted_languages,
    queries.packed_pieces,
    queries.quality_verdicts,
    queries.shard_assignments,
    queries.repeat_removals,
    queries.source_mix,
]


def read_by_doc_id(path):
    return {
        row["doc_id"]: row for row in pq.read_table(path).sort_by("doc_id").to_pylist()
    }


@pytest.fixture(scope="module")
def folder(data_root):
    return data_root / "sf0.01"


@pytest.fixture(scope="module")
def docs(folder):
    return read_by_doc_id(folder / "documents.parquet")


@pytest.fixture(scope="module")
def labels(folder):
    return read_by_doc_id(folder / "labels.parquet")


@pytest.fixture(scope="module")
def rows_of(spark, folder):
    """Run the queries concurrently, since a single query leaves cores idle."""

    def run_query(query):
        return query(spark, str(folder)).toArrow().sort_by("doc_id").to_pylist()

    with ThreadPoolExecutor(4) as pool:
        futures = {query: pool.submit(run_query, query) for query in QUERIES}
        yield lambda query: futures[query].result()


def test_detects_toxicity_in_holdout_documents(spark, data_root):
    # The smaller dataset has only six toxic holdout documents, too few for reliable metrics.
    data_dir = data_root / "sf0.1"
    labels = read_by_doc_id(data_dir / "labels.parquet")
    rows = (
        queries.toxicity_scores(spark, str(data_dir))
        .toArrow()
        .sort_by("doc_id")
        .to_pylist()
    )
    assert [row["doc_id"] for row in rows] == list(
        read_by_doc_id(data_dir / "documents.parquet")
    )
    assert all(
        row["held_out"] == brute_force.is_held_out(row["doc_id"]) for row in rows
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in rows
    )

    predictions_by_label = defaultdict(list)
    for row in rows:
        if row["held_out"] and row["doc_id"] in labels:
            predictions_by_label[labels[row["doc_id"]]["toxic"]].append(
                row["predicted"]
            )
    assert (
        np.mean(predictions_by_label[1]) >= 0.9
        and np.mean(predictions_by_label[0]) <= 0.01
    )


def test_token_files_contain_every_document_in_order(rows_of, docs):
    start, expected = 0, []
    for doc_id, doc in docs.items():
        ids = brute_force.token_ids("word_bpe_49k.json", doc["text"], 2)
        expected.append((doc_id, start, len(ids), brute_force.ids_crc32(ids)))
        start += len(ids)
    assert [
        tuple(row.values()) for row in rows_of(queries.token_file_index)
    ] == expected


def test_predicts_languages_of_holdout_documents(rows_of, docs):
    rows = rows_of(queries.predicted_languages)
    assert [row["doc_id"] for row in rows] == list(docs)
    assert all(0 <= row["score"] <= 1 for row in rows)
    is_correct = [
        row["lang_pred"] == docs[row["doc_id"]]["lang"]
        for row in rows
        if row["held_out"]
    ]
    assert np.mean(is_correct) >= 0.98


def test_near_duplicate_classes_match_brute_force(rows_of, docs):
    expected = brute_force.near_duplicates(
        {doc_id: doc["text"] for doc_id, doc in docs.items()}
    )
    rows = rows_of(queries.near_duplicate_classes)
    assert {
        row["doc_id"]: (row["class_id"], row["n_links"]) for row in rows
    } == expected


def test_packed_pieces_have_no_gaps_or_overlaps(rows_of, docs):
    by_doc = defaultdict(list)
    by_sequence = defaultdict(list)
    for row in rows_of(queries.packed_pieces):
        by_doc[row["doc_id"]].append(row)
        by_sequence[row["sequence_id"]].append((row["offset"], row["length"]))

    for doc_id, doc in docs.items():
        ids = brute_force.token_ids("byte_bpe_50k.json", doc["text"], 0)
        start = 0
        for piece in sorted(by_doc[doc_id], key=lambda piece: piece["start"]):
            assert (piece["start"], piece["doc_tokens"]) == (start, len(ids))
            assert piece["ids_crc32"] == brute_force.ids_crc32(
                ids[start : start + piece["length"]]
            )
            start += piece["length"]
        assert start == len(ids)

    assert sorted(by_sequence) == list(range(len(by_sequence)))
    sequence_lengths = []
    for pieces in by_sequence.values():
        offsets, lengths = zip(*sorted(pieces))
        assert list(offsets) == [0, *np.cumsum(lengths)[:-1]]
        sequence_lengths.append(sum(lengths))
    assert max(sequence_lengths) <= 1024 and np.mean(sequence_lengths) >= 0.97 * 1024


def test_quality_statistics_and_verdicts(rows_of, docs, labels):
    rows = rows_of(queries.quality_verdicts)
    kept_flags = defaultdict(list)
    for row, doc in zip(rows, docs.values(), strict=True):
        expected = brute_force.text_statistics(doc["text"])
        assert {name: row[name] for name in expected} == expected
        n_words = expected["n_words"]
        n_repeated = expected["n_repeat_words"]
        assert row["base_failed"] == (n_words < 10 or 5 * n_repeated > n_words)
        assert not (row["base_failed"] and row["kept"])
        if row["doc_id"] in labels and not row["base_failed"]:
            kept_flags[doc["lang"], labels[row["doc_id"]]["quality"]].append(
                row["kept"]
            )
    assert all(
        np.mean(flags) >= 0.95 for (_, is_good), flags in kept_flags.items() if is_good
    )
    assert np.mean(kept_flags["en", 0]) <= 0.1


def test_shards_are_balanced_and_rows_move_only_to_new_shard(rows_of, docs):
    rows = rows_of(queries.shard_assignments)
    slots_by_shard = defaultdict(list)
    for row, doc in zip(rows, docs.values(), strict=True):
        text = doc["text"].encode()
        assert (row["size"], row["text_crc32"]) == (len(text) + 1, zlib.crc32(text))
        assert row["grown_shard"] in (row["shard"], 8)
        slots_by_shard[row["shard"]].append(row["slot"])
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    for name, n_shards in (("shard", 8), ("grown_shard", 9)):
        counts = np.bincount([row[name] for row in rows])
        assert counts == pytest.approx([len(rows) / n_shards] * n_shards, rel=0.3)


def test_repeated_window_removal_matches_brute_force(rows_of, docs):
    texts = [doc["text"] for doc in docs.values()]
    expected = []
    for doc_id, text, remaining_words in zip(
        docs, texts, brute_force.remove_repeated_windows(texts, 20)
    ):
        n_words = len(brute_force.words(text))
        digest = hashlib.sha256(" ".join(remaining_words).encode()).hexdigest()
        expected.append((doc_id, n_words, n_words - len(remaining_words), digest))
    assert [tuple(row.values()) for row in rows_of(queries.repeat_removals)] == expected


def test_sampled_source_sizes_are_within_one_document_of_targets(rows_of, docs):
    sizes = Counter()
    max_doc_sizes = Counter()
    sampled_sizes = Counter()
    for doc in docs.values():
        size = len(brute_force.words(doc["text"]))
        sizes[doc["source"]] += size
        max_doc_sizes[doc["source"]] = max(max_doc_sizes[doc["source"]], size)
    weights = {
        source: (3, 1, 2)[index % 3] for index, source in enumerate(sorted(sizes))
    }
    targets = brute_force.mix_targets(sizes, weights, 1.5, 2)

    for row, doc in zip(rows_of(queries.source_mix), docs.values(), strict=True):
        assert row["size"] == len(brute_force.words(doc["text"]))
        assert row["source_size"] == sizes[doc["source"]]
        assert row["target"] == pytest.approx(targets[doc["source"]], rel=1e-12)
        assert row["taken"] in (0, row["size"], 2 * row["size"])
        sampled_sizes[doc["source"]] += row["taken"]
    assert all(
        abs(sampled_sizes[source] - targets[source]) < max_doc_sizes[source]
        for source in sizes
    )


@pytest.mark.parametrize(
    "query", [queries.near_duplicate_classes, queries.repeat_removals]
)
def test_query_matches_reference_sql(rows_of, folder, query):
    with duckdb.connect() as db:
        db.read_parquet(str(folder / "documents.parquet")).create_view("documents")
        expected = db.sql(getattr(statements, query.__name__.upper())).to_arrow_table()
    assert rows_of(query) == expected.sort_by("doc_id").to_pylist()


def test_toxicity_predictions_are_robust_to_appended_clean_text(spark, data_root):
    data_dir = data_root / "sf0.1"
    docs, labels = (
        read_by_doc_id(data_dir / f"{table}.parquet")
        for table in ("documents", "labels")
    )
    holdout_ids = [doc_id for doc_id in labels if brute_force.is_held_out(doc_id)]
    clean_text = " ".join(
        docs[doc_id]["text"] for doc_id in holdout_ids if not labels[doc_id]["toxic"]
    )
    model = queries.train_toxicity_model(spark, str(data_dir))
    rng = np.random.default_rng(0)

    def get_flagged_ids(n_appended):
        starts = rng.integers(len(clean_text) - n_appended, size=len(holdout_ids))
        suffixes = (clean_text[start : start + n_appended] for start in starts)
        texts = [
            f"{docs[doc_id]['text']} {suffix}"
            for doc_id, suffix in zip(holdout_ids, suffixes)
        ]
        scored_df = with_toxicity(make_documents(spark, zip(holdout_ids, texts)), model)
        return {
            doc_id
            for (doc_id,) in scored_df.filter("toxicity >= 0.5")
            .select("doc_id")
            .collect()
        }

    toxic_ids = {doc_id for doc_id in holdout_ids if labels[doc_id]["toxic"]}
    flagged_baseline = get_flagged_ids(0)
    flagged_padded = get_flagged_ids(50_000)
    assert len(flagged_padded & flagged_baseline & toxic_ids) >= 0.9 * len(
        flagged_baseline & toxic_ids
    )
    assert len(flagged_padded - toxic_ids) <= 0.01 * (len(holdout_ids) - len(toxic_ids))
