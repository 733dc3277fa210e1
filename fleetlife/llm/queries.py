"""Ready-made queries over a data folder with ``documents.parquet`` and ``labels.parquet``.

Each applies one operator to all documents and reports on every one of them, with checksums in
place of texts and ids. Vocabulary files are taken from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
import zlib
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    crc32,
    expr,
    lit,
    octet_length,
    sha2,
    size,
)

from fleetlife.llm import (
    jaccard,
    language,
    mixing,
    packing,
    quality,
    sharding,
    substrings,
)
from fleetlife.llm.batches import to_byte_buffer, limit_arrow_batch_size
from fleetlife.llm.documents import join_labels, words
from fleetlife.llm.suffix_array import bytes_outside_spans, with_duplicate_spans
from fleetlife.llm.token_files import read_token_files, write_token_files
from fleetlife.llm.tokenizer import Vocabulary
from fleetlife.llm.toxicity import ToxicityModel, fit_toxicity_model, with_toxicity
from fleetlife.llm.trie import build_trie
from fleetlife.plans.checkpoints import materialize, new_scratch_path
from fleetlife.plans.chunks import split_groups

TOXICITY_THRESHOLD = 0.5
N_SHARDS = 8

# Approximate cap on the labels used to train the toxicity classifier. This many can be broadcast,
# so joining them to their texts avoids shuffling the corpus, whatever its size.
MAX_TOXICITY_LABELS = 1_000_000

# Data mix: weights are assigned to sources round-robin, and the total budget is 1.5x the corpus.
SOURCE_WEIGHTS = [3, 1, 2]
MIX_SHARE = 1.5
MAX_EPOCHS = 2


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``; cap the Arrow batch size."""
    limit_arrow_batch_size(spark)
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``doc_id``, ``quality`` and ``toxic`` for the labelled subset of the documents."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``conv_id``, ``turn``, ``role`` and ``text``, with one row per turn."""
    return spark.read.parquet(f"{data_dir}/conversations.parquet")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``vec_id``, ``embedding`` and ``label``."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def held_out() -> Column:
    """Return a predicate for the 20% of documents held out of classifier training."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)


def train_toxicity_model(
    spark: SparkSession, data_dir: str, max_labels: int | None = MAX_TOXICITY_LABELS
) -> ToxicityModel:
    """Train the toxicity classifier on the labelled documents, excluding the holdout set.

    Labels are downsampled to ``max_labels`` if there are more. Pass ``None`` to use all of them.
    """
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    labels = read_labels(spark, data_dir).filter(~held_out())
    return fit_toxicity_model(join_labels(docs, labels, "toxic", max_labels))


def compute_mix_targets(docs: DataFrame) -> DataFrame:
    """Apply :func:`compute_source_targets` to the sizes of the documents' sources."""
    return compute_source_targets(mixing.source_sizes(docs))


def compute_source_targets(sizes: DataFrame) -> DataFrame:
    """Compute each source's target size, assigning weights in code point order, nulls last."""
    sources = sizes.withColumns(
        {"corpus": lit(0), "is_unnamed": col("source").isNull()}
    )
    chunks = split_groups(materialize(sources), ["corpus"], ["is_unnamed", "source"])
    weight = lit(SOURCE_WEIGHTS)[col("row_index") % len(SOURCE_WEIGHTS)]
    weighted_df = chunks.with_row_index().result().withColumn("weight", weight)
    return mixing.with_targets(weighted_df, MIX_SHARE, MAX_EPOCHS)


def load_packing_vocabulary(spark: SparkSession) -> Vocabulary:
    """Load the byte-level BPE vocabulary, with id 0 as the end-of-document token."""
    return Vocabulary.load(spark, _get_vocabulary_path("byte_bpe_50k.json"), end_id=0)


def ids_checksum(vocabulary: Vocabulary) -> Column:
    """Return the CRC-32 of ``ids`` as little-endian 32-bit integers, regardless of stored width."""
    dtype = vocabulary.dtype

    def checksum_batch(ids: pa.Array) -> pa.Array:
        return _compute_checksums(dtype, ids)

    return arrow_udf(checksum_batch, "long")("ids").alias("ids_crc32")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    docs = read_documents(spark, data_dir)
    return with_toxicity(docs, train_toxicity_model(spark, data_dir), "score").select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files and read back each document's offset, length and checksum."""
    vocabulary = Vocabulary.load(
        spark, _get_vocabulary_path("word_bpe_49k.json"), end_id=2
    )
    output_dir = new_scratch_path(spark, "tokens")
    write_token_files(read_documents(spark, data_dir), vocabulary, output_dir)
    tokens_df = read_token_files(spark, output_dir)
    return tokens_df.select("doc_id", "start", "n_tokens", ids_checksum(vocabulary))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language, score and holdout flag."""
    docs = read_documents(spark, data_dir)
    model = language.fit_language_model(docs.filter(~held_out()))
    return language.with_language(docs, model).select(
        "doc_id",
        held_out().alias("held_out"),
        "lang_pred",
        col("lang_score").alias("score"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and its number of direct matches."""
    clustered_df = jaccard.with_near_duplicates(read_documents(spark, data_dir))
    return clustered_df.select("doc_id", "class_id", "n_links", "class_size")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into 1024-token sequences and return the position of each segment."""
    vocabulary = load_packing_vocabulary(spark)
    crc_fn = partial(_compute_checksums, vocabulary.dtype)
    segments = packing.pack_documents(
        read_documents(spark, data_dir), vocabulary, digest=crc_fn
    )
    return segments.selectExpr(
        "doc_id",
        "start",
        "length",
        "digest AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes its language's quality rules."""
    docs = read_documents(spark, data_dir).select("doc_id", "text", "lang")
    rules = quality.calibrate_rules(
        join_labels(docs, read_labels(spark, data_dir), "quality")
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    quality_df = quality.with_quality(docs, rules)
    failed_rules = array_join("failed_rules", ",").alias("failed_rules")
    return quality_df.select("doc_id", *count_cols, "base_failed", "kept", failed_rules)


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, and its shard after adding a ninth in a new region."""
    text = coalesce("text", lit(""))
    text_stats = {
        "size": octet_length(text).cast("long") + 1,
        "text_crc32": crc32(text),
    }
    docs = read_documents(spark, data_dir).withColumns(text_stats)
    sharded_df = sharding.with_shards(docs, sharding.build_uniform_topology(N_SHARDS))
    new_shard = sharding.assign_shard(
        col("doc_id").cast("long"), sharding.build_uniform_topology(N_SHARDS + 1)
    )
    strategy = lit("key").alias("law")
    return sharded_df.select(
        "doc_id", *text_stats, strategy, "shard", "slot", new_shard.alias("grown_shard")
    )


def repeat_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in repeated n-grams and hash the remaining words."""
    digest = sha2(array_join(words(), " "), 256).alias("kept_sha256")
    deduplicated_df = substrings.with_repeats_removed(read_documents(spark, data_dir))
    return deduplicated_df.select("doc_id", "n_words", "n_removed", digest)


def duplicate_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in duplicate substrings and hash the remaining bytes."""
    return with_duplicate_spans(read_documents(spark, data_dir)).select(
        "doc_id",
        expr("bigint(coalesce(octet_length(text), 0)) AS n_bytes"),
        expr(
            "aggregate(spans, 0L, (n, span) -> n + span.end - span.start) AS n_removed"
        ),
        size("spans").cast("long").alias("n_spans"),
        sha2(bytes_outside_spans(), 256).alias("kept_sha256"),
    )


def build_trie_report(
    turns: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Return each prefix trie node with a digest of the conversations that end at it."""
    trie = build_trie(turns, conversations)
    digest = coalesce("ends_sha256", sha2(lit(""), 256)).alias("ends_sha256")
    count_cols = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    nodes_df = trie.nodes.join(trie.end_digests(), "node", "left")
    return nodes_df.select("conv_id", "depth", "parent_conv_id", *count_cols, digest)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count in the mix, along with its source's size and target."""
    docs = read_documents(spark, data_dir).select("doc_id", "text", "source")
    sized_docs = mixing.SizedDocuments.of(docs).without_texts()
    n_sampled = (col("copies") * col("size")).alias("taken")
    mixed_df = sized_docs.with_copies(compute_source_targets(sized_docs.source_sizes()))
    return mixed_df.select(
        "doc_id", "size", "source_size", "target", n_sampled, "copies", "source"
    )


def _compute_checksums(dtype: np.dtype, ids: pa.Array) -> pa.Array:
    data, offsets = to_byte_buffer(ids)
    uint32_ids = memoryview(data.view(dtype).astype("<u4"))
    bounds = pairwise((offsets // dtype.itemsize).tolist())
    return pa.array(
        [zlib.crc32(uint32_ids[start:end]) for start, end in bounds], pa.int64()
    )


def _get_vocabulary_path(filename: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)
