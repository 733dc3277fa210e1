"""Convert raw documents into packed training sequences using the ``fleetlife.llm`` operators.

Each stage takes the Spark session, the previous stage's output, and the data directory.
Every stage except the last preserves its input columns.

    spark-submit corpus_pipeline.py DATA_FOLDER WORK_FOLDER

Each stage commits its output to the work directory. After an interruption, rerunning the same
command resumes from the first incomplete stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, struct

from fleetlife.functions.values import unique_column_name
from fleetlife.llm import jaccard, mixing, packing, queries, substrings, toxicity
from fleetlife.plans.checkpoints import eager_shuffle_cleanup, new_scratch_path
from fleetlife.session import build_session
from fleetlife.sources.commits import OutputFolder


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier trained on the labelled data in ``data_dir``.

    A single toxic passage flags a document of any length. Null and empty texts have no features
    and are kept unless most labels are toxic. Duplicate rows get the same prediction, and ids do
    not affect it. Extra columns are preserved regardless of name. Empty input gives empty output.
    """
    score_col = unique_column_name(docs, "_toxicity")
    scored = toxicity.with_toxicity(
        docs, queries.train_toxicity_model(spark, data_dir), score_col
    )
    return scored.filter(col(score_col) < queries.TOXICITY_THRESHOLD).drop(score_col)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the first in each cluster of exact and near duplicates.

    Comparison uses the full text. All texts with no words, including nulls, form one cluster.
    Duplicate rows are reduced to one, and null ids sort last. Extra columns are preserved
    regardless of name. Empty input gives empty output.
    """
    return jaccard.drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove previously seen passages and drop documents that consist only of such passages.

    The full text is searched, and ``n_chars`` is updated when text is removed. Null or empty texts
    and rows with a null id are unchanged. Duplicate rows count as one document and get the same
    edits. Extra columns are preserved regardless of name. Empty input gives empty output.
    """
    metadata = struct("*").withField("text", lit(None).cast("string")).alias("rest")
    cleaned = substrings.with_repeats_removed(docs.select("doc_id", "text", metadata))
    filtered = cleaned.filter("n_removed = 0 OR n_removed < n_words")
    row = col("rest").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = expr("if(n_removed > 0, length(text), rest.n_chars)")
        row = row.withField("n_chars", n_chars)
    return filtered.select(row.alias("row")).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample each document zero, one or two times to match the target source mix.

    Texts are never truncated, and those with no words, including nulls, are never sampled. A null
    source is its own group. Duplicate rows and rows with null ids are counted individually. Extra
    columns are preserved regardless of name. Empty input gives empty output.
    """
    return mixing.mix_sources(docs, queries.compute_mix_targets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize documents and pack their pieces into sequences, with token ids and a checksum.

    Long texts are split into as many pieces as needed. A null or empty text yields only the end
    token. Every row is packed, including those with null or duplicate ids. Extra columns are
    ignored. Empty input gives empty output.
    """
    vocabulary = queries.load_packing_vocabulary(spark)
    return packing.pack_documents(docs, vocabulary).select(
        "*", queries.ids_checksum(vocabulary)
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``data_dir``, checkpointing to Parquet in ``work_dir``.

    Stages already committed from the same source are skipped, so use a new ``work_dir`` when the
    documents change. It defaults to a new directory under the shared checkpoint directory.
    """
    work_dir = work_dir or new_scratch_path(spark, "pipeline")
    docs = queries.read_documents(spark, data_dir)
    source = data_dir
    for name, stage in STAGES:
        folder = OutputFolder(spark, f"{work_dir}/{name}")
        if not folder.commits or folder.latest().manifest["source"] != source:
            output_df = stage(spark, docs, data_dir)
            with folder.new_commit(source=source) as commit, eager_shuffle_cleanup(
                spark
            ):
                commit.write("rows", output_df)
        docs = folder.read("rows")
        source = folder.latest().name
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed sequences."
    )
    parser.add_argument(
        "data_folder", help="holds documents.parquet and labels.parquet"
    )
    parser.add_argument("work_folder", help="receives the result of every stage")
    args = parser.parse_args()
    spark = build_session("corpus-pipeline")
    run(spark, args.data_folder, args.work_folder)
    final_commit = OutputFolder(spark, f"{args.work_folder}/{STAGES[-1][0]}").latest()
    print(f"The packed pieces are in {final_commit.path}/rows")


if __name__ == "__main__":
    main()
