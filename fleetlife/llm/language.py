"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

import string
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit, struct, when

from fleetlife.functions.values import unique_column_name
from fleetlife.llm.batches import map_texts
from fleetlife.llm.char_ngrams import SLICE_BYTES, CharNgrams

UNDETERMINED = "und"

# Digits and punctuation carry little language signal, and long runs would dominate the counts.
NGRAMS = CharNgrams(
    1, 4, bits=17, blanks=string.whitespace + string.digits + string.punctuation
)


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model with a log prior and n-gram bucket log likelihoods for each language."""

    ngrams: CharNgrams
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory as Parquet, with one row per language."""
        columns = {
            "language": pa.array(self.languages, pa.string()),
            "log_prior": self.log_priors,
            "log_likelihoods": pa.array(
                list(self.log_likelihoods), pa.list_(pa.float32())
            ),
        }
        spark.createDataFrame(pa.table(columns)).write.parquet(f"{path}/languages")
        spark.createDataFrame([asdict(self.ngrams)]).write.parquet(f"{path}/ngrams")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        """Load a model written by :meth:`save`."""
        ngrams = CharNgrams(**spark.read.parquet(f"{path}/ngrams").first().asDict())
        table = spark.read.parquet(f"{path}/languages").toArrow().sort_by("language")
        log_likelihoods = table["log_likelihoods"].combine_chunks().flatten().to_numpy()
        languages = table["language"].to_pylist()
        log_priors = table["log_prior"].to_numpy()
        return cls(
            ngrams,
            tuple(languages),
            log_priors,
            log_likelihoods.reshape(-1, ngrams.n_buckets),
        )


def fit_language_model(
    examples: DataFrame,
    label_col: str = "lang",
    ngrams: CharNgrams = NGRAMS,
    smoothing: float = 0.1,
    max_languages: int = 256,
) -> LanguageModel:
    """Fit a naive Bayes model from the n-gram counts of each language in ``label_col``.

    Examples with a null label or no letters are ignored. Duplicates are not removed. The model
    uses four bytes per language and bucket, at most 128 MB by default. Raises ``ValueError`` if
    there are more than ``max_languages`` distinct labels.
    """
    if smoothing <= 0:
        raise ValueError("smoothing must be positive")
    labelled_df = examples.select(
        col(label_col).cast("string").alias("language"), "text"
    )
    valid_df = labelled_df.filter(col("language").isNotNull() & _has_letter())
    doc_counts = dict(
        valid_df.groupBy("language").count().limit(max_languages + 1).collect()
    )
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"{label_col} has more than max_languages={max_languages} values"
        )

    languages = sorted(doc_counts)
    counts = np.empty((0, ngrams.n_buckets), np.float32)
    if languages:
        label_index = array_position(lit(languages), col("language")).cast("int") - 1
        counts_df = ngrams.count_by_label(valid_df.withColumn("label", label_index))
        counts = _build_smoothed_matrix(
            counts_df, len(languages), ngrams.n_buckets, smoothing
        )
    priors = np.array([doc_counts[language] for language in languages], float)
    log_likelihoods = np.log(counts / counts.sum(axis=1, keepdims=True))
    return LanguageModel(
        ngrams, tuple(languages), np.log(priors / priors.sum()), log_likelihoods
    )


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language of ``text``, ``lang_pred``, and its probability, ``lang_score``.

    Texts that are null or have no letters get ``und`` with a score of 0, as do all texts if the
    model has no languages. Ties go to the first language in code point order.
    """
    if not model.languages:
        return docs.withColumns(
            {"lang_pred": lit(UNDETERMINED), "lang_score": lit(0.0)}
        )
    weights_bc = docs.sparkSession.sparkContext.broadcast(model.log_likelihoods)
    ngrams = model.ngrams
    languages = model.languages
    log_priors = model.log_priors

    def predict_batch(texts: pa.Array) -> pa.Array:
        rows, buckets, counts = ngrams.count(texts)
        scores = [
            np.bincount(rows, counts * weights[buckets], len(texts))
            for weights in weights_bc.value
        ]
        log_joint = np.stack(scores, axis=1) + log_priors
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        predicted_languages = pa.array(languages).take(log_joint.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [predicted_languages, posterior], ["language", "score"]
        )

    pred_col = unique_column_name(docs, "_guess")
    prediction = map_texts(
        predict_batch, "language string, score double", limit=SLICE_BYTES
    )
    fallback = struct(lit(UNDETERMINED).alias("language"), lit(0.0).alias("score"))
    predicted_df = docs.withColumn(
        pred_col, when(_has_letter(), prediction).otherwise(fallback)
    )
    output_cols = {
        "lang_pred": col(pred_col)["language"],
        "lang_score": col(pred_col)["score"],
    }
    return predicted_df.withColumns(output_cols).drop(pred_col)


def _build_smoothed_matrix(
    counts_df: DataFrame, n_labels: int, n_buckets: int, smoothing: float
) -> np.ndarray:
    """Build the label-by-bucket count matrix with additive smoothing.

    Rows are densified on the executors, so the driver collects no more than the model's size.
    """

    def build_dense_row(bucket_counts: pa.Table) -> pa.Table:
        row = np.full(n_buckets, smoothing, np.float32)
        row[bucket_counts["bucket"].to_numpy()] += bucket_counts["n"].to_numpy()
        return pa.table({"label": bucket_counts["label"][:1], "row": [row.tobytes()]})

    dense_df = counts_df.groupBy("label").applyInArrow(
        build_dense_row, "label int, row binary"
    )
    matrix = np.full((n_labels, n_buckets), smoothing, np.float32)
    for label, row in dense_df.collect():
        matrix[label] = np.frombuffer(row, np.float32)
    return matrix


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")
