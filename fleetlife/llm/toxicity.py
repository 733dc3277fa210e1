"""A toxicity classifier: logistic regression on character n-grams scaled by naive Bayes.

Each n-gram is scaled by its log-count ratio, the log of its relative frequency in toxic versus
clean texts (Wang and Manning, ACL 2012). Discriminative n-grams are therefore regularized least,
so a few hundred labeled examples are enough.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, when
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_type

from fleetlife.llm.batches import map_texts, split_text_batches
from fleetlife.llm.char_ngrams import SLICE_BYTES, CharNgrams
from fleetlife.plans.checkpoints import materialize, checkpoint_to_parquet

NGRAMS = CharNgrams(3, 6, bits=22)

_CLASSES = ("clean", "toxic")

# Select n-grams whose class frequencies differ by at least a factor of e (G-test at the 0.1% level).
_MIN_G_STATISTIC = 10.83
_MIN_LOG_RATIO = 1.0

# Pseudocount added to every n-gram, split between the classes in proportion to their size.
_SMOOTHING = 2.0

# Beyond roughly this many characters, features are scaled down by the square root of the text
# length, because long texts have more spurious matches.
_TYPICAL_CHARS = 2000

# Overlap between passages of a long text, so that each sentence is fully contained in one.
_OVERLAP_CHARS = 200

# The maximum over many passages is inflated by chance, so divide its odds by n_passages to this power.
_PASSAGE_COUNT_PENALTY = 0.2


@dataclass(frozen=True)
class ToxicityModel:
    """Linear model with one weight per n-gram bucket, premultiplied by its log-count ratio."""

    ngrams: CharNgrams
    weights: np.ndarray
    intercept: float

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory as a single Parquet row with the nonzero weights."""
        buckets = np.flatnonzero(self.weights)
        columns = {
            "ngrams": [asdict(self.ngrams)],
            "buckets": [buckets],
            "weights": [self.weights[buckets]],
            "intercept": [self.intercept],
        }
        spark.createDataFrame(pa.table(columns)).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        """Load a model written by :meth:`save`."""
        row = spark.read.parquet(path).first()
        ngrams = CharNgrams(**row.ngrams.asDict())
        weights = np.zeros(ngrams.n_buckets, np.float32)
        weights[row.buckets] = row.weights
        return cls(ngrams, weights, row.intercept)


def fit_toxicity_model(
    examples: DataFrame,
    label_col: str = "toxic",
    ngrams: CharNgrams = NGRAMS,
    penalty: float = 5.0,
    max_iterations: int = 2000,
) -> ToxicityModel:
    """Train on the ``text`` of all examples whose ``label_col`` is 0 or 1, without sampling.

    The first pass computes each n-gram's document frequency per class. The second converts the
    examples to sparse vectors over the selected n-grams, with at most one feature per bucket.
    Spark then fits a logistic regression with the L2 ``penalty``. Raises ``ArithmeticError`` if
    the fit has not converged after ``max_iterations``.

    Examples are deduplicated. If no features are selected or a class is missing, the model always
    predicts the fraction of toxic examples, or 0 if there are none.
    """
    labeled = examples.select(col(label_col).try_cast("int").alias("label"), "text")
    labeled = checkpoint_to_parquet(
        labeled.where(col("label").isin(0, 1)).distinct(), "examples"
    )
    features = _SelectedFeatures.choose(labeled, ngrams)

    weights = np.zeros(ngrams.n_buckets, np.float32)
    if not len(features.buckets):
        prior = labeled.agg(avg("label")).first()[0] or 0.0
        return ToxicityModel(
            ngrams, weights, math.log((prior + 1e-12) / (1 - prior + 1e-12))
        )

    schema = StructType().add("label", "integer").add("features", VectorUDT())
    vectors = materialize(
        labeled.mapInArrow(features.vectors, schema), n_toxic="sum(label)"
    )
    n_toxic = vectors.totals["n_toxic"]
    n_clean = vectors.n_rows - vectors.totals["n_toxic"]
    # Partially rebalance: boost the minority class, but still default to the majority class.
    toxic_weight = math.sqrt(n_clean / n_toxic)
    sample_weight = when(col("label") == 1, toxic_weight).otherwise(1.0)
    lr_model = LogisticRegression(
        weightCol="weight",
        regParam=penalty / (n_clean + toxic_weight * n_toxic),
        standardization=False,
        maxIter=max_iterations,
        tol=1e-4,
    ).fit(vectors.rows.withColumn("weight", sample_weight))
    if lr_model.summary.totalIterations >= max_iterations:
        raise ArithmeticError(
            f"the regression has not converged in {max_iterations} iterations"
        )
    weights[features.buckets] = lr_model.coefficients.toArray() * features.ratios()
    return ToxicityModel(ngrams, weights, lr_model.intercept)


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, output_col: str = "toxicity"
) -> DataFrame:
    """Add ``output_col``, a 0 to 1 toxicity score for the full ``text``, where 0.5 is even odds.

    Long texts are split into overlapping passages and scored by the most toxic one, so clean text
    does not dilute toxic content. Null or empty texts get the intercept-only score.
    """
    weights = docs.sparkSession.sparkContext.broadcast(model.weights)
    ngrams, intercept = model.ngrams, model.intercept

    def score_texts(texts: pa.Array) -> pa.Array:
        passages, text_offsets = _split_into_passages(texts)
        rows, buckets, damped_counts = _compute_damped_counts(
            ngrams, passages, weights.value
        )
        margins = intercept + np.bincount(
            rows, damped_counts * weights.value[buckets], len(passages)
        )
        n_passages = np.diff(text_offsets, append=len(passages))
        logits = np.maximum.reduceat(
            margins, text_offsets
        ) - _PASSAGE_COUNT_PENALTY * np.log(n_passages)
        return pa.array(np.exp(-np.logaddexp(0, -logits)))

    return docs.withColumn(
        output_col, map_texts(score_texts, "double", limit=SLICE_BYTES)
    )


@dataclass(frozen=True)
class _SelectedFeatures:
    """Selected buckets with per-class ``counts`` and all-bucket ``totals``, as (clean, toxic)."""

    ngrams: CharNgrams
    buckets: np.ndarray
    counts: np.ndarray
    totals: np.ndarray

    @classmethod
    def choose(cls, examples: DataFrame, ngrams: CharNgrams) -> _SelectedFeatures:
        class_sums = [F.sum(when(col("label") == label, col("n"))) for label in (0, 1)]
        by_bucket = ngrams.count_by_label(examples, once_per_text=True).groupBy(
            "bucket"
        )
        bucket_counts = by_bucket.agg(*class_sums).toDF("bucket", *_CLASSES).fillna(0)
        materialized = materialize(
            bucket_counts, **{name: f"coalesce(sum({name}), 0)" for name in _CLASSES}
        )
        totals = np.array([[materialized.totals[name]] for name in _CLASSES])

        def get_class_counts(table: pa.Table | pa.RecordBatch) -> np.ndarray:
            return np.array([table[name].to_numpy() for name in _CLASSES])

        def filter_discriminative(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(
                    _log_count_ratios(get_class_counts(batch), totals) != 0
                )

        candidates = materialized.rows.where(lit(bool(totals.all())))
        selected = (
            candidates.mapInArrow(filter_discriminative, bucket_counts.schema)
            .toArrow()
            .sort_by("bucket")
        )
        return cls(
            ngrams, selected["bucket"].to_numpy(), get_class_counts(selected), totals
        )

    def ratios(self) -> np.ndarray:
        return _log_count_ratios(self.counts, self.totals)

    def vectors(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Convert examples to Spark sparse vectors.

        Ratios use leave-one-out counts to prevent target leakage. Otherwise an example's rare
        n-grams would reveal its label, and the regression would overfit to them.
        """
        bucket_mask = np.zeros(self.ngrams.n_buckets, bool)
        bucket_mask[self.buckets] = True
        for batch in split_text_batches(batches, SLICE_BYTES):
            rows, buckets, damped_counts = _compute_damped_counts(
                self.ngrams, batch["text"], bucket_mask
            )
            columns = np.searchsorted(self.buckets, buckets)
            own_counts = np.array([[0], [1]]) == batch["label"].to_numpy()[rows]
            ratios = _log_count_ratios(
                self.counts[:, columns] - own_counts, self.totals
            )
            row_offsets = np.searchsorted(rows, np.arange(len(batch) + 1))
            vectors = _build_sparse_vectors(
                len(self.buckets), row_offsets, columns, damped_counts * ratios
            )
            yield pa.record_batch({"label": batch["label"], "features": vectors})


def _log_count_ratios(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Return each column's log-count ratio, or 0 if it fails the feature selection thresholds."""
    class_proportions = totals / totals.sum()
    log_p_clean, log_p_toxic = np.log(
        (counts + _SMOOTHING * class_proportions) / totals
    )
    expected = np.maximum(counts.sum(axis=0), 1) * class_proportions
    g_statistic = 2 * (counts * np.log(np.maximum(counts, 1) / expected)).sum(axis=0)
    ratios = log_p_toxic - log_p_clean
    return np.where(
        (g_statistic >= _MIN_G_STATISTIC) & (np.abs(ratios) >= _MIN_LOG_RATIO),
        ratios,
        0.0,
    )


def _split_into_passages(texts: pa.Array) -> tuple[pa.Array, list[int]]:
    """Split each text evenly into overlapping passages of at most ``_TYPICAL_CHARS`` characters.

    Returns the passages and the index of each text's first passage.
    """
    passages, text_offsets = [], []
    for text in texts.fill_null("").to_pylist():
        text_offsets.append(len(passages))
        start_limit = max(len(text) - _OVERLAP_CHARS, 1)
        stride = math.ceil(
            start_limit / math.ceil(start_limit / (_TYPICAL_CHARS - _OVERLAP_CHARS))
        )
        passages += [
            text[start : start + stride + _OVERLAP_CHARS]
            for start in range(0, start_limit, stride)
        ]
    return pa.array(passages, pa.large_string()), text_offsets


def _compute_damped_counts(
    ngrams: CharNgrams, texts: pa.Array, bucket_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, bucket and damped count of each n-gram that is nonzero in ``bucket_mask``."""
    rows, buckets, counts = ngrams.count(texts)
    matches = np.flatnonzero(bucket_mask[buckets])
    lengths = pc.utf8_length(texts).fill_null(0).to_numpy()
    scales = np.sqrt(2 / (1 + lengths / _TYPICAL_CHARS))
    return (
        rows[matches],
        buckets[matches],
        (1 + np.log(counts[matches])) * scales[rows[matches]],
    )


def _build_sparse_vectors(
    size: int, row_offsets: np.ndarray, columns: np.ndarray, values: np.ndarray
) -> pa.Array:
    """Build an Arrow struct array in the :class:`VectorUDT` layout, where type 0 means sparse."""
    n_rows = len(row_offsets) - 1
    offsets = row_offsets.astype(np.int32)
    fields = list(to_arrow_type(VectorUDT.sqlType()))
    arrays = [
        pa.array(np.zeros(n_rows, np.int8)),
        pa.array(np.full(n_rows, size, np.int32)),
        pa.ListArray.from_arrays(
            offsets, columns.astype(np.int32), type=fields[2].type
        ),
        pa.ListArray.from_arrays(offsets, values, type=fields[3].type),
    ]
    return pa.StructArray.from_arrays(arrays, fields=fields)
