"""Tests for toxicity scoring and language identification, using synthetic languages and toxic words."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException

from fleetlife.llm.char_ngrams import CharNgrams
from fleetlife.llm.documents import join_labels
from fleetlife.llm.language import LanguageModel, fit_language_model, with_language
from fleetlife.llm.toxicity import ToxicityModel, fit_toxicity_model, with_toxicity
from tests.helpers import collect_by_key
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_rows_preserved,
    make_documents,
    prose,
)

TOXIC_WORDS = ("zorblat", "quuxnik", "vypwort")
ALPHABETS = {"low": "abcdefgh", "high": "efghijkl", "greek": "αβγδε"}


def insulting(seed, n_words=40):
    return f"{prose(seed, n_words)} {TOXIC_WORDS[seed % 3]}"


@pytest.fixture(scope="module")
def toxicity_model(spark):
    labels = [int(seed % 7 == 0) for seed in range(350)]
    texts = [
        insulting(seed) if label else prose(seed, 40)
        for seed, label in enumerate(labels)
    ]
    rows = enumerate([*texts, None, insulting(1), insulting(2)])
    return fit_toxicity_model(make_documents(spark, rows, toxic=[*labels, 0, None, 7]))


@pytest.fixture(scope="module")
def language_examples():
    return [
        (language, prose(seed, 30, ALPHABETS[language]))
        for language in ALPHABETS
        for seed in range(9)
    ]


@pytest.fixture(scope="module")
def language_model(spark, language_examples):
    languages, texts = zip(
        *language_examples, (None, "unlabelled"), ("mute", None), ("mute", "12")
    )
    return fit_language_model(make_documents(spark, enumerate(texts), lang=languages))


def test_flags_only_unseen_texts_with_toxic_words(spark, toxicity_model):
    texts = [
        insulting(seed) if seed % 2 else prose(seed, 40) for seed in range(1000, 1100)
    ]
    scored_df = with_toxicity(make_documents(spark, enumerate(texts)), toxicity_model)
    assert all((row.toxicity >= 0.5) == row.doc_id % 2 for row in scored_df.collect())


def test_detects_single_toxic_word_anywhere_in_long_text(spark, toxicity_model):
    clean_text = prose("long", 120_000)
    offsets = [0, *range(1780, 2020, 40), 300_000, len(clean_text)]
    texts = [
        clean_text,
        *(f"{clean_text[:offset]} ZORBLAT {clean_text[offset:]}" for offset in offsets),
    ]
    scored_df = with_toxicity(
        make_documents(spark, enumerate(texts)), toxicity_model
    ).drop("text")
    assert all((row.toxicity > 0.5) == (row.doc_id > 0) for row in scored_df.collect())


def test_toxicity_fit_matches_dense_logistic_regression(spark):
    ngrams = CharNgrams(3, 4, bits=12)
    labels = np.arange(240) % 4 == 0
    # Mislabel every ninth example so that the classes overlap.
    texts = [
        (insulting if labels[n] != (n % 9 == 0) else prose)(n, 9)
        for n in range(len(labels))
    ]
    docs_df = make_documents(spark, enumerate(texts), toxic=labels.astype(int).tolist())
    counts = np.zeros((len(texts), ngrams.n_buckets))
    row_indices, buckets, bucket_counts = ngrams.count(pa.array(texts))
    counts[row_indices, buckets] = bucket_counts
    class_masks = np.array([~labels, labels], float)
    doc_freqs = class_masks @ (counts > 0)
    totals = doc_freqs.sum(axis=1, keepdims=True)

    def compute_log_ratios(observed):
        clean, toxic = np.log((observed + 2 * totals / totals.sum()) / totals)
        expected = np.maximum(observed.sum(axis=0), 1) * totals / totals.sum()
        g_statistic = 2 * (observed * np.log(np.maximum(observed, 1) / expected)).sum(
            axis=0
        )
        return (toxic - clean) * (g_statistic >= 10.83) * (abs(toxic - clean) >= 1)

    length_scales = np.sqrt(2 / (1 + np.array([[len(text)] for text in texts]) / 2000))
    scaled_tf = (1 + np.log(np.maximum(counts, 1))) * (counts > 0) * length_scales
    leave_one_out_ratios = [
        compute_log_ratios(doc_freqs - np.outer(one_hot, row > 0))
        for one_hot, row in zip(class_masks.T, counts)
    ]
    feature_mask = compute_log_ratios(doc_freqs) != 0
    design = np.column_stack(
        [np.ones(len(texts)), (scaled_tf * leave_one_out_ratios)[:, feature_mask]]
    )
    sample_weights = np.where(labels, np.sqrt(3), 1)
    coefficients = np.zeros(design.shape[1])
    penalty = np.diag([0, *[5.0] * feature_mask.sum()])
    for _ in range(25):
        p = 1 / (1 + np.exp(-design @ coefficients))
        hessian = design.T * (sample_weights * p * (1 - p)) @ design + penalty
        coefficients -= np.linalg.solve(
            hessian, design.T @ (sample_weights * (p - labels)) + penalty @ coefficients
        )

    margins = (
        coefficients[0]
        + (scaled_tf * compute_log_ratios(doc_freqs))[:, feature_mask]
        @ coefficients[1:]
    )
    scored_df = with_toxicity(
        docs_df, fit_toxicity_model(docs_df, ngrams=ngrams)
    ).orderBy("doc_id")
    scores = [row.toxicity for row in scored_df.collect()]
    assert scores == pytest.approx(1 / (1 + np.exp(-margins)), abs=0.01)
    with pytest.raises(ArithmeticError, match="not converged"):
        fit_toxicity_model(docs_df, ngrams=ngrams, max_iterations=2)


def test_edge_case_rows_are_not_toxic(spark, toxicity_model):
    scored_rows = with_toxicity(
        make_documents(spark, EDGE_CASE_ROWS), toxicity_model
    ).collect()
    assert_rows_preserved(scored_rows, EDGE_CASE_ROWS)
    assert all(0 <= row.toxicity < 0.5 for row in scored_rows)
    assert with_toxicity(make_documents(spark, []), toxicity_model).collect() == []


@pytest.mark.parametrize(
    ("marks", "share"), [([], 0), ([1, 1], 1), ([0, 0, 0, 1], 0.25)]
)
def test_toxicity_equals_class_prior_without_informative_features(spark, marks, share):
    rows = [(1, "same" + " " * index) for index in range(len(marks))]
    model = fit_toxicity_model(make_documents(spark, rows, toxic=marks))
    scored_df = with_toxicity(make_documents(spark, [(1, "other")]), model)
    assert scored_df.first().toxicity == pytest.approx(share, abs=1e-9)


def test_join_labels_handles_null_duplicate_and_missing_labels(spark):
    label_rows = [(doc_id, "") for doc_id in (1, 1, 2, 3, None)]
    labels_df = make_documents(spark, label_rows, mark=[0, 1, 0, None, 1])
    docs_df = make_documents(
        spark, [(doc_id, "") for doc_id in (1, 2, 3, 4, None)], mark=[9] * 5
    )
    assert collect_by_key(
        join_labels(docs_df, labels_df, "mark"), "doc_id", "mark"
    ) == {1: 1, 2: 0}


def test_label_sampling_is_unbiased_and_deterministic(spark):
    docs_df = spark.range(20_000).selectExpr("id AS doc_id", "'' AS text")
    labels_df = docs_df.selectExpr("doc_id", "int(doc_id < 4000) AS mark")

    def sample_labels(labels_df, max_labels):
        return collect_by_key(
            join_labels(docs_df, labels_df, "mark", max_labels), "doc_id", "mark"
        )

    sampled = sample_labels(labels_df, 2000)
    assert len(sampled) == pytest.approx(2000, abs=130)
    assert np.mean(list(sampled.values())) == pytest.approx(0.2, abs=0.03)
    assert sample_labels(labels_df.repartition(5), 2000) == sampled
    assert len(sample_labels(labels_df, 20_000)) == 20_000


def test_language_scores_match_dense_naive_bayes(
    spark, language_model, language_examples
):
    ngrams = language_model.ngrams

    def vectorize(texts):
        _, buckets, counts = ngrams.count(pa.array(texts))
        return np.bincount(buckets, counts, ngrams.n_buckets)

    languages = sorted(ALPHABETS)
    texts_by_language = {
        name: [text for lang, text in language_examples if lang == name]
        for name in languages
    }
    counts = 0.1 + np.array([vectorize(texts_by_language[name]) for name in languages])
    log_likelihoods = np.log(counts / counts.sum(axis=1, keepdims=True))
    texts = ["e", "fg", "HEH!", "bad cab", "kill", "ΑΒ"]
    for row in with_language(
        make_documents(spark, enumerate(texts)), language_model
    ).collect():
        likelihoods = np.exp(log_likelihoods @ vectorize([row.text]))
        assert row.lang_pred == languages[likelihoods.argmax()]
        assert row.lang_score == pytest.approx(
            likelihoods.max() / likelihoods.sum(), abs=1e-4
        )


def test_language_prediction_uses_full_text(spark, language_model):
    text = (
        f"{prose(0, 100_000, ALPHABETS['low'])} {prose(1, 150_000, ALPHABETS['high'])}"
    )
    assert (
        with_language(make_documents(spark, [(1, text)]), language_model)
        .first()
        .lang_pred
        == "high"
    )


def test_language_is_undetermined_for_texts_without_letters(spark, language_model):
    rows = with_language(
        make_documents(spark, EDGE_CASE_ROWS), language_model
    ).collect()
    assert_rows_preserved(rows, EDGE_CASE_ROWS)
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred in ALPHABETS, row.lang_score > 0) == (
            has_letter,
            has_letter,
        )
    assert with_language(make_documents(spark, []), language_model).collect() == []


def test_language_is_undetermined_with_empty_training_set(spark):
    model = fit_language_model(make_documents(spark, [], lang=[]))
    assert with_language(make_documents(spark, [(1, "word")]), model).first()[-2:] == (
        "und",
        0,
    )


def test_breaks_language_ties_alphabetically_and_enforces_max_languages(spark):
    train_df = make_documents(spark, enumerate(["same"] * 2), lang=["b", "a"])
    assert with_language(train_df, fit_language_model(train_df)).first()[-2:] == (
        "a",
        0.5,
    )
    with pytest.raises(ValueError, match="max_languages"):
        fit_language_model(train_df, max_languages=1)


def test_save_and_load_preserves_model_scores(
    spark, toxicity_model, language_model, tmp_path
):
    docs_df = make_documents(
        spark, [*EDGE_CASE_ROWS, (70, insulting(1000)), (71, "αβγ")]
    )
    toxicity_model.save(spark, f"{tmp_path}/toxicity")
    language_model.save(spark, f"{tmp_path}/language")
    expected_df = with_language(with_toxicity(docs_df, toxicity_model), language_model)
    scored_df = with_toxicity(
        docs_df, ToxicityModel.load(spark, f"{tmp_path}/toxicity")
    )
    actual_df = with_language(
        scored_df, LanguageModel.load(spark, f"{tmp_path}/language")
    )
    assert actual_df.collect() == expected_df.collect()
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        toxicity_model.save(spark, f"{tmp_path}/toxicity")


def test_save_and_load_supports_empty_models(spark, tmp_path):
    train_df = make_documents(spark, [], lang=[], toxic=[])
    fit_toxicity_model(train_df).save(spark, f"{tmp_path}/toxicity")
    fit_language_model(train_df).save(spark, f"{tmp_path}/language")
    assert not ToxicityModel.load(spark, f"{tmp_path}/toxicity").weights.any()
    assert LanguageModel.load(spark, f"{tmp_path}/language").languages == ()
