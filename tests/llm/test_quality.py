"""Test text statistics against pure Python, and the false rejection bound of calibrated cutoffs."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from fleetlife.llm import binomial
from fleetlife.llm.quality import QualityRules, calibrate_rules, with_quality
from tests.helpers import collect_by_key
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_rows_preserved,
    make_documents,
    prose,
)

# The mean number of symbols in a good text. Bad texts have 20 to 300 in every stratum.
SYMBOL_COUNTS = {"plain": 2, "code": 22, None: 2, "rare": 2}


def make_examples(spark, seed):
    rng = random.Random(seed)
    texts = []
    strata = []
    labels = []
    for stratum, mean_symbols in SYMBOL_COUNTS.items():
        for _ in range(20 if stratum == "rare" else 1000):
            is_good = rng.random() < 0.7
            n_symbols = (
                rng.expovariate(1 / mean_symbols) if is_good else rng.uniform(20, 300)
            )
            texts.append(f"{prose(rng.random(), 50)}{'#' * int(n_symbols)}")
            strata.append(stratum)
            labels.append(int(is_good))
    return make_documents(spark, enumerate(texts), lang=strata, quality=labels)


@pytest.fixture(scope="module")
def rules(spark):
    return calibrate_rules(make_examples(spark, seed=0))


def test_false_rejection_rate_is_bounded_per_stratum(spark, rules):
    rejected = defaultdict(list)
    for row in with_quality(make_examples(spark, seed=1), rules).collect():
        rejected[row.lang, row.quality].append(not row.kept)
    assert all(np.mean(rejected[stratum, 1]) <= 0.05 for stratum in SYMBOL_COUNTS)
    recall = {stratum: np.mean(rejected[stratum, 0]) for stratum in SYMBOL_COUNTS}
    assert min(recall["plain"], recall[None]) > recall["code"] > 0.5
    assert recall["rare"] == 0, "too few labels prove nothing"


def test_risk_bounds_use_bonferroni_correction_across_strata(rules):
    strata = collect_by_key(
        rules.strata, "stratum", "rung", "n_rejected", "n_good", "risk_bound"
    )
    assert strata.pop("rare")[0] == 0 and rules.cutoffs(0) == {}
    for cutoff_level, n_rejected, n_good, bound in strata.values():
        assert rules.cutoffs(cutoff_level)
        assert (
            bound
            == binomial.clopper_pearson_upper_bound(n_rejected, n_good, (1 - 0.95) / 4)
            <= 0.05
        )


def test_rules_round_trip_through_save_and_load(spark, rules, tmp_path):
    rules.save(spark, str(tmp_path))
    loaded = QualityRules.load(spark, str(tmp_path))
    docs = make_examples(spark, seed=2)
    expected = collect_by_key(
        with_quality(docs, rules), "doc_id", "kept", "failed_rules"
    )
    assert (
        collect_by_key(with_quality(docs, loaded), "doc_id", "kept", "failed_rules")
        == expected
    )
    assert set(loaded.strata.collect()) == set(rules.strata.collect())


def test_calibration_deduplicates_texts(spark):
    texts = [prose(seed % 20, 50) for seed in range(400)]
    texts += ["#" * 99 + prose(seed, 50) for seed in range(99)]
    labels = [1] * 400 + [0] * 98 + [None]
    docs = make_documents(
        spark, enumerate(texts), lang=["x"] * len(texts), quality=labels
    )
    (stratum,) = calibrate_rules(docs).strata.collect()
    assert stratum.n_good <= 20 and stratum.rung == 0


def test_handles_edge_case_rows_with_only_base_rules(spark):
    base_rules = calibrate_rules(make_documents(spark, [], lang=[], quality=[]))
    ten_words = prose(0, 10)
    rows = [
        *EDGE_CASE_ROWS,
        (70, ten_words),
        (71, prose(0, 9)),
        (72, f"{ten_words} {prose(1, 80)} {ten_words}"),
    ]
    rows.append((73, f"{ten_words} {prose(1, 79)} {ten_words}"))
    result_rows = with_quality(
        make_documents(spark, rows, lang=[None] * len(rows)), base_rules
    ).collect()
    assert_rows_preserved(result_rows, rows)
    for row in result_rows:
        expected = brute_force.text_statistics(row.text)
        assert {name: row[name] for name in expected} == expected
        assert row.kept != row.base_failed
    assert {row.doc_id for row in result_rows if not row.kept} == {
        *range(9),
        None,
        71,
        73,
    }
    assert with_quality(make_documents(spark, [], lang=[]), base_rules).collect() == []
