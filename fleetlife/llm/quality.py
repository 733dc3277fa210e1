"""Quality filters with risk-controlled cutoffs ("Learn then Test", Angelopoulos et al., 2021).

Two fixed base rules reject texts that are too short or too repetitive. The other rules compare a
signal, such as symbols per word, with a cutoff calibrated per stratum from labelled data:

1. A training split is used to propose a sequence of increasingly strict sets of cutoffs (*levels*).
2. The rest is the holdout. In each stratum, an exact binomial test checks, level by level, that
   at most ``max_false_rejection`` of the good texts are rejected. The stratum is assigned the
   last level that passes.

Fixed-sequence testing stops at the first failure, so the levels need no multiple-testing
correction. A Bonferroni correction covers the strata, so the bound holds in all strata
simultaneously with the given confidence.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    ceil,
    coalesce,
    col,
    count_if,
    expr,
    greatest,
    least,
    lit,
    log2,
    posexplode,
    size,
    when,
    zip_with,
)

from fleetlife.functions.values import unique_column_name
from fleetlife.llm import binomial
from fleetlife.llm.documents import text_digest, uniform, with_lookup_match
from fleetlife.llm.text_statistics import with_text_statistics
from fleetlife.plans.checkpoints import materialize

BASE_FAILED = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"

# SQL expressions over the text statistics. All are non-negative, and higher is worse.
SIGNALS = {
    "symbols": "try_divide(n_symbols, n_words)",
    "capitals": "try_divide(n_capitals, word_chars)",
    "duplicate_lines": "try_divide(n_dup_lines, n_lines)",
    "repeated_words": "try_divide(n_repeat_words, n_words)",
    "long_words": "try_divide(word_chars, n_words)",
    "short_words": "try_divide(n_words, word_chars)",
}

# Signals are quantized to log-scale grades (roughly linear below 1/1024) to keep histograms small.
_GRADES_PER_DOUBLING = 16
_GRADE_RESOLUTION = 1024
_MAX_GRADE = 1000

# Cost of rejecting a good text, relative to the gain from rejecting a bad one. Costs are tried in
# descending order, so high-precision cutoffs are proposed first.
_FALSE_REJECTION_COSTS = (32, 8, 2)


@dataclass(frozen=True)
class QualityRules:
    """Quality signals, their cutoff levels, and the level certified for each stratum.

    ``ladder`` lists each level's cutoffs in grades. Level 0 rejects nothing. ``strata`` has the
    columns ``stratum``, ``rung`` (certified level), ``n_good`` (good holdout texts),
    ``n_rejected`` (false rejections among them) and ``risk_bound`` (upper confidence bound on the
    false rejection rate).
    """

    signals: Mapping[str, str]
    stratum: str
    ladder: list[list[int]]
    strata: DataFrame

    def cutoffs(self, level: int) -> dict[str, float]:
        """Return the maximum passing value of each signal that has a cutoff at ``level``."""
        return {
            name: (2 ** (grade / _GRADES_PER_DOUBLING) - 1) / _GRADE_RESOLUTION
            for name, grade in zip(self.signals, self.ladder[level])
            if grade < _MAX_GRADE
        }

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the rules and per-stratum calibration results to a new directory as Parquet."""
        self.strata.write.parquet(f"{path}/strata")
        row = (list(self.signals.items()), self.stratum, self.ladder)
        signals_type = "array<struct<name: string, expression: string>>"
        schema = f"signals {signals_type}, stratum string, ladder array<array<int>>"
        spark.createDataFrame([row], schema).write.parquet(f"{path}/rules")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityRules:
        """Load rules written by :meth:`save`. Signals run as SQL, so load only trusted paths."""
        signals, stratum_col, cutoff_levels = spark.read.parquet(
            f"{path}/rules"
        ).first()
        return cls(
            dict(signals),
            stratum_col,
            cutoff_levels,
            spark.read.parquet(f"{path}/strata"),
        )


def calibrate_rules(
    examples: DataFrame,
    label_col: str = "quality",
    stratum_col: str = "lang",
    signals: Mapping[str, str] = SIGNALS,
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
    holdout_fraction: float = 0.7,
) -> QualityRules:
    """Calibrate cutoffs on all examples whose ``label_col`` is 1 (good) or 0 (bad).

    The guarantee applies to good texts that pass the base rules. Duplicate texts are not
    independent samples, so they are deduplicated per stratum and count as good if any copy is
    labelled good. Null is its own stratum. A stratum with too few good texts to pass the test,
    or with none, stays at level 0.
    """
    if not all(
        0 < value < 1 for value in (max_false_rejection, confidence, holdout_fraction)
    ):
        raise ValueError(
            "the risk, the confidence and the holdout must lie between 0 and 1"
        )
    label = col(label_col).try_cast("int")
    labelled_df = examples.select(
        col(stratum_col).alias("stratum"), label.alias("mark"), "text"
    )
    features_df = with_text_statistics(
        labelled_df.filter(col("mark").isin(0, 1))
    ).select(
        "stratum",
        "mark",
        text_digest().alias("digest"),
        expr(BASE_FAILED).alias("base_failed"),
        _grades(signals).alias("grades"),
    )
    deduplicated_df = features_df.groupBy(
        "stratum", "digest", "base_failed", "grades"
    ).agg((F.max("mark") == 1).alias("good"))
    eligible_df = materialize(deduplicated_df).rows.filter("NOT base_failed")

    is_holdout = uniform(col("digest")) < holdout_fraction
    cutoff_levels = _propose_cutoff_levels(
        eligible_df.filter(~is_holdout), len(signals)
    )
    good_holdout_df = eligible_df.filter(is_holdout & col("good"))
    strata = _certify_cutoff_levels(
        good_holdout_df, cutoff_levels, max_false_rejection, 1 - confidence
    )
    return QualityRules(dict(signals), stratum_col, cutoff_levels, strata)


def with_quality(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Add the text statistics, ``base_failed``, the names of the ``failed_rules``, and ``kept``.

    A null or empty text fails the base rules. A signal that is null or exactly at its cutoff
    passes. In a stratum that had no labels, only the base rules apply.
    """
    match_col = unique_column_name(docs, "_stratum")
    grades_col = unique_column_name(docs, "_grades")
    stratum_counts = docs.groupBy(col(rules.stratum).alias("stratum")).count()
    certified_levels = rules.strata.selectExpr("stratum AS known", "rung")
    lookup_df = stratum_counts.join(
        certified_levels, expr("stratum <=> known"), "left"
    ).drop("known")

    features_df = with_text_statistics(docs).withColumn(
        grades_col, _grades(rules.signals)
    )
    join_keys = {"stratum": col(rules.stratum)}
    joined_df = with_lookup_match(
        features_df, match_col, lookup_df, join_keys, matches=col("count")
    )
    cutoffs = lit(rules.ladder)[coalesce(col(match_col)["rung"], lit(0))]
    failures = [
        when(col(grades_col)[index] > cutoffs[index], name)
        for index, name in enumerate(rules.signals)
    ]
    return (
        joined_df.withColumn("base_failed", expr(BASE_FAILED))
        .withColumn("failed_rules", array_compact(array(*failures)))
        .withColumn("kept", ~col("base_failed") & (size("failed_rules") == 0))
        .drop(match_col, grades_col)
    )


def _grades(signals: Mapping[str, str]) -> Column:
    def quantize(signal: str) -> Column:
        log_value = log2(
            1 + _GRADE_RESOLUTION * greatest(expr(signal).cast("double"), lit(0.0))
        )
        return ceil(least(_GRADES_PER_DOUBLING * log_value, lit(_MAX_GRADE))).cast(
            "int"
        )

    return array(*map(quantize, signals.values()))


def _passes_cutoffs(cutoffs: Column) -> Column:
    pass_flags = zip_with("grades", cutoffs, lambda grade, cutoff: grade <= cutoff)
    return ~array_contains(pass_flags, False)


def _propose_cutoff_levels(train_df: DataFrame, n_signals: int) -> list[list[int]]:
    """Build levels greedily, each tightening the highest-gain cutoff on the texts that still pass.

    Stops when no cutoff has a positive gain. The number of grades is finite, so this terminates.
    """
    cutoff_levels = [[_MAX_GRADE] * n_signals]
    while True:
        histogram = (
            train_df.filter(_passes_cutoffs(lit(cutoff_levels[-1])))
            .select("good", posexplode("grades").alias("signal", "grade"))
            .groupBy("signal", "grade")
            .agg(count_if("good"), count_if(~col("good")))
        )
        counts_by_signal = defaultdict(list)
        for signal, *counts in sorted(histogram.collect()):
            counts_by_signal[signal].append(counts)
        best_cutoff = _find_best_cutoff(
            {signal: np.array(rows).T for signal, rows in counts_by_signal.items()}
        )
        if best_cutoff is None:
            break
        signal, cutoff = best_cutoff
        cutoff_levels.append(
            [*cutoff_levels[-1][:signal], cutoff, *cutoff_levels[-1][signal + 1 :]]
        )
    return cutoff_levels


def _find_best_cutoff(histograms: Mapping[int, np.ndarray]) -> tuple[int, int] | None:
    """Return the highest-gain ``(signal, cutoff)``, or ``None`` if no gain is positive.

    Uses the highest false rejection cost at which any cutoff has a positive gain.
    """
    for cost in _FALSE_REJECTION_COSTS:
        candidates = []
        for signal, (grades, n_good, n_bad) in histograms.items():
            gains = np.cumsum((n_bad - cost * n_good)[::-1])[::-1]
            # Cutoffs are midpoints between adjacent observed grades. Ties go to the wider gap.
            candidates += [
                (gain, upper - lower, signal, int(lower + upper) // 2)
                for gain, lower, upper in zip(gains[1:], grades, grades[1:])
                if gain > 0
            ]
        if candidates:
            return max(candidates)[2:]
    return None


def _certify_cutoff_levels(
    good_df: DataFrame, cutoff_levels: list[list[int]], max_risk: float, alpha: float
) -> DataFrame:
    """Find each stratum's strictest level that passes fixed-sequence exact binomial testing."""
    n_levels = len(cutoff_levels)
    levels_passed = size(F.filter(lit(cutoff_levels), _passes_cutoffs)).alias(
        "rungs_passed"
    )
    counts_df = materialize(good_df.groupBy("stratum", levels_passed).count()).rows
    corrected_alpha = alpha / max(counts_df.select("stratum").distinct().count(), 1)

    def certify_stratum(group: pa.Table) -> pa.Table:
        histogram = np.zeros(n_levels + 1, np.int64)
        histogram[group["rungs_passed"].to_numpy()] = group["count"].to_numpy()
        *n_rejected, n_good = np.cumsum(histogram).tolist()
        level = 0
        while (
            level + 1 < n_levels
            and binomial.cdf(n_rejected[level + 1], n_good, max_risk) <= corrected_alpha
        ):
            level += 1
        risk_bound = (
            binomial.clopper_pearson_upper_bound(
                n_rejected[level], n_good, corrected_alpha
            )
            if level
            else 0.0
        )
        result = dict(
            rung=level,
            n_good=n_good,
            n_rejected=n_rejected[level],
            risk_bound=risk_bound,
        )
        return pa.Table.from_pylist([result]).add_column(
            0, "stratum", group["stratum"][:1]
        )

    stratum_type = counts_df.schema["stratum"].dataType.simpleString()
    schema = f"stratum {stratum_type}, rung long, n_good long, n_rejected long, risk_bound double"
    return materialize(
        counts_df.groupBy("stratum").applyInArrow(certify_stratum, schema)
    ).rows
