"""Three fleet analysis jobs, each turning raw text files into a complete report folder.

Each file is analysed independently. A report contains the source tables for its charts, the typed
``parsed_lines``, the ``quarantine`` of rejected lines, and the ``summary`` that the job returns.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fleetlife.functions.values import (
    HAS_UNIT_AND_CYCLE,
    aliased_columns,
    double_literal,
)
from fleetlife.jobs.loading import (
    read_source_lines,
    to_file_columns,
    to_reading_columns,
    build_validation_tables,
    telemetry_lines,
    write_parsed,
)
from fleetlife.operators import (
    charts,
    correlation,
    distributions,
    lifecycle,
    outliers,
    quality,
    signals,
    units,
)
from fleetlife.plans.lookups import join_lookup
from fleetlife.schema import SENSORS, SETTINGS
from fleetlife.session import run_in_parallel
from fleetlife.sources.commits import Commit, OutputFolder
from fleetlife.sources.telemetry import accepted_lines

_FILE_FEATURE = ["file_name", "feature"]

# A DataFrame, or a callable that defers building one when doing so triggers Spark jobs.
_Analysis = DataFrame | Callable[[], DataFrame]


def data_audit(
    spark: SparkSession, source: DataFrame | str, report_dir: str
) -> DataFrame:
    """Audit train and test files: shape, nulls, duplicates, constants and cycles per unit."""
    with OutputFolder(spark, report_dir).new_commit() as report:
        parsed = write_parsed(report, telemetry_lines(spark, source))
        readings = to_reading_columns(accepted_lines(parsed))
        train = readings.filter("startswith(dataset, 'train_')")
        _write(
            report,
            duplicate_rows=partial(quality.duplicate_rows, readings),
            cycle_count_summary=partial(units.cycle_count_summary, readings),
            column_info=partial(quality.column_info, readings),
            constant_columns=partial(quality.constant_columns, readings),
            cycle_counts=partial(units.cycle_counts, readings),
            sensor_traces=partial(charts.sensor_traces, train, charts.COMPARED_TRACES),
            **build_validation_tables(parsed),
        )
        return report.write("summary", _build_audit_summary(report))


def degradation_analysis(
    spark: SparkSession, source: DataFrame | str, report_dir: str
) -> DataFrame:
    """Analyse train files: remaining life, correlations, redundant sensors and outliers."""
    with OutputFolder(spark, report_dir).new_commit() as report:
        parsed = write_parsed(report, _read_train_lines(spark, source))
        readings = to_reading_columns(accepted_lines(parsed))
        run_in_parallel(
            spark,
            partial(_write_lifetimes, report, readings),
            partial(_write_outliers, report, readings),
            partial(_write_correlations, report, readings),
            partial(
                _write,
                report,
                rul_correlation=partial(correlation.rul_correlation, readings),
                unit_sensor_means=partial(units.unit_sensor_means, readings),
                **build_validation_tables(parsed),
            ),
        )
        return report.write("summary", _build_degradation_summary(report))


def life_stage_analysis(
    spark: SparkSession, source: DataFrame | str, report_dir: str
) -> DataFrame:
    """Analyse train files: sensor noise, operating settings, life stages and unit comparisons."""
    with OutputFolder(spark, report_dir).new_commit() as report:
        parsed = write_parsed(report, _read_train_lines(spark, source))
        readings = to_reading_columns(accepted_lines(parsed)).filter(HAS_UNIT_AND_CYCLE)
        run_in_parallel(
            spark,
            partial(_write_stages, report, readings),
            partial(_write_settings, report, readings),
            partial(
                _write,
                report,
                smoothed_trace=partial(charts.smoothed_trace, readings),
                unit_sensor_stats=partial(units.unit_sensor_stats, readings),
                initial_condition=partial(units.initial_condition, readings),
                sensor_traces=partial(
                    charts.sensor_traces, readings, charts.DETAIL_TRACES
                ),
                **build_validation_tables(parsed),
            ),
        )
        return report.read("summary")


def _read_train_lines(spark: SparkSession, source: DataFrame | str) -> DataFrame:
    return read_source_lines(spark, source, "train_*").filter(
        "startswith(file_name, 'train_')"
    )


def _write(report: Commit, **analyses: _Analysis) -> None:
    """Write operator results in parallel, restoring the file and line column names."""

    def build_table(analysis: _Analysis) -> DataFrame:
        return to_file_columns(
            analysis if isinstance(analysis, DataFrame) else analysis()
        )

    report.write_all(
        **{
            table: partial(build_table, analysis)
            for table, analysis in analyses.items()
        }
    )


def _stored(report: Commit, table: str, df: DataFrame) -> DataFrame:
    """Write one result and return the stored copy for downstream operators."""
    return to_reading_columns(report.write(table, to_file_columns(df)))


def _write_lifetimes(report: Commit, readings: DataFrame) -> None:
    lifetimes = units.build_lifetime_lookup(readings)
    with_lifetime = lifecycle.with_lifetime(readings, lifetimes)
    labelled = lifecycle.with_rul(with_lifetime, stored_lifetime=True)

    def write_distributions() -> None:
        life_distributions = distributions.life_distributions(labelled, lifetimes.table)
        histograms = life_distributions.histograms()
        _write(
            report,
            density_curves=life_distributions.density_curves,
            lifetime_histogram=histograms.filter("feature = 'lifetime'").drop(
                "feature"
            ),
            rul_histogram=histograms.filter("feature = 'rul'").drop("feature"),
        )

    write_tables = partial(
        _write, report, labelled_readings=labelled, unit_lifetimes=lifetimes.table
    )
    run_in_parallel(report.spark, write_distributions, write_tables)


def _write_outliers(report: Commit, readings: DataFrame) -> None:
    top_sensors = _stored(
        report, "outliers", outliers.outlier_summary(readings)
    ).filter("rank = 1")
    _write(
        report,
        top_outlier_trace=partial(_build_detail_trace, readings, top_sensors),
        top_outlier_sensor=top_sensors.select("dataset", "feature", "n_outliers"),
    )


def _write_correlations(report: Commit, readings: DataFrame) -> None:
    matrix = _stored(
        report, "correlation_matrix", correlation.correlation_matrix(readings)
    )
    pairs = correlation.correlation_pairs_from_matrix(matrix)
    _write(
        report,
        sensor_correlation=correlation.select_submatrix(matrix, SENSORS),
        cycle_correlation=correlation.cycle_correlation_from_matrix(matrix),
        high_positive_pairs=pairs.filter("high_positive"),
        high_absolute_pairs=pairs.filter("high_absolute"),
    )


def _write_settings(report: Commit, readings: DataFrame) -> None:
    setting_distributions = distributions.Distributions(
        distributions.feature_values(readings, SETTINGS)
    )
    _write(
        report,
        setting_density_curves=setting_distributions.density_curves,
        setting_histograms=setting_distributions.histograms,
        setting_sensor_correlation=partial(
            correlation.setting_sensor_correlation, readings
        ),
    )


def _write_stages(report: Commit, readings: DataFrame) -> None:
    with_diffs = signals.sensor_diffs(readings)
    with_lifetime = lifecycle.with_lifetime(
        with_diffs, units.build_lifetime_lookup(readings)
    )
    with_labels = lifecycle.with_life_labels(with_lifetime, stored_lifetime=True)
    labelled = _stored(report, "labelled_readings", with_labels)

    def build_stage_analysis(
        operator: Callable[..., DataFrame], **options: object
    ) -> _Analysis:
        return partial(operator, labelled, stored_lifetime=True, **options)

    def write_profiles() -> None:
        compute_noise = partial(signals.noise_of_diffs, labelled)
        _write(
            report,
            stage_means=build_stage_analysis(lifecycle.stage_means),
            sensor_noise=compute_noise,
        )
        means = to_reading_columns(report.read("stage_means"))
        _write(
            report,
            summary=_build_life_stage_summary(report.read("sensor_noise"), means),
            stage_zscores=partial(lifecycle.zscores_of_means, means),
        )

    write_chart_tables = partial(
        _write,
        report,
        stage_histograms=build_stage_analysis(distributions.stage_histograms),
        stage_counts=build_stage_analysis(lifecycle.stage_counts),
        sensor_vs_rul=build_stage_analysis(
            charts.sensor_vs_rul, units=charts.SCATTER_UNITS
        ),
    )
    run_in_parallel(report.spark, write_profiles, write_chart_tables)


def _build_detail_trace(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    traces = charts.sensor_traces(readings, {charts.DETAIL_UNIT: SENSORS})
    join_keys = ["dataset", "feature"]
    return join_lookup(
        traces, sensors.select(*join_keys), join_keys, "left_semi"
    ).select(*traces.columns)


def _build_audit_summary(report: Commit) -> DataFrame:
    statistics = ("mean", "std", "min", "p25", "p50", "p75", "max")
    constant_expr = "struct(position, feature) AS constant"
    audit_tables = [
        report.read("column_info").select("file_name", "n_null"),
        report.read("duplicate_rows").select("file_name", "first_line_no"),
        report.read("constant_columns").selectExpr("file_name", constant_expr),
        report.read("cycle_count_summary"),
    ]
    combined = report.read("line_counts")
    for table in audit_tables:
        combined = combined.unionByName(table, allowMissingColumns=True)
    return combined.groupBy("file_name").agg(
        *aliased_columns(
            n_rows="sum(if(outcome = 'accepted', n_lines, 0))",
            n_rejected="sum(if(outcome NOT IN ('accepted', 'blank'), n_lines, 0))",
            n_null="coalesce(sum(n_null), 0)",
            n_duplicates="count(first_line_no)",
            constant_columns="array_join(sort_array(collect_list(constant)).feature, ',')",
            n_units="coalesce(max(n), 0)",
            **{f"cycles_{name}": f"max({name})" for name in statistics},
        )
    )


def _build_degradation_summary(report: Commit) -> DataFrame:
    is_redundant = (
        "startswith(feature_b, 'sensor_') AND feature_b != feature_a "
        f"AND abs(r) > {double_literal(correlation.REDUNDANT)}"
    )
    correlation_stats = (
        report.read("correlation_matrix")
        .groupBy("file_name", *aliased_columns(feature="feature_a"))
        .agg(
            *aliased_columns(
                r_cycle="max(if(feature_b = 'cycle', r, NULL))",
                n_redundant=f"count_if({is_redundant})",
            )
        )
    )
    return (
        report.read("outliers")
        .join(correlation_stats, _FILE_FEATURE)
        .join(report.read("rul_correlation"), _FILE_FEATURE)
        .selectExpr(
            *_FILE_FEATURE,
            "r_cycle",
            "r AS r_rul",
            "n_redundant",
            "q1",
            "q3",
            "n_outliers",
            "pct AS outlier_pct",
        )
    )


def _build_life_stage_summary(noise: DataFrame, means: DataFrame) -> DataFrame:
    change_expr = lifecycle.relative_difference_expr("early_life", "late_life")
    return (
        noise.select(*_FILE_FEATURE, "noise_std")
        .join(
            to_file_columns(lifecycle.pivot_stage_means(means)), _FILE_FEATURE, "left"
        )
        .selectExpr("*", f"{change_expr} AS relative_change")
    )
