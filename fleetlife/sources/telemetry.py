"""The telemetry text format: one reading per line, no header, positional fields.

Fields are delimited by runs of ASCII whitespace. ``unit_id`` and ``cycle`` are 64-bit integers
and the measurements are finite decimals. ``NA``, ``NaN`` and missing trailing fields are null.
Blank lines are skipped, and a line with extra fields or any other token is rejected entirely.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fleetlife.functions.values import name_at, aliased_columns, text
from fleetlife.plans.sizing import ensure_min_partitions
from fleetlife.schema import INDEX_COLUMNS, MEASUREMENTS, as_readings
from fleetlife.sources.text import number_lines, scan_text

MISSING_TOKENS = ("NA", "NaN")

# Possessive quantifiers keep matching linear on very long tokens.
_INTEGER_PATTERN = r"^[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"^[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"

# A decimal without an exponent needs this many digits to overflow a double.
_OVERFLOW_DIGITS = 309

# Most lines have only plain spaces, and splitting on one character is much faster than a regex.
_TOKENS_SQL = r"""
    if(line RLIKE '[\\t-\\r]',
       regexp_extract_all(line, '\\S+', 0),
       array_remove(split(line, ' '), ''))"""
_IS_BLANK_SQL = r"NOT line RLIKE '\\S'"
_MISSING_TOKENS_SQL = f"({', '.join(map(text, MISSING_TOKENS))})"


class BadLineError(ValueError):
    """Raised when a strict load encounters a malformed telemetry line."""


@dataclass(frozen=True)
class TelemetryFormat:
    """Parser for telemetry lines with a given list of measurements.

    :meth:`parse` is the only pass over the text. Persist its result, and derive the readings,
    rejected lines and counts from that.
    """

    measurements: tuple[str, ...] = MEASUREMENTS

    @property
    def fields(self) -> tuple[str, ...]:
        """All field names, in the order they appear in a line."""
        return (*INDEX_COLUMNS, *self.measurements)

    def parse(self, lines: DataFrame) -> DataFrame:
        """Parse each line into an ``outcome`` and typed fields, keeping ``line`` only if malformed.

        The outcome is ``accepted``, ``blank`` or the rejection reason.
        """
        if "line_no" in lines.columns:
            # Co-locate adjacent lines so that per-unit aggregates benefit from partial aggregation.
            lines = ensure_min_partitions(lines, "file_name", "line_no DIV 512")
        position_columns = lines.drop("line").columns
        field_exprs = [
            (
                f"try_cast(get(tokens, {i}) AS bigint) AS {name}"
                if name in INDEX_COLUMNS
                else f"nanvl(get(numbers, {i}), NULL) AS {name}"
            )
            for i, name in enumerate(self.fields)
        ]
        line_exprs = aliased_columns(
            faulty="if(outcome IN ('accepted', 'blank'), NULL, line)",
            line="if(outcome = 'accepted', replace(line, 'NA', 'NaN'), NULL)",
        )
        # One cast of the whole array keeps the generated code small enough for the JIT compiler.
        return (
            lines.selectExpr("*", f"{self._outcome()} AS outcome")
            .select(*position_columns, "outcome", *line_exprs)
            .selectExpr("*", f"{_TOKENS_SQL} AS tokens")
            .selectExpr("*", "try_cast(tokens AS array<double>) AS numbers")
            .selectExpr(*position_columns, "outcome", "faulty AS line", *field_exprs)
        )

    def rejected(self, parsed_df: DataFrame) -> DataFrame:
        """Return each malformed line with its ``reason`` and the invalid ``feature`` and ``token``."""
        malformed_df = parsed_df.filter("line IS NOT NULL").withColumnRenamed(
            "outcome", "reason"
        )
        invalid_index_expr = (
            f"if(reason = 'too_many_fields', NULL, int({self._first_invalid()}) - 1)"
        )
        return malformed_df.selectExpr(
            "*", f"{_TOKENS_SQL} AS tokens", f"{invalid_index_expr} AS culprit"
        ).selectExpr(
            "file_name",
            "line_no",
            "line",
            "size(tokens) AS n_fields",
            "reason",
            f"{name_at('culprit', self.fields)} AS feature",
            "get(tokens, culprit) AS token",
        )

    def _outcome(self) -> str:
        """Build SQL to classify a line, trying a single-regex fast path before per-token validation."""
        bad_integer_cases = " ".join(
            f"WHEN {i + 1} THEN 'bad_integer'" for i in range(len(INDEX_COLUMNS))
        )
        return f"""
            CASE
                WHEN {self._is_ordinary()} THEN 'accepted'
                WHEN {_IS_BLANK_SQL} THEN 'blank'
                WHEN size({_TOKENS_SQL}) > {len(self.fields)} THEN 'too_many_fields'
                ELSE CASE {self._first_invalid()}
                    WHEN 0 THEN 'accepted' {bad_integer_cases} ELSE 'bad_number'
                END
            END"""

    def _is_ordinary(self) -> str:
        """Build the fast-path SQL predicate for lines of plain numbers too short to overflow."""
        index_pattern = r"\s+".join([r"\d{1,18}"] * len(INDEX_COLUMNS))
        value_pattern = "|".join([r"-?\d+\.?\d*", *MISSING_TOKENS])
        line_pattern = text(
            rf"^\s*{index_pattern}(?:\s+(?:{value_pattern})){{0,{len(self.measurements)}}}+\s*\z"
        )
        overflow_pattern = text(rf"\d{{{_OVERFLOW_DIGITS}}}")
        return (
            f"line RLIKE {line_pattern} "
            f"AND (octet_length(line) < {_OVERFLOW_DIGITS} OR NOT line RLIKE {overflow_pattern})"
        )

    @staticmethod
    def _first_invalid() -> str:
        """Build SQL for the 1-based position of a line's first invalid token, or 0 if there is none."""
        is_valid = f"""
            CASE
                WHEN t IN {_MISSING_TOKENS_SQL} THEN true
                WHEN i < {len(INDEX_COLUMNS)}
                    THEN t RLIKE {text(_INTEGER_PATTERN)} AND try_cast(t AS bigint) IS NOT NULL
                ELSE t RLIKE {text(_DECIMAL_PATTERN)} AND abs(try_cast(t AS double)) < double('inf')
            END"""
        return f"array_position(transform({_TOKENS_SQL}, (t, i) -> {is_valid}), false)"


DEFAULT_FORMAT = TelemetryFormat()


def accepted_lines(parsed_df: DataFrame) -> DataFrame:
    """Return ``file_name``, ``line_no`` and the typed fields of every valid line."""
    return parsed_df.filter("outcome = 'accepted'").drop("outcome", "line")


def line_counts(parsed_df: DataFrame) -> DataFrame:
    """Count the lines per file and ``outcome`` as ``n_lines``."""
    return parsed_df.groupBy("file_name", "outcome").agg(
        *aliased_columns(n_lines="count(1)")
    )


def raise_if_rejected(rejected_df: DataFrame) -> None:
    """Raise :class:`BadLineError` for the first rejected line, if there is one."""
    first_row = rejected_df.orderBy("file_name", "line_no").first()
    if first_row is not None:
        detail = (
            f"{first_row.token!r} in {first_row.feature}"
            if first_row.feature
            else first_row.n_fields
        )
        raise BadLineError(
            f"{first_row.file_name} line {first_row.line_no}: {first_row.reason} ({detail})"
        )


def read_telemetry(
    spark: SparkSession,
    path: str,
    pattern: str = "*.txt",
    *,
    strict: bool = True,
    layout: TelemetryFormat = DEFAULT_FORMAT,
) -> DataFrame:
    """Load readings from a text file or a folder's matching files, treating each file as a dataset.

    Nothing is quarantined here, so a malformed line raises :class:`BadLineError` unless ``strict``
    is disabled. Use :mod:`fleetlife.jobs.loading` to store both readings and rejected lines.
    """
    parsed_df = number_lines(layout.parse(scan_text(spark, path, pattern)))
    if strict:
        raise_if_rejected(layout.rejected(parsed_df))
    return as_readings(
        accepted_lines(parsed_df),
        layout.measurements,
        row_id="line_no",
        dataset="file_name",
    )
