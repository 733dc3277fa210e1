"""Many-to-one joins that broadcast the lookup table only if its measured size allows."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr, lit

from fleetlife.functions.values import aliased_columns, unique_column_name, uniform_hash
from fleetlife.plans import sizing
from fleetlife.plans.checkpoints import materialize
from fleetlife.plans.packed import PackedColumn
from fleetlife.schema import SEGMENT_COLUMN

JoinType = Literal["left", "inner", "left_semi", "left_anti"]

_SAMPLES_PER_SALT = 16


class Lookup:
    """A lookup table with unique join keys, materialized once and joined to larger tables.

    It is broadcast if its measured size is within the session's limit and ``max_bytes``.
    Otherwise both sides are shuffled, and skewed keys in the larger table are salted across
    several tasks.

    ``matches`` names a column holding each key's row count in the larger table, which is available
    when the lookup is an aggregate of that table. The column is excluded from the join output.
    Without it, detecting skewed keys takes two extra passes over the larger table.

    ``last_segment`` names a column holding each key's last segment, if the larger table is
    bucketed. Each lookup row is then replicated to its key's segments, which avoids shuffling the
    larger table.
    """

    def __init__(
        self,
        table: DataFrame,
        keys: Sequence[str],
        matches: str | None = None,
        max_bytes: float = float("inf"),
        last_segment: str | None = None,
    ) -> None:
        match_aggs = (
            {"all": f"sum({matches})", "most": f"max({matches})"} if matches else {}
        )
        self._stored = materialize(table, **match_aggs)
        self._matches = matches
        self._last_segment = last_segment
        self.table = self._stored.rows.drop(*filter(None, [matches, last_segment]))
        self.keys = list(keys)
        self.n_rows = self._stored.n_rows
        self._limit = min(max_bytes, sizing.broadcast_limit(table.sparkSession))
        self._packed: dict[str, PackedColumn | None] = {}
        self.is_small = self._stored.n_bytes <= self._limit

    def join(
        self,
        df: DataFrame,
        how: JoinType = "left",
        identity: Sequence[str] | None = None,
    ) -> DataFrame:
        """Join ``df`` with the lookup table. Null keys never match.

        ``identity`` names the columns that identify a row. It defaults to ``row_id`` if present,
        otherwise all columns. It must exclude floating-point sums, whose last digits can change
        when a task is retried.
        """
        if self.is_small:
            return df.join(broadcast(self.table), self.keys, how)
        if self.joins_in_place(df):
            return self._bucketed_join(df, how)
        if identity is None:
            identity = ["row_id"] if "row_id" in df.columns else df.columns
        return self._salted_join(df, how, identity)

    def joins_in_place(self, df: DataFrame) -> bool:
        """Return whether :meth:`join` avoids shuffling ``df``."""
        return self.is_small or (
            self._last_segment is not None and SEGMENT_COLUMN in df.columns
        )

    def add_column(self, df: DataFrame, column: str) -> DataFrame:
        """Add one lookup column to ``df``, replacing any existing column with that name.

        If the table is too large to broadcast, the column alone may still fit once packed.
        """
        joined_df = (self._packed_for(df, column) or self).join(df.drop(column))
        return joined_df.select(*dict.fromkeys([*df.columns, column]))

    def adds_in_place(self, df: DataFrame, column: str) -> bool:
        """Return whether :meth:`add_column` avoids shuffling ``df``."""
        return self.joins_in_place(df) or self._packed_for(df, column) is not None

    def _packed_for(self, df: DataFrame, column: str) -> PackedColumn | None:
        if self.joins_in_place(df):
            return None
        if column not in self._packed:
            self._packed[column] = PackedColumn.within(
                self._limit, self._stored, self.keys, column
            )
        return self._packed[column]

    def _bucketed_join(self, df: DataFrame, how: JoinType) -> DataFrame:
        all_segments = expr(
            f"explode(sequence(0, {self._last_segment})) AS {SEGMENT_COLUMN}"
        )
        right_df = self._stored.rows.select(*self.table.columns, all_segments)
        # A hash table of one bucket's keys is smaller than the bucket and avoids sorting it.
        joined_df = df.join(
            right_df.hint("shuffle_hash"), [*self.keys, SEGMENT_COLUMN], how
        )
        return joined_df.select(*joined_df.drop(SEGMENT_COLUMN).columns, SEGMENT_COLUMN)

    def _salted_join(
        self, df: DataFrame, how: JoinType, identity: Sequence[str]
    ) -> DataFrame:
        salt_col = unique_column_name(df, "_salt")
        n_salts_col = unique_column_name(df, "_n_salts")
        skewed_keys_df = (
            self._counted_keys() if self._matches else self._sampled_keys(df, identity)
        )

        def with_salt(side_df: DataFrame, salt_expr: str) -> DataFrame:
            if skewed_keys_df is None:
                side_df = side_df.withColumn(n_salts_col, lit(1))
            else:
                side_df = side_df.join(
                    broadcast(skewed_keys_df.toDF(*self.keys, n_salts_col)),
                    self.keys,
                    "left",
                )
            return side_df.withColumn(salt_col, expr(salt_expr)).drop(n_salts_col)

        # Derive salts from row content so partitioning is deterministic across task retries.
        row_hash = f"hash({', '.join(identity)})"
        has_null_key = " OR ".join(f"{key} IS NULL" for key in self.keys)
        row_salt = f"if({has_null_key}, {row_hash}, pmod({row_hash}, coalesce({n_salts_col}, 1)))"
        all_salts = f"explode(sequence(0, coalesce({n_salts_col}, 1) - 1))"
        right_df = with_salt(self.table, all_salts).hint("merge")
        return (
            with_salt(df, row_salt)
            .join(right_df, [*self.keys, salt_col], how)
            .drop(salt_col)
        )

    def _counted_keys(self) -> DataFrame | None:
        """Return skewed keys and their salt counts, or ``None`` if no key exceeds one chunk.

        There are always fewer than ``MAX_SPLIT_POINTS`` such keys.
        """
        totals = self._stored.totals
        rows_per_salt = sizing.even_chunk_rows(
            self.table.sparkSession, totals["all"] or 0
        )
        if (totals["most"] or 0) <= rows_per_salt:
            return None
        skewed_keys_df = self._stored.rows.filter(f"{self._matches} > {rows_per_salt}")
        return skewed_keys_df.selectExpr(
            *self.keys, f"int(ceil({self._matches} / {rows_per_salt}))"
        )

    def _sampled_keys(self, df: DataFrame, identity: Sequence[str]) -> DataFrame:
        """Estimate up to ``MAX_SPLIT_POINTS`` skewed keys and their salt counts from a sample."""
        rows_per_salt = sizing.chunk_rows(df.sparkSession, df.count())
        samples_per_salt = min(_SAMPLES_PER_SALT, rows_per_salt)
        skewed_keys_df = (
            df.filter(
                f"{uniform_hash(*identity)} < {samples_per_salt} / {rows_per_salt}"
            )
            .groupBy(*self.keys)
            .agg(*aliased_columns(_n_salts=f"int(ceil(count(1) / {samples_per_salt}))"))
            .filter("_n_salts > 1")
            .orderBy(desc("_n_salts"))
            .limit(sizing.MAX_SPLIT_POINTS)
        )
        return materialize(skewed_keys_df).rows


def join_lookup(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: JoinType = "left"
) -> DataFrame:
    """Join ``df`` with ``table``, which has at most one row per key. See :class:`Lookup`."""
    return Lookup(table, keys).join(df, how)
