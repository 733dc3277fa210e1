"""Parquet tables with one current row per key that support upserts without a full rewrite.

A micro-batch touches active units, at their latest cycles, over the last few days. Tables are
therefore partitioned by wide key ranges and sorted by key in small pages, and a fetch pushes range
predicates down to the scan. Data for idle units and earlier days is skipped.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    collect_set,
    expr,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from fleetlife.functions.values import aliased_columns, text
from fleetlife.plans import sizing
from fleetlife.plans.checkpoints import materialize
from fleetlife.plans.lookups import Lookup
from fleetlife.plans.sieves import BloomFilter
from fleetlife.schema import UNIT_KEY, UNIT_CYCLE_KEY
from fleetlife.session import run_in_parallel
from fleetlife.sources.commits import Commit, OutputFolder, SortedPartitionSpec

BUCKET_COLUMN = "_bucket"

# Commits are merged on read; once there are this many, the next write attempts compaction first.
_MAX_UNCOMPACTED = 8

# Maximum number of key ranges a fetch pushes down to the scan. Ranges are widened to fit.
_MAX_RANGES = 256

# Key sets too large to broadcast prune few pages, and each range adds a comparison per row.
_MAX_BULK_RANGES = 16


@dataclass(frozen=True)
class KeySpec:
    """A table's primary key ``columns``, which must not be null.

    ``together`` lists the bucketing expressions. Rows with equal values share a bucket, a partition
    that a fetch can prune without opening its files. Tables without any do not support fetches.
    """

    columns: Sequence[str]
    together: Sequence[str] = ()


APPEND_ONLY = KeySpec(())

# Units are numbered as they enter service, so active units fall into only a few of these ranges.
BY_UNIT = KeySpec(UNIT_KEY, together=("dataset", "shiftright(unit_id, 16)"))
BY_CYCLE = KeySpec(
    UNIT_CYCLE_KEY, together=(*BY_UNIT.together, "shiftright(cycle, 24)")
)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, ordered by ``version_columns`` with nulls as the oldest.

    Using an aggregate reduces hot keys on the map side, before the shuffle.
    """
    values_sql = ", ".join(name for name in df.columns if name not in keys)
    latest_expr = f"max_by(struct({values_sql}), struct({', '.join(version_columns)}))"
    latest_df = df.groupBy(*keys).agg(*aliased_columns(_latest=latest_expr))
    return latest_df.select(*keys, "_latest.*").select(*df.columns)


def drop_superseded(
    df: DataFrame, keys: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Deduplicate like :func:`latest_per_key`, optimized for wide tables with mostly unique keys.

    Only the keys are shuffled to find duplicates, and nearly all rows with a unique key skip the
    shuffle. This takes three passes, so ``df`` should be a plain scan.
    """
    key_counts = df.groupBy(*keys).agg(*aliased_columns(_n_rows="count(1)"))
    duplicate_keys = materialize(key_counts.filter("_n_rows > 1").select(*keys))
    candidates_df, unique_df = BloomFilter(
        duplicate_keys.rows, duplicate_keys.n_rows
    ).split(df)
    return unique_df.unionByName(latest_per_key(candidates_df, keys, version_columns))


class KeyedTables:
    """Merge-on-read tables in one :class:`OutputFolder` whose commits hold only changed rows.

    For each key the latest commit takes precedence. The cost of an upsert is therefore proportional
    to its changes, and upserts across tables become visible atomically. Small commits are compacted
    as they accumulate, so a read opens only a few folders.
    """

    def __init__(
        self, spark: SparkSession, path: str, **keys: KeySpec | Sequence[str]
    ) -> None:
        """``keys`` maps each table name to its key."""
        self.folder = OutputFolder(spark, path)
        self.keys = {
            name: key if isinstance(key, KeySpec) else KeySpec(key)
            for name, key in keys.items()
        }
        self.n_buckets = sizing.bucket_count(spark)
        if self.exists:
            self.n_buckets = self.folder.latest().manifest.get(
                "n_buckets", self.n_buckets
            )

    @property
    def exists(self) -> bool:
        """Whether the folder has any commits."""
        return bool(self.folder.commits)

    def read(self, table: str) -> DataFrame:
        """Return all current rows of ``table``."""
        return self._combine(table, self._live_commits())

    def fetch(self, table: str, keys: DataFrame) -> DataFrame:
        """Return the current rows matching ``keys``, using predicate pushdown to skip other pages.

        ``keys`` must have a prefix of the key columns, including all that determine the bucket.
        """
        distinct_keys = keys.distinct().withColumn("_matches", lit(1))
        key_lookup = Lookup(distinct_keys, keys.columns, matches="_matches")
        max_ranges = _MAX_RANGES if key_lookup.is_small else _MAX_BULK_RANGES
        range_predicate = _build_range_predicate(
            key_lookup.table, self._bucket(table), max_ranges
        )
        bloom_filter = (
            None
            if key_lookup.is_small
            else BloomFilter(key_lookup.table, key_lookup.n_rows)
        )

        def filter_by_keys(df: DataFrame) -> DataFrame:
            in_range_df = df.filter(range_predicate)
            candidates_df = (
                bloom_filter.split(in_range_df)[0] if bloom_filter else in_range_df
            )
            return key_lookup.join(candidates_df, "left_semi", self.keys[table].columns)

        return self._combine(table, self._live_commits(), filter_by_keys)

    def upsert(self, batch_id: int | None = None, **changes: DataFrame) -> None:
        """Upsert rows into all of the tables. Each input must have at most one row per key."""
        if changes.keys() != self.keys.keys():
            raise ValueError(
                f"expected rows for {sorted(self.keys)}, got {sorted(changes)}"
            )
        with self.new_commit(batch_id) as commit:
            self._write(commit, changes)

    def new_commit(self, batch_id: int | None = None) -> AbstractContextManager[Commit]:
        """Open a commit on top of the current snapshot, for changes that are written sequentially."""
        if not self.exists:
            return self._commit_on([], batch_id)
        self._compact_small_commits()
        return self._commit_on(self._live_commits(), batch_id)

    def compact(self) -> None:
        """Rewrite the tables as one commit, which other tools can read as plain Parquet."""
        self._compact_from(0)

    def superseded(self) -> list[str]:
        """Return the paths of commits replaced by compaction, which are safe to expire."""
        live_commits = self._live_commits()
        return [
            commit.path for commit in self.folder.commits if commit not in live_commits
        ]

    def _live_commits(self) -> list[Commit]:
        latest = self.folder.latest()
        live_names = {*latest.manifest["builds_on"], latest.name}
        live_commits = [
            commit for commit in self.folder.commits if commit.name in live_names
        ]
        if len(live_commits) < len(live_names):
            raise FileNotFoundError(f"{latest.path} builds on commits that are gone")
        return live_commits

    def _combine(
        self,
        table: str,
        commits: Sequence[Commit],
        row_filter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        keys = list(self.keys[table].columns)
        columns = [
            name for name in commits[0].schema(table).names if name != BUCKET_COLUMN
        ]
        commit_dfs = (commit.read(table) for commit in commits)
        base_df, *delta_dfs = (
            (row_filter(df) if row_filter else df).select(*columns) for df in commit_dfs
        )
        if not keys or not delta_dfs:
            return reduce(DataFrame.union, delta_dfs, base_df)

        # Deduplicate only the deltas. From a large base, shuffle only the rows they may replace.
        changes_df = delta_dfs[0]
        if len(delta_dfs) > 1:
            versioned_dfs = [
                df.withColumn("_age", lit(version))
                for version, df in enumerate(delta_dfs)
            ]
            changes_df = latest_per_key(
                reduce(DataFrame.unionByName, versioned_dfs), keys, ["_age"]
            )
        changed_keys = reduce(DataFrame.unionByName, delta_dfs).select(*keys)
        if row_filter or commits[0].n_bytes() <= sizing.broadcast_limit(
            self.folder.spark
        ):
            unchanged_df = base_df.join(changed_keys, keys, "left_anti")
        else:
            candidates_df, unmatched_df = BloomFilter(
                changed_keys, changed_keys.count()
            ).split(base_df)
            unchanged_df = unmatched_df.unionByName(
                candidates_df.join(changed_keys, keys, "left_anti")
            )
        return unchanged_df.select(*columns).unionByName(changes_df.select(*columns))

    def _compact_small_commits(self) -> None:
        """Compact from the oldest commit no larger than all later ones combined, to limit rewrites."""
        live_commits = self._live_commits()
        if len(live_commits) < _MAX_UNCOMPACTED:
            return
        sizes = [commit.n_bytes() for commit in live_commits]
        for start, size in enumerate(sizes[:-1]):
            if size <= sum(sizes[start + 1 :]):
                self._compact_from(start)
                return

    def _compact_from(self, start: int) -> None:
        live_commits = self._live_commits()
        with self._commit_on(live_commits[:start], None) as commit:
            self._write(
                commit,
                {
                    table: self._combine(table, live_commits[start:])
                    for table in self.keys
                },
            )

    def _commit_on(
        self, base_commits: Sequence[Commit], batch_id: int | None
    ) -> AbstractContextManager[Commit]:
        base_names = [commit.name for commit in base_commits]
        return self.folder.new_commit(
            batch_id, builds_on=base_names, n_buckets=self.n_buckets
        )

    def _write(self, commit: Commit, tables: dict[str, DataFrame]) -> None:
        def write_table(table: str) -> None:
            if self.keys[table].together:
                bucketed_df = tables[table].withColumn(
                    BUCKET_COLUMN, self._bucket(table)
                )
                commit.write(
                    table,
                    bucketed_df,
                    SortedPartitionSpec(BUCKET_COLUMN, self.keys[table].columns),
                )
            else:
                commit.write(table, tables[table])

        run_in_parallel(
            commit.spark, *(partial(write_table, table) for table in tables)
        )

    def _bucket(self, table: str) -> Column:
        bucket_exprs = map(expr, self.keys[table].together)
        return pmod(xxhash64(*bucket_exprs), lit(self.n_buckets)).cast("int")


def _build_range_predicate(keys: DataFrame, bucket: Column, max_ranges: int) -> str:
    """Build a SQL predicate covering all ``keys`` from their buckets and up to ``max_ranges`` ranges.

    Integer keys share a range if they differ only in their low-order bits. The last integer column
    is coarsened first because it varies fastest in the files.
    """
    integer_columns = [
        name for name, dtype in keys.dtypes if dtype in ("int", "bigint")
    ]
    other_columns = [name for name in keys.columns if name not in integer_columns]
    min_max_exprs = [array(F.min(name), F.max(name)) for name in keys.columns]
    for n_bits in (0, 4, 8, 12, 16, 24, 32, 48, 63):
        bin_exprs = [
            shiftright(name, min(n_bits + 10 * i, 63))
            for i, name in enumerate(integer_columns)
        ]
        ranges_df = keys.groupBy(struct(*other_columns, *bin_exprs)).agg(
            collect_set(bucket), *min_max_exprs
        )
        ranges = ranges_df.limit(max_ranges + 1).collect()
        if len(ranges) <= max_ranges:
            break
    else:
        return "true"

    def between_sql(name: str, low: object, high: object) -> str:
        return f"{name} >= {_sql_literal(low)} AND {name} <= {_sql_literal(high)}"

    buckets_sql = ", ".join(
        map(
            str,
            sorted(
                {bucket_id for _, bucket_ids, *_ in ranges for bucket_id in bucket_ids}
            ),
        )
    )
    predicates = [
        " AND ".join(map(between_sql, keys.columns, *zip(*bounds)))
        for _, _, *bounds in ranges
    ]
    return (
        f"{BUCKET_COLUMN} IN ({buckets_sql}) AND ({' OR '.join(predicates)})"
        if ranges
        else "false"
    )


def _sql_literal(value: str | date | int) -> str:
    if isinstance(value, date):
        return f"DATE '{value}'"
    return text(value) if isinstance(value, str) else str(value)
