"""Output directories with atomic multi-table commits.

Each run writes plain Parquet to a new subdirectory and commits by adding a manifest::

    <folder>/commit=000000000003_9f2c41d7/<table>/part-*.parquet
    <folder>/commit=000000000003_9f2c41d7/_manifest.json

Readers ignore subdirectories without a manifest, so a job that fails at any point is safe to
rerun. Nothing is overwritten or deleted; expiring old commits is left to the directory's owner.
Concurrent writers to the same directory are not supported.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from fleetlife.functions.values import text
from fleetlife.session import run_in_parallel

_MANIFEST_FILE = "_manifest.json"

# Parquet stores min/max statistics per page, so small pages let predicate pushdown skip more data.
_SMALL_PAGE_OPTIONS = {
    "parquet.page.row.count.limit": 256,
    "parquet.page.size.row.check.min": 64,
}


class BucketSpec(NamedTuple):
    """Table layout hashed by ``keys`` into ``count`` bucket files, each sorted by ``order``."""

    count: int
    keys: Sequence[str]
    order: Sequence[str]


class SortedPartitionSpec(NamedTuple):
    """Table layout partitioned by ``partition``, sorted by ``order``, with small Parquet pages."""

    partition: str
    order: Sequence[str]


class Commit:
    """The tables and metadata written by a single run."""

    def __init__(
        self, spark: SparkSession, path: str, manifest: dict | None = None
    ) -> None:
        self.spark = spark
        self.path = path
        self.name = path.rpartition("/")[2]
        if manifest is not None:
            self.manifest = manifest

    @cached_property
    def manifest(self) -> dict:
        """The commit ``number``, last streaming ``batch_id``, ``schemas`` and extra metadata."""
        return json.loads(
            _HadoopFileSystem(self.spark).read(f"{self.path}/{_MANIFEST_FILE}")
        )

    def schema(self, table: str) -> StructType:
        """Return the schema that a table was written with."""
        schemas = self.manifest["schemas"]
        if table not in schemas:
            raise FileNotFoundError(
                f"{self.path} has no {table}, only {', '.join(sorted(schemas))}"
            )
        return StructType.fromJson(schemas[table])

    def has(self, table: str) -> bool:
        """Return whether this commit contains the given table."""
        return table in self.manifest["schemas"]

    def read(self, table: str) -> DataFrame:
        """Read a table from this commit."""
        schema = self.schema(table)
        path = f"{self.path}/{table}"
        if table not in self.manifest.get("buckets", {}):
            return self.spark.read.schema(schema).parquet(path)
        return self.spark.table(self._register(table))

    def read_with(self, table: str, previous_commits: Sequence[Commit]) -> DataFrame:
        """Read an identically bucketed table across this commit and ``previous_commits``."""
        if not previous_commits:
            return self.read(table)
        # In Spark 4.1 a union of bucketed scans reports that it preserves bucketing, but does not.
        name = self._register(table, "_parts", "PARTITIONED BY (_part int)")
        partition_clauses = " ".join(
            f"PARTITION (_part = {index}) LOCATION {text(commit._catalog_entry(table)[1])}"
            for index, commit in enumerate([*previous_commits, self])
        )
        self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {partition_clauses}")
        return self.spark.table(name).drop("_part")

    def write(
        self,
        table: str,
        df: DataFrame,
        layout: BucketSpec | SortedPartitionSpec | None = None,
    ) -> DataFrame:
        """Write a table and read it back for use in downstream steps."""
        match layout:
            case BucketSpec(num_buckets, bucket_cols, sort_cols):
                name, location = self._catalog_entry(table)
                writer = df.repartition(num_buckets, *bucket_cols).write.bucketBy(
                    num_buckets, *bucket_cols
                )
                writer.sortBy(*sort_cols).saveAsTable(name, "parquet", path=location)
                self.manifest.setdefault("buckets", {})[table] = layout
            case SortedPartitionSpec(partition_col, sort_cols):
                writer = df.orderBy(partition_col, *sort_cols).write.partitionBy(
                    partition_col
                )
                writer.options(**_SMALL_PAGE_OPTIONS).parquet(f"{self.path}/{table}")
            case None:
                df.write.parquet(f"{self.path}/{table}")
        self.manifest["schemas"][table] = df.schema.jsonValue()
        return self.read(table)

    def write_all(self, **tables: DataFrame | Callable[[], DataFrame]) -> None:
        """Write independent tables concurrently.

        Pass a callable instead of a DataFrame if building its plan triggers Spark jobs.
        """

        def write_table(table: str) -> None:
            source = tables[table]
            self.write(table, source if isinstance(source, DataFrame) else source())

        run_in_parallel(self.spark, *(partial(write_table, table) for table in tables))

    def n_bytes(self) -> int:
        """Return the total size of this commit's files in bytes."""
        return _HadoopFileSystem(self.spark).size(self.path)

    def _register(
        self, table: str, suffix: str = "", partition_clause: str = ""
    ) -> str:
        """Register a bucketed table in the catalog if needed and return its name.

        Spark only reads bucketing metadata from the catalog, which may be empty in a new session.
        """
        num_buckets, bucket_cols, _ = self.manifest["buckets"][table]
        name, location = self._catalog_entry(table)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name}{suffix} ({self.schema(table).toDDL()}) "
            f"USING parquet {partition_clause} "
            f"CLUSTERED BY ({', '.join(bucket_cols)}) INTO {num_buckets} BUCKETS LOCATION {text(location)}"
        )
        return name + suffix

    def _catalog_entry(self, table: str) -> tuple[str, str]:
        location = _HadoopFileSystem(self.spark).qualified(f"{self.path}/{table}")
        return f"fleetlife_{uuid.uuid5(uuid.NAMESPACE_URL, location).hex}", location


class OutputFolder:
    """A directory's completed commits, oldest first, as of the time it is opened."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        commit_names = _HadoopFileSystem(spark).parents_of(
            f"{self.path}/commit=*/{_MANIFEST_FILE}"
        )
        self.commits = [
            Commit(spark, f"{self.path}/{name}") for name in sorted(commit_names)
        ]

    @contextmanager
    def new_commit(
        self, batch_id: int | None = None, **metadata: object
    ) -> Iterator[Commit]:
        """Yield a new commit and publish it if the block exits without an exception."""
        commit_number = self._last("number") + 1
        batch_id = self._last("batch_id") if batch_id is None else batch_id
        manifest = {
            "number": commit_number,
            "batch_id": batch_id,
            "schemas": {},
            **metadata,
        }
        name = f"commit={commit_number:012d}_{uuid.uuid4().hex[:8]}"
        commit = Commit(self.spark, f"{self.path}/{name}", manifest)
        yield commit
        _HadoopFileSystem(self.spark).publish(
            f"{commit.path}/{_MANIFEST_FILE}", json.dumps(commit.manifest)
        )
        self.commits.append(commit)

    def save(self, **tables: DataFrame | Callable[[], DataFrame]) -> Commit:
        """Write the given tables in a single atomic commit."""
        with self.new_commit() as commit:
            commit.write_all(**tables)
        return commit

    def latest(self) -> Commit:
        """Return the latest completed commit."""
        if not self.commits:
            raise FileNotFoundError(f"nothing has been committed to {self.path}")
        return self.commits[-1]

    def read(self, table: str) -> DataFrame:
        """Read the latest snapshot of a table that every commit writes in full."""
        return self.latest().read(table)

    def read_all(self, table: str) -> DataFrame:
        """Read an append-only table across all commits, tagging rows with their ``commit`` name."""
        table_commits = [commit for commit in self.commits if commit.has(table)] or [
            self.latest()
        ]
        schema = table_commits[-1].schema(table).add("commit", StringType())
        paths = [f"{commit.path}/{table}" for commit in table_commits]
        return (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )

    def has_batch(self, batch_id: int) -> bool:
        """Return whether this micro-batch or a later one has already been committed."""
        return self._last("batch_id") >= batch_id

    def _last(self, manifest_key: str) -> int:
        return self.latest().manifest[manifest_key] if self.commits else -1


class _HadoopFileSystem:
    """Minimal wrapper around the Hadoop FileSystem API for managing commits."""

    def __init__(self, spark: SparkSession) -> None:
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()

    def _open(self, location: str):
        path = self._hadoop.Path(location)
        return path.getFileSystem(self._conf), path

    def qualified(self, location: str) -> str:
        fs, path = self._open(location)
        return fs.makeQualified(path).toString()

    def parents_of(self, pattern: str) -> list[str]:
        fs, path = self._open(pattern)
        return [
            status.getPath().getParent().getName()
            for status in fs.globStatus(path) or []
        ]

    def size(self, location: str) -> int:
        fs, path = self._open(location)
        return fs.getContentSummary(path).getLength()

    def read(self, location: str) -> str:
        fs, path = self._open(location)
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, location: str, content: str) -> None:
        """Create a file atomically by writing to a temporary path and renaming it."""
        fs, path = self._open(location)
        temp_path = path.suffix(".draft")
        stream = fs.create(temp_path, False)
        try:
            stream.write(content.encode())
        finally:
            stream.close()
        if not fs.rename(temp_path, path):
            raise OSError(f"could not create {location}")
