"""Write a stream to an output folder, committing every micro-batch exactly once."""

from __future__ import annotations

from abc import ABC, abstractmethod
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fleetlife.plans.batches import deduplicate_within_batches
from fleetlife.session import default_settings, is_local
from fleetlife.sources.commits import OutputFolder

_STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

_BEFORE_FIRST_BATCH = -1

# A streaming query copies the session config on startup, so queries must start one at a time.
_START_LOCK = Lock()


class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint in one folder.

    On restart, Spark replays the unfinished micro-batch. Commits record their batch id to make
    this idempotent: a batch that was already committed is not applied again.
    """

    output_mode = "append"

    def __init__(self, folder: OutputFolder) -> None:
        self.folder = folder

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful ones."""
        return stream_df

    @abstractmethod
    def commit_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a transformed micro-batch in a single commit that records ``batch_id``."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's result as of its latest commit."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval``. If None, process available input and stop."""
        trigger = (
            {"availableNow": True} if interval is None else {"processingTime": interval}
        )
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder.path}/_progress")
            .trigger(**trigger)
            .foreachBatch(self._process)
        )
        # State is unbounded without a watermark, so keep it on disk. Each shuffle partition opens
        # its own state store, and Spark's default of 200 would overload a single machine.
        spark = stream_df.sparkSession
        defaults = {_STATE_STORE_CONF: _ROCKSDB_PROVIDER}
        if is_local(spark):
            defaults["spark.sql.shuffle.partitions"] = (
                spark.sparkContext.defaultParallelism
            )
        with _START_LOCK, default_settings(spark, defaults):
            return writer.start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available input, which may be empty, and return the result."""
        self.start(stream_df).awaitTermination()
        if not self.folder.commits:
            empty_df = stream_df.sparkSession.createDataFrame(
                [], stream_df.schema
            ).coalesce(1)
            self.commit_batch(self.transform(empty_df), _BEFORE_FIRST_BATCH)
        return self.read()

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.folder.has_batch(batch_id):
            # Spark's state store advances only if the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.commit_batch(batch_df, batch_id)


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate by ``message_id``, however late a duplicate arrives. Only ids are kept in state.

    Streaming deduplication shuffles all copies of an id to one task, so a map-side pass runs first.
    """
    return deduplicate_within_batches(messages, "message_id").dropDuplicates(
        ["message_id"]
    )
