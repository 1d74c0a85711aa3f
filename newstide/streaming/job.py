"""Base class and shared helpers for streaming jobs."""

import threading
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from newstide.session import get_parallelism_defaults, temporary_defaults

# Without a watermark, state is never evicted, so keep it on disk instead of the executor heap.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_START_LOCK = threading.Lock()


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row of a stream once, in the micro-batch in which it first appears.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task. This aggregation combines
    duplicates before the shuffle, and keeps each row's first and last batch time in the state store.
    """
    timestamped_df = stream_df.withColumn("_batch_time", current_timestamp())
    is_new = (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
    return (
        timestamped_df.groupBy(stream_df.columns)
        .agg(is_new)
        .filter("_is_new")
        .drop("_is_new")
    )


class StreamJob(ABC):
    """Base class for streaming jobs that keep their tables and checkpoint in one folder.

    A job restarted on the same folder resumes from its checkpoint. Spark retries the unfinished
    batch and each table skips batches it has already committed, so every row counts exactly once.
    Jobs use no watermark, so late data is never dropped.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        (stream,) = streams
        return stream

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch of prepared rows into the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result of all batches stored so far. Safe to read while the job is running."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. ``1 minute``), or ``availableNow`` if omitted."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.prepare(*streams)
            .writeStream.foreachBatch(self.store)
            .trigger(**trigger)
        )
        # A query copies the session config when it starts, so the defaults can be reverted afterwards.
        with _START_LOCK, temporary_defaults(
            self.spark, {**STATE_STORE_DEFAULTS, **get_parallelism_defaults(self.spark)}
        ):
            return writer.start(
                outputMode="update", checkpointLocation=f"{self.folder}/progress"
            )

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available input, stop, and return the result."""
        self.start(*streams).awaitTermination()
        return self.result()
