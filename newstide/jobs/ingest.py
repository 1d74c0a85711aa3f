"""Ingest raw CSV files into typed tables and quarantine invalid records.

Spark's file stream source tracks processed files in the job's checkpoint. Each run therefore loads only
new files, and rerunning or resuming never duplicates rows. A backlog is processed in size-limited
micro-batches, so an interruption loses at most one batch of work.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from newstide.schemas import NEWS_SCHEMA
from newstide.sources import feedback_files, news_files, outcomes
from newstide.sources.stored import StoredTable
from newstide.streaming.job import StreamJob

QUARANTINE_COLUMNS = ("file_path", "reason", "record")
BATCH_BYTES_PER_CORE = 1 << 30


class Ingest(StreamJob):
    """Writes each record once: typed under ``outcome=loaded``, or as raw text under ``outcome=quarantined``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        typed: StructType,
        partition_by: Sequence[str] = (),
    ):
        super().__init__(spark, folder)
        self._typed = typed.names
        schema = ", ".join(
            [
                typed.toDDL(),
                *(f"{column} string" for column in (*QUARANTINE_COLUMNS, "outcome")),
            ]
        )
        self.records = StoredTable(
            spark, f"{folder}/{name}", schema, ["outcome", *partition_by]
        )

    def reader(self) -> DataStreamReader:
        max_batch_bytes = (
            BATCH_BYTES_PER_CORE * self.spark.sparkContext.defaultParallelism
        )
        return self.spark.readStream.option("maxBytesPerTrigger", max_batch_bytes)

    def store(self, rows: DataFrame, batch: int) -> None:
        """Append validated records. ``rows`` must contain both the typed and the quarantine columns."""
        is_accepted = outcomes.is_accepted()
        is_rejected = outcomes.is_rejected()
        records_df = rows.filter(is_accepted | is_rejected).select(
            *(when(is_accepted, col(name)).alias(name) for name in self._typed),
            *(when(is_rejected, col(name)).alias(name) for name in QUARANTINE_COLUMNS),
            when(is_accepted, "loaded").otherwise("quarantined").alias("outcome"),
        )
        self.records.append(records_df, batch)

    def result(self) -> DataFrame:
        return self.records.read().filter("outcome = 'loaded'").select(self._typed)

    def quarantined(self) -> DataFrame:
        """Return the quarantined records as (file_path, reason, record)."""
        return (
            self.records.read()
            .filter("outcome = 'quarantined'")
            .select(*QUARANTINE_COLUMNS)
        )


class NewsIngest(Ingest):
    """Ingests news files into the ``news`` table."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, "news", NEWS_SCHEMA)

    def load(self, input_dir: str, pattern: str = "*") -> DataFrame:
        """Ingest new files under ``input_dir`` and return the full table."""
        return self.catch_up(news_files.scan_records(self.reader(), input_dir, pattern))

    def store(self, rows: DataFrame, batch: int) -> None:
        super().store(news_files.cast_with_raw_record(rows), batch)


class FeedbackIngest(Ingest):
    """Ingests feedback files into the ``series`` table, partitioned by platform and topic."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = StructType.fromDDL(
            "platform string, topic string, id_link bigint, slices array<bigint>"
        )
        super().__init__(
            spark, folder, "series", schema, partition_by=["platform", "topic"]
        )

    def load(self, input_dir: str) -> DataFrame:
        """Ingest new files under ``input_dir`` and return the full table."""
        return self.catch_up(feedback_files.scan_text(self.reader(), input_dir))

    def store(self, rows: DataFrame, batch: int) -> None:
        lines_df = feedback_files.validate_lines(
            feedback_files.parse_lines(feedback_files.add_line_ids(rows))
        )
        super().store(lines_df.withColumnRenamed("line_text", "record"), batch)
