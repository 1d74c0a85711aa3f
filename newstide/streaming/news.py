"""Streaming jobs over news items."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    when,
    window,
)

from newstide.functions.scores import pooled_count, pooled_mean, pooled_sum
from newstide.functions.times import time_bucket
from newstide.operators.merging import make_sum_merge, make_keep_last_merge
from newstide.operators.selection import filter_date_not_null
from newstide.operators.word_counts import occurrences
from newstide.session import checkpoint
from newstide.sources.stored import MergedTable
from newstide.streaming.job import StreamJob


class TopicWordCounts(StreamJob):
    """Count words per field and topic, and track each word's latest publish time."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.counts = MergedTable(
            spark,
            f"{folder}/counts",
            "field string, topic string, word string, count bigint, last_published timestamp_ntz",
            make_sum_merge(["field", "topic", "word"], greatest=["last_published"]),
        )

    def prepare(self, news: DataFrame) -> DataFrame:
        occurrences_df = occurrences(news, ["topic", "publish_date"]).withColumn(
            "count", lit(1)
        )
        return occurrences_df.withColumnRenamed("publish_date", "last_published")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.counts.append(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.counts.read()


class SlidingVolumeAndSentiment(StreamJob):
    """Compute item count and mean sentiment per topic over ``hours``-long windows that slide hourly."""

    def __init__(self, spark: SparkSession, folder: str, hours: int = 6):
        super().__init__(spark, folder)
        self.hours = hours
        self.windows = MergedTable(
            spark,
            f"{folder}/windows",
            "topic string, window_start timestamp_ntz, nr_news bigint, "
            "score_sum double, n_scores bigint",
            make_sum_merge(["topic", "window_start"]),
        )

    def prepare(self, news: DataFrame) -> DataFrame:
        return filter_date_not_null(news).select(
            "topic",
            window("publish_date", f"{self.hours} hours", "1 hour")["start"].alias(
                "window_start"
            ),
            lit(1).alias("nr_news"),
            pooled_sum().alias("score_sum"),
            pooled_count().alias("n_scores"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.windows.append(batch_df, batch_id)

    def result(self) -> DataFrame:
        avg_sentiment = pooled_mean().alias("avg_sentiment")
        return self.windows.read().select(
            "topic", "window_start", "nr_news", avg_sentiment
        )


class PublishingBursts(StreamJob):
    """Sessionize items per source and topic into runs whose consecutive items are less than ``gap`` apart.

    The table keeps runs of any length, since a late item may extend a single-item run or merge two runs.
    A run that has been merged into another is overwritten by a tombstone row with ``n_items = 0``.
    """

    GROUP = ["source", "topic"]

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap: timedelta = timedelta(hours=6),
        min_items: int = 2,
    ):
        super().__init__(spark, folder)
        self.gap, self.min_items = gap, max(min_items, 1)
        self.runs = MergedTable(
            spark,
            f"{folder}/runs",
            "source string, topic string, first_published timestamp_ntz, "
            "last_published timestamp_ntz, n_items bigint, batch bigint",
            make_keep_last_merge([*self.GROUP, "first_published"], ["batch"]),
            sort_by=["last_published"],
        )

    def prepare(self, news: DataFrame) -> DataFrame:
        return news.select(*self.GROUP, "publish_date").dropna()

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Items in one gap-wide time bucket always belong to the same run. Pre-aggregating them leaves a few
        # rows per source, topic and day for the window functions below, however much the source publishes.
        buckets_df = batch_df.groupBy(
            *self.GROUP, time_bucket("publish_date", self.gap).alias("cell")
        ).agg(
            F.min("publish_date").alias("first_published"),
            F.max("publish_date").alias("last_published"),
            count("*").alias("n_items"),
        )
        buckets_df = checkpoint(
            buckets_df.drop("cell").withColumn("batch", lit(batch_id))
        )
        self.runs.append(
            self._changed_runs(
                self._runs_near(buckets_df).unionByName(buckets_df), batch_id
            ),
            batch_id,
        )

    def _runs_near(self, buckets_df: DataFrame) -> DataFrame:
        """Return the stored runs that end late enough to merge with one of the new buckets.

        A newer version of a run never ends earlier, so the filter can't keep a stale version and drop the latest.
        """
        group_cutoffs_df = buckets_df.groupBy(self.GROUP).agg(
            F.min("first_published") - lit(self.gap)
        )
        join_condition = expr(
            "source = new_source AND topic = new_topic AND last_published > horizon"
        )
        cutoffs_df = group_cutoffs_df.toDF("new_source", "new_topic", "horizon")
        # Use the earliest cutoff as a literal so the predicate is pushed down and the scan skips older runs.
        (min_cutoff,) = cutoffs_df.agg(F.min("horizon").cast("string")).first()
        is_recent = col("last_published") > lit(min_cutoff).cast("timestamp_ntz")
        candidates_df = self.runs.read(
            only=lambda df: df.filter(is_recent).join(
                cutoffs_df, join_condition, "left_semi"
            )
        )
        return candidates_df.filter(col("n_items") > 0)

    def _changed_runs(self, intervals_df: DataFrame, batch_id: int) -> DataFrame:
        """Merge intervals into runs. Return the runs with new items, plus tombstones for superseded runs."""
        intervals_df = (
            intervals_df.repartition(*self.GROUP)
            .groupBy(*self.GROUP, "first_published")
            .agg(
                F.max("last_published").alias("last_published"),
                F.sum("n_items").alias("n_items"),
                bool_or(col("batch") == batch_id).alias("is_new"),
                bool_or(col("batch") != batch_id).alias("is_stored"),
            )
        )
        time_window = Window.partitionBy(*self.GROUP).orderBy("first_published")
        previous_end = F.max("last_published").over(
            time_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_run_start = coalesce(
            col("first_published") >= previous_end + lit(self.gap), lit(True)
        )
        run_window = Window.partitionBy(*self.GROUP, "run")
        run_columns = {
            "last_published": F.max("last_published").over(run_window),
            "n_items": when(col("opens"), F.sum("n_items").over(run_window)).otherwise(
                0
            ),
            "changed": bool_or("is_new").over(run_window),
            "batch": lit(batch_id),
        }
        return (
            intervals_df.withColumn("opens", is_run_start)
            .withColumn("run", count_if("opens").over(time_window))
            .withColumns(run_columns)
            .filter("changed AND (opens OR is_stored)")
            .select(self.runs.schema.names)
        )

    def result(self) -> DataFrame:
        return self.runs.read().filter(col("n_items") >= self.min_items).drop("batch")
