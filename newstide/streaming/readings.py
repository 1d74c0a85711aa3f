"""Streaming jobs over raw popularity readings, which may be duplicated, late or out of order."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    explode,
    lit,
    struct,
    when,
)

from newstide.functions.times import time_bucket_start, time_bucket
from newstide.operators.joins import build_id_filter, join_summary
from newstide.operators.merging import (
    make_sum_merge,
    make_keep_first_merge,
    make_keep_last_merge,
)
from newstide.operators.series import ROW_KEY, SERIES_KEY, SLICE_DURATION
from newstide.schemas import FEEDBACK_READINGS_SCHEMA
from newstide.session import checkpoint
from newstide.sources.stored import MergedTable, StoredTable
from newstide.streaming.job import StreamJob, deduplicate_stream

ALERT_THRESHOLDS = (100, 1_000, 10_000)


class LatestPopularity(StreamJob):
    """Keep the latest successful reading for each item and platform."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.latest = MergedTable(
            spark,
            f"{folder}/latest",
            "id_link bigint, platform string, reading_id bigint, read_at timestamp_ntz, "
            "popularity bigint",
            make_keep_last_merge(SERIES_KEY, ["read_at", "reading_id"]),
        )

    def prepare(self, readings: DataFrame) -> DataFrame:
        return readings.filter(col("popularity") >= 0).select(self.latest.schema.names)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.latest.append(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.latest.read()


class PopularityAlerts(StreamJob):
    """Record one alert per item, platform and threshold, from the earliest reading that reaches it."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        news: DataFrame,
        thresholds: Sequence[int] = ALERT_THRESHOLDS,
    ):
        super().__init__(spark, folder)
        self.items = news.select("id_link", "topic", "title")
        self.thresholds = list(thresholds)
        self.earliest = make_keep_first_merge(
            [*SERIES_KEY, "threshold"], ["reached_at", "reading_id"]
        )
        self.alerts = MergedTable(
            spark,
            f"{folder}/alerts",
            "id_link bigint, platform string, threshold bigint, reached_at timestamp_ntz, "
            "popularity bigint, topic string, title string, reading_id bigint",
            self.earliest,
        )

    def prepare(self, readings: DataFrame) -> DataFrame:
        return readings.select(
            *SERIES_KEY,
            explode(lit(self.thresholds)).alias("threshold"),
            col("read_at").alias("reached_at"),
            "popularity",
            "reading_id",
        ).filter(col("popularity") >= col("threshold"))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        alerts_df = checkpoint(self.earliest(batch_df))
        items_df = self.items.transform(build_id_filter(alerts_df))
        self.alerts.append(alerts_df.join(items_df, "id_link", "left"), batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read().drop("reading_id")


class CollectionMonitor(StreamJob):
    """Count readings, failures and items per platform and window, routing late readings to a separate table.

    A reading is late if it was received more than ``max_delay`` after it was read. Stateful
    deduplication emits each reading once, and each item once per window as a row with a null
    reading id, so all counts are additive across batches.
    """

    WINDOW = ["platform", "window_start"]

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        window_duration: timedelta = SLICE_DURATION,
        max_delay: timedelta = timedelta(hours=1),
    ):
        super().__init__(spark, folder)
        self.width = window_duration
        self.patience = max_delay
        self.late = StoredTable(spark, f"{folder}/late", FEEDBACK_READINGS_SCHEMA)
        self.windows = MergedTable(
            spark,
            f"{folder}/windows",
            "platform string, window_start timestamp_ntz, n_readings bigint, n_failed bigint, "
            "n_items bigint, max_popularity bigint, n_late bigint",
            make_sum_merge(self.WINDOW, greatest=["max_popularity"]),
        )

    def prepare(self, readings: DataFrame) -> DataFrame:
        windowed_df = readings.withColumns(
            {
                "window_start": time_bucket_start(
                    time_bucket("read_at", self.width), self.width
                ),
                "is_late": col("received_at") > col("read_at") + lit(self.patience),
            }
        )
        items_df = windowed_df.filter(~col("is_late")).select(*self.WINDOW, "id_link")
        return deduplicate_stream(
            windowed_df.unionByName(items_df, allowMissingColumns=True)
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = checkpoint(batch_df)
        is_on_time = ~col("is_late")
        valid_popularity = when(col("popularity") >= 0, col("popularity"))
        counts_df = batch_df.groupBy(self.WINDOW).agg(
            count_if(is_on_time).alias("n_readings"),
            count_if(is_on_time & valid_popularity.isNull()).alias("n_failed"),
            count_if(col("reading_id").isNull()).alias("n_items"),
            F.max(when(is_on_time, valid_popularity)).alias("max_popularity"),
            count_if("is_late").alias("n_late"),
        )
        self.late.append(batch_df.filter("is_late"), batch_id)
        self.windows.append(counts_df, batch_id)

    def result(self) -> DataFrame:
        return self.windows.read()


class FirstHourPopularity(StreamJob):
    """Join the news stream with the readings stream, regardless of which side arrives first.

    A stream-stream join without a watermark would retain every reading indefinitely, with all
    readings of a viral item in one state partition. Instead, a history table stores the items and
    only those readings that match or whose item has not arrived yet. Each batch recomputes the
    affected items from that table, using a skew-tolerant join.
    """

    def __init__(
        self, spark: SparkSession, folder: str, horizon: timedelta = timedelta(hours=1)
    ):
        super().__init__(spark, folder)
        self.horizon = horizon
        self.history = MergedTable(
            spark,
            f"{folder}/history",
            "id_link bigint, item struct<topic: string, publish_date: timestamp_ntz>, "
            "reading_id bigint, platform string, read_at timestamp_ntz, popularity bigint",
            merge=lambda df: df,
            sort_by=["id_link"],
        )
        # Each metric is monotonic as readings arrive, so its max (or min) is also its latest value.
        self.popularity = MergedTable(
            spark,
            f"{folder}/popularity",
            "id_link bigint, platform string, topic string, n_readings bigint, "
            "first_read_at timestamp_ntz, max_popularity bigint",
            make_sum_merge(
                ROW_KEY,
                greatest=["n_readings", "max_popularity"],
                least=["first_read_at"],
            ),
        )

    def prepare(self, news: DataFrame, readings: DataFrame) -> DataFrame:
        items_df = news.select("id_link", struct("topic", "publish_date").alias("item"))
        valid_readings_df = readings.filter(col("popularity") >= 0).drop("received_at")
        return items_df.unionByName(valid_readings_df, allowMissingColumns=True)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        history_df = self.history.read(only=build_id_filter(batch_df)).withColumn(
            "is_new", lit(False)
        )
        combined_df = history_df.unionByName(batch_df.withColumn("is_new", lit(True)))
        is_item = col("reading_id").isNull()
        items_df = combined_df.filter(is_item).select("id_link", "item")
        joined_df = join_summary(
            combined_df.filter(~is_item).drop("item"), items_df, ["id_link"], "left"
        )
        is_within_horizon = (col("read_at") - col("item.publish_date")).between(
            timedelta(0), self.horizon
        )
        retained_df = checkpoint(
            joined_df.filter(is_within_horizon | col("item").isNull())
        )

        metrics_df = (
            retained_df.filter(is_within_horizon)
            .groupBy(*SERIES_KEY, "item.topic")
            .agg(
                count_distinct("reading_id").alias("n_readings"),
                F.min("read_at").alias("first_read_at"),
                F.max("popularity").alias("max_popularity"),
            )
        )
        # Write the metrics first: until the history is written too, a retried batch reads the same rows.
        self.popularity.append(metrics_df, batch_id)
        new_readings_df = retained_df.filter("is_new").drop("item", "is_new")
        new_history_df = batch_df.filter(is_item).unionByName(
            new_readings_df, allowMissingColumns=True
        )
        self.history.append(new_history_df.hint("rebalance"), batch_id)

    def result(self) -> DataFrame:
        return self.popularity.read()
