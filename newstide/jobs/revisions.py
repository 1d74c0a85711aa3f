"""Incrementally maintain the news table and its derived tables from a change feed."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from newstide.functions.arrays import isin_strings
from newstide.functions.times import publish_day
from newstide.operators.joins import fits_broadcast, build_id_filter
from newstide.operators.merging import make_sum_merge, current_versions
from newstide.operators.selection import filter_date_not_null
from newstide.operators.sentiment import daily_summary
from newstide.operators.word_counts import count_words, occurrences
from newstide.schemas import NEWS_SCHEMA, NEWS_COLUMNS, NEWS_FEED_SCHEMA
from newstide.session import get_shuffle_partitions
from newstide.sources.stored import MergedTable, StoredTable


def _active_records(revisions_df: DataFrame) -> DataFrame:
    return revisions_df.filter(~col("retracted")).select(*NEWS_COLUMNS)


def _apply_revisions(
    archive_df: DataFrame, revisions_df: DataFrame, join_hint: str | None = None
) -> DataFrame:
    ids_df = revisions_df.select("id_link")
    unchanged_df = archive_df.join(
        ids_df.hint(join_hint) if join_hint else ids_df, "id_link", "left_anti"
    )
    return unchanged_df.unionByName(_active_records(revisions_df))


class RevisedNews:
    """Merge-on-read news table made up of a base archive and a persistent change log.

    The archive is never rewritten, so the cost of a merge depends only on the batch size. The log keeps
    each item's latest version, including retractions as tombstones, so a late-arriving older version
    can't undo an update or a retraction, and replaying a batch is idempotent.
    """

    def __init__(self, archive_df: DataFrame, base_dir: str):
        self.spark = archive_df.sparkSession
        self.archive = archive_df
        self.log = MergedTable(
            self.spark,
            f"{base_dir}/revisions",
            NEWS_FEED_SCHEMA,
            current_versions,
            sort_by=["id_link"],
        )

    @classmethod
    def stored(
        cls, spark: SparkSession, base_dir: str, news: DataFrame | None = None
    ) -> "RevisedNews":
        """Open the table whose archive and log are both in ``base_dir``, initializing a new one from ``news``."""
        archive_table = StoredTable(spark, f"{base_dir}/archive", NEWS_SCHEMA)
        if news is not None and not archive_table.exists():
            archive_table.replace(news)
        return cls(archive_table.read(), base_dir)

    @property
    def version(self) -> int:
        """The number of batches merged so far."""
        return self.log.state().version

    def merge(self, revisions_df: DataFrame, batch_id: int | None = None) -> None:
        self.log.append(revisions_df, batch_id)

    def read(self, version: int | None = None) -> DataFrame:
        """Return the current snapshot, or the snapshot as of ``version``.

        Uses a hash join that holds only the revised ids in memory and streams the archive.
        A sort-merge join would sort all the text.
        """
        revisions_df = self.log.read(version)
        join_hint = (
            "broadcast"
            if fits_broadcast(revisions_df.select("id_link"))
            else "shuffle_hash"
        )
        return _apply_revisions(self.archive, revisions_df, join_hint)

    def changes(self, from_version: int, to_version: int) -> DataFrame:
        """Return the before (``sign`` -1) and after (+1) images of items written in (from_version, to_version]."""
        filter_changed = build_id_filter(
            self.log.written_between(from_version, to_version)
        )
        before_df = _apply_revisions(
            filter_changed(self.archive), self.log.read(from_version, filter_changed)
        )
        after_df = _active_records(self.log.read(to_version, filter_changed))
        return before_df.withColumn("sign", lit(-1)).unionByName(
            after_df.withColumn("sign", lit(1))
        )


class DerivedTable(ABC):
    """A materialized view of ``RevisedNews``, maintained incrementally from the changed items.

    Each commit records the news version it reflects, so a refresh can safely be interrupted
    and retried at any point.
    """

    def __init__(self, news: RevisedNews, table: StoredTable):
        self.news, self.table = news, table

    def refresh(self) -> None:
        """Build the table on the first refresh; afterwards, apply any pending news changes."""
        applied_version = self.table.state().notes.get("news_version")
        latest_version = self.news.version
        if applied_version is None:
            self.table.replace(
                self._build(self.news.read(latest_version)), news_version=latest_version
            )
        elif applied_version < latest_version:
            self._update(
                self.news.changes(applied_version, latest_version), latest_version
            )

    @abstractmethod
    def _build(self, news_df: DataFrame) -> DataFrame:
        """Compute the full table from a news snapshot."""

    @abstractmethod
    def _update(self, changes_df: DataFrame, version: int) -> None:
        """Apply ``changes_df`` and record ``version`` as the commit's ``news_version``."""


class SavedWordCounts(DerivedTable):
    """Word counts per field and topic. An update subtracts the old text's counts and adds the new text's."""

    KEY = ["field", "topic", "word"]

    def __init__(self, news: RevisedNews, table_dir: str):
        schema = "field string, topic string, word string, count bigint"
        super().__init__(news, MergedTable(news.spark, table_dir, schema, self._add_up))

    def _add_up(self, counts_df: DataFrame) -> DataFrame:
        return make_sum_merge(self.KEY)(counts_df).filter(col("count") != 0)

    def _build(self, news_df: DataFrame) -> DataFrame:
        return count_words(news_df, ["topic"])

    def _update(self, changes_df: DataFrame, version: int) -> None:
        deltas_df = occurrences(changes_df, ["topic", "sign"]).withColumnRenamed(
            "sign", "count"
        )
        self.table.append(deltas_df, news_version=version)

    def compared_with_first(self) -> DataFrame:
        """Return each word's current ``count`` and its ``old_count`` from the initial build."""
        initial_df = self.table.read(version=1).withColumnRenamed("count", "old_count")
        combined_df = initial_df.unionByName(
            self.table.read(), allowMissingColumns=True
        )
        return make_sum_merge(self.KEY)(combined_df).fillna(0, ["old_count", "count"])


class DailySummary(DerivedTable):
    """Item count and mean sentiment per topic and day, partitioned by day. ``refreshed`` flags recomputed days."""

    def __init__(self, news: RevisedNews, table_dir: str):
        schema = "topic string, day date, nr_news bigint, avg_sentiment double, refreshed boolean"
        super().__init__(
            news, StoredTable(news.spark, table_dir, schema, partition_by=["day"])
        )

    def _build(self, news_df: DataFrame) -> DataFrame:
        return self._summarize(news_df, refreshed=False)

    def _summarize(self, news_df: DataFrame, refreshed: bool) -> DataFrame:
        summary_df = daily_summary(news_df).withColumn("refreshed", lit(refreshed))
        return summary_df.repartition(get_shuffle_partitions(self.news.spark), "day")

    def _update(self, changes_df: DataFrame, version: int) -> None:
        # Safe to collect: there is one partition value per calendar day, regardless of data volume.
        affected_days_df = (
            filter_date_not_null(changes_df)
            .select(publish_day().cast("string"))
            .distinct()
        )
        days = sorted(day for (day,) in affected_days_df.collect())
        news_df = self.news.read(version).filter(
            isin_strings("date(publish_date)", days)
        )
        if days:
            # This range predicate is pushed down to the scan, which skips files entirely outside the range.
            news_df = news_df.filter(
                col("publish_date").between(days[0], f"{days[-1]} 23:59:59.999999")
            )
        summary_df = self._summarize(news_df, refreshed=True)
        self.table.replace_partitions(
            summary_df, [f"day={day}" for day in days], news_version=version
        )
