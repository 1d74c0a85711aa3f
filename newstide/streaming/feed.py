"""Streaming jobs over the news feed, whose deliveries insert, update and retract news items."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    floor,
    greatest,
    lit,
    log10,
    when,
)

from newstide.functions.scores import pooled_count, pooled_mean, pooled_sum
from newstide.functions.text import words
from newstide.jobs.revisions import RevisedNews
from newstide.operators.cooccurrence import (
    explode_word_pairs,
    collect_vocabulary_arrays,
)
from newstide.operators.joins import broadcast_if_small, build_id_filter
from newstide.operators.merging import make_sum_merge, current_versions
from newstide.session import checkpoint
from newstide.sources.stored import MergedTable, StoredTable
from newstide.streaming.job import StreamJob, deduplicate_stream


class NewsUpsert(StreamJob):
    """Upsert deliveries into a stored news table, which is initialized from ``news``."""

    def __init__(self, spark: SparkSession, folder: str, news: DataFrame | None = None):
        super().__init__(spark, folder)
        self.news = RevisedNews.stored(spark, folder, news)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.news.merge(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.news.read()


class StreamingCooccurrence(StreamJob):
    """Count the items whose delivered titles contain each word pair from a fixed per-topic vocabulary.

    The state store deduplicates pairs per item, so replays and revisions never count a pair twice.
    The vocabulary is persisted on the first run, and any vocabulary passed later is ignored.
    """

    PAIR = ["topic", "word1", "word2"]

    def __init__(self, spark: SparkSession, folder: str, vocabularies: DataFrame):
        super().__init__(spark, folder)
        self.vocabulary = StoredTable(
            spark, f"{folder}/vocabulary", "topic string, known array<string>"
        )
        if not self.vocabulary.exists():
            self.vocabulary.replace(
                collect_vocabulary_arrays(vocabularies.filter(col("field") == "title"))
            )
        self.counts = MergedTable(
            spark,
            f"{folder}/counts",
            "topic string, word1 string, word2 string, count bigint",
            make_sum_merge(self.PAIR),
        )

    def prepare(self, deliveries: DataFrame) -> DataFrame:
        vocabulary_df = broadcast_if_small(self.vocabulary.read())
        titles_df = deliveries.filter(~col("retracted")).join(vocabulary_df, "topic")
        tokenized_df = titles_df.withColumn(
            "tokens", array_intersect("known", words("title"))
        )
        return deduplicate_stream(
            explode_word_pairs(tokenized_df, ["id_link", "topic"])
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch even if the table skips it, or the state store won't commit.
        self.counts.append(checkpoint(batch_df.groupBy(self.PAIR).count()), batch_id)

    def result(self) -> DataFrame:
        return self.counts.read()


class IncrementalTopicSentiment(StreamJob):
    """Maintain a per-topic sentiment summary over the current version of every delivered item.

    Each batch subtracts the contributions of superseded versions and adds those of the new ones.
    Totals are bucketed by order of magnitude, so that an extreme outlier which is later corrected
    leaves no floating-point error in the sum of the normal scores.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.items = MergedTable(
            spark,
            f"{folder}/items",
            "id_link bigint, revised_at timestamp_ntz, delivery_id bigint, retracted boolean, "
            "topic string, score_sum double, n_scores bigint",
            current_versions,
            sort_by=["id_link"],
        )
        self.totals = MergedTable(
            spark,
            f"{folder}/totals",
            "topic string, magnitude bigint, n_items bigint, score_sum double, n_scores bigint",
            make_sum_merge(["topic", "magnitude"]),
        )
        self.summary = StoredTable(
            spark,
            f"{folder}/summary",
            "topic string, n_items bigint, total_sum_sentiment double, avg_sentiment double",
        )

    def prepare(self, deliveries: DataFrame) -> DataFrame:
        scored_df = deliveries.withColumns(
            {"score_sum": pooled_sum(), "n_scores": pooled_count()}
        )
        return scored_df.select(self.items.schema.names)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        updates_df = checkpoint(current_versions(batch_df))
        before_df = checkpoint(self.items.read(only=build_id_filter(updates_df)))
        after_df = current_versions(before_df.unionByName(updates_df))
        # Write the totals first: until the items are written too, a retried batch computes the same delta.
        self.totals.append(
            self._share(after_df, 1).unionByName(self._share(before_df, -1)), batch_id
        )
        self.items.append(updates_df, batch_id)
        self.summary.replace(self._summarize())

    @staticmethod
    def _share(versions_df: DataFrame, sign: int) -> DataFrame:
        return versions_df.filter(~col("retracted")).select(
            "topic",
            floor(log10(greatest(F.abs("score_sum"), lit(1.0)))).alias("magnitude"),
            lit(sign).alias("n_items"),
            (sign * col("score_sum")).alias("score_sum"),
            (sign * col("n_scores")).alias("n_scores"),
        )

    def _summarize(self) -> DataFrame:
        non_empty_df = self.totals.read().filter(col("n_items") > 0).drop("magnitude")
        total = when(col("n_scores") > 0, col("score_sum")).otherwise(0.0)
        return make_sum_merge(["topic"])(non_empty_df).withColumns(
            {"total_sum_sentiment": total, "avg_sentiment": pooled_mean()}
        )

    def result(self) -> DataFrame:
        return self.summary.read()
