"""CSV readers and writers that define the layout of each published result."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from newstide.operators.joins import ROWS_PER_TASK
from newstide.operators.ordering import sort_rows
from newstide.operators.word_counts import SortedWordCounts
from newstide.schemas import TEXT_FIELDS
from newstide.session import materialize, compute_num_partitions
from newstide.sources.csv_files import read_csv, write_csv

HORIZONS = ("hour", "day")
SENTIMENT_HEADER = ("Topic", "Total_Sum_Sentiment", "Avg_Sentiment")
_MEAN_SORT_COLUMNS = ("platform", "horizon", "topic", "id_link")


def _write_per_field(
    rows: DataFrame, path: str, fields: Sequence[str] = TEXT_FIELDS, **options
) -> None:
    """Write each field's rows to a separate directory. Avoids ``partitionBy``, which would re-sort them."""
    for field in fields:
        write_csv(
            rows.filter(col("field") == field).drop("field"),
            f"{path}/field={field}",
            **options,
        )


def write_total_counts(sorted_counts_df: DataFrame, path: str) -> None:
    """Write a ``sort_by_count`` result to one directory per field, with the position as an unnamed column."""
    _write_per_field(sorted_counts_df.withColumnRenamed("position", ""), path, empty="")


def read_total_counts(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(
        spark, path, "position bigint, word string, count bigint, field string"
    )


def write_counts_by_time(
    word_counts: SortedWordCounts, path: str, fields: Sequence[str] = TEXT_FIELDS
) -> None:
    """Write (date, word, count) to one directory per field, keeping each timestamp's rows contiguous."""
    _write_per_field(
        word_counts.in_order().withColumnRenamed("publish_date", "date"), path, fields
    )


def read_counts_by_time(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(
        spark, path, "date timestamp_ntz, word string, count bigint, field string"
    )


def write_counts_by_topic(word_counts: SortedWordCounts, path: str) -> None:
    """Write (topic, word, count) to one directory per field, keeping each topic's rows contiguous."""
    _write_per_field(word_counts.in_order(), path)


def read_counts_by_topic(spark: SparkSession, path: str) -> DataFrame:
    """Read saved per-topic counts. The explicit schema keeps words such as 007, 1e5 and null as strings."""
    return read_csv(
        spark, path, "topic string, word string, count bigint, field string"
    )


def _unpivot_horizons(means_df: DataFrame) -> DataFrame:
    horizon_cols = [col(f"{horizon}_mean").alias(horizon) for horizon in HORIZONS]
    return means_df.unpivot(
        ["platform", "topic", "id_link"], horizon_cols, "horizon", "mean"
    )


def sort_means(means_df: DataFrame) -> DataFrame:
    """Unpivot the means to ``horizon`` and ``mean`` columns and sort them for the values-only files.

    The partition count scales with the row count, so per-task memory doesn't grow with the table.
    """
    means_df = materialize(means_df)
    num_partitions = compute_num_partitions(
        means_df.sparkSession, means_df.count() * len(HORIZONS), ROWS_PER_TASK
    )
    return sort_rows(_unpivot_horizons(means_df), _MEAN_SORT_COLUMNS, num_partitions)


def write_means(means_df: DataFrame, path: str, values_only: bool = False) -> None:
    """Write (topic, item id, mean) as headerless CSV, partitioned by platform and horizon.

    With ``values_only``, each row holds only the mean (an empty quoted field if null), ordered by topic and
    item id. To write these files repeatedly, pass a checkpointed ``sort_means`` result as ``means_df``.
    """
    if values_only:
        output_df = means_df if "horizon" in means_df.columns else sort_means(means_df)
        mean_col = coalesce(col("mean").cast("string"), lit("")).alias("mean")
        # Spark loses the sort order of checkpointed data and would re-sort by the partition columns only.
        output_df = output_df.sortWithinPartitions(*_MEAN_SORT_COLUMNS).select(
            "platform", "horizon", mean_col
        )
    else:
        output_df = _unpivot_horizons(means_df)
    write_csv(output_df, path, header=False, partition_by=["platform", "horizon"])


def read_means(spark: SparkSession, path: str) -> DataFrame:
    schema = (
        "topic string, id_link bigint, mean double, platform string, horizon string"
    )
    return read_csv(spark, path, schema, header=False)


def write_sentiment_summary(summary_df: DataFrame, path: str) -> None:
    write_csv(summary_df.toDF(*SENTIMENT_HEADER), path)


def read_sentiment_summary(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(
        spark, path, "topic string, total_sum_sentiment double, avg_sentiment double"
    )
