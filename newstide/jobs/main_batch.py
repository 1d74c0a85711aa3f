"""Main batch job: word counts, popularity means, sentiment and co-occurrence from raw files.

Each of the four tasks publishes to its own directory. Tasks whose output is up to date with the current
input files are skipped, so an interrupted run resumes and a change of input recomputes everything.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, coalesce, count, expr, lit

from newstide.jobs import layouts
from newstide.jobs.deliveries import RawInputFiles
from newstide.operators.cooccurrence import cooccurrence_matrix, vocabulary
from newstide.operators.selection import union_all
from newstide.operators.sentiment import sentiment_summary
from newstide.operators.series import early_means
from newstide.operators.word_counts import (
    TOP_WORDS,
    compute_group_sizes,
    sorted_word_counts_by_key,
    sort_by_count,
)
from newstide.schemas import TEXT_FIELDS
from newstide.session import run_concurrently
from newstide.sources.csv_files import read_matrix_rows, write_matrices
from newstide.sources.feedback_files import scan_feedback_fileset
from newstide.sources.stored import VersionedOutput


@dataclass(frozen=True)
class TaskOutputPaths:
    """Output directory of each task."""

    word_counts: str
    popularity: str
    sentiment: str
    cooccurrence: str


def write_word_counts(news_df: DataFrame, path: str) -> None:
    group_sizes = compute_group_sizes(news_df, ["publish_date", "topic"])

    def write_time_counts() -> None:
        # These counts are many times larger than the text, so each task holds one field's and writes them directly.
        for field in TEXT_FIELDS:
            counts = sorted_word_counts_by_key(
                news_df,
                "publish_date",
                [field],
                keep=False,
                sizes=group_sizes["publish_date"],
            )
            layouts.write_counts_by_time(counts, f"{path}/per_date", [field])

    def write_topic_and_total_counts() -> None:
        counts = sorted_word_counts_by_key(news_df, "topic", sizes=group_sizes["topic"])
        layouts.write_counts_by_topic(counts, f"{path}/per_topic")
        totals_df = (
            counts.in_order()
            .groupBy("field", "word")
            .agg(F.sum("count").alias("count"))
        )
        layouts.write_total_counts(sort_by_count(totals_df), f"{path}/total")

    run_concurrently(
        news_df.sparkSession, [write_time_counts, write_topic_and_total_counts]
    )


def publish_tasks(
    input_files: RawInputFiles, output_dir: str, k: int = TOP_WORDS
) -> TaskOutputPaths:
    """Run unfinished tasks concurrently, except that co-occurrence waits for the word counts."""
    spark = input_files.spark

    def publish_task(
        name: str, write_fn: Callable[[str], None], settings: str = ""
    ) -> str:
        output = VersionedOutput(spark, f"{output_dir}/{name}")
        return output.publish(write_fn, signature=input_files.fingerprint + settings)

    def write_popularity(path: str) -> None:
        means_df = scan_feedback_fileset(
            spark, input_files.feedback_folder, summarize=early_means
        )
        layouts.write_means(means_df, path)

    def write_sentiment(path: str) -> None:
        layouts.write_sentiment_summary(sentiment_summary(input_files.news()), path)

    def publish_counts_and_cooccurrence() -> tuple[str, str]:
        counts_path = publish_task(
            "word_counts", lambda path: write_word_counts(input_files.news(), path)
        )

        def write_cooccurrence(path: str) -> None:
            topic_counts_df = layouts.read_counts_by_topic(
                spark, f"{counts_path}/per_topic"
            )
            write_matrices(
                cooccurrence_matrix(input_files.news(), vocabulary(topic_counts_df, k)),
                path,
            )

        return counts_path, publish_task(
            "cooccurrence", write_cooccurrence, f" top {k}"
        )

    steps = [
        publish_counts_and_cooccurrence,
        partial(publish_task, "popularity", write_popularity),
        partial(publish_task, "sentiment", write_sentiment),
    ]
    (word_counts_path, cooccurrence_path), popularity_path, sentiment_path = (
        run_concurrently(spark, steps)
    )
    return TaskOutputPaths(
        word_counts_path, popularity_path, sentiment_path, cooccurrence_path
    )


def measure(spark: SparkSession, output_paths: TaskOutputPaths) -> DataFrame:
    """Read back all output files and return the row count and control total of each output."""

    def select_values(
        task_id: int, df: DataFrame, output_expr: str, value_col: Column | str
    ) -> DataFrame:
        values_df = df.select(
            lit(task_id).alias("task"), expr(output_expr).alias("output"), value_col
        )
        return values_df.toDF("task", "output", "value")

    counts_path = output_paths.word_counts
    totals_df = layouts.read_total_counts(spark, f"{counts_path}/total")
    time_counts_df = layouts.read_counts_by_time(spark, f"{counts_path}/per_date")
    topic_counts_df = layouts.read_counts_by_topic(spark, f"{counts_path}/per_topic")
    means_df = layouts.read_means(spark, output_paths.popularity)
    sentiment_df = layouts.read_sentiment_summary(spark, output_paths.sentiment)
    matrices_df = read_matrix_rows(spark, output_paths.cooccurrence)
    row_sum = aggregate("counts", lit(0.0), lambda acc, x: acc + x)
    value_dfs = [
        select_values(1, totals_df, "'total_' || field", "count"),
        select_values(1, time_counts_df, "'per_date_' || field", "count"),
        select_values(1, topic_counts_df, "'per_topic_' || field", "count"),
        select_values(2, means_df, "platform || '_' || horizon", "mean"),
        select_values(
            3, sentiment_df, "'topic_sentiment_summary'", "total_sum_sentiment"
        ),
        select_values(4, matrices_df, "topic || '_' || field", row_sum),
    ]
    control_total = coalesce(F.sum("value"), lit(0.0))
    grouped = union_all(value_dfs).groupBy("task", "output")
    return grouped.agg(count("*").alias("n_rows"), control_total.alias("total"))


def run(
    spark: SparkSession, input_dir: str, output_dir: str, k: int = TOP_WORDS
) -> DataFrame:
    """Run or resume all tasks, and return (task, output, n_rows, total) for each output."""
    input_files = RawInputFiles(spark, input_dir, output_dir)
    return measure(spark, publish_tasks(input_files, output_dir, k))
