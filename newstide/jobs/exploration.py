"""Exploratory analysis job: box plot statistics, volume tables, trend and features from raw news files.

Each result is published as a Parquet table. Tables that are up to date with the current input files
and settings are skipped, so an interrupted run resumes where it left off.
"""

import hashlib
from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lit

from newstide.functions.normalization import EXTRA_STOP_WORDS
from newstide.jobs.deliveries import RawInputFiles
from newstide.operators.bag_of_words import (
    FEATURE_TOPIC,
    TERM_PREFIX,
    build_feature_table,
)
from newstide.operators.popularity import box_by_hour, box_by_weekday
from newstide.operators.selection import STUDY_PERIOD, Period, union_all
from newstide.operators.trend import fit_volume_trend
from newstide.operators.volume import count_by_topic, count_by_topic_day
from newstide.session import run_concurrently
from newstide.sources.stored import VersionedOutput


@dataclass(frozen=True)
class Analysis:
    """Definition of an output table. ``totalled`` is the prefix of the columns summed for its control total."""

    name: str
    build: Callable[[DataFrame], DataFrame]
    totalled: str
    settings: object = None


def build_analyses(
    stop_words: Collection[str], period: Period, topic: str
) -> list[Analysis]:
    excluded_words = sorted({*stop_words, *EXTRA_STOP_WORDS, topic.lower()})

    def count_daily(news_df: DataFrame) -> DataFrame:
        return count_by_topic_day(news_df, period)

    def build_features(news_df: DataFrame) -> DataFrame:
        return build_feature_table(news_df, excluded_words, topic).wide()

    return [
        Analysis("popularity_box_by_hour", box_by_hour, "median"),
        Analysis("popularity_box_by_weekday", box_by_weekday, "median"),
        Analysis(
            "news_count_by_topic",
            lambda df: count_by_topic(df, period),
            "nr_news",
            period,
        ),
        Analysis("news_count_by_topic_day", count_daily, "nr_news", period),
        Analysis(
            "news_volume_trend",
            lambda df: fit_volume_trend(count_daily(df)),
            "fit",
            period,
        ),
        Analysis(
            "bag_of_words_features",
            build_features,
            TERM_PREFIX,
            (topic, excluded_words),
        ),
    ]


def publish(analysis: Analysis, input_files: RawInputFiles, output_dir: str) -> str:
    settings_hash = hashlib.sha256(repr(analysis.settings).encode()).hexdigest()
    return VersionedOutput(input_files.spark, f"{output_dir}/{analysis.name}").publish(
        lambda path: analysis.build(input_files.news()).write.parquet(path),
        signature=f"{input_files.fingerprint} {settings_hash}",
    )


def _row_total(df: DataFrame, prefix: str) -> Column:
    columns_sql = ", ".join(
        f"`{name}`" for name in df.columns if name.startswith(prefix)
    )
    return expr(f"aggregate(array({columns_sql}), 0D, (total, value) -> total + value)")


def measure(analysis: Analysis, df: DataFrame) -> DataFrame:
    return df.agg(
        lit(analysis.name).alias("output"),
        count("*").alias("n_rows"),
        coalesce(F.sum(_row_total(df, analysis.totalled)), lit(0.0)).alias("total"),
    )


def run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    stop_words: Collection[str],
    period: Period = STUDY_PERIOD,
    topic: str = FEATURE_TOPIC,
) -> DataFrame:
    """Run or resume all analyses, and return (output, n_rows, total) for each output table."""
    input_files = RawInputFiles(spark, input_dir, output_dir)

    def publish_and_measure(analysis: Analysis) -> DataFrame:
        return measure(
            analysis, spark.read.parquet(publish(analysis, input_files, output_dir))
        )

    steps = [
        partial(publish_and_measure, analysis)
        for analysis in build_analyses(stop_words, period, topic)
    ]
    return union_all(run_concurrently(spark, steps))
