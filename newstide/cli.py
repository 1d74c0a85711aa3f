"""Command-line interface. Run ``python -m newstide <command>`` or use the same entry point with ``spark-submit``."""

import argparse
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from newstide.functions.normalization import english_stop_words
from newstide.jobs import early_popularity, exploration, main_batch
from newstide.jobs.ingest import FeedbackIngest, NewsIngest
from newstide.operators.bag_of_words import FEATURE_TOPIC
from newstide.operators.cooccurrence import title_vocabulary
from newstide.operators.selection import STUDY_PERIOD, Period
from newstide.operators.word_counts import TOP_WORDS
from newstide.plans.catalog import catalog
from newstide.schemas import PLATFORMS, SLICES_PER_DAY, SLICES_PER_HOUR
from newstide.session import build_session
from newstide.sources.streams import read_inbox
from newstide.sources.tables import read_stop_words, read_table
from newstide.streaming.feed import (
    StreamingCooccurrence,
    NewsUpsert,
    IncrementalTopicSentiment,
)
from newstide.streaming.history import RevisionHistory
from newstide.streaming.news import (
    PublishingBursts,
    SlidingVolumeAndSentiment,
    TopicWordCounts,
)
from newstide.streaming.readings import (
    CollectionMonitor,
    FirstHourPopularity,
    LatestPopularity,
    PopularityAlerts,
)

# Maps each streaming job name to its class and the source tables it reads incrementally.
STREAM_JOBS = {
    "word-counts": (TopicWordCounts, ["news"]),
    "volume": (SlidingVolumeAndSentiment, ["news"]),
    "bursts": (PublishingBursts, ["news"]),
    "news-upsert": (NewsUpsert, ["news_feed"]),
    "history": (RevisionHistory, ["news_feed"]),
    "cooccurrence": (StreamingCooccurrence, ["news_feed"]),
    "sentiment": (IncrementalTopicSentiment, ["news_feed"]),
    "latest-popularity": (LatestPopularity, ["feedback_readings"]),
    "collection": (CollectionMonitor, ["feedback_readings"]),
    "alerts": (PopularityAlerts, ["feedback_readings"]),
    "first-hour": (FirstHourPopularity, ["news", "feedback_readings"]),
}


def _run_batch(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    return main_batch.run(spark, given.input, given.output, given.top).orderBy(
        "task", "output"
    )


def _means(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    return early_popularity.run(
        spark,
        given.input,
        given.output,
        platforms=given.platforms,
        topics=given.topics,
        hour_slices=given.hour_slices,
        day_slices=given.day_slices,
        values_only=given.values_only,
    )


def _run_exploration(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    stop_words = (
        read_stop_words(spark, given.tables) if given.tables else english_stop_words()
    )
    period = Period(given.after, given.before)
    return exploration.run(
        spark, given.input, given.output, stop_words, period, given.topic
    )


def _ingest_news(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    return NewsIngest(spark, given.output).load(given.input, given.pattern)


def _ingest_feedback(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    return FeedbackIngest(spark, given.output).load(given.input)


def _run_stream(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    job_class, source_tables = STREAM_JOBS[given.job]
    static_inputs = []
    if job_class in (
        NewsUpsert,
        RevisionHistory,
        PopularityAlerts,
        StreamingCooccurrence,
    ):
        if given.tables is None:
            raise SystemExit(
                f"{given.job} needs --tables, the folder with the news archive"
            )
        news = read_table(spark, given.tables, "news")
        static_inputs = [
            title_vocabulary(news) if job_class is StreamingCooccurrence else news
        ]
    job = job_class(spark, given.output, *static_inputs)
    streams = (
        read_inbox(spark, f"{given.inbox}/{table}", table) for table in source_tables
    )
    job.start(*streams, every=given.every).awaitTermination()
    return job.result()


def _run_query(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    query = catalog()[given.name]
    result_df = query.run(
        spark, given.tables, *([given.output] if query.writes_files else [])
    )
    if given.save is None:
        return result_df
    result_df.write.parquet(given.save)
    return spark.read.parquet(given.save)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "newstide", description="News and social-feedback analytics."
    )
    parser.add_argument("--show", type=int, default=40, help="result rows to print")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_job_parser(name: str, handler, description: str) -> argparse.ArgumentParser:
        job_parser = subparsers.add_parser(
            name, help=description, description=description
        )
        job_parser.add_argument("input", help="folder of raw CSV files")
        job_parser.add_argument(
            "output", help="folder for the results; reuse it to resume"
        )
        job_parser.set_defaults(run=handler)
        return job_parser

    batch_parser = add_job_parser(
        "batch",
        _run_batch,
        "word counts, popularity means, sentiment and co-occurrence",
    )
    batch_parser.add_argument(
        "--top", type=int, default=TOP_WORDS, help="words per matrix"
    )

    means_parser = add_job_parser(
        "means", _means, "first-hour and first-day mean popularity"
    )
    means_parser.add_argument(
        "--platforms", nargs="+", default=PLATFORMS, help="as written in the file names"
    )
    means_parser.add_argument("--topics", nargs="+", help="all by default")
    means_parser.add_argument("--hour-slices", type=int, default=SLICES_PER_HOUR)
    means_parser.add_argument("--day-slices", type=int, default=SLICES_PER_DAY)
    means_parser.add_argument(
        "--values-only",
        action="store_true",
        help="write the means without topic and id",
    )

    explore_parser = add_job_parser(
        "explore", _run_exploration, "box statistics, volume, trend and feature table"
    )
    explore_parser.add_argument(
        "--after", type=date.fromisoformat, default=STUDY_PERIOD.after
    )
    explore_parser.add_argument(
        "--before", type=date.fromisoformat, default=STUDY_PERIOD.before
    )
    explore_parser.add_argument(
        "--topic", default=FEATURE_TOPIC, help="topic of the feature table"
    )
    explore_parser.add_argument(
        "--tables", help="folder with stop_words.parquet; else the Snowball list"
    )

    news_parser = add_job_parser(
        "ingest-news", _ingest_news, "load new news files into a typed table"
    )
    news_parser.add_argument("--pattern", default="*", help="glob for the file names")
    add_job_parser(
        "ingest-feedback",
        _ingest_feedback,
        "load new feedback files into a typed table",
    )

    stream_parser = subparsers.add_parser(
        "stream", help="run a streaming job on arriving Parquet files"
    )
    stream_parser.add_argument("job", choices=list(STREAM_JOBS))
    stream_parser.add_argument(
        "inbox", help="folder with a subfolder for each table that the job reads"
    )
    stream_parser.add_argument(
        "output", help="folder for the job's tables and progress; reuse it to resume"
    )
    stream_parser.add_argument(
        "--tables", help="folder with news.parquet, for jobs that need the archive"
    )
    stream_parser.add_argument(
        "--every", help="such as '1 minute'; without it the job stops when caught up"
    )
    stream_parser.set_defaults(run=_run_stream)

    query_parser = subparsers.add_parser(
        "query", help="run a ready-made query on the Parquet tables"
    )
    query_parser.add_argument(
        "name", choices=list(catalog()), metavar="name", help="see the list command"
    )
    query_parser.add_argument("tables", help="folder of the Parquet tables")
    query_parser.add_argument(
        "--output", help="folder for the files that the query publishes, if any"
    )
    query_parser.add_argument("--save", help="new folder for the result as Parquet")
    query_parser.set_defaults(run=_run_query)

    subparsers.add_parser("list", help="list the ready-made queries").set_defaults(
        run=None
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.run is None:
        for query in catalog().values():
            print(f"{query.name}: {query.purpose}")
        return
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("newstide").setLevel(logging.INFO)
    args.run(build_session(), args).show(args.show, truncate=40)
