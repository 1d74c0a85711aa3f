"""Input loaders shared by multiple queries."""

from pyspark.sql import DataFrame, SparkSession

from newstide.functions.normalization import EXTRA_STOP_WORDS
from newstide.operators import bag_of_words
from newstide.sources import feedback_files
from newstide.sources.archive import restore_feedback_files, restore_news_files
from newstide.sources.filesystem import fingerprint
from newstide.sources.stored import VersionedOutput
from newstide.sources.tables import read_stop_words, read_table, table_path

_RESTORE_FUNCTIONS = {"news": restore_news_files, "feedback": restore_feedback_files}


def load_news_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the news table, repartitioned for parallel text processing."""
    return read_table(spark, data_dir, "news", spread=True)


def load_feature_stop_words(spark: SparkSession, data_dir: str) -> list[str]:
    return [*read_stop_words(spark, data_dir), *EXTRA_STOP_WORDS]


def load_headline_bags(spark: SparkSession, data_dir: str) -> DataFrame:
    return bag_of_words.add_bag_of_words(
        load_news_texts(spark, data_dir), load_feature_stop_words(spark, data_dir)
    )


def load_feature_table(spark: SparkSession, data_dir: str) -> bag_of_words.FeatureTable:
    news = read_table(spark, data_dir, "news")
    return bag_of_words.build_feature_table(
        news, load_feature_stop_words(spark, data_dir)
    )


def load_archived_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the archived feedback files and return the rows that pass validation."""
    lines = read_table(spark, data_dir, "feedback_csv", spread=True)
    return feedback_files.select_accepted(
        feedback_files.validate_lines(feedback_files.parse_lines(lines))
    )


def restore_archived_files(
    spark: SparkSession, data_dir: str, output: str, *datasets: str
) -> str:
    """Restore each dataset's archived files to a subdirectory and return the parent directory.

    Reruns reuse the same directory unless the archive has changed.
    """

    def restore(path: str) -> None:
        for dataset in datasets:
            _RESTORE_FUNCTIONS[dataset](
                read_table(spark, data_dir, f"{dataset}_csv"), f"{path}/{dataset}"
            )

    archive_fingerprint = fingerprint(
        spark, *(table_path(data_dir, f"{dataset}_csv") for dataset in datasets)
    )
    return VersionedOutput(spark, f"{output}/restored").publish(
        restore, signature=archive_fingerprint
    )
