"""Raw CSV input files for a batch run."""

import threading

from pyspark.sql import DataFrame, SparkSession

from newstide.session import checkpoint
from newstide.sources.filesystem import FileSystemDirectory, fingerprint
from newstide.sources.news_files import scan_news_csv

NEWS_FILE_GLOB = "News*.csv"


class RawInputFiles:
    """Raw input files, either in ``news`` and ``feedback`` subdirectories or in one flat directory.

    In the flat layout, news files are those matching ``NEWS_FILE_GLOB``.
    """

    def __init__(self, spark: SparkSession, input_dir: str, output_dir: str):
        self.spark = spark
        self._folder = FileSystemDirectory(spark, input_dir)
        if f"{FileSystemDirectory(spark, output_dir).path}/".startswith(
            f"{self._folder.path}/"
        ):
            raise ValueError(
                "the output folder must lie outside the input folder, or it counts as input"
            )
        self._news, self._lock = None, threading.Lock()
        self.feedback_folder = self._subfolder("feedback") or self._folder.path
        self.fingerprint = fingerprint(spark, self._folder.path)

    def _subfolder(self, name: str) -> str | None:
        return f"{self._folder.path}/{name}" if self._folder.has(name) else None

    def news(self) -> DataFrame:
        """Return the valid news rows, parsed on first access and reused by all steps of the run."""
        with self._lock:
            if self._news is None:
                news_dir = self._subfolder("news")
                path_and_glob = (
                    (news_dir, "*") if news_dir else (self._folder.path, NEWS_FILE_GLOB)
                )
                # Multiline CSV files aren't splittable, so rebalance the rows after reading.
                news_df = scan_news_csv(self.spark, *path_and_glob)
                self._news = checkpoint(news_df.hint("rebalance"))
        return self._news
