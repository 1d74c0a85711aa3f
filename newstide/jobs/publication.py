"""Publish the main results to fixed paths, each a flat directory of plain CSV part files.

Results are written to a staging directory first, and the part files are then moved into place. A publisher
only deletes part files that it wrote itself. If it finds conflicting files from another run, it leaves the
target paths unchanged and raises an error listing them, so their owner can decide how to handle them.
"""

import json
import logging
import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    expr,
    lit,
    size,
    split,
    substring_index,
    url_decode,
)

from newstide.jobs import layouts
from newstide.jobs.main_batch import write_word_counts
from newstide.operators.cooccurrence import cooccurrence_matrix, vocabulary
from newstide.operators.selection import union_all
from newstide.operators.sentiment import sentiment_summary
from newstide.operators.series import early_means
from newstide.schemas import TEXT_FIELDS
from newstide.session import checkpoint, materialize, run_concurrently
from newstide.sources.csv_files import CSV_DIALECT, write_matrices
from newstide.sources.filesystem import FileSystemDirectory
from newstide.sources.stored import VersionedOutput

log = logging.getLogger(__name__)

_MOVES_MANIFEST = "_moves.json"
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_USED_COLUMNS = (
    "id_link",
    "topic",
    "publish_date",
    *TEXT_FIELDS,
    *(f"sentiment_{field}" for field in TEXT_FIELDS),
)


class ResultPublisher:
    """Publishes word counts, mean popularity, sentiment and co-occurrence matrices under one output directory."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self._folder = FileSystemDirectory(spark, output_dir)
        self._staging = VersionedOutput(spark, f"{output_dir}/_staging")
        self._own_parts: set[str] = set()
        self._kept_means: dict[str, DataFrame] = {}

    def publish(
        self,
        news_df: DataFrame,
        feedback_df: DataFrame,
        signature: str | None = None,
        feedback_signature: str | None = None,
    ) -> list[str]:
        """Replace all results and return their paths relative to the output directory.

        ``signature`` identifies the inputs; retrying with the same one resumes an interrupted publish.
        If ``feedback_signature`` is unchanged, the mean files are written from the previous call's cached means.
        """
        staging_path = self._staging.publish(
            lambda path: self._stage(news_df, feedback_df, feedback_signature, path),
            signature,
        )
        moves = json.loads(
            FileSystemDirectory(self.spark, staging_path).read_text(_MOVES_MANIFEST)
        )
        existing_parts = {
            *self._folder.find("task[134]/*.csv/part-*"),
            *self._folder.find("*__{hour,day}.csv/part-*"),
        }
        stale_parts = existing_parts - moves.keys()
        if unowned_parts := stale_parts - self._own_parts:
            raise FileExistsError(
                f"{self._folder.path} holds parts of another run in {_parent_dirs(unowned_parts)}"
            )
        for part in stale_parts:
            self._folder.remove_file(part)
        for part in sorted(moves.keys() - existing_parts):
            self._folder.move_in(f"{staging_path}/{moves[part]}", part)
        for path in _parent_dirs(moves):
            log.info("Published %s/%s", self._folder.path, path)
        return _parent_dirs(moves)

    def measure(self, paths: Sequence[str]) -> DataFrame:
        """Read the published ``paths`` and return the row count, column count and control total of each."""
        mean_paths = [path for path in paths if "/" not in path]
        matrix_paths = [path for path in paths if path.startswith("task4/")]
        dfs = []
        for group_key, group_paths in groupby(
            sorted(set(paths) - {*mean_paths, *matrix_paths}), _strip_field_from_path
        ):
            df = self._read(
                list(group_paths), header=True, multiLine=True, **CSV_DIALECT
            )
            dfs.append(
                df.withColumn(
                    "summed",
                    F.slice("cells", 2 if group_key.startswith("task3/") else 3, 1),
                )
            )
        if mean_paths:
            dfs.append(self._read(mean_paths).withColumn("summed", col("cells")))
        if matrix_paths:
            # Matrices have different column counts, so reading them in one scan requires splitting lines manually.
            df = self._read(matrix_paths, sep="\t").withColumn(
                "cells", split(col("cells")[0], ",")
            )
            df = df.filter(col("cells")[0] != "")
            dfs.append(df.withColumn("summed", F.slice("cells", 2, size("cells"))))
        row_total = expr(
            "aggregate(summed, 0D, (total, cell) -> total + coalesce(double(cell), 0))"
        )
        metrics_df = (
            union_all(dfs)
            .groupBy("path")
            .agg(
                count("*").alias("n_rows"),
                F.max(size("cells")).alias("n_columns"),
                F.sum(row_total).alias("total"),
            )
        )
        return metrics_df.withColumn("path", url_decode("path"))

    def _read(self, paths: Sequence[str], **options) -> DataFrame:
        """Read results that share a parent directory as a URL-encoded ``path`` and a string array of ``cells``."""
        df = self.spark.read.options(**options).csv(
            [f"{self._folder.path}/{path}" for path in paths]
        )
        parent_prefix = "".join(paths[0].rpartition("/")[:2])
        dir_name = substring_index(
            substring_index("_metadata.file_path", "/", -2), "/", 1
        )
        return df.select(
            concat(lit(parent_prefix), dir_name).alias("path"),
            expr("array(*)").alias("cells"),
        )

    def _means(self, feedback_df: DataFrame, signature: str | None) -> DataFrame:
        """Return the means to publish. With a signature, they are computed and sorted once, then cached."""
        if signature is None:
            return early_means(feedback_df)
        if signature not in self._kept_means:
            self._kept_means = {
                signature: checkpoint(layouts.sort_means(early_means(feedback_df)))
            }
        return self._kept_means[signature]

    def _stage(
        self,
        news_df: DataFrame,
        feedback_df: DataFrame,
        feedback_signature: str | None,
        path: str,
    ) -> None:
        # Materialize the news so that each of the passes below doesn't recompute its joins and shuffles.
        news_df = materialize(news_df.select(*_USED_COLUMNS))

        def write_counts_and_matrices() -> None:
            write_word_counts(news_df, path)
            topic_counts_df = layouts.read_counts_by_topic(
                self.spark, f"{path}/per_topic"
            )
            write_matrices(
                cooccurrence_matrix(news_df, vocabulary(topic_counts_df)),
                f"{path}/matrices",
            )

        steps = [
            write_counts_and_matrices,
            lambda: layouts.write_means(
                self._means(feedback_df, feedback_signature),
                f"{path}/means",
                values_only=True,
            ),
            lambda: layouts.write_sentiment_summary(
                sentiment_summary(news_df), f"{path}/sentiment"
            ),
        ]
        run_concurrently(self.spark, steps)
        staging_dir = FileSystemDirectory(self.spark, path)
        moves = {
            target_path + part.removeprefix(source_path): part
            for source_path, target_path in _iter_publish_paths(staging_dir)
            for part in staging_dir.find(
                re.sub(r"([{},])", r"\\\1", source_path) + "/part-*"
            )
        }
        staging_dir.create_text(_MOVES_MANIFEST, json.dumps(moves))
        self._own_parts.update(moves)


def _iter_publish_paths(staging_dir: FileSystemDirectory) -> Iterator[tuple[str, str]]:
    """Yield (source path, target path) for each staged result."""
    for field in TEXT_FIELDS:
        yield f"total/field={field}", f"task1/total_{field}_word_counts.csv"
        for group in ("per_date", "per_topic"):
            yield f"{group}/field={field}", f"task1/{group}_word_counts_{field}.csv"
    for partition_path in staging_dir.find("means/platform=*/horizon=*"):
        platform, horizon = _encode_partition_values(partition_path)
        yield partition_path, f"{platform}__{horizon}.csv"
    yield "sentiment", "task3/topic_sentiment_summary.csv"
    for partition_path in staging_dir.find("matrices/field=*/topic=*"):
        field, topic = _encode_partition_values(partition_path)
        yield partition_path, f"task4/co_occurrence_matrix_{topic}_{field.capitalize()}.csv"


def _encode_partition_values(partition_path: str) -> Iterator[str]:
    """Yield the values in a partition path, percent-encoding everything except ASCII letters and digits."""
    for value in re.findall(r"=([^/]*)", partition_path):
        decoded = "" if value == _HIVE_DEFAULT_PARTITION else unquote(value)
        yield re.sub(
            rb"[^A-Za-z0-9]", lambda match: b"%%%02X" % ord(match[0]), decoded.encode()
        ).decode()


def _strip_field_from_path(path: str) -> str:
    """Remove the field name, giving a grouping key for a result's title and headline files, which share a schema."""
    return re.sub("|".join(TEXT_FIELDS), "", path)


def _parent_dirs(parts: Iterable[str]) -> list[str]:
    return sorted({part.rpartition("/")[0] for part in parts})
