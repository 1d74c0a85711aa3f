"""Read raw ``<Platform>_<Topic>.csv`` feedback files, with an item id and popularity series per line.

Platform and topic appear only in the file name, and the number of slices only in the header.
Files with different column counts are therefore read together as plain text, which also lets Spark
split a large file across tasks.
"""

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_remove,
    col,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    octet_length,
    regexp_extract,
    replace,
    size,
    struct,
    substring_index,
    transform,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from newstide.functions.parsing import whole_number
from newstide.operators.joins import join_summary
from newstide.schemas import PLATFORMS
from newstide.session import checkpoint
from newstide.sources import outcomes
from newstide.sources.archive import original_file_path

_FILE_NAME_PATTERN = r"(?:\A|/)([A-Za-z]+)_([A-Za-z]+)\.csv\z"

SummaryFn = Callable[[DataFrame], DataFrame]


def _keep_full_series(lines: DataFrame) -> DataFrame:
    return lines


def _extract_platform() -> Column:
    return regexp_extract("file_path", _FILE_NAME_PATTERN, 1)


def _extract_topic() -> Column:
    return lower(regexp_extract("file_path", _FILE_NAME_PATTERN, 2))


def scan_text(reader: DataFrameReader | DataStreamReader, input_dir: str) -> DataFrame:
    """Read the lines of all files under ``input_dir``, with their file path and input split."""
    split = struct("_metadata.file_name", "_metadata.file_block_start")
    return reader.text(input_dir, recursiveFileLookup=True).select(
        original_file_path().alias("file_path"),
        split.alias("split"),
        col("value").alias("line_text"),
    )


def add_line_ids(text_df: DataFrame) -> DataFrame:
    """Convert ``scan_text`` output to (file_path, line_id, line_text), with ids increasing per file.

    Ids depend on the input splits, so they are stable only once materialized or within a micro-batch.
    """
    line_id = struct("split", monotonically_increasing_id().alias("row"))
    return text_df.select("file_path", line_id.alias("line_id"), "line_text")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into ``id_link``, ``n_cells`` (the field count after the id) and ``slices``."""
    comma_count = octet_length("line_text") - octet_length(
        replace("line_text", lit(","))
    )
    id_link = whole_number(substring_index("line_text", ",", 1))
    return lines.withColumns({"id_link": id_link, "n_cells": comma_count}).withColumn(
        "slices", _levels()
    )


def _split_cells() -> Column:
    return F.slice(F.split("line_text", ","), 2, col("n_cells"))


def _levels() -> Column:
    # Fast path: nearly all lines contain only plain integers, where one array cast is much faster.
    needs_slow_path = col("line_text").rlike("[^0123456789,-]")
    parsed_cells = transform(_split_cells(), lambda cell: whole_number(cell))
    return when(needs_slow_path, parsed_cells).otherwise(
        _split_cells().try_cast("array<bigint>")
    )


def scan_lines(
    spark: SparkSession,
    input_dir: str,
    platforms: Collection[str] = PLATFORMS,
    topics: Collection[str] | None = None,
    summarize: SummaryFn = _keep_full_series,
) -> DataFrame:
    """Parse and checkpoint the requested files in a single scan. Other files are never opened.

    The raw text is dropped and ``summarize`` is applied to ``slices`` before checkpointing. Topics
    are case-insensitive and default to all. Duplicate topics are read only once.
    """
    file_filter = _extract_platform().isin(*platforms)
    if topics is not None:
        file_filter &= _extract_topic().isin([topic.lower() for topic in topics])
    lines = parse_lines(
        add_line_ids(scan_text(spark.read, input_dir).filter(file_filter))
    )
    return checkpoint(summarize(lines.drop("line_text")))


def get_file_metadata(lines: DataFrame) -> DataFrame:
    """Return each file's header line id, ``n_slices``, and the platform and topic from its name."""
    files_df = lines.groupBy("file_path").agg(
        F.min("line_id").alias("header_id"),
        min_by("n_cells", "line_id").alias("n_slices"),
    )
    return files_df.withColumns(
        {"platform": _extract_platform(), "topic": _extract_topic()}
    )


def validate_lines(
    lines: DataFrame, platforms: Collection[str] = PLATFORMS
) -> DataFrame:
    """Join parsed lines to their file metadata and add a skip ``reason``, null for accepted lines."""
    reason = (
        when(~col("platform").isin(*platforms), outcomes.UNKNOWN_FILE)
        .when(col("line_id") == col("header_id"), outcomes.HEADER)
        .when(col("n_cells") != col("n_slices"), outcomes.WRONG_WIDTH)
        .when(col("id_link").isNull(), outcomes.BAD_ID)
    )
    return join_summary(lines, get_file_metadata(lines), ["file_path"]).withColumn(
        "reason", reason
    )


def select_accepted(validated_df: DataFrame) -> DataFrame:
    """Return accepted lines as packed series with file path and line id. Unparseable values are null."""
    key_cols = ["platform", "topic", "id_link", "n_slices"]
    other_cols = validated_df.drop(
        *key_cols, "line_text", "n_cells", "header_id", "reason"
    ).columns
    return validated_df.filter(outcomes.is_accepted()).select(*key_cols, *other_cols)


def count_outcomes(validated_df: DataFrame) -> DataFrame:
    """Count lines per file and outcome."""
    has_bad_value = size(array_remove(_split_cells(), "")) > size(
        array_compact(_levels())
    )
    return validated_df.groupBy(
        "file_path", outcomes.classify_outcome(has_bad_value).alias("outcome")
    ).count()


def scan_feedback_fileset(
    spark: SparkSession,
    input_dir: str,
    platforms: Collection[str] = PLATFORMS,
    topics: Collection[str] | None = None,
    summarize: SummaryFn = _keep_full_series,
) -> DataFrame:
    """Read the requested files under ``input_dir`` as packed series, applying ``summarize`` to each."""
    lines = scan_lines(spark, input_dir, platforms, topics, summarize)
    return select_accepted(validate_lines(lines, platforms)).drop(
        "file_path", "line_id"
    )


def scan_feedback_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read one feedback file of any name as (id_link, ts1, ts2, ...), one column per header field."""
    lines = checkpoint(
        parse_lines(add_line_ids(scan_text(spark.read, path))).drop("line_text")
    )
    metadata_rows = get_file_metadata(lines).take(2)
    if len(metadata_rows) != 1:
        raise ValueError(f"{path} is not a single file with a header")
    (metadata,) = metadata_rows
    slice_exprs = (f"slices[{i}] AS ts{i + 1}" for i in range(metadata.n_slices))
    return select_accepted(validate_lines(lines, [metadata.platform])).selectExpr(
        "id_link", *slice_exprs
    )
