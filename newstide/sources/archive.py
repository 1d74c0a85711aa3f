"""Restore CSV files for reprocessing from the raw archive, which stores every record verbatim.

Each file is restored as a partition directory ``file=<original path>``. Its part files, concatenated
in name order, reproduce the original, so large files can be written and read in parallel. The
readers accept both original and restored layouts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, regexp_extract, replace, url_decode, when

from newstide.session import get_shuffle_partitions

_RESTORED_PATH_PATTERN = "/file=([^/]+)/[^/]+$"


def restore_news_files(records: DataFrame, folder: str) -> str:
    """Write (record_id, file_path, record_text) rows as files in a new directory."""
    return _restore_files(records, "record_id", "record_text", folder)


def restore_feedback_files(lines: DataFrame, folder: str) -> str:
    """Write (line_id, file_path, line_text) rows as files in a new directory."""
    return _restore_files(lines, "line_id", "line_text", folder)


def _restore_files(df: DataFrame, order_col: str, text_col: str, folder: str) -> str:
    sort_cols = ["file", order_col]
    df = df.withColumnRenamed("file_path", "file")
    partitioned_df = df.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), *sort_cols
    )
    partitioned_df.sortWithinPartitions(sort_cols).select(
        "file", text_col
    ).write.partitionBy("file").text(folder)
    return folder


def original_file_path() -> Column:
    """Return the original path of each row's source file. Only valid on a file scan."""
    path = _decode_path(col("_metadata.file_path"))
    partition_value = regexp_extract(path, _RESTORED_PATH_PATTERN, 1)
    return when(partition_value == "", path).otherwise(_decode_path(partition_value))


def _decode_path(encoded_path: Column) -> Column:
    return url_decode(replace(encoded_path, lit("+"), lit("%2B")))
