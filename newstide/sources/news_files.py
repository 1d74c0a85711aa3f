"""Read raw news CSV files: eleven fields, quotes escaped by doubling, and multiline quoted values.

Fields are read as strings and cast afterwards, so a bad value becomes null and its record is kept.
Header rows are detected by their first field, so they are optional and may appear anywhere.
"""

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import coalesce, col, from_csv, lit, struct, to_csv, when
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import DoubleType, LongType, TimestampNTZType

from newstide.functions.parsing import clock_time, decimal_number, whole_number
from newstide.schemas import NEWS_SCHEMA, NEWS_COLUMNS
from newstide.sources import outcomes
from newstide.sources.archive import original_file_path
from newstide.sources.csv_files import CSV_DIALECT

ID_HEADER = "IDLink"

# With an all-string schema, a record is malformed if and only if its field count is wrong.
_CORRUPT_RECORD_COLUMN = "misshapen"
_RAW_SCHEMA = ", ".join(
    f"{name} string" for name in (*NEWS_COLUMNS, _CORRUPT_RECORD_COLUMN)
)
_FILE_OPTIONS = {**CSV_DIALECT, "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN}
_RECORD_OPTIONS = {
    key: value for key, value in _FILE_OPTIONS.items() if key != "lineSep"
}
_PARSERS = {
    LongType(): whole_number,
    DoubleType(): decimal_number,
    TimestampNTZType(): clock_time,
}


def scan_records(
    reader: DataFrameReader | DataStreamReader, input_dir: str, pattern: str = "*"
) -> DataFrame:
    """Read and validate all files under ``input_dir`` whose names match the glob ``pattern``."""
    reader = reader.schema(_RAW_SCHEMA).options(**_FILE_OPTIONS)
    raw_df = reader.csv(
        input_dir, multiLine=True, recursiveFileLookup=True, pathGlobFilter=pattern
    )
    return _validate_records(raw_df.withColumn("file_path", original_file_path()))


def parse_archived_records(archive_df: DataFrame) -> DataFrame:
    """Parse and validate archived (file_path, record_text) rows without restoring them to files."""
    fields = from_csv("record_text", _RAW_SCHEMA, _RECORD_OPTIONS).alias("fields")
    raw_df = (
        archive_df.select("file_path", "record_text", fields)
        .select("*", "fields.*")
        .drop("fields")
    )
    corrupt_record = when(col("record_text") == "", "").otherwise(
        col(_CORRUPT_RECORD_COLUMN)
    )
    return _validate_records(
        raw_df.withColumn(_CORRUPT_RECORD_COLUMN, corrupt_record).drop("record_text")
    )


def _validate_records(raw_df: DataFrame) -> DataFrame:
    """Add a skip ``reason`` column, which is null for accepted records."""
    reason = (
        when(col("id_link") == ID_HEADER, outcomes.HEADER)
        .when(col(_CORRUPT_RECORD_COLUMN).isNotNull(), outcomes.WRONG_WIDTH)
        .when(whole_number("id_link").isNull(), outcomes.BAD_ID)
    )
    return raw_df.withColumn("reason", reason)


def _build_cast_expressions() -> dict[str, Column]:
    return {
        field.name: _PARSERS[field.dataType](field.name)
        for field in NEWS_SCHEMA
        if field.dataType in _PARSERS
    }


def cast_columns(raw_df: DataFrame) -> DataFrame:
    """Select the eleven news columns and cast them from strings to their schema types."""
    return raw_df.select(*NEWS_COLUMNS).withColumns(_build_cast_expressions())


def select_accepted(validated_df: DataFrame) -> DataFrame:
    """Return one typed news row per accepted record. Records and ids are not deduplicated."""
    return cast_columns(validated_df.filter(outcomes.is_accepted()))


def cast_with_raw_record(validated_df: DataFrame) -> DataFrame:
    """Cast the news columns and keep the raw CSV text in a ``record`` column."""
    raw_record = coalesce(
        _CORRUPT_RECORD_COLUMN, to_csv(struct(*NEWS_COLUMNS), _RECORD_OPTIONS)
    )
    return validated_df.withColumns({"record": raw_record, **_build_cast_expressions()})


def count_outcomes(validated_df: DataFrame) -> DataFrame:
    """Count records per file and outcome."""
    has_bad_value = lit(False)
    for name, parsed_value in _build_cast_expressions().items():
        has_bad_value |= col(name).isNotNull() & parsed_value.isNull()
    return validated_df.groupBy(
        "file_path", outcomes.classify_outcome(has_bad_value).alias("outcome")
    ).count()


def scan_news_csv(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """Read typed news rows from one CSV file, or from all matching files under a directory."""
    return select_accepted(scan_records(spark.read, path, pattern))
