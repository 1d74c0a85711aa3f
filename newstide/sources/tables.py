"""Readers for the Parquet input tables, each stored as ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from newstide.schemas import TABLE_SCHEMAS
from newstide.sources.filesystem import FileSystemDirectory

ROW_GROUP_BYTES = 128 << 20
MIN_REPARTITION_BYTES = 1 << 18
MAX_STOP_WORDS = 100_000

# Hash partitioning on a unique id distributes rows evenly and avoids the sort that round-robin needs.
_ROW_ID_COLUMNS = {
    "news": ["id_link"],
    "news_csv": ["record_id"],
    "feedback_csv": ["line_id"],
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read a table with its declared schema.

    A scan cannot split a Parquet row group, so a small table may use only one core. Callers with
    expensive per-row work can set ``spread`` to repartition such a table across all cores. A
    table that is already large enough to use all cores is never shuffled.
    """
    path = table_path(data_dir, name)
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)
    num_cores = spark.sparkContext.defaultParallelism
    if spread and len(df.inputFiles()) < num_cores:
        if (
            MIN_REPARTITION_BYTES
            < FileSystemDirectory(spark, path).size()
            < num_cores * ROW_GROUP_BYTES // 2
        ):
            return df.repartition(num_cores, *_ROW_ID_COLUMNS.get(name, []))
    return df


def read_stop_words(spark: SparkSession, data_dir: str) -> list[str]:
    """Return the sorted stop words. They are inlined in expressions, so an oversized list is an error."""
    rows = read_table(spark, data_dir, "stop_words").take(MAX_STOP_WORDS + 1)
    if len(rows) > MAX_STOP_WORDS:
        raise ValueError(f"the stop list has more than {MAX_STOP_WORDS} words")
    return sorted(row.word for row in rows)
