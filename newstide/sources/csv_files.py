"""Write CSV outputs as directories of part files, and read them back losslessly.

Reading the part files in name order returns the rows in the order they were written.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat_ws,
    lit,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    when,
)
from pyspark.sql.types import StructType

# Quotes are escaped by doubling, backslashes and NUL are literal, and whitespace is preserved. An
# explicit line separator stops the parser from normalizing carriage returns inside quoted values.
CSV_DIALECT = {
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(
    rows: DataFrame,
    path: str,
    header: bool = True,
    partition_by: Sequence[str] = (),
    empty: str = '""',
) -> None:
    """Write a new CSV directory, encoding nulls as empty fields and empty strings as ``empty``."""
    timestamp_cols = [name for name, dtype in rows.dtypes if dtype == "timestamp_ntz"]
    formatted_df = rows.withColumns(
        {name: col(name).cast("string") for name in timestamp_cols}
    )
    writer = formatted_df.write.partitionBy(*partition_by).options(**CSV_DIALECT)
    writer.csv(path, header=header, emptyValue=empty)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str, header: bool = True
) -> DataFrame:
    """Read a directory written by ``write_csv``, round-tripping all values exactly."""
    # The reader converts any value equal to nullValue to null. With a random sentinel, only
    # unquoted empty fields become null, and "", NA, null and \N all remain strings.
    reader = spark.read.schema(schema).options(
        **CSV_DIALECT, nullValue=uuid.uuid4().hex
    )
    return reader.csv(path, header=header, multiLine=True)


def write_matrices(cells_df: DataFrame, path: str) -> None:
    """Write one square CSV matrix per field and topic, with words as row and column labels.

    ``cells_df`` holds (field, topic, rank1, word1, rank2, word2, count) for every cell. Each matrix
    has its own header, so lines are built as strings, which lets a single job write all matrices.
    Words contain only letters, digits and underscores, and need no quoting.
    """
    sorted_cells = sort_array(collect_list(struct("rank2", "word2", "count")))
    matrix_rows_df = cells_df.groupBy("field", "topic", "rank1", "word1").agg(
        sorted_cells.alias("cells")
    )
    header = concat_ws(",", lit(""), "cells.word2")
    data_line = concat_ws(",", "word1", col("cells.count").cast("array<string>"))
    lines = when(col("rank1") == 1, array(header, data_line)).otherwise(
        array(data_line)
    )
    (
        matrix_rows_df.select(
            "field", "topic", "rank1", posexplode(lines).alias("at", "line")
        )
        .repartition("field", "topic")
        .sortWithinPartitions("field", "topic", "rank1", "at")
        .select("field", "topic", "line")
        .write.partitionBy("field", "topic")
        .csv(path, sep="\t", lineSep="\n")
    )


def read_matrix_rows(spark: SparkSession, path: str) -> DataFrame:
    """Read the data rows written by ``write_matrices`` as (field, topic, word, counts)."""
    lines_df = spark.read.csv(
        path, "value string, field string, topic string", sep="\t"
    )
    cells = split("value", ",")
    return lines_df.filter(~col("value").startswith(",")).select(
        "field",
        coalesce("topic", lit("")).alias("topic"),
        cells[0].alias("word"),
        F.slice(cells, 2, size(cells)).cast("array<bigint>").alias("counts"),
    )
