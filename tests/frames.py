"""Helpers for building small DataFrames and files, and for reading output files without Spark."""

import csv
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from newstide.schemas import NEWS_SCHEMA


def create_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Sequence | dict]
) -> DataFrame:
    """Create a DataFrame from tuples or dictionaries. Columns missing from a dictionary are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_news_df(spark: SparkSession, *items: dict, **defaults: object) -> DataFrame:
    """Create a news DataFrame with ids starting at 1. Unset columns use ``defaults``, or else null."""
    indexed_items = enumerate(items, start=1)
    return create_df(
        spark,
        NEWS_SCHEMA,
        [{"id_link": id_link, **defaults, **item} for id_link, item in indexed_items],
    )


def evaluate_expression(
    spark: SparkSession, expression: Column, values: Iterable, data_type: str = "string"
) -> list:
    """Evaluate an expression over the column ``value`` and return the results in the order of ``values``."""
    df = create_df(spark, f"at int, value {data_type}", enumerate(values)).repartition(
        2
    )
    return [result for _, result in sorted(df.select("at", expression).collect())]


def write_files(folder: Path, files: dict[str, str]) -> str:
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)


def to_local_path(path: str) -> Path:
    return Path(path.removeprefix("file:"))


def read_csv_parts(
    folder: Path, header: bool = True, nulls: bool = False
) -> tuple[set[tuple], list[list[str]]]:
    """Read a folder's CSV part files in name order and return the distinct headers and all data rows."""
    headers, rows = set(), []
    for part_path in sorted(folder.glob("part-*.csv")):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            records = list(
                csv.reader(
                    csv_file, quoting=csv.QUOTE_NOTNULL if nulls else csv.QUOTE_MINIMAL
                )
            )
        if header and records:
            headers.add(tuple(records.pop(0)))
        rows += records
    return headers, rows
