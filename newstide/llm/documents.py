"""Keys for joining results back to their source documents.

A document table has an integer ``doc_id``, a ``text`` and any other columns. Ids should be unique, but no
operator relies on that: rows are identified by a composite key of the id and a hash of the text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

KEY = ["id_key", "text_key"]
_NULL_ID_SENTINEL = -(1 << 63)


def key_columns() -> list[Column]:
    """Return the two non-null long columns that make up ``KEY``."""
    return [
        coalesce(col("doc_id").cast("long"), lit(_NULL_ID_SENTINEL)).alias("id_key"),
        xxhash64("text").alias("text_key"),
    ]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only ``KEY``, ``doc_id`` and ``text``."""
    return docs.select(*key_columns(), col("doc_id").cast("long"), "text")


def select_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select ``KEY`` and nest the input columns in a ``row`` struct so they can't collide with internal ones."""
    return docs.select(*key_columns(), struct("*").alias("row"))
