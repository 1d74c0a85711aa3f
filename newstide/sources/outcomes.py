"""Validation outcomes for raw CSV records. Each record is assigned the first one that applies."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, when

UNKNOWN_FILE = "unknown_file"
HEADER = "header"
WRONG_WIDTH = "wrong_width"
BAD_ID = "bad_id"
BAD_VALUE = "bad_value"
CLEAN = "clean"


def is_accepted() -> Column:
    """Match validated records that are loaded, including those with unparseable values set to null."""
    return col("reason").isNull()


def is_rejected() -> Column:
    """Match validated records that should be quarantined."""
    return col("reason") != HEADER


def classify_outcome(has_bad_value: Column) -> Column:
    return coalesce("reason", when(has_bad_value, BAD_VALUE).otherwise(CLEAN))
