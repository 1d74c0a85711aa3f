"""Strict parsers for raw CSV fields. Values that cannot be parsed exactly become null instead of raising."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, length, regexp_extract, regexp_replace, when

from newstide.functions.arrays import ColumnOrName, as_column
from newstide.functions.scores import finite_or_null

# Capture groups: integer part, fractional part, exponent.
_NUMBER_PATTERN = r"\A\s*[+-]?(?=\.?\d)(\d*)\.?(\d*)(?:[eE]([+-]?\d+))?\s*\z"
_INTEGER_PATTERN = r"\A-?\d{1,18}\z"
_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def whole_number(text: ColumnOrName) -> Column:
    """Parse a 64-bit integer, also accepting forms such as ``12.0`` and ``1e+05``.

    The integer check uses the digits, because a double would lose precision on large ids and tiny fractions.
    """
    text = as_column(text)
    integer_part, fractional_part, exponent = (
        regexp_extract(text, _NUMBER_PATTERN, group) for group in (1, 2, 3)
    )
    last_nonzero_pos = length(
        regexp_replace(concat(integer_part, fractional_part), "(?<!0)0+$", "")
    )
    decimal_point_pos = length(integer_part) + when(exponent == "", 0.0).otherwise(
        exponent.try_cast("double")
    )
    return (
        when(text.rlike(_INTEGER_PATTERN), text.try_cast("long"))
        .when(~text.rlike(_NUMBER_PATTERN), None)
        .when(last_nonzero_pos == 0, 0)
        .when(
            last_nonzero_pos <= decimal_point_pos,
            text.try_cast("decimal(38,0)").try_cast("long"),
        )
    )


def decimal_number(text: ColumnOrName) -> Column:
    """Parse a finite double in decimal or scientific notation."""
    text = as_column(text)
    return when(text.rlike(_NUMBER_PATTERN), finite_or_null(text.try_cast("double")))


def clock_time(text: ColumnOrName) -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss`` timestamp as ``timestamp_ntz``."""
    text = as_column(text)
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))
