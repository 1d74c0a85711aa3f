"""Calendar fields and arithmetic for ``timestamp_ntz`` columns, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    expr,
    get,
    hour,
    lit,
    pmod,
    trunc,
    unix_date,
)

from newstide.functions.arrays import ColumnOrName, as_column

WEEKDAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def publish_day(timestamp: ColumnOrName = "publish_date") -> Column:
    return as_column(timestamp).cast("date")


def publish_month(timestamp: ColumnOrName = "publish_date") -> Column:
    """Return the first day of the month."""
    return trunc(publish_day(timestamp), "month")


def publish_hour(timestamp: ColumnOrName = "publish_date") -> Column:
    """Return the hour of the day, from 0 to 23."""
    return hour(timestamp)


def publish_weekday(timestamp: ColumnOrName = "publish_date") -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(publish_day(timestamp)) + 1


def weekday_name(weekday: ColumnOrName) -> Column:
    return get(lit(list(WEEKDAY_NAMES)), as_column(weekday) - 1)


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def epoch_micros(timestamp: ColumnOrName) -> Column:
    """Return the microseconds since 1970-01-01 00:00:00, without time zone conversion."""
    day = publish_day(timestamp)
    micros_of_day = (as_column(timestamp) - day.cast("timestamp_ntz")) * 1_000_000
    return unix_date(day) * lit(to_micros(timedelta(days=1))) + micros_of_day.cast(
        "long"
    )


def time_bucket(timestamp: ColumnOrName, width: timedelta) -> Column:
    """Return the index of the fixed-width, epoch-aligned bucket that contains ``timestamp``."""
    timestamp_micros = epoch_micros(timestamp)
    width_micros = lit(to_micros(width))
    return call_function(
        "div", timestamp_micros - pmod(timestamp_micros, width_micros), width_micros
    )


def time_bucket_start(bucket: ColumnOrName, width: timedelta) -> Column:
    """Return the start timestamp for a ``time_bucket`` index."""
    return expr("TIMESTAMP_NTZ '1970-01-01'") + lit(width) * as_column(bucket)
