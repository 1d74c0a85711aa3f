"""Projections, filters and reshaping operations shared across analyses."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, sequence, struct

from newstide.functions.arrays import ColumnOrName, as_column
from newstide.schemas import PLATFORM_COLUMNS, PLATFORMS, TEXT_FIELDS


@dataclass(frozen=True)
class Period:
    """A date range between ``after`` and ``before``, both exclusive."""

    after: date
    before: date

    @property
    def first_day(self) -> date:
        return self.after + timedelta(days=1)

    @property
    def last_day(self) -> date:
        return self.before - timedelta(days=1)

    def holds(self, timestamp: ColumnOrName = "publish_date") -> Column:
        """Return a range predicate on the raw timestamp, not its date, to allow Parquet predicate pushdown."""
        start, end = (
            lit(day).cast("timestamp_ntz") for day in (self.first_day, self.before)
        )
        return (as_column(timestamp) >= start) & (as_column(timestamp) < end)

    def days(self) -> Column:
        """Return all dates in the period as an array column."""
        if self.first_day > self.last_day:
            return array().cast("array<date>")
        return sequence(lit(self.first_day), lit(self.last_day))


# The date range for which news collection is complete.
STUDY_PERIOD = Period(after=date(2015, 11, 9), before=date(2016, 7, 8))


def project_columns(
    df: DataFrame, columns: Iterable[str | int], **derived: Column
) -> DataFrame:
    """Select columns by name or 0-based index, followed by the ``derived`` columns."""
    names = [
        df.columns[column] if isinstance(column, int) else column for column in columns
    ]
    return df.select(*names, *(value.alias(name) for name, value in derived.items()))


def filter_text_not_null(news: DataFrame, field: str) -> DataFrame:
    return news.filter(col(field).isNotNull())


def filter_topic(df: DataFrame, topic: str) -> DataFrame:
    """Filter to a single topic (case-sensitive)."""
    return df.filter(col("topic") == topic)


def filter_topic_not_null(df: DataFrame) -> DataFrame:
    return df.filter(col("topic").isNotNull())


def filter_date_not_null(news: DataFrame) -> DataFrame:
    return news.filter(col("publish_date").isNotNull())


def filter_day_range(news: DataFrame, period: Period = STUDY_PERIOD) -> DataFrame:
    return news.filter(period.holds())


def filter_value_range(
    df: DataFrame, value: ColumnOrName, low: float, high: float
) -> DataFrame:
    """Filter to rows where ``value`` is between ``low`` and ``high``, inclusive."""
    return df.filter(as_column(value).between(low, high))


def unpivot_text_fields(
    news: DataFrame, fields: Sequence[str] = TEXT_FIELDS
) -> DataFrame:
    """Unpivot the text columns into ``field`` and ``text``, one row per item and field."""
    id_columns = [name for name in news.columns if name not in fields]
    # Unlike DataFrame.unpivot, a generator preserves the input partitioning.
    structs = (
        struct(lit(field).alias("field"), col(field).alias("text")) for field in fields
    )
    return news.select(*id_columns, inline(array(*structs)))


def unpivot_platforms(
    news: DataFrame, platforms: Sequence[str] = PLATFORMS
) -> DataFrame:
    """Unpivot the platform columns into ``platform`` and ``popularity``, one row per item and platform."""
    id_columns = [
        name for name in news.columns if name not in PLATFORM_COLUMNS.values()
    ]
    value_columns = [
        col(PLATFORM_COLUMNS[platform]).alias(platform) for platform in platforms
    ]
    return news.unpivot(id_columns, value_columns, "platform", "popularity")


def filter_known_popularity(
    news: DataFrame, platforms: Sequence[str] = PLATFORMS
) -> DataFrame:
    """Return the ``unpivot_platforms`` rows with an observed popularity, including zero."""
    return unpivot_platforms(news, platforms).filter(col("popularity") >= 0)


def filter_positive_popularity(
    news: DataFrame, platforms: Sequence[str] = PLATFORMS
) -> DataFrame:
    """Return the ``unpivot_platforms`` rows with a popularity greater than 0."""
    return unpivot_platforms(news, platforms).filter(col("popularity") > 0)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns, such as per-topic tables, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)
