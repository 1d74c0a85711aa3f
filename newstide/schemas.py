"""Input table schemas and related layout constants."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Maps each social platform to the news column that holds an item's final popularity on it.
PLATFORM_COLUMNS = {
    "Facebook": "facebook",
    "GooglePlus": "google_plus",
    "LinkedIn": "linkedin",
}
PLATFORMS = tuple(PLATFORM_COLUMNS)
TEXT_FIELDS = ("title", "headline")

# Popularity is tracked for two days after publication, in 20-minute time slices.
SLICE_MINUTES = 20
SLICES_PER_HOUR = 3
SLICES_PER_DAY = 72
SLICE_COUNT = 144
SLICE_COLUMNS = tuple(f"ts{number}" for number in range(1, SLICE_COUNT + 1))
NOT_OBSERVED = -1


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


NEWS_SCHEMA = _build_schema(
    id_link=LongType(),
    title=StringType(),
    headline=StringType(),
    source=StringType(),
    topic=StringType(),
    publish_date=TimestampNTZType(),
    sentiment_title=DoubleType(),
    sentiment_headline=DoubleType(),
    facebook=LongType(),
    google_plus=LongType(),
    linkedin=LongType(),
)
NEWS_COLUMNS = tuple(NEWS_SCHEMA.names)

NEWS_FEED_SCHEMA = _build_schema(
    delivery_id=LongType(),
    revised_at=TimestampNTZType(),
    received_at=TimestampNTZType(),
    retracted=BooleanType(),
    **{field.name: field.dataType for field in NEWS_SCHEMA},
)

FEEDBACK_SCHEMA = _build_schema(
    id_link=LongType(),
    platform=StringType(),
    topic=StringType(),
    **dict.fromkeys(SLICE_COLUMNS, LongType()),
)

FEEDBACK_READINGS_SCHEMA = _build_schema(
    reading_id=LongType(),
    id_link=LongType(),
    platform=StringType(),
    read_at=TimestampNTZType(),
    received_at=TimestampNTZType(),
    popularity=LongType(),
)

TABLE_SCHEMAS = {
    "news": NEWS_SCHEMA,
    "news_feed": NEWS_FEED_SCHEMA,
    "feedback": FEEDBACK_SCHEMA,
    "feedback_readings": FEEDBACK_READINGS_SCHEMA,
    "news_csv": _build_schema(
        record_id=LongType(), file_path=StringType(), record_text=StringType()
    ),
    "feedback_csv": _build_schema(
        line_id=LongType(), file_path=StringType(), line_text=StringType()
    ),
    "stop_words": _build_schema(word=StringType()),
}
