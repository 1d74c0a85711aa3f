"""Approximate queries that use fixed-size sketches with known error bounds."""

from pyspark.sql import DataFrame, SparkSession

from newstide.operators import sketches
from newstide.session import create_scratch_dir
from newstide.sources.stored import StoredTable
from newstide.sources.tables import read_table

_SKETCH_SCHEMA = (
    "field string, topic string, period string, n_tokens bigint, sketch binary"
)


def approx_vocabulary_size(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store monthly sketches and use them to estimate distinct word counts per topic and overall."""
    table = StoredTable(
        spark,
        output or create_scratch_dir(spark, "vocabulary_sketches"),
        _SKETCH_SCHEMA,
    )
    table.replace(
        sketches.build_vocabulary_sketches(
            read_table(spark, data_dir, "news", spread=True)
        )
    )
    return sketches.estimate_vocabulary_size(table.read())


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the words that make up at least 0.2% of a topic's tokens, using bounded memory."""
    return sketches.find_heavy_hitters(read_table(spark, data_dir, "news", spread=True))


def approx_popularity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate popularity quartiles and tail percentiles for each time slice since publication."""
    return sketches.estimate_level_quantiles(
        read_table(spark, data_dir, "feedback", spread=True)
    )
