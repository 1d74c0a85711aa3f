"""Helpers that force small test inputs through the code paths used for very large data."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from newstide.graph import word_graph
from newstide.operators import joins

_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def large_data_paths(spark: SparkSession) -> Iterator[None]:
    """Disable size-based broadcasts, treat keys with a few rows as hot, and split groups across blocks."""
    with settings(spark, _SETTINGS), pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
        monkeypatch.setattr(joins, "ROWS_PER_TASK", 5)
        monkeypatch.setattr(word_graph, "EDGES_PER_TASK", 20)
        yield
