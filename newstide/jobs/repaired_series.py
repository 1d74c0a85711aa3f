"""Persistent table of repaired popularity series and quarantined records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from newstide.operators.repair import repair_series
from newstide.operators.series import SERIES_KEY
from newstide.sources.stored import StoredTable

_SCHEMA = (
    "id_link bigint, platform string, slices array<double>, n_raised int, n_filled int, "
    "reason string, quarantined boolean"
)


class RepairedSeries:
    """Stores repaired and quarantined series as two partitions of one write, so both always come from the same run."""

    def __init__(self, spark: SparkSession, table_dir: str):
        self._table = StoredTable(
            spark, table_dir, _SCHEMA, partition_by=["quarantined"]
        )

    def rebuild(self, feedback_df: DataFrame) -> None:
        self._table.replace(
            repair_series(feedback_df).withColumn(
                "quarantined", col("reason").isNotNull()
            )
        )

    def read(self) -> DataFrame:
        return (
            self._table.read().filter(~col("quarantined")).drop("reason", "quarantined")
        )

    def quarantine(self) -> DataFrame:
        return self._table.read().filter("quarantined").select(*SERIES_KEY, "reason")
