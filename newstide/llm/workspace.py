"""Intermediate tables on shared storage, which truncate lineage and survive executor loss."""

import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from newstide.session import (
    create_scratch_dir,
    get_shuffle_partitions,
    temporary_defaults,
)

_WRITE_CONF = {
    # Shuffle files are no longer needed once a table is written, so free the disk space.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Split skewed join partitions even if the next operator then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Cap the batch size: 10,000 documents per batch wastes memory in the executor and its Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


class Workspace:
    """A new folder under ``spark.checkpoint.dir``.

    It lasts until the application ends or, as a context manager, until the block ends.
    """

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._folder = create_scratch_dir(spark, label)

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *exc_info: object) -> None:
        hadoop_path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        hadoop_path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet and read it back."""
        path = f"{self._folder}/{_generate_step_name()}"
        with temporary_defaults(self._spark, _WRITE_CONF):
            _parquet_writer(df).save(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def store_bucketed(
        self, df: DataFrame, key: str, min_buckets: int = 1
    ) -> DataFrame:
        """Like ``store``, but bucket by ``key`` so a later join or cogroup on it doesn't shuffle these rows."""
        name = _generate_step_name()
        max_buckets = int(
            self._spark.conf.get("spark.sql.sources.bucketing.maxBuckets")
        )
        n_buckets = min(
            max(min_buckets, get_shuffle_partitions(self._spark)), max_buckets
        )
        writer = _parquet_writer(df).bucketBy(n_buckets, key)
        with temporary_defaults(self._spark, _WRITE_CONF):
            writer.saveAsTable(name, path=f"{self._folder}/{name}")
        # The DataFrame retains the file listing and bucket spec, so the external table can be dropped.
        bucketed_df = self._spark.table(name)
        self._spark.sql(f"DROP TABLE {name}")
        return bucketed_df


def _generate_step_name() -> str:
    return f"step_{uuid.uuid4().hex}"


def _parquet_writer(df: DataFrame) -> DataFrameWriter:
    return df.write.format("parquet").option("compression", "zstd")
