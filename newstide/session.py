"""Spark session configuration and the shared directory for intermediate results."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from newstide.sources.filesystem import FileSystemDirectory

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

RUNTIME_DEFAULTS = {
    # HotSpot won't JIT-compile larger methods, so sums over many slices would run interpreted.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Text and time series compress well but are CPU-heavy, so even small shuffles need all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Optimize skewed joins even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A few thousand sketches fit in a task; the default falls back to sorting at 128 groups.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
}


def build_session(
    app_name: str = "newstide", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with library defaults. Master and resources come from ``spark-submit``."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(map=dict(settings or {}))
    )
    spark = builder.getOrCreate()
    _set_missing_conf(spark, {**RUNTIME_DEFAULTS, **get_parallelism_defaults(spark)})
    return spark


@contextmanager
def temporary_defaults(
    spark: SparkSession, values: Mapping[str, str]
) -> Iterator[None]:
    """Apply the config ``values`` within the ``with`` block, skipping keys that are already set."""
    added_keys = _set_missing_conf(spark, values)
    try:
        yield
    finally:
        for key in added_keys:
            spark.conf.unset(key)


def _set_missing_conf(spark: SparkSession, values: Mapping[str, str]) -> list[str]:
    missing_keys = [key for key in values if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, values[key])
    return missing_keys


def get_parallelism_defaults(spark: SparkSession) -> dict[str, str]:
    """Return settings for one task per core, which is enough for file listing and local shuffles."""
    conf_keys = ["spark.sql.sources.parallelPartitionDiscovery.parallelism"]
    if _is_local_mode(spark):
        conf_keys.append("spark.sql.shuffle.partitions")
    return dict.fromkeys(conf_keys, str(spark.sparkContext.defaultParallelism))


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a session on a single machine may leave the setting out and use a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if checkpoint_dir is None and not _is_local_mode(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="newstide-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create a scratch directory under the shared directory. It is deleted on application exit."""
    return FileSystemDirectory(spark, get_shared_dir(spark)).make_temporary(
        f"{prefix}-{uuid.uuid4().hex}"
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, so it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back, so the optimizer has accurate size statistics.

    A ``checkpoint`` inherits the size estimate of its plan. Iterative self-joins square that
    estimate on every iteration, until computing it stalls the job.
    """
    path = f"{create_scratch_dir(df.sparkSession, 'step')}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, for repartitioning data that is small but CPU-heavy."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_num_partitions(
    spark: SparkSession, total_size: int, max_per_task: int
) -> int:
    """Return enough partitions to stay within ``max_per_task`` each, with at least one per core."""
    return max(
        math.ceil(total_size / max_per_task), spark.sparkContext.defaultParallelism
    )


def run_concurrently[T](
    spark: SparkSession, steps: Sequence[Callable[[], T]]
) -> list[T]:
    """Run independent steps in parallel threads, so their Spark jobs use otherwise idle cores.

    If a step fails, the others still finish before its error is raised.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
