"""Deterministic, bounded samples for model fitting. Results depend only on the data, not on its partitioning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from newstide.llm.workspace import Workspace


def sample_by_hash(df: DataFrame, hash_col: Column, size: int) -> DataFrame:
    """Return the rows whose 64-bit ``hash_col`` is among the ``size`` smallest distinct hashes."""
    with Workspace(df.sparkSession, "sample") as workspace:
        hashes = workspace.store(df.select(hash_col.alias("draw")).distinct())
        # Hashes are uniformly distributed, so only the low end of their range needs to be collected and sorted.
        fraction = (2 * size + 100) / max(hashes.count(), 1)
        candidates = hashes.filter(col("draw") <= (2 * fraction - 1) * 2.0**63)
        (threshold,) = candidates.orderBy("draw").limit(size).agg(F.max("draw")).first()
    return df.filter(hash_col <= threshold)
