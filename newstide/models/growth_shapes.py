"""K-means clustering of popularity growth curves into typical shapes, such as early spikes or gradual growth."""

from dataclasses import dataclass
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import aggregate, broadcast, col, count, lit, sqrt, zip_with

from newstide.operators.series import SERIES_KEY, merge_duplicate_series
from newstide.schemas import SLICE_COLUMNS, SLICES_PER_HOUR
from newstide.session import checkpoint, run_concurrently

HOUR_END_COLUMNS = SLICE_COLUMNS[SLICES_PER_HOUR - 1 :: SLICES_PER_HOUR]


@dataclass(frozen=True)
class Clusters:
    """Clustering result.

    ``means`` holds the centroids (cluster, n_series, mean_shape) and ``members`` holds the cluster
    assignments (id_link, platform, cluster, distance).
    """

    means: DataFrame
    members: DataFrame


def compute_growth_shapes(feedback: DataFrame, min_final: int = 10) -> DataFrame:
    """Return each series' ``shape``: the fraction of its final popularity reached by the end of each hour.

    Series whose final popularity is below ``min_final`` are dropped.
    """
    final_col = HOUR_END_COLUMNS[-1]
    fractions_sql = ", ".join(
        f"least(greatest({name}, 0) / {final_col}, 1)" for name in HOUR_END_COLUMNS
    )
    series = merge_duplicate_series(feedback, HOUR_END_COLUMNS).filter(
        col(final_col) >= max(min_final, 1)
    )
    return series.selectExpr(*SERIES_KEY, f"array({fractions_sql}) AS shape")


def cluster_shapes(series: DataFrame, k: int = 4, n_runs: int = 4) -> Clusters:
    """Group growth shapes into at most ``k`` clusters and compute each shape's distance to its centroid.

    K-means can converge to a poor local optimum, so the lowest-cost model of ``n_runs`` runs is used.
    """
    series = checkpoint(series).withColumn("features", array_to_vector(col("shape")))
    if series.isEmpty():
        assigned = series.withColumn("cluster", lit(0))
    else:
        options = {"k": k, "maxIter": 100, "tol": 2e-3, "predictionCol": "cluster"}
        fit_tasks = [
            partial(KMeans(seed=seed, **options).fit, series) for seed in range(n_runs)
        ]
        models = run_concurrently(series.sparkSession, fit_tasks)
        assigned = min(models, key=lambda model: model.summary.trainingCost).transform(
            series
        )
    mean_shape = vector_to_array(Summarizer.mean(col("features"))).alias("mean_shape")
    centroids = checkpoint(
        assigned.groupBy("cluster").agg(count("*").alias("n_series"), mean_shape)
    )
    squared_diffs = zip_with(
        "shape", "mean_shape", lambda x, mean: (x - mean) * (x - mean)
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    # Safe to broadcast: there are at most k centroids.
    members = assigned.join(broadcast(centroids), "cluster")
    return Clusters(
        centroids, members.select(*SERIES_KEY, "cluster", distance.alias("distance"))
    )
