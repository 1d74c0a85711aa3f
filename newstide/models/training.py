"""Shared helpers for supervised models: time-based train/test split, ridge regression and persistence."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, stddev_pop

from newstide.schemas import PLATFORMS
from newstide.sources.stored import VersionedOutput

TRAIN_CUTOFF_DATE = date(2016, 5, 1)
_MAX_ITERATIONS = 40


def is_before_cutoff(cutoff: date = TRAIN_CUTOFF_DATE) -> Column:
    """Return true for items published before ``cutoff``, and false for later or undated items."""
    publish_date = col("publish_date")
    return publish_date.isNotNull() & (publish_date < lit(cutoff).cast("timestamp_ntz"))


def add_platform_interactions(exprs: Sequence[str]) -> list[str]:
    """Return the SQL expressions plus their interaction terms, which allow per-platform coefficients."""
    interactions = [
        f"if(platform = '{name}', {expr}, 0)" for name in PLATFORMS for expr in exprs
    ]
    return [*exprs, *interactions]


def build_feature_vector(exprs: Sequence[str]) -> Column:
    """Build a feature vector from SQL expressions, replacing nulls with 0."""
    values = ", ".join(f"coalesce(double({expr}), 0)" for expr in exprs)
    return array_to_vector(F.expr(f"array({values})"))


def fit_ridge(
    examples: DataFrame,
    l2_penalty: float,
    features_col: str = "features",
    prediction_col: str = "predicted",
) -> Transformer:
    """Fit a ridge regression on ``actual``, minimizing squared error plus ``l2_penalty`` times the squared coefficients.

    The penalty doesn't scale with the number of examples, so it matters only where data is scarce. Spark
    solves the normal equations in a single pass for up to 4,096 features, and uses L-BFGS beyond that.
    If there are no examples, the returned model predicts 0.
    """
    n_examples, label_stddev = examples.agg(count("*"), stddev_pop("actual")).first()
    if n_examples == 0:
        return SQLTransformer(
            statement=f"SELECT *, 0D AS {prediction_col} FROM __THIS__"
        )
    regression = LinearRegression(
        featuresCol=features_col,
        labelCol="actual",
        predictionCol=prediction_col,
        regParam=l2_penalty * label_stddev / n_examples,
        standardization=False,
        maxIter=_MAX_ITERATIONS,
    )
    return regression.fit(examples)


def save_pipeline(spark: SparkSession, model: PipelineModel, path: str) -> None:
    VersionedOutput(spark, path).publish(model.save)


def load_pipeline(spark: SparkSession, path: str) -> PipelineModel:
    return PipelineModel.load(VersionedOutput(spark, path).current())
