"""Predict a series' log popularity after two days from its first hour and its first day."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit, log1p, when

from newstide.models.training import (
    fit_ridge,
    add_platform_interactions,
    build_feature_vector,
)
from newstide.operators.selection import filter_date_not_null
from newstide.operators.series import SERIES_KEY, merge_duplicate_series
from newstide.schemas import SLICE_COLUMNS, SLICES_PER_DAY

# For each prediction, the ages (in slices) at which the running maximum level is used as a feature.
AGES = {"from_hour": (1, 2, 3), "from_day": (3, 12, 36, 60, 72)}
_ALL_AGES = sorted({age for ages in AGES.values() for age in ages})
_L2_PENALTY = 1.0


def build_examples(feedback_df: DataFrame, news_df: DataFrame) -> DataFrame:
    """Return each series of an item with a publish date, with its early levels and the ``actual`` label if known."""
    final_col = SLICE_COLUMNS[-1]
    level_exprs = [
        f"greatest(-1, {', '.join(SLICE_COLUMNS[: min(age, SLICES_PER_DAY)])}) AS level{age}"
        for age in _ALL_AGES
    ]
    levels_df = feedback_df.selectExpr(*SERIES_KEY, final_col, *level_exprs)
    series_df = merge_duplicate_series(levels_df, levels_df.columns[len(SERIES_KEY) :])
    series_df = series_df.withColumn(
        "actual", when(col(final_col) >= 0, log1p(final_col))
    ).drop(final_col)
    return series_df.join(
        filter_date_not_null(news_df).select("id_link", "publish_date"), "id_link"
    )


def _with_features(examples_df: DataFrame) -> DataFrame:
    features = {}
    for name, ages in AGES.items():
        templates = (
            "ln(1 + greatest(level{}, 0))",
            "int(level{} < 0)",
            "int(level{} = 0)",
        )
        terms = ["1", *(template.format(age) for age in ages for template in templates)]
        features[f"{name}_features"] = build_feature_vector(
            add_platform_interactions(terms)
        )
    return examples_df.withColumns(features)


def train(examples_df: DataFrame) -> PipelineModel:
    """Fit one ridge regression per horizon on the rows from ``build_examples`` that have an ``actual``."""
    features_df = _with_features(examples_df)
    return PipelineModel(
        [fit_ridge(features_df, _L2_PENALTY, f"{name}_features", name) for name in AGES]
    )


def predict(model: PipelineModel, examples_df: DataFrame) -> DataFrame:
    predictions = (greatest(name, lit(0.0)).alias(name) for name in AGES)
    return model.transform(_with_features(examples_df)).select(
        *SERIES_KEY, "actual", *predictions
    )
