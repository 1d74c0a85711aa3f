"""Predict an item's log popularity on each platform from features available at publication time.

Outlets and words have too high a cardinality to get one coefficient each, so they are target-encoded
in lookup tables. Each effect is the mean residual of its items against their platform means, shrunk
towards 0 for small samples. A small ridge regression then combines an item's effects with its topic,
time and sentiment.
"""

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    explode_outer,
    expr,
    greatest,
    lit,
    log1p,
    try_divide,
    when,
)

from newstide.functions.scores import finite_or_null
from newstide.functions.text import word_set
from newstide.functions.times import publish_hour, publish_weekday
from newstide.models.training import (
    fit_ridge,
    add_platform_interactions,
    build_feature_vector,
)
from newstide.operators.joins import join_summary
from newstide.operators.selection import unpivot_platforms, filter_known_popularity
from newstide.schemas import PLATFORM_COLUMNS
from newstide.session import checkpoint

# Smoothing priors: the item count at which an outlet's or a word's observed mean is shrunk by half.
OUTLET_PRIOR, WORD_PRIOR = 3, 20
_TOPIC_HASH_BUCKETS = 128
_L2_PENALTY = 30.0

# Features are scaled so that a single L2 penalty suits all of them.
_FEATURE_EXPRS = [
    *add_platform_interactions(["10", "10 * outlet_effect", "5 * word_effect"]),
    "sin(hour * pi() / 12)",
    "cos(hour * pi() / 12)",
    "int(weekday > 5)",
    "tanh(sentiment_title)",
    "tanh(sentiment_headline)",
]


@dataclass(frozen=True)
class PublicationModel:
    outlets: DataFrame
    words: DataFrame
    regression: PipelineModel

    @classmethod
    def train(cls, news: DataFrame) -> "PublicationModel":
        """Train on items whose popularity is final."""
        items = _with_residual(news)
        outlet_stats = _aggregate_residuals(items, "source")
        items = _with_outlet_effect(items, outlet_stats)
        items = checkpoint(items.withColumn("surplus", expr("surplus - outlet_effect")))
        word_stats = _aggregate_residuals(
            items.withColumn("word", explode("words")), "word"
        )
        examples = checkpoint(
            _build_examples(items, word_stats).filter(col("actual").isNotNull())
        )
        stages = [
            FeatureHasher(
                inputCols=["beat"], outputCol="beats", numFeatures=_TOPIC_HASH_BUCKETS
            ),
            VectorAssembler(inputCols=["terms", "beats"], outputCol="features"),
        ]
        ridge_model = fit_ridge(PipelineModel(stages).transform(examples), _L2_PENALTY)
        return cls(outlet_stats, word_stats, PipelineModel([*stages, ridge_model]))

    def predict(self, news: DataFrame) -> DataFrame:
        """Return one prediction per item and platform.

        Observed log popularity is returned as ``actual`` but is never used as a feature.
        """
        items = _extract_item_features(news).withColumn(
            "surplus", lit(None).cast("double")
        )
        examples = _build_examples(_with_outlet_effect(items, self.outlets), self.words)
        predicted = greatest("predicted", lit(0.0)).alias("predicted")
        return self.regression.transform(examples).select(
            "id_link", "platform", "actual", predicted
        )

    def save(self, path: str) -> None:
        self.outlets.write.parquet(f"{path}/outlets")
        self.words.write.parquet(f"{path}/words")
        self.regression.save(f"{path}/regression")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PublicationModel":
        tables = (spark.read.parquet(f"{path}/{name}") for name in ("outlets", "words"))
        return cls(*tables, PipelineModel.load(f"{path}/regression"))


def _extract_item_features(news: DataFrame) -> DataFrame:
    features = news.withColumns(
        {
            "words": word_set(concat_ws(" ", "title", "headline")),
            "hour": publish_hour(),
            "weekday": publish_weekday(),
            **{
                name: finite_or_null(name)
                for name in ("sentiment_title", "sentiment_headline")
            },
        }
    )
    return features.drop("title", "headline", "publish_date")


def _with_residual(news: DataFrame) -> DataFrame:
    """Add ``surplus``: the item's log popularity minus the platform mean, averaged over platforms."""
    platform_means_df = (
        filter_known_popularity(news).groupBy("platform").agg(avg(log1p("popularity")))
    )
    platform_means = dict(platform_means_df.collect())
    residuals = [
        when(col(column) >= 0, log1p(column) - platform_means.get(platform, 0.0))
        for platform, column in PLATFORM_COLUMNS.items()
    ]
    total = sum(coalesce(residual, lit(0.0)) for residual in residuals)
    return _extract_item_features(news).withColumn(
        "surplus",
        try_divide(
            total, sum(residual.isNotNull().cast("int") for residual in residuals)
        ),
    )


def _aggregate_residuals(items: DataFrame, key: str) -> DataFrame:
    stats = items.groupBy(key).agg(
        F.sum("surplus").alias("total"), count("surplus").alias("n")
    )
    return checkpoint(stats.filter(col("n") > 0))


def _leave_one_out_effect(prior: int) -> str:
    """Return SQL for a group's smoothed mean residual, excluding the item's own to avoid target leakage."""
    return f"(total - coalesce(surplus, 0)) / (n - int(surplus IS NOT NULL) + {prior})"


def _with_outlet_effect(items: DataFrame, outlet_stats: DataFrame) -> DataFrame:
    joined = join_summary(items, outlet_stats, ["source"], "left")
    effect = expr(f"coalesce({_leave_one_out_effect(OUTLET_PRIOR)}, 0)")
    return joined.withColumn("outlet_effect", effect).drop("total", "n")


def _build_examples(items: DataFrame, word_stats: DataFrame) -> DataFrame:
    # Words in the same story are highly correlated, so only the maximum and minimum effects are used.
    item_words = items.select(
        "id_link", "surplus", explode_outer("words").alias("word")
    )
    word_effect = expr(
        f"max({_leave_one_out_effect(WORD_PRIOR)}) + min({_leave_one_out_effect(WORD_PRIOR)}) AS word_effect"
    )
    effects = (
        join_summary(item_words, word_stats, ["word"])
        .groupBy("id_link")
        .agg(word_effect)
    )
    return unpivot_platforms(
        items.drop("words").join(effects, "id_link", "left")
    ).select(
        "id_link",
        "platform",
        when(col("popularity") >= 0, log1p("popularity")).alias("actual"),
        concat_ws(" ", "platform", "topic").alias("beat"),
        build_feature_vector(_FEATURE_EXPRS).alias(
            "terms", metadata={"ml_attr": {"num_attrs": len(_FEATURE_EXPRS)}}
        ),
    )
