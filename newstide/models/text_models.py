"""Text-only models for topic classification and headline sentiment regression."""

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    concat,
    count,
    desc,
    explode,
    ln,
    log1p,
    struct,
)

from newstide.functions.scores import finite_or_null
from newstide.functions.text import word_set, words
from newstide.models.training import fit_ridge
from newstide.operators.joins import join_summary
from newstide.operators.selection import filter_topic_not_null
from newstide.session import checkpoint

_WORD_HASH_BUCKETS = 1 << 18
_SENTIMENT_L2_PENALTY = 0.5

# Jelinek-Mercer smoothing: the weight of the corpus-wide word distribution in each topic's distribution.
_SMOOTHING = 0.1

# Log scores are stored as integer millionths of a nat, so identical texts get exactly equal sums.
_FIXED_POINT_SCALE = 1_000_000


def _all_words() -> Column:
    # Use sets rather than counts so that a very long text doesn't dominate its topic.
    return concat(word_set("title"), word_set("headline"))


def _to_fixed_point(log_value: Column) -> Column:
    return F.round(log_value * _FIXED_POINT_SCALE).cast("long")


@dataclass(frozen=True)
class TopicModel:
    """Naive Bayes classifier stored as ``priors`` (label, prior) and ``words`` (word, label, evidence).

    Both tables can be of any size. A word is equally likely under all topics in which it never occurs,
    so those pairs need no rows.
    """

    priors: DataFrame
    words: DataFrame

    @classmethod
    def train(cls, news: DataFrame) -> "TopicModel":
        """Train on the items that have a topic, in a single pass over their text."""
        labelled = filter_topic_not_null(news).withColumnRenamed("topic", "label")
        priors = labelled.groupBy("label").agg(
            _to_fixed_point(ln(count("*"))).alias("prior")
        )
        label_words = labelled.select("label", explode(_all_words()).alias("word"))
        stats = counts = checkpoint(label_words.groupBy("label", "word").count())
        for key in ("label", "word"):
            stats = join_summary(
                stats, counts.groupBy(key).agg(F.sum("count").alias(f"of_{key}")), [key]
            )
        (total_count,) = counts.agg(F.sum("count")).first()
        lift = col("count") / col("of_label") * total_count / col("of_word")
        evidence = _to_fixed_point(log1p(lift * (1 - _SMOOTHING) / _SMOOTHING)).alias(
            "evidence"
        )
        return cls(priors, stats.select("word", "label", evidence))

    def predict(self, news: DataFrame) -> DataFrame:
        """Return each item's ``predicted_topic``, which is null only if the model has no topics."""
        # Among topics that share no word with an item, only the most frequent can score highest,
        # so an empty-string sentinel word joins it to every item.
        majority_class = self.priors.orderBy(desc("prior"), desc("label")).limit(1)
        word_scores = self.words.unionByName(
            majority_class.selectExpr("'' AS word", "label", "0L AS evidence")
        )
        item_words = news.select(
            "id_link", explode(array_append(_all_words(), "")).alias("word")
        )
        label_scores = (
            join_summary(item_words, word_scores, ["word"])
            .groupBy("id_link", "label")
            .agg(F.sum("evidence").alias("sum"))
        )
        best_label = F.max(struct(col("sum") + col("prior"), "label"))["label"].alias(
            "predicted_topic"
        )
        predictions = (
            join_summary(label_scores, self.priors, ["label"])
            .groupBy("id_link")
            .agg(best_label)
        )
        return news.select("id_link", "topic").join(predictions, "id_link", "left")

    def save(self, path: str) -> None:
        self.priors.write.parquet(f"{path}/priors")
        self.words.write.parquet(f"{path}/words")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TopicModel":
        return cls(
            spark.read.parquet(f"{path}/priors"), spark.read.parquet(f"{path}/words")
        )


def has_sentiment() -> Column:
    return finite_or_null("sentiment_headline").isNotNull()


def _build_headline_examples(news: DataFrame) -> DataFrame:
    actual = finite_or_null("sentiment_headline").alias("actual")
    return news.select("id_link", actual, words("headline").alias("words"))


def train_sentiment_model(news: DataFrame) -> PipelineModel:
    """Fit a ridge regression on hashed headline word counts, using the items with a sentiment score."""
    stages = [
        HashingTF(inputCol="words", outputCol="counts", numFeatures=_WORD_HASH_BUCKETS),
        Normalizer(inputCol="counts", outputCol="features"),
    ]
    examples = PipelineModel(stages).transform(
        _build_headline_examples(news.filter(has_sentiment()))
    )
    ridge_model = fit_ridge(
        checkpoint(examples.select("actual", "features")), _SENTIMENT_L2_PENALTY
    )
    return PipelineModel([*stages, ridge_model])


def predict_sentiment(model: PipelineModel, news: DataFrame) -> DataFrame:
    return model.transform(_build_headline_examples(news)).select(
        "id_link", "actual", "predicted"
    )
