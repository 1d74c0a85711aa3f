"""Queries that train models on the tables. Models are saved and reloaded before prediction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from newstide.models import final_popularity, growth_shapes, text_models, word_vectors
from newstide.models.factor_effects import estimate_factor_effects
from newstide.models.latent import compute_term_loadings
from newstide.models.publication_popularity import PublicationModel
from newstide.models.themes import Themes, discover_themes
from newstide.models.training import is_before_cutoff, load_pipeline, save_pipeline
from newstide.models.volume_forecast import forecast_volume
from newstide.operators.ordering import top_rows
from newstide.operators.selection import filter_date_not_null
from newstide.operators.word_counts import TOP_WORDS, word_frequency_order, occurrences
from newstide.plans.inputs import (
    load_feature_table,
    load_headline_bags,
    load_news_texts,
)
from newstide.session import checkpoint, create_scratch_dir
from newstide.sources.stored import VersionedOutput
from newstide.sources.tables import read_table


def predict_final_from_early_slices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict two-day log popularity for post-cutoff series from their first hour and first day."""
    output = output or create_scratch_dir(spark, "final_popularity_model")
    feedback = read_table(spark, data_dir, "feedback")
    news = read_table(spark, data_dir, "news")
    examples = checkpoint(
        final_popularity.build_examples(feedback, news).filter(
            col("actual").isNotNull()
        )
    )
    save_pipeline(
        spark, final_popularity.train(examples.filter(is_before_cutoff())), output
    )
    return final_popularity.predict(
        load_pipeline(spark, output), examples.filter(~is_before_cutoff())
    )


def predict_popularity_at_publication(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict final log popularity for post-cutoff items from features known at publication time."""
    news = filter_date_not_null(load_news_texts(spark, data_dir))
    target = VersionedOutput(
        spark, output or create_scratch_dir(spark, "publication_model")
    )
    model_path = target.publish(
        PublicationModel.train(news.filter(is_before_cutoff())).save
    )
    predictions = PublicationModel.load(spark, model_path).predict(
        news.filter(~is_before_cutoff())
    )
    return predictions.filter(col("actual").isNotNull())


def classify_topic_from_text(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a text classifier on labelled pre-cutoff items and predict the topic of all other items."""
    news = load_news_texts(spark, data_dir)
    output = output or create_scratch_dir(spark, "topic_model")
    is_train = is_before_cutoff() & col("topic").isNotNull()
    model_path = VersionedOutput(spark, output).publish(
        text_models.TopicModel.train(news.filter(is_train)).save
    )
    return text_models.TopicModel.load(spark, model_path).predict(
        news.filter(~is_train)
    )


def predict_headline_sentiment(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a sentiment model on labelled pre-cutoff headlines and score all other headlines."""
    news = load_news_texts(spark, data_dir)
    output = output or create_scratch_dir(spark, "sentiment_model")
    is_train = is_before_cutoff() & text_models.has_sentiment()
    save_pipeline(
        spark, text_models.train_sentiment_model(news.filter(is_train)), output
    )
    return text_models.predict_sentiment(
        load_pipeline(spark, output), news.filter(~is_train)
    )


def cluster_growth_shapes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Group the popularity series into four clusters by growth shape and publish the centroids."""
    shapes = growth_shapes.compute_growth_shapes(
        read_table(spark, data_dir, "feedback")
    )
    clusters = growth_shapes.cluster_shapes(shapes)
    target = VersionedOutput(
        spark, output or create_scratch_dir(spark, "growth_shapes")
    )
    target.publish(clusters.means.write.parquet)
    return clusters.members


def forecast_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each topic's daily volume for the last four weeks of the study period."""
    return forecast_volume(read_table(spark, data_dir, "news"))


def latent_term_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return term loadings for the top ten latent components of the bag-of-words feature table."""
    return compute_term_loadings(load_feature_table(spark, data_dir))


def discover_headline_themes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish per-topic themes and per-item theme distributions; return the latter with top terms."""
    themes = discover_themes(load_headline_bags(spark, data_dir))
    themes_path = VersionedOutput(
        spark, output or create_scratch_dir(spark, "themes")
    ).publish(themes.save)
    return Themes.load(spark, themes_path).labelled_mixes()


def word_embedding_neighbours(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish word vectors and return the ten nearest neighbours of each topic's top 100 words."""
    news = load_news_texts(spark, data_dir)
    vectors = checkpoint(word_vectors.train_word_vectors(news))
    VersionedOutput(spark, output or create_scratch_dir(spark, "word_vectors")).publish(
        vectors.write.parquet
    )
    counts = occurrences(news, ["topic"]).groupBy("topic", "word").count()
    top_words = checkpoint(
        top_rows(counts, ["topic"], word_frequency_order(), TOP_WORDS)
    )
    neighbours = word_vectors.find_nearest_words(vectors, top_words)
    joined = top_words.select("topic", "word", col("rank").alias("word_rank")).join(
        neighbours, "word", "left"
    )
    return joined.select(
        "topic", "word", "word_rank", "neighbour", "similarity", "rank"
    )


def popularity_factor_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effects of hour, weekday, topic and outlet on popularity, each adjusted for the rest."""
    return estimate_factor_effects(read_table(spark, data_dir, "news"))
