"""Word statistics per topic: trending and distinctive words, vocabulary growth, sentiment and popularity."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    inline,
    lit,
    log1p,
    struct,
    unix_date,
    when,
)

from newstide.functions.scores import finite_or_null
from newstide.functions.text import word_set
from newstide.functions.times import publish_day
from newstide.operators.joins import join_summary
from newstide.operators.ordering import top_rows
from newstide.operators.selection import (
    filter_known_popularity,
    filter_date_not_null,
    filter_topic_not_null,
)
from newstide.operators.word_counts import TOP_WORDS, count_words, occurrences
from newstide.schemas import PLATFORM_COLUMNS
from newstide.session import checkpoint


def trending_words(
    news: DataFrame,
    stop_words: Collection[str],
    k: int = 10,
    lookback_days: int = 7,
    min_items: int = 2,
) -> DataFrame:
    """Return the ``k`` title words per topic and day that rose most relative to the previous ``lookback_days``."""
    title_words = filter_date_not_null(news).select(
        "topic",
        publish_day().alias("day"),
        explode(word_set("title", stop_words)).alias("word"),
    )
    daily = title_words.groupBy("topic", "day", "word").agg(count("*").alias("n_today"))
    lookback_window = (
        Window.partitionBy("topic", "word")
        .orderBy(unix_date("day"))
        .rangeBetween(-lookback_days, -1)
    )
    scored = (
        daily.withColumn(
            "n_before", coalesce(F.sum("n_today").over(lookback_window), lit(0))
        )
        .filter(col("n_today") >= min_items)
        .withColumn("score", lookback_days * col("n_today") / (col("n_before") + 1))
    )
    return top_rows(scored, ["topic", "day"], [desc("score"), "word"], k)


def fraction_sort_keys(numerator: str, denominator: str) -> list[Column]:
    """Return sort keys for a ratio of counts: the integer part and 36 decimal places, avoiding false ties."""
    sort_keys = []
    dividend = f"CAST({numerator} AS DECIMAL(19, 0))"
    for _ in range(3):
        sort_keys.append(expr(f"{dividend} DIV ({denominator})"))
        dividend = f"(CAST({dividend} % ({denominator}) AS DECIMAL(18, 0)) * 1000000000000000000BD)"
    return sort_keys


def distinctive_words(
    news: DataFrame, field: str = "headline", k: int = TOP_WORDS
) -> DataFrame:
    """Return the ``k`` words per topic with the highest smoothed frequency relative to all other topics."""
    counts = count_words(filter_topic_not_null(news), ["topic"], [field])
    word_window = Window.partitionBy("word")
    counts = checkpoint(
        counts.select(
            "topic",
            "word",
            col("count").alias("count_in"),
            (F.sum("count").over(word_window) - col("count")).alias("count_out"),
            (col("topic") == F.min("topic").over(word_window)).alias("is_first"),
        )
    )
    total_tokens, vocabulary_size = counts.agg(
        F.sum("count_in"), count_if("is_first")
    ).first()
    topic_tokens = counts.groupBy("topic").agg(F.sum("count_in").alias("tokens"))

    sort_order = [
        sort_key.desc()
        for sort_key in fraction_sort_keys("count_in + 1", "count_out + 1")
    ]
    top_k = top_rows(counts, ["topic"], [*sort_order, "word"], k).join(
        topic_tokens, "topic"
    )
    rate_in = (col("count_in") + 1) / (col("tokens") + vocabulary_size)
    rate_out = (col("count_out") + 1) / (
        lit(total_tokens) - col("tokens") + vocabulary_size
    )
    ratio = (rate_in / rate_out).alias("ratio")
    return top_k.select("topic", "word", "count_in", "count_out", ratio, "rank")


def vocabulary_growth(news: DataFrame) -> DataFrame:
    """Compute token, distinct word and new word counts, and cumulative vocabulary size, per topic and day."""
    tokens = occurrences(
        filter_date_not_null(news).withColumn("day", publish_day()), ["topic", "day"]
    )
    first_seen_day = F.min("day").over(Window.partitionBy("topic", "word"))
    daily = (
        tokens.groupBy("topic", "day", "word")
        .count()
        .withColumn("is_new", col("day") == first_seen_day)
        .groupBy("topic", "day")
        .agg(
            F.sum("count").alias("n_tokens"),
            count("*").alias("n_words"),
            count_if("is_new").alias("new_words"),
        )
    )
    cumulative_window = Window.partitionBy("topic").orderBy("day")
    return daily.withColumn(
        "vocabulary_size", F.sum("new_words").over(cumulative_window)
    )


def word_popularity(news: DataFrame, min_items: int = 10) -> DataFrame:
    """Compute mean log popularity and title sentiment per platform, topic and title word."""
    # Aggregate all platforms in one pass so each title is tokenized and shuffled only once.
    platform_aggregates = [
        struct(
            lit(platform).alias("platform"),
            count(column).alias("n_items"),
            avg(column).alias("mean_log_popularity"),
            avg(when(col(column).isNotNull(), col("score"))).alias("avg_sentiment"),
        )
        for platform, column in PLATFORM_COLUMNS.items()
    ]
    log_popularity = {
        name: when(col(name) >= 0, log1p(name)) for name in PLATFORM_COLUMNS.values()
    }
    word_stats = (
        news.withColumns({**log_popularity, "score": finite_or_null("sentiment_title")})
        .withColumn("word", explode(word_set("title")))
        .groupBy("topic", "word")
        .agg(array(*platform_aggregates).alias("platforms"))
        .select("topic", "word", inline("platforms"))
        .filter(col("n_items") >= min_items)
    )
    topic_means = (
        filter_known_popularity(news)
        .groupBy("platform", "topic")
        .agg(avg(log1p("popularity")).alias("topic_mean"))
    )
    return join_summary(word_stats, topic_means, ["platform", "topic"]).select(
        "platform",
        "topic",
        "word",
        "n_items",
        "mean_log_popularity",
        "topic_mean",
        "avg_sentiment",
    )
