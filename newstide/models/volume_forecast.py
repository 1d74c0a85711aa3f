"""Forecast daily news volume as a topic's recent level multiplied by its weekly seasonality."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    explode,
    greatest,
    lit,
    when,
)

from newstide.functions.times import publish_weekday
from newstide.operators.selection import STUDY_PERIOD, Period, filter_topic_not_null
from newstide.operators.volume import daily_counts
from newstide.session import checkpoint

TRAINING_PERIOD = Period(after=STUDY_PERIOD.after, before=date(2016, 6, 10))

# Pseudocount added to each weekday to smooth the seasonality of topics with little data.
_SEASONALITY_PRIOR = 10


def forecast_volume(
    news: DataFrame,
    training_period: Period = TRAINING_PERIOD,
    days_ahead: int = 28,
    half_life: float = 14,
) -> DataFrame:
    """Forecast the days after ``training_period`` for each topic seen in it, alongside the ``actual`` counts.

    The level is an exponentially weighted mean over the training days, with a half-life of ``half_life``
    days. Days without items count as 0.
    """
    full_period = Period(
        training_period.after, training_period.before + timedelta(days=days_ahead)
    )
    counts = checkpoint(daily_counts(filter_topic_not_null(news), full_period))
    is_training_day = col("day") < training_period.before
    topics = counts.filter(is_training_day).select("topic").distinct()
    topic_days = (
        topics.withColumn("day", explode(full_period.days()))
        .join(counts, ["topic", "day"], "left")
        .select("topic", "day", coalesce("nr_news", lit(0)).alias("actual"))
        .withColumns(
            {
                "known": when(is_training_day, col("actual")),
                "weekday": publish_weekday("day"),
            }
        )
    )
    topic_window = Window.partitionBy("topic")
    weekday_window = Window.partitionBy("topic", "weekday")
    weekday_total = coalesce(
        F.sum("known").over(weekday_window), avg("known").over(topic_window)
    )
    seasonality = (weekday_total + _SEASONALITY_PRIOR) / greatest(
        count("known").over(weekday_window), lit(1)
    )
    decay_weight = when(
        is_training_day,
        F.pow(0.5, datediff(lit(training_period.last_day), "day") / half_life),
    )
    level = F.sum(decay_weight * col("known")).over(topic_window) / F.sum(
        decay_weight * col("rhythm")
    ).over(topic_window)
    forecast = topic_days.withColumn("rhythm", seasonality).withColumn(
        "forecast", level * col("rhythm")
    )
    return forecast.filter(~is_training_day).select(
        "topic", "day", "actual", "forecast"
    )
