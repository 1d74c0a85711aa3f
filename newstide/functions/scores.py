"""Sentiment score expressions. All sums ignore null, NaN and infinite scores."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide, when

from newstide.functions.arrays import ColumnOrName, as_column


def finite_or_null(score: ColumnOrName) -> Column:
    """Return the score, or null if it is NaN or infinite."""
    return when(F.abs(score) < float("inf"), as_column(score))


def pooled_sum() -> Column:
    """Sum an item's finite title and headline scores, returning 0 if it has none."""
    title_score = finite_or_null("sentiment_title")
    headline_score = finite_or_null("sentiment_headline")
    return coalesce(title_score, lit(0.0)) + coalesce(headline_score, lit(0.0))


def pooled_count() -> Column:
    """Count an item's finite title and headline scores."""
    title_score = finite_or_null("sentiment_title")
    headline_score = finite_or_null("sentiment_headline")
    return title_score.isNotNull().cast("long") + headline_score.isNotNull().cast(
        "long"
    )


def pooled_totals() -> list[Column]:
    """Return the ``score_sum`` and ``n_scores`` aggregates, which are additive across groups."""
    return [
        F.sum(pooled_sum()).alias("score_sum"),
        F.sum(pooled_count()).alias("n_scores"),
    ]


def pooled_mean() -> Column:
    """Compute the mean score from the ``pooled_totals`` columns, or null if there are no scores."""
    return try_divide("score_sum", "n_scores")
