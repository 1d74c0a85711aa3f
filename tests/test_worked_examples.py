"""Operator tests on small inputs with hand-calculated expected results."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from newstide.operators import (
    bag_of_words,
    cooccurrence,
    growth,
    popularity,
    selection,
    sentiment,
    series,
)
from newstide.operators.word_counts import count_words
from newstide.schemas import FEEDBACK_SCHEMA
from tests.comparison import assert_rows_equal, collect_rows
from tests.frames import create_df, create_news_df


def test_newline_splits_words_for_counts_but_not_space_separated_cooccurrence(spark):
    titles = ["a b a", "b c", "a b c", None, "a\nb c"]
    news_df = create_news_df(spark, *({"title": title} for title in titles), topic="t")
    vocabulary_df = cooccurrence.vocabulary(count_words(news_df, ["topic"]), k=3)
    assert_rows_equal(
        vocabulary_df.select("word", "count", "rank"),
        [("a", 4, 1), ("b", 4, 2), ("c", 3, 3)],
    )

    def collect_cooccurrence_counts(separator):
        matrix_df = cooccurrence.cooccurrence_matrix(
            news_df, vocabulary_df, separator
        ).orderBy("rank1", "rank2")
        return [row["count"] for row in matrix_df.collect()]

    assert collect_cooccurrence_counts(" ") == [0, 2, 1, 2, 0, 2, 1, 2, 0]
    assert collect_cooccurrence_counts(r"\s") == [0, 3, 2, 3, 0, 3, 2, 3, 0]


def test_sentiment_summary_combines_title_and_headline_scores(spark):
    scores = [
        ("a", 0.5, -0.25),
        ("a", 0.25, 0.5),
        ("b", 0.5, None),
        (None, math.nan, math.inf),
    ]
    news_df = create_df(
        spark, "topic string, sentiment_title double, sentiment_headline double", scores
    )
    assert_rows_equal(
        sentiment.sentiment_summary(news_df),
        [("a", 1.0, 0.25), ("b", 0.5, 0.5), (None, 0.0, None)],
    )


def test_early_means_treats_only_minus_one_as_zero(spark):
    series_df = create_df(
        spark, "ts1 long, ts2 long, ts3 long", [(-2, -1, 5), (1, None, 2), (2**62,) * 3]
    )
    means_df = series.early_means(series_df, hour_slices=1, day_slices=3)
    assert_rows_equal(means_df, [(-2.0, 1.0), (1.0, None), (2.0**62, 2.0**62)])
    with pytest.raises(ValueError, match="fewer than the 72 slices"):
        series.early_means(series_df)


def test_filter_day_range_excludes_both_bounds(spark):
    timestamps = [
        datetime(2024, 1, 1, 23, 59, 59),
        datetime(2024, 1, 2),
        datetime(2024, 1, 3),
        None,
    ]
    news_df = create_news_df(
        spark, *({"publish_date": timestamp} for timestamp in timestamps)
    )
    filtered_df = selection.filter_day_range(
        news_df, selection.Period(date(2024, 1, 1), date(2024, 1, 3))
    )
    assert_rows_equal(
        selection.project_columns(filtered_df, [0], twice=col("id_link") * 2), [(2, 4)]
    )


def test_box_plot_statistics_with_and_without_limits(spark):
    values = [-1, 0, 2, 4, 8, 16, 512, 22_027]
    news_df = create_news_df(
        spark,
        *({"facebook": value} for value in values),
        publish_date=datetime(2024, 1, 5),
    )
    expected_stats = [exponent * math.log(2) for exponent in (1, 2, 3, 4, 4)]
    assert_rows_equal(
        popularity.box_by_weekday(news_df),
        [("Facebook", 5, "Friday", 5, *expected_stats, 1)],
    )
    assert popularity.box_by_hour(news_df, limits=None).first().n == 6


def test_gini_matches_pairwise_difference_formula(spark):
    values = [0, 0, 3, 3, 3, 10, 1]
    news_df = create_news_df(
        spark, *({"facebook": value, "linkedin": 0} for value in values)
    )
    gini = sum(abs(x - y) for x in values for y in values) / (2 * 7 * 20)
    expected = [
        ("Facebook", None, 7, 20, gini, 0.5, 1),
        ("LinkedIn", None, 7, 0, None, None, None),
    ]
    assert_rows_equal(popularity.concentration_metrics(news_df), expected)


def test_growth_milestones_does_not_count_recovery_after_drop_as_gain(spark):
    slice_values = [-1, 0, 4, 1, None, 5, 9, *[10] * 137]
    feedback_df = create_df(
        spark, FEEDBACK_SCHEMA, [(1, "Facebook", "t", *slice_values)]
    )
    assert_rows_equal(
        growth.growth_milestones(feedback_df), [(1, "Facebook", 10, 2, 6, 7, 3, 4)]
    )


def test_feature_table_prunes_terms_at_document_frequency_threshold(spark):
    headlines = ["rare kept kept", "rare kept", "kept", *[None] * 197]
    news_df = create_news_df(
        spark, *({"headline": text} for text in headlines), topic="economy"
    )
    term_counts_df = (
        bag_of_words.build_feature_table(news_df, [])
        .cells()
        .select("id_link", "term", "tf")
    )
    assert_rows_equal(term_counts_df, [(1, "kept", 2), (2, "kept", 1), (3, "kept", 1)])


def test_wide_table_preserves_duplicate_ids_and_resolves_column_name_collisions(spark):
    news_df = create_news_df(
        spark,
        {"headline": "idlink ſtop", "publish_date": datetime(2016, 1, 3)},
        {"headline": "a", "publish_date": datetime(2016, 1, 2)},
        {"headline": "stop stop", "publish_date": datetime(2016, 1, 1), "id_link": 1},
        topic="economy",
    )
    wide_df = bag_of_words.build_feature_table(news_df, []).wide()
    assert wide_df.columns == [
        "seq",
        *bag_of_words.METADATA_COLUMNS,
        "term_idlink",
        "term_stop",
        "term_ſtop_2",
    ]
    assert [(*row[:2], *row[5:]) for row in collect_rows(wide_df)] == [
        (1, 1, 0, 2, 0),
        (3, 1, 1, 0, 1),
    ]
