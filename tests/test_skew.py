"""Tests that skew-aware operators return exact results and distribute hot keys across tasks."""

import random
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lit, row_number, spark_partition_id

from newstide.operators import joins, ordering, quantiles
from newstide.operators.time_ranges import totals_around
from tests.comparison import assert_rows_equal, get_query_plan, collect_rows
from tests.frames import create_df, create_news_df
from tests.large_paths import settings


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame in which two thirds of the rows share one hot key and some keys are null."""
    key_expr = "CASE WHEN id % 3 > 0 THEN 'hot' WHEN id % 7 > 0 THEN string(id % 200) END AS key"
    return spark.range(0, 3000, numPartitions=32).selectExpr(
        "id", key_expr, "id * 7919 % 101 AS value"
    )


def max_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_row_numbers_match_window_function(skewed, either_size):
    order_by = [desc("value"), "id"]
    expected_df = skewed.withColumn(
        "n", row_number().over(Window.partitionBy("key").orderBy(order_by))
    )
    assert_rows_equal(
        ordering.add_row_numbers(skewed, ["key"], order_by, "n"),
        collect_rows(expected_df),
    )


def test_running_totals_match_window_function(skewed, either_size):
    window = Window.partitionBy("key")
    expected_df = skewed.select(
        "*", F.sum("value").over(window.orderBy("id")), F.sum("value").over(window)
    )
    assert_rows_equal(
        ordering.add_running_totals(skewed, ["key"], ["id"], ["value"]),
        collect_rows(expected_df),
    )


def test_hot_key_is_sorted_into_balanced_partitions(skewed, as_if_large):
    assert (
        max_partition_fraction(ordering.sort_into_blocks(skewed, ["key", "id"])) < 0.2
    )


def test_top_rows_limits_before_shuffle_or_falls_back_to_block_numbering(spark, skewed):
    top_df = ordering.top_rows(skewed, ["key"], ["id"], 3)
    assert "Partial" in next(
        line
        for line in reversed(get_query_plan(top_df).splitlines())
        if "GroupLimit" in line
    )
    with settings(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": "2"}):
        fallback_df = ordering.top_rows(skewed, ["key"], ["id"], 3)
        assert "Window" not in get_query_plan(fallback_df)
        assert_rows_equal(fallback_df, collect_rows(top_df))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_summary_is_null_safe_and_loses_no_rows(spark, skewed, either_size, how):
    labels = {"hot": "a", None: "b", "3": "c", "absent": "d"}
    summary_df = create_df(spark, "key string, label string", labels.items())
    rows = collect_rows(skewed)
    expected = {
        "inner": [(*row, labels[row[1]]) for row in rows if row[1] in labels],
        "left": [(*row, labels.get(row[1])) for row in rows],
        "left_semi": [row for row in rows if row[1] in labels],
        "left_anti": [row for row in rows if row[1] not in labels],
    }
    assert_rows_equal(
        joins.join_summary(skewed, summary_df, ["key"], how), expected[how]
    )


def test_salted_join_distributes_duplicate_hot_key_rows(skewed, as_if_large):
    keys_df = skewed.select("key")
    assert (
        max_partition_fraction(
            joins.null_safe_join(keys_df, keys_df.distinct(), ["key"])
        )
        > 0.6
    )
    assert (
        max_partition_fraction(joins.join_salted(keys_df, keys_df.distinct(), ["key"]))
        < 0.3
    )


def test_broadcast_threshold_uses_byte_size_not_row_count(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10_000)
    assert joins.fits_broadcast(spark.range(10).selectExpr("repeat('x', 10) AS text"))
    assert not joins.fits_broadcast(
        spark.range(10).selectExpr("array(repeat('x', 2000)) AS texts")
    )
    assert not joins.fits_broadcast(spark.range(1_000))


def test_split_by_group_size_preserves_all_rows(skewed):
    small_groups_df, large_groups_df = joins.split_by_group_size(skewed, ["key"], 100)
    assert {row.key for row in large_groups_df.collect()} == {"hot", None}
    assert_rows_equal(
        small_groups_df.unionByName(large_groups_df), collect_rows(skewed)
    )
    assert joins.split_by_group_size(skewed, ["key"], 2_000)[1] is None


def test_quantiles_match_numpy(skewed, either_size):
    values_by_key = {}
    for _, key, value in collect_rows(skewed):
        values_by_key.setdefault(key, []).append(value)
    histogram_df = quantiles.cumulative_histogram(skewed, ["key"], "value")
    quartiles_df = histogram_df.groupBy("key").agg(*quantiles.quartiles("value"))
    assert_rows_equal(
        quartiles_df,
        [
            (key, *np.quantile(values, [0.25, 0.5, 0.75]))
            for key, values in values_by_key.items()
        ],
    )
    medians_df = quantiles.median_by_bins(
        skewed, ["key"], "value", expr("value DIV 10")
    )
    assert_rows_equal(
        medians_df, [(key, np.median(values)) for key, values in values_by_key.items()]
    )


@pytest.mark.parametrize(("start", "end"), [(-1, 1), (-5, -2), (0, 0), (1, 3)])
def test_totals_around_matches_brute_force(spark, as_if_large, start, end):
    hours = random.Random(0).choices([*range(12), *[4] * 6], k=90)
    news_df = create_news_df(
        spark, *({"publish_date": datetime(2016, 3, 13, hour)} for hour in hours)
    )
    actual_df = totals_around(
        news_df, ["topic"], timedelta(hours=start), timedelta(hours=end), {"n": lit(1)}
    )
    expected = [
        sum(start <= other_hour - hour <= end for other_hour in hours) for hour in hours
    ]
    assert_rows_equal(actual_df, enumerate(expected, start=1))
