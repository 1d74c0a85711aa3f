"""Tests that word counting, sorting and ranking run in tasks of bounded size, using synthetic titles."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import row_number

from newstide.operators import word_counts
from newstide.operators.ordering import BLOCK
from tests.comparison import assert_rows_equal, get_query_plan, collect_rows
from tests.frames import create_news_df


@pytest.mark.parametrize("n_undated", [2, 120])
def test_word_counts_are_sorted_and_ranked_in_bounded_blocks(
    spark, either_size, monkeypatch, n_undated
):
    monkeypatch.setattr(word_counts, "ITEMS_PER_TASK", 6, raising=False)
    dates = [None] * n_undated + [
        datetime(2016, 3, 14) + timedelta(minutes=n // 2)
        for n in range(240 - n_undated)
    ]
    news_df = create_news_df(
        spark,
        *(
            {"title": f"w{n} v{n} both", "publish_date": date}
            for n, date in enumerate(dates)
        ),
    )
    sorted_counts = word_counts.sorted_word_counts_by_key(news_df, "publish_date")
    assert (
        max(size for _, size in sorted_counts.blocks.groupBy(BLOCK).count().collect())
        <= 36
    )

    order_by = word_counts.word_frequency_order()
    counts_df = word_counts.count_words(news_df, ["publish_date"])
    assert (
        sorted_counts.in_order().collect()
        == counts_df.orderBy("publish_date", "field", *order_by).collect()
    )
    rank = row_number().over(
        Window.partitionBy("field", "publish_date").orderBy(order_by)
    )
    ranked_df = sorted_counts.ranked()
    assert "SortMergeJoin" not in get_query_plan(ranked_df)
    assert_rows_equal(ranked_df, collect_rows(counts_df.withColumn("rank", rank)))
