"""Test on synthetic data that the hourly ranking keeps time series off the driver and bounds partition sizes."""

import random
import re
from datetime import datetime, timedelta

import pytest

from newstide.operators import backtest
from newstide.plans.catalog import catalog
from newstide.schemas import FEEDBACK_SCHEMA, SLICE_COUNT
from newstide.session import materialize
from tests.awkward_tables import write_tables
from tests.comparison import (
    assert_matches_sql,
    assert_rows_equal,
    get_query_plan,
    collect_rows,
)
from tests.frames import create_df, create_news_df


@pytest.fixture
def tables(spark):
    news_df = create_news_df(
        spark, *({"publish_date": datetime(2016, 3, 14, n % 3, n)} for n in range(60))
    )
    rows = [
        {"id_link": n, "platform": "Facebook", "topic": "a", "ts1": n % 7, "ts144": n}
        for n in range(1, 61)
    ]
    return create_df(spark, FEEDBACK_SCHEMA, rows), news_df


def test_series_are_not_broadcast(tables, monkeypatch):
    plans = []
    monkeypatch.setattr(
        backtest,
        "materialize",
        lambda df: plans.append(get_query_plan(df)) or materialize(df),
    )
    backtest.hourly_rankings(*tables)
    assert plans and not any("Broadcast" in plan for plan in plans)


def test_partition_count_scales_with_series_without_changing_rankings(
    tables, monkeypatch
):
    expected = collect_rows(backtest.hourly_rankings(*tables))
    monkeypatch.setattr(backtest, "SERIES_PER_TASK", 3)
    rankings_df = backtest.hourly_rankings(*tables)
    assert (
        min(
            map(
                int,
                re.findall(
                    r"rangepartitioning\(.*, (\d+)\)", get_query_plan(rankings_df)
                ),
            )
        )
        >= 20
    )
    assert_rows_equal(rankings_df, expected)


def test_series_outside_top_k_are_counted_but_pruned_before_ranking(spark, monkeypatch):
    n_items, start = 1_000, datetime(2016, 3, 14)
    news_df = create_news_df(
        spark,
        *({"publish_date": start + timedelta(hours=n // 2)} for n in range(n_items)),
    )
    popularity_by_id = {n: 100 if n % 10 == 0 else 1 for n in range(1, n_items + 1)}
    rows = [
        {"id_link": n, "platform": "Facebook", "ts1": popularity, "ts144": popularity}
        for n, popularity in popularity_by_id.items()
    ]
    ranked_row_counts = []
    original_top_rows = backtest.top_rows
    monkeypatch.setattr(
        backtest,
        "top_rows",
        lambda df, *args: ranked_row_counts.append(df.count())
        or original_top_rows(df, *args),
    )
    rankings = backtest.hourly_rankings(
        create_df(spark, FEEDBACK_SCHEMA, rows), news_df, k=2
    ).collect()
    assert sum(row.n_live for row in rankings) == 47 * n_items
    assert max(ranked_row_counts) < 47 * n_items / 3


def test_large_rankings_with_ties_gaps_and_decreasing_popularity_match_sql(
    spark, tmp_path
):
    rng = random.Random(1)
    news_rows = []
    feedback_rows = []
    for id_link in range(900):
        offset_minutes = rng.randrange(0, 12_000, 10) + rng.choice([0, 18_000])
        publish_date = (
            datetime(1969, 12, 28) + timedelta(minutes=offset_minutes)
            if id_link % 50
            else None
        )
        news_rows.append(
            (
                id_link,
                None,
                None,
                None,
                rng.choice([None, None, "a"]),
                publish_date,
                *[None] * 5,
            )
        )
        for _ in range(rng.choice([0, 1, 1, 1, 2])):
            popularity = rng.randrange(12)
            start_slice = rng.choice([0, 0, 2, rng.randrange(SLICE_COUNT)])
            series = [-1] * start_slice + rng.choices(
                [popularity, popularity // 2, None, -3],
                [20, 1, 1, 1],
                k=SLICE_COUNT - start_slice,
            )
            if rng.random() < 0.1:
                series[rng.choice([0, 70, 141, 142, 143])] = 50
            feedback_rows.append((id_link, "Facebook", "a", *series))
    data_dir = write_tables(tmp_path, news=news_rows, feedback=feedback_rows)
    query = catalog()["hourly_ranking_backtest"]
    assert_matches_sql(query.run(spark, data_dir), query.sql, data_dir)


def test_ranks_duplicate_items_twice_and_excludes_series_with_null_keys(spark):
    news_df = create_news_df(
        spark, {}, {"id_link": 1}, {"id_link": None}, publish_date=datetime(2016, 3, 14)
    )
    keys = [(1, "Facebook"), (1, None), (None, "Facebook")]
    feedback_df = create_df(
        spark,
        FEEDBACK_SCHEMA,
        [{"id_link": id_link, "platform": platform} for id_link, platform in keys],
    )
    assert_rows_equal(
        backtest.hourly_rankings(feedback_df, news_df).drop("as_of"),
        [("Facebook", None, 2, [1, 1], None)] * 47,
    )
    assert_rows_equal(
        backtest.hourly_rankings(create_df(spark, FEEDBACK_SCHEMA, []), news_df), []
    )
