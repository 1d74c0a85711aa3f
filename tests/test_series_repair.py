"""Tests for time series repair and hourly rankings, using synthetic feedback."""

from datetime import datetime

from newstide.jobs.repaired_series import RepairedSeries
from newstide.operators.backtest import hourly_rankings
from newstide.schemas import FEEDBACK_SCHEMA, SLICE_COLUMNS
from tests.comparison import assert_rows_equal
from tests.frames import create_df, create_news_df


def make_series_row(item_id, *slice_values, **overrides):
    return {
        "id_link": item_id,
        "platform": "Facebook",
        "topic": "a",
        **dict(zip(SLICE_COLUMNS, slice_values)),
        **overrides,
    }


def test_rebuild_idempotently_enforces_monotonicity_interpolates_and_quarantines(
    spark, tmp_path
):
    rows = [
        make_series_row(1, -1, 4, 3, None, 9),
        make_series_row(1, -2, 1, topic="b"),
        make_series_row(2, -1, -2),
        make_series_row(3, ts144=288),
    ]
    table = RepairedSeries(spark, str(tmp_path))
    for _ in range(2):
        table.rebuild(create_df(spark, FEEDBACK_SCHEMA, rows))
    expected = [
        (1, "Facebook", [2, 4, 4, 6.5] + [9] * 140, 1, 141),
        (3, "Facebook", list(range(2, 289, 2)), 0, 143),
    ]
    assert_rows_equal(table.read(), expected)
    assert_rows_equal(table.quarantine(), [(2, "Facebook", "never_observed")])
    table.rebuild(create_df(spark, FEEDBACK_SCHEMA, []))
    assert table.read().isEmpty()


def test_hourly_rankings_use_only_completed_slices(spark):
    news_df = create_news_df(spark, {}, {}, publish_date=datetime(2016, 3, 13, 0, 40))
    feedback_df = create_df(
        spark,
        FEEDBACK_SCHEMA,
        [
            make_series_row(1, 5, 1, 1, 1, ts144=10),
            make_series_row(2, -1, 7, None, 2, ts144=40),
        ],
    )
    rankings = hourly_rankings(feedback_df, news_df, k=1).orderBy("as_of").collect()
    assert len(rankings) == 48
    assert tuple(rankings[0]) == (
        "Facebook",
        None,
        datetime(2016, 3, 13, 1),
        2,
        [1],
        0.25,
    )
    assert tuple(rankings[1]) == (
        "Facebook",
        None,
        datetime(2016, 3, 13, 2),
        2,
        [2],
        1.0,
    )
