"""Test the join between feedback series and news items on synthetic data."""

from datetime import datetime

from newstide.operators.growth import engagement_by_clock_hour
from newstide.schemas import FEEDBACK_SCHEMA
from tests.comparison import get_query_plan
from tests.frames import create_df, create_news_df


def test_engagement_does_not_broadcast_series_or_join_keys(spark):
    news_df = create_news_df(
        spark, {}, {"publish_date": None}, publish_date=datetime(2016, 3, 14)
    )
    levels = [(1, 3), (1, 5), (2, 7), (3, 9)]
    rows = [
        {"id_link": id_link, "platform": "Facebook", "topic": "a", "ts1": level}
        for id_link, level in levels
    ]
    totals_df = engagement_by_clock_hour(
        create_df(spark, FEEDBACK_SCHEMA, rows), news_df
    )
    assert [tuple(row) for row in totals_df.collect() if row.total_gain] == [
        ("Facebook", 1, 0, 3, 1, 5)
    ]
    assert "Broadcast" not in get_query_plan(totals_df)
