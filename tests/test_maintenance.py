"""Test merging changes into stored tables, including failures and retries."""

from datetime import date, datetime

import pytest

from newstide.jobs.feedback_store import FeedbackStore
from newstide.jobs.revisions import DailySummary, RevisedNews, SavedWordCounts
from newstide.plans.catalog import catalog
from newstide.schemas import FEEDBACK_SCHEMA, NEWS_FEED_SCHEMA
from tests.comparison import assert_rows_equal
from tests.frames import create_df, create_news_df, write_files
from tests.stops import fail_before_commit


def create_delivery_df(spark, id_link, revision, **overrides):
    row = {
        "delivery_id": 100 * id_link + revision,
        "id_link": id_link,
        "retracted": False,
    }
    return create_df(
        spark,
        NEWS_FEED_SCHEMA,
        [{**row, "revised_at": datetime(2016, 8, revision), **overrides}],
    )


def test_out_of_order_revision_does_not_overwrite_update_or_retraction(spark, tmp_path):
    news = RevisedNews.stored(
        spark, str(tmp_path), create_news_df(spark, {}, {}, {}, title="first")
    )
    news.merge(
        create_delivery_df(spark, 1, 3, title="newest").union(
            create_delivery_df(spark, 2, 3, retracted=True)
        )
    )
    news.merge(
        create_delivery_df(spark, 1, 2, title="late").union(
            create_delivery_df(spark, 2, 2, title="late")
        )
    )
    with fail_before_commit("revisions", 3):
        news.merge(create_delivery_df(spark, 2, 4, title="back"))
    reopened = RevisedNews.stored(spark, str(tmp_path))
    assert_rows_equal(
        reopened.read().select("id_link", "title"), [(1, "newest"), (3, "first")]
    )
    reopened.merge(create_delivery_df(spark, 2, 4, title="back"))
    assert_rows_equal(
        reopened.read().select("id_link", "title"),
        [(1, "newest"), (2, "back"), (3, "first")],
    )


def test_word_count_refresh_applies_all_pending_batches(spark, tmp_path):
    news = RevisedNews(
        create_news_df(spark, {"title": "a b"}, {"title": "b c"}, topic="t"),
        str(tmp_path),
    )
    counts = SavedWordCounts(news, f"{tmp_path}/counts")
    counts.refresh()
    news.merge(create_delivery_df(spark, 1, 2, title="d", topic="t"))
    counts.refresh()
    news.merge(create_delivery_df(spark, 1, 3, title="b b", topic="u"))
    news.merge(create_delivery_df(spark, 1, 1, title="stale", topic="t"))
    counts.refresh()
    assert_rows_equal(
        counts.table.read().drop("field"), [("t", "b", 1), ("t", "c", 1), ("u", "b", 2)]
    )


def test_backfill_rewrites_only_affected_partitions_and_drops_empty_ones(
    spark, tmp_path
):
    archive_df = create_news_df(
        spark, *({"publish_date": datetime(2016, 1, day, 23, 59)} for day in (1, 2))
    )
    summary = DailySummary(
        RevisedNews(archive_df, str(tmp_path)), f"{tmp_path}/summary"
    )
    summary.refresh()
    files_before = set(summary.table.read().inputFiles())
    summary.news.merge(
        create_delivery_df(
            spark, 1, 1, publish_date=datetime(2016, 1, 3, 23, 59), sentiment_title=0.5
        )
    )
    summary.refresh()
    expected = [
        (None, date(2016, 1, 2), 1, None, False),
        (None, date(2016, 1, 3), 1, 0.5, True),
    ]
    assert_rows_equal(summary.table.read(), expected)
    assert [
        "day=2016-01-02" in path
        for path in files_before & set(summary.table.read().inputFiles())
    ] == [True]


def test_merge_files_upserts_without_rewriting_existing_files(spark, tmp_path):
    initial_rows = [
        {"id_link": id_link, "platform": "Facebook", "topic": "a", "ts1": 1}
        for id_link in (1, 1, 2)
    ]
    store = FeedbackStore(spark, f"{tmp_path}/store")
    store.initialize(
        create_df(
            spark, FEEDBACK_SCHEMA, [*initial_rows, {**initial_rows[0], "topic": "b"}]
        )
    )
    files_before = set(store.read().inputFiles())
    # The feedback files are synthetic test data.
    incoming_files = {
        "1/Facebook_A.csv": "IDLink,TS1,TS2\n1,20,21\n3,30,31\n",
        "2/Facebook_A.csv": "IDLink,TS1,TS2\n3,40,41\n3,50,51\n",
        "3/Facebook_A.csv": "IDLink,TS1\n1,60\n",
    }
    store.merge_files(write_files(tmp_path / "in", incoming_files))
    assert_rows_equal(
        store.read().selectExpr("topic", "id_link", "slices[0]", "origin"),
        [
            ("a", 1, 20, "updated"),
            ("a", 2, 1, "kept"),
            ("a", 3, 50, "inserted"),
            ("b", 1, 1, "kept"),
        ],
    )
    assert files_before < set(store.read().inputFiles())

    files_before = set(store.read().inputFiles())
    store.merge_files(
        write_files(tmp_path / "later", {"Facebook_A.csv": "IDLink,TS1\n3,70\n"})
    )
    assert_rows_equal(
        store.read().filter("id_link = 3").selectExpr("slices[0]", "origin"),
        [(70, "inserted")],
    )
    assert len(set(store.read().inputFiles()) ^ files_before) == 1
