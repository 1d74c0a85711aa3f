from datetime import datetime

import pyarrow.parquet as pq
import pytest
from newstide.plans.catalog import catalog
from newstide.schemas import TABLE_SCHEMAS
from newstide.streaming.readings import FirstHourPopularity
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.frames import create_df, create_news_df
from tests.stops import fail_after_commit, fail_before_commit


def make_timestamp(hour, minute=0):
    return datetime(2016, 3, 13, hour, minute)


def make_reading_row(reading_id, read_at, popularity):
    return (reading_id, 1, "Facebook", read_at, read_at, popularity)


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("stream_word_counts_by_topic", "counts"),
        ("stream_hourly_volume_sentiment", "windows"),
        ("stream_source_publishing_bursts", "runs"),
        ("stream_cooccurrence_counts", "counts"),
        ("stream_revised_topic_sentiment", "items"),
        ("stream_latest_popularity", "latest"),
        ("stream_reading_windows", "windows"),
        ("stream_first_hour_join", "popularity"),
        ("stream_popularity_alerts", "alerts"),
    ],
)
def test_exactly_once_with_failures_before_and_after_commit(
    spark, awkward_dir, tmp_path, name, table
):
    query = catalog()[name]
    with fail_after_commit(table, 1):
        query.run(spark, awkward_dir, str(tmp_path))
    with fail_before_commit(table, 2):
        query.run(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(
        query.run(spark, awkward_dir, str(tmp_path)), query.sql, awkward_dir
    )
    assert len(list(tmp_path.glob("progress/commits/[0-9]*"))) >= 3


def test_multi_file_table_is_replayed_in_place(spark, awkward_dir, tmp_path):
    spark.read.parquet(f"{awkward_dir}/news.parquet").repartition(7).write.parquet(
        f"{tmp_path}/news.parquet"
    )
    query = catalog()["stream_hourly_volume_sentiment"]
    assert_matches_sql(
        query.run(spark, str(tmp_path), f"{tmp_path}/job"), query.sql, awkward_dir
    )
    assert not list(tmp_path.glob("job/replay_*"))


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("stream_word_counts_by_topic", "news"),
        ("stream_revised_topic_sentiment", "news_feed"),
    ],
)
def test_resumed_replay_ingests_each_new_file_once(
    spark, awkward_dir, tmp_path, name, table
):
    arrow_table = pq.read_table(f"{awkward_dir}/{table}.parquet")
    query = catalog()[name]
    table_dir = tmp_path / f"{table}.parquet"
    table_dir.mkdir()
    for file_index in range(3):
        pq.write_table(arrow_table[file_index::3], table_dir / f"{file_index}.parquet")
        assert_matches_sql(
            query.run(spark, str(tmp_path), f"{tmp_path}/job"), query.sql, str(tmp_path)
        )


def test_first_hour_join_compacts_history(spark, tmp_path):
    job = FirstHourPopularity(spark, str(tmp_path))
    news_df = create_news_df(spark, {"publish_date": make_timestamp(5)})
    for batch_id in range(9):
        readings_df = create_df(
            spark,
            TABLE_SCHEMAS["feedback_readings"],
            [make_reading_row(batch_id, make_timestamp(5, batch_id), batch_id)],
        )
        job.store(job.prepare(news_df.limit(int(batch_id == 8)), readings_df), batch_id)
    assert len(job.history.state().parts) == 2
    assert_rows_equal(job.result(), [(1, "Facebook", None, 9, make_timestamp(5), 8)])
