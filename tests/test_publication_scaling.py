"""Tests that publishing keeps task and part file sizes bounded, using synthetic news and feedback."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import udf

from newstide.jobs import layouts
from newstide.jobs.main_batch import write_word_counts
from newstide.jobs.publication import ResultPublisher
from newstide.jobs.revisions import RevisedNews
from newstide.operators import word_counts
from newstide.schemas import FEEDBACK_SCHEMA, NEWS_FEED_SCHEMA
from tests.comparison import assert_rows_equal, get_query_plan
from tests.frames import create_df, create_news_df, read_csv_parts
from tests.large_paths import settings


def test_per_date_counts_are_published_sorted_in_bounded_part_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(word_counts, "ITEMS_PER_TASK", 5, raising=False)
    dates = [datetime(2016, 3, 14) + timedelta(minutes=n) for n in range(100)]
    news_df = create_news_df(
        spark,
        *({"publish_date": date} for date in dates),
        title="up up",
        headline="on",
        topic="a",
    )
    feedback_df = create_df(
        spark, FEEDBACK_SCHEMA, [{"id_link": 1, "platform": "Facebook", "topic": "a"}]
    )
    ResultPublisher(spark, str(tmp_path)).publish(news_df, feedback_df)

    output_dir = tmp_path / "task1/per_date_word_counts_title.csv"
    assert read_csv_parts(output_dir) == (
        {("date", "word", "count")},
        [[str(date), "up", "2"] for date in dates],
    )
    assert (
        max(len(part.read_text().splitlines()) for part in output_dir.glob("part-*"))
        <= 10
    )
    assert read_csv_parts(tmp_path / "task1/per_topic_word_counts_title.csv")[1] == [
        ["a", "up", "200"]
    ]


@pytest.mark.parametrize("n_undated", [1, 40])
def test_per_date_counts_are_written_per_field_without_intermediate_copy(
    spark, tmp_path, monkeypatch, n_undated
):
    monkeypatch.setattr(word_counts, "ITEMS_PER_TASK", 5)
    plans, original_write_csv = {}, layouts.write_csv

    def capture_plan_and_write(df, path, **options):
        plans[path] = get_query_plan(df)
        original_write_csv(df, path, **options)

    monkeypatch.setattr(layouts, "write_csv", capture_plan_and_write)
    dates = [
        datetime(2016, 3, 14) + timedelta(minutes=n) for n in range(60 - n_undated)
    ]
    items = ({"publish_date": date} for date in dates[::-1] + [None] * n_undated)
    write_word_counts(
        create_news_df(spark, *items, title="a up up", headline="b on on"),
        str(tmp_path),
    )

    item_counts = [("", n_undated), *((str(date), 1) for date in dates)]
    for field, other_field, repeated_word, single_word in [
        ("title", "headline", "up", "a"),
        ("headline", "title", "on", "b"),
    ]:
        output_dir = tmp_path / f"per_date/field={field}"
        expected = [
            [timestamp, word, str(frequency * n)]
            for timestamp, n in item_counts
            for word, frequency in [(repeated_word, 2), (single_word, 1)]
        ]
        assert read_csv_parts(output_dir) == ({("date", "word", "count")}, expected)
        assert (
            f"{field}#" in plans[str(output_dir)]
            and f"{other_field}#" not in plans[str(output_dir)]
        )


def test_write_means_bounds_part_file_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(layouts, "ROWS_PER_TASK", 10, raising=False)
    schema = "platform string, topic string, id_link bigint, hour_mean double, day_mean double"
    means_df = create_df(
        spark,
        schema,
        [("Facebook", "ab"[n % 2], n, float(-n), None) for n in reversed(range(200))],
    )
    layouts.write_means(means_df, str(tmp_path / "means"), values_only=True)

    output_dir = tmp_path / "means/platform=Facebook"
    expected = [[str(float(-n))] for n in [*range(0, 200, 2), *range(1, 200, 2)]]
    assert read_csv_parts(output_dir / "horizon=hour", header=False)[1] == expected
    assert read_csv_parts(output_dir / "horizon=day", header=False)[1] == [[""]] * 200
    assert (
        max(len(part.read_text().splitlines()) for part in output_dir.glob("*/part-*"))
        <= 15
    )


def test_applying_revisions_does_not_sort_archive(spark, either_size, tmp_path):
    revised_news = RevisedNews(
        create_news_df(spark, {}, {}, {}, {"id_link": None}, title="old"), str(tmp_path)
    )
    timestamps = {
        "revised_at": datetime(2016, 3, 14),
        "received_at": datetime(2016, 3, 14),
    }
    feed_rows = [
        {
            "delivery_id": n,
            "id_link": n,
            "retracted": n == 3,
            "title": "new",
            **timestamps,
        }
        for n in (2, 3, 4)
    ]
    revised_news.merge(create_df(spark, NEWS_FEED_SCHEMA, feed_rows))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        items_df = revised_news.read().select("id_link", "title")
        assert "Sort" not in get_query_plan(items_df)
        assert sorted(map(tuple, items_df.collect()), key=str) == [
            (1, "old"),
            (2, "new"),
            (4, "new"),
            (None, "old"),
        ]


def test_publish_evaluates_news_once(spark, tmp_path):
    udf_calls = spark.sparkContext.accumulator(0)
    counting_udf = udf(lambda title: udf_calls.add(1) or title, "string")
    news_df = create_news_df(spark, {}, {}, {}, title="up down", topic="a").withColumn(
        "title", counting_udf("title")
    )
    ResultPublisher(spark, str(tmp_path)).publish(
        news_df, create_df(spark, FEEDBACK_SCHEMA, [])
    )
    assert udf_calls.value == 3


def test_means_are_always_rewritten_but_recomputed_only_for_new_feedback(
    spark, tmp_path
):
    udf_calls = spark.sparkContext.accumulator(0)
    counting_udf = udf(lambda id_link: udf_calls.add(1) or id_link, "long")
    publisher = ResultPublisher(spark, str(tmp_path))
    output_dir = tmp_path / "Facebook__hour.csv"

    def publish_and_read_means(series, feedback_signature):
        rows = [
            {
                "id_link": id_link,
                "platform": "Facebook",
                "topic": topic,
                "ts1": popularity,
                "ts2": popularity,
                "ts3": popularity,
            }
            for id_link, topic, popularity in series
        ]
        feedback_df = create_df(spark, FEEDBACK_SCHEMA, rows).withColumn(
            "id_link", counting_udf("id_link")
        )
        publisher.publish(
            create_news_df(spark), feedback_df, feedback_signature=feedback_signature
        )
        return [mean for (mean,) in read_csv_parts(output_dir, header=False)[1]]

    series = [(2, "b", 7), (1, "b", None), (2, "b", 7), (9, None, -1), (None, "a", 4)]
    assert publish_and_read_means(series, "first") == ["0.0", "4.0", "", "7.0", "7.0"]
    initial_part_files = set(output_dir.glob("part-*"))
    assert publish_and_read_means(series, "first") == ["0.0", "4.0", "", "7.0", "7.0"]
    assert udf_calls.value == len(series) and initial_part_files.isdisjoint(
        output_dir.glob("part-*")
    )
    assert publish_and_read_means([(1, "a", 3)], "second") == ["3.0"]


def test_write_word_counts_collects_group_sizes_once(spark, tmp_path, monkeypatch):
    news_df = create_news_df(
        spark, {"topic": "a"}, {"title": None}, {"id_link": 1}, title="up"
    )
    collect_calls = []
    original_collect = type(news_df).collect
    monkeypatch.setattr(
        type(news_df),
        "collect",
        lambda df: collect_calls.append(df) or original_collect(df),
    )
    write_word_counts(news_df, str(tmp_path))
    assert len(collect_calls) == 1
    assert read_csv_parts(tmp_path / "per_topic/field=title")[1] == [
        ["", "up", "1"],
        ["a", "up", "1"],
    ]


def test_group_sizes_treat_null_as_separate_group_per_key(spark):
    keys = ["publish_date", "topic"]
    news_df = create_news_df(
        spark,
        {"topic": "a", "publish_date": datetime(2016, 3, 14)},
        {"topic": "b"},
        {},
        {},
    )
    assert word_counts.compute_group_sizes(news_df, keys) == {
        "publish_date": (4, 3),
        "topic": (4, 2),
    }
    assert word_counts.compute_group_sizes(create_news_df(spark), keys) == {
        "publish_date": (0, 0),
        "topic": (0, 0),
    }


def test_measure_reads_title_and_headline_files_in_one_scan(spark, tmp_path):
    publisher = ResultPublisher(spark, str(tmp_path))
    paths = publisher.publish(
        create_news_df(spark, {"title": "up up", "headline": "a b"}),
        create_df(spark, FEEDBACK_SCHEMA, []),
    )
    word_count_paths = [path for path in paths if path.startswith("task1/")]
    metrics_df = publisher.measure(word_count_paths)
    assert (len(word_count_paths), get_query_plan(metrics_df).count("FileScan")) == (
        6,
        3,
    )
    assert_rows_equal(
        metrics_df,
        [(path, 1 if "title" in path else 2, 3, 2.0) for path in word_count_paths],
    )
