"""Tests for publishing results to fixed output paths, using synthetic news."""

import pytest

from newstide.jobs.publication import ResultPublisher
from newstide.plans.catalog import catalog
from newstide.plans.sql_terms import REVISED_NEWS
from newstide.schemas import FEEDBACK_SCHEMA
from newstide.sources.filesystem import FileSystemDirectory
from tests.comparison import connect
from tests.frames import create_df, create_news_df, read_csv_parts, write_files


@pytest.fixture
def feedback(spark):
    row = {
        "id_link": 1,
        "platform": "Face book",
        "topic": "a",
        "ts1": -1,
        "ts2": 3,
        "ts3": 6,
    }
    return create_df(spark, FEEDBACK_SCHEMA, [row, row])


def test_republish_overwrites_previous_output_after_partial_failure(
    spark, feedback, tmp_path, monkeypatch
):
    publisher = ResultPublisher(spark, str(tmp_path))
    publisher.publish(
        create_news_df(spark, {"title": "old words", "topic": "gone"}),
        feedback,
        "before",
    )
    news_df = create_news_df(
        spark, {"title": "up up down", "topic": "a_{b},c", "sentiment_title": 0.5}
    )
    original_move_in = FileSystemDirectory.move_in

    def move_in_then_fail(*args):
        original_move_in(*args)
        raise RuntimeError("stopped on purpose")

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="on purpose"
    ):
        patch.setattr(FileSystemDirectory, "move_in", move_in_then_fail)
        publisher.publish(news_df, feedback, "after")
    resumed_publisher = ResultPublisher(spark, str(tmp_path))
    metrics_by_path = {
        path: metrics
        for path, *metrics in resumed_publisher.measure(
            resumed_publisher.publish(news_df, feedback, "after")
        ).collect()
    }

    assert metrics_by_path.pop("task4/co_occurrence_matrix_a%5F%7Bb%7D%2Cc_Title.csv")[
        :2
    ] == [2, 3]
    assert metrics_by_path["task1/total_title_word_counts.csv"] == [2, 3, 3.0]
    assert metrics_by_path["task3/topic_sentiment_summary.csv"] == [1, 3, 0.5]
    assert metrics_by_path["Face%20book__hour.csv"] == [2, 1, 6.0]
    assert metrics_by_path["Face%20book__day.csv"] == [2, 1, 0.0]
    assert not any("task4" in path or "headline" in path for path in metrics_by_path)
    assert read_csv_parts(tmp_path / "task1/total_title_word_counts.csv")[1] == [
        ["0", "up", "2"],
        ["1", "down", "1"],
    ]
    assert (
        read_csv_parts(tmp_path / "task4/co_occurrence_matrix_gone_Title.csv")[1] == []
    )


def test_publish_refuses_to_overwrite_part_files_from_another_run(
    spark, feedback, tmp_path
):
    write_files(tmp_path, {"Other__day.csv/part-0.csv": "1.0\n"})
    with pytest.raises(FileExistsError, match="Other__day"):
        ResultPublisher(spark, str(tmp_path)).publish(create_news_df(spark), feedback)
    assert [path.name for path in tmp_path.glob("*.csv/part-*")] == ["part-0.csv"]


def build_expected_files(data_dir):
    """Yield the expected file metrics for revised news published to an empty directory, using each query's SQL."""
    with connect(data_dir) as connection:
        connection.execute(
            f"CREATE TABLE revised AS FROM {REVISED_NEWS}; CREATE OR REPLACE VIEW news AS FROM revised"
        )

        def aggregate_query(query_name, select_list):
            return connection.sql(
                f"SELECT {select_list} FROM ({catalog()[query_name].sql}) GROUP BY ALL"
            ).fetchall()

        for query_name, path_template in {
            "word_count_total": "task1/total_{}_word_counts.csv",
            "word_count_by_publish_time": "task1/per_date_word_counts_{}.csv",
            "word_count_by_topic": "task1/per_topic_word_counts_{}.csv",
        }.items():
            for field, n_rows, total in aggregate_query(
                query_name, "field, count(*), sum(count)"
            ):
                yield path_template.format(field), n_rows, 3, float(total)
        for horizon in ("hour", "day"):
            select_list = f"platform, count(*), sum({horizon}_mean)"
            for platform, n_rows, total in aggregate_query(
                "early_popularity_means", select_list
            ):
                yield f"{platform}__{horizon}.csv", n_rows, 1, total or 0.0
        for n_rows, total in aggregate_query(
            "topic_sentiment_summary", "count(*), sum(total_sum_sentiment)"
        ):
            yield "task3/topic_sentiment_summary.csv", n_rows, 3, total
        select_list = "topic, field, count(DISTINCT word1), sum(count)"
        for topic, field, n_rows, total in aggregate_query(
            "cooccurrence_matrices", select_list
        ):
            yield f"task4/co_occurrence_matrix_{topic}_{field.capitalize()}.csv", n_rows, n_rows + 1, float(
                total
            )
