"""Test the jobs that read from a directory of CSV files.

The four six-slice series and their means are published sample values. All other records, valid or
malformed, are synthetic.
"""

from datetime import datetime

import pytest

from newstide import cli
from newstide.jobs import early_popularity, exploration, ingest, main_batch
from newstide.jobs.ingest import FeedbackIngest, NewsIngest
from newstide.plans import files, steps
from newstide.sources.feedback_files import scan_feedback_csv, scan_feedback_fileset
from newstide.sources.news_files import scan_news_csv
from newstide.sources.stored import VersionedOutput
from tests.awkward_tables import NEWS_HEADER, write_tables
from tests.comparison import assert_rows_equal, collect_rows
from tests.frames import to_local_path, read_csv_parts, write_files
from tests.large_paths import settings
from tests.stops import fail_before_commit

NEWS_FILE = f'''{NEWS_HEADER}
1,"Rates, ""up""","rates\r\nrise\\",Wire,economy,2016-01-04 09:00:00,0.5,-0.25,1e+02,12.0,2.5
2,"rates up 007","", Post ,economy,2016-02-30 09:00:00,NA,0.25,-1,0,3
3,too,few
x,a,b,c,d,,,,,,
'''
SIX_SLICE_HEADER = "IDLink,TS1,TS2,TS3,TS4,TS5,TS6"
FEEDBACK_FILES = {
    "Facebook_Economy.csv": f"{SIX_SLICE_HEADER}\n23,1,5,-1,-1,86,86\n24,-1,-1,-1,-1,86,86\n",
    "Facebook_Software.csv": f"{SIX_SLICE_HEADER}\r\n28,1,4,-1,-1,86,86\r\n29,1,1,2,-1,86,86",
    "later/LinkedIn_Economy.csv": '"IDLink","TS1","TS2"\n1e+01,NA,12.0\n5,1\nx,1,2\n',
    "Preview_Economy.csv": "IDLink,TS1\n1,1\n",
}


@pytest.fixture
def inbox(tmp_path):
    return write_files(
        tmp_path / "in box", {"News_Final.csv": NEWS_FILE, **FEEDBACK_FILES}
    )


def test_news_ingest_casts_types_quarantines_bad_records_and_is_idempotent(
    spark, tmp_path
):
    input_dir = write_files(tmp_path / "in", {"a/News.csv": NEWS_FILE})
    job = NewsIngest(spark, f"{tmp_path}/out")
    published_at = datetime(2016, 1, 4, 9)
    expected = [
        (
            1,
            'Rates, "up"',
            "rates\r\nrise\\",
            "Wire",
            "economy",
            published_at,
            0.5,
            -0.25,
            100,
            12,
            None,
        ),
        (2, "rates up 007", None, " Post ", "economy", None, None, 0.25, -1, 0, 3),
    ]
    with fail_before_commit("news", 1):
        job.load(input_dir)
    assert_rows_equal(job.load(input_dir), expected)
    assert_rows_equal(job.load(input_dir), expected)
    quarantined = [
        (path.endswith("/a/News.csv"), *rest)
        for path, *rest in collect_rows(job.quarantined())
    ]
    assert_rows_equal(
        quarantined,
        [(True, "wrong_width", "3,too,few"), (True, "bad_id", "x,a,b,c,d,,,,,,")],
    )

    write_files(tmp_path / "in", {"b/News.csv": NEWS_FILE})
    assert_rows_equal(job.load(input_dir), expected * 2)


def test_backlog_is_loaded_in_bounded_batches_without_checkpointing_raw_data(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(ingest, "BATCH_BYTES_PER_CORE", 1)
    monkeypatch.delattr(type(spark.range(0)), "checkpoint")
    input_dir = write_files(
        tmp_path / "in", {f"{index}/News.csv": NEWS_FILE for index in range(3)}
    )
    job = NewsIngest(spark, f"{tmp_path}/out")
    with fail_before_commit("news", 3):
        job.load(input_dir)
    assert job.result().count() == 4
    assert job.load(input_dir).count() == job.quarantined().count() == 6


def test_feedback_scan_preserves_slices_beyond_two_days(spark, tmp_path):
    lines = [
        (line_no, "Facebook_A.csv", ",".join(map(str, range(151))))
        for line_no in (1, 2)
    ]
    (series,) = steps.scan_feedback_csv(
        spark, write_tables(tmp_path, feedback_csv=lines)
    ).collect()
    assert (series.ts1, series.ts150) == (1, 150)


def test_news_scan_handles_crlf_and_byte_order_mark(spark, tmp_path):
    text = f'\ufeff{NEWS_HEADER}\r\n1,a,b,c,d,,,,1,2,3\r\n2,a,b,c,d,,,,1,2,"4"\r\n'
    write_files(tmp_path, {"News.csv": text})
    assert_rows_equal(
        scan_news_csv(spark, f"{tmp_path}/News.csv").select("id_link", "linkedin"),
        [(1, 3), (2, 4)],
    )


def test_feedback_ingest_infers_partitions_from_filenames_and_column_counts_from_headers(
    spark, tmp_path
):
    input_dir = write_files(tmp_path / "in", FEEDBACK_FILES)
    job = FeedbackIngest(spark, f"{tmp_path}/out")
    job.load(input_dir)
    series_df = job.load(input_dir)
    assert series_df.count() == 5
    assert_rows_equal(
        series_df.filter("platform = 'LinkedIn'"),
        [("LinkedIn", "economy", 10, [None, 12])],
    )
    assert any(
        "/platform=Facebook/topic=software/" in path for path in series_df.inputFiles()
    )
    rejected = [("wrong_width", "5,1"), ("bad_id", "x,1,2")]
    rejected += [("unknown_file", "IDLink,TS1"), ("unknown_file", "1,1")]
    assert_rows_equal(job.quarantined().select("reason", "record"), rejected)


def test_feedback_scan_reads_non_default_platforms_when_requested(spark, inbox):
    preview_df = scan_feedback_csv(spark, f"{inbox}/Preview_Economy.csv")
    assert (preview_df.columns, collect_rows(preview_df)) == (
        ["id_link", "ts1"],
        [(1, 1)],
    )
    assert_rows_equal(
        scan_feedback_fileset(spark, inbox, ["Preview"]),
        [("Preview", "economy", 1, 1, [1])],
    )


def test_feedback_scan_does_not_open_unrequested_files(spark, tmp_path):
    input_dir = write_files(
        tmp_path, {"Facebook_Economy.csv": "IDLink\n1\n", "broken.gz": "no gzip data"}
    )
    assert scan_feedback_fileset(spark, input_dir).count() == 1


def test_feedback_scan_skips_one_header_when_file_spans_partitions(spark, tmp_path):
    lines = "".join(f"{id_link},1,2\n" for id_link in range(-1, 3000))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        series_df = scan_feedback_fileset(
            spark, write_files(tmp_path, {"Facebook_Economy.csv": lines})
        )
        assert sorted(row.id_link for row in series_df.collect()) == list(range(3000))


def test_computes_means_for_requested_files_with_six_slices_per_day(
    spark, inbox, tmp_path
):
    topics = ["Economy", "Software", "economy"]
    means_df = early_popularity.run(
        spark, inbox, f"{tmp_path}/out", ["Facebook"], topics, day_slices=6
    )
    assert sorted(
        collect_rows(means_df.select("id_link", "hour_mean", "day_mean"))
    ) == [
        (23, 2.0, 29.666666666666668),
        (24, 0.0, 28.666666666666668),
        (28, 1.6666666666666667, 29.5),
        (29, 1.3333333333333333, 29.333333333333332),
    ]


def test_means_command_supports_values_only_and_logs_output_path(
    spark, inbox, tmp_path, caplog
):
    cli.main(["means", inbox, f"{tmp_path}/out", "--day-slices", "6", "--values-only"])
    output_dir = VersionedOutput(spark, f"{tmp_path}/out").current()
    assert output_dir in caplog.text

    def read_values(platform, horizon):
        _, rows = read_csv_parts(
            to_local_path(output_dir) / f"means/platform={platform}/horizon={horizon}",
            header=False,
        )
        return [value for (value,) in rows]

    assert read_values("Facebook", "hour") == [
        "2.0",
        "0.0",
        "1.6666666666666667",
        "1.3333333333333333",
    ]
    day_means = [
        "29.666666666666668",
        "28.666666666666668",
        "29.5",
        "29.333333333333332",
    ]
    assert read_values("Facebook", "day") == day_means and read_values(
        "LinkedIn", "day"
    ) == [""]


def test_means_command_reports_files_missing_slices(spark, inbox, tmp_path, caplog):
    cli.main(
        ["means", inbox, f"{tmp_path}/out", "--hour-slices", "2", "--day-slices", "6"]
    )
    _, report = read_csv_parts(
        to_local_path(VersionedOutput(spark, f"{tmp_path}/out").current())
        / "narrow_files"
    )
    assert report == [[f"file:{inbox}/later/LinkedIn_Economy.csv", "2", "day", "6"]]
    assert "too few slices" in caplog.text


def test_main_batch_resumes_after_failure_and_detects_new_input(spark, inbox, tmp_path):
    def get_output_versions():
        tasks = ("word_counts", "popularity", "sentiment", "cooccurrence")
        return [
            VersionedOutput(spark, f"{tmp_path}/out/{task}").state().version
            for task in tasks
        ]

    with fail_before_commit("cooccurrence", 1):
        main_batch.run(spark, inbox, f"{tmp_path}/out")
    assert get_output_versions() == [1, 1, 1, 0]
    assert_rows_equal(
        main_batch.run(spark, inbox, f"{tmp_path}/out"),
        [
            *(
                (1, f"{kind}_headline", 2, 2.0)
                for kind in ("total", "per_date", "per_topic")
            ),
            (1, "total_title", 3, 5.0),
            (1, "per_date_title", 5, 5.0),
            (1, "per_topic_title", 3, 5.0),
            (2, "Facebook_hour", 4, 5.0),
            (2, "Facebook_day", 4, 0.0),
            (2, "LinkedIn_hour", 1, 0.0),
            (2, "LinkedIn_day", 1, 0.0),
            (3, "topic_sentiment_summary", 1, 0.5),
            (4, "economy_title", 3, 8.0),
            (4, "economy_headline", 2, 0.0),
        ],
    )
    assert get_output_versions() == [1, 1, 1, 1]

    write_files(tmp_path / "in box", {"News_More.csv": NEWS_FILE})
    cli.main(["batch", inbox, f"{tmp_path}/out"])
    assert get_output_versions() == [2, 2, 2, 2]


def test_rejects_output_path_inside_input_directory(spark, inbox):
    with pytest.raises(ValueError, match="outside the input folder"):
        main_batch.run(spark, inbox, f"{inbox}/out")


def test_appended_archive_is_fully_loaded_without_duplicates(spark, tmp_path):
    records = [
        (index, f"{index}/News.csv", f"{index},a,b,c,d,,,,,,") for index in (1, 2)
    ]
    for n_records in (1, 2):
        data_dir = write_tables(tmp_path, news_csv=records[:n_records])
        assert (
            files.news_csv_ingest(spark, data_dir, f"{tmp_path}/out").count()
            == n_records
        )
    assert files.news_csv_ingest(spark, data_dir, f"{tmp_path}/out").count() == 2


def test_exploration_resumes_and_recomputes_only_outputs_affected_by_config_change(
    spark, inbox, tmp_path
):
    output_dir = f"{tmp_path}/out"
    with fail_before_commit("news_volume_trend", 1):
        exploration.run(spark, inbox, output_dir, ["the"])
    summaries = {
        row.output: row[1:]
        for row in exploration.run(spark, inbox, output_dir, ["the"]).collect()
    }
    assert summaries["bag_of_words_features"] == (1, 2.0) and summaries[
        "news_volume_trend"
    ] == (0, 0.0)
    assert {
        VersionedOutput(spark, f"{output_dir}/{name}").state().version
        for name in summaries
    } == {1}

    cli.main(["explore", inbox, output_dir, "--topic", "health"])
    recomputed = [
        name
        for name in summaries
        if VersionedOutput(spark, f"{output_dir}/{name}").state().version > 1
    ]
    assert recomputed == ["bag_of_words_features"]


def test_cli_lists_and_runs_queries(spark, sample_dir, tmp_path, capsys):
    cli.main(["list"])
    assert "word_count_total: Publish" in capsys.readouterr().out
    cli.main(
        ["query", "news_count_by_topic", sample_dir, "--save", f"{tmp_path}/result"]
    )
    assert "economy" in capsys.readouterr().out
    assert spark.read.parquet(f"{tmp_path}/result").columns == ["topic", "nr_news"]
