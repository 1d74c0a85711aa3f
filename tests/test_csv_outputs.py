"""Test the headers, sort order and layout of published files by reading them without Spark."""

from collections import Counter
from datetime import datetime
from itertools import groupby

import pyarrow.parquet as pq
import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from newstide.plans.catalog import catalog
from newstide.sources.csv_files import read_csv, write_csv
from newstide.sources.stored import VersionedOutput
from tests.comparison import collect_rows
from tests.frames import create_df, to_local_path, read_csv_parts

# Synthetic fragments that CSV writers and parsers tend to treat specially.
FRAGMENTS = [*',"\\\t\n\r #\x00\ufeff\uffffé📈', "\r\n", '""', "\\N", "NA", "null"]
TEXT_STRATEGY = st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=4).map(
    "".join
)


def publish(spark, name, data_dir, output_dir):
    """Run a query and return its rows and the directory of its published files."""
    rows = catalog()[name].run(spark, data_dir, str(output_dir)).collect()
    return rows, to_local_path(VersionedOutput(spark, str(output_dir)).current())


@settings(
    max_examples=5,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
)
@given(st.lists(st.tuples(TEXT_STRATEGY, TEXT_STRATEGY), min_size=150, max_size=150))
def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path_factory, pairs):
    rows = [(first, index, second) for index, (first, second) in enumerate(pairs)]
    schema = "first string, at int, second string"
    path = f"{tmp_path_factory.mktemp('csv')}/out"
    write_csv(create_df(spark, schema, rows), path)
    assert collect_rows(read_csv(spark, path, schema).orderBy("at")) == rows


def test_csv_round_trip_preserves_numbers_timestamps_and_long_text(spark, tmp_path):
    schema = "id bigint, score double, time timestamp_ntz, text string"
    rows = [
        (-(2**63), 5e-324, datetime(1, 1, 1), "x\n" * 600_000),
        (0, float("-inf"), datetime(2016, 3, 13, 2, 30, 0, 120), None),
        (2**63 - 1, 0.1 + 0.2, None, ""),
    ]
    write_csv(create_df(spark, schema, rows), f"{tmp_path}/out")
    assert (
        collect_rows(read_csv(spark, f"{tmp_path}/out", schema).orderBy("id")) == rows
    )


def test_total_counts_are_written_in_position_order(
    spark, awkward_dir, tmp_path, as_if_large
):
    rows, output_dir = publish(spark, "word_count_total", awkward_dir, tmp_path)
    for field in ("title", "headline"):
        expected = [
            list(map(str, row[1:])) for row in sorted(rows) if row.field == field
        ]
        assert read_csv_parts(output_dir / f"field={field}") == (
            {("", "word", "count")},
            expected,
        )
    assert (
        min(output_dir.glob("*/part-*.csv")).read_text().startswith(",word,count\n0,")
    )


@pytest.mark.parametrize(
    ("name", "key"),
    [("word_count_by_topic", "topic"), ("word_count_by_publish_time", "date")],
)
def test_groups_are_written_contiguously_in_rank_order(
    spark, awkward_dir, tmp_path, as_if_large, name, key
):
    rows, output_dir = publish(spark, name, awkward_dir, tmp_path)
    headers, csv_rows = read_csv_parts(output_dir / "field=title", nulls=True)
    assert headers == {(key, "word", "count")}
    assert len(csv_rows) == sum(row.field == "title" for row in rows)
    groups = [list(group) for _, group in groupby(csv_rows, lambda record: record[0])]
    assert len(groups) == len({record[0] for record in csv_rows})
    assert all(
        group == sorted(group, key=lambda record: (-int(record[2]), record[1]))
        for group in groups
    )


def test_matrices_are_square_and_labelled_in_rank_order(spark, awkward_dir, tmp_path):
    cells_df = catalog()["cooccurrence_matrices"].run(spark, awkward_dir, str(tmp_path))
    output_dir = to_local_path(VersionedOutput(spark, f"{tmp_path}/matrices").current())
    assert (
        len(list(output_dir.glob("*/*/part-*.csv")))
        == cells_df.select("field", "topic").distinct().count()
    )
    economy_cells = (
        cells_df.filter("field = 'title' AND topic = 'economy'")
        .orderBy("rank1", "rank2")
        .collect()
    )
    cells_by_row = groupby(economy_cells, lambda cell: cell.word1)
    expected = [
        [word, *(str(cell["count"]) for cell in row)] for word, row in cells_by_row
    ]
    labels = ("", *(row[0] for row in expected))
    assert read_csv_parts(output_dir / "field=title" / "topic=economy") == (
        {labels},
        expected,
    )


def test_means_have_one_headerless_output_per_platform_and_horizon(
    spark, awkward_dir, tmp_path
):
    rows, output_dir = publish(spark, "early_popularity_means", awkward_dir, tmp_path)
    assert len(list(output_dir.glob("platform=*/horizon=*"))) == 2 * len(
        {row.platform for row in rows}
    )
    _, csv_rows = read_csv_parts(
        output_dir / "platform=Facebook" / "horizon=day", header=False
    )
    expected = Counter(row.day_mean for row in rows if row.platform == "Facebook")
    assert Counter(float(mean) if mean else None for *_, mean in csv_rows) == expected


def test_rerun_replaces_sentiment_summary(spark, awkward_dir, sample_dir, tmp_path):
    publish(spark, "topic_sentiment_summary", awkward_dir, tmp_path)
    rows, output_dir = publish(spark, "topic_sentiment_summary", sample_dir, tmp_path)
    headers, csv_rows = read_csv_parts(output_dir, nulls=True)
    assert headers == {("Topic", "Total_Sum_Sentiment", "Avg_Sentiment")}
    assert {topic: float(total) for topic, total, _ in csv_rows} == {
        row[0]: row[1] for row in rows
    }


def test_wide_feature_table_contains_term_counts_in_seq_order(
    spark, awkward_dir, tmp_path, as_if_large
):
    cells, output_dir = publish(spark, "bag_of_words_features", awkward_dir, tmp_path)
    wide_rows = [
        row
        for part in sorted(output_dir.glob("part-*"))
        for row in pq.read_table(part).to_pylist()
    ]
    assert [row["seq"] for row in wide_rows] == sorted({cell.seq for cell in cells})
    actual = {
        (row["id_link"], name): row[name]
        for row in wide_rows
        for name in row
        if name.startswith("term_")
    }
    expected = {(cell.id_link, f"term_{cell.term}"): cell.tf for cell in cells}
    assert actual == dict.fromkeys(actual, 0) | expected
