"""Tests for physical plan properties that affect performance on large tables."""

import re

import pytest

from newstide.operators import bag_of_words, joins, series, word_counts
from newstide.plans.catalog import catalog
from newstide.sources.tables import read_table
from tests.comparison import get_query_plan


def get_scanned_columns(df):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", get_query_plan(df, "formatted"))
    return {name for schema in schemas for name in re.findall(r"(\w+):", schema)}


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("news_count_by_topic", "topic publish_date"),
        ("sentiment_by_field", "topic sentiment_title sentiment_headline"),
        ("normalize_corpus", "id_link headline"),
        (
            "final_popularity_reconciliation",
            "id_link platform ts144 facebook google_plus linkedin",
        ),
    ],
)
def test_unused_columns_are_pruned(spark, sample_dir, name, columns):
    assert get_scanned_columns(catalog()[name].run(spark, sample_dir)) == set(
        columns.split()
    )


def test_study_period_filter_is_pushed_down(spark, sample_dir):
    plan = get_query_plan(
        catalog()["news_count_by_topic"].run(spark, sample_dir), "formatted"
    )
    assert "GreaterThanOrEqual(publish_date,2015-11-10T00:00)" in plan
    assert "LessThan(publish_date,2016-07-08T00:00)" in plan


def test_early_means_avoid_shuffle_and_scan_only_first_day(spark, sample_dir):
    means_df = series.early_means(read_table(spark, sample_dir, "feedback"))
    assert "Exchange" not in get_query_plan(means_df)
    assert len(get_scanned_columns(means_df)) == 3 + 72


def test_document_term_matrix_avoids_shuffle_and_normalizes_once(spark, sample_dir):
    bags_df = bag_of_words.add_bag_of_words(
        read_table(spark, sample_dir, "news"), ["the"]
    )
    plan = get_query_plan(bag_of_words.document_term_counts(bags_df))
    assert "Exchange" not in plan and plan.count("regexp_extract_all") == 1


def test_both_fields_are_counted_in_one_scan_and_one_shuffle(spark, sample_dir):
    plan = get_query_plan(
        word_counts.count_words_and_items(
            read_table(spark, sample_dir, "news"), ["topic"]
        )
    )
    assert (
        plan.count("FileScan"),
        plan.count("Exchange"),
        plan.count("regexp_replace"),
    ) == (1, 1, 1)


@pytest.fixture
def plans_run(spark, awkward_dir, as_if_large, monkeypatch):
    """Return a function that runs a query on the large-data code paths and returns its checkpoint and result plans."""

    def capture_plans(name):
        plans, dataframe_class = [], type(spark.range(0))
        original_checkpoint = dataframe_class.checkpoint
        monkeypatch.setattr(
            dataframe_class,
            "checkpoint",
            lambda df: plans.append(get_query_plan(df)) or original_checkpoint(df),
        )
        result_df = catalog()[name].run(spark, awkward_dir)
        return [*plans, get_query_plan(result_df)]

    return capture_plans


def test_word_count_by_publish_time_scans_text_once_without_joining_it(plans_run):
    (scan_plan,) = (
        plan for plan in plans_run("word_count_by_publish_time") if "FileScan" in plan
    )
    assert scan_plan.count("FileScan") == 1 and "Join" not in scan_plan


def test_word_pairs_are_generated_once(plans_run):
    pair_generation_pattern = re.compile(r"Generate .*word2#\d+\]$", re.MULTILINE)
    assert (
        sum(
            bool(pair_generation_pattern.search(plan))
            for plan in plans_run("word_pair_association")
        )
        == 1
    )


def test_growth_curve_explodes_series_twice(plans_run):
    assert (
        sum(
            plan.count("posexplode(slices")
            for plan in plans_run("popularity_growth_curve")
        )
        == 2
    )


def test_distinct_topics_skips_word_counting(plans_run):
    (plan,) = plans_run("distinct_topics")
    assert "Generate" not in plan and plan.count("Exchange") == 1


def test_sketches_are_merged_in_two_levels(plans_run):
    for name in ("approx_top_words", "approx_popularity_quantiles"):
        assert plans_run(name)[-1].count("Exchange") == 2


def test_id_filter_pushes_down_separate_ranges_for_distant_ids(spark, sample_dir):
    ids_df = spark.sql("SELECT explode(array(5L, 9000000000L, 9000000001L)) AS id_link")
    plan = get_query_plan(
        read_table(spark, sample_dir, "news").transform(joins.build_id_filter(ids_df)),
        "formatted",
    )
    assert (
        "LessThanOrEqual(id_link,5)" in plan
        and "GreaterThanOrEqual(id_link,9000000000)" in plan
    )
