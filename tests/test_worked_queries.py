"""End-to-end query tests on small synthetic inputs, with results hand-calculated from each query's specification."""

import math
from datetime import date, datetime, timedelta

import pytest

from newstide.plans.catalog import catalog
from newstide.schemas import SLICE_COUNT, TABLE_SCHEMAS
from tests.awkward_tables import write_tables
from tests.comparison import assert_rows_equal, collect_rows

MONDAY = datetime(2016, 1, 4)


def day_at_offset(days):
    return MONDAY + timedelta(days)


def make_series_row(id_link, platform, *slice_values, final=None):
    return (
        id_link,
        platform,
        "t",
        *slice_values,
        *[None] * (SLICE_COUNT - len(slice_values) - 1),
        final,
    )


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on news items, defaulting to sequential IDs from 1 and topic ``t``."""

    def run_query(name, *items, **tables):
        items_with_defaults = (
            {"id_link": id_link, "topic": "t", **item}
            for id_link, item in enumerate(items, start=1)
        )
        news_rows = [
            tuple(map(item.get, TABLE_SCHEMAS["news"].names))
            for item in items_with_defaults
        ]
        return catalog()[name].run(
            spark,
            write_tables(tmp_path, news=news_rows, stop_words=[("the",)], **tables),
        )

    return run_query


def make_title_rows(*titles, **common_fields):
    return [{"title": title, **common_fields} for title in titles]


def test_sentiment_by_field(run):
    items = [
        {"sentiment_title": 0.5, "sentiment_headline": math.nan},
        {"sentiment_title": -0.25},
    ]
    assert_rows_equal(
        run("sentiment_by_field", *items), [("t", 2, 0.25, 0.125, 0, 0.0, None)]
    )


def test_vocabulary_pairs(run):
    expected = [
        ("t", 1, "b", 2, "a", 0.5),
        ("t", 1, "b", 3, "c", 0.5),
        ("t", 2, "a", 3, "c", 0.25),
    ]
    assert_rows_equal(
        run("vocabulary_pairs", *make_title_rows("b b a", "b", "c", None)), expected
    )


def test_daily_counts_are_sorted_by_day(run):
    timestamps = [
        day_at_offset(2),
        day_at_offset(0),
        datetime(2015, 11, 9, 23),
        day_at_offset(0) + timedelta(hours=23),
        None,
    ]
    items = [
        *({"publish_date": timestamp} for timestamp in timestamps),
        {"publish_date": day_at_offset(1), "topic": "z"},
    ]
    expected = [
        ("t", date(2016, 1, 4), 2),
        ("z", date(2016, 1, 5), 1),
        ("t", date(2016, 1, 6), 1),
    ]
    assert collect_rows(run("news_count_by_topic_day", *items)) == expected


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("prune_sparse_terms_by_topic", [("t", "kept", 2, 3, 100)]),
        ("prune_sparse_terms", [(1, "t", "kept", 2), (2, "t", "kept", 1)]),
        ("drop_empty_documents", [(1, 2), (2, 1)]),
        (
            "join_doc_metadata",
            [
                (1, "t", "kept", 2, MONDAY, 0.5, None),
                (2, "t", "kept", 1, None, None, None),
            ],
        ),
    ],
)
def test_terms_require_document_frequency_above_one_percent(run, name, expected):
    first_item = {
        "headline": "kept rare kept",
        "publish_date": MONDAY,
        "sentiment_title": 0.5,
    }
    assert_rows_equal(
        run(
            name, first_item, {"headline": "Kept!"}, {"headline": "lonely"}, *[{}] * 97
        ),
        expected,
    )


def test_chronological_index(run):
    items = [
        {"publish_date": timestamp}
        for timestamp in (None, day_at_offset(1), day_at_offset(0), day_at_offset(1))
    ]
    indexed_df = run("chronological_index", *items, {"topic": None}).select(
        "id_link", "seq"
    )
    assert_rows_equal(indexed_df, [(3, 1), (2, 2), (4, 3), (1, 4), (5, 1)])


def test_normalize_corpus_lowercases_letters_from_recent_unicode_versions(run):
    (row,) = run("normalize_corpus", {"headline": "ⰯꟀ\U00010570"}).collect()
    assert "ⱟꟁ\U00010597" in row.asDict().values()


def test_trending_words_daily(run):
    earlier_items = [
        *make_title_rows("storm", publish_date=day_at_offset(0)),
        *make_title_rows("vote", publish_date=day_at_offset(1)),
    ]
    current_items = make_title_rows(
        "the storm vote", "the vote storm storm once", publish_date=day_at_offset(8)
    )
    expected = [
        ("t", day_at_offset(8).date(), "storm", 2, 0, 14.0, 1),
        ("t", day_at_offset(8).date(), "vote", 2, 1, 7.0, 2),
    ]
    assert_rows_equal(
        run("trending_words_daily", *earlier_items, *current_items), expected
    )


def test_frequent_word_sets(run):
    result_df = run(
        "frequent_word_sets",
        *make_title_rows("c b a the", "a b c d the", "the a b c d", "a b")
    )
    assert_rows_equal(
        result_df,
        [
            ("t", "a b", 2, 4),
            ("t", "a c", 2, 3),
            ("t", "b c", 2, 3),
            ("t", "a b c", 3, 3),
        ],
    )


def test_word_pair_association(run):
    result_df = run(
        "word_pair_association",
        *make_title_rows("a b", "b a c", "a b c", "a", None, None)
    )
    assert_rows_equal(result_df, [("t", "a", "b", 3, 4, 3, 1.5)])


def test_title_phrase_counts(run):
    assert_rows_equal(
        run("title_phrase_counts", *make_title_rows("a a a", "a a b")),
        [("t", "a a", 2, 3, 2)],
    )


def test_vocabulary_growth(run):
    items = [
        *make_title_rows("a b a", publish_date=day_at_offset(0)),
        *make_title_rows("b", headline="c", publish_date=day_at_offset(3)),
    ]
    expected = [
        ("t", day_at_offset(0).date(), 3, 2, 2, 2),
        ("t", day_at_offset(3).date(), 2, 2, 1, 3),
    ]
    assert_rows_equal(run("vocabulary_growth", *items), expected)


def test_tfidf_keywords(run):
    result_df = run(
        "tfidf_keywords", {"headline": "vote vote bank"}, {"headline": "vote"}, {}, {}
    )
    tied_score = math.log(4)
    assert_rows_equal(
        result_df,
        [
            (1, "bank", 1, 1, tied_score, 1),
            (1, "vote", 2, 2, tied_score, 2),
            (2, "vote", 1, 2, tied_score / 2, 1),
        ],
    )


def test_slices_from_readings(run):
    samples = [
        (-1, 99),
        (21, 5),
        (40, 8),
        (40, 7),
        (61, -1),
        (80, 6),
        (48 * 60 + 1, 99),
    ]
    readings = [
        (
            reading_id,
            1,
            "Facebook",
            MONDAY + timedelta(minutes=offset_minutes),
            MONDAY,
            popularity,
        )
        for reading_id, (offset_minutes, popularity) in enumerate(samples)
    ]
    result_df = run(
        "slices_from_readings", {"publish_date": MONDAY}, feedback_readings=readings
    )
    assert_rows_equal(result_df, [(1, "Facebook", "t", [-1, 7, 7, *[6] * 141])])


def test_cross_platform_rank_correlation(run):
    pairs = [(0, 10), (5, 20), (5, 900), (-1, 1)]
    result_df = run(
        "cross_platform_rank_correlation",
        *({"facebook": a, "linkedin": b} for a, b in pairs)
    )
    assert_rows_equal(result_df, [("t", "Facebook", "LinkedIn", 3, math.sqrt(3) / 2)])


def test_engagement_by_clock_hour(run):
    item = {"publish_date": MONDAY + timedelta(hours=23, minutes=30)}
    result_df = run(
        "engagement_by_clock_hour",
        item,
        feedback=[make_series_row(1, "Facebook", 2, 5, 3, 9)],
    )
    assert_rows_equal(
        result_df.filter("total_gain > 0"),
        [("Facebook", 1, 23, 2, 2, 5), ("Facebook", 2, 0, 3, 1, 4)],
    )
    assert result_df.count() == 49


def test_platform_lead_lag(run):
    feedback = [
        make_series_row(1, "Facebook", 1),
        make_series_row(1, "LinkedIn", -1, 0, 4),
        make_series_row(1, "GooglePlus", 0),
    ]
    feedback += [
        make_series_row(2, "Facebook", 0, 1),
        make_series_row(2, "LinkedIn", 1),
    ]
    expected = [
        ("Facebook", "LinkedIn", 2, 1, 0.5),
        ("Facebook", "LinkedIn", -1, 1, 0.5),
    ]
    assert_rows_equal(run("platform_lead_lag", feedback=feedback), expected)


def test_popularity_growth_curve(run):
    feedback = [
        make_series_row(1, "Facebook", popularity, final=10)
        for popularity in (-1, 1, 2, 4, 33, None)
    ]
    result_df = run("popularity_growth_curve", feedback=feedback).filter(
        "slice_no <= 2"
    )
    assert_rows_equal(
        result_df,
        [("Facebook", "t", 1, 4, 8.0, 0.3), ("Facebook", "t", 2, 0, None, None)],
    )


def test_top_news_per_topic_day(run):
    result_df = run(
        "top_news_per_topic_day",
        *({"facebook": n, "publish_date": MONDAY} for n in [*[1] * 11, 9, 0])
    )
    expected = [
        (1, 12, 0.45),
        *((id_link + 1, id_link, 0.05) for id_link in range(1, 10)),
    ]
    assert_rows_equal(result_df.select("rank", "id_link", "share"), expected)


def test_daily_sentiment_moving_average(run):
    first_item = {
        "publish_date": day_at_offset(0),
        "sentiment_title": 1.0,
        "sentiment_headline": 0.5,
    }
    result_df = run(
        "daily_sentiment_moving_average",
        first_item,
        {"publish_date": day_at_offset(6), "sentiment_title": 0.0},
    )
    expected = [
        ("t", day_at_offset(6).date(), 1, 0.0, 0.5),
        ("t", day_at_offset(7).date(), 0, None, 0.0),
    ]
    assert_rows_equal(result_df.filter("day IN ('2016-01-10', '2016-01-11')"), expected)


def test_news_quality_report(run):
    base_fields = {"title": "a", "headline": "b", "source": "c", "publish_date": MONDAY}
    valid_item = base_fields | dict.fromkeys(
        [
            "sentiment_title",
            "sentiment_headline",
            "facebook",
            "google_plus",
            "linkedin",
        ],
        0,
    )
    invalid_fields = {
        "title": " \t",
        "publish_date": datetime(2016, 7, 8),
        "sentiment_title": math.inf,
        "linkedin": -1,
    }
    assert_rows_equal(
        run("news_quality_report", valid_item, valid_item | invalid_fields, {}),
        [("t", 3, 2, 1, 1, 1, 1, 2, 1, 1)],
    )


def test_feedback_quality_report(run):
    feedback = [
        make_series_row(1, "Facebook", 3, -1, 2),
        make_series_row(1, "Facebook", -1),
        *[make_series_row(2, "Facebook", -2, 1)] * 2,
    ]
    feedback.append(make_series_row(9, "Facebook", *[1] * 143, final=1))
    result_df = run("feedback_quality_report", {}, {"topic": "T"}, feedback=feedback)
    assert_rows_equal(result_df, [("Facebook", "t", 5, 3, 1, 4, 1, 1, 1, 2, 1, 2)])


def test_final_popularity_reconciliation(run):
    items = [{"facebook": final} for final in (5, 6, -1, 5, None)]
    feedback = [
        make_series_row(id_link, "Facebook", final=final)
        for id_link, final in enumerate([5, 5, 5, -1, None, 5], 1)
    ]
    result_df = run("final_popularity_reconciliation", *items, feedback=feedback).drop(
        "platform"
    )
    expected_unknown_rows = [
        (3, 5, -1, "unknown_in_news"),
        (4, -1, 5, "unknown_in_feedback"),
    ]
    assert_rows_equal(
        result_df,
        [(2, 5, 6, "differs"), *expected_unknown_rows, (6, 5, None, "no_item")],
    )
