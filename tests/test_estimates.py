"""Test that approximate queries stay within their stated error bounds of the exact results."""

import math

import pytest

from newstide.operators import sketches
from newstide.plans import estimates
from newstide.plans import sql_terms as sql
from tests.comparison import connect


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_exact_results(data_dir, query, n_keys):
    with connect(data_dir) as connection:
        return {row[:n_keys]: row[n_keys:] for row in connection.sql(query).fetchall()}


def test_approx_vocabulary_size_is_within_error_bound(spark, data_dir):
    exact_results = query_exact_results(
        data_dir,
        f"""SELECT field, topic, period, count(*), count(DISTINCT word)
        FROM (SELECT *, unnest([strftime(publish_date, '%Y-%m'), 'all']) AS period FROM {sql.word_occurrences()})
        WHERE publish_date IS NOT NULL GROUP BY ALL""",
        3,
    )
    for *key, n_tokens, estimate in estimates.approx_vocabulary_size(
        spark, data_dir
    ).collect():
        exact_n_tokens, exact_n_words = exact_results.pop(tuple(key))
        assert n_tokens == exact_n_tokens and abs(estimate - exact_n_words) <= max(
            0.05 * exact_n_words, 2
        )
    assert not exact_results


def test_approx_top_words_are_within_error_bound(spark, data_dir):
    exact_results = query_exact_results(
        data_dir,
        f"""SELECT field, topic, word, count(*), sum(count(*)) OVER (PARTITION BY field, topic)
        FROM {sql.word_occurrences()} GROUP BY field, topic, word""",
        3,
    )
    for *key, estimate, n_tokens in estimates.approx_top_words(
        spark, data_dir
    ).collect():
        count, exact_n_tokens = exact_results.pop(tuple(key))
        assert n_tokens == exact_n_tokens and count >= 0.001 * exact_n_tokens >= abs(
            estimate - count
        )
    assert all(
        count < 0.002 * exact_n_tokens
        for count, exact_n_tokens in exact_results.values()
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    title_expr = "CASE WHEN id % 500 = 0 THEN 'heavy' WHEN id % 1100 = 1 THEN 'light' ELSE 'w' || id END AS title"
    news_df = spark.range(300_000).selectExpr(
        title_expr, "string(NULL) AS headline", "'t' AS topic"
    )
    (heavy_hitter,) = sketches.find_heavy_hitters(news_df).collect()
    assert heavy_hitter.word == "heavy" and abs(heavy_hitter.approx_count - 600) <= 300


def test_approx_popularity_quantiles_are_within_rank_error_bound(spark, data_dir):
    exact_results = query_exact_results(
        data_dir,
        f"""SELECT platform, slice_no, unnest([25, 50, 75, 90, 99]), list(level ORDER BY level)
        FROM {sql.SLICE_LEVELS} WHERE level >= 0 GROUP BY platform, slice_no""",
        3,
    )
    for *key, n, estimate in estimates.approx_popularity_quantiles(
        spark, data_dir
    ).collect():
        (levels,), quantile = exact_results.pop(tuple(key)), key[2] / 100
        min_rank = max(math.floor((quantile - 0.005) * n), 1)
        max_rank = math.ceil((quantile + 0.005) * n)
        assert n == len(levels) and estimate in levels[min_rank - 1 : max_rank]
    assert not exact_results
