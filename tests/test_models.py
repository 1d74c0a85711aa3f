"""Test the models for holdout accuracy, data leakage and edge-case handling."""

import random
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from newstide.models import latent, text_models, word_vectors
from newstide.models.themes import Themes, discover_themes
from newstide.models.volume_forecast import forecast_volume
from newstide.operators.bag_of_words import build_feature_table, add_bag_of_words
from newstide.operators.selection import Period
from newstide.plans import features, models
from newstide.plans import sql_terms as sql
from newstide.schemas import SLICE_COLUMNS
from newstide.session import checkpoint
from newstide.sources.stored import VersionedOutput
from tests.comparison import assert_matches_sql, connect
from tests.frames import create_news_df

TRAIN_SPLIT_PREDICATE = "coalesce(publish_date < '2016-05-01', false)"
THEME_WORDS = [
    ["flood", "river", "dike", "rain"],
    ["merger", "bidder", "shares", "board"],
    ["virus", "clinic", "dose", "fever"],
]


def table(data_dir, query):
    with connect(data_dir) as connection:
        return connection.sql(query).df()


def write_modified_tables(data_dir, output_dir, **queries):
    """Run each query against the original tables, write it as a named table and return the directory."""
    with connect(data_dir) as connection:
        for name, query in queries.items():
            connection.sql(query).write_parquet(str(output_dir / f"{name}.parquet"))
    return str(output_dir)


def held_out(result, examples):
    """Assert that the result covers exactly the holdout examples and return it sorted by key."""
    keys = [name for name in ("id_link", "platform") if name in examples]
    result = result.toPandas().sort_values(keys, ignore_index=True)
    expected = (
        examples[~examples["trains"]]
        .drop(columns="trains")
        .sort_values(keys, ignore_index=True)
    )
    pd.testing.assert_frame_equal(result[expected.columns], expected, check_dtype=False)
    return result


def compute_relative_rmse(result, examples, column):
    """Return the RMSE relative to a baseline that predicts each platform's training mean."""
    baseline = result["platform"].map(
        examples[examples["trains"]].groupby("platform")["actual"].mean()
    )
    assert np.isfinite(result[column]).all() and (result[column] >= 0).all()
    return np.linalg.norm(result[column] - result["actual"]) / np.linalg.norm(
        baseline - result["actual"]
    )


def run_early_slices_model(spark, data_dir):
    examples = table(
        data_dir,
        f"""SELECT id_link, platform, ln(1 + max(ts144)) AS actual, {TRAIN_SPLIT_PREDICATE} AS trains
        FROM feedback JOIN news USING (id_link) WHERE publish_date IS NOT NULL AND ts144 >= 0 GROUP BY ALL""",
    )
    return (
        held_out(models.predict_final_from_early_slices(spark, data_dir), examples),
        examples,
    )


def run_publication_model(spark, data_dir):
    examples = table(
        data_dir,
        f"""SELECT id_link, platform, ln(1 + popularity) AS actual, {TRAIN_SPLIT_PREDICATE} AS trains
        FROM {sql.NEWS_BY_PLATFORM} WHERE publish_date IS NOT NULL AND popularity >= 0""",
    )
    return (
        held_out(models.predict_popularity_at_publication(spark, data_dir), examples),
        examples,
    )


def topics(spark, data_dir):
    examples = table(
        data_dir,
        f"SELECT id_link, topic, {TRAIN_SPLIT_PREDICATE} AND topic IS NOT NULL AS trains FROM news",
    )
    return (
        held_out(models.classify_topic_from_text(spark, data_dir), examples),
        examples,
    )


def run_sentiment_model(spark, data_dir):
    label_expr = sql.finite_or_null("sentiment_headline")
    is_train_expr = f"{TRAIN_SPLIT_PREDICATE} AND actual IS NOT NULL"
    examples = table(
        data_dir,
        f"SELECT id_link, {label_expr} AS actual, {is_train_expr} AS trains FROM news",
    )
    return (
        held_out(models.predict_headline_sentiment(spark, data_dir), examples),
        examples,
    )


def test_early_slices_model_beats_baseline_without_leaking_later_slices(
    spark, sample_dir, tmp_path
):
    result, examples = run_early_slices_model(spark, sample_dir)
    assert (
        compute_relative_rmse(result, examples, "from_hour") <= 0.95
        and compute_relative_rmse(result, examples, "from_day") <= 0.6
    )

    factor_expr = f"if(id_link IN (SELECT id_link FROM news WHERE NOT {TRAIN_SPLIT_PREDICATE}), 7, 1) AS factor"
    for column, n_observed in (("from_hour", 3), ("from_day", 72)):
        scaled_slices = ", ".join(
            f"{name} * factor AS {name}" for name in SLICE_COLUMNS[n_observed:]
        )
        feedback_sql = f"SELECT * EXCLUDE (factor) REPLACE ({scaled_slices}) FROM (SELECT *, {factor_expr} FROM feedback)"
        data_dir = write_modified_tables(
            sample_dir, tmp_path, feedback=feedback_sql, news="FROM news"
        )
        perturbed, _ = run_early_slices_model(spark, data_dir)
        np.testing.assert_allclose(perturbed[column], result[column], atol=1e-8)


def test_publication_model_beats_baseline_without_label_leakage(
    spark, sample_dir, tmp_path
):
    result, examples = run_publication_model(spark, sample_dir)
    assert compute_relative_rmse(result, examples, "predicted") <= 0.95
    news_sql = f"SELECT * REPLACE (facebook * if({TRAIN_SPLIT_PREDICATE}, 1, 50) AS facebook) FROM news"
    perturbed, _ = run_publication_model(
        spark, write_modified_tables(sample_dir, tmp_path, news=news_sql)
    )
    np.testing.assert_allclose(perturbed["predicted"], result["predicted"], atol=1e-8)


def test_topic_classifier_beats_baseline_without_label_leakage(
    spark, sample_dir, tmp_path
):
    result, examples = topics(spark, sample_dir)
    labelled = result.dropna()
    majority_class = examples[examples["trains"]]["topic"].mode()[0]
    assert 3 * sum(labelled["topic"] != labelled["predicted_topic"]) <= sum(
        labelled["topic"] != majority_class
    )
    news_sql = f"SELECT * REPLACE (if({TRAIN_SPLIT_PREDICATE}, topic, 'unseen') AS topic) FROM news"
    perturbed, _ = topics(
        spark, write_modified_tables(sample_dir, tmp_path, news=news_sql)
    )
    assert perturbed["predicted_topic"].equals(result["predicted_topic"])


def test_sentiment_model_beats_baseline_without_label_leakage(
    spark, sample_dir, tmp_path
):
    result, examples = run_sentiment_model(spark, sample_dir)
    baseline_mae = (
        (result["actual"] - examples[examples["trains"]]["actual"].mean()).abs().mean()
    )
    assert (result["actual"] - result["predicted"]).abs().mean() <= 0.85 * baseline_mae
    news_sql = f"SELECT * REPLACE (if({TRAIN_SPLIT_PREDICATE}, sentiment_headline, 9) AS sentiment_headline) FROM news"
    perturbed, _ = run_sentiment_model(
        spark, write_modified_tables(sample_dir, tmp_path, news=news_sql)
    )
    np.testing.assert_allclose(perturbed["predicted"], result["predicted"], atol=1e-8)


def test_edge_case_rows_get_valid_predictions(spark, awkward_dir):
    result, examples = run_early_slices_model(spark, awkward_dir)
    assert (
        compute_relative_rmse(result, examples, "from_hour") > 0
        and compute_relative_rmse(result, examples, "from_day") > 0
    )
    assert (
        compute_relative_rmse(*run_publication_model(spark, awkward_dir), "predicted")
        > 0
    )
    result, examples = topics(spark, awkward_dir)
    assert set(result["predicted_topic"]) <= set(examples[examples["trains"]]["topic"])
    result, _ = run_sentiment_model(spark, awkward_dir)
    by_headline = result.merge(table(awkward_dir, "FROM news")).groupby(
        "headline", dropna=False
    )["predicted"]
    assert np.isfinite(result["predicted"]).all() and by_headline.nunique().max() == 1


def test_empty_training_set_yields_default_predictions(spark, awkward_dir, tmp_path):
    data_dir = write_modified_tables(
        awkward_dir,
        tmp_path,
        news=f"FROM news WHERE NOT {TRAIN_SPLIT_PREDICATE}",
        feedback="FROM feedback",
    )
    assert (
        run_early_slices_model(spark, data_dir)[0][["from_hour", "from_day"]] == 0
    ).all(axis=None)
    assert (run_publication_model(spark, data_dir)[0]["predicted"] == 0).all()
    assert (run_sentiment_model(spark, data_dir)[0]["predicted"] == 0).all()
    assert topics(spark, data_dir)[0]["predicted_topic"].isna().all()


def test_topic_classifier_supports_high_cardinality_labels(spark):
    news_df = create_news_df(
        spark, *({"topic": f"topic {n}", "title": f"the w{n}"} for n in range(1_001))
    )
    assert (
        text_models.TopicModel.train(news_df)
        .predict(news_df)
        .where("topic = predicted_topic")
        .count()
        == 1_001
    )


def test_rare_word_affects_predicted_sentiment(spark):
    neutral_items = [
        {"headline": f"w{n}", "sentiment_headline": 0.0} for n in range(1_200)
    ] * 3
    news_df = create_news_df(
        spark,
        *neutral_items,
        *[{"headline": "splendid", "sentiment_headline": 1.0}] * 2,
    )
    predictions_df = text_models.predict_sentiment(
        text_models.train_sentiment_model(news_df), news_df
    )
    assert predictions_df.where("(predicted > 0.5) != (actual > 0.5)").isEmpty()


@pytest.mark.parametrize(
    ("tables", "unexplained"), [("sample_dir", 0.35), ("awkward_dir", 1)]
)
def test_growth_shapes_form_compact_clusters(
    spark, request, tmp_path, tables, unexplained
):
    data_dir = request.getfixturevalue(tables)
    series = table(
        data_dir,
        f"""SELECT id_link, platform,
            list(least(greatest(level, 0) / last_level, 1) ORDER BY slice_no) AS shares
        FROM {sql.SERIES_LEVELS} WHERE last_level >= 10 AND slice_no % 3 = 0 GROUP BY ALL""",
    )
    result = models.cluster_growth_shapes(spark, data_dir, str(tmp_path)).toPandas()
    result = result.merge(series, how="outer", validate="1:1")
    shapes = np.stack(result["shares"])
    clusters = result["cluster"].to_numpy()
    centroids = np.array(
        [shapes[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(shapes[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        result["distance"], distances[np.arange(len(shapes)), clusters], atol=1e-9
    )
    assert np.mean(distances.argmin(axis=1) == clusters) >= 0.98
    assert np.sum(result["distance"] ** 2) <= unexplained * np.sum(
        (shapes - shapes.mean(axis=0)) ** 2
    )
    saved_rows = (
        spark.read.parquet(VersionedOutput(spark, str(tmp_path)).current())
        .orderBy("cluster")
        .collect()
    )
    np.testing.assert_allclose(
        [row.mean_shape for row in saved_rows], centroids, atol=1e-9
    )


def test_forecast_beats_topic_mean_baseline(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    topic_means = table(
        data_dir,
        """SELECT topic, count(*) / 213 AS mean FROM news
        WHERE topic IS NOT NULL AND publish_date::DATE BETWEEN '2015-11-10' AND '2016-06-09' GROUP BY ALL""",
    )
    result = models.forecast_daily_volume(spark, data_dir).toPandas().merge(topic_means)
    assert len(result) == 28 * len(topic_means)
    errors = result[["forecast", "mean"]].sub(result["actual"], axis=0).abs().sum()
    assert errors["forecast"] <= 0.95 * errors["mean"]


def test_forecast_captures_weekly_seasonality_and_ignores_future_data(spark):
    days = [datetime(2024, 1, 1) + timedelta(day) for day in range(28)]
    items = [
        {"publish_date": day, "topic": "a"} for day in days if day.weekday() < 5
    ] * 100
    items += [
        {"publish_date": datetime(2024, 2, 3), "topic": topic}
        for topic in ("a", "new", None)
    ] * 500
    training_period = Period(date(2023, 12, 31), date(2024, 1, 29))
    rows = (
        forecast_volume(create_news_df(spark, *items), training_period, days_ahead=7)
        .orderBy("day")
        .collect()
    )
    assert [(row.topic, row.actual) for row in rows] == [
        ("a", count) for count in (0, 0, 0, 0, 0, 500, 0)
    ]
    assert [row.forecast for row in rows] == pytest.approx([100] * 5 + [0] * 2, abs=3)


def check_components(result, term_counts, rank):
    matrix = term_counts.pivot(index="id_link", columns="term", values="tf").fillna(0)
    result = result.toPandas()
    vectors = (
        result.pivot(index="term", columns="component", values="loading")
        .loc[matrix.columns]
        .to_numpy()
    )
    singular_values = result.groupby("component")["singular_value"].first().to_numpy()
    matrix = matrix.to_numpy(float)
    np.testing.assert_allclose(
        singular_values, np.linalg.svd(matrix, compute_uv=False)[:rank]
    )
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(rank), atol=1e-6)
    np.testing.assert_allclose(
        matrix.T @ matrix @ vectors / singular_values**2, vectors, atol=1e-6
    )


@pytest.mark.parametrize(
    ("tables", "squared_width"),
    [("sample_dir", latent.MAX_SQUARED_WIDTH), ("awkward_dir", 0)],
)
def test_latent_components_are_singular_vectors(
    spark, request, monkeypatch, tables, squared_width
):
    monkeypatch.setattr(latent, "MAX_SQUARED_WIDTH", squared_width)
    data_dir = request.getfixturevalue(tables)
    term_counts = table(data_dir, features.BAG_OF_WORDS_FEATURES_SQL)
    check_components(
        models.latent_term_components(spark, data_dir), term_counts, rank=10
    )


def test_component_count_is_capped_at_matrix_rank(spark):
    headlines = ["bank rates vote", "bank rates vote " * 2, "vote storm", None]
    news_df = create_news_df(
        spark, *({"headline": text} for text in headlines), topic="economy"
    )
    feature_table = build_feature_table(news_df, [])
    check_components(
        latent.compute_term_loadings(feature_table),
        feature_table.cells().toPandas(),
        rank=2,
    )


@pytest.fixture(scope="module")
def story_news(spark):
    """Create synthetic headlines of three theme words and a filler word. Item ``n`` uses theme ``n % 3``."""
    rng = random.Random(0)
    fillers = ["today", "report", "says", "latest"]
    headlines = [
        " ".join([*rng.sample(THEME_WORDS[id_link % 3], 3), rng.choice(fillers)])
        for id_link in range(1, 301)
    ]
    return create_news_df(
        spark, *({"headline": headline} for headline in [*headlines, None])
    )


def test_discover_themes_recovers_synthetic_themes(story_news, either_size):
    themes = discover_themes(add_bag_of_words(story_news, []), n_themes=3)
    mixtures = themes.labelled_mixes(n_top=4).toPandas()
    np.testing.assert_allclose(mixtures.groupby("id_link")["share"].sum(), np.ones(301))
    *dominant_themes, empty_doc = (
        mixtures.sort_values("share")
        .groupby("id_link")
        .tail(1)
        .sort_values("id_link")
        .itertuples()
    )
    assert all(
        set(row.top_terms) == set(THEME_WORDS[row.id_link % 3])
        for row in dominant_themes
    )
    assert pd.isna(empty_doc.theme)


def test_words_from_same_theme_are_nearest_neighbours(
    story_news, as_if_large, monkeypatch
):
    monkeypatch.setattr(word_vectors, "QUERIES_PER_TASK", 7)
    monkeypatch.setattr(word_vectors, "WORDS_PER_TASK", 5)
    vectors_df = checkpoint(word_vectors.train_word_vectors(story_news, dimensions=3))
    result = word_vectors.find_nearest_words(
        vectors_df, vectors_df.select("word"), k=3
    ).toPandas()
    neighbours = result.groupby("word")["neighbour"].agg(set)
    assert all(
        neighbours[word] == set(theme_words) - {word}
        for theme_words in THEME_WORDS
        for word in theme_words
    )


def test_nearest_neighbours_match_brute_force_search(spark, awkward_dir, tmp_path):
    result = models.word_embedding_neighbours(
        spark, awkward_dir, str(tmp_path)
    ).toPandas()
    published_df = spark.read.parquet(VersionedOutput(spark, str(tmp_path)).current())
    vectors = published_df.toPandas().set_index("word")["vector"]
    assert result["topic"].nunique(dropna=False) == len(
        table(awkward_dir, "SELECT DISTINCT topic FROM news")
    )
    for (_, word), rows in result.sort_values("rank").groupby(
        ["topic", "word"], dropna=False
    ):
        top_similarities = np.sort(np.stack(vectors.drop(word)) @ vectors[word])[::-1][
            :10
        ]
        np.testing.assert_allclose(rows["similarity"], top_similarities, atol=1e-9)


def test_neighbours_cover_all_top_words_regardless_of_frequency(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    actual_df = (
        models.word_embedding_neighbours(spark, data_dir)
        .select("topic", "word")
        .distinct()
    )
    top_words_sql = f"""SELECT topic, word FROM {sql.word_occurrences()} GROUP BY topic, word
        QUALIFY row_number() OVER (PARTITION BY topic ORDER BY count(*) DESC, word) <= 100"""
    assert_matches_sql(actual_df, top_words_sql, data_dir)


def test_words_sharing_only_a_rare_context_are_neighbours(spark):
    titles = [
        *(f"w{n} w{n * 7 % 1_500}" for n in list(range(1_500)) * 2),
        "lark seldom",
        "wren seldom",
    ]
    vectors_df = word_vectors.train_word_vectors(
        create_news_df(spark, *({"title": title} for title in titles))
    )
    assert (
        word_vectors.find_nearest_words(
            vectors_df, spark.sql("SELECT 'lark' AS word"), k=1
        )
        .first()
        .neighbour
        == "wren"
    )


def test_edge_case_items_with_terms_get_normalised_theme_mixtures(
    spark, awkward_dir, tmp_path
):
    mixtures = models.discover_headline_themes(
        spark, awkward_dir, str(tmp_path)
    ).toPandas()
    share_totals = mixtures.groupby("id_link")["share"].sum()
    np.testing.assert_allclose(
        share_totals, np.ones(len(table(awkward_dir, "SELECT id_link FROM news")))
    )
    term_counts = table(awkward_dir, features.DOCUMENT_TERM_COUNTS_SQL)
    assert set(mixtures.dropna(subset=["theme", "top_terms"])["id_link"]) == set(
        term_counts["id_link"]
    )
    term_weights = Themes.load(
        spark, VersionedOutput(spark, str(tmp_path)).current()
    ).terms.toPandas()
    assert set(term_weights["term"]) == set(term_counts["term"])
