"""Queries on the final popularity of news items."""

from pyspark.sql import DataFrame, SparkSession

from newstide.operators import popularity
from newstide.plans import sql_terms as sql
from newstide.sources.tables import read_table


def positive_popularity_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot news to one row per item and platform, keeping rows with positive popularity."""
    return popularity.prepare_popularity_rows(read_table(spark, data_dir, "news"))


POSITIVE_POPULARITY_LONG_SQL = f"""
SELECT id_link, platform, topic, publish_date::DATE AS day, hour(publish_date)::INT AS hour,
    isodow(publish_date)::INT AS weekday, popularity, ln(popularity) AS log_popularity,
    popularity <= 22026 AS in_range
FROM {sql.NEWS_BY_PLATFORM} WHERE popularity > 0
"""


def _box_plot_sql(**group_keys: str) -> str:
    key_exprs = ", ".join(f"{expr} AS {name}" for name, expr in group_keys.items())
    group_cols = ", ".join(["platform", *group_keys])
    return f"""
WITH logs AS (
    SELECT platform, {key_exprs}, ln(popularity) AS value FROM {sql.NEWS_BY_PLATFORM}
    WHERE publish_date IS NOT NULL AND popularity BETWEEN 1 AND 22026),
boxes AS (
    SELECT {group_cols}, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
        quantile_cont(value, 0.75) AS q3
    FROM logs GROUP BY ALL),
fenced AS (
    SELECT *, value BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
    FROM logs JOIN boxes USING ({group_cols}))
SELECT {group_cols}, count(*) AS n, min(value) FILTER (inside) AS whisker_lo, q1, median, q3,
    max(value) FILTER (inside) AS whisker_hi, count(*) FILTER (NOT inside) AS n_outliers
FROM fenced GROUP BY ALL
"""


def popularity_box_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box-plot statistics of log popularity per platform and publication hour."""
    return popularity.box_by_hour(read_table(spark, data_dir, "news"))


POPULARITY_BOX_BY_HOUR_SQL = _box_plot_sql(hour="hour(publish_date)::INT")


def popularity_box_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box-plot statistics of log popularity per platform and publication weekday."""
    return popularity.box_by_weekday(read_table(spark, data_dir, "news"))


POPULARITY_BOX_BY_WEEKDAY_SQL = _box_plot_sql(
    weekday="isodow(publish_date)::INT", weekday_name="dayname(publish_date)"
)


def popularity_outlier_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items above the upper IQR fence of log popularity per platform, topic and publication hour."""
    return popularity.find_outlier_items(read_table(spark, data_dir, "news"))


POPULARITY_OUTLIER_ITEMS_SQL = f"""
SELECT id_link, platform, topic, hour, popularity,
    2.5 * quantile_cont(log_popularity, 0.75) OVER peers
        - 1.5 * quantile_cont(log_popularity, 0.25) OVER peers AS fence
FROM ({POSITIVE_POPULARITY_LONG_SQL}) WHERE hour IS NOT NULL
WINDOW peers AS (PARTITION BY platform, topic, hour)
QUALIFY log_popularity - fence > 1e-9
"""


def top_news_per_topic_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most popular items per platform, topic and day."""
    return popularity.top_items(read_table(spark, data_dir, "news"))


TOP_NEWS_PER_TOPIC_DAY_SQL = f"""
SELECT platform, topic, publish_date::DATE AS day,
    row_number() OVER (peers ORDER BY popularity DESC, id_link)::INT AS rank,
    id_link, title, source, popularity, popularity / sum(popularity) OVER peers AS share
FROM {sql.NEWS_BY_PLATFORM} WHERE publish_date IS NOT NULL AND popularity > 0
WINDOW peers AS (PARTITION BY platform, topic, publish_date::DATE)
QUALIFY rank <= 10
"""


def popularity_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute popularity concentration metrics, such as Gini and top 1% share, per platform and topic."""
    return popularity.concentration_metrics(read_table(spark, data_dir, "news"))


POPULARITY_CONCENTRATION_SQL = f"""
WITH ranked AS (
    SELECT platform, topic, popularity, count(*) OVER peers AS n,
        sum(popularity) OVER peers::BIGINT AS total,
        row_number() OVER (peers ORDER BY popularity DESC, id_link) AS place,
        sum(popularity) OVER (peers ORDER BY popularity DESC, id_link) AS held
    FROM {sql.NEWS_BY_PLATFORM} WHERE popularity >= 0 WINDOW peers AS (PARTITION BY platform, topic))
SELECT platform, topic, n, total,
    sum((n + 1 - 2 * place)::HUGEINT * popularity) / n / nullif(total, 0) AS gini,
    sum(popularity) FILTER (place <= ceil(n / 100)) / nullif(total, 0) AS top_share,
    min(place) FILTER (2 * held >= total AND total > 0) AS items_for_half
FROM ranked GROUP BY platform, topic, n, total
"""


def cross_platform_rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Spearman rank correlation of popularity for each topic and pair of platforms."""
    return popularity.rank_correlation(read_table(spark, data_dir, "news"))


CROSS_PLATFORM_RANK_CORRELATION_SQL = f"""
WITH known AS (SELECT * FROM {sql.NEWS_BY_PLATFORM} WHERE popularity >= 0),
paired AS (
    SELECT one.topic, one.platform AS platform_a, two.platform AS platform_b,
        one.popularity AS a, two.popularity AS b
    FROM known one JOIN known two ON one.id_link = two.id_link AND one.platform < two.platform),
ranked AS (
    SELECT *, (rank() OVER (peers ORDER BY a) + count(*) OVER (peers ORDER BY a)) / 2 AS rank_a,
        (rank() OVER (peers ORDER BY b) + count(*) OVER (peers ORDER BY b)) / 2 AS rank_b
    FROM paired WINDOW peers AS (PARTITION BY topic, platform_a, platform_b))
SELECT topic, platform_a, platform_b, count(*) AS n,
    CASE WHEN min(a) < max(a) AND min(b) < max(b) THEN corr(rank_a, rank_b) END AS rho
FROM ranked GROUP BY ALL
"""
