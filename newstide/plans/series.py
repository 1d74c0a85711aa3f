"""Queries on each item's two-day popularity time series."""

from pyspark.sql import DataFrame, SparkSession

from newstide.jobs import layouts
from newstide.jobs.repaired_series import RepairedSeries
from newstide.operators import backtest, growth, series
from newstide.plans import sql_terms as sql
from newstide.schemas import FEEDBACK_SCHEMA
from newstide.session import create_scratch_dir
from newstide.sources.stored import VersionedOutput, StoredTable
from newstide.sources.tables import read_table


def _feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feedback", spread=True)


def early_popularity_means(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each item's mean popularity in its first hour and first day on each platform."""
    means = series.early_means(read_table(spark, data_dir, "feedback"))
    target = VersionedOutput(
        spark, output or create_scratch_dir(spark, "early_popularity_means")
    )
    target.publish(lambda path: layouts.write_means(means, path))
    return means.select("platform", "topic", "id_link", "hour_mean", "day_mean")


EARLY_POPULARITY_MEANS_SQL = f"""
SELECT platform, topic, id_link, {sql.mean_level(1, 3)} AS hour_mean,
    {sql.mean_level(1, 72)} AS day_mean
FROM {sql.PACKED_FEEDBACK}
"""


def popularity_means_every_hour_and_day(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Compute each item's mean popularity for each of its 48 hours and both days."""
    return series.period_means(_feedback(spark, data_dir))


POPULARITY_MEANS_EVERY_HOUR_AND_DAY_SQL = f"""
WITH periods AS (
    SELECT *, 'hour' AS horizon, 3 AS width, unnest(range(1, 49))::INT AS period FROM {sql.PACKED_FEEDBACK}
    UNION ALL SELECT *, 'day', 72, unnest([1, 2]) FROM {sql.PACKED_FEEDBACK})
SELECT id_link, platform, topic, horizon, period,
    {sql.mean_level("(period - 1) * width + 1", "period * width")} AS avg_popularity
FROM periods
"""


def feedback_long_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the feedback series to one row per slice, with the slice's end timestamp."""
    return series.to_long_format(
        _feedback(spark, data_dir), read_table(spark, data_dir, "news")
    )


FEEDBACK_LONG_FORM_SQL = f"""
SELECT id_link, platform, levels.topic, slice_no,
    publish_date + slice_no * INTERVAL 20 MINUTE AS slice_end,
    if(level = -1, 0, level) AS popularity, coalesce(level >= 0, false) AS observed
FROM {sql.SLICE_LEVELS} levels LEFT JOIN news USING (id_link)
"""


def slices_from_readings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build series from raw counter readings and store them with the ``feedback`` schema."""
    readings = read_table(spark, data_dir, "feedback_readings", spread=True)
    series_df = series.build_series_from_readings(
        readings, read_table(spark, data_dir, "news")
    )
    table = StoredTable(
        spark,
        output or create_scratch_dir(spark, "slices_from_readings"),
        FEEDBACK_SCHEMA,
    )
    table.replace(series.wide(series_df))
    return series.pack_slices(table.read())


SLICES_FROM_READINGS_SQL = """
WITH usable AS (
    SELECT * FROM feedback_readings JOIN news USING (id_link)
    WHERE popularity >= 0 AND read_at BETWEEN publish_date AND publish_date + INTERVAL 48 HOUR
    QUALIFY row_number() OVER (PARTITION BY id_link, platform, read_at ORDER BY reading_id DESC) = 1),
ends AS (
    SELECT id_link, platform, topic, publish_date + unnest(range(1, 145)) * INTERVAL 20 MINUTE AS until
    FROM (SELECT DISTINCT id_link, platform, topic, publish_date FROM usable))
SELECT ends.id_link, ends.platform, ends.topic, list(coalesce(popularity, -1) ORDER BY until) AS slices
FROM ends ASOF LEFT JOIN usable
    ON usable.id_link = ends.id_link AND usable.platform = ends.platform AND until >= read_at
GROUP BY ALL
"""


def popularity_growth_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the typical two-day popularity growth curve for each platform and topic."""
    return growth.growth_curve(_feedback(spark, data_dir))


POPULARITY_GROWTH_CURVE_SQL = f"""
SELECT platform, topic, slice_no, count(*) FILTER (level >= 0) AS n_seen,
    avg(if(level = -1, 0, level)) AS mean_level,
    median(level / last_level) FILTER (level >= 0 AND last_level > 0) AS median_share
FROM {sql.SLICE_LEVELS} GROUP BY ALL
"""


def early_vs_final_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate log popularity at each earlier slice with its final value, per platform and topic."""
    return growth.early_final_correlation(_feedback(spark, data_dir))


EARLY_VS_FINAL_CORRELATION_SQL = f"""
SELECT platform, topic, slice_no, count(*) AS n,
    CASE WHEN count(DISTINCT level) > 1 AND count(DISTINCT last_level) > 1
        THEN corr(ln(1 + level), ln(1 + last_level)) END AS correlation
FROM {sql.SLICE_LEVELS} WHERE slice_no < 144 AND level >= 0 AND last_level >= 0 GROUP BY ALL
"""

_GAINS_SQL = f"""(
    SELECT *, greatest(level - greatest(max(level) OVER (PARTITION BY id_link, platform
        ORDER BY slice_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0), 0) AS gain
    FROM {sql.SERIES_LEVELS})"""


def popularity_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when each series was first observed, reached 50% and 90% of its final level, and grew fastest."""
    return growth.growth_milestones(_feedback(spark, data_dir))


POPULARITY_MILESTONES_SQL = f"""
SELECT id_link, platform, last_level AS final_level, min(slice_no) FILTER (level >= 0) AS first_seen,
    min(slice_no) FILTER (2 * level::HUGEINT >= last_level) AS half_slice,
    min(slice_no) FILTER (10 * level::HUGEINT >= 9 * last_level::HUGEINT) AS ninety_slice,
    first(slice_no ORDER BY gain DESC, slice_no) AS peak_slice, max(gain) AS peak_gain
FROM {_GAINS_SQL} WHERE last_level > 0 GROUP BY id_link, platform, last_level
"""


def platform_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of lags, in slices, between an item's first engagement on two platforms."""
    return growth.lead_lag(read_table(spark, data_dir, "feedback"))


PLATFORM_LEAD_LAG_SQL = f"""
WITH take_offs AS (
    SELECT id_link, platform, min(slice_no) AS slice_no FROM {sql.SERIES_LEVELS}
    WHERE level > 0 GROUP BY ALL),
lags AS (
    SELECT a.platform AS platform_a, b.platform AS platform_b,
        b.slice_no - a.slice_no AS lag_slices, count(*) AS n_items
    FROM take_offs a JOIN take_offs b ON a.id_link = b.id_link AND a.platform < b.platform
    GROUP BY ALL)
SELECT *, n_items / sum(n_items) OVER (PARTITION BY platform_a, platform_b) AS share FROM lags
"""


def engagement_by_clock_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate popularity gains by platform, weekday and hour of day."""
    news = read_table(spark, data_dir, "news")
    return growth.engagement_by_clock_hour(_feedback(spark, data_dir), news)


ENGAGEMENT_BY_CLOCK_HOUR_SQL = f"""
WITH placed AS (
    SELECT platform, gain, publish_date + (slice_no - 1) * INTERVAL 20 MINUTE AS start
    FROM {_GAINS_SQL} JOIN news USING (id_link) WHERE publish_date IS NOT NULL)
SELECT platform, isodow(start)::INT AS weekday, hour(start)::INT AS hour, count(*) AS n_slices,
    count(*) FILTER (gain > 0) AS n_active, sum(gain)::BIGINT AS total_gain
FROM placed GROUP BY ALL
"""


def feedback_series_repair(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store one gap-filled, non-decreasing series per item and platform; quarantine those never observed."""
    repaired = RepairedSeries(
        spark, output or create_scratch_dir(spark, "feedback_series_repair")
    )
    repaired.rebuild(read_table(spark, data_dir, "feedback"))
    return repaired.read()


def hourly_ranking_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the hourly ranking of the ten most shared items against their final popularity."""
    return backtest.hourly_rankings(
        read_table(spark, data_dir, "feedback"), read_table(spark, data_dir, "news")
    )


HOURLY_RANKING_BACKTEST_SQL = f"""
WITH records AS (
    SELECT id_link, platform, slice_no, greatest(last_level, 0) AS final,
        greatest(max(level) OVER (PARTITION BY id_link, platform ORDER BY slice_no), 0) AS score
    FROM {sql.SERIES_LEVELS}),
hours AS (
    SELECT id_link, topic, publish_date, date_trunc('hour', publish_date) + to_hours(unnest(range(50))) AS as_of
    FROM news WHERE publish_date IS NOT NULL),
live AS (
    SELECT *, (epoch_us(as_of) - epoch_us(publish_date)) // 1200000000 AS slice_no FROM hours
    WHERE as_of >= publish_date + INTERVAL 20 MINUTE AND as_of < publish_date + INTERVAL 48 HOUR),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY platform, topic, as_of ORDER BY score DESC, id_link) AS place,
        row_number() OVER (PARTITION BY platform, topic, as_of ORDER BY final DESC) AS final_place
    FROM live JOIN records USING (id_link, slice_no))
SELECT platform, topic, as_of, count(*) AS n_live, list(id_link ORDER BY place) FILTER (place <= 10) AS top_items,
    sum(final) FILTER (place <= 10) / nullif(sum(final) FILTER (final_place <= 10), 0) AS captured
FROM ranked GROUP BY ALL
"""
