from datetime import date, timedelta

import numpy as np
import pytest

from newstide.operators.trend import student_t_critical_value, fit_volume_trend
from newstide.plans import volume
from tests.comparison import assert_rows_equal, connect
from tests.frames import create_df

EPOCH = date(1970, 1, 1)


def create_daily_counts_df(spark, **counts_by_topic):
    rows = [
        (topic, EPOCH + timedelta(day), n)
        for topic in counts_by_topic
        for day, n in counts_by_topic[topic].items()
    ]
    return create_df(spark, "topic string, day date, nr_news bigint", rows)


def compute_smoother_weights(days, x):
    """Return each day's LOESS smoother weight at `x`, computed by fitting each unit vector with NumPy."""
    distance = np.abs(days - x)
    tricube_weights = (
        np.maximum(1 - (distance / sorted(distance)[3 * len(days) // 4 - 1]) ** 3, 0)
        ** 3
    )
    return np.polyfit(days - x, np.eye(len(days)), 2, w=np.sqrt(tricube_weights))[-1]


def reference_confidence_band(topic, days, counts):
    residual_matrix = np.eye(len(days)) - np.array(
        [compute_smoother_weights(days, day) for day in days]
    )
    residual_gram = residual_matrix.T @ residual_matrix
    dof = np.trace(residual_gram) ** 2 / np.trace(residual_gram @ residual_gram)
    sigma = np.sqrt(np.sum((residual_matrix @ counts) ** 2) / np.trace(residual_gram))
    t_critical = student_t_critical_value(0.95, dof)
    for point, x in enumerate(np.linspace(days.min(), days.max(), 80)):
        se = np.linalg.norm(compute_smoother_weights(days, x)) * sigma
        yield topic, point, x, compute_smoother_weights(
            days, x
        ) @ counts, se, dof, se * t_critical


@pytest.mark.parametrize(
    ("dof", "tabulated"),
    [
        (1, 12.7062047362),
        (1.5, 6.0166631044),
        (2, 4.3026527297),
        (10, 2.2281388520),
        (200, 1.9718962236),
    ],
)
def test_student_t_critical_values(dof, tabulated):
    assert student_t_critical_value(0.95, dof) == pytest.approx(tabulated, abs=1e-9)


def test_trend_fits_parabola_exactly_and_skips_seven_day_series(spark):
    counts_df = create_daily_counts_df(
        spark,
        parabola={day: day**2 for day in range(30)},
        short=dict.fromkeys(range(7), 1),
    )
    expected = [
        ("parabola", point, x**2, 0.0) for point, x in enumerate(np.linspace(0, 29, 80))
    ]
    assert_rows_equal(
        fit_volume_trend(counts_df).select("topic", "point", "fit", "margin"), expected
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_confidence_band_matches_numpy_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    with connect(data_dir) as connection:
        topic_series = connection.sql(
            f"""SELECT topic, list(day - DATE '1970-01-01'), list(nr_news)
            FROM ({volume.NEWS_COUNT_BY_TOPIC_DAY_SQL}) GROUP BY topic HAVING count(*) >= 8"""
        ).fetchall()
    expected_bands = (
        reference_confidence_band(topic, *np.array(series, float))
        for topic, *series in topic_series
    )
    assert_rows_equal(
        volume.news_volume_trend_band(spark, data_dir),
        [row for band in expected_bands for row in band],
    )
