"""Trend curves of daily news volume using LOESS, or local quadratic regression (Cleveland and Devlin, 1988).

Spark aggregates the items to one count per topic and day. Each topic then has at most one row per
day of the period, regardless of item count, so its curve is fitted with NumPy in a single task.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import unix_date

LOESS_SPAN = 0.75
NUM_FIT_POINTS = 80
MIN_DAYS = 8
CONFIDENCE_LEVEL = 0.95
_EXACT_FIT_RSS = 1e-9
_CURVE_SCHEMA = "topic string, point int, x double, fit double, se double, dof double, margin double"


def build_smoother_matrix(
    days: np.ndarray, eval_points: np.ndarray, span: float = LOESS_SPAN
) -> np.ndarray:
    """Build the smoother matrix whose row ``i`` maps the counts on ``days`` to the fit at ``eval_points[i]``."""
    offsets = days[None, :] - eval_points[:, None]
    bandwidth = np.sort(np.abs(offsets), axis=1)[:, [math.floor(span * len(days)) - 1]]
    scaled = offsets / bandwidth
    sqrt_weights = np.clip(1 - np.abs(scaled) ** 3, 0, None) ** 1.5
    design = sqrt_weights[:, :, None] * scaled[:, :, None] ** np.arange(3)
    return np.linalg.pinv(design)[:, 0, :] * sqrt_weights


def student_t_critical_value(confidence: float, dof: float) -> float:
    """Return the two-sided critical value of Student's t-distribution at the given confidence level."""
    # With t = sqrt(dof) * tan(angle) the density is proportional to cos(angle) ** (dof - 1).
    nodes, weights = np.polynomial.legendre.leggauss(128)
    scale = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)) / math.sqrt(
        math.pi
    )
    low, high = 0.0, math.pi / 2
    while high - low > 1e-15:
        angle = (low + high) / 2
        probability = (
            scale * angle * weights @ np.cos(angle * (nodes + 1) / 2) ** (dof - 1)
        )
        low, high = (angle, high) if probability < confidence else (low, angle)
    return math.sqrt(dof) * math.tan(low)


def fit_volume_trend(
    daily: DataFrame,
    span: float = LOESS_SPAN,
    n_points: int = NUM_FIT_POINTS,
    confidence: float = CONFIDENCE_LEVEL,
) -> DataFrame:
    """Smooth (topic, day, nr_news) into ``n_points`` evenly spaced fitted values with a confidence band.

    ``x`` is the number of days since 1970-01-01, and the band is ``fit`` plus or minus ``margin``.
    Topics with fewer than ``MIN_DAYS`` days are omitted.
    """
    if not 0 < span <= 1:
        raise ValueError(
            "span is the share of days that each fit uses, above 0 and up to 1"
        )
    min_days = max(MIN_DAYS, math.ceil(MIN_DAYS * LOESS_SPAN / span))

    def fit_topic_curve(topic_pdf: pd.DataFrame) -> pd.DataFrame:
        if len(topic_pdf) < min_days:
            return pd.DataFrame()
        topic_pdf = topic_pdf.sort_values("x")
        days = topic_pdf["x"].to_numpy(float)
        counts = topic_pdf["nr_news"].to_numpy(float)
        grid = np.linspace(days[0], days[-1], n_points)
        smoother_matrix = build_smoother_matrix(days, grid, span)
        residual_matrix = np.eye(len(days)) - build_smoother_matrix(days, days, span)
        rss = np.sum((residual_matrix @ counts) ** 2)
        gram_matrix = residual_matrix.T @ residual_matrix
        variance = rss / np.trace(gram_matrix) if rss >= _EXACT_FIT_RSS else 0.0
        dof = np.trace(gram_matrix) ** 2 / np.sum(gram_matrix**2)
        se = np.linalg.norm(smoother_matrix, axis=1) * math.sqrt(variance)
        return pd.DataFrame(
            {
                "topic": topic_pdf["topic"].iloc[0],
                "point": np.arange(n_points),
                "x": grid,
                "fit": smoother_matrix @ counts,
                "se": se,
                "dof": dof,
                "margin": se * student_t_critical_value(confidence, dof),
            }
        )

    observations = daily.select("topic", unix_date("day").alias("x"), "nr_news")
    return observations.groupBy("topic").applyInPandas(fit_topic_curve, _CURVE_SCHEMA)
