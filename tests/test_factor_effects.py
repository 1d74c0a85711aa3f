"""Test factor effects against a ridge regression on the full one-hot design matrix."""

import random
from datetime import datetime, timedelta

import numpy as np

from newstide.models.factor_effects import estimate_factor_effects
from tests.comparison import assert_rows_equal
from tests.frames import create_news_df


def levels_of(item):
    published_at = item["publish_date"]
    levels = {"hour": str(published_at.hour), "weekday": str(published_at.isoweekday())}
    return set({**levels, "topic": item["topic"], "source": item["source"]}.items())


def test_effects_match_ridge_regression(spark, either_size):
    rng = random.Random(3)
    items = [
        {
            "publish_date": datetime(2016, 3, 10) + timedelta(hours=rng.randrange(200)),
            "topic": rng.choice(["a", "A", "", None]),
            "source": rng.choice([None, "", "x=y", "x ", f"rare {index}"]),
            "facebook": rng.randrange(1, 5000),
        }
        for index in range(150)
    ]
    levels = list(set().union(*map(levels_of, items)))
    x = np.array(
        [[level in levels_of(item) for level in levels] for item in items], float
    )
    y = np.log([item["facebook"] for item in items])
    y -= y.mean()
    effects = np.linalg.solve(x.T @ x + np.eye(len(levels)), x.T @ y)
    expected = [
        ("Facebook", *level, int(n), float(np.exp(total / n)), float(np.exp(effect)))
        for level, n, total, effect in zip(levels, x.sum(axis=0), x.T @ y, effects)
    ]
    invalid_items = [{"facebook": 7}, {**items[0], "facebook": 0}]
    assert_rows_equal(
        estimate_factor_effects(
            create_news_df(spark, *items, *invalid_items, linkedin=-1)
        ),
        expected,
    )


def test_empty_input_returns_no_effects(spark):
    assert estimate_factor_effects(create_news_df(spark)).isEmpty()
