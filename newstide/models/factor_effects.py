"""The effects of publication hour, weekday, topic and outlet on popularity, each controlling for the others.

This is a ridge regression of centred log popularity on one indicator per level, solved exactly. There are
many outlets, but each item has only one, so their effects can be eliminated from the normal equations by
grouping. Each task then solves one equation per hour, weekday and topic of a platform. That system's size is
quadratic in the number of topics, and independent of the numbers of items and outlets.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    broadcast,
    col,
    collect_list,
    concat_ws,
    count,
    exp,
    explode,
    expr,
    get,
    lit,
    split,
    struct,
    transform,
)

from newstide.functions.levels import log_popularity
from newstide.functions.times import publish_hour, publish_weekday
from newstide.operators.joins import null_safe_join, join_summary
from newstide.operators.merging import make_sum_merge
from newstide.operators.selection import (
    filter_positive_popularity,
    filter_date_not_null,
)
from newstide.session import materialize

L2_PENALTY = 1.0
_SHARED_FACTORS = ("hour", "weekday", "topic")
_RHS_TERM = ""


def estimate_factor_effects(news_df: DataFrame) -> DataFrame:
    """Return the item count and the raw and adjusted multipliers for each platform, factor and level.

    Only items with a publication time and positive popularity are used. A null topic or outlet is its own level.
    """
    cells_df = _aggregate_centred_cells(news_df)
    shared_terms = array(*map(_term_name, _SHARED_FACTORS))
    exploded_df = cells_df.select(
        "platform", "source", explode(shared_terms).alias("term"), "n_items", "total"
    )
    outlet_terms_df = materialize(
        make_sum_merge(["platform", "source", "term"])(exploded_df)
    )

    # Each item is counted once per shared factor in its outlet's rows, so divide by the number of factors.
    n_items = expr(f"sum(n_items) DIV {len(_SHARED_FACTORS)}")
    total = F.sum("total") / len(_SHARED_FACTORS)
    design_df = cells_df.select(
        "platform",
        transform(
            shared_terms, lambda term: struct(term.alias("term"), lit(1.0).alias("x"))
        ).alias("terms"),
        (col("total") / col("n_items")).alias("y"),
        col("n_items").alias("weight"),
    )
    outlet_correction_df = outlet_terms_df.groupBy("platform", "source").agg(
        collect_list(struct("term", col("n_items").cast("double").alias("x"))).alias(
            "terms"
        ),
        total.alias("y"),
        (-1 / (n_items + L2_PENALTY)).alias("weight"),
    )
    equations_df = _build_normal_equations(
        design_df.unionByName(outlet_correction_df.drop("source"))
    )
    effects_df = equations_df.groupBy("platform").applyInPandas(
        _solve_normal_equations, "platform string, term string, effect double"
    )

    joined_df = join_summary(outlet_terms_df, effects_df, ["platform", "term"])
    shared_effects_df = make_sum_merge(["platform", "term"], greatest=["effect"])(
        joined_df.drop("source")
    )
    residual = total - F.sum(col("n_items") * col("effect"))
    outlet_effects_df = joined_df.groupBy(
        "platform", _term_name("source").alias("term")
    ).agg(
        n_items.alias("n_items"),
        total.alias("total"),
        (residual / (n_items + L2_PENALTY)).alias("effect"),
    )
    levels_df = shared_effects_df.unionByName(outlet_effects_df).withColumn(
        "term", split("term", "=", 2)
    )
    return levels_df.select(
        "platform",
        get("term", 0).alias("factor"),
        get("term", 1).alias("level"),
        "n_items",
        exp(col("total") / col("n_items")).alias("raw_multiplier"),
        exp("effect").alias("multiplier"),
    )


def _term_name(factor: str) -> Column:
    """A level's name, such as ``topic=economy``. The null level has the name of its factor alone."""
    return concat_ws("=", lit(factor), col(factor).cast("string"))


def _aggregate_centred_cells(news_df: DataFrame) -> DataFrame:
    """Return the item count and ``total`` centred log popularity for each combination of levels."""
    items_df = filter_positive_popularity(filter_date_not_null(news_df))
    factor_cols = [
        publish_hour().alias("hour"),
        publish_weekday().alias("weekday"),
        "topic",
        "source",
    ]
    aggregates = [count("*").alias("n_items"), F.sum(log_popularity()).alias("total")]
    cells_df = materialize(items_df.groupBy("platform", *factor_cols).agg(*aggregates))
    platform_means_df = cells_df.groupBy("platform").agg(
        (F.sum("total") / F.sum("n_items")).alias("mean")
    )
    centred = col("total") - col("n_items") * col("mean")
    return null_safe_join(
        cells_df, broadcast(platform_means_df), ["platform"]
    ).withColumn("total", centred)


def _build_normal_equations(design_df: DataFrame) -> DataFrame:
    """Compute the entries of X'WX and X'Wy from sparse rows of ``terms`` with a ``y`` and a ``weight``."""
    terms_with_y = array_append(
        "terms", struct(lit(_RHS_TERM).alias("term"), col("y").alias("x"))
    )
    pairs_df = design_df.withColumn("a", explode("terms")).withColumn(
        "b", explode(terms_with_y)
    )
    grouped = pairs_df.groupBy(
        "platform", col("a.term").alias("term"), col("b.term").alias("other")
    )
    return grouped.agg(expr("sum(weight * a.x * b.x) AS value"))


def _solve_normal_equations(key: tuple, entries: pd.DataFrame) -> pd.DataFrame:
    system = entries.pivot(index="term", columns="other", values="value").fillna(0.0)
    matrix = system[system.index].to_numpy() + L2_PENALTY * np.eye(len(system))
    effects = np.linalg.solve(matrix, system[_RHS_TERM].to_numpy())
    return pd.DataFrame({"platform": key[0], "term": system.index, "effect": effects})
