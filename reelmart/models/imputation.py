"""Impute budgets that are still missing after the lookups."""

from math import log

from pyspark.sql import DataFrame
from pyspark.sql.functions import exp, expr, greatest, least, lit, when

from reelmart.functions.calendar import is_real_day, key_year
from reelmart.models.features import least_squares, linear_pipeline
from reelmart.plans.links import with_genres
from reelmart.schemas import FACT_MOVIES
from reelmart.sources.warehouse import Star
from reelmart.storage.scratch import materialize

# Clamp estimates so that even outliers fit in the money type.
_MIN_LOG_BUDGET = log(0.01)
_MAX_LOG_BUDGET = log(1e15)


def impute_budgets(star: Star) -> DataFrame:
    """Estimate each movie's budget from its revenue, decade and genres, and fill missing budgets with the estimate.

    Fits a log-log linear model on movies with a positive budget. If there are none, all estimates are null.
    """
    movies = materialize(
        with_genres(star[FACT_MOVIES], star)
        .withColumn("year", when(is_real_day("date_id"), key_year("date_id")))
        .selectExpr(
            "id",
            "if(budget > 0, double(budget), NULL) AS budget",
            "ln(budget) AS label",
            "nvl(ln(revenue), 0) AS log_revenue",
            "if(revenue > 0, 1D, 0D) AS has_revenue",
            "array_append(genres, nvl('released in decade ' || (year div 10), 'undated')) AS tags",
        )
    )
    train_df = movies.filter("budget IS NOT NULL")
    if train_df.isEmpty():
        estimated = movies.withColumn("estimate", expr("double(NULL)"))
    else:
        pipeline = linear_pipeline(["log_revenue", "has_revenue"], least_squares())
        clamped_prediction = least(
            greatest("prediction", lit(_MIN_LOG_BUDGET)), lit(_MAX_LOG_BUDGET)
        )
        estimated = (
            pipeline.fit(train_df)
            .transform(movies)
            .withColumn("estimate", exp(clamped_prediction))
        )
    return estimated.selectExpr(
        "id AS movie_id",
        "budget IS NULL AS is_imputed",
        "estimate AS estimated_budget",
        "nvl(budget, estimate) AS filled_budget",
    )
