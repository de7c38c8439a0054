"""Test the models against simple baselines on held-out movies."""

from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import count, expr

from reelmart.models.forecasts import (
    FIRST_SCORED_YEAR,
    predict_revenue,
    predict_success,
)
from reelmart.models.imputation import impute_budgets
from reelmart.queries.statements import SqlStatements
from reelmart.schemas import FACT_MOVIES, GENRES
from reelmart.sources.warehouse import Star, Warehouse
from tests.catalogue import create_dataframe
from tests.comparison import connect_duckdb, collect_sorted_rows


@pytest.fixture(scope="module")
def warehouse(spark, large_dir):
    return Warehouse.from_extract(spark, large_dir)


@pytest.fixture(scope="module")
def movies(large_dir) -> pd.DataFrame:
    """Return movies with a release date and a positive budget."""
    dated_movies = connect_duckdb(large_dir).sql(
        SqlStatements().complete("dated_movies")
    )
    return dated_movies.filter("budget > 0").df().set_index("id").sort_index()


def split(movies: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    return (
        movies[movies.year < FIRST_SCORED_YEAR],
        movies[movies.year >= FIRST_SCORED_YEAR],
    )


def to_pandas_by_movie(df) -> pd.DataFrame:
    return df.toPandas().set_index("movie_id").sort_index()


def root_mean_square(errors: pd.Series) -> float:
    return np.sqrt(np.mean(errors.to_numpy(float) ** 2))


def make_star_with_movies(spark, extract_dir: str, rows: list[tuple]) -> Star:
    return {
        **Warehouse.from_extract(spark, extract_dir),
        FACT_MOVIES: create_dataframe(spark, rows, FACT_MOVIES.schema),
    }


def test_revenue_model_beats_budget_only_regression_baseline(warehouse, movies):
    train, holdout = split(movies[movies.revenue > 0])
    baseline = np.polyval(
        np.polyfit(np.log(train.budget), np.log(train.revenue), 1),
        np.log(holdout.budget),
    )
    predictions = to_pandas_by_movie(predict_revenue(warehouse))
    assert list(predictions.index) == list(holdout.index)
    assert np.allclose(predictions.log_revenue, np.log(holdout.revenue))
    rmse = root_mean_square(predictions.predicted_log_revenue - predictions.log_revenue)
    assert rmse <= 0.99 * root_mean_square(baseline - predictions.log_revenue)


def test_success_model_beats_base_rate_baseline(warehouse, movies):
    train, holdout = split(movies.dropna(subset="revenue"))
    predictions = to_pandas_by_movie(predict_success(warehouse))
    assert (
        predictions.is_success.to_dict() == (holdout.revenue > holdout.budget).to_dict()
    )
    assert predictions.success_probability.between(0, 1).all()
    brier_score = (
        root_mean_square(predictions.success_probability - predictions.is_success) ** 2
    )
    assert (
        brier_score
        <= 0.98
        * root_mean_square(
            (train.revenue > train.budget).mean() - predictions.is_success
        )
        ** 2
    )


def test_imputation_beats_mean_baseline_on_masked_budgets(warehouse, movies):
    facts_df = warehouse[FACT_MOVIES].withColumn(
        "budget", expr("if(id % 5 = 0, NULL, budget)")
    )
    estimates = to_pandas_by_movie(
        impute_budgets({**warehouse, FACT_MOVIES: facts_df})
    ).join(movies, how="inner")
    masked = estimates[estimates.index % 5 == 0]
    observed = estimates[estimates.index % 5 != 0]
    assert masked.is_imputed.all() and not observed.is_imputed.any()
    assert (observed.filled_budget == observed.budget).all()
    assert (
        root_mean_square(np.log(masked.filled_budget / masked.budget))
        <= 0.75 * np.log(masked.budget).std()
    )


@pytest.mark.parametrize("predict", [predict_revenue, predict_success])
def test_holdout_revenue_does_not_leak_into_predictions(spark, small_dir, predict):
    star = Warehouse.from_extract(spark, small_dir)
    inflated_revenue = expr(
        f"if(date_id >= {FIRST_SCORED_YEAR}0000, revenue * (id % 7 + 1), revenue)"
    )
    modified_star = {
        **star,
        FACT_MOVIES: star[FACT_MOVIES].withColumn("revenue", inflated_revenue),
    }
    assert np.allclose(
        to_pandas_by_movie(predict(star)).iloc[:, -1],
        to_pandas_by_movie(predict(modified_star)).iloc[:, -1],
        atol=1e-9,
    )


@pytest.mark.parametrize("predict", [predict_revenue, predict_success])
def test_prediction_requires_at_least_one_training_row(spark, odd_dir, predict):
    train_row = (27, None, 20170601, Decimal(4), Decimal(9))
    holdout_row = (50, None, 20200101, Decimal("0.01"), Decimal(10**15))
    ((movie_id, _, score),) = predict(
        make_star_with_movies(spark, odd_dir, [train_row, holdout_row])
    ).collect()
    assert movie_id == 50 and np.isfinite(score)
    assert predict(make_star_with_movies(spark, odd_dir, [holdout_row])).isEmpty()


def test_predict_success_works_after_observation_in_same_session(spark, odd_dir):
    spark.range(1).observe(Observation(), count("id")).collect()
    positive_row = (27, None, 20170601, Decimal(4), Decimal(9))
    negative_row = (28, None, 20170701, Decimal(8), Decimal(2))
    holdout_row = (50, None, 20200601, Decimal(4), Decimal(5))
    ((movie_id, is_success, probability),) = predict_success(
        make_star_with_movies(spark, odd_dir, [positive_row, negative_row, holdout_row])
    ).collect()
    assert (movie_id, is_success) == (50, True) and 0.5 < probability <= 1


def test_edge_case_movies_get_positive_estimates_unless_all_budgets_are_missing(
    spark, odd_dir
):
    estimates = to_pandas_by_movie(
        impute_budgets(Warehouse.from_extract(spark, odd_dir))
    )
    assert np.isfinite(np.log(estimates.estimated_budget)).all()
    assert list(estimates.index[estimates.is_imputed]) == [21, 22]
    assert estimates.estimated_budget[20] == estimates.estimated_budget[21]
    star_without_budgets = make_star_with_movies(
        spark, odd_dir, [(1, None, None, Decimal(-1), None)]
    )
    assert collect_sorted_rows(impute_budgets(star_without_budgets)) == [
        (1, True, None, None)
    ]


def test_imputation_uses_all_genres_at_high_cardinality(spark):
    """Genre is the only predictor of budget, and the genre count exceeds the one-pass solver's feature limit."""
    num_genres = 4200
    movies_df = spark.range(2 * 4200)
    star = {
        FACT_MOVIES: movies_df.selectExpr(
            "id", "0 AS date_id", "if(id % 2 = 0, 1e3, 1e7) AS budget", "1 AS revenue"
        ),
        GENRES.dimension: spark.range(num_genres).selectExpr(
            "id AS genre_id", "'Genre ' || id AS genre_name"
        ),
        GENRES.bridge: movies_df.selectExpr(
            "id AS movie_id", f"id % {num_genres} AS genre_id"
        ),
    }
    estimates = to_pandas_by_movie(impute_budgets(star))
    assert np.allclose(estimates.estimated_budget, estimates.filled_budget, rtol=0.05)
