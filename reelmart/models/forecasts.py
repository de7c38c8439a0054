"""Train on older releases and score recent ones, using only budget, release month, genres and companies."""

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, ln, when

from reelmart.models.features import (
    RIDGE_REG_PARAM,
    least_squares,
    linear_pipeline,
    with_track_record,
)
from reelmart.plans.links import dated_movies, with_genres
from reelmart.schemas import COMPANIES
from reelmart.sources.warehouse import Star
from reelmart.storage.scratch import materialize, new_scratch_path

FIRST_SCORED_YEAR = 2018


def predict_revenue(
    star: Star, first_scored_year: int = FIRST_SCORED_YEAR
) -> DataFrame:
    """Return actual and predicted log revenue for each recent movie with a positive budget and revenue."""
    movies = dated_movies(star).filter("budget > 0 AND revenue > 0")
    labelled = movies.withColumns(
        {"label": ln("revenue"), "outcome": ln("revenue") - ln("budget")}
    )
    scored = _fit_and_score(
        labelled, star, first_scored_year, least_squares(), col("prediction")
    )
    return scored.toDF("movie_id", "log_revenue", "predicted_log_revenue")


def predict_success(
    star: Star, first_scored_year: int = FIRST_SCORED_YEAR
) -> DataFrame:
    """Return the success label (revenue > budget) and its predicted probability for each recent movie with a budget."""
    movies = dated_movies(star).filter("budget > 0 AND revenue IS NOT NULL")
    estimator = LogisticRegression(
        regParam=RIDGE_REG_PARAM, family="binomial", tol=1e-5
    )
    success = (col("revenue") > col("budget")).cast("double")
    labelled = movies.withColumns({"label": success, "outcome": success})
    scored = _fit_and_score(
        labelled, star, first_scored_year, estimator, vector_to_array("probability")[1]
    )
    return scored.selectExpr(
        "id AS movie_id", "label = 1 AS is_success", "score AS success_probability"
    )


def _fit_and_score(
    movies: DataFrame,
    star: Star,
    first_scored_year: int,
    estimator: Estimator,
    score: Column,
) -> DataFrame:
    """Train on older movies and return (id, label, score) for recent ones, or no rows if the training set is empty.

    The target is ``label``. To prevent leakage, company track records use only the ``outcome`` of training movies.
    """
    is_train = col("year") < first_scored_year
    masked_movies = movies.withColumn("outcome", when(is_train, col("outcome")))
    examples = materialize(
        with_genres(
            with_track_record(masked_movies, star[COMPANIES.bridge]), star
        ).selectExpr(
            "id",
            "year",
            "label",
            "ln(budget) AS log_budget",
            "track_record",
            "array_append(genres, 'released in month ' || month) AS tags",
        )
    )
    train_df = examples.filter(is_train)
    test_df = examples.filter(~is_train)
    if train_df.isEmpty():
        return train_df.selectExpr("id", "label", "label AS score")
    pipeline_model = linear_pipeline(["log_budget", "track_record"], estimator).fit(
        train_df
    )
    return (
        _strip_training_summary(movies.sparkSession, pipeline_model)
        .transform(test_df)
        .select("id", "label", score.alias("score"))
    )


def _strip_training_summary(
    spark: SparkSession, pipeline_model: PipelineModel
) -> PipelineModel:
    """Return ``pipeline_model`` without its training summary by saving and reloading the final stage.

    A summary can reference the session, and a session that has used an ``Observation`` cannot be serialized for tasks.
    """
    *feature_stages, model = pipeline_model.stages
    model_path = new_scratch_path(spark)
    model.save(model_path)
    return PipelineModel([*feature_stages, model.load(model_path)])
