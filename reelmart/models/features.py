"""Movie features and preprocessing shared by the models."""

from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr

from reelmart.operators.skew import find_hot_keys, salted_join

# CountVectorizer requires a vocabulary limit, so use the maximum vector length.
_MAX_VOCAB_SIZE = 2**31 - 1
# A light ridge penalty: tags such as the twelve months are collinear with the intercept.
RIDGE_REG_PARAM = 1e-4
# Smoothing prior: a company's track record is computed as if it had this many extra movies with the mean outcome.
PRIOR_MOVIES = 50


def least_squares() -> Estimator:
    """Create a ridge regression estimator. Spark solves it in one pass for few features, and iteratively otherwise."""
    return LinearRegression(regParam=RIDGE_REG_PARAM, solver="auto")


def linear_pipeline(numeric_cols: Sequence[str], estimator: Estimator) -> Pipeline:
    """Build a pipeline that fits ``estimator`` on ``numeric_cols`` and the multi-hot encoded array column ``tags``."""
    vectorizer = CountVectorizer(
        inputCol="tags", outputCol="tag_flags", binary=True, vocabSize=_MAX_VOCAB_SIZE
    )
    assembler = VectorAssembler(
        inputCols=[*numeric_cols, "tag_flags"], outputCol="features"
    )
    return Pipeline(stages=[vectorizer, assembler, estimator])


def with_track_record(movies: DataFrame, company_links: DataFrame) -> DataFrame:
    """Add ``track_record``: a smoothed, mean-centred, leave-one-out target encoding of each movie's companies.

    The ``outcome`` column of ``movies`` must be null for held-out rows to prevent leakage. This single feature
    replaces one indicator per company, of which there may be millions.
    """
    global_mean = movies.agg(avg("outcome")).scalar()
    outcomes = movies.select(
        expr("id AS movie_id"), (col("outcome") - global_mean).alias("surplus")
    )
    company_outcomes = salted_join(company_links, outcomes, "movie_id")
    company_stats = company_outcomes.groupBy("company_id").agg(
        F.sum("surplus").alias("total"), count("surplus").alias("known")
    )
    leave_one_out_mean = f"(nvl(total, 0) - nvl(surplus, 0)) / (known - nvl2(surplus, 1, 0) + {PRIOR_MOVIES})"
    track_records = (
        salted_join(
            company_outcomes,
            company_stats,
            "company_id",
            hot=find_hot_keys(company_links, "company_id"),
        )
        .groupBy(expr("movie_id AS id"))
        .agg(expr(f"avg({leave_one_out_mean}) AS track_record"))
    )
    return movies.join(track_records, "id", "left").fillna({"track_record": 0.0})
