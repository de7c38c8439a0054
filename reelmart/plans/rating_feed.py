"""Rating feed reports: data freshness, change history per movie and summary statistics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, datediff, expr, lit, when, xxhash64

from reelmart.operators.dedup import last_per_key
from reelmart.operators.ordering import SLICE, with_lag
from reelmart.operators.skew import find_hot_keys, is_hot, preaggregate_hot_keys
from reelmart.operators.statistics import summarize
from reelmart.plans.cleaning import flatten_ratings
from reelmart.schemas import DIM_RATINGS

# An export is due the day after the vote.
ON_TIME_DAYS = 1
# A hot movie's history is partitioned into slices of this many seconds, with at most one row per second.
HISTORY_SLICE_SECONDS = 1 << 18


def rating_day() -> Column:
    """Return the UTC date of ``last_rated``, or null if it is outside the range of 32-bit Unix time."""
    return expr(
        "CASE WHEN last_rated BETWEEN 0 AND 2147483647 THEN date_from_unix_date(int(last_rated div 86400)) END"
    )


def export_freshness(exports: DataFrame) -> DataFrame:
    """Count each daily export's total rows, late-arriving rows and rows already sent in an earlier export.

    Heavily duplicated rows are pre-aggregated before the window function. The fingerprint is only used to detect
    them and to speed up sorting; documents are compared on all columns.
    """
    document_key = ["fingerprint", *DIM_RATINGS.columns]
    hashed = flatten_ratings(exports, "exported_on").withColumn(
        "fingerprint", xxhash64(*DIM_RATINGS.columns)
    )
    preaggregated = preaggregate_hot_keys(
        hashed.withColumn("count", lit(1)),
        "fingerprint",
        find_hot_keys(hashed, "fingerprint"),
        lambda hot_rows: hot_rows.groupBy(*document_key, "exported_on").count(),
    )
    with_delay = preaggregated.withColumns(
        {
            "first_export": F.min("exported_on").over(
                Window.partitionBy(*document_key)
            ),
            "delay": datediff("exported_on", rating_day()),
        }
    )
    return with_delay.groupBy("exported_on").agg(
        F.sum("count").alias("num_rows"),
        count_distinct("id").alias("num_movies"),
        expr(f"sum(if(delay > {ON_TIME_DAYS}, count, 0)) AS late_rows"),
        expr("sum(if(exported_on > first_export, count, 0)) AS resent_rows"),
        F.max("delay").alias("max_delay_days"),
    )


def changes(documents: DataFrame) -> DataFrame:
    """Return one row per movie and rating timestamp, with the vote and rating deltas from the previous row."""
    ratings = (
        flatten_ratings(documents)
        .drop("std_dev")
        .filter("id IS NOT NULL AND last_rated IS NOT NULL")
    )
    history = last_per_key(
        ratings, ["id", "last_rated"], ["total_ratings", "avg_rating"]
    )
    time_slice = when(
        is_hot("id", find_hot_keys(ratings, "id")),
        expr(f"last_rated div {HISTORY_SLICE_SECONDS}"),
    )
    lag_columns = ["last_rated", "total_ratings", "avg_rating"]
    return with_lag(
        history.withColumn(SLICE, time_slice),
        "previous",
        lag_columns,
        "last_rated",
        ["id"],
    ).selectExpr(
        "id AS movie_id",
        *lag_columns,
        "previous.last_rated AS prev_rated",
        "total_ratings - previous.total_ratings AS new_votes",
        "avg_rating - previous.avg_rating AS rating_change",
    )


def summary_statistics(documents: DataFrame) -> DataFrame:
    """Compute each field's count, mean, standard deviation, range and approximate quartiles over distinct documents."""
    return summarize(
        flatten_ratings(documents).withColumnRenamed("id", "movie_id").distinct()
    )
