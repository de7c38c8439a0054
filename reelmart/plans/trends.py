"""Revenue and rating trends. Movies without a release date and periods without a release are excluded.

Window functions here run over yearly or monthly aggregates, so their input size is bounded by the number of periods.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, explode, expr, lag, lit, when

from reelmart.functions.calendar import (
    day_attributes,
    is_real_day,
    key_date,
    month_name,
)
from reelmart.functions.numbers import sum_or_zero
from reelmart.operators.frames import union_all
from reelmart.operators.merge import join_with_stored
from reelmart.operators.sorting import TotalOrder
from reelmart.plans.links import dated_movies, join_facet_names, ratings
from reelmart.schemas import GENRES
from reelmart.sources.warehouse import Star


def revenue_yearly(star: Star) -> DataFrame:
    """Return total revenue per release year."""
    return _revenue_by(star, "year").orderBy("year")


def revenue_monthly(star: Star) -> DataFrame:
    """Return total revenue per release month, with the month name."""
    month_name_col = month_name(col("month")).alias("month_name")
    monthly = _revenue_by(star, "year", "month").select(
        "year", "month", month_name_col, "total_revenue"
    )
    return monthly.orderBy("year", "month")


def monthly_change(star: Star, across_years: bool) -> DataFrame:
    """Compute the revenue change from the previous month with a release, resetting yearly unless ``across_years``."""
    window = (
        Window.orderBy("year", "month")
        if across_years
        else Window.partitionBy("year").orderBy("month")
    )
    changes = _with_change(
        _revenue_by(star, "year", "month"),
        window,
        "prev_month_revenue",
        "revenue_change",
    )
    return changes.orderBy("year", "month")


def year_over_year(star: Star) -> DataFrame:
    """Compute the revenue change from the previous year with a release."""
    window = Window.orderBy("year")
    return _with_change(
        _revenue_by(star, "year"), window, "prev_year_revenue", "yoy_change"
    ).orderBy("year")


def year_to_date(star: Star) -> DataFrame:
    """Compute year-to-date revenue for each month and for the same period of the previous calendar year.

    Each monthly total is duplicated into the next year's window partition, so one running sum gives both values
    even when the two years have releases in different months.
    """
    exploded = _revenue_by(star, "year", "month").select(
        "*", explode(lit([0, 1])).alias("years_later")
    )
    ytd_window = Window.partitionBy(expr("year + years_later")).orderBy("month")
    running_totals = {
        name: F.sum(expr(f"if(years_later = {year_offset}, total_revenue, NULL)")).over(
            ytd_window
        )
        for year_offset, name in enumerate(["ytd_revenue", "prev_ytd_revenue"])
    }
    return (
        exploded.withColumns(running_totals)
        .filter("years_later = 0")
        .drop("years_later")
    )


def sequential_performance(star: Star) -> DataFrame:
    """Compare each movie's revenue with the next movie's, ordered by release date and then id."""
    order = TotalOrder(dated_movies(star), ["date_id", "id", "revenue"])
    with_next = order.with_columns({"next": order.following()}).withColumn(
        "full_date", key_date("date_id")
    )
    return with_next.selectExpr(
        "id AS movie_id",
        "title",
        "full_date",
        "revenue",
        "next.revenue AS next_movie_revenue",
        "revenue - next.revenue AS revenue_difference",
    )


def drilldown(star: Star) -> DataFrame:
    """Aggregate movie count, budget and revenue by month, then roll up to quarter, year and grand totals."""
    monthly = (
        dated_movies(star)
        .groupBy("year", "month")
        .agg(
            count("*").alias("num_movies"),
            F.sum("budget").alias("total_budget"),
            F.sum("revenue").alias("total_revenue"),
        )
    )
    measures = monthly.columns[2:]
    level_expr = "CASE grouping_id() WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' ELSE 'all' END"
    return (
        monthly.withColumn("quarter", expr("int((month + 2) div 3)"))
        .rollup("year", "quarter", "month")
        .agg(
            expr(f"{level_expr} AS level"),
            *(F.sum(measure).alias(measure) for measure in measures),
        )
        .select("level", "year", "quarter", "month", *measures)
    )


def genre_year_trend(star: Star) -> DataFrame:
    """Return movie count and revenue per genre and year, with the change from the genre's previous release year."""
    totals = (
        join_facet_names(dated_movies(star), star, GENRES)
        .groupBy("genre_name", "year")
        .agg(count("*").alias("num_movies"), F.sum("revenue").alias("total_revenue"))
    )
    window = Window.partitionBy("genre_name").orderBy("year")
    return _with_change(totals, window, "previous", "revenue_change").drop("previous")


def rating_by_year(star: Star) -> DataFrame:
    """Return the unweighted mean rating of each year's rated movies."""
    rated_movies = dated_movies(star).join(ratings(star), "id")
    return (
        rated_movies.groupBy("year")
        .agg(avg("avg_rating").alias("avg_rating"))
        .orderBy("year")
    )


def release_day_performance(star: Star) -> DataFrame:
    """Return movie count and revenue per calendar month and day of week, across all years."""
    movies = (
        dated_movies(star)
        .withColumn("full_date", key_date("date_id"))
        .withColumns(day_attributes("full_date"))
    )
    return movies.groupBy("month", "day_of_week", "day_name", "is_weekend").agg(
        count("*").alias("num_movies"),
        F.sum("revenue").alias("total_revenue"),
        expr("try_divide(double(sum(revenue)), count(revenue)) AS avg_revenue"),
    )


def restatement(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return monthly revenue before and after upserting ``incoming`` facts, with a breakdown of the difference.

    Stored facts are simply aggregated; only the incoming ones are compared with their previous versions.
    """

    def select_period_revenue(facts: DataFrame, prefix: str) -> DataFrame:
        period = when(is_real_day("date_id"), expr("date_id div 100")).alias(
            f"{prefix}_period"
        )
        return facts.select("id", period, expr(f"nvl(revenue, 0) AS {prefix}"))

    before = select_period_revenue(stored, "before")
    changes = join_with_stored(before, select_period_revenue(incoming, "after"), ["id"])
    period_changed = "before IS NOT NULL AND NOT before_period <=> after_period"
    adjustments_expr = f"""stack(2,
        after_period, if(before IS NULL, after, 0), if({period_changed}, after, 0), NULL,
            if(before_period = after_period, after - before, 0),
        before_period, NULL, NULL, if({period_changed}, before, 0), NULL) AS (period, added, moved_in, moved_out, revised)"""
    baseline = before.selectExpr("before_period AS period", "before AS revenue_before")
    combined = union_all([baseline, changes.selectExpr(adjustments_expr)])
    measures = combined.columns[1:]
    totals = (
        combined.filter("period IS NOT NULL")
        .groupBy("period")
        .agg(*(sum_or_zero(c).alias(c) for c in measures))
    )
    return totals.selectExpr(
        "int(period div 100) AS year",
        "int(period % 100) AS month",
        *measures,
        "revenue_before + added + moved_in + revised - moved_out AS revenue_after",
    )


def _revenue_by(star: Star, *period_cols: str) -> DataFrame:
    return (
        dated_movies(star)
        .groupBy(*period_cols)
        .agg(F.sum("revenue").alias("total_revenue"))
    )


def _with_change(
    totals: DataFrame, window: WindowSpec, previous_col: str, change_col: str
) -> DataFrame:
    lagged = totals.withColumn(previous_col, lag("total_revenue").over(window))
    return lagged.withColumn(change_col, expr(f"total_revenue - {previous_col}"))
