"""Warehouse scorecard: summary statistics and data quality metrics."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    struct,
)

from reelmart.functions.calendar import is_real_day
from reelmart.functions.numbers import percent, sum_or_zero
from reelmart.functions.text import is_placeholder
from reelmart.operators.frames import union_all
from reelmart.operators.skew import salted_join
from reelmart.operators.statistics import describe
from reelmart.plans.links import ratings
from reelmart.schemas import (
    AMOUNTS,
    COMPANIES,
    DIM_RATINGS,
    FACT_MOVIES,
    GENRES,
    Facet,
    Table,
)
from reelmart.sources.warehouse import EXTRACT_NAMES, Star


class _Metric(NamedTuple):
    """A data quality rule for a table. ``failed`` and ``total`` are SQL expressions summed to give row counts."""

    table: Table
    name: str
    failed: str
    total: str = "1"


def measures(star: Star) -> DataFrame:
    """Compute the count, mean, standard deviation and range of the budget, revenue and rating measures."""
    rating_measures = ["avg_rating", "total_ratings", "std_dev"]
    return union_all(
        [describe(star[FACT_MOVIES], AMOUNTS), describe(ratings(star), rating_measures)]
    )


def quality_metrics(star: Star) -> DataFrame:
    """Return the count and percentage of failed rows for each table and data quality rule."""
    checks = (
        _count_incomplete_movies,
        _count_duplicate_titles,
        _count_missing_ratings,
        _count_unmatched_ids,
        _count_unused_companies,
    )
    return union_all(check(star) for check in checks).withColumn(
        "failed_pct", percent("failed_rows", "total_rows")
    )


def _count_incomplete_movies(star: Star) -> DataFrame:
    return _aggregate_metrics(
        star[FACT_MOVIES].withColumn("dated", is_real_day("date_id")),
        _Metric(FACT_MOVIES, "missing_title", "if(title IS NULL, 1, 0)"),
        _Metric(FACT_MOVIES, "undated", "if(dated, 0, 1)"),
        _Metric(FACT_MOVIES, "missing_money", "if(budget <> 0 AND revenue <> 0, 0, 1)"),
    )


def _count_duplicate_titles(star: Star) -> DataFrame:
    title_counts = star[FACT_MOVIES].groupBy("title").agg(count("*").alias("movies"))
    duplicates_expr = "if(title IS NOT NULL AND movies > 1, movies, 0)"
    return _aggregate_metrics(
        title_counts,
        _Metric(FACT_MOVIES, "shared_title", duplicates_expr, total="movies"),
    )


def _count_missing_ratings(star: Star) -> DataFrame:
    return _aggregate_metrics(
        ratings(star),
        _Metric(DIM_RATINGS, "missing_rating", "if(avg_rating IS NULL, 1, 0)"),
    )


def _count_unused_companies(star: Star) -> DataFrame:
    link_counts = (
        star[COMPANIES.bridge].groupBy("company_id").agg(count("*").alias("links"))
    )
    companies = star[COMPANIES.dimension].join(link_counts, "company_id", "left")
    return _aggregate_metrics(
        companies, _Metric(COMPANIES.dimension, "unused", "if(links IS NULL, 1, 0)")
    )


def _count_unmatched_ids(star: Star) -> DataFrame:
    """Count unmatched ids by unioning four tables and grouping by movie id, using one shuffle instead of six joins."""
    flags = union_all(
        [
            star[FACT_MOVIES].selectExpr("id", "true AS movies"),
            star[DIM_RATINGS].selectExpr("id", "true AS ratings"),
            _flag_links(star, GENRES).toDF(
                "id", "genres", "dangling_genres", "named_genres"
            ),
            _flag_links(star, COMPANIES).toDF(
                "id", "companies", "dangling_companies", "named_companies"
            ),
        ]
    )
    return _aggregate_metrics(
        flags.groupBy("id").agg(
            *(count_if(flag).alias(flag) for flag in flags.columns[1:])
        ),
        _Metric(FACT_MOVIES, "unrated", "if(ratings = 0, movies, 0)", total="movies"),
        _Metric(
            FACT_MOVIES, "no_genre", "if(named_genres = 0, movies, 0)", total="movies"
        ),
        _Metric(
            FACT_MOVIES,
            "no_company",
            "if(named_companies = 0, movies, 0)",
            total="movies",
        ),
        _Metric(DIM_RATINGS, "orphan", "if(movies = 0, ratings, 0)", total="ratings"),
        _Metric(
            GENRES.bridge,
            "orphan",
            "if(movies = 0, genres, dangling_genres)",
            total="genres",
        ),
        _Metric(
            COMPANIES.bridge,
            "orphan",
            "if(movies = 0, companies, dangling_companies)",
            total="companies",
        ),
    )


def _flag_links(star: Star, facet: Facet) -> DataFrame:
    """Return (movie id, true, dimension row is missing, name is valid) for each bridge row."""
    has_name = coalesce(~is_placeholder(facet.label), lit(False)).alias("named")
    links = salted_join(
        star[facet.bridge],
        star[facet.dimension].select(facet.key, has_name),
        facet.key,
        "left",
    )
    return links.select("movie_id", lit(True), isnull("named"), "named")


def _aggregate_metrics(df: DataFrame, *metrics: _Metric) -> DataFrame:
    """Compute all metrics in a single pass over ``df``, returning one row per metric."""
    counts = (
        struct(
            lit(EXTRACT_NAMES[metric.table]).alias("table_name"),
            lit(metric.name).alias("metric"),
            sum_or_zero(expr(metric.failed)).alias("failed_rows"),
            sum_or_zero(expr(metric.total)).alias("total_rows"),
        )
        for metric in metrics
    )
    return df.agg(array(*counts).alias("metrics")).select(inline("metrics"))
