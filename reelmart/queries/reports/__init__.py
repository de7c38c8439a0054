"""Reporting queries over the warehouse."""

from pyspark.sql import DataFrame, SparkSession

from reelmart.operators.frames import cast_decimals_to_double
from reelmart.plans import box_office, companies, rankings, trends
from reelmart.sources.warehouse import Warehouse


def revenue_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per release year."""
    return cast_decimals_to_double(
        trends.revenue_yearly(Warehouse.from_extract(spark, data_dir))
    )


def revenue_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per release month."""
    return cast_decimals_to_double(
        trends.revenue_monthly(Warehouse.from_extract(spark, data_dir))
    )


def monthly_change_in_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month-over-month revenue change, resetting each year."""
    warehouse = Warehouse.from_extract(spark, data_dir)
    return cast_decimals_to_double(trends.monthly_change(warehouse, across_years=False))


def monthly_change_continuous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month-over-month revenue change, continuing across year boundaries."""
    warehouse = Warehouse.from_extract(spark, data_dir)
    return cast_decimals_to_double(trends.monthly_change(warehouse, across_years=True))


def revenue_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year-over-year revenue change."""
    return cast_decimals_to_double(
        trends.year_over_year(Warehouse.from_extract(spark, data_dir))
    )


def revenue_year_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return year-to-date revenue per month, alongside the prior year's."""
    return cast_decimals_to_double(
        trends.year_to_date(Warehouse.from_extract(spark, data_dir))
    )


def sequential_movie_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each movie's revenue with that of the next release."""
    return cast_decimals_to_double(
        trends.sequential_performance(Warehouse.from_extract(spark, data_dir))
    )


def revenue_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up movie count, budget and revenue by month, quarter and year, with a grand total."""
    return cast_decimals_to_double(
        trends.drilldown(Warehouse.from_extract(spark, data_dir))
    )


def genre_year_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return movie count, revenue and revenue change per genre and year."""
    return cast_decimals_to_double(
        trends.genre_year_trend(Warehouse.from_extract(spark, data_dir))
    )


def rating_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean rating per release year."""
    return trends.rating_by_year(Warehouse.from_extract(spark, data_dir))


def release_day_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by calendar month and day of week, to show seasonality and the weekend effect."""
    return cast_decimals_to_double(
        trends.release_day_performance(Warehouse.from_extract(spark, data_dir))
    )


def rank_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all movies by revenue within each genre."""
    return cast_decimals_to_double(
        rankings.rank_by_genre(Warehouse.from_extract(spark, data_dir))
    )


def top_five_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five highest-grossing movies of each genre."""
    return cast_decimals_to_double(
        rankings.top_by_genre(Warehouse.from_extract(spark, data_dir))
    )


def rank_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all movies by revenue within their release year."""
    return cast_decimals_to_double(
        rankings.rank_by_year(Warehouse.from_extract(spark, data_dir))
    )


def top_five_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five highest-grossing movies of each release year."""
    return cast_decimals_to_double(
        rankings.top_by_year(Warehouse.from_extract(spark, data_dir))
    )


def revenue_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all movies by revenue, with ties sharing a rank."""
    return cast_decimals_to_double(
        rankings.revenue_rank(Warehouse.from_extract(spark, data_dir))
    )


def top_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-rated movies."""
    return rankings.top_rated(Warehouse.from_extract(spark, data_dir))


def top_genres_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten genres with the most releases."""
    return rankings.top_genres(Warehouse.from_extract(spark, data_dir))


def genre_gross(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return movie count, revenue and mean rating per genre."""
    return cast_decimals_to_double(
        box_office.genre_gross(Warehouse.from_extract(spark, data_dir))
    )


def box_office_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard KPIs for every combination of year and genre filters."""
    return cast_decimals_to_double(
        box_office.kpis(Warehouse.from_extract(spark, data_dir))
    )


def approx_money_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quartiles of budget and revenue per genre."""
    return cast_decimals_to_double(
        box_office.money_quartiles(Warehouse.from_extract(spark, data_dir))
    )


def company_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return movie count, success rate and revenue per company."""
    return cast_decimals_to_double(
        companies.success(Warehouse.from_extract(spark, data_dir))
    )


def company_success_any_spelling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return movie count, success rate and revenue per normalized company name."""
    return cast_decimals_to_double(
        companies.company_success_by_normalized_name(
            Warehouse.from_extract(spark, data_dir)
        )
    )


def company_partnerships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return performance metrics for each pair of companies that co-produced several movies."""
    return cast_decimals_to_double(
        companies.partnerships(Warehouse.from_extract(spark, data_dir))
    )


def approx_active_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of active companies per year, per decade and overall."""
    return companies.approx_active_per_period(Warehouse.from_extract(spark, data_dir))


def coproduction_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of companies linked by co-produced movies."""
    return companies.coproduction_groups(Warehouse.from_extract(spark, data_dir))
