"""Individual star schema tables for an initial load, built directly from the raw delivery, and reports on them.

Each query reads only the inputs and columns that its table depends on.
"""

from pyspark.sql import DataFrame, SparkSession

from reelmart.operators.frames import cast_decimals_to_double
from reelmart.plans import box_office, rankings, star
from reelmart.plans.cleaning import (
    clean_details,
    clean_lists,
    clean_movies,
    flatten_ratings,
)
from reelmart.schemas import (
    CODED_FACETS,
    COMPANIES,
    COUNTRIES,
    DIM_RATINGS,
    FACT_MOVIES,
    GENRES,
    LANGUAGES,
    Facet,
)
from reelmart.sources.delivery import Delivery
from reelmart.storage.scratch import materialize


def fact_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table of cleaned movies with a date key."""
    return cast_decimals_to_double(
        star.build_fact_movies(clean_movies(Delivery(spark, data_dir)))
    )


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension for the release dates of the cleaned movies."""
    return star.build_date_dimension(
        star.build_fact_movies(clean_movies(Delivery(spark, data_dir)))
    )


def dim_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the genre names with sequential surrogate keys."""
    return _build_name_dimension(Delivery(spark, data_dir), GENRES)


def dim_production_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the company names with sequential surrogate keys."""
    return _build_name_dimension(Delivery(spark, data_dir), COMPANIES)


def dim_production_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct country codes and names."""
    return star.build_country_dimension(
        clean_lists(Delivery(spark, data_dir), COUNTRIES)
    )


def dim_spoken_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct language codes and repaired names."""
    delivery = Delivery(spark, data_dir)
    return star.languages(clean_lists(delivery, LANGUAGES), delivery.language_codes)


def dim_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest rating summary for each cleaned movie."""
    delivery = Delivery(spark, data_dir)
    return star.build_ratings_dimension(clean_movies(delivery), delivery.ratings)


def br_movie_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bridge table between cleaned movies and genres."""
    return _build_name_bridge(Delivery(spark, data_dir), GENRES)


def br_movie_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bridge table between cleaned movies and companies."""
    return _build_name_bridge(Delivery(spark, data_dir), COMPANIES)


def br_movie_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bridge table between cleaned movies and countries, excluding codes without a name."""
    return star.build_country_tables(
        materialize(clean_lists(Delivery(spark, data_dir), COUNTRIES))
    )[COUNTRIES.bridge]


def br_movie_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bridge table between cleaned movies and languages."""
    return star.explode_codes(
        clean_lists(Delivery(spark, data_dir), LANGUAGES), LANGUAGES
    )


def top_countries_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five countries with the most cleaned movies."""
    return rankings.top_countries(clean_lists(Delivery(spark, data_dir), COUNTRIES))


def country_language_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, revenue and mean rating of cleaned movies per country and language."""
    delivery = Delivery(spark, data_dir)
    movies = materialize(clean_movies(delivery).select("id", "revenue"))
    details = materialize(clean_details(delivery.details, movies, CODED_FACETS))
    tables = {
        FACT_MOVIES: movies,
        DIM_RATINGS: star.get_latest_ratings(flatten_ratings(delivery.ratings)),
        LANGUAGES.bridge: star.explode_codes(details, LANGUAGES),
        **star.build_country_tables(details),
    }
    return cast_decimals_to_double(box_office.country_language_revenue(tables))


def _build_name_dimension(delivery: Delivery, facet: Facet) -> DataFrame:
    return star.build_name_dimension(
        star.explode_names(clean_lists(delivery, facet), facet), facet
    )


def _build_name_bridge(delivery: Delivery, facet: Facet) -> DataFrame:
    return star.build_name_tables(materialize(clean_lists(delivery, facet)), facet)[
        facet.bridge
    ]
