"""Shared report helpers that link warehouse movies to their dates, ratings, genres and companies."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, expr, isnotnull

from reelmart.functions.calendar import is_real_day, key_month, key_year
from reelmart.functions.text import is_placeholder
from reelmart.operators.frames import replace_nan_with_null
from reelmart.operators.sizes import is_tiny
from reelmart.operators.skew import distinct_join, find_hot_keys, salted_join
from reelmart.schemas import COMPANIES, DIM_RATINGS, FACT_MOVIES, GENRES, Facet
from reelmart.sources.warehouse import Star


def dated_movies(star: Star) -> DataFrame:
    """Return the movies whose date key is a valid date, adding ``year`` and ``month``.

    Both are derived from the key, so reports do not need to join the fact table to the date dimension.
    """
    movies = star[FACT_MOVIES].filter(is_real_day("date_id"))
    return movies.withColumns(
        {"year": key_year("date_id"), "month": key_month("date_id")}
    )


def ratings(star: Star) -> DataFrame:
    return replace_nan_with_null(star[DIM_RATINGS])


def named_dimension_rows(star: Star, facet: Facet) -> DataFrame:
    """Return the dimension rows with a non-null name. For companies, also exclude the "none" placeholder."""
    named_rows = star[facet.dimension].filter(isnotnull(facet.label))
    return (
        named_rows.filter(~is_placeholder(facet.label))
        if facet is COMPANIES
        else named_rows
    )


def named_links(star: Star, facet: Facet) -> DataFrame:
    """Resolve bridge rows to (id, name) pairs. A name stored under two keys may appear twice for a movie."""
    links = salted_join(
        star[facet.bridge], named_dimension_rows(star, facet), facet.key
    )
    return links.selectExpr("movie_id AS id", facet.label)


def find_hot_movie_ids(star: Star, facet: Facet) -> list[int]:
    """Find hot movie ids for ``named_links``. Tiny dimensions are skipped, as their size bounds links per movie."""
    return (
        []
        if is_tiny(star[facet.dimension])
        else find_hot_keys(star[facet.bridge], "movie_id")
    )


def join_facet_names(movies: DataFrame, star: Star, facet: Facet) -> DataFrame:
    """Join ``movies`` to their genre or company names, returning one row per input row and distinct name."""
    return distinct_join(
        named_links(star, facet), movies, "id", "inner", find_hot_movie_ids(star, facet)
    )


def with_genres(movies: DataFrame, star: Star) -> DataFrame:
    """Add ``genres``, the sorted array of a movie's distinct genre names. The genre dimension bounds its size."""
    genres = (
        named_links(star, GENRES)
        .groupBy("id")
        .agg(collect_set(GENRES.label).alias("genres"))
    )
    return movies.join(genres, "id", "left").withColumn(
        "genres", expr("sort_array(nvl(genres, array()))")
    )
