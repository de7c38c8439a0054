"""Rankings and top-N reports. Nulls sort last and the id or name breaks ties, so results are deterministic."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, inline

from reelmart.functions.lists import pair_entries
from reelmart.operators.ordering import top_n, top_n_per_group, with_row_number
from reelmart.operators.sorting import TotalOrder
from reelmart.plans.links import dated_movies, join_facet_names, ratings
from reelmart.schemas import COUNTRIES, FACT_MOVIES, GENRES
from reelmart.sources.warehouse import Star

_MOVIE_COLUMNS = ("movie_id", "title", "revenue")
# Ascending sort keys equivalent to ORDER BY revenue DESC NULLS LAST.
_REVENUE_DESC_SORT_KEYS = {"is_unknown": "revenue IS NULL", "shortfall": "-revenue"}


def rank_by_genre(star: Star) -> DataFrame:
    """Rank movies by revenue within each genre."""
    return with_row_number(
        _movies_by_genre(star), "genre_rank", _revenue_desc_order(), ["genre_name"]
    )


def rank_by_year(star: Star) -> DataFrame:
    """Rank movies with a valid date by revenue within each release year, ordered by year and rank."""
    sort_keys = ["year", *_REVENUE_DESC_SORT_KEYS, "movie_id"]
    order = TotalOrder(_with_revenue_sort_keys(_movies_by_year(star)), sort_keys)
    global_rank, year_start = order.ranks(len(sort_keys), 1)
    return order.with_columns({"year_rank": global_rank - year_start + 1}).select(
        "year", *_MOVIE_COLUMNS, "year_rank"
    )


def top_by_genre(star: Star, count: int = 5) -> DataFrame:
    """Return the highest-grossing movies in each genre."""
    top_movies = top_n_per_group(
        _movies_by_genre(star),
        "genre_rank",
        _revenue_desc_order(),
        ["genre_name"],
        count,
    )
    return top_n_from_ranked(top_movies, "genre_name", "genre_rank", count)


def top_by_year(star: Star, count: int = 5) -> DataFrame:
    """Return the highest-grossing movies in each release year."""
    top_movies = top_n_per_group(
        _movies_by_year(star), "year_rank", _revenue_desc_order(), ["year"], count
    )
    return top_n_from_ranked(top_movies, "year", "year_rank", count)


def top_n_from_ranked(
    ranked: DataFrame, group_col: str, rank_col: str, count: int = 5
) -> DataFrame:
    """Return the top ``count`` movies per group from an already ranked DataFrame."""
    return (
        ranked.filter(col(rank_col) <= count)
        .select(group_col, rank_col, *_MOVIE_COLUMNS)
        .orderBy(group_col, rank_col)
    )


def revenue_rank(star: Star) -> DataFrame:
    """Rank all movies by revenue, not adjusted for inflation. Ties share a rank."""
    movies = (
        star[FACT_MOVIES].withColumnRenamed("id", "movie_id").select(*_MOVIE_COLUMNS)
    )
    order = TotalOrder(
        _with_revenue_sort_keys(movies), [*_REVENUE_DESC_SORT_KEYS, "movie_id"]
    )
    (rank,) = order.ranks(len(_REVENUE_DESC_SORT_KEYS))
    return order.with_columns({"revenue_rank": rank}).select(
        *_MOVIE_COLUMNS, "revenue_rank"
    )


def top_rated(star: Star, count: int = 10) -> DataFrame:
    """Return the highest-rated movies, breaking ties by higher vote count."""
    rated = star[FACT_MOVIES].join(ratings(star), "id")
    order_by = [desc("avg_rating"), desc("total_ratings"), "movie_id"]
    return top_n(
        rated.selectExpr("id AS movie_id", "title", "avg_rating", "total_ratings"),
        "place",
        order_by,
        count,
    )


def top_genres(star: Star, count: int = 10) -> DataFrame:
    """Return the genres with the most releases."""
    release_counts = (
        join_facet_names(star[FACT_MOVIES], star, GENRES)
        .groupBy("genre_name")
        .agg(_num_movies())
    )
    return top_n(release_counts, "place", [desc("num_movies"), "genre_name"], count)


def top_countries(details: DataFrame, count: int = 5) -> DataFrame:
    """Return the production countries with the most releases in cleaned details, excluding codes with no name."""
    code = COUNTRIES.key
    name = F.max("name").alias("name")
    entries = details.select(
        "id", inline(pair_entries(COUNTRIES.source, code)).alias(code, "name")
    )
    release_counts = (
        entries.groupBy("id", code).agg(name).groupBy(code).agg(name, _num_movies())
    )
    return top_n(release_counts.dropna(), "place", [desc("num_movies"), code], count)


def _movies_by_genre(star: Star) -> DataFrame:
    movies = join_facet_names(star[FACT_MOVIES], star, GENRES)
    return movies.withColumnRenamed("id", "movie_id").select(
        "genre_name", *_MOVIE_COLUMNS
    )


def _movies_by_year(star: Star) -> DataFrame:
    return (
        dated_movies(star)
        .withColumnRenamed("id", "movie_id")
        .select("year", *_MOVIE_COLUMNS)
    )


def _with_revenue_sort_keys(movies: DataFrame) -> DataFrame:
    return movies.withColumns(
        {name: F.expr(expr) for name, expr in _REVENUE_DESC_SORT_KEYS.items()}
    )


def _revenue_desc_order() -> list[Column]:
    return [desc("revenue"), asc("movie_id")]


def _num_movies() -> Column:
    return F.count("*").alias("num_movies")
