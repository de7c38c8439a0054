"""Box office and rating metrics by genre, year, country and language."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, desc

from reelmart.operators.frames import union_all
from reelmart.operators.statistics import QUARTILES, approx_quartiles
from reelmart.plans.links import dated_movies, join_facet_names, ratings
from reelmart.schemas import AMOUNTS, COUNTRIES, FACT_MOVIES, GENRES, LANGUAGES
from reelmart.sources.warehouse import Star

# Per-movie SQL expressions for the additive measures that the dashboard KPIs are derived from.
_KPI_TERMS = {
    "movies": "1",
    "budget": "budget",
    "revenue": "revenue",
    "comparable_budget": "if(budget > 0 AND revenue IS NOT NULL, budget, NULL)",
    "comparable_revenue": "if(budget > 0, revenue, NULL)",
    "rated": "if(avg_rating IS NULL, 0, 1)",
    "rating": "avg_rating",
    "votes": "if(avg_rating IS NOT NULL AND total_ratings > 0, double(total_ratings), NULL)",
    "voted_rating": "if(total_ratings > 0, avg_rating * total_ratings, NULL)",
}


def genre_gross(star: Star) -> DataFrame:
    """Return the movie count, total revenue and mean rating per genre, ordered by revenue descending."""
    movies = join_facet_names(
        star[FACT_MOVIES].join(ratings(star), "id", "left"), star, GENRES
    )
    totals = movies.groupBy("genre_name").agg(
        count("*").alias("num_movies"),
        F.sum("revenue").alias("total_revenue"),
        F.round(avg("avg_rating"), 2).alias("avg_rating"),
    )
    return totals.orderBy(desc("total_revenue"))


def kpis(star: Star) -> DataFrame:
    """Compute dashboard KPIs for movies with a valid date: overall, per year, per genre, and per year and genre.

    Summing across genres would count a movie once per genre. Instead, each movie also gets one row with a null
    genre, meaning "all genres", and only years are rolled up.
    """
    # The genre join implies this filter. Applying it up front gives both branches the same subplan for shuffle reuse.
    movies = (
        dated_movies(star).filter("id IS NOT NULL").join(ratings(star), "id", "left")
    )
    yearly_totals = (
        union_all([join_facet_names(movies, star, GENRES), movies])
        .groupBy("genre_name", "year")
        .agg(*(F.expr(f"sum({expr}) AS {name}") for name, expr in _KPI_TERMS.items()))
    )
    totals = yearly_totals.groupingSets(
        [["genre_name", "year"], ["genre_name"]], "genre_name", "year"
    ).agg(*(F.expr(f"sum({name}) AS {name}") for name in _KPI_TERMS))
    return totals.selectExpr(
        "if(genre_name IS NULL, nvl2(year, 'year', 'all'), nvl2(year, 'year_genre', 'genre')) AS level",
        "year",
        "genre_name",
        "movies AS num_movies",
        "budget AS total_budget",
        "revenue AS total_revenue",
        "double(comparable_revenue) / double(comparable_budget) AS revenue_multiple",
        "try_divide(rating, rated) AS avg_rating",
        "voted_rating / votes AS weighted_rating",
    )


def money_quartiles(star: Star) -> DataFrame:
    """Compute approximate quartiles and the exact count, min and max of budget and revenue per genre."""
    movies = join_facet_names(star[FACT_MOVIES], star, GENRES)
    amounts = movies.unpivot("genre_name", list(AMOUNTS), "measure", "amount").filter(
        "amount IS NOT NULL"
    )
    stats = amounts.groupBy("genre_name", "measure").agg(
        count("*").alias("num_values"),
        F.min("amount").alias("min_value"),
        approx_quartiles(F.expr("double(amount)")).alias("quartiles"),
        F.max("amount").alias("max_value"),
    )
    quartile_exprs = (
        f"quartiles[{index}] AS {name}" for index, name in enumerate(QUARTILES)
    )
    return stats.selectExpr(
        "genre_name", "measure", "num_values", "min_value", *quartile_exprs, "max_value"
    )


def country_language_revenue(star: Star) -> DataFrame:
    """Return the movie count, total revenue and mean rating for each (country, language) pair with a movie.

    Bridge rows are unique per movie and code, so a movie's join fan-out never exceeds the result's row count.
    """
    movies = (
        star[FACT_MOVIES]
        .join(ratings(star), "id", "left")
        .withColumnRenamed("id", "movie_id")
    )
    return (
        movies.join(star[COUNTRIES.bridge], "movie_id")
        .join(star[LANGUAGES.bridge], "movie_id")
        .groupBy(COUNTRIES.key, LANGUAGES.key)
        .agg(
            count("*").alias("num_movies"),
            F.sum("revenue").alias("total_revenue"),
            avg("avg_rating").alias("avg_rating"),
        )
    )
