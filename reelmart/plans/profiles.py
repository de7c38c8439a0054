"""Data profiling statistics for a delivery before and after cleaning."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, expr, inline, struct, when

from reelmart.functions.lists import is_pair_list
from reelmart.functions.numbers import percent
from reelmart.functions.text import FIELD_PARSERS, non_empty
from reelmart.operators.frames import union_with_label
from reelmart.operators.statistics import compute_box_plot_stats
from reelmart.plans.cleaning import (
    clean_movies,
    deduplicate,
    fill_zero_money,
    flatten_ratings,
    parse_movies_with_defaults,
)
from reelmart.schemas import AMOUNTS, CODED_FACETS, MOVIE_FIELDS
from reelmart.sources.delivery import Delivery

# Parser for each raw string column. A value is unparseable if its parser returns null.
_PARSERS: Mapping[str, Callable[[str], Column]] = {
    **FIELD_PARSERS,
    **{
        facet.source: lambda column: when(is_pair_list(column), True)
        for facet in CODED_FACETS
    },
}


def null_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count null and unparseable values in each column of each table, in one pass per table."""
    counts = union_with_label(
        "table_name", {name: _null_counts(df) for name, df in tables.items()}
    )
    return counts.withColumn("null_pct", percent("null_rows", "total_rows"))


def duplicate_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the exact duplicate rows in each table."""
    counts = {
        name: df.groupBy(*df.columns)
        .agg(count("*").alias("copies"))
        .selectExpr("nvl(sum(copies), 0) AS total_rows", "count(*) AS distinct_rows")
        for name, df in tables.items()
    }
    return (
        union_with_label("table_name", counts)
        .withColumn("duplicate_rows", expr("total_rows - distinct_rows"))
        .withColumn("duplicate_pct", percent("duplicate_rows", "total_rows"))
    )


def duplicate_row_and_id_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count each table's duplicate rows and duplicate ids, which a load that expects unique ids must resolve."""
    counts = {
        name: df.groupBy(*df.columns)
        .agg(count("*").alias("copies"))
        .groupBy("id")
        .agg(F.sum("copies").alias("id_rows"), count("*").alias("variants"))
        .selectExpr(
            "nvl(sum(id_rows), 0) AS total_rows",
            "nvl(sum(id_rows - variants), 0) AS duplicate_rows",
            "count(id) AS distinct_ids",
            "count_if(id_rows > 1) AS repeated_ids",
            "nvl(max(id_rows), 0) AS max_rows_per_id",
        )
        for name, df in tables.items()
    }
    return union_with_label("table_name", counts)


def raw_null_counts(delivery: Delivery) -> DataFrame:
    """Compute ``null_counts`` for the three raw inputs, treating empty strings and NaN as null."""
    return null_counts(
        {
            "movies_main": _replace_empty_with_null(
                delivery.movies.select(*MOVIE_FIELDS)
            ),
            "movie_extended": _replace_empty_with_null(delivery.details),
            "ratings": flatten_ratings(delivery.ratings).withColumnRenamed(
                "id", "movie_id"
            ),
        }
    )


def raw_duplicate_counts(delivery: Delivery) -> DataFrame:
    """Compute ``duplicate_counts`` for the three raw inputs. Movie dates and amounts are parsed; ids stay strings."""
    movies = parse_movies_with_defaults(
        delivery.movies.withColumn("id_text", non_empty("id"))
    ).drop("line_no", "id")
    return duplicate_counts(
        {
            "movies_main": movies,
            "movie_extended": _replace_empty_with_null(delivery.details),
            "ratings": flatten_ratings(delivery.ratings),
        }
    )


def zero_money(delivery: Delivery) -> DataFrame:
    """Compute the share of movies with a zero budget or revenue, in the raw data and after the batch lookup."""
    raw = parse_movies_with_defaults(delivery.movies)
    stages = {
        "raw": raw,
        "filled": fill_zero_money(deduplicate(raw), delivery.batch_lines),
    }
    counts = {
        stage: movies.selectExpr(
            "count(*) AS total", "count_if(budget = 0 OR revenue = 0) AS lacking"
        )
        for stage, movies in stages.items()
    }
    categories_expr = "stack(2, 'Either Zero', lacking, 'Both Non-zero', total - lacking) AS (category, row_count)"
    return (
        union_with_label("stage", counts)
        .selectExpr("stage", categories_expr, "total")
        .select(
            "stage", "category", "row_count", percent("row_count", "total").alias("pct")
        )
    )


def money_box_plots(delivery: Delivery) -> DataFrame:
    """Compute exact box plot statistics for budget and revenue, before and after cleaning."""
    stages = {
        "raw": parse_movies_with_defaults(delivery.movies),
        "clean": clean_movies(delivery),
    }
    return compute_box_plot_stats("stage", stages, AMOUNTS)


def _null_counts(df: DataFrame) -> DataFrame:
    def build_counts_struct(column: str, dtype: str) -> Column:
        parsed = (
            _PARSERS[column](column)
            if dtype == "string" and column in _PARSERS
            else column
        )
        return struct(
            expr(f"'{column}' AS column_name"),
            expr("count(*) AS total_rows"),
            expr(f"count(*) - count({column}) AS null_rows"),
            (count(column) - count(parsed)).alias("unreadable_rows"),
        )

    column_counts = array(
        *(build_counts_struct(column, dtype) for column, dtype in df.dtypes)
    )
    return df.agg(column_counts.alias("columns")).select(inline("columns"))


def _replace_empty_with_null(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {column: non_empty(column) for column, dtype in df.dtypes if dtype == "string"}
    )
