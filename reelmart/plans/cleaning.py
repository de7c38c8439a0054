"""Build the cleaned layer from a raw delivery: parse types, deduplicate and fill missing values from lookups."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, count, expr, isnotnull, isnull, lit

from reelmart.functions.lists import is_empty_pair_list
from reelmart.functions.text import FIELD_PARSERS, non_empty, parse_date, parse_id
from reelmart.operators.dedup import first_per_key
from reelmart.operators.frames import replace_nan_with_null
from reelmart.operators.sizes import fits_broadcast, with_size_stats
from reelmart.operators.skew import (
    distinct_join,
    find_hot_keys,
    left_join_distinct,
    salted_join,
)
from reelmart.schemas import (
    AMOUNTS,
    CODED_FACETS,
    DIM_RATINGS,
    FACETS,
    MOVIE_FIELDS,
    Facet,
)
from reelmart.sources.batches import parse_batch_records
from reelmart.sources.delivery import Delivery


@dataclass(frozen=True)
class CleaningRules:
    """Rules that determine which movies are kept.

    Budgets and revenues below ``min_amount`` are mostly errors, such as amounts given in millions.
    ``unique_titles`` deduplicates by title, keeping the first movie; disable it to keep remakes.
    """

    min_amount: int = 100_000
    unique_titles: bool = True


STANDARD_RULES = CleaningRules()


class CleanedLayer(NamedTuple):
    """The three cleaned datasets. Every id in ``extended`` and ``ratings`` is in ``movies``."""

    movies: DataFrame
    extended: DataFrame
    ratings: DataFrame


def parse_movies(raw: DataFrame) -> DataFrame:
    """Parse each raw record into a typed row. Empty or unparseable fields become null."""
    return raw.withColumns(
        {field: parser(field) for field, parser in FIELD_PARSERS.items()}
    )


def parse_movies_with_defaults(raw: DataFrame) -> DataFrame:
    """Apply ``parse_movies`` and default missing amounts to 0, the source data's sentinel for "unknown"."""
    return parse_movies(raw).fillna(0, AMOUNTS)


def keep_first_record(movies: DataFrame, key: str) -> DataFrame:
    """Deduplicate by ``key``, keeping the first record in file order. Records with a null key are dropped."""
    return first_per_key(movies.filter(f"{key} IS NOT NULL"), [key], ["line_no"])


def deduplicate(movies: DataFrame) -> DataFrame:
    """Deduplicate parsed movies by id and then by title, keeping the first record each time."""
    return keep_first_record(keep_first_record(movies, "id"), "title")


def get_top_hits(search_hits: DataFrame, *columns: str) -> DataFrame:
    """Return the top-ranked search hit for each title, with ``columns`` prefixed with ``hit_``."""
    order_by = ["hit_rank", "log_no"]
    hits = first_per_key(
        replace_nan_with_null(search_hits.select("title", *order_by, *columns)),
        ["title"],
        order_by,
    )
    return hits.selectExpr(
        "title", *(f"{column} AS hit_{column}" for column in columns)
    )


def fill_release_dates(
    movies: DataFrame, hits: DataFrame, hot_titles: Sequence[str] = ()
) -> DataFrame:
    """Fill missing release dates by title from ``get_top_hits`` output, and record the source in ``date_source``.

    A missing date stays null if the top hit has none. Any other columns of ``hits`` are passed through.
    """
    fill_exprs = {
        "release_date": coalesce("release_date", parse_date("hit_release_date")),
        "date_source": expr("if(release_date IS NULL, 'search', 'file')"),
    }
    joined = salted_join(movies, hits, "title", "left", hot_titles).select(
        *movies.columns, *hits.columns[1:]
    )
    return joined.withColumns(fill_exprs).drop("hit_release_date")


def fill_money_from_hits() -> list[Column]:
    """Return budget and revenue as doubles, replacing 0 with the matching ``hit_`` column if that is positive."""
    return [
        expr(f"if({c} = 0 AND hit_{c} > 0, hit_{c}, double({c})) AS {c}")
        for c in AMOUNTS
    ]


def fill_zero_money(movies: DataFrame, batch_lines: DataFrame) -> DataFrame:
    """Fill zero amounts from the first batch record for each id, and flag them in ``<amount>_filled``.

    Movie ids must be unique. The join key is the id, so matching does not depend on row or file order.
    """
    records = first_per_key(
        parse_batch_records(batch_lines, ["id", *AMOUNTS]),
        ["id"],
        ["batch_no", "line_no"],
    )
    lookup = records.selectExpr(
        "id", *(f"{amount} AS saved_{amount}" for amount in AMOUNTS)
    )
    fill_exprs = {}
    for amount in AMOUNTS:
        should_fill = f"{amount} = 0 AND coalesce(saved_{amount}, 0) <> 0"
        fill_exprs[amount] = expr(f"if({should_fill}, saved_{amount}, {amount})")
        fill_exprs[f"{amount}_filled"] = expr(should_fill)
    return (
        movies.join(lookup, "id", "left")
        .withColumns(fill_exprs)
        .drop(*lookup.columns[1:])
    )


def enrich_movies(
    delivery: Delivery, rules: CleaningRules = STANDARD_RULES
) -> DataFrame:
    """Deduplicate movies and enrich them from both lookups. ``flaw`` holds the rejection reason, or null if valid.

    Each lookup directly follows the deduplication on its join key and reuses that partitioning, so the movies
    are shuffled twice rather than four times. Budget and revenue do not affect which duplicate is kept.
    """
    by_id = fill_zero_money(
        keep_first_record(parse_movies_with_defaults(delivery.movies), "id"),
        delivery.batch_lines,
    )
    with_title = by_id.select("line_no", *MOVIE_FIELDS).filter("title IS NOT NULL")
    hits = get_top_hits(_prefilter_search_hits(delivery), "release_date")
    if rules.unique_titles:
        enriched = fill_release_dates(keep_first_record(with_title, "title"), hits)
    else:
        enriched = fill_release_dates(
            with_title, hits, find_hot_keys(delivery.movies, "title")
        )
    reason_expr = f"""CASE WHEN release_date IS NULL THEN 'missing_date'
                    WHEN budget = 0 OR revenue = 0 THEN 'zero_money'
                    WHEN least(budget, revenue) < {rules.min_amount} THEN 'below_threshold' END"""
    return enriched.withColumn("flaw", expr(reason_expr))


def clean_movies(
    delivery: Delivery, rules: CleaningRules = STANDARD_RULES
) -> DataFrame:
    """Return the valid movies: each has a unique id, a title, a release date and a plausible budget and revenue."""
    return enrich_movies(delivery, rules).filter("flaw IS NULL").select(*MOVIE_FIELDS)


def parse_details(raw: DataFrame, facets: Sequence[Facet] = FACETS) -> DataFrame:
    """Select the parsed id and list columns of ``facets``, keeping rows with a valid id and data for any facet."""
    has_facet_data = lit(False)
    for facet in facets:
        has_facet_data |= (
            ~is_empty_pair_list(facet.source)
            if facet in CODED_FACETS
            else isnotnull(facet.source)
        )
    list_columns = (non_empty(facet.source).alias(facet.source) for facet in facets)
    return raw.select(parse_id("id").alias("id"), *list_columns).filter(
        isnotnull("id") & has_facet_data
    )


def flatten_ratings(documents: DataFrame, *extra_columns: str) -> DataFrame:
    """Flatten each rating document into one row, appending ``extra_columns`` and replacing NaN with null."""
    flattened = documents.selectExpr(
        "movie_id AS id", "ratings_summary.*", "last_rated", *extra_columns
    )
    return replace_nan_with_null(flattened.select(*DIM_RATINGS.columns, *extra_columns))


def clean_details(
    raw: DataFrame, movies: DataFrame, facets: Sequence[Facet] = FACETS
) -> DataFrame:
    """Return the distinct, non-empty detail rows for ``movies``. Pass fewer ``facets`` to shuffle fewer columns."""
    return distinct_join(
        parse_details(raw, facets),
        movies.select("id"),
        "id",
        "left_semi",
        _find_hot_detail_ids(raw),
    )


def clean_lists(delivery: Delivery, *facets: Facet) -> DataFrame:
    """Return a delivery's cleaned details with only the id and the list columns of ``facets``."""
    return clean_details(delivery.details, clean_movies(delivery), facets)


def clean_ratings(documents: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the distinct, flattened rating documents for ``movies``."""
    return distinct_join(
        flatten_ratings(documents),
        movies.select("id"),
        "id",
        "left_semi",
        varying=["last_rated"],
    )


def build_wide_movies(delivery: Delivery) -> DataFrame:
    """Left join the cleaned movies to their distinct detail rows and rating documents."""
    hot_detail_ids = _find_hot_detail_ids(delivery.details)
    hot_rating_ids = find_hot_keys(delivery.ratings, "movie_id")
    with_details = left_join_distinct(
        clean_movies(delivery),
        parse_details(delivery.details),
        "id",
        [],
        hot_detail_ids,
    )
    return left_join_distinct(
        with_details,
        flatten_ratings(delivery.ratings),
        "id",
        hot_detail_ids,
        hot_rating_ids,
    )


def overlay_corrections(raw: DataFrame) -> DataFrame:
    """Merge records into one row per id using each field's latest non-null value, so nulls never overwrite data."""
    latest_values = (
        expr(f"max_by({c}, line_no) FILTER (WHERE {c} IS NOT NULL) AS {c}")
        for c in MOVIE_FIELDS[1:]
    )
    records = parse_movies(raw).filter("id IS NOT NULL")
    return records.groupBy("id").agg(*latest_values, count("*").alias("num_records"))


def _prefilter_search_hits(delivery: Delivery) -> DataFrame:
    """Filter a large hit table to the titles missing a date before any sort, if those titles can be broadcast."""
    hits = delivery.search_hits
    if fits_broadcast(hits):
        return hits
    undated = with_size_stats(
        delivery.movies.filter(isnull(parse_date("release_date")))
        .select("title")
        .distinct()
    )
    return hits.join(undated, "title", "left_semi") if fits_broadcast(undated) else hits


def _find_hot_detail_ids(raw: DataFrame) -> list[int]:
    return [
        movie_id
        for movie_id in find_hot_keys(raw, "id", parse_id)
        if movie_id is not None
    ]
