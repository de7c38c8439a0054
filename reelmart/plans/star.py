"""Build the star schema from the cleaned layer: one fact table, six dimensions and four bridge tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    create_map,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    try_element_at,
    when,
)

from reelmart.functions.calendar import WEEKEND_DAYS, date_key, day_attributes, key_date
from reelmart.functions.lists import pair_codes, pair_entries
from reelmart.operators.constraints import deduplicate_by_primary_key
from reelmart.operators.merge import get_min_key_per_name
from reelmart.operators.ordering import with_row_number
from reelmart.operators.sizes import fits_broadcast
from reelmart.operators.skew import distinct_lookup, find_hot_keys, salted_join
from reelmart.plans.cleaning import (
    CleanedLayer,
    clean_details,
    clean_movies,
    flatten_ratings,
)
from reelmart.schemas import (
    COUNTRIES,
    DIM_DATE,
    DIM_RATINGS,
    FACT_MOVIES,
    LANGUAGES,
    NAMED_FACETS,
    Facet,
    Table,
)
from reelmart.session import map_concurrently
from reelmart.sources.delivery import Delivery
from reelmart.storage.scratch import materialize

# Placeholder the supplier writes for a language name that it could not encode.
GARBLED_NAME = "?????"
# Language names that take precedence over the language code lookup table.
LANGUAGE_OVERRIDES = {"sh": "Serbo-Croatian", "kn": "Kannada"}


def build_fact_movies(movies: DataFrame) -> DataFrame:
    """Build the fact table from cleaned movies, replacing the release date with a date key."""
    return movies.withColumn("date_id", date_key("release_date")).select(
        *FACT_MOVIES.columns
    )


def build_date_dimension(
    facts: DataFrame, weekend_days: Sequence[int] = WEEKEND_DAYS
) -> DataFrame:
    """Build the date dimension, with one row per distinct valid ``date_id`` in ``facts``."""
    # A generator, unlike a filter, is not pushed below the distinct, so each key is validated only once.
    valid_date = explode(array_compact(array(key_date("date_id"))))
    dates = facts.select("date_id").distinct().withColumn("full_date", valid_date)
    return dates.withColumns(day_attributes("full_date", weekend_days))


def get_latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest flattened rating record for each movie, without merging fields across records."""
    return deduplicate_by_primary_key(ratings, DIM_RATINGS)


def build_ratings_dimension(movies: DataFrame, raw_ratings: DataFrame) -> DataFrame:
    """Build the ratings dimension from raw documents, deduplicating first to join only one row per movie."""
    return get_latest_ratings(flatten_ratings(raw_ratings)).join(
        movies, "id", "left_semi"
    )


def explode_names(details: DataFrame, facet: Facet) -> DataFrame:
    """Explode the facet's comma-separated lists into (movie_id, name) rows, trimming names and dropping empty ones."""
    exploded = details.selectExpr(
        "id AS movie_id", f"explode(split({facet.source}, ',')) AS piece"
    )
    return exploded.selectExpr("movie_id", f"trim(piece) AS {facet.label}").filter(
        f"{facet.label} <> ''"
    )


def build_name_dimension(names: DataFrame, facet: Facet) -> DataFrame:
    """Assign sequential surrogate keys to the distinct names, starting at 1 in code point order."""
    numbered = with_row_number(
        names.select(facet.label).distinct(), facet.key, [facet.label]
    )
    return numbered.select(facet.key, facet.label)


def build_name_bridge(
    details: DataFrame, dimension: DataFrame, facet: Facet
) -> DataFrame:
    """Build the facet's deduplicated bridge table by looking up each name's key in ``dimension``."""

    def explode_trimmed_names(list_col: str) -> Column:
        return expr(f"explode(transform(split({list_col}, ','), piece -> trim(piece)))")

    key_lookup = get_min_key_per_name(dimension, facet.key, facet.label)
    hot_keys = (
        []
        if fits_broadcast(key_lookup)
        else find_hot_keys(details, facet.source, explode_trimmed_names)
    )
    return distinct_lookup(
        explode_names(details, facet), key_lookup, facet.label, hot_keys
    )


def explode_list_entries(details: DataFrame, facet: Facet) -> DataFrame:
    """Explode each of the facet's distinct lists into (code, name) rows, with the list's ``occurrences`` count.

    Country and language lists have low cardinality, so they are aggregated first and each is parsed only once.
    """
    list_counts = details.groupBy(facet.source).agg(count("*").alias("occurrences"))
    return list_counts.select(
        "*", inline(pair_entries(facet.source, facet.key)).alias(facet.key, "name")
    )


def build_country_dimension(details: DataFrame) -> DataFrame:
    """Build the country dimension from the distinct entries that have both a code and a name."""
    return (
        explode_list_entries(details, COUNTRIES)
        .select(COUNTRIES.key, "name")
        .dropna()
        .distinct()
    )


def languages(details: DataFrame, language_codes: DataFrame) -> DataFrame:
    """Build the language dimension, filling missing and garbled names from the overrides or ``language_codes``."""
    code_col = LANGUAGES.key
    valid_name = when(~col("name").isin("", GARBLED_NAME), col("name")).alias("name")
    pairs = (
        explode_list_entries(details, LANGUAGES)
        .filter(isnotnull(code_col))
        .select(code_col, valid_name)
        .distinct()
    )
    overrides = create_map(
        *(lit(text) for override in LANGUAGE_OVERRIDES.items() for text in override)
    )
    resolved_name = coalesce(
        "name", try_element_at(overrides, code_col), "english_name"
    )
    return (
        pairs.join(language_codes, code_col, "left")
        .select(code_col, resolved_name.alias("name"))
        .distinct()
    )


def explode_codes(details: DataFrame, facet: Facet) -> DataFrame:
    """Return distinct (movie_id, code) pairs for countries or languages. For languages, this is the bridge table."""
    codes = explode(pair_codes(facet.source, facet.key)).alias(facet.key)
    return details.select(col("id").alias("movie_id"), codes).dropna().distinct()


def build_name_tables(details: DataFrame, facet: Facet) -> dict[Table, DataFrame]:
    """Build the genre or company dimension and its bridge. ``details`` is read twice, so materialize it first."""
    dimension = materialize(build_name_dimension(explode_names(details, facet), facet))
    return {
        facet.dimension: dimension,
        facet.bridge: build_name_bridge(details, dimension, facet),
    }


def build_country_tables(details: DataFrame) -> dict[Table, DataFrame]:
    """Like ``build_name_tables``, for countries. The bridge only includes codes named in at least one entry."""
    dimension = materialize(build_country_dimension(details))
    named_codes = dimension.select(COUNTRIES.key).distinct()
    bridge = salted_join(
        explode_codes(details, COUNTRIES), named_codes, COUNTRIES.key, "left_semi"
    )
    return {
        COUNTRIES.dimension: dimension,
        COUNTRIES.bridge: bridge.select(*COUNTRIES.bridge.columns),
    }


def build_star_tables(
    cleaned: CleanedLayer, language_codes: DataFrame
) -> dict[Table, DataFrame]:
    """Build all eleven star schema tables from a materialized cleaned layer."""
    facts = build_fact_movies(cleaned.movies)
    details = cleaned.extended
    tables = {
        FACT_MOVIES: facts,
        DIM_DATE: build_date_dimension(facts),
        DIM_RATINGS: get_latest_ratings(cleaned.ratings),
        LANGUAGES.dimension: languages(details, language_codes),
        LANGUAGES.bridge: explode_codes(details, LANGUAGES),
    }
    builders = [
        build_country_tables,
        *(partial(build_name_tables, facet=facet) for facet in NAMED_FACETS),
    ]
    for facet_tables in map_concurrently(
        details.sparkSession, lambda builder: builder(details), builders
    ).values():
        tables |= facet_tables
    return tables


def build_star_from_delivery(delivery: Delivery) -> dict[Table, DataFrame]:
    """Build all eleven star schema tables from a raw delivery, for callers that do not need the cleaned layer saved."""
    movies = materialize(clean_movies(delivery))
    details = materialize(clean_details(delivery.details, movies))
    ratings = build_ratings_dimension(movies, delivery.ratings)
    return build_star_tables(
        CleanedLayer(movies, details, ratings), delivery.language_codes
    )
