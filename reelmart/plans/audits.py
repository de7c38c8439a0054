"""Data quality audits that report warehouse constraint violations for manual correction."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length, lit, trim

from reelmart.functions.numbers import sum_or_zero
from reelmart.functions.text import parse_id
from reelmart.operators.constraints import find_foreign_key_violations, find_orphan_keys
from reelmart.operators.frames import union_all, union_with_label
from reelmart.operators.skew import find_hot_keys, salted_join
from reelmart.plans.cleaning import parse_details
from reelmart.plans.star import explode_list_entries, explode_names
from reelmart.schemas import (
    CODE_WIDTH,
    CODED_FACETS,
    COUNTRIES,
    LANGUAGES,
    NAME_WIDTH,
    NAMED_FACETS,
    Facet,
)
from reelmart.sources.batches import parse_batch_records, find_unreadable_batches
from reelmart.sources.delivery import Delivery
from reelmart.sources.warehouse import EXTRACT_NAMES, Star


def primary_keys(delivery: Delivery) -> DataFrame:
    """Report missing and duplicate keys in the raw inputs where the warehouse expects one row per key."""
    ids = {
        "movies_main": _parse_ids(delivery.movies),
        "movie_extended": _parse_ids(delivery.details),
        "ratings": delivery.ratings.selectExpr("movie_id AS key_value"),
    }
    codes = {
        source: explode_list_entries(delivery.details, facet)
        .selectExpr(f"{facet.key} AS key_value", "name")
        .distinct()
        for source, facet in {"countries": COUNTRIES, "languages": LANGUAGES}.items()
    }
    return union_all(
        union_with_label("source", keys)
        .groupBy("source", "key_value")
        .count()
        .filter("count > 1 OR key_value IS NULL")
        .selectExpr(
            "source",
            "nvl2(key_value, 'duplicate', 'missing') AS problem",
            "nvl(string(key_value), '') AS key_value",
            "count AS row_count",
        )
        for keys in (ids, codes)
    )


def foreign_keys(delivery: Delivery, star: Star) -> DataFrame:
    """Report orphaned foreign keys in the warehouse and the delivery, ignoring nulls."""
    delivery_foreign_keys = {
        "movie_extended.id": _parse_ids(delivery.details),
        "ratings.movie_id": delivery.ratings.select("movie_id"),
    }
    warehouse_violations = find_foreign_key_violations(
        {table: star[table] for table in EXTRACT_NAMES}, EXTRACT_NAMES
    )
    return union_all(
        [
            find_orphan_keys(_parse_ids(delivery.movies), delivery_foreign_keys),
            *warehouse_violations,
        ]
    )


def column_limits(delivery: Delivery) -> DataFrame:
    """Report titles, names and codes in the delivery that exceed the database's column length limits."""
    single_occurrence = lit(1)
    violation_dfs = [
        _find_overlong_values(delivery.movies, "title", NAME_WIDTH, single_occurrence)
    ]
    for facet in NAMED_FACETS:
        long_lists = delivery.details.filter(length(facet.source) > NAME_WIDTH)
        violation_dfs.append(
            _find_overlong_values(
                explode_names(long_lists, facet),
                facet.label,
                NAME_WIDTH,
                single_occurrence,
            )
        )
    for facet in CODED_FACETS:
        name_col = f"{facet.kind}_name"
        entries = explode_list_entries(delivery.details, facet).withColumnRenamed(
            "name", name_col
        )
        violation_dfs.append(
            _find_overlong_values(entries, facet.key, CODE_WIDTH, entries.occurrences)
        )
        violation_dfs.append(
            _find_overlong_values(entries, name_col, NAME_WIDTH, entries.occurrences)
        )
    grouped = union_all(violation_dfs).groupBy(
        "column_name", "text_value", "num_chars", "max_chars"
    )
    return grouped.agg(F.sum("occurrences").alias("occurrences"))


def stale_links(delivery: Delivery, star: Star) -> DataFrame:
    """Report stored genre and company links that are no longer in the delivery; loads never delete them.

    A movie is checked for a facet only if the delivery lists at least one name for that movie and facet.
    """
    return union_with_label(
        "kind",
        {
            facet.kind: _find_stale_links(delivery, star, facet)
            for facet in NAMED_FACETS
        },
    )


def batch_files(lines: DataFrame) -> DataFrame:
    """Report each batch file's status and counts of skipped lines and records with invalid, first or duplicate ids.

    An id's first record is in its lowest-numbered batch, so records only need aggregating, with no sort or join.
    """
    id_counts = parse_batch_records(lines, ["id"]).groupBy("batch_no", "id").count()
    metric_dfs = [
        lines.selectExpr("batch_no", "if(line_no > 1, 1L, 0L) AS num_lines"),
        find_unreadable_batches(lines).selectExpr("batch_no", "1L AS faults"),
        id_counts.selectExpr(
            "batch_no", "count AS num_records", "nvl2(id, 0L, count) AS invalid_ids"
        ),
        id_counts.groupBy("id").agg(
            F.min("batch_no").alias("batch_no"),
            expr("nvl2(id, 1L, 0L) AS first_records"),
        ),
    ]
    metric_cols = ["faults", "num_lines", "num_records", "invalid_ids", "first_records"]
    totals = (
        union_all(metric_dfs)
        .groupBy("batch_no")
        .agg(*(sum_or_zero(name).alias(name) for name in metric_cols))
    )
    return totals.selectExpr(
        "batch_no",
        "if(faults > 0, 'unreadable', 'read') AS status",
        "num_lines",
        "num_lines - num_records AS skipped_lines",
        *metric_cols[2:],
        "num_records - invalid_ids - first_records AS repeated_ids",
    )


def _find_stale_links(delivery: Delivery, star: Star, facet: Facet) -> DataFrame:
    delivered_links = explode_names(parse_details(delivery.details, [facet]), facet)
    bridge = star[facet.bridge]
    candidate_links = salted_join(
        bridge, delivered_links.select("movie_id").distinct(), "movie_id", "left_semi"
    )
    stored_links = salted_join(
        candidate_links,
        star[facet.dimension].dropna(),
        facet.key,
        hot=find_hot_keys(bridge, facet.key),
    )
    return (
        stored_links.withColumns(
            {"stored_name": col(facet.label), facet.label: trim(facet.label)}
        )
        .join(delivered_links.distinct(), ["movie_id", facet.label], "left_anti")
        .selectExpr("movie_id", f"{facet.key} AS target_id", "stored_name")
    )


def _find_overlong_values(
    df: DataFrame, column: str, max_length: int, occurrences: Column
) -> DataFrame:
    return df.filter(length(column) > max_length).select(
        lit(column).alias("column_name"),
        col(column).alias("text_value"),
        length(column).alias("num_chars"),
        lit(max_length).alias("max_chars"),
        occurrences.alias("occurrences"),
    )


def _parse_ids(raw_df: DataFrame) -> DataFrame:
    return raw_df.select(parse_id("id").alias("key_value"))
