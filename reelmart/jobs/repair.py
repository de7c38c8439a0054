"""The repair job: fix the data quality issues found by the audits, in a copy of the warehouse.

Genres and companies stored under several ids are deduplicated, and their bridge rows are remapped to the surviving
id. Null placeholders and orphaned ratings and bridge rows are quarantined with a reason. The job is idempotent.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    nullif,
    struct,
    to_json,
    when,
)

from reelmart.functions.text import normalize_name
from reelmart.operators.constraints import (
    MISSING_PARENT,
    validate_foreign_keys,
    with_missing_parent,
)
from reelmart.operators.frames import count_rows, union_with_label
from reelmart.operators.sizes import fits_broadcast
from reelmart.operators.skew import find_hot_keys, salted_join
from reelmart.schemas import DIM_RATINGS, FACT_MOVIES, NAMED_FACETS, Facet, Table
from reelmart.session import map_concurrently
from reelmart.sources.warehouse import EXTRACT_NAMES, Star
from reelmart.storage.scratch import materialize, scratch_scope
from reelmart.storage.store import TableStore

QUARANTINE_TABLE = "repair_quarantine"
SUMMARY_TABLE = "repair_summary"


def repair_warehouse(spark: SparkSession, star: Star, output: str) -> DataFrame:
    """Overwrite ``output`` with the repaired warehouse, QUARANTINE_TABLE and SUMMARY_TABLE, and return the summary.

    The date, country and language tables are copied unchanged.
    """
    store = TableStore(spark, output)
    with scratch_scope(spark):
        classified = _classify_rows(spark, star)
        repaired = {table: _repair_table(df, table) for table, df in classified.items()}
        tables = {table.name: df for table, df in {**star, **repaired}.items()}
        snapshots = store.write_all(
            tables | {QUARANTINE_TABLE: _build_quarantine(classified)}
        )
        staged = {table: store.open(snapshots[table.name]) for table in classified}
        validate_foreign_keys(staged)
        store.publish(
            snapshots
            | {
                SUMMARY_TABLE: store.write(
                    SUMMARY_TABLE, _build_summary(classified, staged)
                )
            }
        )
    return store.read(SUMMARY_TABLE)


def _classify_rows(spark: SparkSession, star: Star) -> dict[Table, DataFrame]:
    """Add each row's quarantine ``reason`` and the ``survivor`` id it merges into, both null where not applicable."""
    default_columns = {"reason": expr("string(NULL)"), "survivor": expr("bigint(NULL)")}
    ratings = with_missing_parent(star[DIM_RATINGS], DIM_RATINGS, star)
    orphan_reason = {"reason": when(isnotnull(MISSING_PARENT), "unknown movie")}
    classified = {
        FACT_MOVIES: star[FACT_MOVIES].withColumns(default_columns),
        DIM_RATINGS: materialize(ratings.withColumns(default_columns | orphan_reason)),
    }
    for tables in map_concurrently(
        spark, lambda facet: _classify_facet_rows(star, facet), NAMED_FACETS
    ).values():
        classified |= tables
    return classified


def _classify_facet_rows(star: Star, facet: Facet) -> dict[Table, DataFrame]:
    members = star[facet.dimension].withColumn("name", normalize_name(facet.label))
    canonical_ids = (
        members.filter("name NOT IN ('', 'nan')")
        .groupBy("name")
        .agg(F.min(facet.key).alias("lowest"))
    )
    repair_columns = {
        "reason": when(isnull("lowest"), "no name"),
        "survivor": nullif(col("lowest"), col(facet.key)),
    }
    members = materialize(
        salted_join(members, canonical_ids, "name", "left").withColumns(repair_columns)
    )
    valid_members = members.filter("reason IS NULL")
    bridge = star[facet.bridge]
    id_mapping = valid_members.filter("survivor IS NOT NULL").select(
        facet.key, "survivor"
    )
    links = with_missing_parent(
        bridge,
        facet.bridge,
        {FACT_MOVIES: star[FACT_MOVIES], facet.dimension: valid_members},
    )
    links = salted_join(
        links,
        id_mapping,
        facet.key,
        "left",
        [] if fits_broadcast(id_mapping) else find_hot_keys(bridge, facet.key),
    )
    reason_sql = f"CASE {MISSING_PARENT} WHEN 'movie_id' THEN 'unknown movie' WHEN '{facet.key}' THEN 'no {facet.kind}' END"
    return {
        facet.dimension: members,
        facet.bridge: materialize(links.withColumn("reason", expr(reason_sql))),
    }


def _repair_table(classified: DataFrame, table: Table) -> DataFrame:
    valid_rows = classified.filter("reason IS NULL")
    if not _is_bridge(table):
        return valid_rows.filter("survivor IS NULL").select(*table.columns)
    movie_key, dimension_key = table.key
    return valid_rows.select(
        movie_key, coalesce("survivor", dimension_key).alias(dimension_key)
    ).distinct()


def _build_quarantine(classified: Mapping[Table, DataFrame]) -> DataFrame:
    serialized = {
        EXTRACT_NAMES[table]: df.select(
            "reason", to_json(struct(*table.columns)).alias("row")
        )
        for table, df in classified.items()
    }
    return union_with_label("table_name", serialized).filter("reason IS NOT NULL")


def _build_summary(
    classified: Mapping[Table, DataFrame], repaired: Mapping[Table, DataFrame]
) -> DataFrame:
    counts_before = {
        EXTRACT_NAMES[table]: df.selectExpr(
            "count(*) AS rows_before",
            "count(reason) AS quarantined",
            f"count_if({_is_bridge(table)} AND reason IS NULL AND survivor IS NOT NULL) AS repointed",
        )
        for table, df in classified.items()
    }
    counts_after = count_rows(
        "table_name",
        {EXTRACT_NAMES[table]: df for table, df in repaired.items()},
        "rows_after",
    )
    merged_sql = "rows_before - quarantined - rows_after AS merged"
    joined = union_with_label("table_name", counts_before).join(
        counts_after, "table_name"
    )
    return joined.selectExpr(
        "table_name",
        "rows_before",
        "quarantined",
        merged_sql,
        "repointed",
        "rows_after",
    )


def _is_bridge(table: Table) -> bool:
    return any(table is facet.bridge for facet in NAMED_FACETS)
