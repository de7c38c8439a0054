"""Find potential duplicate movies and companies and group them for review."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if

from reelmart.functions.text import normalize_name
from reelmart.operators.components import connected_components
from reelmart.operators.skew import find_hot_keys, salted_join
from reelmart.plans.cleaning import parse_movies
from reelmart.schemas import COMPANIES
from reelmart.sources.warehouse import Star
from reelmart.storage.scratch import materialize


def find_movie_clusters(raw: DataFrame) -> DataFrame:
    """Cluster raw records into connected components, linking records that share an id or a title.

    Each record adds at most one edge, from the first record with its id to the first record with its title,
    and exact duplicates add none. Linking all pairs would be quadratic for common titles.
    """
    records = _assign_graph_nodes(parse_movies(raw).select("line_no", "id", "title"))
    singletons = records.filter("node IS NULL").selectExpr(
        "line_no",
        "line_no AS cluster_id",
        "1L AS cluster_size",
        "if(opens_id, 1L, 0L) AS num_ids",
    )
    linked = records.filter("node IS NOT NULL")
    components = connected_components(
        linked.selectExpr("node AS a", "first_of_title AS b")
    )
    labelled = salted_join(linked, components, "node", "left")
    members = materialize(
        labelled.selectExpr("line_no", "nvl(component, node) AS cluster_id", "opens_id")
    )
    cluster_sizes = members.groupBy("cluster_id").agg(
        count("*").alias("cluster_size"), count_if("opens_id").alias("num_ids")
    )
    return singletons.unionByName(
        salted_join(members, cluster_sizes, "cluster_id").drop("opens_id")
    )


def find_company_name_variants(star: Star) -> DataFrame:
    """Find companies whose names differ only in case or surrounding spaces, with each group's movie count."""
    companies = (
        star[COMPANIES.dimension]
        .dropna()
        .withColumn("folded", normalize_name("company_name"))
    )
    groups = companies.groupBy("folded").agg(
        F.min("company_id").alias("canonical_id"), count("*").alias("group_size")
    )
    variants = materialize(
        salted_join(companies, groups.filter("group_size > 1"), "folded").drop("folded")
    )
    movie_counts = (
        salted_join(
            star[COMPANIES.bridge],
            variants.select("company_id", "canonical_id"),
            "company_id",
        )
        .groupBy("canonical_id")
        .agg(count_distinct("movie_id").alias("group_movies"))
    )
    return salted_join(variants, movie_counts, "canonical_id", "left").selectExpr(
        *variants.columns, "nvl(group_movies, 0) AS group_movies"
    )


def _assign_graph_nodes(records: DataFrame) -> DataFrame:
    """Add the first ``line_no`` of each duplicated title, and as ``node`` that of the duplicated id, else title."""
    joined = records
    for key in ("id", "title"):
        groups = records.groupBy(key).agg(
            F.min("line_no").alias(f"first_of_{key}"), count("*").alias("size")
        )
        joined = salted_join(
            joined,
            groups.filter("size > 1").drop("size"),
            key,
            "left",
            find_hot_keys(records, key),
        )
    return materialize(
        joined.selectExpr(
            "line_no",
            "first_of_title",
            "nvl(first_of_id, first_of_title) AS node",
            "id IS NOT NULL AND nvl(first_of_id, line_no) = line_no AS opens_id",
        )
    )
