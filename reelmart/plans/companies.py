"""Production company reports: success rates, partnerships and active company counts."""

from collections import ChainMap

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    min_by,
    xxhash64,
)

from reelmart.functions.text import normalize_name
from reelmart.operators.components import connected_components
from reelmart.operators.pairs import find_recurring_pairs
from reelmart.operators.skew import salted_join
from reelmart.plans.links import (
    dated_movies,
    find_hot_movie_ids,
    named_links,
    named_dimension_rows,
    join_facet_names,
)
from reelmart.schemas import COMPANIES, FACT_MOVIES
from reelmart.sources.warehouse import Star

# 2^14 HyperLogLog registers: a standard error of about 0.8 per cent in 8 KB.
SKETCH_BITS = 14


def success(star: Star) -> DataFrame:
    """Return each company's movie count, percentage of movies with revenue above budget, and total revenue."""
    totals = (
        join_facet_names(star[FACT_MOVIES], star, COMPANIES)
        .groupBy("company_name")
        .agg(
            count("*").alias("num_movies"),
            expr(
                "round(100BD * count_if(revenue > budget) / count(*), 2) AS success_rate"
            ),
            F.sum("revenue").alias("total_revenue"),
        )
    )
    return totals.orderBy(desc("num_movies"))


def company_success_by_normalized_name(star: Star) -> DataFrame:
    """Compute ``success``, treating names that differ only in case or surrounding spaces as one company.

    This matches how a case-insensitive database groups them. The canonical name is the one with the lowest id.
    """
    companies = named_dimension_rows(star, COMPANIES).withColumn(
        "folded", normalize_name("company_name")
    )
    canonical_names = companies.groupBy("folded").agg(
        min_by("company_name", "company_id").alias("company_name")
    )
    canonicalized = salted_join(
        companies.drop("company_name"), canonical_names, "folded"
    ).drop("folded")
    return success(ChainMap({COMPANIES.dimension: canonicalized}, star))


def partnerships(star: Star) -> DataFrame:
    """Return the movie count, success count and revenue for each company pair with at least two shared movies."""
    links = join_facet_names(star[FACT_MOVIES], star, COMPANIES).selectExpr(
        "id",
        "company_name",
        "if(revenue > budget, 1L, 0L) AS num_successes",
        "revenue AS total_revenue",
    )
    pairs = find_recurring_pairs(links, group="id", member="company_name")
    return pairs.withColumnsRenamed(
        {"a": "company_a", "b": "company_b", "shared_groups": "num_movies"}
    )


def approx_active_per_period(star: Star) -> DataFrame:
    """Estimate the number of distinct companies with a release per year, per decade and overall.

    HyperLogLog sketches are built per year and rolled up. They ignore duplicates, so links need no deduplication.
    """
    links = named_links(star, COMPANIES).select(
        "id", xxhash64("company_name").alias("company")
    )
    yearly_sketches = (
        salted_join(
            links, dated_movies(star), "id", hot=find_hot_movie_ids(star, COMPANIES)
        )
        .groupBy("year")
        .agg(hll_sketch_agg("company", SKETCH_BITS).alias("sketch"))
    )
    periods_expr = "stack(3, 'year', year, 'decade', year - year % 10, 'all', 0) AS (level, period)"
    return (
        yearly_sketches.selectExpr(periods_expr, "sketch")
        .groupBy("level", "period")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("num_companies"))
    )


def coproduction_groups(star: Star) -> DataFrame:
    """Assign each named company to its connected component in the co-production graph.

    Connecting a movie's companies to the one with the lowest id takes one edge per link rather than one per pair.
    """
    companies = named_dimension_rows(star, COMPANIES).select("company_id")
    links = salted_join(star[COMPANIES.bridge], companies, "company_id", "left_semi")
    min_company_ids = (
        links.groupBy("movie_id")
        .agg(F.min("company_id").alias("a"))
        .join(star[FACT_MOVIES].selectExpr("id AS movie_id"), "movie_id", "left_semi")
    )
    edges = salted_join(
        links, min_company_ids, "movie_id", hot=find_hot_movie_ids(star, COMPANIES)
    )
    components = connected_components(edges.selectExpr("a", "company_id AS b"))
    with_sizes = salted_join(
        components, components.groupBy("component").count(), "component"
    )
    return companies.join(
        with_sizes.withColumnRenamed("node", "company_id"), "company_id", "left"
    ).selectExpr(
        "company_id",
        "nvl(component, company_id) AS group_id",
        "nvl(count, 1) AS group_size",
    )
