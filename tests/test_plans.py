"""Tests for physical plan properties that affect scalability, and for report sort order."""

import re
from pathlib import Path

import pytest

from reelmart.queries import cleaning, quality, reports, star
from tests.comparison import collect_sorted_rows


@pytest.fixture
def plan_of(spark, odd_dir, as_if_large, capsys):
    def explain(query) -> str:
        query(spark, odd_dir).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        cleaning.clean_movies,
        star.dim_spoken_language,
        quality.audit_foreign_keys,
        reports.box_office_kpis,
    ],
)
def test_plan_has_no_python_udf_cross_join_forced_broadcast_or_single_partition(
    plan_of, query
):
    assert not re.search("Python|Cartesian|Broadcast|SinglePartition", plan_of(query))


def test_cleaning_shuffles_movies_twice_and_each_lookup_once(spark, small_dir, capsys):
    cleaning.clean_movies(spark, small_dir).explain()
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((id|title)#", capsys.readouterr().out
    )
    assert sorted(shuffle_keys) == ["id", "id", "title", "title"]


@pytest.mark.parametrize(
    "query",
    [reports.rank_by_year, reports.revenue_rank, reports.sequential_movie_performance],
)
def test_movie_rankings_use_one_shuffle_and_no_joins(plan_of, query):
    plan = plan_of(query)
    assert plan.count("Exchange") == plan.count("FileScan") == 1
    assert (
        "title" in plan.partition("FileScan")[2]
        and "_ordinal" not in plan
        and "Join" not in plan
    )


def test_search_hits_are_prefiltered_by_broadcast_semi_join(
    spark, small_dir, configure, capsys
):
    expected = collect_sorted_rows(cleaning.clean_movies(spark, small_dir))
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": str(
                Path(small_dir, "search_hits.parquet").stat().st_size - 1
            )
        }
    )
    cleaned_df = cleaning.clean_movies(spark, small_dir)
    cleaned_df.explain()
    assert re.search(
        r"BroadcastHashJoin \[title#\d+\], \[title#\d+\], LeftSemi",
        capsys.readouterr().out,
    )
    assert collect_sorted_rows(cleaned_df) == expected


def test_top_countries_parses_lists_once_without_materializing(plan_of):
    plan = plan_of(star.top_countries_by_count)
    assert len(re.findall(r"Generate inline", plan)) == 1
    assert "ReadSchema: struct<id:string,production_countries:string>" in plan


def test_yearly_revenue_uses_column_pruning_and_predicate_pushdown(plan_of):
    plan = plan_of(reports.revenue_yearly)
    assert "ReadSchema: struct<date_id:int,revenue:decimal(18,2)>" in plan
    assert "GreaterThanOrEqual(date_id" in plan
    assert "Join" not in plan


@pytest.mark.parametrize("query", [reports.top_five_by_genre, reports.top_five_by_year])
def test_top_n_applies_window_group_limit_before_shuffle(plan_of, query):
    assert re.search(r"WindowGroupLimit .* 5, Partial", plan_of(query))


@pytest.mark.parametrize(
    "query, key",
    [
        (reports.revenue_yearly, lambda row: row.year),
        (reports.revenue_year_over_year, lambda row: row.year),
        (reports.rating_by_year, lambda row: row.year),
        (reports.revenue_monthly, lambda row: (row.year, row.month)),
        (reports.monthly_change_in_year, lambda row: (row.year, row.month)),
        (reports.monthly_change_continuous, lambda row: (row.year, row.month)),
        (
            reports.sequential_movie_performance,
            lambda row: (row.full_date, row.movie_id),
        ),
        (reports.rank_by_year, lambda row: (row.year, row.year_rank)),
        (reports.top_five_by_year, lambda row: (row.year, row.year_rank)),
        (reports.top_five_by_genre, lambda row: (row.genre_name, row.genre_rank)),
        (reports.company_success, lambda row: -row.num_movies),
        (
            reports.genre_gross,
            lambda row: (row.total_revenue is None, -(row.total_revenue or 0)),
        ),
    ],
)
def test_reports_are_sorted(spark, small_dir, uncoalesced, query, key):
    sort_keys = list(map(key, query(spark, small_dir).collect()))
    assert sort_keys == sorted(sort_keys)
