"""Tests for reports, audits and profiles against hand-computed rows, independent of the reference SQL.

The synthetic warehouse covers tied revenues, a month whose only revenue is null, gaps between months and years, a
genre and a company with two ids each, a placeholder value and orphaned foreign keys.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from decimal import Decimal
from math import nan, sqrt

import pytest

from reelmart.plans.profiles import duplicate_row_and_id_counts
from reelmart.queries import merges, quality, reports, star
from tests import catalogue
from tests.catalogue import SECONDS_PER_DAY, MOVIES_CSV_HEADER, NEW_YEAR_EPOCH_SECONDS
from tests.comparison import assert_same_rows, collect_sorted_rows

US = "[{'iso_3166_1': 'US', 'name': 'United States'}]"
ENGLISH = "[{'iso_639_1': 'en', 'name': 'English'}]"
ROWS = {
    "wh_movies": [
        (1, "A", 20200106, Decimal(10), Decimal(30)),
        (2, "B", 20200106, Decimal(40), Decimal(30)),
        (3, "C", 20200307, Decimal(10), None),
        (4, "D", 20201102, Decimal(10), Decimal(50)),
        (5, "E", 20220307, Decimal(30), Decimal(20)),
        (6, "E", None, None, Decimal(70)),
    ],
    "wh_ratings": [
        (1, 4.0, 10, 1.0, 0),
        (2, 4.0, 30, 1.0, 0),
        (4, 1.0, 20, 1.0, 0),
        (99, nan, 20, None, 0),
    ],
    "wh_genres": [(1, "Drama"), (2, "Drama"), (3, "Noir")],
    "wh_movie_genres": [(1, 1), (1, 2), (2, 2), (5, 1), (3, 3), (99, 3)],
    "wh_companies": [(1, "Acme"), (2, "Acme"), (3, "Bolt"), (4, "NaN"), (5, " acme")],
    "wh_movie_companies": [
        (1, 1),
        (1, 2),
        (1, 3),
        (2, 2),
        (2, 3),
        (3, 1),
        (4, 4),
        (4, 5),
        (5, 77),
    ],
    "movies_main": [
        (1, "1", "A", "2020-01-06", "100000", "300000"),
        (2, "1", "A", "1/6/2020", "1e5", "300000"),
        (3, "4", "D", "2022-03-07", "200000", "500000"),
        (4, "7", "G", "2022-03-08", "0", "700000"),
        (5, "x", "T" * 256, "junk", None, "0"),
        (6, "8", "H", "2000-01-01", "5", "100000"),
    ],
    "movie_extended": [
        ("1", "Noir", "Acme", US, ENGLISH),
        ("1", "Noir", "Acme", US, ENGLISH),
        (
            "7",
            "",
            None,
            "[{'iso_3166_1': 'US', 'name': 'USA'}, {'iso_3166_1': 'ZZ'}]",
            "broken",
        ),
        ("9", "Noir", None, None, None),
    ],
    "ratings": [
        (1, (2.0, 10, 1.0), NEW_YEAR_EPOCH_SECONDS, date(2024, 1, 2)),
        (1, (2.0, 10, 1.0), NEW_YEAR_EPOCH_SECONDS, date(2024, 1, 4)),
        (
            1,
            (4.0, 14, nan),
            NEW_YEAR_EPOCH_SECONDS + 2 * SECONDS_PER_DAY,
            date(2024, 1, 4),
        ),
        (50, None, None, date(2024, 1, 4)),
    ],
    "budget_batches": [
        (1, 1, MOVIES_CSV_HEADER),
        (1, 2, "7,G,,300000,1"),
        (1, 3, "007"),
        (1, 4, ""),
        (2, 1, MOVIES_CSV_HEADER),
    ],
}

EXPECTED = {
    reports.revenue_yearly: [(2020, 110), (2022, 20)],
    reports.revenue_monthly: [
        (2020, 1, "January", 60),
        (2020, 3, "March", None),
        (2020, 11, "November", 50),
        (2022, 3, "March", 20),
    ],
    reports.monthly_change_in_year: [
        (2020, 1, 60, None, None),
        (2020, 3, None, 60, None),
        (2020, 11, 50, None, None),
        (2022, 3, 20, None, None),
    ],
    reports.monthly_change_continuous: [
        (2020, 1, 60, None, None),
        (2020, 3, None, 60, None),
        (2020, 11, 50, None, None),
        (2022, 3, 20, 50, -30),
    ],
    reports.revenue_year_over_year: [(2020, 110, None, None), (2022, 20, 110, -90)],
    reports.revenue_year_to_date: [
        (2020, 1, 60, 60, None),
        (2020, 3, None, 60, None),
        (2020, 11, 50, 110, None),
        (2022, 3, 20, 20, None),
    ],
    reports.sequential_movie_performance: [
        (1, "A", date(2020, 1, 6), 30, 30, 0),
        (2, "B", date(2020, 1, 6), 30, None, None),
        (3, "C", date(2020, 3, 7), None, 50, None),
        (4, "D", date(2020, 11, 2), 50, 20, 30),
        (5, "E", date(2022, 3, 7), 20, None, None),
    ],
    reports.revenue_drilldown: [
        ("all", None, None, None, 5, 100, 130),
        ("year", 2020, None, None, 4, 70, 110),
        ("year", 2022, None, None, 1, 30, 20),
        ("quarter", 2020, 1, None, 3, 60, 60),
        ("quarter", 2020, 4, None, 1, 10, 50),
        ("quarter", 2022, 1, None, 1, 30, 20),
        ("month", 2020, 1, 1, 2, 50, 60),
        ("month", 2020, 1, 3, 1, 10, None),
        ("month", 2020, 4, 11, 1, 10, 50),
        ("month", 2022, 1, 3, 1, 30, 20),
    ],
    reports.genre_year_trend: [
        ("Drama", 2020, 2, 60, None),
        ("Drama", 2022, 1, 20, -40),
        ("Noir", 2020, 1, None, None),
    ],
    reports.rating_by_year: [(2020, 3)],
    reports.release_day_performance: [
        (1, 2, "Monday", False, 2, 60, 30),
        (3, 2, "Monday", False, 1, 20, 20),
        (3, 7, "Saturday", True, 1, None, None),
        (11, 2, "Monday", False, 1, 50, 50),
    ],
    reports.rank_by_genre: [
        ("Drama", 1, "A", 30, 1),
        ("Drama", 2, "B", 30, 2),
        ("Drama", 5, "E", 20, 3),
        ("Noir", 3, "C", None, 1),
    ],
    reports.top_five_by_genre: [
        ("Drama", 1, 1, "A", 30),
        ("Drama", 2, 2, "B", 30),
        ("Drama", 3, 5, "E", 20),
        ("Noir", 1, 3, "C", None),
    ],
    reports.rank_by_year: [
        (2020, 4, "D", 50, 1),
        (2020, 1, "A", 30, 2),
        (2020, 2, "B", 30, 3),
        (2020, 3, "C", None, 4),
        (2022, 5, "E", 20, 1),
    ],
    reports.top_five_by_year: [
        (2020, 1, 4, "D", 50),
        (2020, 2, 1, "A", 30),
        (2020, 3, 2, "B", 30),
        (2020, 4, 3, "C", None),
        (2022, 1, 5, "E", 20),
    ],
    reports.revenue_rank: [
        (6, "E", 70, 1),
        (4, "D", 50, 2),
        (1, "A", 30, 3),
        (2, "B", 30, 3),
        (5, "E", 20, 5),
        (3, "C", None, 6),
    ],
    reports.top_rated_movies: [
        (1, 2, "B", 4, 30),
        (2, 1, "A", 4, 10),
        (3, 4, "D", 1, 20),
    ],
    reports.top_genres_by_count: [(1, "Drama", 3), (2, "Noir", 1)],
    reports.genre_gross: [("Drama", 3, 80, 4), ("Noir", 1, None, None)],
    reports.box_office_kpis: [
        ("all", None, None, 5, 100, 130, 130 / 90, 3, 3),
        ("year", 2020, None, 4, 70, 110, 110 / 60, 3, 3),
        ("year", 2022, None, 1, 30, 20, 20 / 30, None, None),
        ("genre", None, "Drama", 3, 80, 80, 1, 4, 4),
        ("genre", None, "Noir", 1, 10, None, None, None, None),
        ("year_genre", 2020, "Drama", 2, 50, 60, 60 / 50, 4, 4),
        ("year_genre", 2020, "Noir", 1, 10, None, None, None, None),
        ("year_genre", 2022, "Drama", 1, 30, 20, 20 / 30, None, None),
    ],
    reports.company_success: [
        ("Acme", 3, 33.33, 60),
        ("Bolt", 2, 50, 60),
        (" acme", 1, 100, 50),
    ],
    reports.company_success_any_spelling: [("Acme", 4, 50, 110), ("Bolt", 2, 50, 60)],
    reports.company_partnerships: [("Acme", "Bolt", 2, 1, 60)],
    star.top_countries_by_count: [(1, "US", "United States", 2)],
    star.country_language_revenue: [("US", "en", 1, 300_000, 4)],
    merges.revenue_restatement: [
        (2020, 1, 60, 0, 0, 0, 299_970, 300_030),
        (2020, 3, 0, 0, 0, 0, 0, 0),
        (2020, 11, 50, 0, 0, 50, 0, 0),
        (2022, 3, 20, 700_000, 500_000, 0, 0, 1_200_020),
    ],
    quality.audit_primary_keys: [
        ("movies_main", "duplicate", "1", 2),
        ("movies_main", "missing", "", 1),
        ("movie_extended", "duplicate", "1", 2),
        ("ratings", "duplicate", "1", 3),
        ("countries", "duplicate", "US", 2),
    ],
    quality.audit_foreign_keys: [
        ("movie_extended.id", 9, 1),
        ("ratings.movie_id", 50, 1),
        ("wh_ratings.id", 99, 1),
        ("wh_movie_genres.movie_id", 99, 1),
        ("wh_movie_companies.company_id", 77, 1),
    ],
    quality.audit_column_limits: [("title", "T" * 256, 256, 255, 1)],
    quality.audit_stale_links: [
        ("genre", 1, 1, "Drama"),
        ("genre", 1, 2, "Drama"),
        ("company", 1, 3, "Bolt"),
    ],
    quality.audit_implausible_money: [(8, "H", "budget", 5)],
    quality.audit_batch_files: [
        (1, "read", 3, 1, 2, 0, 1, 1),
        (2, "read", 0, 0, 0, 0, 0, 0),
    ],
    quality.profile_null_counts: [
        ("movies_main", "id", 6, 0, 1, 0),
        ("movies_main", "title", 6, 0, 0, 0),
        ("movies_main", "release_date", 6, 0, 1, 0),
        ("movies_main", "budget", 6, 1, 0, 100 / 6),
        ("movies_main", "revenue", 6, 0, 0, 0),
        ("movie_extended", "id", 4, 0, 0, 0),
        ("movie_extended", "genres", 4, 1, 0, 25),
        ("movie_extended", "production_companies", 4, 2, 0, 50),
        ("movie_extended", "production_countries", 4, 1, 0, 25),
        ("movie_extended", "spoken_languages", 4, 1, 1, 25),
        ("ratings", "movie_id", 4, 0, 0, 0),
        ("ratings", "std_dev", 4, 2, 0, 50),
        *(
            ("ratings", column, 4, 1, 0, 25)
            for column in ("avg_rating", "total_ratings", "last_rated")
        ),
    ],
    quality.profile_cleaned_layer: [
        *(("movies", column, 3, 0, 0, 0) for column in MOVIES_CSV_HEADER.split(",")),
        ("extended", "id", 2, 0, 0, 0),
        ("extended", "genres", 2, 1, 0, 50),
        ("extended", "production_companies", 2, 1, 0, 50),
        ("extended", "production_countries", 2, 0, 0, 0),
        ("extended", "spoken_languages", 2, 0, 1, 0),
        ("ratings", "std_dev", 2, 1, 0, 50),
        *(
            ("ratings", column, 2, 0, 0, 0)
            for column in ("id", "avg_rating", "total_ratings", "last_rated")
        ),
    ],
    quality.profile_zero_money: [
        ("raw", "Either Zero", 2, 200 / 6),
        ("raw", "Both Non-zero", 4, 400 / 6),
        ("filled", "Either Zero", 0, 0),
        ("filled", "Both Non-zero", 4, 100),
    ],
    quality.profile_duplicates: [
        ("movies_main", 6, 5, 1, 100 / 6),
        ("movie_extended", 4, 3, 1, 25),
        ("ratings", 4, 3, 1, 25),
    ],
    quality.profile_cleaned_duplicates: [
        ("movies", 3, 0, 3, 0, 1),
        ("extended", 2, 0, 2, 0, 1),
        ("ratings", 2, 0, 1, 1, 2),
    ],
    quality.money_box_stats: [
        ("raw", "budget", 6, 1.25, 50_002.5, 100_000, 0, 200_000, 0),
        ("raw", "revenue", 6, 150_000, 300_000, 450_000, 0, 700_000, 0),
        ("clean", "budget", 3, 150_000, 200_000, 250_000, 100_000, 300_000, 0),
        ("clean", "revenue", 3, 400_000, 500_000, 600_000, 300_000, 700_000, 0),
    ],
    quality.cleaned_ratings_summary: [
        ("id", 2, 1, 0, 1, 1, 1, 1, 1),
        ("avg_rating", 2, 3, sqrt(2), 2, 2, 2, 4, 4),
        ("total_ratings", 2, 12, sqrt(8), 10, 10, 10, 14, 14),
        ("std_dev", 1, 1, None, 1, 1, 1, 1, 1),
        (
            "last_rated",
            2,
            NEW_YEAR_EPOCH_SECONDS + SECONDS_PER_DAY,
            sqrt(2) * SECONDS_PER_DAY,
            *[NEW_YEAR_EPOCH_SECONDS] * 3,
            *[NEW_YEAR_EPOCH_SECONDS + 2 * SECONDS_PER_DAY] * 2,
        ),
    ],
    quality.describe_measures: [
        ("budget", 5, 20, sqrt(200), 10, 40),
        ("revenue", 5, 40, 20.0, 20, 70),
        ("avg_rating", 3, 3, sqrt(3), 1, 4),
        ("total_ratings", 4, 20, sqrt(200 / 3), 10, 30),
        ("std_dev", 3, 1, 0, 1, 1),
    ],
    quality.data_quality_metrics: [
        ("wh_movies", "missing_title", 0, 6, 0),
        ("wh_movies", "undated", 1, 6, 100 / 6),
        ("wh_movies", "missing_money", 2, 6, 200 / 6),
        ("wh_movies", "shared_title", 2, 6, 200 / 6),
        ("wh_movies", "unrated", 3, 6, 50),
        ("wh_movies", "no_genre", 2, 6, 200 / 6),
        ("wh_movies", "no_company", 2, 6, 200 / 6),
        ("wh_ratings", "missing_rating", 1, 4, 25),
        ("wh_ratings", "orphan", 1, 4, 25),
        ("wh_movie_genres", "orphan", 1, 6, 100 / 6),
        ("wh_movie_companies", "orphan", 1, 9, 100 / 9),
        ("wh_companies", "unused", 0, 5, 0),
    ],
    quality.ratings_feed_freshness: [
        (date(2024, 1, 2), 1, 1, 0, 0, 1),
        (date(2024, 1, 4), 3, 2, 1, 1, 3),
    ],
    quality.rating_changes: [
        (1, NEW_YEAR_EPOCH_SECONDS, 10, 2, None, None, None),
        (
            1,
            NEW_YEAR_EPOCH_SECONDS + 2 * SECONDS_PER_DAY,
            14,
            4,
            NEW_YEAR_EPOCH_SECONDS,
            4,
            2,
        ),
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run all queries concurrently, since a single query leaves most cores idle."""
    data_dir = catalogue.write_tables(tmp_path_factory.mktemp("by_hand"), ROWS)
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            query: pool.submit(
                lambda query_fn: query_fn(spark, data_dir).collect(), query
            )
            for query in EXPECTED
        }


@pytest.mark.parametrize("query", EXPECTED)
def test_query_returns_expected_rows(results, query):
    assert_same_rows(results[query].result(), EXPECTED[query])


def test_cleaned_dataset_profile_counts_duplicate_rows_and_ids(spark):
    movies_df = catalogue.create_dataframe(
        spark, [(1, None), (1, None), (1, "a"), (2, "a")], "id bigint, title string"
    )
    assert collect_sorted_rows(duplicate_row_and_id_counts({"movies": movies_df})) == [
        ("movies", 4, 1, 2, 1, 3)
    ]
