"""Tests for cleaning and star schema modelling of the hand-written catalogue, against hand-computed results."""

from datetime import date
from decimal import Decimal

import pytest

from reelmart.plans.cleaning import CleaningRules, clean_movies
from reelmart.plans.rejects import cleaning_funnel, rejected_movies
from reelmart.plans.star import build_star_from_delivery
from reelmart.schemas import COMPANIES, COUNTRIES, DIM_RATINGS, GENRES, LANGUAGES
from reelmart.sources.delivery import Delivery
from tests.catalogue import (
    SPECIAL_CHARS_TITLE,
    SECONDS_PER_DAY,
    LONG_TITLE,
    NEW_YEAR_EPOCH_SECONDS,
)
from tests.comparison import collect_sorted_rows


@pytest.fixture(scope="module")
def delivery(spark, odd_dir):
    return Delivery(spark, odd_dir)


@pytest.fixture(scope="module")
def star(delivery):
    return build_star_from_delivery(delivery)


def test_clean_movies_returns_expected_rows(delivery):
    assert collect_sorted_rows(clean_movies(delivery)) == [
        (1, "Alpha", date(1995, 12, 31), 1_000_000, Decimal("2500000.51")),
        (4, "Beta", date(2002, 2, 2), Decimal("444444.01"), 300_000),
        (8, SPECIAL_CHARS_TITLE, date(2024, 1, 7), 100_000, 100_000),
        (9, LONG_TITLE, date(1000, 1, 1), 100_000, Decimal("9999999999.99")),
    ]


def test_rejection_reason_is_the_first_failed_cleaning_step(delivery):
    assert dict(rejected_movies(delivery).select("line_no", "reason").collect()) == {
        **dict.fromkeys([10, 130, 140], "invalid_id"),
        **dict.fromkeys([30, 35, 55], "duplicate_id"),
        50: "missing_title",
        40: "duplicate_title",
        70: "missing_date",
        **dict.fromkeys([80, 120], "zero_money"),
        90: "below_threshold",
    }


def test_custom_rules_allow_duplicate_titles_and_raise_min_amount(
    delivery, as_if_large
):
    rules = CleaningRules(min_amount=200_000, unique_titles=False)
    assert collect_sorted_rows(clean_movies(delivery, rules).select("id", "title")) == [
        (1, "Alpha"),
        (2, "Alpha"),
        (4, "Beta"),
    ]
    assert [
        step.rows_removed for step in cleaning_funnel(delivery, rules).collect()
    ] == [3, 3, 1, 0, 1, 2, 3]


def test_dimension_names_are_trimmed_and_assigned_surrogate_keys(star):
    assert collect_sorted_rows(star[GENRES.dimension]) == [
        (1, "Comedy"),
        (2, "Drama"),
        (3, "Noir"),
    ]
    assert collect_sorted_rows(star[GENRES.bridge]) == [(1, 1), (1, 2), (1, 3), (8, 2)]
    assert [name for _, name in collect_sorted_rows(star[COMPANIES.dimension])] == [
        "Acme",
        "Bolt",
        "Ltd.",
        "X" * 256,
        "Zed",
    ]


def test_excludes_countries_without_a_name_in_any_movie(star):
    assert collect_sorted_rows(star[COUNTRIES.dimension]) == [
        ("CI", "Côte d'Ivoire"),
        ("US", "USA"),
        ("US", "United States"),
    ]
    assert collect_sorted_rows(star[COUNTRIES.bridge]) == [
        (1, "US"),
        (4, "CI"),
        (8, "US"),
    ]


def test_language_names_are_repaired_where_possible(star):
    assert collect_sorted_rows(star[LANGUAGES.dimension]) == [
        ("en", "English"),
        ("sh", "Serbo-Croatian"),
        ("zz", None),
    ]
    assert collect_sorted_rows(star[LANGUAGES.bridge]) == [
        (1, "en"),
        (4, "sh"),
        (8, "zz"),
    ]


def test_keeps_latest_rating_record_without_merging_older_fields(star):
    assert collect_sorted_rows(star[DIM_RATINGS]) == [
        (1, 3.5, 12, None, NEW_YEAR_EPOCH_SECONDS + 9 * SECONDS_PER_DAY),
        (4, None, None, None, None),
        (8, 4.0, 1, None, -1),
    ]
