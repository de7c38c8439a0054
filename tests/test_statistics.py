"""Tests that exact statistics match NumPy and approximate statistics stay within their error bounds."""

from bisect import bisect_left, bisect_right

import numpy as np
import pytest

from reelmart.operators.statistics import compute_box_plot_stats
from reelmart.queries.quality import ratings_summary_stats
from reelmart.queries.reports import approx_active_companies, approx_money_quartiles
from reelmart.queries.statements import SqlStatements
from tests.catalogue import create_dataframe
from tests.comparison import assert_same_rows, connect_duckdb

STATEMENTS = SqlStatements()


@pytest.fixture(params=["large_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_quartiles(quartiles: list[float], sorted_values: list[float]) -> None:
    """Assert that each quartile is an input value with a rank error of at most 0.1% of the count, plus one."""
    rank_tolerance = 0.001 * len(sorted_values) + 1
    assert quartiles == sorted(quartiles)
    for value, probability in zip(quartiles, (0.25, 0.5, 0.75)):
        min_rank = bisect_left(sorted_values, value) + 1
        max_rank = bisect_right(sorted_values, value)
        assert (
            min_rank <= max_rank
            and min_rank - rank_tolerance
            <= probability * len(sorted_values)
            <= max_rank + rank_tolerance
        )


def test_box_plot_stats_match_numpy(spark, as_if_large, uncoalesced):
    samples = {
        "one": [7],
        "two": [1, 2],
        "mostly zero": [0] * 30 + [5, -5],
        "on the fence": [0, 3, 4, 5, 8],
        "long tail": np.random.default_rng(4).lognormal(5, 2, 203).astype(int).tolist(),
    }
    expected = []
    for name, values in samples.items():
        q1, median, q3 = np.quantile(values, [0.25, 0.5, 0.75])
        inliers = [
            value
            for value in values
            if q1 - 1.5 * (q3 - q1) <= value <= q3 + 1.5 * (q3 - q1)
        ]
        num_outliers = len(values) - len(inliers)
        expected.append(
            (
                name,
                "size",
                len(values),
                q1,
                median,
                q3,
                min(inliers),
                max(inliers),
                num_outliers,
            )
        )
    sample_dfs = {
        name: create_dataframe(spark, zip([*values, None]), "size int")
        for name, values in (samples | {"none": []}).items()
    }
    assert_same_rows(
        compute_box_plot_stats("sample", sample_dfs, ["size"]).collect(), expected
    )


def test_ratings_summary_stats(spark, data_dir):
    documents = connect_duckdb(data_dir).sql(
        "SELECT DISTINCT id AS movie_id, avg_rating, total_ratings, std_dev, last_rated "
        f"FROM ({STATEMENTS.complete('rating_documents')})"
    )
    summary = ratings_summary_stats(spark, data_dir).collect()
    assert [row.measure for row in summary] == documents.columns
    for row in summary:
        values = sorted(
            value
            for (value,) in documents.select(row.measure).fetchall()
            if value is not None
        )
        assert row.num_values == len(values)
        if values:
            expected = (np.mean(values), np.std(values, ddof=1), values[0], values[-1])
            assert (
                row.mean_value,
                row.stddev_value,
                row.min_value,
                row.max_value,
            ) == pytest.approx(expected, rel=1e-9)
            assert_quartiles([row.p25, row.p50, row.p75], values)
        else:
            assert set(row[2:]) == {None}


def test_budget_and_revenue_quartiles_per_genre(spark, data_dir):
    groups = connect_duckdb(data_dir).sql(
        f"""SELECT genre_name, measure, list(amount::DOUBLE ORDER BY amount)
            FROM ({STATEMENTS.complete("stored_genres")})
            JOIN (UNPIVOT wh_movies ON budget, revenue INTO NAME measure VALUE amount) USING (id)
            GROUP BY ALL"""
    )
    expected = {
        (genre, measure): values for genre, measure, values in groups.fetchall()
    }
    for row in approx_money_quartiles(spark, data_dir).collect():
        values = expected.pop((row.genre_name, row.measure))
        assert (row.num_values, row.min_value, row.max_value) == (
            len(values),
            values[0],
            values[-1],
        )
        assert_quartiles([row.q1, row.median, row.q3], values)
    assert not expected


def test_approx_active_company_counts_are_within_five_percent(spark, data_dir):
    counts = connect_duckdb(data_dir).sql(
        f"""SELECT level, period, count(DISTINCT company_name)
            FROM ({STATEMENTS.complete("stored_companies")}) JOIN ({STATEMENTS.complete("dated_movies")}) USING (id),
                 (VALUES ('year', year), ('decade', year // 10 * 10), ('all', 0)) periods(level, period)
            GROUP BY ALL"""
    )
    expected = {(level, period): count for level, period, count in counts.fetchall()}
    actual = {
        (level, period): count
        for level, period, count in approx_active_companies(spark, data_dir).collect()
    }
    assert actual == pytest.approx(expected, rel=0.05, abs=2)
