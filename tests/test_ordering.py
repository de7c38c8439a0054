"""Test range-partitioned window operators against the built-in window functions they replace."""

import random

import pytest
from pyspark import TaskContext
from pyspark.sql import Window
from pyspark.sql.functions import desc, lag, lead, rank, row_number, shiftright

from reelmart.operators import ordering
from reelmart.operators.sorting import TotalOrder
from tests.catalogue import create_dataframe
from tests.comparison import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("as_if_large", "uncoalesced")

_rng = random.Random(2)
DISTRIBUTION_CASES = {
    "ties and nulls": [
        (n, _rng.choice("aaaabc"), _rng.choice([None, 5, 5, 5, n])) for n in range(200)
    ],
    "one value": [(n, "a", 1) for n in range(50)],
    "one row": [(1, "a", None)],
    "no rows": [],
}


@pytest.fixture(params=DISTRIBUTION_CASES)
def rows(request, spark):
    return create_dataframe(
        spark, DISTRIBUTION_CASES[request.param], "id bigint, team string, score int"
    ).repartition(3)


@pytest.mark.parametrize("within", [[], ["team"]], ids=["overall", "per group"])
def test_row_number_matches_window_function(rows, within):
    order_by = [desc("score"), "id"]
    expected_df = rows.withColumn(
        "n", row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    )
    assert collect_sorted_rows(
        ordering.with_row_number(rows, "n", order_by, within)
    ) == collect_sorted_rows(expected_df)


def test_rank_and_lead_cross_partition_boundaries(rows):
    sort_cols = ["team", "score", "id"]
    total_order = TotalOrder(rows, sort_cols)
    ranks = dict(zip("abc", total_order.ranks(1, 2, 3)))
    actual_df = total_order.with_columns(
        ranks | {"next": total_order.following()["score"]}
    )
    window_ranks = {
        name: rank().over(Window.orderBy(*sort_cols[:prefix_len]))
        for prefix_len, name in enumerate("abc", start=1)
    }
    expected_df = rows.withColumns(
        window_ranks | {"next": lead("score").over(Window.orderBy(*sort_cols))}
    )
    assert actual_df.collect() == expected_df.orderBy(*sort_cols).collect()


def test_lag_crosses_partition_boundaries_and_preserves_nulls(rows):
    sorted_df = ordering.sort_into_slices(rows, ["team", "id"])
    actual_df = ordering.with_lag(
        sorted_df, "other", ["score"], ordering.ORDINAL, ["team"]
    )
    expected_df = rows.select(
        "id", lag("score").over(Window.partitionBy("team").orderBy("id"))
    )
    assert collect_sorted_rows(
        actual_df.select("id", "other.score")
    ) == collect_sorted_rows(expected_df)


def test_skewed_group_is_distributed_across_partitions(spark):
    df = spark.range(4000).selectExpr("id", "'a' AS team", "1 AS score")
    sorted_df = ordering.sort_into_slices(df, ["team", "score", "id"])
    partition_sizes_df = sorted_df.groupBy(shiftright(ordering.ORDINAL, 33)).count()
    assert max(size for _, size in partition_sizes_df.collect()) < 4000 / 5


def test_row_numbers_have_no_gaps_or_duplicates_when_tasks_are_retried(spark):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost executor")

    df = spark.range(100).mapInArrow(fail_once, "id bigint")
    numbered_df = ordering.with_row_number(df, "n", ["id"]).mapInArrow(
        fail_once, "id bigint, n bigint"
    )
    assert collect_sorted_rows(numbered_df) == [(n, n + 1) for n in range(100)]


def test_top_n_does_not_exceed_limit_on_ties(spark):
    df = create_dataframe(
        spark,
        [(1, "a", 5), (2, "a", 5), (3, "a", 5), (4, "b", None)],
        "id int, team string, score int",
    )
    order_by = [desc("score"), "id"]
    top_per_team_df = ordering.top_n_per_group(df, "place", order_by, ["team"], 2)
    assert collect_sorted_rows(top_per_team_df.select("id", "place")) == [
        (1, 1),
        (2, 2),
        (4, 1),
    ]
    assert collect_sorted_rows(
        ordering.top_n(df, "place", order_by, 2).select("id", "place")
    ) == [(1, 1), (2, 2)]
