"""Tests that salted joins match plain joins and distribute hot keys across partitions."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from reelmart.operators import skew
from reelmart.plans.cleaning import clean_ratings, flatten_ratings
from reelmart.storage.scratch import materialize
from tests.catalogue import create_dataframe
from tests.comparison import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("as_if_large", "uncoalesced")


@pytest.fixture
def many(spark):
    keys = [1] * 40 + [None] * 20 + [9] * 10 + [2, 3, 3, 4]
    return create_dataframe(
        spark,
        [(key, index % 30) for index, key in enumerate(keys)],
        "key int, payload int",
    )


@pytest.fixture
def few(spark):
    return create_dataframe(
        spark,
        [(1, "a"), (1, "b"), (3, "a"), (5, "c"), (None, "d")],
        "key int, label string",
    )


def get_max_partition_fraction(df: DataFrame) -> float:
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_hot_keys_are_sorted_by_descending_frequency_and_include_null(many):
    assert skew.find_hot_keys(many, "key") == [1, None, 9]


def test_sampling_detects_hot_key(spark, monkeypatch):
    monkeypatch.setattr(skew, "SAMPLE_FRACTION", 0.01)
    skewed_df = spark.range(1_000_000).selectExpr("if(id % 3 = 0, -1L, id) AS key")
    assert skew.find_hot_keys(skewed_df, "key") == [-1]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    "hot", [None, [], [3, 5, 77]], ids=["found", "missed", "wrong"]
)
def test_salted_join_matches_plain_join(many, few, how, hot):
    assert collect_sorted_rows(
        skew.salted_join(many, few, "key", how, hot)
    ) == collect_sorted_rows(many.join(few, "key", how))


def test_salted_join_distributes_hot_key_across_partitions(spark):
    skewed_df = spark.range(9000).selectExpr("if(id % 3 = 0, 0L, id) AS key", "id")
    counts_df = skewed_df.groupBy("key").count()
    assert get_max_partition_fraction(skewed_df.join(counts_df, "key")) > 1 / 3
    assert (
        get_max_partition_fraction(skew.salted_join(skewed_df, counts_df, "key"))
        < 1 / 5
    )


def test_more_partitions_allow_more_hot_keys(spark, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "200",
            "spark.sql.adaptive.coalescePartitions.enabled": "true",
        }
    )
    fact_df = spark.range(3000).selectExpr("id % 300 AS key", "id")
    lookup_df = spark.range(300).toDF("key")
    hot_keys = skew.find_hot_keys(fact_df, "key")
    assert sorted(hot_keys) == list(range(300))
    assert collect_sorted_rows(
        skew.salted_join(fact_df, lookup_df, "key", hot=hot_keys)
    ) == collect_sorted_rows(fact_df)


@pytest.mark.parametrize("hot", [[], [1]])
def test_distinct_join(many, few, hot):
    assert collect_sorted_rows(
        skew.distinct_join(many, few, "key", "inner", hot)
    ) == collect_sorted_rows(many.distinct().join(few, "key"))


def test_distinct_join_distributes_hot_key_with_exact_duplicates(spark):
    skewed_df = spark.range(9000).selectExpr(
        "if(id % 3 = 0, id, 0L) AS key", "if(id % 3 = 1, -1L, id) AS payload"
    )
    deduplicated_df = skew.preaggregate_hot_keys(
        skewed_df, "key", [0], lambda df: df.distinct()
    )
    assert deduplicated_df.count() == 6001
    assert (
        get_max_partition_fraction(
            skew.distinct_join(
                skewed_df, spark.range(9000).toDF("key"), "key", "inner", [0]
            )
        )
        < 1 / 4
    )


def test_only_hot_keys_with_many_duplicates_are_flagged_as_duplicated(spark):
    distinct_rows = [(1, n) for n in range(9)]
    duplicate_rows = [(None, 5)] * 8
    null_payload_rows = [(2, None)] * 7
    df = create_dataframe(
        spark,
        [*distinct_rows, (1, 0), *duplicate_rows, *null_payload_rows, (3, 1), (3, 1)],
        "key int, payload int",
    )
    assert skew.find_hot_and_duplicated_keys(df, "key", varying=["payload"]) == (
        [1, None, 2],
        [None, 2],
    )
    assert skew.find_hot_and_duplicated_keys(df, "key") == ([1, None, 2], [1, None, 2])
    assert skew.find_hot_and_duplicated_keys(
        df.limit(0), "key", varying=["payload"]
    ) == ([], [])


@pytest.mark.parametrize(
    "last_rated, scans",
    [("id", 1), ("7L", 2), ("bigint(NULL)", 2)],
    ids=["popular", "resent", "undated"],
)
def test_ratings_are_scanned_twice_only_if_hot_key_has_many_duplicates(
    spark, capsys, last_rated, scans
):
    summary_expr = "named_struct('avg_rating', 3D, 'total_ratings', 1L, 'std_dev', double('NaN')) AS ratings_summary"
    movie_id_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id > 1 THEN id END AS movie_id"
    ids_df = spark.range(9000).union(spark.range(30))
    movies_df = spark.range(8000)
    documents_df = materialize(
        ids_df.selectExpr(movie_id_expr, summary_expr, f"{last_rated} AS last_rated")
    )
    cleaned_df = clean_ratings(documents_df, movies_df)
    cleaned_df.explain()
    assert capsys.readouterr().out.count("FileScan") == scans
    assert collect_sorted_rows(cleaned_df) == collect_sorted_rows(
        flatten_ratings(documents_df).distinct().join(movies_df, "id", "left_semi")
    )
    assert get_max_partition_fraction(cleaned_df) < 1 / 4


def test_distinct_lookup(many, few):
    assert collect_sorted_rows(
        skew.distinct_lookup(many, few, "key")
    ) == collect_sorted_rows(many.join(few, "key").drop("key").distinct())


@pytest.mark.parametrize(
    "left_hot, right_hot", [([1], []), ([], [1, 9]), ([1, 9], [1]), ([3], [5])]
)
def test_left_join_distinct_adds_no_extra_unmatched_rows(
    many, few, left_hot, right_hot
):
    joined_df = skew.left_join_distinct(
        many, few.union(few), "key", left_hot, right_hot
    )
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        many.join(few, "key", "left")
    )
