"""Test deduplication, merging by key and constraint validation."""

from math import nan

import pytest

from reelmart.operators.constraints import (
    ConstraintError,
    conform_to_schema,
    prepare_for_merge,
    validate_foreign_keys,
)
from reelmart.operators.dedup import first_per_key, last_per_key
from reelmart.operators.merge import (
    find_new_rows,
    classify_changes,
    build_new_dimension_rows,
)
from reelmart.schemas import DIM_GENRE, DIM_RATINGS, FACT_MOVIES
from tests.catalogue import create_dataframe
from tests.comparison import collect_sorted_rows

ID_NAME_SCHEMA = "id bigint, name string"


def test_deduplication_sorts_nulls_first_and_breaks_ties_by_remaining_columns(spark):
    df = create_dataframe(
        spark,
        [(1, 5, "a"), (1, 5, "b"), (1, None, "c"), (None, 1, "d")],
        "id int, at int, name string",
    )
    assert collect_sorted_rows(first_per_key(df, ["id"], ["at"])) == [
        (None, 1, "d"),
        (1, None, "c"),
    ]
    assert collect_sorted_rows(last_per_key(df, ["id"], ["at"])) == [
        (None, 1, "d"),
        (1, 5, "b"),
    ]


def test_classify_changes_labels_inserted_updated_and_unchanged_rows(spark):
    target_df = create_dataframe(
        spark, [(1, "a"), (2, "b"), (3, None), (4, "d")], ID_NAME_SCHEMA
    )
    source_df = create_dataframe(
        spark, [(2, "B"), (3, None), (4, None), (5, None)], ID_NAME_SCHEMA
    )
    assert collect_sorted_rows(classify_changes(target_df, source_df, ["id"])) == [
        (2, "B", "updated"),
        (3, None, "unchanged"),
        (4, None, "updated"),
        (5, None, "inserted"),
    ]


def test_find_new_rows_excludes_existing_keys(spark):
    target_df = create_dataframe(spark, [(1, "a")], ID_NAME_SCHEMA)
    source_df = create_dataframe(spark, [(1, "b"), (2, "c")], ID_NAME_SCHEMA)
    assert collect_sorted_rows(find_new_rows(target_df, source_df, ["id"])) == [
        (2, "c")
    ]


def test_merges_small_source_into_large_target(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1000"})
    target_df = spark.range(5000).selectExpr("id", "'a' AS name")
    source_df = create_dataframe(spark, [(1, "b"), (-1, "c")], ID_NAME_SCHEMA)
    assert collect_sorted_rows(classify_changes(target_df, source_df, ["id"])) == [
        (-1, "c", "inserted"),
        (1, "b", "updated"),
    ]
    assert collect_sorted_rows(find_new_rows(target_df, source_df, ["id"])) == [
        (-1, "c")
    ]


@pytest.mark.parametrize(
    "stored, expected",
    [
        ([], [(1, "A"), (2, "B"), (3, "a"), (4, "\uff21"), (5, "🎬")]),
        (
            [(7, "A"), (3, "A"), (9, None), (2, " B")],
            [(10, "B"), (11, "a"), (12, "\uff21"), (13, "🎬")],
        ),
    ],
    ids=["first load", "later load"],
)
def test_new_names_get_next_surrogate_keys_in_code_point_order(spark, stored, expected):
    source_df = create_dataframe(
        spark, zip(["🎬", "a", "B", "\uff21", "A", "B", None]), "name string"
    )
    assert (
        collect_sorted_rows(
            build_new_dimension_rows(
                create_dataframe(spark, stored, ID_NAME_SCHEMA), source_df, "id", "name"
            )
        )
        == expected
    )


def test_prepare_for_merge_nullifies_nan_and_keeps_latest_rating_per_key(spark):
    df = create_dataframe(
        spark,
        [(1, 5.0, 9, 0.1, 100), (1, nan, 2, 0.1, 200), (1, 1.0, 2, nan, 200)],
        DIM_RATINGS.schema,
    )
    assert collect_sorted_rows(prepare_for_merge(df, DIM_RATINGS)) == [
        (1, 1.0, 2, None, 200)
    ]


def test_prepare_for_merge_rejects_null_key(spark):
    with pytest.raises(Exception, match="dim_genre.genre_id is null"):
        prepare_for_merge(
            create_dataframe(spark, [(None, "Drama")], DIM_GENRE.schema), DIM_GENRE
        ).collect()


def test_conform_to_schema_orders_casts_and_requires_declared_columns(spark):
    df = create_dataframe(
        spark, [("Drama", 1, True)], "genre_name string, genre_id int, extra boolean"
    )
    assert conform_to_schema(df, DIM_GENRE).dtypes == list(DIM_GENRE.columns.items())
    with pytest.raises(ConstraintError, match="genre_name"):
        conform_to_schema(df.drop("genre_name"), DIM_GENRE)


def test_non_null_foreign_keys_must_reference_existing_rows(spark):
    movies_df = spark.range(1, 3).selectExpr("id", "int(NULL) AS date_id")
    validate_foreign_keys(
        {
            FACT_MOVIES: movies_df,
            DIM_RATINGS: create_dataframe(spark, zip([1, None]), "id bigint"),
        }
    )
    with pytest.raises(ConstraintError, match="dim_ratings.id = 3"):
        validate_foreign_keys(
            {
                FACT_MOVIES: movies_df,
                DIM_RATINGS: create_dataframe(spark, zip([1, 3]), "id bigint"),
            }
        )
