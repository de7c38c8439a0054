"""Distributed row numbers, cumulative counts and lags for windows too large for one task.

A window sends each group to a single task, or the whole table if it has no partition clause. This module splits
the sorted rows into contiguous *slices* that are processed in parallel. Only one summary row per slice and group
goes through a group-wide window, which gives each slice its offset or preceding row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    lag,
    max_by,
    monotonically_increasing_id,
    row_number,
    struct,
)

from reelmart.operators.sizes import with_size_stats
from reelmart.storage.scratch import materialize

SLICE = "_slice"
ORDINAL = "_ordinal"
# Must be a power of two so that no slice spans two partitions.
SLICE_ROWS = 1 << 15

Order = Sequence[Column | str]


def sort_into_slices(df: DataFrame, order: Order) -> DataFrame:
    """Add ORDINAL, which increases with ``order``, and SLICE, which identifies runs of consecutive ordinals.

    Range partitioning uses the full sort key, so ties in the leading columns do not cause skew.
    Spark resamples the range boundaries on each evaluation, so the result is materialized to keep it stable.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed = materialize(sorted_df.withColumn(ORDINAL, monotonically_increasing_id()))
    return indexed.withColumn(SLICE, expr(f"{ORDINAL} div {SLICE_ROWS}"))


def with_row_number(
    df: DataFrame, name: str, order: Order, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add a bigint ``row_number()`` column. ``order`` must have no ties, and ``group_cols`` must be non-null."""
    return number_sliced_rows(
        sort_into_slices(df, [*group_cols, *order]), name, group_cols
    )


def number_sliced_rows(
    sliced: DataFrame, name: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Number rows from 1 by SLICE and ORDINAL. Each group's rows must be consecutive within a slice."""
    slice_stats = sliced.groupBy(*group_cols, SLICE).agg(
        F.count("*").alias("_rows"), F.min(ORDINAL).alias("_first")
    )
    shift = _slice_offset(group_cols) - col("_first") + 1
    joined = sliced.join(
        with_size_stats(slice_stats.select(*group_cols, SLICE, shift.alias("_shift"))),
        [*group_cols, SLICE],
    )
    output_cols = [
        column for column in sliced.columns if column not in (SLICE, ORDINAL)
    ]
    return joined.selectExpr(*output_cols, f"{ORDINAL} + _shift AS {name}")


def cumulative_value_counts(
    df: DataFrame, value_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return ``row_count``, cumulative ``rows_before`` and total ``group_rows`` per group and distinct value.

    Null values sort first. ``group_cols`` must be non-null.
    """
    counts = df.groupBy(*group_cols, value_col).agg(F.count("*").alias("row_count"))
    sliced = sort_into_slices(counts, [*group_cols, value_col])
    slice_stats = sliced.groupBy(*group_cols, SLICE).agg(
        F.sum("row_count").alias("_rows")
    )
    offsets = slice_stats.select(
        *group_cols,
        SLICE,
        _slice_offset(group_cols).alias("_offset"),
        F.sum("_rows").over(Window.partitionBy(*group_cols)).alias("group_rows"),
    )
    slice_window = (
        Window.partitionBy(*group_cols, SLICE)
        .orderBy(ORDINAL)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    rows_before = F.sum("row_count").over(slice_window) + expr("_offset - row_count")
    return sliced.join(offsets, [*group_cols, SLICE]).select(
        *group_cols,
        value_col,
        "row_count",
        rows_before.alias("rows_before"),
        "group_rows",
    )


def with_lag(
    sliced: DataFrame,
    name: str,
    value_cols: Sequence[str],
    order: str,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add struct column ``name`` with the previous row's ``value_cols``, or null for the first row of a group.

    SLICE must be non-decreasing in ``order``. It may be null for all rows of a group that needs no slicing.
    """
    # A struct is never null itself, which distinguishes "no previous row in this slice" from a row of nulls.
    local_lag = lag(struct(*value_cols)).over(
        Window.partitionBy(*group_cols, SLICE).orderBy(order)
    )
    last_row = struct(*(max_by(column, order).alias(column) for column in value_cols))
    slice_ends = (
        sliced.filter(isnotnull(SLICE))
        .groupBy(*group_cols, SLICE)
        .agg(last_row.alias("_edge"))
    )
    cross_slice_lag = lag("_edge").over(Window.partitionBy(*group_cols).orderBy(SLICE))
    return (
        sliced.withColumn(name, local_lag)
        .join(
            with_size_stats(
                slice_ends.select(*group_cols, SLICE, cross_slice_lag.alias("_across"))
            ),
            [*group_cols, SLICE],
            "left",
        )
        .withColumn(name, coalesce(name, "_across"))
        .drop("_across")
    )


def top_n_per_group(
    df: DataFrame, name: str, order: Order, group_cols: Sequence[str], count: int
) -> DataFrame:
    """Return the first ``count`` rows of each group, with their row number in column ``name``.

    Spark applies the limit in each task before the shuffle, so the window never processes a whole group.
    """
    numbered = df.withColumn(
        name, row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    )
    return numbered.filter(col(name) <= count).withColumn(
        name, col(name).cast("bigint")
    )


def top_n(df: DataFrame, name: str, order: Order, count: int) -> DataFrame:
    """Return the first ``count`` rows with a leading row number column. The limit is applied before the window."""
    top_rows = df.orderBy(*order).limit(count)
    return top_rows.select(row_number().over(Window.orderBy(*order)).alias(name), "*")


def _slice_offset(group_cols: Sequence[str]) -> Column:
    return F.sum("_rows").over(Window.partitionBy(*group_cols).orderBy(SLICE)) - col(
        "_rows"
    )
