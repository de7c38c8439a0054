"""Deduplicate by key, using an explicit ordering to choose which row to keep.

These functions use aggregations rather than windows: each task reduces a key to one row before the shuffle, so
hot keys do not cause skew. Nulls sort first. The remaining columns break ties, so the result is deterministic
regardless of partitioning or retries.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, in ascending order of ``order_cols``."""
    return _one_per_key(df, key_cols, order_cols, F.min)


def last_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, in ascending order of ``order_cols``."""
    return _one_per_key(df, key_cols, order_cols, F.max)


def _one_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    agg_fn: Callable[[Column], Column],
) -> DataFrame:
    sort_cols = [
        *order_cols,
        *(column for column in df.columns if column not in (*key_cols, *order_cols)),
    ]
    if not sort_cols:
        return df.distinct()
    deduplicated = df.groupBy(*key_cols).agg(
        agg_fn(struct(*sort_cols)).alias("_chosen")
    )
    return deduplicated.selectExpr(
        *(
            column if column in key_cols else f"_chosen.{column}"
            for column in df.columns
        )
    )
