"""Skew-resistant joins and aggregations for data with hot keys.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle and nothing
downstream relies on the join's partitioning. That excludes the most common case here, a join to an aggregate, so
hot keys are detected by sampling and then salted. Sampling affects only partitioning, never the result.

Table data never gets a broadcast hint. Spark automatically broadcasts a side that is under its threshold;
larger joins use a balanced shuffle.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    grouping,
    isnotnull,
    isnull,
    lag,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from reelmart.operators.sizes import (
    fits_broadcast,
    is_tiny,
    with_size_stats,
    get_shuffle_partitions,
)

SAMPLE_FRACTION = 0.01
MIN_HOT_ROWS = 2_000

_SALT = "_salt"
_SALT_BUCKET = "_share"


def find_hot_keys(
    df: DataFrame, column: str, key_fn: Callable[[str], Column] = col
) -> list:
    """Return the values of ``column``, including None, that would each fill at least half a shuffle partition.

    Keys are sorted by descending frequency and number at most twice the partition count. ``key_fn`` derives
    keys from the column and is applied only to the sample.
    """
    hot, _ = find_hot_and_duplicated_keys(df, column, key_fn)
    return hot


def find_hot_and_duplicated_keys(
    df: DataFrame,
    column: str,
    key_fn: Callable[[str], Column] = col,
    varying: Sequence[str] = (),
) -> tuple[list, list]:
    """Return the hot keys and, from the same sample, the subset that exact duplicates alone could make hot.

    Rows that differ in the ``varying`` columns are not duplicates. If none are given, any row may be a duplicate.
    """
    projected = df.select(column, *varying)
    if is_tiny(projected):
        return [], []
    num_partitions = get_shuffle_partitions(df.sparkSession)
    sample = projected.sample(SAMPLE_FRACTION, seed=0).select(
        key_fn(column).alias("key"), *varying
    )
    distinct_count = (count_distinct(*varying) if varying else lit(0)).alias("variants")
    key_counts = sample.rollup("key").agg(
        grouping("key").alias("is_total"), count("*").alias("size"), distinct_count
    )
    top_rows = key_counts.orderBy(desc("is_total"), desc("size")).take(
        2 * num_partitions + 1
    )
    if not top_rows:
        return [], []
    total_row, *key_rows = top_rows
    threshold = max(MIN_HOT_ROWS * SAMPLE_FRACTION, total_row.size / num_partitions / 2)
    hot_rows = [row for row in key_rows if row.size >= threshold]
    return [row.key for row in hot_rows], [
        row.key for row in hot_rows if row.size - row.variants >= threshold
    ]


def is_hot(key: str, hot: Sequence) -> Column:
    """Build a null-safe predicate for whether column ``key`` is in ``hot``. It never evaluates to null."""
    in_hot_keys = col(key).isin([value for value in hot if value is not None])
    return isnull(key) | in_hot_keys if None in hot else isnotnull(key) & in_hot_keys


def get_num_salt_buckets(df: DataFrame) -> int:
    """Return the number of salt buckets needed to spread the hottest keys about evenly over all shuffle partitions."""
    return 4 * get_shuffle_partitions(df.sparkSession)


def preaggregate_hot_keys(
    df: DataFrame, key: str, hot: Sequence, agg_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``agg_fn`` to rows with hot keys, leaving other rows unchanged.

    Windows and joins have no map-side aggregation, and a hash-based salt cannot separate exact duplicates. This
    collapses the duplicates first, at the cost of an extra shuffle for the hot rows only.
    """
    if not hot:
        return df
    return df.filter(~is_hot(key, hot)).unionByName(agg_fn(df.filter(is_hot(key, hot))))


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str | list[str],
    how: str = "inner",
    hot: Sequence | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting values of the first join key that are hot in ``df``.

    Hot rows are salted by row hash, which is stable across retries, and matching ``lookup`` rows are replicated.
    Exact duplicates get the same salt, so aggregate them first or add a position column. Detecting hot keys
    evaluates ``df``; if that is expensive, compute ``hot`` from its source table and pass it in.
    """
    join_keys = [on] if isinstance(on, str) else on
    if hot is None:
        hot = [] if fits_broadcast(lookup) else find_hot_keys(df, join_keys[0])
    if not hot or fits_broadcast(lookup):
        return df.join(lookup, join_keys, how)
    df, lookup = _add_salt(df, lookup, join_keys[0], hot)
    return df.join(lookup, [*join_keys, _SALT], how).drop(_SALT)


def distinct_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str,
    hot: Sequence | None = None,
    varying: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate ``df`` and join it as ``salted_join`` does, using one shuffle and one sort for both steps.

    Deduplicating hot keys up front takes a second pass over ``df``. If ``hot`` is omitted, set ``varying`` to
    columns that usually differ within a key, so that this pass runs only for heavily duplicated keys.
    """
    if fits_broadcast(lookup):
        return df.distinct().join(lookup, key, how)
    hot, duplicated_keys = (
        find_hot_and_duplicated_keys(df, key, varying=varying)
        if hot is None
        else (hot, hot)
    )
    if not hot:
        return _sorted_distinct(df, [key]).join(lookup, key, how)
    df, lookup = _add_salt(
        preaggregate_hot_keys(
            df, key, duplicated_keys, lambda hot_df: hot_df.distinct()
        ),
        lookup,
        key,
        hot,
    )
    return (
        _sorted_distinct(df, [key, _SALT]).join(lookup, [key, _SALT], how).drop(_SALT)
    )


def distinct_lookup(
    df: DataFrame, lookup: DataFrame, key: str, hot: Sequence | None = None
) -> DataFrame:
    """Inner join ``df`` to ``lookup``, drop the join key and deduplicate the result."""
    if hot is None:
        hot = [] if fits_broadcast(lookup) else find_hot_keys(df, key)
    return (
        salted_join(df.distinct() if hot else df, lookup, key, hot=hot)
        .drop(key)
        .distinct()
    )


def left_join_distinct(
    left: DataFrame, right: DataFrame, key: str, left_hot: Sequence, right_hot: Sequence
) -> DataFrame:
    """Compute ``left.join(right.distinct(), key, "left")``, handling hot keys on either side.

    Left rows are replicated only to salt buckets that contain right rows, which avoids spurious unmatched rows.
    """
    if not right_hot:
        return salted_join(left, _sorted_distinct(right, [key]), key, "left", left_hot)
    right = right.withColumn(_SALT_BUCKET, _salt(right, key, right_hot))
    salt_buckets = (
        right.filter(is_hot(key, right_hot)).select(key, _SALT_BUCKET).distinct()
    )
    left = salted_join(
        left, with_size_stats(salt_buckets), key, "left", left_hot
    ).fillna({_SALT_BUCKET: 0})
    right = _sorted_distinct(
        preaggregate_hot_keys(right, key, right_hot, lambda hot_df: hot_df.distinct()),
        [key, _SALT_BUCKET],
    )
    left_only_hot = [value for value in left_hot if value not in right_hot]
    return salted_join(left, right, [key, _SALT_BUCKET], "left", left_only_hot).drop(
        _SALT_BUCKET
    )


def _sorted_distinct(df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Deduplicate rows. Unlike ``distinct``, this leaves them partitioned and sorted for a join on ``join_keys``."""
    value_cols = [column for column in df.columns if column not in join_keys]
    if not value_cols:
        return df.distinct()
    values = struct(*value_cols)
    is_duplicate = values.eqNullSafe(
        lag(values).over(Window.partitionBy(*join_keys).orderBy(*value_cols))
    )
    return (
        df.withColumn("_repeats", is_duplicate).filter("NOT _repeats").drop("_repeats")
    )


def _add_salt(
    df: DataFrame, lookup: DataFrame, key: str, hot: Sequence
) -> tuple[DataFrame, DataFrame]:
    return (
        df.withColumn(_SALT, _salt(df, key, hot)),
        lookup.withColumn(
            _SALT, explode(sequence(lit(0), _salt_buckets_for_key(df, key, hot) - 1))
        ),
    )


def _salt(df: DataFrame, key: str, hot: Sequence) -> Column:
    bucket = pmod(xxhash64(*df.columns), _salt_buckets_for_key(df, key, hot)).cast(
        "int"
    )
    return when(is_hot(key, hot), bucket).otherwise(0)


def _salt_buckets_for_key(df: DataFrame, key: str, hot: Sequence) -> Column:
    """Scale ``get_num_salt_buckets`` down by key rank, since the n-th hottest key has at most 1/n of the rows."""
    tiers, rank = [], 1
    while rank <= len(hot):
        tiers.append(
            when(
                is_hot(key, hot[rank - 1 : 4 * rank - 1]),
                max(get_num_salt_buckets(df) // rank, 2),
            )
        )
        rank *= 4
    return coalesce(*tiers, lit(1))
