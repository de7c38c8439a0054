"""Merge source rows into a stored target table. Merges are idempotent and never delete rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when

from reelmart.operators.ordering import with_row_number
from reelmart.operators.sizes import fits_broadcast

# Merge outcome per row: 'inserted', 'updated', 'unchanged' (source equals target) or 'kept' (target row untouched).
ACTION = "action"


def join_with_stored(
    target: DataFrame, source: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Left join ``source`` to ``target``. Both have one row per key, so the join cannot be skewed."""
    if _is_small_change(target, source):
        target = target.join(source, list(key_cols), "left_semi")
    return source.join(target, list(key_cols), "left")


def classify_changes(
    target: DataFrame, source: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return each source row with the ACTION a full-row upsert would take, plus any target-only columns."""
    values = struct(*(column for column in source.columns if column not in key_cols))
    target_only_cols = [
        column for column in target.columns if column not in source.columns
    ]
    existing = target.select(*key_cols, values.alias("old"), *target_only_cols)
    action = (
        when(isnull("old"), "inserted")
        .when(col("old") == values, "unchanged")
        .otherwise("updated")
    )
    return join_with_stored(existing, source, key_cols).select(
        *source.columns, action.alias(ACTION), *target_only_cols
    )


def find_new_rows(
    target: DataFrame, source: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the source rows whose key is not in ``target``, for appending to an insert-only table."""
    if _is_small_change(target, source):
        target = target.join(source, key_cols[0], "left_semi")
    # Force a sort-merge join: keys compress so well that Spark would broadcast millions of rows based on file size.
    return source.join(target.hint("merge"), list(key_cols), "left_anti").select(
        *target.columns
    )


def build_new_dimension_rows(
    target: DataFrame, source: DataFrame, key_col: str, name_col: str
) -> DataFrame:
    """Return a (key, name) row for each source name missing from the target dimension.

    Surrogate keys are assigned in code point order of the names, starting after the current maximum key.
    Existing keys are never reused or changed, so references to the dimension stay valid.
    """
    new_names = (
        source.select(name_col)
        .dropna()
        .distinct()
        .join(target.select(name_col).distinct(), name_col, "left_anti")
    )
    max_key = target.agg(coalesce(F.max(key_col), lit(0))).scalar()
    return with_row_number(new_names, key_col, [name_col]).select(
        (col(key_col) + max_key).alias(key_col), name_col
    )


def get_min_key_per_name(
    dimension: DataFrame, key_col: str, name_col: str
) -> DataFrame:
    """Map each name to its dimension key, using the minimum key for duplicate names."""
    return dimension.groupBy(name_col).agg(F.min(key_col).alias(key_col))


def _is_small_change(target: DataFrame, source: DataFrame) -> bool:
    """Return whether only ``source`` is broadcastable, so a semi join can prefilter ``target`` before the shuffle."""
    return not fits_broadcast(target) and fits_broadcast(source)
