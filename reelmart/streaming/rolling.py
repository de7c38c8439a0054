"""Upsert a micro-batch into a large keyed table."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from reelmart.operators.merge import classify_changes
from reelmart.storage.ranges import FILE, RangedTable
from reelmart.storage.scratch import materialize
from reelmart.storage.store import Snapshot


def upsert_changes(
    table: RangedTable,
    changes_df: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> Snapshot:
    """Merge changes into the existing rows by key and return the written snapshot for the caller to publish.

    ``changes_df`` must be materialized and have one row per key. ``merge_fn`` reduces rows to one per key and must
    be commutative and associative.
    """
    existing_df = materialize(
        table.near(changes_df).join(changes_df, table.key, "left_semi")
    )
    merged_df = merge_fn(existing_df.drop(FILE).unionByName(changes_df))
    return table.upsert(
        materialize(classify_changes(existing_df, merged_df, [table.key]))
    )
