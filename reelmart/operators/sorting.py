"""Compute global ranks and lead values over sorted data with a single shuffle and no join.

Range boundaries are sampled once and embedded as literals. Each pass can then assign rows to ranges without a
shuffle, and only one value per range needs to be shared across partitions.
"""

from collections.abc import Mapping, Sequence
from math import ceil

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    expr,
    from_json,
    get,
    lead,
    lit,
    struct,
    when,
)

from reelmart.operators.sizes import get_shuffle_partitions

MIN_RANGE_ROWS = 1 << 16

_SAMPLES_PER_RANGE = 50
_RANGE = "_range"


def array_literal(json_items: Sequence[str], kind: str) -> Column:
    """Build a single array constant from JSON-encoded items. ``lit`` would create one expression per item."""
    return from_json(lit(f"[{','.join(json_items)}]"), f"array<{kind}>")


def count_at_most(bounds: Column, count: int, key: Column) -> Column:
    """Count the elements <= ``key`` by binary search in ``bounds``, an ascending array of length ``count``."""
    if not count:
        return lit(0)
    steps = lit([1 << power for power in reversed(range(count.bit_length()))])
    return aggregate(
        steps,
        lit(0),
        lambda acc, step: acc
        + when(get(bounds, acc + step - 1) <= key, step).otherwise(0),
    )


class TotalOrder:
    """A global ascending sort of ``df`` by the ``key`` columns, which must uniquely identify each row.

    The key columns are scanned up to three times before the shuffle, so ``df`` should be read directly from a table.
    """

    def __init__(self, df: DataFrame, key: Sequence[str]):
        self._rows, self._key = df, list(key)
        row_count = df.count()
        num_ranges = min(
            ceil(row_count / MIN_RANGE_ROWS), get_shuffle_partitions(df.sparkSession)
        )
        self._bounds: list[str] = []
        if num_ranges > 1:
            sample = df.select(struct(*key).alias("key")).sample(
                min(num_ranges * _SAMPLES_PER_RANGE / row_count, 1.0), 0
            )
            (keys,) = sample.agg(
                expr("transform(sort_array(collect_list(key)), key -> to_json(key))")
            ).first()
            self._bounds = list(
                dict.fromkeys(
                    keys[i * len(keys) // num_ranges] for i in range(1, num_ranges)
                )
            )

    def with_columns(self, columns: Mapping[str, Column]) -> DataFrame:
        """Return the globally sorted rows, adding ``columns`` built from ``ranks`` and ``following``."""
        partitioned = self._rows.withColumn(
            _RANGE, self._range(self._key)
        ).repartitionById(len(self._bounds) + 1, _RANGE)
        return (
            partitioned.withColumns(dict(columns))
            .sortWithinPartitions(_RANGE, *self._key)
            .drop(_RANGE)
        )

    def ranks(self, *prefix_lengths: int) -> list[Column]:
        """Return a global bigint ``rank()`` for each prefix length, ordered by that many leading key columns."""
        prefixes = [self._key[:length] for length in prefix_lengths]
        local_ranks = [
            F.rank().over(Window.partitionBy(_RANGE).orderBy(*prefix)).cast("bigint")
            for prefix in prefixes
        ]
        if not self._bounds:
            return local_ranks
        counts = np.array(
            self._rows.groupBy(*map(self._range, [self._key, *prefixes]))
            .count()
            .collect(),
            np.int64,
        )

        def range_offset(col_index: int) -> Column:
            sizes = np.bincount(
                counts[:, col_index], counts[:, -1], len(self._bounds) + 1
            ).astype(np.int64)
            return array_literal(list(map(str, np.cumsum(sizes) - sizes)), "bigint")[
                col(_RANGE)
            ]

        # A range's first row is its lower bound. Rows tied with it may also tie with rows in earlier ranges.
        return [
            when(rank == 1, range_offset(n)).otherwise(range_offset(0)) + rank
            for n, rank in enumerate(local_ranks, 1)
        ]

    def following(self) -> Column:
        """Return the next row's key as a struct, or null if there is none. A range's last row uses the next bound."""
        local_lead = lead(struct(*self._key)).over(
            Window.partitionBy(_RANGE).orderBy(*self._key)
        )
        return coalesce(local_lead, get(self._bounds_of(self._key), col(_RANGE)))

    def _range(self, prefix: Sequence[str]) -> Column:
        return count_at_most(
            self._bounds_of(prefix), len(self._bounds), struct(*prefix)
        )

    def _bounds_of(self, prefix: Sequence[str]) -> Column:
        dtypes = dict(self._rows.dtypes)
        return array_literal(
            self._bounds,
            f"struct<{', '.join(f'{column}: {dtypes[column]}' for column in prefix)}>",
        )
