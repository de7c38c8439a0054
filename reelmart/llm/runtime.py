"""Helpers for running Arrow UDFs with bounded memory and freeing disk space between job steps."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, make_valid_utf8, octet_length

from reelmart.llm.expressions import or_empty
from reelmart.storage.scratch import materialize
from reelmart.storage.shipping import ship_package

# NumPy processing needs about 20 times the size of a text batch in memory.
BATCH_BYTES = 4 << 20

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SHORT_OFFSETS = {pa.large_string(): pa.string(), pa.large_binary(): pa.binary()}

BatchFunction = Callable[[pa.Array], pa.Array]


def map_text_batches(
    spark: SparkSession,
    func: BatchFunction,
    return_type: str,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply ``map_batches`` to the ``text`` column, replacing invalid UTF-8 with U+FFFD."""
    return map_batches(
        spark, func, return_type, make_valid_utf8(or_empty("text")), batch_bytes
    )


def map_batches(
    spark: SparkSession,
    func: BatchFunction,
    return_type: str,
    column: Column,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply ``func`` to a string or binary column as an Arrow UDF, in batches of about ``batch_bytes``."""
    ship_package(spark)

    @arrow_udf(return_type)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            arrow_type = _SHORT_OFFSETS.get(batch.type, batch.type)
            yield from (
                func(batch[row_slice].cast(arrow_type))
                for row_slice in bounded_slices(batch, batch_bytes)
            )
        release_memory()

    # The UDF is deterministic, but marking it nondeterministic stops Spark from recomputing it for each reference.
    return apply.asNondeterministic()(column)


def bounded_slices(texts: pa.Array, batch_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Split rows into contiguous slices that exceed ``batch_bytes`` by at most one text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    _, starts = np.unique((np.cumsum(sizes) - sizes) // batch_bytes, return_index=True)
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def release_memory() -> None:
    """Release unused Arrow memory. Workers are reused across tasks and would otherwise retain their peak allocation."""
    pa.default_memory_pool().release_unused()


def total_text_bytes(documents: DataFrame) -> int:
    """Return the total size of ``text`` in bytes, which operators use to split work into bounded-size partitions."""
    return documents.agg(F.sum(octet_length("text"))).first()[0] or 0


def materialize_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and have Spark delete its shuffle files without waiting for garbage collection."""
    conf = df.sparkSession.conf
    if conf.get(_SHUFFLE_CLEANUP_CONF, None) is not None:
        return materialize(df)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.unset(_SHUFFLE_CLEANUP_CONF)
