"""Estimate DataFrame sizes and compare them with the session's broadcast threshold."""

from pyspark.sql import DataFrame, SparkSession

from reelmart.storage.scratch import materialize

# Skew is negligible in a DataFrame smaller than this fraction of the broadcast threshold.
TINY_BROADCAST_FRACTION = 0.05


def get_broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes. It is negative where broadcasts are turned off."""
    return spark._jconf.autoBroadcastJoinThreshold()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough for Spark to broadcast automatically in a join."""
    return _estimate_size_bytes(df) <= get_broadcast_threshold(df.sparkSession)


def is_tiny(df: DataFrame) -> bool:
    return (
        _estimate_size_bytes(df)
        <= get_broadcast_threshold(df.sparkSession) * TINY_BROADCAST_FRACTION
    )


def with_size_stats(df: DataFrame) -> DataFrame:
    """Materialize a likely small result to get accurate size statistics, unless it is already broadcastable.

    Spark would otherwise estimate it to be as large as its input and needlessly shuffle the other side of a join.
    """
    return df if fits_broadcast(df) else materialize(df)


def _estimate_size_bytes(df: DataFrame) -> int:
    """Return the size estimate shown by ``explain("cost")`` without running a job. PySpark has no public API for it."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
