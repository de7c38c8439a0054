"""Context managers that temporarily override the Spark configuration and the library's size thresholds."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import SparkSession

from reelmart.operators import ordering, skew, sorting


@contextmanager
def override_spark_conf(
    spark: SparkSession, overrides: Mapping[str, str]
) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@contextmanager
def force_large_table_plans(spark: SparkSession) -> Iterator[None]:
    """Force large-table code paths on small inputs: no auto-broadcast joins, hot-key handling and many small slices."""
    with (
        override_spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
        patch.multiple(skew, SAMPLE_FRACTION=1.0, MIN_HOT_ROWS=3),
        patch.object(ordering, "SLICE_ROWS", 4),
        patch.object(sorting, "MIN_RANGE_ROWS", 2),
    ):
        yield
