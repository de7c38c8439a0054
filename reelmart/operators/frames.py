"""General-purpose DataFrame helpers."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit

_FLOAT_TYPES = ("double", "float")


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` lets the optimiser prune joins and unions that use it."""
    return spark.createDataFrame([], schema).limit(0)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a ``label_col`` column with the name of each row's source."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def create_labels_df(
    spark: SparkSession, label_col: str, names: Iterable[str]
) -> DataFrame:
    """Create a DataFrame with one row per name, used to ensure that summaries include empty tables."""
    return spark.range(1, numPartitions=1).select(
        explode(lit(list(names))).alias(label_col)
    )


def count_rows(label_col: str, dfs: Mapping[str, DataFrame], count: str) -> DataFrame:
    """Return one row per DataFrame, with its name in ``label_col`` and its row count in ``count``."""
    spark = next(iter(dfs.values())).sparkSession
    labelled = union_with_label(
        label_col, {name: df.selectExpr("true AS present") for name, df in dfs.items()}
    )
    return (
        union_all([labelled, create_labels_df(spark, label_col, dfs)])
        .groupBy(label_col)
        .agg(F.count("present").alias(count))
    )


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column.

    The data uses NaN for missing values, but Spark sorts it above every number and propagates it through sums.
    """
    replacements = {
        column: expr(f"nanvl(`{column}`, NULL)")
        for column, dtype in df.dtypes
        if dtype in _FLOAT_TYPES
    }
    return df.withColumns(replacements) if replacements else df


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimals to double for downstream consumers. Apply last to keep monetary sums and comparisons exact."""
    return df.selectExpr(
        *(
            (
                f"double(`{column}`) AS `{column}`"
                if dtype.startswith("decimal")
                else f"`{column}`"
            )
            for column, dtype in df.dtypes
        )
    )
