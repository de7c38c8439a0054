"""Descriptive statistics: moments, approximate quartiles and exact box plots."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    expr,
    inline,
    percentile_approx,
    struct,
)

from reelmart.operators.frames import union_with_label
from reelmart.operators.ordering import cumulative_value_counts

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
# The rank error of an approximate quartile is at most the number of values divided by this accuracy.
SKETCH_ACCURACY = 2_000


def approx_quartiles(column: Column | str) -> Column:
    """Aggregate ``column`` into an array of its three approximate quartiles, without interpolation."""
    return percentile_approx(column, list(QUARTILES.values()), SKETCH_ACCURACY)


def describe(
    df: DataFrame, measures: Sequence[str], quartiles: bool = False
) -> DataFrame:
    """Compute count, mean, sample standard deviation, min and max per measure in one pass, ignoring nulls.

    Unlike ``DataFrame.describe``, the statistics are numeric. ``quartiles`` adds an array column of that name.
    """

    def build_stats_struct(measure: str) -> Column:
        value_expr = f"double({measure})"
        fields = [
            expr(f"'{measure}' AS measure"),
            expr(f"count({measure}) AS num_values"),
            expr(f"avg({value_expr}) AS mean_value"),
            expr(f"stddev_samp({value_expr}) AS stddev_value"),
            expr(f"min({value_expr}) AS min_value"),
            expr(f"max({value_expr}) AS max_value"),
        ]
        if quartiles:
            fields.append(approx_quartiles(expr(value_expr)).alias("quartiles"))
        return struct(*fields)

    return df.agg(array(*map(build_stats_struct, measures)).alias("figures")).select(
        inline("figures")
    )


def summarize(df: DataFrame) -> DataFrame:
    """Run ``describe`` on every column, adding approximate quartiles as ``p25``, ``p50`` and ``p75``."""
    quartile_exprs = (
        f"quartiles[{i}] AS p{round(100 * probability)}"
        for i, probability in enumerate(QUARTILES.values())
    )
    stats = describe(df, df.columns, quartiles=True)
    return stats.selectExpr(
        "* EXCEPT (max_value, quartiles)", *quartile_exprs, "max_value"
    )


def compute_box_plot_stats(
    label_col: str, dfs: Mapping[str, DataFrame], measures: Sequence[str]
) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts per DataFrame and measure, with fences at 1.5 * IQR.

    Spark's exact ``percentile`` holds all distinct values in one task's memory. This instead counts and sorts
    them across the cluster, then selects each quartile by position. Decimals stay exact throughout.
    """
    group_cols = [label_col, "measure"]
    unpivoted = union_with_label(label_col, dfs).unpivot(
        label_col, list(measures), "measure", "value"
    )
    counts = cumulative_value_counts(
        unpivoted.filter("value IS NOT NULL"), "value", group_cols
    )
    quartiles = counts.groupBy(*group_cols, col("group_rows").alias("num_values")).agg(
        *(_quantile(probability).alias(name) for name, probability in QUARTILES.items())
    )
    within_fences = "value BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)"
    return (
        # Safe to broadcast: there is one row per DataFrame and measure, regardless of input size.
        counts.join(broadcast(quartiles), group_cols)
        .groupBy(*quartiles.columns)
        .agg(
            expr(f"min(if({within_fences}, value, NULL)) AS whisker_low"),
            expr(f"max(if({within_fences}, value, NULL)) AS whisker_high"),
            expr(f"sum(if({within_fences}, 0, row_count)) AS num_outliers"),
        )
    )


def _quantile(probability: float) -> Column:
    """Aggregate the output of ``cumulative_value_counts`` into a linearly interpolated quantile."""
    position = f"({probability}BD * (group_rows - 1))"
    lower = f"max(value) FILTER (WHERE rows_before <= floor({position}))"
    upper = f"max(value) FILTER (WHERE rows_before <= ceil({position}))"
    return expr(
        f"{lower} + ({upper} - {lower}) * CAST({position} % 1 AS decimal(2, 2))"
    )
