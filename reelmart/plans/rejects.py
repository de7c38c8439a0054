"""Movie records rejected during cleaning, and their rejection reasons."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, first, inline, lag

from reelmart.functions.numbers import percent
from reelmart.functions.text import non_empty
from reelmart.operators.frames import union_all
from reelmart.plans.cleaning import (
    STANDARD_RULES,
    CleaningRules,
    enrich_movies,
    keep_first_record,
    parse_movies,
)
from reelmart.schemas import AMOUNTS
from reelmart.sources.delivery import Delivery

# The cleaning steps in order, each named after its rejection reason.
STEPS = (
    "invalid_id",
    "duplicate_id",
    "missing_title",
    "duplicate_title",
    "missing_date",
    "zero_money",
    "below_threshold",
)
_STEP_NUMBERS = {step: number for number, step in enumerate(("delivered", *STEPS))}


def rejected_movies(
    delivery: Delivery, rules: CleaningRules = STANDARD_RULES
) -> DataFrame:
    """Return each rejected raw record with the first cleaning step that drops it.

    The join key is ``line_no``, which is unique, rather than id or title, which many records can share.
    """
    records = parse_movies(delivery.movies.withColumn("raw_id", non_empty("id")))
    first_per_id = records.groupBy("id").agg(F.min("line_no").alias("line_no"))
    enriched = enrich_movies(delivery, rules).selectExpr(
        "line_no", "true AS first_of_title", "flaw"
    )
    reason_expr = """CASE WHEN id IS NULL THEN 'invalid_id'
                     WHEN first_of_id IS NULL THEN 'duplicate_id'
                     WHEN title IS NULL THEN 'missing_title'
                     WHEN first_of_title IS NULL THEN 'duplicate_title'
                     ELSE flaw END AS reason"""
    return (
        records.join(
            first_per_id.selectExpr("line_no", "true AS first_of_id"), "line_no", "left"
        )
        .join(enriched, "line_no", "left")
        .selectExpr("line_no", "raw_id", "title", reason_expr)
        .filter("reason IS NOT NULL")
    )


def cleaning_funnel(
    delivery: Delivery, rules: CleaningRules = STANDARD_RULES
) -> DataFrame:
    """Count the input, removed and output rows of each cleaning step, without tracking individual rows."""
    records = parse_movies(delivery.movies).selectExpr(
        "line_no", "id", "title IS NOT NULL AS titled"
    )
    step_counts = union_all(
        [
            _count_passing_rows(records, delivered="true", invalid_id="id IS NOT NULL"),
            _count_passing_rows(
                keep_first_record(records, "id"),
                duplicate_id="true",
                missing_title="titled",
            ),
            _count_passing_rows(
                enrich_movies(delivery, rules),
                duplicate_title="true",
                missing_date="flaw IS NULL OR flaw IN ('zero_money', 'below_threshold')",
                zero_money="flaw IS NULL OR flaw = 'below_threshold'",
                below_threshold="flaw IS NULL",
            ),
        ]
    )
    window = Window.orderBy("step_no")
    window_exprs = {
        "rows_in": lag("rows_out").over(window),
        "delivered": first("rows_out").over(window),
    }
    return (
        step_counts.withColumns(window_exprs)
        .filter("step <> 'delivered'")
        .select(
            "step_no",
            "step",
            "rows_in",
            expr("rows_in - rows_out AS rows_removed"),
            "rows_out",
            percent("rows_out", "delivered").alias("remaining_pct"),
        )
    )


def implausible_amounts(
    delivery: Delivery, rules: CleaningRules = STANDARD_RULES
) -> DataFrame:
    """Return each budget or revenue below ``rules.min_amount`` for movies that pass all other checks."""
    movies = enrich_movies(delivery, rules).filter("flaw = 'below_threshold'")
    amounts = movies.unpivot(["id", "title"], list(AMOUNTS), "measure", "amount")
    return amounts.filter(col("amount") < rules.min_amount)


def _count_passing_rows(df: DataFrame, **pass_conditions: str) -> DataFrame:
    """Return (step_no, step, rows_out) for each step, counting the rows of ``df`` that meet its SQL condition."""
    counts = (
        expr(
            f"struct({_STEP_NUMBERS[step]} AS step_no, '{step}' AS step, count_if({condition}) AS rows_out)"
        )
        for step, condition in pass_conditions.items()
    )
    return df.agg(array(*counts).alias("steps")).select(inline("steps"))
