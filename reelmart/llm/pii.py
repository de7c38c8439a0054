"""PII detection and redaction using gradient-boosted trees over candidate spans, in native Spark expressions.

High-recall regexes generate overlapping candidate spans. The trees score each candidate from its format and preceding
context, and a per-kind threshold, calibrated on a validation set, selects the spans to mask. Well-formed email and IP
addresses, card numbers with a valid checksum and international phone numbers are always masked.

The trees are compiled to an expression and candidates stay in their document's row, so inference needs no shuffle.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    desc,
    exists,
    explode,
    expr,
    get,
    greatest,
    lead,
    least,
    lit,
    map_from_arrays,
    pmod,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from reelmart.llm.boosting import fit_margin
from reelmart.llm.expressions import let, mask_spans, or_empty, prefix_scan
from reelmart.llm.pii_candidates import FEATURES, KINDS, find_candidates
from reelmart.llm.pii_examples import generate_synthetic_examples
from reelmart.storage.scratch import materialize


@dataclass(frozen=True)
class PiiModel:
    """A tree ensemble as SQL over the feature struct ``x``, and the minimum score for masking each PII kind."""

    margin: str
    thresholds: Mapping[str, float]


def fit_model(
    examples: DataFrame,
    miss_cost: float = 3.0,
    max_candidates: int = 100_000,
    num_trees: int = 10,
    max_depth: int = 6,
) -> PiiModel:
    """Train on texts labeled with (start, end, kind) ``spans``, using at most ``max_candidates`` candidates.

    A candidate is positive if it exactly matches a labeled span. A quarter of the texts is held out to calibrate the
    thresholds, with one false negative costing as much as ``miss_cost`` false positives.
    """
    candidate = col("found")
    is_positive = exists("spans", lambda span: _span_key(span) == _span_key(candidate))
    candidates = examples.select(
        "text", "spans", explode(find_candidates(or_empty("text"))).alias("found")
    ).select(
        xxhash64("text").alias("draw"),
        candidate["kind"].alias("kind_name"),
        coalesce(is_positive, lit(False)).cast("double").alias("label"),
        candidate["features"].alias("x"),
    )
    candidates = materialize(candidates.orderBy("draw", "x").limit(max_candidates))
    is_held_out = pmod("draw", lit(4)) == 0
    train_df = candidates.filter(~is_held_out).select("label", "x.*")
    if train_df.isEmpty():
        raise ValueError("The examples hold nothing that looks like personal data")
    margin = fit_margin(train_df, list(FEATURES), num_trees, max_depth)
    return PiiModel(
        margin,
        _calibrate_thresholds(
            candidates.filter(is_held_out).withColumn("score", expr(margin)), miss_cost
        ),
    )


def default_model(spark: SparkSession) -> PiiModel:
    """Train a model on synthetic examples. Training on labeled texts from the target corpus gives better results."""
    return fit_model(generate_synthetic_examples(spark))


def detect_pii(documents: DataFrame, model: PiiModel) -> DataFrame:
    """Add a ``pii`` column of (start, end, kind, is_certain, score) spans to mask, sorted by start.

    Offsets are in code points, and spans may overlap. Null text yields no spans. Rows are processed independently,
    so duplicate rows get the same spans.
    """
    score_sql = f"transform(array(found.features), x -> {model.margin})[0]"
    spans_sql = f"transform(pii, found -> struct(found.start, found.end, found.kind, found.is_certain, {score_sql} AS score))"
    thresholds = map_from_arrays(
        lit(KINDS), lit([model.thresholds.get(kind, 0.0) for kind in KINDS])
    )
    candidates_df = documents.withColumn("pii", find_candidates(or_empty("text")))
    return candidates_df.withColumn("pii", _select_spans(expr(spans_sql), thresholds))


def redact(documents: DataFrame, model: PiiModel) -> DataFrame:
    """Run ``detect_pii`` and replace each span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Texts without spans, including nulls, are unchanged.
    """
    return detect_pii(documents, model).withColumn(
        "text", mask_spans(col("text"), col("pii"))
    )


def _select_spans(scored_spans: Column, thresholds: Column) -> Column:
    """Keep all ``is_certain`` spans, plus spans the model accepts that are not contained in another accepted span."""

    def is_accepted(span: Column) -> Column:
        return span["score"] >= thresholds[span["kind"]]

    def with_sort_key(span: Column) -> Column:
        return struct(
            span["start"],
            -span["end"],
            span["kind"],
            ~span["is_certain"],
            span.alias("span"),
        )

    def drop_nested_spans(spans: Column, max_ends: Column) -> Column:
        def should_keep(span: Column, index: Column) -> Column:
            is_duplicate = _span_key(span).eqNullSafe(_span_key(get(spans, index - 1)))
            return span["is_certain"] | ~is_duplicate & (
                span["end"] > coalesce(get(max_ends, index - 1), lit(0))
            )

        return F.filter(spans, should_keep)

    def prune_spans(spans: Column) -> Column:
        ends = transform(spans, lambda span: when(is_accepted(span), span["end"]))
        return let(
            prefix_scan(ends, greatest),
            lambda max_ends: drop_nested_spans(spans, max_ends),
        )

    eligible_spans = F.filter(
        scored_spans, lambda span: span["is_certain"] | is_accepted(span)
    )
    return let(
        sort_array(transform(eligible_spans, with_sort_key))["span"], prune_spans
    )


def _span_key(span: Column) -> Column:
    return concat_ws(":", span["kind"], span["start"], span["end"])


def _calibrate_thresholds(
    validation_df: DataFrame, miss_cost: float
) -> dict[str, float]:
    """Return the minimum-cost threshold per kind, midway between the lowest score to mask and the next lower score."""
    gains = validation_df.groupBy("kind_name", "score").agg(
        expr(f"sum(if(label = 1, {miss_cost}D, -1)) AS gain")
    )
    window = Window.partitionBy("kind_name").orderBy(desc("score"))
    next_score = coalesce(lead("score").over(window), least(-col("score"), "score"))
    thresholds = gains.select(
        "kind_name",
        F.sum("gain").over(window).alias("gain"),
        ((col("score") + next_score) / 2).alias("threshold"),
    )
    best = (
        thresholds.filter("gain > 0")
        .groupBy("kind_name")
        .agg(F.max(struct("gain", "threshold"))["threshold"])
    )
    return dict(best.collect())
