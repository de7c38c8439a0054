"""Document quality filtering with short-circuit rule evaluation, in native Spark expressions.

A document is rejected by the first rule it fails, and later rules are skipped. Expected cost is lowest when rules run
in descending order of rejection rate per unit cost, so both are profiled on a sample. Sampling affects only rule
order: every document is evaluated, and the pass/fail result is the same in any order.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from time import perf_counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    get,
    isnull,
    least,
    length,
    lit,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from reelmart.llm.expressions import WORD, count_characters, let, or_empty, total, words

log = logging.getLogger(__name__)

REPEAT_WINDOW = 5
SAMPLE_ROWS = 1000

# Rule timings on the sample are too noisy to compare below this duration.
_MIN_SECONDS = 0.001


def _count_duplicate_lines(text: Column) -> Column:
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    return let(non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines)))


def _count_repeated_words(text: Column) -> Column:
    def build_ngrams(tokens: Column, combine: Callable[..., Column]) -> Column:
        starts = when(
            size(tokens) > REPEAT_WINDOW, sequence(lit(0), size(tokens) - REPEAT_WINDOW)
        )
        return transform(
            starts,
            lambda start: combine(
                *(tokens[start + offset] for offset in range(REPEAT_WINDOW))
            ),
        )

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            matches_prev, matches_next = (
                get(sorted_entries, index + offset)["window"] == entry["window"]
                for offset in (-1, 1)
            )
            return matches_prev | matches_next

        return sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        gaps = transform(starts, lambda start, index: start - get(starts, index - 1))
        return total(transform(gaps, lambda gap: least(gap, lit(REPEAT_WINDOW))))

    def count_repeated(tokens: Column) -> Column:
        # Most texts have no duplicate n-grams, and checking hashes is much cheaper than sorting the n-gram strings.
        may_repeat = (
            size(array_distinct(build_ngrams(tokens, xxhash64)))
            <= size(tokens) - REPEAT_WINDOW
        )
        ngrams = build_ngrams(tokens, partial(concat_ws, " "))
        entries = transform(
            ngrams,
            lambda ngram, start: struct(ngram.alias("window"), start.alias("start")),
        )
        return coalesce(
            when(
                may_repeat,
                let(
                    let(sort_array(entries), find_duplicate_starts), count_covered_words
                ),
            ),
            lit(0),
        )

    return let(words(text), count_repeated)


# Text quality signals available to rules.
SIGNALS: Mapping[str, Callable[[Column], Column]] = {
    "n_words": lambda text: size(words(text)),
    # Total length of all words, in code points.
    "word_chars": lambda text: length(
        regexp_replace(replace(text, lit(" ")), r"[\x09-\x0D]", "")
    ),
    "n_symbols": lambda text: count_characters(text, "[#*$%&|<>]"),
    "n_digits": lambda text: count_characters(text, "[0-9]"),
    "n_capitals": lambda text: count_characters(text, r"\p{Lu}"),
    # Non-blank lines that duplicate an earlier line.
    "n_dup_lines": _count_duplicate_lines,
    # Words covered by n-grams that occur more than once, including the first occurrence.
    "n_repeat_words": _count_repeated_words,
}


@dataclass(frozen=True)
class Rule:
    """A quality rule whose ``rejects`` predicate takes one column per name in ``signals``, in order."""

    name: str
    signals: tuple[str, ...]
    rejects: Callable[..., Column]


@dataclass(frozen=True)
class RuleProfile:
    rule: Rule
    rejected_share: float
    seconds: float


def make_ratio_rule(
    name: str, numerator: str, denominator: str, max_percent: int
) -> Rule:
    """Build a rule that rejects texts whose ``numerator`` signal exceeds ``max_percent`` percent of ``denominator``."""
    return Rule(
        name,
        (numerator, denominator),
        lambda num, denom: 100 * num > max_percent * denom,
    )


TOO_SHORT = Rule("too_short", ("n_words",), lambda n_words: n_words < 10)
REPETITIVE = make_ratio_rule("repetitive", "n_repeat_words", "n_words", 20)
RULES = (
    TOO_SHORT,
    REPETITIVE,
    make_ratio_rule("symbols", "n_symbols", "n_words", 25),
    make_ratio_rule("shouting", "n_capitals", "word_chars", 40),
    make_ratio_rule("numbers", "n_digits", "word_chars", 50),
    make_ratio_rule("repeated_lines", "n_dup_lines", "n_words", 15),
    Rule(
        "loose_letters",
        ("word_chars", "n_words"),
        lambda word_chars, n_words: word_chars < 2 * n_words,
    ),
)


def evaluate_rules(
    documents: DataFrame, rules: Sequence[Rule] = RULES, report: Sequence[str] = ()
) -> DataFrame:
    """Add the signals named in ``report``, and ``rejected_by``: the failed rule's name, or null if all rules pass.

    If a text fails several rules, the first one evaluated is reported. All signals are 0 for null and empty texts.
    Rows are evaluated independently, so duplicate rows get the same result.
    """
    ordered_rules = [
        profile.rule for profile in profile_rules(documents, rules, report)
    ]
    return _with_signals(documents, report).withColumn(
        "rejected_by", first_failed_rule(ordered_rules, report)
    )


def filter_by_rules(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return the rows that pass all rules, unchanged."""
    return documents.filter(
        first_failed_rule(
            [profile.rule for profile in profile_rules(documents, rules)]
        ).isNull()
    )


def profile_rules(
    documents: DataFrame,
    rules: Sequence[Rule],
    precomputed: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> list[RuleProfile]:
    """Profile each rule separately on about ``sample_rows`` texts and sort by rejections per second, descending.

    The ``precomputed`` signals are cached with the sample, so they do not count toward a rule's cost.
    """
    fraction = min(sample_rows / max(documents.count(), 1), 1.0)
    # Use few partitions so that timings reflect rule cost rather than task scheduling overhead.
    sample = _with_signals(
        documents.select("text").sample(fraction, seed=0).repartition(4), precomputed
    ).persist()

    def profile_condition(condition: Column) -> tuple[float, float]:
        counts = sample.agg(count_if(condition), count("*"))
        start_time = perf_counter()
        n_rejected, n_rows = counts.first()
        # Smooth the rate so that rules with no rejections in the sample are still ordered by cost.
        return (n_rejected + 0.5) / (n_rows + 1), perf_counter() - start_time

    try:
        sample.count()
        _, overhead = profile_condition(isnull("text"))
        timings = [profile_condition(violates(rule, precomputed)) for rule in rules]
    finally:
        sample.unpersist()
    profiles = [
        RuleProfile(rule, rate, max(seconds - overhead, _MIN_SECONDS))
        for rule, (rate, seconds) in zip(rules, timings)
    ]
    profiles.sort(
        key=lambda profile: profile.rejected_share / profile.seconds, reverse=True
    )
    log.info(
        "Quality rules run in this order: %s",
        ", ".join(profile.rule.name for profile in profiles),
    )
    return profiles


def first_failed_rule(rules: Sequence[Rule], precomputed: Sequence[str] = ()) -> Column:
    """Return the name of the first rule that rejects ``text``, or null if all rules pass.

    Spark short-circuits the remaining branches. Each signal is computed once, when a rule first needs it.
    """

    def build_branch(index: int, signals: dict[str, Column]) -> Column:
        if index == len(rules):
            return lit(None).cast("string")
        rule = rules[index]
        if missing := next(
            (name for name in rule.signals if name not in signals), None
        ):
            return let(
                _compute_signal(missing),
                lambda value: build_branch(index, signals | {missing: value}),
            )
        return when(rule.rejects(*map(signals.get, rule.signals)), rule.name).otherwise(
            build_branch(index + 1, signals)
        )

    return build_branch(0, {name: col(name) for name in precomputed})


def violates(rule: Rule, precomputed: Sequence[str] = ()) -> Column:
    """Return whether ``rule`` rejects a row, reading ``precomputed`` signals from columns and computing the rest."""
    return rule.rejects(
        *(
            col(name) if name in precomputed else _compute_signal(name)
            for name in rule.signals
        )
    )


def _compute_signal(name: str) -> Column:
    return SIGNALS[name](or_empty("text")).cast("bigint")


def _with_signals(documents: DataFrame, names: Sequence[str]) -> DataFrame:
    return documents.withColumns({name: _compute_signal(name) for name in names})
