"""Column expressions for processing whole texts. All run in subquadratic time in the text length."""

from codecs import BOM_UTF32_BE
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    coalesce,
    concat,
    concat_ws,
    decode,
    encode,
    greatest,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
    zip_with,
)

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), lambda bound: func(bound))[0]


def or_empty(col_name: str) -> Column:
    return coalesce(col_name, lit(""))


def find_all(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def words(text: Column) -> Column:
    return find_all(text, WORD)


def count_characters(text: Column, character_class: str) -> Column:
    return F.length(text) - F.length(regexp_replace(text, f"{character_class}+", ""))


def total(numbers: Column) -> Column:
    return aggregate(numbers, lit(0).cast("bigint"), lambda acc, x: acc + x)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the inclusive prefix scan of ``values`` under ``combine``, doubling the stride at each step."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step - 1)
        return transform(
            acc,
            lambda value, index: when(index < stride, value).otherwise(
                combine(acc[index - stride], value)
            ),
        )

    return let(
        values,
        lambda initial: aggregate(
            sequence(lit(1), F.length(F.bin(size(initial)))), initial, scan_step
        ),
    )


def running_totals(numbers: Column) -> Column:
    return prefix_scan(numbers, lambda left, right: left + right)


def find_match_spans(text: Column, pattern: str, context_chars: int = 0) -> Column:
    """Return the leftmost non-overlapping matches as (start, end, value, before, after), with code point offsets.

    ``before`` and ``after`` hold up to ``context_chars`` characters and stop at an adjacent match. The pattern must
    not match an empty string.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        return transform(
            running_totals(
                transform(
                    matches,
                    lambda match, index: F.length(gaps[index]) + F.length(match),
                )
            ),
            lambda end, index: struct(
                (end - F.length(matches[index])).alias("start"),
                end.alias("end"),
                matches[index].alias("value"),
                F.right(gaps[index], lit(context_chars)).alias("before"),
                F.left(gaps[index + 1], lit(context_chars)).alias("after"),
            ),
        )

    def locate_matches(matches: Column) -> Column:
        return let(
            when(size(matches) > 0, split(text, pattern)),
            lambda gaps: build_spans(matches, gaps),
        )

    return let(find_all(text, pattern), locate_matches)


def extract_spans(text: Column, spans: Column) -> Column:
    """Return the substring of ``text`` for each (start, end) span.

    ``substring`` scans a UTF-8 string from the start on every call, so the text is sliced in fixed-width UTF-32.
    """

    def extract_span(utf32_text: Column, span: Column) -> Column:
        span_bytes = substring(
            utf32_text, 4 * span["start"] + 1, 4 * (span["end"] - span["start"])
        )
        # The decoder strips one leading byte order mark, so prepend one to preserve any BOM in the text itself.
        return decode(concat(lit(BOM_UTF32_BE), span_bytes), "UTF-32")

    return let(
        encode(text, "UTF-32"),
        lambda utf32_text: transform(
            spans, lambda span: extract_span(utf32_text, span)
        ),
    )


def gaps_between(spans: Column, length: Column) -> Column:
    """Return the uncovered (start, end) ranges up to ``length``: one before each span and one after the last.

    ``spans`` must be sorted by start. If a span overlaps an earlier one, the gap before it has end < start.
    """
    gap_starts = concat(array(lit(0)), prefix_scan(spans["end"], greatest))
    gap_ends = concat(spans["start"], array(length))
    return zip_with(
        gap_starts,
        gap_ends,
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each (start, end, kind) span in ``text`` with ``[KIND]``.

    ``spans`` must be sorted by start. Overlapping spans share a single mask.
    """

    def apply_masks(gaps: Column) -> Column:
        masks = transform(
            spans,
            lambda span, index: when(
                gaps[index]["start"] <= span["start"],
                concat(lit("["), upper(span["kind"]), lit("]")),
            ),
        )
        return array_join(
            zip_with(
                extract_spans(text, gaps),
                masks,
                lambda gap_text, mask: concat_ws("", gap_text, mask),
            ),
            "",
        )

    return when(
        size(spans) > 0, let(gaps_between(spans, F.length(text)), apply_masks)
    ).otherwise(text)
