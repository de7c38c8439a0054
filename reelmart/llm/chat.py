"""Format conversations as ChatML for training, with round-trip validation, using only Spark expressions.

    conversation = turn*
    turn         = "<|im_start|>" role "\\n" text "<|im_end|>" "\\n"

The parser reads the role up to the first newline and the text up to the first marker, then unescapes the entities
``&lt;``, ``&#10;`` and ``&amp;``. Each turn is rendered, parsed and compared with its source. The escape level is
raised until they match, so ordinary text is left unchanged and no text can inject a turn.

Turns are concatenated into bounded segments, so that a very long conversation is spread across tasks.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    forall,
    instr,
    length,
    lit,
    make_valid_utf8,
    raise_error,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from reelmart.llm.expressions import let, or_empty, running_totals

START, END = "<|im_start|>", "<|im_end|>"
SEGMENT_TURNS = 1024

# Listed in the order in which the parser unescapes them.
_ENTITIES = {"&lt;": "<", "&#10;": "\n", "&amp;": "&"}
_MARKER = f"{re.escape(START)}|{re.escape(END)}"
_TURN = rf"(?s)\A([^\n]*+)\n(.*){re.escape(END)}\n\z"


@dataclass(frozen=True)
class _EscapeRule:
    pattern: str
    entity: str
    fields: tuple[str, ...] = ("role", "text")


_MARKER_ESCAPE = _EscapeRule(f"(?={_MARKER})<", "&lt;")
_NEWLINE_ESCAPE = _EscapeRule("\n", "&#10;", fields=("role",))
_AMPERSAND_ESCAPE = _EscapeRule(f"(?={'|'.join(_ENTITIES)})&", "&amp;")
# Levels are tried in order. The last one always round-trips.
_ESCAPE_LEVELS = (
    [],
    [_MARKER_ESCAPE, _NEWLINE_ESCAPE],
    [_AMPERSAND_ESCAPE, _MARKER_ESCAPE, _NEWLINE_ESCAPE],
)


def format_turns(turns: DataFrame) -> DataFrame:
    """Add ``formatted``, and the lowest ``escape_level`` at which it round-trips to ``role`` and ``text``.

    A null role or text is treated as empty, and invalid UTF-8 is replaced with U+FFFD. No shuffle is required.
    """
    source = struct(
        _sanitize_field("role").alias("role"), _sanitize_field("text").alias("text")
    )

    def try_escape_level(level: int) -> Column:
        def check_round_trip(formatted: Column) -> Column:
            result = struct(
                formatted.alias("formatted"), lit(level).alias("escape_level")
            )
            return when(parse(formatted) == array(source), result)

        role, text = (
            _apply_escapes(_sanitize_field(field), field, _ESCAPE_LEVELS[level])
            for field in ("role", "text")
        )
        return let(
            concat(lit(START), role, lit("\n"), text, lit(f"{END}\n")), check_round_trip
        )

    rendered = turns.withColumn(
        "formatted", coalesce(*map(try_escape_level, range(len(_ESCAPE_LEVELS))))
    )
    return rendered.withColumns(
        {name: col(f"formatted.{name}") for name in ("formatted", "escape_level")}
    )


def format_conversations(
    turns: DataFrame, target_role: str = "assistant", segment_turns: int = SEGMENT_TURNS
) -> DataFrame:
    """Return (conv_id, segment, formatted, loss_mask, n_escaped_turns); ``segment`` is ``turn div segment_turns``.

    A typical conversation is one row; a longer one is its segments in order, with the null segment last. ``loss_mask``
    has a (start, end) span, in code points within the segment, for the text of each turn with role ``target_role``.
    Turns are ordered by ``turn`` with nulls last, then by role and text; duplicate rows are kept as separate turns.
    Rows with a null ``conv_id`` form one conversation. Each segment is parsed again and must round-trip to its turns.
    """
    if segment_turns < 1:
        raise ValueError("A segment has at least one turn")
    rendered = format_turns(
        turns.selectExpr(
            "conv_id", f"turn div {segment_turns} AS segment", "turn", "role", "text"
        )
    )
    source_columns = (_sanitize_field(name).alias(name) for name in ("role", "text"))
    turn_struct = struct("turn", *source_columns, "formatted", "escape_level")
    segments = rendered.groupBy("conv_id", "segment").agg(
        sort_array(collect_list(turn_struct)).alias("turns")
    )

    def get_loss_span(turn: Column, end: Column) -> Column:
        start = end - length(turn["formatted"]) + instr(turn["formatted"], "\n")
        return when(
            turn["role"] == target_role,
            struct(start.alias("start"), (end - len(END) - 1).alias("end")),
        )

    def assert_round_trip(formatted: Column) -> Column:
        expected = transform(
            "turns",
            lambda turn: struct(turn["role"].alias("role"), turn["text"].alias("text")),
        )
        return when(parse(formatted) == expected, formatted).otherwise(
            raise_error("A chat does not read back")
        )

    end_offsets = running_totals(
        transform("turns.formatted", lambda formatted: length(formatted))
    )
    return segments.select(
        "conv_id",
        "segment",
        let(array_join("turns.formatted", ""), assert_round_trip).alias("formatted"),
        array_compact(zip_with("turns", end_offsets, get_loss_span)).alias("loss_mask"),
        size(array_remove("turns.escape_level", 0)).alias("n_escaped_turns"),
    )


def parse(formatted: Column) -> Column:
    """Parse formatted text into an array of (role, text) turns, or null if it does not match the grammar."""

    def parse_turn(body: Column) -> Column:
        role, text = (regexp_extract(body, _TURN, group) for group in (1, 2))
        return struct(unescape(role).alias("role"), unescape(text).alias("text"))

    def is_valid_turn(body: Column) -> Column:
        return body.rlike(_TURN) & (instr(body, END) == length(body) - len(END))

    def parse_turns(parts: Column) -> Column:
        bodies = F.slice(parts, 2, size(parts))
        return when(
            (parts[0] == "") & forall(bodies, is_valid_turn),
            transform(bodies, parse_turn),
        )

    return let(split(formatted, re.escape(START)), parse_turns)


def unescape(content: Column) -> Column:
    for entity, character in _ENTITIES.items():
        content = replace(content, lit(entity), lit(character))
    return content


def _sanitize_field(field: str) -> Column:
    return make_valid_utf8(or_empty(field))


def _apply_escapes(content: Column, field: str, rules: list[_EscapeRule]) -> Column:
    for rule in rules:
        if field in rule.fields:
            content = regexp_replace(content, rule.pattern, rule.entity)
    return content
