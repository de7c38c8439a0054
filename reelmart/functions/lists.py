"""Parse pair lists: lists of dicts in Python ``repr`` format, such as ``[{'iso_639_1': 'fr', 'name': None}]``.

These are not JSON: ``from_json`` rejects valid input (``None``, hexadecimal escapes) and accepts malformed
input (trailing text), so they are parsed with regexes. All quantifiers are possessive, so matching takes
linear time and cannot overflow the stack on long lists.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    concat,
    decode,
    length,
    lit,
    lpad,
    regexp_extract_all,
    substring,
    transform,
    translate,
    unhex,
    when,
)

from reelmart.functions.columns import ColumnOrName, as_column

_STRING = r"""(?:'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+")"""
_VALUE = rf"(?:{_STRING}|None)"
_ITEM = rf"{_STRING}\s*+:\s*+{_VALUE}"
_DICT = rf"\{{\s*+(?:{_ITEM}\s*+(?:,\s*+|(?=\}})))*+\}}"
_PAIR_LIST = rf"(?s)\A\s*+\[\s*+(?:{_DICT}\s*+(?:,\s*+|(?=\])))*+\]\s*+\z"
_EMPTY_LIST = r"\A\s*+\[\s*+\]\s*+\z"

# Python's single-letter escape sequences and the characters they decode to.
_ESCAPE_LETTERS = "abfnrtv"
_ESCAPED_CHARACTERS = "\a\b\f\n\r\t\v"
_SHORT_ESCAPE = rf"""\\[\\'"{_ESCAPE_LETTERS}]"""
_CODE_POINT_ESCAPE = r"\\(?:x\p{XDigit}{2}|u(?![dD][89a-fA-F])\p{XDigit}{4}|U00(?:0\p{XDigit}|10)\p{XDigit}{4})"
_ESCAPE_OR_PLAIN_TEXT = rf"(?s){_CODE_POINT_ESCAPE}|\\.|[^\\]++"
_UTF32_BYTE_ORDER_MARK = "0000feff"


def is_pair_list(text: ColumnOrName) -> Column:
    """Check whether the entire string is a well-formed, possibly empty, pair list."""
    return as_column(text).rlike(_PAIR_LIST)


def is_empty_pair_list(text: ColumnOrName) -> Column:
    return as_column(text).rlike(_EMPTY_LIST)


def pair_entries(text: ColumnOrName, code_key: str) -> Column:
    """Parse into an array of (code, name) structs, or null if malformed. Missing or None fields become null."""
    entries = arrays_zip(_values(text, code_key), _values(text, "name"))
    return when(
        is_pair_list(text), entries.cast("array<struct<code: string, name: string>>")
    )


def pair_codes(text: ColumnOrName, code_key: str) -> Column:
    """Return the same codes as ``pair_entries``, without the cost of decoding names."""
    return when(is_pair_list(text), _values(text, code_key))


def _values(text: ColumnOrName, key: str) -> Column:
    """Extract the value of ``key`` from each dict in the list."""
    item_pattern = rf"""(?:'{key}'|"{key}")\s*+:\s*+({_VALUE})"""
    dict_pattern = rf"(?s)\{{\s*+(?:(?:{item_pattern}|{_ITEM})[\s,]*+)*+\}}"
    return transform(regexp_extract_all(text, lit(dict_pattern), 1), _literal_value)


def _literal_value(literal: Column) -> Column:
    body = substring(literal, 2, length(literal) - 2)
    tokens = regexp_extract_all(body, lit(_ESCAPE_OR_PLAIN_TEXT), 0)
    unescaped = array_join(transform(tokens, _piece_value), "")
    return when(literal.contains("\\"), unescaped).when(~literal.isin("", "None"), body)


def _piece_value(token: Column) -> Column:
    """Decode an escape sequence. Plain text and unknown escapes are left unchanged, as in Python."""
    utf32 = unhex(
        concat(lit(_UTF32_BYTE_ORDER_MARK), lpad(substring(token, 3, 8), 8, "0"))
    )
    return (
        when(token.rlike(_CODE_POINT_ESCAPE), decode(utf32, "UTF-32"))
        .when(
            token.rlike(_SHORT_ESCAPE),
            translate(substring(token, 2, 1), _ESCAPE_LETTERS, _ESCAPED_CHARACTERS),
        )
        .otherwise(token)
    )
