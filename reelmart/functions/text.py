"""Parse dirty text into typed values. Invalid input becomes null and never raises an error.

Spark's casts are more lenient than the delivery format ('1d', '+7', '1995'), so a regex guards each cast.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lower, regexp_replace, trim, when

from reelmart.functions.columns import ColumnOrName, as_column
from reelmart.schemas import MONEY

_DIGITS = r"\A[0-9]+\z"
_DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_PLAIN_NUMBER = rf"\A *+{_DECIMAL} *+\z"
_SCIENTIFIC_NUMBER = rf"\A *+{_DECIMAL}[eE][+-]?[0-9]++ *+\z"

# The three date formats allowed in a delivery.
_YEAR_MONTH_DAY = r"\A[1-9][0-9]{3}-[0-9]{1,2}-[0-9]{1,2}\z"
_MONTH_DAY_YEAR = r"\A([0-9]{1,2})/([0-9]{1,2})/([1-9][0-9]{3})\z"
_DAY_MONTH_YEAR = r"\A([0-9]{1,2})-([0-9]{1,2})-([1-9][0-9]{3})\z"


def non_empty(text: ColumnOrName) -> Column:
    """Convert empty strings to null. Whitespace-only strings are preserved."""
    text = as_column(text)
    return when(text != "", text)


def is_placeholder(name: ColumnOrName) -> Column:
    """Check whether a name is 'nan' (case-insensitive), which exporters write for missing values."""
    return as_column(name).rlike(r"(?i)\Anan\z")


def normalize_name(name: ColumnOrName) -> Column:
    """Trim and lowercase a name so that its variants compare equal."""
    return lower(trim(name))


def parse_id(text: ColumnOrName) -> Column:
    """Parse a string of ASCII digits as a bigint. Return null for any other input or on overflow."""
    text = as_column(text)
    return when(text.rlike(_DIGITS), text.try_cast("bigint"))


def parse_money(text: ColumnOrName) -> Column:
    """Parse a decimal with optional surrounding spaces, sign and exponent, rounding half up to cents.

    Scientific notation is range-checked as a double first, because rounding '1e-999999999' exactly would hang.
    """
    text = as_column(text)
    amount = text.try_cast(MONEY)
    magnitude = F.abs(text.try_cast("double"))
    bounded_amount = when(magnitude < 1e-3, 0).when(magnitude < 1e17, amount)
    return when(text.rlike(_PLAIN_NUMBER), amount).when(
        text.rlike(_SCIENTIFIC_NUMBER), bounded_amount
    )


def parse_date(text: ColumnOrName) -> Column:
    """Parse a y-m-d, m/d/y or d-m-y date in the years 1000 to 9999. Return null if it is invalid."""
    text = as_column(text)
    return (
        when(text.rlike(_YEAR_MONTH_DAY), text)
        .when(
            text.rlike(_MONTH_DAY_YEAR),
            regexp_replace(text, _MONTH_DAY_YEAR, "$3-$1-$2"),
        )
        .when(
            text.rlike(_DAY_MONTH_YEAR),
            regexp_replace(text, _DAY_MONTH_YEAR, "$3-$2-$1"),
        )
        .try_cast("date")
    )


# The parser for each movie field, shared by the main file and the batch files.
FIELD_PARSERS = {
    "id": parse_id,
    "title": non_empty,
    "release_date": parse_date,
    "budget": parse_money,
    "revenue": parse_money,
}
