"""Column expressions for date keys (yyyyMMdd integers) and date dimension attributes."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    dayofmonth,
    dayofweek,
    element_at,
    expr,
    lit,
    make_date,
    quarter,
    split,
    weekofyear,
    when,
)

# English names, in the order of Spark's month (January is 1) and dayofweek (Sunday is 1).
MONTH_NAMES = "January February March April May June July August September October November December"
DAY_NAMES = "Sunday Monday Tuesday Wednesday Thursday Friday Saturday"
WEEKEND_DAYS = (1, 7)


def date_key(date_col: str) -> Column:
    """Convert the date in ``date_col`` to a yyyyMMdd key."""
    return expr(f"year({date_col}) * 10000 + month({date_col}) * 100 + day({date_col})")


def is_real_day(key_col: str) -> Column:
    """Check whether ``key_col`` encodes a valid Gregorian date in the years 1000 to 9999. Null keys return null."""
    year = f"({key_col} div 10000)"
    month = f"({key_col} div 100 % 100)"
    leap_year = f"{year} % 4 = 0 AND ({year} % 100 <> 0 OR {year} % 400 = 0)"
    last_day = f"if({month} = 2, if({leap_year}, 29, 28), if({month} IN (4, 6, 9, 11), 30, 31))"
    return expr(
        f"{key_col} >= 10000101 AND {key_col} <= 99991231 AND {month} >= 1 AND {month} <= 12 "
        f"AND {key_col} % 100 >= 1 AND {key_col} % 100 <= {last_day}"
    )


def key_year(key_col: str) -> Column:
    return expr(f"int({key_col} div 10000)")


def key_month(key_col: str) -> Column:
    return expr(f"int({key_col} div 100 % 100)")


def key_date(key_col: str) -> Column:
    """Convert the yyyyMMdd key in ``key_col`` to a date, or null if it is invalid."""
    return when(
        is_real_day(key_col),
        make_date(key_year(key_col), key_month(key_col), expr(f"{key_col} % 100")),
    )


def month_name(month: Column) -> Column:
    return element_at(split(lit(MONTH_NAMES), " "), month)


def day_attributes(
    date_col: str, weekend_days: Sequence[int] = WEEKEND_DAYS
) -> dict[str, Column]:
    """Return the date dimension attributes for ``date_col``. Weeks follow ISO 8601."""
    day_of_week = dayofweek(date_col)
    return {
        "year": F.year(date_col),
        "quarter": quarter(date_col),
        "month": F.month(date_col),
        "month_name": month_name(F.month(date_col)),
        "day": dayofmonth(date_col),
        "week_of_year": weekofyear(date_col),
        "day_of_week": day_of_week,
        "day_name": element_at(split(lit(DAY_NAMES), " "), day_of_week),
        "is_weekend": day_of_week.isin(*weekend_days),
    }
