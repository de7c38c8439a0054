"""Test column expressions against plain Python equivalents. Malformed inputs are synthetic."""

import random
import re
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import struct

from reelmart.functions.calendar import date_key, day_attributes, key_date
from reelmart.functions.lists import is_empty_pair_list, pair_entries
from reelmart.functions.text import is_placeholder, parse_date, parse_id, parse_money
from tests.catalogue import create_dataframe


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def evaluate(request, spark, configure):
    """Return a function that evaluates an expression on column ``value`` and maps each input to its result."""
    configure({"spark.sql.ansi.enabled": request.param})

    def evaluate_expression(expression, values, data_type="string") -> dict:
        df = create_dataframe(
            spark, ([value] for value in values), f"value {data_type}"
        ).repartition(2)
        return dict(df.select("value", expression).collect())

    return evaluate_expression


def generate_random_texts(tokens: list[str], max_tokens: int) -> set[str]:
    rng = random.Random(1)
    return {
        "".join(rng.choices(tokens, k=rng.randint(1, max_tokens))) for _ in range(3000)
    }


def test_parse_id_accepts_only_ascii_digits_in_bigint_range(evaluate):
    valid = {"862": 862, "007": 7, "0": 0, "0" * 40 + "1": 1, str(2**63 - 1): 2**63 - 1}
    invalid = [
        "",
        " 1",
        "862\n",
        "+1",
        "-1",
        "1.0",
        "1997-08-20",
        "²",
        "١",
        str(2**63),
        None,
    ]
    expected = valid | dict.fromkeys(invalid)
    assert evaluate(parse_id("value"), expected) == expected


def test_parse_money_rounds_half_up_to_cents(evaluate):
    valid = {
        "1e5": "100000",
        " 12 ": "12",
        ".5": "0.5",
        "5.": "5",
        "-0.005": "-0.01",
        "2.675": "2.68",
        "9999999999999999.994": "9999999999999999.99",
        "1e-999999999": "0",
        "0e999999999": "0",
        "0" * 50 + "1." + "0" * 50: "1",
    }
    invalid = [
        "",
        "/x.jpg",
        "1d",
        "NaN",
        "inf",
        "$5",
        "1,200",
        "1.2.3",
        "\t1",
        "１",
        "1e16",
        "1e999999999",
        None,
    ]
    expected = {text: Decimal(value) for text, value in valid.items()} | dict.fromkeys(
        invalid
    )
    assert evaluate(parse_money("value"), expected) == expected


def test_parse_money_matches_python_on_random_text(evaluate):
    def expected_amount(text: str) -> Decimal | None:
        if (
            not re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)? *", text)
            or Decimal(text).copy_abs() >= 10**16
        ):
            return None
        return Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)

    texts = generate_random_texts(list("00159.e-+ "), 6)
    assert evaluate(parse_money("value"), texts) == {
        text: expected_amount(text) for text in texts
    }


def test_parse_date_supports_three_formats(evaluate):
    valid = {
        "12/31/1995": date(1995, 12, 31),
        "1/2/1995": date(1995, 1, 2),
        "1-2-1995": date(1995, 2, 1),
        "1995-2-3": date(1995, 2, 3),
        "2000-02-29": date(2000, 2, 29),
        "1582-10-10": date(1582, 10, 10),
        "9999-12-31": date(9999, 12, 31),
    }
    invalid = [
        "1900-02-29",
        "13/2/1995",
        "0999-01-01",
        "1/2/95",
        " 1995-2-3",
        "1995-2-3\n",
        "1995-2-3T0",
        "1995",
        None,
    ]
    expected = valid | dict.fromkeys(invalid)
    assert evaluate(parse_date("value"), expected) == expected


def test_is_placeholder_matches_nan_case_insensitively(evaluate):
    expected = {
        "NaN": True,
        "nan": True,
        "NAN": True,
        " nan": False,
        "nan\n": False,
        "Nancy": False,
    }
    assert evaluate(is_placeholder("value"), expected) == expected


def test_key_date_parses_only_valid_date_keys(evaluate):
    def expected_date(key: int) -> date | None:
        try:
            return (
                date(key // 10000, key // 100 % 100, key % 100)
                if key >= 10**7
                else None
            )
        except ValueError:
            return None

    years = (-2020, 0, 999, 1000, 1900, 2000, 2023, 2024, 9999, 10000)
    keys = [
        year * 10000 + month * 100 + day
        for year in years
        for month in range(14)
        for day in (0, 1, *range(28, 33))
    ]
    assert evaluate(key_date("value"), [*keys, None], "int") == {
        key: expected_date(key) for key in keys
    } | {None: None}


def test_day_attributes_match_python(evaluate):
    def expected_attributes(day: date) -> tuple:
        weekday = day.isoweekday()
        date_parts = (
            day.year,
            (day.month + 2) // 3,
            day.month,
            f"{day:%B}",
            day.day,
            day.isocalendar().week,
        )
        return (
            int(f"{day:%Y%m%d}"),
            *date_parts,
            weekday % 7 + 1,
            f"{day:%A}",
            weekday >= 6,
        )

    days = [datetime(2020, 12, 20).date() + timedelta(offset) for offset in range(400)]
    actual = evaluate(
        struct(date_key("value"), *day_attributes("value").values()), days, "date"
    )
    assert actual == {day: expected_attributes(day) for day in days}


def test_weekend_days_are_configurable(evaluate):
    expected = {date(2024, 1, 5): True, date(2024, 1, 6): True, date(2024, 1, 7): False}
    assert (
        evaluate(
            day_attributes("value", weekend_days=(6, 7))["is_weekend"], expected, "date"
        )
        == expected
    )


def test_pair_lists_round_trip_through_repr(evaluate):
    tokens = [
        *"a'\"\\{}[],: \n\t\x9a\x00é\u200b🎬\U000e0001",
        "None",
        "'name': ",
        "x41",
        "\\x41",
    ]
    names = [None, "", *sorted(generate_random_texts(tokens, 5))]
    pair_lists = [
        list(zip(names[start : start + 3], names[start + 1 :]))
        for start in range(0, len(names), 3)
    ]
    expected = {
        repr([{"code": code, "name": name} for code, name in pairs]): pairs
        for pairs in pair_lists
    }
    assert evaluate(pair_entries("value", "code"), expected) == expected


def test_pair_lists_allow_any_key_order_and_spacing(evaluate):
    expected = {
        " [ ] ": [],
        "[{}]": [(None, None)],
        "[{'name': 'x', 'code': 'c'}]": [("c", "x")],
        "\n[ { \"code\" : \"c\" , 'other': None } ,\t{'name':'x'}]": [
            ("c", None),
            (None, "x"),
        ],
        r"[{'code': 'a\qb', 'name': 'it\'s'}]": [(r"a\qb", "it's")],
    }
    assert evaluate(pair_entries("value", "code"), expected) == expected


def test_malformed_pair_lists_parse_to_null(evaluate):
    entry = "{'code': 'c', 'name': 'x'}"
    texts = [
        "",
        "nope",
        entry,
        f"[{entry}",
        f"[{entry}] x",
        f"[{entry} {entry}]",
        "[,]",
        "[{'code': null}]",
        None,
    ]
    assert evaluate(pair_entries("value", "code"), texts) == dict.fromkeys(texts)


def test_long_pair_lists_are_not_truncated(evaluate):
    pairs = [(str(i), "n") for i in range(20_000)] + [("last", "\\'\"" * 20_000)]
    text = repr([{"code": code, "name": name} for code, name in pairs])
    assert evaluate(pair_entries("value", "code"), [text]) == {text: pairs}


def test_detects_empty_pair_lists(evaluate):
    expected = {"[]": True, " [\t]\n": True, " ": False, "[{}]": False, "[]x": False}
    assert evaluate(is_empty_pair_list("value"), expected) == expected
