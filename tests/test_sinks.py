"""Tests for the CSV and JDBC sinks. JDBC uses Spark's bundled Derby database, embedded in the test JVM."""

import pytest
from reelmart.plans.star import build_date_dimension
from reelmart.sinks.csv import read_written_csv, write_csv
from tests.catalogue import SPECIAL_CHARS_TITLE, create_dataframe
from tests.comparison import sort_rows, collect_sorted_rows


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        '"',
        '""',
        ",",
        "\\",
        '\\"',
        "#a",
        "a\rb",
        "a\r\nb",
        "\n",
        "\t",
        "🎬",
        "a\0b",
    ]
    texts.append(SPECIAL_CHARS_TITLE)
    rows = [
        (first, index, second) for index, first in enumerate(texts) for second in texts
    ]
    schema = "first string, number int, second string"
    write_csv(create_dataframe(spark, rows, schema), f"{tmp_path}/out")
    assert collect_sorted_rows(
        read_written_csv(spark, f"{tmp_path}/out", schema)
    ) == sort_rows(rows)
