"""Tests for the supplier file readers. The malformed files are synthetic."""

import csv
import gzip
import json
import random
from datetime import date
from decimal import Decimal

import pytest

from reelmart.plans.audits import batch_files
from reelmart.plans.cleaning import flatten_ratings
from reelmart.sources.batches import (
    parse_batch_records,
    read_batch_lines,
    log_unreadable_batches,
)
from reelmart.sources.files import (
    MissingColumnError,
    UnclosedQuoteError,
    read_movies_csv,
    read_ratings_json,
)
from reelmart.sources.languages import load_iso_language_codes
from tests.catalogue import MOVIES_CSV_HEADER, write_supplier_files
from tests.comparison import collect_sorted_rows


@pytest.fixture(params=["128m", "1500"], ids=["one split", "many splits"])
def any_size(request, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": request.param,
            "spark.sql.files.openCostInBytes": "0",
        }
    )


def test_movies_csv_preserves_special_characters_and_ignores_extra_columns(
    spark, tmp_path
):
    path = tmp_path / "movies.csv"
    content = '\ufefftitle,poster,id,revenue,budget,release_date\n" A, ""B"" \\\r\nC ",x.jpg,1,3,2,d\nÉ\\,,2\n'
    path.write_bytes(content.encode())
    assert collect_sorted_rows(read_movies_csv(spark, str(path))) == [
        (1, "1", ' A, "B" \\\r\nC ', "d", "2", "3"),
        (2, "2", "É\\", None, None, None),
    ]


def test_line_numbers_are_consecutive_across_splits_and_files(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "700"})
    for filename, ids in {"b.csv": range(21, 301), "a.csv": range(1, 21)}.items():
        (tmp_path / filename).write_text(
            "\n".join([MOVIES_CSV_HEADER, *(f"{n},Title,,0,0" for n in ids)])
        )
    movies_df = read_movies_csv(spark, str(tmp_path), multiline=False)
    assert collect_sorted_rows(movies_df.select("line_no", "id")) == [
        (n, str(n)) for n in range(1, 301)
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_multiline_fields_are_preserved_at_any_split_size(
    spark, tmp_path, any_size, line_end
):
    rng = random.Random(6)
    rows = [
        (str(n), *("".join(rng.choices('aé ,"\n\r\\', k=4)) for _ in range(3)), None)
        for n in range(300)
    ]
    for filename, file_rows in {"a.csv": rows[:10], "b.csv": rows[10:]}.items():
        with (tmp_path / filename).open("w", encoding="utf-8-sig", newline="") as file:
            csv.writer(file, lineterminator=line_end, quoting=csv.QUOTE_ALL).writerows(
                [MOVIES_CSV_HEADER.split(","), *file_rows, []]
            )
    movies_df = read_movies_csv(spark, str(tmp_path))
    assert collect_sorted_rows(movies_df) == [
        (line_no, *row) for line_no, row in enumerate(rows, start=1)
    ]


@pytest.mark.parametrize("multiline", [True, False])
@pytest.mark.parametrize(
    "ends", [("\r", "\r", "\r"), ("\n", "\r\n", "\n"), ("\r\n", "\n", "\r\n")]
)
def test_mixed_line_endings_are_stripped(spark, tmp_path, multiline, ends):
    (tmp_path / "a.csv").write_bytes(
        "".join(
            map(str.__add__, [MOVIES_CSV_HEADER, "1,A,,5,6", "2,B,,7,8"], ends)
        ).encode()
    )
    movies_df = read_movies_csv(spark, str(tmp_path), multiline)
    assert collect_sorted_rows(movies_df) == [
        (1, "1", "A", None, "5", "6"),
        (2, "2", "B", None, "7", "8"),
    ]


@pytest.mark.parametrize("usual, stray", [("\r", "\n"), ("\n", "\r")])
def test_unrecognized_line_ending_raises(spark, tmp_path, usual, stray):
    (tmp_path / "a.csv").write_bytes(
        f"{MOVIES_CSV_HEADER}{usual}1,A,,5,6{stray}2,B,,7,8".encode()
    )
    with pytest.raises(Exception, match="not separated as the header is, in .*a.csv"):
        read_movies_csv(spark, str(tmp_path)).collect()


def test_quotes_in_unquoted_fields_are_literal(spark, tmp_path, any_size):
    (tmp_path / "a.csv").write_text(
        f'{MOVIES_CSV_HEADER}\n1,7" x,"a\nb",5" y,1\n2,"ends,"\n3,12" Single\n'
        + "4,Plain\n" * 400
    )
    assert collect_sorted_rows(read_movies_csv(spark, str(tmp_path)))[:3] == [
        (1, "1", '7" x', "a\nb", '5" y', "1"),
        (2, "2", "ends,", None, None, None),
        (3, "3", '12" Single', None, None, None),
    ]


def test_unclosed_quote_raises_instead_of_dropping_records(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        f'{MOVIES_CSV_HEADER}\n1,"Open,,1,1\n2,B,,1,1\n3,C,,1,1\n'
    )
    with pytest.raises(UnclosedQuoteError, match="a.csv"):
        read_movies_csv(spark, f"{tmp_path}/a.csv")
    (tmp_path / "b.csv").write_text(f'{MOVIES_CSV_HEADER}\n1,"Open,,1,1\n2,"B",,1,1\n')
    with pytest.raises(Exception, match="b.csv"):
        read_movies_csv(spark, f"{tmp_path}/b.csv").collect()


def test_csv_files_with_mismatched_headers_are_rejected(spark, tmp_path):
    (tmp_path / "a.csv").write_text(f"{MOVIES_CSV_HEADER}\n1,A\n")
    (tmp_path / "b.csv").write_text("title,id,release_date,budget,revenue\nB,2\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_movies_csv(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("multiline", [True, False])
def test_json_key_order_is_ignored_at_any_split_size(
    spark, tmp_path, any_size, multiline
):
    documents = [
        {
            "note": '}, {"movie_id"]',
            "ratings_summary": {"total_ratings": n},
            "movie_id": n,
        }
        for n in range(99)
    ]
    (tmp_path / "a.json").write_text(
        json.dumps(documents) if multiline else "\n".join(map(json.dumps, documents))
    )
    ratings_df = flatten_ratings(read_ratings_json(spark, str(tmp_path), multiline))
    assert collect_sorted_rows(ratings_df) == [
        (n, None, n, None, None) for n in range(99)
    ]


def test_missing_column_error_includes_column_name(spark, tmp_path):
    (tmp_path / "movies.csv").write_text("id,title,release_date,revenue\n1,A,,0\n")
    with pytest.raises(MissingColumnError, match="budget"):
        read_movies_csv(spark, str(tmp_path))


def test_missing_rating_fields_are_read_as_null(spark, tmp_path):
    documents = [
        {
            "movie_id": 1,
            "ratings_summary": {"avg_rating": 4, "total_ratings": 2},
            "last_rated": 9,
            "note": "x",
        },
        {
            "movie_id": 1,
            "ratings_summary": {
                "avg_rating": float("nan"),
                "total_ratings": 3,
                "std_dev": 0.5,
            },
        },
        {"ratings_summary": None},
    ]
    (tmp_path / "a.json").write_text(json.dumps(documents, indent=2))
    (tmp_path / "b.json").write_text("[]")
    expected = [(None,) * 5, (1, None, 3, 0.5, None), (1, 4.0, 2, None, 9)]
    assert (
        collect_sorted_rows(flatten_ratings(read_ratings_json(spark, str(tmp_path))))
        == expected
    )


def test_truncated_json_file_raises(spark, tmp_path):
    (tmp_path / "a.json").write_text('[{"movie_id": 1}, {"movie')
    with pytest.raises(Exception, match="a.json"):
        read_ratings_json(spark, str(tmp_path)).collect()


def test_malformed_batch_lines_and_files_are_skipped(spark, tmp_path, caplog):
    lines = read_batch_lines(spark, f"{write_supplier_files(tmp_path)}/budget_batches")
    assert collect_sorted_rows(parse_batch_records(lines)) == [
        (2, 5, 4, 'Be"ta, ', date(2002, 2, 2), Decimal("444444.01"), 1),
        (2, 6, 10, "alpha", None, None, None),
        (10, 2, 4, "Beta", date(2002, 2, 2), 555555, 1),
        (10, 3, 10, "alpha", date(2021, 1, 1), 1, 800000),
        (10, 4, None, None, None, None, None),
    ]
    log_unreadable_batches(lines)
    assert ["batch_1.csv" in message for message in caplog.messages] == [True]


def test_corrupt_batch_file_is_skipped_entirely_and_logged(spark, tmp_path, caplog):
    content = gzip.compress(
        "\r\n".join(
            [MOVIES_CSV_HEADER, *(f"{n},Title,,1,1" for n in range(90_000))]
        ).encode()
    )
    (tmp_path / "batch_1.csv.gz").write_bytes(content[: len(content) // 2])
    (tmp_path / "batch_2.csv.gz").write_bytes(b"not compressed at all")
    assert parse_batch_records(read_batch_lines(spark, str(tmp_path))).isEmpty()

    (tmp_path / "batch_3.csv.gz").write_bytes(
        gzip.compress(f"{MOVIES_CSV_HEADER}\r\n7\r\n\r\n007\r\nx\r\n".encode())
    )
    lines = read_batch_lines(spark, str(tmp_path))
    assert collect_sorted_rows(batch_files(lines)) == [
        (1, "unreadable", 0, 0, 0, 0, 0, 0),
        (2, "unreadable", 0, 0, 0, 0, 0, 0),
        (3, "read", 4, 1, 3, 1, 1, 1),
    ]
    log_unreadable_batches(lines)
    assert (
        len(caplog.messages) == 2
        and "batch_1.csv.gz" in caplog.text
        and "batch_2.csv.gz" in caplog.text
    )


def test_unnumbered_batch_files_sort_after_numbered_files(spark, tmp_path):
    for movie_id, filename in enumerate(["batch_7.csv", "another.csv", "more.csv"]):
        (tmp_path / filename).write_text(f"{MOVIES_CSV_HEADER}\n{movie_id}\n")
    records_df = parse_batch_records(read_batch_lines(spark, str(tmp_path)))
    assert collect_sorted_rows(records_df.select("batch_no", "id")) == [
        (7, 0),
        (8, 1),
        (9, 2),
    ]


@pytest.mark.parametrize("folder", ["", "absent"])
def test_empty_or_missing_batch_directory_returns_no_records(spark, tmp_path, folder):
    assert parse_batch_records(
        read_batch_lines(spark, str(tmp_path / folder))
    ).isEmpty()


def test_iso_language_lookup_has_one_name_per_code(spark):
    languages = load_iso_language_codes(spark).collect()
    assert len(dict(languages)) == len(languages) > 180
    assert dict(languages)["fr"] == "French"
