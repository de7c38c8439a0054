"""A small catalogue covering every kind of data quality issue. All data, including corrupted text, is synthetic."""

import csv
import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from decimal import Decimal
from itertools import groupby
from math import nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelmart import schemas
from reelmart.sources.warehouse import EXTRACT_NAMES

SCHEMAS = {
    "movies_main": schemas.RAW_MOVIES,
    "movie_extended": schemas.RAW_DETAILS,
    "ratings": schemas.RATING_EXPORTS,
    "budget_batches": schemas.BATCH_LINES,
    "search_hits": schemas.SEARCH_HITS,
    "language_codes": schemas.LANGUAGE_CODES,
    **{name: table.schema for table, name in EXTRACT_NAMES.items()},
}

SPECIAL_CHARS_TITLE = ' Say "Hi", C:\\new\nline '
LONG_TITLE = "Él" * 130
MOVIES_CSV_HEADER = "id,title,release_date,budget,revenue"
NEW_YEAR_EPOCH_SECONDS = 1704067200
SECONDS_PER_DAY = 86400

_US = "{'iso_3166_1': 'US', 'name': 'United States'}"
_EN = "{'iso_639_1': 'en', 'name': 'English'}"

ROWS = {
    "movies_main": [
        (10, "x1", "Alpha", "1/2/1995", "900000", "900000"),
        (20, "1", "Alpha", "12/31/1995", "1e6", " 2500000.505 "),
        (30, "001", "Alpha Again", "1996-1-1", "0", "junk"),
        (35, "1", "Alpha", "12/31/1995", "1e6", " 2500000.505 "),
        (40, "2", "Alpha", "2001-05-05", "500000", "500000"),
        (50, "3", "", "2001-05-05", "500000", "500000"),
        (55, "3", "Late Title", "2001-05-05", "500000", "500000"),
        (60, "4", "Beta", "1995-02-30", "0", "300000"),
        (70, "5", "Gamma", None, "200000", "200000"),
        (80, "6", "Delta", "5-1-2024", "NaN", "0"),
        (90, "7", "Epsilon", "6-1-2024", "99999.99", "-5"),
        (100, "8", SPECIAL_CHARS_TITLE, "7-1-2024", "100000", "100000"),
        (110, "9", LONG_TITLE, "1000-01-01", "100000", "9999999999.99"),
        (120, "10", "alpha", "2021-01-01", "400000", "0"),
        (130, None, None, None, None, None),
        (140, "9223372036854775808", "Overflow", "2000-01-01", "100000", "100000"),
    ],
    "movie_extended": [
        ("1", "Drama, Comedy,,Drama", "Acme,Bolt, Ltd.", f"[{_US}, {_US}]", f"[{_EN}]"),
        ("1", "Drama, Comedy,,Drama", "Acme,Bolt, Ltd.", f"[{_US}, {_US}]", f"[{_EN}]"),
        (
            "01",
            "Noir",
            "",
            "[{'name': 'USA', 'iso_3166_1': 'US'}]",
            "[{'iso_639_1': 'en', 'name': ''}]",
        ),
        (
            "4",
            " ",
            "Zed",
            "[{'iso_3166_1': 'CI', 'name': \"C\\xf4te d'Ivoire\"}]",
            "[{'iso_639_1': 'sh'}]",
        ),
        (
            "8",
            "Drama",
            "X" * 256,
            "[{'iso_3166_1': 'US', 'name': None}, {'iso_3166_1': 'LONG'}]",
            "nope",
        ),
        (
            "8",
            None,
            None,
            f"[{_US}",
            "[{'iso_639_1': 'zz', 'name': '?????'}, {'iso_639_1': None, 'name': 'x'}]",
        ),
        ("9", "", None, " [ ] ", "[]"),
        ("77", "Western", "Acme", f"[{_US}]", f"[{_EN}]"),
        ("bad", "Horror", None, None, None),
        (None, None, None, None, None),
    ],
    "ratings": [
        (1, (3.0, 10, 0.5), NEW_YEAR_EPOCH_SECONDS, date(2024, 1, 2)),
        (1, (3.0, 10, 0.5), NEW_YEAR_EPOCH_SECONDS, date(2024, 1, 2)),
        (1, (3.0, 10, 0.5), NEW_YEAR_EPOCH_SECONDS, date(2024, 1, 9)),
        (
            1,
            (3.5, 12, nan),
            NEW_YEAR_EPOCH_SECONDS + 9 * SECONDS_PER_DAY,
            date(2024, 1, 11),
        ),
        (
            1,
            (nan, 12, 0.9),
            NEW_YEAR_EPOCH_SECONDS + 9 * SECONDS_PER_DAY,
            date(2024, 1, 11),
        ),
        (1, (3.2, 11, None), NEW_YEAR_EPOCH_SECONDS + 5, date(2024, 1, 11)),
        (4, None, None, date(2024, 1, 2)),
        (4, (None, None, None), None, date(2024, 1, 9)),
        (8, (4.0, 1, None), -1, date(2024, 1, 2)),
        (20, (1.0, 2, 0.1), 2**31, date(2024, 1, 2)),
        (99, (2.0, 2, 0.1), NEW_YEAR_EPOCH_SECONDS, date(2024, 1, 2)),
        (None, (5.0, 3, 0.0), NEW_YEAR_EPOCH_SECONDS, date(2024, 1, 9)),
    ],
    "budget_batches": [
        (1, 1, MOVIES_CSV_HEADER),
        (1, 2, "6,Delt\N{REPLACEMENT CHARACTER},2024-01-05,700000,700000"),
        (1, 3, "4,Beta,2002-02-02,111111,1"),
        (2, 1, MOVIES_CSV_HEADER),
        (2, 2, "4,Beta,2002-02-02,222222,1,"),
        (2, 3, '4,"unclosed,2002-02-02,333333,1'),
        (2, 4, ""),
        (2, 5, '04,"Be""ta, ",2002-02-02,444444.005,1'),
        (2, 6, "10,alpha"),
        (10, 1, MOVIES_CSV_HEADER),
        (10, 2, "4,Beta,2002-02-02,555555,1"),
        (10, 3, "10,alpha,2021-01-01,1,800000"),
        (10, 4, "junk"),
    ],
    "search_hits": [
        (1, "Beta", 3, "1999-09-09", 1.0, 1.0),
        (2, "Beta", 2, "2002-02-02", 650000.5, nan),
        (3, "Beta", 2, "2003-03-03", 2.0, 2.0),
        (4, "Gamma", 1, "", 5.0, 5.0),
        (5, "Gamma", 2, "2004-04-04", 5.0, 5.0),
        (6, "Delta", 1, None, -1.0, 0.0),
        (7, "alpha", 1, None, nan, 0.0),
    ],
    "language_codes": [("en", "English"), ("sh", "Not This")],
    "wh_movies": [
        (1, "Alpha", 19940101, Decimal("1000000"), None),
        (8, SPECIAL_CHARS_TITLE, 20240107, Decimal("100000"), Decimal("100000")),
        (20, "Twin", 20190315, Decimal("10"), Decimal("50.01")),
        (21, "Twin", 20190315, Decimal("0"), Decimal("50.01")),
        (22, None, 20190315, None, None),
        (23, "Spring", 20200229, Decimal("70"), Decimal("-3")),
        (24, "Autumn", 20201101, Decimal("5"), Decimal("50.01")),
        (25, "No Such Day", 20190229, Decimal("1"), Decimal("900")),
        (26, "Undated", None, Decimal("2"), Decimal("0")),
        (27, "Early", 20170601, Decimal("4"), Decimal("9")),
    ],
    "wh_ratings": [
        (1, 4.5, 99, 0.1, NEW_YEAR_EPOCH_SECONDS + 99 * SECONDS_PER_DAY),
        (8, 4.0, 1, nan, -1),
        (20, nan, 7, None, None),
        (21, 4.5, None, 0.2, 5),
        (24, 2.25, 0, 0.2, 5),
        (98, 5.0, 5, 0.0, 5),
    ],
    "wh_genres": [
        (3, "Drama"),
        (9, "Drama"),
        (4, " Comedy"),
        (5, None),
        (6, "NaN"),
        (7, "Unused"),
    ],
    "wh_companies": [
        (2, "Acme"),
        (5, "Acme"),
        (6, " ACME"),
        (7, "nan"),
        (8, None),
        (11, "Bolt"),
        (14, "Solo"),
    ],
    "wh_movie_genres": [
        (1, 9),
        (1, 4),
        (1, 6),
        (20, 3),
        (20, 9),
        (21, 3),
        (22, 5),
        (24, 77),
        (25, 3),
        (98, 3),
    ],
    "wh_movie_companies": [
        *((1, company) for company in (5, 6, 7, 11)),
        *((20, company) for company in (2, 5, 11)),
        *((21, company) for company in (2, 8, 11, 99)),
        *((98, company) for company in (2, 14)),
    ],
}


def create_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame via Arrow to avoid starting a Python worker."""
    return spark.createDataFrame(create_arrow_table(rows, schema))


def write_tables(
    data_dir: Path, rows_by_table: Mapping[str, Iterable[Sequence]]
) -> str:
    """Write every table to ``data_dir`` as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(rows_by_table.get(name, []), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def write_supplier_files(data_dir: Path) -> str:
    """Write the catalogue's supplier data as CSV and JSON files, alongside its Parquet lookup tables."""
    write_tables(
        data_dir, {name: ROWS[name] for name in ("search_hits", "language_codes")}
    )
    _write_csv(
        data_dir / "movies_main.csv",
        schemas.MOVIE_FIELDS,
        (row[1:] for row in ROWS["movies_main"]),
    )
    _write_csv(
        data_dir / "movie_extended.csv", schemas.DETAIL_FIELDS, ROWS["movie_extended"]
    )
    documents = create_arrow_table(
        ROWS["ratings"], schemas.RATING_DOCUMENTS
    ).to_pylist()
    (data_dir / "ratings.json").write_text(json.dumps(documents, indent=1))
    (data_dir / "budget_batches").mkdir()
    for batch_no, lines in groupby(ROWS["budget_batches"], key=lambda line: line[0]):
        content = "".join(f"{text}\n" for _, _, text in lines).encode()
        corrupted = content.replace("\N{REPLACEMENT CHARACTER}".encode(), b"\xe1")
        (data_dir / "budget_batches" / f"batch_{batch_no}.csv").write_bytes(corrupted)
    return str(data_dir)


def _write_csv(path: Path, header: Sequence[str], rows: Iterable[Sequence]) -> None:
    with path.open("w", encoding="utf-8", newline="") as file:
        csv.writer(file).writerows([header, *rows])
