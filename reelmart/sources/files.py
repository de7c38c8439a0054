"""Readers for a delivery's CSV and JSON files. A path may be a single file, a folder of part files or a glob.

The caller specifies the layout, so parsing never depends on input size. With ``multiline``, CSV fields may contain
line breaks and a JSON file is a single array; such files are not splittable, so large deliveries should use multiple
part files. Without it, each line is a record, and even a single file can be split across tasks.
"""

from collections.abc import Sequence
from contextlib import suppress

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    isnotnull,
    lit,
    max_by,
    monotonically_increasing_id,
    raise_error,
    regexp_replace,
    replace,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from reelmart.functions.text import non_empty
from reelmart.operators.ordering import ORDINAL, SLICE, number_sliced_rows
from reelmart.schemas import DETAIL_FIELDS, MOVIE_FIELDS, RATING_DOCUMENTS
from reelmart.storage.scratch import materialize

# RFC 4180: quotes are escaped by doubling, and backslashes and surrounding whitespace are literal. An unescaped
# quote inside a quoted field is an error, because it makes the end of the record ambiguous.
CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "unescapedQuoteHandling": "RAISE_ERROR",
}

# Column holding the raw text of records whose field count differs from the header's.
_CORRUPT_RECORD = "_misshapen"


class MissingColumnError(ValueError):
    """An input is missing a required column."""


class UnclosedQuoteError(ValueError):
    """A CSV file ends inside a quoted field, so all subsequent records would be parsed as part of that field."""


def require_columns(
    path: str, actual_columns: Sequence[str], required_columns: Sequence[str]
) -> None:
    missing_columns = [
        column for column in required_columns if column not in actual_columns
    ]
    if missing_columns:
        raise MissingColumnError(
            f"{path} lacks the required columns: {', '.join(missing_columns)}"
        )


def read_movies_csv(
    spark: SparkSession, path: str, multiline: bool = True
) -> DataFrame:
    """Read raw movie records, adding a 1-based record number as ``line_no`` if the file has no such column."""
    records_df = _read_csv(spark, path, MOVIE_FIELDS, multiline)
    if "line_no" not in records_df.columns:
        records_df = _with_record_number(records_df, "line_no")
    return records_df.select(col("line_no").cast("bigint"), *MOVIE_FIELDS)


def read_details_csv(
    spark: SparkSession, path: str, multiline: bool = True
) -> DataFrame:
    """Read raw movie details: a movie id and four list columns."""
    return _read_csv(spark, path, DETAIL_FIELDS, multiline).select(*DETAIL_FIELDS)


def read_ratings_json(
    spark: SparkSession, path: str, multiline: bool = True
) -> DataFrame:
    """Read rating documents. Missing fields are null; a malformed file fails the job instead of yielding nulls."""
    return (
        spark.read.schema(RATING_DOCUMENTS)
        .options(multiLine=multiline, mode="FAILFAST")
        .json(path)
    )


def read_csv_header(
    spark: SparkSession, path: str, required_columns: Sequence[str]
) -> list[str]:
    """Return the column names after checking for ``required_columns``. Any order and extra columns are allowed."""
    header = spark.read.options(**CSV_DIALECT).csv(path).columns
    require_columns(path, header, required_columns)
    return header


def _read_csv(
    spark: SparkSession, path: str, required_columns: Sequence[str], multiline: bool
) -> DataFrame:
    """Read ``required_columns`` and any ``line_no`` as strings. Spark rejects part files with a different header."""
    header = read_csv_header(spark, path, required_columns)
    output_columns = [
        column for column in header if column in (*required_columns, "line_no")
    ]
    if not multiline:
        return (
            spark.read.options(**CSV_DIALECT, enforceSchema=False)
            .csv(path, _string_schema(header))
            .select(*output_columns)
        )
    _require_closed_quotes(spark, path)
    line_sep, names = _detect_line_separator(spark, path, header)
    reader = spark.read.options(
        **CSV_DIALECT, multiLine=True, lineSep=line_sep, enforceSchema=False
    )
    raw_df = reader.csv(
        path,
        _string_schema([*names, _CORRUPT_RECORD]),
        columnNameOfCorruptRecord=_CORRUPT_RECORD,
    )
    *fields, last_field = (col(f"`{name.replace('`', '``')}`") for name in names)
    has_merged_records = isnotnull(_CORRUPT_RECORD) & last_field.rlike(r"[\r\n](?!\z)")
    message = concat(
        lit("Two records are not separated as the header is, in "),
        "_metadata.file_path",
    )
    clean_last_field = when(has_merged_records, raise_error(message)).otherwise(
        non_empty(regexp_replace(last_field, r"\r\z", ""))
    )
    is_blank = fields[0].eqNullSafe("\r") & fields[1].isNull()
    # Pack all fields into one array to prevent column pruning, so the parser can detect malformed records.
    records_df = raw_df.filter(~is_blank).select(
        explode(array(array(*fields, clean_last_field))).alias("fields")
    )
    return records_df.select(
        *(
            col("fields")[header.index(column)].alias(column)
            for column in output_columns
        )
    )


def _detect_line_separator(
    spark: SparkSession, path: str, header: list[str]
) -> tuple[str, list[str]]:
    """Return the line separator (LF, unless the header ends in a bare CR) and the column names parsed with it.

    If it auto-detected CRLF, the parser would alter line breaks inside fields and merge records split by a bare LF.
    """
    with suppress(Py4JJavaError, PySparkException):
        *names, last_name = (
            spark.read.options(**CSV_DIALECT, multiLine=True, lineSep="\n")
            .csv(path)
            .columns
        )
        if len(names) + 1 == len(header):
            return "\n", [*names, last_name]
    return "\r", header


def _string_schema(columns: Sequence[str]) -> StructType:
    return StructType([StructField(column, StringType()) for column in columns])


def _require_closed_quotes(spark: SparkSession, path: str) -> None:
    """Raise UnclosedQuoteError if the last quote in a file, ignoring doubled quotes, opens a field."""
    lines_df = spark.read.text(path).select(
        col("_metadata.file_path").alias("file"),
        struct("_metadata.file_block_start", monotonically_increasing_id()).alias(
            "position"
        ),
        replace("value", lit('""')).alias("line"),
    )
    opens_field = max_by(
        col("line").rlike(r"""(?:\A|,)"[^",][^"]*+\z"""), "position"
    ).alias("is_open")
    files_df = (
        lines_df.filter(col("line").contains('"')).groupBy("file").agg(opens_field)
    )
    if unclosed_row := files_df.filter("is_open").first():
        raise UnclosedQuoteError(f"{unclosed_row.file} ends inside a quoted field")


def _with_record_number(df: DataFrame, column_name: str) -> DataFrame:
    """Add a 1-based record number that is consecutive across files, in path order.

    No record sort is needed: tasks read each split in order, so offsets follow from the cumulative split sizes.
    """
    split_id = struct("_metadata.file_path", "_metadata.file_block_start")
    indexed_df = df.withColumns(
        {SLICE: split_id, ORDINAL: monotonically_increasing_id()}
    )
    return number_sliced_rows(materialize(indexed_df), column_name)
