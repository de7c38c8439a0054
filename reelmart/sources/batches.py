"""Read and parse CSV batches of previously fetched budget and revenue figures.

Batches are read as text and validated line by line. Spark's CSV reader cannot do that: it silently repairs
malformed quoting, and does not distinguish lines with too few fields (valid here) from lines with too many.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    get,
    lit,
    make_valid_utf8,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    when,
)

from reelmart.functions.text import FIELD_PARSERS
from reelmart.operators.frames import create_empty_df
from reelmart.operators.merge import build_new_dimension_rows
from reelmart.operators.sizes import with_size_stats
from reelmart.operators.skew import salted_join
from reelmart.schemas import BATCH_LINES, MOVIE_FIELDS
from reelmart.storage.files import Location
from reelmart.storage.scratch import materialize

log = logging.getLogger(__name__)

# A CSV field is either fully double-quoted, with inner quotes doubled, or contains no quotes or commas.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'
_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"
_BATCH_NUMBER_PATTERN = r"batch_(?:no=)?([0-9]+)(?:\.[^/]*|/[^/]*)\z"


def read_batch_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read (batch_no, line_no, line_text, file) from all files under ``folder``, which may be empty or missing.

    ``batch_7.csv`` and ``batch_no=7/part.csv`` both map to batch 7. Files without their own batch number are
    numbered after the rest, in path order. Invalid UTF-8 bytes are replaced with U+FFFD, and a file that cannot be
    fully read yields a single line containing that character. Batches are small, so each is read as a whole file,
    which rules out partial reads.
    """
    if not Location(spark, folder).exists():
        return create_empty_df(spark, f"{BATCH_LINES}, file string")
    options = {
        "recursiveFileLookup": True,
        "ignoreCorruptFiles": True,
        "ignoreMissingFiles": True,
    }
    file_path = col("_metadata.file_path").alias("file")
    files_df = materialize(
        spark.read.load(folder, "binaryFile", **options).select(file_path)
    )
    contents_df = spark.read.load(folder, "text", wholetext=True, **options).select(
        file_path, "value"
    )
    batch_no = regexp_extract("file", _BATCH_NUMBER_PATTERN, 1).try_cast("bigint")
    numbered_df = (
        files_df.groupBy(batch_no.alias("batch_no"))
        .agg(F.min("file").alias("file"))
        .dropna()
    )
    batches_df = numbered_df.unionByName(
        build_new_dimension_rows(numbered_df, files_df, "batch_no", "file")
    )
    text = regexp_replace(
        coalesce(make_valid_utf8("value"), lit(_REPLACEMENT_CHAR)), r"(\r\n?|\n)\z", ""
    )
    lines = posexplode(split(text, r"\r\n?|\n")).alias("index", "line_text")
    lines_df = batches_df.join(contents_df, "file", "left").select(
        "batch_no", lines, "file"
    )
    return materialize(
        lines_df.selectExpr("batch_no", "index + 1L AS line_no", "line_text", "file")
    )


def find_unreadable_batches(lines_df: DataFrame) -> DataFrame:
    """Return one row per corrupt or non-UTF-8 file, with its batch_no and, if available, its path."""
    return (
        lines_df.filter(col("line_text").contains(_REPLACEMENT_CHAR))
        .drop("line_no", "line_text")
        .distinct()
    )


def log_unreadable_batches(lines_df: DataFrame) -> None:
    """Log a warning for each file that ``parse_batch_records`` skips."""
    for batch in find_unreadable_batches(lines_df).toLocalIterator():
        log.warning(
            "Skipping a batch file that is damaged or not UTF-8: %s", batch.asDict()
        )


def parse_batch_records(
    lines_df: DataFrame, fields: Sequence[str] = MOVIE_FIELDS
) -> DataFrame:
    """Parse the records of all readable files into batch_no, line_no and the typed ``fields``.

    Skips headers, blank lines, and lines with extra fields or malformed quoting. Missing trailing fields are null.
    """
    readable_df = salted_join(
        lines_df,
        with_size_stats(find_unreadable_batches(lines_df).select("batch_no")),
        "batch_no",
        "left_anti",
    )
    # Wrap the array in explode so it is evaluated once per line, regardless of downstream filters.
    split_df = readable_df.withColumn(
        "texts", explode(array(_split_csv_line(col("line_text"))))
    )
    records_df = split_df.filter(
        f"line_no > 1 AND line_text <> '' AND array_size(texts) <= {len(MOVIE_FIELDS)}"
    )
    typed_columns = (
        FIELD_PARSERS[name](get("texts", MOVIE_FIELDS.index(name))).alias(name)
        for name in fields
    )
    return records_df.select("batch_no", "line_no", *typed_columns)


def _split_csv_line(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if its quoting is malformed.

    Most lines contain no quotes and only need a plain split on commas.
    """
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"))
    unquoted_fields = transform(
        raw_fields, lambda field: regexp_replace(field, r'\A"|"\z|"(")', "$1")
    )
    has_valid_quoting = line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")
    return when(~line.contains('"'), split(line, ",")).when(
        has_valid_quoting, unquoted_fields
    )
