"""Lossless CSV output that preserves commas, quotes, backslashes, line breaks and surrounding whitespace."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract

from reelmart.operators.frames import create_empty_df
from reelmart.sources.files import CSV_DIALECT
from reelmart.storage.files import Location

# Null is written as an empty field and an empty string as "". Spark reads both as null by default, so nullValue
# is set to a sentinel that does not occur in text: a Unicode noncharacter.
_UNUSED_NULL_MARKER = chr(0xFFFF)


def write_csv(df: DataFrame, folder: str) -> None:
    """Write ``df`` to a new folder as UTF-8 CSV part files, each with a header."""
    df.write.options(**CSV_DIALECT).csv(folder)


def read_written_csv(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read CSV files written by this module. Return an empty DataFrame if the folder does not exist."""
    if not Location(spark, folder).exists():
        return create_empty_df(spark, schema)
    reader = spark.read.schema(schema).options(
        **CSV_DIALECT, multiLine=True, nullValue=_UNUSED_NULL_MARKER
    )
    return reader.option("mode", "FAILFAST").csv(folder)


def append_csv_batches(df: DataFrame, folder: str, order: str) -> None:
    """Write one file, ``batch_no=<n>/part-*.csv``, for each batch in ``df`` that is not yet in ``folder``.

    Batches must be of bounded size. Rows are sorted by the ``order`` column, which is not written. Each task commits
    its files on completion, so finished batches survive an interruption and a rerun writes only the remaining ones.
    """
    pending_df = df.join(
        list_completed_batches(df.sparkSession, folder), "batch_no", "left_anti"
    )
    (
        pending_df.repartition("batch_no")
        .sortWithinPartitions("batch_no", order)
        .drop(order)
        .write.partitionBy("batch_no")
        .options(**CSV_DIALECT)
        .option("mapreduce.fileoutputcommitter.algorithm.version", 2)
        .csv(folder, mode="append")
    )


def list_completed_batches(spark: SparkSession, folder: str) -> DataFrame:
    """The ``batch_no`` of each file that ``append_csv_batches`` has written to ``folder``. No file is opened."""
    if not Location(spark, folder).exists():
        return create_empty_df(spark, "batch_no bigint")
    files_df = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    batch_no = regexp_extract("path", r"batch_no=([0-9]+)/[^/]*\z", 1).try_cast(
        "bigint"
    )
    return files_df.select(batch_no.alias("batch_no")).dropna().distinct()
