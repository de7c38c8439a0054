"""Export job: write the star schema as CSV for external tools.

Files are always at ``<output>/<folder>/<table>/part-*.csv``, and ``<output>/_SUCCESS`` marks a complete export.
A new export is written to a staging directory and then swapped in, so a failed write leaves the previous one intact.
Like all superseded output, the previous export is retained: it is moved under ``<output>/_unused``.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat_ws, count, length, lit

from reelmart.operators.constraints import conform_to_schema
from reelmart.operators.frames import union_all
from reelmart.schemas import DIM_DATE, FACETS, FACT_MOVIES, Table
from reelmart.session import map_concurrently
from reelmart.sinks.csv import read_written_csv, write_csv
from reelmart.sources.warehouse import Star
from reelmart.storage.files import Location

FOLDERS = {
    FACT_MOVIES: "tables",
    DIM_DATE: "dimensions",
    **{facet.dimension: "dimensions" for facet in FACETS},
    **{facet.bridge: "bridges" for facet in FACETS},
}

_MARKER, _UNUSED = "_SUCCESS", "_unused"


def export_star(spark: SparkSession, star: Star, output_dir: str) -> str:
    """Replace the export in ``output_dir`` and return the directory's URI."""
    root = Location(spark, output_dir)
    run_id = uuid4().hex
    staging_dir, archive_dir = (
        root.child(f"{_UNUSED}/{name}-{run_id}") for name in ("draft", "superseded")
    )
    map_concurrently(
        spark,
        lambda table: write_csv(
            conform_to_schema(star[table], table), _path(staging_dir.uri, table)
        ),
        FOLDERS,
    )
    staging_dir.child(_MARKER).create_text("")
    relative_paths = [
        _MARKER,
        *(f"{folder}/{table.name}" for table, folder in FOLDERS.items()),
    ]
    for path in relative_paths:
        if root.child(path).exists():
            root.child(path).move_to(archive_dir.child(path))
    for path in reversed(relative_paths):
        staging_dir.child(path).move_to(root.child(path))
    return root.uri


def list_unused_exports(spark: SparkSession, output_dir: str) -> list[str]:
    """List the directories of superseded and failed exports."""
    unused_dir = Location(spark, output_dir).child(_UNUSED)
    return sorted(unused_dir.child(name).uri for name in unused_dir.names())


def read_export(spark: SparkSession, export_dir: str) -> Star:
    return {
        table: read_written_csv(spark, _path(export_dir, table), table.schema)
        for table in FOLDERS
    }


def export_summary(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return each exported table's row count and total string length, so consumers can reconcile their imports."""
    summaries = []
    for table, df in read_export(spark, export_dir).items():
        string_cols = [
            column
            for column, data_type in table.columns.items()
            if data_type == "string"
        ]
        summaries.append(
            df.select(
                lit(table.name).alias("table_name"),
                lit(FOLDERS[table]).alias("folder"),
                count("*").alias("row_count"),
                coalesce(F.sum(length(concat_ws("", *string_cols))), lit(0)).alias(
                    "text_length"
                ),
            )
        )
    return union_all(summaries)


def _path(export_dir: str, table: Table) -> str:
    return f"{export_dir}/{FOLDERS[table]}/{table.name}"
