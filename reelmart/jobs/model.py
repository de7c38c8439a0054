"""The modelling job: build the eleven star schema tables from the cleaned layer."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from reelmart.functions.numbers import sum_or_zero
from reelmart.jobs.clean import read_cleaned_layer
from reelmart.operators.constraints import (
    conform_to_schema,
    count_rows_per_key,
    validate_foreign_keys,
)
from reelmart.operators.frames import create_labels_df, union_all
from reelmart.plans.star import build_star_tables
from reelmart.sources.warehouse import Star, Warehouse
from reelmart.storage.scratch import scratch_scope
from reelmart.storage.store import TableStore


def build_star(
    cleaned_path: str, language_codes: DataFrame, output: str, run_id: str | None = None
) -> Star:
    """Build and write the star schema tables from the cleaned layer at ``cleaned_path``.

    The tables are published together, and only if the written data satisfies all ten foreign key constraints.
    """
    spark = language_codes.sparkSession
    store = TableStore(spark, output)
    with scratch_scope(spark):
        tables = build_star_tables(
            read_cleaned_layer(TableStore(spark, cleaned_path)), language_codes
        )
        snapshots = store.write_all(
            {table.name: conform_to_schema(df, table) for table, df in tables.items()}
        )
    validate_foreign_keys(
        {table: store.open(snapshots[table.name]) for table in tables}
    )
    store.publish(snapshots, run_id)
    return Warehouse.from_store(store)


def star_summary(star: Star) -> DataFrame:
    """Count rows and distinct primary keys per table. The counts differ only where a code has several names."""
    key_counts = count_rows_per_key(star)
    table_names = create_labels_df(
        key_counts.sparkSession, "table_name", (table.name for table in star)
    )
    return (
        union_all([key_counts, table_names])
        .groupBy("table_name")
        .agg(
            sum_or_zero("row_count").alias("row_count"),
            count("row_count").alias("key_count"),
        )
    )
