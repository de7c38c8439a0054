"""Enforce the column types, primary keys and foreign keys of declared tables, since Parquet does not."""

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    raise_error,
    when,
)

from reelmart.operators.dedup import last_per_key
from reelmart.operators.frames import union_all, replace_nan_with_null
from reelmart.operators.sizes import fits_broadcast
from reelmart.operators.skew import find_hot_keys, salted_join
from reelmart.schemas import Table

MISSING_PARENT = "missing_parent"

_MAX_REPORTED_VIOLATIONS = 10


class ConstraintError(ValueError):
    """Raised when a table is missing a declared column or violates a foreign key."""


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select the declared columns in schema order, cast them to their declared types and replace NaN with null."""
    missing_cols = [column for column in table.columns if column not in df.columns]
    if missing_cols:
        raise ConstraintError(
            f"{table.name} lacks the columns {', '.join(missing_cols)}"
        )
    casts = (
        f"CAST({column} AS {dtype}) AS {column}"
        for column, dtype in table.columns.items()
    )
    return replace_nan_with_null(df).selectExpr(*casts)


def deduplicate_by_primary_key(df: DataFrame, table: Table) -> DataFrame:
    """Keep one row per primary key, chosen by the table's precedence columns."""
    return last_per_key(df, table.key, table.precedence)


def prepare_for_merge(df: DataFrame, table: Table) -> DataFrame:
    """Conform to the table schema and deduplicate by primary key. A null key fails the job at evaluation time."""
    not_null_checks = {
        column: coalesce(column, raise_error(f"{table.name}.{column} is null"))
        for column in table.key
    }
    return deduplicate_by_primary_key(
        conform_to_schema(df, table).withColumns(not_null_checks), table
    )


def count_rows_per_key(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Count rows per table and primary key value, using a single shuffle for all tables."""
    keys = union_all(
        df.selectExpr(f"'{table.name}' AS table_name", _key_value_expr(*table.key))
        for table, df in tables.items()
    )
    return keys.groupBy("table_name", "key_value").agg(count("*").alias("row_count"))


def find_orphan_keys(
    parent_keys: DataFrame, children: Mapping[str, DataFrame]
) -> DataFrame:
    """Return (child, key_value, row_count) for each non-null child key missing from ``parent_keys``.

    Each DataFrame must have exactly one column. A single aggregation over their union avoids a sort, scans
    the parent once and partially aggregates hot keys before the shuffle.
    """
    key_dfs = [parent_keys, *children.values()]
    keys = union_all(
        df.toDF("key_value").withColumn("side", lit(side))
        for side, df in enumerate(key_dfs)
    )
    counts = (
        f"struct('{name}' AS child, count_if(side = {n}) AS row_count)"
        for n, name in enumerate(children, 1)
    )
    return (
        keys.filter("key_value IS NOT NULL")
        .groupBy("key_value")
        .agg(
            expr("min(side) > 0 AS is_orphan"),
            expr(f"array({', '.join(counts)}) AS counts"),
        )
        .filter("is_orphan")
        .selectExpr("key_value", "inline(counts)")
        .filter("row_count > 0")
        .select("child", "key_value", "row_count")
    )


def find_foreign_key_violations(
    tables: Mapping[Table, DataFrame], table_names: Mapping[Table, str]
) -> list[DataFrame]:
    """Run ``find_orphan_keys`` for each referenced parent in ``tables``, labelling children ``<name>.<column>``."""
    children = defaultdict(dict)
    for table, df in tables.items():
        for column, parent in table.parents.items():
            children[parent][f"{table_names[table]}.{column}"] = df.select(column)
    return [
        find_orphan_keys(df.select(*table.key), children[table])
        for table, df in tables.items()
        if table in children
    ]


def validate_foreign_keys(tables: Mapping[Table, DataFrame]) -> None:
    """Raise ConstraintError with a few examples if any foreign key value has no parent row."""
    orphan_dfs = find_foreign_key_violations(
        tables, {table: table.name for table in tables}
    )
    violations = union_all(
        df.selectExpr("child || ' = ' || key_value AS text") for df in orphan_dfs
    )
    examples = [
        row.text for row in violations.orderBy("text").take(_MAX_REPORTED_VIOLATIONS)
    ]
    if examples:
        raise ConstraintError(f"No parent row for {'; '.join(examples)}")


def with_missing_parent(
    df: DataFrame, table: Table, parents: Mapping[Table, DataFrame]
) -> DataFrame:
    """Add MISSING_PARENT, naming the first non-null foreign key with no match in ``parents``, or null if all match."""
    violation_exprs = [lit(None).cast("string")]
    joined = df
    for column, parent in table.parents.items():
        match_col = f"_found_{column}"
        keys = parents[parent].selectExpr(
            f"{parent.key[0]} AS {column}", f"true AS {match_col}"
        )
        joined = salted_join(
            joined,
            keys,
            column,
            "left",
            [] if fits_broadcast(keys) else find_hot_keys(df, column),
        )
        violation_exprs.append(when(isnotnull(column) & isnull(match_col), column))
    return joined.select(*df.columns, coalesce(*violation_exprs).alias(MISSING_PARENT))


def _key_value_expr(*columns: str) -> str:
    return (
        " || '/' || ".join(f"string({column})" for column in columns) + " AS key_value"
    )
