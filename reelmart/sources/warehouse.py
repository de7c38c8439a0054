"""Read access to the star schema tables in a table store or a warehouse extract."""

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from reelmart.operators.frames import create_empty_df
from reelmart.schemas import (
    COMPANIES,
    DIM_RATINGS,
    FACT_MOVIES,
    GENRES,
    STAR_TABLES,
    Table,
)
from reelmart.storage.files import Location
from reelmart.storage.store import Snapshot, TableStore

Star = Mapping[Table, DataFrame]

# A warehouse extract is a folder with one Parquet table, <name>.parquet, for each of these.
EXTRACT_NAMES = {
    FACT_MOVIES: "wh_movies",
    DIM_RATINGS: "wh_ratings",
    GENRES.dimension: "wh_genres",
    COMPANIES.dimension: "wh_companies",
    GENRES.bridge: "wh_movie_genres",
    COMPANIES.bridge: "wh_movie_companies",
}


class Warehouse(Star):
    """The eleven star schema tables, read with their declared schemas. A table that was never written is empty."""

    def __init__(self, spark: SparkSession, paths: Mapping[Table, Sequence[str]]):
        self._spark = spark
        self._paths = paths
        self._opened: dict[Table, DataFrame] = {}

    @classmethod
    def from_extract(cls, spark: SparkSession, folder: str) -> "Warehouse":
        return cls(
            spark, {table: [extract_path(folder, table)] for table in EXTRACT_NAMES}
        )

    @classmethod
    def from_store(cls, store: TableStore) -> "Warehouse":
        """Return a warehouse pinned to the currently published snapshots, unaffected by later loads."""
        published_tables = (
            table for table in STAR_TABLES if table.name in store.snapshots
        )
        return cls(
            store.spark,
            {
                table: store.folders(store.snapshots[table.name])
                for table in published_tables
            },
        )

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> "Warehouse":
        """Open the store at ``root``. A mistyped path raises LookupError instead of reading as an empty warehouse."""
        store = TableStore(spark, root)
        if FACT_MOVIES.name not in store.snapshots:
            raise LookupError(f"{store.root} holds no star tables")
        return cls.from_store(store)

    def __getitem__(self, table: Table) -> DataFrame:
        if table not in self._paths:
            return create_empty_df(self._spark, table.schema)
        # Reuse the DataFrame: opening a table lists its files, which is slow on object stores.
        if table not in self._opened:
            self._opened[table] = self._spark.read.schema(table.schema).parquet(
                *self._paths[table]
            )
        return self._opened[table]

    def __iter__(self) -> Iterator[Table]:
        return iter(STAR_TABLES)

    def __len__(self) -> int:
        return len(STAR_TABLES)


def extract_path(folder: str, table: Table) -> str:
    return f"{folder}/{EXTRACT_NAMES[table]}.parquet"


def register_extract(store: TableStore, folder: str) -> TableStore:
    """Initialize an empty store from a warehouse extract. Its files are referenced in place and never modified."""
    if store.snapshots:
        raise ValueError("Only an empty store can adopt an extract")
    folder = Location(store.spark, folder).uri
    store.publish(
        {
            table.name: Snapshot([extract_path(folder, table)], table.schema)
            for table in EXTRACT_NAMES
        }
    )
    return store
