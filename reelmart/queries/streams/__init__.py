"""Dry runs of the streaming jobs. Each reads one table as a file stream source and returns the written output."""

from pyspark.sql import DataFrame, SparkSession

from reelmart.operators.frames import cast_decimals_to_double
from reelmart.queries.merges import create_scratch_warehouse
from reelmart.sources.warehouse import Warehouse
from reelmart.storage.scratch import new_scratch_path
from reelmart.storage.store import TableStore
from reelmart.streaming import movies, ratings
from reelmart.streaming.runner import FileStreamSource


def stream_ratings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stream of rating documents and return the resulting ratings table."""
    source = FileStreamSource(f"{data_dir}/ratings.parquet")
    return ratings.upsert_ratings(source, create_scratch_warehouse(spark, data_dir))


def stream_rating_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the rating documents and return counts of updates and rated movies per day and genre."""
    source = FileStreamSource(f"{data_dir}/ratings.parquet")
    warehouse = Warehouse.from_extract(spark, data_dir)
    return ratings.track_activity(
        source, warehouse, TableStore(spark, new_scratch_path(spark))
    )


def stream_movie_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the stream of raw movie records and return the first record for each id."""
    source = FileStreamSource(f"{data_dir}/movies_main.parquet")
    return cast_decimals_to_double(
        movies.ingest_movies(source, TableStore(spark, new_scratch_path(spark)))
    )


def stream_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the fact rows and return the monthly revenue totals."""
    source = FileStreamSource(f"{data_dir}/wh_movies.parquet")
    store = TableStore(spark, new_scratch_path(spark))
    return cast_decimals_to_double(movies.track_monthly_revenue(source, store))
