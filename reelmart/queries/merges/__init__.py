"""Queries that merge a delivery into individual tables of a scratch warehouse and return the written result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from reelmart.operators.frames import cast_decimals_to_double, union_with_label
from reelmart.operators.merge import ACTION
from reelmart.operators.skew import salted_join
from reelmart.plans import star, trends
from reelmart.plans.cleaning import clean_lists, clean_movies
from reelmart.schemas import (
    COMPANIES,
    COUNTRIES,
    DIM_RATINGS,
    FACT_MOVIES,
    GENRES,
    LANGUAGES,
    Facet,
    Table,
)
from reelmart.session import map_concurrently
from reelmart.sources.delivery import Delivery
from reelmart.sources.warehouse import Warehouse, register_extract
from reelmart.storage.scratch import materialize, new_scratch_path
from reelmart.storage.store import TableStore


def create_scratch_warehouse(spark: SparkSession, data_dir: str) -> TableStore:
    """Create a warehouse in a scratch directory, seeded from the extract in ``data_dir``."""
    return register_extract(TableStore(spark, new_scratch_path(spark)), data_dir)


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down how ``upsert_movies`` changes monthly revenue: new movies, revised amounts and date changes."""
    facts = star.build_fact_movies(clean_movies(Delivery(spark, data_dir)))
    return cast_decimals_to_double(
        trends.restatement(Warehouse.from_extract(spark, data_dir)[FACT_MOVIES], facts)
    )


def _flag_new(merged: DataFrame) -> DataFrame:
    return merged.withColumn("is_new", col(ACTION) == "inserted").drop(ACTION)
