"""Streaming jobs for movie ingestion and monthly revenue aggregation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, isnull, struct

from reelmart.functions.text import parse_id
from reelmart.plans.cleaning import parse_movies_with_defaults
from reelmart.plans.links import dated_movies
from reelmart.schemas import FACT_MOVIES, MONEY, MOVIE_FIELDS, RAW_MOVIES
from reelmart.storage.ranges import RangedTable
from reelmart.storage.scratch import materialize
from reelmart.storage.store import Snapshot, TableStore
from reelmart.streaming.rolling import upsert_changes
from reelmart.streaming.runner import (
    FileStreamSource,
    run_incremental_stream,
    run_aggregate_stream,
)

INTAKE_TABLE = "movie_intake"
REJECTS_TABLE = "refused_movies"
MONTHLY_REVENUE_TABLE = "monthly_revenue"

_INTAKE_SCHEMA = (
    f"id bigint, line_no bigint, title string, release_date date, budget {MONEY}, revenue {MONEY}, "
    "num_records bigint"
)


def ingest_movies(arrivals: FileStreamSource, store: TableStore) -> DataFrame:
    """Upsert the first parsed record per id into INTAKE_TABLE; append records with no valid id to REJECTS_TABLE.

    "First" means lowest ``line_no``, not earliest arrival. The table itself holds the deduplication state, which
    avoids a state store that grows with the number of ids.
    """
    table = RangedTable(store, INTAKE_TABLE, _INTAKE_SCHEMA, "id")

    def write_batch(batch_df: DataFrame) -> dict[str, Snapshot]:
        valid_df = (
            parse_movies_with_defaults(batch_df)
            .filter("id IS NOT NULL")
            .withColumn("num_records", expr("1L"))
        )
        rejects_snapshot = store.write(
            REJECTS_TABLE, batch_df.filter(isnull(parse_id("id"))), append=True
        )
        return {
            REJECTS_TABLE: rejects_snapshot,
            INTAKE_TABLE: upsert_changes(
                table, materialize(_keep_first_records(valid_df)), _keep_first_records
            ),
        }

    run_incremental_stream(
        INTAKE_TABLE,
        arrivals.read(store.spark, RAW_MOVIES),
        store,
        write_batch,
        arrivals.interval,
    )
    return store.read(INTAKE_TABLE, _INTAKE_SCHEMA)


def track_monthly_revenue(arrivals: FileStreamSource, store: TableStore) -> DataFrame:
    """Update MONTHLY_REVENUE_TABLE with each month's release count, revenue and top-grossing movie as facts arrive.

    Old releases can arrive at any time, so there is no watermark. State size is bounded by the number of months.
    """
    facts_df = dated_movies(
        {FACT_MOVIES: arrivals.read(store.spark, FACT_MOVIES.schema)}
    )
    totals_df = facts_df.groupBy("year", "month").agg(
        count("*").alias("num_movies"),
        F.sum("revenue").alias("total_revenue"),
        expr("min(if(revenue IS NULL, NULL, struct(-revenue, id))).id AS top_movie_id"),
    )
    run_aggregate_stream(MONTHLY_REVENUE_TABLE, totals_df, store, arrivals.interval)
    return store.read(MONTHLY_REVENUE_TABLE, totals_df.schema.toDDL())


def _keep_first_records(df: DataFrame) -> DataFrame:
    deduplicated_df = df.groupBy("id").agg(
        F.min(struct("line_no", *MOVIE_FIELDS[1:])).alias("first"),
        F.sum("num_records").alias("num_records"),
    )
    return deduplicated_df.select("id", "first.*", "num_records")
