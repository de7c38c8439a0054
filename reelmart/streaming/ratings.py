"""Streaming jobs for rating documents, which can be late or duplicated.

Late documents must always be processed, so a watermark could never evict state. State is therefore stored in
the output tables rather than in the executors' state stores.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count_if,
    date_from_unix_date,
    expr,
    lit,
    monotonically_increasing_id,
    unix_date,
)

from reelmart.jobs.load import ranged_table
from reelmart.operators.frames import union_all, replace_nan_with_null
from reelmart.operators.sizes import with_size_stats
from reelmart.operators.skew import salted_join
from reelmart.plans.cleaning import flatten_ratings
from reelmart.plans.links import join_facet_names
from reelmart.plans.rating_feed import rating_day
from reelmart.plans.star import get_latest_ratings
from reelmart.schemas import DIM_RATINGS, FACT_MOVIES, GENRES, RATING_DOCUMENTS
from reelmart.sources.warehouse import Star
from reelmart.storage.ranges import FILE, RangedTable
from reelmart.storage.scratch import materialize
from reelmart.storage.store import Snapshot, TableStore
from reelmart.streaming.rolling import upsert_changes
from reelmart.streaming.runner import FileStreamSource, run_incremental_stream

REFUSED = "refused_ratings"
UPDATES_TABLE = "rating_updates"
ACTIVITY_TABLE = "rating_activity"

_UPDATES_SCHEMA = "day int, id bigint, last_rated bigint"
_ACTIVITY_SCHEMA = (
    "rating_day date, genre_name string, num_updates bigint, num_movies bigint"
)
_MOVIE_DAY_KEY = ["day", "id"]


def upsert_ratings(arrivals: FileStreamSource, warehouse: TableStore) -> DataFrame:
    """Upsert each movie's latest rating into the warehouse. An older document never overwrites a newer one.

    Documents whose movie is not in the warehouse when they arrive are quarantined in the REFUSED table.
    """
    movies_table = ranged_table(warehouse, FACT_MOVIES)
    ratings_table = ranged_table(warehouse, DIM_RATINGS)

    def write_batch(batch_df: DataFrame) -> dict[str, Snapshot]:
        documents_df = flatten_ratings(batch_df)
        latest_df = materialize(get_latest_ratings(documents_df))
        accepted_df = materialize(
            latest_df.join(movies_table.near(latest_df).select("id"), "id")
        )
        rejected_df = _filter_unknown_documents(
            documents_df,
            unknown=latest_df.select("id").join(accepted_df, "id", "left_anti"),
        )
        return {
            REFUSED: warehouse.write(REFUSED, rejected_df, append=True),
            DIM_RATINGS.name: upsert_changes(
                ratings_table, accepted_df, get_latest_ratings
            ),
        }

    stream_df = arrivals.read(warehouse.spark, RATING_DOCUMENTS)
    run_incremental_stream(
        DIM_RATINGS.name, stream_df, warehouse, write_batch, arrivals.interval
    )
    return replace_nan_with_null(warehouse.read(DIM_RATINGS.name, DIM_RATINGS.schema))


def track_activity(
    arrivals: FileStreamSource, star: Star, store: TableStore
) -> DataFrame:
    """Maintain distinct update and movie counts per genre and UTC rating day in ACTIVITY_TABLE.

    UPDATES_TABLE stores each (movie, second) once, range-partitioned by day. A micro-batch reads only the days it
    contains, appends the new updates, and adds only those to the totals, which have one row per day and genre.
    """
    history_table = RangedTable(store, UPDATES_TABLE, _UPDATES_SCHEMA, "day")

    def write_batch(batch_df: DataFrame) -> dict[str, Snapshot]:
        incoming_df = batch_df.select(
            unix_date(rating_day()).alias("day"), expr("movie_id AS id"), "last_rated"
        )
        updates_df = materialize(incoming_df.dropna().distinct())
        # A movie has at most 86,400 updates per day, so this join cannot be skewed.
        matched_df = history_table.near(updates_df).join(
            updates_df.select(*_MOVIE_DAY_KEY).distinct(), _MOVIE_DAY_KEY, "left_semi"
        )
        existing_df = materialize(matched_df.drop(FILE))
        new_df = materialize(
            updates_df.join(existing_df, updates_df.columns, "left_anti")
        )
        deltas_df = join_facet_names(
            _compute_activity_deltas(new_df, existing_df), star, GENRES
        ).withColumn("rating_day", date_from_unix_date("day"))
        totals_df = (
            union_all([store.read(ACTIVITY_TABLE, _ACTIVITY_SCHEMA), deltas_df])
            .groupBy("rating_day", "genre_name")
            .agg(
                F.sum("num_updates").alias("num_updates"),
                F.sum("num_movies").alias("num_movies"),
            )
        )
        return {
            UPDATES_TABLE: history_table.insert(new_df),
            ACTIVITY_TABLE: store.write(ACTIVITY_TABLE, totals_df),
        }

    run_incremental_stream(
        ACTIVITY_TABLE,
        arrivals.read(store.spark, RATING_DOCUMENTS),
        store,
        write_batch,
        arrivals.interval,
    )
    return store.read(ACTIVITY_TABLE, _ACTIVITY_SCHEMA)


def _filter_unknown_documents(documents_df: DataFrame, unknown: DataFrame) -> DataFrame:
    """Return documents whose id is null or in ``unknown``, keeping duplicates. A small ``unknown`` avoids a shuffle."""
    # A unique position lets salting spread even exact duplicates across partitions.
    indexed_df = documents_df.withColumn("position", monotonically_increasing_id())
    matched_df = salted_join(
        indexed_df, with_size_stats(unknown), "id", "left_semi"
    ).drop("position")
    return matched_df.unionByName(documents_df.filter("id IS NULL"))


def _compute_activity_deltas(new_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Count new updates per movie and day. ``num_movies`` is 1 unless the movie was already counted for that day."""
    flagged_df = union_all(
        [
            new_df.withColumn("is_new", lit(True)),
            existing_df.withColumn("is_new", lit(False)),
        ]
    )
    deltas_df = flagged_df.groupBy(*_MOVIE_DAY_KEY).agg(
        count_if("is_new").alias("num_updates"),
        expr("if(every(is_new), 1L, 0L) AS num_movies"),
    )
    return deltas_df.filter("num_updates > 0")
