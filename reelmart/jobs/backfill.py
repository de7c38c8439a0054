"""Backfill job: load missed daily ratings exports and log the changes per day.

Loading day by day would rewrite the ratings once per export. Instead, a window partitioned by movie compares
each export with the previous one, and only the final state of each batch of days is written.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, isnull, lag, lead, struct

from reelmart.functions.numbers import sum_or_zero
from reelmart.jobs.load import ranged_table
from reelmart.operators.merge import classify_changes
from reelmart.plans.cleaning import flatten_ratings
from reelmart.schemas import DIM_RATINGS, FACT_MOVIES
from reelmart.storage.scratch import materialize, scratch_scope
from reelmart.storage.store import TableStore

LOAD_LOG_TABLE = "ratings_load_log"

_COUNT_COLUMNS = ("refused", "inserted", "updated", "unchanged")
_LOG_SCHEMA = ", ".join(
    [
        "exported_on date",
        *(f"{name} bigint" for name in (*_COUNT_COLUMNS, "rows_after", "votes_after")),
    ]
)


def backfill_ratings(
    exports: DataFrame, warehouse: TableStore, days_per_step: int = 366
) -> DataFrame:
    """Load exports newer than the last logged date, in date order, and return the full load log.

    Each movie's latest document in an export overwrites the stored one, even if the stored one is newer. Rows for
    unknown movies are rejected. The table and the log are published atomically after every ``days_per_step`` exports.
    """
    last_loaded_date = (
        warehouse.read(LOAD_LOG_TABLE, _LOG_SCHEMA).agg(F.max("exported_on")).first()[0]
    )
    pending = (
        exports
        if last_loaded_date is None
        else exports.filter(col("exported_on") > last_loaded_date)
    )
    export_dates = sorted(
        day for (day,) in pending.select("exported_on").dropna().distinct().collect()
    )
    for start in range(0, len(export_dates), days_per_step):
        batch_dates = export_dates[start : start + days_per_step]
        with scratch_scope(warehouse.spark):
            _load_exports(
                exports.filter(
                    col("exported_on").between(batch_dates[0], batch_dates[-1])
                ),
                warehouse,
            )
    return warehouse.read(LOAD_LOG_TABLE, _LOG_SCHEMA)


def _load_exports(exports: DataFrame, warehouse: TableStore) -> None:
    table = ranged_table(warehouse, DIM_RATINGS)
    rating_struct = struct(*DIM_RATINGS.precedence)
    # Deduplicate so that later steps see at most one row per movie and export date.
    daily_ratings = materialize(
        flatten_ratings(exports, "exported_on")
        .groupBy("id", "exported_on")
        .agg(F.max(rating_struct).alias("new"), count("*").alias("documents"))
    )
    known_movies = (
        ranged_table(warehouse, FACT_MOVIES)
        .near(daily_ratings)
        .selectExpr("id", "true AS is_known")
    )
    existing = table.near(daily_ratings)
    movie_window = Window.partitionBy("id").orderBy("exported_on")
    changes = materialize(
        daily_ratings.join(known_movies, "id", "left")
        .join(existing.select("id", rating_struct.alias("old")), "id", "left")
        .withColumn("old", coalesce(lag("new").over(movie_window), "old"))
        .withColumn("is_last", isnull(lead("exported_on").over(movie_window)))
    )
    final_ratings = (
        changes.filter("is_known AND is_last")
        .select("id", "new.*")
        .select(*DIM_RATINGS.columns)
    )
    staged_log = warehouse.write(
        LOAD_LOG_TABLE,
        _build_load_log(changes, warehouse.read(DIM_RATINGS.name, DIM_RATINGS.schema)),
        append=True,
    )
    warehouse.publish(
        {
            DIM_RATINGS.name: table.upsert(
                materialize(classify_changes(existing, final_ratings, ["id"]))
            ),
            LOAD_LOG_TABLE: staged_log,
        }
    )


def _build_load_log(changes: DataFrame, existing: DataFrame) -> DataFrame:
    initial_rows, initial_votes = existing.agg(
        count("*"), sum_or_zero("total_ratings")
    ).first()
    daily_counts = changes.groupBy("exported_on").agg(
        expr("sum(if(is_known, 0, documents)) AS refused"),
        expr("count_if(is_known AND old IS NULL) AS inserted"),
        expr("count_if(is_known AND old <> new) AS updated"),
        expr("count_if(is_known AND old = new) AS unchanged"),
        expr(
            "sum(if(is_known, nvl(new.total_ratings, 0) - nvl(old.total_ratings, 0), 0)) AS new_votes"
        ),
    )
    cumulative_window = Window.orderBy("exported_on")
    return daily_counts.select(
        "exported_on",
        *_COUNT_COLUMNS,
        (F.sum("inserted").over(cumulative_window) + initial_rows).alias("rows_after"),
        (F.sum("new_votes").over(cumulative_window) + initial_votes).alias(
            "votes_after"
        ),
    )
