"""Cleaning job: build the cleaned layer from a raw delivery."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct

from reelmart.operators.frames import count_rows, union_with_label
from reelmart.plans import cleaning
from reelmart.plans.cleaning import STANDARD_RULES, CleanedLayer, CleaningRules
from reelmart.plans.rejects import rejected_movies
from reelmart.sources.batches import log_unreadable_batches
from reelmart.sources.delivery import Delivery
from reelmart.storage.store import TableStore

REJECTS_TABLE = "rejected_movies"


def clean_delivery(
    delivery: Delivery,
    output_dir: str,
    run_id: str | None = None,
    rules: CleaningRules = STANDARD_RULES,
) -> CleanedLayer:
    """Write the three cleaned datasets, replacing the previous versions in one atomic commit."""
    delivery.validate()
    log_unreadable_batches(delivery.batch_lines)
    store = TableStore(delivery.spark, output_dir)
    staged_movies = store.write("movies", cleaning.clean_movies(delivery, rules))
    movies = store.open(staged_movies)
    child_tables = {
        "extended": cleaning.clean_details(delivery.details, movies),
        "ratings": cleaning.clean_ratings(delivery.ratings, movies),
    }
    store.publish({"movies": staged_movies, **store.write_all(child_tables)}, run_id)
    return read_cleaned_layer(store)


def read_cleaned_layer(store: TableStore) -> CleanedLayer:
    return CleanedLayer(*map(store.read, CleanedLayer._fields))


def cleaning_summary(delivery: Delivery, cleaned: CleanedLayer) -> DataFrame:
    """Count the input, output and removed rows of each dataset, and the distinct movies in its output."""
    raw = CleanedLayer(delivery.movies, delivery.details, delivery.ratings)
    output_counts = (
        union_with_label(
            "dataset", {name: df.select("id") for name, df in cleaned._asdict().items()}
        )
        .groupBy("dataset")
        .agg(count("*").alias("rows_out"), count_distinct("id").alias("num_movies"))
    )
    return (
        count_rows("dataset", raw._asdict(), "rows_in")
        .join(output_counts, "dataset", "left")
        .fillna(0)
        .selectExpr(
            "dataset",
            "rows_in",
            "rows_out",
            "rows_in - rows_out AS rows_removed",
            "num_movies",
        )
    )


def quarantine_rejects(
    delivery: Delivery, output_dir: str, rules: CleaningRules = STANDARD_RULES
) -> DataFrame:
    """Write rejected movie records with their rejection reasons, and return the written table."""
    store = TableStore(delivery.spark, output_dir)
    store.replace({REJECTS_TABLE: rejected_movies(delivery, rules)})
    return store.read(REJECTS_TABLE)
