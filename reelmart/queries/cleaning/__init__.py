"""Queries for the intermediate and final results of cleaning a delivery."""

from pyspark.sql import DataFrame, SparkSession

from reelmart.jobs.clean import quarantine_rejects
from reelmart.operators.frames import cast_decimals_to_double
from reelmart.plans import cleaning, rejects
from reelmart.sources.batches import parse_batch_records, log_unreadable_batches
from reelmart.sources.delivery import Delivery
from reelmart.storage.scratch import new_scratch_path


def read_budget_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse batch files into typed records. Malformed lines are skipped; unreadable files are skipped and logged."""
    lines = Delivery(spark, data_dir).batch_lines
    log_unreadable_batches(lines)
    return cast_decimals_to_double(parse_batch_records(lines))


def dedup_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate movies by id and then by title, keeping the first record each time."""
    return cast_decimals_to_double(_get_deduplicated_movies(Delivery(spark, data_dir)))


def fill_release_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the deduplicated movies' missing release dates from the title search, dropping movies still without one."""
    delivery = Delivery(spark, data_dir)
    hits = cleaning.get_top_hits(delivery.search_hits, "release_date")
    filled = cleaning.fill_release_dates(_get_deduplicated_movies(delivery), hits)
    return cast_decimals_to_double(filled.filter("release_date IS NOT NULL"))


def fill_zero_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the deduplicated movies' zero budgets and revenues from the batch files, and report what changed."""
    delivery = Delivery(spark, data_dir)
    amounts = _get_deduplicated_movies(delivery).select("id", "budget", "revenue")
    return cast_decimals_to_double(
        cleaning.fill_zero_money(amounts, delivery.batch_lines)
    )


def clean_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned movies: deduplicated, with a release date and plausible budget and revenue."""
    return cast_decimals_to_double(cleaning.clean_movies(Delivery(spark, data_dir)))


def clean_movies_keep_remakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``clean_movies``, but without deduplicating by title."""
    rules = cleaning.CleaningRules(unique_titles=False)
    return cast_decimals_to_double(
        cleaning.clean_movies(Delivery(spark, data_dir), rules)
    )


def clean_extended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct, non-empty detail rows for the cleaned movies."""
    delivery = Delivery(spark, data_dir)
    return cleaning.clean_details(delivery.details, cleaning.clean_movies(delivery))


def clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct, flattened rating documents for the cleaned movies."""
    delivery = Delivery(spark, data_dir)
    return cleaning.clean_ratings(delivery.ratings, cleaning.clean_movies(delivery))


def wide_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize the cleaned layer into one wide table for exploration."""
    return cast_decimals_to_double(
        cleaning.build_wide_movies(Delivery(spark, data_dir))
    )


def overlay_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the records for each id field by field, with later values taking precedence."""
    return cast_decimals_to_double(
        cleaning.overlay_corrections(Delivery(spark, data_dir).movies)
    )


def movie_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records quarantined during cleaning, each with its rejection reason."""
    return quarantine_rejects(Delivery(spark, data_dir), new_scratch_path(spark))


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records kept and removed by each cleaning step."""
    return rejects.cleaning_funnel(Delivery(spark, data_dir))


def _get_deduplicated_movies(delivery: Delivery) -> DataFrame:
    movies = cleaning.deduplicate(cleaning.parse_movies_with_defaults(delivery.movies))
    return movies.select("id", "line_no", "title", "release_date", "budget", "revenue")
