"""Data quality audits and profiles of the delivery, the ratings feed and the warehouse."""

from pyspark.sql import DataFrame, SparkSession

from reelmart.jobs.clean import clean_delivery
from reelmart.operators.frames import cast_decimals_to_double
from reelmart.operators.statistics import summarize
from reelmart.plans import (
    audits,
    cleaning,
    duplicates,
    profiles,
    rating_feed,
    rejects,
    scorecard,
)
from reelmart.sources.delivery import Delivery
from reelmart.sources.warehouse import Warehouse
from reelmart.storage.scratch import new_scratch_path


def audit_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and duplicate primary keys in the delivery."""
    return audits.primary_keys(Delivery(spark, data_dir))


def audit_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphaned foreign keys in the delivery and the warehouse."""
    return audits.foreign_keys(
        Delivery(spark, data_dir), Warehouse.from_extract(spark, data_dir)
    )


def audit_column_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report strings in the delivery that exceed a database column's length limit."""
    return audits.column_limits(Delivery(spark, data_dir))


def audit_stale_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stored bridge rows that the delivery no longer lists."""
    return audits.stale_links(
        Delivery(spark, data_dir), Warehouse.from_extract(spark, data_dir)
    )


def audit_implausible_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report implausibly low budgets and revenues that cause a movie to be rejected."""
    return cast_decimals_to_double(
        rejects.implausible_amounts(Delivery(spark, data_dir))
    )


def audit_batch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report line parsing outcomes per batch file, so that nothing is skipped silently."""
    return audits.batch_files(Delivery(spark, data_dir).batch_lines)


def profile_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and unparseable values per raw column."""
    return profiles.raw_null_counts(Delivery(spark, data_dir))


def profile_cleaned_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing and unparseable values remaining in each column after cleaning."""
    return profiles.null_counts(
        clean_delivery(Delivery(spark, data_dir), new_scratch_path(spark))._asdict()
    )


def profile_cleaned_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate rows and duplicate ids remaining in each dataset after cleaning."""
    return profiles.duplicate_row_and_id_counts(
        clean_delivery(Delivery(spark, data_dir), new_scratch_path(spark))._asdict()
    )


def profile_zero_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile movies with a zero budget or revenue, before and after filling from the batch files."""
    return profiles.zero_money(Delivery(spark, data_dir))


def profile_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact duplicate rows per raw table."""
    return profiles.raw_duplicate_counts(Delivery(spark, data_dir))


def money_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics for budget and revenue, before and after cleaning."""
    return cast_decimals_to_double(profiles.money_box_plots(Delivery(spark, data_dir)))


def duplicate_movie_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster raw records that are transitively linked by a shared id or title."""
    return duplicates.find_movie_clusters(Delivery(spark, data_dir).movies)


def company_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored companies whose names differ only in case or in leading or trailing spaces."""
    return duplicates.find_company_name_variants(
        Warehouse.from_extract(spark, data_dir)
    )


def ratings_feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the volume, late-arriving rows and resent rows of each daily ratings export."""
    return rating_feed.export_freshness(Delivery(spark, data_dir).ratings)


def rating_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's rating change history."""
    return rating_feed.changes(Delivery(spark, data_dir).ratings)


def ratings_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each field of the distinct rating documents."""
    return rating_feed.summary_statistics(Delivery(spark, data_dir).ratings)


def cleaned_ratings_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each column of the cleaned ratings."""
    delivery = Delivery(spark, data_dir)
    return summarize(
        cleaning.clean_ratings(delivery.ratings, cleaning.clean_movies(delivery))
    )


def describe_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, dispersion and range of the warehouse's measures."""
    return scorecard.measures(Warehouse.from_extract(spark, data_dir))


def data_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warehouse's data quality scorecard."""
    return scorecard.quality_metrics(Warehouse.from_extract(spark, data_dir))
