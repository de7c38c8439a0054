"""Daily job: clean a delivery, model it, merge it into the warehouse and report on the result."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr

from reelmart.jobs.clean import clean_delivery
from reelmart.jobs.load import last_load, load_warehouse
from reelmart.jobs.model import build_star
from reelmart.operators.merge import ACTION
from reelmart.plans.cleaning import STANDARD_RULES, CleanedLayer, CleaningRules
from reelmart.plans.links import join_facet_names, ratings
from reelmart.schemas import FACT_MOVIES, GENRES, STAR_TABLES
from reelmart.sources.delivery import Delivery
from reelmart.sources.warehouse import Warehouse
from reelmart.storage.store import TableStore


def daily_refresh(
    delivery: Delivery,
    work_dir: str,
    warehouse: TableStore,
    run_id: str,
    rules: CleaningRules = STANDARD_RULES,
) -> DataFrame:
    """Run all stages, writing the cleaned layer and star schema under ``work_dir``, and return the genre report.

    ``run_id`` identifies the delivery, for example by its date. Each table records the run that published it, so
    rerunning with the same id resumes at the first incomplete stage and returns the same report.
    """
    cleaned_dir = f"{work_dir}/cleaned"
    star_dir = f"{work_dir}/star"
    if not TableStore(delivery.spark, cleaned_dir).published_by(
        run_id, *CleanedLayer._fields
    ):
        clean_delivery(delivery, cleaned_dir, run_id, rules)
    if not TableStore(delivery.spark, star_dir).published_by(
        run_id, *(table.name for table in STAR_TABLES)
    ):
        build_star(cleaned_dir, delivery.language_codes, star_dir, run_id)
    load_warehouse(
        Warehouse.from_store(TableStore(delivery.spark, star_dir)), warehouse, run_id
    )
    return genre_growth(warehouse)


def genre_growth(warehouse: TableStore) -> DataFrame:
    """Return each genre's movie count, number of movies inserted by the last load, total revenue and mean rating."""
    star = Warehouse.from_store(warehouse)
    movies = last_load(warehouse, FACT_MOVIES).join(ratings(star), "id", "left")
    return (
        join_facet_names(movies, star, GENRES)
        .groupBy("genre_name")
        .agg(
            count("*").alias("num_movies"),
            expr(f"count_if({ACTION} = 'inserted') AS new_movies"),
            F.sum("revenue").alias("total_revenue"),
            avg("avg_rating").alias("avg_rating"),
        )
    )
