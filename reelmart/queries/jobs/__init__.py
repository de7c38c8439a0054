"""End-to-end dry runs of the jobs in a scratch directory. Each returns metrics computed from its output."""

from pyspark.sql import DataFrame, SparkSession

from reelmart.jobs import backfill, clean, daily, enrich, export, model, repair, report
from reelmart.operators.frames import cast_decimals_to_double
from reelmart.plans.star import build_star_from_delivery
from reelmart.queries.merges import create_scratch_warehouse
from reelmart.sources.delivery import Delivery
from reelmart.sources.warehouse import Warehouse
from reelmart.storage.scratch import new_scratch_path


def clean_delivery_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned layer and return the input, kept and removed row counts per dataset."""
    delivery = Delivery(spark, data_dir)
    return clean.cleaning_summary(
        delivery, clean.clean_delivery(delivery, new_scratch_path(spark))
    )


def star_schema_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned layer, build the star schema from it, and return row and key counts per table."""
    delivery = Delivery(spark, data_dir)
    work_dir = new_scratch_path(spark)
    clean.clean_delivery(delivery, f"{work_dir}/cleaned")
    return model.star_summary(
        model.build_star(
            f"{work_dir}/cleaned", delivery.language_codes, f"{work_dir}/star"
        )
    )


def daily_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, model and load the delivery, and return per-genre metrics from the merged warehouse."""
    delivery = Delivery(spark, data_dir)
    warehouse = create_scratch_warehouse(spark, data_dir)
    return cast_decimals_to_double(
        daily.daily_refresh(
            delivery, new_scratch_path(spark), warehouse, run_id="trial"
        )
    )


def ratings_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all daily ratings exports in date order and return a change summary per export."""
    return backfill.backfill_ratings(
        Delivery(spark, data_dir).ratings, create_scratch_warehouse(spark, data_dir)
    )


def warehouse_repair_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a repaired copy of the warehouse and return the quarantined, merged and remapped row counts per table."""
    return repair.repair_warehouse(
        spark, Warehouse.from_extract(spark, data_dir), new_scratch_path(spark)
    )


def money_enrichment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the budgets and revenues found by the title searches as CSV batches and return their records."""
    return enrich.enrich_money(
        Delivery(spark, data_dir), f"{new_scratch_path(spark)}/batches"
    )


def star_csv_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the delivery's star schema as CSV and return the row count and text size per table."""
    export_dir = export.export_star(
        spark,
        build_star_from_delivery(Delivery(spark, data_dir)),
        new_scratch_path(spark),
    )
    return export.export_summary(spark, export_dir)


def report_suite_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the SQL views, write the twelve standard reports, and return the row count and revenue per report."""
    reports = report.write_reports(
        spark, Warehouse.from_extract(spark, data_dir), new_scratch_path(spark)
    )
    return cast_decimals_to_double(report.report_summary(reports))
