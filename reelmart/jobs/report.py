"""The reporting job: register the warehouse tables as SQL views, and write the twelve standard reports."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from reelmart.operators.frames import union_with_label
from reelmart.plans import box_office, companies, rankings, trends
from reelmart.plans.star import build_date_dimension
from reelmart.schemas import DIM_DATE, FACT_MOVIES
from reelmart.session import map_concurrently
from reelmart.sources.warehouse import Star
from reelmart.storage.scratch import materialize, scratch_scope
from reelmart.storage.store import Snapshot, TableStore

Reports = dict[str, DataFrame]


def register_views(star: Star) -> None:
    """Register a temp view named after each table. The date dimension is rebuilt so that it covers every movie."""
    for table, df in {
        **star,
        DIM_DATE: build_date_dimension(star[FACT_MOVIES]),
    }.items():
        df.createOrReplaceTempView(table.name)


def write_reports(spark: SparkSession, star: Star, output: str) -> Reports:
    """Register the views, replace all standard reports together, and return the published reports."""
    register_views(star)
    store = TableStore(spark, output)

    def write_report_group(
        build_reports: Callable[[Star], Reports],
    ) -> dict[str, Snapshot]:
        with scratch_scope(spark):
            return store.write_all(build_reports(star))

    report_groups = map_concurrently(
        spark,
        write_report_group,
        [
            _build_period_reports,
            _build_genre_rankings,
            _build_year_rankings,
            _build_trend_reports,
            _build_totals_reports,
        ],
    )
    snapshots = {
        name: snapshot
        for group in report_groups.values()
        for name, snapshot in group.items()
    }
    store.publish(snapshots)
    return {name: store.read(name) for name in snapshots}


def report_summary(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Return each report's row count and total revenue. Totals must reconcile across reports over the same movies."""

    def compute_totals(df: DataFrame) -> DataFrame:
        revenue_column = "total_revenue" if "total_revenue" in df.columns else "revenue"
        return df.agg(
            count("*").alias("row_count"), F.sum(revenue_column).alias("revenue_sum")
        )

    return union_with_label(
        "report", {name: compute_totals(df) for name, df in reports.items()}
    )


def _build_period_reports(star: Star) -> Reports:
    """Build the five period reports. They only sum revenue, so they share one daily aggregation of the fact table."""
    daily_revenue = {
        FACT_MOVIES: materialize(
            star[FACT_MOVIES].groupBy("date_id").agg(F.sum("revenue").alias("revenue"))
        )
    }
    return {
        "revenue_yearly": trends.revenue_yearly(daily_revenue),
        "revenue_monthly": trends.revenue_monthly(daily_revenue),
        "monthly_change_in_year": trends.monthly_change(
            daily_revenue, across_years=False
        ),
        "monthly_change_continuous": trends.monthly_change(
            daily_revenue, across_years=True
        ),
        "revenue_year_over_year": trends.year_over_year(daily_revenue),
    }


def _build_genre_rankings(star: Star) -> Reports:
    ranked = rankings.rank_by_genre(star)
    return {
        "rank_by_genre": ranked,
        "top_five_by_genre": rankings.top_n_from_ranked(
            ranked, "genre_name", "genre_rank"
        ),
    }


def _build_year_rankings(star: Star) -> Reports:
    return {
        "rank_by_year": rankings.rank_by_year(star),
        "top_five_by_year": rankings.top_by_year(star),
    }


def _build_trend_reports(star: Star) -> Reports:
    return {"sequential_movie_performance": trends.sequential_performance(star)}


def _build_totals_reports(star: Star) -> Reports:
    return {
        "company_success": companies.success(star),
        "genre_gross": box_office.genre_gross(star),
    }
