"""Test batch job outputs, crash recovery and idempotency."""

import csv
import re
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from reelmart.jobs import export
from reelmart.jobs.clean import clean_delivery, read_cleaned_layer
from reelmart.jobs.daily import daily_refresh
from reelmart.jobs.enrich import enrich_money
from reelmart.jobs.model import build_star
from reelmart.jobs.report import register_views
from reelmart.operators.constraints import ConstraintError
from reelmart.plans.trends import revenue_yearly
from reelmart.schemas import FACT_MOVIES, GENRES, STAR_TABLES
from reelmart.sinks.csv import append_csv_batches
from reelmart.sources.batches import parse_batch_records, read_batch_lines
from reelmart.sources.delivery import Delivery, FileDelivery
from reelmart.sources.files import MissingColumnError
from reelmart.sources.warehouse import Star, Warehouse, register_extract
from reelmart.storage.store import TableStore
from tests import catalogue
from tests.comparison import collect_sorted_rows


class SimulatedCrash(Exception):
    """Raised to simulate a Spark application crash."""


@contextmanager
def crash_after_write(table: str | None) -> Iterator[list[str]]:
    """Record the tables written in the block, and crash after ``table`` is written but before it is published."""
    written_tables = []
    original_write = TableStore.write

    def write_spy(store, name, *args, **kwargs):
        snapshot = original_write(store, name, *args, **kwargs)
        written_tables.append(f"{Path(store.root).name}/{name}")
        if f"{Path(store.root).name}/{name}" == table:
            raise SimulatedCrash
        return snapshot

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(TableStore, "write", write_spy)
        yield written_tables


def collect_tables(star: Star) -> dict[str, list[tuple]]:
    return {table.name: collect_sorted_rows(df) for table, df in star.items()}


@pytest.fixture(scope="module")
def delivery(spark, odd_dir):
    return Delivery(spark, odd_dir)


@pytest.fixture(scope="module")
def finished(tmp_path_factory) -> Path:
    """Return the output directory of the uninterrupted daily run."""
    return tmp_path_factory.mktemp("daily")


@pytest.fixture(scope="module", autouse=True)
def unbroken_report(spark, delivery, finished):
    warehouse = register_extract(
        TableStore(spark, f"{finished}/warehouse"), delivery.folder
    )
    return collect_sorted_rows(
        daily_refresh(delivery, str(finished), warehouse, "monday")
    )


@pytest.fixture
def star(spark, finished):
    return Warehouse.at(spark, f"{finished}/star")


@pytest.fixture
def warehouse(spark, tmp_path, odd_dir):
    return register_extract(TableStore(spark, f"{tmp_path}/warehouse"), odd_dir)


def test_file_and_table_deliveries_produce_same_cleaned_layer(
    spark, tmp_path, finished, caplog
):
    file_delivery = FileDelivery(spark, catalogue.write_supplier_files(tmp_path))
    cleaned = clean_delivery(file_delivery, f"{tmp_path}/cleaned")
    expected = read_cleaned_layer(TableStore(spark, f"{finished}/cleaned"))
    assert list(map(collect_sorted_rows, cleaned)) == list(
        map(collect_sorted_rows, expected)
    )
    assert "batch_1.csv" in caplog.text


@pytest.mark.parametrize(
    "table, column", [("movies_main", "budget"), ("search_hits", "hit_rank")]
)
def test_cleaning_rejects_table_missing_required_column(spark, tmp_path, table, column):
    path = f"{catalogue.write_tables(tmp_path, catalogue.ROWS)}/{table}.parquet"
    pq.write_table(pq.read_table(path).drop_columns(column), path)
    with pytest.raises(MissingColumnError, match=column):
        clean_delivery(Delivery(spark, str(tmp_path)), f"{tmp_path}/cleaned")


def test_cleaning_rejects_json_missing_required_field(spark, tmp_path):
    file_delivery = FileDelivery(spark, catalogue.write_supplier_files(tmp_path))
    (tmp_path / "ratings.json").write_text(
        '[{"id": 1, "ratings_summary": {}, "last_rated": 1}]'
    )
    with pytest.raises(MissingColumnError, match="movie_id"):
        clean_delivery(file_delivery, f"{tmp_path}/cleaned")


def test_star_with_foreign_key_violation_is_not_published(
    spark, delivery, finished, tmp_path
):
    cleaned = read_cleaned_layer(TableStore(spark, f"{finished}/cleaned"))
    TableStore(spark, f"{tmp_path}/cleaned").replace(
        cleaned._asdict() | {"movies": cleaned.movies.filter("id <> 4")}
    )
    with pytest.raises(ConstraintError, match="br_movie_companies.movie_id = 4"):
        build_star(f"{tmp_path}/cleaned", delivery.language_codes, f"{tmp_path}/star")
    assert not TableStore(spark, f"{tmp_path}/star").snapshots


def test_daily_refresh_recovers_from_crash_in_each_stage(
    spark, delivery, warehouse, tmp_path, finished, unbroken_report
):
    def run_refresh():
        return collect_sorted_rows(
            daily_refresh(
                delivery, str(tmp_path), TableStore(spark, warehouse.root), "monday"
            )
        )

    stages_per_run = []
    for table in ("cleaned/ratings", "star/dim_date", "warehouse/fact_movies"):
        with crash_after_write(table) as written_tables, pytest.raises(SimulatedCrash):
            run_refresh()
        stages_per_run.append({name.partition("/")[0] for name in written_tables})
    assert stages_per_run == [{"cleaned"}, {"cleaned", "star"}, {"star", "warehouse"}]
    assert len(
        collect_sorted_rows(Warehouse.at(spark, warehouse.root)[FACT_MOVIES])
    ) == len(catalogue.ROWS["wh_movies"])

    with crash_after_write(None) as written_tables:
        assert run_refresh() == run_refresh() == unbroken_report
    data_tables = [name for name in written_tables if not name.endswith("_last_load")]
    assert sorted(data_tables) == sorted(
        f"warehouse/{table.name}" for table in STAR_TABLES if table.parents
    )
    assert collect_tables(Warehouse.at(spark, warehouse.root)) == collect_tables(
        Warehouse.at(spark, f"{finished}/warehouse")
    )


@pytest.fixture
def written_frames(monkeypatch) -> dict[str, DataFrame]:
    """Capture the last DataFrame written to each table."""
    df_by_table, original_write = {}, TableStore.write

    def write_spy(store, name, df, **kwargs):
        df_by_table[name] = df
        return original_write(store, name, df, **kwargs)

    monkeypatch.setattr(TableStore, "write", write_spy)
    return df_by_table


def test_merge_preserves_existing_surrogate_keys(spark, finished):
    merged = Warehouse.at(spark, f"{finished}/warehouse")
    assert set(collect_sorted_rows(merged[GENRES.dimension])) == {
        *catalogue.ROWS["wh_genres"],
        (10, "Comedy"),
        (11, "Noir"),
    }
    assert set(collect_sorted_rows(merged[GENRES.bridge])) == {
        *catalogue.ROWS["wh_movie_genres"],
        (1, 3),
        (1, 10),
        (1, 11),
        (8, 3),
    }


def test_sql_on_registered_views_matches_report(spark, odd_dir):
    extract = Warehouse.from_extract(spark, odd_dir)
    register_views(extract)
    yearly_df = spark.sql(
        "SELECT year, sum(revenue) FROM fact_movies JOIN dim_date USING (date_id) GROUP BY year"
    )
    assert collect_sorted_rows(yearly_df) == collect_sorted_rows(
        revenue_yearly(extract)
    )


def test_export_replaces_previous_export_only_on_success(spark, star, tmp_path):
    def read_exported_ids() -> list[tuple]:
        assert (tmp_path / "_SUCCESS").exists()
        csv_df = spark.read.csv(
            f"{tmp_path}/tables/*", header=True, multiLine=True, escape='"'
        )
        return collect_sorted_rows(csv_df.selectExpr("bigint(id)"))

    export_dir = export.export_star(spark, star, str(tmp_path))
    assert collect_tables(export.read_export(spark, export_dir)) == collect_tables(
        {table: star[table] for table in export.FOLDERS}
    )
    with pytest.raises(ConstraintError):
        export.export_star(spark, {**star, FACT_MOVIES: spark.range(1)}, str(tmp_path))
    assert read_exported_ids() == [(1,), (4,), (8,), (9,)]
    export.export_star(
        spark, {**star, FACT_MOVIES: star[FACT_MOVIES].filter("id = 4")}, str(tmp_path)
    )
    assert read_exported_ids() == [(4,)]
    assert (
        sum(
            "superseded" in path
            for path in export.list_unused_exports(spark, str(tmp_path))
        )
        == 1
    )


def make_delivery_without_budgets(spark, delivery_dir: Path, first_id: int) -> Delivery:
    titles = [catalogue.SPECIAL_CHARS_TITLE, "Two", "No Hit", "No Money", "Five"]
    hits = {
        catalogue.SPECIAL_CHARS_TITLE: (2.5e7, 9.0),
        "Two": (-1.0, None),
        "No Money": (0.0, None),
        "Five": (5.0, 0.0),
    }
    rows_by_table = {
        "movies_main": [
            (n, str(n), title, "2000-01-01", "0", "7")
            for n, title in enumerate(titles, start=first_id)
        ],
        "search_hits": [
            (n, title, 1, None, *amounts)
            for n, (title, amounts) in enumerate(hits.items())
        ],
    }
    return Delivery(spark, catalogue.write_tables(delivery_dir, rows_by_table))


def test_interrupted_enrichment_resumes_after_another_delivery(
    spark, tmp_path, monkeypatch
):
    def crash_after_first_batch(df, *args, **kwargs):
        append_csv_batches(df.filter("batch_no = 1"), *args, **kwargs)
        raise SimulatedCrash

    first_delivery = make_delivery_without_budgets(spark, tmp_path / "first", 1)
    second_delivery = make_delivery_without_budgets(spark, tmp_path / "second", 11)
    output_dir = tmp_path / "batches"
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(
            "reelmart.jobs.enrich.append_csv_batches", crash_after_first_batch
        )
        enrich_money(first_delivery, str(output_dir), batch_size=2)
    second_df = enrich_money(second_delivery, str(output_dir), batch_size=2)
    assert collect_sorted_rows(second_df.select("id", "batch_no")) == [
        (11, 4),
        (12, 4),
        (15, 6),
    ]

    resumed_df = enrich_money(first_delivery, str(output_dir), batch_size=2).drop(
        "release_date"
    )
    expected = [
        (1, 1, ' Say "Hi", C:\\new line ', 2.5e7, 7),
        (2, 1, "Two", 0, 7),
        (5, 3, "Five", 5, 7),
    ]
    assert collect_sorted_rows(resumed_df) == expected
    assert (
        collect_sorted_rows(
            parse_batch_records(read_batch_lines(spark, str(output_dir))).select(
                *resumed_df.columns
            )
        )[:3]
        == expected
    )
    headers = [
        next(csv.reader(file.read_text().splitlines()))
        for file in output_dir.rglob("*.csv")
    ]
    assert headers == [catalogue.MOVIES_CSV_HEADER.split(",")] * 4
