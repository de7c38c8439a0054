"""Tests that streaming results match batch results regardless of input order, micro-batch boundaries and restarts."""

import random
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from reelmart.operators.frames import cast_decimals_to_double
from reelmart.queries.statements import SqlStatements
from reelmart.sources.warehouse import Warehouse, register_extract
from reelmart.storage.store import TableStore
from reelmart.streaming import movies, ratings
from reelmart.streaming.runner import FileStreamSource
from tests import catalogue
from tests.comparison import assert_matches_sql, collect_sorted_rows


def track_activity(arrivals: FileStreamSource, store: TableStore):
    return ratings.track_activity(arrivals, Warehouse.from_store(store), store)


# SQL statement name -> (streaming job, source table, expected row count per quarantine table).
STREAMS = {
    "stream_ratings_upsert": (ratings.upsert_ratings, "ratings", {ratings.REFUSED: 4}),
    "stream_rating_activity": (track_activity, "ratings", {}),
    "stream_movie_intake": (
        movies.ingest_movies,
        "movies_main",
        {movies.REJECTS_TABLE: 3},
    ),
    "stream_monthly_revenue": (movies.track_monthly_revenue, "wh_movies", {}),
}


def write_source_parts(source_dir: Path, table: str, parts: range) -> None:
    """Split the table's shuffled rows into four parts and write each requested part as one file."""
    rows = random.Random(5).sample(catalogue.ROWS[table], len(catalogue.ROWS[table]))
    source_dir.mkdir(exist_ok=True)
    for part in parts:
        write_source_file(source_dir, table, rows[part::4])


def write_source_file(source_dir: Path, table: str, rows: list[tuple]) -> None:
    pq.write_table(
        catalogue.create_arrow_table(rows, catalogue.SCHEMAS[table]),
        source_dir / ".unfinished",
    )
    (source_dir / ".unfinished").rename(source_dir / f"{uuid4().hex}.parquet")


@contextmanager
def run_streaming_job(
    job: Callable, store: TableStore, source_dir: Path, table: str
) -> Iterator[Callable[[list], TableStore]]:
    """Run a job in the background and yield a function that feeds it rows, waits and returns a reopened store."""
    source_dir.mkdir()
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            job, FileStreamSource(str(source_dir), interval="100 milliseconds"), store
        )
        while not (store.spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = store.spark.streams.active

        def process_rows(rows: list[tuple]) -> TableStore:
            write_source_file(source_dir, table, rows)
            query.processAllAvailable()
            return TableStore(store.spark, store.root)

        try:
            yield process_rows
        finally:
            query.stop()


def make_rating_row(movie_id: int) -> tuple:
    return movie_id, (1.0, 1, 0.0), 2**30, None


class FailingStore(TableStore):
    """Table store that raises on its first publish, after committing if `published` is true and before otherwise."""

    def __init__(self, spark, root: str, published: bool):
        super().__init__(spark, root)
        self.published = published

    def publish(self, *args, **kwargs) -> None:
        if self.published:
            super().publish(*args, **kwargs)
        raise RuntimeError("power cut")


@pytest.mark.parametrize("name", STREAMS)
def test_exactly_once_processing_with_restarts_and_late_files(
    spark, odd_dir, tmp_path, name
):
    job, table, quarantine_counts = STREAMS[name]
    root = register_extract(TableStore(spark, f"{tmp_path}/store"), odd_dir).root
    source = FileStreamSource(f"{tmp_path}/in", batch_bytes=1)

    write_source_parts(tmp_path / "in", table, range(1))
    job(source, TableStore(spark, root))
    write_source_parts(tmp_path / "in", table, range(1, 4))
    for published in (False, True):
        with pytest.raises(StreamingQueryException, match="power cut"):
            job(source, FailingStore(spark, root, published))
    store = TableStore(spark, root)
    result_df = job(source, store)

    assert len(list(tmp_path.glob("store/_streams/*/commits/[0-9]"))) == 4
    assert_matches_sql(
        cast_decimals_to_double(result_df), SqlStatements().complete(name), odd_dir
    )
    assert {
        quarantine_table: store.read(quarantine_table).count()
        for quarantine_table in quarantine_counts
    } == quarantine_counts


def test_monthly_totals_update_after_each_file(spark, tmp_path):
    fact_rows = catalogue.ROWS["wh_movies"]
    store = TableStore(spark, f"{tmp_path}/store")
    with run_streaming_job(
        movies.track_monthly_revenue, store, tmp_path / "in", "wh_movies"
    ) as process_rows:
        for batch, expected_count in ((fact_rows[:3], 3), (fact_rows[3:], 8)):
            assert (
                sum(
                    row.num_movies
                    for row in process_rows(batch)
                    .read(movies.MONTHLY_REVENUE_TABLE)
                    .collect()
                )
                == expected_count
            )


def test_intake_table_updates_after_each_file(spark, tmp_path):
    store = TableStore(spark, f"{tmp_path}/store")
    with run_streaming_job(
        movies.ingest_movies, store, tmp_path / "in", "movies_main"
    ) as process_rows:
        for movie_id in (1, 2, 3):
            reopened_store = process_rows(
                [(movie_id, str(movie_id), "Title", None, None, None)]
            )
            assert collect_sorted_rows(
                reopened_store.read(movies.INTAKE_TABLE).select("id")
            ) == [(n,) for n in range(1, movie_id + 1)]


def test_ratings_stream_reads_json_arrays(spark, odd_dir, tmp_path):
    source = FileStreamSource(
        f"{catalogue.write_supplier_files(tmp_path)}/ratings.json", "json"
    )
    result_df = ratings.upsert_ratings(
        source, register_extract(TableStore(spark, f"{tmp_path}/store"), odd_dir)
    )
    assert_matches_sql(
        result_df, SqlStatements().complete("stream_ratings_upsert"), odd_dir
    )
