"""Query a live search service for movies missing a release date, budget or revenue, and save the results.

The results have the columns of ``search_hits``, so the cleaning job can join them without making network calls.

Spark selects, numbers and enriches the movies. The service is the bottleneck, so requests are sent from one task at
a time, for a bounded group of batches (a wave); this is the only way to count requests and errors exactly. Since
waves cannot overlap, each is a single task that reads only its own titles and writes results to their final location.
"""

import logging
from collections import deque
from collections.abc import Iterable, Iterator
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelmart.operators.frames import replace_nan_with_null
from reelmart.operators.ordering import with_row_number
from reelmart.plans.cleaning import (
    deduplicate,
    fill_release_dates,
    fill_money_from_hits,
    parse_movies_with_defaults,
)
from reelmart.schemas import SEARCH_HITS
from reelmart.sources.title_search import TitleSearch
from reelmart.storage.scratch import materialize, new_scratch_path
from reelmart.storage.shipping import ship_package
from reelmart.storage.store import TableStore

log = logging.getLogger(__name__)

SEARCH_RESULTS_TABLE = "search_hits"
CONCURRENT_REQUESTS = 10
MAX_CONNECTION_ERRORS = 5

_SEARCH_RESULTS_SCHEMA = (
    f"{SEARCH_HITS}, batch_no bigint, found boolean, failure string"
)
_HIT_FIELDS = {"release_date": str, "budget": float, "revenue": float}


class ServiceUnavailableError(ConnectionError):
    """The connection error limit was reached. Completed batches are saved, and the next run fetches only the rest."""


def look_up_titles(
    raw_movies: DataFrame,
    search: TitleSearch,
    output: str,
    batch_size: int = 1000,
    wave_batches: int = 20,
) -> DataFrame:
    """Look up incomplete movies with no saved result in ``output``, and return all incomplete movies enriched.

    The result is (id, title, found, release_date, budget, revenue). Connection errors are retried. Any other lookup
    error is logged and saved as not found, with the error in ``failure``.
    """
    store = TableStore(raw_movies.sparkSession, output)
    ship_package(store.spark)
    movies = deduplicate(parse_movies_with_defaults(raw_movies))
    incomplete = materialize(
        movies.filter("release_date IS NULL OR budget = 0 OR revenue = 0")
    )
    error_count = 0
    for batch_group in _iter_pending_batch_groups(
        incomplete,
        store.read(SEARCH_RESULTS_TABLE, _SEARCH_RESULTS_SCHEMA),
        batch_size,
        wave_batches,
    ):
        error_count += _fetch_and_save(
            batch_group, search, store, MAX_CONNECTION_ERRORS - error_count
        )
        if error_count >= MAX_CONNECTION_ERRORS:
            raise ServiceUnavailableError(
                f"Stopped after {error_count} connection errors"
            )
    return _fill_missing_fields(
        incomplete, store.read(SEARCH_RESULTS_TABLE, _SEARCH_RESULTS_SCHEMA)
    )


def _iter_pending_batch_groups(
    incomplete: DataFrame, saved_results: DataFrame, batch_size: int, wave_batches: int
) -> Iterator[DataFrame]:
    """Yield pending (batch_no, log_no, title) rows by ``wave`` partition, numbered after the saved results."""
    spark = incomplete.sparkSession
    scratch_path = new_scratch_path(incomplete.sparkSession)
    titles = with_row_number(
        incomplete.select("title").join(saved_results, "title", "left_anti"),
        "position",
        ["title"],
    )
    last_log_no, last_batch_no = saved_results.selectExpr(
        "nvl(max(log_no), 0)", "nvl(max(batch_no), 0)"
    ).first()
    requests = titles.selectExpr(
        f"(position - 1) div {batch_size} + {last_batch_no + 1} AS batch_no",
        f"position + {last_log_no} AS log_no",
        "title",
    )
    with_wave = requests.withColumn(
        "wave", expr(f"(batch_no - {last_batch_no + 1}) div {wave_batches}")
    )
    with_wave.write.partitionBy("wave").parquet(scratch_path)
    for wave in range(with_wave.selectExpr("nvl(max(wave) + 1, 0)").first()[0]):
        yield spark.read.schema(requests.schema).parquet(f"{scratch_path}/wave={wave}")


def _fill_missing_fields(incomplete: DataFrame, results: DataFrame) -> DataFrame:
    hit_columns = (f"{field} AS hit_{field}" for field in _HIT_FIELDS)
    with_dates = fill_release_dates(
        incomplete,
        replace_nan_with_null(results).selectExpr("title", "found", *hit_columns),
    )
    return with_dates.select(
        "id", "title", "found", "release_date", *fill_money_from_hits()
    )


def _fetch_and_save(
    batch_group: DataFrame, search: TitleSearch, store: TableStore, errors_allowed: int
) -> int:
    """Fetch a group of batches, publish the completed ones, and return the number of connection errors."""
    schema = StructType.fromDDL(f"{_SEARCH_RESULTS_SCHEMA}, connection_error string")
    observation = Observation()
    fetch = partial(
        _fetch_batches,
        search=search,
        errors_allowed=errors_allowed,
        schema=to_arrow_schema(schema),
    )
    results = (
        batch_group.coalesce(1)
        .sortWithinPartitions("log_no")
        .mapInArrow(fetch, schema)
        .observe(
            observation,
            expr("count(failure) AS failures"),
            expr("collect_list(connection_error) AS errors"),
        )
    )
    snapshot = store.write(
        SEARCH_RESULTS_TABLE,
        results.filter("connection_error IS NULL").drop("connection_error"),
        append=True,
    )
    store.publish({SEARCH_RESULTS_TABLE: snapshot})
    failure_count, errors = itemgetter("failures", "errors")(observation.get)
    if failure_count:
        _, appended = snapshot.split_last()
        for row in store.open(appended).filter("failure IS NOT NULL").collect():
            log.warning(
                "The lookup of %r failed and counts as no hit: %s",
                row.title,
                row.failure,
            )
    for error in errors:
        log.warning("Connection error: %s", error)
    return len(errors)


def _fetch_batches(
    record_batches: Iterator[pa.RecordBatch],
    search: TitleSearch,
    errors_allowed: int,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Yield the results of each completed batch, then one row per connection error, up to ``errors_allowed``."""
    client = _ConcurrentSearchClient(search, errors_allowed)
    requests = (
        request
        for record_batch in record_batches
        for request in record_batch.to_pylist()
    )
    for _, batch in groupby(requests, key=itemgetter("batch_no")):
        if (results := client.answer_all(batch)) is None:
            break
        yield pa.RecordBatch.from_struct_array(pa.array(results, pa.struct(schema)))
    yield pa.RecordBatch.from_pylist(
        [{"connection_error": error} for error in client.errors[:errors_allowed]],
        schema,
    )


class _ConcurrentSearchClient:
    """Limits concurrency to CONCURRENT_REQUESTS while the service is healthy, otherwise to the remaining error budget.

    Worker threads pull titles from a shared queue, which is much cheaper than submitting each title to the pool.
    """

    def __init__(self, search: TitleSearch, errors_allowed: int):
        self._search = search
        self._errors_allowed = errors_allowed
        self._is_answering = False
        self.errors: list[str] = []

    def answer_all(self, requests: Iterable[dict]) -> list[dict] | None:
        """Return a result for every request, or None if the error budget is exhausted."""
        pending = deque(requests)
        workers = set()
        results = []
        with ThreadPoolExecutor(CONCURRENT_REQUESTS) as pool:
            while (errors_left := self._errors_allowed - len(self.errors)) > 0:
                if not workers and not pending:
                    return results
                max_workers = CONCURRENT_REQUESTS if self._is_answering else errors_left
                while pending and len(workers) < max_workers:
                    workers.add(pool.submit(self._run_lane, pending, results))
                workers = wait(workers, return_when=FIRST_COMPLETED).not_done
        return None

    def _run_lane(self, pending: deque[dict], results: list[dict]) -> None:
        """Drain the queue, exiting early if the service fails or recovers, since that changes the concurrency limit."""
        while len(self.errors) < self._errors_allowed:
            try:
                request = pending.popleft()
            except IndexError:
                return
            try:
                results.append(
                    {**request, "hit_rank": 1, **self._answer(request["title"])}
                )
            except BaseException as error:
                self._is_answering = False
                self.errors.append(repr(error))
                pending.append(request)
                return
            if not self._is_answering:
                self._is_answering = True
                return

    def _answer(self, title: str) -> dict:
        try:
            if (hit := self._search(title)) is None:
                return {"found": False}
            fields = {
                name: convert(hit[name])
                for name, convert in _HIT_FIELDS.items()
                if hit.get(name) is not None
            }
            return {"found": True, **fields}
        except (ConnectionError, TimeoutError):
            raise
        except Exception as error:
            return {"found": False, "failure": repr(error)}
