"""Test the live title lookup using a fake service, URL and token. No network requests are made."""

import io
import json
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path
from unittest.mock import patch
from urllib.error import HTTPError, URLError

import pytest

from reelmart.jobs.lookup import (
    SEARCH_RESULTS_TABLE,
    MAX_CONNECTION_ERRORS,
    ServiceUnavailableError,
    _ConcurrentSearchClient,
    look_up_titles,
)
from reelmart.schemas import RAW_MOVIES
from reelmart.sources import title_search
from reelmart.storage.store import TableStore
from tests.catalogue import create_dataframe
from tests.comparison import collect_sorted_rows

SEARCH_RESULT = {
    "release_date": "2001-02-03",
    "budget": 5,
    "revenue": None,
    "title": "Its Own Title",
    "id": 7,
}
EXPECTED_ENRICHED_ROWS = [
    (
        (n, title, False, None, 0.0, 1.0)
        if title == "B"
        else (n, title, True, date(2001, 2, 3), 5.0, 1.0)
    )
    for n, title in enumerate("ABCDEF")
]


@pytest.fixture
def movies(spark):
    incomplete_rows = [
        (n, str(n), title, None, "0", "1") for n, title in enumerate("ABCDEF")
    ]
    return create_dataframe(
        spark,
        [
            *incomplete_rows,
            (8, "8", "Complete", "2000-01-01", "1", "1"),
            (9, "9", "A", *"000"),
        ],
        RAW_MOVIES,
    )


def make_fake_title_search(
    request_log: Path, failures: int = 0
) -> title_search.TitleSearch:
    """Return a search that logs requests, matches every title except B, and fails the first ``failures`` calls for F."""

    def search(title: str) -> dict | None:
        with request_log.open("a") as file:
            file.write(title)
        if title == "F" and request_log.read_text().count("F") <= failures:
            raise ConnectionError("reset")
        return None if title == "B" else SEARCH_RESULT

    return search


def make_raw_movies(spark, count: int):
    return create_dataframe(
        spark,
        [(n, str(n), f"Title {n}", None, "0", "0") for n in range(count)],
        RAW_MOVIES,
    )


def test_enriches_incomplete_movies_despite_transient_errors(movies, tmp_path):
    enriched_df = look_up_titles(
        movies,
        make_fake_title_search(tmp_path / "requests", failures=2),
        f"{tmp_path}/out",
        batch_size=2,
    )
    assert collect_sorted_rows(enriched_df) == EXPECTED_ENRICHED_ROWS


def test_aborted_lookup_resumes_after_last_completed_batch(spark, movies, tmp_path):
    with pytest.raises(ServiceUnavailableError):
        look_up_titles(
            movies,
            make_fake_title_search(tmp_path / "first", failures=99),
            f"{tmp_path}/out",
            batch_size=2,
        )
    assert (tmp_path / "first").read_text().count("F") == MAX_CONNECTION_ERRORS
    assert TableStore(spark, f"{tmp_path}/out").read(SEARCH_RESULTS_TABLE).count() == 4

    assert (
        collect_sorted_rows(
            look_up_titles(
                movies,
                make_fake_title_search(tmp_path / "second"),
                f"{tmp_path}/out",
                batch_size=2,
            )
        )
        == EXPECTED_ENRICHED_ROWS
    )
    assert sorted((tmp_path / "second").read_text()) == ["E", "F"]
    results_df = (
        TableStore(spark, f"{tmp_path}/out")
        .read(SEARCH_RESULTS_TABLE)
        .select("log_no", "batch_no", "title")
    )
    assert collect_sorted_rows(results_df) == list(
        zip(range(1, 7), [1, 1, 2, 2, 3, 3], "ABCDEF")
    )


def test_service_outage_aborts_after_exactly_five_requests(spark, tmp_path):
    def search(title: str) -> None:
        with (tmp_path / "requests").open("a") as file:
            file.write(".")
        raise ConnectionError("no route")

    with pytest.raises(ServiceUnavailableError, match="after 5 connection errors"):
        look_up_titles(
            make_raw_movies(spark, 300),
            search,
            f"{tmp_path}/out",
            batch_size=20,
            wave_batches=3,
        )
    assert (tmp_path / "requests").read_text() == "....."
    assert TableStore(spark, f"{tmp_path}/out").read(SEARCH_RESULTS_TABLE).isEmpty()


def test_single_batch_peaks_at_ten_concurrent_requests(spark, tmp_path):
    in_flight = set()

    def search(title: str) -> dict:
        in_flight.add(title)
        time.sleep(0.2)
        concurrency = len(in_flight)
        in_flight.remove(title)
        return {"budget": concurrency}

    enriched_df = look_up_titles(make_raw_movies(spark, 60), search, f"{tmp_path}/out")
    assert max(movie.budget for movie in enriched_df.collect()) == 10


def test_malformed_response_is_logged_and_treated_as_not_found(
    movies, tmp_path, caplog
):
    def search(title: str) -> dict:
        return (
            json.loads("<html>")
            if title == "A"
            else {"budget": "lots" if title == "B" else 5}
        )

    enriched_df = look_up_titles(movies, search, f"{tmp_path}/out")
    assert collect_sorted_rows(enriched_df.select("title", "found")) == [
        (title, title not in "AB") for title in "ABCDEF"
    ]
    assert "'A' failed" in caplog.text and "'B' failed" in caplog.text


def test_each_additional_wave_adds_one_spark_job(spark, movies, tmp_path):
    def count_spark_jobs(wave_batches: int) -> int:
        sc = spark.sparkContext
        output_dir = f"{tmp_path}/{wave_batches}"
        sc.setLocalProperty("spark.jobGroup.id", output_dir)
        try:
            enriched_df = look_up_titles(
                movies,
                make_fake_title_search(tmp_path / "requests"),
                output_dir,
                1,
                wave_batches,
            )
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        assert collect_sorted_rows(enriched_df) == EXPECTED_ENRICHED_ROWS
        return len(sc.statusTracker().getJobIdsForGroup(output_dir))

    assert count_spark_jobs(wave_batches=1) - count_spark_jobs(wave_batches=6) == 5


def test_client_does_not_submit_one_thread_pool_task_per_title():
    titles = [f"Title {n:04}" for n in range(1000)]
    with patch.object(
        ThreadPoolExecutor,
        "submit",
        autospec=True,
        side_effect=ThreadPoolExecutor.submit,
    ) as submit_spy:
        results = _ConcurrentSearchClient(
            lambda title: None, MAX_CONNECTION_ERRORS
        ).answer_all({"title": title} for title in titles)
    assert sorted(result["title"] for result in results) == titles
    assert submit_spy.call_count < 50


def test_connection_errors_accumulate_across_waves(spark, movies, tmp_path):
    requested_titles = set()

    def search(title: str) -> dict | None:
        if title not in requested_titles:
            requested_titles.add(title)
            raise ConnectionError("reset")
        return None if title == "B" else SEARCH_RESULT

    with pytest.raises(ServiceUnavailableError, match="after 5 connection errors"):
        look_up_titles(movies, search, f"{tmp_path}/out", batch_size=1, wave_batches=3)
    assert collect_sorted_rows(
        TableStore(spark, f"{tmp_path}/out").read(SEARCH_RESULTS_TABLE).select("title")
    ) == list(zip("ABCD"))
    enriched_df = look_up_titles(
        movies,
        make_fake_title_search(tmp_path / "second"),
        f"{tmp_path}/out",
        batch_size=1,
        wave_batches=1,
    )
    assert collect_sorted_rows(enriched_df) == EXPECTED_ENRICHED_ROWS
    assert (tmp_path / "second").read_text() == "EF"


def test_http_search_returns_first_hit_with_details(monkeypatch):
    responses = {
        "https://films.invalid/search?q=A%2FB%20%26": {
            "results": [{"id": 7, "release_date": "2001-02-03"}, {"id": 8}]
        },
        "https://films.invalid/search?q=none": {"results": []},
        "https://films.invalid/film/7": {"budget": 5},
    }

    def fake_urlopen(request, timeout):
        assert request.get_header("Authorization") == "made-up token"
        return io.StringIO(json.dumps(responses[request.full_url]))

    monkeypatch.setattr(title_search, "urlopen", fake_urlopen)
    urls = "https://films.invalid/search?q={title}", "https://films.invalid/film/{id}"
    search = title_search.make_http_search(*urls, {"Authorization": "made-up token"})
    assert search("A/B &") == {"id": 7, "release_date": "2001-02-03", "budget": 5}
    assert search("none") is None


@pytest.mark.parametrize(
    "status, raised",
    [
        (None, ConnectionError),
        (429, ConnectionError),
        (401, ConnectionError),
        (400, HTTPError),
    ],
)
def test_only_service_wide_failures_raise_connection_error(monkeypatch, status, raised):
    def fake_urlopen(request, timeout):
        raise (
            HTTPError(request.full_url, status, "", None, None)
            if status
            else URLError("no route")
        )

    monkeypatch.setattr(title_search, "urlopen", fake_urlopen)
    with pytest.raises(raised):
        title_search.make_http_search("https://films.invalid/search?q={title}")("A")
