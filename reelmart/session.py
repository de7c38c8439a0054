"""SparkSession setup and helpers for running independent Spark actions concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Results never depend on these settings, so the library also works with an externally created session.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A single job compiles several hundred classes, but the codegen cache holds only 100 by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. ``master`` defaults to the spark-submit value."""
    builder = SparkSession.builder.appName("reelmart").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def concurrent_executor(
    spark: SparkSession, max_workers: int
) -> Iterator[Callable[..., Future]]:
    """Yield a function that submits actions to a pool of ``max_workers`` threads, and wait for them on exit.

    Worker threads inherit job groups, tags and the scratch scope.
    """
    with ThreadPoolExecutor(max_workers=max(max_workers, 1)) as pool:
        yield lambda action, *args: pool.submit(
            copy_context().run, inheritable_thread_target(spark)(action), *args
        )


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run ``action`` on a few items concurrently, so that small tables do not leave the cluster idle.

    Waits for all actions to finish, then raises the first failure, if any.
    """
    items = list(items)
    with concurrent_executor(spark, len(items)) as submit:
        futures = {item: submit(action, item) for item in items}
    return {item: future.result() for item, future in futures.items()}
