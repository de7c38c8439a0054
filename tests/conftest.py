import os
from collections.abc import Callable, Iterator
from contextlib import ExitStack

import pytest
from pyspark.sql import SparkSession

from reelmart.session import build_session
from tests import catalogue
from tests.settings import override_spark_conf, force_large_table_plans

pytest.register_assert_rewrite("tests.comparison")

# Thousands of tiny jobs finish sooner without the JVM's optimising compiler.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xms2g"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    work_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.leafNodeDefaultParallelism": "2",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": f"{work_dir}/checkpoints",
        "spark.sql.warehouse.dir": f"{work_dir}/warehouse",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.buffer.pageSize": "1m",
        "spark.driver.extraJavaOptions": f"{FAST_STARTUP_JVM_OPTIONS} -Dderby.stream.error.file={work_dir}/derby.log",
    }
    # Allow one retry per task to mimic a cluster.
    session = build_session("local[*, 2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(override_spark_conf(spark, settings))


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    with force_large_table_plans(spark):
        yield


@pytest.fixture
def uncoalesced(configure) -> None:
    """Disable AQE coalescing of small shuffle partitions."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def get_generated_data_dir(scale: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_generated_data_dir("sf0.001")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return get_generated_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    """Return a data directory containing the handwritten edge-case catalogue."""
    return catalogue.write_tables(tmp_path_factory.mktemp("odd"), catalogue.ROWS)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    """Return a data directory in which every table is empty."""
    return catalogue.write_tables(tmp_path_factory.mktemp("empty"), {})
