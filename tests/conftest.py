from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from lanewise.plans.joins import BROADCAST_LIMIT_SETTING
from lanewise.session import build_session
from tests.awkward import make_edge_case_tables
from tests.support import write_tables
from tests.workers import run_tests

SPARK_CONF = {
    "spark.sql.shuffle.partitions": "2",
    "spark.default.parallelism": "4",
    "spark.driver.memory": "5g",
    # The suite runs thousands of tiny plans, so fast JIT compilation matters more than peak throughput.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    # AQE re-planning takes longer than the stages themselves. The query comparison tests re-enable it.
    "spark.sql.adaptive.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # A time zone with daylight saving exposes any expression that treats wall-clock times as instants.
    "spark.sql.session.timeZone": "America/New_York",
}


@pytest.hookimpl(tryfirst=True)
def pytest_runtestloop(session: pytest.Session) -> bool | None:
    return run_tests(session)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    checkpoint_conf = {"spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared"))}
    session = build_session(
        "lanewise-tests", "local[*]", {**SPARK_CONF, **checkpoint_conf}
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def shuffling_spark(spark: SparkSession) -> SparkSession:
    """Return a session with broadcast thresholds disabled, so joins shuffle as they do at scale."""
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, "-1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "4")
    return session


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
