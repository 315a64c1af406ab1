"""Access the JDBC database configured on the Spark session."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

from lanewise.sources.tables import JdbcTable

JDBC_CONF_PREFIX = "spark.lanewise.jdbc."


def get_session_jdbc_table(
    spark: SparkSession, name: str, split_on: tuple[str, int, int] | None = None
) -> JdbcTable:
    """Return a table in the database at ``spark.lanewise.jdbc.url``. Other settings with that prefix are JDBC options.

    If no URL is set, a new in-memory Derby database is used. It exists only within this process,
    so it is suitable for test runs in local mode but is not reachable from cluster executors.
    """
    settings = spark.conf.getAll
    options = {
        key.removeprefix(JDBC_CONF_PREFIX): value
        for key, value in settings.items()
        if key.startswith(JDBC_CONF_PREFIX)
    }
    if "url" in options:
        return JdbcTable(options.pop("url"), name, options, split_on)
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {JDBC_CONF_PREFIX}url to a database that the executors can reach"
        )
    spark._jvm.System.setProperty("derby.stream.error.file", os.devnull)
    # Disable predicate pushdown: Derby stores Spark's string columns as CLOBs, which it cannot compare.
    url = f"jdbc:derby:memory:lanewise_{uuid.uuid4().hex};create=true"
    return JdbcTable(url, name, {"pushDownPredicate": "false"}, split_on)
