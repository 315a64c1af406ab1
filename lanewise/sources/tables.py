"""Parquet input tables, and a common interface for Parquet and JDBC output tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from lanewise.functions.parsing import quoted
from lanewise.plans.workspace import materialize
from lanewise.schemas import TABLE_SCHEMAS
from lanewise.sources.storage import HadoopPath


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the input tables defined in :data:`lanewise.schemas.TABLE_SCHEMAS`."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


class Table(Protocol):
    """A table that a job can read, overwrite and append to."""

    def read(
        self, spark: SparkSession, schema: StructType | str | None = None
    ) -> DataFrame: ...

    def replace(self, df: DataFrame) -> DataFrame: ...

    def append(self, df: DataFrame) -> None: ...


@dataclass(frozen=True)
class ParquetTable:
    """A folder of Parquet files, optionally partitioned by one or more columns."""

    path: str
    partition_by: tuple[str, ...] = ()

    def read(
        self, spark: SparkSession, schema: StructType | str | None = None
    ) -> DataFrame:
        """Read the table. If a schema is given, a table that was never written reads as empty."""
        if schema is None:
            return spark.read.parquet(self.path)
        if not HadoopPath(spark, self.path).exists():
            return create_empty_df(spark, schema)
        return spark.read.schema(schema).parquet(self.path)

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the whole table and return a DataFrame that reads it back."""
        self._writer(df).option("partitionOverwriteMode", "static").parquet(
            self.path, mode="overwrite"
        )
        return self.read(df.sparkSession, df.schema).select(*map(quoted, df.columns))

    def append(self, df: DataFrame) -> None:
        self._writer(df).parquet(self.path, mode="append")

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``."""
        self._writer(df).option("partitionOverwriteMode", "dynamic").parquet(
            self.path, mode="overwrite"
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.partitionBy(*self.partition_by)


@dataclass(frozen=True)
class JdbcTable:
    """A table in a relational database.

    ``options`` are Spark's JDBC options, such as ``user`` and ``password``; there are no default
    credentials. ``split_on`` specifies an integer partition column and its bounds for parallel reads.
    """

    url: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    split_on: tuple[str, int, int] | None = None
    connections: int = 16

    def read(
        self, spark: SparkSession, schema: StructType | str | None = None
    ) -> DataFrame:
        """Read the table, with timestamps as ``timestamp_ntz``. Given a schema, create the table if it is missing."""
        if schema is not None:
            self._save(create_empty_df(spark, schema), "ignore")
        reader = spark.read.format("jdbc").options(
            **self._options(), preferTimestampNTZ="true"
        )
        if self.split_on is not None:
            column, lower_bound, upper_bound = self.split_on
            reader = reader.options(
                partitionColumn=column,
                lowerBound=lower_bound,
                upperBound=upper_bound + 1,
            )
        return reader.load()

    def replace(self, df: DataFrame, max_attempts: int = 3) -> DataFrame:
        """Overwrite the whole table and return a DataFrame that reads it back.

        A task that is lost after committing its transaction inserts duplicate rows when it is
        retried. A row count check detects this, and the table is then reloaded.
        """
        expected_count = df.count()
        for _ in range(max_attempts):
            self._save(df, "overwrite")
            if self._count(df.sparkSession) == expected_count:
                return self.read(df.sparkSession)
        raise RuntimeError(
            f"table {self.name} does not hold the rows that were written to it"
        )

    def append(self, df: DataFrame) -> None:
        self._save(df, "append")

    def _options(self) -> dict[str, str]:
        defaults = {
            "batchsize": "10000",
            "fetchsize": "10000",
            "numPartitions": str(self.connections),
        }
        return {**defaults, **self.options, "url": self.url, "dbtable": self.name}

    def _save(self, df: DataFrame, mode: str) -> None:
        df.write.format("jdbc").options(**self._options()).save(mode=mode)

    def _count(self, spark: SparkSession) -> int:
        options = {
            **self._options(),
            "dbtable": f"(SELECT COUNT(*) AS total FROM {self.name}) counted",
        }
        return int(spark.read.format("jdbc").options(**options).load().first()[0])


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer knows is empty."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(0)
        .select(
            *[lit(None).cast(column.dataType).alias(column.name) for column in fields]
        )
        .limit(0)
    )


def append_new_rows(
    table: Table, df: DataFrame, key_columns: Sequence[str], time_column: str
) -> int:
    """Append the rows whose key is not already in the table, and return the input row count.

    Reruns are therefore idempotent. Only existing rows within the input's ``time_column`` range are
    compared. If the input is empty, the table is neither accessed nor created.
    """
    incoming = materialize(
        df,
        first=F.min(time_column).cast("string"),
        last=F.max(time_column).cast("string"),
    )
    if incoming.rows:
        bounds = [
            lit(incoming.metrics[bound]).cast("timestamp_ntz")
            for bound in ("first", "last")
        ]
        target_df = table.read(df.sparkSession, df.schema).where(
            col(time_column).between(*bounds)
        )
        keyed_df = incoming.frame.withColumn("_key", struct(*key_columns))
        new_df = keyed_df.join(
            target_df.select(struct(*key_columns).alias("_key")), "_key", "left_anti"
        ).drop("_key")
        table.append(new_df)
    return incoming.rows
