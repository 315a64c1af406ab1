"""A Parquet table whose update cost is roughly proportional to the size of the change.

Each update is stored as a separate *run*, and runs are merged on read to produce the current rows. A new run is
compacted with the preceding runs as long as they are not much larger, so both the number of runs and the write
amplification are logarithmic. A manifest, written last, commits the update. Concurrent writers are not supported.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from lanewise.plans.joins import join_lookup
from lanewise.plans.workspace import MaterializedResult
from lanewise.sources.tables import create_empty_df
from lanewise.sources.versioned import VersionStore

# Runs allowed before compaction starts, and the maximum row ratio of an older run to the runs it is merged with.
LOOSE_RUNS, ABSORBED_SIZE = 4, 2
MAX_PUSHDOWN_KEYS = 2000
# Use small row groups, with Bloom filters sized to match that stay selective for up to MAX_PUSHDOWN_KEYS keys.
_LOOKUP_OPTIONS = {
    "parquet.block.size": 4 << 20,
    "parquet.bloom.filter.enabled#{key}": True,
    "parquet.bloom.filter.fpp#{key}": 1e-5,
    "parquet.bloom.filter.max.bytes": 4 << 20,
    "parquet.bloom.filter.adaptive.enabled": True,
    "parquet.bloom.filter.candidates.number#{key}": 10,
}


class ChangeLog:
    """A merge-on-read table. ``resolve`` merges all rows of a key and must not depend on how they are batched.

    If a lookup ``key`` column is given, Parquet stores a Bloom filter on it for each row group.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        resolve: Callable[[DataFrame], DataFrame],
        key: str | None = None,
    ):
        self._spark = spark
        self._versions = VersionStore(spark, path)
        self._resolve = resolve
        self._key = key

    def is_committed(self, version: int) -> bool:
        return self._versions.is_committed(version)

    def runs(self, before: int | None = None) -> list[dict]:
        """Return each run's ``folder``, ``rows`` and ``schema``, oldest first, as of the version below ``before``."""
        return (self._versions.manifest(before) or {}).get("runs", [])

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Read the current rows. If a schema is given, a table that was never written reads as empty."""
        if runs := self.runs():
            return (
                self._resolve(self._rows(runs)) if len(runs) > 1 else self._rows(runs)
            )
        if schema is None:
            raise FileNotFoundError(f"{self._versions.path} holds no committed version")
        return create_empty_df(self._spark, schema)

    def look_up(
        self, probe: MaterializedResult, before: int | None = None
    ) -> DataFrame:
        """Return the current rows whose key appears in ``probe``, which must have the table's columns.

        Up to ``MAX_PUSHDOWN_KEYS`` keys are pushed down to the scan to skip row groups with no match. Larger key
        sets would touch most row groups anyway, so they use a semi join.
        """
        runs = self.runs(before)
        keys = probe.reshaped(probe.frame.select(self._key))
        stored_df = (
            self._rows(runs)
            if runs
            else create_empty_df(self._spark, probe.frame.schema)
        )
        if runs and keys.rows <= MAX_PUSHDOWN_KEYS:
            return self._resolve(
                stored_df.where(
                    col(self._key).isin(*(key for (key,) in keys.frame.collect()))
                )
            )
        return self._resolve(join_lookup(stored_df, keys, [self._key], "left_semi"))

    def append(self, changes_df: DataFrame, version: int | None = None) -> None:
        """Commit the changes. Streaming jobs pass their micro-batch ID as ``version``, making retries idempotent."""
        if version is not None and self.is_committed(version):
            return
        version = self._versions.next_version() if version is None else version
        runs = [*self.runs(version), self._write(changes_df, version, "changes")]
        merge_start = len(runs) - 1
        row_count = runs[-1]["rows"]
        while (
            len(runs) > LOOSE_RUNS
            and merge_start
            and runs[merge_start - 1]["rows"] <= ABSORBED_SIZE * row_count
        ):
            merge_start, row_count = (
                merge_start - 1,
                row_count + runs[merge_start - 1]["rows"],
            )
        if merge_start < len(runs) - 1:
            runs[merge_start:] = [
                self._write(self._rows(runs[merge_start:]), version, "compacted")
            ]
        self._versions.commit(version, {"runs": runs})

    def superseded_folders(self) -> list[str]:
        """The versions that the current state no longer uses, for a retention job to remove."""
        return self._versions.superseded({run["version"] for run in self.runs()})

    def _write(self, df: DataFrame, version: int, name: str) -> dict:
        merged_df = self._resolve(df)
        metrics = Observation()
        observed_df = merged_df.observe(metrics, count("*").alias("rows"))
        writer = observed_df.write
        if self._key is not None:
            writer = writer.options(
                **{
                    name.format(key=self._key): value
                    for name, value in _LOOKUP_OPTIONS.items()
                }
            )
        writer.parquet(
            self._versions.folder(version).child(name).path, mode="overwrite"
        )
        return {
            "version": version,
            "folder": name,
            "rows": metrics.get["rows"],
            "schema": merged_df.schema.jsonValue(),
        }

    def _rows(self, runs: Sequence[dict]) -> DataFrame:
        run_dfs = [
            self._spark.read.schema(StructType.fromJson(run["schema"])).parquet(
                self._versions.folder(run["version"]).child(run["folder"]).path
            )
            for run in runs
        ]
        return reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            run_dfs,
        )
