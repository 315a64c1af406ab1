"""A copy-on-write Parquet table with atomic updates.

An update writes the affected partitions to a new version directory, then commits a manifest that maps
each partition to the version holding its data. Readers use the latest manifest, so an interrupted
update is never visible and is safe to retry. Concurrent writers are not supported.

Best suited to date-partitioned tables whose updates affect few partitions. For updates to keys spread
across many partitions, see :mod:`lanewise.sources.changelog`.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, collect_set, expr
from pyspark.sql.types import StructType

from lanewise.plans.workspace import materialize
from lanewise.sources.storage import HadoopPath
from lanewise.sources.tables import create_empty_df

_MANIFEST = "_manifest.json"


class VersionStore:
    """Manages numbered version directories. A version is committed once its manifest exists."""

    def __init__(self, spark: SparkSession, path: str):
        self._root = HadoopPath(spark, path)
        self.path = self._root.path

    def folder(self, version: int) -> HadoopPath:
        return self._root.child(f"v{version:010d}")

    def is_committed(self, version: int) -> bool:
        return self.folder(version).child(_MANIFEST).exists()

    def manifest(self, before_version: int | None = None) -> dict[str, Any] | None:
        """Return the latest manifest, if any, optionally limited to versions below ``before_version``."""
        versions = reversed(
            self._numbers() if before_version is None else range(before_version)
        )
        latest = next(filter(self.is_committed, versions), None)
        return (
            None
            if latest is None
            else json.loads(self.folder(latest).child(_MANIFEST).read_text())
        )

    def next_version(self) -> int:
        return (self.manifest() or {"version": -1})["version"] + 1

    def commit(self, version: int, manifest: Mapping[str, Any]) -> None:
        self.folder(version).child(_MANIFEST).create_text(
            json.dumps({**manifest, "version": version})
        )

    def superseded(self, referenced_versions: Collection[int]) -> list[str]:
        latest = self.next_version() - 1
        return [
            self.folder(v).path
            for v in self._numbers()
            if v < latest and v not in referenced_versions
        ]

    def _numbers(self) -> list[int]:
        return sorted(
            int(name[1:]) for name in self._root.names() if re.fullmatch(r"v\d+", name)
        )


@dataclass(frozen=True)
class Manifest:
    """Describes a committed table snapshot. ``notes`` holds custom metadata for the job that maintains the table."""

    version: int
    schema: dict[str, Any]
    layout: str
    partitions: dict[str, int]
    notes: dict[str, Any] = field(default_factory=dict)


class VersionedTable:
    """A versioned table partitioned by ``layout``, a SQL expression that must evaluate to a non-null integer.

    ``layout`` applies only to new tables; an existing table keeps its original partition expression.
    """

    def __init__(self, spark: SparkSession, path: str, layout: str):
        self._spark = spark
        self._versions = VersionStore(spark, path)
        manifest = self.manifest()
        self._layout = manifest.layout if manifest else layout
        self._partition = expr(self._layout)

    def manifest(self) -> Manifest | None:
        """Return the latest manifest, or ``None`` if no version has been committed."""
        raw_manifest = self._versions.manifest()
        return Manifest(**raw_manifest) if raw_manifest else None

    def read(self) -> DataFrame:
        """Read the latest committed snapshot."""
        if (manifest := self.manifest()) is None:
            raise FileNotFoundError(f"{self._versions.path} holds no committed version")
        return self._rows(manifest, manifest.partitions)

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Rewrite the partitions affected by ``changes`` with the result of ``merge_fn(existing rows, changes)``."""
        if (manifest := self.manifest()) is None:
            self._commit(merge_fn(changes.limit(0), changes), None, notes)
            return
        affected_partitions = array_join(
            collect_set(self._partition).cast("array<string>"), ","
        )
        staged = materialize(changes, partitions=affected_partitions)
        if staged.rows or notes:
            existing_partitions = [
                p
                for p in staged.metrics["partitions"].split(",")
                if p in manifest.partitions
            ]
            self._commit(
                merge_fn(self._rows(manifest, existing_partitions), staged.frame),
                manifest,
                notes,
            )
        staged.discard()

    def superseded_folders(self) -> list[str]:
        """The versions that the current state no longer uses, for a retention job to remove."""
        manifest = self.manifest()
        return (
            self._versions.superseded(set(manifest.partitions.values()))
            if manifest
            else []
        )

    def _commit(
        self, df: DataFrame, previous: Manifest | None, notes: Mapping[str, Any] | None
    ) -> None:
        version = previous.version + 1 if previous else 0
        version_dir = self._versions.folder(version)
        partitioned = df.withColumn("part", self._partition).hint("rebalance", "part")
        partitioned.write.option("partitionOverwriteMode", "static").parquet(
            version_dir.path, "overwrite", "part"
        )
        written_partitions = {
            name.removeprefix("part="): version for name in version_dir.names()
        }
        manifest = Manifest(
            version,
            df.schema.jsonValue(),
            self._layout,
            {**(previous.partitions if previous else {}), **written_partitions},
            {**(previous.notes if previous else {}), **(notes or {})},
        )
        self._versions.commit(version, asdict(manifest))

    def _rows(self, manifest: Manifest, partitions: Collection[str]) -> DataFrame:
        schema = StructType.fromJson(manifest.schema)
        paths = [
            f"{self._versions.folder(manifest.partitions[part]).path}/part={part}"
            for part in partitions
        ]
        return (
            self._spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_df(self._spark, schema)
        )
