"""Apply revisions to the road list and publish new versions of it to a running monitor."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from lanewise.operators.nearest import SegmentIndex, StoredSegmentIndex, has_valid_ends
from lanewise.operators.ranking import first_per_group
from lanewise.plans.joins import join_lookup
from lanewise.plans.workspace import materialize
from lanewise.schemas import SEGMENT_TYPES
from lanewise.sources.csv_files import NEWEST_DELIVERY_FIRST, segment_records
from lanewise.sources.storage import HadoopPath, DoubleBufferedJsonStore

_CURRENT_VERSION_POINTER = "current-edition"


def upsert_road_list(segments: DataFrame, files: DataFrame) -> DataFrame:
    """Upsert the latest delivered record per ``road_id`` into the road list, replacing all existing rows for that id.

    Records without an id or two valid endpoints are ignored, so a typo cannot remove a road from the map.
    """
    valid_records = segment_records(files).where(
        isnotnull("road_id") & has_valid_ends()
    )
    latest_records = materialize(
        first_per_group(valid_records, ["road_id"], NEWEST_DELIVERY_FIRST).select(
            *SEGMENT_TYPES
        )
    )
    updated_ids = latest_records.reshaped(latest_records.frame.select("road_id"))
    unchanged_segments = join_lookup(
        segments.select(*SEGMENT_TYPES), updated_ids, ["road_id"], "left_anti"
    )
    return unchanged_segments.unionByName(latest_records.frame)


class RoadEditions:
    """Indexed road list versions under ``folder``, with a pointer to the current one. Supports one writer at a time.

    Each version is fully written before the pointer is updated, and is never modified or deleted afterwards.
    Readers therefore need no lock, and a failed publish leaves the previous version current.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._folder = folder
        self._current = DoubleBufferedJsonStore(
            spark, f"{folder}/{_CURRENT_VERSION_POINTER}"
        )
        self._opened: dict[str, StoredSegmentIndex] = {}

    @staticmethod
    def exists(spark: SparkSession, folder: str) -> bool:
        """Return whether any version has been published in the folder."""
        return _CURRENT_VERSION_POINTER in HadoopPath(spark, folder).names()

    def publish(self, segments: DataFrame) -> str:
        """Index a road list, make it current and return its folder. Raise ``ValueError`` if no segment is valid."""
        if segments.where(has_valid_ends()).isEmpty():
            raise ValueError(
                "the road list has no segment with two valid ends, so no ping could be matched"
            )
        version = f"edition-{uuid.uuid4().hex}"
        SegmentIndex(segments).store(f"{self._folder}/{version}")
        self._current.write(version)
        return f"{self._folder}/{version}"

    def current(self) -> StoredSegmentIndex:
        """Return the latest version's index. It is cached, so only the pointer is reread until the version changes."""
        if (version := self._current.read()) is None:
            raise FileNotFoundError(
                f"no road list has been published in {self._folder}"
            )
        if version not in self._opened:
            self._opened = {
                version: StoredSegmentIndex(self.spark, f"{self._folder}/{version}")
            }
        return self._opened[version]
