"""Load road segment files and track the history of each segment's speed limit and name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    desc_nulls_last,
    equal_null,
    lag,
    struct,
    when,
)

from lanewise.operators.nearest import has_valid_ends
from lanewise.operators.ranking import first_per_group
from lanewise.plans.parallel import run_concurrently
from lanewise.plans.workspace import materialize
from lanewise.sources.changelog import ChangeLog
from lanewise.sources.csv_files import segment_records
from lanewise.sources.quarantine import quarantine
from lanewise.sources.tables import ParquetTable

_VERSION_COLUMNS = (
    "road_id",
    "valid_from",
    "speed_limit",
    "road_name",
    "file_name",
    "record_no",
)


def load_segment_files(files: DataFrame, output_dir: str) -> DataFrame:
    """Write records with two valid endpoints to ``segments`` and the rest to ``quarantine``; return their union."""
    records = materialize(segment_records(files).withColumn("usable", has_valid_ends()))
    valid_records, invalid_records = run_concurrently(
        files.sparkSession,
        [
            lambda: ParquetTable(f"{output_dir}/segments").replace(
                records.frame.where("usable")
            ),
            lambda: ParquetTable(f"{output_dir}/quarantine").replace(
                records.frame.where("NOT usable")
            ),
        ],
    )
    records.discard()
    return valid_records.union(invalid_records)


def _as_versions(records: DataFrame) -> DataFrame:
    return (
        records.where("road_id IS NOT NULL")
        .withColumnRenamed("delivered_at", "valid_from")
        .select(*_VERSION_COLUMNS)
    )


def _deduplicate_versions(versions: DataFrame) -> DataFrame:
    """Keep one version per segment and timestamp: the last delivered record, or the road list row with the lowest limit."""
    sort_order = [
        "file_name DESC",
        "record_no DESC",
        "speed_limit NULLS LAST",
        "road_name NULLS LAST",
    ]
    return first_per_group(versions, ["road_id", "valid_from"], sort_order)


def _build_validity_periods(versions: DataFrame) -> DataFrame:
    """Flag versions that change the limit or name as ``is_change``, and set ``valid_to`` to the next change's start.

    After deduplication a segment has at most one version per delivery time, which bounds the window partition size.
    """
    oldest_first = Window.partitionBy("road_id").orderBy(asc_nulls_first("valid_from"))
    tracked_values = struct("speed_limit", "road_name")
    flagged_versions = _deduplicate_versions(versions).withColumn(
        "is_change", ~equal_null(tracked_values, lag(tracked_values).over(oldest_first))
    )
    change_time = when(col("is_change"), col("valid_from"))
    newest_first = Window.partitionBy("road_id").orderBy(desc_nulls_last("valid_from"))
    return flagged_versions.withColumn(
        "valid_to",
        F.min(change_time).over(
            newest_first.rowsBetween(Window.unboundedPreceding, -1)
        ),
    )


def delivered_limits(files: DataFrame) -> DataFrame:
    """Return the speed limit and validity period of each delivered segment revision."""
    return (
        _build_validity_periods(_as_versions(segment_records(files)))
        .where("is_change")
        .select("road_id", "valid_from", "valid_to", "speed_limit")
    )


class SegmentHistory:
    """An SCD Type 2 table with one row per period in which a segment's speed limit and name were unchanged.

    No-op versions are stored but hidden from reads, because a late-arriving revision may fall between them
    and turn them into changes. Merges are therefore order-independent and idempotent.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = ChangeLog(
            spark,
            f"{path}/history",
            lambda versions: _build_validity_periods(
                versions.select(*_VERSION_COLUMNS)
            ),
        )
        self._quarantine = f"{path}/quarantine"

    def read(self) -> DataFrame:
        """Return the history. A null ``valid_from`` means no lower bound; a null ``valid_to`` marks the current version."""
        return (
            self._table.read()
            .where("is_change")
            .select("road_id", "valid_from", "valid_to", "speed_limit", "road_name")
        )

    def merge_road_list(self, segments: DataFrame) -> None:
        """Merge the manually maintained road list as the baseline, with a null ``valid_from``."""
        null_metadata_exprs = (
            "CAST(NULL AS TIMESTAMP_NTZ) AS delivered_at",
            "string(NULL) AS file_name",
            "int(NULL) AS record_no",
        )
        self._merge(segments.selectExpr("*", *null_metadata_exprs))

    def merge_revisions(self, files: DataFrame) -> None:
        """Merge delivered files, closing and inserting versions. Records without an id are quarantined."""
        records = segment_records(files)
        rejected = records.where("road_id IS NULL")
        run_concurrently(
            files.sparkSession,
            [
                lambda: self._merge(records),
                lambda: quarantine(rejected, self._quarantine),
            ],
        )

    def _merge(self, records: DataFrame) -> None:
        self._table.append(_as_versions(records))
