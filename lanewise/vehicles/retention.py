"""Compaction and retention for the monitor's store, safe to run while the monitor is writing.

The live monitor writes a few small files every ten seconds. Closed date partitions are compacted into a few large
files, and expired time-series points are rolled up by hour and road. Penalties are retained indefinitely.

A run locks its dates, writes their full new contents to a staging folder, and only then overwrites the partitions.
Until the commit completes, :meth:`MonitorStore.read` serves those dates from staging, and the next run uses the staged
data to finish an interrupted commit. The monitor defers late messages for locked dates and writes all others.
"""

from __future__ import annotations

import math
import uuid
from dataclasses import dataclass
from datetime import date
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from lanewise.functions.clock import DAY, HOUR, floor_time
from lanewise.plans.parallel import rebalance_by_keys, run_concurrently
from lanewise.sources.storage import ManagedFolder
from lanewise.vehicles import monitor, points
from lanewise.vehicles.matching import BATCH_INTERVAL
from lanewise.vehicles.store import (
    LAYOUT,
    PENALTIES,
    REJECTED_MESSAGES,
    REJECTED_PINGS,
    SETTLED,
    SUMMARIES,
    MonitorStore,
    Part,
    laid_out,
    midnight,
    part_name,
)

RETENTION_DAYS = 7
TARGET_FILE_BYTES = 128 << 20
SUMMARY_KEY = ("kind", "hour_start", "road_name")
SUMMARY_SCHEMA = (
    "kind string, hour_start timestamp_ntz, road_name string, "
    "records bigint, peak_cars bigint, speed_sum double, speeds bigint"
)
_POINT_TABLES = (points.TRAFFIC, points.SPEEDING, points.STOPPING)
_QUARANTINE_TABLES = (REJECTED_MESSAGES, REJECTED_PINGS)
_TABLES = (*_POINT_TABLES, PENALTIES, SUMMARIES, *_QUARANTINE_TABLES)
_MAX_CONCURRENT_WRITES = 16


@dataclass(frozen=True)
class RetentionReport:
    """Dates that were compacted (``merged``), rolled up (``summarised``) or skipped due to a monitor lock (``busy``).

    ``leftover`` is the staging folder of an interrupted run that this run completed. It is safe to delete.
    """

    merged: list[date]
    summarised: list[date]
    busy: list[date]
    leftover: str | None


@dataclass(frozen=True)
class _PartitionStats:
    """File count and size in bytes per table for one date partition."""

    day: date
    files: dict[str, int]
    sizes: dict[str, int]

    @classmethod
    def measure(cls, store: MonitorStore, day: date) -> _PartitionStats:
        file_counts, sizes = zip(
            *(store.date_folder(name, day).usage() for name in _TABLES)
        )
        return cls(day, dict(zip(_TABLES, file_counts)), dict(zip(_TABLES, sizes)))

    def is_scattered(self, file_bytes: int) -> bool:
        """Return whether any table has too many files for the larger of its own size and the traffic table's."""
        traffic_bytes = self.sizes[points.TRAFFIC]
        return any(
            self.files[name]
            > 1 + 8 * max(traffic_bytes, self.sizes[name]) // file_bytes
            for name in _TABLES
        )

    def slices(self, file_bytes: int) -> list[Part]:
        """Split the day into equal time ranges of about one traffic file each, so a late message rewrites only one."""
        num_slices = max(1, math.ceil(self.sizes[points.TRAFFIC] / file_bytes))
        day_start = midnight(self.day)
        width = math.ceil(DAY / BATCH_INTERVAL / num_slices) * BATCH_INTERVAL
        bounds = [*range(day_start, day_start + DAY, width), day_start + DAY]
        return [
            Part(start, next_start - BATCH_INTERVAL)
            for start, next_start in pairwise(bounds)
        ]


def _as_summaries(records: DataFrame) -> DataFrame:
    """Convert each row of :func:`monitor.union_outputs` to a single-record summary."""
    with_hour = records.withColumn("hour_start", floor_time("batch_start", HOUR))
    return with_hour.selectExpr(
        *SUMMARY_KEY,
        "1L AS records",
        "cars AS peak_cars",
        "speed AS speed_sum",
        "bigint(speed IS NOT NULL) AS speeds",
    )


def _merge_summaries(summaries: DataFrame, *extra_aggs: str) -> DataFrame:
    """Merge summaries by key. They store sums and counts rather than means, so merging is associative."""
    aggs = (
        "sum(records) records",
        "max(peak_cars) peak_cars",
        "sum(speed_sum) speed_sum",
        "sum(speeds) speeds",
    )
    return summaries.groupBy(*SUMMARY_KEY).agg(*map(expr, (*aggs, *extra_aggs)))


def _build_compacted_tables(
    store: MonitorStore,
    partitions: list[_PartitionStats],
    expired: set[date],
    file_bytes: int,
) -> dict[str, DataFrame]:
    """Build each table's replacement rows for the given partitions, including the ``LAYOUT`` columns."""
    days = {stats.day for stats in partitions}
    schemas = monitor.output_schemas(store.spark)
    part_column = part_name(
        part
        for stats in partitions
        if stats.day not in expired
        for part in stats.slices(file_bytes)
    )

    def read_details(name: str, selected_days: set[date]) -> DataFrame:
        return store.read_dates(name, schemas[name], selected_days)

    tables = {
        name: laid_out(read_details(name, days - expired), "batch_start", part_column)
        for name in schemas
    }
    tables[PENALTIES] = tables[PENALTIES].union(
        laid_out(read_details(PENALTIES, expired), "batch_start", lit(SETTLED))
    )
    expired_points = monitor.union_outputs(
        {
            name: read_details(name, expired if name in _POINT_TABLES else set())
            for name in schemas
        }
    )
    summaries = _merge_summaries(
        _as_summaries(expired_points).union(
            store.read_dates(SUMMARIES, SUMMARY_SCHEMA, days)
        )
    )
    tables[SUMMARIES] = laid_out(summaries, "hour_start", lit("hours"))
    for name in _QUARANTINE_TABLES:
        if any(stats.files[name] for stats in partitions):
            tables[name] = laid_out(
                store.read_dates(name, None, days), "received_at", lit("merged")
            )
    return tables


def _stage_tables(
    store: MonitorStore, staging_path: str, tables: dict[str, DataFrame]
) -> ManagedFolder:
    """Write the tables to a new staging folder. On failure, release the lock and leave the store unchanged."""
    staging_folder = ManagedFolder(
        store.spark, f"{store.folder}/{staging_path}", outlives_process=True
    )
    staged = MonitorStore(store.spark, staging_folder.path)
    try:
        jobs = [
            partial(staged.table(name).append, rebalance_by_keys(df, *LAYOUT))
            for name, df in tables.items()
        ]
        run_concurrently(store.spark, jobs)
    except Exception:
        store.retention.release()
        staging_folder.discard()
        raise
    return staging_folder


def _commit_staged_partitions(store: MonitorStore, staged: MonitorStore) -> None:
    """Overwrite the locked date partitions with the staged data and release the lock. This is idempotent."""
    locked_days, jobs = store.retention.dates(), []
    for name in _TABLES:
        staged_days = staged.dates(name)
        staged_df = staged.table(name).read(store.spark) if staged_days else None
        jobs += [
            partial(store.replace_date, name, day)
            for day in (store.dates(name) & locked_days) - staged_days
        ]
        for day in staged_days:
            partition_df = staged_df.where(f"arrival_date = DATE '{day}'").drop(
                "arrival_date"
            )
            jobs.append(partial(store.replace_date, name, day, partition_df))
    run_concurrently(store.spark, jobs, _MAX_CONCURRENT_WRITES)
    store.retention.release()


def run_retention(
    store: MonitorStore,
    today: date | None = None,
    keep_days: int = RETENTION_DAYS,
    file_bytes: int = TARGET_FILE_BYTES,
) -> RetentionReport:
    """Compact the partitions before ``today`` and roll up points outside the ``keep_days`` retention window.

    The window includes ``today``, which defaults to the latest date in the store. Only partitions that need work are
    read, so daily runs, a single catch-up run and reruns yield the same records. Do not run concurrently on one store.
    """
    if keep_days < 1:
        raise ValueError(
            "today's points are still being written, so at least one day must be kept"
        )
    if interrupted := store.staged():
        _commit_staged_partitions(store, interrupted)
    days = set().union(*map(store.dates, _TABLES))
    today = today or max(days, default=date.min)

    def is_expired(stats: _PartitionStats) -> bool:
        return (today - stats.day).days >= keep_days or stats.files[SUMMARIES] > 0

    def needs_rewrite(stats: _PartitionStats) -> bool:
        return stats.is_scattered(file_bytes) or (
            is_expired(stats) and any(stats.files[name] for name in _POINT_TABLES)
        )

    pending_days = {
        day
        for day in days
        if day < today and needs_rewrite(_PartitionStats.measure(store, day))
    }
    store.retention.take(locked_days := pending_days - store.monitor.dates())
    locked_days -= store.monitor.dates()
    # Refresh the stats, since the monitor may have written again before the lock was acquired.
    partitions = [_PartitionStats.measure(store, day) for day in locked_days]
    expired = {stats.day for stats in partitions if is_expired(stats)}
    if locked_days:
        staging_path = f"staging/{uuid.uuid4().hex}"
        staging_folder = _stage_tables(
            store,
            staging_path,
            _build_compacted_tables(store, partitions, expired, file_bytes),
        )
        store.retention.take(locked_days, staged=staging_path)
        _commit_staged_partitions(store, store.staged())
        staging_folder.discard()
    store.retention.release()
    leftover_path = interrupted.folder if interrupted else None
    return RetentionReport(
        sorted(locked_days - expired),
        sorted(expired),
        sorted(pending_days - locked_days),
        leftover_path,
    )


def read_hourly_summaries(store: MonitorStore) -> DataFrame:
    """Aggregate the store's records by kind, hour and road, across both the ``detail`` and ``summary`` tiers."""
    details = _as_summaries(
        monitor.union_outputs(monitor.read_outputs(store))
    ).withColumn("tier", lit("detail"))
    summaries = store.read(SUMMARIES, SUMMARY_SCHEMA).withColumn("tier", lit("summary"))
    return _merge_summaries(details.union(summaries), "max(tier) tier").selectExpr(
        *SUMMARY_KEY,
        "tier",
        "records",
        "peak_cars",
        "try_divide(speed_sum, speeds) AS avg_speed",
    )
