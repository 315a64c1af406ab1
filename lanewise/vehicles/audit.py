"""Audit the monitor's store against the stored pings to preview what a backfill would change.

Outages cause missing records, road list revisions cause surplus or mismatched records, and files that were copied in
twice cause duplicates. The audit is read-only, so it can run concurrently with the monitor.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, struct, to_date, when

from lanewise.functions.clock import epoch_micros, utc_now
from lanewise.operators.nearest import SegmentIndex
from lanewise.plans.parallel import run_concurrently
from lanewise.plans.workspace import materialize
from lanewise.vehicles import monitor, points
from lanewise.vehicles.feed import ArrivalDates
from lanewise.vehicles.store import PENALTIES, SUMMARIES, MonitorStore

CONSISTENT = "sound"
# SQL condition for each type of discrepancy. The first matching condition applies.
DISCREPANCY_CONDITIONS = {
    "missing": "copies = 0",
    "surplus": "due IS NULL",
    "repeated": "copies > 1",
    "different": "NOT due <=> stored",
}
_RECORD_KEY = ("kind", "batch_start", "car_id", "ts", "road_name", "speed_limit")


def compare_records(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """Compare two :func:`monitor.union_outputs` DataFrames, returning both sides' values and a ``finding`` per record.

    The sides are paired in a single null-safe aggregation on the full record key. A traffic point's identity does not
    depend on its matched road, so the road is compared as a value and its ``road_name`` key column is null.
    """

    def pack_values(records: DataFrame, struct_name: str) -> DataFrame:
        values = struct("road_name", "lat", "lon", "speed", "cars")
        road_key = when(col("kind") != points.TRAFFIC, col("road_name"))
        return records.withColumns({struct_name: values, "road_name": road_key}).select(
            *_RECORD_KEY, struct_name
        )

    combined = pack_values(expected, "due").unionByName(
        pack_values(stored, "stored"), allowMissingColumns=True
    )
    paired = combined.groupBy(*_RECORD_KEY).agg(
        F.max("due").alias("due"),
        F.max("stored").alias("stored"),
        count("stored").alias("copies"),
    )
    cases = " ".join(
        f"WHEN {condition} THEN '{finding}'"
        for finding, condition in DISCREPANCY_CONDITIONS.items()
    )
    return paired.withColumn("finding", expr(f"CASE {cases} ELSE '{CONSISTENT}' END"))


def _is_within_cutoff(cutoffs: dict[date, int]) -> Column:
    """Return a predicate for records whose date is in ``cutoffs`` and whose interval starts by that date's cutoff."""
    entries = ", ".join(f"DATE '{day}', {cutoff}L" for day, cutoff in cutoffs.items())
    return (
        epoch_micros("batch_start") <= expr(f"map({entries})[date(batch_start)]")
        if entries
        else lit(False)
    )


def audit_store(
    store: MonitorStore,
    pings: DataFrame,
    segments: DataFrame,
    dates: ArrivalDates = ArrivalDates(),
) -> DataFrame:
    """Recompute a date range's outputs from pings and segments, and run :func:`compare_records` against the store.

    Only dates with stored pings are read, and each only up to the interval of its last ping, since the live monitor
    may be ahead of them. On a date whose points were replaced by summaries, only the penalties are compared.
    """
    pings_in_range = dates.select(pings)
    matched, cutoffs = run_concurrently(
        store.spark,
        [
            lambda: materialize(
                monitor.build_monitor_rows(
                    pings_in_range, SegmentIndex(segments), utc_now()
                )
            ).frame,
            lambda: monitor.get_last_intervals(pings_in_range),
        ],
    )
    monitor.check_dates_unlocked(store, cutoffs)
    point_cutoffs = {
        day: cutoff
        for day, cutoff in cutoffs.items()
        if not store.date_folder(SUMMARIES, day).usage()[0]
    }
    expected, stored = {}, {}
    for name, df in monitor.derive_outputs(matched).items():
        table_cutoffs = cutoffs if name == PENALTIES else point_cutoffs
        expected[name] = df.where(_is_within_cutoff(table_cutoffs))
        stored[name] = store.read_dates(name, df.schema, table_cutoffs).where(
            _is_within_cutoff(table_cutoffs)
        )
    return compare_records(
        monitor.union_outputs(expected), monitor.union_outputs(stored)
    )


def count_daily_findings(comparison: DataFrame) -> DataFrame:
    """Count consistent records and each type of discrepancy, per ``arrival_date`` and ``kind``."""
    counts = (
        count_if(col("finding") == finding).alias(finding)
        for finding in (CONSISTENT, *DISCREPANCY_CONDITIONS)
    )
    return comparison.groupBy(to_date("batch_start").alias("arrival_date"), "kind").agg(
        *counts
    )
