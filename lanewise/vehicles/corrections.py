"""Correct penalties that have already been published to an append-only table.

A late message can raise or void a penalty, and a backfill on revised roads can reissue it under another speed limit.
The monitor's store is then rewritten, but the database row remains, so the car would be charged twice. Corrections
are therefore appended to a second table as ledger entries, with an increasing ``revision`` per penalty. Nothing is
updated or deleted, which preserves an audit trail of what was issued to each car, and when.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, to_date

from lanewise.functions.clock import time_literal, utc_now
from lanewise.plans.workspace import materialize
from lanewise.sources.storage import list_input_files
from lanewise.sources.tables import Table
from lanewise.vehicles.feed import ArrivalDates
from lanewise.vehicles.points import TRAFFIC
from lanewise.vehicles.store import PENALTIES, SUMMARIES, MonitorStore
from lanewise.vehicles.violations import PENALTY_KEY, record_penalties

CORRECTIONS = "penalty_corrections"
# The action to take when a penalty's speed differs from the expected speed. The first matching condition applies.
ACTION_CONDITIONS = {
    "issued": "revision = 0",
    "withdrawn": "speed IS NULL",
    "reinstated": "speed_before IS NULL",
    "raised": "speed > speed_before",
    "lowered": "speed < speed_before",
}
_KEY_SCHEMA = (
    "batch_start timestamp_ntz, car_id bigint, road_name string, speed_limit double"
)
PENALTY_SCHEMA = f"{_KEY_SCHEMA}, speed double, issued_at timestamp_ntz"
CORRECTION_SCHEMA = f"{_KEY_SCHEMA}, revision int, action string, speed_before double, speed double, posted_at timestamp_ntz"
_DATE_PARTITION_PATTERN = re.compile(r"/arrival_date=([\d-]+)/part=[^/]*/[^/]*$")


@dataclass(frozen=True)
class ReconciliationResult:
    """The entries that a run ``posted``, and the ``busy`` dates deferred to the next run due to concurrent writes."""

    posted: DataFrame
    busy: list[date]


def compute_corrections(current: DataFrame, expected: DataFrame) -> DataFrame:
    """Return the next ``revision`` and ``action`` for each penalty whose ``current`` and ``expected`` speeds differ.

    The sides are paired in a single null-safe aggregation on the full penalty key. The key includes the
    interval, so a high-volume car or road does not cause skew.
    """
    previous = current.selectExpr(*PENALTY_KEY, "revision", "speed AS speed_before")
    paired = (
        previous.unionByName(expected, allowMissingColumns=True)
        .groupBy(*PENALTY_KEY)
        .agg(
            expr("coalesce(max(revision) + 1, 0) AS revision"),
            *(
                F.max(column).alias(column)
                for column in ("speed_before", "speed", "issued_at")
            ),
        )
    )
    cases = " ".join(
        f"WHEN {condition} THEN '{action}'"
        for action, condition in ACTION_CONDITIONS.items()
    )
    return paired.where("NOT speed <=> speed_before").withColumn(
        "action", expr(f"CASE {cases} END")
    )


def _batch_date_in(days: set[date]) -> Column:
    return to_date("batch_start").cast("string").isin(*map(str, days))


def _snapshot_penalties(
    store: MonitorStore, days: set[date]
) -> tuple[DataFrame, set[date]]:
    """Return a snapshot of the stored penalties, and the dates that no job wrote to while it was taken.

    A partition is briefly missing while it is overwritten, which must not be mistaken for a withdrawal.
    """

    def filter_unlocked(candidate_days: set[date]) -> set[date]:
        return candidate_days - store.monitor.dates() - store.retention.dates()

    read_days = filter_unlocked(days)
    stored = store.read_dates(PENALTIES, PENALTY_SCHEMA, read_days)
    snapshot = materialize(stored).frame
    unlocked_days = filter_unlocked(read_days)
    changed_files = set(list_input_files(stored)) ^ set(
        list_input_files(store.read_dates(PENALTIES, PENALTY_SCHEMA, read_days))
    )
    return snapshot, unlocked_days - {
        date.fromisoformat(match[1])
        for match in map(_DATE_PARTITION_PATTERN.search, changed_files)
        if match
    }


@dataclass(frozen=True)
class PenaltyLedger:
    """A ledger of the ``penalties`` published by the monitor (revision 0) and the ``corrections`` posted to them."""

    penalties: Table
    corrections: Table

    def standing(
        self, spark: SparkSession, dates: ArrivalDates = ArrivalDates()
    ) -> DataFrame:
        """Return each penalty's latest ``revision`` and its ``speed``, which is null if it was withdrawn.

        A task that fails just after committing inserts its rows again on retry. They are deduplicated here.
        """
        published = self.penalties.read(spark, PENALTY_SCHEMA).withColumn(
            "revision", lit(0)
        )
        entries = published.unionByName(
            self.corrections.read(spark, CORRECTION_SCHEMA), allowMissingColumns=True
        )
        latest = expr("max(struct(revision, speed)) AS last")
        return (
            dates.select(entries, "batch_start")
            .groupBy(*PENALTY_KEY)
            .agg(latest)
            .select(*PENALTY_KEY, "last.*")
        )

    def in_force(
        self, spark: SparkSession, dates: ArrivalDates = ArrivalDates()
    ) -> DataFrame:
        """Return the active penalties, deduplicated and with their corrected speeds."""
        return self.standing(spark, dates).where("speed IS NOT NULL")

    def reconcile(
        self,
        store: MonitorStore,
        dates: ArrivalDates = ArrivalDates(),
        today: date | None = None,
        clock: Callable[[], datetime] = utc_now,
    ) -> ReconciliationResult:
        """Post the entries needed to make the active penalties match the store, for its dates before ``today``.

        ``today`` defaults to the store's latest date. Dates missing from the store are skipped, so an empty store
        withdraws nothing. Unpublished penalties are published the same way as by the monitor.

        Entries are derived from the current table contents, so the job is idempotent and safe to rerun if interrupted.
        It can run concurrently with the monitor and the retention job, but not with a backfill or itself.
        """
        stored_days = set().union(*map(store.dates, (TRAFFIC, SUMMARIES, PENALTIES)))
        today = today or max(stored_days, default=date.min)
        days = {day for day in stored_days if day < today and day in dates}
        # The monitor writes to its store first, so read the ledger first to avoid treating a new penalty as surplus.
        date_range = ArrivalDates(min(days, default=today), max(days, default=today))
        current = materialize(self.standing(store.spark, date_range))
        expected, stable_days = _snapshot_penalties(store, days)
        pending = compute_corrections(current.frame, expected).where(
            _batch_date_in(stable_days)
        )
        entries = materialize(
            pending.withColumn("posted_at", time_literal(clock())),
            last=F.max("revision"),
        )
        current.discard()

        posted = entries.frame.select(
            *PENALTY_KEY, "revision", "action", "speed_before", "speed", "posted_at"
        )
        record_penalties(
            entries.frame.where("revision = 0").select(expected.columns), self.penalties
        )
        if entries.metrics["last"]:
            self.corrections.append(posted.where("revision > 0"))
        return ReconciliationResult(posted, sorted(days - stable_days))
