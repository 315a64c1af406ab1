"""Streaming jobs that process accident reports."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, to_date, when

from lanewise.accidents.enrich import filter_complete_accidents
from lanewise.accidents.loading import delivered_accidents
from lanewise.functions.clock import MINUTE, epoch_micros, from_epoch_micros
from lanewise.functions.traffic import is_severe
from lanewise.operators.proximity import SITE, join_nearby_blocks
from lanewise.operators.ranking import first_per_group
from lanewise.plans.joins import join_lookup
from lanewise.plans.workspace import materialize
from lanewise.sources.changelog import ChangeLog
from lanewise.sources.csv_files import NEWEST_DELIVERY_FIRST, LINEAGE_COLUMNS
from lanewise.sources.quarantine import quarantine
from lanewise.streaming.jobs import (
    MicroBatch,
    WatermarkedStreamJob,
    StreamJob,
    with_event_time,
)
from lanewise.streaming.memory import BatchStateTable
from lanewise.streaming.pings import (
    FINALIZATION_PERIOD,
    deduplicate_by_arrival,
    watermark_valid_pings,
)

WARNING_RADIUS_KM = 0.5
WARNING_DURATION = 30 * MINUTE
_SITES_SCHEMA = (
    "accident_id string, site_lat double, site_lon double, site_micros bigint"
)


class DailyAccidentCounts:
    """Maintains accident counts per state and date as CSV files, including corrections, arrive in any order.

    The latest version of each accident is also stored, so a correction can retract its previous contribution. Each
    micro-batch writes only its own records and the resulting count deltas, and retries are idempotent.
    """

    SCHEMA = "state string, date date, accidents bigint, severe bigint"

    def __init__(self, spark: SparkSession, folder: str):
        self._versions = ChangeLog(
            spark, f"{folder}/versions", self._newest, key="accident_id"
        )
        self._counts = ChangeLog(spark, f"{folder}/counts", self._summed)
        self._headerless = f"{folder}/headerless_files"

    def job(self, files: DataFrame, checkpoint: str) -> StreamJob:
        """Create the job from ``files``, a stream of ``file_name``, ``delivered_at`` and ``csv_text``."""
        return StreamJob(files, self._apply, checkpoint)

    def read(self) -> DataFrame:
        return self._counts.read(self.SCHEMA)

    def _apply(self, batch: MicroBatch) -> None:
        if self._versions.is_committed(batch.number):
            return
        records = delivered_accidents(batch.rows, self._headerless).where(
            "accident_id IS NOT NULL"
        )
        severe = when(is_severe(), 1).otherwise(0).alias("severe")
        incoming = materialize(
            self._newest(
                records.select(
                    "accident_id",
                    "state",
                    to_date("start_time").alias("date"),
                    severe,
                    *LINEAGE_COLUMNS,
                )
            )
        )
        existing = materialize(self._versions.look_up(incoming, batch.number)).frame
        latest = self._newest(existing.unionByName(incoming.frame))
        added = latest.selectExpr(
            "state", "date", "1L AS accidents", "bigint(severe) AS severe"
        )
        self._counts.append(
            added.union(existing.selectExpr("state", "date", "-1L", "bigint(-severe)")),
            batch.number,
        )
        self._versions.append(incoming.frame, batch.number)

    @staticmethod
    def _newest(versions: DataFrame) -> DataFrame:
        return first_per_group(versions, ["accident_id"], NEWEST_DELIVERY_FIRST)

    @staticmethod
    def _summed(deltas: DataFrame) -> DataFrame:
        totals = deltas.groupBy("state", "date").agg(
            F.sum("accidents").alias("accidents"), F.sum("severe").alias("severe")
        )
        return totals.where("accidents != 0 OR severe != 0")


class AccidentWarnings:
    """Detects cars that came within 0.5 km of an accident during its first 30 minutes.

    Pings are buffered until the slower stream's watermark passes them, while reports are processed on arrival.
    Every matching report is therefore known by the time a ping is finalized, whichever arrived first. Each ping
    is joined exactly once, so results are additive across micro-batches.

    An out-of-order report matches only pings that have not yet been finalized, and is also written to
    ``late_reports``.
    """

    SCHEMA = "accident_id string, car_id bigint, first_ts timestamp_ntz, pings bigint, closest_km double"

    def __init__(self, spark: SparkSession, path: str):
        self._table = ChangeLog(spark, f"{path}/warnings", self._combined)
        self._late = f"{path}/late_reports"

    def job(self, pings: DataFrame, accidents: DataFrame, checkpoint: str) -> StreamJob:
        """Create the job. ``accidents`` is a stream of reports ordered by ``start_time``."""
        reports = filter_complete_accidents(accidents).selectExpr(
            "accident_id", "start_time AS ts", "latitude", "longitude"
        )
        report_times = with_event_time(reports.select("ts"), "ts", "1 second")
        watermarked = watermark_valid_pings(pings).unionByName(
            report_times, allowMissingColumns=True
        )
        site_state = BatchStateTable(f"{checkpoint}/fresh_accidents", _SITES_SCHEMA)
        handler = partial(
            self._warn,
            site_state,
            BatchStateTable(f"{checkpoint}/released", "micros bigint"),
        )
        return WatermarkedStreamJob(
            watermarked, FINALIZATION_PERIOD, handler, checkpoint, passing=reports
        )

    def read(self) -> DataFrame:
        return self._table.read(self.SCHEMA)

    def _warn(
        self,
        site_state: BatchStateTable,
        progress_state: BatchStateTable,
        batch: MicroBatch,
    ) -> None:
        spark = batch.rows.sparkSession
        pings = batch.rows.where("car_id IS NOT NULL").drop("accident_id")
        reports = batch.rows.where("accident_id IS NOT NULL")
        prev_progress = progress_state.read(spark, batch.number)
        if (
            last_finalized := prev_progress.first()
        ) is not None and last_finalized.micros is not None:
            late_reports = reports.where(epoch_micros("ts") <= last_finalized.micros)
            quarantine(
                late_reports.selectExpr(
                    "accident_id", "ts AS start_time", "latitude", "longitude"
                ),
                self._late,
            )
        sites = site_state.read(spark, batch.number).union(
            reports.select("accident_id", "latitude", "longitude", epoch_micros("ts"))
        )
        min_micros, max_micros = pings.agg(
            F.min(epoch_micros("ts")), F.max(epoch_micros("ts"))
        ).first()
        if min_micros is not None:
            active_sites = sites.where(
                col("site_micros").between(min_micros - WARNING_DURATION, max_micros)
            )
            self._table.append(
                find_nearby_cars(deduplicate_by_arrival(pings), active_sites),
                batch.number,
            )
            sites = sites.where(col("site_micros") >= max_micros - WARNING_DURATION)
        if not batch.is_last:
            site_state.write(sites, batch.number)
            progress_state.write(
                (
                    prev_progress
                    if max_micros is None
                    else spark.range(1).select(
                        lit(max_micros).cast("long").alias("micros")
                    )
                ),
                batch.number,
            )

    @staticmethod
    def _combined(warnings: DataFrame) -> DataFrame:
        return warnings.groupBy("accident_id", "car_id").agg(
            F.min("first_ts").alias("first_ts"),
            F.sum("pings").alias("pings"),
            F.min("closest_km").alias("closest_km"),
        )


def find_nearby_cars(pings: DataFrame, reports: DataFrame) -> DataFrame:
    """Join pings to distinct accident sites and return partial aggregates, possibly several per accident and car.

    Reports at the same site are collapsed for the join, as are the pings of a stationary car. An accident with
    multiple sites can match a ping more than once, so its pings are handled individually to avoid double counting.
    """
    distinct_reports = reports.distinct()
    multi_site_flags = distinct_reports.groupBy("accident_id").agg(
        (count("*") > 1).alias("one_by_one")
    )
    flagged_reports = materialize(
        join_lookup(distinct_reports, materialize(multi_site_flags), ["accident_id"])
    )
    aggregations = {"pings": ("sum", lit(1)), "earliest": ("min", col("micros"))}
    sites = flagged_reports.reshaped(
        flagged_reports.frame.drop("accident_id").distinct()
    )
    matches = join_nearby_blocks(
        pings, sites, WARNING_RADIUS_KM, (0, WARNING_DURATION), ["car_id"], aggregations
    )
    by_site = matches.groupBy(
        *SITE, "one_by_one", "car_id", expr("if(one_by_one, earliest, NULL) AS ping")
    ).agg(
        F.sum("pings").alias("pings"),
        F.min("earliest").alias("earliest"),
        F.min("distance_km").alias("closest_km"),
    )
    by_accident = join_lookup(by_site, flagged_reports, [*SITE, "one_by_one"]).groupBy(
        "accident_id", "car_id", "ping"
    )
    deduplicated = by_accident.agg(
        F.max("pings").alias("pings"),
        F.min("earliest").alias("earliest"),
        F.min("closest_km").alias("closest_km"),
    )
    return deduplicated.select(
        "accident_id",
        "car_id",
        from_epoch_micros("earliest").alias("first_ts"),
        "pings",
        "closest_km",
    )
