"""Ping history maintenance: feed health metrics, the minute rollup and replay to a topic."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    expr,
    get_json_object,
    lit,
    max_by,
    to_date,
)

from lanewise.functions.clock import HOUR, MINUTE, elapsed, floor_time, time_literal
from lanewise.functions.geo import is_valid_position
from lanewise.functions.messages import encode_ping
from lanewise.functions.traffic import is_stopped
from lanewise.operators.ranking import percentile, value_distribution
from lanewise.plans.joins import join_lookup
from lanewise.plans.workspace import materialize
from lanewise.sources.topics import Topic
from lanewise.sources.versioned import VersionedTable
from lanewise.vehicles.tracks import build_car_tracks

LATE_SECONDS = 600
MIN_EARLY_PINGS = 3


@dataclass(frozen=True)
class ArrivalDates:
    """An inclusive date range, unbounded by default."""

    first: date = date.min
    last: date = date.max

    def __contains__(self, day: date) -> bool:
        return self.first <= day <= self.last

    def holds(self, column: str = "received_at") -> Column:
        """Return a range predicate on the raw timestamp, so that it can be pushed down to the Parquet scan."""
        if self == ArrivalDates():
            return lit(True)
        bounds = datetime.combine(self.first, time.min), datetime.combine(
            self.last, time.max
        )
        return col(column).between(*map(time_literal, bounds))

    def select(self, df: DataFrame, column: str = "received_at") -> DataFrame:
        return df.where(self.holds(column))


def compute_feed_health(pings: DataFrame) -> DataFrame:
    """Compute volume, duplicates, invalid positions and delay per arrival hour.

    Of the pings that share a ``(car_id, ts)`` key, all but the first are resends. An hour's resend count is
    therefore its pings with a non-null key, minus the keys first seen in that hour.
    """
    hour = floor_time("received_at", HOUR).alias("hour_start")
    delay = elapsed("ts", "received_at").alias("delay")
    deduplicated = materialize(
        pings.groupBy(
            "ping_id", hour, "car_id", "ts", delay, is_valid_position().alias("located")
        )
        .count()
        .drop("ping_id")
    ).frame
    volume = deduplicated.groupBy("hour_start").agg(
        F.sum("count").alias("stored_rows"),
        count("*").alias("pings"),
        count_distinct("car_id").alias("cars"),
        expr("count_if(NOT located) AS bad_positions"),
        expr("count(car_id, ts) AS identified"),
        expr(f"count_if(delay > {LATE_SECONDS}) AS late"),
    )
    first_seen_counts = (
        deduplicated.where("car_id IS NOT NULL AND ts IS NOT NULL")
        .groupBy("car_id", "ts")
        .agg(F.min("hour_start").alias("hour_start"))
        .groupBy("hour_start")
        .agg(count("*").alias("originals"))
    )
    median_delays = (
        value_distribution(deduplicated, ["hour_start"], "delay")
        .groupBy("hour_start")
        .agg(percentile("delay", 0.5).alias("median_delay"))
    )
    return (
        volume.join(first_seen_counts, "hour_start", "left")
        .join(median_delays, "hour_start", "left")
        .selectExpr(
            "hour_start",
            "stored_rows",
            "pings",
            "cars",
            "bad_positions",
            "identified - coalesce(originals, 0) AS resends",
            "late",
            "median_delay",
        )
    )


def detect_clock_offsets(pings: DataFrame) -> DataFrame:
    """Detect tracker clock skew per arrival date, reporting the affected ping count, time range and seconds ahead.

    Network latency makes pings look late, never early. A few future-dated pings are therefore enough to flag a clock
    as ahead, however briefly; it is only flagged as behind if every ping of that day is late.
    """
    keyed_pings = pings.where("car_id IS NOT NULL AND ts IS NOT NULL")
    offsets = keyed_pings.select(
        "ping_id", "car_id", "received_at", elapsed("received_at", "ts").alias("lead")
    ).distinct()
    state = f"CASE WHEN lead > {LATE_SECONDS} THEN 'ahead' WHEN lead < -{LATE_SECONDS} THEN 'behind' END AS clock"
    state_stats = offsets.groupBy(
        "car_id", to_date("received_at").alias("arrival_date"), expr(state)
    ).agg(
        count("*").alias("pings"),
        F.min("received_at").alias("first_arrival"),
        F.max("received_at").alias("last_arrival"),
        F.max("lead").alias("offset_seconds"),
    )
    is_all_day = count("*").over(Window.partitionBy("car_id", "arrival_date")) == 1
    return (
        state_stats.withColumn("all_day", is_all_day)
        .where(
            f"clock = 'ahead' AND pings >= {MIN_EARLY_PINGS} OR clock IS NOT NULL AND all_day"
        )
        .drop("clock", "all_day")
    )


def minute_rollup(pings: DataFrame) -> DataFrame:
    """Aggregate pings to one row per car and minute."""
    return (
        build_car_tracks(pings)
        .groupBy("car_id", floor_time("ts", MINUTE).alias("minute_start"))
        .agg(
            count("*").alias("pings"),
            avg("speed").alias("avg_speed"),
            F.max("speed").alias("top_speed"),
            count_if(is_stopped()).alias("stopped_pings"),
            max_by("latitude", "micros").alias("last_lat"),
            max_by("longitude", "micros").alias("last_lon"),
        )
    )


class MinuteRollupTable:
    """The persisted :func:`minute_rollup`, partitioned by date and updated incrementally as late pings arrive."""

    KEY = ["car_id", "minute_start"]

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(spark, path, "unix_date(date(minute_start))")

    def read(self) -> DataFrame:
        return self._table.read()

    def load(self, pings: DataFrame, dates: ArrivalDates = ArrivalDates()) -> None:
        """Load the pings that arrived on ``dates``. Loads are idempotent and may run in any order.

        A late ping can supersede a resend that was counted earlier, so the affected minutes are
        recomputed from all dates loaded so far instead of being incremented.
        """
        manifest = self._table.manifest()
        previous_bounds = manifest.notes["loaded"] if manifest else []
        loaded_bounds = sorted(
            {
                *map(tuple, previous_bounds),
                (dates.first.isoformat(), dates.last.isoformat()),
            }
        )
        if manifest is None:
            affected_pings = dates.select(pings)
        else:
            ranges = [
                ArrivalDates(*map(date.fromisoformat, bounds))
                for bounds in loaded_bounds
            ]
            loaded_pings = pings.where(
                reduce(or_, [date_range.holds() for date_range in ranges])
            )
            affected_pings = self._in_touched_minutes(loaded_pings, dates.select(pings))
        self._table.merge(
            minute_rollup(affected_pings), self._upsert, notes={"loaded": loaded_bounds}
        )

    def _in_touched_minutes(
        self, loaded_pings: DataFrame, new_pings: DataFrame
    ) -> DataFrame:
        minute = floor_time("ts", MINUTE)
        affected_keys = materialize(
            new_pings.select("car_id", minute.alias("minute_start"))
            .dropna()
            .distinct(),
            days=array_join(
                collect_set(to_date("minute_start")).cast("array<string>"), ","
            ),
        )
        days = [
            date.fromisoformat(day)
            for day in affected_keys.metrics["days"].split(",")
            if day
        ]
        date_filter = reduce(
            or_,
            [date_range.holds("ts") for date_range in _to_contiguous_ranges(days)],
            lit(False),
        )
        return join_lookup(
            loaded_pings.where(date_filter).withColumn("minute_start", minute),
            affected_keys,
            self.KEY,
            "left_semi",
        )

    def _upsert(self, stored: DataFrame, changes: DataFrame) -> DataFrame:
        return stored.join(changes, self.KEY, "left_anti").unionByName(changes)


def _to_contiguous_ranges(days: list[date]) -> list[ArrivalDates]:
    """Group dates into contiguous ranges."""
    ranges: list[ArrivalDates] = []
    for day in sorted(days):
        if ranges and (day - ranges[-1].last).days == 1:
            ranges[-1] = ArrivalDates(ranges[-1].first, day)
        else:
            ranges.append(ArrivalDates(day, day))
    return ranges


def ping_messages(pings: DataFrame) -> DataFrame:
    """Deduplicate stored pings and encode each as its original JSON ``payload``."""
    deduplicated = pings.select(
        "ping_id", "lat", "lon", "speed", "car_id", "ts"
    ).distinct()
    return deduplicated.select("ping_id", encode_ping().alias("payload"))


def republish(pings: DataFrame, topic: Topic) -> DataFrame:
    """Replay stored pings into a topic, and return the published messages with their serialized timestamps."""
    messages = materialize(ping_messages(pings)).frame
    topic.publish(messages)
    return messages.select(
        "ping_id",
        get_json_object("payload", "$.timestamp").alias("timestamp_text"),
        "payload",
    )
