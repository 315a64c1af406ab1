"""Derive the vehicle monitor's four outputs, and backfill them from stored pings."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, to_date
from pyspark.sql.types import StructType

from lanewise.functions.clock import epoch_micros, time_literal, utc_now
from lanewise.functions.line_protocol import with_line_protocol
from lanewise.operators.nearest import SEGMENT_ORDER, SegmentIndex
from lanewise.operators.ranking import first_per_group
from lanewise.plans.parallel import run_concurrently
from lanewise.plans.workspace import materialize
from lanewise.sources.tables import ParquetTable, Table, create_empty_df
from lanewise.sources.timeseries import Sender, send_lines
from lanewise.vehicles import points, violations
from lanewise.vehicles.feed import ArrivalDates
from lanewise.vehicles.matching import (
    PING_TIEBREAKERS,
    match_in_batches,
    rejected_pings,
    with_batch_start,
    with_flags,
)
from lanewise.vehicles.store import (
    LAYOUT,
    PENALTIES,
    REJECTED_PINGS,
    SUMMARIES,
    MonitorStore,
    Part,
    midnight,
    part_name,
)

MATCHED_SCHEMA = (
    "batch_start timestamp_ntz, ping_id bigint, car_id bigint, ts timestamp_ntz, lat string, lon string, speed double, "
    "road_id bigint, road_name string, speed_limit double, avg_distance double, "
    "speed_limit_exceeded boolean, stopping boolean, processed_at timestamp_ntz"
)
_MATCHED_COLUMNS = [column.split()[0] for column in MATCHED_SCHEMA.split(", ")]
# Stored alongside a traffic point's tags and fields, so that its interval can be recomputed.
_POINT_METADATA_COLUMNS = (
    "batch_start",
    "ping_id",
    "road_id",
    "speed_limit",
    "avg_distance",
    "processed_at",
)


def build_monitor_rows(
    pings: DataFrame, index: SegmentIndex, processed_at: datetime
) -> DataFrame:
    """Match pings to segments and select the columns that the outputs need."""
    return (
        match_in_batches(pings, index)
        .withColumn("processed_at", time_literal(processed_at))
        .select(_MATCHED_COLUMNS)
    )


def merge_with_stored(matched: DataFrame, traffic: DataFrame) -> DataFrame:
    """Merge :func:`build_monitor_rows` output with stored traffic points, deduplicating as if processed together."""
    exprs = (
        "bigint(tags.car_id) AS car_id",
        "time AS ts",
        "tags.road_segment AS road_name",
        "fields.*",
    )
    combined = matched.union(
        with_flags(traffic.selectExpr(*_POINT_METADATA_COLUMNS, *exprs)).select(
            _MATCHED_COLUMNS
        )
    )
    order_by = ["avg_distance", *SEGMENT_ORDER, *PING_TIEBREAKERS, "processed_at"]
    return first_per_group(combined, ["batch_start", "car_id", "ts"], order_by)


def derive_outputs(matched: DataFrame) -> dict[str, DataFrame]:
    """Return the three kinds of points and the penalties, keyed by table name. Each has a ``batch_start``.

    A penalty's issue time is the processing time of its first speeding ping, so it is stable across recomputation.
    """
    start_column = {"batch_start": col("time")}
    return {
        points.TRAFFIC: points.traffic_points(matched, _POINT_METADATA_COLUMNS),
        points.SPEEDING: points.speeding_points(
            violations.count_speeding_cars(matched)
        ).withColumns(start_column),
        points.STOPPING: points.stopping_points(
            violations.count_stopped_cars(matched)
        ).withColumns(start_column),
        PENALTIES: violations.penalties(matched, F.min("processed_at")),
    }


def output_schemas(spark: SparkSession) -> dict[str, StructType]:
    return {
        name: df.schema
        for name, df in derive_outputs(create_empty_df(spark, MATCHED_SCHEMA)).items()
    }


def read_outputs(store: MonitorStore) -> dict[str, DataFrame]:
    """Read the stored outputs, keyed by table name. An output that was never written is empty."""
    return {
        name: store.read(name, schema)
        for name, schema in output_schemas(store.spark).items()
    }


@dataclass(frozen=True)
class MonitorTargets:
    """The monitor's output sinks.

    Every output is a Parquet table of the :class:`MonitorStore` in ``folder``, whether the live job or a backfill
    writes it. If configured, ``sender`` also receives the points as line protocol, and ``penalty_table`` the penalties.
    Both writes are idempotent.
    """

    folder: str
    sender: Sender | None = None
    penalty_table: Table | None = None

    def store(self, spark: SparkSession) -> MonitorStore:
        return MonitorStore(spark, self.folder)

    def table(self, name: str) -> ParquetTable:
        return ParquetTable(f"{self.folder}/{name}", LAYOUT)

    def takes(self, name: str) -> bool:
        """Return whether an external sink is configured for an output."""
        return (self.penalty_table if name == PENALTIES else self.sender) is not None

    def forward(self, name: str, df: DataFrame) -> None:
        """Write an output to its external sink, if one is configured."""
        if name == PENALTIES and self.takes(name):
            violations.record_penalties(df, self.penalty_table)
        elif self.takes(name):
            send_lines(with_line_protocol(df), self.sender)

    def read(self, spark: SparkSession) -> dict[str, DataFrame]:
        return read_outputs(self.store(spark))


def get_last_intervals(pings: DataFrame) -> dict[date, int]:
    """Return the start of the last interval with a ping for each arrival date, in epoch microseconds."""
    last_starts = (
        with_batch_start(pings)
        .groupBy(to_date("batch_start"))
        .agg(F.max(epoch_micros("batch_start")))
    )
    return dict(last_starts.collect())


def check_dates_unlocked(store: MonitorStore, days: Iterable[date]) -> None:
    """Raise an error if the retention job is rewriting one of the dates."""
    if locked := store.retention.dates().intersection(days):
        raise RuntimeError(
            f"the retention job is rewriting {min(locked)}; let it finish, or run it again, first"
        )


def run_backfill(
    pings: DataFrame,
    segments: DataFrame,
    targets: MonitorTargets,
    dates: ArrivalDates = ArrivalDates(),
    clock: Callable[[], datetime] = utc_now,
) -> DataFrame:
    """Rebuild the outputs for the arrival dates in a range that have pings, and return the range's daily totals.

    The live monitor's output for those dates is overwritten and its summaries are deleted. Other dates are unchanged.
    Stop the monitor first. When it resumes, it quarantines the messages of backfilled intervals to avoid
    double counting.
    """
    spark = pings.sparkSession
    pings_in_range = dates.select(pings)
    jobs = [
        lambda: materialize(
            build_monitor_rows(pings_in_range, SegmentIndex(segments), clock())
        ),
        lambda: get_last_intervals(pings_in_range),
    ]
    store, (matched, last_starts) = targets.store(spark), run_concurrently(spark, jobs)
    check_dates_unlocked(store, last_starts)
    if store.monitor.dates().intersection(last_starts):
        # An interrupted monitor must not overwrite the backfilled dates by completing its pending micro-batch.
        store.monitor.release()
    daily_part = part_name(
        Part(midnight(day), last_start) for day, last_start in last_starts.items()
    )

    def clear_dates(name: str) -> None:
        for day in store.dates(name).intersection(last_starts):
            store.replace_date(name, day)

    def overwrite(name: str, df: DataFrame, time_column: str, part: Column) -> None:
        clear_dates(name)
        store.write(name, df, time_column, part)

    def publish(name: str, df: DataFrame) -> None:
        overwrite(name, df, "batch_start", daily_part)
        targets.forward(name, df)

    write_rejects = partial(
        overwrite,
        REJECTED_PINGS,
        rejected_pings(pings_in_range),
        "received_at",
        lit("backfill"),
    )
    jobs = [
        partial(publish, *output) for output in derive_outputs(matched.frame).items()
    ]
    run_concurrently(spark, [*jobs, write_rejects, partial(clear_dates, SUMMARIES)])
    for last_start in last_starts.values():
        store.note_backfill(last_start)
    matched.discard()
    return compute_daily_totals(
        {
            name: dates.select(df, "batch_start")
            for name, df in targets.read(spark).items()
        }
    )


def compute_daily_totals(outputs: dict[str, DataFrame]) -> DataFrame:
    """Total the points, flagged cars and penalties in stored outputs, per arrival date and road."""
    metrics = {
        "traffic_points": (points.TRAFFIC, "tags.road_segment", "1L"),
        "speeding_total": (
            points.SPEEDING,
            "tags.road_name",
            "fields.speed_limit_exceeded_count",
        ),
        "stopping_total": (points.STOPPING, "tags.road_name", "fields.stopping_count"),
        "penalties": (PENALTIES, "road_name", "1L"),
    }
    dfs = [
        outputs[table].selectExpr(
            "date(batch_start) AS arrival_date",
            f"{road} AS road_name",
            f"{value} AS {metric}",
        )
        for metric, (table, road, value) in metrics.items()
    ]
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
    return combined.groupBy("arrival_date", "road_name").agg(
        *[expr(f"coalesce(sum({metric}), 0) AS {metric}") for metric in metrics]
    )


def union_outputs(outputs: dict[str, DataFrame]) -> DataFrame:
    """Union all stored outputs into a common schema, with ``kind`` as the discriminator column."""
    common_columns = ("measurement AS kind", "batch_start", "tags.road_name")
    dfs = [
        outputs[points.TRAFFIC].selectExpr(
            "measurement AS kind",
            "batch_start",
            "bigint(tags.car_id) AS car_id",
            "time AS ts",
            "tags.road_segment AS road_name",
            "double(NULL) AS speed_limit",
            "fields.lat",
            "fields.lon",
            "fields.speed",
        ),
        outputs[points.SPEEDING].selectExpr(
            *common_columns, "fields.speed_limit_exceeded_count AS cars"
        ),
        outputs[points.STOPPING].selectExpr(
            *common_columns, "fields.stopping_count AS cars"
        ),
        outputs[PENALTIES].selectExpr(
            "'penalty' AS kind", *violations.PENALTY_KEY, "speed"
        ),
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
