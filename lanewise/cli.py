"""Command-line interface with one subcommand per job. Run ``python -m lanewise --help``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import os
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from lanewise import schemas
from lanewise.accidents import audit, dashboard, loading
from lanewise.functions.clock import SECOND
from lanewise.operators.nearest import SegmentIndex, StoredSegmentIndex
from lanewise.plans.workspace import materialize
from lanewise.roads import history
from lanewise.roads.editions import RoadEditions, upsert_road_list
from lanewise.routes import preparation
from lanewise.session import build_session, configure_rocksdb_state_store
from lanewise.sources.csv_files import read_segment_csv
from lanewise.sources.csv_folder import scan_csv
from lanewise.sources.documents import read_documents
from lanewise.sources.tables import JdbcTable, ParquetTable, Table
from lanewise.sources.timeseries import InfluxSender
from lanewise.sources.topics import MESSAGES_PER_TRIGGER, FolderTopic, KafkaTopic, Topic
from lanewise.streaming import accidents as accident_streams
from lanewise.streaming import monitor as live_monitor
from lanewise.streaming import progress
from lanewise.streaming import topic as topic_streams
from lanewise.streaming.jobs import StreamJob
from lanewise.streaming.status import RoadStatusBoard
from lanewise.vehicles import audit as store_audit
from lanewise.vehicles import feed, monitor, retention
from lanewise.vehicles.corrections import CORRECTIONS, PenaltyLedger
from lanewise.vehicles.history import PingHistory
from lanewise.vehicles.store import MonitorStore

Arguments = argparse.Namespace
PACKAGES = ("accidents", "vehicles", "roads", "routes", "models", "streaming")
# Read secrets from environment variables to keep them off the command line.
CREDENTIAL_ENV_VARS = {"user": "LANEWISE_DB_USER", "password": "LANEWISE_DB_PASSWORD"}
INFLUX_TOKEN_ENV_VAR = "LANEWISE_INFLUX_TOKEN"


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = [
        importlib.import_module(f"lanewise.{package}.queries") for package in PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _database_table(url: str, table_name: str) -> JdbcTable:
    return JdbcTable(
        url,
        table_name,
        {
            key: os.environ[env_var]
            for key, env_var in CREDENTIAL_ENV_VARS.items()
            if env_var in os.environ
        },
    )


def _build_topic(args: Arguments) -> Topic:
    max_per_trigger = getattr(args, "intake", MESSAGES_PER_TRIGGER)
    return (
        KafkaTopic(args.brokers, args.topic, intake=max_per_trigger)
        if args.brokers
        else FolderTopic(args.topic, max_per_trigger)
    )


def _load_road_editions(spark: SparkSession, args: Arguments) -> RoadEditions | None:
    return (
        RoadEditions(spark, args.segments)
        if RoadEditions.exists(spark, args.segments)
        else None
    )


def _load_road_list(spark: SparkSession, args: Arguments) -> DataFrame:
    segments = read_segment_csv(spark, args.segments)
    return (
        upsert_road_list(segments, read_documents(spark, args.revisions, "csv_text"))
        if args.revisions
        else segments
    )


def _roads(spark: SparkSession, args: Arguments) -> DataFrame | StoredSegmentIndex:
    if versioned_index := _load_road_editions(spark, args):
        return versioned_index.current()
    reader = (
        StoredSegmentIndex
        if StoredSegmentIndex.exists(spark, args.segments)
        else read_segment_csv
    )
    return reader(spark, args.segments)


def _show(report: DataFrame) -> None:
    report.show(report.count(), truncate=False)


def _build_monitor_targets(args: Arguments) -> monitor.MonitorTargets:
    sender = (
        InfluxSender(*args.influx, os.environ[INFLUX_TOKEN_ENV_VAR])
        if args.influx
        else None
    )
    return monitor.MonitorTargets(
        args.target,
        sender,
        args.database and _database_table(args.database, monitor.PENALTIES),
    )


def _read_pings(spark: SparkSession, args: Arguments) -> DataFrame:
    return spark.read.schema(schemas.PINGS_SCHEMA).parquet(args.pings)


def _run_stream(job: StreamJob, args: Arguments) -> None:
    if args.mode == "live":
        job.start().awaitTermination()
    elif args.mode == "catch-up":
        job.catch_up()
    else:
        job.finish()


def accident_etl(spark: SparkSession, args: Arguments) -> None:
    """Load accident CSV files and overwrite the accidents table: a folder, or a table in --database."""
    target: Table = (
        _database_table(args.database, args.target)
        if args.database
        else loading.accidents_table(args.target)
    )
    loading.run_accident_etl(spark, args.source, target, args.set_aside)


def accident_audit(spark: SparkSession, args: Arguments) -> None:
    """Validate accident CSV files: store valid records, quarantine the rest, and show audit totals by status."""
    audit_log = audit.audit_csv_files(
        spark, args.source, audit.AuditTargets.below(args.target)
    )
    _show(
        audit_log.groupBy("status").agg(
            {"file_name": "count", "stored": "sum", "rejected": "sum"}
        )
    )


def accident_inferred_load(spark: SparkSession, args: Arguments) -> None:
    """Load arbitrary CSV files with schema inference, overwrite the table and show its columns."""
    target = (
        _database_table(args.database, args.target)
        if args.database
        else ParquetTable(args.target)
    )
    _show(loading.load_with_inferred_types(scan_csv(spark, args.source), target))


def accident_dashboard(spark: SparkSession, args: Arguments) -> None:
    """Load accident CSV files and rebuild the enriched table and the nine reports."""
    dashboard.refresh_dashboard(
        loading.read_accident_folder(spark, args.source, args.set_aside), args.target
    )


def accident_upsert(spark: SparkSession, args: Arguments) -> None:
    """Upsert a folder of accident CSV files into a table that keeps the latest version of each accident."""
    loading.AccidentStore(spark, args.target).merge_deliveries(
        read_documents(spark, args.source, "csv_text")
    )


def accident_counts(spark: SparkSession, args: Arguments) -> None:
    """Stream accident CSV files from a folder and maintain daily counts per state."""
    files = read_documents(spark, args.source, "csv_text", streaming=True)
    _run_stream(
        accident_streams.DailyAccidentCounts(spark, args.target).job(
            files, args.checkpoint
        ),
        args,
    )


def segment_load(spark: SparkSession, args: Arguments) -> None:
    """Load road segment CSV files and quarantine invalid records."""
    history.load_segment_files(
        read_documents(spark, args.source, "csv_text"), args.target
    )


def segment_history(spark: SparkSession, args: Arguments) -> None:
    """Merge the road list and a folder of revisions into the history of speed limits and names."""
    history_table = history.SegmentHistory(spark, args.target)
    history_table.merge_road_list(read_segment_csv(spark, args.segments))
    history_table.merge_revisions(read_documents(spark, args.source, "csv_text"))


def index_segments(spark: SparkSession, args: Arguments) -> None:
    """Write the road list as a spatial index by region. Streaming jobs accept its folder in place of the list."""
    SegmentIndex(read_segment_csv(spark, args.segments)).store(args.target)


def publish_roads(spark: SparkSession, args: Arguments) -> None:
    """Publish a new version of the road list. A monitor reading the target folder loads it without a restart."""
    print(
        f"published {RoadEditions(spark, args.target).publish(_load_road_list(spark, args))}"
    )


def prepare_routes(spark: SparkSession, args: Arguments) -> None:
    """Convert a folder of GPX tracks to JSON routes with a speed for every point."""
    preparation.run_route_preparation(
        spark, args.source, args.target, args.seed, args.one_file_each
    )


def publish_fleet(spark: SparkSession, args: Arguments) -> None:
    """Publish simulated fleet pings for every JSON route in a folder."""
    preparation.publish_fleet(
        read_documents(spark, args.source, "json_text"),
        _build_topic(args),
        args.quarantine,
        args.start,
    )


def vehicle_monitor(spark: SparkSession, args: Arguments) -> None:
    """Consume the ping topic and write traffic points, speeding and stopped counts, and penalties."""
    messages = _build_topic(args).subscribe(spark)
    segments = _load_road_editions(spark, args) or _roads(spark, args)
    _run_stream(
        live_monitor.vehicle_monitor(
            messages, segments, _build_monitor_targets(args), args.checkpoint
        ),
        args,
    )


def monitor_backfill(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the monitor's outputs from stored pings for a range of arrival dates."""
    date_range = feed.ArrivalDates(args.first_date, args.last_date)
    monitor.run_backfill(
        _read_pings(spark, args),
        _load_road_list(spark, args),
        _build_monitor_targets(args),
        date_range,
    )


def monitor_audit(spark: SparkSession, args: Arguments) -> None:
    """Show by date what a backfill would change in the monitor's store. With --output, also write those records."""
    store = MonitorStore(spark, args.store)
    date_range = feed.ArrivalDates(args.first_date, args.last_date)
    findings = store_audit.audit_store(
        store, _read_pings(spark, args), _load_road_list(spark, args), date_range
    )
    if args.output:
        findings = materialize(findings).frame
        findings.where(findings["finding"] != store_audit.CONSISTENT).write.parquet(
            args.output
        )
    _show(
        materialize(store_audit.count_daily_findings(findings)).frame.orderBy(
            "arrival_date", "kind"
        )
    )


def monitor_retention(spark: SparkSession, args: Arguments) -> None:
    """Compact small files in the monitor's closed date partitions and replace old points with hourly summaries."""
    report = retention.run_retention(
        MonitorStore(spark, args.store), args.today, args.keep_days
    )
    for status, dates in (
        ("merged", report.merged),
        ("summarised", report.summarised),
        ("still busy", report.busy),
    ):
        print(f"{status}: {', '.join(map(str, dates)) or 'nothing'}")
    if report.leftover:
        print(
            f"finished an interrupted run, whose copy {report.leftover} is no longer needed"
        )


def penalty_corrections(spark: SparkSession, args: Arguments) -> None:
    """Reconcile database penalties with the store, posting corrections for changes from late messages or backfills."""
    ledger = PenaltyLedger(
        *(
            _database_table(args.database, name)
            for name in (monitor.PENALTIES, CORRECTIONS)
        )
    )
    date_range = feed.ArrivalDates(args.first_date, args.last_date)
    result = ledger.reconcile(MonitorStore(spark, args.store), date_range, args.today)
    _show(result.posted.groupBy("action").count().orderBy("action"))
    print(f"still busy: {', '.join(map(str, result.busy)) or 'nothing'}")


def stream_health(spark: SparkSession, args: Arguments) -> None:
    """Show hourly micro-batch duration, overruns and lag for a streaming job."""
    _show(
        progress.compute_hourly_health(
            progress.batch_log(spark, args.checkpoint)
        ).orderBy("hour_start")
    )


def archive_topic(spark: SparkSession, args: Arguments) -> None:
    """Archive the ping topic by arrival date and quarantine invalid messages."""
    _run_stream(
        topic_streams.TopicArchive(args.target).job(
            _build_topic(args).subscribe(spark), args.checkpoint
        ),
        args,
    )


def last_positions(spark: SparkSession, args: Arguments) -> None:
    """Maintain a table of every car's latest position and road."""
    messages = _build_topic(args).subscribe(spark)
    segments = _roads(spark, args)
    _run_stream(
        topic_streams.LatestPositionTable(spark, args.target).job(
            messages, segments, args.checkpoint
        ),
        args,
    )


def road_status(spark: SparkSession, args: Arguments) -> None:
    """Track each road's status (silent, standing, speeding or flowing) and write every status change."""
    messages = _build_topic(args).subscribe(spark)
    segments = _roads(spark, args)
    status_board = RoadStatusBoard(args.target, args.grace_seconds * SECOND)
    _run_stream(status_board.job(messages, segments, args.checkpoint), args)


def compact_pings(spark: SparkSession, args: Arguments) -> None:
    """Merge stored pings (or raw topic messages, with --messages) into the deduplicated history."""
    history_table = PingHistory(spark, args.target)
    if args.messages:
        history_table.fold_messages(
            spark.read.schema(schemas.MESSAGES_SCHEMA).parquet(args.pings)
        )
    else:
        history_table.fold_pings(_read_pings(spark, args))


def minute_rollup(spark: SparkSession, args: Arguments) -> None:
    """Load a range of arrival dates into the rollup table, with one row per car and minute."""
    feed.MinuteRollupTable(spark, args.target).load(
        _read_pings(spark, args), feed.ArrivalDates(args.first_date, args.last_date)
    )


def republish(spark: SparkSession, args: Arguments) -> None:
    """Republish stored pings to a topic."""
    feed.republish(_read_pings(spark, args), _build_topic(args))


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query on a folder of input tables, and show the result or write it as Parquet."""
    result = named_queries()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    argument_specs = {
        "source": {"help": "folder with the input files"},
        "target": {"help": "where the output goes"},
        "topic": {
            "help": "Kafka topic with --brokers; otherwise a folder of text files with one message per line"
        },
        "segments": {"help": "CSV file or folder with the road list"},
        "pings": {"help": "Parquet table of stored pings"},
        "checkpoint": {"help": "folder in which the stream keeps its progress"},
        "store": {"help": "folder with the monitor's tables"},
        "database": {
            "help": f"JDBC URL; credentials are read from {' and '.join(CREDENTIAL_ENV_VARS.values())}"
        },
        "quarantine": {"help": "folder for unreadable files"},
        "name": {
            "choices": sorted(named_queries()),
            "metavar": "name",
            "help": "one of: %(choices)s",
        },
        "data": {"help": "folder with one Parquet file or folder per input table"},
        "--output": {"help": "new folder for the result"},
        "--revisions": {
            "metavar": "FOLDER",
            "help": "CSV files that revise the road list; the newest record counts",
        },
        "--set-aside": {
            "type": ParquetTable,
            "metavar": "FOLDER",
            "help": "table to replace by the unreadable files",
        },
        "--brokers": {"help": "Kafka bootstrap servers"},
        "--database": {
            "metavar": "JDBC_URL",
            "help": f"credentials are read from {' and '.join(CREDENTIAL_ENV_VARS.values())}",
        },
        "--influx": {
            "nargs": 3,
            "metavar": ("URL", "ORG", "BUCKET"),
            "help": f"the token is read from {INFLUX_TOKEN_ENV_VAR}",
        },
        "--mode": {
            "choices": ("live", "catch-up", "finish"),
            "default": "live",
            "help": "when the stream stops",
        },
        "--intake": {
            "type": int,
            "default": MESSAGES_PER_TRIGGER,
            "help": "the most messages that one trigger takes",
        },
        "--grace-seconds": {
            "type": int,
            "default": 0,
            "help": "how far out of order messages may be and count fully",
        },
        "--today": {
            "type": date.fromisoformat,
            "help": "earlier dates are closed; by default the newest stored date",
        },
        "--keep-days": {
            "type": int,
            "default": retention.RETENTION_DAYS,
            "help": "dates whose points stay, with today",
        },
        "--first-date": {"type": date.fromisoformat, "default": date.min},
        "--last-date": {"type": date.fromisoformat, "default": date.max},
        "--start": {
            "type": datetime.fromisoformat,
            "default": preparation.DEFAULT_START,
        },
        "--seed": {"type": int, "default": 0},
        "--messages": {
            "action": "store_true",
            "help": "the table holds raw messages instead of decoded pings",
        },
        "--one-file-each": {
            "action": "store_true",
            "help": "write a JSON file per route instead of a Parquet archive",
        },
    }
    commands = {
        accident_etl: "source target --database --set-aside",
        accident_audit: "source target",
        accident_inferred_load: "source target --database",
        accident_dashboard: "source target --set-aside",
        accident_upsert: "source target",
        accident_counts: "source target checkpoint --mode",
        segment_load: "source target",
        segment_history: "segments source target",
        index_segments: "segments target",
        publish_roads: "segments target --revisions",
        prepare_routes: "source target --seed --one-file-each",
        publish_fleet: "source topic quarantine --brokers --start",
        vehicle_monitor: "topic segments target checkpoint --brokers --intake --influx --database --mode",
        monitor_backfill: "pings segments target --revisions --first-date --last-date --influx --database",
        monitor_audit: "pings segments store --revisions --first-date --last-date --output",
        monitor_retention: "store --today --keep-days",
        penalty_corrections: "store database --today --first-date --last-date",
        stream_health: "checkpoint",
        archive_topic: "topic target checkpoint --brokers --intake --mode",
        last_positions: "topic segments target checkpoint --brokers --intake --mode",
        road_status: "topic segments target checkpoint --brokers --intake --grace-seconds --mode",
        compact_pings: "pings target --messages",
        minute_rollup: "pings target --first-date --last-date",
        republish: "pings topic --brokers",
        query: "name data --output",
    }
    parser = argparse.ArgumentParser(
        prog="lanewise", description="Road accident and vehicle tracking jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for command, argument_names in commands.items():
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(run=command)
        for name in argument_names.split():
            subparser.add_argument(name, **argument_specs[name])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, creating a SparkSession if ``spark`` is not provided."""
    args = _build_parser().parse_args(argv)
    if spark is None:
        spark = build_session(f"lanewise {args.command}")
        configure_rocksdb_state_store(spark)
    args.run(spark, args)
