"""Validate accident CSV files, load or quarantine each record, and write a per-file audit summary."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    size,
    when,
)

from lanewise.accidents.enrich import cast_accident_columns
from lanewise.plans.parallel import run_concurrently
from lanewise.plans.workspace import materialize, scratch_scope
from lanewise.schemas import ACCIDENT_TYPES
from lanewise.sources.csv_files import (
    LINE_COLUMN,
    field_count,
    header_names,
    has_unclosed_quote,
)
from lanewise.sources.csv_folder import scan_csv
from lanewise.sources.inference import with_inferred_types
from lanewise.sources.tables import ParquetTable, Table

# Columns that must appear exactly once in the header.
REQUIRED_COLUMNS = ("id", "start_time")


@dataclass(frozen=True)
class AuditTargets:
    """Output tables for valid records, rejected records, unreadable files and the per-file audit summary."""

    accidents: Table
    quarantine: Table
    unreadable_files: Table
    ledger: Table

    @classmethod
    def below(cls, base_dir: str) -> AuditTargets:
        return cls(
            *(ParquetTable(f"{base_dir}/{name}") for name in cls.__dataclass_fields__)
        )


def _file_error() -> Column:
    """Return the file-level error that invalidates all of a file's records, or null if there is none."""

    def appears_once(column_name: str) -> Column:
        return size(
            F.filter(header_names(), lambda name: name == column_name)
        ).eqNullSafe(1)

    header_errors = [
        when(~appears_once(name), f"header does not name {name} once")
        for name in REQUIRED_COLUMNS
    ]
    return coalesce(when(col("is_broken"), "cannot be read to its end"), *header_errors)


def _record_error() -> Column:
    """Return the rejection reason for a record in a readable file, or null if it is valid."""
    return (
        when(has_unclosed_quote(LINE_COLUMN), "open quote")
        .when(field_count(LINE_COLUMN) != col("_width"), "wrong number of fields")
        .when(isnull("accident_id"), "no id")
        .when(isnull("start_time"), "no start time")
    )


def _build_audit_summary(
    files_df: DataFrame, stored_df: DataFrame, rejected_df: DataFrame
) -> DataFrame:
    """Summarize the rows actually written per file. Partial aggregation keeps large files from causing skew."""
    combined_df = (
        files_df.selectExpr(
            "file_name", "is_broken", "fault IS NOT NULL AS is_unreadable"
        )
        .unionByName(
            stored_df.select("file_name", "start_time"), allowMissingColumns=True
        )
        .unionByName(
            rejected_df.select("file_name", "reason"), allowMissingColumns=True
        )
    )
    totals_df = combined_df.groupBy("file_name").agg(
        *[bool_or(flag).alias(flag) for flag in ("is_broken", "is_unreadable")],
        count("start_time").alias("stored"),
        count("reason").alias("rejected"),
        F.min("start_time").alias("first_start"),
        F.max("start_time").alias("last_start"),
    )
    status = "if(stored + rejected = 0 AND NOT is_broken, 'empty', if(is_unreadable, 'unreadable', 'loaded')) AS status"
    return totals_df.selectExpr(
        "file_name",
        status,
        "stored + rejected AS records",
        "stored",
        "rejected",
        "first_start",
        "last_start",
    )


def audit_csv_files(
    spark: SparkSession, source_dir: str, targets: AuditTargets
) -> DataFrame:
    """Validate the CSV files under ``source_dir``, overwrite ``targets``, and return the stored audit summary.

    Files may have any size and column order. A file is unreadable unless its header contains ``ID`` and ``Start_Time``
    exactly once each. Unreadable files are listed with their first line, and all their records are rejected. Other
    records are rejected for an unclosed quote, a field count that differs from the header, or a missing ID or start
    time. Rejected records are quarantined with their raw line and ``reason``. Valid records are written with all
    their columns, and types are inferred for columns outside the schema.

    The targets mirror the source directory, so reruns are idempotent. The ``ledger`` table is written last.
    """
    with scratch_scope():
        scan = scan_csv(spark, source_dir).with_columns(
            {"fault": _file_error(), "_width": size(header_names())}
        )
        readable = scan.where(isnull("fault"))
        unreadable = scan.where(isnotnull("fault"))
        records_df = cast_accident_columns(
            readable.records(readable.columns(), ["file_name", "_width", LINE_COLUMN])
        )
        checked_df = records_df.withColumn("_reason", _record_error())
        checked_df = materialize(
            checked_df.withColumn(
                LINE_COLUMN, when(isnotnull("_reason"), col(LINE_COLUMN))
            )
        ).frame

        valid_df = checked_df.where("_reason IS NULL").drop(
            "_reason", "_width", LINE_COLUMN
        )
        extra_columns = [
            name
            for name in valid_df.columns
            if name not in (*ACCIDENT_TYPES, "file_name")
        ]
        invalid_df = checked_df.where("_reason IS NOT NULL").select(
            "file_name", "_reason", LINE_COLUMN
        )
        invalid_df = invalid_df.union(unreadable.lines(["file_name", "fault"])).toDF(
            "file_name", "reason", "line"
        )
        non_empty_files_df = unreadable.files.where("is_broken OR header IS NOT NULL")
        unreadable_files_df = non_empty_files_df.selectExpr(
            "file_name", "fault AS reason", "header"
        )
        stored_df, rejected_df, _ = run_concurrently(
            spark,
            [
                lambda: targets.accidents.replace(
                    with_inferred_types(valid_df, extra_columns)
                ),
                partial(targets.quarantine.replace, invalid_df),
                partial(targets.unreadable_files.replace, unreadable_files_df),
            ],
        )
        return targets.ledger.replace(
            _build_audit_summary(scan.files, stored_df, rejected_df)
        )
