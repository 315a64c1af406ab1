"""A splittable scan of a CSV folder that supports per-file headers and tolerates corrupt files.

Spark's CSV reader applies one header to every file. This module reads plain text lines instead, so files of any size
can be split. The lines are materialized once, with their order within each file's first split. This identifies the
header and gives all later passes a consistent snapshot. The headers are then joined to the lines of all splits.
"""

from __future__ import annotations

import re
from functools import partial

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    substr,
    substring_index,
    try_url_decode,
    when,
)

from lanewise.plans.joins import join_lookup
from lanewise.plans.workspace import MaterializedResult, materialize
from lanewise.sources.archives import find_corrupt_archives
from lanewise.sources.csv_files import LINE_COLUMN, CsvFiles
from lanewise.sources.inference import with_inferred_types
from lanewise.sources.storage import HadoopPath, list_input_files

_FILE_STATUS_SCHEMA = pa.schema({"_path": pa.string(), "is_broken": pa.bool_()})
_SCHEME_AND_HOST_PATTERN = r"^[A-Za-z][A-Za-z0-9+.-]*:(?://[^/]*)?"
_FAILED_READ_PATTERN = re.compile(
    r"\[FAILED_READ_FILE[.\w]*\] .*?reading file (\S+)\.(?:\s|$)"
)


def _extract_url_path(url: str) -> str:
    """Strip the scheme and host, which Spark formats inconsistently for the same file."""
    return re.sub(_SCHEME_AND_HOST_PATTERN, "", url)


def _decode_url(text: Column) -> Column:
    return try_url_decode(replace(text, lit("+"), lit("%2B")))


def _relative_file_name(root: str) -> Column:
    """Return the path relative to ``root``, or a ``file_name=...`` partition value, as Spark cannot name its files."""
    path = _decode_url(col("_path"))
    relative_path = when(
        path.startswith(f"{root}/"), substr(path, lit(len(root) + 2))
    ).when(path != root, path)
    partition_value = nullif(
        _decode_url(regexp_extract(path, r"/file_name=([^/]+)/part-[^/]*$", 1)), lit("")
    )
    return coalesce(partition_value, relative_path, substring_index(path, "/", -1))


def _materialize_readable_lines(
    df: DataFrame, urls: list[str]
) -> tuple[MaterializedResult, set[str]]:
    """Return the materialized lines of all fully readable files, and the paths of the corrupt files.

    When Spark skips a corrupt file, it silently keeps the lines read before the error. Archives are therefore
    validated up front. On any other read error the scan is allowed to fail, then retried without the file named
    in the error.
    """
    url = col("_metadata.file_path")
    corrupt = set(map(_extract_url_path, find_corrupt_archives(df.sparkSession, urls)))
    line_id = when(
        col("_metadata.file_block_start") == 0, monotonically_increasing_id()
    )
    line = expr(r"if(endswith(value, '\r'), left(value, length(value) - 1), value)")
    while True:
        valid_df = (
            df.where(~regexp_replace(url, _SCHEME_AND_HOST_PATTERN, "").isin(corrupt))
            if corrupt
            else df
        )
        try:
            return (
                materialize(
                    valid_df.select(
                        url.alias("_url"),
                        line_id.alias("_place"),
                        line.alias(LINE_COLUMN),
                    )
                ),
                corrupt,
            )
        except (PySparkException, Py4JJavaError) as error:
            error_match = _FAILED_READ_PATTERN.search(str(error))
            if error_match is None or _extract_url_path(error_match[1]) in corrupt:
                raise
            corrupt.add(_extract_url_path(error_match[1]))


def _join_lines_to_files(
    lines: DataFrame, files: DataFrame, keep: list[str]
) -> DataFrame:
    headers = materialize(
        files.where("_url IS NOT NULL").select("_url", "_header_place", *keep)
    )
    return join_lookup(lines.where(col(LINE_COLUMN) != ""), headers, ["_url"]).where(
        "NOT _place <=> _header_place"
    )


def scan_csv(spark: SparkSession, path: str) -> CsvFiles:
    """Scan a folder recursively, a single file or a glob pattern. Compressed files are decompressed.

    Each file gets a row with its ``file_name`` and ``header``, which is null if the file is empty. A file that cannot
    be fully read, such as a truncated archive, is flagged ``is_broken`` and yields no lines. Corrupt gzip, bzip2 and
    Zstandard files are all detected in one pass; any other unreadable file restarts the scan.
    """
    raw_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    urls = list_input_files(raw_df)
    (lines, corrupt_paths), paths = _materialize_readable_lines(raw_df, urls), list(
        map(_extract_url_path, urls)
    )
    file_status = pa.table(
        [paths, [file_path in corrupt_paths for file_path in paths]],
        schema=_FILE_STATUS_SCHEMA,
    )
    headers_df = (
        lines.frame.where("_place IS NOT NULL")
        .groupBy("_url")
        .agg(
            F.min("_place").alias("_header_place"),
            min_by(LINE_COLUMN, "_place").alias("header"),
        )
        .withColumn("_path", regexp_replace("_url", _SCHEME_AND_HOST_PATTERN, ""))
    )
    df = spark.createDataFrame(file_status).join(headers_df, "_path", "left")
    files_df = df.withColumn(
        "file_name", _relative_file_name(HadoopPath(spark, path).absolute_path())
    ).drop("_path")
    return CsvFiles(
        materialize(files_df).frame,
        partial(_join_lines_to_files, lines.frame),
        keeps_spelling=True,
    )


def read_csv(spark: SparkSession, path: str, infer_types: bool = False) -> DataFrame:
    """Read CSV files of any size and layout into one DataFrame, as strings or with types inferred in an extra pass.

    Columns are matched by name across files, ignoring order, surrounding spaces and ASCII case. Columns missing from
    a file are null. A corrupt file raises an error; use :func:`scan_csv` to quarantine it instead.
    """
    scan = scan_csv(spark, path)
    if corrupt_file := scan.files.where("is_broken").first():
        raise OSError(f"{corrupt_file.file_name} in {path} cannot be read to its end")
    records_df = scan.records(scan.columns())
    return with_inferred_types(records_df) if infer_types else records_df
