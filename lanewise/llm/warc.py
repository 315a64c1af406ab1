"""Write web pages as WARC archives with revisit records, and read archives back with recovery from corruption."""

from __future__ import annotations

import re
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, length, lit, sha2, when

from lanewise.llm.corpus import map_rows, text_bytes
from lanewise.llm.warc_format import (
    CorruptRange,
    format_record,
    gzip_member,
    scan_archive,
)
from lanewise.plans.joins import join_lookup
from lanewise.plans.workspace import materialize

MIN_REVISIT_BYTES = 100
FILE_BYTES, CHUNK_BYTES = 64 << 20, 8 << 20
PAGE_ID_FIELD = "Lanewise-Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
GAP = "gap"

_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_URI_CHARACTERS = "%/:?#[]@!$&'()*+,;="
_ENTRY_SCHEMA = (
    "file string, start long, end long, record_type string, damage string, record_id string, refers_to_id string, "
    "page_id string, url string, payload binary"
)


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid5(NAMESPACE_URL, f'{page_id}/{digest}').urn}>"


def _serialize_pages(pages: Iterator[tuple], date: str) -> Iterator[bytes]:
    """Yield each page as a WARC record in its own gzip member."""
    for page_id, url, payload, digest, original_id in pages:
        is_revisit = original_id is not None and original_id != page_id
        fields = {
            "WARC-Type": "revisit" if is_revisit else "response",
            "WARC-Record-ID": _record_id(page_id, digest),
            "WARC-Date": date,
            "WARC-Target-URI": quote(url or b"about:blank", _URI_CHARACTERS),
            "WARC-Payload-Digest": f"sha256:{digest}",
            "WARC-Refers-To": _record_id(original_id, digest) if is_revisit else None,
            "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
            PAGE_ID_FIELD: page_id,
            "Content-Type": "application/http; msgtype=response",
        }
        yield gzip_member(
            format_record(
                fields, _HTTP_HEADER % len(payload) + (b"" if is_revisit else payload)
            )
        )


def _build_archives(
    pages: Iterator[tuple], date: str, file_bytes: int
) -> Iterator[tuple[bytes]]:
    """Yield archives without their trailing zero byte, which the text writer adds back as its line separator."""

    def finalize_archive(members: list[bytes]) -> tuple[bytes]:
        # A gzip member ends with the high byte of its uncompressed size, which is non-zero from 16 MB up.
        # In that case, append an empty member so that the archive still ends with a zero byte.
        *leading, last = [*members, gzip_member(b"")] if members[-1][-1] else members
        return (b"".join([*leading, last[:-1]]),)

    members, size = [], 0
    for member in _serialize_pages(pages, date):
        if members and size + len(member) > file_bytes:
            yield finalize_archive(members)
            members, size = [], 0
        members.append(member)
        size += len(member)
    if members:
        yield finalize_archive(members)


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Write one gzipped WARC record per ``page_id``, ``url`` and ``html`` row to new files under ``path``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest ``page_id`` becomes the
    response record and the others become revisit records. Files are limited to ``file_bytes`` unless they contain a
    single record. Spark's text writer commits the files, so a lost executor leaves no partial archive; it names them
    ``part-*.txt``, although they are ordinary ``.warc.gz`` files.

    URLs and HTML have no length limit. Null HTML is treated as empty, a null or empty URL becomes ``about:blank``,
    and invalid URI characters are percent-encoded. Duplicate rows produce duplicate records, and empty input produces
    none. A page with a null id is never the target of a revisit. Other columns are ignored.
    """
    payloads = pages.select(
        "page_id", text_bytes("url").alias("url"), text_bytes("html").alias("payload")
    )
    payloads = payloads.withColumn("digest", sha2("payload", 256))
    originals = materialize(
        payloads.where(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    date = (
        (captured_at or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    joined_df = join_lookup(payloads, originals, ["digest"], "left").select(
        *payloads.columns, "original"
    )
    archives = map_rows(
        joined_df,
        partial(_build_archives, date=date, file_bytes=file_bytes),
        "archive binary",
        1,
    )
    writer = archives.select(col("archive").cast("string")).write.option(
        "maxRecordsPerFile", 1
    )
    writer.mode("append").text(path, compression="none", lineSep="\0")
    originals.discard()


def _chunks(url: str) -> Iterator[bytes]:
    filesystem, path = FileSystem.from_uri(re.sub("^s3a:", "s3:", url))
    with filesystem.open_input_stream(path, compression=None) as stream:
        yield from iter(partial(stream.read, CHUNK_BYTES), b"")


def _parse_archive_files(files: Iterator[tuple]) -> Iterator[tuple]:
    field_names = (
        "warc-record-id",
        "warc-refers-to",
        PAGE_ID_FIELD.lower(),
        "warc-target-uri",
    )
    for path, data in files:
        for item in scan_archive(_chunks(path) if data is None else data):
            if isinstance(item, CorruptRange):
                yield path, item.start, item.end, GAP, item.reason, *[None] * len(
                    field_names
                ), item.excerpt
            else:
                record_type = item.fields["warc-type"]
                yield path, item.start, item.end, record_type, None, *map(
                    item.fields.get, field_names
                ), item.payload


def read_archives(
    spark: SparkSession, path: str, whole_bytes: int = 2 * FILE_BYTES
) -> DataFrame:
    """Read all valid records and corrupt byte ranges from the plain or gzipped archives under ``path``.

    Each row has its ``file`` and byte range, ``record_type``, ``record_id``, ``refers_to_id``, ``page_id``, ``url``
    and ``payload``. A corrupt range has type ``gap``, the failure reason in ``damage``, and its first 64 KB as the
    payload. Empty files produce no rows.

    Spark loads each file of up to ``whole_bytes`` as a single value. Larger files are streamed within the task, in
    bounded memory, through Arrow's file system client (local, HDFS, S3 or Google Cloud Storage).
    """
    raw_df = spark.read.format("binaryFile").load(path)
    url = col("_metadata.file_path")
    is_small = col("length") <= whole_bytes
    files = (
        raw_df.where(is_small)
        .select(url, "content")
        .union(raw_df.where(~is_small).select(url, lit(None)))
    )
    return map_rows(files, _parse_archive_files, _ENTRY_SCHEMA, 256).withColumn(
        "page_id", col("page_id").try_cast("long")
    )


def get_corrupt_ranges(entries: DataFrame) -> DataFrame:
    """Return the corrupt ranges from the output of :func:`read_archives`, including their bytes for inspection."""
    return entries.where(col("damage").isNotNull()).select(
        "file", "start", "end", "damage", "payload"
    )


def build_payload_index(
    entries: DataFrame, quarantine_path: str | None = None
) -> DataFrame:
    """Return each response and revisit with its full payload's size and SHA-256, and the page that it ``refers_to``.

    Size and digest are computed from the bytes read, and are null for a revisit whose response is missing. If
    ``quarantine_path`` is set, the output of :func:`get_corrupt_ranges` is appended to that Parquet table without
    rescanning the archives.
    """
    records = materialize(
        entries.withColumns(
            {
                "payload_bytes": length("payload").cast("long"),
                "payload_digest": sha2("payload", 256),
                "payload": when(isnotnull("damage"), col("payload")),
                "file": when(isnotnull("damage"), col("file")),
            }
        )
    ).frame
    if quarantine_path is not None:
        get_corrupt_ranges(records).write.parquet(quarantine_path, mode="append")
    responses = records.where("record_type = 'response'")
    revisits = records.where("record_type = 'revisit'")
    originals = materialize(
        responses.join(
            revisits.selectExpr("refers_to_id AS record_id").distinct(),
            "record_id",
            "left_semi",
        )
        .selectExpr(
            "record_id AS refers_to_id",
            "page_id AS refers_to",
            "payload_bytes",
            "payload_digest",
        )
        .dropDuplicates(["refers_to_id"])
    )
    resolved = join_lookup(
        revisits.drop("payload_bytes", "payload_digest"),
        originals,
        ["refers_to_id"],
        "left",
    )
    return responses.unionByName(resolved, allowMissingColumns=True).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )
