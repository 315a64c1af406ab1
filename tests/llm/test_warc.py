"""Test WARC round trips and record recovery from deliberately corrupted archives."""

from __future__ import annotations

import gzip
import hashlib
import random
import tracemalloc
import zlib

import pytest
from pyspark.sql.functions import lit

from lanewise.llm import queries, warc, warc_format
from lanewise.llm.corpus import TABLES
from lanewise.llm.warc_format import (
    CorruptRange,
    Record,
    format_record,
    gzip_member,
    scan_archive,
)
from tests.llm.support import make_random_text, stored_rows, write_corpus
from tests.support import assert_rows, data_folder, frame


def make_warc_record(record_id: int) -> bytes:
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<urn:test:{record_id}>",
        "WARC-Date": "2024-01-01T00:00:00Z",
    }
    return format_record(fields, make_random_text(record_id, 60).encode())


def salvaged_ids_and_gaps(data: bytes) -> list:
    return [
        (
            item
            if isinstance(item, CorruptRange)
            else int(item.fields["warc-record-id"][10:-1])
        )
        for item in scan_archive(data)
    ]


def expected_index(pages: list[tuple]) -> list[tuple]:
    rows = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        original_id = min(
            (
                other_id
                for other_id, _, text in pages
                if text == html and other_id is not None
            ),
            default=None,
        )
        is_revisit = len(payload) >= 100 and original_id not in (None, page_id)
        type_and_original = (
            ("revisit", original_id) if is_revisit else ("response", None)
        )
        rows.append(
            (
                page_id,
                len(payload),
                hashlib.sha256(payload).hexdigest(),
                *type_and_original,
            )
        )
    return rows


@pytest.mark.parametrize(
    "damage, reason",
    [
        (lambda data: data[:-50], "wrong length"),
        (lambda data: data[:-50] + b"#" + data[-49:], "wrong digest"),
        (
            lambda data: data.replace(b"Content-Length: ", b"Content-Length: x"),
            "malformed header",
        ),
        (lambda data: b"noise WARC/1.1\r\nmore noise\r\n\r\n", "no version line"),
        (
            lambda data: gzip_member(data[:-50] + b"#" + data[-49:])[:-8] + bytes(8),
            "corrupt member",
        ),
    ],
)
def test_only_corrupt_record_is_skipped_and_reported(damage, reason):
    first = make_warc_record(1)
    corrupted = damage(make_warc_record(2))
    corrupt_range = CorruptRange(len(first), len(first) + len(corrupted), reason)
    assert salvaged_ids_and_gaps(
        first + corrupted + gzip_member(make_warc_record(3)) + make_warc_record(4)
    ) == [1, corrupt_range, 3, 4]


def test_record_with_valid_digest_is_recovered_despite_bad_gzip_checksum():
    corrupted = gzip_member(make_warc_record(1))[:-8] + bytes(8)
    assert salvaged_ids_and_gaps(corrupted + make_warc_record(2)) == [
        1,
        CorruptRange(0, len(corrupted), "corrupt member"),
        2,
    ]


@pytest.mark.parametrize("held_bytes", [1, 8 << 20])
def test_large_gzip_member_yields_all_records_before_corruption(
    monkeypatch, held_bytes
):
    monkeypatch.setattr(warc_format, "_HELD_BYTES", held_bytes)
    records = [make_warc_record(record_id) for record_id in range(1000)]
    member = gzip_member(b"".join(records))
    assert salvaged_ids_and_gaps(member) == list(range(1000))
    assert salvaged_ids_and_gaps(member[:-20]) == [
        *range(999),
        CorruptRange(0, len(member) - 20, "unfinished member"),
    ]
    first_half = member[: len(member) // 2]
    n_intact = zlib.decompressobj(31).decompress(first_half).count(b"WARC/1.1\r\n") - 1
    recovered_ids = [
        item
        for item in salvaged_ids_and_gaps(
            first_half + b"\xff" * 99 + gzip_member(make_warc_record(7))
        )
        if not isinstance(item, CorruptRange)
    ]
    assert recovered_ids == [*range(n_intact), 7]


@pytest.mark.parametrize("layout", ["plain", "one member"])
def test_scan_memory_is_bounded_for_large_archives(layout):
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": "<urn:test:1>",
        "WARC-Date": "2024-01-01T00:00:00Z",
    }
    chunks = [format_record(fields, random.Random(0).randbytes(1 << 20))] * 300
    if layout == "one member":
        compressor = zlib.compressobj(0, wbits=31)
        chunks = (
            compressor.compress(chunk) if chunk else compressor.flush()
            for chunk in [*chunks, None]
        )
    tracemalloc.start()
    n_records = sum(isinstance(item, Record) for item in scan_archive(chunks))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n_records == 300 and peak_bytes < 64 << 20


def test_file_size_is_bounded_and_oversized_url_round_trips(spark, tmp_path):
    pages = [
        (0, "u" * (1 << 20) + "!", "x"),
        *((page_id, "u", make_random_text(page_id, 200)) for page_id in range(1, 60)),
    ]
    warc.write_archives(
        frame(spark, pages, TABLES["pages"]), str(tmp_path), file_bytes=8000
    )
    assert 4000 < max(path.stat().st_size for path in tmp_path.glob("part-*")) <= 8000
    partly_streamed_df = warc.read_archives(spark, str(tmp_path), whole_bytes=4000)
    assert_rows(
        partly_streamed_df.select("page_id", "url"), [page[:2] for page in pages]
    )


def test_scans_multi_record_member_and_truncated_tail():
    member = gzip_member(make_warc_record(1) + b"noise" + make_warc_record(2))
    tail = gzip_member(make_warc_record(3))[:-20]
    end = len(member)
    assert salvaged_ids_and_gaps(member + tail) == [
        1,
        CorruptRange(0, end, "no version line"),
        2,
        CorruptRange(end, end + len(tail), "unfinished member"),
    ]
    assert salvaged_ids_and_gaps(b"") == []


@pytest.mark.parametrize("pack", [bytes, gzip_member])
@pytest.mark.parametrize("seed", range(10))
def test_scan_recovers_intact_records_and_covers_all_bytes_after_random_corruption(
    monkeypatch, pack, seed
):
    rng = random.Random(seed)
    records = [pack(make_warc_record(i)) for i in range(20)]
    corrupted_ids = rng.sample(range(20), 6)
    for i in corrupted_ids:
        offset = rng.randrange(len(records[i]))
        records[i] = (
            records[i][:offset]
            + rng.randbytes(rng.randint(0, 30))
            + records[i][offset + 25 :]
        )
    items = list(scan_archive(data := b"".join(records)))
    blocks = [item.block.decode() for item in items if isinstance(item, Record)]
    originals = [make_random_text(i, 60) for i in range(20)]
    assert (
        {text for i, text in enumerate(originals) if i not in corrupted_ids}
        <= set(blocks)
        <= set(originals)
    )
    assert [item.start for item in items] == [
        0,
        *(item.end for item in items[:-1]),
    ] and items[-1].end == len(data)
    assert all(
        item.excerpt == data[item.start : item.end]
        for item in items
        if isinstance(item, CorruptRange)
    )
    monkeypatch.setattr(warc_format, "EXCERPT_BYTES", 1)
    assert (
        list(scan_archive(data[start : start + 7] for start in range(0, len(data), 7)))
        == items
    )


def test_edge_case_pages_round_trip(shuffling_spark, tmp_path):
    html = make_random_text(1, 50)
    large_html = "x" * (17 << 20)
    pages = [
        (5, "http://a.example/é ü\r\nWARC-Type: forged", html),
        (3, None, html),
        (3, None, html),
        (None, "", html),
        (6, "u", "é" * 50),
        (7, "u", "é" * 50),
        (8, "u", "s" * 99),
        (9, "u", "s" * 99),
        (10, "u", None),
        (11, "u", ""),
        (12, "u", make_warc_record(1).decode() + "\0\r\n\r\n"),
        (13, "u", large_html),
        (14, "u", large_html),
        (None, "u", make_random_text(2, 50)),
    ]
    pages_df = frame(shuffling_spark, pages, TABLES["pages"]).withColumns(
        {"digest": lit(1), "original": lit(1)}
    )
    warc.write_archives(pages_df, str(tmp_path))
    entries_df = warc.read_archives(shuffling_spark, str(tmp_path))
    assert_rows(warc.build_payload_index(entries_df).drop("url"), expected_index(pages))
    assert warc.get_corrupt_ranges(entries_df).isEmpty()
    assert_rows(
        entries_df.where("page_id = 5").select("url"),
        [("http://a.example/%C3%A9%20%C3%BC%0D%0AWARC-Type:%20forged",)],
    )
    decompressed = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("part-*")
    )
    assert decompressed.startswith(b"WARC/1.1\r\n") and decompressed.count(
        b"\r\nWARC-Payload-Digest: "
    ) == len(pages)


def test_corrupt_response_is_quarantined_and_its_revisit_is_retained(spark, tmp_path):
    pages = [
        (1, "u", make_random_text(1, 50)),
        (2, "u", make_random_text(1, 50)),
        (3, "u", make_random_text(3, 50)),
    ]
    warc.write_archives(frame(spark, pages, TABLES["pages"]), f"{tmp_path}/good")
    data = bytearray(
        b"".join(path.read_bytes() for path in sorted(tmp_path.glob("good/part-*")))
    )
    target_record = next(
        item
        for item in scan_archive(bytes(data))
        if item.fields["lanewise-page-id"] == "1"
    )
    data[target_record.end - 30] ^= 0xFF
    (tmp_path / "damaged.warc.gz").write_bytes(data)
    entries_df = warc.read_archives(spark, f"{tmp_path}/damaged.warc.gz")
    quarantine_path = f"{tmp_path}/gaps"
    index_df = warc.build_payload_index(entries_df, quarantine_path).selectExpr(
        "page_id", "record_type", "payload_bytes IS NULL"
    )
    assert_rows(
        spark.read.parquet(quarantine_path).select("start", "end"),
        [(target_record.start, target_record.end)],
    )
    assert_rows(index_df, [(2, "revisit", True), (3, "response", False)])


def test_archived_pages_handles_empty_input_and_stored_pages(spark, tmp_path):
    assert queries.archived_pages(
        spark, write_corpus(spark, tmp_path, "pages", [])
    ).isEmpty()
    pages = [tuple(row.values()) for row in stored_rows("pages")]
    assert_rows(
        queries.archived_pages(spark, data_folder("sf0.001")).drop("url"),
        expected_index(pages),
    )
