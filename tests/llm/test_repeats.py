"""Test repeated passage detection against a brute-force sliding window count."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter
from itertools import groupby

import pytest

from lanewise.llm import bwt, queries, repeats
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    make_random_text,
    stored_rows,
)
from tests.support import assert_rows, data_folder


def reference_repeat_removal(
    texts: list[str | None], window: int
) -> list[tuple[int, int, int, bytes]]:
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[offset : offset + window]
        for data in encoded
        for offset in range(len(data) - window + 1)
    )
    results = []
    for data in encoded:
        removal_mask = bytearray(len(data))
        for offset in range(len(data) - window + 1):
            if counts[data[offset : offset + window]] > 1:
                removal_mask[offset : offset + window] = b"\1" * window
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append(
            (
                len(data),
                sum(removal_mask),
                sum(is_removed for is_removed, _ in groupby(removal_mask)),
                kept_bytes,
            )
        )
    return results


def assert_matches_reference(spark, rows, search=repeats.RepeatSearchConfig()):
    repeats_df = repeats.find_repeats(
        documents(spark, rows, "spans", "_ranges", "_high", "data", "count"), search
    )
    expected = reference_repeat_removal([text for _, text in rows], search.window)
    assert_rows(
        repeats_df.selectExpr("doc_id", "n_bytes", "n_removed", "size(spans)", "kept"),
        [(doc_id, *result) for (doc_id, _), result in zip(rows, expected)],
    )


@pytest.mark.parametrize("seed", range(20))
def test_bwt_merge_sorts_suffixes_and_computes_lcp_array(seed):
    rng, depth = random.Random(seed), 6
    shards = [
        [bytes(rng.choices(b"ab\0\xff", k=rng.randint(0, 25))) for _ in range(3)]
        for _ in range(rng.randint(1, 4))
    ]
    transforms = [bwt.transform(strings, [0] * 3) for strings in shards]
    suffixes = []
    for strings, transform in zip(shards, transforms):
        by_position = [
            string[offset : offset + depth]
            for string in strings
            for offset in range(len(string) + 1)
        ]
        suffixes += [by_position[position] for position in transform.positions]
    interleave, lcp = bwt.merge(transforms, depth)
    merged = [suffixes[row] for row in interleave]
    assert merged == sorted(suffixes)
    assert lcp.tolist() == [
        0,
        *(len(os.path.commonprefix(pair)) for pair in zip(merged, merged[1:])),
    ]


def test_injected_repeats_and_edge_cases_match_reference(spark):
    passage = make_random_text(1, 70)
    exact = "x" + make_random_text(2, 60).encode()[:197].decode(errors="ignore")
    short = "y" * 199
    rows = [
        (1, f"{make_random_text(3, 50)} {passage} {make_random_text(4, 50)}"),
        (2, passage + make_random_text(5, 30)),
        (3, f"{make_random_text(6, 60)}|{make_random_text(6, 60)}"),
        (4, exact.ljust(200 - len(exact.encode()) + len(exact), "z")),
        (5, "<" + exact.ljust(200 - len(exact.encode()) + len(exact), "z") + ">"),
        (6, short),
        (7, short),
        (8, "q" * 200),
        (9, "r" * 201),
        (10, "abc" * 30_000),
        (11, make_random_text(7, 40)[:120]),
        (12, make_random_text(7, 40)[120:]),
        (13, make_random_text(7, 40)),
        *make_edge_case_rows(),
    ]
    assert_matches_reference(spark, rows)


def test_splitting_skewed_anchors_preserves_results(shuffling_spark):
    rng = random.Random(3)
    original = make_random_text(10, 90)
    rows = [
        (
            doc_id,
            f"{make_random_text(100 + doc_id, 12)} {original} {make_random_text(200 + doc_id, 12)}",
        )
        for doc_id in range(12)
    ]
    for doc_id in range(12, 40):
        offset = rng.randrange(len(original))
        rows.append(
            (doc_id, original[:offset] + rng.choice("XYZ") + original[offset + 1 :])
        )
    assert_matches_reference(
        shuffling_spark,
        rows,
        repeats.RepeatSearchConfig(
            window=96, bucket_bytes=2000, shard_bytes=500, crowd=2
        ),
    )


def test_removal_keeps_clean_documents_and_drops_fully_repeated_ones(spark):
    # The characters after the two copies differ only in their second UTF-8 byte, so the span ends mid-character.
    passage = "a" + make_random_text(1, 60)
    rows = [
        (1, f"one {passage}é!"),
        (2, f"two,{passage}è?"),
        (3, passage),
        (4, "clean"),
        (5, None),
        (6, ""),
    ]
    docs_df = documents(spark, rows, "spans", "kept")
    deduplicated_df = repeats.remove_repeats(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(
        deduplicated_df.select("doc_id", "text"),
        [(1, "one !"), (2, "two,?"), (4, "clean"), (5, None), (6, "")],
    )


def test_empty_input_returns_no_rows(spark):
    assert repeats.find_repeats(documents(spark, [])).isEmpty()


def test_stored_documents_match_reference(spark):
    rows = stored_rows("documents")
    expected = reference_repeat_removal([row["text"] for row in rows], 200)
    assert any(n_removed for _, n_removed, _, _ in expected)
    assert_rows(
        queries.repeated_passages(spark, data_folder("sf0.001")),
        [
            (row["doc_id"], *sizes, hashlib.sha256(kept_bytes).hexdigest())
            for row, (*sizes, kept_bytes) in zip(rows, expected)
        ],
    )
