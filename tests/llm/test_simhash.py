"""Test SimHash clustering against a brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
import xxhash

from lanewise.llm import queries, simhash
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    make_random_text,
    stored_rows,
)
from tests.support import assert_rows, data_folder, frame, sorted_rows


def fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_clusters(rows: list[tuple]) -> list[tuple]:
    fingerprints = [fingerprint(text) for _, text in rows]
    clusters = [{row} for row in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= 2:
            for row in (merged := clusters[i] | clusters[j]):
                clusters[row] = merged
    component_ids = [
        min((rows[row][0] for row in cluster if rows[row][0] is not None), default=None)
        for cluster in clusters
    ]
    return [
        (doc_id, f"{value:016x}", component)
        for (doc_id, _), value, component in zip(rows, fingerprints, component_ids)
    ]


def make_near_duplicates() -> list[tuple]:
    words = make_random_text(1, 900).split()
    variants = [
        (10 + i, " ".join([*words[: 20 * i], "changed", *words[20 * i + 1 :]]))
        for i in range(25)
    ]
    return [
        *variants,
        (1, "One two"),
        (2, "one\tTWO\n"),
        (3, "Éa"),
        (4, "éa"),
        (5, "a b c d"),
    ]


@pytest.mark.parametrize("distance, crowd", [(0, 32), (2, 32), (2, 2), (3, 8)])
def test_multi_index_search_finds_all_pairs_within_hamming_distance(
    spark, distance, crowd
):
    rng, values = random.Random(distance), set()
    for base_hash in (0, 2**64 - 1, rng.getrandbits(64)):
        for bits in (range(64), range(6), range(28, 36), range(58, 64)):
            values |= {
                base_hash ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(0, 3)))
                for _ in range(40)
            }
    signed = {value: value - (value >> 63 << 64) for value in values}
    pairs_df = simhash.find_similar_pairs(
        frame(spark, [(value,) for value in signed.values()], "simhash bigint"),
        distance,
        crowd,
    )
    expected_pairs = [
        pair
        for pair in combinations(values, 2)
        if (pair[0] ^ pair[1]).bit_count() <= distance
    ]
    assert set(map(frozenset, sorted_rows(pairs_df))) == {
        frozenset(map(signed.get, pair)) for pair in expected_pairs
    }


def test_clusters_near_duplicates_and_edge_case_rows(shuffling_spark):
    rows = [*make_near_duplicates(), *make_edge_case_rows()]
    clusters_df = simhash.near_duplicate_groups(
        documents(shuffling_spark, rows, "simhash", "component", "_low")
    )
    expected = brute_force_clusters(rows)
    assert len({value for _, value, component in expected if component == 10}) > 2
    assert_rows(
        clusters_df.select(
            "doc_id", simhash.simhash_to_hex(clusters_df.simhash), "component_id"
        ),
        expected,
    )


def test_deduplication_keeps_one_row_per_cluster(spark):
    rows = [*make_near_duplicates(), *make_edge_case_rows()]
    docs_df = documents(spark, rows, "simhash", "component")
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    expected = {
        row
        for row, (_, _, component) in zip(rows, brute_force_clusters(rows))
        if row[0] == component
    }
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(deduplicated_df.select("doc_id", "text"), expected)


def test_empty_input_returns_no_rows(spark):
    assert simhash.near_duplicate_groups(documents(spark, [])).isEmpty()


def test_stored_documents_match_brute_force(spark):
    rows = [(row["doc_id"], row["text"]) for row in stored_rows("documents")]
    assert_rows(
        queries.simhash_groups(spark, data_folder("sf0.001")),
        brute_force_clusters(rows),
    )
