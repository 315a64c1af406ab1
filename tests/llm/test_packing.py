"""Test that sequence packing preserves every token, respects capacity and needs little padding."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from lanewise.llm import bpe, packing, queries
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    make_random_text,
    stored_rows,
)
from tests.support import data_folder, sorted_rows


def token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def reference_differencing_loads(lengths: list[int], num_windows: int) -> list[int]:
    """Compute window loads with textbook Karmarkar-Karp, where every partial partition lists all its windows."""
    partials = [[length] + [0] * (num_windows - 1) for length in lengths]
    while len(partials) > 1:
        first, second, *partials = sorted(
            partials, key=lambda loads: loads[-1] - loads[0]
        )
        partials.append(sorted(map(sum, zip(first, reversed(second))), reverse=True))
    return sorted(load for load in partials[0] if load)


def test_differencing_matches_textbook_example():
    assert [
        load for load, _ in packing.partition_by_differencing([8, 7, 6, 5, 4], 2)
    ] == [14, 16]
    assert [
        load for load, _ in packing.partition_by_differencing([8, 7, 6, 5, 4], 3)
    ] == [8, 11, 11]


@pytest.mark.parametrize("seed", range(10))
def test_differencing_matches_dense_reference(seed):
    rng = random.Random(seed)
    lengths = [rng.randint(1, 10**9) for _ in range(60)]
    num_windows = rng.randint(1, 25)
    assert [
        load for load, _ in packing.partition_by_differencing(lengths, num_windows)
    ] == reference_differencing_loads(lengths, num_windows)


def test_window_count_increases_until_all_pieces_fit():
    assert len(packing.pack_windows([8, 7, 6, 5, 4], 16)) == 2
    assert len(packing.pack_windows([8, 7, 6, 5, 4], 15)) == 3
    assert sorted(map(len, packing.pack_windows([4] * 7, 10))) == [1, 2, 2, 2]
    assert packing.pack_windows([], 10) == []
    with pytest.raises(ValueError, match="more than 10"):
        packing.pack_windows([11], 10)


def test_packs_every_token_of_edge_case_rows_exactly_once(spark):
    tokenizer = Tokenizer.from_file(bpe.default_tokenizer_path())
    rows = [
        *make_edge_case_rows(),
        *((i, make_random_text(i, 5 * i)) for i in range(30)),
    ]
    expected = Counter(
        (doc_id, start, tuple(ids[start : start + 500]))
        for doc_id, text in rows
        for ids in [token_ids(tokenizer, text)]
        for start in range(0, len(ids), 500)
    )
    actual = Counter()
    for row in packing.pack_sequences(
        documents(spark, rows, "offset", "ids", "length"), capacity=500
    ).collect():
        ids = np.frombuffer(row.ids, bpe.ID_TYPE)
        assert len(ids) == row.n_tokens <= 500
        assert row.padding == (
            0 if row.n_tokens.bit_count() == 1 else 500 - row.n_tokens
        )
        pieces = np.split(ids, np.cumsum(row.lengths)[:-1])
        actual.update(
            zip(row.doc_ids, row.starts, (tuple(piece.tolist()) for piece in pieces))
        )
    assert actual == expected


def test_sequence_assignment_is_independent_of_partitioning(spark):
    pieces_df = spark.range(400).selectExpr(
        "id AS doc_id", "0L AS start", "1 + id % 7 * 9 AS length", "'old' AS offset"
    )
    single_partition_rows, multi_partition_rows = (
        sorted_rows(
            packing.assign_sequences(pieces_df.repartition(num_partitions), 128, 50)
        )
        for num_partitions in (1, 5)
    )
    assert (
        single_partition_rows == multi_partition_rows
        and len({row[3] >> 32 for row in single_partition_rows}) == 8
    )


def test_empty_input_returns_no_sequences(spark):
    assert packing.pack_sequences(documents(spark, [])).isEmpty()


def test_stored_documents_pack_with_little_padding(spark):
    tokenizer = Tokenizer.from_file(bpe.default_tokenizer_path())
    ids_by_doc = {
        row["doc_id"]: token_ids(tokenizer, row["text"])
        for row in stored_rows("documents", "sf0.01")
    }
    tokens_per_sequence = defaultdict(int)
    tokens_per_doc = Counter()
    for piece in sorted(
        queries.packed_pieces(spark, data_folder("sf0.01")).collect(),
        key=lambda piece: piece.offset,
    ):
        ids = ids_by_doc[piece.doc_id]
        assert piece.ids_crc32 == zlib.crc32(
            np.array(ids[piece.start : piece.start + piece.length], "<u4")
        )
        assert (piece.doc_tokens, piece.offset) == (
            len(ids),
            tokens_per_sequence[piece.sequence_id],
        )
        tokens_per_sequence[piece.sequence_id] += piece.length
        tokens_per_doc[piece.doc_id] += piece.length
    assert tokens_per_doc == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    assert max(tokens_per_sequence.values()) <= 4096 and sum(
        tokens_per_sequence.values()
    ) > 0.97 * 4096 * len(tokens_per_sequence)


def test_null_doc_ids_do_not_skew_groups(shuffling_spark):
    pieces_df = shuffling_spark.range(600).selectExpr(
        "if(id < 400, NULL, id) AS doc_id",
        "0L AS start",
        "10L AS length",
        "'old' AS _row",
        "'old' AS _crowd",
    )
    assigned_pieces = packing.assign_sequences(pieces_df, 128, 50).collect()
    group_sizes = Counter(piece.sequence_id >> 32 for piece in assigned_pieces)
    assert len({(piece.sequence_id, piece.offset) for piece in assigned_pieces}) == 600
    assert len(group_sizes) == 12 and max(group_sizes.values()) < 100
    assert {(piece["_row"], piece["_crowd"]) for piece in assigned_pieces} == {
        ("old", "old")
    }
