"""Test tree concatenation and decoding against the tokenizers library run on unsplit texts."""

from __future__ import annotations

import hashlib
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from lanewise.llm import bpe, queries
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    make_random_text,
    stored_rows,
)
from tests.support import assert_rows, data_folder

VOCABULARIES = ("word_bpe_49k.json", "byte_bpe_50k.json")
# Fragments whose tokenization depends on distant characters or on where the text is split.
EDGE_CASE_FRAGMENTS = (
    "a" * 700,
    "ab" * 333,
    "0" * 401,
    " " * 600,
    "\n\n \t",
    "!" * 300 + "'s",
    "'ll",
    "<|endoftext|>",
    "<|startof",
    "`",
    "``x",
    "e" + "́" * 300 + "̣",
    "한",
    "한",
    "ΟΔΟΣ",
    "İ",
    " ",
    " \x1c\x85",
    "😀" * 90,
    "日本語" * 80,
)


def tokenizer_path(name: str) -> str:
    return str(Path(bpe.default_tokenizer_path()).with_name(name))


def make_edge_case_text(seed: int) -> str:
    rng = random.Random(seed)
    return "".join(
        rng.choice([*EDGE_CASE_FRAGMENTS, make_random_text(seed, 30), " "])
        for _ in range(rng.randint(1, 14))
    )


def reference_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", VOCABULARIES)
def test_merged_leaves_match_full_text_encoding(name):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    codec = bpe.Codec(Path(tokenizer_path(name)).read_text("utf-8"))
    for seed in range(120):
        text = make_edge_case_text(seed)
        leaves = bpe.split_into_leaves(text, (7, 150, 500)[seed % 3])
        ids = bpe.merge_leaves(
            codec, list(zip(leaves, codec.encode_all(pa.array(leaves))))
        )
        assert ids.tolist() == reference_token_ids(tokenizer, text), seed
        assert codec.decode(ids) == tokenizer.decode(
            ids.tolist(), skip_special_tokens=False
        )


def test_merging_prose_leaves_reencodes_only_a_short_window():
    codec = bpe.Codec(Path(bpe.default_tokenizer_path()).read_text("utf-8"))
    text = make_random_text(1, 5000)
    leaves = [
        (leaf, codec.encode(leaf))
        for leaf in bpe.split_into_leaves(text, len(text) - 1)
    ]
    original_encode = codec.encode
    window_lengths = []
    codec.encode = lambda window: window_lengths.append(len(window)) or original_encode(
        window
    )
    assert bpe.merge_leaves(codec, leaves).tolist() == original_encode(text).tolist()
    assert max(window_lengths) <= 512


@pytest.mark.parametrize("name", VOCABULARIES)
def test_encode_and_decode_match_reference_on_edge_case_rows(spark, name):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    rows = [
        *make_edge_case_rows(),
        *((seed, make_edge_case_text(seed)) for seed in range(20)),
    ]
    encoded_df = bpe.encode(
        documents(spark, rows, "ids", "leaf", "content"),
        tokenizer_path(name),
        leaf_chars=400,
    )
    expected = [(doc_id, reference_token_ids(tokenizer, text)) for doc_id, text in rows]
    assert_rows(
        bpe.decode(encoded_df, tokenizer_path(name)),
        [
            (
                doc_id,
                len(ids),
                np.array(ids, "<u4").tobytes(),
                tokenizer.decode(ids, False),
            )
            for doc_id, ids in expected
        ],
    )


def test_handles_null_ids_unknown_ids_and_empty_input(spark):
    encoded_df = spark.createDataFrame(
        [(None,), (np.array([320, 4_000_000], "<u4").tobytes(),)], "ids binary"
    )
    assert_rows(bpe.decode(encoded_df).select("decoded"), [("",), ("a</w>",)])
    assert bpe.encode(documents(spark, [])).isEmpty()


def test_round_trip_matches_reference_on_stored_documents(spark):
    tokenizer = Tokenizer.from_file(bpe.default_tokenizer_path())
    expected = []
    for row in stored_rows("documents"):
        ids = reference_token_ids(tokenizer, row["text"])
        payloads = (
            np.array(ids, "<u4").tobytes(),
            tokenizer.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert_rows(queries.token_round_trip(spark, data_folder("sf0.001")), expected)


def test_duplicate_long_rows_are_merged_only_once(spark):
    processed_docs = spark.sparkContext.accumulator(0)

    def count_tokens(codec, doc_ids, encoded):
        processed_docs.add(len(doc_ids))
        return [(doc_id, len(ids)) for doc_id, ids in zip(doc_ids, encoded)]

    text = make_random_text(1, 300)
    docs = documents(spark, [(None, text)] * 200 + [(1, text)])
    num_tokens = len(
        reference_token_ids(Tokenizer.from_file(bpe.default_tokenizer_path()), text)
    )
    counts_df = bpe.map_encoded(
        docs, count_tokens, "doc_id long, n_tokens long", leaf_chars=400
    )
    assert_rows(counts_df, [(None, num_tokens)] * 200 + [(1, num_tokens)])
    assert processed_docs.value == 2
