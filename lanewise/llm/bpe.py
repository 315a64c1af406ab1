"""Byte-pair encoding (BPE) and decoding, using tree concatenation for long texts.

A long text is repeatedly halved at arbitrary character offsets into short leaves, which are encoded in
separate tasks. Adjacent leaves are then merged bottom-up. Tokens near a split boundary may be wrong, so a window
around it is re-encoded, doubling in size until it matches the tokens on both sides.

Token ids are serialized as bytes, as in training shards. Read them with ``numpy.frombuffer(ids, ID_TYPE)``.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property, partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, length, lit, sequence, xxhash64
from tokenizers import Tokenizer

from lanewise.llm.corpus import (
    annotate,
    arrow_schema,
    to_record_batch,
    chunked,
    map_rows,
    sanitize_text,
)

ID_TYPE = np.dtype("<u4")
DEFAULT_TOKENIZER = "word_bpe_49k.json"
LEAF_CHARS = 1 << 15
MAX_TOKENIZER_BYTES = 64 << 20
_FIRST_WINDOW, _AGREEING_TOKENS = 128, 16
_SLICE_BYTES = 4 << 20
_KNOWN_WORDS = 1 << 20
_WORDS_PER_CALL = 256
_SEPARATOR = "`"
# A trailing comma or full stop is looked up separately, which greatly reduces the number of distinct words.
_TRAILING_PUNCTUATION = r"([A-Za-z])([.,])$"
# Word-by-word encoding is only enabled if the tokenizer produces the same ids for both texts.
_NORMALIZATION_PROBE = (
    "It's  two\twords,\n\n12 34 ! ?\r\n'll\x0bx\x0cÉ y. ",
    "It's two words , 12 34 ! ? 'll x É y .",
)

RowBuilder = Callable[["Codec", list, Sequence[np.ndarray]], list[tuple]]


def default_tokenizer_path() -> str:
    """Return the path of the default tokenizer file under ``TOKENIZER_DIR``."""
    return str(Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_TOKENIZER)


def _encode_parts(
    parts: pa.ListArray, encode_distinct: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Return the concatenated token ids of each list's parts, encoding each distinct part only once."""
    dict_array = parts.flatten().cast(pa.string()).dictionary_encode()
    ids = encode_distinct(dict_array.dictionary).take(dict_array.indices)
    return pa.ListArray.from_arrays(ids.offsets.take(parts.offsets), ids.values)


class Codec:
    """Wrapper around a ``tokenizers`` definition that encodes without truncation, padding or added special tokens."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.list_(pa.uint32()))
        self._separator = self._ids(_SEPARATOR)
        self._word_end = json.loads(definition)["model"].get("end_of_word_suffix")
        per_word_ids = list(
            chain.from_iterable(map(self._ids, _NORMALIZATION_PROBE[1].split()))
        )
        self._by_word = (
            bool(self._word_end)
            and len(self._separator) == 1
            and per_word_ids == self._ids(_NORMALIZATION_PROBE[0])
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def encode(self, text: str) -> np.ndarray:
        return np.array(self._ids(text), ID_TYPE)

    def encode_all(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's token ids. If the tokenizer discards whitespace, each distinct word is encoded once."""
        if not self._by_word:
            return [self.encode(text.as_py()) for text in texts]
        ids = _encode_parts(pc.ascii_split_whitespace(texts), self._encode_with_marks)
        return np.split(ids.values.to_numpy(), ids.offsets.to_numpy()[1:-1])

    def _encode_with_marks(self, words: pa.Array) -> pa.ListArray:
        return _encode_parts(
            pc.split_pattern(
                pc.replace_substring_regex(words, _TRAILING_PUNCTUATION, r"\1 \2"), " "
            ),
            self._look_up,
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return token ids for distinct words. The first words seen are cached, which covers the frequent ones."""
        match_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[match_indices[match_indices >= 0]] = np.flatnonzero(
            match_indices >= 0
        )
        is_alpha = pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
        id_chunks = [self._word_ids]
        word_chunks = [self._words]
        for mask, encode_chunk in (
            (is_alpha, self._encode_plain_words),
            (~is_alpha, self._encode_words),
        ):
            cache_misses = np.flatnonzero(mask & (cache_indices < 0))
            cache_indices[cache_misses] = sum(map(len, word_chunks)) + np.arange(
                len(cache_misses)
            )
            word_chunks.append(words.take(cache_misses))
            id_chunks += map(
                encode_chunk,
                chunked(
                    iter(word_chunks[-1].to_numpy(zero_copy_only=False)),
                    _WORDS_PER_CALL,
                ),
            )
        word_ids = pa.concat_arrays(id_chunks)
        if len(self._words) < _KNOWN_WORDS:
            self._words, self._word_ids = pa.concat_arrays(word_chunks), word_ids
        return word_ids.take(cache_indices)

    def _encode_plain_words(self, words: list[str]) -> pa.ListArray:
        """Encode alphabetic words in one call and split on end-of-word tokens, nearly always one per word."""
        ids = self.encode(" ".join(words))
        ends = np.flatnonzero(self._ends_word[ids])
        if len(ends) != len(words):
            return self._encode_words(words)
        return pa.ListArray.from_arrays(np.append(0, ends + 1).astype(np.int32), ids)

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        """Encode words in one call with a separator after each, or individually if any contains the separator."""
        ids = self.encode(f" {_SEPARATOR} ".join([*words, ""]))
        is_separator = ids == self._separator[0]
        ends = np.flatnonzero(is_separator)
        if len(ends) != len(words):
            return pa.array(map(self._ids, words), self._word_ids.type)
        return pa.ListArray.from_arrays(
            np.append(0, ends - np.arange(len(ends))).astype(np.int32),
            ids[~is_separator],
        )

    @cached_property
    def _tokens(self) -> pa.Array:
        return pa.array(
            map(
                self._tokenizer.id_to_token,
                range(max(self._tokenizer.get_vocab().values()) + 1),
            )
        )

    @cached_property
    def _ends_word(self) -> np.ndarray:
        return (
            pc.ends_with(self._tokens, self._word_end)
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )

    def decode(self, ids: np.ndarray) -> str:
        """Decode ids to text, keeping special tokens. If the tokenizer has no decoder, join the tokens with spaces."""
        if self._tokenizer.decoder is not None:
            return self._tokenizer.decode(ids.tolist(), skip_special_tokens=False)
        tokens = self._tokens.take(ids[ids < len(self._tokens)]).drop_null()
        return pc.binary_join(pa.ListArray.from_arrays([0, len(tokens)], tokens), " ")[
            0
        ].as_py()


def _broadcast_tokenizer(spark: SparkSession, tokenizer: str | None) -> Broadcast:
    path = Path(tokenizer or default_tokenizer_path())
    if path.stat().st_size > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} is too large to send to every executor")
    return spark.sparkContext.broadcast({"definition": path.read_text("utf-8")})


def _get_cached_codec(broadcast: Broadcast) -> Codec:
    """Return the codec, stored on the broadcast value so a Python worker reuses it and its word cache across tasks."""
    if "codec" not in broadcast.value:
        broadcast.value["codec"] = Codec(broadcast.value["definition"])
    return broadcast.value["codec"]


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    size = min(len(left), len(right))
    return int(np.append(left[:size] != right[:size], True).argmax())


def _count_stable_tokens(
    half_ids: np.ndarray, edge_ids: np.ndarray, window_ids: np.ndarray
) -> int | None:
    """Count the tokens of ``edge_ids`` unchanged by the merge, or return None if the window is too small to tell.

    ``edge_ids`` encodes the end of the text that ``half_ids`` encodes, and ``window_ids`` extends past the boundary.
    The edge's common suffix with the half is correct and its common prefix with the window is stable. They must overlap.
    """
    stable_count = _common_prefix_length(edge_ids, window_ids)
    overlap = (
        stable_count
        + _common_prefix_length(edge_ids[::-1], half_ids[::-1])
        - len(edge_ids)
    )
    return stable_count if overlap >= _AGREEING_TOKENS else None


def merge_encodings(
    codec: Codec, left: str, left_ids: np.ndarray, right: str, right_ids: np.ndarray
) -> np.ndarray:
    """Merge the token ids of two halves into those of ``left + right``. At worst, both are fully re-encoded."""
    window = _FIRST_WINDOW
    while True:
        tail, head = left[-window:], right[:window]
        tail_ids = codec.encode(tail)
        head_ids = codec.encode(head)
        window_ids = codec.encode(tail + head)
        stable_left = (
            0
            if len(tail) == len(left)
            else _count_stable_tokens(left_ids, tail_ids, window_ids)
        )
        stable_right = (
            0
            if len(head) == len(right)
            else _count_stable_tokens(right_ids[::-1], head_ids[::-1], window_ids[::-1])
        )
        if (
            stable_left is not None
            and stable_right is not None
            and stable_left + stable_right <= len(window_ids)
        ):
            prefix_ids = left_ids[: len(left_ids) - len(tail_ids) + stable_left]
            return np.concatenate(
                [
                    prefix_ids,
                    window_ids[stable_left : len(window_ids) - stable_right],
                    right_ids[len(head_ids) - stable_right :],
                ]
            )
        window *= 2


def split_into_leaves(text: str, leaf_chars: int) -> list[str]:
    """Split the text into a power-of-two number of leaves, each at most ``leaf_chars`` long."""
    num_leaves = 1 << max(0, -(-len(text) // leaf_chars) - 1).bit_length()
    return [
        text[len(text) * i // num_leaves : len(text) * (i + 1) // num_leaves]
        for i in range(num_leaves)
    ]


def merge_leaves(codec: Codec, leaves: Sequence[tuple[str, np.ndarray]]) -> np.ndarray:
    """Merge ``(text, ids)`` leaves pairwise into the token ids of the full text."""
    while len(leaves) > 1:
        pairs = zip(leaves[::2], leaves[1::2])
        leaves = [
            (left[0] + right[0], merge_encodings(codec, *left, *right))
            for left, right in pairs
        ]
    return leaves[0][1]


def _encode_batch_slices(
    batches: Iterator[pa.RecordBatch], codec: Codec
) -> Iterator[tuple[pa.RecordBatch, list]]:
    for batch in batches:
        slice_indices = (
            np.cumsum(pc.binary_length(batch["text"]).to_numpy()) // _SLICE_BYTES
        )
        bounds = [*np.unique(slice_indices, return_index=True)[1], batch.num_rows]
        for start, end in zip(bounds, bounds[1:]):
            yield batch[start:end], codec.encode_all(batch["text"][start:end])
    # Workers are reused across tasks and would otherwise retain their peak memory allocation.
    pa.default_memory_pool().release_unused()


def _explode_leaves(docs: Iterator[tuple], leaf_chars: int) -> Iterator[tuple]:
    for doc_id, content_hash, text in docs:
        for leaf_index, leaf_text in enumerate(split_into_leaves(text, leaf_chars)):
            yield doc_id, content_hash, leaf_index, leaf_text


def map_encoded(
    docs: DataFrame,
    build_rows: RowBuilder,
    schema: str,
    tokenizer: str | None = None,
    leaf_chars: int = LEAF_CHARS,
) -> DataFrame:
    """Encode the documents and return the rows produced by ``build_rows(codec, doc_ids, token_ids)``.

    Texts that fit in one leaf are encoded without a shuffle. Duplicate rows with longer texts are counted before
    the shuffle and encoded once, so each merge holds a single copy of the text however often it occurs.
    """
    broadcast = _broadcast_tokenizer(docs.sparkSession, tokenizer)
    output_schema = arrow_schema(schema)
    texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))

    def encode_short_texts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, ids in _encode_batch_slices(batches, _get_cached_codec(broadcast)):
            yield to_record_batch(
                build_rows(
                    _get_cached_codec(broadcast), batch["doc_id"].to_pylist(), ids
                ),
                output_schema,
            )

    def encode_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, ids in _encode_batch_slices(batches, _get_cached_codec(broadcast)):
            yield batch.append_column(
                "ids", pa.array([leaf_ids.tobytes() for leaf_ids in ids], pa.binary())
            )

    def merge_document(leaves: pa.Table) -> pa.Table:
        sorted_leaves = leaves.sort_by("leaf").to_pylist()
        ids = merge_leaves(
            _get_cached_codec(broadcast),
            [
                (row["text"], np.frombuffer(row["ids"], ID_TYPE))
                for row in sorted_leaves
            ],
        )
        rows = pa.Table.from_batches(
            [
                to_record_batch(
                    build_rows(
                        _get_cached_codec(broadcast),
                        [sorted_leaves[0]["doc_id"]],
                        [ids],
                    ),
                    output_schema,
                )
            ]
        )
        return rows.append_column(
            "copies", pa.repeat(sorted_leaves[0]["copies"], rows.num_rows)
        )

    is_long = length("text") > leaf_chars
    leaf_schema = "doc_id long, content long, leaf int, text string"
    long_texts = texts.where(is_long).select("doc_id", xxhash64("text"), "text")
    encoded_long_texts = (
        map_rows(
            long_texts, partial(_explode_leaves, leaf_chars=leaf_chars), leaf_schema, 64
        )
        .groupBy("doc_id", "content", "leaf", "text")
        .agg(count("*").alias("copies"))
        .mapInArrow(encode_leaves, f"{leaf_schema}, copies long, ids binary")
        .groupBy("doc_id", "content")
        .applyInArrow(merge_document, f"{schema}, copies long")
        .withColumn("copies", explode(sequence(lit(1), col("copies"))))
        .drop("copies")
    )
    return (
        texts.where(~is_long)
        .mapInArrow(encode_short_texts, schema)
        .union(encoded_long_texts)
    )


def _build_id_rows(
    codec: Codec, doc_ids: list, token_ids: Sequence[np.ndarray]
) -> list[tuple]:
    return [
        (doc_id, len(ids), ids.tobytes()) for doc_id, ids in zip(doc_ids, token_ids)
    ]


def _build_round_trip_rows(
    codec: Codec, doc_ids: list, token_ids: Sequence[np.ndarray]
) -> list[tuple]:
    return [
        (doc_id, len(ids), ids.tobytes(), codec.decode(ids))
        for doc_id, ids in zip(doc_ids, token_ids)
    ]


def encode(
    docs: DataFrame, tokenizer: str | None = None, leaf_chars: int = LEAF_CHARS
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and ``ids`` for each row, identical to tokenizing the whole text at once.

    ``tokenizer`` is the path of a ``tokenizers`` file on the driver. Null and empty texts have no ids. Each input
    row produces one output row, including duplicates and rows with a null ``doc_id``, so empty input gives empty
    output. Other columns are ignored.
    """
    return map_encoded(
        docs,
        _build_id_rows,
        "doc_id long, n_tokens long, ids binary",
        tokenizer,
        leaf_chars,
    )


def round_trip(
    docs: DataFrame, tokenizer: str | None = None, leaf_chars: int = LEAF_CHARS
) -> DataFrame:
    """Apply :func:`encode` and :func:`decode` in one pass to inspect how a tokenizer handles a corpus."""
    schema = "doc_id long, n_tokens long, ids binary, decoded string"
    return map_encoded(docs, _build_round_trip_rows, schema, tokenizer, leaf_chars)


def decode(df: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Add or replace the ``decoded`` column from ``ids``. Null decodes to an empty string; unknown ids are skipped."""
    broadcast = _broadcast_tokenizer(df.sparkSession, tokenizer)

    def decode_row(ids: bytes | None) -> tuple:
        return (
            _get_cached_codec(broadcast).decode(np.frombuffer(ids or b"", ID_TYPE)),
        )

    return annotate(df, decode_row, "decoded string", col("ids"))
