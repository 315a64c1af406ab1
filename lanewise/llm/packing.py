"""Pack tokenized documents into training sequences by Karmarkar-Karp multiway differencing.

Documents are split only if they exceed the sequence capacity. The pieces are hashed into groups of bounded size, and
each group is partitioned into as few near-equal windows as fit.
"""

from __future__ import annotations

import heapq
from bisect import insort
from collections.abc import Callable, Sequence
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from lanewise.functions.parsing import quoted
from lanewise.llm.bpe import ID_TYPE, Codec, map_encoded
from lanewise.llm.corpus import (
    arrow_schema,
    to_record_batch,
    preserve_conflicting_columns,
)
from lanewise.plans.joins import join_lookup
from lanewise.plans.workspace import materialize

CAPACITY = 4096
END_OF_DOCUMENT_ID = 2
GROUP_PIECES = 8192
_LEAF_CHARS = 1 << 20
# Each retry grows the window count by at least this fraction, which bounds both the retries and the extra padding.
_MIN_GROWTH_RATE = 0.004
_SEQUENCES_PER_GROUP = 1 << 32
# A hash is a hot key once its pieces exceed this fraction of a group.
_HOT_KEY_FRACTION = 1 / 8
_PIECE_ORDER = ("doc_id", "start", "length")
_SEQUENCES_SCHEMA = (
    "sequence_id long, n_tokens long, padding long, doc_ids array<long>, starts array<long>, lengths array<long>, "
    "ids binary"
)

Window = tuple[int, tuple[int, ...]]


def _merge_partial_partitions(
    left: list[Window], right: list[Window], n_windows: int
) -> list[Window]:
    """Merge two partial partitions, pairing the heaviest windows of each with the lightest of the other.

    Both inputs are sorted by ascending load and omit empty windows, which are paired first.
    """
    larger, smaller = (left, right) if len(left) >= len(right) else (right, left)
    overlap = max(0, len(larger) + len(smaller) - n_windows)
    pairs = zip(larger[:overlap], reversed(smaller[:overlap]))
    merged = [(light[0] + heavy[0], light[1] + heavy[1]) for light, heavy in pairs]
    del larger[:overlap]
    for window in merged + smaller[overlap:]:
        insort(larger, window)
    return larger


def partition_by_differencing(lengths: Sequence[int], n_windows: int) -> list[Window]:
    """Return up to ``n_windows`` (load, items) windows, merging the two most imbalanced partial partitions first."""
    heap = [(-length, item, [(length, (item,))]) for item, length in enumerate(lengths)]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, item, left), (_, _, right) = heapq.heappop(heap), heapq.heappop(heap)
        windows = _merge_partial_partitions(left, right, n_windows)
        imbalance = windows[-1][0] - (windows[0][0] if len(windows) == n_windows else 0)
        heapq.heappush(heap, (-imbalance, item, windows))
    return heap[0][2] if heap else []


def pack_windows(lengths: Sequence[int], capacity: int) -> list[tuple[int, ...]]:
    """Return each window's item indices. The window count grows from a lower bound until no window overflows."""
    if max(lengths, default=0) > capacity:
        raise ValueError(f"a piece has more than {capacity} tokens")
    full_windows = [
        (item,) for item, length in enumerate(lengths) if length == capacity
    ]
    remaining = [item for item, length in enumerate(lengths) if length < capacity]
    sizes = [lengths[item] for item in remaining]
    n_windows = max(
        -(-sum(sizes) // capacity), sum(2 * size > capacity for size in sizes), 1
    )
    while True:
        windows = partition_by_differencing(sizes, n_windows)
        overflow = sum(max(0, load - capacity) for load, _ in windows)
        if not overflow:
            return full_windows + [
                tuple(remaining[item] for item in items) for _, items in windows
            ]
        n_windows += max(-(-overflow // capacity), int(n_windows * _MIN_GROWTH_RATE))


def _build_piece_rows(
    codec: Codec,
    doc_ids: list,
    encoded: Sequence[np.ndarray],
    capacity: int,
    end_id: int,
) -> list[tuple]:
    pieces = []
    for doc_id, tokens in zip(doc_ids, encoded):
        ids = np.append(tokens, end_id).astype(ID_TYPE)
        for start in range(0, len(ids), capacity):
            piece = ids[start : start + capacity]
            pieces.append((doc_id, start, len(piece), len(ids), piece.tobytes()))
    return pieces


def split_into_pieces(
    docs: DataFrame,
    tokenizer: str | None = None,
    capacity: int = CAPACITY,
    end_id: int = END_OF_DOCUMENT_ID,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split it into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids``. Null or empty text yields only ``end_id``.
    Every row is treated as a document, including duplicates and rows with a null ``doc_id``. Other columns are ignored.
    """
    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return map_encoded(
        docs,
        partial(_build_piece_rows, capacity=capacity, end_id=end_id),
        schema,
        tokenizer,
        _LEAF_CHARS,
    )


def _assign_groups(pieces: DataFrame, group_size: int) -> DataFrame:
    """Add a ``_group`` column by hashing each piece's document id, start and length.

    Hot keys, such as those caused by null or duplicate ids, are spread across groups by row id. The row ids are
    materialized so that they are stable across task retries.
    """
    keyed_df = pieces.withColumns(
        {"_group": xxhash64(*_PIECE_ORDER), "_row": monotonically_increasing_id()}
    )
    materialized = materialize(keyed_df)
    key_counts = materialized.frame.groupBy("_group").count()
    hot_keys = key_counts.where(
        col("count") > max(1, group_size * _HOT_KEY_FRACTION)
    ).toDF("_group", "_crowd")
    flagged_df = join_lookup(
        materialized.frame, materialize(hot_keys), ["_group"], "left"
    )
    key = when(isnull("_crowd"), col("_group")).otherwise(xxhash64("_row"))
    n_groups = max(1, -(-materialized.rows // group_size))
    return flagged_df.select(
        *map(quoted, pieces.columns), pmod(key, lit(n_groups)).alias("_group")
    )


def _pack_groups(
    pieces: DataFrame,
    capacity: int,
    group_size: int,
    build_table: Callable[..., pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Pack each group in one task. ``build_table`` takes the group's pieces and their indices keyed by sequence id."""

    def pack_group(key: tuple, group: pa.Table) -> pa.Table:
        sorted_pieces = group.drop_columns("_group").sort_by(
            [(name, "ascending") for name in _PIECE_ORDER]
        )
        windows = pack_windows(sorted_pieces["length"].to_pylist(), capacity)
        packed = build_table(
            sorted_pieces,
            dict(enumerate(windows, key[0].as_py() * _SEQUENCES_PER_GROUP)),
        )
        del sorted_pieces
        pa.default_memory_pool().release_unused()
        return packed

    return (
        _assign_groups(pieces, group_size)
        .groupBy("_group")
        .applyInArrow(pack_group, schema)
    )


def _build_placement_table(
    pieces: pa.Table, sequences: dict[int, tuple[int, ...]]
) -> pa.Table:
    lengths = pieces["length"].to_pylist()
    sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
    for sequence_id, items in sequences.items():
        offset = 0
        for item in items:
            sequence_ids[item], offsets[item] = sequence_id, offset
            offset += lengths[item]
    return pieces.append_column("sequence_id", [sequence_ids]).append_column(
        "offset", [offsets]
    )


@preserve_conflicting_columns("_group", "_row", "_crowd")
def assign_sequences(
    pieces: DataFrame, capacity: int = CAPACITY, group_size: int = GROUP_PIECES
) -> DataFrame:
    """Add or replace each piece's ``sequence_id`` and ``offset``.

    Sequences have no gaps and hold at most ``capacity`` tokens. A task packs about ``group_size`` pieces at a time.
    Ties in length are broken by ``doc_id`` and ``start``, so the result is independent of partitioning, unless enough
    pieces share all three values to be redistributed as a hot key. Sequence ids are not consecutive. Empty input
    yields no sequences.
    """
    unassigned_df = pieces.drop("sequence_id", "offset")
    schema = StructType(
        [
            *unassigned_df.schema.toNullable(),
            *StructType.fromDDL("sequence_id long, offset long"),
        ]
    )
    return _pack_groups(
        unassigned_df, capacity, group_size, _build_placement_table, schema
    )


def _build_sequence_table(
    pieces: pa.Table,
    sequences: dict[int, tuple[int, ...]],
    capacity: int,
    schema: pa.Schema,
) -> pa.Table:
    """Build one row per sequence. Token ids are copied once, in sequence order; each row is a slice of that buffer."""
    columns = [pieces[name].to_pylist() for name in _PIECE_ORDER]
    rows = []
    for sequence_id, items in sequences.items():
        doc_ids, starts, lengths = (
            [column[item] for item in items] for column in columns
        )
        padding = 0 if sum(lengths).bit_count() == 1 else capacity - sum(lengths)
        rows.append(
            (sequence_id, sum(lengths), padding, doc_ids, starts, lengths, None)
        )
    ordered_ids = (
        pieces["ids"]
        .take(list(chain.from_iterable(sequences.values())))
        .cast(pa.binary())
    )
    _, offsets, data = (
        ordered_ids.chunk(0)
        if ordered_ids.num_chunks == 1
        else ordered_ids.combine_chunks()
    ).buffers()
    bounds = np.frombuffer(offsets, np.int32)[
        np.cumsum([0, *map(len, sequences.values())])
    ]
    ids = pa.Array.from_buffers(
        pa.binary(), len(rows), [None, pa.py_buffer(bounds), data]
    )
    return pa.table(to_record_batch(rows, schema)).set_column(
        schema.get_field_index("ids"), "ids", ids
    )


def pack_sequences(
    docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY
) -> DataFrame:
    """Return one row per sequence with ``ids``, ``n_tokens`` and its pieces' ``doc_ids``, ``starts`` and ``lengths``.

    ``padding`` is the unused capacity, or 0 if the sequence length is a power of two. Token ids are shuffled once,
    to the task that packs them. Nulls, empty texts and duplicates are handled as in :func:`split_into_pieces`.
    """
    build_table = partial(
        _build_sequence_table, capacity=capacity, schema=arrow_schema(_SEQUENCES_SCHEMA)
    )
    return _pack_groups(
        split_into_pieces(docs, tokenizer, capacity),
        capacity,
        GROUP_PIECES,
        build_table,
        _SEQUENCES_SCHEMA,
    )
