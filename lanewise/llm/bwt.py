"""Build Burrows-Wheeler transforms (BWTs) for shards of strings and merge them by interleave refinement.

The merge follows Holt and McMillan (2014) and also computes the longest common prefix (LCP) array, as in Egidi and
Manzini (2017). These are the per-bucket steps of :mod:`lanewise.llm.repeats`.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from lanewise.llm.corpus import run_start_mask

END = 0
# Maximum number of 256-symbol alphabets that fit in 16 bits, the width up to which numpy uses radix sort.
ALPHABETS = 255
_SYMBOL_BITS, _SYMBOLS_PER_KEY = 16, 4


@dataclass(frozen=True)
class BurrowsWheelerTransform:
    """The preceding symbol and start position of each suffix of a shard, in sorted suffix order.

    A shard is a concatenation of strings, each terminated by ``END``.
    """

    preceding: np.ndarray
    positions: np.ndarray


def _build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only the suffixes that are still tied."""
    size = len(symbols)
    padded = np.append(symbols + 1, np.zeros(_SYMBOLS_PER_KEY, symbols.dtype))
    key = np.zeros(size, np.uint64)
    for shift in range(_SYMBOLS_PER_KEY):
        key = key << _SYMBOL_BITS | padded[shift : shift + size]
    suffix_array = np.empty(size, np.int64)
    rank = np.zeros(size + 1, np.int64)
    slots = np.arange(size)
    suffixes = np.arange(size)
    prefix_length = _SYMBOLS_PER_KEY
    while len(slots):
        sort_order = key.argsort()
        suffixes = suffixes[sort_order]
        is_group_start = run_start_mask(key[sort_order])
        suffix_array[slots] = suffixes
        rank[suffixes] = np.maximum.accumulate(slots * is_group_start) + 1
        is_group_start[:-1] &= is_group_start[1:]
        tied = (~is_group_start).nonzero()[0]
        slots, suffixes = slots[tied], suffixes[tied]
        key = rank[suffixes] * (size + 1) + rank.take(
            suffixes + prefix_length, mode="clip"
        )
        prefix_length *= 2
    return suffix_array


def transform(
    strings: Sequence[bytes], group_ids: Sequence[int]
) -> BurrowsWheelerTransform:
    """Compute the BWT of one shard.

    Only strings in the same group need to be compared. Groups are therefore mapped to separate alphabets (modulo
    ``ALPHABETS``), so their suffixes differ at the first symbol instead of after several.
    """
    sizes = [len(string) + 1 for string in strings]
    alphabet_offsets = np.repeat(
        (np.asarray(group_ids) % ALPHABETS * 256 + 1).astype(np.uint16), sizes
    )
    symbols = np.frombuffer(b"\0".join(strings) + b"\0", np.uint8) + alphabet_offsets
    symbols[np.cumsum(sizes) - 1] = END
    positions = _build_suffix_array(symbols)
    return BurrowsWheelerTransform(symbols[positions - 1], positions)


def _lf_mapping(
    shards: Sequence[BurrowsWheelerTransform],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the LF mapping (row of the suffix starting one symbol earlier) and first symbol for all shards' rows."""
    lf_mappings, first_symbols, offset = [], [], 0
    for shard in shards:
        sort_order = np.argsort(shard.preceding, kind="stable")
        rows = np.empty_like(sort_order)
        rows[sort_order] = np.arange(offset, offset + len(rows))
        lf_mappings.append(rows)
        first_symbols.append(shard.preceding[sort_order])
        offset += len(rows)
    return np.concatenate(lf_mappings), np.concatenate(first_symbols)


def merge(
    shards: Sequence[BurrowsWheelerTransform], depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Interleave the shards' rows by the first ``depth`` bytes of their suffixes, without comparing suffixes.

    Returns the global row indices in merged order and the LCP array: each row's common prefix length with the
    previous row, capped at ``depth``. No prefix extends past the end of its string.

    After pass ``h`` the interleave consists of blocks that share ``h`` bytes. Bucketing its rows by
    their preceding symbol extends the ordering by one byte, and a new block boundary in that pass marks
    an LCP of exactly ``h``. Only the blocks that were just split can split others, so each pass
    skips the rest and long repeats cost no more than short ones.
    """
    preceding = np.concatenate([shard.preceding for shard in shards])
    lf_mapping, first_symbols = _lf_mapping(shards)
    interleave = first_symbols.argsort(kind="stable")
    all_indices = np.arange(len(preceding), dtype=np.int32)
    first_symbols = first_symbols[interleave]
    is_block_start = run_start_mask(first_symbols) | (first_symbols == END)
    lcp = np.where(is_block_start, 0, depth)
    block_by_row = np.empty_like(all_indices)
    rows = interleave
    blocks = np.maximum.accumulate(all_indices * is_block_start)
    block_by_row[interleave] = blocks
    for prefix_length in range(1, depth):
        symbols = preceding.take(rows)
        sort_order = symbols.argsort(kind="stable")[
            len(rows) - np.count_nonzero(symbols) :
        ]
        if not len(sort_order):
            break
        rows = lf_mapping.take(rows.take(sort_order))
        indices = all_indices[: len(sort_order)]
        parent_blocks = block_by_row.take(rows)
        new_boundaries = (
            run_start_mask(blocks.take(sort_order))
            & ~(is_block_start := run_start_mask(parent_blocks))
        ).nonzero()[0]
        slots = (
            parent_blocks + indices - np.maximum.accumulate(indices * is_block_start)
        )
        lcp[slots.take(new_boundaries)] = prefix_length
        is_block_start[new_boundaries] = True
        was_split = np.zeros(len(all_indices), bool)
        was_split[parent_blocks.take(new_boundaries)] = True
        active_indices = was_split.take(parent_blocks).nonzero()[0]
        rows = rows.take(active_indices)
        slots = slots.take(active_indices)
        interleave[slots] = rows
        block_by_row[rows] = blocks = np.maximum.accumulate(
            slots * is_block_start.take(active_indices)
        )
    return interleave, lcp


def find_repeated_windows(
    strings: Sequence[bytes],
    group_ids: Sequence[int],
    occurrence_counts: Sequence[int],
    window: int,
    shard_bytes: int,
) -> list[tuple[int, int, int]]:
    """Return (string index, start offset, window count) for each run of repeated ``window``-byte substrings.

    Strings that can share a window have the same group id, and ``strings[i]`` occurs ``occurrence_counts[i]`` times.
    A repeated interval is a range of the merged order whose LCP values reach ``window`` and whose rows
    represent more than one occurrence.
    """
    num_shards = min(len(strings), -(-sum(map(len, strings)) // shard_bytes))
    indices_by_shard = [
        range(shard, len(strings), num_shards) for shard in range(num_shards)
    ]
    shards = [
        transform(strings[shard::num_shards], group_ids[shard::num_shards])
        for shard in range(num_shards)
    ]
    interleave, lcp = merge(shards, window)

    string_indices = np.concatenate(indices_by_shard)
    sizes = np.array([len(string) + 1 for string in strings])[string_indices]
    ends = np.cumsum(sizes)
    offsets = np.cumsum([0, *(len(shard.positions) for shard in shards)])
    positions = np.concatenate(
        [shard.positions + offset for shard, offset in zip(shards, offsets)]
    )[interleave]
    is_repeated = np.repeat(np.asarray(occurrence_counts)[string_indices] > 1, sizes)
    matching_rows = np.flatnonzero(lcp == window)
    is_repeated[positions[matching_rows]] = is_repeated[
        positions[matching_rows - 1]
    ] = True
    is_repeated &= np.arange(window, len(positions) + window) < np.repeat(ends, sizes)

    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    )
    string_by_run = np.searchsorted(ends, run_starts, side="right")
    start_offsets = run_starts - (ends - sizes)[string_by_run]
    return list(
        zip(
            string_indices[string_by_run].tolist(),
            start_offsets.tolist(),
            (run_ends - run_starts).tolist(),
        )
    )
