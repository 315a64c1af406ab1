"""Group near-duplicate documents by SimHash (Charikar, 2002) and multi-index hashing (Norouzi et al., 2012).

Two fingerprints within Hamming distance ``d`` differ by at most ``d // 2`` bits in their low segment or at most
``(d - 1) // 2`` in their high one. Each fingerprint enumerates these Hamming balls and equi-joins them to the
segment indexes; candidates are then filtered by full distance. Oversized buckets are not scanned: their
remaining bits are split into two segments and indexed recursively, so each probe matches few rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial, reduce
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnull,
    lower,
    lpad,
    struct,
    to_json,
)
from xxhash import xxh64_intdigest

from lanewise.functions.parsing import quoted
from lanewise.llm.corpus import (
    ROW_KEY,
    annotate,
    chunked,
    preserve_conflicting_columns,
    text_bytes,
    with_row_key,
)
from lanewise.operators.graphs import connected_components
from lanewise.plans.joins import join_lookup
from lanewise.plans.workspace import materialize

BITS, SEED = 64, 42
SHINGLE_WORDS, MAX_DISTANCE = 3, 2
# Hamming balls grow rapidly with distance: at this limit, a fingerprint generates up to 1,058 probes.
LARGEST_DISTANCE = 5
MAX_BUCKET_SIZE = 32
_BUCKET_KEY = ["mask", "key"]


def _simhash(data: bytes, shingle_words: int) -> tuple[int]:
    words = data.lower().split()
    shingles = zip(*(words[shift:] for shift in range(min(shingle_words, len(words)))))
    bit_counts = np.zeros(BITS, np.int64)
    n_shingles = 0
    for hashes in chunked(
        (xxh64_intdigest(b" ".join(shingle), SEED) for shingle in shingles), 1 << 15
    ):
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8), bitorder="little")
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
        n_shingles += len(hashes)
    return (
        int(np.packbits(2 * bit_counts > n_shingles, bitorder="little").view("<i8")[0]),
    )


def with_simhash(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add or replace ``simhash``: the bits that are set in over half of the XXH64 hashes of a text's shingles.

    ASCII letters are lowercased and words are split on ASCII whitespace. Text with too few words forms a single
    shingle. Null text, or text with no words, has fingerprint zero.
    """
    return annotate(
        docs,
        partial(_simhash, shingle_words=shingle_words),
        "simhash long",
        text_bytes(),
    )


def simhash_to_hex(simhash: Column) -> Column:
    return lower(lpad(F.hex(simhash), BITS // 4, "0"))


def _to_signed_mask(bits: Sequence[int]) -> int:
    return sum(1 << bit if bit < BITS - 1 else -(1 << bit) for bit in bits)


def _enumerate_probes(mask: int, remaining_distance: int) -> list[tuple[int, int]]:
    """Return (mask extended by one segment, bit flips in that segment) pairs that cover ``remaining_distance``."""
    free_bits = [bit for bit in range(BITS) if not mask >> bit & 1]
    radii = (free_bits[: len(free_bits) // 2], remaining_distance // 2), (
        free_bits[len(free_bits) // 2 :],
        (remaining_distance - 1) // 2,
    )
    return [
        (mask | _to_signed_mask(segment), _to_signed_mask(flipped_bits))
        for segment, radius in radii
        for n_flips in range(radius + 1)
        for flipped_bits in combinations(segment, n_flips)
    ]


def _explode_probes(
    masks: Iterable[int], max_distance: int, remaining_distance_sql: str
) -> Column:
    """Explode :func:`_enumerate_probes` for each row's ``mask`` and remaining distance into ``wider`` and ``flip``."""

    def build_array_sql(mask: int, distance: int) -> str:
        probes = (
            f"struct({extended_mask}L AS wider, {flip}L AS flip)"
            for extended_mask, flip in _enumerate_probes(mask, distance)
        )
        return f"array({', '.join(probes)})"

    map_entries = (
        f"{mask}L, array({', '.join(build_array_sql(mask, distance) for distance in range(max_distance + 1))})"
        for mask in masks
    )
    return expr(
        f"inline(map({', '.join(map_entries)})[mask][{remaining_distance_sql}])"
    )


def find_similar_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return every (``src``, ``dst``) pair of distinct ``simhash`` values within ``max_distance`` bits, at least once.

    Each probe matches at most ``max_bucket_size`` rows; this limit does not affect the result.
    """
    if not 0 <= max_distance <= LARGEST_DISTANCE or max_bucket_size < 2:
        raise ValueError(
            f"the distance must be 0 to {LARGEST_DISTANCE}, and a crowd at least 2"
        )
    entries = fingerprints.selectExpr("simhash AS dst", "0L AS mask")
    probes = fingerprints.selectExpr("simhash AS src", "simhash AS probe", "0L AS mask")
    masks, pair_dfs = [0], []
    while True:
        # A distance of 1 gives one unflipped probe per segment: exactly the buckets that index a fingerprint.
        entries = entries.select(
            "dst",
            _explode_probes(masks, min(max_distance, 1), str(min(max_distance, 1))),
        )
        entries = entries.selectExpr("dst", "wider AS mask", "dst & wider AS key")
        probes = probes.select(
            "src",
            "probe",
            _explode_probes(
                masks, max_distance, f"{max_distance} - bit_count(src ^ probe)"
            ),
        )
        probes = probes.selectExpr(
            "src",
            "probe ^ flip AS probe",
            "wider AS mask",
            "(probe ^ flip) & wider AS key",
        )
        if not pair_dfs:
            # Matching is symmetric, so probe only from the side with the larger segment value.
            probes = probes.where("key <= src & mask")
        hot_keys = materialize(
            entries.groupBy(*_BUCKET_KEY)
            .count()
            .where(col("count") > max_bucket_size)
            .drop("count")
        )
        non_skewed_entries, non_skewed_probes = (
            join_lookup(df, hot_keys, _BUCKET_KEY, "left_anti")
            for df in (entries, probes)
        )
        candidates = non_skewed_probes.join(non_skewed_entries, _BUCKET_KEY)
        pair_dfs.append(
            candidates.where(
                expr("bit_count(src ^ dst)").between(1, max_distance)
            ).select("src", "dst")
        )
        if not hot_keys.rows:
            return reduce(DataFrame.union, pair_dfs)
        entries, probes = (
            materialize(join_lookup(df, hot_keys, _BUCKET_KEY, "left_semi")).frame
            for df in (entries, probes)
        )
        masks = [
            extended_mask
            for mask in masks
            for extended_mask, _ in _enumerate_probes(mask, min(max_distance, 1))
        ]


def _with_component(
    docs: DataFrame, shingle_words: int, max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Return each row's ``doc_id``, key, ``simhash`` and connected ``component``, identified by a member fingerprint."""
    keyed = with_row_key(docs.select("doc_id", "text"))
    hashed = materialize(
        with_simhash(keyed, shingle_words).select("doc_id", *ROW_KEY, "simhash")
    ).frame
    distinct = materialize(hashed.select("simhash").distinct()).frame
    components = connected_components(
        find_similar_pairs(distinct, max_distance, max_bucket_size)
    ).withColumnRenamed("node", "simhash")
    joined = join_lookup(hashed, materialize(components), ["simhash"], "left")
    return joined.withColumn("component", coalesce("component", "simhash"))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``simhash`` and ``component_id``, the smallest ``doc_id`` in its component.

    Exact duplicates share a fingerprint and are searched once. All texts with no words form one group. Duplicate
    rows are preserved. Null ``doc_id`` values are skipped when choosing the id, so only an all-null group has a
    null id. Other columns are ignored, texts are never truncated, and empty input returns an empty result.
    """
    members = _with_component(docs, shingle_words, max_distance, max_bucket_size)
    groups = members.groupBy("component").agg(
        F.min("doc_id").alias("smallest"), count("*").alias("size")
    )
    with_min_id = join_lookup(
        members,
        materialize(groups.where("size > 1").drop("size")),
        ["component"],
        "left",
    )
    return with_min_id.select(
        "doc_id", "simhash", coalesce("smallest", "doc_id").alias("component_id")
    )


@preserve_conflicting_columns(*ROW_KEY, "_copy")
def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each of the :func:`near_duplicate_groups`, preserving the columns.

    Null ids sort last, ties are broken by text hash, and only one copy of a duplicate row is kept.
    """
    members = _with_component(docs, shingle_words, max_distance, MAX_BUCKET_SIZE)
    min_key = F.min(struct(isnull("doc_id"), *ROW_KEY)).alias("first")
    canonical_keys = (
        members.groupBy("component")
        .agg(min_key)
        .select(*(f"first.{name}" for name in ROW_KEY))
    )
    canonical_docs = with_row_key(docs).join(canonical_keys, list(ROW_KEY), "left_semi")
    tiebreaker = struct(*(quoted(name) for name in docs.columns if name != "text"))
    row_number = F.row_number().over(
        Window.partitionBy(*ROW_KEY).orderBy(to_json(tiebreaker))
    )
    return (
        canonical_docs.withColumn("_copy", row_number)
        .where("_copy = 1")
        .drop("_copy", *ROW_KEY)
    )
