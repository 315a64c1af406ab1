"""Exact substring deduplication: remove long repeated passages from a corpus by merging Burrows-Wheeler transforms.

A global suffix sort would need one shuffle per byte of depth. Instead, suffixes are partitioned
first, so that identical windows always land in the same bounded bucket:

1. A window's *anchor* is its minimizer (smallest n-gram hash), so identical windows have the same anchor.
   Consecutive windows usually share an anchor and form a *run*. A run whose anchor occurs once is unique.
2. The remaining runs are extracted as *fragments*, which are deduplicated and counted.
3. Each bucket of anchors is split into shards. Their transforms are merged, and the common prefixes give
   the repeated intervals (:mod:`lanewise.llm.bwt`).
4. To handle skew, the fragments of a hot anchor are reprocessed with a longer anchor, which redistributes them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from hashlib import blake2b
from itertools import groupby
from operator import itemgetter
from struct import unpack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_sort,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    inline,
    lit,
    struct,
    when,
)

from lanewise.llm import bwt
from lanewise.llm.corpus import (
    ROW_KEY,
    annotate,
    arrow_schema,
    chunked,
    map_rows,
    iter_batch_rows,
    run_start_mask,
    shuffles_freed,
    preserve_conflicting_columns,
    text_bytes,
    with_row_key,
    replace_text,
)
from lanewise.plans.joins import join_lookup, salted_join
from lanewise.plans.workspace import MaterializedResult, materialize

_WORD_BYTES = 8
_CHUNK_WINDOWS, _RUN_WINDOWS = 1 << 14, 256
_POSITION_MASK = np.uint64((1 << 16) - 1)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_RUNS_SCHEMA = (
    "_high long, _low long, first int, count int, anchor long, occurrences long"
)
_FRAGMENTS_SCHEMA = "parent_high long, parent_low long, offset int, _high long, _low long, anchor long, data binary, copies long"
_RANGES_SCHEMA = "_high long, _low long, first int, stop int"
_REMOVAL_SCHEMA = "n_bytes long, n_removed long, spans array<struct<start: long, end: long>>, kept binary"

SpanFinder = Callable[[str], Iterable[tuple[int, int]]]


@dataclass(frozen=True)
class RepeatSearchConfig:
    """Minimum repeat length in bytes, plus per-task size limits. The limits do not affect the result.

    A bucket is filled with whole anchor groups until it reaches ``bucket_bytes``. An anchor with more than
    ``crowd`` distinct fragments is treated as a hot key and split instead.
    """

    window: int = 200
    bucket_bytes: int = 256 << 10
    shard_bytes: int = 32 << 10
    crowd: int = 1024

    def __post_init__(self) -> None:
        if not _WORD_BYTES <= self.window <= _CHUNK_WINDOWS:
            raise ValueError(
                f"the window must have {_WORD_BYTES} to {_CHUNK_WINDOWS} bytes"
            )

    @property
    def anchor_lengths(self) -> list[int]:
        """Ascending anchor lengths. The last spans the full window, so its fragments are identical and cannot skew."""
        return sorted(
            {
                max(_WORD_BYTES, self.window // 3),
                self.window - self.window // 12,
                self.window,
            }
        )


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    return (hashes ^ hashes >> np.uint64(29)) * _MULTIPLIER


def _ngram_hashes(data: bytes, length: int) -> np.ndarray:
    """Hash every n-gram of ``length`` bytes by repeatedly doubling the hashed span."""
    hashes = (
        np.ndarray(len(data) - _WORD_BYTES + 1, "<u8", data, strides=1) * _MULTIPLIER
    )
    span = _WORD_BYTES
    while step := min(span, length - span):
        hashes = _mix_hashes(hashes[:-step]) + hashes[step:]
        span = span + step
    return _mix_hashes(hashes)


def _find_anchor_runs(data: bytes, window: int, length: int) -> Iterator[np.ndarray]:
    """Yield arrays with one column per run: start offset, window count, anchor and anchor occurrence count."""
    for start in range(0, len(data) - window + 1, _CHUNK_WINDOWS):
        hashes = _ngram_hashes(
            data[start : start + _CHUNK_WINDOWS + window - 1], length
        )
        minimizers = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        span = 1
        while step := min(span, window - length + 1 - span):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            span = span + step
        offsets = np.flatnonzero(run_start_mask(minimizers))
        anchors = hashes[minimizers[offsets] & _POSITION_MASK].view(np.int64)
        # Merge consecutive equal anchors; otherwise periodic text would produce one run per window.
        runs = np.flatnonzero(
            run_start_mask(anchors) | run_start_mask(offsets // _RUN_WINDOWS)
        )
        bounds = np.append(offsets[runs], len(minimizers))
        anchor_bounds = np.append(runs, len(offsets))
        yield np.array(
            [
                bounds[:-1] + start,
                bounds[1:] - bounds[:-1],
                anchors[runs],
                anchor_bounds[1:] - anchor_bounds[:-1],
            ]
        )


def _explode_anchor_runs(
    batches: Iterator[pa.RecordBatch], window: int, length: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    chunks = (
        (np.array([high, low, copies]), runs)
        for high, low, data, copies in iter_batch_rows(batches)
        for runs in _find_anchor_runs(data, window, length)
    )
    for batch in chunked(chunks, 512):
        source_rows, runs = zip(*batch)
        high, low, copies = np.repeat(
            source_rows, [run.shape[1] for run in runs], axis=0
        ).T
        start, count, anchor, occurrences = np.concatenate(runs, axis=1)
        yield pa.record_batch(
            [high, low, start, count, anchor, occurrences * copies], schema.names
        ).cast(schema)


def _extract_fragments(texts: Iterator[tuple], window: int) -> Iterator[tuple]:
    for high, low, data, copies, runs in texts:
        for run in runs:
            fragment = data[run["first"] : run["first"] + run["count"] + window - 1]
            digest = unpack("<qq", blake2b(fragment, digest_size=16).digest())
            yield high, low, run["first"], *digest, run["anchor"], fragment, copies


def _group_into_buckets(
    fragments: Iterator[tuple], bucket_bytes: int
) -> Iterator[list[tuple]]:
    bucket, size = [], 0
    for _, anchor_group in groupby(fragments, itemgetter(0)):
        for fragment in anchor_group:
            bucket.append(fragment)
            size += len(fragment[3])
        if size >= bucket_bytes:
            yield bucket
            bucket, size = [], 0
    if bucket:
        yield bucket


def _find_repeats_in_buckets(
    fragments: Iterator[tuple], search: RepeatSearchConfig
) -> Iterator[tuple]:
    for bucket in _group_into_buckets(fragments, search.bucket_bytes):
        anchors, highs, lows, strings, copies = zip(*bucket)
        for index, start, count in bwt.find_repeated_windows(
            strings, anchors, copies, search.window, search.shard_bytes
        ):
            yield highs[index], lows[index], start, start + count


def _find_shared_fragments(
    texts: DataFrame, window: int, length: int
) -> MaterializedResult:
    """Return the bytes, source text key and offset of every run whose anchor occurs more than once."""
    explode_runs = partial(
        _explode_anchor_runs,
        window=window,
        length=length,
        schema=arrow_schema(_RUNS_SCHEMA),
    )
    runs = materialize(texts.mapInArrow(explode_runs, _RUNS_SCHEMA))
    shared_anchors = materialize(
        runs.frame.groupBy("anchor")
        .agg(F.sum("occurrences").alias("total"))
        .where("total > 1")
        .select("anchor")
    )
    candidate_runs = (
        salted_join(runs.frame, shared_anchors.frame, ["anchor"], "left_semi")
        .groupBy(*ROW_KEY)
        .agg(collect_set(struct("first", "count", "anchor")).alias("runs"))
    )
    with_runs = texts.join(candidate_runs, list(ROW_KEY))
    fragments = materialize(
        map_rows(
            with_runs,
            partial(_extract_fragments, window=window),
            _FRAGMENTS_SCHEMA,
            8192,
        )
    )
    runs.discard()
    shared_anchors.discard()
    return fragments


def _merge_adjacent_ranges(ranges: DataFrame) -> DataFrame:
    """Collect each text's disjoint ranges into ``_ranges``, merging adjacent ones by dropping their shared boundary."""
    boundaries = ranges.groupBy(*ROW_KEY).agg(
        collect_set("first").alias("firsts"), collect_set("stop").alias("stops")
    )
    starts = array_sort(array_except("firsts", "stops")).alias("first")
    stops = array_sort(array_except("stops", "firsts")).alias("stop")
    return boundaries.select(*ROW_KEY, arrays_zip(starts, stops).alias("_ranges"))


def _find_repeated_ranges(
    texts: DataFrame, search: RepeatSearchConfig, anchor_lengths: Sequence[int]
) -> DataFrame:
    """Return ``_ranges`` of repeated-window offsets for each (``ROW_KEY``, ``data``, ``copies``) row with repeats."""
    length, *remaining_lengths = anchor_lengths
    fragments = _find_shared_fragments(texts, search.window, length)
    distinct = materialize(
        fragments.frame.groupBy("anchor", *ROW_KEY, "data").agg(
            F.sum("copies").alias("copies")
        )
    )
    counts = distinct.frame.groupBy("anchor").count()
    hot_anchors = (
        materialize(counts.where(col("count") > search.crowd).drop("count"))
        if remaining_lengths
        else None
    )
    has_skew = hot_anchors is not None and hot_anchors.rows > 0

    non_skewed = (
        join_lookup(distinct.frame, hot_anchors, ["anchor"], "left_anti")
        if has_skew
        else distinct.frame
    )
    sorted_fragments = non_skewed.repartition("anchor").sortWithinPartitions("anchor")
    matches = map_rows(
        sorted_fragments,
        partial(_find_repeats_in_buckets, search=search),
        _RANGES_SCHEMA,
        8192,
    )
    if has_skew:
        skewed = join_lookup(distinct.frame, hot_anchors, ["anchor"], "left_semi").drop(
            "anchor"
        )
        matches = matches.union(
            _find_repeated_ranges(skewed, search, remaining_lengths).select(
                *ROW_KEY, inline("_ranges")
            )
        )
    fragment_ranges = materialize(matches)
    distinct.discard()
    fragment_offsets = fragments.frame.select(
        *ROW_KEY, "parent_high", "parent_low", "offset"
    )
    text_ranges = salted_join(
        fragment_offsets, fragment_ranges.frame, ROW_KEY
    ).selectExpr(
        "parent_high AS _high",
        "parent_low AS _low",
        "offset + first AS first",
        "offset + stop AS stop",
    )
    ranges = materialize(_merge_adjacent_ranges(text_ranges))
    fragments.discard()
    fragment_ranges.discard()
    return ranges.frame


def _with_repeated_ranges(docs: DataFrame, search: RepeatSearchConfig) -> DataFrame:
    """Add ``_ranges`` with each document's runs of repeated windows, or null if there are none."""
    keyed = with_row_key(docs)
    texts = keyed.select(
        *ROW_KEY, text_bytes().alias("data"), lit(1).cast("long").alias("copies")
    )
    with shuffles_freed(docs.sparkSession):
        ranges = _find_repeated_ranges(texts, search, search.anchor_lengths)
    return keyed.join(ranges, list(ROW_KEY), "left").drop(*ROW_KEY)


def _split_at_repeated_spans(
    data: bytes, ranges: list[dict] | None, window: int
) -> tuple[list[tuple[int, int]], list[bytes]]:
    """Return the maximal repeated spans, and ``data`` split into alternating retained and removed segments."""
    boundaries = [0]
    for range_start, range_stop in map(itemgetter("first", "stop"), ranges or ()):
        if len(boundaries) == 1 or range_start > boundaries[-1]:
            boundaries += [range_start, range_start]
        boundaries[-1] = range_stop + window - 1
    segments = [
        data[start:end] for start, end in zip(boundaries, [*boundaries[1:], len(data)])
    ]
    return list(zip(boundaries[1::2], boundaries[2::2])), segments


def _sensitive_mask(text: str, sensitive: SpanFinder) -> np.ndarray:
    mask = np.zeros(len(text), bool)
    for start, end in sensitive(text):
        mask[start:end] = True
    return mask


def _build_retained_text(segments: Sequence[str], sensitive: SpanFinder | None) -> str:
    """Join the retained segments, dropping characters that ``sensitive`` detects before the removal but not after."""
    text = "".join(segments)
    if (
        sensitive is None
        or not (was_sensitive := _sensitive_mask(text, sensitive)).any()
    ):
        return "".join(segments[::2])
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    keep_mask = np.repeat(
        np.arange(len(segments)) % 2 == 0, [len(segment) for segment in segments]
    )
    while not keep_mask.all():
        code_points = code_points[keep_mask]
        was_sensitive = was_sensitive[keep_mask]
        text = code_points.tobytes().decode("utf-32-le")
        keep_mask = ~was_sensitive | _sensitive_mask(text, sensitive)
    return text


@preserve_conflicting_columns(*ROW_KEY, "_ranges")
def find_repeats(
    docs: DataFrame, search: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Add ``n_bytes``, ``n_removed``, the removed byte ``spans`` and the ``kept`` bytes to each document.

    A byte is removed if it lies in a window that also occurs elsewhere in the input, including the same
    document. All occurrences are removed, and no match crosses a document boundary. Spans are maximal and end-exclusive.

    Null text is treated as empty, and text shorter than the window is unchanged. Each row is a separate document,
    so duplicate rows count as repeats of each other; ``doc_id`` may be null or non-unique. Other columns pass
    through, unless an output column of the same name replaces them. Empty input returns an empty result.
    """

    def compute_removal(data: bytes, ranges: list[dict] | None) -> tuple:
        spans, segments = _split_at_repeated_spans(data, ranges, search.window)
        return (
            len(data),
            sum(end - start for start, end in spans),
            spans,
            b"".join(segments[::2]),
        )

    return annotate(
        _with_repeated_ranges(docs, search),
        compute_removal,
        _REMOVAL_SCHEMA,
        text_bytes(),
        col("_ranges"),
    ).drop("_ranges")


@preserve_conflicting_columns(*ROW_KEY, "_ranges", "_rest")
def remove_repeats(
    docs: DataFrame,
    search: RepeatSearchConfig = RepeatSearchConfig(),
    sensitive: SpanFinder | None = None,
) -> DataFrame:
    """Remove the passages found by :func:`find_repeats`, preserving the input columns.

    A character split by a span boundary is also removed. Documents left with only whitespace are dropped;
    documents without repeats are unchanged, even if null or empty.

    Removing a shared template that ends in ``password=`` would leave a value no longer detectable as a secret.
    ``sensitive`` detects such spans in a text; anything it detects before the removal but not after is also removed.
    """

    def strip_repeats(
        data: bytes | None, ranges: list[dict] | None
    ) -> tuple[str | None]:
        if not ranges:
            return (None,)
        segments = _split_at_repeated_spans(data, ranges, search.window)[1]
        return (
            _build_retained_text(
                [segment.decode(errors="ignore") for segment in segments], sensitive
            ),
        )

    affected_bytes = when(col("_ranges").isNotNull(), text_bytes())
    stripped = annotate(
        _with_repeated_ranges(docs, search),
        strip_repeats,
        "_rest string",
        affected_bytes,
        col("_ranges"),
    )
    retained_docs = stripped.where(col("_rest").isNull() | col("_rest").rlike(r"\S"))
    return replace_text(retained_docs, coalesce("_rest", "text")).drop(
        "_rest", "_ranges"
    )
