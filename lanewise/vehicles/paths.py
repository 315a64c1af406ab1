"""Reconstruct the connected sequence of road segments for each trip from noisy, sparse GPS pings.

Matching each ping independently produces spurious side-street matches at junctions and leaves gaps where
pings are missing. Instead, a hidden Markov model selects the most likely segment sequence (Newson and Krumm,
"Hidden Markov map matching through noise and sparseness", 2009), and gaps are filled with shortest paths.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    isnotnull,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from lanewise.functions.clock import MINUTE, SECOND, from_epoch_micros, interval_index
from lanewise.functions.geo import distance_km, located
from lanewise.functions.traffic import MAX_IMPLIED_SPEED
from lanewise.operators.nearest import ENDS
from lanewise.operators.proximity import POINT
from lanewise.operators.ranking import first_per_group
from lanewise.operators.sequences import (
    SLICE_WIDTH,
    collapse_runs,
    with_row_index,
    with_previous,
    with_run_start,
)
from lanewise.plans.joins import join_lookup
from lanewise.plans.parallel import task_count
from lanewise.plans.workspace import materialize
from lanewise.roads.network import junction_key, junction_position, road_links
from lanewise.roads.routing import best_ways
from lanewise.vehicles.matching import MAX_END_KM, ON_ROAD_METRES, with_nearby_lines
from lanewise.vehicles.tracks import TRIP_GAP, filter_timestamped_pings
from lanewise.vehicles.untangle import with_vehicle_id

GPS_NOISE_METRES = 10.0
# Negative log-likelihoods of transitions to an adjacent and a non-adjacent segment.
TURN_COST, LEAP_COST = 3.0, 12.0
# Each time slice is padded by this much, so pings near its boundaries are decoded with context on both sides.
OVERLAP = 3 * MINUTE
# Slices are decoded independently, so this only affects task size.
OPTIONS_PER_TASK = 200_000
# The task count assumes one candidate per ping. Dense road networks yield more, so each task decodes in batches.
LOTS_PER_TASK = 4
# Co-locate a vehicle's adjacent slices so that most overlapping rows are shuffled only once.
SLICES_PER_BLOCK = 8

_SEGMENT = ("road_id", "src", "dst")
_STAY_SCHEMA = "vehicle bigint, micros bigint, road_id bigint, src string, dst string, last_micros bigint, pings bigint"
_HOLE = ("previous_src", "previous_dst", "src", "dst")

# Pickle the decoder by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _compute_transition_costs(
    from_segments: np.ndarray, to_segments: np.ndarray
) -> np.ndarray:
    """Return the cost of each transition. Each segment is a row holding a road id and two junction codes."""
    is_adjacent = (from_segments[:, 1:, None] == to_segments[:, None, 1:]).any(
        axis=(1, 2)
    )
    return np.select(
        [(from_segments == to_segments).all(axis=1), is_adjacent],
        [0.0, TURN_COST],
        LEAP_COST,
    )


def _argmin_per_group(costs: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the index of the first minimum cost in each contiguous group, given the groups' start ``offsets``."""
    min_costs = np.repeat(
        np.minimum.reduceat(costs, offsets), np.diff(offsets, append=len(costs))
    )
    return np.minimum.reduceat(
        np.where(costs == min_costs, np.arange(len(costs)), len(costs)), offsets
    )


def decode_most_likely_segments(candidates: pd.DataFrame) -> pd.DataFrame:
    """Run Viterbi decoding per vehicle and ``slice``, keeping each ping's candidate on the lowest-cost path.

    Decoding is vectorised across sequences, so the number of steps is set by the longest sequence.
    """
    candidates = candidates.sort_values(
        ["vehicle", "slice", "micros", *_SEGMENT], ignore_index=True
    )
    junctions = pd.factorize(pd.concat([candidates["src"], candidates["dst"]]))[
        0
    ].reshape(2, -1)
    segments = np.column_stack([candidates["road_id"], *junctions])
    costs = (candidates["offset_m"].to_numpy() / GPS_NOISE_METRES) ** 2 / 2
    gaps = np.diff(candidates["micros"], prepend=0)
    restarts = ~candidates.duplicated(["vehicle", "slice"]).to_numpy() | (
        gaps > TRIP_GAP
    )
    offsets = np.flatnonzero(restarts | (gaps != 0))
    sizes = np.diff(offsets, append=len(candidates))
    is_start = restarts[offsets]
    pings = np.arange(len(offsets))
    ping_index = np.repeat(pings, sizes)
    steps = (pings - np.maximum.accumulate(pings * is_start))[ping_index]

    backpointers = np.full(len(candidates), -1)
    for rows in np.split(steps.argsort(kind="stable"), np.bincount(steps).cumsum())[
        1:-1
    ]:
        counts = sizes[ping_index[rows] - 1]
        group_offsets = counts.cumsum() - counts
        prev_rows = np.repeat(
            offsets[ping_index[rows] - 1] - group_offsets, counts
        ) + np.arange(counts.sum())
        totals = costs[prev_rows] + _compute_transition_costs(
            segments[prev_rows], segments[np.repeat(rows, counts)]
        )
        best = _argmin_per_group(totals, group_offsets)
        backpointers[rows], costs[rows] = prev_rows[best], costs[rows] + totals[best]
    selected = np.zeros(len(candidates), bool)
    rows = _argmin_per_group(costs, offsets)[np.append(is_start[1:], True)]
    while len(rows):
        selected[rows] = True
        rows = backpointers[rows][backpointers[rows] >= 0]
    decoded = candidates.loc[selected]
    return decoded.loc[
        decoded["micros"] // SLICE_WIDTH == decoded["slice"],
        ["vehicle", "micros", *_SEGMENT],
    ]


def _decode_slice_visits(candidates: pd.DataFrame) -> pd.DataFrame:
    """Decode each slice and collapse consecutive pings on a segment into a visit from ``micros`` to ``last_micros``."""
    decoded = decode_most_likely_segments(candidates)
    micros = decoded["micros"].to_numpy()
    is_start = np.ones(len(decoded), bool)
    is_start[1:] = np.diff(micros) > TRIP_GAP
    for values in (
        micros // SLICE_WIDTH,
        *(decoded[name].to_numpy() for name in ("vehicle", *_SEGMENT)),
    ):
        is_start[1:] |= values[1:] != values[:-1]
    offsets = np.flatnonzero(is_start)
    ping_counts = np.diff(offsets, append=len(decoded))
    return decoded.iloc[offsets].assign(
        last_micros=micros[offsets + ping_counts - 1], pings=ping_counts
    )


def _compute_segment_visits(tracks: DataFrame, segments: DataFrame) -> DataFrame:
    """Return each continuous visit of a vehicle to a segment, from ``micros`` to ``end_micros``.

    Ping-segment candidates are shuffled directly to the decoder with numeric endpoints, and it emits only visits.
    """
    candidates = with_nearby_lines(tracks, segments, ON_ROAD_METRES)
    num_tasks = max(task_count(tracks.sparkSession), tracks.count() // OPTIONS_PER_TASK)
    blocks, slices = (
        sequence(
            *[
                interval_index(f"micros + {shift}L", width)
                for shift in (-OVERLAP, OVERLAP)
            ]
        )
        for width in (SLICES_PER_BLOCK * SLICE_WIDTH, SLICE_WIDTH)
    )
    endpoints = [
        junction_key(*ENDS[:2]).alias("src"),
        junction_key(*ENDS[2:]).alias("dst"),
    ]
    slice_visits = (
        candidates.withColumn("block", explode(blocks))
        .withColumn(
            "lot", pmod(xxhash64("vehicle", "block"), lit(num_tasks * LOTS_PER_TASK))
        )
        .repartition(num_tasks, "lot")
        .select("lot", "block", "vehicle", "micros", "road_id", *endpoints, "offset_m")
        .withColumn("slice", explode(slices))
        .where(interval_index("slice", SLICES_PER_BLOCK) == col("block"))
        .groupBy("lot")
        .applyInPandas(_decode_slice_visits, _STAY_SCHEMA)
    )
    # Each partial visit is shorter than a slice, which bounds the lookback needed to merge visits across slices.
    lagged_visits = with_previous(
        slice_visits, "vehicle", [*_SEGMENT, "last_micros"], SLICE_WIDTH + TRIP_GAP
    )
    segment_changes = [f"NOT {name} <=> previous_{name}" for name in _SEGMENT]
    is_new_visit = expr(
        " OR ".join([*segment_changes, f"micros - previous_last_micros > {TRIP_GAP}L"])
    )
    aggregations = {
        "pings": ("sum", "pings"),
        **{name: ("max", name) for name in ("last_micros", *_SEGMENT)},
    }
    return collapse_runs(
        lagged_visits, "vehicle", is_new_visit, aggregations
    ).selectExpr(
        "vehicle",
        "start_micros AS micros",
        "last_micros AS end_micros",
        "pings",
        *_SEGMENT,
    )


def _find_connecting_paths(gaps: DataFrame, segments: DataFrame) -> DataFrame:
    """Find the shortest path between non-adjacent segments, as road ids (``bridge``) and length (``bridge_km``).

    Each search is limited to the distance a car could drive in the pair's longest time gap (``silence``).
    """
    links = road_links(segments).withColumn("cost", distance_km(*ENDS))
    searches = (
        gaps.groupBy(*_HOLE)
        .agg(expr(f"max(silence) * {MAX_IMPLIED_SPEED} / 3600 AS limit"))
        .select(
            "*",
            array("previous_src", "previous_dst").alias("sources"),
            array("src", "dst").alias("targets"),
            lit(False).alias("direct_closed"),
            *junction_position("src"),
        )
    )
    shortest_paths = best_ways(
        searches,
        links.where(f"road_id IS NOT NULL AND cost <= {2 * MAX_END_KM} + 0.001"),
    )
    return shortest_paths.where("cost IS NOT NULL").selectExpr(
        *_HOLE, "road_ids AS bridge", "cost AS bridge_km"
    )


def reconstruct_paths(pings: DataFrame, segments: DataFrame) -> DataFrame:
    """Return one row per traversed segment, numbered by ``seq`` within each car and ``trip_start``.

    Consecutive segments of a trip always share a junction. Inferred segments have zero ``pings`` and null
    timestamps. A trip ends after five minutes without pings, or where no plausible connecting path exists.
    Vehicles that report concurrently under the same id are separated first, and each gets its own trips.
    """
    deduped = first_per_group(
        filter_timestamped_pings(located(pings)).select("ping_id", "car_id", *POINT),
        ["car_id", "micros"],
        ["ping_id"],
    )
    tracks = with_vehicle_id(deduped, TRIP_GAP)
    visits = with_previous(
        materialize(_compute_segment_visits(tracks, segments)).frame,
        "vehicle",
        ["src", "dst", "end_micros"],
    )
    gap_seconds = expr(f"(micros - previous_end_micros) / {SECOND}D")
    is_adjacent = expr("previous_src IN (src, dst) OR previous_dst IN (src, dst)")
    transitions = materialize(
        visits.withColumns({"silence": gap_seconds, "touches": is_adjacent})
    ).frame
    within_trip_gap = col("silence") <= TRIP_GAP / SECOND
    gap_paths = materialize(
        _find_connecting_paths(
            transitions.where(within_trip_gap & ~col("touches")), segments
        )
    )
    is_reachable = within_trip_gap & expr(
        f"bridge_km <= silence * {MAX_IMPLIED_SPEED} / 3600"
    )
    joined = join_lookup(transitions, gap_paths, _HOLE, "left").withColumn(
        "bridge", when(is_reachable, col("bridge"))
    )
    is_trip_start = ~coalesce(
        within_trip_gap & (col("touches") | isnotnull("bridge")), lit(False)
    )
    path_segments = with_run_start(joined, "vehicle", is_trip_start).selectExpr(
        "vehicle",
        "start_micros",
        "micros",
        "end_micros",
        "pings",
        "coalesce(size(bridge), 0) AS filled",
        "posexplode(array_append(coalesce(bridge, array()), road_id)) AS (place, road_id)",
    )
    is_observed = expr("place >= filled")
    numbered = with_row_index(
        materialize(path_segments).frame, ["vehicle", "start_micros"], "seq", ["place"]
    )
    car_lookup = materialize(
        tracks.where("ping_id = vehicle").select("vehicle", "car_id")
    )
    return join_lookup(numbered, car_lookup, ["vehicle"]).select(
        "car_id",
        from_epoch_micros("start_micros").alias("trip_start"),
        "seq",
        "road_id",
        when(is_observed, from_epoch_micros("micros")).alias("entered_at"),
        when(is_observed, from_epoch_micros("end_micros")).alias("left_at"),
        when(is_observed, col("pings")).otherwise(0).alias("pings"),
    )
