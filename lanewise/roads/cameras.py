"""Select a small set of speed camera sites that together cover most offences.

Uses greedy set cover, which repeatedly selects the road with the most uncovered offences (its gain). A naive
implementation needs one pass over the data per camera. However, a road that outranks every road with which it shares
an uncovered offence will be selected with its current gain regardless of other selections (Blelloch et al., 2011).
Each task therefore selects such roads within its own spatial block until all remaining candidates depend on a
higher-ranked road in another block. A few passes produce the full greedy order, regardless of the number of cameras.
"""

from __future__ import annotations

import heapq
import math
import sys
from collections import Counter, defaultdict
from fractions import Fraction
from functools import reduce
from itertools import count

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count_if,
    expr,
    first,
    isnull,
    lead,
    lit,
    min_by,
    sort_array,
    when,
)

from lanewise.functions.traffic import MAX_PLAUSIBLE_SPEED
from lanewise.plans.joins import join_lookup
from lanewise.plans.workspace import MaterializedResult, materialize

TARGET_COVERAGE = 0.9
AREA_DEGREES = 2
# An area with more (road, uncovered offence) pairs than this is split across several tasks.
BLOCK_PAIRS = 1_000_000
_SELECTED_ROADS_SCHEMA = pa.schema({"road_id": pa.int64(), "gain": pa.int64()})

# Pickle this module by value so executors can run the block solver without installing the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _greedy_cover_block(groups: pa.Table) -> pa.Table:
    """Run greedy set cover on one block, returning only the selections that other blocks cannot affect.

    Each row counts the ``offences`` covered by the same set of ``roads`` in the block. ``rival`` is the best rank
    among competing roads in other blocks. Ranks are (-gain, road_id) tuples, and lower is better. A road that is
    deferred because of a higher-ranked competitor in turn defers lower-ranked roads that share its offences.
    """
    roads_by_group = groups["roads"].to_pylist()
    uncovered_counts = groups["offences"].to_pylist()
    competitor_ranks = [
        tuple(competitor.values()) if competitor else (0, 0)
        for competitor in groups["rival"].to_pylist()
    ]
    groups_by_road = defaultdict(list)
    gains = Counter()
    selected = []
    for group, road_ids in enumerate(roads_by_group):
        for road_id in road_ids:
            groups_by_road[road_id].append(group)
            gains[road_id] += uncovered_counts[group]
    queue = sorted((-gain, road_id) for road_id, gain in gains.items())
    while queue:
        _, road_id = rank = heapq.heappop(queue)
        if rank[0] != -gains[road_id]:
            if gains[road_id]:
                heapq.heappush(queue, (-gains[road_id], road_id))
            continue
        uncovered_groups = [
            group for group in groups_by_road[road_id] if uncovered_counts[group]
        ]
        if any(competitor_ranks[group] < rank for group in uncovered_groups):
            for group in uncovered_groups:
                competitor_ranks[group] = min(competitor_ranks[group], rank)
            continue
        selected.append({"road_id": road_id, "gain": gains[road_id]})
        for group in uncovered_groups:
            for other_road_id in roads_by_group[group]:
                gains[other_road_id] -= uncovered_counts[group]
            uncovered_counts[group] = 0
    return pa.Table.from_pylist(selected, _SELECTED_ROADS_SCHEMA)


def _rank_roads(
    pairs: DataFrame, road_positions: DataFrame, grid_offset: float, block_pairs: int
) -> MaterializedResult:
    """Assign a ``rank`` and ``block`` to each road with uncovered offences. A high-volume road gets its own block."""
    grid_row, grid_col = (
        f"floor({axis} / {AREA_DEGREES} + {grid_offset}D)"
        for axis in ("latitude", "longitude")
    )
    areas = road_positions.selectExpr(
        "road_id",
        f"xxhash64({grid_row}, pmod({grid_col}, {360 // AREA_DEGREES})) AS area",
    )
    roads = (
        pairs.groupBy("road_id").agg(F.count("*").alias("gain")).join(areas, "road_id")
    )
    block_counts = roads.groupBy("area").agg(
        expr(f"ceil(sum(gain) / {block_pairs}) AS blocks")
    )
    salt_expr = (
        f"if(2 * gain > {block_pairs}, road_id, pmod(xxhash64(road_id), blocks))"
    )
    # Safe to broadcast: there are only about 16,000 areas worldwide.
    return materialize(
        roads.join(broadcast(block_counts), "area").selectExpr(
            "road_id",
            "struct(-gain AS lead, road_id) AS rank",
            f"xxhash64(area, {salt_expr}) AS block",
        )
    )


def _select_roads_by_block(
    pairs: DataFrame, ranked_roads: MaterializedResult
) -> DataFrame:
    offence_blocks = join_lookup(pairs, ranked_roads, ["road_id"]).groupBy(
        "offence", "block"
    )
    offence_blocks = offence_blocks.agg(
        sort_array(collect_list("road_id")).alias("roads"), F.min("rank").alias("best")
    )
    rank_window = Window.partitionBy("offence").orderBy("best")
    best_rank = first("best").over(rank_window)
    competitor_rank = when(best_rank != col("best"), best_rank).otherwise(
        lead("best").over(rank_window)
    )
    groups = offence_blocks.withColumn("rival", competitor_rank).groupBy(
        "block", "roads"
    )
    groups = groups.agg(F.count("*").alias("offences"), F.min("rival").alias("rival"))
    return groups.groupBy("block").applyInArrow(
        _greedy_cover_block, "road_id bigint, gain bigint"
    )


def greedy_cover(
    pairs: DataFrame,
    road_positions: DataFrame,
    wanted: int,
    block_pairs: int = BLOCK_PAIRS,
) -> DataFrame:
    """Return each ``road_id`` that greedy set cover selects to cover ``wanted`` offences, breaking ties by id.

    ``pairs`` has one row per ``road_id`` and ``offence`` it covers. The ``latitude`` and ``longitude`` in
    ``road_positions`` are used only for partitioning. The grid shifts on every pass, so no town stays split by a boundary.
    """
    selected_dfs = [pairs.selectExpr("road_id", "0L AS gain").limit(0)]
    road_counts_by_gain = Counter()
    remaining = None
    for iteration in count():
        ranked_roads = _rank_roads(
            pairs, road_positions, (0.5 + 0.382 * iteration) % 1, block_pairs
        )
        max_remaining_gain = (
            -ranked_roads.frame.agg(F.min("rank.lead")).first()[0]
            if ranked_roads.rows
            else 0
        )
        if (
            not ranked_roads.rows
            or sum(
                gain * n
                for gain, n in road_counts_by_gain.items()
                if gain > max_remaining_gain
            )
            >= wanted
        ):
            break
        selected = materialize(_select_roads_by_block(pairs, ranked_roads))
        selected_dfs.append(selected.frame)
        # Safe to collect: gains sum to at most the offence count, so there are few distinct values.
        road_counts_by_gain.update(
            dict(selected.frame.groupBy("gain").count().collect())
        )
        covered = join_lookup(pairs, selected, ["road_id"], "left_semi").select(
            "offence"
        )
        previous = remaining
        remaining = materialize(pairs.join(covered, "offence", "left_anti"))
        pairs = remaining.frame
        for stale_result in filter(None, (previous, ranked_roads)):
            stale_result.discard()

    # The greedy order is by descending gain, then id. Keep the shortest prefix that reaches the target.
    candidates = reduce(DataFrame.union, selected_dfs)
    for gain, road_count in sorted(road_counts_by_gain.items(), reverse=True):
        if wanted <= gain * road_count:
            cutoff_roads = (
                candidates.where(col("gain") == gain)
                .orderBy("road_id")
                .limit(-(-wanted // gain))
            )
            return (
                candidates.where(col("gain") > gain)
                .union(cutoff_roads)
                .select("road_id")
            )
        wanted -= gain * road_count
    return candidates.select("road_id")


def select_camera_sites(
    matched_pings: DataFrame, target_coverage: float = TARGET_COVERAGE
) -> DataFrame:
    """Return each road's count of ``offences``, whether it is ``chosen``, and how many offences stay ``uncaught``.

    An offence is a (car, date) pair with a plausible speed above the limit. Together, the chosen roads cover at
    least the ``target_coverage`` fraction of all offences.
    """
    speeding_pings = matched_pings.where(
        f"speed_limit_exceeded AND speed <= {MAX_PLAUSIBLE_SPEED} "
        "AND car_id IS NOT NULL AND ts IS NOT NULL AND road_id IS NOT NULL"
    )
    nearest_ping_aggs = [
        min_by(name, "avg_distance").alias(name)
        for name in ("latitude", "longitude", "avg_distance")
    ]
    road_offences = materialize(
        speeding_pings.groupBy(
            "road_id", expr("struct(car_id, date(ts)) AS offence")
        ).agg(*nearest_ping_aggs)
    )
    pairs = road_offences.frame.select("road_id", "offence")
    road_positions = materialize(
        road_offences.frame.groupBy("road_id").agg(*nearest_ping_aggs)
    ).frame
    target_count = math.ceil(
        Fraction(str(target_coverage)) * pairs.select("offence").distinct().count()
    )
    selected = materialize(
        greedy_cover(pairs, road_positions, target_count).withColumn(
            "chosen", lit(True)
        )
    )
    covered = (
        join_lookup(pairs, selected, ["road_id"])
        .selectExpr("offence", "chosen AS caught")
        .distinct()
    )
    totals = pairs.join(covered, "offence", "left").groupBy("road_id")
    totals = totals.agg(
        F.count("*").alias("offences"), count_if(isnull("caught")).alias("uncaught")
    )
    return join_lookup(totals, selected, ["road_id"], "left").selectExpr(
        "road_id", "offences", "chosen IS NOT NULL AS chosen", "uncaught"
    )
