"""Run batches of short-range shortest-path searches over a spatially partitioned road network.

Searches are partitioned into 3D grid cubes, and each task receives the links in and around its cube. A search that
reaches a junction with an incomplete adjacency list is retried with much larger cubes, so results are exact for paths
of any length. Only these retries require a task to load more than a town-sized subgraph.
"""

from __future__ import annotations

import heapq
import sys
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, expr, pmod, xxhash64
from pyspark.sql.types import StructType

from lanewise.functions.geo import EARTH_RADIUS_KM
from lanewise.operators.proximity import with_cube_key, explode_nearby_cubes
from lanewise.plans.joins import join_lookup
from lanewise.plans.workspace import materialize

FIRST_CUBE_KM, CUBE_GROWTH = 16.0, 8
SEARCHES_PER_TASK = 500
_EXIT = ["at", "next", "cost", "road_id", "degree"]
_SEARCH = ["sources", "targets", "limit", "direct_closed"]

# Pickle this module by value so executors can run the searches without installing the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class _SearchResult:
    """A shortest path. If none exists, ``cost`` is None and ``reached`` is the number of reachable junctions."""

    cost: float | None
    road_ids: list[int | None] | None
    reached: int | None


def _steps(
    adjacency: dict,
    complete_nodes: set,
    sources: Sequence,
    targets: Sequence,
    max_cost: float,
    direct_closed: bool,
) -> Iterator:
    """Run Dijkstra's algorithm, yielding None per visited junction and then the result.

    Stops without a result on reaching a junction whose adjacency list is incomplete.
    """
    queue = [(0.0, source, "", None) for source in sorted(set(sources))]
    predecessors = {}
    while queue:
        cost, node, previous, road_id = heapq.heappop(queue)
        if node in predecessors:
            continue
        predecessors[node] = previous, road_id
        if node in targets:
            road_ids = []
            while predecessors[node][0]:
                node, road_id = predecessors[node]
                road_ids.append(road_id)
            yield _SearchResult(cost, road_ids[::-1], None)
        if node not in complete_nodes:
            return
        for neighbour, edge_cost, road_id in adjacency[node]:
            is_closed = direct_closed and not previous and neighbour in targets
            if (
                neighbour not in predecessors
                and cost + edge_cost <= max_cost
                and not is_closed
            ):
                heapq.heappush(queue, (cost + edge_cost, neighbour, node, road_id))
        yield None
    yield _SearchResult(None, None, len(predecessors))


def _bidirectional_search(
    adjacency: dict,
    complete_nodes: set,
    sources: Sequence,
    targets: Sequence,
    max_cost: float,
    direct_closed: bool,
) -> _SearchResult | None:
    """Alternate forward and backward searches, so that an unreachable target is detected from the smaller side."""
    searches = {
        False: _steps(
            adjacency, complete_nodes, sources, targets, max_cost, direct_closed
        ),
        True: _steps(
            adjacency, complete_nodes, targets, sources, max_cost, direct_closed
        ),
    }
    while searches:
        for is_backward, steps in list(searches.items()):
            if (result := next(steps, False)) is False:
                del searches[is_backward]
            elif result is not None:
                return (
                    replace(result, road_ids=result.road_ids[::-1])
                    if is_backward and result.road_ids
                    else result
                )
    return None


def _search_cube(searches: pa.Table, links: pa.Table) -> pa.Table:
    adjacency, degrees = defaultdict(list), {}
    for node, neighbour, cost, road_id, degree in zip(
        *(links[name].to_pylist() for name in _EXIT)
    ):
        adjacency[node].append((neighbour, cost, road_id))
        degrees[node] = degree
    complete_nodes = {
        node for node, degree in degrees.items() if len(adjacency[node]) == degree
    }
    results = [
        _bidirectional_search(adjacency, complete_nodes, *search)
        for search in zip(*(searches[name].to_pylist() for name in _SEARCH))
    ]
    result_types = {
        "cost": pa.float64(),
        "road_ids": pa.list_(pa.int64()),
        "reached": pa.int64(),
    }
    output = searches.drop_columns(["_cube", "_salt"])
    for name, data_type in result_types.items():
        output = output.append_column(
            name,
            pa.array([getattr(result, name, None) for result in results], data_type),
        )
    return output


def best_ways(
    searches: DataFrame, links: DataFrame, initial_cube_km: float = FIRST_CUBE_KM
) -> DataFrame:
    """Add the ``cost`` and ``road_ids`` of the shortest path from any of a row's ``sources`` to any of its ``targets``.

    Each search has a ``latitude`` and ``longitude`` near its junctions and a cost ``limit``. If ``direct_closed``
    is true, direct links from a source to a target are excluded. If no path exists, the cost is null and ``reached``
    counts the junctions reachable from one of the two sides. ``links`` are rows of :func:`network.road_links`
    with a ``cost``. They are undirected, and every source and target must be one of their junctions.
    """
    forward_edge = "struct(src AS at, dst AS next, a_lat AS lat, a_lon AS lon, b_lat AS far_lat, b_lon AS far_lon)"
    reverse_edge = "struct(dst AS at, src AS next, b_lat AS lat, b_lon AS lon, a_lat AS far_lat, a_lon AS far_lon)"
    edges = (
        links.selectExpr(
            f"inline(array({forward_edge}, {reverse_edge}))", "cost", "road_id"
        )
        .groupBy("at", "next", "lat", "lon", "far_lat", "far_lon")
        .agg(expr("min(struct(cost, road_id)) AS best"))
    )
    edges = materialize(edges.select("*", "best.*").drop("best")).frame
    edges = join_lookup(
        edges, materialize(edges.groupBy("at").agg(count("*").alias("degree"))), ["at"]
    )
    # Replicate each link to the cubes around both endpoints, so the far end of a very long link is complete too.
    endpoints = edges.selectExpr(
        *_EXIT, "stack(2, lat, lon, far_lat, far_lon) AS (lat, lon)"
    )
    pending = materialize(searches).frame
    cube_km = initial_cube_km
    resolved_dfs = []
    schema = StructType(
        [
            *pending.schema,
            *StructType.fromDDL("cost double, road_ids array<bigint>, reached bigint"),
        ]
    )
    is_unresolved = expr("cost IS NULL AND reached IS NULL")
    while True:
        keyed_searches = with_cube_key(pending, "latitude", "longitude", cube_km)
        task_counts = materialize(
            keyed_searches.groupBy("_cube").agg(
                expr(f"ceil(count(*) / {SEARCHES_PER_TASK}) AS _tasks")
            )
        )
        salt = pmod(xxhash64("sources", "targets"), "_tasks")
        salted_searches = (
            join_lookup(keyed_searches, task_counts, ["_cube"])
            .withColumn("_salt", salt)
            .drop("_tasks")
        )
        nearby_edges = explode_nearby_cubes(
            endpoints, "lat", "lon", cube_km / 2, cube_km
        ).drop("lat", "lon")
        required_edges = join_lookup(nearby_edges, task_counts, ["_cube"]).distinct()
        replicated_edges = required_edges.selectExpr(
            *_EXIT,
            "_cube AS _for_cube",
            "explode(sequence(0L, _tasks - 1)) AS _for_salt",
        )
        cogrouped = salted_searches.groupBy("_cube", "_salt").cogroup(
            replicated_edges.groupBy("_for_cube", "_for_salt")
        )
        results = materialize(
            cogrouped.applyInArrow(_search_cube, schema), open=count_if(is_unresolved)
        )
        resolved_dfs.append(results.frame.where(~is_unresolved))
        if not results.metrics["open"]:
            return reduce(DataFrame.union, resolved_dfs)
        if cube_km > 4 * EARTH_RADIUS_KM:
            raise ValueError("a search starts at a junction that no link has")
        pending = results.frame.where(is_unresolved).select(searches.columns)
        cube_km = cube_km * CUBE_GROWTH
