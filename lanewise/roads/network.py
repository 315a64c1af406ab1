"""Graph analysis of the road list, with junctions as nodes and segments as edges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    min_by,
    monotonically_increasing_id,
    when,
)

from lanewise.functions.geo import distance_km, register_distance_function
from lanewise.operators.bridges import find_bridges
from lanewise.operators.graphs import shortest_path_costs, with_component
from lanewise.operators.nearest import ENDS, get_valid_segments
from lanewise.operators.ranking import top_per_group
from lanewise.plans.joins import join_lookup
from lanewise.plans.parallel import run_concurrently
from lanewise.plans.workspace import materialize
from lanewise.roads.routing import best_ways

DEFAULT_SPEED_LIMIT = 50
LEGAL_SPEED = f"if(speed_limit > 0, speed_limit, {DEFAULT_SPEED_LIMIT})"
EXPRESSWAY_LIMIT = 100
_END_POSITIONS = [
    f"{endpoint_col.replace('_', '.')} AS {endpoint_col}" for endpoint_col in ENDS
]


def with_length(segments: DataFrame) -> DataFrame:
    """Add ``length_km`` using the distance function exposed to SQL users. It is null unless both endpoints are valid."""
    register_distance_function(segments.sparkSession)
    return segments.selectExpr(
        "*", "haversine_km(start_lat, start_lon, end_lat, end_lon) AS length_km"
    )


def road_lengths(segments: DataFrame) -> DataFrame:
    """Aggregate segment lengths by road name. A ``longest_km`` in the thousands indicates a mistyped coordinate."""
    return (
        with_length(segments.distinct())
        .groupBy("road_name")
        .agg(
            count("*").alias("segments"),
            expr("count_if(length_km IS NULL) AS invalid_segments"),
            F.sum("length_km").alias("total_km"),
            F.max("length_km").alias("longest_km"),
        )
    )


def junction_key(lat: str, lon: str) -> Column:
    """Build a string key for a position, prefixed with its one-degree grid cell so that keys sort by location."""
    return expr(f"concat_ws(' ', 100 + floor({lat}), 300 + floor({lon}), {lat}, {lon})")


def junction_position(key: str) -> list[Column]:
    """Parse ``latitude`` and ``longitude`` from a :func:`junction_key`."""
    return [
        expr(f"double(split({key}, ' ')[{index}]) AS {axis}")
        for index, axis in ((2, "latitude"), (3, "longitude"))
    ]


def road_links(segments: DataFrame) -> DataFrame:
    """Return the valid segments with their two junction keys as ``src`` and ``dst``."""
    return get_valid_segments(segments).withColumns(
        {"src": junction_key(*ENDS[:2]), "dst": junction_key(*ENDS[2:])}
    )


def _junctions(links: DataFrame) -> DataFrame:
    endpoint_structs = "struct(src AS node, a_lat AS lat, a_lon AS lon), struct(dst AS node, b_lat AS lat, b_lon AS lon)"
    return links.selectExpr(f"inline(array({endpoint_structs}))").distinct()


def network_components(segments: DataFrame) -> DataFrame:
    """Return each junction with the size and root (southernmost, then westernmost junction) of its connected component."""
    links = road_links(segments)
    junctions = with_component(_junctions(links), links)
    components = junctions.groupBy("component").agg(
        expr("min(struct(lat, lon)) AS root"), count("*").alias("junctions")
    )
    component_stats = materialize(
        components.selectExpr(
            "component", "root.lat AS root_lat", "root.lon AS root_lon", "junctions"
        )
    )
    return join_lookup(junctions, component_stats, ["component"]).drop(
        "component", "node"
    )


def _minutes_at_speed_limit() -> Column:
    return distance_km(*ENDS) * 60 / expr(LEGAL_SPEED)


def expressway_travel_times(segments: DataFrame) -> DataFrame:
    """Compute the shortest travel time in minutes from each junction to an expressway, driving at the speed limit."""
    links = road_links(segments)
    expressway_junctions = _junctions(
        links.where(col("speed_limit") >= EXPRESSWAY_LIMIT)
    )
    fastest_links = links.groupBy("src", "dst").agg(
        F.min(_minutes_at_speed_limit()).alias("cost")
    )
    junction_costs = _junctions(links).join(
        shortest_path_costs(fastest_links, expressway_junctions), "node", "left"
    )
    return junction_costs.selectExpr(
        "lat", "lon", "cost IS NOT NULL AS reachable", "cost AS minutes"
    )


def _contract_chains(chain_links: DataFrame) -> DataFrame:
    """Contract each ``component`` of links into one link with their ``total`` cost. A closed loop has null endpoints."""
    endpoint_structs = "struct(src AS key, a_lat AS lat, a_lon AS lon), struct(dst AS key, b_lat AS lat, b_lon AS lon)"
    link_endpoints = chain_links.selectExpr(
        "component", "cost", f"explode(array({endpoint_structs})) AS junction"
    )
    junctions = link_endpoints.groupBy("component", "junction").agg(
        F.sum("cost").alias("cost"), count("*").alias("links")
    )
    chain_endpoint = when(col("links") == 1, col("junction"))
    chains = junctions.groupBy("component").agg(
        expr("sum(cost) / 2 AS total"),
        F.min(chain_endpoint).alias("a"),
        F.max(chain_endpoint).alias("b"),
    )
    return chains.selectExpr(
        "component", "total", "a.key AS src", "b.key AS dst", *_END_POSITIONS
    )


def _find_alternative_paths(chains: DataFrame) -> DataFrame:
    """Compute the alternative path costs for each pair of branch nodes connected by chains.

    ``fastest`` and ``second`` are the costs of the two best direct chains, and ``round`` is the cost of the best
    detour avoiding all direct chains. A detour only matters if it beats ``second``, so that cost bounds the search.
    """
    top_two_chains = top_per_group(
        chains.where("src IS NOT NULL"),
        ["src", "dst"],
        ["total", "component"],
        2,
        "place",
    )
    pair_costs = top_two_chains.groupBy("src", "dst", *ENDS).agg(
        min_by("component", "place").alias("road_id"),
        F.min("total").alias("fastest"),
        expr("max(total) FILTER (WHERE place = 2) AS second"),
    )
    contracted_links = materialize(pair_costs).frame
    searches = contracted_links.selectExpr(
        "array(src) AS sources",
        "array(dst) AS targets",
        "coalesce(second, double('inf')) AS limit",
        "true AS direct_closed",
        "a_lat AS latitude",
        "a_lon AS longitude",
        "src",
        "dst",
        "fastest",
        "second",
    )
    paths = best_ways(searches, contracted_links.withColumnRenamed("fastest", "cost"))
    return paths.selectExpr("src", "dst", "fastest", "second", "cost AS round")


def _with_shortest_cycle(links: DataFrame) -> DataFrame:
    """Add ``cycle``, the minutes taken by the shortest cycle through each link. Every link must lie on a cycle.

    Links connected through degree-2 junctions lie on the same cycles. Each such chain is first contracted into
    one link, so the searches visit only branch nodes, and a simple ring of any length needs no search.
    """
    edges_by_junction = links.selectExpr(
        "explode(array(src, dst)) AS junction", "edge"
    ).groupBy("junction")
    adjacent_edges = edges_by_junction.agg(
        F.min("edge").alias("src"),
        F.max("edge").alias("dst"),
        count("*").alias("links"),
    )
    chain_links = materialize(
        with_component(
            links.withColumnRenamed("edge", "node"), adjacent_edges.where("links = 2")
        )
    ).frame
    chains = materialize(_contract_chains(chain_links)).frame
    cycles = join_lookup(
        chains, materialize(_find_alternative_paths(chains)), ["src", "dst"], "left"
    ).selectExpr(
        "component",
        "total + if(src IS NULL, 0, least(round, if(total = fastest, second, fastest))) AS cycle",
    )
    return join_lookup(chain_links, materialize(cycles), ["component"])


def closure_detours(segments: DataFrame) -> DataFrame:
    """Compute the fastest detour for each pair of adjacent junctions when all segments between them are closed.

    If no detour exists, ``cut_off`` counts the junctions in the smaller of the two resulting components. Such links
    are the graph's bridges. They are all found up front and excluded from the searches, since no detour can use one.
    """
    endpoint_structs = "struct(a_lat AS lat, a_lon AS lon, src AS node), struct(b_lat AS lat, b_lon AS lon, dst AS node)"
    junction_pairs = (
        road_links(segments)
        .where("src != dst")
        .groupBy(
            expr(f"least({endpoint_structs}) a"),
            expr(f"greatest({endpoint_structs}) b"),
        )
    )
    fastest_links = junction_pairs.agg(
        F.min(_minutes_at_speed_limit()).alias("cost")
    ).selectExpr("a.node AS src", "b.node AS dst", *_END_POSITIONS, "cost")
    # Materialize before assigning ids so that they stay deterministic across task retries.
    links = materialize(
        materialize(fastest_links).frame.withColumn(
            "edge", monotonically_increasing_id()
        )
    ).frame
    bridges, components = run_concurrently(
        segments.sparkSession,
        [
            lambda: materialize(find_bridges(links)).frame,
            lambda: network_components(segments),
        ],
    )
    component_sizes = materialize(
        components.selectExpr("lat AS a_lat", "lon AS a_lon", "junctions")
    )
    bridge_links = join_lookup(links.join(bridges, "edge"), component_sizes, ENDS[:2])
    detours = _with_shortest_cycle(links.join(bridges, "edge", "left_anti"))
    return (
        detours.selectExpr(*ENDS, "cost", "cycle - cost", "0L")
        .union(
            bridge_links.selectExpr(
                *ENDS, "cost", "double(NULL)", "least(nodes, junctions - nodes)"
            )
        )
        .toDF(
            "from_lat",
            "from_lon",
            "to_lat",
            "to_lon",
            "direct_minutes",
            "detour_minutes",
            "cut_off",
        )
    )
