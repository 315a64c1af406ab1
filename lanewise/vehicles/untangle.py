"""Reconstruct per-vehicle tracks, including when multiple vehicles share a tracker id."""

from __future__ import annotations

import sys
from functools import reduce

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    lag,
    last,
    lead,
    lit,
    min_by,
    struct,
    when,
)

from lanewise.functions.clock import HOUR, SECOND, from_epoch_micros, interval_index
from lanewise.functions.geo import distance_km, located
from lanewise.functions.traffic import MAX_IMPLIED_SPEED, exceeds_max_implied_speed
from lanewise.operators.graphs import connected_components
from lanewise.operators.proximity import POINT, SITE, join_nearby
from lanewise.operators.sequences import SLICE_WIDTH, with_row_index
from lanewise.plans.joins import broadcast_limit, join_lookup
from lanewise.plans.workspace import MaterializedResult, materialize
from lanewise.vehicles.tracks import MAX_CONSECUTIVE_GAP, filter_timestamped_pings

REPORTING_INTERVAL = 2 * SECOND
RESEND_KM = 0.05
# Links within this tolerance of the reporting interval take priority. Matching them first leaves few unmatched pings.
_USUAL_DEVIATION = SECOND // 2
_USUAL_GAPS = (
    REPORTING_INTERVAL - _USUAL_DEVIATION,
    REPORTING_INTERVAL + _USUAL_DEVIATION,
)
_AS_SITE = {"ping_id": "src", **dict(zip(POINT, SITE))}
# Maximum links in a connected component resolved by a single task: enough for 1,000 vehicles at one location.
TANGLE_LINKS = 1_000_000

# Pickle the link-matching UDF by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def drop_resends(pings: DataFrame) -> DataFrame:
    """Return pings with a car id, timestamp and valid position, excluding resends.

    A ping is a resend if another with the same car and timestamp and a lower ``ping_id`` is within 50 metres.
    """
    unique_points = materialize(
        filter_timestamped_pings(located(pings))
        .groupBy("car_id", *POINT)
        .agg(F.min("ping_id").alias("ping_id"))
    ).frame
    duplicate_keys = (
        unique_points.groupBy("car_id", "micros")
        .count()
        .where("count > 1")
        .drop("count")
    )
    candidates = materialize(
        join_lookup(
            unique_points,
            materialize(duplicate_keys),
            ["car_id", "micros"],
            "left_semi",
        )
    )
    pairs = join_nearby(
        candidates.frame,
        candidates.reshaped(candidates.frame.withColumnsRenamed(_AS_SITE)),
        RESEND_KM,
        (0, 0),
        ["car_id"],
    )
    resends = materialize(pairs.where("src < ping_id").select("ping_id").distinct())
    return join_lookup(unique_points, resends, ["ping_id"], "left_anti")


def _possible_links(
    src_pings: MaterializedResult, dst_pings: DataFrame, gap_range: tuple[int, int]
) -> DataFrame:
    sites = src_pings.reshaped(src_pings.frame.withColumnsRenamed(_AS_SITE))
    pairs = join_nearby(
        dst_pings,
        sites,
        MAX_IMPLIED_SPEED * gap_range[1] / HOUR * (1 + 1e-9),
        gap_range,
        ["car_id"],
    )
    return pairs.where(
        ~exceeds_max_implied_speed("distance_km", f"(micros - site_micros) / {SECOND}D")
    ).selectExpr(
        "src",
        "ping_id AS dst",
        f"abs(micros - site_micros - {REPORTING_INTERVAL}) AS deviation",
    )


def _match_links_in_order(links: pa.Table) -> pa.Table:
    sorted_links = links.sort_by(
        [(name, "ascending") for name in ("deviation", "src", "dst")]
    )
    successors, matched_dsts = {}, set()
    for src, dst in zip(
        sorted_links["src"].to_pylist(), sorted_links["dst"].to_pylist()
    ):
        if src not in successors and dst not in matched_dsts:
            successors[src] = dst
            matched_dsts.add(dst)
    return pa.table(
        {
            "src": pa.array(successors, pa.int64()),
            "dst": pa.array(successors.values(), pa.int64()),
        }
    )


def _resolve_small_components(
    links: DataFrame, max_component_links: int
) -> tuple[DataFrame, MaterializedResult]:
    """Resolve each connected component of conflicting links that fits in a single task.

    Return the accepted links of those components and the unresolved links of the larger ones.
    """
    bipartite_edges = links.selectExpr(
        "concat(src, '>') AS src", "concat(dst, '<') AS dst"
    )
    components = materialize(connected_components(bipartite_edges))
    labelled_links = join_lookup(
        links.withColumn("node", expr("concat(src, '>')")), components, ["node"]
    )
    links_with_size = join_lookup(
        labelled_links,
        materialize(labelled_links.groupBy("component").count()),
        ["component"],
    )
    small_components = links_with_size.where(
        col("count") <= max_component_links
    ).groupBy("component")
    accepted = materialize(
        small_components.applyInArrow(_match_links_in_order, "src bigint, dst bigint")
    ).frame
    return accepted, materialize(
        links_with_size.where(col("count") > max_component_links).select(links.columns)
    )


def match_links_greedily(
    links: DataFrame, max_component_links: int = TANGLE_LINKS
) -> DataFrame:
    """Greedily match ``src`` to ``dst`` one-to-one, taking links in order of ``deviation``, ``src`` and ``dst``.

    A remaining link that ranks first at both endpoints would also be accepted by a sequential scan, so each iteration
    accepts all such links at once and drops those that conflict with them. With ties, this accepts only one link per
    tied group. Once an iteration fails to halve the remaining links, each connected component of up to
    ``max_component_links`` links is therefore resolved in a single task.
    """
    remaining, accepted = materialize(links), [links.select("src", "dst").limit(0)]
    fallback_threshold = remaining.rows
    while remaining.rows:
        best_link = F.min(struct("deviation", "src", "dst")).alias("link")
        best_by_src, best_by_dst = (
            remaining.frame.groupBy(endpoint)
            .agg(best_link)
            .select("link.src", "link.dst")
            for endpoint in ("src", "dst")
        )
        accepted.append(
            materialize(
                best_by_src.join(best_by_dst, ["src", "dst"], "left_semi")
            ).frame
        )
        previous = remaining
        remaining = materialize(
            remaining.frame.join(accepted[-1], "src", "left_anti").join(
                accepted[-1], "dst", "left_anti"
            )
        )
        previous.discard()
        if previous.rows / 2 < remaining.rows <= fallback_threshold:
            component_matches, remaining = _resolve_small_components(
                remaining.frame, max_component_links
            )
            accepted.append(component_matches)
            fallback_threshold = remaining.rows * 3 // 4
    return reduce(DataFrame.union, accepted)


def build_unambiguous_runs(pings: DataFrame) -> DataFrame:
    """Group each car's unambiguously linked consecutive pings into runs, with the first ``ping_id`` as ``run``.

    A link is unambiguous if its gap is within ``_USUAL_GAPS`` and neither endpoint has another candidate in that
    direction within the upper bound. No other link can rank higher, so it needs no proximity search. No links are
    created near a time slice boundary, where the neighbouring pings are unknown.
    """
    min_gap, max_gap = _USUAL_GAPS
    window = Window.partitionBy("car_id", "_slice").orderBy("micros", "ping_id")
    neighbour_cols = {
        **{
            site_col: lag(point_col).over(window)
            for point_col, site_col in zip(POINT, SITE)
        },
        "_before": coalesce(
            lag("micros", 2).over(window), col("_slice") * SLICE_WIDTH - 1
        ),
        "_after": coalesce(
            lead("micros").over(window), (col("_slice") + 1) * SLICE_WIDTH
        ),
    }
    is_unambiguous = expr(
        f"micros - site_micros BETWEEN {min_gap} AND {max_gap}"
        f" AND micros - _before > {max_gap} AND _after - site_micros > {max_gap}"
    )
    is_feasible_speed = ~exceeds_max_implied_speed(
        "_km", f"(micros - site_micros) / {SECOND}D"
    )
    linked_pings = (
        pings.withColumn("_slice", interval_index("micros", SLICE_WIDTH))
        .withColumns(neighbour_cols)
        .withColumn("_km", distance_km(*POINT[:2], *SITE[:2]))
        .withColumn(
            "starts_run", ~coalesce(is_unambiguous & is_feasible_speed, lit(False))
        )
    )
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return linked_pings.select(
        *pings.columns,
        "starts_run",
        lead("starts_run", 1, True).over(window).alias("ends_run"),
        last(when(col("starts_run"), col("ping_id")), True)
        .over(cumulative_window)
        .alias("run"),
    )


def _with_chain(runs: DataFrame, chains: MaterializedResult) -> DataFrame:
    """Add the ``chain`` id of each ping's run, which may be null if it equals the run id.

    Most runs are single pings from a heavily shared tracker id, but most pings belong to a few long runs. Only the
    first ping of each run is therefore joined to the full ``chains`` lookup. As long as the long-run lookup can be
    broadcast, the other pings are neither shuffled nor materialized. The result is cheap to re-read.
    """
    run_starts = materialize(
        join_lookup(runs.where("starts_run"), chains, ["run"], "left")
    ).frame
    long_runs = materialize(
        run_starts.where("NOT ends_run AND chain != run").select("run", "chain")
    )
    other_pings = join_lookup(runs.where("NOT starts_run"), long_runs, ["run"], "left")
    is_broadcast = long_runs.size <= broadcast_limit(runs.sparkSession)
    return run_starts.unionByName(
        other_pings if is_broadcast else materialize(other_pings).frame
    )


def with_vehicle_id(pings: DataFrame, max_gap: int) -> DataFrame:
    """Add ``vehicle``, the id of a representative ping in the same chain of linked pings.

    ``pings`` must have ``ping_id``, ``car_id`` and the ``POINT`` columns. Pings with the same tracker id can be linked
    if they are at most ``max_gap`` microseconds apart and imply a feasible speed. Gaps closest to the reporting
    interval are linked first, and each ping has at most one successor and one predecessor. Only the endpoints of the
    runs from :func:`build_unambiguous_runs` are searched.
    """
    runs = materialize(build_unambiguous_runs(pings), ends=count_if("ends_run"))
    run_ends, run_starts = (
        runs.frame.where(flag_col).select("ping_id", "car_id", *POINT)
        for flag_col in ("ends_run", "starts_run")
    )
    run_end_fraction = runs.metrics["ends"] / max(runs.rows, 1)
    usual_gap_links = match_links_greedily(
        _possible_links(
            runs.reshaped(run_ends, run_end_fraction), run_starts, _USUAL_GAPS
        )
    )
    unmatched_ends, unmatched_starts = (
        candidates.join(
            usual_gap_links.selectExpr(f"{endpoint} AS ping_id"), "ping_id", "left_anti"
        )
        for candidates, endpoint in ((run_ends, "src"), (run_starts, "dst"))
    )
    links = usual_gap_links.union(
        match_links_greedily(
            _possible_links(materialize(unmatched_ends), unmatched_starts, (1, max_gap))
        )
    )
    # Each dst is the first ping of a run, so it is already a run id. Only src needs to be mapped.
    run_links = links.join(
        runs.frame.where("ends_run").selectExpr("ping_id AS src", "run"), "src"
    )
    chains = materialize(
        connected_components(run_links.selectExpr("run AS src", "dst")).toDF(
            "run", "chain"
        )
    )
    return _with_chain(runs.frame, chains).selectExpr(
        *pings.columns, "coalesce(chain, run) AS vehicle"
    )


def build_vehicle_tracks(pings: DataFrame) -> DataFrame:
    """Assign each ping a ``track_id`` (the id of the track's first ping) and a sequence number ``seq`` in that track.

    A track ends after 30 seconds without a ping.
    """
    vehicle_pings = with_vehicle_id(drop_resends(pings), MAX_CONSECUTIVE_GAP)
    track_ids = materialize(
        vehicle_pings.groupBy("vehicle").agg(
            min_by("ping_id", "micros").alias("track_id")
        )
    )
    return join_lookup(
        with_row_index(vehicle_pings, ["vehicle"], "seq"), track_ids, ["vehicle"]
    ).select(
        "ping_id", "car_id", from_epoch_micros("micros").alias("ts"), "track_id", "seq"
    )
