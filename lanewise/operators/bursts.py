"""Aggregate the traffic after each event without joining every event in a dense area to every ping.

Events in the same small grid cell and period form a burst, and a ping is joined to a burst once. A period is as long
as an event's time window, so all windows in a burst contain its latest start time, the pivot. A ping before the pivot
counts for events up to some start time (``until``), and a later ping for events from some start time on (``since``).
The same holds for cars. Running totals over the start times then give the results for all events in one sweep.

Boundary pings (``on_rim``) may be in range of only some of a burst's events. Dense bursts are split into smaller
cells and processed again for these pings. Only small bursts are joined to them event by event.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    expr,
    floor,
    struct,
    when,
)

from lanewise.functions.clock import SECOND, interval_index
from lanewise.functions.geo import KM_PER_DEGREE, distance_km
from lanewise.functions.traffic import is_stopped
from lanewise.operators.proximity import POINT, SITE, join_nearby
from lanewise.plans.joins import join_lookup
from lanewise.plans.workspace import MaterializedResult, materialize

# A burst's grid cell is at most 14 metres wide.
CELLS_PER_DEGREE = 8192
# The cell of a burst with more than CROWD events is divided into SPLIT parts along each axis.
CROWD, SPLIT = 32, 4
TOTALS = ("cars", "stopped_cars", "pings", "speeds")

_ROUNDING_KM = 1e-9
_CAR = ("burst", "car_id")
_COUNTED_CARS = {"cars": "true", "stopped_cars": "stopped"}
_RANGES = [f"{name}_{bound}" for name in _COUNTED_CARS for bound in ("until", "since")]
_SUMS = [f"sum({name}) AS {name}" for name in TOTALS]


def _assign_bursts(sites: DataFrame, *period_cols: Column) -> MaterializedResult:
    """Add a ``burst`` key to each site, built from its grid cell and optional period."""
    cell_cols = [floor(col(axis) * CELLS_PER_DEGREE).alias(axis) for axis in SITE[:2]]
    return materialize(sites.withColumn("burst", struct(*cell_cols, *period_cols)))


def _compute_burst_extents(sites: DataFrame, *extra_aggs: Column) -> MaterializedResult:
    """Compute each burst's centre, ``radius`` and ``is_crowded`` flag (dense and still wide enough to split)."""
    extent = "(max(site_lat) - min(site_lat) + max(site_lon) - min(site_lon)) / 2"
    radius = f"{extent} * {KM_PER_DEGREE}D + sign({extent}) * {_ROUNDING_KM}D"
    bursts = sites.groupBy("burst").agg(
        *[expr(f"(min({axis}) + max({axis})) / 2 AS {axis}") for axis in SITE[:2]],
        expr(f"{radius} AS radius"),
        expr(f"count(*) > {CROWD} AND {radius} > {4 * _ROUNDING_KM}D AS is_crowded"),
        *extra_aggs,
    )
    return materialize(bursts)


def _filter_in_range(pairs: DataFrame, km: float) -> DataFrame:
    return pairs.where(f"distance_km - radius <= {km}D").withColumn(
        "on_rim", expr(f"distance_km + radius > {km}D")
    )


def _join_candidate_bursts(
    points: DataFrame,
    sites: DataFrame,
    km: float,
    delay: tuple[int, int] | None = None,
    *time_aggs: Column,
) -> DataFrame:
    """Join each point to the bursts that may be in range, adding their ``time_aggs`` and the ``on_rim`` flag."""
    search_km = km + KM_PER_DEGREE / CELLS_PER_DEGREE + _ROUNDING_KM
    return _filter_in_range(
        join_nearby(
            points, _compute_burst_extents(sites, *time_aggs), search_km, delay
        ),
        km,
    )


def _split_dense_bursts(
    sites: MaterializedResult, boundary: DataFrame, km: float, depth: int
) -> tuple[MaterializedResult, DataFrame]:
    """Split dense bursts, returning the rekeyed sites and the boundary points joined to candidate child bursts."""
    points = boundary.where("is_crowded").drop("is_crowded")
    dense_sites = join_lookup(
        sites.frame,
        materialize(points.select("burst").distinct()),
        ["burst"],
        "left_semi",
    )
    child_key = col("burst")
    for axis in SITE[:2]:
        child_key = child_key.withField(
            axis, floor(col(axis) * (CELLS_PER_DEGREE * SPLIT**depth))
        )
    child_sites = materialize(
        dense_sites.withColumns({"parent": col("burst"), "burst": child_key})
    )
    bursts = _compute_burst_extents(child_sites.frame, F.min("parent").alias("parent"))
    pairs = join_lookup(points.withColumnRenamed("burst", "parent"), bursts, ["parent"])
    candidates = _filter_in_range(
        pairs.withColumn("distance_km", distance_km(*POINT[:2], *SITE[:2])), km
    )
    return child_sites.reshaped(child_sites.frame.drop("parent")), candidates.select(
        boundary.columns
    )


def _join_pings_to_bursts(
    tracks: DataFrame, sites: DataFrame, km: float, window_micros: int
) -> DataFrame:
    """Join each ping to its candidate bursts, with the ``until`` or ``since`` bound on the start times it counts for.

    The ``_RANGES`` columns track the start times for which the car has already been counted, and are initially null.
    """
    time_aggs = F.min("site_micros").alias("site_micros"), F.max("site_micros").alias(
        "last_start"
    )
    pairs = _join_candidate_bursts(
        tracks.withColumn("stopped", is_stopped()),
        sites,
        km,
        (0, 2 * window_micros),
        *time_aggs,
    )
    return pairs.where(f"micros <= last_start + {window_micros}L").selectExpr(
        "burst",
        "car_id",
        *POINT,
        "speed",
        "stopped",
        "on_rim",
        "is_crowded",
        *(f"bigint(NULL) AS {name}" for name in _RANGES),
        "if(micros < last_start, micros, NULL) AS until",
        f"if(micros < last_start, NULL, greatest(micros - {window_micros}L, site_micros)) AS since",
    )


def _build_sweep_events(
    rows: DataFrame, until: str, since: str, **deltas: str
) -> DataFrame:
    """Convert rows to deltas for the running totals. ``until`` bounds are negated so both sweeps sort ascending."""
    unpivot_sql = f"stack(2, true, -({until}), false, {since}) AS (downwards, start)"
    delta_exprs = [f"{deltas.get(name, '0L')} AS {name}" for name in TOTALS]
    return rows.selectExpr(
        "burst", unpivot_sql, *delta_exprs, f"{not deltas} AS is_event"
    ).where("start IS NOT NULL")


def _compute_sweep_totals(
    sites: DataFrame, interior: DataFrame, car_ranges: DataFrame
) -> DataFrame:
    """Compute each event's totals over interior pings, which are in range of every event in the burst.

    The prefix sum runs within each second and then across seconds, so no task has to sort a whole burst.
    """
    deltas = _build_sweep_events(sites, "site_micros", "site_micros").union(
        _build_sweep_events(interior, "until", "since", pings="1L", speeds="speed")
    )
    for name in _COUNTED_CARS:
        # Subtract the ranges for which a parent burst has already counted the car.
        for prefix, delta in ((f"new_{name}", "1L"), (name, "-1L")):
            # Start the second range after the first ends to avoid double-counting the car.
            since_sql = f"if({prefix}_since IS NULL, NULL, greatest({prefix}_since, {prefix}_until + 1))"
            deltas = deltas.union(
                _build_sweep_events(
                    car_ranges, f"{prefix}_until", since_sql, **{name: delta}
                )
            )
    keys = ["burst", "downwards"]
    starts = deltas.groupBy(*keys, "start").agg(
        *map(expr, _SUMS), bool_or("is_event").alias("is_event")
    )
    starts = materialize(
        starts.withColumn("second", expr(f"floor(start / {SECOND})"))
    ).frame

    within_second = (
        Window.partitionBy(*keys, "second")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prior_seconds = (
        Window.partitionBy(*keys)
        .orderBy("second")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_totals = starts.withColumns(
        {name: F.sum(name).over(within_second) for name in TOTALS}
    ).where("is_event")
    per_second = starts.groupBy(*keys, "second").agg(*map(expr, _SUMS))
    offsets = per_second.select(
        *keys,
        "second",
        *[F.sum(name).over(prior_seconds).alias(f"_{name}") for name in TOTALS],
    )
    per_start = (
        running_totals.join(offsets, [*keys, "second"])
        .groupBy("burst", expr("if(downwards, -start, start) AS site_micros"))
        .agg(
            *[expr(f"sum({name} + coalesce(_{name}, 0)) AS {name}") for name in TOTALS]
        )
    )
    return join_lookup(sites, materialize(per_start), ["burst", "site_micros"]).select(
        *SITE, *TOTALS
    )


def _compute_car_ranges(interior: DataFrame) -> MaterializedResult:
    """Return the existing ``_RANGES`` per burst and car, plus the ``new_`` ranges extended by its interior pings."""
    extended = [
        expr(
            f"{agg_fn}({merge_fn}({name}_{bound}, if({condition}, {bound}, NULL))) AS new_{name}_{bound}"
        )
        for name, condition in _COUNTED_CARS.items()
        for agg_fn, merge_fn, bound in (
            ("max", "greatest", "until"),
            ("min", "least", "since"),
        )
    ]
    return materialize(
        interior.groupBy("burst", "car_id").agg(
            *[F.max(name).alias(name) for name in _RANGES], *extended
        )
    )


def _compute_boundary_totals(
    sites: MaterializedResult, boundary: DataFrame, km: float, window_micros: int
) -> DataFrame:
    """Aggregate boundary pings per event and car, counting the car only if no sweep has already counted it."""
    pairs = join_lookup(boundary, sites, ["burst"]).where(
        f"micros - site_micros BETWEEN 0 AND {window_micros}L"
    )
    car_counts = [
        f"bigint(bool_or({condition} AND (site_micros <= {name}_until OR site_micros >= {name}_since) IS NOT TRUE))"
        for name, condition in _COUNTED_CARS.items()
    ]
    return (
        pairs.where(distance_km("latitude", "longitude", "site_lat", "site_lon") <= km)
        .groupBy(*SITE, "car_id")
        .agg(
            *[
                expr(f"{sql} AS {name}")
                for name, sql in zip(TOTALS, [*car_counts, "count(*)", "sum(speed)"])
            ]
        )
        .select(*SITE, *TOTALS)
    )


def aggregate_traffic_after_events(
    tracks: DataFrame, events: DataFrame, km: float, window_micros: int
) -> DataFrame:
    """Aggregate the pings within ``km`` of each distinct site and 0 to ``window_micros`` microseconds after it.

    Returns the ``TOTALS`` columns: distinct ``cars``, distinct ``stopped_cars``, the number of ``pings`` and the sum
    of their ``speeds``. Sites with no matching pings are omitted.
    """
    sites = _assign_bursts(
        events.select(*SITE),
        interval_index("site_micros", max(window_micros, 1)).alias("period"),
    )
    pairs = _join_pings_to_bursts(tracks, sites.frame, km, window_micros)
    partial_totals = []
    for depth in count(1):
        candidates = materialize(pairs, crowded=count_if(expr("on_rim AND is_crowded")))
        ranges = _compute_car_ranges(interior := candidates.frame.where("NOT on_rim"))
        boundary = join_lookup(
            candidates.frame.where("on_rim"),
            ranges.reshaped(ranges.frame.drop(*_RANGES)),
            _CAR,
            "left",
        )
        boundary = boundary.withColumns(
            {name: coalesce(f"new_{name}", name) for name in _RANGES}
        )
        boundary = materialize(boundary.select(pairs.columns)).frame
        partial_totals.append(
            _compute_sweep_totals(sites.frame, interior, ranges.frame)
        )
        partial_totals.append(
            _compute_boundary_totals(
                sites, boundary.where("NOT is_crowded"), km, window_micros
            )
        )
        if not candidates.metrics["crowded"]:
            break
        sites, pairs = _split_dense_bursts(sites, boundary, km, depth)
    return (
        reduce(DataFrame.union, partial_totals)
        .groupBy(*SITE)
        .agg(*map(expr, _SUMS))
        .where("pings > 0")
    )


def aggregate_all_time_traffic(
    tracks: DataFrame, locations: DataFrame, km: float
) -> DataFrame:
    """Count ``pings`` and sum ``speeds`` within ``km`` of each distinct ``site_lat`` and ``site_lon``, over all time.

    With no time dimension, all locations in a cell form one burst. Locations with no matching pings are omitted.
    """
    location_cols = SITE[:2]
    sums = [F.sum(name).alias(name) for name in ("pings", "speeds")]
    sites = _assign_bursts(locations.select(*location_cols))
    point_totals = tracks.groupBy(*POINT[:2]).agg(
        F.count("*").alias("pings"), F.sum("speed").alias("speeds")
    )
    # Boundary points keep their coordinates, while interior points collapse to one row per burst.
    boundary_coords = [when(col("on_rim"), col(axis)).alias(axis) for axis in POINT[:2]]
    pairs = _join_candidate_bursts(point_totals, sites.frame, km)
    partial_totals = []
    for depth in count(1):
        aggregated = pairs.groupBy(
            "burst", "on_rim", "is_crowded", *boundary_coords
        ).agg(*sums)
        candidates = materialize(
            aggregated, crowded=count_if(expr("on_rim AND is_crowded"))
        )
        boundary_pairs = join_lookup(
            candidates.frame.where("on_rim AND NOT is_crowded"), sites, ["burst"]
        )
        partial_totals.append(
            join_lookup(
                sites.frame,
                candidates.reshaped(candidates.frame.where("NOT on_rim")),
                ["burst"],
            )
        )
        partial_totals.append(
            boundary_pairs.where(distance_km(*POINT[:2], *location_cols) <= km)
        )
        if not candidates.metrics["crowded"]:
            break
        sites, pairs = _split_dense_bursts(
            sites, candidates.frame.where("on_rim"), km, depth
        )
    return (
        reduce(DataFrame.unionByName, partial_totals).groupBy(*location_cols).agg(*sums)
    )
