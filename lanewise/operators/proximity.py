"""Spatial and spatiotemporal range joins, implemented as equi-joins on a grid.

The grid consists of cubes in 3D Cartesian space, so it has no discontinuity at the antimeridian and does
not narrow towards the poles. A chord is never longer than its great-circle arc, so every point within
a given distance of a site lies in a cube that intersects the sphere of that radius.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, floor, sequence, struct, xxhash64

from lanewise.functions.clock import MINUTE, interval_index
from lanewise.functions.geo import KM_PER_DEGREE, distance_km, cartesian_coordinates_sql
from lanewise.plans.joins import join_lookup
from lanewise.plans.workspace import MaterializedResult, materialize

# Cube size as a multiple of the search radius, and period length as a multiple of the time range. Joining
# on time reduces the candidates, so a spatiotemporal join can use larger cubes and replicate sites less.
CUBE_RADII = 3
TIMED_CUBE_RADII = 6
PERIOD_SPANS = 3
# Position and time columns for each side of the join.
POINT = ["latitude", "longitude", "micros"]
SITE = ["site_lat", "site_lon", "site_micros"]
BLOCK_TIME = MINUTE

_AXES = ("_x", "_y", "_z")


def with_cube_key(df: DataFrame, lat: str, lon: str, side_km: float) -> DataFrame:
    """Add ``_cube``, the join key of the grid cube that contains the position."""
    cube_indices_sql = ", ".join(
        f"floor({axis} / {side_km}D)" for axis in cartesian_coordinates_sql(lat, lon)
    )
    return df.withColumn("_cube", expr(f"xxhash64({cube_indices_sql})"))


def explode_nearby_cubes(
    df: DataFrame, lat: str, lon: str, radius_km: float, side_km: float
) -> DataFrame:
    """Replicate each row for every cube within ``radius_km`` of its position, keyed as in :func:`with_cube_key`."""
    padded_radius = f"{radius_km * (1 + 1e-9) + 1e-9}D"
    for name, axis in zip(_AXES, cartesian_coordinates_sql(lat, lon)):
        index_range_expr = f"sequence(floor(({axis} - {padded_radius}) / {side_km}D), floor(({axis} + {padded_radius}) / {side_km}D))"
        df = df.withColumn(name, explode(expr(index_range_expr)))
    return df.withColumn("_cube", xxhash64(*_AXES)).drop(*_AXES)


def join_nearby(
    points_df: DataFrame,
    sites: MaterializedResult,
    radius_km: float,
    delay_range: tuple[int, int] | None = None,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Join points to the sites within ``radius_km`` that match on ``keys``, adding ``distance_km``.

    Points have ``latitude`` and ``longitude``; sites have ``site_lat`` and ``site_lon``. If ``delay_range``
    is set, ``micros - site_micros`` must also fall within that inclusive range of microseconds.
    Each site is replicated across three to five grid keys on average and 16 at most, so the sites
    should be the smaller side. Callers should first collapse rows that share a position.
    """
    cube_radii = CUBE_RADII if delay_range is None else TIMED_CUBE_RADII
    points_df = with_cube_key(
        points_df, "latitude", "longitude", cube_radii * radius_km
    )
    site_cubes_df = explode_nearby_cubes(
        sites.frame, "site_lat", "site_lon", radius_km, cube_radii * radius_km
    )
    replication_factor = (1 + 2 / cube_radii) ** 3
    time_filter = "true"
    if delay_range is not None:
        period_micros = max(PERIOD_SPANS * (delay_range[1] - delay_range[0]), 1)
        first_period, last_period = (
            interval_index(f"site_micros + {bound}L", period_micros)
            for bound in delay_range
        )
        points_df = points_df.withColumn(
            "_cube", xxhash64("_cube", interval_index("micros", period_micros))
        )
        site_cubes_df = site_cubes_df.withColumn(
            "_period", explode(sequence(first_period, last_period))
        )
        site_cubes_df = site_cubes_df.withColumn(
            "_cube", xxhash64("_cube", "_period")
        ).drop("_period")
        replication_factor *= 1 + 1 / PERIOD_SPANS
        time_filter = (
            f"micros - site_micros BETWEEN {delay_range[0]}L AND {delay_range[1]}L"
        )
    pairs_df = join_lookup(
        points_df, sites.reshaped(site_cubes_df, replication_factor), ["_cube", *keys]
    ).drop("_cube")
    # Pre-filter on the latitude difference, which eliminates most pairs without trigonometry.
    candidates_df = pairs_df.where(
        f"{time_filter} AND abs(latitude - site_lat) <= {radius_km * (1 + 1e-9) / KM_PER_DEGREE}D"
    )
    distances_df = candidates_df.withColumn(
        "distance_km", distance_km("latitude", "longitude", "site_lat", "site_lon")
    )
    return distances_df.where(f"distance_km <= {radius_km}D")


def join_nearby_blocks(
    points_df: DataFrame,
    sites: MaterializedResult,
    radius_km: float,
    delay_range: tuple[int, int],
    group_cols: Sequence[str],
    aggregations: Mapping[str, tuple[str, Column]],
) -> DataFrame:
    """Run :func:`join_nearby` on pre-aggregated points, to avoid joining queued traffic point by point.

    Points with the same ``group_cols`` and position are aggregated into one-minute blocks. A block fully inside a
    site's time range yields one row; only blocks on the range's boundaries are expanded back into points. Each
    aggregation is the ``sum``, ``min`` or ``max`` of a column. Sites flagged ``one_by_one`` expand every block.
    """
    block_key = struct(
        *group_cols, *POINT[:2], floor(col("micros") / BLOCK_TIME)
    ).alias("_block")
    block_points = materialize(
        points_df.select(
            block_key,
            "micros",
            *[column.alias(name) for name, (_, column) in aggregations.items()],
        )
    )
    blocks_df = block_points.frame.groupBy("_block").agg(
        F.min("micros").alias("micros"),
        F.max("micros").alias("_last"),
        *[
            expr(f"{agg_func}({name}) AS {name}")
            for name, (agg_func, _) in aggregations.items()
        ],
    )
    block_positions_df = blocks_df.select(
        "*", *(f"_block.{axis}" for axis in POINT[:2])
    )
    nearby_df = join_nearby(
        block_positions_df,
        sites,
        radius_km,
        (delay_range[0] - BLOCK_TIME - 1, delay_range[1]),
    )
    time_filter = (
        f"micros - site_micros BETWEEN {delay_range[0]}L AND {delay_range[1]}L"
    )
    full_block_filter = f"{time_filter} AND _last - site_micros <= {delay_range[1]}L"
    if "one_by_one" in sites.frame.columns:
        full_block_filter += " AND NOT one_by_one"
    pair_cols = [*sites.frame.columns, "distance_km"]
    boundary_blocks_df = nearby_df.where(
        f"_last - site_micros >= {delay_range[0]}L AND NOT ({full_block_filter})"
    ).select("_block", *pair_cols)
    expanded_df = join_lookup(
        materialize(boundary_blocks_df).frame, block_points, ["_block"]
    ).where(time_filter)
    output_cols = [
        *pair_cols,
        *(f"_block.{name}" for name in group_cols),
        *aggregations,
    ]
    return (
        nearby_df.where(full_block_filter)
        .select(output_cols)
        .union(expanded_df.select(output_cols))
    )
