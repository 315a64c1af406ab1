"""Single-linkage clustering of points in space and time, without enumerating all linked pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, max_by, min_by, struct

from lanewise.functions.clock import interval_index
from lanewise.functions.geo import distance_km, cartesian_coordinates_sql
from lanewise.operators.graphs import connected_components
from lanewise.operators.proximity import POINT, SITE, join_nearby
from lanewise.plans.joins import join_lookup, salted_join
from lanewise.plans.workspace import MaterializedResult, materialize

# Just above the square root of 3, so that a cube's diagonal is shorter than the linking distance.
CUBES_PER_LINK = 1.74

_CELL = ["cube_x", "cube_y", "cube_z", "period"]
_OTHER_CELL = [f"other_{name}" for name in _CELL]
_BOUNDS = [f"{bound}_{axis}" for axis in "xyz" for bound in ("min", "max")]


def cluster_by_proximity(points: DataFrame, km: float, max_gap: int) -> DataFrame:
    """Link points at most ``km`` and ``max_gap`` microseconds apart, and return each ``member`` and its ``component``.

    Points need ``latitude``, ``longitude``, ``micros`` and a string ``member``. Isolated points may be omitted.
    Points are bucketed into space-time cells small enough that all points in a cell are linked. The graph therefore
    needs one edge from each point to its cell and one per pair of linked cells, rather than one per pair of points.
    """
    xyz_exprs = [
        f"{sql} AS {axis}"
        for axis, sql in zip("xyz", cartesian_coordinates_sql("latitude", "longitude"))
    ]
    cube_cols = {
        f"cube_{axis}": expr(f"floor({axis} / {km / CUBES_PER_LINK}D)")
        for axis in "xyz"
    }
    bucketed = points.selectExpr("member", *POINT, *xyz_exprs).withColumns(
        {**cube_cols, "period": interval_index("micros", max_gap)}
    )
    cells = materialize(
        bucketed.groupBy(*_CELL).agg(
            count("*").alias("points"),
            min_by(struct(*POINT), "micros").alias("first"),
            max_by(struct(*POINT), "micros").alias("last"),
            *[
                expr(f"{bound}({axis}) AS {bound}_{axis}")
                for axis in "xyz"
                for bound in ("min", "max")
            ],
        )
    )
    links = _find_linked_cells(cells, bucketed, km, max_gap)
    multi_point = cells.frame.where("points > 1").select(*_CELL)
    graph_cells = materialize(
        multi_point.union(links.select(*_CELL))
        .union(links.select(*_OTHER_CELL))
        .distinct()
    )
    cell_id, other_cell_id = (
        f"concat_ws(' ', 'cell', {', '.join(names)})" for names in (_CELL, _OTHER_CELL)
    )
    member_edges = join_lookup(bucketed, graph_cells, _CELL).selectExpr(
        "'id ' || member AS src", f"{cell_id} AS dst"
    )
    components = connected_components(
        member_edges.union(links.selectExpr(cell_id, other_cell_id))
    )
    return components.where("startswith(node, 'id ')").selectExpr(
        "substr(node, 4) AS member", "component"
    )


def _box_distance_sql(min_prefix: str, max_prefix: str, box_prefix: str) -> str:
    """Build SQL for the Euclidean distance between two bounding boxes, identified by their column prefixes."""
    gaps = (
        f"greatest({min_prefix}{axis} - {box_prefix}max_{axis}, {box_prefix}min_{axis} - {max_prefix}{axis}, 0)"
        for axis in "xyz"
    )
    return "sqrt(" + " + ".join(f"pow({gap}, 2)" for gap in gaps) + ")"


def _find_linked_cells(
    cells: MaterializedResult, points: DataFrame, km: float, max_gap: int
) -> DataFrame:
    """Return the cell pairs that contain at least one linked pair of points.

    Nearly all cell pairs are resolved by their bounding boxes or by their two points closest in time. For the rest,
    points in range of the other cell's box are checked with a salted semi join that stops at each point's first match.
    """
    last_point_exprs = [f"last.{name} AS {site}" for name, site in zip(POINT, SITE)]
    earlier = cells.frame.selectExpr(
        *[f"{name} AS other_{name}" for name in (*_CELL, *_BOUNDS)], *last_point_exprs
    )
    later = cells.frame.select(*_CELL, *_BOUNDS, "first.*")
    max_km = f"{km * (1 + 1e-9)}D"
    sort_cols = _CELL[::-1]
    is_after = f"struct({', '.join(sort_cols)}) > struct({', '.join(f'other_{name} AS {name}' for name in sort_cols)})"
    neighbours = materialize(
        join_nearby(later, cells.reshaped(earlier), 3 * km, (-max_gap, max_gap))
        .where(
            f"{is_after} AND {_box_distance_sql('min_', 'max_', 'other_')} <= {max_km}"
        )
        .withColumn("linked", col("distance_km") <= km)
        .drop(*POINT, *SITE, "distance_km"),
        unsettled=expr("count_if(NOT linked)"),
    )
    pair_keys = [*_CELL, *_OTHER_CELL]
    confirmed_links = neighbours.frame.where("linked").select(pair_keys)
    if not neighbours.metrics["unsettled"]:
        return confirmed_links
    positions = points.drop("member").distinct()
    unresolved = neighbours.reshaped(neighbours.frame.where("NOT linked"))
    left = (
        join_lookup(positions, unresolved, _CELL)
        .where(f"{_box_distance_sql('', '', 'other_')} <= {max_km}")
        .select(*pair_keys, *POINT)
    )
    right = join_lookup(
        positions.withColumnsRenamed(dict(zip(_CELL, _OTHER_CELL))),
        unresolved,
        _OTHER_CELL,
    )
    right = (
        right.where(f"{_box_distance_sql('', '', '')} <= {max_km}")
        .select(*pair_keys, *POINT)
        .toDF(*pair_keys, *SITE)
    )
    is_close = (F.abs(expr("micros - site_micros")) <= max_gap) & (
        distance_km(*POINT[:2], *SITE[:2]) <= km
    )
    matches = salted_join(
        materialize(left).frame,
        materialize(right).frame,
        pair_keys,
        "left_semi",
        is_close,
    )
    return confirmed_links.union(
        materialize(matches.select(pair_keys).distinct()).frame
    )
