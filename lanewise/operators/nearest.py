"""Exact nearest-segment search that avoids a cross join of positions and segments.

The distance from a position to a segment is the mean of its great-circle distances to the two endpoints.
Moving the position or an endpoint changes that mean by at most the distance moved, so bounding boxes
around a set of positions and a set of endpoints bound the distance of every pair between them.

The search runs on the grid cells that contain positions rather than on individual positions. It starts
with coarse regions on both sides, prunes region pairs that cannot contain a nearest segment, and joins the
rest to their sub-regions until each cell has a shortlist of a few segments. Each position is then joined only
to its cell's shortlist. No search radius is required, so positions far from any road are also matched exactly.
All bounds are computed in 3D space, so the poles and the antimeridian need no special handling.

The index can be persisted for jobs that search repeatedly. Its fine levels are partitioned by map tile,
and a search reads only the tiles that remain after pruning at the coarse levels.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, collect_list, struct
from pyspark.sql.types import StructType

from lanewise.functions.geo import (
    EARTH_RADIUS_KM,
    KM_PER_DEGREE,
    degrees_sql,
    segment_score_sql,
    cartesian_coordinates_sql,
    valid_position_sql,
)
from lanewise.operators.ranking import first_per_group, top_per_group
from lanewise.plans.joins import join_lookup, join_normalized_lookup
from lanewise.plans.parallel import run_concurrently, task_count
from lanewise.plans.workspace import materialize, scratch_folder
from lanewise.sources.storage import HadoopPath

ENDS = ("a_lat", "a_lon", "b_lat", "b_lon")
ATTRIBUTES = ("road_id", "speed_limit", "road_name")
SEGMENT_ORDER = tuple(f"{name} NULLS LAST" for name in ATTRIBUTES)

CELLS_PER_DEGREE = 512
# A region is a square 2**level cells wide. The coarsest level splits the globe into 18 regions, or 324 pairs.
REGION_LEVELS = (15, 13, 11, 9, 7, 5, 3, 1)
MAX_TOP_GROUPS = 324
BRANCHING = 24
# A tile of a stored index is half a degree wide.
TILE_LEVEL = 8
# Allowance for floating-point error, which reaches centimetres between antipodal points.
ROUNDING_KM = 1e-3

_AXIS_BITS = _WHOLE_GLOBE = 18
_MANIFEST = "index.json"
_POSITION = ("latitude", "longitude")
_SIDES = {"south": "min", "north": "max", "west": "min", "east": "max"}
_PER_REGION = "PARTITION BY _parent, _cell"
_END_AXES = tuple(f"{endpoint}_{axis}" for endpoint in "ab" for axis in "xyz")
_PER_CELL = (*(f"rival_{axis}" for axis in _END_AXES), "margin")


@dataclass(frozen=True)
class Tolerance:
    """Accept a segment whose distance is at most ``factor`` times the minimum distance plus ``km``."""

    factor: float
    km: float


def has_valid_ends() -> Column:
    """Return a predicate that is true when both endpoints of a segment are valid positions."""
    return F.expr(
        f"{valid_position_sql('start_lat', 'start_lon')} AND {valid_position_sql('end_lat', 'end_lon')}"
    )


def get_valid_segments(segments: DataFrame) -> DataFrame:
    """Return segments with two valid endpoints, parsed into numeric ``a_lat``, ``a_lon``, ``b_lat`` and ``b_lon``."""
    raw_cols = ("start_lat", "start_lon", "end_lat", "end_lon")
    endpoint_exprs = [
        f"{degrees_sql(raw_col)} AS {name}" for raw_col, name in zip(raw_cols, ENDS)
    ]
    return segments.where(has_valid_ends()).selectExpr(*ATTRIBUTES, *endpoint_exprs)


class SegmentIndex:
    """Spatial index over the road list for finding each position's ``k`` nearest road ids.

    Positions are rows with numeric ``latitude`` and ``longitude``. When ``k`` is greater than 1, segments
    must have ids, and an id with several segments counts once. If ``max_km`` is set, segments beyond
    that distance are ignored. A ``tolerance`` trades exactness for smaller shortlists.
    """

    def __init__(
        self,
        segments: DataFrame,
        k: int = 1,
        max_km: float | None = None,
        tolerance: Tolerance | None = None,
    ):
        self._depth = k
        self._max_km = max_km
        self._tolerance = tolerance
        cell_exprs = [
            f"{_cell(f'{endpoint}_lat', f'{endpoint}_lon')} AS {endpoint}_cell"
            for endpoint in "ab"
        ]
        self._located = get_valid_segments(segments).selectExpr("*", *cell_exprs)
        self._levels = _choose_levels(self._located)
        self._distinct = self._without_copies()

    def store(self, path: str) -> StoredSegmentIndex:
        """Persist the segments and their bounds to a new directory that later jobs can load."""
        spark, (directory_level, tile_level) = (
            self._located.sparkSession,
            _choose_tiling_levels(self._levels),
        )

        def write_level(level: int, groups_df: DataFrame) -> dict:
            partition_cols = ["tile"] if level < directory_level else []
            if partition_cols:
                tiled_df = groups_df.selectExpr(
                    "*", f"{_region_key_sql('a_cell', tile_level)} AS tile"
                )
                groups_df = tiled_df.repartition(task_count(spark), *partition_cols)
            groups_df.write.partitionBy(*partition_cols).parquet(
                f"{path}/level-{level}"
            )
            return groups_df.schema.jsonValue()

        segments = materialize(self._groups(0))
        tables = {
            **{
                level: _build_segment_groups(segments.frame, level)
                for level in self._levels
            },
            0: segments.frame,
        }
        schemas = run_concurrently(
            spark, [partial(write_level, *table) for table in tables.items()]
        )
        segments.discard()
        manifest = {
            "search": [
                self._depth,
                self._max_km,
                self._tolerance and astuple(self._tolerance),
            ],
            "levels": self._levels,
            "schemas": schemas,
        }
        HadoopPath(spark, f"{path}/{_MANIFEST}").create_text(json.dumps(manifest))
        return StoredSegmentIndex(spark, path)

    def freeze(self) -> StoredSegmentIndex:
        """Snapshot the index for this run, so a streaming job neither regroups the segments nor sees later edits."""
        return self.store(scratch_folder(self._located.sparkSession).path)

    def candidates(
        self, positions_df: DataFrame, coverage_df: DataFrame | None = None
    ) -> DataFrame:
        """Join each position to its candidate nearest segments, with the distance in ``avg_distance``.

        The positions are scanned twice. If they are expensive to compute, pass a cheaper ``coverage_df``
        for the first pass that includes all of their locations, such as the pings before deduplication.
        """
        cell_expr = f"{_cell(*_POSITION)} AS _cell"
        shortlist = materialize(
            self._shortlist(
                (positions_df if coverage_df is None else coverage_df).selectExpr(
                    *_POSITION, cell_expr
                )
            )
        )
        pairs_df = join_normalized_lookup(
            positions_df.selectExpr("*", cell_expr), shortlist, "_cell", _PER_CELL
        )
        if self._depth == 1:
            # Chord distances need no trigonometry and filter out most candidates before scoring.
            # The generator computes the Cartesian coordinates once per pair, and only after any shuffle.
            pairs_df = pairs_df.selectExpr(
                "*",
                f"inline(array(struct({', '.join(_cartesian_exprs('_', *_POSITION))})))",
            )
            pairs_df = pairs_df.where(
                f"{_endpoint_chord_sum_sql('_', '')} <= {_endpoint_chord_sum_sql('_', 'rival_')} + margin"
            )
        score_expr = f"{segment_score_sql(*_POSITION, *ENDS)} AS avg_distance"
        scored_df = pairs_df.selectExpr(*positions_df.columns, *ATTRIBUTES, score_expr)
        return (
            scored_df
            if self._max_km is None
            else scored_df.where(f"avg_distance <= {self._max_km}D")
        )

    def nearest(
        self,
        positions_df: DataFrame,
        keys: Sequence[str],
        tie_breakers: Sequence[str] = (),
        coverage_df: DataFrame | None = None,
        prefer: Sequence[str] = (),
    ) -> DataFrame:
        """Return the closest position-segment pair for each value of ``keys``.

        Ties are broken by road id, speed limit and road name, then by ``tie_breakers``. The sort keys in ``prefer``
        take precedence over distance: among positions with a candidate, only the first in that order are considered.
        """
        order_by = [*prefer, "avg_distance", *SEGMENT_ORDER, *tie_breakers]
        return first_per_group(
            self.candidates(positions_df, coverage_df), keys, order_by
        )

    def ranked(
        self, positions_df: DataFrame, coverage_df: DataFrame | None = None
    ) -> DataFrame:
        """Return each position's ``k`` nearest road ids, ranked in ``rn`` by ``avg_distance`` and then by id.

        Each cell's shortlist is collected into an array that is scored and sorted within the position's row, so
        position-segment pairs need no shuffle or sort stage. See :meth:`candidates` for ``coverage_df``.
        """
        cell_expr = f"{_cell(*_POSITION)} AS _cell"
        shortlist_df = self._shortlist(
            (positions_df if coverage_df is None else coverage_df).selectExpr(
                *_POSITION, cell_expr
            )
        )
        candidates_by_cell = materialize(
            shortlist_df.groupBy("_cell").agg(
                collect_list(struct("road_id", *ENDS)).alias("_near")
            )
        )
        score_expr = segment_score_sql(*_POSITION, *(f"near.{name}" for name in ENDS))
        sorted_scores_expr = f"sort_array(transform(_near, near -> struct({score_expr} AS km, near.road_id AS id))) AS _scored"
        top_k_expr = f"posexplode(slice(array_distinct(_scored.id), 1, {self._depth})) AS (_place, road_id)"
        min_distance_expr = (
            "_scored[array_position(_scored.id, road_id) - 1].km AS avg_distance"
        )
        ranked_df = (
            join_lookup(
                positions_df.selectExpr("*", cell_expr), candidates_by_cell, ["_cell"]
            )
            .selectExpr(*positions_df.columns, sorted_scores_expr)
            .selectExpr("*", top_k_expr)
            .selectExpr(
                *positions_df.columns, "_place + 1 AS rn", "road_id", min_distance_expr
            )
        )
        return (
            ranked_df
            if self._max_km is None
            else ranked_df.where(f"avg_distance <= {self._max_km}D")
        )

    def _without_copies(self) -> DataFrame:
        """Deduplicate segments with identical endpoints, keeping the first ``k`` roads in tie-break order."""
        if self._depth == 1:
            return first_per_group(self._located, ENDS, SEGMENT_ORDER)
        deduped_df = first_per_group(self._located, [*ENDS, "road_id"], SEGMENT_ORDER)
        return top_per_group(
            deduped_df, ENDS, SEGMENT_ORDER, self._depth, "_rank"
        ).drop("_rank")

    def _shortlist(self, positions_df: DataFrame) -> DataFrame:
        """Return each cell's candidate segments, with the endpoints of its best candidate in ``rival_*``."""
        cells_df = positions_df.groupBy("_cell").agg(
            *_bounding_box_aggs("", *_POSITION)
        )
        pairs_df = self._descend(cells_df)
        window_sql = f"OVER ({_PER_REGION} ORDER BY most ROWS UNBOUNDED PRECEDING)"
        best_endpoint_exprs = [
            f"first({axis}) {window_sql} AS rival_{axis}" for axis in _END_AXES
        ]
        # A great-circle arc of length d is at most d**3 / (24 R**2) longer than its chord.
        margin_expr = f"pow(2 * enough, 3) / {24 * EARTH_RADIUS_KM**2}D + {ROUNDING_KM}D AS margin"
        return pairs_df.selectExpr(
            "_cell", *ATTRIBUTES, *ENDS, *_END_AXES, *best_endpoint_exprs, margin_expr
        )

    def _descend(self, cells_df: DataFrame) -> DataFrame:
        return self._refine(
            cells_df,
            None,
            _WHOLE_GLOBE,
            {level: self._groups(level) for level in (*self._levels, 0)},
        )

    def _refine(
        self,
        cells_df: DataFrame,
        pairs_df: DataFrame | None,
        parent_level: int,
        groups_by_level: dict[int, DataFrame],
    ) -> DataFrame:
        """Refine the region-group pairs at ``parent_level`` by joining and pruning at each finer level."""
        for level, groups_df in groups_by_level.items():
            joined_df = _build_region_bounds(cells_df, level, parent_level).join(
                _get_candidate_groups(groups_df, pairs_df, parent_level), "_parent"
            )
            pairs_df = self._prune(joined_df, level)
            parent_level = level
        return pairs_df

    def _groups(self, level: int) -> DataFrame:
        """Group segments by the regions of their two endpoints. Level 0 returns individual segments."""
        if level:
            return _build_segment_groups(self._located, level)
        endpoint_exprs = (
            *_cartesian_exprs("a_", *ENDS[:2]),
            *_cartesian_exprs("b_", *ENDS[2:]),
        )
        return self._distinct.selectExpr(
            "*", *endpoint_exprs, "0D AS a_reach", "0D AS b_reach"
        )

    def _prune(self, pairs_df: DataFrame, level: int) -> DataFrame:
        """Drop groups whose lower bound on the distance to a region exceeds the upper bounds of ``k`` other roads."""
        score_expr = (
            f"({_arc_distance_sql('', 'a_')} + {_arc_distance_sql('', 'b_')}) / 2"
        )
        max_error_expr = f"(reach + (a_reach + b_reach) / 2 + {ROUNDING_KM}D)"
        bounds_df = pairs_df.selectExpr(
            "*",
            f"{score_expr} - {max_error_expr} AS least",
            f"{score_expr} + {max_error_expr} AS most",
        )
        if self._max_km is not None:
            bounds_df = bounds_df.where(f"least <= {self._max_km}D")
        upper_bound_expr = "most"
        if self._depth > 1:
            bounds_df = bounds_df.selectExpr(
                "*", f"min(most) OVER ({_PER_REGION}, road_id) AS road_most"
            )
            bounds_df = bounds_df.selectExpr(
                "*",
                f"dense_rank() OVER ({_PER_REGION} ORDER BY road_most, road_id) AS place",
            )
            upper_bound_expr = f"if(place = {self._depth}, most, NULL)"
        tolerance = (
            self._tolerance if self._tolerance and not level else Tolerance(1, 0)
        )
        return bounds_df.selectExpr(
            "*", f"min({upper_bound_expr}) OVER ({_PER_REGION}) AS enough"
        ).where(
            f"enough IS NULL OR most = enough OR least * {tolerance.factor}D + {tolerance.km}D <= enough"
        )


class StoredSegmentIndex(SegmentIndex):
    """An index persisted to ``path`` by :meth:`SegmentIndex.store`.

    A search scans the coarse levels in full; their size is bounded by the grid, not by the number of roads. The
    finer levels and the segments are partition-pruned to the candidate tiles, so distant roads add no cost.
    """

    def __init__(self, spark: SparkSession, path: str):
        manifest = json.loads(HadoopPath(spark, f"{path}/{_MANIFEST}").read_text())
        self.spark, self._levels, (self._depth, self._max_km, tolerance) = (
            spark,
            manifest["levels"],
            manifest["search"],
        )
        self._tolerance = tolerance and Tolerance(*tolerance)
        self._tables = {
            level: spark.read.schema(StructType.fromJson(schema)).parquet(
                f"{path}/level-{level}"
            )
            for level, schema in zip((*self._levels, 0), manifest["schemas"])
        }

    @staticmethod
    def exists(spark: SparkSession, path: str) -> bool:
        """Return whether ``path`` contains a complete index, as marked by the manifest, which is written last."""
        return _MANIFEST in HadoopPath(spark, path).names()

    def freeze(self) -> StoredSegmentIndex:
        return self

    def _descend(self, cells_df: DataFrame) -> DataFrame:
        directory_level, tile_level = _choose_tiling_levels(self._levels)
        coarse_tables = {
            level: groups_df
            for level, groups_df in self._tables.items()
            if level >= directory_level
        }
        tiles_agg = F.expr(
            f"array_join(collect_set({_region_key_sql('a_cell', tile_level)}), ', ')"
        )
        coarse_pairs = materialize(
            self._refine(cells_df, None, _WHOLE_GLOBE, coarse_tables), tiles=tiles_agg
        )
        tile_filter = f"tile IN ({coarse_pairs.metrics['tiles'] or 'NULL'})"
        fine_tables = {
            level: groups_df.where(tile_filter)
            for level, groups_df in self._tables.items()
            if level < directory_level
        }
        return self._refine(cells_df, coarse_pairs.frame, directory_level, fine_tables)


def ensure_stored_index(segments: DataFrame | StoredSegmentIndex) -> StoredSegmentIndex:
    """Return a stored index for a streaming job, building one if ``segments`` is a road list DataFrame."""
    return (
        segments
        if isinstance(segments, StoredSegmentIndex)
        else SegmentIndex(segments).freeze()
    )


def _choose_tiling_levels(levels: Sequence[int]) -> tuple[int, int]:
    """Return the directory level (the finest level that a stored index scans in full) and the tile level."""
    directory_level = next(
        (level for level in levels if level <= TILE_LEVEL), levels[-1]
    )
    return directory_level, max(directory_level, TILE_LEVEL)


def _build_segment_groups(segments: DataFrame, level: int) -> DataFrame:
    """Group segments by endpoint regions, returning each group's two bounding spheres and minimum road id."""
    keys = [
        F.expr(f"{_region_key_sql(cell_col, level)} AS {cell_col}")
        for cell_col in ("a_cell", "b_cell")
    ]
    bbox_aggs = (
        *_bounding_box_aggs("a_", *ENDS[:2]),
        *_bounding_box_aggs("b_", *ENDS[2:]),
    )
    bbox_df = segments.groupBy(*keys).agg(F.expr("min(road_id) AS road_id"), *bbox_aggs)
    return bbox_df.selectExpr(
        "a_cell",
        "b_cell",
        "road_id",
        *_bounding_sphere_exprs("a_"),
        *_bounding_sphere_exprs("b_"),
    )


def _choose_levels(segments: DataFrame) -> list[int]:
    """Choose the fewest region levels that keep the number of sub-groups per group below ``BRANCHING``."""
    count_exprs = [
        f"approx_count_distinct(xxhash64({_region_key_sql('a_cell', level)}, {_region_key_sql('b_cell', level)}), 0.1)"
        for level in REGION_LEVELS
    ]
    segment_count, *group_counts = segments.selectExpr("count(*)", *count_exprs).first()
    remaining = list(zip(REGION_LEVELS, group_counts))
    levels, max_groups = [], MAX_TOP_GROUPS
    while remaining and (not levels or segment_count > max_groups):
        finest_index = max(
            (i for i, (_, count) in enumerate(remaining) if count <= max_groups),
            default=0,
        )
        level, count = remaining[finest_index]
        levels.append(level)
        remaining, max_groups = remaining[finest_index + 1 :], count * BRANCHING
    return levels


def _build_region_bounds(
    cells_df: DataFrame, level: int, parent_level: int
) -> DataFrame:
    """Compute the bounds of each region's positions, partitioned so that region-group pairs need no shuffle.

    The partition count is fixed because adaptive query execution (AQE) would size the partitions
    for this small input rather than for the much larger join output.
    """
    if level:
        bbox_aggs = [
            F.expr(f"{agg_func}({side}) AS {side}") for side, agg_func in _SIDES.items()
        ]
        cells_df = cells_df.groupBy(
            F.expr(f"{_region_key_sql('_cell', level)} AS _cell")
        ).agg(*bbox_aggs)
    regions_df = cells_df.selectExpr(
        "_cell",
        f"{_region_key_sql('_cell', parent_level)} AS _parent",
        *_bounding_sphere_exprs(""),
    )
    return regions_df.repartition(
        task_count(cells_df.sparkSession),
        "_cell" if parent_level == _WHOLE_GLOBE else "_parent",
    )


def _get_candidate_groups(
    groups_df: DataFrame, pairs_df: DataFrame | None, parent_level: int
) -> DataFrame:
    """Return the remaining candidate groups for each parent region, keyed by ``_parent``."""
    if pairs_df is None:
        # Safe to broadcast: the top level was chosen to have at most about MAX_TOP_GROUPS groups.
        return broadcast(
            groups_df.selectExpr(
                "*", f"{_region_key_sql('a_cell', parent_level)} AS _parent"
            )
        )
    parents_df = pairs_df.selectExpr(
        "_cell AS _parent", "a_cell AS a_parent", "b_cell AS b_parent"
    )
    join_condition = f"a_parent = {_region_key_sql('a_cell', parent_level)} AND b_parent = {_region_key_sql('b_cell', parent_level)}"
    return parents_df.join(groups_df, F.expr(join_condition)).hint("merge")


def _cell(lat: str, lon: str) -> str:
    grid_row = f"floor(({lat} + 90) * {CELLS_PER_DEGREE})"
    grid_col = f"floor(({lon} + 180) * {CELLS_PER_DEGREE})"
    # A non-nullable key stops Spark from duplicating the whole key expression in an inferred null filter.
    return f"coalesce(shiftleft({grid_row}, {_AXIS_BITS}) + {grid_col}, 0L)"


def _region_key_sql(cell_col: str, level: int) -> str:
    axis_mask = (1 << _AXIS_BITS) - (1 << level)
    return f"({cell_col} & {(axis_mask << _AXIS_BITS) | axis_mask}L)"


def _bounding_box_aggs(prefix: str, lat: str, lon: str) -> list[Column]:
    """Return aggregate expressions for the bounding box of a group of positions."""
    axes = (lat, lat, lon, lon)
    return [
        F.expr(f"{agg_func}({axis}) AS {prefix}{side}")
        for (side, agg_func), axis in zip(_SIDES.items(), axes)
    ]


def _cartesian_exprs(prefix: str, lat: str, lon: str) -> list[str]:
    return [
        f"{expr} AS {prefix}{axis}"
        for axis, expr in zip("xyz", cartesian_coordinates_sql(lat, lon))
    ]


def _bounding_sphere_exprs(prefix: str) -> list[str]:
    """Return SQL for a bounding box's Cartesian centre and the radius in km (``reach``) that encloses the box."""
    south, north, west, east = (f"{prefix}{side}" for side in _SIDES)
    max_lon_scale = f"cos(radians(greatest({south}, -{north}, 0)))"
    radius_expr = f"hypot({north} - {south}, ({east} - {west}) * {max_lon_scale}) * {KM_PER_DEGREE / 2}D AS {prefix}reach"
    return [
        *_cartesian_exprs(prefix, f"({south} + {north}) / 2", f"({west} + {east}) / 2"),
        radius_expr,
    ]


def _chord_distance_sql(prefix: str, other: str) -> str:
    return (
        "sqrt("
        + " + ".join(f"pow({prefix}{axis} - {other}{axis}, 2)" for axis in "xyz")
        + ")"
    )


def _endpoint_chord_sum_sql(position_prefix: str, segment_prefix: str) -> str:
    return f"{_chord_distance_sql(position_prefix, f'{segment_prefix}a_')} + {_chord_distance_sql(position_prefix, f'{segment_prefix}b_')}"


def _arc_distance_sql(prefix: str, other: str) -> str:
    return f"{2 * EARTH_RADIUS_KM}D * asin(least({_chord_distance_sql(prefix, other)} / {2 * EARTH_RADIUS_KM}D, 1))"
