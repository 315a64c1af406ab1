"""Match pings to road segments (map matching)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, greatest, xxhash64

from lanewise.functions.clock import SECOND, floor_time
from lanewise.functions.geo import (
    METRES_PER_DEGREE,
    distance_km,
    is_valid_position,
    located,
    longitude_difference,
)
from lanewise.functions.parsing import evaluate_once
from lanewise.functions.traffic import is_speeding, is_stopped
from lanewise.operators.nearest import (
    ATTRIBUTES,
    ENDS,
    SegmentIndex,
    Tolerance,
    get_valid_segments,
)
from lanewise.operators.proximity import (
    join_nearby,
    with_cube_key,
    explode_nearby_cubes,
)
from lanewise.plans.joins import join_lookup
from lanewise.plans.parallel import task_count
from lanewise.plans.workspace import materialize

BATCH_INTERVAL = 10 * SECOND
APPROXIMATE_TOLERANCE = Tolerance(factor=1.1, km=0.02)
ON_ROAD_METRES = 50.0
MAX_END_KM = 20.0
CANDIDATE_KM = 0.5
PING_TIEBREAKERS = ("speed DESC NULLS LAST", "ping_id")

_SAMPLE_KM = 0.1
_LINE_CUBE_KM = 0.2
_POLAR_LATITUDE = 89.5


def rejected_pings(pings: DataFrame) -> DataFrame:
    """Return the pings that cannot be matched because they have no valid position."""
    return pings.where(~is_valid_position())


def with_flags(matched: DataFrame) -> DataFrame:
    """Add ``speed_limit_exceeded`` and ``stopping``."""
    return matched.withColumns(
        {"speed_limit_exceeded": is_speeding(), "stopping": is_stopped()}
    )


def match_pings(
    pings: DataFrame, index: SegmentIndex, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Match pings to their nearest segments, returning one flagged row per car, timestamp and ``extra_keys``.

    Duplicates and resends are deduplicated by keeping the ping closest to a segment. Ties are broken
    by segment order, then by highest speed, then by lowest ``ping_id``.
    """
    return with_flags(
        index.nearest(located(pings), [*extra_keys, "car_id", "ts"], PING_TIEBREAKERS)
    )


def with_batch_start(pings: DataFrame) -> DataFrame:
    """Add the start of the ten-second interval in which each ping arrived."""
    return pings.withColumn("batch_start", floor_time("received_at", BATCH_INTERVAL))


def match_in_batches(pings: DataFrame, index: SegmentIndex) -> DataFrame:
    """Apply :func:`match_pings` to each ten-second arrival interval independently, as the live monitor does."""
    return match_pings(with_batch_start(pings), index, ["batch_start"])


def match_possible_stops(pings: DataFrame, index: SegmentIndex) -> DataFrame:
    """Return the rows of :func:`match_in_batches` that may be ``stopping``, skipping the road search for the rest.

    A resend may supersede a stopped ping, so all pings with the same car and timestamp are included. The join key
    is a hash; a collision only causes a few extra pings to be matched.
    """
    keyed = pings.withColumn("_key", xxhash64("car_id", "ts"))
    stop_keys = materialize(keyed.where(is_stopped()).select("_key").distinct())
    return match_in_batches(
        materialize(
            join_lookup(keyed, stop_keys, ["_key"], "left_semi").drop("_key")
        ).frame,
        index,
    )


def _distinct_valid_positions(pings: DataFrame) -> DataFrame:
    """Return one valid position per ping, partitioned by ``ping_id`` so that ranking needs no further shuffle."""
    return (
        located(pings)
        .groupBy("ping_id")
        .agg(*[F.max(axis).alias(axis) for axis in ("latitude", "longitude")])
    )


def _drop_null_road_ids(segments: DataFrame) -> DataFrame:
    return segments.where("road_id IS NOT NULL")


def find_segments_within(
    pings: DataFrame, segments: DataFrame, max_km: float = CANDIDATE_KM
) -> DataFrame:
    """Join each ping to every segment whose ``avg_distance`` to it is at most ``max_km``.

    Such a segment's first endpoint is at most twice that far away, so a grid lookup finds it without a cross join.
    """
    sites = get_valid_segments(segments).withColumnsRenamed(
        {"a_lat": "site_lat", "a_lon": "site_lon"}
    )
    pairs = join_nearby(
        _distinct_valid_positions(pings), materialize(sites), 2 * max_km
    )
    avg_km = (col("distance_km") + distance_km("latitude", "longitude", *ENDS[2:])) / 2
    return pairs.select("ping_id", *ATTRIBUTES, avg_km.alias("avg_distance")).where(
        col("avg_distance") <= max_km
    )


def rank_candidates(pings: DataFrame, segments: DataFrame, top_k: int = 3) -> DataFrame:
    """Return each ping's ``top_k`` nearest road ids, ranked in ``rn``, for reviewing ambiguous matches."""
    roads = SegmentIndex(_drop_null_road_ids(segments), top_k).ranked(
        _distinct_valid_positions(pings), located(pings)
    )
    return roads.select("ping_id", "rn", "road_id", "avg_distance")


def approximate_match(
    pings: DataFrame, segments: DataFrame, tolerance: Tolerance = APPROXIMATE_TOLERANCE
) -> DataFrame:
    """Match each ping to a segment within ``tolerance`` of its best match, which needs fewer candidates."""
    index = SegmentIndex(_drop_null_road_ids(segments), tolerance=tolerance)
    return index.nearest(located(pings), ["ping_id"]).select(
        "ping_id", "road_id", "avg_distance"
    )


def _explode_segments_to_cells(segments: DataFrame, radius_m: float) -> DataFrame:
    """Explode each segment into one row per grid cube that may be within ``radius_m`` of its line.

    Segments with identical endpoints are deduplicated to the lowest id. Each line is sampled every hundred
    metres. Near a pole its longitude can wrap either way relative to a ping, so both directions are covered.
    """
    lines = (
        get_valid_segments(_drop_null_road_ids(segments))
        .groupBy(*ENDS)
        .agg(F.min("road_id").alias("road_id"))
        .repartition(task_count(segments.sparkSession), *ENDS)
        .where(distance_km(*ENDS) <= 2 * MAX_END_KM + 0.001)
        .withColumn("_short", longitude_difference("b_lon", "a_lon"))
    )
    lon_deltas = f"if(abs(a_lat) > {_POLAR_LATITUDE}, array(_short, _short - 360 * sign(_short)), array(_short))"
    max_lon_scale = (
        "if(a_lat * b_lat < 0, 1, cos(radians(least(abs(a_lat), abs(b_lat)))))"
    )
    steps = f"greatest(1, ceil(hypot(b_lat - a_lat, _east * {max_lon_scale}) * {METRES_PER_DEGREE / 1000 / _SAMPLE_KM}D))"
    samples = (
        lines.withColumn("_east", explode(expr(lon_deltas)))
        .withColumn("_steps", expr(steps))
        .withColumn("_step", explode(expr("sequence(0, _steps)")))
        .selectExpr(
            "road_id",
            *ENDS,
            "a_lat + (b_lat - a_lat) * _step / _steps AS _lat",
            "a_lon + _east * _step / _steps AS _lon",
        )
    )
    # The distance along the parallel and then the meridian is at most sqrt(2) times the planar distance.
    search_km = 1.42 * (radius_m + 1) / 1000 + _SAMPLE_KM / 2
    cells = (
        explode_nearby_cubes(samples, "_lat", "_lon", search_km, _LINE_CUBE_KM)
        .drop("_lat", "_lon")
        .distinct()
    )
    # Both endpoints of a short segment are close to any position near it, so the endpoint check can be skipped.
    return cells.withColumn(
        "_is_short",
        (distance_km(*ENDS) + search_km < MAX_END_KM / 2)
        & expr(f"abs(a_lat) <= {_POLAR_LATITUDE}"),
    )


def with_nearby_lines(
    positions: DataFrame, segments: DataFrame, radius_m: float
) -> DataFrame:
    """Join each position to the segments whose line passes within ``radius_m``, adding the distance as ``offset_m``.

    Distances use a local planar projection centred on the position. Segments with an endpoint over ``MAX_END_KM``
    away are treated as data entry errors and ignored.
    """
    keyed = with_cube_key(positions, "latitude", "longitude", _LINE_CUBE_KM)
    pairs = join_lookup(
        keyed, materialize(_explode_segments_to_cells(segments, radius_m)), ["_cube"]
    ).withColumn("_east", expr("cos(radians(latitude))"))
    planar_coords = {
        **{
            f"_{end}x": col("_east") * longitude_difference(f"{end}_lon", "longitude")
            for end in "ab"
        },
        **{f"_{end}y": expr(f"{end}_lat - latitude") for end in "ab"},
    }
    fraction = "coalesce(try_divide(_ax * (_ax - _bx) + _ay * (_ay - _by), pow(_bx - _ax, 2) + pow(_by - _ay, 2)), 0)"
    offset = f"{METRES_PER_DEGREE}D * sqrt(pow(_ax + _along * (_bx - _ax), 2) + pow(_ay + _along * (_by - _ay), 2))"
    projected = pairs.withColumns(planar_coords).withColumn(
        "_along", expr(f"least(1, greatest(0, {fraction}))")
    )
    nearby = projected.withColumn("offset_m", evaluate_once(expr(offset))).where(
        col("offset_m") <= radius_m
    )
    farthest_end_km = greatest(
        *[distance_km("latitude", "longitude", *end) for end in (ENDS[:2], ENDS[2:])]
    )
    return nearby.where(col("_is_short") | (farthest_end_km <= MAX_END_KM)).drop(
        "_cube", "_east", "_along", "_is_short", *planar_coords
    )


def match_to_lines(
    pings: DataFrame,
    segments: DataFrame,
    radius_m: float = ON_ROAD_METRES,
    tolerance_m: float = 0.001,
) -> DataFrame:
    """Snap each ping to the nearest road line within ``radius_m``, or mark it as off-road.

    Lines within ``tolerance_m`` of the nearest are treated as ties, which are broken by lowest id.
    """
    nearby = with_nearby_lines(
        _distinct_valid_positions(pings), segments, radius_m + tolerance_m
    ).select("ping_id", "road_id", "offset_m")
    nearest = (
        nearby.withColumn(
            "least", F.min("offset_m").over(Window.partitionBy("ping_id"))
        )
        .where(f"least <= {radius_m}D AND offset_m <= least + {tolerance_m}D")
        .groupBy("ping_id")
        .agg(F.min("road_id").alias("road_id"), F.min("offset_m").alias("offset_m"))
    )
    snapped = (
        located(pings).select("ping_id").distinct().join(nearest, "ping_id", "left")
    )
    return snapped.selectExpr(
        "ping_id", "road_id IS NOT NULL AS on_road", "road_id", "offset_m"
    )
