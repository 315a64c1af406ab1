"""Convert GPX tracks to routes and generate simulated fleet pings from them."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, lit, pmod, transform, xxhash64

from lanewise.functions.clock import time_literal
from lanewise.functions.messages import encode_ping
from lanewise.plans.parallel import run_concurrently
from lanewise.plans.workspace import materialize
from lanewise.sources.documents import read_documents
from lanewise.sources.gpx import parse_tracks
from lanewise.sources.quarantine import quarantine
from lanewise.sources.route_json import (
    encode_routes,
    parse_routes,
    explode_route_points,
    write_routes,
)
from lanewise.sources.topics import Topic

# Inclusive planned speed range in km/h, then fleet settings: cars per route, seconds between cars and between points.
SPEED_RANGE = (20, 70)
FLEET_SIZE = 15
CAR_HEADWAY_SECONDS = 3
POINT_SECONDS = 2
DEFAULT_START = datetime(2024, 1, 1, 8)


def planned_speed(seq: Column, seed: int) -> Column:
    """Return a uniform pseudo-random speed determined only by ``seed``, ``file_name`` and the point's ``seq``."""
    min_speed, max_speed = SPEED_RANGE
    return (
        pmod(
            xxhash64(lit(seed).cast("bigint"), "file_name", seq),
            lit(max_speed - min_speed + 1),
        )
        + min_speed
    ).cast("int")


def with_planned_speeds(tracks: DataFrame, seed: int) -> DataFrame:
    """Add a ``speed`` field to each element of a track's ``points``."""
    return tracks.withColumn(
        "points",
        transform(
            "points",
            lambda point, seq: point.withField("speed", planned_speed(seq, seed)),
        ),
    )


def prepare_routes(
    files: DataFrame, output_dir: str, seed: int = 0, file_per_route: bool = False
) -> DataFrame:
    """Write one JSON route per GPX document under ``output_dir`` and return the points read back from storage.

    Malformed documents are quarantined. Each track stays in a single row throughout, so no shuffle
    is needed to restore point order.
    """
    routes = with_planned_speeds(parse_tracks(files), seed)
    encoded = materialize(
        encode_routes(
            routes, keep=[expr("if(points IS NULL, gpx_text, NULL) AS gpx_text")]
        )
    )
    malformed = encoded.frame.where("json_text IS NULL").drop("json_text")
    written, _ = run_concurrently(
        files.sparkSession,
        [
            lambda: write_routes(
                encoded.frame.where("json_text IS NOT NULL").drop("gpx_text"),
                f"{output_dir}/routes",
                file_per_route,
            ),
            lambda: quarantine(malformed, f"{output_dir}/quarantine"),
        ],
    )
    encoded.discard()
    return explode_route_points(parse_routes(written)).withColumn(
        "speed", col("speed").cast("int")
    )


def run_route_preparation(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    seed: int = 0,
    file_per_route: bool = False,
) -> DataFrame:
    """Run :func:`prepare_routes` on the GPX files in ``input_dir``."""
    return prepare_routes(
        read_documents(spark, input_dir, "gpx_text"), output_dir, seed, file_per_route
    )


def fleet_pings(
    points: DataFrame, start: datetime = DEFAULT_START, num_cars: int = FLEET_SIZE
) -> DataFrame:
    """Generate pings for ``num_cars`` cars per route with staggered starts. Timestamps are simulated, not real-time."""
    offset = expr(
        f"({CAR_HEADWAY_SECONDS} * car_id + {POINT_SECONDS}L * seq) * INTERVAL '1' SECOND"
    )
    car_points = points.withColumn(
        "car_id", explode(expr(f"sequence(0L, {num_cars - 1}L)"))
    )
    return car_points.select(
        "file_name",
        "car_id",
        "seq",
        (time_literal(start) + offset).alias("ts"),
        "lat",
        "lon",
        "speed",
    )


def publish_fleet(
    files: DataFrame, topic: Topic, quarantine_dir: str, start: datetime = DEFAULT_START
) -> DataFrame:
    """Publish fleet pings for every parseable route file, quarantine malformed files, and return the pings."""
    routes = parse_routes(files)
    points, _ = run_concurrently(
        files.sparkSession,
        [
            lambda: materialize(explode_route_points(routes)).frame,
            lambda: quarantine(
                routes.where("elements IS NULL").drop("elements"), quarantine_dir
            ),
        ],
    )
    pings = fleet_pings(points, start)
    topic.publish(pings.select(encode_ping().alias("payload")))
    return pings
