"""Near-duplicate route detection using MinHash LSH, verified with exact Jaccard similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_set,
    expr,
    first,
    posexplode,
    xxhash64,
)

from lanewise.functions.geo import map_cell
from lanewise.plans.joins import join_lookup
from lanewise.plans.workspace import materialize
from lanewise.routes.checks import valid_route_points

CELLS_PER_DEGREE = 1024
# A pair with similarity s collides in at least one band with probability 1 - (1 - s**4)**24: 99.9% at 0.7, 4% at 0.2.
BANDS, HASHES_PER_BAND = 24, 4


def route_footprints(files: DataFrame) -> DataFrame:
    """Return each route's sorted distinct grid ``cells`` and their SHA-256 hash as ``footprint``."""
    cell = map_cell("latitude", CELLS_PER_DEGREE).cast("bigint") * (1 << 20) + map_cell(
        "longitude", CELLS_PER_DEGREE
    )
    routes = (
        valid_route_points(files)
        .groupBy("file_name")
        .agg(array_sort(collect_set(cell)).alias("cells"))
    )
    return routes.withColumn(
        "footprint", expr("sha2(array_join(CAST(cells AS array<string>), ' '), 256)")
    )


def _compute_lsh_buckets(footprints: DataFrame) -> DataFrame:
    """Return one row per footprint and band, with the band's MinHash ``bucket`` and the array of all ``buckets``."""
    cell_bands = footprints.selectExpr(
        "footprint", "size(cells) AS size", "explode(cells) AS cell"
    ).selectExpr("*", f"explode(sequence(0, {BANDS - 1})) AS band")
    min_hashes = [
        expr(f"min(xxhash64(cell, band, {hash_index}))")
        for hash_index in range(HASHES_PER_BAND)
    ]
    bands = cell_bands.groupBy("footprint", "size", "band").agg(
        xxhash64("band", *min_hashes).alias("bucket")
    )
    all_buckets = expr(
        "array_sort(collect_list(struct(band, bucket))).bucket AS buckets"
    )
    return (
        bands.groupBy("footprint", "size")
        .agg(all_buckets)
        .select("*", posexplode("buckets").alias("band", "bucket"))
    )


def similar_routes(files: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Find route pairs whose grid cells have a Jaccard similarity of at least ``threshold``.

    Routes are deduplicated by footprint for the search and expanded into pairs only in the result. Footprints are
    compared only in their first shared bucket, and only if their size ratio allows them to reach the threshold.
    """
    routes = materialize(route_footprints(files)).frame
    footprints = materialize(
        routes.groupBy("footprint").agg(first("cells").alias("cells"))
    )
    buckets = materialize(_compute_lsh_buckets(footprints.frame))
    size_filter = (
        f"least(size, other_size) / greatest(size, other_size) >= {threshold}D"
    )
    is_first_collision = (
        "NOT arrays_overlap(slice(buckets, 1, band), slice(other_buckets, 1, band))"
    )
    other_buckets = buckets.frame.selectExpr(
        "footprint AS other", "size AS other_size", "buckets AS other_buckets", "bucket"
    )
    candidates = (
        join_lookup(other_buckets, buckets, ["bucket"])
        .where(f"footprint < other AND {size_filter} AND {is_first_collision}")
        .select("footprint", "other")
    )
    candidates_with_cells = join_lookup(
        candidates, footprints, ["footprint"]
    ).selectExpr("other AS footprint", "footprint AS other", "cells AS other_cells")
    similar_pairs = (
        join_lookup(candidates_with_cells, footprints, ["footprint"])
        .withColumn("shared", expr("size(array_intersect(cells, other_cells))"))
        .selectExpr(
            "footprint",
            "other",
            "shared / (size(cells) + size(other_cells) - shared) AS similarity",
        )
        .where(col("similarity") >= threshold)
    )
    self_pairs = footprints.frame.selectExpr(
        "footprint", "footprint AS other", "1D AS similarity"
    )
    file_names = routes.select("footprint", "file_name")
    route_matches = join_lookup(
        file_names, materialize(similar_pairs.union(self_pairs)), ["footprint"]
    ).selectExpr(
        "other AS footprint",
        "footprint = other AS is_copy",
        "file_name AS other_name",
        "similarity",
    )
    pairs = join_lookup(route_matches, materialize(file_names), ["footprint"]).where(
        "NOT is_copy OR file_name < other_name"
    )
    return pairs.selectExpr(
        "least(file_name, other_name) AS file_a",
        "greatest(file_name, other_name) AS file_b",
        "similarity",
    )
