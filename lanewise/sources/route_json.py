"""Read and write routes, each stored as a JSON array of points."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    expr,
    from_json,
    posexplode,
    posexplode_outer,
    struct,
    to_json,
    transform,
    when,
)

from lanewise.functions.messages import (
    STRICT_JSON,
    coordinate_text,
    parse_json_array,
    nullify_string_elements,
)
from lanewise.functions.parsing import evaluate_once, finite_or_null
from lanewise.sources.tables import ParquetTable

POINT_FIELDS = "lat string, lon string, speed double"


def parse_routes(files_df: DataFrame) -> DataFrame:
    """Add ``elements``, the JSON text of each array element; null unless the file is one complete array."""
    parsed_df = files_df.withColumn("elements", parse_json_array("json_text"))
    return parsed_df.withColumn(
        "elements", nullify_string_elements("elements", "json_text")
    )


def explode_route_points(
    routes_df: DataFrame, keep_empty: Sequence[str] | None = None
) -> DataFrame:
    """Explode the output of :func:`parse_routes` into one row per element, with a zero-based ``seq``.

    Missing or wrongly typed values become null, as do all three fields of a non-object element. If ``keep_empty``
    is given, those columns are passed through, and a file with no elements yields one row with a null ``seq``.
    """
    explode = posexplode if keep_empty is None else posexplode_outer
    passthrough_columns = ["file_name", *(keep_empty or ())]
    exploded_df = routes_df.select(
        *passthrough_columns, explode("elements").alias("seq", "_element")
    )
    point = when(
        expr("startswith(_element, '{')"),
        from_json("_element", POINT_FIELDS, STRICT_JSON),
    )
    return exploded_df.withColumn("_point", evaluate_once(point)).select(
        *passthrough_columns,
        "seq",
        coordinate_text("_point", "_element", "lat").alias("lat"),
        coordinate_text("_point", "_element", "lon").alias("lon"),
        finite_or_null(col("_point.speed")).alias("speed"),
    )


def encode_routes(routes_df: DataFrame, keep: Sequence[Column] = ()) -> DataFrame:
    """Serialize each ``points`` array to JSON, returning ``file_name``, ``json_text`` and the columns in ``keep``."""
    return routes_df.select(
        "file_name",
        to_json("points", {"ignoreNullFields": "false"}).alias("json_text"),
        *keep,
    )


def group_points_into_routes(
    df: DataFrame, fields: Sequence[str] = ("lat", "lon", "speed")
) -> DataFrame:
    """Collect each file's ``points`` into one row in ``seq`` order. The format requires a whole file per group."""
    sorted_points = array_sort(collect_list(struct("seq", *fields)))
    return df.groupBy("file_name").agg(
        transform(sorted_points, lambda p: p.dropFields("seq")).alias("points")
    )


def write_routes(
    files_df: DataFrame, folder: str, one_file_per_route: bool = False
) -> DataFrame:
    """Write encoded routes and return a DataFrame that reads them back.

    By default they are written to a Parquet table, which scales to millions of routes. With
    ``one_file_per_route``, each route is a plain JSON file in its own ``file_name`` partition.
    """
    if not one_file_per_route:
        return ParquetTable(folder).replace(files_df)
    files_df.write.partitionBy("file_name").option(
        "partitionOverwriteMode", "static"
    ).mode("overwrite").text(folder)
    return read_route_folders(files_df.sparkSession, folder)


def read_route_folders(spark: SparkSession, folder: str) -> DataFrame:
    """Read routes written by :func:`write_routes` with ``one_file_per_route``."""
    return (
        spark.read.schema("json_text string, file_name string")
        .text(folder)
        .select("file_name", "json_text")
    )
