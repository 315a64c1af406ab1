"""Detect accident hotspots on a grid of cells less than one kilometre wide."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, min_by

from lanewise.accidents.breakdowns import accident_counts
from lanewise.accidents.enrich import filter_valid_positions
from lanewise.functions.geo import map_cell
from lanewise.operators.graphs import with_component
from lanewise.operators.ranking import top_per_group
from lanewise.plans.workspace import materialize

# Cell indices stay below half the stride, so row * stride + column sorts like (row, column) without wraparound.
_ROW_STRIDE = 1 << 17


def _count_per_cell(accidents: DataFrame, *group_keys: str) -> DataFrame:
    cell_columns = [
        map_cell("latitude").alias("cell_lat"),
        map_cell("longitude").alias("cell_lon"),
    ]
    return (
        filter_valid_positions(accidents)
        .groupBy(*group_keys, *cell_columns)
        .agg(*accident_counts())
    )


def hotspot_cells(accidents: DataFrame, cells_per_state: int = 10) -> DataFrame:
    """Return each state's top grid cells by accident count, breaking ties by severe accident count."""
    order_by = ["accidents DESC", "severe DESC", "cell_lat", "cell_lon"]
    ranked_df = top_per_group(
        _count_per_cell(accidents, "state"),
        ["state"],
        order_by,
        cells_per_state,
        "rank_no",
    )
    return ranked_df.select(
        "state", "rank_no", "cell_lat", "cell_lon", "accidents", "severe"
    )


def hotspot_regions(accidents: DataFrame, min_accidents: int = 5) -> DataFrame:
    """Group adjacent cells with at least ``min_accidents`` each into regions identified by their south-western cell."""
    dense_df = _count_per_cell(accidents).where(col("accidents") >= min_accidents)
    cells_df = materialize(
        dense_df.withColumn("node", expr(f"cell_lat * {_ROW_STRIDE}L + cell_lon"))
    ).frame
    neighbors_sql = ", ".join(
        f"node + {offset}"
        for offset in (1, _ROW_STRIDE - 1, _ROW_STRIDE, _ROW_STRIDE + 1)
    )
    edges_df = cells_df.selectExpr(
        "node AS src", f"explode(array({neighbors_sql})) AS dst"
    ).join(cells_df.selectExpr("node AS dst"), "dst")
    regions = with_component(cells_df, edges_df).groupBy("component")
    return regions.agg(
        min_by("cell_lat", "node").alias("cell_lat"),
        min_by("cell_lon", "node").alias("cell_lon"),
        count("*").alias("cells"),
        F.sum("accidents").alias("accidents"),
        F.sum("severe").alias("severe"),
        F.max("accidents").alias("peak_accidents"),
    ).drop("component")
