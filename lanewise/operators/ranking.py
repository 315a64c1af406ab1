"""Top-N rows, ranks and exact percentiles for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnotnull, lit, struct

BINS_PER_DOUBLING = 64


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return each group's first ``limit`` rows by the SQL sort keys ``order_by``, numbered from 1 in ``rank_col``.

    Spark applies the limit within each input partition before the shuffle, so even a very large
    group shuffles only a few rows per partition.
    """
    row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)})"
    return df.selectExpr("*", f"{row_number_expr} AS {rank_col}").where(
        f"{rank_col} <= {limit}"
    )


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row of each group. Null keys form their own group."""
    return top_per_group(df, keys, order_by, 1, "_rank").drop("_rank")


def value_distribution(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight: str = "1L",
    **extra_aggs: Column,
) -> DataFrame:
    """Compute the cumulative frequency distribution, with one row per group and distinct non-null numeric value.

    In the output, ``weight`` counts the rows with that value, ``below`` those with a smaller value and
    ``total`` all rows in the group; ``extra_aggs`` adds further aggregates per value. Each input row is
    weighted by the SQL expression ``weight``. No task sorts a whole group: values are sorted within narrow
    logarithmic bins, and only the bin totals are accumulated per group.
    """
    value_counts_df = (
        df.where(isnotnull(value_col))
        .groupBy(struct(lit(0).alias("_all"), *keys).alias("_group"), value_col)
        .agg(
            expr(f"sum({weight}) AS weight"),
            *[agg_expr.alias(name) for name, agg_expr in extra_aggs.items()],
        )
        .withColumn(
            "_bin",
            expr(
                f"floor(sign({value_col}) * log2(1 + abs({value_col}) * 1024) * {BINS_PER_DOUBLING})"
            ),
        )
    )
    preceding_frame = (Window.unboundedPreceding, -1)
    group_window = Window.partitionBy("_group")
    bins_df = (
        value_counts_df.groupBy("_group", "_bin")
        .agg(F.sum("weight").alias("_size"))
        .select(
            "_group",
            "_bin",
            F.sum("_size")
            .over(group_window.orderBy("_bin").rowsBetween(*preceding_frame))
            .alias("_before_bin"),
            F.sum("_size").over(group_window).alias("total"),
        )
    )
    offset_in_bin = F.sum("weight").over(
        Window.partitionBy("_group", "_bin")
        .orderBy(value_col)
        .rowsBetween(*preceding_frame)
    )
    offsets_df = value_counts_df.withColumn("_in_bin", offset_in_bin).join(
        bins_df, ["_group", "_bin"]
    )
    weight_below = expr("coalesce(_before_bin, 0) + coalesce(_in_bin, 0)").alias(
        "below"
    )
    return offsets_df.select(
        *[f"_group.{key}" for key in keys],
        value_col,
        "weight",
        weight_below,
        "total",
        *extra_aggs,
    )


def value_at(value_col: str, index_expr: str) -> Column:
    """Aggregate a :func:`value_distribution` to the value at a zero-based index, given as SQL over ``total``."""
    return expr(f"max(if(below <= {index_expr}, {value_col}, NULL))")


def percentile(value_col: str, fraction: float) -> Column:
    """Aggregate a :func:`value_distribution` to a percentile, interpolating linearly between adjacent values."""
    index_expr = f"({fraction}D * (total - 1))"
    lower = value_at(value_col, f"floor({index_expr})")
    upper = value_at(value_col, f"ceil({index_expr})")
    return lower + (upper - lower) * expr(f"max({index_expr} - floor({index_expr}))")


def weighted_mean(value_col: str) -> Column:
    """Aggregate a :func:`value_distribution` to its weighted mean."""
    return expr(f"sum({value_col} * weight) / sum(weight)")
