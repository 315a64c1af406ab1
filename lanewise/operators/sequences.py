"""Lag and sessionization operators over each key's time-ordered rows, robust to skewed keys.

A window partitioned only by key would sort a shared tracker id's entire history in one task. Instead,
rows are sorted within time slices, and only boundary data is carried over to the next slice.
Rows must have a ``micros`` column that is unique within their key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    sequence,
    when,
)

from lanewise.functions.clock import MINUTE, SECOND, interval_index
from lanewise.functions.parsing import as_column

SLICE_WIDTH = 15 * MINUTE

AggregateSpec = tuple[str, Column | str]


def with_previous(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    max_gap: int | None = None,
    slice_width: int = SLICE_WIDTH,
) -> DataFrame:
    """Add ``gap_seconds`` and ``previous_<column>`` from the key's preceding row.

    The new columns are null for a key's first row, or when the preceding row is more than ``max_gap``
    microseconds older. Setting ``max_gap`` is cheaper, because the operation then needs only one shuffle.
    """
    sliced_df = df.withColumn("_home", interval_index("micros", slice_width))
    if max_gap is None:
        padded_df = sliced_df.withColumn("_slice", col("_home")).unionByName(
            _get_slice_boundary_rows(sliced_df, key, columns), allowMissingColumns=True
        )
    else:
        last_slice = interval_index(f"micros + {max_gap}L", slice_width)
        padded_df = sliced_df.withColumn(
            "_slice", explode(sequence("_home", last_slice))
        )
    slice_window = Window.partitionBy(key, "_slice").orderBy("micros")
    lagged_df = padded_df.select(
        "*",
        *[
            lag(name).over(slice_window).alias(f"previous_{name}")
            for name in ("micros", *columns)
        ],
    )
    within_max_gap = (
        "true" if max_gap is None else f"micros - previous_micros <= {max_gap}L"
    )
    previous_cols = {
        f"previous_{name}": expr(f"if({within_max_gap}, previous_{name}, NULL)")
        for name in columns
    }
    gap_seconds = expr(
        f"if({within_max_gap}, (micros - previous_micros) / {SECOND}D, NULL)"
    )
    return (
        lagged_df.where("_slice = _home")
        .withColumns({**previous_cols, "gap_seconds": gap_seconds})
        .drop("_home", "previous_micros")
    )


def _get_slice_boundary_rows(
    sliced_df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return the last row of each slice, assigned to the key's next non-empty slice."""
    last_rows_df = sliced_df.groupBy(key, "_home").agg(
        F.max("micros").alias("micros"),
        *[max_by(name, "micros").alias(name) for name in columns],
    )
    next_slice = lead("_home").over(Window.partitionBy(key).orderBy("_home"))
    return last_rows_df.withColumn("_slice", next_slice).where("_slice IS NOT NULL")


def _aggregate(agg_func: str, column: Column, time_col: str) -> Column:
    if agg_func in ("first", "last"):
        return (min_by if agg_func == "first" else max_by)(column, time_col)
    return {"sum": F.sum, "min": F.min, "max": F.max}[agg_func](column)


def collapse_runs(
    df: DataFrame,
    key: str,
    is_run_start: Column,
    aggregations: Mapping[str, AggregateSpec],
) -> DataFrame:
    """Aggregate each run of consecutive rows into one row with ``start_micros``, ``end_micros`` and the aggregates.

    ``df`` must come from :func:`with_previous`, and ``is_run_start`` is true for the first row of a run.
    Each aggregation pairs a function name (``sum``, ``min``, ``max``, ``first`` or ``last``) with a column.
    """
    slice_window = Window.partitionBy(key, "_slice")
    cumulative_frame = (Window.unboundedPreceding, Window.currentRow)
    run_start = F.max(when(is_run_start, col("micros"))).over(
        slice_window.orderBy("micros").rowsBetween(*cumulative_frame)
    )
    partial_runs_df = (
        df.withColumn("start_micros", run_start)
        .groupBy(key, "_slice", "start_micros")
        .agg(
            F.max("micros").alias("end_micros"),
            *[
                _aggregate(agg_func, as_column(column), "micros").alias(name)
                for name, (agg_func, column) in aggregations.items()
            ],
        )
    )
    # Only a slice's first and last runs can span slices. The others each get their own window partition (_lane).
    has_next_run = (
        lead("end_micros").over(slice_window.orderBy("end_micros")).isNotNull()
    )
    keyed_runs_df = partial_runs_df.withColumn(
        "_lane", when(has_next_run, col("start_micros"))
    )
    merge_window = (
        Window.partitionBy(key, "_lane")
        .orderBy("end_micros")
        .rowsBetween(*cumulative_frame)
    )
    return (
        keyed_runs_df.withColumn(
            "start_micros", F.max("start_micros").over(merge_window)
        )
        .groupBy(key, "_lane", "start_micros")
        .agg(
            F.max("end_micros").alias("end_micros"),
            *[
                _aggregate(agg_func, col(name), "end_micros").alias(name)
                for name, (agg_func, _) in aggregations.items()
            ],
        )
        .drop("_lane")
    )


def with_run_start(df: DataFrame, key: str, is_run_start: Column) -> DataFrame:
    """Add the ``start_micros`` of each row's run, with runs defined as in :func:`collapse_runs`. Scans ``df`` twice."""
    latest_start = F.max(when(is_run_start, col("micros")))
    prior_slices_window = (
        Window.partitionBy(key)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_starts_df = (
        df.groupBy(key, "_slice")
        .agg(latest_start.alias("_start"))
        .withColumn("_start", F.max("_start").over(prior_slices_window))
    )
    start_in_slice = latest_start.over(
        Window.partitionBy(key, "_slice").orderBy("micros")
    )
    return (
        df.join(prior_starts_df, [key, "_slice"])
        .withColumn("start_micros", coalesce(start_in_slice, "_start"))
        .drop("_start")
    )


def with_row_index(
    df: DataFrame, keys: Sequence[str], index_col: str, tie_breakers: Sequence[str] = ()
) -> DataFrame:
    """Number each key's rows from 0 by ``micros`` and then ``tie_breakers``, slice by slice. Scans ``df`` twice."""
    sliced_df = df.withColumn("_slice", interval_index("micros", SLICE_WIDTH))
    prior_slices_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        sliced_df.groupBy(*keys, "_slice")
        .count()
        .select(
            *keys, "_slice", F.sum("count").over(prior_slices_window).alias("_before")
        )
    )
    slice_row_number = row_number().over(
        Window.partitionBy(*keys, "_slice").orderBy("micros", *tie_breakers)
    )
    row_index = (coalesce("_before", lit(0)) + slice_row_number - 1).cast("int")
    return (
        sliced_df.join(offsets_df, [*keys, "_slice"])
        .withColumn(index_col, row_index)
        .drop("_slice", "_before")
    )
