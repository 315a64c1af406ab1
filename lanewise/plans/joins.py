"""Equi-joins that keep partitions balanced when the join keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from lanewise.plans.parallel import shuffle_partitions, run_concurrently
from lanewise.plans.workspace import MaterializedResult, materialize

BROADCAST_LIMIT_SETTING = "spark.lanewise.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20
NUM_KEY_BUCKETS = 1 << 16
# Size in bytes of a link table row, which has two numeric columns.
_LINK_BYTES = 24


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, of a table that may be broadcast."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def join_lookup(
    rows: DataFrame,
    lookup: MaterializedResult,
    join_keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to a materialized lookup table, using a broadcast join if it is small and a salted join otherwise.

    ``how`` must be a join type that does not preserve unmatched rows of ``lookup``.
    """
    if lookup.size <= broadcast_limit(rows.sparkSession):
        return rows.join(broadcast(lookup.frame), list(join_keys), how)
    return salted_join(rows, lookup.frame, join_keys, how)


def join_normalized_lookup(
    rows: DataFrame,
    lookup: MaterializedResult,
    join_key: str,
    per_key_cols: Sequence[str],
) -> DataFrame:
    """Run an inner :func:`join_lookup` against a table that repeats a few items across many keys.

    ``per_key_cols`` depend only on the join key; the other columns describe an item. A table too large to broadcast
    is normalized into key, item and link tables. If each of those can be broadcast, ``rows`` is not shuffled.
    """
    spark = rows.sparkSession
    max_bytes = broadcast_limit(spark)
    if lookup.size <= max_bytes or lookup.rows * _LINK_BYTES > max_bytes:
        return join_lookup(rows, lookup, [join_key])
    item_cols = [
        name for name in lookup.frame.columns if name not in (join_key, *per_key_cols)
    ]
    items_df = (
        lookup.frame.select(item_cols)
        .distinct()
        .withColumn("_item", monotonically_increasing_id())
    )
    dimension_dfs = (items_df, lookup.frame.select(join_key, *per_key_cols).distinct())
    item_table, key_table = run_concurrently(
        spark, [partial(materialize, table) for table in dimension_dfs]
    )
    if max(item_table.size, key_table.size) > max_bytes:
        return join_lookup(rows, lookup, [join_key])
    item_ids_df = item_table.frame.select(struct(*item_cols).alias("_whole"), "_item")
    key_items_df = lookup.frame.select(join_key, struct(*item_cols).alias("_whole"))
    link_table = materialize(
        key_items_df.join(broadcast(item_ids_df), "_whole").drop("_whole")
    )
    for table, on in (
        (key_table, join_key),
        (link_table, join_key),
        (item_table, "_item"),
    ):
        rows = rows.join(broadcast(table.frame), on)
    return rows.drop("_item")


def _slot(join_keys: Sequence[str]) -> Column:
    # Unlike pmod, a bitmask is non-nullable. Spark infers no null filter, so all bucket consumers reuse one shuffle.
    return xxhash64(*join_keys).bitwiseAND(NUM_KEY_BUCKETS - 1)


def _find_skewed_buckets(
    rows: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the salt count for each key bucket that exceeds one task's share of the input rows or joined pairs."""
    both_sides_df = rows.select(_slot(join_keys), lit(1), lit(0)).union(
        lookup_df.select(_slot(join_keys), lit(0), lit(1))
    )
    bucket_counts_df = (
        both_sides_df.toDF("_slot", "row", "match")
        .groupBy("_slot")
        .agg(F.sum("row").alias("rows"), F.sum("match").alias("matches"))
    )
    non_empty_df = bucket_counts_df.where("rows > 0").selectExpr(
        "_slot", "rows", "double(rows) * matches AS pairs"
    )
    totals = non_empty_df.agg(
        expr("struct(sum(rows) AS rows, sum(pairs) AS pairs)")
    ).scalar()
    share_expr = "greatest(rows / total.rows, try_divide(pairs, total.pairs))"
    num_salts_expr = f"least(rows, ceil({share_expr} * {shuffle_partitions(rows.sparkSession)})) AS _salts"
    return (
        non_empty_df.select("*", totals.alias("total"))
        .selectExpr("_slot", num_salts_expr)
        .where("_salts > 1")
    )


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Run a shuffle join that salts skewed keys across tasks and replicates their lookup rows.

    There are at most ``NUM_KEY_BUCKETS`` skewed buckets, so they are safe to broadcast. The salt depends on a
    row's content and input partition, not on row order: a retried task assigns the same salts, and
    duplicate rows are spread too. If ``condition`` is given, it is applied as an additional join predicate.
    """
    skewed_buckets_df = broadcast(_find_skewed_buckets(rows, lookup_df, join_keys))

    def with_salt_count(df: DataFrame) -> DataFrame:
        return df.withColumn("_slot", _slot(join_keys)).join(
            skewed_buckets_df, "_slot", "left"
        )

    num_salts = coalesce("_salts", lit(1))
    row_hash = xxhash64(spark_partition_id(), struct("*"))
    salted_df = (
        with_salt_count(rows)
        .withColumn("_salt", pmod(row_hash, num_salts))
        .drop("_slot", "_salts")
    )
    replicated_df = with_salt_count(lookup_df).withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    replicated_df = replicated_df.drop("_slot", "_salts")
    salted_keys = [*join_keys, "_salt"]
    if condition is None:
        return salted_df.join(replicated_df, salted_keys, how).drop("_salt")
    key_aliases = {key: f"_lookup_{key}" for key in salted_keys}
    join_conditions = [
        condition,
        *(col(key) == col(alias) for key, alias in key_aliases.items()),
    ]
    return salted_df.join(
        replicated_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop("_salt", *key_aliases.values())
