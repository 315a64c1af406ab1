"""Mine factor combinations whose severe accident rate exceeds that of all their subpatterns.

A *pattern* assigns values to some factors and leaves the rest null. Expanding each accident into all 1,024 factor
subsets would multiply the row count by 1,024. Instead, accidents are pre-aggregated by all factors, and the counts
are rolled up a few factors at a time, re-aggregating after each step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, expr, struct

from lanewise.accidents.enrich import enrich_accidents
from lanewise.functions.traffic import is_severe
from lanewise.plans.joins import join_lookup
from lanewise.plans.parallel import task_count
from lanewise.plans.workspace import MaterializedResult, materialize

FACTORS = {
    "state": "state",
    "weather_condition": "weather_condition",
    "junction": "junction",
    "traffic_signal": "traffic_signal",
    "day_of_week": "day_of_week",
    "part_of_day": "part_of_day",
    "season": "season",
    "freezing": "temperature_f <= 32",
    "low_visibility": "visibility_mi < 1",
    "wet": "precipitation_in > 0",
}
MIN_ACCIDENTS, RAREST_ONE_IN = 20, 1000
_FACTORS_PER_STEP = 3


def count_patterns(counts_df: DataFrame, factors: Sequence[str]) -> DataFrame:
    """Roll up per-combination ``accidents`` and ``severe`` counts to every pattern with at least one match.

    A null factor value matches only patterns that omit that factor.
    """
    aggregations = [F.sum(name).alias(name) for name in ("accidents", "severe")]
    for start in range(0, len(factors), _FACTORS_PER_STEP):
        for factor in factors[start : start + _FACTORS_PER_STEP]:
            rollup_values_sql = (
                f"if({factor} IS NULL, array({factor}), array({factor}, NULL))"
            )
            counts_df = counts_df.withColumn(factor, explode(expr(rollup_values_sql)))
        counts_df = counts_df.groupBy(*factors).agg(*aggregations)
    return counts_df


def _filter_more_severe_patterns(
    candidates_df: DataFrame, submasks_sql: str, frequent_patterns: MaterializedResult
) -> DataFrame:
    """Keep candidates with a higher severe rate than each subpattern in ``submasks_sql`` (masks of factors to keep)."""
    subpattern_fields = [
        f"if(bit_get(rival_mask, {bit}) = 1, pattern.{name}, NULL) AS {name}"
        for bit, name in enumerate(FACTORS)
    ]
    repartitioned_df = candidates_df.repartition(
        task_count(candidates_df.sparkSession), "pattern"
    )
    masks_df = repartitioned_df.withColumn("rival_mask", explode(expr(submasks_sql)))
    pairs_df = masks_df.withColumn("rival", struct(*map(expr, subpattern_fields)))
    counts_df = frequent_patterns.frame.selectExpr(
        "pattern AS rival", "accidents AS rival_accidents", "severe AS rival_severe"
    )
    # Cross-multiply as decimals to compare rates exactly at any count.
    higher_rate_sql = "cast(severe AS decimal(19)) * rival_accidents > cast(rival_severe AS decimal(19)) * accidents"
    grouped_pairs = join_lookup(
        pairs_df, frequent_patterns.reshaped(counts_df), ["rival"]
    ).groupBy(*candidates_df.columns)
    return (
        grouped_pairs.agg(expr(f"bool_and({higher_rate_sql}) AS wins"))
        .where("wins")
        .drop("wins")
    )


def risk_patterns(
    accidents: DataFrame,
    min_accidents: int = MIN_ACCIDENTS,
    support_divisor: int = RAREST_ONE_IN,
) -> DataFrame:
    """Return frequent patterns whose severe accident rate exceeds that of every proper subpattern.

    Only records with severity 1 to 4 are counted, including duplicates. A pattern is frequent if it matches at least
    ``min_accidents`` records and has support of at least ``1 / support_divisor``, so each factor subset yields at most
    ``support_divisor`` patterns regardless of table size. ``lift`` is its severe rate divided by the overall rate.
    """
    enriched_df = enrich_accidents(accidents.where("severity BETWEEN 1 AND 4"))
    combinations = enriched_df.groupBy(
        *[expr(factor_sql).alias(name) for name, factor_sql in FACTORS.items()]
    )
    combination_counts = materialize(
        combinations.agg(
            count("*").alias("accidents"), count_if(is_severe()).alias("severe")
        ),
        accidents=F.sum("accidents"),
        severe=F.sum("severe"),
    )
    total_count, severe_count = (
        combination_counts.metrics[name] or 0 for name in ("accidents", "severe")
    )
    mask_sql = " + ".join(
        f"if({name} IS NULL, 0, {1 << bit})" for bit, name in enumerate(FACTORS)
    )
    frequent_patterns = materialize(
        count_patterns(combination_counts.frame, list(FACTORS))
        .where(
            col("accidents") >= max(min_accidents, -(-total_count // support_divisor))
        )
        .select(
            struct(*FACTORS).alias("pattern"),
            expr(mask_sql).alias("mask"),
            "accidents",
            "severe",
        )
    )
    # Checking parent patterns (one factor fewer) first prunes most candidates before the full subpattern comparison.
    bits_sql = ", ".join(str(1 << bit) for bit in range(len(FACTORS)))
    parent_masks_sql = (
        f"array_remove(transform(array({bits_sql}), bit -> mask & ~bit), mask)"
    )
    all_submasks_sql = "filter(sequence(0, mask - 1), part -> (part & mask) = part)"
    patterns_df = _filter_more_severe_patterns(
        _filter_more_severe_patterns(
            frequent_patterns.frame.where("mask > 0"),
            parent_masks_sql,
            frequent_patterns,
        ),
        all_submasks_sql,
        frequent_patterns,
    )
    lift_sql = f"try_divide(severe / accidents * {total_count}, {severe_count}) AS lift"
    return patterns_df.selectExpr("pattern.*", "accidents", "severe", lift_sql)
