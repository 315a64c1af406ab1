"""Tests that sketches stay within their error bounds and that models beat simple baselines on held-out data."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from lanewise import schemas
from lanewise.accidents.breakdowns import frequent_streets
from lanewise.accidents.impact import traffic_impact
from lanewise.cli import named_queries
from lanewise.models import accidents, incidents, speeds
from lanewise.operators.nearest import SegmentIndex
from lanewise.plans.workspace import materialize
from lanewise.roads import traffic
from lanewise.sources.tables import ParquetTable, read_table
from lanewise.vehicles.matching import match_pings
from lanewise.vehicles.queries import matched_pings
from tests.support import assert_rows, at, data_folder, frame, sorted_rows

MODEL_QUERIES = [
    name
    for name, query in named_queries().items()
    if query.__module__ == "lanewise.models.queries"
]


@pytest.fixture(scope="module")
def reports(spark):
    return read_table(spark, data_folder("sf0.1"), "accidents_raw")


@pytest.fixture(scope="module")
def segments(spark):
    return read_table(spark, data_folder("sf0.1"), "road_segments")


@pytest.fixture(scope="module")
def matched(spark):
    return materialize(matched_pings(spark, data_folder("sf0.1"))).frame


def test_frequent_streets_finds_heavy_hitters(spark):
    street_expr = (
        "CASE WHEN id % 3 = 0 THEN 'Main' WHEN id % 500 = 1 THEN 'Borderline' WHEN id % 1100 = 2 "
        "THEN 'Rare' ELSE string(id) END"
    )
    df = spark.range(300_000, numPartitions=6).selectExpr(
        "'S' AS state", "if(id = 3, NULL, 'a\",b') AS city", f"{street_expr} AS street"
    )
    street_counts = {
        row[:3]: row[3] for row in sorted_rows(frequent_streets(df, share=0.0013))
    }
    assert frequent_streets(df.where("length(street) > 999")).isEmpty()
    assert street_counts == pytest.approx(
        {("S", 'a",b', "Main"): 99_999, ("S", 'a",b', "Borderline"): 400}, abs=60
    )


def test_car_sketches_count_distinct_cars_across_days(spark, tmp_path):
    pings = spark.range(200_000).selectExpr(
        "if(id < 10, NULL, 'Ring') AS road_name",
        "id % 60000 AS car_id",
        "TIMESTAMP_NTZ '2024-03-04' + (id div 100000) * INTERVAL 1 DAY AS ts",
    )
    estimates = traffic.approximate_cars(pings, ParquetTable(str(tmp_path))).toPandas()
    assert estimates.loc[estimates["road_name"].isna(), "cars"].tolist() == [10, 10]
    assert estimates.loc[
        estimates["road_name"] == "Ring", "cars"
    ].tolist() == pytest.approx([60_000] * 3, rel=0.03)
    assert sorted(estimates["pings"]) == [10, 10, 99_990, 100_000, 199_990]


def test_speed_percentile_rank_error_is_within_one_percent(matched):
    keys = ["road_name", "speed_limit"]
    moving_pings = (
        matched.where("speed > 0 AND speed <= 250").select(*keys, "speed").toPandas()
    )
    joined = moving_pings.merge(
        traffic.approximate_speed_percentiles(matched).toPandas(), on=keys
    )
    assert len(joined) == len(moving_pings)
    for column, quantile in (("p50", 0.5), ("p85", 0.85), ("p95", 0.95)):
        ranks = joined.assign(
            below=joined["speed"] < joined[column],
            reached=joined["speed"] <= joined[column],
        )
        groups = ranks.groupby(keys, dropna=False).agg(
            below=("below", "sum"), reached=("reached", "sum"), n=("pings", "max")
        )
        assert (groups["below"] <= (quantile + 0.01) * groups["n"] + 1).all()
        assert (groups["reached"] >= (quantile - 0.01) * groups["n"] - 1).all()


def test_severity_model_ranks_severe_accidents_higher(reports, tmp_path):
    scored = accidents.severity_model(reports, str(tmp_path / "model")).toPandas()
    n_pos = scored["is_severe"].sum()
    n_neg = (~scored["is_severe"]).sum()
    roc_auc = (
        scored["probability"].rank()[scored["is_severe"]].sum()
        - n_pos * (n_pos + 1) / 2
    ) / (n_pos * n_neg)
    assert roc_auc >= 0.75
    assert scored["probability"].mean() == pytest.approx(
        scored["is_severe"].mean(), abs=0.02
    )
    assert (tmp_path / "model" / "stages").is_dir()


def test_clearance_model_beats_median_baseline(reports, tmp_path):
    scored = accidents.clearance_model(reports, str(tmp_path)).toPandas()
    log_mae = np.log(scored["predicted_minutes"] / scored["minutes"]).abs().mean()
    assert (
        log_mae
        <= 0.7 * np.log(scored["minutes"].median() / scored["minutes"]).abs().mean()
    )


def test_daily_forecast_beats_constant_baseline_without_data_leakage(reports):
    forecast = (
        accidents.forecast_daily_accidents(reports)
        .toPandas()
        .sort_values(["state", "date"], ignore_index=True)
    )
    is_training = col("start_time").cast("date") < lit(forecast["date"].min())
    training_stats = (
        reports.where(is_training)
        .groupBy("state")
        .agg(count("*").alias("rows"), F.min("start_time").alias("first"))
        .toPandas()
    )
    training_days = (forecast["date"].min() - training_stats["first"].min().date()).days
    baseline = forecast["state"].map(
        training_stats.set_index("state")["rows"] / training_days
    )
    assert ((forecast["forecast"] - forecast["actual"]) ** 2).sum() <= 0.9 * (
        (baseline - forecast["actual"]) ** 2
    ).sum()
    doubled_holdout_forecast = (
        accidents.forecast_daily_accidents(reports.union(reports.where(~is_training)))
        .toPandas()
        .sort_values(["state", "date"], ignore_index=True)
    )
    pd.testing.assert_series_equal(
        doubled_holdout_forecast["forecast"], forecast["forecast"]
    )


def test_speed_forecast_beats_mean_baseline(matched, segments, tmp_path):
    scored = speeds.forecast_speeds(matched, segments, str(tmp_path)).toPandas()
    mean_speed = (
        matched.where("speed > 0 AND speed <= 250 AND ts < TIMESTAMP_NTZ '2024-03-14'")
        .agg(avg("speed"))
        .first()[0]
    )
    assert (scored["predicted_speed"] - scored["actual_speed"]).abs().mean() <= 0.8 * (
        mean_speed - scored["actual_speed"]
    ).abs().mean()


def test_speed_limit_model_beats_median_baseline_on_held_out_segments(
    matched, segments
):
    scored = speeds.estimate_speed_limits(matched, segments).toPandas()
    held_out = scored[scored["held_out"]].dropna()
    training = scored[~scored["held_out"]]
    baseline_mae = (
        (training["speed_limit"].median() - held_out["speed_limit"]).abs().mean()
    )
    assert (
        held_out["predicted_limit"] - held_out["speed_limit"]
    ).abs().mean() <= 0.65 * baseline_mae
    assert scored["predicted_limit"].between(5, 200).all()


def test_driving_style_clusters_are_compact_and_ordered_by_pace(matched):
    cars = speeds.cluster_driving_styles(matched).toPandas()
    scaled = cars[["pace", "speeding_share"]] / cars[["pace", "speeding_share"]].std(
        ddof=0
    )
    centroids = scaled.groupby(cars["style"]).mean()
    squared_distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert (
        list(centroids.index) == [0, 1, 2] and centroids["pace"].is_monotonic_increasing
    )
    assert (squared_distances.argmin(axis=1) == cars["style"]).mean() >= 0.99
    assert squared_distances.min(axis=1).sum() <= 0.3 * 2 * len(cars)


def test_accident_models_handle_single_class_unseen_categories_and_empty_training_set(
    spark, tmp_path
):
    def make_report(year, **overrides):
        return {
            "start_time": datetime(year, 1, 1),
            "end_time": datetime(year, 1, 1) + timedelta(minutes=30),
            "severity": 1,
            **overrides,
        }

    df = frame(
        spark,
        [
            make_report(2020, feed="a"),
            make_report(2021),
            make_report(2023, feed="unseen", severity=4),
        ],
        schemas.ACCIDENTS_SCHEMA,
    )
    assert_rows(
        accidents.severity_model(df, f"{tmp_path}/one").select("probability"), [(0.0,)]
    )
    assert_rows(
        accidents.clearance_model(df, f"{tmp_path}/two").select("predicted_minutes"),
        [(30.0,)],
    )
    test_df = df.where("year(start_time) = 2023")
    assert_rows(
        accidents.severity_model(test_df, f"{tmp_path}/three").select("probability"),
        [(0.5,)],
    )
    assert_rows(
        accidents.clearance_model(test_df, f"{tmp_path}/four").select(
            "predicted_minutes"
        ),
        [(None,)],
    )


@pytest.mark.parametrize("name", MODEL_QUERIES)
def test_models_run_on_empty_tables(spark, empty_dir, name):
    assert named_queries()[name](spark, empty_dir).isEmpty()


def test_blockages_are_flagged_but_traffic_lights_are_not(spark):
    rng, rows = random.Random(8), []
    for hour in range(12):
        for road, lon in ((1, "0.002"), (2, "1.002")):
            is_blocked = (road, hour) in ((1, 3), (1, 9))
            readings = (
                [2.0] * 100
                if is_blocked
                else (
                    [0.0] * 15 + [40.0] * 4
                    if road == 2 and hour % 3 == 0
                    else [50.0] * 12
                )
            )
            for car in range(3):
                timestamps = (
                    at(3600 * hour + 2 * step + car) for step in range(len(readings))
                )
                rows += [
                    (
                        at(0),
                        car + 10 * road,
                        ts,
                        "0",
                        lon,
                        speed and speed + rng.random(),
                    )
                    for ts, speed in zip(timestamps, readings)
                ]
    pings = frame(
        spark,
        [(ping_id, *row) for ping_id, row in enumerate(rows)],
        schemas.PINGS_SCHEMA,
    )
    roads = frame(
        spark,
        [
            (1, "0", "0", "0", "0.004", 50.0, "A"),
            (2, "0", "1", "0", "1.004", 50.0, "B"),
        ],
        schemas.SEGMENTS_SCHEMA,
    )
    reports_df = frame(
        spark,
        [
            {
                "accident_id": "A-1",
                "start_time": at(3 * 3600 - 300),
                "start_lat": 0.0,
                "start_lng": 0.003,
            }
        ],
        schemas.ACCIDENTS_SCHEMA,
    )
    incidents_df = incidents.detect_incidents(
        match_pings(pings, SegmentIndex(roads)), reports_df
    )
    assert_rows(
        incidents_df.select("road_id", "start_time", "accident_id", "unreported"),
        [(1, at(3 * 3600), "A-1", False), (1, at(9 * 3600), None, True)],
    )


def test_incidents_match_accidents_and_are_detected_without_reports(
    spark, matched, reports
):
    with_reports = incidents.detect_incidents(matched, reports).toPandas()
    without_reports = incidents.detect_incidents(matched, reports.limit(0)).toPandas()
    impact = traffic_impact(
        reports, read_table(spark, data_folder("sf0.1"), "pings")
    ).toPandas()
    blocking_accidents = impact[
        (impact["cars"] >= 2)
        & (impact["speed_during"] < 0.4 * impact["speed_otherwise"])
    ]
    assert (
        len(without_reports) == len(with_reports)
        and without_reports["unreported"].all()
    )
    assert with_reports["unreported"].mean() <= 0.1
    assert (
        blocking_accidents["accident_id"].isin(with_reports["accident_id"]).mean()
        >= 0.65
    )
