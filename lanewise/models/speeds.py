"""Vehicle speed models trained on aggregates of matched pings."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    get,
    greatest,
    least,
    lit,
    percentile_approx,
    stddev_pop,
)

from lanewise.functions.clock import HOUR, floor_time, time_literal
from lanewise.functions.traffic import MAX_PLAUSIBLE_SPEED, is_moving
from lanewise.models.training import score, train_and_save
from lanewise.plans.parallel import run_concurrently
from lanewise.plans.workspace import materialize
from lanewise.sources.tables import ParquetTable

TRAINING_END = datetime(2024, 3, 14)
# Shrinkage prior: with this many hours of data, a segment's history has the same weight as the global model.
PRIOR_HOURS = 2
FORECAST_FEATURES = {
    "by_limit": "least(greatest(coalesce(speed_limit, 0), 0), 250)",
    "by_unknown_limit": "speed_limit IS NULL",
    "by_time": "string(hour(hour_start))",
    "by_weekend": "weekday(hour_start) >= 5",
}

MIN_SEGMENT_PINGS = 10
HOLDOUT_MODULUS = 5
LIMIT_RANGE = (5, 200)
SPEED_QUANTILES = (0.25, 0.5, 0.75, 0.9)

MIN_CAR_PINGS = 20
NUM_DRIVING_STYLES = 3
CLUSTERING_STARTS = 4


def _clamp(value: Column | str, lower: float, upper: float) -> Column:
    return least(greatest(value, lit(float(lower))), lit(float(upper)))


def _with_listed_limit(roads: DataFrame, segments: DataFrame) -> DataFrame:
    return roads.join(
        segments.groupBy("road_id").agg(F.min("speed_limit").alias("speed_limit")),
        "road_id",
        "left",
    )


def forecast_speeds(
    matched: DataFrame,
    segments: DataFrame,
    model_path: str,
    training_end: datetime = TRAINING_END,
) -> DataFrame:
    """Return each segment's predicted and actual hourly moving speed from ``training_end`` onwards.

    The saved model has two parts: a regression on speed limit and time, which also covers unseen segments,
    and each known segment's mean residual, shrunk towards zero when the segment has little history.
    """
    moving = matched.where("ts IS NOT NULL AND road_id IS NOT NULL").where(is_moving())
    is_past = (col("ts") < time_literal(training_end)).alias("is_past")
    hourly_speeds = moving.groupBy(
        "road_id", floor_time("ts", HOUR).alias("hour_start"), is_past
    ).agg(avg("speed").alias("label"))
    samples = materialize(
        _with_listed_limit(hourly_speeds, segments), past=count_if("is_past")
    )
    features_df = samples.frame.withColumns(
        {name: expr(sql) for name, sql in FORECAST_FEATURES.items()}
    )
    train_df = features_df.where("is_past")
    test_df = features_df.where("NOT is_past")
    output_cols = ["road_id", "hour_start", col("label").alias("actual_speed")]
    if not samples.metrics["past"]:
        return test_df.select(*output_cols, expr("double(NULL) AS predicted_speed"))
    lr_path = f"{model_path}/regression"
    train_and_save(
        train_df,
        FORECAST_FEATURES,
        LinearRegression(regParam=0.01, solver="normal"),
        lr_path,
        features=256,
    )
    deviation = expr(
        f"sum(label - prediction) / (count(*) + {PRIOR_HOURS}) AS deviation"
    )
    deviations = ParquetTable(f"{model_path}/deviations").replace(
        score(train_df, lr_path).groupBy("road_id").agg(deviation)
    )
    predicted_speed = _clamp(
        expr("prediction + coalesce(deviation, 0)"), 0, MAX_PLAUSIBLE_SPEED
    )
    return (
        score(test_df, lr_path)
        .join(deviations, "road_id", "left")
        .select(*output_cols, predicted_speed.alias("predicted_speed"))
    )


def estimate_speed_limits(
    matched: DataFrame, segments: DataFrame, seed: int = 0
) -> DataFrame:
    """Estimate the speed limit from observed speeds for each segment with enough pings.

    Every fifth road id is held out of training, so accuracy can be evaluated directly from the output.
    """
    quantiles = percentile_approx("speed", list(SPEED_QUANTILES), 1000).alias(
        "quantiles"
    )
    by_road = matched.where("road_id IS NOT NULL").where(is_moving()).groupBy("road_id")
    speed_stats = by_road.agg(
        count("*").alias("pings"), avg("speed").alias("mean"), quantiles
    ).where(f"pings >= {MIN_SEGMENT_PINGS}")
    features = {
        f"quantile_{i}": col("quantiles")[i] for i in range(len(SPEED_QUANTILES))
    }
    is_training = expr("NOT held_out AND speed_limit IS NOT NULL")
    roads = materialize(
        _with_listed_limit(speed_stats, segments)
        .withColumns({**features, "held_out": expr(f"road_id % {HOLDOUT_MODULUS} = 0")})
        .drop("quantiles"),
        training=count_if(is_training),
    )
    output_cols = ["road_id", "pings", "speed_limit", "held_out"]
    if not roads.metrics["training"]:
        return roads.frame.select(*output_cols, expr("double(NULL) AS predicted_limit"))
    vectors = VectorAssembler(
        inputCols=["mean", *features], outputCol="features"
    ).transform(roads.frame)
    train_df = vectors.where(is_training).withColumn(
        "label", _clamp("speed_limit", *LIMIT_RANGE)
    )
    model = RandomForestRegressor(
        numTrees=20, maxDepth=5, minInstancesPerNode=3, seed=seed
    ).fit(train_df)
    return model.transform(vectors).select(
        *output_cols, _clamp("prediction", *LIMIT_RANGE).alias("predicted_limit")
    )


def cluster_driving_styles(matched: DataFrame, seed: int = 0) -> DataFrame:
    """Cluster cars into styles 0 (calm) to 2 (fast) using k-means on speed-to-limit ratio and speeding share."""
    valid_pings = matched.where("car_id IS NOT NULL AND speed_limit > 0").where(
        is_moving()
    )
    features = {
        "pace": "avg(speed / speed_limit)",
        "speeding_share": "avg(double(speed_limit_exceeded))",
    }
    car_stats = valid_pings.groupBy("car_id").agg(
        count("*").alias("pings"),
        *[expr(sql).alias(name) for name, sql in features.items()],
    )
    cars = materialize(
        car_stats.where(f"pings >= {MIN_CAR_PINGS}").drop("pings"),
        **{name: stddev_pop(name) for name in features},
    )
    stddevs = {
        name: stddev
        for name, stddev in cars.metrics.items()
        if stddev and stddev > 1e-12
    }
    if not stddevs:
        return cars.frame.withColumn("style", lit(0))
    scaled = cars.frame.withColumns(
        {f"scaled_{name}": col(name) / stddev for name, stddev in stddevs.items()}
    )
    vectors = VectorAssembler(
        inputCols=[f"scaled_{name}" for name in stddevs], outputCol="features"
    ).transform(scaled)
    fit_tasks = [
        partial(
            KMeans(
                k=NUM_DRIVING_STYLES, seed=seed + restart, maxIter=100, tol=1e-6
            ).fit,
            vectors,
        )
        for restart in range(CLUSTERING_STARTS)
    ]
    model = min(
        run_concurrently(matched.sparkSession, fit_tasks),
        key=lambda fitted: fitted.summary.trainingCost,
    )
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    style_by_cluster = lit(
        [sorted(centroids).index(centroid) for centroid in centroids]
    )
    return model.transform(vectors).select(
        "car_id", *features, get(style_by_cluster, "prediction").alias("style")
    )
