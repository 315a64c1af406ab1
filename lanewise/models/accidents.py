"""Accident severity and clearance time models, and the daily accident forecast.

The severity and clearance models use only features available at report time. Reports with identical features are
aggregated into one weighted row before training, so the cost of an optimizer pass does not grow with the row count.
"""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    exp,
    expr,
    greatest,
    least,
    lit,
    log,
    struct,
    to_date,
)

from lanewise.functions.clock import MINUTE, elapsed, time_literal
from lanewise.functions.traffic import is_severe
from lanewise.models.training import score, train_and_save
from lanewise.plans.workspace import materialize

TRAINING_END = datetime(2023, 1, 1)
NUM_HASH_FEATURES = 1 << 12
ESTIMATOR_PARAMS = {
    "weightCol": "weight",
    "regParam": 1e-3,
    "standardization": False,
    "maxIter": 30,
    "tol": 1e-4,
}
# Clearance times outside this range are data entry errors, and are clipped so that they do not skew the fit.
VALID_CLEARANCE_MINUTES = (1, 24 * 60)

REPORT_FEATURES = {
    "by_feed": "lower(trim(feed))",
    "by_road_type": "lower(substring_index(trim(street), ' ', -1))",
    "by_weather": "lower(trim(weather_condition))",
    "by_time": "string(hour(start_time) div 2)",
    "by_junction": "string(junction)",
    "by_signal": "string(traffic_signal)",
    "by_poor_sight": "string(visibility_mi < 9)",
}
CLEARANCE_FEATURES = {**REPORT_FEATURES, "by_severity": "string(severity)"}

FORECAST_DAYS = 365
YEAR_DAYS = 365.25
RIDGE_DAYS = 365


def _with_features(reports: DataFrame, features: dict[str, str]) -> DataFrame:
    return reports.withColumns({name: expr(sql) for name, sql in features.items()})


def _train_test_split(
    reports: DataFrame, training_end: datetime
) -> tuple[DataFrame, DataFrame]:
    is_train = col("start_time") < time_literal(training_end)
    return reports.where(is_train), reports.where(~is_train)


def severity_model(
    accidents: DataFrame, model_path: str, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Train on accidents before ``training_end`` and predict the ``probability`` that each later one is severe."""
    labelled = accidents.where("severity BETWEEN 1 AND 4").withColumn(
        "is_severe", is_severe()
    )
    train_df, test_df = _train_test_split(
        _with_features(labelled, REPORT_FEATURES), training_end
    )
    training = materialize(
        train_df.groupBy(*REPORT_FEATURES, expr("double(is_severe) AS label")).agg(
            count("*").alias("weight")
        )
    )
    columns = ["accident_id", "start_time", "is_severe"]
    if not training.rows:
        return test_df.select(*columns, lit(0.5).alias("probability"))
    train_and_save(
        training.frame,
        REPORT_FEATURES,
        LogisticRegression(family="binomial", **ESTIMATOR_PARAMS),
        model_path,
        NUM_HASH_FEATURES,
    )
    return score(test_df, model_path).select(
        *columns, vector_to_array(col("probability"))[1].alias("probability")
    )


def clearance_model(
    accidents: DataFrame, model_path: str, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Train on accidents before ``training_end`` and predict the clearance time in minutes for each later one."""
    cleared = accidents.where("end_time > start_time").withColumn(
        "minutes", elapsed("start_time", "end_time", MINUTE)
    )
    train_df, test_df = _train_test_split(
        _with_features(cleared, CLEARANCE_FEATURES), training_end
    )
    log_min, log_max = (lit(math.log(minutes)) for minutes in VALID_CLEARANCE_MINUTES)
    label = avg(least(greatest(log("minutes"), log_min), log_max)).alias("label")
    training = materialize(
        train_df.groupBy(*CLEARANCE_FEATURES).agg(label, count("*").alias("weight"))
    )
    columns = ["accident_id", "start_time", "minutes"]
    if not training.rows:
        return test_df.select(*columns, expr("double(NULL) AS predicted_minutes"))
    train_and_save(
        training.frame,
        CLEARANCE_FEATURES,
        LinearRegression(solver="l-bfgs", **ESTIMATOR_PARAMS),
        model_path,
        NUM_HASH_FEATURES,
    )
    predicted_minutes = exp(least(greatest("prediction", log_min), log_max))
    return score(test_df, model_path).select(
        *columns, predicted_minutes.alias("predicted_minutes")
    )


def _with_calendar_features(df: DataFrame, origin: date) -> DataFrame:
    """Add a ``features`` vector of weekday indicators, annual Fourier terms and a linear trend."""
    years = f"datediff(date, DATE '{origin}') / {YEAR_DAYS}D"
    fourier_terms = [
        f"{func}(2 * pi() * {harmonic} * {years})"
        for harmonic in (1, 2)
        for func in ("sin", "cos")
    ]
    terms = [
        *(f"double(weekday(date) = {weekday})" for weekday in range(1, 7)),
        *fourier_terms,
        years,
    ]
    columns = {f"term_{i}": expr(term) for i, term in enumerate(terms)}
    return VectorAssembler(inputCols=list(columns), outputCol="features").transform(
        df.withColumns(columns)
    )


def forecast_daily_accidents(accidents: DataFrame) -> DataFrame:
    """Return forecast and actual daily accident counts per state for the last 365 days, training on earlier dates.

    Most states have too few accidents to model separately. A single Poisson regression on trend, seasonality and
    weekday is therefore fitted to the national counts, and its forecast is allocated by each state's historical share.
    Training covers every date in the history, including those with no accidents. A ridge penalty that decays with
    the length of the history prevents overfitting seasonality or trend on a short one.
    """
    valid_df = accidents.where("start_time IS NOT NULL AND state IS NOT NULL")
    counts = materialize(
        valid_df.groupBy("state", to_date("start_time").alias("date")).agg(
            count("*").alias("actual")
        ),
        last=F.max("date").cast("string"),
    )
    empty_df = counts.frame.limit(0).withColumn("forecast", lit(0.0))
    if not counts.rows:
        return empty_df
    test_start = date.fromisoformat(counts.metrics["last"]) - timedelta(
        FORECAST_DAYS - 1
    )
    train_df = counts.frame.where(col("date") < lit(test_start))
    date_spine = train_df.agg(F.min("date").alias("first")).selectExpr(
        f"explode(sequence(first, DATE '{test_start - timedelta(1)}')) AS day",
        "0L AS actual",
    )
    filled_df = date_spine.union(train_df.select("date", "actual"))
    # Add a small pseudocount per day to keep the coefficients finite for a weekday with no accidents.
    history = materialize(
        filled_df.groupBy(col("day").alias("date")).agg(
            (F.sum("actual") + 1e-3).alias("label")
        )
    )
    if not history.rows:
        return empty_df
    estimator = GeneralizedLinearRegression(
        family="poisson", regParam=RIDGE_DAYS / history.rows**2, tol=1e-4
    )
    test_df = accidents.sparkSession.range(FORECAST_DAYS).selectExpr(
        f"date_add(DATE '{test_start}', int(id)) AS date"
    )
    predictions = estimator.fit(
        _with_calendar_features(history.frame, test_start)
    ).transform(_with_calendar_features(test_df, test_start))
    national_forecast = predictions.agg(collect_list(struct("date", "prediction")))
    shares = train_df.groupBy("state").agg(
        (F.sum("actual") / train_df.agg(F.sum("actual")).scalar()).alias("share")
    )
    forecasts = shares.withColumn("curve", national_forecast.scalar()).selectExpr(
        "state", "share", "inline(curve)"
    )
    return forecasts.join(counts.frame, ["state", "date"], "left").selectExpr(
        "state",
        "date",
        "coalesce(actual, 0) AS actual",
        "share * prediction AS forecast",
    )
