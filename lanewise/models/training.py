"""Shared helpers for model training and scoring."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame


def train_and_save(
    df: DataFrame,
    input_cols: Sequence[str],
    estimator: Estimator,
    path: str,
    features: int,
) -> None:
    """Fit ``estimator`` on ``input_cols`` and save the model to ``path``.

    The inputs are hashed into ``features`` buckets. This bounds the model size regardless of cardinality,
    and lets the model score null and unseen values.
    """
    hasher = FeatureHasher(
        inputCols=list(input_cols), outputCol="features", numFeatures=features
    )
    Pipeline(stages=[hasher, estimator]).fit(df).write().overwrite().save(path)


def score(df: DataFrame, path: str) -> DataFrame:
    """Load the model saved at ``path`` and add its predictions to ``df``."""
    return PipelineModel.load(path).transform(df)
