"""ML jobs. Predictions are written to ``<target>/predictions``, metrics to ``<target>/errors``."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from routeloom.operators import learning
from routeloom.scale.workspace import resolve_output_folder, store
from routeloom.sources.parquet import read_parquet_feed

log = logging.getLogger(__name__)


def predict_route_type(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Predict a type for every route number, including those missing from the lookup file."""
    predictions = learning.predict_route_type(read_parquet_feed(spark, data_dir))
    return _log_metrics(
        predictions,
        learning.route_type_errors,
        resolve_output_folder(spark, target, "route_types"),
    )


def predict_trip_duration(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Predict every trip's duration, for imputing missing times and validating existing ones."""
    predictions = learning.predict_trip_duration(read_parquet_feed(spark, data_dir))
    return _log_metrics(
        predictions,
        learning.trip_duration_errors,
        resolve_output_folder(spark, target, "durations"),
    )


def cluster_route_schedules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster routes into four groups by the time-of-day distribution of their trips."""
    return learning.cluster_route_schedules(read_parquet_feed(spark, data_dir))


def _log_metrics(
    predictions: DataFrame, evaluate: Callable[[DataFrame], DataFrame], target: str
) -> DataFrame:
    stored = store(predictions, f"{target}/predictions")
    log.info(
        "held-out errors: %s",
        store(evaluate(stored), f"{target}/errors").first().asDict(),
    )
    return stored
