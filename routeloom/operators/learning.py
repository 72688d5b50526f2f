"""Spark MLlib models that impute missing feed values and cluster routes.

Predictions are out-of-fold: rows are assigned to folds by a hash of their id, and each fold is
scored by a model trained on the others. No row is scored by a model trained on its label, so the
predictions also provide a cross-validated error estimate.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeloom.functions.columns import filled
from routeloom.functions.times import HOURS_PER_DAY, SECONDS_PER_HOUR, hour_of_day
from routeloom.model import Feed
from routeloom.operators.calls import get_route_trip_pairs, trip_summaries
from routeloom.scale.batches import run_concurrently, union_all
from routeloom.scale.skew import salted_join
from routeloom.scale.workspace import materialize, materialize_measured

NUM_FOLDS = 3

# Route type class labels. The first is the default prediction when there is no training data.
ROUTE_TYPES = ("regular", "brt", "frescao", "distrital")

# Number of feature hash buckets, which bounds the size of each route number's feature set.
MAX_FEATURE_VALUES = 4096

# Number of one-hot hash buckets for route type codes. Feeds use only a few distinct codes.
MAX_TYPE_CODES = 16

# Longer trip durations are treated as data errors.
MAX_TRIP_SECONDS = 6 * SECONDS_PER_HOUR

# Shrinkage prior: a route's mean residual gets 50% weight at this many training trips.
PACE_PRIOR_TRIPS = 1


def predict_route_type(feed: Feed) -> DataFrame:
    """Return each route number's ``predicted_type`` and, if unambiguous, its ``known_type``.

    Labels come from the ``itinerario`` file. The naive Bayes classifier uses fares, type codes,
    speed and stop spacing as features.
    """
    route_features = (
        _extract_route_features(feed)
        .groupBy("numero_linha")
        .agg(
            F.collect_set(F.pmod(F.xxhash64("clue"), MAX_FEATURE_VALUES)).alias("clues")
        )
    )
    dataset = route_features.join(_get_route_type_labels(feed), "numero_linha", "left")

    def fit_and_predict(
        train_df: DataFrame, test_df: DataFrame, classes: list[str]
    ) -> DataFrame:
        if len(classes) < 2:
            return test_df.withColumn(
                "predicted_type", F.lit((classes or ROUTE_TYPES)[0])
            )
        # Folds are fitted concurrently and transformers are not thread-safe, so create one per fold.
        hashing_tf = HashingTF(
            inputCol="clues", outputCol="features", numFeatures=MAX_FEATURE_VALUES
        )
        label = F.array_position(F.lit(classes), F.col("known_type")) - 1
        examples = hashing_tf.transform(
            train_df.withColumn("label", label.cast("double"))
        )
        scored = (
            NaiveBayes(smoothing=0.05)
            .fit(examples)
            .transform(hashing_tf.transform(test_df))
        )
        return scored.withColumn(
            "predicted_type", F.lit(classes)[F.col("prediction").cast("int")]
        )

    predictions = _cross_val_predict(
        dataset, "numero_linha", F.col("known_type"), fit_and_predict
    )
    return union_all(
        fold.select("numero_linha", "known_type", "predicted_type")
        for fold in predictions
    )


def route_type_errors(predictions: DataFrame) -> DataFrame:
    """Count labelled route numbers, model errors and majority-class baseline errors in one row."""
    error_count = F.count_if(F.col("known_type") != F.col("predicted_type"))
    class_counts = (
        predictions.where(filled("known_type"))
        .groupBy("known_type")
        .agg(F.count("*").alias("numbers"), error_count.alias("wrong"))
    )
    return class_counts.agg(
        F.sum("numbers").alias("labelled_numbers"),
        F.sum("wrong").alias("model_errors"),
        (F.sum("numbers") - F.max("numbers")).alias("commonest_type_errors"),
    ).fillna(0)


def predict_trip_duration(feed: Feed) -> DataFrame:
    """Return each trip's ``predicted_seconds`` and, if plausible, its ``scheduled_seconds``.

    Fits a log-linear model on distance, stop count, start hour and type code, then adjusts each
    prediction by the regularized mean residual of the route's training trips.
    """
    features = _build_trip_features()

    def fit_and_predict(
        train_df: DataFrame, test_df: DataFrame, classes: list[bool]
    ) -> DataFrame:
        if not classes:
            return test_df.withColumn("predicted_seconds", F.lit(0.0))
        examples = train_df.withColumns(
            {"features": features, "label": F.log1p("scheduled_seconds")}
        )
        model = LinearRegression(regParam=0.001, solver="normal").fit(examples)
        residual_sum = F.sum(F.col("label") - F.col("prediction"))
        route_offsets = (
            model.transform(examples)
            .groupBy("route_id")
            .agg((residual_sum / (F.count("*") + PACE_PRIOR_TRIPS)).alias("pace"))
        )
        scored = model.transform(test_df.withColumn("features", features)).drop(
            "features"
        )
        log_estimate = F.col("prediction") + F.coalesce("pace", F.lit(0.0))
        clamped = F.least(
            F.greatest(log_estimate, F.lit(0.0)), F.lit(math.log1p(MAX_TRIP_SECONDS))
        )
        with_offsets = salted_join(scored, route_offsets, "route_id", "left")
        return with_offsets.withColumn("predicted_seconds", F.expm1(clamped))

    is_labelled = F.when(filled("scheduled_seconds"), True)
    predictions = _cross_val_predict(
        _extract_trip_attributes(feed), "trip_id", is_labelled, fit_and_predict
    )
    return union_all(
        fold.select("trip_id", "scheduled_seconds", "predicted_seconds")
        for fold in predictions
    )


def trip_duration_errors(predictions: DataFrame) -> DataFrame:
    """Return one row with the labelled trip count and the MAE of the model and median baseline."""
    labelled = predictions.where(filled("scheduled_seconds"))
    scheduled = F.col("scheduled_seconds")
    return labelled.withColumn(
        "median", labelled.agg(F.median(scheduled)).scalar()
    ).agg(
        F.count("*").alias("timed_trips"),
        F.avg(F.abs(scheduled - F.col("predicted_seconds"))).alias(
            "model_error_seconds"
        ),
        F.avg(F.abs(scheduled - F.col("median"))).alias("median_error_seconds"),
    )


def cluster_route_schedules(
    feed: Feed, clusters: int = 4, min_trips: int = 5
) -> DataFrame:
    """Cluster routes with k-means on the hourly distribution of their trip start times."""
    start_times = trip_summaries(feed).select("trip_id", "first_departure").dropna()
    hourly_shares = _build_hourly_array(
        lambda is_hour: F.count_if(is_hour) / F.count("*")
    )
    profiles = (
        salted_join(get_route_trip_pairs(feed), start_times, "trip_id")
        .withColumn("start_hour", hour_of_day("first_departure"))
        .groupBy("route_id")
        .agg(
            F.count("*").alias("trip_count"),
            array_to_vector(hourly_shares).alias("features"),
        )
        .where(F.col("trip_count") >= min_trips)
    )
    profiles = materialize(profiles)
    # MLlib fails if k exceeds the number of distinct feature vectors.
    clusters = profiles.select("features").distinct().limit(clusters).count()
    if clusters > 1:
        kmeans = KMeans(
            k=clusters, predictionCol="cluster_id", maxIter=100, tol=1e-3, seed=1
        )
        clustered = kmeans.fit(profiles).transform(profiles)
    else:
        clustered = profiles.withColumn("cluster_id", F.lit(0))
    return clustered.select("route_id", "trip_count", "cluster_id")


def _cross_val_predict(
    df: DataFrame,
    key_col: str,
    label_class: Column,
    fit_and_predict: Callable[[DataFrame, DataFrame, list], DataFrame],
) -> list[DataFrame]:
    """Score each fold with a model trained on the labelled rows of the other folds.

    ``label_class`` is a low-cardinality column that is null for unlabelled rows.
    ``fit_and_predict`` receives the classes present in its training set, in ascending order.
    """
    with_folds = df.withColumn("fold", F.pmod(F.xxhash64(key_col), NUM_FOLDS))
    train_labels = [
        F.when(F.col("fold") != fold, label_class) for fold in range(NUM_FOLDS)
    ]
    with_folds, classes = materialize_measured(
        with_folds, F.array(*map(F.collect_set, train_labels))
    )

    def predict_fold(fold: int) -> DataFrame:
        train_df = with_folds.where(train_labels[fold].isNotNull())
        return fit_and_predict(
            train_df, with_folds.where(F.col("fold") == fold), sorted(classes[fold])
        )

    return list(
        run_concurrently(df.sparkSession, predict_fold, range(NUM_FOLDS)).values()
    )


def _build_hourly_array(expr_fn: Callable[[Column], Column]) -> Column:
    """Build an array by applying ``expr_fn`` to ``start_hour <=> hour`` for each hour of the day."""
    return F.array(
        *(
            expr_fn(F.col("start_hour").eqNullSafe(hour))
            for hour in range(HOURS_PER_DAY)
        )
    )


def _get_route_type_labels(feed: Feed) -> DataFrame:
    route_type = F.lower("tipo_rota")
    return (
        feed.itinerario.where(route_type.isin(*ROUTE_TYPES))
        .groupBy(F.col("servico").alias("numero_linha"))
        .agg(
            F.when(F.min(route_type) == F.max(route_type), F.min(route_type)).alias(
                "known_type"
            )
        )
    )


def _extract_route_features(feed: Feed) -> DataFrame:
    """Extract categorical features such as ``fare=F1``, at least one per route number."""
    prices = feed.fare_attributes.select("fare_id", "price")
    fare_features = salted_join(feed.fare_rules, prices, "fare_id", "left").select(
        "route_id", _explode_features(fare=F.col("fare_id"), price=F.col("price"))
    )
    metres = _valid_distance_metres()
    stop_count = F.col("listed_calls")
    metrics = {
        "speed": F.try_divide(metres, "duration"),
        "spacing": F.try_divide(metres, stop_count - 1),
        "calls": stop_count,
    }
    schedule_features = (
        salted_join(get_route_trip_pairs(feed), trip_summaries(feed), "trip_id")
        .groupBy("route_id")
        .agg(*(F.avg(F.log(value)).alias(name) for name, value in metrics.items()))
        .select(
            "route_id",
            _explode_features(**{name: F.floor(F.col(name) * 6) for name in metrics}),
        )
    )
    routes = feed.routes.withColumnRenamed("route_short_name", "numero_linha")
    routes = routes.where(filled("numero_linha"))
    route_numbers = routes.select("route_id", "numero_linha").distinct()
    features = (
        fare_features.union(schedule_features)
        .distinct()
        .join(route_numbers, "route_id")
        .drop("route_id")
    )
    return features.unionByName(
        routes.select("numero_linha", _explode_features(code=F.col("route_type")))
    )


def _explode_features(**features: Column) -> Column:
    tokens = (
        F.concat_ws("=", F.lit(name), value.cast("string"))
        for name, value in features.items()
    )
    return F.explode(F.array(*tokens)).alias("clue")


def _valid_distance_metres() -> Column:
    return F.when((F.col("metres") > 0) & (F.col("metres") < math.inf), F.col("metres"))


def _extract_trip_attributes(feed: Feed) -> DataFrame:
    """Return one row per trip. The only time-derived columns are the start hour and the label."""
    route_types = feed.routes.groupBy("route_id").agg(
        F.min("route_type").alias("route_type")
    )
    trip_routes = feed.trips.groupBy("trip_id").agg(F.min("route_id").alias("route_id"))
    trip_route_types = salted_join(trip_routes, route_types, "route_id", "left")
    trips = trip_summaries(feed).join(trip_route_types, "trip_id", "left")
    duration = F.col("duration")
    return trips.select(
        "trip_id",
        "route_id",
        "listed_calls",
        _valid_distance_metres().alias("metres"),
        F.pmod(F.xxhash64("route_type"), MAX_TYPE_CODES).alias("type_code"),
        hour_of_day("first_departure").alias("start_hour"),
        F.when(duration <= MAX_TRIP_SECONDS, duration).alias("scheduled_seconds"),
    )


def _build_trip_features() -> Column:
    """Build the feature vector. A stop-count interaction term compensates for missing distance."""
    missing_distance = F.isnull("metres").cast("double")
    log_stops = F.log("listed_calls")
    numeric_features = F.array(
        F.coalesce(F.log("metres"), F.lit(0.0)),
        log_stops,
        missing_distance,
        missing_distance * log_stops,
    )
    hour_one_hot = _build_hourly_array(lambda is_hour: is_hour.cast("double"))
    type_one_hot = F.array(
        *((F.col("type_code") == n).cast("double") for n in range(MAX_TYPE_CODES))
    )
    return array_to_vector(F.concat(numeric_features, hour_one_hot, type_one_hot))
