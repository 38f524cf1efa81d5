"""Patterns in speed: a citywide hourly forecast, and zones grouped by the shape of their day."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbtime.models.effects import EffectsModel, Term
from curbtime.models.evaluation import (
    Evaluation,
    TrainTestSplit,
    record_metrics,
    save_and_reload,
)
from curbtime.operators.gates import MPH_LIMIT
from curbtime.storage.scratch import checkpoint_reliably

_FORECAST_TERMS = (
    Term(("weekend", "hour"), 20),
    Term(("weekday", "hour"), 500),
    Term(("month_of_year",), 2000),
)

_DAY_PARTS = range(6)
_CLUSTERING_ATTEMPTS = 20
_CLUSTERING_ITERATIONS = 1000


def fit_speed_forecast(training: DataFrame) -> EffectsModel:
    """Learn the daily, weekly and seasonal pattern of trip speeds."""
    return EffectsModel.fit(training, {"mph": "avg_speed_mph"}, _FORECAST_TERMS)


def forecast_speed(model: EffectsModel, hours: DataFrame) -> DataFrame:
    """Add `forecast_mph` to rows of `pickup_date` and `pickup_hour`."""
    start = "CAST(pickup_date AS timestamp_ntz) + pickup_hour * INTERVAL '1' HOUR AS pickup_ts"
    return model.predict(hours.selectExpr("*", start)).selectExpr(
        *hours.columns, f"least(greatest(mph, 0), {MPH_LIMIT}) AS forecast_mph"
    )


def evaluate_speed_forecast(split: TrainTestSplit, path: str) -> Evaluation:
    """Fit, save at `path` and forecast each hour that has test trips, against the mean speed."""
    model = save_and_reload(fit_speed_forecast(split.training), path)
    hours = map(
        F.expr, ["date(pickup_ts) AS pickup_date", "hour(pickup_ts) AS pickup_hour"]
    )
    actual = split.test.groupBy(*hours).agg(
        F.expr("count(*) AS trips"),
        F.expr("double(sum(avg_speed_mph)) / count(*) AS actual_mph"),
    )
    scored = checkpoint_reliably(forecast_speed(model, actual))
    metrics = record_metrics(
        scored,
        path,
        test_trips="coalesce(sum(trips), 0)",
        mean_absolute_error="sum(trips * abs(actual_mph - forecast_mph)) / sum(trips)",
        baseline_error=f"sum(trips * abs(actual_mph - {model.means['mph']}D)) / sum(trips)",
    )
    return Evaluation(scored, metrics)


class Clustering(NamedTuple):
    """Each zone's `cluster_id` and `distance` from its centre, and each cluster's mean profile."""

    members: DataFrame
    centres: DataFrame


def _compute_speed_profiles(trips: DataFrame, min_trips: int) -> DataFrame:
    """Per pickup zone, the mean speeds of the six parts of the day over its overall mean speed.

    A zone whose speeds all round to zero has a flat profile.
    """
    means = ", ".join(
        f"max(IF(day_part = {part}, double(total) / trips, NULL))"
        for part in _DAY_PARTS
    )
    # Equal shapes must not count as different through floating-point noise.
    profile = (
        "transform(means, mean -> round(coalesce(try_divide(mean, overall), 1), 12))"
    )
    return (
        trips.groupBy("pu_location_id", F.expr("hour(pickup_ts) DIV 4 AS day_part"))
        .agg(F.expr("count(*) AS trips"), F.expr("sum(avg_speed_mph) AS total"))
        .groupBy("pu_location_id")
        .agg(
            F.expr("sum(trips) AS trips"),
            F.expr("count(*) AS day_parts"),
            F.expr(f"array({means}) AS means"),
            F.expr("double(sum(total)) / sum(trips) AS overall"),
        )
        .filter(f"trips >= {min_trips} AND day_parts = {len(_DAY_PARTS)}")
        .selectExpr("pu_location_id", "trips", f"{profile} AS profile")
    )


def _assign_clusters(profiles: DataFrame, clusters: int, seed: int) -> DataFrame:
    """Run k-means to a fixed point, starting afresh if it ends with an empty cluster."""
    clusters = min(clusters, profiles.select("profile").distinct().count())
    if clusters < 2:
        return profiles.selectExpr("*", "0 AS prediction")
    features = profiles.withColumn("features", array_to_vector("profile"))
    for attempt in range(_CLUSTERING_ATTEMPTS):
        means = KMeans(
            k=clusters, seed=seed + attempt, tol=0, maxIter=_CLUSTERING_ITERATIONS
        )
        model = means.fit(features)
        if sum(size > 0 for size in model.summary.clusterSizes) == clusters:
            return model.transform(features)
    raise RuntimeError(f"k-means found no {clusters} non-empty clusters")


def cluster_zones_by_speed(
    trips: DataFrame, clusters: int = 4, min_trips: int = 100, seed: int = 0
) -> Clustering:
    """Group pickup zones by when in the day they are congested, whatever their overall speed.

    A zone takes part if it has `min_trips` and a trip in every four-hour block. A cluster is named
    after its least location id.
    """
    # At most 265 rows; in one fixed order, the random start is the same on any cluster.
    profiles = _compute_speed_profiles(trips, min_trips).repartition(1)
    profiles = profiles.sortWithinPartitions("pu_location_id")
    cluster = "OVER (PARTITION BY prediction)"
    centre = ", ".join(f"avg(profile[{part}]) {cluster}" for part in _DAY_PARTS)
    squares = " + ".join(
        f"pow(profile[{part}] - centre[{part}], 2)" for part in _DAY_PARTS
    )
    zones = _assign_clusters(checkpoint_reliably(profiles), clusters, seed).selectExpr(
        "*",
        f"min(pu_location_id) {cluster} AS cluster_id",
        f"array({centre}) AS centre",
    )
    return Clustering(
        zones.selectExpr(
            "pu_location_id", "trips", "cluster_id", f"sqrt({squares}) AS distance"
        ),
        zones.groupBy("cluster_id").agg(
            F.expr("count(*) AS zones"), F.expr("first(centre) AS mean_profile")
        ),
    )
