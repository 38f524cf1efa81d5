"""Jobs that fit a model, save it in `workspace` and score with the saved model.

Predictive models hold out the three latest files as the test set and train on the rest. Their
evaluation metrics are logged and saved alongside the model as `metrics.json`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbtime.models import durations, late_risk, speeds
from curbtime.models.anomalies import AnomalyModel
from curbtime.models.evaluation import TrainTestSplit, hold_out_latest_files
from curbtime.sources.history import open_history
from curbtime.storage.scratch import new_workspace
from curbtime.storage.tables import write_new_tables


def _train_test_split(spark: SparkSession, folder: str) -> TrainTestSplit:
    tables = open_history(spark, folder)
    return hold_out_latest_files(tables.trips("source_file"), tables.raw())


def duration_model(spark: SparkSession, folder: str, workspace: str = "") -> DataFrame:
    """Predict each test trip's duration from its zones, distance and pickup time."""
    path = workspace or new_workspace(spark, "duration-model")
    return durations.evaluate_duration(
        _train_test_split(spark, folder), path
    ).predictions


def time_budget_model(
    spark: SparkSession, folder: str, workspace: str = ""
) -> DataFrame:
    """Predict each test trip's time budget: its 90th percentile duration in minutes."""
    path = workspace or new_workspace(spark, "time-budget-model")
    return durations.evaluate_time_budget(
        _train_test_split(spark, folder), path
    ).predictions


def thin_route_estimates(
    spark: SparkSession, folder: str, workspace: str = ""
) -> DataFrame:
    """Estimate a typical duration for each location pair with too few trips for its own median."""
    path = workspace or new_workspace(spark, "thin-route-model")
    return durations.evaluate_sparse_routes(
        _train_test_split(spark, folder), path
    ).predictions


def late_risk_model(spark: SparkSession, folder: str, workspace: str = "") -> DataFrame:
    """Predict the lateness probability of each test trip on a route from data known at pickup."""
    path = workspace or new_workspace(spark, "late-risk-model")
    return late_risk.evaluate_late_risk(
        _train_test_split(spark, folder), path
    ).predictions


def hourly_speed_forecast(
    spark: SparkSession, folder: str, workspace: str = ""
) -> DataFrame:
    """Return the actual and forecast citywide speed for each hour of the test months."""
    path = workspace or new_workspace(spark, "speed-forecast")
    return speeds.evaluate_speed_forecast(
        _train_test_split(spark, folder), path
    ).predictions


def zone_speed_clusters(
    spark: SparkSession, folder: str, workspace: str = ""
) -> DataFrame:
    """Assign pickup zones to four clusters by daily congestion profile and save the centroids."""
    path = workspace or new_workspace(spark, "zone-clusters")
    assignments, centroids = speeds.cluster_zones_by_speed(
        open_history(spark, folder).trips()
    )
    return write_new_tables(
        spark, {"members": assignments, "centres": centroids}, path
    )["members"]


def trip_anomaly_scores(
    spark: SparkSession, folder: str, workspace: str = ""
) -> DataFrame:
    """Compute an anomaly score for each clean trip from its distance, duration and fare."""
    path = workspace or new_workspace(spark, "anomaly-model")
    trips = open_history(spark, folder).trips("source_file", "fare_amount")
    AnomalyModel.fit(trips).save(path)
    return AnomalyModel.load(spark, path).score(trips)
