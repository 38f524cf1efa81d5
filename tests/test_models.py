"""Evaluate models on held-out files against simple baselines."""

from __future__ import annotations

import json
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from curbtime.functions.filenames import monthly_file_name
from curbtime.models import durations, late_risk, speeds
from curbtime.models.anomalies import AnomalyModel
from curbtime.models.effects import EffectsModel, Term
from curbtime.models.evaluation import TrainTestSplit, hold_out_latest_files
from curbtime.plans.definitions import TRIPS_SQL
from curbtime.schemas import ROUTE_KEYS
from curbtime.sources.tables import Tables
from tests.builders import MORNING, make_raw_df, make_trip, make_trips_df, values
from tests.comparison import run_sql
from tests.datasets import write_synthetic_city


@pytest.fixture(scope="module", params=["sample tables", "toy city"])
def folder(request, small_tables, tmp_path_factory):
    if request.param == "toy city":
        return write_synthetic_city(tmp_path_factory.mktemp("city"))
    return small_tables


@pytest.fixture(scope="module")
def split(spark, folder):
    tables = Tables(spark, folder)
    return hold_out_latest_files(tables.trips("source_file"), tables.raw())


@pytest.fixture(scope="module")
def known(folder):
    """Return the reference train/test split as pandas DataFrames, computed without Spark."""
    query = f"""WITH {TRIPS_SQL} SELECT source_file, pu_location_id, do_location_id, pickup_hour,
                duration / 100 AS minutes, speed / 100 AS mph FROM trips"""
    trips_pdf = run_sql(query, folder).to_pandas()
    is_test = trips_pdf.source_file.isin(sorted(trips_pdf.source_file.unique())[-3:])
    return TrainTestSplit(trips_pdf[~is_test], trips_pdf[is_test])


def test_effects_model_shrinks_small_groups_after_save_and_load(spark, tmp_path):
    training_df = make_trips_df(
        spark, [make_trip(10)] * 9 + [make_trip(30, route=(5, 2))]
    )
    model = EffectsModel.fit(
        training_df, {"minutes": "duration_min"}, [Term(("origin",), 1)]
    )
    model.save(str(tmp_path))
    test_df = make_trips_df(
        spark, [make_trip(route=(origin, 2)) for origin in (1, 5, 200)]
    )
    predictions_df = (
        EffectsModel.load(spark, str(tmp_path))
        .predict(test_df)
        .orderBy("pu_location_id")
    )
    assert values(predictions_df, "minutes") == pytest.approx(
        [12 - 2 * 9 / 10, 12 + 18 / 2, 12]
    )


def test_latest_files_are_held_out_even_without_clean_trips(spark):
    def get_split_durations(minutes_by_month):
        rows = [
            make_trip(minutes, source_file=monthly_file_name(f"2024-0{month}"))
            for month, minutes in enumerate(minutes_by_month, start=1)
        ]
        split_dfs = hold_out_latest_files(
            make_trips_df(spark, rows), make_raw_df(spark, rows)
        )
        return [values(df, "duration_min") for df in split_dfs]

    assert get_split_durations([1, 2, 3, 4, 0]) == [["1.00", "2.00"], ["3.00", "4.00"]]
    assert get_split_durations([0, 2, 3, 4]) == [[], []]


def test_duration_model_beats_global_median_baseline(split, known, tmp_path):
    predictions_df, metrics = durations.evaluate_duration(split, str(tmp_path))
    scored_pdf = predictions_df.toPandas()
    mae = (
        (scored_pdf.duration_min.astype(float) - scored_pdf.predicted_min).abs().mean()
    )
    baseline_mae = (known.test.minutes - known.training.minutes.median()).abs().mean()
    assert mae <= 0.75 * baseline_mae
    assert metrics == pytest.approx(
        {
            "test_trips": len(known.test),
            "mean_absolute_error": mae,
            "baseline_error": baseline_mae,
        }
    )
    assert json.loads((tmp_path / "metrics.json").read_text()) == metrics


@pytest.mark.parametrize(
    "fit, predict",
    [
        (durations.fit_duration, durations.predict_duration),
        (durations.fit_time_budget, durations.predict_time_budget),
    ],
)
def test_predictions_handle_unseen_locations_without_target_leakage(
    spark, fit, predict
):
    model = fit(
        make_trips_df(
            spark, [make_trip(10), make_trip(240, 0.001, (7, 7)), make_trip(0)]
        )
    )
    unseen_features = {
        "route": (200, 201),
        "pickup": datetime(2037, 6, 1, 3),
        "miles": 30.0,
    }
    test_df = make_trips_df(
        spark,
        [
            make_trip(30, **unseen_features),
            make_trip(200, fare_amount=None, **unseen_features),
        ],
    )
    first, second = (row[-1] for row in predict(model, test_df).collect())
    assert 1 <= first == second <= 240


def test_time_budgets_cover_about_90_percent_of_trips(split, known, tmp_path):
    def pinball_loss(minutes, budget):
        return np.where(
            minutes > budget, 0.9 * (minutes - budget), 0.1 * (budget - minutes)
        ).mean()

    predictions_df, metrics = durations.evaluate_time_budget(split, str(tmp_path))
    scored_pdf = predictions_df.toPandas()
    minutes = scored_pdf.duration_min.astype(float)
    assert 0.85 <= metrics["coverage"] <= 0.95
    assert metrics["mean_loss"] <= 0.85 * metrics["baseline_loss"]
    assert metrics == pytest.approx(
        {
            "test_trips": len(known.test),
            "coverage": (minutes <= scored_pdf.budget_min).mean(),
            "mean_loss": pinball_loss(minutes, scored_pdf.budget_min),
            "baseline_loss": pinball_loss(
                minutes, known.training.minutes.quantile(0.9)
            ),
        }
    )


def test_sparse_route_model_covers_all_low_volume_pairs_and_beats_median_baseline(
    split, known, tmp_path
):
    predictions_df, metrics = durations.evaluate_sparse_routes(split, str(tmp_path))
    estimates_pdf = predictions_df.toPandas()
    trip_counts = known.training.groupby(ROUTE_KEYS).size()
    num_locations = len(np.unique(known.training[ROUTE_KEYS]))
    assert len(estimates_pdf) == num_locations**2 - (trip_counts >= 200).sum()
    assert not estimates_pdf.duplicated(ROUTE_KEYS).any()
    assert estimates_pdf.training_trips.sum() == trip_counts[trip_counts < 200].sum()
    assert estimates_pdf.estimated_min.between(1, 240).all()
    scored_pdf = known.test.merge(estimates_pdf)
    mae = (scored_pdf.minutes - scored_pdf.estimated_min).abs().mean()
    assert mae == pytest.approx(metrics["mean_absolute_error"])
    assert (
        mae
        <= 0.85 * (scored_pdf.minutes - known.training.minutes.median()).abs().mean()
    )


def test_late_risk_ranks_late_trips_higher_and_is_calibrated(split, known, tmp_path):
    predictions_df, metrics = late_risk.evaluate_late_risk(split, str(tmp_path))
    scored_pdf = predictions_df.toPandas()
    route_stats_pdf = (
        known.training.groupby(ROUTE_KEYS)
        .minutes.agg(["median", "size"])
        .query("size >= 200")
    )
    eligible_pdf = known.test.merge(route_stats_pdf.reset_index())
    late_count = (
        np.round(eligible_pdf.minutes - 1.25 * eligible_pdf["median"], 6) > 0
    ).sum()
    assert (len(scored_pdf), scored_pdf.is_late.sum()) == (
        len(eligible_pdf),
        late_count,
    )
    rank_sum = scored_pdf.late_probability.rank()[scored_pdf.is_late].sum()
    auc = (rank_sum - late_count * (late_count + 1) / 2) / (
        late_count * (len(scored_pdf) - late_count)
    )
    assert metrics["area_under_curve"] == pytest.approx(auc) and auc >= 0.6
    assert scored_pdf.late_probability.mean() == pytest.approx(
        scored_pdf.is_late.mean(), abs=0.1
    )
    assert scored_pdf.late_probability.between(0, 1).all()


def test_speed_forecast_beats_global_mean_baseline(split, known, tmp_path):
    predictions_df, metrics = speeds.evaluate_speed_forecast(split, str(tmp_path))
    hourly_pdf = predictions_df.toPandas()
    mae, baseline_mae = (
        np.average((hourly_pdf.actual_mph - forecast).abs(), weights=hourly_pdf.trips)
        for forecast in (hourly_pdf.forecast_mph, known.training.mph.mean())
    )
    assert mae < baseline_mae and hourly_pdf.forecast_mph.between(0, 90).all()
    assert metrics == pytest.approx(
        {
            "test_trips": len(known.test),
            "mean_absolute_error": mae,
            "baseline_error": baseline_mae,
        }
    )


def test_each_zone_is_assigned_to_nearest_centroid(spark, folder, known):
    trips_pdf = pd.concat(known)
    speeds_by_zone = trips_pdf.groupby("pu_location_id").mph
    profiles_pdf = trips_pdf.pivot_table(
        "mph", "pu_location_id", trips_pdf.pickup_hour // 4
    )
    profiles_pdf = profiles_pdf.div(speeds_by_zone.mean(), axis=0)
    profiles_pdf = profiles_pdf[speeds_by_zone.size() >= 100].dropna()

    clustering = speeds.cluster_zones_by_speed(Tables(spark, folder).trips())
    members_pdf = clustering.members.toPandas().set_index("pu_location_id").sort_index()
    assert list(members_pdf.index) == list(profiles_pdf.index)
    centroids_pdf = profiles_pdf.groupby(members_pdf.cluster_id).mean()
    min_location_ids = (
        members_pdf.reset_index().groupby("cluster_id").pu_location_id.min()
    )
    assert list(centroids_pdf.index) == list(min_location_ids)
    distances = np.linalg.norm(
        profiles_pdf.to_numpy()[:, None] - centroids_pdf.to_numpy(), axis=2
    )
    assert members_pdf.distance.to_numpy() == pytest.approx(distances.min(axis=1))
    actual_centroids = values(clustering.centres.orderBy("cluster_id"), "mean_profile")
    assert len(actual_centroids) == 4 and np.array(actual_centroids) == pytest.approx(
        centroids_pdf.to_numpy()
    )


@pytest.mark.parametrize("shapes", [1, 2, 4])
def test_zones_with_same_normalized_speed_profile_share_a_cluster(spark, shapes):
    rows = [
        make_trip(
            60,
            zone * (1 + (hour_bucket == zone % shapes)),
            (zone, 1),
            MORNING.replace(hour=4 * hour_bucket),
        )
        for zone in range(1, 9)
        for hour_bucket in range(6)
    ]
    trips_df = make_trips_df(spark, rows + [make_trip(route=(9, 1))] * 6)
    members_df = speeds.cluster_zones_by_speed(trips_df, min_trips=6).members.orderBy(
        "pu_location_id"
    )
    assert values(members_df, "cluster_id") == [zone % shapes + 1 for zone in range(8)]


def test_anomalies_are_detected_and_attributed_to_correct_feature(spark, tmp_path):
    def make_metered_trip(miles, pace=4.0, rate=3.0, **overrides):
        return make_trip(
            miles * pace, miles, **{"fare_amount": miles * rate, **overrides}
        )

    noise = np.random.default_rng(4).uniform(-1, 1, (2000, 3))
    rows = [make_metered_trip(5 + a, 4 + 0.5 * b, 3 + 0.1 * c) for a, b, c in noise]
    # Add synthetic anomalies, using source_file to label the expected cause.
    rows += [
        make_metered_trip(40, source_file="distance"),
        make_metered_trip(5, pace=30, source_file="duration"),
        make_metered_trip(5, rate=0, source_file="fare"),
        make_metered_trip(5, fare_amount=None),
    ]
    trips_df = make_trips_df(spark, rows)
    AnomalyModel.fit(trips_df).save(str(tmp_path))
    scores_pdf = AnomalyModel.load(spark, str(tmp_path)).score(trips_df).toPandas()
    assert len(scores_pdf) == len(rows) and scores_pdf.anomaly_score.notna().all()
    flagged_pdf = scores_pdf[scores_pdf.is_anomalous]
    assert sorted(zip(flagged_pdf.source_file, flagged_pdf.main_cause)) == [
        (cause, cause) for cause in ("distance", "duration", "fare")
    ]


def test_anomalies_injected_across_routes_are_detected_with_few_false_positives(
    spark, small_tables
):
    trips_df = Tables(spark, small_tables).trips("fare_amount", "source_file")
    # Inject synthetic meter faults: scale the fare by 0.05 or 20 for about 1 in 300 trips.
    bucket_expr = "pmod(xxhash64(pickup_ts), 600)"
    injected_df = trips_df.withColumns(
        {
            "source_file": F.expr(
                f"IF({bucket_expr} < 2 AND fare_amount > 5, 'planted', 'real')"
            ),
            "fare_amount": F.expr(
                f"fare_amount * CASE {bucket_expr} WHEN 0 THEN 20 WHEN 1 THEN 0.05 ELSE 1 END"
            ),
        }
    )
    scores_pdf = AnomalyModel.fit(injected_df).score(injected_df).toPandas()
    anomaly_rates = scores_pdf.groupby("source_file").is_anomalous.mean()
    assert (
        scores_pdf[scores_pdf.source_file == "planted"].groupby(ROUTE_KEYS).ngroups
        >= 50
    )
    assert anomaly_rates["planted"] >= 0.9 and anomaly_rates["real"] <= 0.02
