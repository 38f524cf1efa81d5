"""Test the boundary conditions of each analysis against hand-calculated results."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from curbtime.operators import (
    congestion,
    fares,
    lateness,
    loads,
    network,
    profiling,
    trends,
)
from curbtime.schemas import LOAD_REQUESTS, REGISTRY
from curbtime.session import create_local_df
from tests.builders import (
    FEBRUARY,
    JANUARY,
    MARCH,
    MORNING,
    make_raw_df,
    make_trip,
    make_trips_df,
    values,
    make_zones_df,
)


def build_ten_minute_medians(spark):
    rows = [make_trip(10, route=(zone, 2)) for zone in (1, 2, 3)]
    return lateness.route_medians(make_trips_df(spark, rows), min_trips=1)


def evaluate_lateness(spark, rows):
    return lateness.flag_late_trips(
        make_trips_df(spark, rows), build_ten_minute_medians(spark)
    )


def make_trips_with_late_count(late_count, total_count, pickup, zone=1):
    return [
        make_trip(20 if i < late_count else 10, 1.0, (zone, 2), pickup)
        for i in range(total_count)
    ]


def mid_month_datetime(month):
    return datetime(2024, month, 15)


def test_disruption_requires_20_trips_and_late_share_above_150_percent_of_baseline(
    spark,
):
    trips_by_zone = {
        1: make_trips_with_late_count(6, 20, MORNING, 1),
        2: make_trips_with_late_count(7, 20, MORNING, 2),
        3: make_trips_with_late_count(19, 19, MORNING, 3),
    }
    rows = [row for zone_trips in trips_by_zone.values() for row in zone_trips]
    for zone in trips_by_zone:
        rows += make_trips_with_late_count(
            1, 5, MORNING - timedelta(28), zone
        ) + make_trips_with_late_count(5, 5, MORNING - timedelta(29), zone)
    zones_df = (
        make_zones_df(spark, {1: "A", 2: "B", 3: "C"})
        .drop("borough")
        .selectExpr("*", "zone AS borough")
    )
    result_df = network.disruption_days(
        evaluate_lateness(spark, rows), zones_df
    ).filter("pickup_date = '2024-01-15'")
    assert sorted(values(result_df, "borough", "baseline_share", "disrupted")) == [
        ("A", 0.2, False),
        ("B", 0.2, True),
        ("C", 0.2, False),
    ]


def test_in_progress_interval_includes_pickup_and_excludes_dropoff(spark):
    rows = [make_trip(15, 5.0), make_trip(30, 5.0, (9, 9))]
    rows += [
        make_trip(15, 7.5, pickup=MORNING + timedelta(minutes=offset))
        for offset in (2.49, 2.5)
    ]
    result_df = network.trips_in_progress(
        make_trips_df(spark, rows), build_ten_minute_medians(spark)
    )
    rounded_df = result_df.selectExpr("*", "round(avg_speed_mph, 2) AS mph")
    assert sorted(values(rounded_df, "mark_ts", "in_progress", "mph", "overdue")) == [
        ("2024-01-15 08:00:00", 2, 15.0, 0),
        ("2024-01-15 08:15:00", 3, 23.33, 1),
    ]


def test_lookback_window_includes_dropoffs_at_pickup_and_under_one_hour_before(spark):
    def make_trip_ending(minutes_before, duration, zone=1):
        return make_trip(
            duration,
            1.0,
            (zone, 2),
            MORNING - timedelta(minutes=minutes_before + duration),
        )

    rows = [
        make_trip(11),
        make_trip_ending(0, 20),
        make_trip_ending(59.999, 10),
        make_trip_ending(60, 30),
        make_trip_ending(-1, 30),
        make_trip_ending(5, 30, 2),
    ]
    result_df = congestion.congestion_at_pickup(evaluate_lateness(spark, rows))
    columns = ["recent_trips", "recent_late_trips", "slowdown", "expected_min"]
    assert values(result_df.filter("duration_min = 11"), *columns) == [
        (2, 1, 1.5, 15.0)
    ]
    assert values(result_df.filter("pu_location_id = 2"), *columns) == [
        (0, 0, None, 10.0)
    ]


@pytest.mark.parametrize("minutes", [60, 2_000])
def test_lookback_window_spans_midnight_and_counts_duplicates(spark, minutes):
    midnights = datetime(1969, 12, 31), datetime(2024, 3, 10), datetime(2024, 3, 11)
    intervals = [
        (midnight + timedelta(minutes=offset), duration)
        for midnight in midnights
        for offset in range(-150, 160, 10)
        for duration in (10, 10, 200)
    ]

    def count_recent_trips(pickup):
        ages = [
            (pickup - start - timedelta(minutes=duration), duration)
            for start, duration in intervals
        ]
        recent_durations = [
            duration
            for age, duration in ages
            if timedelta() <= age < timedelta(minutes=minutes)
        ]
        return str(pickup), len(recent_durations), recent_durations.count(200)

    rows = [make_trip(duration, pickup=pickup) for pickup, duration in intervals]
    result_df = congestion.congestion_at_pickup(evaluate_lateness(spark, rows), minutes)
    counts = values(result_df, "pickup_ts", "recent_trips", "recent_late_trips")
    assert sorted(counts) == sorted(
        count_recent_trips(pickup) for pickup, _ in intervals
    )


def test_streak_ends_at_exactly_25_percent_late_or_missing_month(spark):
    late_counts_by_month = {1: 3, 2: 3, 3: 2, 4: 3, 6: 3, 7: 8, 8: 4}
    rows = [
        row
        for month, late_count in late_counts_by_month.items()
        for row in make_trips_with_late_count(late_count, 8, mid_month_datetime(month))
    ]
    streaks_df = trends.chronic_route_streaks(evaluate_lateness(spark, rows))
    assert sorted(values(streaks_df, *streaks_df.columns[2:])) == [
        ("2024-01-01", "2024-02-01", 2, 16, 6),
        ("2024-06-01", "2024-08-01", 3, 24, 15),
    ]


def test_ties_share_rank_and_rank_change_is_null_after_missing_month(spark):
    rows = (
        make_trips_with_late_count(1, 3, mid_month_datetime(1), 1)
        + make_trips_with_late_count(2, 6, mid_month_datetime(1), 2)
        + make_trips_with_late_count(0, 1, mid_month_datetime(1), 3)
    )
    rows += (
        make_trips_with_late_count(0, 1, mid_month_datetime(2), 1)
        + make_trips_with_late_count(1, 1, mid_month_datetime(2), 3)
        + make_trips_with_late_count(1, 1, mid_month_datetime(3), 2)
    )
    ranks_df = trends.monthly_route_ranks(evaluate_lateness(spark, rows)).orderBy(
        "month", "pu_location_id"
    )
    assert values(ranks_df, "month_rank", "rank_change") == [
        *[(1, None), (1, None), (2, None)],
        *[(2, -1), (1, 1), (1, None)],
    ]


def test_baseline_requires_30_trips_in_previous_three_calendar_months(spark):
    rows = [make_trip(10, pickup=mid_month_datetime(1))] * 15 + [
        make_trip(22, pickup=mid_month_datetime(2))
    ] * 15
    rows += [
        make_trip(minutes, pickup=mid_month_datetime(month))
        for month in (4, 5)
        for minutes in (20, 20.01)
    ]
    result_df = trends.trailing_baseline_lateness(make_trips_df(spark, rows))
    assert values(result_df, *result_df.columns[2:]) == [
        ("2024-04-01", 30, "16.000", 2, 1, 0.5)
    ]


def test_duration_shift_reports_smallest_duration_with_max_shift(spark):
    rows = [
        make_trip(10),
        make_trip(30),
        make_trip(20, source_file=MARCH),
        make_trip(40, source_file=MARCH),
    ]
    result_df = profiling.duration_shift_between_files(make_trips_df(spark, rows))
    assert sorted(values(result_df, *result_df.columns)) == [
        (JANUARY, None, 2, None, None),
        (MARCH, JANUARY, 2, 0.5, "10.00"),
    ]


def test_reversal_matches_one_trip_with_exactly_opposite_total(spark):
    rows = [make_trip()] * 3 + [make_trip(total_amount=-13.5, source_file=MARCH)] * 2
    rows += [
        make_trip(vendor_id=None, total_amount=amount)
        for amount in (1.005, -1.005, -1.005)
    ]
    rows += [make_trip(11, total_amount=2.001), make_trip(11, total_amount=-2.0)]
    rows += [make_trip(pickup=mid_month_datetime(6), total_amount=-9.0)]
    result_df = fares.reversed_fares(make_raw_df(spark, rows))
    assert values(result_df, *result_df.columns) == [
        ("2024-01-01", 5, 3, "43.51", "15.50")
    ]


def test_charges_are_rounded_to_cents_before_reconciliation(spark):
    rows = [
        make_trip(fare_amount=1.005, total_amount=total)
        for total in (1.01, 1.0, 1.5, 1e8, None)
    ]
    rows += [make_trip(fare_amount=float("nan"), extra=2.0, total_amount=2.0)]
    result_df = fares.fare_reconciliation(make_raw_df(spark, rows))
    assert values(result_df, *result_df.columns[2:]) == [(4, 1, 1, "0.48", "0.49")]


def test_slow_hour_streak_ends_at_midnight_and_ties_break_by_earliest_start(spark):
    rows = [(hour, "Town", None, 5 - hour % 4) for hour in (0, 1, 7, 8, 22, 23)]
    schema = "pickup_hour int, borough string, zone string, slowness_rank int"
    result_df = network.persistent_slow_zones(create_local_df(spark, rows, schema))
    assert result_df.collect() == [("Town", None, 6, 2, 2, 0)]


def test_load_requests_are_planned_independently(spark):
    requests = [
        ("2024-01", False),
        ("2024-01", True),
        ("2024-02", False),
        ("2024-03", True),
        ("2024-01 ", False),
    ]
    registry_rows = [
        (JANUARY, "completed", 2, MORNING, None),
        (MARCH, "failed", None, MORNING, None),
    ]
    plan_df = loads.load_plan(
        create_local_df(
            spark,
            [(n, 1, *request) for n, request in enumerate(requests)],
            LOAD_REQUESTS.ddl,
        ),
        create_local_df(spark, registry_rows, REGISTRY.ddl),
        create_local_df(spark, [(JANUARY,), (FEBRUARY,)], "source_file string"),
        make_raw_df(spark, [make_trip(), make_trip(), make_trip(source_file=MARCH)]),
        make_raw_df(spark, [make_trip()] * 3),
    )
    assert values(plan_df.orderBy("request_id"), *plan_df.columns[2:]) == [
        ("completed", "skip", 0, 0),
        ("completed", "reload", 2, 3),
        (None, "load", 0, 0),
        ("failed", "missing", 0, 0),
        (None, "missing", 0, 0),
    ]
