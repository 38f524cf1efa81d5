"""Test reports and analyses on inputs small enough to verify by hand."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import numpy as np
import pytest

from curbtime.operators import (
    duplicates,
    histograms,
    lateness,
    profiling,
    reports,
    routes,
    sieve,
    trends,
)
from curbtime.session import create_local_df
from tests.builders import (
    FEBRUARY,
    JANUARY,
    MARCH,
    make_raw_df,
    make_trip,
    make_trips_df,
    values,
    make_zones_df,
)


def test_daily_mean_weights_hours_equally(spark):
    rows = [make_trip(10)] * 3 + [make_trip(20, pickup=datetime(2024, 1, 16, 9))]
    profile_df = reports.hourly_profile(make_trips_df(spark, rows))
    assert values(
        profile_df, "pickup_hour", "trips", "avg_duration_min", "delta_vs_daily_avg"
    ) == [
        (8, 3, "10.00", "-5.00"),
        (9, 1, "20.00", "5.00"),
    ]


def test_avg_speed_is_mean_of_per_trip_speeds(spark):
    profile_df = reports.hourly_profile(
        make_trips_df(spark, [make_trip(6, 3.0), make_trip(60, 10.0)])
    )
    assert values(profile_df, "avg_speed_mph") == ["20.00"]


def test_slowest_zones_keeps_ties_and_excludes_low_volume_zones(spark):
    speed_by_zone = dict(enumerate([5, 6, 7, 8, 9, 9, 10], start=1))
    rows = [make_trip(60, mph, (zone, 1)) for zone, mph in speed_by_zone.items()] * 100
    rows += [make_trip(60, 1, (8, 1))] * 99
    zones_df = make_zones_df(spark, {zone: f"Zone {zone}" for zone in range(1, 9)})
    report_df = reports.slowest_zones(make_trips_df(spark, rows), zones_df)
    assert values(report_df, "zone", "slowness_rank") == [
        (f"Zone {zone}", min(zone, 5)) for zone in range(1, 7)
    ]


@pytest.mark.parametrize("name", ["Twin", None])
def test_location_ids_with_same_name_are_grouped_as_one_zone(spark, name):
    rows = [make_trip(60, 5.0, (1, 1)), make_trip(60, 5.01, (2, 1))] * 60
    report_df = reports.slowest_zones(
        make_trips_df(spark, rows), make_zones_df(spark, {1: name, 2: name})
    )
    assert values(report_df, "zone", "trips", "median_speed_mph") == [
        (name, 120, "5.01")
    ]


def test_trip_exactly_25_percent_over_median_is_not_late(spark):
    trips_df = make_trips_df(
        spark, [make_trip(10)] * 150 + [make_trip(12.5)] * 20 + [make_trip(12.51)] * 30
    )
    report_df = reports.unreliable_routes(
        trips_df, make_zones_df(spark, {1: "Dock", 2: "Hill"})
    )
    assert values(report_df, *report_df.columns) == [
        ("Dock", "Hill", 200, "10.0", "15.0", 1)
    ]
    late_df = lateness.late_trips(lateness.build_flagged_trips(trips_df))
    assert values(late_df, "minutes_over") == ["2.510"] * 30


def test_low_volume_and_unnamed_routes_are_not_ranked(spark):
    def make_route_trips(route, trip_count, late_count):
        return [make_trip(10, route=route)] * (trip_count - late_count) + [
            make_trip(20, route=route)
        ] * late_count

    rows = (
        make_route_trips((1, 2), 199, 90)
        + make_route_trips((1, 9), 200, 80)
        + make_route_trips((2, 1), 200, 10)
    )
    zones_df = make_zones_df(spark, {1: "A", 2: "B"})
    report_df = reports.unreliable_routes(make_trips_df(spark, rows), zones_df)
    assert values(report_df, "pickup_zone", "chronic_rank") == [("B", 1)]


def test_location_ids_break_ties_at_top_n_cutoff(spark):
    rows = [make_trip(route=(zone, 1)) for zone in range(21, 0, -1)] * 200
    zones_df = make_zones_df(spark, {zone: str(zone) for zone in range(1, 22)})
    report_df = reports.unreliable_routes(make_trips_df(spark, rows), zones_df)
    assert values(report_df, "pickup_zone") == [str(zone) for zone in range(1, 21)]
    assert values(report_df, "chronic_rank") == [1] * 20


def test_monthly_trend_skips_missing_months(spark):
    minutes_by_month = {1: 10, 2: 20, 4: 40, 5: 30}
    rows = [
        make_trip(minutes, pickup=datetime(2024, month, 9))
        for month, minutes in minutes_by_month.items()
    ]
    trend_df = reports.monthly_trend(make_trips_df(spark, rows))
    assert values(trend_df, "moving_avg_3mo") == ["10.00", "15.00", "23.33", "30.00"]
    assert values(trend_df, "mom_change") == [None, "10.00", "20.00", "-10.00"]


def test_calendar_trend_includes_missing_months_and_drops_trips_outside_file_month(
    spark,
):
    rows = [
        make_trip(10),
        make_trip(99, pickup=datetime(2024, 2, 9)),
        make_trip(30, pickup=datetime(2024, 3, 9), source_file=MARCH),
    ]
    trend_df = trends.calendar_monthly_trend(make_trips_df(spark, rows))
    assert values(trend_df, "month", "trips", "moving_avg_3mo", "mom_change") == [
        ("2024-01-01", 1, "10.00", None),
        ("2024-02-01", 0, "10.00", None),
        ("2024-03-01", 1, "20.00", None),
    ]


def test_histogram_statistics_match_raw_value_statistics(spark):
    rng = np.random.default_rng(1)
    groups = {
        size: rng.integers(0, 30, size) * 801 for size in (1, 2, 3, 4, 11, 200, 201)
    }
    rows = [
        (size, Decimal(int(value)) / 100)
        for size, group in groups.items()
        for value in group
    ]
    input_df = create_local_df(spark, rows, "size int, x decimal(8,2)")
    histograms_df = histograms.build_histograms(
        histograms.value_counts(input_df, ["size"], "x"), ["size"], "x"
    )
    stat_exprs = [
        histograms.percentile(Decimal(fraction)) for fraction in ("0", "0.37", "1")
    ]
    stat_exprs += [histograms.median(), histograms.count_above("80.10")]
    for size, *actual in histograms_df.selectExpr("size", *stat_exprs).collect():
        expected = [
            *np.quantile(groups[size], [0, 0.37, 1, 0.5]) / 100,
            sum(groups[size] > 8010),
        ]
        assert list(map(float, actual)) == pytest.approx(expected)


def test_route_reliability_is_exact_for_trillions_of_trips(spark):
    half_count = 3 * 10**12
    rows = [
        (1, 2, Decimal(10), half_count),
        (1, 2, Decimal("10.01"), half_count - 1),
        (1, 2, Decimal(240), 1),
    ]
    ddl = "pu_location_id int, do_location_id int, duration_min decimal(8,2), frequency bigint"
    reliability_df = lateness.reliability_from_counts(create_local_df(spark, rows, ddl))
    assert values(reliability_df, "trips", "median_min", "late_trips") == [
        (2 * half_count, "10.005", 1)
    ]


def test_deduplication_compares_unrounded_values_and_dropped_columns(spark):
    rows = [make_trip(source_file=name) for name in (MARCH, FEBRUARY, MARCH)]
    rows += [make_trip(fare_amount=10.001), make_trip(store_and_fwd_flag="n")]
    rows += [
        make_trip(11, source_file=f"resent {index:03}") for index in range(130)
    ] * 2
    deduplicated_df = duplicates.deduplicate_trips(make_raw_df(spark, rows))
    assert sorted(values(deduplicated_df, "source_file", "copies", "files")) == [
        ("resent 000", 260, 130),
        (JANUARY, 1, 1),
        (JANUARY, 1, 1),
        (FEBRUARY, 3, 2),
    ]


def test_redelivery_diff_compares_rows_as_multisets(spark):
    stored_rows = [make_trip()] * 3 + [
        make_trip(extra=None),
        make_trip(source_file=FEBRUARY),
    ]
    delivered_rows = [make_trip()] * 2 + [
        make_trip(extra=np.nan),
        make_trip(11),
        make_trip(source_file=MARCH),
    ]
    diff_df = duplicates.redelivery_diff(
        make_raw_df(spark, stored_rows), make_raw_df(spark, delivered_rows)
    )
    assert diff_df.collect() == [(JANUARY, 4, 4, 3, 1, 1, True)]


@pytest.mark.parametrize("words, most", [(1, 20_000), (sieve.MAX_WORDS, 2_010)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(spark, words, most):
    input_df = spark.range(20_000).selectExpr("id", "xxhash64(id) AS fingerprint")
    flagged_df = sieve.mark_possible_matches(
        input_df, input_df.filter("id < 2000"), "fingerprint", words
    )
    candidate_ids = set(values(flagged_df.filter("may_match"), "id"))
    assert set(range(2_000)) <= candidate_ids and len(candidate_ids) <= most


def test_lateness_is_attributed_to_distance_or_speed(spark):
    late_rows = [
        make_trip(20, 4.0),
        make_trip(20, 2.0),
        make_trip(20, 2.5),
        make_trip(40, 4.0),
        make_trip(14, 2.4),
    ]
    on_time_rows = [make_trip(10, 2.0)] * 200 + [make_trip(5, 4.0)]
    causes_df = routes.late_trip_causes(make_trips_df(spark, on_time_rows + late_rows))
    assert values(causes_df, *causes_df.columns[2:]) == [
        ("10.000", "2.000", "12.000", 5, 1, 2, 1)
    ]


def test_low_volume_and_missing_days_form_coverage_gaps(spark):
    rows = [
        make_trip(pickup=datetime(2024, 1, day)) for day in range(1, 20) if day != 5
    ] * 8
    rows += [
        make_trip(pickup=datetime(2024, 1, 20)),
        make_trip(source_file=FEBRUARY),
        make_trip(source_file="x"),
    ]
    gaps_df = profiling.file_coverage_gaps(make_raw_df(spark, rows)).orderBy(
        "first_date"
    )
    assert values(gaps_df, *gaps_df.columns) == [
        (JANUARY, "2024-01-05", "2024-01-05", 1, 0, 8.0),
        (JANUARY, "2024-01-20", "2024-01-31", 12, 1, 8.0),
        (FEBRUARY, "2024-02-01", "2024-02-29", 29, 0, None),
    ]


def test_incomplete_delivery_is_a_coverage_gap_even_if_most_days_are_low_volume(spark):
    days = [*range(1, 11)] * 100 + [*range(11, 32)]
    rows = [make_trip(pickup=datetime(2024, 1, day)) for day in days]
    gaps_df = profiling.file_coverage_gaps(make_raw_df(spark, rows))
    assert values(gaps_df, *gaps_df.columns) == [
        (JANUARY, "2024-01-11", "2024-01-31", 21, 21, 100.0)
    ]
