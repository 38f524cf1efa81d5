from __future__ import annotations

from math import inf, nan

import pytest

from curbtime.operators.cleaning import clean_trips, audit_constraints
from curbtime.operators.gates import gate_funnel, rejected_trips
from curbtime.schemas import CLEAN_TRIPS
from curbtime.sources.trip_files import SPARK_ERRORS
from tests.builders import make_raw_df, setting, make_trip, make_trips_df, values

# Rows just outside a threshold, paired with the quality gates they fail.
REJECTED_CASES = {
    "no pickup time": (make_trip(tpep_pickup_datetime=None), [1, 3, 4, 10]),
    "no dropoff time": (make_trip(tpep_dropoff_datetime=None), [2, 3, 4, 10]),
    "no time passes": (make_trip(0), [3, 4, 10]),
    "ends before it starts": (make_trip(-1), [3, 4]),
    "under a minute": (make_trip(59.999 / 60, 0.5), [4]),
    "over four hours": (make_trip(14400.001 / 60), [4]),
    "no distance": (make_trip(miles=0.0), [5]),
    "null distance": (make_trip(miles=None), [5, 6, 10]),
    "NaN distance": (make_trip(miles=nan), [5, 6, 10]),
    "a hundred miles": (make_trip(120, 100.0), [6]),
    "pickup id 0": (make_trip(route=(0, 2)), [7]),
    "pickup id 266": (make_trip(route=(266, 2)), [7]),
    "dropoff id null": (make_trip(route=(1, None)), [8]),
    "dropoff id that wraps to 1": (make_trip(route=(1, 65537)), [8]),
    "a cent refunded": (make_trip(total_amount=-0.01), [9]),
    "NaN total": (make_trip(total_amount=nan), [9]),
    "ninety miles an hour": (make_trip(60, 90.0), [10]),
}

# Rows just inside a threshold, paired with their expected values after cleaning.
ACCEPTED_CASES = {
    "plain": (make_trip(10, 2.0), {"duration_min": "10.00", "avg_speed_mph": "12.00"}),
    "one minute": (
        make_trip(1, 0.5),
        {"duration_min": "1.00", "avg_speed_mph": "30.00"},
    ),
    "split seconds": (
        make_trip(60.3 / 60, 0.5),
        {"duration_min": "1.01", "avg_speed_mph": "29.85"},
    ),
    "four hours": (
        make_trip(240, 2.0),
        {"duration_min": "240.00", "avg_speed_mph": "0.50"},
    ),
    "a few yards": (
        make_trip(10, 0.004),
        {"trip_distance_mi": "0.00", "avg_speed_mph": "0.02"},
    ),
    "almost too far": (make_trip(120, 99.999), {"trip_distance_mi": "100.00"}),
    "almost too fast": (make_trip(60, 89.999), {"avg_speed_mph": "90.00"}),
    "last location": (make_trip(route=(265, 265)), {"pu_location_id": "265"}),
    "free ride": (make_trip(total_amount=0.0), {"total_amount": "0.00"}),
    "half a cent": (make_trip(fare_amount=1.005), {"fare_amount": "1.01"}),
    "negative half a cent": (make_trip(tip_amount=-1.005), {"tip_amount": "-1.01"}),
    "NaN fare": (make_trip(fare_amount=nan), {"fare_amount": "None"}),
    "no passengers": (make_trip(passenger_count=0.0), {"passenger_count": "None"}),
    "nearly no passengers": (make_trip(passenger_count=0.4), {"passenger_count": "0"}),
    "half a passenger": (make_trip(passenger_count=2.5), {"passenger_count": "2"}),
    "most of a passenger": (make_trip(passenger_count=2.7), {"passenger_count": "3"}),
}


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def any_mode(spark, request):
    with setting(spark, "spark.sql.ansi.enabled", request.param):
        yield


@pytest.fixture
def boundary_rows(spark, any_mode):
    cases = REJECTED_CASES | ACCEPTED_CASES
    return make_raw_df(
        spark, [row | {"source_file": case} for case, (row, _) in cases.items()]
    )


def test_invalid_rows_are_rejected_with_failed_gates(boundary_rows):
    actual = values(
        rejected_trips(boundary_rows), "source_file", "first_gate", "failed_gates"
    )
    assert actual == [
        (case, gates[0], gates) for case, (_, gates) in REJECTED_CASES.items()
    ]


def test_valid_rows_are_cast_and_rounded(boundary_rows):
    actual = {
        row.source_file: {
            column: str(row[column]) for column in ACCEPTED_CASES[row.source_file][1]
        }
        for row in clean_trips(boundary_rows).collect()
    }
    assert actual == {case: expected for case, (_, expected) in ACCEPTED_CASES.items()}


def test_clean_trips_match_declared_schema(spark):
    assert make_trips_df(spark, []).dtypes == list(CLEAN_TRIPS.columns.items())[1:]


@pytest.mark.parametrize(
    "column, value",
    {
        "vendor_id": 32768,
        "passenger_count": 1e9,
        "fare_amount": 1e8,
        "tip_amount": inf,
    }.items(),
)
def test_overflow_fails_job_only_for_accepted_rows(spark, any_mode, column, value):
    assert make_trips_df(spark, [make_trip(0, **{column: value})]).collect() == []
    with pytest.raises(SPARK_ERRORS, match=f"{column} does not fit"):
        make_trips_df(spark, [make_trip(**{column: value})]).collect()


def test_audit_reports_constraint_violations(spark):
    raw_df = make_raw_df(
        spark, [make_trip(fare_amount=inf), make_trip(0, fare_amount=-1e8), make_trip()]
    )
    violations_df = audit_constraints(raw_df).filter("raw_violations > 0")
    assert values(
        violations_df, "rule", "column_name", "raw_violations", "accepted_violations"
    ) == [
        ("positive", "duration_min", 1, 0),
        ("fits_type", "fare_amount", 2, 1),
    ]


def test_gate_funnel_distinguishes_first_failures_from_sole_failures(spark):
    rows = [
        make_trip(),
        make_trip(miles=0.0),
        make_trip(miles=0.0, total_amount=-1.0),
        make_trip(total_amount=-1.0),
    ]
    funnel_df = (
        gate_funnel(make_raw_df(spark, rows))
        .filter("failed_rows > 0")
        .orderBy("gate_no")
    )
    assert values(funnel_df, *funnel_df.columns[1:]) == [
        (5, 2, 2, 1, 2),
        (9, 2, 1, 1, 1),
    ]
