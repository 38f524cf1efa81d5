"""Dry-run tests on datasets small enough to verify by hand."""

from __future__ import annotations

import pytest

from curbtime.operators import dry_runs
from tests.builders import FEBRUARY, make_raw_df, make_trip, make_trips_df, values


def test_reload_impact_reevaluates_retained_trips_and_reports_routes_crossing_min_trips(
    spark,
):
    retained_rows = [
        make_trip(10),
        make_trip(20),
        make_trip(20),
        make_trip(route=(5, 5)),
    ]
    replaced_rows = [make_trip(20, source_file=FEBRUARY)] + [
        make_trip(route=(3, 4), source_file=FEBRUARY)
    ] * 2
    incoming_rows = [
        make_trip(10),
        make_trip(10),
        make_trip(route=(5, 5)),
        make_trip(0),
    ]
    impact_df = dry_runs.reload_impact(
        make_trips_df(spark, retained_rows + replaced_rows),
        make_trips_df(spark, incoming_rows),
        [FEBRUARY],
        min_trips=2,
    )
    assert sorted(values(impact_df, *impact_df.columns)) == [
        (1, 2, 4, 5, "20.000", "10.000", 0.0, 0.4, 1, 1),
        (3, 4, 2, None, "10.000", None, 0.0, None, 1, None),
        (5, 5, None, 2, None, "10.000", None, 0.0, None, 2),
    ]


def test_limit_sweep_gains_only_rows_passing_all_other_gates(spark):
    rows = [
        make_trip(10),
        make_trip(240),
        make_trip(0.5, 0.1),
        make_trip(480),
        make_trip(300, 150.0),
        make_trip(60, 90.0),
    ]
    rows += [
        make_trip(300, total_amount=-1.0),
        make_trip(miles=float("nan")),
        make_trip(miles=None),
    ]
    sweep_df = dry_runs.gate_limit_sweep(make_raw_df(spark, rows), scales=[0.5, 2])
    assert set(
        values(sweep_df.filter("scale = 1"), "accepted_rows", "avg_duration_min")
    ) == {(2, 125)}
    row_count_deltas = values(
        sweep_df.filter("rows_gained != 0"), "limit_name", "limit_value", "rows_gained"
    )
    assert sorted(row_count_deltas) == [
        ("max_minutes", 120, -1),
        ("max_minutes", 480, 1),
        ("min_minutes", 0.5, 1),
        ("mph", 180, 1),
    ]


def test_limit_sweep_rejects_too_many_scales(spark):
    with pytest.raises(ValueError, match="At most 15 scales"):
        dry_runs.gate_limit_sweep(make_raw_df(spark, []), scales=range(1, 17))
