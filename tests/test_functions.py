from __future__ import annotations

import math
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from curbtime.functions import filenames, numbers, times
from curbtime.session import create_local_df
from tests.builders import setting


def evaluate(spark, expression, ddl, rows):
    return [
        row[0]
        for row in create_local_df(spark, rows, ddl).selectExpr(expression).collect()
    ]


def reference_round(value: float) -> Decimal | None:
    if not abs(value) < 1e9:
        return None
    rounded = Decimal(f"{value:.15g}").quantize(Decimal("0.01"), ROUND_HALF_UP)
    return rounded if abs(rounded) < 10**8 else None


def assert_rounding_matches_reference(spark, doubles):
    expression = numbers.two_places("x", "decimal(10,2)")
    actual = evaluate(spark, expression, "x double", [(value,) for value in doubles])
    assert list(zip(doubles, actual)) == [
        (value, reference_round(value)) for value in doubles
    ]


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.floats() | st.floats(-1e4, 1e4), min_size=50, max_size=200))
def test_two_places_rounds_any_double_from_15_significant_digits(spark, doubles):
    assert_rounding_matches_reference(spark, doubles)


def test_two_places_matches_reference_near_rounding_midpoints(spark):
    midpoints = [
        0.005,
        0.095,
        1.005,
        2.675,
        9.995,
        84.805,
        1234.565,
        7654321.125,
        99999999.995,
    ]
    boundary_values = [
        midpoint + ulps * math.ulp(midpoint)
        for midpoint in midpoints
        for ulps in range(-40, 5)
    ]
    assert_rounding_matches_reference(
        spark, boundary_values + [-value for value in boundary_values]
    )


def test_mean_just_below_midpoint_rounds_down(spark):
    mean_expr = numbers.round_mean(numbers.exact_mean("total", "n"))
    rows = [(Decimal("4019999.00"), 4_000_000), (Decimal("2.01"), 2), (None, 0)]
    assert evaluate(spark, mean_expr, "total decimal(18,2), n bigint", rows) == [
        Decimal("1.00"),
        Decimal("1.01"),
        None,
    ]


def test_average_of_repeating_decimals_rounds_up_at_midpoint(spark):
    mean_exprs = [numbers.exact_mean(total, "6") for total in ("6.02", "6.02", "6.05")]
    moving_avg_expr = numbers.round_mean(f"({' + '.join(mean_exprs)}) / 3")
    assert evaluate(spark, moving_avg_expr, "x int", [(0,)]) == [Decimal("1.01")]


def test_exact_ratio_distinguishes_ratios_beyond_double_precision(spark):
    rows = [
        (10**11, 3 * 10**11 + 1),
        (10**11 + 1, 3 * 10**11 + 4),
        (2 * 10**11, 6 * 10**11 + 2),
    ]
    assert len({numerator / denominator for numerator, denominator in rows}) == 1
    ratio_expr = numbers.exact_ratio("part", "whole")
    low_ratio, high_ratio, equivalent_ratio = evaluate(
        spark, ratio_expr, "part bigint, whole bigint", rows
    )
    assert low_ratio == equivalent_ratio < high_ratio


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Australia/Lord_Howe"])
def test_elapsed_time_is_wall_clock_time_in_any_session_timezone(spark, zone):
    rows = [(datetime(2024, 3, 10, 2, 30), datetime(2024, 3, 10, 3, 10, 0, 500_001))]
    ddl = "a timestamp_ntz, b timestamp_ntz"
    with setting(spark, "spark.sql.session.timeZone", zone):
        assert evaluate(spark, times.micros_between("a", "b"), ddl, rows) == [
            2_400_500_001
        ]
        assert evaluate(spark, times.from_micros(times.to_micros("a")), ddl, rows) == [
            rows[0][0]
        ]


def test_minutes_round_half_away_from_zero(spark):
    rows = [(60_299_999,), (60_300_000,), (-299_999,), (-300_000,)]
    assert evaluate(
        spark, times.micros_to_minute_hundredths("x"), "x bigint", rows
    ) == [100, 101, 0, -1]


def test_parse_file_month_requires_exact_file_name_match(spark):
    name = filenames.monthly_file_name("2024-02")
    malformed_names = map(
        filenames.monthly_file_name, ["2024-2", "2024-13", "2024-00", "2024-02 "]
    )
    rows = [
        (text,)
        for text in (
            name,
            f"{name}\n",
            f"x{name}",
            name.replace(".", "_"),
            *malformed_names,
        )
    ]
    actual = evaluate(spark, filenames.parse_file_month("name"), "name string", rows)
    assert actual == [date(2024, 2, 1)] + [None] * 7
