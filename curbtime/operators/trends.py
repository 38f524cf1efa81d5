"""Monthly trends in trip duration and lateness.

Every window here runs over monthly aggregates, so its size is bounded by months and routes.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbtime.functions.filenames import parse_file_month, file_name_for_month
from curbtime.functions.numbers import exact_ratio
from curbtime.functions.times import month_index, month_start, year_month
from curbtime.operators import histograms
from curbtime.operators.lateness import (
    LATE_FACTOR,
    MIN_ROUTE_TRIPS,
    duration_histograms,
    late_count,
    aggregate_lateness,
    with_median,
)
from curbtime.operators.reports import monthly_totals, monthly_trend_from_totals
from curbtime.schemas import ROUTE_KEYS

_PICKUP_MONTH = f"{month_start('pickup_ts')} AS month"
_ROUTE_MONTH_WINDOW = (
    "OVER (PARTITION BY pu_location_id, do_location_id ORDER BY month)"
)


def monthly_route_ranks(flagged_trips: DataFrame) -> DataFrame:
    """Rank routes by late share in each month and compute the month-over-month rank change."""
    sort_key = exact_ratio("late_trips", "trips")
    rank = f"dense_rank() OVER (PARTITION BY month ORDER BY {sort_key} DESC)"
    rank_change = f"lag(month_rank) {_ROUTE_MONTH_WINDOW} - month_rank"
    is_consecutive = f"lag(month) {_ROUTE_MONTH_WINDOW} = add_months(month, -1)"
    return (
        aggregate_lateness(flagged_trips, *ROUTE_KEYS, _PICKUP_MONTH)
        .selectExpr("*", f"{rank} AS month_rank")
        .selectExpr("*", f"IF({is_consecutive}, {rank_change}, NULL) AS rank_change")
        .drop("late_trips")
    )


def chronic_route_streaks(
    flagged_trips: DataFrame,
    share_threshold: Decimal = Decimal("0.25"),
    min_months: int = 2,
) -> DataFrame:
    """Find runs of consecutive months in which a route's late share exceeds `share_threshold`."""
    return (
        aggregate_lateness(flagged_trips, *ROUTE_KEYS, _PICKUP_MONTH)
        .filter(f"late_trips > {share_threshold} * trips")
        .selectExpr(
            "*",
            f"{month_index('month')} - row_number() {_ROUTE_MONTH_WINDOW} AS streak",
        )
        .groupBy(*ROUTE_KEYS, "streak")
        .agg(
            F.expr("min(month) AS first_month"),
            F.expr("max(month) AS last_month"),
            F.expr("int(count(*)) AS months"),
            F.expr("sum(trips) AS trips"),
            F.expr("sum(late_trips) AS late_trips"),
        )
        .filter(f"months >= {min_months}")
        .drop("streak")
    )


def trailing_baseline_lateness(
    trips: DataFrame,
    lookback_months: int = 3,
    min_baseline_trips: int = 30,
    factor: Decimal = LATE_FACTOR,
) -> DataFrame:
    """Compute each location pair's monthly lateness against its trailing median duration.

    The baseline covers the previous `lookback_months` calendar months, so later months never change
    a row. It is merged from monthly histograms, so no trip or count is duplicated across windows.
    """
    keys = [*ROUTE_KEYS, "month"]
    trailing_window = f"""OVER (PARTITION BY pu_location_id, do_location_id ORDER BY number
                       RANGE BETWEEN {lookback_months} PRECEDING AND 1 PRECEDING)"""
    baselines = (
        duration_histograms(trips.selectExpr("*", _PICKUP_MONTH), keys, min_trips=1)
        .selectExpr("*", f"{month_index('month')} AS number")
        .selectExpr(
            *keys,
            "trips AS own_trips",
            "histogram AS own_histogram",
            f"sum(trips) {trailing_window} AS trips",
            f"collect_list(histogram) {trailing_window} AS earlier",
        )
        .filter(f"trips >= {min_baseline_trips}")
        .selectExpr("*", f"{histograms.merge_histograms('earlier')} AS histogram")
    )
    return (
        with_median(baselines)
        .selectExpr(
            *keys,
            "trips AS baseline_trips",
            "median_min AS baseline_median_min",
            "own_trips AS trips",
            f"{late_count(factor, 'own_histogram')} AS late_trips",
        )
        .selectExpr("*", "late_trips / trips AS late_share")
    )


def route_slowdown_trend(
    trips: DataFrame, min_trips: int = MIN_ROUTE_TRIPS
) -> DataFrame:
    """Fit each route's duration trend in minutes per year, by least squares on the pickup date.

    Only trips whose pickup month matches their source file are included, since a single outlier
    date decades away would dominate the slope.
    """
    yearly_change = """CASE WHEN min(day) = max(day) THEN NULL
                            WHEN min(minutes) = max(minutes) THEN 0
                            ELSE 365 * regr_slope(minutes, unix_date(day)) END"""
    return (
        trips.selectExpr(
            "*", "date(pickup_ts) AS day", "double(duration_min) AS minutes"
        )
        .filter(f"source_file = {file_name_for_month(year_month('day'))}")
        .groupBy(*ROUTE_KEYS)
        .agg(
            F.expr("count(*) AS trips"),
            F.expr("double(sum(duration_min)) / count(*) AS mean_min"),
            F.expr("min(day) AS first_date"),
            F.expr("max(day) AS last_date"),
            F.expr(f"{yearly_change} AS minutes_per_year"),
        )
        .filter(f"trips >= {min_trips}")
    )


def calendar_monthly_trend(trips: DataFrame) -> DataFrame:
    """Compute the gap-filled monthly trend with month-over-month and year-over-year changes.

    Only trips whose pickup month matches their source file are included. Every month between the
    first and the last gets a row, even if it has no trips.
    """
    months_to_next = "coalesce(lead(number) OVER (ORDER BY number) - number, 1)"
    gap_filled_totals = (
        monthly_totals(trips, "source_file")
        .filter(f"month = {parse_file_month('source_file')}")
        .selectExpr("*", f"{month_index('month')} AS number")
        .selectExpr("*", f"{months_to_next} AS span")
        .selectExpr("*", "explode(sequence(0, span - 1)) AS ahead")
        .selectExpr(
            "add_months(month, ahead) AS month",
            "IF(ahead = 0, trips, 0) AS trips",
            "IF(ahead = 0, total_min, NULL) AS total_min",
        )
    )
    return monthly_trend_from_totals(
        gap_filled_totals, changes={"mom_change": 1, "yoy_change": 12}
    )


def mix_adjusted_trend(flagged_trips: DataFrame) -> DataFrame:
    """Compute the ratio of actual to expected duration, given each month's route mix.

    A rise in `actual_min` with a flat `slowdown_index` means longer routes, not slower traffic.
    """
    previous_index = "lag(slowdown_index) OVER (ORDER BY month)"
    return (
        flagged_trips.groupBy(F.expr(_PICKUP_MONTH))
        .agg(
            F.expr("count(*) AS trips"),
            F.expr("double(sum(duration_min)) / count(*) AS actual_min"),
            F.expr("double(sum(median_min)) / count(*) AS expected_min"),
        )
        .selectExpr("*", "actual_min / expected_min AS slowdown_index")
        .selectExpr("*", f"slowdown_index / {previous_index} AS index_ratio")
    )
