"""Late-trip classification and route reliability metrics.

Taxis have no timetable, so a trip is late when its duration is strictly greater than a multiple of
its route's median. Only routes that meet a minimum trip count are eligible.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbtime.operators import histograms
from curbtime.schemas import ROUTE_KEYS

# Minimum trip count for an eligible route, and the median multiplier above which a trip is late.
MIN_ROUTE_TRIPS = 200
LATE_FACTOR = Decimal("1.25")


def duration_counts(trips: DataFrame, keys: Sequence[str] = ROUTE_KEYS) -> DataFrame:
    """Count trips by group and duration, which is enough to derive medians and late shares."""
    return histograms.value_counts(trips, keys, "duration_min")


def duration_histograms(
    trips: DataFrame, keys: Sequence[str] = ROUTE_KEYS, min_trips: int = MIN_ROUTE_TRIPS
) -> DataFrame:
    """Return `trips` and a duration `histogram` for each group with at least `min_trips` trips."""
    return histograms.build_histograms(
        duration_counts(trips, keys), keys, "duration_min", min_trips
    )


def with_median(group_histograms: DataFrame) -> DataFrame:
    """Add the exact `median_min` to the output of `duration_histograms`."""
    return group_histograms.selectExpr("*", f"{histograms.median()} AS median_min")


def late_count(factor: Decimal | str, histogram: str = "histogram") -> str:
    """Return SQL that counts the trips in a histogram exceeding `factor` times `median_min`."""
    return histograms.count_above(f"{factor} * median_min", histogram)


def with_reliability(
    group_histograms: DataFrame, factor: Decimal = LATE_FACTOR
) -> DataFrame:
    """Add `median_min`, `late_trips` and `late_share` to the output of `duration_histograms`."""
    return (
        with_median(group_histograms)
        .selectExpr("*", f"{late_count(factor)} AS late_trips")
        .selectExpr("*", "late_trips / trips AS late_share")
    )


def route_medians(trips: DataFrame, min_trips: int = MIN_ROUTE_TRIPS) -> DataFrame:
    """Return `trips` and the exact `median_min` for each eligible route."""
    return with_median(duration_histograms(trips, ROUTE_KEYS, min_trips)).drop(
        "histogram"
    )


def reliability_from_counts(
    counts: DataFrame, min_trips: int = MIN_ROUTE_TRIPS, factor: Decimal = LATE_FACTOR
) -> DataFrame:
    """Compute `route_reliability` from per-route `duration_counts`."""
    route_histograms = histograms.build_histograms(
        counts, ROUTE_KEYS, "duration_min", min_trips
    )
    return with_reliability(route_histograms, factor).drop("histogram")


def route_reliability(
    trips: DataFrame, min_trips: int = MIN_ROUTE_TRIPS, factor: Decimal = LATE_FACTOR
) -> DataFrame:
    """Compute `trips`, `median_min`, `late_trips` and `late_share` per eligible route in one scan."""
    return reliability_from_counts(duration_counts(trips), min_trips, factor)


def flag_late_trips(
    trips: DataFrame, medians: DataFrame, factor: Decimal = LATE_FACTOR
) -> DataFrame:
    """Filter trips to the routes in `medians` and add `median_min` and `is_late`.

    There are at most 70,225 routes, so they are broadcast to avoid shuffling the trips. Durations
    have two decimal places, so each route's threshold can be floored to the same scale once without
    affecting `is_late`.
    """
    thresholds = medians.selectExpr(
        *ROUTE_KEYS,
        "median_min",
        f"CAST(floor({factor} * median_min, 2) AS decimal(8,2)) AS limit_min",
    )
    return (
        trips.join(F.broadcast(thresholds), ROUTE_KEYS)
        .selectExpr("*", "duration_min > limit_min AS is_late")
        .drop("limit_min")
    )


def build_flagged_trips(
    trips: DataFrame, min_trips: int = MIN_ROUTE_TRIPS, factor: Decimal = LATE_FACTOR
) -> DataFrame:
    """Flag trips on eligible routes against full-history medians that include those same trips."""
    return flag_late_trips(trips, route_medians(trips, min_trips), factor)


def aggregate_lateness(flagged_trips: DataFrame, *keys: str) -> DataFrame:
    """Compute `trips`, `late_trips` and `late_share`, grouped by the SQL expressions in `keys`."""
    return (
        flagged_trips.groupBy(*map(F.expr, keys))
        .agg(F.expr("count(*) AS trips"), F.expr("count_if(is_late) AS late_trips"))
        .selectExpr("*", "late_trips / trips AS late_share")
    )


def late_trips(flagged_trips: DataFrame) -> DataFrame:
    """Return each late trip with its route's median and the minutes by which it exceeded it."""
    return flagged_trips.filter("is_late").selectExpr(
        "source_file",
        "pickup_ts",
        *ROUTE_KEYS,
        "duration_min",
        "median_min",
        f"CAST(duration_min - median_min AS {histograms.MEDIAN_TYPE}) AS minutes_over",
    )
