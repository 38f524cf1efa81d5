"""Estimate congestion at each pickup from recently completed trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbtime.functions.times import MICROS_PER_MINUTE, from_micros, to_micros
from curbtime.schemas import ROUTE_KEYS

RECENT_MINUTES = 60

_BLOCK_MICROS = 24 * 60 * MICROS_PER_MINUTE
# Each trip's contribution to its zone's rolling totals. Integers keep the subtraction exact.
_TRIP_CONTRIBUTIONS = {
    "recent_trips": "1",
    "recent_late_trips": "int(is_late)",
    "recent_time": "bigint(duration_min * 1000)",
    "usual_time": "bigint(median_min * 1000)",
}


def _events_by_block(flagged_trips: DataFrame, lookback: int) -> DataFrame:
    """Partition pickups by zone and time `block`, with dropoffs up to `lookback` microseconds back.

    Trips are split into pickup and dropoff events after the shuffle, so each is shuffled once, or
    twice if it also affects the next block. Blocks are self-contained, so no task has to sort a
    zone's full history.
    """
    block_size = max(_BLOCK_MICROS, lookback)
    blocks = ", ".join(
        f"({ts}) DIV {block_size}"
        for ts in ("pickup", "dropoff", f"dropoff + {lookback}")
    )
    trip_columns = [*ROUTE_KEYS, "duration_min", "median_min", "is_late"]
    time_exprs = (
        f"{to_micros('pickup_ts')} AS pickup",
        f"{to_micros('dropoff_ts')} AS dropoff",
    )
    events_expr = "stack(2, pickup, true, dropoff, false) AS (instant, is_pickup)"
    return (
        flagged_trips.selectExpr(*trip_columns, *time_exprs)
        .selectExpr("*", f"explode(array_distinct(array({blocks}))) AS block")
        .repartition("block", "pu_location_id")
        .selectExpr(*trip_columns, "block", events_expr)
        .filter(f"NOT is_pickup OR instant DIV {block_size} = block")
    )


def _totals_at_pickups(flagged_trips: DataFrame, minutes: int) -> DataFrame:
    """Return each trip with its zone's rolling totals as of the pickup `instant`.

    Each total is the cumulative sum over dropoffs at that instant minus the sum `minutes` earlier.
    A sliding window frame would re-aggregate all of its rows for every pickup.
    """
    lookback = minutes * MICROS_PER_MINUTE

    def sum_dropoffs(expr: str, frame_end: str) -> str:
        return f"""coalesce(sum(IF(is_pickup, 0, {expr})) OVER (
            PARTITION BY block, pu_location_id ORDER BY instant
            RANGE BETWEEN UNBOUNDED PRECEDING AND {frame_end}), 0)"""

    totals = (
        f"{sum_dropoffs(expr, 'CURRENT ROW')} - {sum_dropoffs(expr, f'{lookback} PRECEDING')} AS {name}"
        for name, expr in _TRIP_CONTRIBUTIONS.items()
    )
    return (
        _events_by_block(flagged_trips, lookback)
        .selectExpr("*", *totals)
        .filter("is_pickup")
    )


def congestion_at_pickup(
    flagged_trips: DataFrame, minutes: int = RECENT_MINUTES
) -> DataFrame:
    """For each pickup, aggregate trips from the same zone that ended in the preceding `minutes`.

    The window includes dropoffs at the pickup time and excludes those exactly `minutes` earlier.
    `slowdown` is those trips' total duration divided by the sum of their route medians, or null if
    the window is empty. `expected_min` is the trip's own route median scaled by `slowdown`.
    """
    return (
        _totals_at_pickups(flagged_trips, minutes)
        .selectExpr(
            f"{from_micros('instant')} AS pickup_ts",
            *ROUTE_KEYS,
            "duration_min",
            "median_min",
            "recent_trips",
            "recent_late_trips",
            "try_divide(recent_time, usual_time) AS slowdown",
        )
        .selectExpr("*", "median_min * coalesce(slowdown, 1D) AS expected_min")
    )
