"""Hour-of-day effects on trip duration, controlling for route mix."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbtime.schemas import ROUTE_KEYS
from curbtime.storage.scratch import checkpoint_reliably

_HOURS = range(24)


def _build_normal_equations(trips: DataFrame) -> DataFrame:
    """Build one least-squares normal equation per hour, with the route effects eliminated."""
    hour_shares = ", ".join(
        f"sum(IF(pickup_hour = {hour}, trips, 0)) / sum(trips)" for hour in _HOURS
    )
    overlaps = ", ".join(f"sum(trips * mix[{hour}])" for hour in _HOURS)
    return (
        trips.groupBy(*ROUTE_KEYS, F.expr("hour(pickup_ts) AS pickup_hour"))
        .agg(F.expr("count(*) AS trips"), F.expr("sum(ln(duration_min)) AS total_log"))
        .groupBy(*ROUTE_KEYS)
        .agg(
            F.expr("collect_list(struct(pickup_hour, trips, total_log)) AS hours"),
            F.expr(f"array({hour_shares}) AS mix"),
            F.expr("sum(total_log) / sum(trips) AS route_log"),
        )
        .selectExpr("inline(hours)", "mix", "route_log")
        .groupBy("pickup_hour")
        .agg(
            F.expr("sum(trips) AS trips"),
            F.expr("sum(total_log) AS total_log"),
            F.expr("sum(total_log - trips * route_log) AS excess_log"),
            F.expr(f"array({overlaps}) AS overlaps"),
        )
    )


def _solve_hour_effects(overlaps: np.ndarray, residual_sums: np.ndarray) -> np.ndarray:
    """Solve for hour effects with a trip-weighted mean of 0 in each connected component."""
    trip_counts = overlaps.sum(axis=1)
    reachability = np.linalg.matrix_power(
        (overlaps > 0) | np.eye(len(trip_counts), dtype=bool), len(trip_counts)
    )
    # Effects are identified only up to a constant per component (hours connected by shared routes).
    # The centring term fixes that constant.
    weights = np.maximum(trip_counts, 1)
    centring_term = reachability * np.outer(weights, weights) / (reachability @ weights)
    return np.linalg.solve(
        np.diag(trip_counts) - overlaps + centring_term, residual_sums
    )


def route_hour_effects(trips: DataFrame) -> DataFrame:
    """Fit log duration as a route effect plus an hour effect, using exact least squares.

    `hour_factor` is the hour's duration multiplier with the route held fixed. `unadjusted_factor`
    is a ratio of geometric means, so it also reflects route mix. One scan builds the 24 normal
    equations, and only those are collected and solved on the driver.
    """
    equations = checkpoint_reliably(_build_normal_equations(trips))
    overlaps = np.zeros((len(_HOURS), len(_HOURS)))
    residual_sums = np.zeros(len(_HOURS))
    for row in equations.collect():
        overlaps[row.pickup_hour], residual_sums[row.pickup_hour] = (
            row.overlaps,
            row.excess_log,
        )
    hour_factors = F.lit(np.exp(_solve_hour_effects(overlaps, residual_sums)).tolist())
    overall_mean_log = "sum(total_log) OVER () / sum(trips) OVER ()"
    return equations.select(
        "pickup_hour",
        "trips",
        F.get(hour_factors, "pickup_hour").alias("hour_factor"),
        F.expr(f"exp(total_log / trips - {overall_mean_log}) AS unadjusted_factor"),
    )
