"""Route-level analyses: hourly reliability, duration percentiles, return routes and delay costs.

Tables with one row per route have at most 70,225 rows, which bounds every broadcast and every
window over all routes in this module.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbtime.functions.numbers import exact_ratio
from curbtime.operators import histograms
from curbtime.operators.lateness import (
    LATE_FACTOR,
    MIN_ROUTE_TRIPS,
    duration_histograms,
    late_count,
    aggregate_lateness,
    with_median,
    with_reliability,
)
from curbtime.schemas import ROUTE_KEYS

# Minimum number of trips required to evaluate a route in a given pickup hour.
MIN_HOUR_TRIPS = 20

SWEEP_FACTORS = tuple(map(Decimal, ("1.10", "1.25", "1.50", "2.00")))


def route_hour_reliability(
    trips: DataFrame,
    min_trips: int = MIN_ROUTE_TRIPS,
    min_hour_trips: int = MIN_HOUR_TRIPS,
) -> DataFrame:
    """Compute lateness against the median duration of the same route and pickup hour.

    A predictably slow hour has a high `hour_factor` (hourly median / route median) but a low
    `late_share`; an unpredictable one has a high `late_share`. The route histogram is merged from
    its 24 hourly histograms, so the trips are scanned once.
    """
    trips_with_hour = trips.selectExpr("*", "hour(pickup_ts) AS pickup_hour")
    hour_stats = "struct(pickup_hour, trips, median_min, late_trips, late_share)"
    return (
        with_reliability(
            duration_histograms(
                trips_with_hour, [*ROUTE_KEYS, "pickup_hour"], min_trips=1
            )
        )
        .groupBy(*ROUTE_KEYS)
        .agg(
            F.expr(
                f"collect_list({hour_stats}) FILTER (WHERE trips >= {min_hour_trips}) AS hours"
            ),
            F.expr("sum(trips) AS trips"),
            F.expr(
                f"{histograms.merge_histograms('collect_list(histogram)')} AS histogram"
            ),
        )
        .filter(f"trips >= {min_trips}")
        .selectExpr(*ROUTE_KEYS, "hours", f"{histograms.median()} AS route_min")
        .selectExpr(*ROUTE_KEYS, "inline(hours)", "route_min")
        .selectExpr("*", "double(median_min) / double(route_min) AS hour_factor")
        .drop("route_min")
    )


def worst_hour_per_route(
    flagged_trips: DataFrame, min_hour_trips: int = MIN_HOUR_TRIPS
) -> DataFrame:
    """Return each route's pickup hour with the highest late share, taking the earliest on ties."""
    candidate = f"""struct({exact_ratio("late_trips", "trips")} AS share, -pickup_hour AS earliness,
                           trips, late_share)"""
    return (
        aggregate_lateness(flagged_trips, *ROUTE_KEYS, "hour(pickup_ts) AS pickup_hour")
        .groupBy(*ROUTE_KEYS)
        .agg(
            F.expr(
                f"max({candidate}) FILTER (WHERE trips >= {min_hour_trips}) AS worst"
            ),
            F.expr("sum(late_trips) / sum(trips) AS route_late_share"),
        )
        .filter("worst IS NOT NULL")
        .selectExpr(
            *ROUTE_KEYS,
            "-worst.earliness AS worst_hour",
            "worst.trips AS hour_trips",
            "worst.late_share AS hour_late_share",
            "route_late_share",
        )
    )


def route_buffer_times(trips: DataFrame, min_trips: int = MIN_ROUTE_TRIPS) -> DataFrame:
    """Compute each route's exact duration percentiles and its buffer and planning time factors."""
    percentiles = (
        f"{histograms.percentile(Decimal(percent) / 100)} AS p{percent}_min"
        for percent in (10, 50, 80, 95)
    )
    factors = [
        "p95_min / p50_min AS buffer_factor",
        "p95_min / p10_min AS planning_factor",
    ]
    return (
        duration_histograms(trips, ROUTE_KEYS, min_trips)
        .selectExpr(*ROUTE_KEYS, "trips", *percentiles)
        .selectExpr("*", *factors)
    )


def route_direction_gap(reliability: DataFrame) -> DataFrame:
    """Compare each route with its return route, whose columns are null if it has too few trips.

    Both directions share a window partition, so the route table is computed only once.
    """
    pair_window = """OVER (PARTITION BY least(pu_location_id, do_location_id),
                                      greatest(pu_location_id, do_location_id)
                         ORDER BY pu_location_id)"""
    metrics = ["trips", "median_min", "late_share"]
    return_metrics = (
        f"coalesce(lead({name}) {pair_window}, lag({name}) {pair_window}) AS return_{name}"
        for name in metrics
    )
    median_gap = f"CAST(median_min - return_median_min AS {histograms.MEDIAN_TYPE})"
    return (
        reliability.filter("pu_location_id != do_location_id")
        .selectExpr(*ROUTE_KEYS, *metrics, *return_metrics)
        .selectExpr("*", f"{median_gap} AS median_gap_min")
    )


def late_share_confidence(reliability: DataFrame, z: float = 1.96) -> DataFrame:
    """Compute a Wilson score interval for each late share and compare it with the network share."""
    z2_over_n = f"{z * z}D / trips"
    centre = f"late_share + {z2_over_n} / 2"
    margin = f"{z}D * sqrt((late_share * (1 - late_share) + {z2_over_n} / 4) / trips)"
    return reliability.selectExpr(
        "*",
        f"IF(late_trips = 0, 0, ({centre} - {margin}) / (1 + {z2_over_n})) AS share_low",
        f"({centre} + {margin}) / (1 + {z2_over_n}) AS share_high",
        "sum(late_trips) OVER () / sum(trips) OVER () AS network_share",
    ).selectExpr(
        *ROUTE_KEYS,
        "trips",
        "late_share",
        "share_low",
        "share_high",
        """CASE WHEN share_low > network_share THEN 'worse'
                WHEN share_high < network_share THEN 'better'
                ELSE 'unclear' END AS verdict""",
    )


def late_threshold_sweep(
    trips: DataFrame,
    factors: Sequence[Decimal] = SWEEP_FACTORS,
    min_trips: int = MIN_ROUTE_TRIPS,
) -> DataFrame:
    """Compute each route's late share and dense rank for several lateness factors in one scan."""
    exploded_factors = (
        f"explode(CAST(array({', '.join(map(str, factors))}) AS array<decimal(3,2)>))"
    )
    sort_key = exact_ratio("late_trips", "trips")
    return (
        with_median(duration_histograms(trips, ROUTE_KEYS, min_trips))
        .selectExpr("*", f"{exploded_factors} AS factor")
        .selectExpr(
            *ROUTE_KEYS, "factor", "trips", f"{late_count('factor')} AS late_trips"
        )
        .selectExpr(
            "*",
            "late_trips / trips AS late_share",
            f"dense_rank() OVER (PARTITION BY factor ORDER BY {sort_key} DESC) AS chronic_rank",
        )
    )


def late_trip_cost(flagged_trips: DataFrame) -> DataFrame:
    """Compute per-route minutes lost to lateness and mean fares and tips, late vs. other trips."""
    avg_charges = (
        F.expr(
            f"avg(double({charge}_amount)) FILTER (WHERE {condition}) AS {prefix}_avg_{charge}"
        )
        for charge in ("fare", "tip")
        for prefix, condition in (("late", "is_late"), ("other", "NOT is_late"))
    )
    minutes_lost = "coalesce(sum(duration_min) FILTER (WHERE is_late), 0) - count_if(is_late) * median_min"
    return (
        flagged_trips.groupBy(*ROUTE_KEYS, "median_min")
        .agg(
            F.expr("count_if(is_late) AS late_trips"),
            F.expr(f"CAST({minutes_lost} AS decimal(18,3)) AS minutes_lost"),
            *avg_charges,
        )
        .drop("median_min")
    )


def late_trip_causes(
    trips: DataFrame, min_trips: int = MIN_ROUTE_TRIPS, factor: Decimal = LATE_FACTOR
) -> DataFrame:
    """Count each route's late trips by cause: detour, low speed, or both.

    A detour exceeds `factor` times the route's median distance, and a slow trip is below the
    route's median speed divided by `factor`. Large zones make routes look unreliable through
    distance alone; only slow trips indicate congestion. All three medians come from one scan.
    """
    metrics = {
        "median_min": "duration_min",
        "median_mi": "trip_distance_mi",
        "median_mph": "avg_speed_mph",
    }
    keys = [*ROUTE_KEYS, "measure"]
    exploded_metrics = F.posexplode(F.array(*metrics.values())).alias(
        "measure", "value"
    )
    counts = histograms.value_counts(
        trips.select(*ROUTE_KEYS, exploded_metrics), keys, "value"
    )
    medians = (
        histograms.build_histograms(counts, keys, "value", min_trips)
        .selectExpr(*keys, f"{histograms.median()} AS median")
        .groupBy(*ROUTE_KEYS)
        .pivot("measure", list(range(len(metrics))))
        .max("median")
        .toDF(*ROUTE_KEYS, *metrics)
    )
    # Rounding the thresholds to the trips' two decimal places gives the same results more cheaply.
    thresholds = medians.selectExpr(
        "*",
        f"CAST(floor({factor} * median_min, 2) AS decimal(8,2)) AS most_min",
        f"CAST(floor({factor} * median_mi, 2) AS decimal(8,2)) AS most_mi",
        f"CAST(ceil(median_mph / {factor}, 2) AS decimal(6,2)) AS least_mph",
    )
    causes = {
        "late_trips": "true",
        "detour_trips": "is_detour AND NOT is_slow",
        "slow_trips": "is_slow AND NOT is_detour",
        "slow_detour_trips": "is_slow AND is_detour",
    }
    return (
        trips.join(F.broadcast(thresholds), ROUTE_KEYS)
        .selectExpr(
            "*",
            "duration_min > most_min AS is_late",
            "trip_distance_mi > most_mi AS is_detour",
            "avg_speed_mph < least_mph AS is_slow",
        )
        .groupBy(*ROUTE_KEYS, *metrics)
        .agg(
            *(
                F.expr(f"count_if(is_late AND {condition}) AS {name}")
                for name, condition in causes.items()
            )
        )
    )
