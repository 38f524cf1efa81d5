"""Route-level travel time and reliability analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbtime.operators import distributions, routes
from curbtime.operators.lateness import build_flagged_trips, route_reliability
from curbtime.plans.definitions import LATENESS_SQL, ROUTE_SQL, ROUTES_SQL, median_sql
from curbtime.sources.history import open_history


def route_hour_reliability(spark: SparkSession, folder: str) -> DataFrame:
    """Compute lateness against each route-hour median, and its ratio to the route median."""
    return routes.route_hour_reliability(open_history(spark, folder).trips())


ROUTE_HOUR_RELIABILITY_SQL = f"""
WITH {ROUTES_SQL},
hours AS (
    SELECT {ROUTE_SQL}, pickup_hour, {median_sql("duration")} AS hour_min
    FROM judged GROUP BY ALL HAVING count(*) >= 20
)
SELECT {ROUTE_SQL}, pickup_hour, count(*) AS trips, hour_min AS median_min,
       count(*) FILTER (duration_min > 1.25 * hour_min) AS late_trips,
       late_trips / count(*) AS late_share, hour_min / judged.median_min AS hour_factor
FROM judged JOIN hours USING ({ROUTE_SQL}, pickup_hour)
GROUP BY {ROUTE_SQL}, pickup_hour, hour_min, judged.median_min
"""


def worst_hour_per_route(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pickup hour with the highest late share for each route."""
    return routes.worst_hour_per_route(
        build_flagged_trips(open_history(spark, folder).trips())
    )


WORST_HOUR_PER_ROUTE_SQL = f"""
WITH {ROUTES_SQL},
hours AS (SELECT {ROUTE_SQL}, pickup_hour, {LATENESS_SQL} FROM judged GROUP BY ALL)
SELECT DISTINCT ON ({ROUTE_SQL})
       {ROUTE_SQL}, pickup_hour AS worst_hour, hours.trips AS hour_trips,
       hours.late_share AS hour_late_share, reliability.late_share AS route_late_share
FROM hours JOIN reliability USING ({ROUTE_SQL})
WHERE hours.trips >= 20 ORDER BY hours.late_share DESC, pickup_hour
"""


def route_buffer_times(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each route's travel time percentiles and its buffer and planning factors."""
    return routes.route_buffer_times(open_history(spark, folder).trips())


ROUTE_BUFFER_TIMES_SQL = f"""
WITH {ROUTES_SQL}
SELECT {ROUTE_SQL}, count(*) AS trips,
       quantile_cont(duration, 0.10) / 100 AS p10_min,
       quantile_cont(duration, 0.50) / 100 AS p50_min,
       quantile_cont(duration, 0.80) / 100 AS p80_min,
       quantile_cont(duration, 0.95) / 100 AS p95_min,
       p95_min / p50_min AS buffer_factor, p95_min / p10_min AS planning_factor
FROM judged GROUP BY {ROUTE_SQL}
"""


def route_direction_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each route with its reverse to find delays that affect only one direction."""
    return routes.route_direction_gap(
        route_reliability(open_history(spark, folder).trips())
    )


ROUTE_DIRECTION_GAP_SQL = f"""
WITH {ROUTES_SQL}
SELECT there.pu_location_id, there.do_location_id, there.trips, there.median_min, there.late_share,
       back.trips AS return_trips, back.median_min AS return_median_min,
       back.late_share AS return_late_share,
       (there.median_min - back.median_min)::DECIMAL(9,3) AS median_gap_min
FROM reliability there
LEFT JOIN reliability back
       ON back.pu_location_id = there.do_location_id AND back.do_location_id = there.pu_location_id
WHERE there.pu_location_id != there.do_location_id
"""


def late_share_confidence(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the 95% Wilson interval for each route's late share with the network-wide share."""
    return routes.late_share_confidence(
        route_reliability(open_history(spark, folder).trips())
    )


LATE_SHARE_CONFIDENCE_SQL = f"""
WITH {ROUTES_SQL},
bounds AS (
    SELECT *, 1.96::DOUBLE AS z, z * sqrt(z * z + 4 * late_trips * (1 - late_share)) AS margin,
           (SELECT avg(is_late::INT) FROM judged) AS network
    FROM reliability
)
SELECT {ROUTE_SQL}, trips, late_share,
       greatest(2 * late_trips + z * z - margin, 0) / (2 * (trips + z * z)) AS share_low,
       (2 * late_trips + z * z + margin) / (2 * (trips + z * z)) AS share_high,
       IF(share_low > network, 'worse', IF(share_high < network, 'better', 'unclear')) AS verdict
FROM bounds
"""


def late_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the sensitivity of the route ranking to the lateness threshold."""
    return routes.late_threshold_sweep(open_history(spark, folder).trips())


LATE_THRESHOLD_SWEEP_SQL = f"""
WITH {ROUTES_SQL},
swept AS (
    SELECT {ROUTE_SQL}, factor, duration_min > factor * median_min AS is_late
    FROM (SELECT *, unnest([1.10, 1.25, 1.50, 2.00]) AS factor FROM judged)
)
SELECT *, dense_rank() OVER (PARTITION BY factor ORDER BY late_share DESC)::INT AS chronic_rank
FROM (SELECT {ROUTE_SQL}, factor, {LATENESS_SQL} FROM swept GROUP BY ALL)
"""


def late_trip_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Compute minutes lost per route, and mean fares and tips for late versus on-time trips."""
    trips = open_history(spark, folder).trips("fare_amount", "tip_amount")
    return routes.late_trip_cost(build_flagged_trips(trips))


LATE_TRIP_COST_SQL = f"""
WITH {ROUTES_SQL}
SELECT {ROUTE_SQL}, count(*) FILTER (is_late) AS late_trips,
       sum(IF(is_late, duration_min - median_min, 0))::DECIMAL(18,3) AS minutes_lost,
       avg(fare_amount) FILTER (is_late) AS late_avg_fare,
       avg(fare_amount) FILTER (NOT is_late) AS other_avg_fare,
       avg(tip_amount) FILTER (is_late) AS late_avg_tip,
       avg(tip_amount) FILTER (NOT is_late) AS other_avg_tip
FROM judged GROUP BY ALL
"""


def late_trip_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Count each route's late trips by cause: detour, low speed or both."""
    return routes.late_trip_causes(open_history(spark, folder).trips())


LATE_TRIP_CAUSES_SQL = f"""
WITH {ROUTES_SQL},
norms AS (
    SELECT {ROUTE_SQL}, {median_sql("(100 * trip_distance_mi)::BIGINT")} AS median_mi,
           {median_sql("speed")} AS median_mph
    FROM judged GROUP BY ALL
),
compared AS (
    SELECT *, 4 * trip_distance_mi > 5 * median_mi AS far,
           5 * avg_speed_mph < 4 * median_mph AS slow
    FROM judged JOIN norms USING ({ROUTE_SQL})
)
SELECT {ROUTE_SQL}, median_min, median_mi, median_mph, count(*) FILTER (is_late) AS late_trips,
       count(*) FILTER (is_late AND far > slow) AS detour_trips,
       count(*) FILTER (is_late AND slow > far) AS slow_trips,
       count(*) FILTER (is_late AND slow AND far) AS slow_detour_trips
FROM compared GROUP BY ALL
"""


def clipped_route_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each route's duration mean and stddev, sigma-clipping outliers the gates missed."""
    return distributions.clipped_route_baseline(open_history(spark, folder).trips())


CLIPPED_ROUTE_BASELINE_SQL = f"""
WITH RECURSIVE {ROUTES_SQL},
passes AS (
    SELECT {ROUTE_SQL}, count(*) AS size, list(duration) AS kept, 0 AS pass FROM judged GROUP BY ALL
    UNION ALL
    SELECT {ROUTE_SQL}, size, survivors, pass + 1
    FROM (
        SELECT *, [x FOR x IN kept IF (n * x - s) * (n * x - s) <= 9 * (n * q - s * s)] AS survivors
        FROM (SELECT *, len(kept) AS n, list_sum(kept) AS s, list_sum([x * x FOR x IN kept]) AS q
              FROM passes)
    )
    WHERE len(survivors) < n
)
SELECT {ROUTE_SQL}, size AS trips, len(kept) AS kept_trips, list_avg(kept) / 100 AS mean_min,
       list_stddev_pop(kept) / 100 AS stddev_min, pass AS rounds
FROM passes QUALIFY pass = max(pass) OVER (PARTITION BY {ROUTE_SQL})
"""
