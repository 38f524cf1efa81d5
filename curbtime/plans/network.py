"""Network-wide jobs: hourly, borough, airport and graph analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbtime.operators import congestion, graph, hour_effects, network
from curbtime.operators.lateness import (
    build_flagged_trips,
    route_medians,
    route_reliability,
)
from curbtime.operators.reports import rank_slow_zones
from curbtime.plans.definitions import (
    LATENESS_SQL,
    ROUTE_SQL,
    ROUTES_SQL,
    TRIPS_SQL,
    median_sql,
)
from curbtime.plans.reports import SLOWEST_ZONES_SQL
from curbtime.sources.history import open_history


def weekday_hour_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate network-wide lateness by weekday and pickup hour."""
    return network.weekday_hour_lateness(
        build_flagged_trips(open_history(spark, folder).trips())
    )


WEEKDAY_HOUR_LATENESS_SQL = f"""
WITH {ROUTES_SQL}
SELECT *, late_share / (SELECT nullif(avg(is_late::INT), 0) FROM judged) AS lift
FROM (
    SELECT isodow(pickup_ts)::INT AS weekday, pickup_hour, {LATENESS_SQL} FROM judged GROUP BY ALL
)
"""


def borough_flow_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up trip count, duration and speed by borough pair, origin, destination and overall."""
    tables = open_history(spark, folder)
    return network.borough_flow_rollup(tables.trips(), tables.zones())


BOROUGH_FLOW_ROLLUP_SQL = f"""
WITH {TRIPS_SQL}
SELECT ['pair', 'pickup', 'dropoff', 'all'][grouping(origin.borough, destination.borough) + 1]
           AS level,
       origin.borough AS pickup_borough, destination.borough AS dropoff_borough, count(*) AS trips,
       avg(duration_min) AS avg_duration_min,
       {median_sql("speed")}::DECIMAL(7,3) AS median_speed_mph
FROM trips
JOIN zones origin ON origin.location_id = pu_location_id
JOIN zones destination ON destination.location_id = do_location_id
GROUP BY CUBE (origin.borough, destination.borough) HAVING count(*) > 0
"""


def airport_reliability(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the lateness of airport trips with all other trips by pickup hour."""
    tables = open_history(spark, folder)
    return network.airport_reliability(
        build_flagged_trips(tables.trips()), tables.zones()
    )


AIRPORT_RELIABILITY_SQL = f"""
WITH {ROUTES_SQL},
airports AS (SELECT location_id FROM zones WHERE service_zone = 'Airports'),
marked AS (
    SELECT *, (pu_location_id IN (FROM airports))::INT
              + 2 * (do_location_id IN (FROM airports))::INT AS kind
    FROM judged
)
SELECT ['other', 'from_airport', 'to_airport', 'between_airports'][kind + 1] AS trip_kind,
       pickup_hour, count(*) AS trips, avg(is_late::INT) AS late_share,
       avg(duration_min - median_min) FILTER (is_late) AS avg_minutes_over
FROM marked GROUP BY ALL
"""


def persistent_slow_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many hours of the day each zone ranks in the five slowest, and its longest run."""
    tables = open_history(spark, folder)
    return network.persistent_slow_zones(
        rank_slow_zones(tables.trips(), tables.zones())
    )


PERSISTENT_SLOW_ZONES_SQL = f"""
WITH listed AS (
    SELECT *, list(pickup_hour) OVER (PARTITION BY borough, zone) AS hours
    FROM ({SLOWEST_ZONES_SQL})
),
runs AS (
    SELECT *, [h FOR h IN range(pickup_hour, 25) IF h NOT IN hours][1] - pickup_hour AS run
    FROM listed
)
SELECT borough, zone, count(*)::INT AS hours_listed, min(slowness_rank) AS best_rank,
       max(run)::INT AS longest_run,
       first(pickup_hour ORDER BY run DESC, pickup_hour) AS run_start_hour
FROM runs GROUP BY ALL
"""


def disruption_days(spark: SparkSession, folder: str) -> DataFrame:
    """Flag days on which a borough's late share is far above its trailing four-week baseline."""
    tables = open_history(spark, folder)
    return network.disruption_days(build_flagged_trips(tables.trips()), tables.zones())


DISRUPTION_DAYS_SQL = f"""
WITH {ROUTES_SQL},
days AS (
    SELECT borough, pickup_ts::DATE AS pickup_date, {LATENESS_SQL}
    FROM judged JOIN zones ON location_id = pu_location_id GROUP BY ALL
)
SELECT today.borough, today.pickup_date, today.trips, today.late_share,
       sum(past.late_trips) / sum(past.trips) AS baseline_share,
       coalesce(today.trips >= 20
                AND 2 * today.late_trips * sum(past.trips) > 3 * sum(past.late_trips) * today.trips,
                false) AS disrupted
FROM days today
LEFT JOIN days past ON past.borough IS NOT DISTINCT FROM today.borough
                   AND past.pickup_date BETWEEN today.pickup_date - 28 AND today.pickup_date - 1
GROUP BY today.borough, today.pickup_date, today.trips, today.late_share, today.late_trips
"""


def trips_in_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Count in-progress and overdue trips at 15-minute intervals."""
    trips = open_history(spark, folder).trips()
    return network.trips_in_progress(trips, route_medians(trips))


TRIPS_IN_PROGRESS_SQL = f"""
WITH {ROUTES_SQL},
marks AS (
    SELECT *,
           unnest(range(date_trunc('hour', pickup_ts), dropoff_ts, INTERVAL 15 MINUTE)) AS mark_ts
    FROM trips LEFT JOIN routes USING ({ROUTE_SQL})
)
SELECT mark_ts, count(*) AS in_progress, avg(avg_speed_mph) AS avg_speed_mph,
       count(*) FILTER (epoch_us(mark_ts) - epoch_us(pickup_ts) > median_min * 75000000) AS overdue
FROM marks WHERE mark_ts >= pickup_ts GROUP BY ALL
"""


def fastest_zone_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Compute all-pairs shortest paths by median duration over routes with enough trips."""
    return graph.fastest_zone_paths(route_medians(open_history(spark, folder).trips()))


def zone_flow_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Score zones by centrality in the trip flow graph, to show where delays matter most."""
    return graph.zone_flow_rank(open_history(spark, folder).trips())


def unreliable_corridors(spark: SparkSession, folder: str) -> DataFrame:
    """Group zones into corridors: the connected components formed by unreliable routes."""
    return graph.unreliable_corridors(
        route_reliability(open_history(spark, folder).trips())
    )


UNRELIABLE_CORRIDORS_SQL = f"""
WITH RECURSIVE {ROUTES_SQL},
bad AS (SELECT {ROUTE_SQL} FROM reliability WHERE 10 * late_trips >= 3 * trips),
links AS (SELECT {ROUTE_SQL} FROM bad UNION SELECT do_location_id, pu_location_id FROM bad),
reach AS (
    SELECT DISTINCT id AS location_id, id FROM (SELECT unnest([{ROUTE_SQL}]) AS id FROM routes)
    UNION SELECT location_id, do_location_id FROM reach JOIN links ON pu_location_id = id
)
SELECT location_id, min(id) AS corridor_id, count(DISTINCT id)::INT AS corridor_zones,
       count(do_location_id)::INT AS corridor_routes
FROM reach LEFT JOIN bad ON pu_location_id = id GROUP BY ALL
"""


def route_hour_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the slowdown effect of each hour, controlling for route mix."""
    return hour_effects.route_hour_effects(open_history(spark, folder).trips())


def congestion_at_pickup(spark: SparkSession, folder: str) -> DataFrame:
    """For each trip, aggregate delays of trips from its zone ending in the hour before pickup."""
    return congestion.congestion_at_pickup(
        build_flagged_trips(open_history(spark, folder).trips())
    )


CONGESTION_AT_PICKUP_SQL = f"""
WITH {ROUTES_SQL},
recent AS (
    SELECT p.pu_location_id, p.pickup_ts, count(r.dropoff_ts) AS recent_trips,
           count(*) FILTER (r.is_late) AS recent_late_trips,
           sum(r.duration_min) / sum(r.median_min) AS slowdown
    FROM (SELECT DISTINCT pu_location_id, pickup_ts FROM judged) p
    LEFT JOIN judged r ON r.pu_location_id = p.pu_location_id AND r.dropoff_ts <= p.pickup_ts
                      AND r.dropoff_ts > p.pickup_ts - INTERVAL 60 MINUTE
    GROUP BY ALL
)
SELECT pickup_ts, {ROUTE_SQL}, duration_min, median_min, recent_trips, recent_late_trips, slowdown,
       median_min * coalesce(slowdown, 1) AS expected_min
FROM judged JOIN recent USING (pu_location_id, pickup_ts)
"""
