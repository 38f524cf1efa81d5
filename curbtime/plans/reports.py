"""The four standard reports and the tables underlying the route ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbtime.loading.publishing import publish_reports
from curbtime.loading.transform import rebuild_clean
from curbtime.loading.zones import store_zones
from curbtime.operators import lateness, reports, zones
from curbtime.plans.definitions import (
    ROUTE_SQL,
    ROUTES_SQL,
    TRIPS_SQL,
    median_sql,
    rounded_ratio_sql,
)
from curbtime.plans.warehouse import create_warehouse
from curbtime.sources.history import open_history
from curbtime.sources.tables import Tables


def hourly_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean duration and speed by pickup hour, comparing duration with the daily mean."""
    return reports.hourly_profile(open_history(spark, folder).trips())


HOURLY_PROFILE_SQL = f"""
WITH {TRIPS_SQL},
hours AS (
    SELECT pickup_hour, count(*) AS trips,
           {rounded_ratio_sql("sum(duration)", "count(*)")} AS mean_duration,
           {rounded_ratio_sql("sum(speed)", "count(*)")} AS mean_speed
    FROM trips GROUP BY ALL
),
compared AS (SELECT *, count(*) OVER () AS n, sum(mean_duration) OVER () AS total FROM hours)
SELECT pickup_hour, trips,
       (mean_duration * 0.01)::DECIMAL(8,2) AS avg_duration_min,
       (mean_speed * 0.01)::DECIMAL(6,2) AS avg_speed_mph,
       ({rounded_ratio_sql("mean_duration * n - total", "n")} * 0.01)::DECIMAL(8,2)
           AS delta_vs_daily_avg
FROM compared ORDER BY pickup_hour
"""


def slowest_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five slowest pickup zones for each hour, ranked by median speed."""
    tables = open_history(spark, folder)
    return reports.slowest_zones(tables.trips(), tables.zones())


SLOWEST_ZONES_SQL = f"""
WITH {TRIPS_SQL},
speeds AS (
    SELECT pickup_hour, borough, zone, count(*) AS trips, {median_sql("speed")} AS median_mph
    FROM trips JOIN zones ON location_id = pu_location_id
    GROUP BY ALL HAVING count(*) >= 100
)
SELECT pickup_hour, borough, zone, trips, round(median_mph, 2)::DECIMAL(6,2) AS median_speed_mph,
       rank() OVER (PARTITION BY pickup_hour ORDER BY median_mph)::INT AS slowness_rank
FROM speeds QUALIFY slowness_rank <= 5 ORDER BY pickup_hour, slowness_rank
"""


def unreliable_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 routes that most often exceed their median duration by more than 25%."""
    tables = open_history(spark, folder)
    return reports.unreliable_routes(tables.trips(), tables.zones())


ROUTE_RANKING_SQL = f"""
SELECT (SELECT zone FROM zones WHERE location_id = pu_location_id) AS pickup_zone,
       (SELECT zone FROM zones WHERE location_id = do_location_id) AS dropoff_zone,
       trips,
       round(median_min, 1)::DECIMAL(8,1) AS median_min,
       ({rounded_ratio_sql("1000 * late_trips", "trips")} * 0.1)::DECIMAL(4,1)
           AS pct_trips_25pct_over_median,
       dense_rank() OVER (ORDER BY late_share DESC)::INT AS chronic_rank
FROM reliability
WHERE pu_location_id IN (SELECT location_id FROM zones)
  AND do_location_id IN (SELECT location_id FROM zones)
ORDER BY chronic_rank, {ROUTE_SQL} LIMIT 20
"""
UNRELIABLE_ROUTES_SQL = f"WITH {ROUTES_SQL} {ROUTE_RANKING_SQL}"


def monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly mean duration, its moving average and its month-over-month change."""
    return reports.monthly_trend(open_history(spark, folder).trips())


MONTHLY_TREND_SQL = f"""
WITH {TRIPS_SQL},
months AS (SELECT month, sum(duration) AS s0, count(*)::HUGEINT AS n0 FROM trips GROUP BY ALL),
recent AS (
    SELECT *, lag(s0, 1, 0) OVER w AS s1, lag(n0, 1, 1) OVER w AS n1,
           lag(s0, 2, 0) OVER w AS s2, lag(n0, 2, 1) OVER w AS n2,
           least(row_number() OVER w, 3) AS k
    FROM months WINDOW w AS (ORDER BY month)
),
hundredths AS (
    SELECT *, {rounded_ratio_sql("s0", "n0")} AS mean,
           {rounded_ratio_sql("s0*n1*n2 + s1*n0*n2 + s2*n0*n1", "k*n0*n1*n2")} AS moving,
           IF(k > 1, {rounded_ratio_sql("s0*n1 - s1*n0", "n0*n1")}, NULL) AS step
    FROM recent
)
SELECT month, n0::BIGINT AS trips, (mean * 0.01)::DECIMAL(8,2) AS avg_duration_min,
       (moving * 0.01)::DECIMAL(8,2) AS moving_avg_3mo, (step * 0.01)::DECIMAL(8,2) AS mom_change
FROM hundredths ORDER BY month
"""


def report_suite(spark: SparkSession, folder: str, workspace: str = "") -> DataFrame:
    """Store clean trips and zones, publish all four reports from them, and return a summary."""
    tables = Tables(spark, folder)
    warehouse = create_warehouse(tables, workspace)
    store_zones(warehouse, tables.zones())
    rebuild_clean(warehouse)
    return reports.summarize_reports(publish_reports(warehouse))


REPORT_SUITE_SQL = f"""
SELECT 'hourly_profile' AS report, pickup_hour, NULL::DATE AS month, NULL::TEXT AS pickup_zone,
       NULL::TEXT AS dropoff_zone, trips, avg_duration_min AS measure, NULL::INT AS report_rank
FROM ({HOURLY_PROFILE_SQL})
UNION ALL SELECT 'slowest_zones', pickup_hour, NULL, zone, NULL, trips, median_speed_mph,
                 slowness_rank
FROM ({SLOWEST_ZONES_SQL})
UNION ALL SELECT 'unreliable_routes', NULL, NULL, pickup_zone, dropoff_zone, trips,
                 pct_trips_25pct_over_median, chronic_rank
FROM ({UNRELIABLE_ROUTES_SQL})
UNION ALL SELECT 'monthly_trend', NULL, month, NULL, NULL, trips, moving_avg_3mo, NULL
FROM ({MONTHLY_TREND_SQL})
"""


def trips_with_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Inner join trips to the zone lookup to add pickup and dropoff borough and zone names."""
    tables = open_history(spark, folder)
    return zones.trips_with_zones(tables.trips(), tables.zones())


TRIPS_WITH_ZONES_SQL = f"""
WITH {TRIPS_SQL}
SELECT pickup_ts, {ROUTE_SQL}, duration_min, avg_speed_mph,
       origin.borough AS pickup_borough, origin.zone AS pickup_zone,
       destination.borough AS dropoff_borough, destination.zone AS dropoff_zone
FROM trips
JOIN zones origin ON origin.location_id = pu_location_id
JOIN zones destination ON destination.location_id = do_location_id
"""


def route_reliability(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the median duration and late share for each route with at least 200 trips."""
    return lateness.route_reliability(open_history(spark, folder).trips())


ROUTE_TABLE_SQL = (
    f"SELECT {ROUTE_SQL}, trips, median_min, late_trips, late_share FROM reliability"
)
ROUTE_RELIABILITY_SQL = f"WITH {ROUTES_SQL} {ROUTE_TABLE_SQL}"


def late_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Return each late trip with its route's median duration and the minutes over that median."""
    trips = open_history(spark, folder).trips("source_file")
    return lateness.late_trips(lateness.build_flagged_trips(trips))


LATE_TRIPS_SQL = f"""
WITH {ROUTES_SQL}
SELECT source_file, pickup_ts, {ROUTE_SQL}, duration_min, median_min,
       (duration_min - median_min)::DECIMAL(9,3) AS minutes_over
FROM judged WHERE is_late
"""
