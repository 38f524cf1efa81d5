"""Trend analyses of trip duration and route reliability."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbtime.operators import trends
from curbtime.operators.lateness import build_flagged_trips
from curbtime.plans.definitions import (
    IN_OWN_FILE_SQL,
    LATENESS_SQL,
    ROUTE_SQL,
    ROUTES_SQL,
    TRIPS_SQL,
    median_sql,
    rounded_ratio_sql,
)
from curbtime.sources.history import open_history


def monthly_route_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Rank routes by late share within each month and compute month-over-month rank changes."""
    return trends.monthly_route_ranks(
        build_flagged_trips(open_history(spark, folder).trips())
    )


MONTHLY_ROUTE_RANKS_SQL = f"""
WITH {ROUTES_SQL},
ranks AS (
    SELECT *, dense_rank() OVER (PARTITION BY month ORDER BY late_share DESC)::INT AS month_rank
    FROM (SELECT {ROUTE_SQL}, month, {LATENESS_SQL} FROM judged GROUP BY ALL)
),
earlier AS (
    SELECT {ROUTE_SQL}, (month + INTERVAL 1 MONTH)::DATE AS month, month_rank AS old_rank FROM ranks
)
SELECT {ROUTE_SQL}, month, trips, late_share, month_rank, old_rank - month_rank AS rank_change
FROM ranks LEFT JOIN earlier USING ({ROUTE_SQL}, month)
"""


def chronic_route_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per streak of consecutive months in which a route is unreliable."""
    return trends.chronic_route_streaks(
        build_flagged_trips(open_history(spark, folder).trips())
    )


CHRONIC_ROUTE_STREAKS_SQL = f"""
WITH {ROUTES_SQL},
bad AS (
    SELECT *, lag(month) OVER (PARTITION BY {ROUTE_SQL} ORDER BY month) AS previous
    FROM (SELECT {ROUTE_SQL}, month, {LATENESS_SQL} FROM judged GROUP BY ALL)
    WHERE 4 * late_trips > trips
),
streaks AS (
    SELECT *, max(IF(previous + INTERVAL 1 MONTH = month, NULL, month))
                  OVER (PARTITION BY {ROUTE_SQL} ORDER BY month) AS first_month
    FROM bad
)
SELECT {ROUTE_SQL}, first_month, max(month) AS last_month, count(*)::INT AS months,
       sum(trips)::BIGINT AS trips, sum(late_trips)::BIGINT AS late_trips
FROM streaks GROUP BY ALL HAVING count(*) >= 2
"""


def trailing_baseline_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly lateness against each route's median over the previous three months."""
    return trends.trailing_baseline_lateness(open_history(spark, folder).trips())


TRAILING_BASELINE_LATENESS_SQL = f"""
WITH {TRIPS_SQL},
baselines AS (
    SELECT {ROUTE_SQL}, target AS month, count(*) AS baseline_trips,
           {median_sql("duration")} AS baseline_median_min
    FROM (SELECT DISTINCT {ROUTE_SQL}, month AS target FROM trips) JOIN trips USING ({ROUTE_SQL})
    WHERE date_diff('month', trips.month, target) BETWEEN 1 AND 3
    GROUP BY ALL HAVING count(*) >= 30
)
SELECT {ROUTE_SQL}, month, baseline_trips, baseline_median_min, {LATENESS_SQL}
FROM (SELECT *, duration_min > 1.25 * baseline_median_min AS is_late
      FROM trips JOIN baselines USING ({ROUTE_SQL}, month))
GROUP BY ALL
"""


def route_slowdown_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a linear trend to each route's trip durations, in minutes per year."""
    return trends.route_slowdown_trend(open_history(spark, folder).trips("source_file"))


ROUTE_SLOWDOWN_TREND_SQL = f"""
WITH {TRIPS_SQL},
points AS (
    SELECT *, (pickup_ts::DATE - DATE '1970-01-01')::HUGEINT AS x FROM trips WHERE {IN_OWN_FILE_SQL}
)
SELECT {ROUTE_SQL}, count(*) AS trips, avg(duration) / 100 AS mean_min,
       min(pickup_ts)::DATE AS first_date, max(pickup_ts)::DATE AS last_date,
       3.65::DOUBLE * (count(*) * sum(x * duration) - sum(x) * sum(duration))
           / nullif(count(*) * sum(x * x) - sum(x) * sum(x), 0) AS minutes_per_year
FROM points GROUP BY ALL HAVING count(*) >= 200
"""


def calendar_monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the monthly trend with empty months and YoY change, excluding out-of-month trips."""
    return trends.calendar_monthly_trend(
        open_history(spark, folder).trips("source_file")
    )


CALENDAR_MONTHLY_TREND_SQL = f"""
WITH {TRIPS_SQL},
months AS (
    SELECT month, sum(duration) AS s, count(*)::HUGEINT AS n
    FROM trips WHERE {IN_OWN_FILE_SQL} GROUP BY ALL
),
calendar AS (
    SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
    FROM months
),
recent AS (
    SELECT *, coalesce(s, 0) AS s0, coalesce(n, 1) AS n0,
           coalesce(lag(s) OVER w, 0) AS s1, coalesce(lag(n) OVER w, 1) AS n1,
           coalesce(lag(s, 2) OVER w, 0) AS s2, coalesce(lag(n, 2) OVER w, 1) AS n2,
           lag(s) OVER w AS sm, lag(s, 12) OVER w AS sy, lag(n, 12) OVER w AS ny,
           nullif(count(n) OVER (w ROWS 2 PRECEDING), 0) AS k
    FROM calendar LEFT JOIN months USING (month) WINDOW w AS (ORDER BY month)
),
hundredths AS (
    SELECT *, {rounded_ratio_sql("s", "n")} AS mean,
           {rounded_ratio_sql("s0*n1*n2 + s1*n0*n2 + s2*n0*n1", "k*n0*n1*n2")} AS moving,
           {rounded_ratio_sql("s*n1 - sm*n", "n*n1")} AS monthly,
           {rounded_ratio_sql("s*ny - sy*n", "n*ny")} AS yearly
    FROM recent
)
SELECT month, coalesce(n, 0)::BIGINT AS trips, (mean * 0.01)::DECIMAL(8,2) AS avg_duration_min,
       (moving * 0.01)::DECIMAL(8,2) AS moving_avg_3mo,
       (monthly * 0.01)::DECIMAL(8,2) AS mom_change, (yearly * 0.01)::DECIMAL(8,2) AS yoy_change
FROM hundredths ORDER BY month
"""


def mix_adjusted_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a monthly slowdown index that controls for changes in route mix."""
    return trends.mix_adjusted_trend(
        build_flagged_trips(open_history(spark, folder).trips())
    )


MIX_ADJUSTED_TREND_SQL = f"""
WITH {ROUTES_SQL}
SELECT month, count(*) AS trips, avg(duration_min) AS actual_min, avg(median_min) AS expected_min,
       actual_min / expected_min AS slowdown_index,
       slowdown_index / lag(slowdown_index) OVER (ORDER BY month) AS index_ratio
FROM judged GROUP BY month
"""
