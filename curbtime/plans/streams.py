"""Backfills that replay a stored table through a streaming job and return its stored output.

To resume an interrupted backfill, rerun it with the same `workspace`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbtime.operators.cleaning import JOURNEY_COLUMNS, SOURCE_COLUMNS, clean_trips
from curbtime.operators.gates import GATE_INPUT_COLUMNS
from curbtime.operators.lateness import route_medians
from curbtime.plans.definitions import (
    DELIVERED_ROWS_SQL,
    ROUTE_SQL,
    ROUTES_SQL,
    STORED_ROWS_SQL,
    TRIP_COLUMNS_SQL,
    TRIPS_SQL,
    trips_sql,
)
from curbtime.schemas import TRIP_COLUMNS
from curbtime.sources.tables import Tables
from curbtime.storage.scratch import new_workspace
from curbtime.streaming import reports, trips, windows


def _read_trip_stream(tables: Tables, workspace: str) -> DataFrame:
    return clean_trips(
        tables.raw_stream(GATE_INPUT_COLUMNS, workspace), JOURNEY_COLUMNS
    )


def stream_clean_trips(
    spark: SparkSession, folder: str, workspace: str = ""
) -> DataFrame:
    """Apply quality gates to the raw trip stream and append accepted rows to a clean table."""
    path = workspace or new_workspace(spark, "clean-stream")
    raw_stream = Tables(spark, folder).raw_stream(SOURCE_COLUMNS, path)
    return trips.clean_trips_job(raw_stream, path).catch_up()


def stream_deduplicate_trips(
    spark: SparkSession, folder: str, workspace: str = ""
) -> DataFrame:
    """Deduplicate the raw trip stream within and across source files."""
    path = workspace or new_workspace(spark, "distinct-stream")
    raw_stream = Tables(spark, folder).raw_stream(list(TRIP_COLUMNS), path)
    return trips.deduplicate_job(raw_stream, path).catch_up()


DISTINCT_RAW_ROWS_SQL = f"SELECT DISTINCT {TRIP_COLUMNS_SQL} FROM ({STORED_ROWS_SQL})"


def stream_hourly_profile(
    spark: SparkSession, folder: str, workspace: str = ""
) -> DataFrame:
    """Update the hourly profile from the trip stream."""
    path = workspace or new_workspace(spark, "hourly-stream")
    return reports.hourly_profile_job(
        _read_trip_stream(Tables(spark, folder), path), path
    ).catch_up()


def stream_monthly_trend(
    spark: SparkSession, folder: str, workspace: str = ""
) -> DataFrame:
    """Update the monthly trend from the trip stream, revising months with late-arriving data."""
    path = workspace or new_workspace(spark, "monthly-stream")
    return reports.monthly_trend_job(
        _read_trip_stream(Tables(spark, folder), path), path
    ).catch_up()


def stream_unreliable_routes(
    spark: SparkSession, folder: str, workspace: str = ""
) -> DataFrame:
    """Maintain an exact ranking of unreliable routes from the trip stream."""
    path = workspace or new_workspace(spark, "route-stream")
    tables = Tables(spark, folder)
    job = reports.unreliable_routes_job(
        _read_trip_stream(tables, path), tables.zones(), path
    )
    return job.catch_up()


def stream_late_alerts(
    spark: SparkSession, folder: str, workspace: str = ""
) -> DataFrame:
    """Emit an alert for each incoming trip that is late against its route's historical median."""
    path = workspace or new_workspace(spark, "alert-stream")
    tables = Tables(spark, folder)
    delivered_stream = tables.delivered_stream(
        [*GATE_INPUT_COLUMNS, "source_file"], path
    )
    trip_stream = clean_trips(delivered_stream, [*JOURNEY_COLUMNS, "source_file"])
    return trips.late_alerts_job(
        trip_stream, route_medians(tables.trips()), path
    ).catch_up()


LATE_ALERTS_SQL = f"""
WITH history AS (WITH {ROUTES_SQL} FROM routes), {trips_sql(DELIVERED_ROWS_SQL)}
SELECT source_file, pickup_ts, {ROUTE_SQL}, duration_min, median_min,
       (duration_min - median_min)::DECIMAL(9,3) AS minutes_over
FROM trips JOIN history USING ({ROUTE_SQL}) WHERE duration_min > 1.25 * median_min
"""


def stream_zone_speed_windows(
    spark: SparkSession, folder: str, workspace: str = ""
) -> DataFrame:
    """Aggregate speed by pickup zone over one-hour windows that slide every 30 minutes."""
    path = workspace or new_workspace(spark, "speed-stream")
    trip_stream = _read_trip_stream(Tables(spark, folder), path)
    return windows.zone_speed_windows_job(trip_stream, path).catch_up()


ZONE_SPEED_WINDOWS_SQL = f"""
WITH {TRIPS_SQL},
halves AS (SELECT *, time_bucket(INTERVAL 30 MINUTE, pickup_ts) AS half FROM trips)
SELECT pu_location_id, window_start, count(*) AS trips, avg(speed) / 100 AS avg_speed_mph,
       (min(speed) * 0.01)::DECIMAL(6,2) AS min_speed_mph
FROM (SELECT *, unnest([half, half - INTERVAL 30 MINUTE]) AS window_start FROM halves)
GROUP BY ALL
"""


def stream_delay_episodes(
    spark: SparkSession, folder: str, workspace: str = ""
) -> DataFrame:
    """Sessionize the stream's late trips into delay episodes by pickup zone."""
    path = workspace or new_workspace(spark, "episode-stream")
    tables = Tables(spark, folder)
    medians = route_medians(tables.trips())
    return windows.delay_episodes_job(
        _read_trip_stream(tables, path), medians, path
    ).catch_up()


DELAY_EPISODES_SQL = f"""
WITH {ROUTES_SQL},
pauses AS (
    SELECT *, pickup_ts - lag(pickup_ts) OVER w AS pause
    FROM judged WHERE is_late WINDOW w AS (PARTITION BY pu_location_id ORDER BY pickup_ts)
),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE)
                  OVER (PARTITION BY pu_location_id ORDER BY pickup_ts) AS episode
    FROM pauses
)
SELECT pu_location_id, min(pickup_ts) AS first_pickup, max(pickup_ts) AS last_pickup,
       count(*) AS late_trips, sum(duration_min - median_min)::DECIMAL(18,3) AS minutes_lost
FROM numbered GROUP BY pu_location_id, episode
"""
