"""Jobs that build and maintain warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbtime.loading.route_state import RouteState
from curbtime.loading.transform import rebuild_clean, rebuild_quarantine
from curbtime.operators import cleaning, duplicates
from curbtime.plans.definitions import (
    CLEAN_COLUMNS_SQL,
    ROUTE_SQL,
    TRIP_COLUMNS_SQL,
    TRIPS_SQL,
    replaced_rows_sql,
    routes_sql,
)
from curbtime.schemas import ROUTE_KEYS
from curbtime.sources.tables import Tables
from curbtime.storage.registry import Registry
from curbtime.storage.scratch import new_workspace
from curbtime.storage.tables import write_new_table
from curbtime.storage.warehouse import Warehouse


def create_warehouse(tables: Tables, workspace: str = "") -> Warehouse:
    """Create a warehouse initialized from the source raw table without copying its data."""
    warehouse = Warehouse(
        tables.spark, workspace or new_workspace(tables.spark, "warehouse")
    )
    warehouse.raw.adopt(tables.path("raw_trips"))
    return warehouse


def clean_trips(spark: SparkSession, folder: str, workspace: str = "") -> DataFrame:
    """Filter, cast and validate all raw trips, then publish and return the clean table."""
    warehouse = create_warehouse(Tables(spark, folder), workspace)
    rebuild_clean(warehouse)
    return warehouse.clean.read()


CLEAN_TRIP_VALUES_SQL = f"WITH {TRIPS_SQL} SELECT {CLEAN_COLUMNS_SQL} FROM trips"


def rejected_trips(spark: SparkSession, folder: str, workspace: str = "") -> DataFrame:
    """Rebuild and return the quarantine table of rejected raw rows and the gates they failed."""
    warehouse = create_warehouse(Tables(spark, folder), workspace)
    rebuild_quarantine(warehouse)
    return warehouse.quarantine.read()


REJECTED_TRIPS_SQL = f"""
WITH {TRIPS_SQL}
SELECT {TRIP_COLUMNS_SQL}, source_file, failed_gates[1] AS first_gate, failed_gates
FROM measured WHERE len(failed_gates) > 0
"""


def deduplicate_trips(
    spark: SparkSession, folder: str, workspace: str = ""
) -> DataFrame:
    """Store deduplicated clean trips and return their main columns with copy and file counts."""
    deduplicated = duplicates.deduplicate_trips(Tables(spark, folder).raw())
    stored_trips = write_new_table(
        deduplicated.selectExpr("monotonically_increasing_id() AS trip_id", "*"),
        workspace or new_workspace(spark, "distinct-trips"),
    )
    columns = [
        "pickup_ts",
        "dropoff_ts",
        *ROUTE_KEYS,
        "duration_min",
        "total_amount",
        "source_file",
    ]
    return stored_trips.select(*columns, "copies", "files")


DEDUPLICATE_TRIPS_SQL = f"""
WITH {TRIPS_SQL}
SELECT pickup_ts, dropoff_ts, {ROUTE_SQL}, duration_min, total_amount,
       min(source_file) AS source_file, count(*) AS copies, count(DISTINCT source_file) AS files
FROM trips GROUP BY raw_row, pickup_ts, dropoff_ts, {ROUTE_SQL}, duration_min, total_amount
"""


def incremental_route_refresh(
    spark: SparkSession, folder: str, workspace: str = ""
) -> DataFrame:
    """Initialize route state from loaded files, apply delivered files and return route metrics."""
    tables = Tables(spark, folder)
    state = RouteState(spark, workspace or new_workspace(spark, "route-state"))
    state.replace_files(tables.trips("source_file"))
    state.replace_files(
        cleaning.clean_trips(tables.delivered()), tables.delivered_files()
    )
    state.refresh()
    return state.read()


INCREMENTAL_ROUTE_REFRESH_SQL = f"""
WITH {routes_sql(replaced_rows_sql("SELECT source_file FROM delivered_trips"))}
SELECT {ROUTE_SQL}, trips, median_min, late_trips, late_share FROM reliability
"""


def registry_upsert(spark: SparkSession, folder: str, workspace: str = "") -> DataFrame:
    """Upsert a batch of load status events into the registry and return the stored result."""
    tables = Tables(spark, folder)
    registry = Registry(spark, workspace or new_workspace(spark, "registry"))
    registry.replace(tables.read("load_registry"))
    registry.merge(tables.read("load_events"))
    return registry.read()


REGISTRY_UPSERT_SQL = """
WITH RECURSIVE
events AS (
    SELECT source_file, coalesce(status, 'in_progress') AS kind, row_count AS counted, event_at,
           row_number() OVER (PARTITION BY source_file ORDER BY event_id) AS step
    FROM (SELECT DISTINCT * FROM load_events)
    WHERE kind IN ('in_progress', 'completed', 'failed')
),
replay AS (
    SELECT source_file, 0::BIGINT AS done, status, row_count, started_at, completed_at
    FROM load_registry FULL JOIN (SELECT DISTINCT source_file FROM events) USING (source_file)
    UNION ALL
    SELECT replay.source_file, step,
           IF(kind = 'in_progress' OR status IS NOT NULL, kind, NULL),
           IF(kind = 'completed' AND status IS NOT NULL, counted, row_count),
           IF(kind = 'in_progress', event_at, started_at),
           CASE WHEN kind = 'in_progress' THEN NULL
                WHEN kind = 'completed' AND status IS NOT NULL THEN event_at
                ELSE completed_at END
    FROM replay JOIN events ON events.source_file = replay.source_file AND step = done + 1
)
SELECT source_file, status, row_count, started_at, completed_at
FROM replay WHERE status IS NOT NULL QUALIFY done = max(done) OVER (PARTITION BY source_file)
"""
