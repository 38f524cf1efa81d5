"""Joins with the zone lookup table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbtime.schemas import FIRST_LOCATION_ID, LAST_LOCATION_ID, ROUTE_KEYS


def filter_valid_zones(zones: DataFrame) -> DataFrame:
    """Return zones with a valid location id. The id is the key, so there are at most 265 rows."""
    return zones.filter(
        f"location_id BETWEEN {FIRST_LOCATION_ID} AND {LAST_LOCATION_ID}"
    ).withColumn("location_id", F.expr("try_cast(location_id AS smallint)"))


def join_zone_lookup(
    df: DataFrame, zones: DataFrame, join_key: str, *zone_exprs: str, how: str = "inner"
) -> DataFrame:
    """Broadcast-join the zone lookup on the location id in `join_key`, adding `zone_exprs`."""
    lookup = filter_valid_zones(zones).selectExpr(
        f"location_id AS {join_key}", *zone_exprs
    )
    return df.join(F.broadcast(lookup), join_key, how)


def with_name_ids(zones: DataFrame, *name_columns: str) -> DataFrame:
    """Add `name_id`, the minimum id among zones with equal `name_columns` (null-safe).

    Trips can then be grouped by name on a two-byte key, and the names looked up afterwards.
    """
    return filter_valid_zones(zones).selectExpr(
        "*",
        f"min(location_id) OVER (PARTITION BY {', '.join(name_columns)}) AS name_id",
    )


def with_zone_names(df: DataFrame, zones: DataFrame) -> DataFrame:
    """Add pickup and dropoff borough and zone names, dropping rows where either id is unmatched."""
    for join_key, side in zip(ROUTE_KEYS, ("pickup", "dropoff")):
        df = join_zone_lookup(
            df, zones, join_key, f"borough AS {side}_borough", f"zone AS {side}_zone"
        )
    return df


def trips_with_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return each trip's pickup time, route, duration and speed with its borough and zone names."""
    return with_zone_names(trips, zones).select(
        "pickup_ts",
        *ROUTE_KEYS,
        "duration_min",
        "avg_speed_mph",
        "pickup_borough",
        "pickup_zone",
        "dropoff_borough",
        "dropoff_zone",
    )


def unmatched_zone_ids(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Find pickup and dropoff ids with no lookup row (`no_row`) or a null zone name (`no_name`).

    Reports drop the former and show the latter without a name.
    """
    location_counts = (
        trips.groupBy(*ROUTE_KEYS)
        .count()
        .selectExpr(
            "stack(2, 'pickup', pu_location_id, 'dropoff', do_location_id) AS (side, location_id)",
            "count",
        )
        .groupBy("side", "location_id")
        .agg(F.expr("sum(count) AS trips"))
        .selectExpr("*", "trips / sum(trips) OVER (PARTITION BY side) AS trip_share")
    )
    return (
        join_zone_lookup(
            location_counts, zones, "location_id", "zone", "true AS listed", how="left"
        )
        .filter("zone IS NULL")
        .selectExpr(
            "side",
            "location_id",
            "IF(listed, 'no_name', 'no_row') AS problem",
            "trips",
            "trip_share",
        )
    )
