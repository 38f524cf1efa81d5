"""The four standard reports.

Each is split into additive aggregates and a final step that reads only those aggregates, so
streaming jobs can keep the aggregates as state and share the final step with the batch report.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbtime.functions.numbers import exact_mean, exact_ratio, round_mean
from curbtime.functions.times import month_start
from curbtime.operators import histograms
from curbtime.operators.lateness import LATE_FACTOR, MIN_ROUTE_TRIPS, route_reliability
from curbtime.operators.zones import join_zone_lookup, with_name_ids, with_zone_names
from curbtime.schemas import ROUTE_KEYS

# Minimum trip count to rank a zone in a given hour, and the number of zones and routes to report.
MIN_ZONE_HOUR_TRIPS = 100
TOP_N_ZONES = 5
TOP_N_ROUTES = 20


def hourly_totals(trips: DataFrame) -> DataFrame:
    return trips.groupBy(F.expr("hour(pickup_ts) AS pickup_hour")).agg(
        F.expr("count(*) AS trips"),
        F.expr("sum(duration_min) AS total_min"),
        F.expr("sum(avg_speed_mph) AS total_mph"),
        F.expr("count(avg_speed_mph) AS speeds"),
    )


def hourly_profile_from_totals(totals: DataFrame) -> DataFrame:
    daily_mean = exact_mean("sum(avg_duration_min) OVER ()", "count(*) OVER ()")
    return (
        totals.selectExpr(
            "pickup_hour",
            "trips",
            f"{round_mean(exact_mean('total_min', 'trips'))} AS avg_duration_min",
            f"{round_mean(exact_mean('total_mph', 'speeds'), 'decimal(6,2)')} AS avg_speed_mph",
        )
        .selectExpr(
            "*",
            f"{round_mean(f'avg_duration_min - {daily_mean}')} AS delta_vs_daily_avg",
        )
        .orderBy("pickup_hour")
    )


def hourly_profile(trips: DataFrame) -> DataFrame:
    """Compute mean duration and speed by pickup hour, with each hour's delta from the daily mean.

    The daily mean is the unweighted average of the rounded hourly mean durations, which keeps the
    output columns consistent with each other. Its window covers at most 24 rows.
    """
    return hourly_profile_from_totals(hourly_totals(trips))


def rank_slow_zones(
    trips: DataFrame,
    zones: DataFrame,
    min_trips: int = MIN_ZONE_HOUR_TRIPS,
    top_n: int = TOP_N_ZONES,
) -> DataFrame:
    """Return the rows of `slowest_zones` without sorting them."""
    keys = ["pickup_hour", "name_id"]
    zone_speeds = join_zone_lookup(
        trips, with_name_ids(zones, "borough", "zone"), "pu_location_id", "name_id"
    ).selectExpr("hour(pickup_ts) AS pickup_hour", "name_id", "avg_speed_mph")
    speed_counts = histograms.value_counts(zone_speeds, keys, "avg_speed_mph")
    ranked_zones = (
        histograms.build_histograms(speed_counts, keys, "avg_speed_mph", min_trips)
        .selectExpr(*keys, "trips", f"{histograms.median()} AS median_mph")
        .selectExpr(
            "*", "rank() OVER (PARTITION BY pickup_hour ORDER BY median_mph) AS place"
        )
        .filter(f"place <= {top_n}")
    )
    return join_zone_lookup(
        ranked_zones, zones, "name_id", "borough", "zone"
    ).selectExpr(
        "pickup_hour",
        "borough",
        "zone",
        "trips",
        "CAST(round(median_mph, 2) AS decimal(6,2)) AS median_speed_mph",
        "place AS slowness_rank",
    )


def slowest_zones(
    trips: DataFrame,
    zones: DataFrame,
    min_trips: int = MIN_ZONE_HOUR_TRIPS,
    top_n: int = TOP_N_ZONES,
) -> DataFrame:
    """Return the `top_n` slowest pickup zones per hour by exact median speed, including ties.

    Zones are keyed by borough and name, so location IDs that share both are grouped together.
    """
    return rank_slow_zones(trips, zones, min_trips, top_n).orderBy(
        "pickup_hour", "slowness_rank", "borough", "zone"
    )


def rank_unreliable_routes(
    reliability: DataFrame, zones: DataFrame, top_n: int = TOP_N_ROUTES
) -> DataFrame:
    """Build the `unreliable_routes` report from precomputed route reliability.

    A dense rank depends only on the preceding rows, so the limit is applied before ranking.
    """
    sort_order = [F.desc("exact_share"), *ROUTE_KEYS]
    return (
        with_zone_names(reliability, zones)
        .selectExpr("*", f"{exact_ratio('late_trips', 'trips')} AS exact_share")
        .orderBy(*sort_order)
        .limit(top_n)
        .selectExpr(
            "*", "dense_rank() OVER (ORDER BY exact_share DESC) AS chronic_rank"
        )
        .orderBy(*sort_order)
        .selectExpr(
            "pickup_zone",
            "dropoff_zone",
            "trips",
            "CAST(round(median_min, 1) AS decimal(8,1)) AS median_min",
            "CAST(round(100 * exact_share, 1) AS decimal(4,1)) AS pct_trips_25pct_over_median",
            "chronic_rank",
        )
    )


def unreliable_routes(
    trips: DataFrame,
    zones: DataFrame,
    min_trips: int = MIN_ROUTE_TRIPS,
    factor: Decimal = LATE_FACTOR,
    top_n: int = TOP_N_ROUTES,
) -> DataFrame:
    """Return the `top_n` routes by late share, among routes with both endpoints in `zones`.

    Routes with equal shares get the same rank. Ties at the limit are broken by location ID.
    """
    return rank_unreliable_routes(
        route_reliability(trips, min_trips, factor), zones, top_n
    )


def monthly_totals(trips: DataFrame, *keys: str) -> DataFrame:
    return trips.groupBy(F.expr(f"{month_start('pickup_ts')} AS month"), *keys).agg(
        F.expr("count(*) AS trips"), F.expr("sum(duration_min) AS total_min")
    )


def monthly_trend_from_totals(
    totals: DataFrame,
    window: int = 3,
    changes: Mapping[str, int] | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build the trend from monthly totals. `changes` maps each delta column to its lag in rows."""
    moving_avg = f"avg(mean_min) OVER (ORDER BY month ROWS {window - 1} PRECEDING)"
    delta_exprs = (
        f"{round_mean(f'mean_min - lag(mean_min, {offset}) OVER (ORDER BY month)')} AS {name}"
        for name, offset in (changes or {"mom_change": 1}).items()
    )
    return (
        totals.selectExpr("*", f"{exact_mean('total_min', 'trips')} AS mean_min")
        .selectExpr(
            "month",
            "trips",
            f"{round_mean('mean_min')} AS avg_duration_min",
            f"{round_mean(moving_avg)} AS moving_avg_{window}mo",
            *delta_exprs,
            *keep,
        )
        .orderBy("month")
    )


def monthly_trend(trips: DataFrame, window: int = 3) -> DataFrame:
    """Compute mean duration per pickup month, its moving average and its change from the prior row.

    The windows cover one row per month with trips. Missing months are not filled, and an outlier
    date adds a row for its month.
    """
    return monthly_trend_from_totals(monthly_totals(trips), window)


def build_all_reports(trips: DataFrame, zones: DataFrame) -> dict[str, DataFrame]:
    """Return the four reports keyed by name, each with its own schema and sort order."""
    return {
        "hourly_profile": hourly_profile(trips),
        "slowest_zones": slowest_zones(trips, zones),
        "unreliable_routes": unreliable_routes(trips, zones),
        "monthly_trend": monthly_trend(trips),
    }


_SUMMARY_COLUMNS = {
    "pickup_hour": "int",
    "month": "date",
    "pickup_zone": "string",
    "dropoff_zone": "string",
    "trips": "bigint",
    "measure": "decimal(8,2)",
    "report_rank": "int",
}

# Maps summary columns to each report's source columns where the names differ.
_SUMMARY_COLUMN_MAPPINGS = {
    "hourly_profile": {"measure": "avg_duration_min"},
    "slowest_zones": {
        "pickup_zone": "zone",
        "measure": "median_speed_mph",
        "report_rank": "slowness_rank",
    },
    "unreliable_routes": {
        "measure": "pct_trips_25pct_over_median",
        "report_rank": "chronic_rank",
    },
    "monthly_trend": {"measure": "moving_avg_3mo"},
}


def summarize_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union the output of `build_all_reports`, with each report's primary metric as `measure`."""

    def align_to_summary_schema(name: str, report: DataFrame) -> DataFrame:
        source_columns = {
            column: column for column in report.columns
        } | _SUMMARY_COLUMN_MAPPINGS[name]
        return report.selectExpr(
            f"'{name}' AS report",
            *(
                f"CAST({source_columns.get(column, 'NULL')} AS {sql_type}) AS {column}"
                for column, sql_type in _SUMMARY_COLUMNS.items()
            ),
        )

    aligned_reports = [
        align_to_summary_schema(name, report) for name, report in reports.items()
    ]
    return reduce(DataFrame.unionByName, aligned_reports)
