"""Reports that are refreshed incrementally after each batch, without rescanning earlier trips."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbtime.operators import reports
from curbtime.operators.histograms import sum_value_counts
from curbtime.operators.lateness import duration_counts, reliability_from_counts
from curbtime.schemas import ROUTE_KEYS
from curbtime.storage.tables import SnapshotTable, empty_table, infer_table_spec
from curbtime.streaming.job import StreamJob, computed_once
from curbtime.streaming.state import BucketedState, vacuum_periodically

_ROUTE_BUCKET = f"pmod(hash({', '.join(ROUTE_KEYS)}), 64)"


def _create_report_table(
    path: str, totals_df: DataFrame, build_report: Callable[[DataFrame], DataFrame]
) -> SnapshotTable:
    """Return a snapshot table with the schema `build_report` produces from `totals_df`."""
    spark = totals_df.sparkSession
    empty_report_df = build_report(empty_table(spark, infer_table_spec(totals_df)))
    return SnapshotTable(spark, f"{path}/table", infer_table_spec(empty_report_df))


def hourly_profile_job(trips: DataFrame, path: str) -> StreamJob:
    """Build a job that maintains the hourly profile from 24 running totals.

    Any trip changes the daily mean, which affects every row, so the report is fully overwritten.
    """
    spark = trips.sparkSession
    totals_df = reports.hourly_totals(trips)
    build_report = reports.hourly_profile_from_totals
    report = _create_report_table(path, totals_df, build_report)

    def overwrite_report(batch: DataFrame, batch_id: int) -> None:
        report.replace(build_report(batch))
        vacuum_periodically(report, batch_id)

    writer = totals_df.writeStream.outputMode("complete").foreachBatch(overwrite_report)
    return StreamJob(spark, path, writer, lambda: report.read().orderBy("pickup_hour"))


def monthly_trend_job(trips: DataFrame, path: str) -> StreamJob:
    """Build a job that maintains the monthly trend by upserting the totals of changed months.

    The stored report retains each month's total, which is used to recompute the moving averages
    and changes for neighbouring months.
    """
    spark = trips.sparkSession
    totals_df = reports.monthly_totals(trips)

    def build_report(monthly_df: DataFrame) -> DataFrame:
        return reports.monthly_trend_from_totals(monthly_df, keep=["total_min"])

    report = _create_report_table(path, totals_df, build_report)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        with computed_once(batch) as changed_df:
            unchanged_df = (
                report.read()
                .select(*totals_df.columns)
                .join(changed_df, "month", "anti")
            )
            report.replace(build_report(unchanged_df.unionByName(changed_df)))
        vacuum_periodically(report, batch_id)

    writer = totals_df.writeStream.outputMode("update").foreachBatch(upsert)
    return StreamJob(
        spark, path, writer, lambda: report.read().drop("total_min").orderBy("month")
    )


def unreliable_routes_job(trips: DataFrame, zones: DataFrame, path: str) -> StreamJob:
    """Build a job that maintains an exact ranking of unreliable routes as their medians change.

    Each batch appends its duration counts to the route buckets and recomputes the affected routes.
    The ranking is derived from the routes table, which has at most 70,225 rows.
    """
    spark = trips.sparkSession
    spec = infer_table_spec(duration_counts(trips))

    def merge_counts(counts_df: DataFrame) -> DataFrame:
        return sum_value_counts(counts_df, ROUTE_KEYS, "duration_min")

    def rank_routes() -> DataFrame:
        return reports.rank_unreliable_routes(routes.read(), zones)

    state = BucketedState(
        spark, f"{path}/duration_counts", spec, _ROUTE_BUCKET, merge_counts, fan_in=8
    )
    empty_routes_df = reliability_from_counts(empty_table(spark, spec))
    routes = SnapshotTable(spark, f"{path}/routes", infer_table_spec(empty_routes_df))
    report = SnapshotTable(spark, f"{path}/table", infer_table_spec(rank_routes()))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with computed_once(duration_counts(batch)) as new_counts_df:
            buckets = state.buckets_of(new_counts_df)
            state.absorb(new_counts_df, buckets, batch_id)
            changed_keys_df = F.broadcast(new_counts_df.select(*ROUTE_KEYS).distinct())
            route_counts_df = merge_counts(
                state.read(buckets).join(changed_keys_df, ROUTE_KEYS, "semi")
            )
            updates_df = reliability_from_counts(route_counts_df)
            routes.replace(
                routes.read()
                .join(changed_keys_df, ROUTE_KEYS, "anti")
                .unionByName(updates_df)
            )
        report.replace(rank_routes())
        for table in (routes, report):
            vacuum_periodically(table, batch_id)

    writer = trips.select(*ROUTE_KEYS, "duration_min").writeStream.foreachBatch(
        process_batch
    )
    return StreamJob(spark, path, writer, report.read)
