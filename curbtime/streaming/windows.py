"""Event-time aggregations per pickup zone: sliding-window speeds and sessionized delay episodes.

Both jobs keep their only state in the result table, as mergeable aggregates bucketed by day. A
batch rewrites only the days it has trips for, each of which holds at most 48 rows per zone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbtime.storage.tables import empty_table, infer_table_spec
from curbtime.streaming.job import StreamJob, computed_once
from curbtime.streaming.state import BucketedState
from curbtime.streaming.trips import flag_late_trips_in_stream

Transform = Callable[[DataFrame], DataFrame]


def _daily_aggregation_job(
    df: DataFrame,
    path: str,
    time_col: str,
    aggregate: Transform,
    merge: Transform,
    finalize: Transform,
) -> StreamJob:
    """Build a job that maintains aggregates bucketed by the date of `time_col`.

    `aggregate` reduces each batch, `merge` combines the result with the stored state, and
    `finalize` produces the output on read.
    """
    spark = df.sparkSession
    spec = infer_table_spec(merge(aggregate(empty_table(spark, infer_table_spec(df)))))
    state = BucketedState(spark, f"{path}/table", spec, f"date({time_col})", merge)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        with computed_once(aggregate(batch)) as totals_df:
            state.absorb(totals_df, state.buckets_of(totals_df), batch_id)

    return StreamJob(
        spark, path, df.writeStream.foreachBatch(upsert), lambda: finalize(state.read())
    )


def _merge_windows(windows: DataFrame) -> DataFrame:
    return windows.groupBy("pu_location_id", "window_start").agg(
        F.expr("sum(trips) AS trips"),
        F.expr("sum(speed_hundredths) AS speed_hundredths"),
        F.expr("min(min_speed_mph) AS min_speed_mph"),
    )


def zone_speed_windows_job(
    trips: DataFrame,
    path: str,
    window_duration: str = "60 minutes",
    slide_duration: str = "30 minutes",
) -> StreamJob:
    """Build a job tracking trip count, mean and minimum speed by pickup zone and sliding window."""

    def aggregate(batch: DataFrame) -> DataFrame:
        windows = batch.withColumn(
            "window", F.window("pickup_ts", window_duration, slide_duration)
        ).selectExpr(
            "pu_location_id",
            "window.start AS window_start",
            "1L AS trips",
            "bigint(avg_speed_mph * 100) AS speed_hundredths",
            "avg_speed_mph AS min_speed_mph",
        )
        return _merge_windows(windows)

    def finalize(windows: DataFrame) -> DataFrame:
        avg_speed = "speed_hundredths / (100 * trips) AS avg_speed_mph"
        return windows.selectExpr(
            "pu_location_id", "window_start", "trips", avg_speed, "min_speed_mph"
        )

    return _daily_aggregation_job(
        trips, path, "window_start", aggregate, _merge_windows, finalize
    )


def _aggregate_episodes(episodes: DataFrame, *keys: str) -> DataFrame:
    totals_df = episodes.groupBy("pu_location_id", *keys).agg(
        F.expr("min(first_pickup) AS first_pickup"),
        F.expr("max(last_pickup) AS last_pickup"),
        F.expr("sum(late_trips) AS late_trips"),
        F.expr("CAST(sum(minutes_lost) AS decimal(18,3)) AS minutes_lost"),
    )
    return totals_df.drop(*keys)


def _sessionize_episodes(episodes: DataFrame, gap: str, within: str) -> DataFrame:
    """Merge episodes at most `gap` apart, partitioned by zone and the `within` expression."""
    window_spec = "PARTITION BY pu_location_id, scope ORDER BY first_pickup"
    prev_max_end = f"max(last_pickup) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    sessionized_df = (
        episodes.selectExpr("*", f"{within} AS scope")
        .selectExpr("*", f"first_pickup - {prev_max_end} > INTERVAL {gap} AS opens")
        .selectExpr("*", f"count_if(opens) OVER ({window_spec}) AS episode")
    )
    return _aggregate_episodes(sessionized_df, "scope", "episode")


def delay_episodes_job(
    trips: DataFrame, medians: DataFrame, path: str, gap: str = "30 minutes"
) -> StreamJob:
    """Build a job that sessionizes each pickup zone's late trips into delay episodes.

    Inactivity longer than `gap` ends an episode, and an out-of-order trip that bridges two
    episodes merges them. Stored episodes are split at midnight to keep days independent; the few
    near midnight are merged on read.
    """

    def aggregate(batch: DataFrame) -> DataFrame:
        # Trips in a tumbling window of length `gap` share an episode, so combine them map-side.
        trip_episodes_df = batch.withColumn(
            "slot", F.window("pickup_ts", gap)
        ).selectExpr(
            "pu_location_id",
            "slot",
            "date(pickup_ts) AS day",
            "pickup_ts AS first_pickup",
            "pickup_ts AS last_pickup",
            "1L AS late_trips",
            "duration_min - median_min AS minutes_lost",
        )
        return _aggregate_episodes(trip_episodes_df, "day", "slot")

    def merge(episodes: DataFrame) -> DataFrame:
        return _sessionize_episodes(episodes, gap, within="date(first_pickup)")

    def finalize(episodes: DataFrame) -> DataFrame:
        is_intraday = (
            f"date(first_pickup - INTERVAL {gap}) = date(last_pickup + INTERVAL {gap})"
        )
        return episodes.filter(is_intraday).union(
            _sessionize_episodes(episodes.filter(f"NOT ({is_intraday})"), gap, "true")
        )

    late_trips_df = flag_late_trips_in_stream(trips, medians, path).filter("is_late")
    return _daily_aggregation_job(
        late_trips_df, path, "first_pickup", aggregate, merge, finalize
    )
