"""Streaming jobs for trip cleaning, deduplication and late-trip alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbtime.operators.cleaning import to_clean_columns
from curbtime.operators.gates import null_nans, with_accepted_flag
from curbtime.operators.histograms import MEDIAN_TYPE
from curbtime.operators.lateness import flag_late_trips, late_trips
from curbtime.operators.sieve import filter_possible_matches
from curbtime.schemas import ROUTE_KEYS, TRIP_COLUMNS, TableSpec
from curbtime.storage.tables import SnapshotTable
from curbtime.streaming.job import StreamJob, parquet_append_job, computed_once
from curbtime.streaming.state import BucketedState

_DISTINCT_ROWS_SPEC = TableSpec(TRIP_COLUMNS).with_columns(fingerprint="bigint")
_MEDIANS_SPEC = TableSpec(dict.fromkeys(ROUTE_KEYS, "smallint")).with_columns(
    median_min=MEDIAN_TYPE
)


def clean_trips_job(raw: DataFrame, path: str) -> StreamJob:
    """Build a job that appends raw rows passing the data quality checks to a clean table.

    The job's `batches` method reports the accepted and rejected row counts per batch.
    """
    observed_df = with_accepted_flag(raw).observe(
        "gates",
        F.expr("count_if(accepted) AS accepted"),
        F.expr("count_if(NOT accepted) AS rejected"),
    )
    return parquet_append_job(to_clean_columns(observed_df.filter("accepted")), path)


def _find_duplicate_candidates(
    state: BucketedState, batch: DataFrame, days: set[str]
) -> DataFrame:
    """Return the stored fingerprints that also occur in `batch`, with their pickup times."""
    fingerprints_df = state.read(days).select("tpep_pickup_datetime", "fingerprint")
    return filter_possible_matches(fingerprints_df, batch, "fingerprint").join(
        batch, "fingerprint", "semi"
    )


def deduplicate_job(raw: DataFrame, path: str) -> StreamJob:
    """Build a job that deduplicates raw rows across all files, however late a duplicate arrives.

    The output table, bucketed by pickup date, also serves as the state. Each batch probes the
    stored fingerprints for its dates and reads full rows only for dates with a match. Those rows
    are compared exactly in a single aggregation, which combines frequent duplicates map-side.
    """
    spark = raw.sparkSession
    day_expr = "date(tpep_pickup_datetime)"
    state = BucketedState(
        spark, f"{path}/table", _DISTINCT_ROWS_SPEC, day_expr, fan_in=8
    )

    def append_new_rows(batch: DataFrame, batch_id: int) -> None:
        days = state.buckets_of(batch)
        with computed_once(
            _find_duplicate_candidates(state, batch, days)
        ) as matches_df:
            candidates_df = filter_possible_matches(
                state.read(state.buckets_of(matches_df)), matches_df, "fingerprint"
            )
            new_rows_df = (
                batch.selectExpr("*", "false AS known")
                .union(candidates_df.selectExpr("*", "true AS known"))
                .groupBy(*batch.columns)
                .agg(F.expr("any(known) AS known"))
                .filter("NOT known")
            )
            state.absorb(new_rows_df.drop("known"), days, batch_id)

    hashed_df = null_nans(raw.select(*TRIP_COLUMNS)).withColumn(
        "fingerprint", F.xxhash64(*TRIP_COLUMNS)
    )
    writer = hashed_df.writeStream.foreachBatch(append_new_rows)
    return StreamJob(spark, path, writer, lambda: state.read().select(*TRIP_COLUMNS))


def flag_late_trips_in_stream(
    trips: DataFrame, medians: DataFrame, path: str
) -> DataFrame:
    """Flag late trips against a snapshot of `medians`, saved under `path` on first use.

    Batches read the snapshot instead of the trip history, and restarts use the same baseline.
    """
    table = SnapshotTable(trips.sparkSession, f"{path}/medians", _MEDIANS_SPEC)
    if not table.version():
        table.replace(medians)
    return flag_late_trips(trips, table.read())


def late_alerts_job(trips: DataFrame, medians: DataFrame, path: str) -> StreamJob:
    """Build a job that appends an alert for each late trip, based on the historical `medians`."""
    return parquet_append_job(
        late_trips(flag_late_trips_in_stream(trips, medians, path)), path
    )
