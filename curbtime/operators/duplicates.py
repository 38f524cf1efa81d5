"""Exact deduplication of raw trips and row-level diffs against redelivered files.

Rows are duplicates when all 19 trip columns match under null-safe equality, treating NaN as null.
Duplicates are aggregated map-side, so even a row repeated a billion times is shuffled once per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbtime.operators.cleaning import to_clean_columns
from curbtime.operators.gates import accepted_rows, null_nans, with_trip_metrics
from curbtime.schemas import RAW_TRIPS, TRIP_COLUMNS


def list_source_files(df: DataFrame) -> list[str]:
    """Return the distinct monthly source file names in `df`, sorted."""
    return sorted(name for (name,) in df.select("source_file").distinct().collect())


def deduplicate_trips(raw: DataFrame) -> DataFrame:
    """Return deduplicated clean trips with counts of their `copies` and distinct source `files`.

    Rows are compared before rounding. Each trip is attributed to the file name that sorts first.
    """
    grouped = null_nans(accepted_rows(raw)).groupBy(*TRIP_COLUMNS)
    deduplicated = grouped.agg(
        F.expr("count(*) AS copies"),
        F.expr("min(source_file) AS source_file"),
        F.expr("bigint(size(collect_set(source_file))) AS files"),
    )
    return to_clean_columns(with_trip_metrics(deduplicated), keep=["copies", "files"])


def redelivery_diff(raw: DataFrame, incoming: DataFrame) -> DataFrame:
    """Count unchanged, removed and added rows for each stored file that was redelivered.

    Both sides are compared as multisets, so an updated row counts as both removed and added. A file
    flagged `differs` needs a forced reload, since a normal run identifies files by name only.
    """
    combined = raw.selectExpr(*RAW_TRIPS.names, "true AS is_stored").union(
        incoming.selectExpr(*RAW_TRIPS.names, "false AS is_stored")
    )
    # Filter on literal file names so the scans can skip files that were not redelivered.
    common_files = list_source_files(
        raw.filter(F.col("source_file").isin(list_source_files(incoming)))
    )
    return (
        null_nans(combined.filter(F.col("source_file").isin(common_files)))
        .groupBy(*RAW_TRIPS.names)
        .agg(
            F.expr("count_if(is_stored) AS stored"),
            F.expr("count_if(NOT is_stored) AS delivered"),
        )
        .groupBy("source_file")
        .agg(
            F.expr("sum(stored) AS stored_rows"),
            F.expr("sum(delivered) AS delivered_rows"),
            F.expr("sum(least(stored, delivered)) AS unchanged_rows"),
        )
        .selectExpr(
            "*",
            "stored_rows - unchanged_rows AS removed_rows",
            "delivered_rows - unchanged_rows AS added_rows",
            "greatest(stored_rows, delivered_rows) > unchanged_rows AS differs",
        )
    )
