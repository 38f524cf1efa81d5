"""Warehouse maintenance: status reporting and storage cleanup."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame

from curbtime.schemas import STATUSES
from curbtime.session import create_local_df
from curbtime.sources.trip_files import ALL_TRIP_FILES, DataFolder, count_source_rows
from curbtime.storage.warehouse import Warehouse


def build_status_report(
    warehouse: Warehouse, data_dir: str, pattern: str = ALL_TRIP_FILES
) -> DataFrame:
    """Compare registry, table and source row counts for every file found in any of the three.

    `source_rows` is null unless a valid file exists in the data folder, and the `*_agrees` columns
    compare each count with `raw_rows`. Invalid statuses are flagged in `bad_status` but not fixed.
    Only footers and manifests are read, and nothing is modified.
    """
    spark = warehouse.spark
    folder = DataFolder(warehouse.spark, data_dir)
    deliveries = folder.inspect(folder.files(pattern))
    counts = count_source_rows(
        spark, [delivery for delivery in deliveries.values() if not delivery.problem]
    )
    source_counts = [(name, counts.get(name)) for name in deliveries]
    return (
        create_local_df(spark, source_counts, "source_file string, source_rows bigint")
        .join(warehouse.registry.read(), "source_file", "full")
        .join(warehouse.file_totals(), "source_file", "full")
        .fillna(0, ["raw_rows", "clean_rows"])
        .selectExpr(
            "source_file",
            "status",
            f"coalesce(status NOT IN {STATUSES}, false) AS bad_status",
            "row_count AS registry_rows",
            "source_rows",
            "raw_rows",
            "clean_rows",
            "row_count = raw_rows AS registry_agrees",
            "source_rows = raw_rows AS source_agrees",
        )
    )


def _count_unreferenced_rows(warehouse: Warehouse) -> dict[str, int]:
    raw, clean = (
        t.read_unused().select("source_file") for t in (warehouse.raw, warehouse.clean)
    )
    return dict(raw.union(clean).groupBy("source_file").count().collect())


def reclaim_storage(warehouse: Warehouse, retention: timedelta) -> DataFrame:
    """Delete superseded and orphaned raw and clean data that has been unused for `retention`.

    Choose a retention longer than any running load or read. Only folders written by this run are
    deleted, never adopted tables or source files; data left by earlier runs is counted and can be
    listed with each table's `unused_folders`. An interrupted cleanup is safe to rerun.

    Returns `freed_rows` and `leftover_rows` (still stored but not visible to readers) per file.
    Both are computed by counting rows in the data files before and after the cleanup.
    """
    counts_before = _count_unreferenced_rows(warehouse)
    for table in (warehouse.raw, warehouse.clean):
        table.reclaim(retention)
    counts_after = _count_unreferenced_rows(warehouse)
    rows = [
        (name, count - counts_after.get(name, 0), counts_after.get(name, 0))
        for name, count in counts_before.items()
    ]
    schema = "source_file string, freed_rows bigint, leftover_rows bigint"
    return create_local_df(warehouse.spark, rows, schema)
