"""Build and publish the standard reports from a warehouse."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from curbtime.loading.ingest import Result, ingest_pending
from curbtime.loading.transform import refresh_clean
from curbtime.operators.reports import build_all_reports
from curbtime.storage.folders import unique_name
from curbtime.storage.tables import write_new_tables
from curbtime.storage.warehouse import Warehouse


def publish_reports(
    warehouse: Warehouse, output_dir: str | None = None
) -> dict[str, DataFrame]:
    """Write the four reports to a new folder, by default inside the warehouse, and return them.

    All four read the same snapshot of the clean table, regardless of concurrent loads. Each has
    a few hundred rows and is written to a single file to preserve its sort order.
    """
    reports = build_all_reports(warehouse.clean.read(), warehouse.zones.read())
    return write_new_tables(
        warehouse.spark,
        {name: report.coalesce(1) for name, report in reports.items()},
        output_dir or f"{warehouse.root}/reports/{unique_name()}",
    )


def run_monthly_pipeline(
    warehouse: Warehouse,
    data_dir: str,
    zones: DataFrame | str | None = None,
    files: Iterable[str] | None = None,
) -> tuple[list[Result], dict[str, DataFrame]]:
    """Ingest pending files, publish reports over the full history, and return both results."""
    results = ingest_pending(warehouse, data_dir, zones, files=files)
    refresh_clean(warehouse)
    return results, publish_reports(warehouse)
